"""Benchmark decontamination: find test passages that leaked into documents.

The benchmark's word windows form a hash set that every task holds. Documents are
scanned once per set; a word window whose hash is in the set is verified word by
word, and the words it covers can then be cut out or the document dropped.

Defined results for odd input: a null or wordless document has no hits; a null or
wordless benchmark item has no window; repeated items count once per ``item_id``; an
item without an id marks words but is not counted; repeated document rows are each
reported; only the named columns are read, so others may have any name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from landgate.llm.text import FOLD, folded_words, text_key, utf8
from landgate.session import bounded_broadcast, materialize

# Bytes of benchmark text whose windows one task holds at once; a larger benchmark is
# matched in as many sets as it takes, one scan of the documents for each.
MAX_SET_BYTES = 4 << 20
HITS = "id long, text_key long, text string, hits array<int>, items array<string>"
SUMMARY = ("id long, text_key long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
           "longest_hit long, items array<string>, hit_spans array<int>")


def windows(words: list[bytes], size: int) -> Iterator[bytes]:
    """Every run of ``size`` words, or the whole item when it is shorter."""
    for i in range(max(1, len(words) - size + 1) if words else 0):
        yield b" ".join(words[i:i + size])


def window_set(items: list[tuple[str | None, bytes | None]], size: int) -> dict:
    """The word windows of some items with the items that hold each, and a bit table to screen by.

    Plain containers, so that every worker can keep the broadcast copy between tasks.
    """
    held: dict[bytes, set[str | None]] = {}
    for item, text in items:
        for window in windows(folded_words(text), size):
            held.setdefault(window, set()).add(item)
    bits = max(16, (64 * len(held)).bit_length())
    seen = np.zeros(1 << bits, bool)
    for window in held:
        seen[_slots(_hashes(window.split()), window.count(b" ") + 1, bits)] = True
    return {"items": held, "lengths": sorted({w.count(b" ") + 1 for w in held}), "bits": bits, "seen": seen}


def _slots(hashes: np.ndarray, length: int, bits: int) -> np.ndarray:
    n = len(hashes) - length + 1
    mixed = np.zeros(n, np.uint64)
    for j in range(length):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[j:j + n]
    return mixed >> np.uint64(64 - bits)


def scan(known: dict, words: list[bytes]) -> Iterator[tuple[int, int, set[str | None]]]:
    """(start, end, items) of each window of the set among ``words``."""
    hashes = _hashes(words)
    for length in known["lengths"]:
        if length <= len(words):
            for i in np.flatnonzero(known["seen"][_slots(hashes, length, known["bits"])]).tolist():
                found = known["items"].get(b" ".join(words[i:i + length]))
                if found:
                    yield i, i + length, found


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching (start, end) spans joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def window_sets(benchmark: DataFrame, size: int, id_col: str, text_col: str, max_bytes: int) -> Iterator[dict]:
    """The benchmark's windows, in sets built from at most about ``max_bytes`` of text each."""
    rows = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")).distinct()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // max_bytes) or 1
    for part in range(parts):
        some = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        yield window_set([(r.item, r.text.encode() if r.text else None) for r in some.collect()], size)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", max_set_bytes: int = MAX_SET_BYTES) -> DataFrame:
    """One row per document: its words, those inside leaked windows, and the items they come from.

    ``hit_spans`` lists start and end word of each leaked span, flattened; ``text_key`` tells
    texts under the same id apart.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_key(docs[text_col]).alias("text_key"),
                       F.col(text_col).cast("string").alias("text"), F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    previous = None
    for one in window_sets(benchmark, window, item_col, item_text_col, max_set_bytes):
        if previous is not None:
            rows = rows.mapInArrow(_scanner(previous, last=False), HITS)
        previous = spark.sparkContext.broadcast(one)
    return rows.mapInArrow(_scanner(previous, last=True), SUMMARY).withColumnRenamed("id", id_col)


def _scanner(shared, last: bool):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            out = []
            own = [batch.column(c).to_pylist() for c in ("id", "text_key", "hits", "items")]
            for key, own_text, hits, items, text in zip(*own, utf8(batch, "text")):
                words = folded_words(text)
                spans, found = list(zip(hits[::2], hits[1::2])), set(items)
                for start, end, which in scan(known, words):
                    spans.append((start, end))
                    found |= which
                spans = merge_spans(spans)
                found = sorted(x for x in found if x is not None)
                flat = [x for span in spans for x in span]
                if last:
                    hit = sum(end - start for start, end in spans)
                    digest = hashlib.sha256(",".join(found).encode()).hexdigest()
                    longest = max((end - start for start, end in spans), default=0)
                    out.append((key, own_text, len(words), hit, len(found), digest, hit > 0, longest, found, flat))
                else:
                    out.append((key, own_text, text, flat, found))
            yield _batch(out, SUMMARY if last else HITS)
    return summarise


TYPES = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32()),
         "array<string>": pa.list_(pa.string())}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split(" ") for f in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, TYPES[kind]) for c, (_, kind) in zip(columns, fields)],
                                      [name for name, _ in fields])


def remove_leaks(docs: DataFrame, leaks: DataFrame, drop_from: int = 10, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``docs`` without its leaked passages, same columns.

    A document with a leaked run of ``drop_from`` words or more goes; one that only holds
    shorter items loses those words and stays. Documents without leaks are returned as they
    are. Spans belong to an id and its text, so rows that share an id are cut each by its own.
    """
    hit = materialize(leaks.where("contaminated").select(
        F.col(id_col).alias("id"), "text_key", "hit_spans", (F.col("longest_hit") >= drop_from).alias("drop")
    ).dropDuplicates(["id", "text_key"]))
    same = docs[id_col].cast("long").eqNullSafe(hit["id"]) & (text_key(docs[text_col]) == hit["text_key"])
    spans = hit["hit_spans"]
    cut = F.pandas_udf(_cut_spans, "string")(F.when(spans.isNotNull(), docs[text_col]), spans)
    text = F.when(spans.isNull(), docs[text_col]).otherwise(cut).alias(text_col)
    return docs.join(bounded_broadcast(hit), same, "left").where(~F.coalesce(hit["drop"], F.lit(False))).select(
        [text if c == text_col else docs[c] for c in docs.columns])


def _cut_spans(texts, spans):
    return texts.combine(spans, lambda text, flat: None if text is None or flat is None else cut_spans(text, list(flat)))


def cut_spans(text: str, flat: list[int]) -> str:
    """``text`` without the words of the flattened (start, end) spans and what stands between them."""
    raw = text.encode()
    folded = raw.translate(FOLD)
    starts, ends, at = [], [], 0
    for word in folded.split():
        at = folded.index(word, at)
        starts.append(at)
        at += len(word)
        ends.append(at)
    kept, at = [], 0
    for first, last in zip(flat[::2], flat[1::2]):
        kept.append(raw[at:starts[first]])
        at = ends[last - 1]
    return b"".join([*kept, raw[at:]]).decode()
