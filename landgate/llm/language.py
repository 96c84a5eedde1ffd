"""Language identification with bit-sliced n-gram filters.

A Bloom filter says whether a set may hold an item. Here one table serves all languages:
each slot holds a bitmask with one bit per language, so that a single lookup returns every
language whose filter contains an n-gram. A text's n-grams are looked up, each language's
hits are counted and corrected for the hits its filter would give by chance, and the
language with the highest share wins.

The n-grams of a language are learnt from a bounded sample of labelled texts. A prediction
uses the text alone.

Defined results for odd input: null texts and texts without a letter are ``und`` with score
zero; with no labelled text at all, everything is ``und``; equal shares go to the language
first in alphabetical order; repeated rows are each classified; only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landgate.llm.text import folded_words, utf8

# Labelled texts drawn per language (in expectation), and the share of a language's texts
# that must hold an n-gram for it to enter the filter.
SAMPLE_DOCS = 1_500
MIN_SHARE = 0.01
GRAM_BYTES = 5
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
UNKNOWN = "und"
PIECE_BYTES = 1 << 20


def grams(text: bytes | None) -> np.ndarray:
    """The byte n-grams of a text's words, word edges included, as integers."""
    words = b" ".join([b"", *(w for w in folded_words(text) if not w.isdigit()), b""])
    raw = np.frombuffer(words, np.uint8).astype(np.uint64)
    n = len(raw) - GRAM_BYTES + 1
    if n < 1:
        return np.array([int.from_bytes(words.strip(), "little")] if words.strip() else [], np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(GRAM_BYTES):
        out |= raw[i:i + n] << np.uint64(8 * i)
    return out


def _slots(codes: np.ndarray, probe: int, bits: int) -> np.ndarray:
    return codes * np.uint64(probe) >> np.uint64(64 - bits)


def build_filter(codes: np.ndarray, masks: np.ndarray, langs: list[str]) -> dict:
    """A filter holding each n-gram for the languages of its mask."""
    bits = max(10, (8 * len(codes)).bit_length())
    table = np.zeros(1 << bits, np.uint64)
    for probe in PROBES:
        np.bitwise_or.at(table, _slots(codes, probe, bits), masks)
    filled = [float((table >> np.uint64(i) & np.uint64(1)).mean()) for i in range(len(langs))]
    return {"langs": langs, "bits": bits, "table": table, "chance": np.array(filled) ** len(PROBES)}


def languages_with(known: dict, codes: np.ndarray) -> np.ndarray:
    """For each n-gram the bitmask of all languages whose filter contains it."""
    table, bits = known["table"], known["bits"]
    found = table[_slots(codes, PROBES[0], bits)]
    for probe in PROBES[1:]:
        found &= table[_slots(codes, probe, bits)]
    return found


def classify(known: dict, text: bytes | None) -> tuple[str, float]:
    """The most likely language and its share of all languages' corrected hits."""
    if not text or not known["langs"] or not any(map(str.isalpha, text.decode())):
        return UNKNOWN, 0.0
    codes = grams(text)
    hits = np.zeros(len(known["langs"]))
    for start in range(0, len(codes), PIECE_BYTES):
        found = languages_with(known, codes[start:start + PIECE_BYTES])
        hits += [np.count_nonzero(found & np.uint64(1 << i)) for i in range(len(hits))]
    shares = np.maximum(hits - len(codes) * known["chance"], 0) / (1 - np.minimum(known["chance"], 0.99))
    best = int(shares.argmax())
    return known["langs"][best], float(shares[best] / shares.sum()) if shares.sum() else 0.0


def fit(labelled: DataFrame, per_lang: int = SAMPLE_DOCS, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang") -> dict:
    """Learn the n-grams of up to 64 languages from about ``per_lang`` texts of each.

    Texts are drawn by a hash of their id; n-grams are counted where the texts are read.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                           F.col(lang_col).cast("string").alias("lang")).where("lang is not null and text is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    langs = sorted(sizes)
    if len(langs) > 64:
        raise ValueError(f"{len(langs)} languages do not fit the 64 bits of a mask")
    if not langs:
        return {"langs": [], "bits": 0, "table": np.zeros(1, np.uint64), "chance": np.zeros(0)}
    share = F.create_map([x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(min(1.0, per_lang / n)))])
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(utf8(batch, "text"), batch.column("lang").to_pylist()):
                held.setdefault(lang, []).append(np.unique(grams(text)))
            for lang, parts in held.items():
                codes, texts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes)), pa.array(codes.view(np.int64)), pa.array(texts)], ["lang", "code", "n"])

    least = F.create_map([x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(MIN_SHARE * min(n, per_lang)))])
    bit = F.create_map([x for i, lang in enumerate(langs) for x in (F.lit(lang), F.lit((1 << i) - (1 << 64) * (i == 63)))])
    common = drawn.select("text", "lang").mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least[F.col("lang")])
    found = common.groupBy("code").agg(F.bit_or(bit[F.col("lang")].cast("long")).alias("mask")).toPandas().sort_values("code")
    as_codes = lambda name: found[name].to_numpy(np.int64).view(np.uint64)
    return build_filter(as_codes("code"), as_codes("mask"), langs)


def identify(docs: DataFrame, known: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred`` and ``score`` (0 to 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [classify(shared.value, text) for text in utf8(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(predict, "id long, lang_pred string, score double").withColumnRenamed("id", id_col)
