"""Token files: documents as token ids, compressed with a grammar and open to random access.

Texts are encoded with a tokenizer file, closed with an end id and written in a given
order. Each row of the written Parquet files is one block of whole documents. Inside a
block, frequent pairs of neighbouring ids are replaced by new symbols until none is left
(Re-Pair); the block keeps the replacement rules and the length each expands to, so one
document can be decoded without the others. Blocks are written by Spark's own committer,
so a task that is lost and run again leaves no half-written block.

Columns: ``shard`` and ``block`` (position in the order), ``tokens`` (ids in the block),
``doc_ids``, ``doc_tokens`` and ``doc_symbols`` (per document: its id, ids and symbols),
``rules`` and ``symbols`` (32-bit little-endian integers; rule ``i`` is the pair that symbol
``first_rule + i`` stands for) and ``rule_tokens`` (ids each rule expands to).

Defined results for odd input: null and empty texts hold the end id alone; repeated rows
are each written; a null document id is kept and sorts first; only the named columns are
read.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_TOKENS = 1 << 19
MIN_PAIRS = 12
MIX = np.uint64(0x9E3779B97F4A7C15)
# Words that a Python worker remembers: about 200 bytes each, so 50 MB at most.
CACHED_WORDS, CACHED_CHARS = 250_000, 64
GROUP_CHARS = 1 << 20

INT, LONGS, INTS = pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32())
BLOCK = pa.schema([("shard", INT), ("block", INT), ("tokens", pa.int64()), ("doc_ids", LONGS), ("doc_tokens", INTS),
                   ("doc_symbols", INTS), ("first_rule", INT), ("rules", pa.binary()), ("rule_tokens", INTS),
                   ("symbols", pa.binary())])
BLOCK_DDL = ("shard int, block int, tokens long, doc_ids array<long>, doc_tokens array<int>, doc_symbols array<int>, "
             "first_rule int, rules binary, rule_tokens array<int>, symbols binary")


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words it has seen.

    Byte-level vocabularies never merge across a single blank or line break between words, so
    a text's ids are those of its words in a row. ``known`` maps words with the blank before
    them to their ids and may be shared by several encoders.
    """

    # Texts with runs of white space, or white space other than blanks and line breaks, are
    # encoded whole: there a word's ids depend on what surrounds it. So are texts with a NUL,
    # which marks a text's first word in ``known``.
    UNEVEN = ("\0", "  ", "\n\n", "\n ", " \n", *(chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n"))

    # Most words are letters, then perhaps marks. Byte-level splitting cuts such a word between
    # the two, so its pieces can go to the model at once. Apostrophes are cut in other ways.
    LETTERS, MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]+", r"[!-&(-/:-@\[-`{-~]"
    PLAIN = re.compile(rf"(?<= )\n?{LETTERS}{MARKS}*(?= )")
    PIECES = re.compile(rf"\n| ?{LETTERS}|{MARKS}+")

    def __init__(self, tokenizer_json: str, known: dict[str, bytes] | None = None):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.known = {} if known is None else known
        self.pieces = Tokenizer(self.tokenizer.model)
        # The vocabulary spells each byte as a printable character.
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {c: "".join(piece for piece, _ in spell(chr(c))) for c in range(1, 256)}
        self.opening = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.opening[i] = token[0] in (self.spelling[ord(" ")], self.spelling[ord("\n")])

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: set[str]) -> None:
        """Add the ids of ``words`` to ``known``; all plain words are encoded in one call."""
        plain = self.PLAIN.findall(f" {' '.join(words)} ")
        if plain:
            pieces = self.PIECES.findall(f" {' '.join(plain)}".replace(" \n", "\n"))
            pieces = "\0".join(pieces).translate(self.spelling).split("\0")
            found = self.pieces.encode_batch_fast([pieces], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found[0].ids, "<u4")
            # Only a word's first id stands for a blank or a line break.
            starts = (4 * np.flatnonzero(self.opening[ids])).tolist()
            ids = ids.tobytes()
            self.known.update(zip(plain, map(ids.__getitem__, map(slice, starts, [*starts[1:], len(ids)])), strict=True))
        rest = list(words.difference(plain))
        self.known.update(zip(rest, self._encode(
            [w[1:] if w[:1] == "\0" else w if w[:1] == "\n" else " " + w for w in rest])))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        # A line break before each line's first word takes the place of the blank.
        split = [None if any(space in text for space in self.UNEVEN) else ("\0" + text.replace("\n", " \n")).split(" ")
                 for text in texts]
        new = set().union(*filter(None, split)).difference(self.known)
        self._learn(new)
        ids = [self._encode([text])[0] if words is None else b"".join(map(self.known.__getitem__, words))
               for text, words in zip(texts, split)]
        for word in new:
            if len(word) > CACHED_CHARS:
                del self.known[word]
        return [np.frombuffer(x, "<u4") for x in ids]


def compress(ids: np.ndarray, ends: np.ndarray, first_rule: int, rounds: int | None = None,
             min_pairs: int = MIN_PAIRS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, document ends, rules): ``ids`` with frequent neighbour pairs replaced, round by round.

    ``ends`` holds the end position of each document; no pair spans two documents. A round
    counts all pairs, then replaces those found at least ``min_pairs`` times. Where two such
    pairs overlap, the more frequent one is taken, and a hash decides between equally frequent
    ones, so that repeated text halves in each round. Without ``rounds`` this goes on until no
    pair is found that often.
    """
    n = len(ids)
    # Symbols stay in place and are chained, with one more place that stands for both outer ends.
    symbols, weight = np.append(ids.astype(np.int64), 0), np.zeros(n + 1, np.int32)
    after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
    last, gone = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    last[ends - 1] = gone[n] = True
    rules, made, done = [], 0, 0
    at = np.flatnonzero(~last[:n])
    while done != rounds:
        pairs = symbols[at] << 32 | symbols[after[at]]
        # Most rare pairs already fall out by the count of their hash.
        bits = max(10, min(20, len(at).bit_length() + 1))
        slots = (pairs.view(np.uint64) * MIX >> np.uint64(64 - bits)).view(np.int64)
        often = np.bincount(slots, minlength=1 << bits)[slots] >= min_pairs
        at, pairs = at[often], pairs[often]
        kinds, kind, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        often = counts[kind] >= min_pairs
        at, kind = at[often], kind[often]
        if not len(at):
            break
        rank = np.empty(len(kinds), np.int32)
        rank[np.lexsort((kinds.view(np.uint64) * MIX, counts))] = np.arange(1, len(kinds) + 1)
        own = weight[at] = rank[kind]
        left, right = weight[before[at]], weight[after[at]]
        weight[at] = 0
        # In a run of one symbol, every other pair counts.
        place = np.arange(len(at))
        odd = (place - np.maximum.accumulate(np.where(left == own, 0, place))) & 1
        chosen = (odd == 0) & (own >= left) & (own >= right)
        # The pair of the highest rank always passes: at least half of its places are chosen.
        used = np.bincount(kind[chosen], minlength=len(kinds)) >= (min_pairs + 1) // 2
        chosen &= used[kind]
        first, kind = at[chosen], kind[chosen]
        second = after[first]
        symbols[first] = first_rule + made + (np.cumsum(used) - 1)[kind]
        last[first], gone[second] = last[second], True
        after[first] = after[second]
        before[after[first]] = first
        rules.append(kinds[used])
        made, done = made + len(rules[-1]), done + 1
        # A pair that was rare stays rare, so only frequent and new ones are counted again.
        live = np.zeros(n + 1, bool)
        live[at] = live[before[first]] = True
        at = np.flatnonzero(live & ~gone & ~last)
    kept = ~gone[:n]
    pairs = np.concatenate([np.zeros(0, np.int64), *rules])
    return symbols[:n][kept], np.flatnonzero(last[:n][kept]) + 1, np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1)


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    symbols = symbols.astype(np.int64)
    while len(symbols):
        ruled = symbols >= first_rule
        if not ruled.any():
            break
        at = np.flatnonzero(ruled) + np.arange(ruled.sum())
        pairs = rules[symbols[ruled] - first_rule]
        symbols = np.repeat(symbols, ruled + 1)
        symbols[at], symbols[at + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule expands to; rules only refer to earlier ones."""
    lengths, before = np.full(len(rules), 2), None
    while not np.array_equal(lengths, before):
        before = lengths
        each = np.where(rules < first_rule, 1, lengths[np.maximum(rules - first_rule, 0)])
        lengths = each.sum(axis=1)
    return lengths.astype(np.int32)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, order_by: list[str] | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write all documents as token blocks under ``path``, ordered by ``order_by`` (default: the id)."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        # Every Python worker keeps its copy, and so the words it has learnt, from task to task.
        shared = spark.sparkContext.broadcast({"tokenizer": f.read(), "known": {}})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = WordEncoder(shared.value["tokenizer"], shared.value["known"])
        first_rule = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        shard, block = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        parts: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            sizes = np.array([len(p) + 1 for p in parts], np.int64)
            ends = np.cumsum(sizes)
            ids = np.full(ends[-1], end_id, np.uint32)
            for part, end in zip(parts, ends):
                ids[end - 1 - len(part):end - 1] = part
            parts.clear()
            symbols, symbol_ends, rules = compress(ids, ends, first_rule)
            row = [shard, block, len(ids), keys, sizes, np.diff(symbol_ends, prepend=0), first_rule,
                   rules.astype("<u4").tobytes(), rule_lengths(rules, first_rule), symbols.astype("<u4").tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCK)], schema=BLOCK)

        for batch in batches:
            ids, texts = batch.column("id").to_pylist(), batch.column("text")
            for low, high in _groups(texts):
                for key, part in zip(ids[low:high], encoder.encode([t or "" for t in texts[low:high].to_pylist()])):
                    keys.append(key)
                    parts.append(part)
                    held += len(part) + 1
                    if held >= BLOCK_TOKENS:
                        yield close()
                        keys, parts, held, block = [], [], 0, block + 1
        if keys:
            yield close()

    order = order_by or [id_col]
    names = [f"o{i}" for i in range(len(order))]
    rows = docs.select(*[F.col(c).alias(n) for c, n in zip(order, names)], F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange(*names).sortWithinPartitions(*names).select("id", "text")
    ordered.mapInArrow(encode, BLOCK_DDL).write.parquet(path)


def _groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Slices of a text column that hold about ``GROUP_CHARS`` characters each."""
    low, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text.as_buffer() or b"") if text.is_valid else 0
        if held >= GROUP_CHARS:
            yield low, i + 1
            low, held = i + 1, 0
    if low < len(texts):
        yield low, len(texts)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of written token files, decoded.

    One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (32-bit little-endian integers, the end id included).
    """
    files = spark.read.parquet(path)
    shards = files.groupBy("shard").agg(F.sum("tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    shards = shards.select("shard", before.alias("shard_start"))
    blocks = files.select("shard", "block", "tokens").join(shards, "shard")
    inside = F.sum("tokens").over(Window.partitionBy("shard").orderBy("block")) - F.col("tokens")
    blocks = blocks.select("shard", "block", (F.col("shard_start") + inside).alias("block_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2).astype(np.int64)
                ids = expand(np.frombuffer(row["symbols"], "<u4"), rules, row["first_rule"]).astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["block_start"], pa.int64()),
                     pa.array(row["doc_tokens"], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    packed = files.select("shard", "block", "doc_ids", "doc_tokens", "first_rule", "rules", "symbols")
    return packed.join(F.broadcast(blocks), ["shard", "block"]).mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def read_document(block, number: int) -> np.ndarray:
    """The ids of one document of a block row, decoding only its own symbols."""
    ends = np.cumsum(block["doc_symbols"])
    symbols = np.frombuffer(block["symbols"], "<u4")[ends[number] - block["doc_symbols"][number]:ends[number]]
    return expand(symbols, np.frombuffer(block["rules"], "<u4").reshape(-1, 2).astype(np.int64), block["first_rule"])
