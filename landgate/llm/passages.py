"""Repeated passages, found with a sparse suffix array.

A full suffix array would sort the text from every word on. Here only suffixes that start
at minimisers are kept: positions whose short word group hashes lowest in some window, so
that equal passages keep the same positions wherever they stand. The kept suffixes are
sorted by their first words and each is compared with its neighbours. A suffix that agrees
with a neighbour marks a repeat, which is then extended left and right: around it, every run of
``min_words`` words is sorted and compared in the same way, and runs that occur elsewhere are joined
into spans. A word is reported exactly when it lies in a run of ``min_words`` words that
occurs at two or more places of the corpus.

Sorting spreads equal suffixes over tasks by document id, so one passage shared by a
third of all documents is no larger task than any other.

Defined results for odd input: null, empty and short texts have no repeats; rows that repeat a
document id with the same text count as one document; rows without an id are left out; only
the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from landgate.llm.text import folded_words, utf8
from landgate.session import materialize

GROUP_WORDS = 4
BASE = 0x9E3779B97F4A7C15
SUFFIXES = "key long, id long, pos int"


class Runs:
    """Hashes of any run of words of one text, each in constant time."""

    def __init__(self, words: list[bytes]):
        self.n = len(words)
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, self.n)
        self.inverse = _powers(pow(BASE, -1, 1 << 64), self.n + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(BASE, self.n), dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        mixed = (self.sums[starts + length] - self.sums[starts]) * self.inverse[starts]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> np.uint64(29)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def minimisers(runs: Runs, window: int) -> np.ndarray:
    """Positions whose word group has the lowest hash of some ``window`` neighbouring groups."""
    groups = runs.n - GROUP_WORDS + 1
    if groups < window:
        return np.zeros(0, np.int64)
    hashes = runs.hashes(np.arange(groups), GROUP_WORDS)
    lowest = _sliding(hashes, window, np.minimum)
    # A group is chosen when it equals the lowest of a window that holds it: the greatest of those minima.
    edge = np.zeros(window - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), window, np.maximum) == hashes)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbouring values, from runs of doubling length."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def _rows(key: np.ndarray, ids: np.ndarray, pos: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids), pa.array(pos.astype(np.int32))],
                                      ["key", "id", "pos"])


def with_equal_neighbour(suffixes: DataFrame) -> DataFrame:
    """(id, pos, other): suffixes whose key also stands at another place, and a neighbour's id.

    The suffixes are sorted over all tasks by key, id and position, and each is compared with
    the one before and after it. Every task also reports its first and last suffix, two rows
    that are compared across the borders.
    """
    order = ["key", "id", "pos"]
    ordered = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, start, low = np.zeros((0, 3), np.int64), 0, None
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            rows = np.concatenate([held, rows])
            # Repeated document rows give the same suffix twice; sorted, the copies are neighbours.
            rows = rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])[:len(rows)]]
            yield _packed(_repeats(rows, start, len(rows) - 1))
            if start == 0 and len(rows) > 1:
                low = [*rows[0], rows[0, 0] != rows[1, 0]]
                start = 1
            # The last row still lacks its next neighbour; the one before it is its previous one.
            held = rows[-2:]
        if len(held):
            high = [*held[-1], len(held) == 1 or held[-1, 0] != held[-2, 0]]
            yield _packed(_repeats(held, start, len(held)), low or high, high)

    packed = materialize(ordered.mapInArrow(compare, PACKED))
    edges = sorted(packed.where("low is not null").select("part", "low", "high").collect())
    across: dict[tuple, int] = {}
    for (_, _, last), (_, first, _) in zip(edges, edges[1:]):
        if last[0] == first[0]:
            # A suffix with an equal neighbour in its own task has been found already.
            across |= {tuple(own[:3]): other[1] for own, other in ((last, first), (first, last)) if own[3]}
    found = packed.select("found").mapInArrow(_unpacked, "id long, pos int, other long")
    rows = [(i, pos, other) for (_, i, pos), other in across.items()]
    return found.unionByName(suffixes.sparkSession.createDataFrame(rows, "id long, pos int, other long"))


# Rows found by one task step, as a compressed Arrow stream; the task's first and last suffix.
PACKED = "part int, low array<long>, high array<long>, found binary"


def _packed(found: pa.RecordBatch, low: list | None = None, high: list | None = None) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, found.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as stream:
        stream.write_batch(found)
    edge = lambda row: pa.array([row and [int(x) for x in row]], pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays(
        [pa.array([TaskContext.get().partitionId()], pa.int32()), edge(low), edge(high),
         pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["part", "low", "high", "found"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for blob in batch.column("found"):
            yield from pa.ipc.open_stream(blob.as_buffer())


def _repeats(rows: np.ndarray, start: int, end: int) -> pa.RecordBatch:
    """Of ``rows[start:end]``, those whose key equals a neighbour's."""
    same = np.concatenate([[False], rows[1:, 0] == rows[:-1, 0], [False]])
    at = np.arange(start, max(start, end))
    at = at[same[at] | same[at + 1]]
    other = np.where(same[at], rows[at - 1, 1], rows[np.minimum(at + 1, len(rows) - 1), 1])
    return pa.RecordBatch.from_arrays([pa.array(rows[at, 1]), pa.array(rows[at, 2].astype(np.int32)), pa.array(other)],
                                      ["id", "pos", "other"])


def repeated_passages(docs: DataFrame, min_words: int = 50, window: int = 16, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per repeated span: id, ``start_word``, ``end_word``, ``n_words`` and ``other_id``.

    Words are lower-cased runs of letters, digits and non-ASCII characters. ``other_id`` is the
    smallest id among the documents compared with the span's runs (its own for a repeat within
    one document).
    """
    if min_words < window + GROUP_WORDS - 1:
        raise ValueError("min_words must hold a whole window of word groups")
    seed_words = min_words - window + 1
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where(
        "id is not null and text is not null")

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), utf8(batch, "text")):
                runs = Runs(folded_words(text))
                if runs.n >= min_words:
                    at = minimisers(runs, window)
                    at = at[at + seed_words <= runs.n]
                    yield _rows(runs.hashes(at, seed_words), np.full(len(at), key), at)

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, found in zip(batch.column("id").to_pylist(), utf8(batch, "text"), batch.column("found").to_pylist()):
                runs = Runs(folded_words(text))
                starts = np.unique(np.array(found, np.int64)[:, None] - np.arange(window))
                starts = starts[(starts >= 0) & (starts + min_words <= runs.n)]
                yield _rows(runs.hashes(starts, min_words), np.full(len(starts), key), starts)

    seeds = with_equal_neighbour(texts.mapInArrow(suffixes, SUFFIXES))
    found = materialize(seeds.groupBy("id").agg(F.collect_set("pos").alias("found")))
    runs = with_equal_neighbour(texts.join(found, "id").mapInArrow(around, SUFFIXES))

    in_order = Window.partitionBy("id").orderBy("pos")
    apart = F.coalesce(F.col("pos") - F.lag("pos").over(in_order) > min_words, F.lit(True))
    spans = runs.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(in_order))
    spans = spans.groupBy("id", "span").agg(F.min("pos").alias("start_word"), (F.max("pos") + min_words).alias("end_word"),
                                            F.min("other").alias("other_id"))
    return spans.select(F.col("id").alias(id_col), "start_word", "end_word",
                        (F.col("end_word") - F.col("start_word")).alias("n_words"), "other_id")
