"""SimHash near-duplicates: fingerprints searched with vantage-point trees.

Every text becomes a 64-bit fingerprint; two texts are linked when at most ``max_bits``
bits differ. The search never compares all pairs. The bits are cut into blocks, and two
fingerprints that differ in few bits differ in at most ``max_bits // blocks`` bits of
one block. For each block a vantage-point tree splits the fingerprints by their Hamming
distance, within the block, to chosen points. By the triangle inequality a pair can
only be parted where its distance lies that close to a node's threshold, so fingerprints
at such a boundary also visit the neighbouring shard, and every linked pair meets in a
shard. By default the blocks are so wide that linked pairs may differ in one bit of a block
(two blocks for three bits). With more blocks than ``max_bits`` a linked pair agrees in some
choice of ``blocks - max_bits`` blocks; there the margin is zero and nothing is copied.
A shard that is still large is split once more by a tree of its own, inside its task.

Defined results for odd input: null, empty and blank texts have fingerprint zero and are
linked like any other; repeated rows are each returned; documents without an id take part
and are returned with a null id; only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from landgate.llm.components import connected_components
from landgate.llm.text import text_key, utf8
from landgate.session import materialize

SEED = 42
# Fingerprints that one shard should hold, those drawn to place the vantage points, and the
# depth of the trees that all tasks share. They only balance the work: any tree finds the same links.
SHARD_ROWS = 512
SAMPLE_ROWS = 1 << 16
SHARED_DEPTH = 14


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles: a bit is set when most shingle hashes have it."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 65_536):
        ones += np.unpackbits(hashes[i:i + 65_536].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_key, fp): each document's fingerprint as a signed 64-bit integer, and a hash that tells texts apart."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t, shingle_words) for t in utf8(batch, "text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), pa.array(fps.view(np.int64))],
                                             ["id", "text_key", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_key(docs[text_col]).alias("text_key"),
                       F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(compute, "id long, text_key long, fp long")


class VantageTree:
    """A vantage-point tree over some bits of 64-bit codes, built from a sample."""

    def __init__(self, sample: np.ndarray, mask: int, margin: int, depth: int, seed: int):
        self.mask, self.margin, self.depth = np.uint64(mask), margin, depth
        self.points = np.zeros(1 << depth, np.uint64)
        self.limits = np.full(1 << depth, 64, np.int64)
        rng = np.random.default_rng(seed)
        members = {1: sample}
        for node in range(1, 1 << depth):
            own = members.pop(node)
            if len(own):
                self.points[node] = own[rng.integers(len(own))]
                distance = self.distance(own, self.points[node])
                self.limits[node] = self._limit(distance)
                near = distance <= self.limits[node]
                members[2 * node], members[2 * node + 1] = own[near], own[~near]
            else:
                members[2 * node] = members[2 * node + 1] = own

    @staticmethod
    def _limit(distance: np.ndarray) -> int:
        """The threshold that halves the sample most evenly."""
        below = np.cumsum(np.bincount(distance))
        return int(np.argmin(np.abs(2 * below - len(distance))))

    def distance(self, codes: np.ndarray, points) -> np.ndarray:
        return np.bitwise_count((codes ^ points) & self.mask).astype(np.int64)

    def shards(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every shard that a code belongs to or, at a boundary, visits."""
        rows, nodes = np.arange(len(codes)), np.ones(len(codes), np.int64)
        for _ in range(self.depth):
            distance, limit = self.distance(codes[rows], self.points[nodes]), self.limits[nodes]
            far = distance > limit
            visits = far & (distance <= limit + self.margin)
            rows = np.concatenate([rows, rows[visits]])
            nodes = np.concatenate([2 * nodes + far, 2 * nodes[visits]])
        return rows, nodes


def spanning_links(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all codes within ``max_bits`` of each other, without listing every pair.

    Each code taken from the queue claims its near neighbours among the codes not yet
    claimed, so a group of n codes yields n - 1 links.
    """
    left, right, rest = [], [], codes
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            code = queue.pop()
            near = np.bitwise_count(rest ^ code) <= max_bits
            if near.any():
                found = rest[near]
                left.append(np.full(len(found), code))
                right.append(found)
                queue.extend(found)
                rest = rest[~near]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def shard_links(codes: np.ndarray, max_bits: int, mask: int, margin: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within one shard; a large one is first split by a tree over its own codes."""
    if len(codes) <= 8 * SHARD_ROWS:
        return spanning_links(codes, max_bits)
    tree = VantageTree(codes, mask, margin, (len(codes) // SHARD_ROWS).bit_length(), seed=len(codes))
    picked, leaves = tree.shards(codes)
    order = np.argsort(leaves, kind="stable")
    cuts = np.flatnonzero(np.diff(leaves[order])) + 1
    found = [spanning_links(part, max_bits) for part in np.split(codes[picked[order]], cuts)]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def near_links(codes: DataFrame, max_bits: int = 3, blocks: int | None = None) -> DataFrame:
    """(a, b): links between distinct fingerprints that connect all within ``max_bits`` bits.

    ``codes`` has one column ``fp`` without repeats.
    """
    rows = codes.count()
    blocks = blocks or max(1, (max_bits + 1) // 2)
    margin = max_bits // blocks
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, max(1, blocks - max_bits))]
    depth = min((rows // SHARD_ROWS).bit_length(), SHARED_DEPTH)
    drawn = codes.sample(min(1.0, SAMPLE_ROWS / max(1, rows)), seed=1).limit(2 * SAMPLE_ROWS).toPandas()["fp"]
    sample = drawn.to_numpy(np.int64).view(np.uint64)
    trees = codes.sparkSession.sparkContext.broadcast(
        [VantageTree(sample, mask, margin, depth, seed) for seed, mask in enumerate(masks)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column("fp").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for number, tree in enumerate(trees.value):
                picked, leaves = tree.shards(fps)
                shard = leaves * len(trees.value) + number
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(fps[picked].view(np.int64))], ["shard", "fp"])

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        mask = masks[int(shard["shard"].iloc[0]) % len(masks)]
        a, b = shard_links(shard["fp"].to_numpy(np.int64).view(np.uint64), max_bits, mask, margin)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return codes.mapInArrow(place, "shard long, fp long").groupBy("shard").applyInPandas(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component id is the smallest document id that can be reached over links of at
    most ``max_bits`` differing bits, the document's own included.
    """
    return _grouped(docs, shingle_words, max_bits, id_col, text_col).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """``fingerprints`` with ``first``, the first document of each one's group: smallest id, then text key."""
    rows = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")
    codes = materialize(rows.groupBy("fp").agg(F.min(place).alias("own_first")))
    roots = connected_components(materialize(near_links(codes.select("fp"), max_bits))).withColumnRenamed("node", "fp")
    grouped = codes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    first = grouped.groupBy("root").agg(F.min("own_first").alias("first"))
    return rows.join(materialize(grouped.join(first, "root").select("fp", "first")), "fp")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    A document is an id with a text: an id that carries two texts is judged for each, and rows
    that repeat both stay or go together. A document without an id stays only if its group has none with one.
    """
    groups = _grouped(docs, shingle_words, max_bits, id_col, text_col)
    first = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_key") == F.col("first.text_key"))
    surplus = materialize(groups.where(~first).select("id", "text_key").distinct())
    same = docs[id_col].cast("long").eqNullSafe(surplus["id"]) & (text_key(docs[text_col]) == surplus["text_key"])
    return docs.join(surplus, same, "left_anti")
