"""Mixing sources to target weights with Pfair scheduling.

Every source's documents are cut into blocks of about the same amount of text. The blocks
take turns: with weight w, a source's k-th block may not start before slot k / w and is due
by slot (k + 1) / w, and each slot goes to the released block that is due first. At every
slot each source is then less than one block away from its exact share.

Weights are whole parts (3 to 1, say), so the order repeats after as many slots as there
are parts. One such period is scheduled on the driver, and the place of every block of any
corpus follows from it by arithmetic. When a source runs out, the others go on in proportion to
their weights; the guarantee holds anew from that slot. Every document is placed, once.

Defined results for odd input: null sources are one source of their own; null and empty
texts take no room and stay next to their neighbours; a document longer than a block is
placed where it begins and uses up the slots it covers; sources without a weight get part
``default``, and the null source's weight is that of ``None``; repeated rows are each placed; extra columns are kept.
"""

from __future__ import annotations

import heapq
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landgate.session import materialize

# Text per block in bytes; documents per counting bucket; the most parts a period may have.
BLOCK_BYTES = 1 << 18
BUCKET_DOCS = 4_096
MAX_PERIOD = 100_000


def period(parts: dict[str, int]) -> dict[str, list[int]]:
    """The slots each source takes in one period, by earliest deadline first."""
    total = sum(parts.values())
    waiting = [(0, -(-total // p), s, 0) for s, p in parts.items()]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots: dict[str, list[int]] = {s: [] for s in parts}
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, due, source, k = heapq.heappop(waiting)
            heapq.heappush(ready, (due, source, k))
        _, source, k = heapq.heappop(ready)
        slots[source].append(slot)
        if k + 1 < parts[source]:
            heapq.heappush(waiting, ((k + 1) * total // parts[source], -(-(k + 2) * total // parts[source]), source, k + 1))
    return slots


def schedule(blocks: dict[str, int], weights: dict[str, int]) -> list[tuple[str, int, int, int, int, list[int]]]:
    """Phases (source, first block, end block, first slot, period length, slots in the period).

    ``blocks`` counts each source's blocks. A phase ends with the last block of a source.
    """
    left, done = {s: n for s, n in blocks.items() if n}, dict.fromkeys(blocks, 0)
    start, phases = 0, []
    while left:
        shrink = gcd(*(weights[s] for s in left))
        parts = {s: weights[s] // shrink for s in left}
        size = sum(parts.values())
        if size > MAX_PERIOD:
            raise ValueError(f"the weights make a period of {size} slots; use smaller whole numbers")
        slots = period(parts)
        length = min((n - 1) // parts[s] * size + slots[s][(n - 1) % parts[s]] + 1 for s, n in left.items())
        for source in list(left):
            whole, rest = divmod(length, size)
            taken = whole * parts[source] + sum(slot < rest for slot in slots[source])
            phases.append((source, done[source], done[source] + taken, start, size, slots[source]))
            done[source] += taken
            left[source] -= taken
            if not left[source]:
                del left[source]
        start += length
    return phases


def text_weights(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> dict[str | None, int]:
    """Each source's share of all text in thousandths, at least 1: with these weights all sources last to the end."""
    size = F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)).cast("long")
    sizes = {r.source: r.n for r in docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.sum(size).alias("n")).collect()}
    total = max(1, sum(sizes.values()))
    return {source: max(1, round(1_000 * n / total)) for source, n in sizes.items()}


def mix_order(docs: DataFrame, weights: dict[str | None, int] | None = None, default: int = 1, block_bytes: int = BLOCK_BYTES,
              id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``source``, ``block`` within the source and the block's ``slot`` in the mix.

    Documents sorted by ``slot``, then id, are the mixed corpus. Blocks follow a hash of the
    id, so that each holds a random part of its source.
    """
    weights = weights or {}
    if default < 1 or any(w < 1 for w in weights.values()):
        raise ValueError("weights must be whole numbers of at least 1")
    # A null source must not mix with one that is named by the empty string.
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)).cast("long").alias("size")))
    key = F.coalesce(F.concat(F.lit("s"), "source"), F.lit("n"))
    buckets = max(1, rows.count() // BUCKET_DOCS)
    spread = F.xxhash64("id")
    rows = rows.withColumns({"key": key, "bucket": F.pmod(spread, F.lit(buckets)), "spread": spread})
    totals = rows.groupBy("key", "bucket").agg(F.sum("size").alias("total"))
    before = F.sum("total").over(Window.partitionBy("key").orderBy("bucket")) - F.col("total")
    totals = materialize(totals.select("key", "bucket", "total", before.alias("before")))
    sizes = {r.key: r.n for r in totals.groupBy("key").agg(F.sum("total").alias("n")).collect()}
    blocks = {k: max(1, -(-n // block_bytes)) for k, n in sizes.items()}
    parts = {k: weights.get(k[1:] if k[0] == "s" else None, default) for k in blocks}
    phases = docs.sparkSession.createDataFrame(
        schedule(blocks, parts), "key string, first long, end long, start long, period long, slots array<int>")

    inside = F.sum("size").over(Window.partitionBy("key", "bucket").orderBy("spread", "id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    placed = rows.withColumn("inside", inside).join(totals.drop("total"), ["key", "bucket"])
    last = F.create_map([x for k, n in blocks.items() for x in (F.lit(k), F.lit(n - 1))]) if blocks else None
    block = F.floor((F.col("before") + F.col("inside")) / block_bytes)
    placed = placed.withColumn("block", F.least(block, last[F.col("key")]) if blocks else block)
    found = placed.join(F.broadcast(phases), "key").where("block >= first and block < end")
    return found.select(F.col("id").alias(id_col), "source", "block", _slot().alias("slot"))


def _slot() -> Column:
    """The slot of a block: whole periods since the phase began, then its place in the period."""
    number, each = F.col("block") - F.col("first"), F.size("slots")
    return F.col("start") + F.floor(number / each) * F.col("period") + F.get("slots", (number % each).cast("int"))


def mix(docs: DataFrame, weights: dict[str | None, int] | None = None, default: int = 1, block_bytes: int = BLOCK_BYTES,
        id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` sorted into the mixed order; written files hold it in the order of their names and rows.

    Rows without an id come last.
    """
    order = mix_order(docs, weights, default, block_bytes, id_col, source_col, text_col)
    order = order.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_mix_id")).agg(F.min("slot").alias("_mix_slot"))
    joined = docs.join(order, docs[id_col] == order["_mix_id"], "left")
    return joined.orderBy(F.col("_mix_slot").asc_nulls_last(), docs[id_col]).select([docs[c] for c in docs.columns])
