"""Periodic runs: stretches in which a text says the same words over and over.

A run is a stretch of consecutive words in which words ``period`` places apart are the same, with
the smallest such period, that repeats at least ``min_exponent`` times and that no neighbouring word
extends. All runs of a text are found, however they overlap.

A suffix tree of the words and one of their reversal (both built with Ukkonen's algorithm) tell in
constant time how far two places agree to the right and to the left: the answer is the depth of
two leaves' lowest common ancestor, the lowest point of the Euler tour between them. Every run
repeats a Lyndon word, one that sorts before all its own endings, in the order of the words or in
the opposite one. The longest Lyndon word at each place ends where the next smaller suffix starts,
so there are two candidates a word, and each is extended in both directions.

Inside a run every short window of words occurs again one period away. Stretches without such repeats hold
no run and are left out before the trees are built, which costs most texts a single sort.

Texts are worked on one at a time inside the tasks that read them; nothing is shuffled. Memory grows
with the longest repetitive stretch of one text.

Defined results for odd input: null, empty and blank texts have no runs and an empty collapsed text;
repeated rows and null ids are each answered; only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landgate.llm.text import utf8

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS_DDL = "runs array<struct<start:long,length:long,period:long>>"
MIX = np.int64(0x5851F42D4C957F2D)


class SuffixTree:
    """Where any two suffixes of a word sequence part, and their order.

    ``rank[i]`` is the place of suffix ``i`` among all suffixes; the empty one comes first.
    """

    def __init__(self, words: list[int]):
        text = [*words, -1]
        n = len(text)
        # Node 0 is the root. An edge into a node holds text[start:end]; leaves have no children.
        start, end, link, suffix = [0] * 2 * n, [n] * 2 * n, [0] * 2 * n, [0] * 2 * n
        children: list[dict[int, int] | None] = [None] * 2 * n
        children[0], end[0], made = {}, 0, 1
        node, edge, length, pending = 0, 0, 0, 0
        for i, word in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    edge = i
                kin = children[node]
                below = kin.get(text[edge])
                if below is None:
                    parent = node
                    kin[text[edge]] = made
                else:
                    first = start[below]
                    span = end[below] - first
                    if length >= span:
                        node, edge, length = below, edge + span, length - span
                        continue
                    if text[first + length] == word:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    # The edge is split where the new suffix leaves it.
                    parent = kin[text[edge]] = made
                    start[made], start[below], end[made] = first, first + length, first + length
                    made += 1
                    children[parent] = {text[first + length]: below, word: made}
                start[made], suffix[made] = i, i - pending + 1
                made += 1
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length, edge = length - 1, i - pending + 1

        # The Euler tour, of which only the leaves and the lowest depth between neighbours are kept.
        order, lows, low = [], [], 0
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            if depth < low:
                low = depth
            below = children[node]
            if below is None:
                order.append(suffix[node])
                lows.append(low)
                low = n
            else:
                depth += end[node] - start[node]
                for word in sorted(below, reverse=True):
                    stack.append((below[word], depth))
        self.rank = np.empty(n, np.int64)
        self.rank[order] = np.arange(n)
        self.lowest = [np.array(lows, np.int32)]
        while 2 << len(self.lowest) - 1 <= n:
            last, step = self.lowest[-1], 1 << len(self.lowest) - 1
            self.lowest.append(np.minimum(last[:-step], last[step:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words suffixes ``a`` and ``b`` (never the same one) share from their start."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << k)])
        return found


def next_smaller(values: list[int]) -> np.ndarray:
    """For every place, the next one with a smaller value (the length where there is none)."""
    found, waiting = np.full(len(values), len(values), np.int64), []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            found[waiting.pop()] = i
        waiting.append(i)
    return found


def runs_of(words: list[int], min_words: int, min_exponent: int) -> np.ndarray:
    """(start, length, period) of every run of a sequence, in order."""
    n = len(words)
    ahead, back = SuffixTree(words), SuffixTree(words[::-1])
    rank = ahead.rank[:n]
    found = []
    for order in (rank, -rank):
        ends = next_smaller(order.tolist())
        starts = np.flatnonzero(ends < n)
        ends = ends[starts]
        period = ends - starts
        left = back.common(n - starts, n - ends)
        length = left + period + ahead.common(starts, ends)
        long = (length >= min_words) & (length >= min_exponent * period)
        found.append(np.stack([starts - left, length, period], axis=1)[long])
    return np.unique(np.concatenate(found), axis=0)


def repetitive_stretches(words: list[bytes], window: int) -> list[tuple[int, int]]:
    """Stretches of words whose every ``window`` neighbours occur again nearby.

    Nearby means within a third of the stretch, as the copies in a run are.
    """
    n = len(words) - window + 1
    if n < 2:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    mixed = hashes[:n].copy()
    for i in range(1, window):
        mixed = mixed * MIX + hashes[i:n + i]
    order = np.argsort(mixed, kind="stable")
    ranked = mixed[order]
    copies = np.flatnonzero(ranked[1:] == ranked[:-1])
    if not len(copies):
        return []
    first, second = order[copies], order[copies + 1]
    away = np.full(n, n)
    away[second] = second - first
    away[first] = np.minimum(away[first], second - first)
    inside, before = away < n, -1
    while (left := np.count_nonzero(inside)) != before:
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2)
        sizes = edges[:, 1] - edges[:, 0]
        inside[inside] = 3 * away[inside] <= np.repeat(sizes, sizes) + window - 1
        before = left
    return [(int(low), int(high) + window - 1) for low, high in edges]


def text_runs(words: list[bytes], min_words: int, min_exponent: int) -> np.ndarray:
    """(start, length, period) of every run of a text, by start and period."""
    found = [np.zeros((0, 3), np.int64)]
    # A run is so much longer than its period that all its windows of this size have a copy in it.
    for low, high in repetitive_stretches(words, min_words // 3 + 1):
        if high - low >= min_words:
            numbers: dict[bytes, int] = {}
            part = runs_of([numbers.setdefault(w, len(numbers)) for w in words[low:high]], min_words, min_exponent)
            found.append(part + [low, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, min_words: int = 24, min_exponent: int = 3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: its id, its ``runs`` (start word, length and period) and the ``collapsed`` text.

    Words are parted by ASCII white space. ``collapsed`` keeps one period of every run: a word is
    dropped if it lies in some run behind that run's first ``period`` words.
    """
    if min_exponent < 3 or min_words < min_exponent:
        raise ValueError("runs must repeat three times at least")
    id_type = docs.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, kept = [], []
            for text in utf8(batch, "text"):
                words = text.split() if text else []
                runs = text_runs(words, min_words, min_exponent)
                if len(runs):
                    keep = np.ones(len(words), bool)
                    for start, length, period in runs.tolist():
                        keep[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs.tolist()])
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found, pa.list_(RUN)), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(find, f"id {id_type}, {RUNS_DDL}, collapsed string").withColumnRenamed("id", id_col)


def strongest(runs: Column) -> Column:
    """The run that repeats most often for its period; of equal ones the first, then the shortest period."""
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    return F.aggregate(runs, none, lambda best, run: F.when(more(best, run), run).otherwise(best))
