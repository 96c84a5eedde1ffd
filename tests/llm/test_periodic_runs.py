"""Periodic runs against a search over all starts and periods; all texts are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from landgate.llm.periodic_runs import SuffixTree, periodic_runs, runs_of, strongest


def plain_runs(words, min_words, min_exponent):
    """Every maximal stretch of every period, smallest period first."""
    found = {}
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, min_exponent * period):
                found.setdefault((start, length), period)
            start = end + 1
    # A stretch that a shorter period covers has that one as its smallest.
    return sorted((s, n, p) for (s, n), p in found.items()
                  if not any(q < p and t <= s and s + n <= t + m for (t, m), q in found.items()))


def split(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


@pytest.mark.parametrize("seed", range(4))
def test_suffix_tree_orders_and_compares_suffixes(seed):
    rng = np.random.default_rng(seed)
    for _ in range(60):
        words = rng.integers(0, rng.integers(1, 4), rng.integers(1, 40)).tolist()
        tree, n = SuffixTree(words), len(words)
        assert np.argsort(tree.rank).tolist() == sorted(range(n + 1), key=lambda i: words[i:])
        pairs = [(i, j) for i in range(n + 1) for j in range(n + 1) if i != j]
        shared = [next((k for k in range(n) if words[i + k:i + k + 1] != words[j + k:j + k + 1] or max(i, j) + k >= n), n)
                  for i, j in pairs]
        assert tree.common(*np.array(pairs).T).tolist() == shared


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_plain_search(seed):
    rng = np.random.default_rng(100 + seed)
    for _ in range(150):
        words = rng.integers(0, 3, rng.integers(0, 12)).tolist()
        for _ in range(rng.integers(1, 4)):
            block = rng.integers(0, 3, rng.integers(1, 7)).tolist()
            words += block * int(rng.integers(1, 6)) + block[:int(rng.integers(0, 7))]
        assert [tuple(r) for r in runs_of(words, 6, 3).tolist()] == plain_runs(words, 6, 3)


def made_up_texts():
    rng = np.random.default_rng(5)
    texts = [None, "", " \n\t", "one", "x " * 23, "x " * 24, "x\x0b" * 30, "a b c d e f g h i " * 2 + "a b c d e f",
             "a b c d e f g h " * 3, "a\x0cb\x1c  c " * 20, "Zug um Zug. " * 9 + "Ende", "ä ß 世界 " * 12]
    for _ in range(80):
        words = []
        for _ in range(rng.integers(1, 5)):
            block = [f"w{i}" for i in rng.integers(0, 30, rng.integers(1, 15))]
            words += list(block) * int(rng.integers(1, 7)) + block[:int(rng.integers(0, 15))]
        texts.append("".join(w + str(rng.choice([" ", "\n", "  "])) for w in words))
    return texts


def test_texts_equal_plain_search(spark):
    texts = made_up_texts()
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "y " * 30, None, None), (3, "one", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, runs int")
    found = periodic_runs(docs).withColumn("best", strongest(F.col("runs"))).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    n_runs = 0
    for i, text in [*enumerate(texts), (None, "y " * 30)]:
        words, want = split(text), plain_runs(split(text), 24, 3)
        assert [tuple(r) for r in by_id[i].runs] == want
        gone = {j for s, n, p in want for j in range(s + p, s + n)}
        assert by_id[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in gone)
        best = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2])) if want else None
        assert (by_id[i].best and tuple(by_id[i].best)) == best
        n_runs += len(want)
    assert n_runs > 50


def test_empty_table_and_weak_limits(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs(docs).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(docs, min_exponent=2)
