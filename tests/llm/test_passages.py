"""Repeated passages against a search of every run of words."""

from __future__ import annotations

import re

import numpy as np
import pytest

from landgate.llm import passages


def plain(rows, size):
    """Per document the maximal spans of words that lie in a run found at two or more places."""
    fold = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").lower())
    places = {}
    for i, text in {i: t for i, t, _ in rows if i is not None}.items():
        words = fold(text)
        for p in range(len(words) - size + 1):
            places.setdefault(tuple(words[p:p + size]), []).append((i, p))
    starts = {}
    for found in places.values():
        if len(found) > 1:
            for i, p in found:
                starts.setdefault(i, []).append(p)
    spans = set()
    for i, ps in starts.items():
        ps.sort()
        low = ps[0]
        for a, b in zip(ps, [*ps[1:], None]):
            if b is None or b - a > size:
                spans.add((i, low, a + size))
                low = b
    return spans


def made_up(seed, many=30):
    """Invented texts: shared passages of 20 to 60 words, copies, a repetitive text and one very common passage."""
    rng = np.random.default_rng(seed)
    words = np.array([f"w{i}" for i in range(500)])
    shared = [list(rng.choice(words, n)) for n in (20, 23, 24, 25, 30, 60)]
    rows = []
    for i in range(many):
        text = list(rng.choice(words, rng.integers(0, 150)))
        for part in rng.choice(len(shared), rng.integers(0, 3), replace=False):
            at = rng.integers(len(text) + 1)
            cut = rng.integers(0, 6)
            text[at:at] = shared[part][cut:]
        rows.append((3 * i, " ".join(text), "x"))
    rows += [(1, rows[0][1], None), (4, rows[1][1].upper(), None), (7, "for " * 200, None), (10, None, None), (13, "", None)]
    rows += [(100 + i, " ".join([f"a{i}", *shared[5], f"b{i}"]), "x") for i in range(40)]
    return rows + [rows[2], (None, rows[2][1], "x")]


@pytest.mark.parametrize("seed", [0, 1])
def test_spans_equal_plain_search(spark, seed):
    rows = made_up(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string, pos string")
    found = passages.repeated_passages(docs, min_words=24, window=8).collect()
    assert {(r.doc_id, r.start_word, r.end_word) for r in found} == plain(rows, 24)
    assert len(found) == len({(r.doc_id, r.start_word) for r in found})
    assert all(r.n_words == r.end_word - r.start_word and r.other_id is not None for r in found)


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "a b c", "x")], "doc_id long, text string, id string")
    assert passages.repeated_passages(docs).count() == 0
    assert passages.repeated_passages(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        passages.repeated_passages(docs, min_words=10)


def test_neighbours_across_task_borders(spark):
    rng = np.random.default_rng(2)
    rows = [(int(k), i, 0) for i, k in enumerate(rng.integers(0, 60, 80))] + [(1000, 500 + i, i) for i in range(300)]
    rows += rows[:5]
    frame = spark.createDataFrame(rows, "key long, id long, pos int").repartition(7)
    keys = [k for k, _, _ in set(rows)]
    expected = {(i, p) for k, i, p in rows if keys.count(k) > 1}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = [(r.id, r.pos) for r in passages.with_equal_neighbour(frame).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(found) == len(set(found)) and set(found) == expected
