"""Benchmark windows found in documents, against a plain search."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from landgate.llm import decontaminate as d

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain(text, items, size=10):
    fold = lambda t: WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
    words, hit, found = fold(text), set(), set()
    for name, item in items:
        item = fold(item)
        length = min(size, len(item))
        for j in range(len(item) - length + 1 if item else 0):
            for i in range(len(words) - length + 1):
                if words[i:i + length] == item[j:j + length]:
                    hit |= set(range(i, i + length))
                    found.add(name)
    names = sorted(str(x) for x in found if x is not None)
    return len(words), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)


def made_up():
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(60)] + ["Été", "X9", "don't"]
    items = [(i, " ".join(rng.choice(words, n))) for i, n in enumerate([25, 12, 10, 9, 30, 11])]
    items += [(6, None), (7, ""), (8, "?!"), (10, items[0][1]), (0, items[0][1]), (None, items[1][1]), (9, "solo")]
    docs = []
    for i in range(40):
        text = list(rng.choice(words, 80))
        leak = (items[i % 6][1]).upper().split()[: 8 + i % 20]
        docs.append((i, " - ".join(text[:30] + leak + text[30:]), "x"))
    return docs + [(40, None, None), (41, "", "y"), (42, "...", "z"), (43, "So solo.", None), (44, items[2][1], None)], items


def test_leaks_equal_plain_search(spark):
    docs, items = made_up()
    frame = spark.createDataFrame(docs, "doc_id long, text string, hits string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: plain(t, items) for i, t, _ in docs}
    for limit in (1 << 20, 200):
        found = d.find_leaks(frame, bench, max_set_bytes=limit).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in found} == expected


def test_empty_tables(spark):
    docs, items = made_up()
    frame = spark.createDataFrame(docs, "doc_id long, text string, hits string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert d.find_leaks(frame.limit(0), bench).count() == 0
    assert d.find_leaks(frame, bench.limit(0)).where("contaminated").count() == 0


def test_removal_cuts_short_items_and_drops_long_leaks(spark):
    rows = [(1, "Keep this, please: Secret Answer! and this.", "a"), (2, "x " + "a b c d e f g h i j" + " y", "b"),
            (3, "clean text", None), (None, "secret answer", None), (4, None, None),
            (1, "secret answer", "same id"), (1, "Nothing here", "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hit_spans string")
    bench = spark.createDataFrame([(1, "secret answer"), (2, "A B C D E F G H I J")], "item_id long, text string")
    kept = d.remove_leaks(docs, d.find_leaks(docs, bench))
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {
        (1, "Keep this, please: ! and this."), (3, "clean text"), (None, ""), (4, None), (1, ""), (1, "Nothing here")}


def test_cut_spans_keeps_the_rest_byte_for_byte():
    assert d.cut_spans("Été one, TWO three. Four", [1, 3]) == "Été  three. Four"
    assert d.cut_spans("a ba a", [2, 3]) == "a ba "
