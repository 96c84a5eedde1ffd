"""Signatures against a plain reading of their definition; all texts are made up."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from landgate.llm.order_minhash import DRAWS, as_text, likeness, with_signature

LOW = (1 << 24) - 1


def plain_signature(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    seen, elements = Counter(), []
    for i, pair in enumerate(zip(words, [*words[1:], None])):
        h = 42
        for word in pair:
            h = h if word is None else xxhash.xxh64_intdigest(word.encode(), h)
        group, mark = h >> 24, (i << 1 & LOW) | 1
        signed = group - (1 << 40 if group >> 39 else 0)
        nth = seen[group]
        seen[group] += 1
        if nth:
            first = xxhash.xxh64_intdigest(signed.to_bytes(8, "little", signed=True), 42)
            group = xxhash.xxh64_intdigest((nth - 1).to_bytes(4, "little"), first) >> 24
        elements.append((group << 24 | mark, mark))
    drawn = []
    for k in range(DRAWS):
        point = (k << 58) - (1 << 63)
        nearest = sorted((*elements, *elements) if len(elements) == 1 else elements, key=lambda e: (e[0] - point) % (1 << 64))[:2]
        h = 42
        for element, _ in sorted(nearest, key=lambda e: e[1]):
            group = element >> 24
            h = xxhash.xxh64_intdigest((group - (1 << 40 if group >> 39 else 0)).to_bytes(8, "little", signed=True), h)
        h >>= 32
        drawn.append(h - (1 << 32 if h >> 31 else 0))
    return drawn


def test_signatures_equal_their_definition(spark):
    rng = np.random.default_rng(2)
    texts = ["a b", "a b c", "x " * 70, "ä\x0bß 世界\n\nb"]
    texts += [" ".join(f"w{i}" for i in rng.integers(0, rng.integers(2, 400), rng.integers(2, 300))) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r.id: r.signed for r in with_signature(rows, "text", "signed").collect()}
    assert found == {i: plain_signature(t) for i, t in enumerate(texts)}


def test_odd_texts_and_repeated_rows(spark):
    texts = [None, "", " \n\t", "one", "one", "two", "one two", None]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id int, text string, words int")
    signed = [r.signed for r in with_signature(rows, "text", "signed").orderBy("id").collect()]
    assert signed[0] == signed[1] == signed[2] == signed[7] and signed[3] == signed[4]
    assert len(set(map(tuple, signed))) == 4
    assert with_signature(rows.limit(0), "text", "signed").count() == 0


def test_likeness_follows_edits_and_order(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in rng.integers(0, 5_000, 600)]
    parts = [words[i:i + 20] for i in range(0, 600, 20)]
    rng.shuffle(parts)
    few = [w if i % 60 else "new" for i, w in enumerate(words)]
    many = [w if i % 6 else "new" for i, w in enumerate(words)]
    texts = [words, few, many, sum(parts, []), [f"v{i}" for i in range(600)]]
    rows = spark.createDataFrame([(i, " ".join(t), " ".join(words)) for i, t in enumerate(texts)], "id int, text string, first string")
    rows = with_signature(with_signature(rows, "text", "a"), "first", "b")
    same, near, far, moved, other = [r.x for r in rows.orderBy("id").select(likeness(F.col("a"), F.col("b")).alias("x")).collect()]
    assert same == 1 and other == 0
    assert near > far and near > 0.7 > moved
    assert rows.select(as_text(F.col("b"))).first()[0] == "".join(f"{x & 0xFFFFFFFF:08x}" for x in plain_signature(" ".join(words)))


def test_no_python_workers(spark):
    rows = spark.createDataFrame([(1, "a b")], "id int, text string")
    plan = with_signature(rows, "text", "signed")._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
