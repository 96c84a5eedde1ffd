"""SimHash fingerprints, vantage-point shards and components against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from landgate.llm import simhash
from landgate.llm.components import connected_components

DOCS = "doc_id long, text string, fp string"


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
             .replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps, bits=3):
    """The smallest reachable id of each row by repeated comparison of all pairs."""
    label = dict.fromkeys(fps)
    for start in sorted(fps):
        if label[start] is None:
            queue = [start]
            label[start] = start
            while queue:
                a = queue.pop()
                for b in fps:
                    if label[b] is None and (fps[a] ^ fps[b]).bit_count() <= bits:
                        label[b] = start
                        queue.append(b)
    return label


def made_up_texts():
    rng = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(400)])
    base = [list(rng.choice(words, 300)) for _ in range(12)]
    texts = [None, "", " \t", "One", "one", "one two", "Ärger ÄRGER x", "a b c a b c a b c"]
    for b in base:
        texts += [" ".join(b), " ".join(b).upper()]
        for _ in range(6):
            b = list(b)
            b[rng.integers(len(b))] = "changed"
            texts.append("\n".join(b))
    return texts


def test_groups_equal_comparison_of_all_pairs(spark):
    texts = made_up_texts()
    rows = [(5 * i % 1009, t, "clash") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    fps = {i: plain_fingerprint(t) for i, t, _ in rows}
    expected = plain_groups(fps)
    assert len(set(expected.values())) < len(rows)
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {
        i: (f"{fps[i]:016x}", expected[i]) for i in fps}


def test_odd_rows(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (None, "a b c d", "x"), (2, None, None), (3, "", None)]
    docs = spark.createDataFrame(rows, DOCS)
    out = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert out == [(1, 1), (1, 1), (2, 2), (3, 2), (None, 1)]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 1, 2]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_an_id_with_two_texts_loses_neither(spark):
    a, b = "one two three four", "five six seven eight"
    docs = spark.createDataFrame([(5, a, "x"), (9, a, "x"), (3, b, "x"), (5, b, "x"), (None, "nine ten", "x")], DOCS)
    kept = simhash.drop_near_duplicates(docs).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(5, a), (3, b), (None, "nine ten")} and len(kept) == 3


@pytest.mark.parametrize("blocks, depth", [(None, 14), (None, 0), (1, 14), (2, 1), (4, 14), (5, 14)])
def test_every_linked_pair_meets_in_a_shard(spark, monkeypatch, blocks, depth):
    """With few blocks the shards overlap at their boundaries; with more than the bits they need not.

    Shared trees of little depth leave the splitting to the tasks.
    """
    monkeypatch.setattr(simhash, "SHARD_ROWS", 16)
    monkeypatch.setattr(simhash, "SHARED_DEPTH", depth)
    rng = np.random.default_rng(blocks or 9)
    codes = set(rng.integers(-2**63, 2**63, 150).tolist())
    for code in list(codes):
        for _ in range(2):
            for bit in rng.choice(63, rng.integers(1, 5), replace=False):
                code ^= 1 << int(bit)
            codes.add(code)
    links = simhash.near_links(spark.createDataFrame([(c,) for c in codes], "fp long"), 3, blocks)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    mask = (1 << 64) - 1
    expected = plain_groups({c: c & mask for c in codes})
    assert {c: roots.get(c, c) for c in codes} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, 100 + i) for i in range(1, 50)]
    odd = [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain + star + odd, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(1, 61), 0) | dict.fromkeys(range(101, 150), 100) | {201: 200}


def test_long_text_equals_short_arithmetic():
    text = " ".join(f"x{i % 977}" for i in range(150_000))
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)
