"""The mixed order keeps every source within one block of its exact share."""

from __future__ import annotations

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from landgate.llm import jobs, mixing


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.sampled_from("abcdef"), st.tuples(st.integers(0, 40), st.integers(1, 9)), min_size=1))
def test_schedule_stays_within_one_block(sources):
    blocks, weights = {s: n for s, (n, _) in sources.items()}, {s: w for s, (_, w) in sources.items()}
    phases = mixing.schedule(blocks, weights)
    taken = {}
    for source, first, end, start, size, slots in phases:
        for block in range(first, end):
            turn, place = divmod(block - first, len(slots))
            taken[start + turn * size + slots[place]] = (source, block)
    order = [taken[slot] for slot in range(sum(blocks.values()))]
    assert len(taken) == len(order)
    for source, n in blocks.items():
        assert [b for s, b in order if s == source] == list(range(n))
    for start in {p[3] for p in phases}:
        active = {p[0]: weights[p[0]] for p in phases if p[3] == start}
        stop = min([p[3] for p in phases if p[3] > start], default=len(order))
        for slot in range(start, stop):
            for source, weight in active.items():
                share = Fraction(weight * (slot + 1 - start), sum(active.values()))
                count = sum(s == source for s, _ in order[start:slot + 1])
                assert abs(count - share) < 1


def made_up(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else None, "x" * (i % 50), i) for i in range(600)]
    rows += [(600, "", None, 0), (601, "long", "y" * 5_000, 0), (602, "a", "", 0), (602, "a", "", 0)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, slot long")


def test_every_document_is_placed_once_and_blocks_follow_the_schedule(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_DOCS", 50)
    docs = made_up(spark)
    found = mixing.mix_order(docs, {"a": 3, "b": 1}, block_bytes=200).collect()
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in docs.collect())
    slots = {}
    for r in found:
        assert slots.setdefault(r.slot, (r.source, r.block)) == (r.source, r.block)
    sizes = {r.doc_id: len(r.text or "") for r in docs.collect()}
    filled = {}
    for r in found:
        filled[r.slot] = filled.get(r.slot, 0) + sizes[r.doc_id]
    assert max(v for k, v in filled.items() if slots[k][0] != "long") < 200 + 50


def test_written_order_is_the_mix(spark, tmp_path):
    docs = made_up(spark).dropDuplicates(["doc_id"])
    mixing.mix(docs, block_bytes=200).write.parquet(str(tmp_path / "m"))
    written = spark.read.parquet(str(tmp_path / "m"))
    assert sorted(written.columns) == sorted(docs.columns)
    rows = written.selectExpr("doc_id", "_metadata.file_name f", "_metadata.row_index r").orderBy("f", "r").collect()
    slot = {r.doc_id: r.slot for r in mixing.mix_order(docs, block_bytes=200).collect()}
    assert [r.doc_id for r in rows] == sorted(slot, key=lambda i: (slot[i], i))


def test_a_large_source_does_not_fill_the_end_of_the_mix(spark, tmp_path):
    names = ["big"] * 12 + ["a", "b", None] * 4
    docs = spark.createDataFrame([(i, s, "x" * mixing.BLOCK_BYTES) for i, s in enumerate(names)], "doc_id long, source string, text string")
    assert mixing.text_weights(docs) == {"big": 500, "a": 167, "b": 167, None: 167}
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    staged = [r.source for r in corpus_pipeline.mixed(spark, docs, str(tmp_path)).select("source").collect()]
    placed = [r.source for r in jobs.mixed_order(spark, str(tmp_path)).orderBy("slot", "doc_id").collect()]
    for order in (staged, placed):
        assert len(order) == len(names) and all(4 <= order[i:i + 12].count("big") <= 8 for i in (0, 12))


def test_odd_input(spark):
    assert mixing.mix_order(made_up(spark).limit(0)).count() == 0
    assert mixing.mix(made_up(spark).limit(0)).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_order(made_up(spark), {"a": 0})
