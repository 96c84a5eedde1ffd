"""Language filters on invented languages, and the filter's no-false-negative promise."""

from __future__ import annotations

import numpy as np

from landgate.llm import language

SYLLABLES = {"aa": ["ka", "lo", "mi", "ren", "tas"], "bb": ["sch", "ein", "ung", "ach", "te"], "cc": ["ció", "ña", "ll", "os", "ue"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = np.random.default_rng(0)
    rows = [(i, text(rng, lang, int(rng.integers(5, 80))), lang) for i in range(300) for lang in [["aa", "bb", "cc"][i % 3]]]
    known = language.fit(spark.createDataFrame(rows[:200] + [(900, "x", None), (901, None, "aa")], "doc_id long, text string, lang string"))
    odd = [(500, None, "aa"), (501, "", "aa"), (502, "123 !?", "bb"), (None, text(rng, "bb", 20), None), (503, text(rng, "cc", 150_000), None)]
    docs = spark.createDataFrame(rows[200:] + odd, "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language.identify(docs, known).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[200:]]) > 0.98
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (500, 501, 502, None, 503)] == ["und", "und", "und", "bb", "cc"]


def test_no_labelled_text(spark):
    docs = spark.createDataFrame([(1, "word", None)], "doc_id long, text string, lang string")
    assert language.identify(docs, language.fit(docs)).first().lang_pred == "und"


def test_filter_returns_every_language_of_a_gram():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 2**40, 5_000).astype(np.uint64)
    masks = rng.integers(1, 8, 5_000).astype(np.uint64)
    known = language.build_filter(codes, masks, ["a", "b", "c"])
    assert np.all(language.languages_with(known, codes) & masks == masks)
    others = language.languages_with(known, rng.integers(2**41, 2**42, 100_000).astype(np.uint64))
    for i in range(3):
        assert abs(np.mean(others >> np.uint64(i) & np.uint64(1)) - known["chance"][i]) < 0.01
