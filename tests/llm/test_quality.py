"""Quality measures against plain Python, and cutoffs against exact binomial sums."""

from __future__ import annotations

import os
import re
from fractions import Fraction
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from landgate.llm import quality


def plain(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    hit = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit))


def made_up():
    rng = np.random.default_rng(0)
    texts = [None, "", " \n\t", "one", "a b c d e f g h", "a b c d e f g h i " * 3, "x " * 40, "#a *b\n#a *b\n\n \n#a *b", "é ü 世界\x0bz\r\n"]
    for _ in range(40):
        words = list(rng.choice([f"w{i}" for i in range(30)], rng.integers(10, 60)))
        at, to = rng.integers(0, len(words), 2)
        words[to:to] = words[at:at + int(rng.integers(6, 14))]
        texts.append("".join(w + str(rng.choice([" ", "\n", "  ", "\t"])) for w in words))
    return texts


def test_measures_equal_plain_python(spark):
    texts = made_up()
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, words string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = {r.doc_id: tuple(r[c] for c in columns) for r in quality.measure(docs).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("n,k,p", [(1, 0, 0.01), (50, 3, 0.1), (400, 1, 0.0025), (3000, 5, 0.0025), (20, 19, 0.5)])
def test_binomial_sum_is_exact(spark, n, k, p):
    found = spark.range(1).select(quality.at_most(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
    q = Fraction(p)
    assert found == pytest.approx(float(sum(comb(n, j) * q**j * (1 - q) ** (n - j) for j in range(k + 1))), rel=1e-9)


def test_cutoffs_keep_good_documents_and_reject_bad_ones(spark):
    good = " ".join(f"w{i}" for i in range(60))
    bad = " ".join(f"w{i}###" for i in range(60))
    rows = [(i, good, "aa") for i in range(6_000)] + [(6_000 + i, bad, "aa") for i in range(50)]
    rows += [(7_000, bad, "rare"), (7_001, bad, None), (7_002, None, "aa"), (7_003, good + " " + good, "aa"), (7_002, None, "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 6_000)) for i in range(6_050)] + [(7_001, None), (None, 1), (3, 1)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.risk_controlled(docs, labels).collect()}
    assert all(kept[i] for i in range(6_000)) and not any(kept[6_000 + i] for i in range(50))
    assert kept[7_000] and kept[7_001] and not kept[7_002] and not kept[7_003]
    assert quality.risk_controlled(docs.limit(0), labels.limit(0)).count() == 0


def test_ladders_are_left_at_the_first_cutoff_that_fails(spark):
    # Of 2,000 good documents, 20 have many symbols, which the limit allows, and 300 have some.
    shares = [0.4] * 20 + [0.1] * 300 + [0.0] * 1_680
    good = spark.createDataFrame([("aa", int(1_000 * s), 1_000, 0, 100, 0, 10) for s in shares],
                                 "stratum string, n_symbols int, word_chars int, n_repeat_words int, n_words int, n_dup_lines int, n_lines int")
    found = {r.rule: (r.cutoff, r.n_rejected) for r in quality.choose_cutoffs(good, max_false=0.06).collect()}
    assert found == {"symbol_share": (0.12, 20), "repeat_share": (0.05, 0), "dup_line_share": (0.1, 0)}


def test_labelled_documents_prove_some_cutoff(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(tables, f"{t}.parquet")) for t in ("documents", "labels"))
    good = docs.join(labels.where("quality = 1").select("doc_id"), "doc_id")
    found = quality.choose_cutoffs(quality.measure(good)).collect()
    assert found and all(r.n_rejected < 0.02 * r.n_good for r in found)


def test_main_path_runs_no_python(spark):
    docs = spark.createDataFrame([(1, "a b", "aa")], "doc_id long, text string, lang string")
    plan = quality.measure(docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
