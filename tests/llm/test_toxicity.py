"""The toxicity classifier separates made-up insults it was shown, in texts it was not."""

from __future__ import annotations

import numpy as np

from landgate.llm import toxicity


def made_up(n=700):
    """Invented words; a toxic text holds one of a few invented insults, some inflected."""
    rng = np.random.default_rng(5)
    words = np.array([f"{a}{b}{c}" for a in ("ka", "lo", "mi") for b in ("ren", "tas", "vu") for c in ("po", "di", "el", "an")])
    rows = []
    for i in range(n):
        text = list(rng.choice(words, rng.integers(3, 120)))
        toxic = int(i % 3 == 0)
        if toxic:
            insult = rng.choice(["grobnik", "zwurf" + str(rng.choice(words))])
            text[rng.integers(len(text))] = str(insult).capitalize() + "!"
        rows.append((i, " ".join(text), "xy"[i % 2], toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up()
    docs = spark.createDataFrame([(i, t, x, "s") for i, t, x, _ in rows]
                                 + [(9000, None, None, "s"), (9001, "", "x", "s"), (9002, "?!", "q", "s"), (None, "grobnik", None, "s"),
                                    (9003, "kaelpo " * 70_000 + "grobnik", "x", "s")],
                                 "doc_id long, text string, lang string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, _, y in rows if i < 500] + [(501, None), (None, 1), (9999, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    found = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    held = [(found[i].toxic, bool(y), found[i].score) for i, _, _, y in rows if i >= 500]
    assert np.mean([a == b for a, b, _ in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())
    assert not found[9000].toxic and not found[9001].toxic and not found[9002].toxic
    assert found[9003].toxic and found[None].toxic
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if not r.toxic}


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, lang string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_documents(docs, model).count() == 1


def plain_pooled(model, words):
    """Filter responses of a whole text, one window after the other."""
    rows = [model.embed[b].sum(axis=0) for b in toxicity.features(words)] + [np.zeros(toxicity.DIMS)] * 2
    best = [max(sum(rows[at + i] @ weights[i, :, f] for i in range(width)) for at in range(len(words)))
            for width, weights in zip(toxicity.WIDTHS, model.filters) for f in range(toxicity.FILTERS)]
    return np.maximum(np.array(best) + model.bias, 0)


def test_scores_do_not_depend_on_how_long_texts_are_read(monkeypatch):
    rng = np.random.default_rng(1)
    words = [f"word{i}".encode() for i in rng.integers(0, 300, 60)]
    model = toxicity.train([b"word1 word2 word3", b"word4 word5"] * 10, np.array([1, 0] * 10))
    model.embed += rng.normal(0, 1, model.embed.shape).astype(np.float32)
    for n in (1, 2, 7, 8, 9, 60):
        for run in (1, 4, 7, 100):
            monkeypatch.setattr(toxicity, "CHUNK_WORDS", run)
            assert np.allclose(model.pooled(words[:n]), plain_pooled(model, words[:n]), atol=1e-4)


def test_words_are_told_apart_by_their_ends():
    one, other = toxicity.features([b"donaudampfschifffahrt", b"donaudampfschifffahrer"])
    assert (one == other).sum() == len(toxicity.PREFIX_BYTES)
