"""Toxicity scores from a small convolutional text classifier.

Words are looked up in hashed embeddings: one for the whole word and one for each of some
prefixes, so inflected forms share what is learnt. Filters of several widths slide over
the words, the strongest response of each filter anywhere in the text is kept (max
pooling), and a logistic unit turns these into a score. The model is trained with plain
numpy on a bounded sample of labelled documents; scoring reads every whole text.

The score uses the text alone. A held-back part of the sample calibrates it, so that the
general threshold is ``CUT``, and gives each language with enough examples a threshold of
its own, which only the verdict uses.

Defined results for odd input: null, empty and wordless texts get the lowest score the
model gives; a missing or unknown language uses the general threshold; repeated rows are
each scored; only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from landgate.llm.text import folded_words, utf8

# Labelled documents used to fit the model, per class, and the words of one document
# that a training step may hold; longer documents are left out of the fit.
SAMPLE_DOCS = 3_000
SAMPLE_WORDS = 20_000
CUT = 0.3

BUCKETS, DIMS, FILTERS, WIDTHS = 1 << 17, 8, 6, (1, 2, 3)
PREFIX_BYTES = (4, 5, 6, 7)
LOOKUPS = len(PREFIX_BYTES) + 1
CHUNK_WORDS = 1 << 16


def features(words: list[bytes]) -> np.ndarray:
    """(words, lookups) embedding buckets from each word's first bytes and from the whole word."""
    head = np.array(words, "S8").view("<u8")
    parts = [head & np.uint64((1 << 8 * size) - 1) for size in PREFIX_BYTES]
    parts.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
    out = np.empty((len(words), LOOKUPS), np.int64)
    for i, part in enumerate(parts):
        mixed = (part + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15)
        out[:, i] = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - 17)
    return out


@dataclass
class ToxicityModel:
    embed: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    offset: float = 0.0
    scale: float = 1.0
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def responses(self, buckets: np.ndarray, starts: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response, and where it stands, over a run of words.

        With ``starts``, only windows that begin at one of the first so many words count.
        """
        vectors = np.zeros((len(buckets) + max(WIDTHS) - 1, DIMS), np.float32)
        for column in buckets.T:
            vectors[:len(buckets)] += self.embed[column]
        best, where = [], []
        for width, weights in zip(WIDTHS, self.filters):
            total = sum(vectors[i:i + len(buckets)] @ weights[i] for i in range(width))[:starts]
            at = total.argmax(axis=0)
            where.append(at)
            best.append(total[at, np.arange(FILTERS)])
        return np.concatenate(best), np.concatenate(where)

    def pooled(self, words: list[bytes]) -> np.ndarray:
        """Max-pooled responses of a whole text, read in overlapping runs of bounded length."""
        best = np.zeros(FILTERS * len(WIDTHS), np.float32)
        for start in range(0, len(words), CHUNK_WORDS):
            run, _ = self.responses(features(words[start:start + CHUNK_WORDS + max(WIDTHS) - 1]), CHUNK_WORDS)
            best = np.maximum(best, run + self.bias)
        return best

    def score(self, text: bytes | None) -> float:
        raw = float(self.pooled(folded_words(text)) @ self.out) + self.offset
        return float(1 / (1 + np.exp(-np.clip(self.scale * raw + self.shift, -30, 30))))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 3, rate: float = 0.05, seed: int = 0) -> ToxicityModel:
    """Fit the network by stochastic gradient steps, one document at a time.

    The first embedding dimension starts as the log-odds with which a bucket appears in
    toxic documents, so that training begins from informative words.
    """
    rng = np.random.default_rng(seed)
    docs = [features(folded_words(t)) if folded_words(t) else np.zeros((0, LOOKUPS), np.int64) for t in texts]
    counts = np.zeros((2, BUCKETS), np.float32)
    for doc, label in zip(docs, labels):
        counts[int(label), np.unique(doc)] += 1
    share = (counts[1].sum() + 1) / (counts[0].sum() + 1)
    odds = np.log((counts[1] + share) / (share * (counts[0] + 1)))
    seen = counts.sum(axis=0)
    embed = rng.normal(0, 0.02, (BUCKETS, DIMS)).astype(np.float32)
    embed[:, 0] = np.clip(odds * seen / (seen + 8), -1, 3) / LOOKUPS
    filters = [rng.normal(0, 0.1, (w, DIMS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for weights in filters:
        weights[0, 0] += 1
    total = FILTERS * len(WIDTHS)
    model = ToxicityModel(embed, filters, np.zeros(total, np.float32), np.full(total, 2 / total, np.float32), -2.0)
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            _step(model, docs[i], float(labels[i]), rate)
        rate /= 2
    return model


def _step(model: ToxicityModel, doc: np.ndarray, label: float, rate: float) -> None:
    if not len(doc):
        return
    best, where = model.responses(doc)
    hidden = np.maximum(best + model.bias, 0)
    error = 1 / (1 + np.exp(-np.clip(hidden @ model.out + model.offset, -30, 30))) - label
    if abs(error) < 1e-3:
        return
    pull = rate * error * model.out * (best + model.bias > 0)
    model.out -= rate * error * hidden / (1 + np.abs(hidden))
    model.offset -= rate * error
    model.bias -= pull
    for block, (width, weights) in enumerate(zip(WIDTHS, model.filters)):
        for f in range(FILTERS):
            step, at = pull[block * FILTERS + f], where[block * FILTERS + f]
            if step:
                for i in range(min(width, len(doc) - at)):
                    rows = doc[at + i]
                    vector = model.embed[rows].sum(axis=0)
                    model.embed[rows] -= step * weights[i, :, f]
                    weights[i, :, f] -= step * vector


def best_cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the fewest errors, in the middle of the widest gap that has so few."""
    order = np.argsort(scores)
    scores, labels = scores[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(labels)]) + np.concatenate([np.cumsum(1 - labels[::-1])[::-1], [0]])
    edges = np.concatenate([[scores[0] - 1], scores, [scores[-1] + 1]])
    gaps = np.where(errors == errors.min(), np.diff(edges), -1)
    at = int(gaps.argmax())
    return float(edges[at] + edges[at + 1]) / 2


def calibrate(model: ToxicityModel, texts: list[bytes], labels: np.ndarray, langs: list[str | None],
              least: int = 20) -> None:
    """Place the general threshold at ``CUT`` and learn thresholds for languages with enough examples."""
    raw = np.array([float(model.pooled(folded_words(t)) @ model.out) + model.offset for t in texts])
    if len(raw) == 0 or labels.min() == labels.max():
        return
    cut = best_cut(raw, labels)
    gap = np.median(raw[labels == 1]) - np.median(raw[labels == 0])
    model.scale = 6 / gap if gap > 0 else 1.0
    model.shift = float(np.log(CUT / (1 - CUT)) - model.scale * cut)
    for lang in sorted({x for x in langs if x}):
        own = np.array([x == lang for x in langs])
        if min(labels[own].sum(), (1 - labels[own]).sum()) >= least:
            at = model.scale * best_cut(raw[own], labels[own]) + model.shift
            model.thresholds[lang] = float(1 / (1 + np.exp(-at)))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_DOCS, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang", label_col: str = "toxic") -> ToxicityModel:
    """Train on at most ``per_class`` labelled documents of each class, a quarter of them for calibration.

    The sample is drawn by a hash of the id, so it is the same on every run.
    """
    marks = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)")
    order = F.xxhash64("id")
    drawn = [marks.where(F.col("label") == y).orderBy(order, "id").limit(per_class) for y in (0, 1)]
    sample = F.broadcast(drawn[0].unionByName(drawn[1]).dropDuplicates(["id"]))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                        F.col(lang_col).cast("string").alias("lang"))
    texts = texts.where(F.octet_length("text") <= 8 * SAMPLE_WORDS)
    rows = sorted(texts.join(sample, "id").select("id", "text", "lang", "label").toPandas().drop_duplicates("id")
                  .itertuples(index=False), key=lambda r: r.id)
    fitted = [r for i, r in enumerate(rows) if i % 4]
    held = [r for i, r in enumerate(rows) if i % 4 == 0]
    split = lambda part: ([r.text.encode() for r in part], np.array([r.label for r in part], np.int64))
    model = train(*split(fitted))
    calibrate(model, *split(held), [r.lang if isinstance(r.lang, str) else None for r in held])
    return model


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> DataFrame:
    """One row per document: id, ``score`` and ``toxic``, the verdict at its language's threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(**shared.value)
        for batch in batches:
            scores = np.array([own.score(t) for t in utf8(batch, "text")], np.float64)
            cuts = np.array([own.thresholds.get(x, CUT) for x in batch.column("lang").to_pylist()], np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores), pa.array(scores >= cuts)],
                                             ["id", "score", "toxic"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.col(lang_col).cast("string").alias("lang"))
    return rows.mapInArrow(score, "id long, score double, toxic boolean").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without the documents whose score reaches their language's threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def toxic(texts: pd.Series, langs: pd.Series) -> pd.Series:
        own = ToxicityModel(**shared.value)
        return pd.Series([own.score(t.encode() if t else None) >= own.thresholds.get(x, CUT) for t, x in zip(texts, langs)],
                         dtype=bool)

    verdict = F.pandas_udf(toxic, "boolean")
    return docs.where(~verdict(F.col(text_col).cast("string"), F.col(lang_col).cast("string")))
