"""Token files give back exactly what the tokenizer made of each text."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landgate.llm import token_files as tf


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        return tf.WordEncoder(f.read())


def plain_ids(encoder, text):
    return encoder.tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from(list("ab'sté9.,  \0\n\n\t\r\x1c\x85  　世!<|>")), max_size=25))
def test_words_encode_like_whole_texts(encoder, text):
    assert encoder.encode([text])[0].tolist() == plain_ids(encoder, text)


def test_plain_words_encode_in_one_call(encoder):
    text = "Été,\nthe naïve-- Straße (x) don't o'er y'all's \x01a a\x01b ½ µm ÷ ×a 3rd a3 [b] ~~\nend.\n"
    words = text.replace("\n", " ").split()
    for case in (text, text.upper(), " ".join(words), "\n".join(words), "".join(words), " " + text, text + " "):
        assert encoder.encode([case, "x", case])[2].tolist() == plain_ids(encoder, case)


def test_words_after_a_nul_keep_their_blank(encoder):
    for text in ("b", "a \0b", "\0b", "b \0"):
        assert encoder.encode([text])[0].tolist() == plain_ids(encoder, text)


def test_documents_come_back(spark, tokenizer_file, encoder, tmp_path, monkeypatch):
    monkeypatch.setattr(tf, "BLOCK_TOKENS", 3_000)
    rng = np.random.default_rng(0)
    texts = [None, "", " ", "x", "<|endoftext|>", "word " * 5_000]
    texts += [" ".join(rng.choice(["alpha", "beta", "the", "of", "naïve\n"], 200)) for _ in range(60)]
    rows = [(7 * i % 101, t, "s") for i, t in enumerate(texts)] + [(0, None, "s")]
    path = str(tmp_path / "tokens")
    tf.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, shard string"), path, tokenizer_file)
    found = sorted(tf.read_token_files(spark, path).collect(), key=lambda r: r.start)
    at = 0
    for r, (key, text, _) in zip(found, sorted(rows, key=lambda r: r[0])):
        ids = [*plain_ids(encoder, text or ""), 0]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (key, at, len(ids), ids)
        at += len(ids)
    assert len(found) == len(rows)
    blocks = spark.read.parquet(path).collect()
    assert len(blocks) > 3
    for block in blocks:
        symbols = np.frombuffer(block.symbols, "<u4")
        lengths = np.concatenate([np.ones(block.first_rule, int), block.rule_tokens])
        assert lengths[symbols].sum() == block.tokens
        last = tf.read_document(block.asDict(), len(block.doc_ids) - 1)
        assert len(last) == block.doc_tokens[-1]
    assert sum(len(b.symbols) for b in blocks) < 4 * at * 0.6


def test_empty_table(spark, tokenizer_file, tmp_path):
    path = str(tmp_path / "none")
    tf.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_file)
    assert tf.read_token_files(spark, path).count() == 0


@settings(max_examples=100, deadline=None)
@given(docs=st.lists(st.lists(st.integers(0, 4), max_size=40), min_size=1, max_size=8))
def test_grammar_round_trip(docs):
    ids = np.array([x for doc in docs for x in [*doc, 0]])
    ends = np.cumsum([len(doc) + 1 for doc in docs])
    symbols, symbol_ends, rules = tf.compress(ids, ends, first_rule=5, rounds=5, min_pairs=2)
    start = 0
    for doc, end in zip(docs, symbol_ends):
        assert tf.expand(symbols[start:end], rules, 5).tolist() == [*doc, 0]
        start = end
    assert start == len(symbols)


def test_repeated_text_is_stored_about_once():
    rng = np.random.default_rng(0)
    text = np.append(rng.integers(1, 40_000, 500), 0)
    ids, ends = np.tile(text, 400), 501 * np.arange(1, 401)
    symbols, _, rules = tf.compress(ids, ends, first_rule=50_000)
    assert np.array_equal(tf.expand(symbols, rules, 50_000), ids)
    assert len(symbols) + 2 * len(rules) < 0.02 * len(ids)


@pytest.mark.parametrize("letters", [1, 2, 30])
def test_no_frequent_pair_is_left(letters):
    ids = np.append(np.random.default_rng(1).integers(1, letters + 1, 20_000), 0)
    symbols, _, rules = tf.compress(ids, np.array([len(ids)]), first_rule=50)
    assert np.array_equal(tf.expand(symbols, rules, 50), ids)
    assert np.unique(symbols[:-1] << 32 | symbols[1:], return_counts=True)[1].max() < tf.MIN_PAIRS
