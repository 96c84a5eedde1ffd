"""Corpus jobs over a folder of tables, each with production settings.

Every job takes ``(spark, tables_dir)``, reads whole tables and returns one DataFrame.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landgate.llm import (
    decontaminate, language, mixing, passages, pseudonyms, quality, simhash, token_files, toxicity,
)
from landgate.llm.text import fold_column, read_table
from landgate.session import work_dir


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (3-word shingles, 3 bits)."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return a checksum of each one's ids."""
    path = os.path.join(work_dir(spark, "tokens"), "blocks")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file())
    return digests(token_files.read_token_files(spark, path))


def digests(tokens: DataFrame) -> DataFrame:
    """``tokens`` with the ids replaced by their CRC-32."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that has not seen the labels of one fold in four."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold_column("doc_id", 4) == 2
    scores = toxicity.score_documents(docs, toxicity.fit(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= toxicity.CUT).cast("int").alias("predicted"), "toxic")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words found in every document, and the items they come from."""
    leaks = decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return leaks.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "longest_hit")


def mixed_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mix where each source's weight is its share of all text, in thousandths."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix_order(docs, mixing.text_weights(docs))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that occurs more than once in the documents."""
    return passages.repeated_passages(read_table(spark, tables_dir, "documents"), min_words=50)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from filters that have not seen one fold in five."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold_column("doc_id", 5) == 0
    found = language.identify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document; at most 5% of a language's good documents are lost."""
    judged = quality.risk_controlled(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def pseudonymised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal values replaced.

    The key comes from the environment variable ``PSEUDONYM_KEY``; without one, each run uses a new key.
    """
    key = os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)
    return pseudonyms.pseudonymise(read_table(spark, tables_dir, "documents"), key)
