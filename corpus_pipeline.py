"""From raw documents to training token files, one Parquet table per stage.

Toxic documents go, one document of each near-duplicate group stays, benchmark passages
are removed, the sources are interleaved, and the result is written as token files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landgate.llm import decontaminate, jobs, mixing, simhash, token_files, toxicity
from landgate.llm.text import read_table
from landgate.session import work_dir


def toxic_out(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts; it learns from the labelled ones among them."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_table(spark, sf_dir, "labels")))


def near_duplicates_out(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most three bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def benchmark_out(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.remove_leaks(docs, decontaminate.find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents, sources interleaved by their shares of all text; the order is that of the written rows."""
    return mixing.mix(docs, mixing.text_weights(docs))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files in the order in which the documents were written; returns each document's place and checksum."""
    path = os.path.join(work_dir(spark, "tokens"), "blocks")
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    rows = docs.select("doc_id", "text", part.alias("part"), F.col("_metadata.file_name").alias("file"),
                       F.col("_metadata.row_index").alias("row"))
    token_files.write_token_files(rows, path, jobs.tokenizer_file(), order_by=["part", "file", "row"])
    return jobs.digests(token_files.read_token_files(spark, path))


STAGES = [
    ("toxicity", toxic_out),
    ("near_duplicates", near_duplicates_out),
    ("decontamination", benchmark_out),
    ("mixing", mixed),
    ("token_files", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each is written before the next one reads it."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{number}-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
