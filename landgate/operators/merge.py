"""Keyed merges (upserts) and write counters over plain Parquet tables.

A table is a folder; every change writes a new folder (never the one being
read) and the caller moves its pointer. Counters come from the writes
themselves through ``DataFrame.observe``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A merge source holds the same key more than once."""


def assert_unique_keys(source: DataFrame, keys: list[str]) -> None:
    """Refuse a merge source with a repeated key (one small aggregation job)."""
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge source repeats key {dict((k, dup[0][k]) for k in keys)}")


def merge_rows(target: DataFrame, source: DataFrame, keys: list[str],
               replace_when: Column | None = None) -> DataFrame:
    """Target and source joined on ``keys``: a matched key takes the source row.

    ``replace_when`` (over ``t.*`` and ``s.*``) limits which matched rows are
    replaced. The result has the target's columns plus boolean flags
    ``_in_target``, ``_in_source`` and ``_replaced``. Null keys match nothing.
    """
    values = [c for c in target.columns if c not in keys]
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    s = source.select(*target.columns).withColumn("_in_source", F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s, cond, "full")
    in_t = F.coalesce(F.col("t._in_target"), F.lit(False))
    in_s = F.coalesce(F.col("s._in_source"), F.lit(False))
    take_source = in_s & (~in_t | (replace_when if replace_when is not None else F.lit(True)))
    cols = [F.when(in_s & ~in_t, F.col(f"s.{k}")).otherwise(F.col(f"t.{k}")).alias(k) for k in keys]
    cols += [F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in values]
    return joined.select(*cols, in_t.alias("_in_target"), in_s.alias("_in_source"), take_source.alias("_replaced"))


def merge_counts(target: DataFrame, source: DataFrame, keys: list[str], group_by: list[str] | None = None,
                 check_unique: bool = True) -> DataFrame:
    """Updated, inserted and total rows of merging ``source`` into ``target`` on ``keys``.

    With ``group_by`` (a prefix of ``keys``) the counts are given per group.
    """
    if check_unique:
        assert_unique_keys(source, keys)
    merged = merge_rows(target.select(*keys), source.select(*keys), keys)
    group_by = group_by or []
    return merged.groupBy(*group_by).agg(
        F.count_if(F.col("_in_target") & F.col("_in_source")).alias("num_rows_updated"),
        F.count_if(F.col("_in_source") & ~F.col("_in_target")).alias("num_rows_inserted"),
        F.count("*").alias("num_rows"))


def tagged_merge_counts(rows: DataFrame, keys: list[str], is_source: Column,
                        group_by: list[str] | None = None) -> DataFrame:
    """Merge counters straight from rows tagged as target or source.

    Each key is reduced to one presence flag per side in a single
    aggregation (combined map-side), so a key repeated within a side is
    counted once by construction: updated keys are on both sides, inserted
    keys on the source side only, and ``num_rows`` counts every key.
    """
    per_key = rows.groupBy(*keys).agg(F.max(~is_source).alias("_t"), F.max(is_source).alias("_s"))
    return per_key.groupBy(*(group_by or [])).agg(
        F.count_if(F.col("_t") & F.col("_s")).alias("num_rows_updated"),
        F.count_if(F.col("_s") & ~F.col("_t")).alias("num_rows_inserted"),
        F.count("*").alias("num_rows"))


def merge_into(target: DataFrame, source: DataFrame, keys: list[str], out_path: str,
               replace_when: Column | None = None, check_unique: bool = True) -> dict:
    """Write the merge of ``source`` into ``target`` to ``out_path``; return its counters."""
    if check_unique:
        assert_unique_keys(source, keys)
    obs = Observation("merge")
    merged = merge_rows(target, source, keys, replace_when).observe(
        obs,
        F.count_if(F.col("_in_target") & F.col("_in_source") & F.col("_replaced")).alias("numRowsUpdated"),
        F.count_if(F.col("_in_source") & ~F.col("_in_target")).alias("numRowsInserted"),
        F.count(F.lit(1)).alias("numRows"),
    )
    merged.drop("_in_target", "_in_source", "_replaced").write.mode("overwrite").parquet(out_path)
    return {k: int(v) for k, v in obs.get.items()}
