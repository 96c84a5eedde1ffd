"""Files that land again replace their own rows, in any order; all files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from landgate.sources.file_tables import load_files, loaded_files, loaded_rows

FILES = "entity string, file_id long, uri string, generation long, updated_at timestamp"
DAY = dt.datetime(2026, 10, 1)
# uri a has three generations (the newest one without rows), b a tie decided by time, c by id; the flows share a bucket.
LANDED = [("x", 1, "a", 1, DAY), ("x", 2, "a", 2, DAY), ("x", 3, "a", 3, DAY), ("x", 4, "b", 1, DAY),
          ("x", 5, "b", 1, DAY + dt.timedelta(1)), ("y", 6, "c", 7, DAY), ("y", 7, "c", 7, DAY), ("y", 8, "d", 1, DAY)]
ROWS = [(f, v) for f in (1, 2, 4, 5, 6, 7, 8) for v in ("p", "q", "q")][:-1]
WANTED = sorted([("x", 5, "p"), ("x", 5, "q"), ("x", 5, "q"), ("y", 7, "p"), ("y", 7, "q"), ("y", 7, "q"), ("y", 8, "p"), ("y", 8, "q")])


def content(spark, path):
    return sorted((r.entity, r.file_id, r.v) for r in loaded_rows(spark, path).collect())


@pytest.mark.parametrize("seed", range(3))
def test_any_order_and_repeats_give_one_table(spark, scratch, seed):
    rng = random.Random(seed)
    order = rng.sample(LANDED, len(LANDED)) + rng.sample(LANDED, 3)
    rows, path = spark.createDataFrame(ROWS, "file_id long, v string"), f"{scratch}/t"
    written = deleted = 0
    while order:
        batch, order = order[:4], order[4:]
        for r in load_files(spark.createDataFrame(batch, FILES), rows, path, buckets=2).collect():
            written, deleted = written + r.rows_written, deleted + r.rows_deleted
    assert content(spark, path) == WANTED
    assert written - deleted == len(WANTED)
    assert {(r.uri, r.file_id, r.n_rows) for r in loaded_files(spark, path).collect()} == {
        ("a", 3, 0), ("b", 5, 3), ("c", 7, 3), ("d", 8, 2)}


def test_a_second_load_writes_nothing_and_a_failed_one_loses_nothing(spark, scratch):
    rows, path = spark.createDataFrame(ROWS, "file_id long, v string"), f"{scratch}/t"
    assert load_files(spark.createDataFrame(LANDED, FILES), rows, path).count() == 2
    files = set(spark.read.parquet(path).inputFiles())
    assert load_files(spark.createDataFrame(LANDED, FILES), rows, path).count() == 0
    assert set(spark.read.parquet(path).inputFiles()) == files
    newer = spark.createDataFrame([("x", 9, "b", 2, DAY)], FILES)
    broken = rows.selectExpr("9L as file_id", "case when v = 'q' then raise_error('unreadable') else v end as v")
    with pytest.raises(Exception, match="unreadable"):
        load_files(newer, broken, path)
    assert content(spark, path) == WANTED
    # Only the partition of the file that changed is written again.
    load_files(newer, spark.createDataFrame([(9, "z")], "file_id long, v string"), path)
    assert ("x", 9, "z") in content(spark, path) and len(content(spark, path)) == len(WANTED) - 2
    assert len(files - set(spark.read.parquet(path).inputFiles())) == 1
