"""Approximate aggregates stay inside their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from landgate.functions.text import clean_user_id
from landgate.plans import messages


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_users_within_five_percent_and_exact_when_small(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    approx = {x.day: (x.approx_users, x.n_rows) for x in messages.approx_distinct_users_daily(spark, tables).collect()}
    comm = spark.read.parquet(f"{tables}/communications.parquet").withColumn("u", clean_user_id(F.col("user_id")))
    exact = {x.day: (x.n, x.rows) for x in comm.where(F.col("u").isNotNull() & F.col("event_at").isNotNull())
             .groupBy(F.to_date("event_at").alias("day")).agg(F.count_distinct("u").alias("n"), F.count("*").alias("rows"))
             .collect()}
    assert approx.keys() == exact.keys()
    for day, (n, rows) in exact.items():
        est, n_rows = approx[day]
        assert n_rows == rows
        if n < 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n
