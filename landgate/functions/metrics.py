"""Reading counters out of commit-metric maps, whose values are text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_text(c: Column) -> Column:
    """Integer value of text such as '42' or '-1'; anything else, or beyond a long, gives null."""
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("long"))


def metric(metrics: Column, key: str) -> Column:
    """Integer counter ``key`` of a map<string,string>; null when absent or not an integer."""
    return int_text(F.try_element_at(metrics, F.lit(key)))


def counter(metrics: Column, key: str) -> Column:
    """Counter ``key`` of a map<string,bigint>; null when absent."""
    return F.try_element_at(metrics, F.lit(key))
