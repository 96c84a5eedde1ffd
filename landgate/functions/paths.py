"""Object-path expressions: names, markers, hidden files, relative paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"


def last_segment(uri: Column) -> Column:
    """The object name after the last slash."""
    return F.substring_index(uri, "/", -1)


def is_marker(uri: Column) -> Column:
    """Directory placeholders (ending in '/') and '_SUCCESS' markers."""
    return uri.endswith("/") | (last_segment(uri) == SUCCESS_MARKER)


def is_hidden(uri: Column) -> Column:
    """Names that Spark's file readers skip without a word."""
    name = last_segment(uri)
    return name.startswith("_") | name.startswith(".")


def strip_prefix(uri: Column, root: Column) -> Column:
    """``uri`` with ``root`` removed from its start; null when it is not below ``root``."""
    return F.when(uri.startswith(root), F.substring(uri, F.length(root) + 1, F.length(uri)))
