"""Reading document text in Arrow batches, as UTF-8 bytes and ASCII-delimited words."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Lower-cases A-Z and blanks every other ASCII byte that is no letter or digit,
# so that split() leaves runs of letters, digits and non-ASCII characters.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """A string column as UTF-8 bytes, without decoding it."""
    values = batch.column(column)
    return values.cast(pa.large_binary() if pa.types.is_large_string(values.type) else pa.binary()).to_pylist()


def folded_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters; none for null."""
    return text.translate(FOLD).split() if text else []


def text_key(text: Column) -> Column:
    """A 64-bit hash that, beside its id, tells a document's text from others under the same id."""
    return F.xxhash64(text.cast("string"))


def fold_of(key: int, folds: int) -> int:
    """The cross-validation fold of an integer key: its decimal text's CRC-32 modulo ``folds``."""
    return zlib.crc32(str(key).encode()) % folds


def fold_column(key: str, folds: int) -> Column:
    """``fold_of`` as a column expression."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds
