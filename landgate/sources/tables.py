"""The landing-zone tables a deployment keeps about its flows and files.

* ``flows``           - one row per ingestion flow: format, contract, folders, trigger, recency
* ``contract_fields`` - the declared schemas, one row per field and nesting level
* ``landed_files``    - the storage listing, one row per object generation
* ``file_columns``    - the schema each readable Parquet file's footer declares
* ``communications``  - the message rows stored inside the Parquet files
* ``csv_lines``       - the raw lines of the landed CSV files
* ``table_history``   - commit history of the trusted tables
* ``run_records``     - one record per flow run or micro-batch
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Configuration tables: one row per flow or per contract field. They are
# broadcast to every join after a check of their row count.
DIMENSION_TABLES = ("flows", "contract_fields")

TABLE_NAMES = (
    "flows", "contract_fields", "landed_files", "file_columns", "communications",
    "csv_lines", "table_history", "run_records",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landing-zone table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# Row counts of configuration tables already checked, keyed by file identity,
# so repeated jobs in one process do not re-run the same count.
_CHECKED: dict = {}


def _file_identity(path: str):
    import os

    if "://" in path and not path.startswith("file:"):
        return None
    local = path[len("file:"):] if path.startswith("file:") else path
    try:
        st = os.stat(local)
    except OSError:
        return None
    return (os.path.realpath(local), st.st_size, st.st_mtime_ns)


def checked_dimension(df: DataFrame, path: str) -> DataFrame:
    """``df`` hinted for broadcast once its row count is known to be within bounds."""
    from pyspark.sql import functions as F

    from landgate.session import MAX_BROADCAST_ROWS

    key = _file_identity(path)
    if key is not None and key in _CHECKED:
        return F.broadcast(df) if _CHECKED[key] <= MAX_BROADCAST_ROWS else df
    n = df.limit(MAX_BROADCAST_ROWS + 1).count()
    if key is not None:
        _CHECKED[key] = n
    return F.broadcast(df) if n <= MAX_BROADCAST_ROWS else df


@dataclass
class Landing:
    """Lazy handles on the landing-zone tables stored under ``tables_dir``."""

    spark: SparkSession
    tables_dir: str
    _frames: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            df = read_table(self.spark, self.tables_dir, name)
            path = f"{self.tables_dir.rstrip('/')}/{name}.parquet"
            self._frames[name] = checked_dimension(df, path) if name in DIMENSION_TABLES else df
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)
