"""Listing and reading objects in storage, in parallel on the executors.

Everything goes through ``pyarrow.fs``, so local folders and any object store
Arrow supports are handled alike. Listing sees every object, including
zero-byte files and names starting with ``_`` or ``.``, which Spark's own
file sources skip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landgate.session import spread
from landgate.sources.locations import default_root, resolve

LISTING_SCHEMA = "root string, path string, size long, modified_at timestamp, is_dir boolean"


def _list_partition(recursive: bool, default: str):
    def run(batches):
        import pandas as pd
        from pyarrow import fs as pafs

        for pdf in batches:
            out = []
            for root, folder in zip(pdf["root"], pdf["folder"]):
                filesystem, base = resolve(folder, default)
                prefix = folder[: len(folder) - len(base)] if folder.endswith(base) else ""
                infos = filesystem.get_file_info(pafs.FileSelector(base, recursive=recursive, allow_not_found=True))
                for i in infos:
                    out.append((root, prefix + i.path, i.size if i.type == pafs.FileType.File else 0, i.mtime,
                                i.type == pafs.FileType.Directory))
            listed = pd.DataFrame(out, columns=["root", "path", "size", "modified_at", "is_dir"])
            # Aware times mean the same moment in any session time zone.
            listed["modified_at"] = pd.to_datetime(listed["modified_at"], utc=True)
            yield listed
    return run


def list_files(spark: SparkSession, roots: Sequence[str], fan_out_levels: int = 1) -> DataFrame:
    """Every file below the given folders: ``root, path, size, modified_at``.

    The first ``fan_out_levels`` levels are listed one round at a time, and
    each folder found becomes its own task, so a landing zone with many flows
    and days is listed in parallel rather than by one recursive walk.
    """
    folders = spark.createDataFrame([(r.rstrip("/"), r.rstrip("/")) for r in roots], "root string, folder string")
    files = []
    default = default_root(spark)
    for _ in range(fan_out_levels):
        level = folders.mapInPandas(_list_partition(False, default), LISTING_SCHEMA).cache()
        files.append(level.where(~F.col("is_dir")))
        folders = spread(level.where("is_dir").select("root", F.col("path").alias("folder")))
    deep = folders.mapInPandas(_list_partition(True, default), LISTING_SCHEMA).where(~F.col("is_dir"))
    out = deep
    for f in files:
        out = out.unionByName(f)
    return out.drop("is_dir")


def read_texts(files: DataFrame, location_col: str = "location") -> DataFrame:
    """Whole text of each file: ``file_id, text`` (UTF-8, one row per file)."""
    default = default_root(files.sparkSession)

    def run(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for file_id, loc in zip(pdf["file_id"], pdf[location_col]):
                filesystem, p = resolve(loc, default)
                with filesystem.open_input_stream(p) as f:
                    out.append((file_id, f.read().decode("utf-8", errors="replace")))
            yield pd.DataFrame(out, columns=["file_id", "text"])

    return spread(files.select("file_id", location_col)).mapInPandas(run, "file_id long, text string")


def text_lines(texts: DataFrame) -> DataFrame:
    """Lines of each text with 1-based numbers: ``file_id, line_no, line``."""
    return texts.select("file_id", F.posexplode(F.split("text", "\n")).alias("pos", "line")).select(
        "file_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
