"""Opening storage locations from Arrow tasks.

Object names are plain text: blanks, brackets, accents, ``#`` and ``%`` stand for
themselves. Only a location's scheme and bucket are read as a URI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Names that Spark gives to schemes which Arrow knows under another one.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def default_root(spark: SparkSession) -> str:
    """Spark's default file system, where locations without a scheme lie."""
    return spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"


def resolve(location: str, default: str = "file:///"):
    """(file system, path) of a location, for ``pyarrow.fs``."""
    from pyarrow import fs

    if "://" not in location and not location.startswith("file:"):
        if default.startswith("file:"):
            return fs.LocalFileSystem(), location
        location = default.rstrip("/") + "/" + location.lstrip("/")
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    bucket, _, key = rest.removeprefix("//").partition("/")
    filesystem, base = fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}://{bucket}")
    return filesystem, f"{base.rstrip('/')}/{key}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, as Spark resolves its path."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(location)


def qualified(spark: SparkSession, path: str) -> str:
    """One spelling of a folder, as Spark resolves it, ending in a slash."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return filesystem.makeQualified(location).toString().rstrip("/") + "/"
