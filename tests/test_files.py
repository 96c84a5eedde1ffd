"""Real files: listing, footer probes, Parquet and CSV scans, quarantine moves."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from landgate.sources.storage import list_files


def write_parquet_file(path, table):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


@pytest.fixture()
def landing(tmp_path):
    root = tmp_path / "land"
    good = pa.table({"comm_id": ["1", "2"], "user_id": ["7", None]})
    write_parquet_file(str(root / "dt=1" / "good.parquet"), good)
    write_parquet_file(str(root / "dt=1" / "a b [1].parquet"), pa.table({"comm_id": ["3"], "USER_ID": ["9"],
                                                                          "extra": [1]}))
    write_parquet_file(str(root / "dt=2" / "empty.parquet"), good.slice(0, 0))
    write_parquet_file(str(root / "dt=2" / "_hidden.parquet"), good)
    (root / "dt=2" / "zero.parquet").write_bytes(b"")
    (root / "dt=2" / "par1.parquet").write_bytes(b"PAR1")
    person = pa.struct([("name", pa.string()), ("address", pa.struct([("country", pa.string())]))])
    nested = pa.table({"r": pa.array([{"name": "x", "address": {"country": "CO"}}], type=person),
                       "tags": pa.array([["a"]]), "ts": pa.array([0], type=pa.timestamp("ns"))})
    write_parquet_file(str(root / "dt=3" / "nested.parquet"), nested)
    return str(root)


def catalog(spark, root):
    paths = sorted(os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs)
    return spark.createDataFrame([(i, p, p) for i, p in enumerate(paths)], "file_id long, path string, location string")


def test_listing_sees_every_object(spark, landing):
    listed = {os.path.basename(r.path): r.size for r in list_files(spark, [landing]).collect()}
    assert listed["zero.parquet"] == 0 and "_hidden.parquet" in listed and "a b [1].parquet" in listed
    assert len(listed) == 7


def csv_files(spark, tmp_path, texts, sep=","):
    rows = []
    for i, (name, text) in enumerate(texts.items()):
        p = tmp_path / name
        p.write_text(text, encoding="utf-8")
        rows.append((i, str(p), sep))
    return spark.createDataFrame(rows, "file_id long, location string, sep string")


HEADER = "comm_id,user_id,fecha,estado,cost,currency,note"
