"""File formats by extension, the result writer and time-range scans: exact round trips."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pytest
from pyarrow import feather

from dosewise.sources import files

SCHEMA = "unit_id bigint, ts timestamp, o2 double, nox double"
T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _rows():
    # made-up readings with a NULL and a repeated time
    return [(1, T0 + dt.timedelta(seconds=5 * i), 5.0 + i, None if i == 3 else 10.0 + i) for i in range(20)] + [
        (2, T0, 7.0, 12.5), (2, T0, 7.0, 12.5)]


def _sorted(df):
    return sorted(tuple(r) for r in df.select("unit_id", "ts", "o2", "nox").collect())


def test_parquet_and_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(_rows(), SCHEMA)
    for name in ("out.parquet", "out.csv"):
        path = str(tmp_path / name)
        files.write_results(df, path, partition_by=["unit_id"])
        back = files.read_readings(spark, path, columns=["unit_id", "ts", "o2", "nox", "absent"],
                                   schema=df.schema)
        assert "absent" not in back.columns
        assert _sorted(back) == _sorted(df)


def test_feather_files_read_in_parallel(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    rows = _rows()
    for i in range(3):
        part = rows[i::3]
        table = pa.table({
            "unit_id": pa.array([r[0] for r in part], pa.int64()),
            "ts": pa.array([r[1] for r in part], pa.timestamp("us")),
            "o2": pa.array([r[2] for r in part], pa.float64()),
            "nox": pa.array([r[3] for r in part], pa.float64()),
        })
        feather.write_feather(table, str(folder / f"part{i}.feather"))
    df = spark.createDataFrame(rows, SCHEMA)
    back = files.read_feather(spark, str(folder), df.schema)
    assert _sorted(back) == _sorted(df)


def test_unknown_extension_is_an_error():
    with pytest.raises(ValueError):
        files.kind_of("/data/readings.xlsx")


def test_time_ranges(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).where("unit_id = 1")
    lo, hi = T0 + dt.timedelta(seconds=10), T0 + dt.timedelta(seconds=30)
    got = [r.ts for r in files.filter_time_range(df, "ts", lo, hi).orderBy("ts").collect()]
    assert got == [T0 + dt.timedelta(seconds=s) for s in (10, 15, 20, 25, 30)]  # both ends included
    fixed = [r.ts for r in files.scan_fixed_range(df, "ts", window_sec=20, start=lo).collect()]
    assert fixed == [T0 + dt.timedelta(seconds=s) for s in (10, 15, 20, 25)]  # [start, start + 19 s], ascending
    recent = [r.ts for r in files.scan_fixed_range(df, "ts", window_sec=20, now=hi).collect()]
    assert recent == [T0 + dt.timedelta(seconds=s) for s in (30, 25, 20, 15, 10)]  # [now - 20 s, now], descending
