"""Reading and writing reading tables by file extension, and time-range scans.

``read_readings`` accepts Parquet (``.parquet``, ``.pq``), CSV with a header
(``.csv``, ``.txt``) and Feather (``.feather``, ``.ft``) files or folders of
them. Requested columns that a file lacks are skipped; an unknown extension
is an error. CSV values are typed with ``try_cast`` (unreadable text becomes
NULL). Feather files, which Spark has no reader for, are decoded in parallel:
each file is one row of the ``binaryFile`` source and is turned into Arrow
record batches inside a task.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARQUET = (".parquet", ".pq")
CSV = (".csv", ".txt")
FEATHER = (".feather", ".ft")


def kind_of(path: str) -> str:
    """'parquet', 'csv' or 'feather' from the path's extension (a folder uses its name)."""
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    for kind, exts in (("parquet", PARQUET), ("csv", CSV), ("feather", FEATHER)):
        if ext in exts:
            return kind
    raise ValueError(f"unsupported file type: {path}")


def _present(df: DataFrame, columns: Iterable[str] | None) -> DataFrame:
    if columns is None:
        return df
    return df.select(*[c for c in columns if c in df.columns])


def read_readings(spark: SparkSession, path: str, columns: Iterable[str] | None = None,
                  schema: T.StructType | None = None) -> DataFrame:
    """Read a table of readings by extension, keeping the requested columns that exist.

    ``schema`` types CSV columns (names it lacks stay as read) and is required
    for Feather, which is read with exactly that schema.
    """
    kind = kind_of(path)
    if kind == "parquet":
        return _present(spark.read.parquet(path), columns)
    if kind == "csv":
        df = spark.read.option("header", True).csv(path)
        if schema is not None:
            df = df.select(*[
                F.col(c).try_cast(schema[c].dataType).alias(c) if c in schema.fieldNames() else F.col(c)
                for c in df.columns
            ])
        return _present(df, columns)
    if schema is None:
        raise ValueError("feather files are read with a declared schema")
    return _present(read_feather(spark, path, schema), columns)


def _feather_batches(schema: pa.Schema):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import feather

        for batch in batches:
            for content in batch.column("content").to_pylist():
                table = feather.read_table(io.BytesIO(content))
                cols = [
                    table.column(f.name).cast(f.type, safe=False) if f.name in table.column_names
                    else pa.nulls(table.num_rows, f.type)
                    for f in schema
                ]
                yield from pa.Table.from_arrays(cols, schema=schema).to_batches()

    return decode


def read_feather(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Feather files under ``path`` decoded in parallel, one file per ``binaryFile`` row.

    The declared ``schema`` gives the output columns and types; columns a file
    lacks are NULL.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{feather,ft}")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return files.select("content").mapInArrow(_feather_batches(to_arrow_schema(schema)), schema)


def write_results(df: DataFrame, path: str, partition_by: Iterable[str] = (), mode: str = "errorifexists") -> None:
    """Write Parquet or CSV (with a header) by the path's extension, optionally partitioned.

    By default an existing path is an error rather than replaced.
    """
    kind = kind_of(path)
    w = df.write.mode(mode)
    parts = list(partition_by)
    if parts:
        w = w.partitionBy(*parts)
    if kind == "parquet":
        w.parquet(path)
    elif kind == "csv":
        w.option("header", True).csv(path)
    else:
        raise ValueError(f"results are written as Parquet or CSV, not {path}")


def filter_time_range(df: DataFrame, t_col: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= t <= end``; either end may be omitted."""
    t = F.col(t_col)
    cond: Column = F.lit(True)
    if start is not None:
        cond = cond & (t >= F.lit(start))
    if end is not None:
        cond = cond & (t <= F.lit(end))
    return df.where(cond)


def scan_fixed_range(df: DataFrame, t_col: str, window_sec: int = 600, start=None, now=None) -> DataFrame:
    """A fixed replay window.

    With ``start``: rows in ``[start, start + window - 1 s]`` in ascending time.
    Otherwise rows in ``[now - window, now]`` in descending time; ``now`` is a
    parameter (a timestamp literal) so that results are repeatable.
    """
    t = F.col(t_col)
    if start is not None:
        lo = F.lit(start).cast("timestamp")
        hi = lo + F.make_interval(secs=F.lit(window_sec - 1))
        return df.where((t >= lo) & (t <= hi)).orderBy(t.asc())
    if now is None:
        raise ValueError("scan_fixed_range needs start or now")
    hi = F.lit(now).cast("timestamp")
    lo = hi - F.make_interval(secs=F.lit(window_sec))
    return df.where((t >= lo) & (t <= hi)).orderBy(t.desc())
