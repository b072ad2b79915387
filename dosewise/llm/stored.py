"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosewise.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared checkpoint folder as Parquet and read back.

    Later steps read only the columns they need, and an executor that is lost
    takes none of the rows with it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps now.

    It deletes them when the driver's memory is next cleaned up, which in a job
    of many steps may be long after their results were stored.
    """
    spark._jvm.System.gc()
