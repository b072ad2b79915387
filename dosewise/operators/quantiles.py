"""Exact quantiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.session import checkpoint_dir


def exact_quantiles(rows: DataFrame, group: str, value: str, levels: dict[str, float]) -> DataFrame:
    """A row for each ``group`` that has values, with a column for each of ``levels``.

    Quantiles lie at rank q * (n - 1) and are interpolated between neighbours;
    NULL values don't count. Equal values are counted first. The rest is
    ranged by value over all tasks, so that the ranks within a task and the
    counts of the tasks before it give each value's rank.
    """
    values = rows.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("_n"))
    checkpoint_dir(rows.sparkSession)
    ranged = values.repartitionByRange(group, value).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(group, "_part").agg(F.sum("_n").alias("_n")).select(
        group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy(group)).alias("_total"))
    within = Window.partitionBy(group, "_part").orderBy(value)
    ranked = ranged.join(parts, [group, "_part"]).withColumn("_end", F.col("_before") + F.sum("_n").over(within))

    def at(rank):
        return F.max(F.when((F.col("_end") - F.col("_n") <= rank) & (rank < F.col("_end")), F.col(value)))

    found = []
    for name, level in levels.items():
        place = F.lit(float(level)) * (F.col("_total") - 1)
        low, high, share = at(F.floor(place)), at(F.ceil(place)), F.max(place - F.floor(place))
        found.append((low * (1 - share) + high * share).alias(name))
    return ranked.groupBy(group).agg(*found)
