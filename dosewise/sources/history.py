"""The 5 s historian table: role columns and one row per time stamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.functions.values import not_nan
from dosewise.sources.tables import HISTORY_ROLES, HISTORY_VALUES


def dedup_history(history: DataFrame, keys=("unit_id", "_time_gateway")) -> DataFrame:
    """One row per unit and time stamp, all columns from the same input row.

    Exact copies collapse. Where copies differ (a corrected NOx reading),
    the copy with the greatest NOx is kept (NaN above numbers, NULL below),
    then the copy with the fewest missing readings and the greatest values
    in column order, so the choice does not depend on partitioning. Adds ``n_dropped``, the
    number of other rows at the key.
    """
    others = [c for c in history.columns if c not in keys]
    ranked = ["icf_tms_nox_a"] + [c for c in HISTORY_VALUES if c != "icf_tms_nox_a" and c in others]
    order = F.struct(
        *[F.col(c).isNotNull().alias(f"p{i}") for i, c in enumerate(ranked)],
        *[F.col(c).alias(f"v{i}") for i, c in enumerate(ranked)],
    )
    picked = history.groupBy(*keys).agg(
        F.max_by(F.struct(*others), order).alias("_row"), F.count(F.lit(1)).alias("_n")
    )
    return picked.select(*keys, "_row.*", (F.col("_n") - 1).alias("n_dropped"))


def with_roles(history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """hz, o2, temp_in, temp_out, nox from the historian names, NaN as NULL."""
    return history.select(
        "unit_id",
        F.col("_time_gateway").alias("ts"),
        *keep,
        *[not_nan(c).alias(role) for c, role in HISTORY_ROLES.items()],
    )


__all__ = ["dedup_history", "with_roles", "HISTORY_VALUES"]
