"""Regular grids, 5 s buckets, fills and interpolation per unit."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.functions.times import US, bucket_end_micros, micros
from dosewise.functions.values import finite
from dosewise.operators.chunks import (
    CHUNK,
    carry_last,
    chunk_of,
    global_row_number,
    home_rows,
    range_frame,
    with_halo,
)
from dosewise.settings import CHUNK_SEC, STEP_SEC


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def grid_spine(bounds: DataFrame, keys: list[str], step_sec: int = STEP_SEC, chunk_sec: int = CHUNK_SEC) -> DataFrame:
    """Every grid step ``lo + k*step`` up to ``hi`` per key, as ``_us``.

    ``bounds`` holds ``_lo`` and ``_hi`` in microseconds. Steps are generated
    chunk by chunk: first one row per (key, chunk), spread over the cluster,
    then the steps of each chunk, so a long series never expands in one task.
    """
    step = step_sec * US
    c = chunk_sec * US
    chunks = bounds.withColumn(
        CHUNK, F.explode(F.sequence(chunk_of(F.col("_lo"), chunk_sec), chunk_of(F.col("_hi"), chunk_sec)))
    ).repartition(_shuffle_partitions(bounds), *keys, CHUNK)
    first = F.greatest(F.lit(0).cast("long"), F.ceil((F.col(CHUNK) * c - F.col("_lo")) / step).cast("long"))
    last = F.least(
        ((F.col("_hi") - F.col("_lo")) / step).cast("long"),
        F.floor(((F.col(CHUNK) + 1) * c - 1 - F.col("_lo")) / step).cast("long"),
    )
    return (
        chunks.where(first <= last)
        .withColumn("_k", F.explode(F.sequence(first, last)))
        .select(*keys, (F.col("_lo") + F.col("_k") * step).alias("_us"))
    )


def grid_reindex(
    df: DataFrame,
    keys: str | Iterable[str],
    t_col: str,
    step_sec: int = STEP_SEC,
    ntz: bool = True,
    out_col: str = "ts",
    chunk_sec: int = CHUNK_SEC,
    dedup=None,
) -> DataFrame:
    """Place rows on each key's regular grid anchored at its earliest time.

    Rows off the grid are dropped and counted in ``n_lost``; inserted steps
    have NULL in every column and ``is_real`` false. ``dedup`` reduces the
    on-grid rows to one per key and time (the input must already be unique
    when it is not given).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    step = step_sec * US
    d = df.withColumn("_us", micros(t_col))
    bounds = d.groupBy(*keys).agg(F.min("_us").alias("_lo"), F.max("_us").alias("_hi"))
    d = d.join(bounds, keys)
    on_grid = F.pmod(F.col("_us") - F.col("_lo"), F.lit(step)) == 0
    lost = d.groupBy(*keys).agg(F.count_if(~on_grid).alias("n_lost"))
    real = d.where(on_grid).drop("_lo", "_hi")
    if dedup is not None:
        real = dedup(real)
    real = real.drop(t_col).withColumn("_real", F.lit(True))
    spine = grid_spine(bounds, keys, step_sec, chunk_sec)
    ts = F.timestamp_micros(F.col("_us"))
    out = (
        spine.join(real, [*keys, "_us"], "left")
        .join(lost, keys, "left")
        .withColumn(out_col, ts.cast("timestamp_ntz") if ntz else ts)
        .withColumn("is_real", F.coalesce(F.col("_real"), F.lit(False)))
        .drop("_real")
    )
    return out


def bucket_means(
    points: DataFrame,
    value_cols: Iterable[str],
    status_cols: Iterable[str] = (),
    keys: Iterable[str] = ("unit_id",),
    t_col: str = "ts",
    step_sec: int = STEP_SEC,
) -> DataFrame:
    """Right-closed buckets (T - step, T] labelled by T, one row per key and label.

    Readings are averaged over their finite values; a status column keeps its
    last non-NULL value by time (the larger one on ties). The aggregation is
    a hash aggregate with a map-side partial step, keyed by (unit, label).
    An existing ``_label_us`` column is used as the label, so input already
    partitioned by (unit, label) is aggregated without another shuffle.
    """
    keys = list(keys)
    us = micros(t_col)
    d = points if "_label_us" in points.columns else points.withColumn("_label_us", bucket_end_micros(us, step_sec))
    d = d.withColumn("_t", us)
    aggs = [F.avg(finite(c)).alias(c) for c in value_cols]
    for c in status_cols:
        aggs.append(
            F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(F.col("_t"), F.col(c)))).alias(c)
        )
    aggs.append(F.count(F.lit(1)).alias("n_points"))
    out = d.groupBy(*keys, "_label_us").agg(*aggs)
    return out.withColumn(t_col, F.timestamp_micros("_label_us")).drop("_label_us")


def ffill_rows(df: DataFrame, keys, t_us: str, cols: Iterable[str], n_steps: int, step_sec: int = STEP_SEC,
               chunk_sec: int = CHUNK_SEC) -> DataFrame:
    """On a complete grid, a NULL takes the last non-NULL value of the preceding n steps."""
    cols = list(cols)
    if n_steps <= 0:
        return df
    d = with_halo(df, t_us, n_steps * step_sec, 0, chunk_sec)
    frame = range_frame(keys, t_us, -n_steps * step_sec, 0)
    for c in cols:
        d = d.withColumn(c, F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(frame)))
    return home_rows(d)


def ffill_unbounded(df: DataFrame, keys, t_us: str, cols: Iterable[str], chunk_sec: int = CHUNK_SEC) -> DataFrame:
    """A NULL takes the latest earlier non-NULL value of its key, however old."""
    cols = list(cols)
    filled = carry_last(df, keys, t_us, {f"_f_{c}": F.col(c) for c in cols}, chunk_sec=chunk_sec)
    for c in cols:
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.col(f"_f_{c}"))).drop(f"_f_{c}")
    return filled


def interpolate_limited(df: DataFrame, keys, t_us: str, cols: Iterable[str], limit_sec: float,
                        chunk_sec: int = CHUNK_SEC) -> DataFrame:
    """Linear-in-time fill where known neighbours lie within the limit on both sides.

    Known values are unchanged; nothing is extrapolated. Each side is a
    bounded range frame, so the work is linear in rows.
    """
    cols = list(cols)
    d = with_halo(df, t_us, limit_sec, limit_sec, chunk_sec)
    back = range_frame(keys, t_us, -limit_sec, 0, open_end=True)
    ahead = range_frame(keys, t_us, 0, limit_sec, open_start=True)
    t = F.col(t_us)
    for c in cols:
        known = F.when(F.col(c).isNotNull(), F.struct(t.alias("t"), F.col(c).alias("v")))
        prev = F.last(known, ignorenulls=True).over(back)
        nxt = F.first(known, ignorenulls=True).over(ahead)
        d = d.withColumn("_p", prev).withColumn("_n", nxt)
        line = F.col("_p.v") + (F.col("_n.v") - F.col("_p.v")) * (t - F.col("_p.t")) / (F.col("_n.t") - F.col("_p.t"))
        d = d.withColumn(c, F.coalesce(F.col(c), line)).drop("_p", "_n")
    return home_rows(d)


def interpolate_by_position(df: DataFrame, keys, t_us: str, cols: Iterable[str], chunk_sec: int = CHUNK_SEC) -> DataFrame:
    """Fill every gap by row position; edges take the nearest known value.

    Positions are global row numbers; the previous and next known values
    are unbounded look-ups computed chunk by chunk.
    """
    cols = list(cols)
    d = global_row_number(df, keys, t_us, "_pos", chunk_sec)
    prev = {f"_p_{c}": F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("i"), F.col(c).alias("v"))) for c in cols}
    d = carry_last(d, keys, t_us, prev, chunk_sec=chunk_sec)
    nxt = {f"_n_{c}": F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("i"), F.col(c).alias("v"))) for c in cols}
    d = carry_last(d, keys, t_us, nxt, reverse=True, chunk_sec=chunk_sec)
    pos = F.col("_pos")
    for c in cols:
        p, n = F.col(f"_p_{c}"), F.col(f"_n_{c}")
        line = p["v"] + (n["v"] - p["v"]) * (pos - p["i"]) / (n["i"] - p["i"])
        d = d.withColumn(
            c,
            F.coalesce(F.col(c), F.when(p.isNotNull() & n.isNotNull(), line), p["v"], n["v"]),
        ).drop(f"_p_{c}", f"_n_{c}")
    return d.drop("_pos")


def previous_row(df: DataFrame, keys, t_us: str, cols: Iterable[str], chunk_sec: int = CHUNK_SEC) -> DataFrame:
    """Adds ``_prev``: struct(t, cols...) of the key's preceding row, whatever the gap."""
    cols = list(cols)
    row = F.struct(F.col(t_us).alias("t"), *[F.col(c) for c in cols])
    return carry_last(df, keys, t_us, {"_prev": row}, inclusive=False, chunk_sec=chunk_sec)


def shifted_value(df: DataFrame, keys: list[str], t_us: str, col: str, delta_sec: int, out: str) -> DataFrame:
    """The value of ``col`` on the key's row at exactly t + delta (NULL when absent).

    A left equi-join on the shifted time: an absent row stays absent instead
    of borrowing the next one as a positional lead would.
    """
    other = df.select(*keys, (F.col(t_us) - F.lit(delta_sec * US)).alias(t_us), F.col(col).alias(out))
    return df.join(other, [*keys, t_us], "left")
