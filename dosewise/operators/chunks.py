"""Building blocks for windows over long per-unit series.

A plant has few units but each unit has a long history, so a window
partitioned by unit alone would put a whole unit (possibly a third of all
rows) into one task. Every window here is partitioned by (unit, time
chunk) instead:

* bounded frames (rolling statistics, margins, short fills) copy the rows
  near a chunk edge into the neighbouring chunk as a halo and keep only
  each row's home copy afterwards;
* unbounded look-backs (carry the last value however old, the previous row
  whatever the gap, global row numbers) are computed inside each chunk and
  completed with a per-chunk summary that a small window carries across
  chunks.

Times are integer microseconds so that interval ends are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewise.settings import CHUNK_SEC

US = 1_000_000
CHUNK = "_chunk"
HOME = "_home"


def _keys(keys: str | Iterable[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def chunk_of(t_us: Column, chunk_sec: int = CHUNK_SEC) -> Column:
    return F.floor(t_us / F.lit(chunk_sec * US)).cast("long")


def with_halo(
    df: DataFrame,
    t_us: str,
    before_sec: float,
    after_sec: float,
    chunk_sec: int = CHUNK_SEC,
) -> DataFrame:
    """Copy each row into every chunk whose window can reach it.

    Rows of chunk k see the rows with time in [start_k - before, end_k + after).
    Adds ``_chunk`` and ``_home`` (true on the row's own chunk).
    """
    c = F.lit(chunk_sec * US)
    t = F.col(t_us)
    lo = F.floor((t - F.lit(int(after_sec * US))) / c).cast("long")
    hi = F.floor((t + F.lit(int(before_sec * US))) / c).cast("long")
    return (
        df.withColumn(CHUNK, F.explode(F.sequence(lo, hi)))
        .withColumn(HOME, F.col(CHUNK) == chunk_of(t, chunk_sec))
    )


def home_rows(df: DataFrame) -> DataFrame:
    """Keep each row's home copy after a halo window."""
    return df.where(F.col(HOME)).drop(CHUNK, HOME)


def chunk_window(keys: str | Iterable[str], t_us: str) -> Window:
    """Window ordered by time within one (unit, chunk)."""
    return Window.partitionBy(*_keys(keys), CHUNK).orderBy(t_us)


def range_frame(keys, t_us: str, start_sec: float, end_sec: float, open_start: bool = False, open_end: bool = False):
    """Frame over times in [t + start, t + end] (either end optionally open)."""
    start = int(round(start_sec * US)) + (1 if open_start else 0)
    end = int(round(end_sec * US)) - (1 if open_end else 0)
    return chunk_window(keys, t_us).rangeBetween(start, end)


def carry_last(
    df: DataFrame,
    keys: str | Iterable[str],
    t_us: str,
    values: Mapping[str, Column],
    inclusive: bool = True,
    reverse: bool = False,
    chunk_sec: int = CHUNK_SEC,
    tie: Iterable[str] = (),
) -> DataFrame:
    """For every row, the last non-NULL value of each expression at or before it.

    ``inclusive=False`` looks strictly before the row; ``reverse=True`` looks
    forward instead (the next non-NULL value). Rows are ordered by ``t_us``;
    rows at the same time are ordered by ``tie`` (ascending), else
    arbitrarily. The look-back is unbounded: each chunk
    computes its own running value and takes the carry-in from a per-chunk
    summary, so no task ever holds more than one chunk of one unit.
    """
    keys = _keys(keys)
    sign = -1 if reverse else 1
    order = "_ord"
    d = df.withColumn(order, F.col(t_us) * F.lit(sign)).withColumn(CHUNK, chunk_of(F.col(order), chunk_sec))
    names = list(values)
    tmp = {n: f"_v_{i}" for i, n in enumerate(names)}
    for n in names:
        d = d.withColumn(tmp[n], values[n])
    tie = list(tie)
    w = Window.partitionBy(*keys, CHUNK).orderBy(order, *tie).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    rank = F.struct(F.col(order), *[F.col(c) for c in tie])
    local = d
    for n in names:
        local = local.withColumn(f"_l_{tmp[n]}", F.last(tmp[n], ignorenulls=True).over(w))
    summary = d.groupBy(*keys, CHUNK).agg(
        *[F.max_by(tmp[n], F.when(F.col(tmp[n]).isNotNull(), rank)).alias(f"_s_{tmp[n]}") for n in names]
    )
    ws = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, CHUNK, *[F.last(f"_s_{tmp[n]}", ignorenulls=True).over(ws).alias(f"_c_{tmp[n]}") for n in names]
    )
    out = local.join(summary, [*keys, CHUNK], "left")
    for n in names:
        out = out.withColumn(n, F.coalesce(F.col(f"_l_{tmp[n]}"), F.col(f"_c_{tmp[n]}")))
    drop = [order, CHUNK] + [tmp[n] for n in names] + [f"_l_{tmp[n]}" for n in names] + [f"_c_{tmp[n]}" for n in names]
    return out.drop(*drop)


def global_row_number(
    df: DataFrame,
    keys: str | Iterable[str],
    t_us: str,
    out: str = "row_no",
    chunk_sec: int = CHUNK_SEC,
) -> DataFrame:
    """1-based position of each row in its unit's time order, computed per chunk.

    The offset of a chunk is the row count of the unit's earlier chunks,
    taken from a per-chunk count summary. Rows at equal times get distinct
    numbers in arbitrary order.
    """
    keys = _keys(keys)
    d = df.withColumn(CHUNK, chunk_of(F.col(t_us), chunk_sec))
    local = d.withColumn("_local_rn", F.row_number().over(Window.partitionBy(*keys, CHUNK).orderBy(t_us)))
    counts = d.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    ws = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*keys, CHUNK, F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_offset"))
    out_df = local.join(counts, [*keys, CHUNK], "left")
    return out_df.withColumn(out, (F.col("_local_rn") + F.col("_offset")).cast("long")).drop(
        CHUNK, "_local_rn", "_offset"
    )
