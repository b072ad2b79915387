"""Per-unit control settings: plant overrides over the defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise import settings as S


def canonical_code(c: str | Column) -> Column:
    """Plant codes compare upper-cased and trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def unit_settings(units: DataFrame, plants: DataFrame) -> DataFrame:
    """One row per unit with its plant's effective settings.

    A unit whose plant is missing takes preset SRS1, both temperature
    sensors and the default search settings. The plant table is a small
    dimension (one row per site), so the join is left to the optimizer,
    which broadcasts it after checking its size.
    """
    p = plants.select(
        canonical_code("plant_code").alias("_pc"),
        "preset",
        "has_temp_in",
        "has_temp_out",
        "target_nox",
        "p_feasible",
        "hz_min",
        "hz_max",
        "fallback_hz",
    )
    u = units.select("unit_id", canonical_code("plant_code").alias("plant_code"))
    j = u.join(p, u.plant_code == p._pc, "left")
    preset = F.coalesce(F.col("preset"), F.lit(S.PRESET_INNER))
    return j.select(
        "unit_id",
        "plant_code",
        preset.alias("preset"),
        F.when(preset == S.PRESET_OUTLET, F.lit("temp_out")).otherwise(F.lit("temp_in")).alias("temp_role"),
        F.coalesce("has_temp_in", F.lit(True)).alias("has_temp_in"),
        F.coalesce("has_temp_out", F.lit(True)).alias("has_temp_out"),
        F.coalesce("target_nox", F.lit(S.DEFAULT_TARGET_NOX)).alias("target_nox"),
        F.coalesce("p_feasible", F.lit(S.DEFAULT_P_FEASIBLE)).alias("p_feasible"),
        F.coalesce("hz_min", F.lit(S.DEFAULT_HZ_MIN)).alias("hz_min"),
        F.coalesce("hz_max", F.lit(S.DEFAULT_HZ_MAX)).alias("hz_max"),
        F.coalesce("fallback_hz", F.lit(S.DEFAULT_FALLBACK_HZ)).alias("fallback_hz"),
        # The override alone: where it is unset, the search falls back to the upper bound.
        F.col("fallback_hz").alias("fallback_override"),
    )


def model_temp(temp_in: Column, temp_out: Column, preset: Column) -> Column:
    """The model temperature: outlet for SRDD plants, inner otherwise."""
    return F.when(preset == S.PRESET_OUTLET, temp_out).otherwise(temp_in)


def with_unit_settings(df: DataFrame, settings: DataFrame, cols=None) -> DataFrame:
    """Attach unit settings (left join on unit_id; units without settings take defaults)."""
    cols = cols or [c for c in settings.columns if c != "unit_id"]
    s = settings.select("unit_id", *cols)
    out = df.join(s, "unit_id", "left")
    defaults = {
        "preset": F.lit(S.PRESET_INNER),
        "temp_role": F.lit("temp_in"),
        "has_temp_in": F.lit(True),
        "has_temp_out": F.lit(True),
        "target_nox": F.lit(S.DEFAULT_TARGET_NOX),
        "p_feasible": F.lit(S.DEFAULT_P_FEASIBLE),
        "hz_min": F.lit(S.DEFAULT_HZ_MIN),
        "hz_max": F.lit(S.DEFAULT_HZ_MAX),
        "fallback_hz": F.lit(S.DEFAULT_FALLBACK_HZ),
    }
    for c in cols:
        if c in defaults:
            out = out.withColumn(c, F.coalesce(F.col(c), defaults[c]))
    return out
