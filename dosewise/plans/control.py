"""Control-rule jobs over the historian and the plant settings.

Each job is one projection over the history rows (after one row per unit
and time) joined to the small per-unit settings dimension: no window and
no aggregation beyond the de-duplication, so they scale with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise import settings as S
from dosewise.functions.rules import advice, apply_rules, dynamic_bounds, oxygen_band, z_for_probability
from dosewise.functions.values import not_nan
from dosewise.operators.control import (
    candidate_grid,
    choose_setpoint,
    fallback_speed,
    linear_scorer,
    missing_inputs,
)
from dosewise.plans.base import CONTROL_ROWS_SQL, control_rows, settings_of, tables

# Closed-form stand-in for the process model, used to check the search and
# rule stages without a trained model: mean NOx falls 0.5 per Hz above 38 and
# 0.5 per % oxygen from 20 ppm, with unit standard deviation.
STANDIN = dict(intercept=20.0, per_hz=-0.5, per_o2=-0.5, std=1.0, hz_ref=38.0)
UPPER_BOUND_Z = 1.96


def oxygen_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allowed pump speed range of each reading from its oxygen band."""
    r = control_rows(tables(spark, base_dir))
    band = oxygen_band(F.col("o2"))
    return r.select("unit_id", "ts", "o2", band["lo"].alias("lo"), band["hi"].alias("hi"))


OXYGEN_BOUNDS_SQL = CONTROL_ROWS_SQL + """
SELECT unit_id, ts, o2,
  CASE WHEN o2 IS NULL THEN 38.0 WHEN o2 <= 4 THEN 49.0 WHEN o2 <= 5 THEN 47.0 WHEN o2 <= 6 THEN 45.0
       WHEN o2 <= 7 THEN 43.0 WHEN o2 <= 8 THEN 40.0 ELSE 38.0 END AS lo,
  CASE WHEN o2 IS NULL THEN 54.0 WHEN o2 <= 6 THEN 54.0 WHEN o2 <= 7 THEN 49.0 WHEN o2 <= 8 THEN 46.0
       WHEN o2 <= 9 THEN 44.0 WHEN o2 <= 10 THEN 42.0 WHEN o2 <= 11 THEN 40.0 WHEN o2 <= 12 THEN 39.0
       ELSE 38.0 END AS hi
FROM rows_
"""

# DuckDB expression of the first matching process rule (NULL comparisons false).
_RULE_SQL = """
  CASE WHEN coalesce(coalesce(temp_in, temp) <= 850, false) OR coalesce(temp_out <= 850, false) THEN 1
       WHEN coalesce(nox > 40, false) THEN 2
       WHEN coalesce(nox <= 7, false) OR coalesce(o2 > 10, false) THEN 3
       WHEN coalesce(coalesce(temp_in, temp) >= 1200, false) OR coalesce(temp_out >= 1000, false)
            OR coalesce(o2 <= 5, false) THEN 4
       ELSE 5 END"""

_BAND_LO_SQL = """CASE WHEN o2 IS NULL THEN 38.0 WHEN o2 <= 4 THEN 49.0 WHEN o2 <= 5 THEN 47.0
       WHEN o2 <= 6 THEN 45.0 WHEN o2 <= 7 THEN 43.0 WHEN o2 <= 8 THEN 40.0 ELSE 38.0 END"""
_BAND_HI_SQL = """CASE WHEN o2 IS NULL THEN 54.0 WHEN o2 <= 6 THEN 54.0 WHEN o2 <= 7 THEN 49.0
       WHEN o2 <= 8 THEN 46.0 WHEN o2 <= 9 THEN 44.0 WHEN o2 <= 10 THEN 42.0 WHEN o2 <= 11 THEN 40.0
       WHEN o2 <= 12 THEN 39.0 ELSE 38.0 END"""


def dynamic_bounds_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allowed speed range from the process rules (temperature, measured NOx, oxygen)."""
    r = control_rows(tables(spark, base_dir))
    b = dynamic_bounds(F.coalesce("temp_in", "temp"), F.col("temp_out"), F.col("nox"), F.col("o2"))
    return r.select("unit_id", "ts", b["rule"].alias("rule"), b["lo"].alias("lo"), b["hi"].alias("hi"))


DYNAMIC_BOUNDS_SQL = CONTROL_ROWS_SQL + f"""
, ruled AS (SELECT *, {_RULE_SQL} AS rule, {_BAND_LO_SQL} AS blo, {_BAND_HI_SQL} AS bhi FROM rows_)
SELECT unit_id, ts, CAST(rule AS INTEGER) AS rule,
  CASE WHEN rule IN (1, 3) THEN 38.0 WHEN rule IN (2, 4) THEN 54.0 ELSE blo END AS lo,
  CASE WHEN rule IN (1, 3) THEN 38.0 WHEN rule IN (2, 4) THEN 54.0 ELSE bhi END AS hi
FROM ruled
"""


def apply_rules_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage 2 (oxygen band) and stage 3 (process rules), both clamping stage 1.

    Stage 1 here is the measured speed, so the job reports where the
    operating rules would have moved the pump.
    """
    r = control_rows(tables(spark, base_dir))
    hz_2, hz_3 = apply_rules(F.col("hz"), F.col("o2"), F.col("temp_in"), F.col("temp_out"), F.col("nox"), F.col("temp"))
    return r.select("unit_id", "ts", F.col("hz").alias("hz_1"), hz_2.alias("hz_2"), hz_3.alias("hz_3"))


APPLY_RULES_SQL = CONTROL_ROWS_SQL + f"""
, ruled AS (SELECT *, {_RULE_SQL} AS rule, {_BAND_LO_SQL} AS blo, {_BAND_HI_SQL} AS bhi FROM rows_)
, b AS (SELECT *,
  CASE WHEN rule IN (1, 3) THEN 38.0 WHEN rule IN (2, 4) THEN 54.0 ELSE blo END AS dlo,
  CASE WHEN rule IN (1, 3) THEN 38.0 WHEN rule IN (2, 4) THEN 54.0 ELSE bhi END AS dhi FROM ruled)
SELECT unit_id, ts, hz AS hz_1,
  CASE WHEN hz IS NULL THEN NULL ELSE least(greatest(hz, blo), bhi) END AS hz_2,
  CASE WHEN hz IS NULL THEN NULL ELSE least(greatest(hz, dlo), dhi) END AS hz_3
FROM b
"""


def rule_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unit, how many readings have their speed range narrowed by each rule set."""
    h = tables(spark, base_dir).history_5s
    o2 = not_nan("br1_eo_o2_a")
    temp_in = not_nan("icf_ccs_fg_t_1")
    temp_out = not_nan("icf_scs_fg_t_1")
    nox = not_nan("icf_tms_nox_a")
    band = oxygen_band(o2)
    dyn = dynamic_bounds(temp_in, temp_out, nox, o2)
    lo_g, hi_g = S.GLOBAL_HZ_RANGE
    narrower_static = (band["lo"] > lo_g) | (band["hi"] < hi_g)
    narrower_dynamic = (dyn["lo"] > lo_g) | (dyn["hi"] < hi_g)
    return h.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(narrower_static).alias("n_static"),
        F.count_if(narrower_dynamic).alias("n_dynamic"),
    )


RULE_SUMMARY_SQL = f"""
WITH r AS (
  SELECT unit_id,
    CASE WHEN isnan(br1_eo_o2_a) THEN NULL ELSE br1_eo_o2_a END AS o2,
    CASE WHEN isnan(icf_ccs_fg_t_1) THEN NULL ELSE icf_ccs_fg_t_1 END AS temp_in,
    CASE WHEN isnan(icf_scs_fg_t_1) THEN NULL ELSE icf_scs_fg_t_1 END AS temp_out,
    CASE WHEN isnan(icf_tms_nox_a) THEN NULL ELSE icf_tms_nox_a END AS nox,
    NULL::DOUBLE AS temp
  FROM history_5s
), ruled AS (SELECT *, {_RULE_SQL} AS rule FROM r)
SELECT unit_id, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE o2 IS NOT NULL)::BIGINT AS n_static,
  count(*) FILTER (WHERE rule <> 5 OR o2 IS NOT NULL)::BIGINT AS n_dynamic
FROM ruled GROUP BY unit_id
"""


def upper_bound(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper NOx bound at the measured speed with the closed-form stand-in model."""
    r = control_rows(tables(spark, base_dir))
    score = linear_scorer(o2=F.col("o2"), **STANDIN)(F.col("hz"))
    ok = F.col("hz").isNotNull() & F.col("o2").isNotNull()
    mean = F.when(ok, score["mean"])
    ucb = mean + F.lit(UPPER_BOUND_Z) * score["std"]
    return r.select(
        "unit_id", "ts", mean.alias("mean"), ucb.alias("ucb"), (ucb <= F.lit(S.DEFAULT_TARGET_NOX)).alias("feasible")
    )


UPPER_BOUND_SQL = CONTROL_ROWS_SQL + """
SELECT unit_id, ts, 20 - 0.5 * (hz - 38) - 0.5 * o2 AS mean,
  20 - 0.5 * (hz - 38) - 0.5 * o2 + 1.96 AS ucb,
  (20 - 0.5 * (hz - 38) - 0.5 * o2 + 1.96) <= 10 AS feasible
FROM rows_
"""


def fallback_setpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fallback speed of the readings that cannot be scored (o2, temp or nox missing)."""
    r = control_rows(tables(spark, base_dir))
    lacking = F.col("o2").isNull() | F.col("temp").isNull() | F.col("nox").isNull()
    return r.where(lacking).select(
        "unit_id",
        "ts",
        fallback_speed(F.col("fallback_override"), F.col("hz_min"), F.col("hz_max")).alias("hz_1"),
        missing_inputs(F.col("o2"), F.col("temp"), F.col("nox")).alias("missing"),
    )


FALLBACK_SETPOINT_SQL = CONTROL_ROWS_SQL + """
SELECT unit_id, ts, least(greatest(coalesce(fallback_hz, hz_max), hz_min), hz_max) AS hz_1,
  list_filter([CASE WHEN o2 IS NULL THEN 'o2' END, CASE WHEN temp IS NULL THEN 'temp' END,
               CASE WHEN nox IS NULL THEN 'nox' END], lambda x: x IS NOT NULL) AS missing
FROM rows_ WHERE o2 IS NULL OR temp IS NULL OR nox IS NULL
"""


def choose_setpoint_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage 1 for every history row with the closed-form stand-in scorer.

    The lowest whole speed whose upper bound meets the plant's target wins,
    else the speed with the least bound; rows lacking an input take the
    fallback speed with no prediction.
    """
    r = control_rows(tables(spark, base_dir))
    cands = candidate_grid(F.col("hz_min"), F.col("hz_max"))
    scorer = linear_scorer(o2=F.col("o2"), **STANDIN)
    pick = choose_setpoint(cands, scorer, F.col("target_nox"), F.col("p_feasible"))
    lacking = F.col("o2").isNull() | F.col("temp").isNull() | F.col("nox").isNull()
    fb = fallback_speed(F.col("fallback_override"), F.col("hz_min"), F.col("hz_max"))
    r = r.withColumn("_pick", pick)
    return r.select(
        "unit_id",
        "ts",
        F.when(lacking, fb).otherwise(F.col("_pick.hz_1")).alias("hz_1"),
        F.when(~lacking, F.col("_pick.mean")).alias("pred_nox_mean"),
        F.when(~lacking, F.col("_pick.ucb")).alias("pred_nox_ucb"),
        "target_nox",
        F.when(~lacking, F.col("target_nox") - F.col("_pick.ucb")).alias("safety_gap"),
        F.col("_pick.grid_size").alias("grid_size"),
    )


CHOOSE_SETPOINT_SQL = CONTROL_ROWS_SQL + """
, z AS (SELECT *, CASE WHEN p_feasible >= 0.95 THEN 1.60 WHEN p_feasible >= 0.90 THEN 1.2816
                       WHEN p_feasible >= 0.85 THEN 1.036 WHEN p_feasible >= 0.80 THEN 0.8416 ELSE 0 END AS z
        FROM rows_)
, c AS (SELECT z.*, cand::DOUBLE AS cand,
          20 - 0.5 * (cand - 38) - 0.5 * o2 AS m,
          20 - 0.5 * (cand - 38) - 0.5 * o2 + z * 1.0 AS u
        FROM z, range(CAST(ceil(hz_min) AS BIGINT), CAST(floor(hz_max) AS BIGINT) + 1) t(cand))
, best AS (
  SELECT unit_id, ts, target_nox, o2, temp, nox, fallback_hz, hz_min, hz_max,
    arg_min(cand, (CASE WHEN u > target_nox THEN 1 ELSE 0 END) * 1e9
                  + (CASE WHEN u > target_nox THEN u ELSE 0 END) * 1e3 + cand) AS hz,
    arg_min(m, (CASE WHEN u > target_nox THEN 1 ELSE 0 END) * 1e9
                  + (CASE WHEN u > target_nox THEN u ELSE 0 END) * 1e3 + cand) AS m,
    arg_min(u, (CASE WHEN u > target_nox THEN 1 ELSE 0 END) * 1e9
                  + (CASE WHEN u > target_nox THEN u ELSE 0 END) * 1e3 + cand) AS u,
    count(*)::BIGINT AS grid_size
  FROM c GROUP BY ALL
)
SELECT unit_id, ts,
  CASE WHEN o2 IS NULL OR temp IS NULL OR nox IS NULL
       THEN least(greatest(coalesce(fallback_hz, hz_max), hz_min), hz_max) ELSE hz END AS hz_1,
  CASE WHEN o2 IS NULL OR temp IS NULL OR nox IS NULL THEN NULL ELSE m END AS pred_nox_mean,
  CASE WHEN o2 IS NULL OR temp IS NULL OR nox IS NULL THEN NULL ELSE u END AS pred_nox_ucb,
  target_nox,
  CASE WHEN o2 IS NULL OR temp IS NULL OR nox IS NULL THEN NULL ELSE target_nox - u END AS safety_gap,
  grid_size
FROM best
"""


def candidate_grid_query(
    spark: SparkSession, base_dir: str, n_candidates: int | None = None, round_to_int: bool = True
) -> DataFrame:
    """Candidate pump speeds of every unit for its plant's bounds."""
    s = settings_of(tables(spark, base_dir))
    g = s.withColumn("_c", candidate_grid(F.col("hz_min"), F.col("hz_max"), n_candidates, round_to_int))
    return g.select(
        "unit_id", F.explode("_c").alias("candidate"), F.size("_c").cast("long").alias("grid_size")
    )


CANDIDATE_GRID_SQL = """
WITH s AS (
  SELECT u.unit_id, coalesce(p.hz_min, 38.0) AS lo, coalesce(p.hz_max, 54.0) AS hi
  FROM units u LEFT JOIN plants p ON upper(trim(u.plant_code)) = upper(trim(p.plant_code))
)
SELECT unit_id, cand::DOUBLE AS candidate,
  (CAST(floor(hi) AS BIGINT) - CAST(ceil(lo) AS BIGINT) + 1)::BIGINT AS grid_size
FROM s, range(CAST(ceil(lo) AS BIGINT), CAST(floor(hi) AS BIGINT) + 1) t(cand)
"""


def z_for_probability_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """z multiplier of each plant's feasibility probability."""
    p = tables(spark, base_dir).plants
    prob = F.coalesce(F.col("p_feasible"), F.lit(S.DEFAULT_P_FEASIBLE))
    return p.select("plant_code", prob.alias("p"), z_for_probability(prob).alias("z"))


Z_FOR_PROBABILITY_SQL = """
SELECT plant_code, coalesce(p_feasible, 0.90) AS p,
  CASE WHEN coalesce(p_feasible, 0.90) >= 0.95 THEN 1.60 WHEN coalesce(p_feasible, 0.90) >= 0.90 THEN 1.2816
       WHEN coalesce(p_feasible, 0.90) >= 0.85 THEN 1.036 WHEN coalesce(p_feasible, 0.90) >= 0.80 THEN 0.8416
       ELSE 0.0 END AS z
FROM plants
"""


def attach_plant_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unit's effective control settings."""
    return settings_of(tables(spark, base_dir)).drop("fallback_override")


ATTACH_PLANT_SETTINGS_SQL = """
SELECT u.unit_id, upper(trim(u.plant_code)) AS plant_code, coalesce(p.preset, 'SRS1') AS preset,
  CASE WHEN p.preset = 'SRDD' THEN 'temp_out' ELSE 'temp_in' END AS temp_role,
  coalesce(p.has_temp_in, true) AS has_temp_in, coalesce(p.has_temp_out, true) AS has_temp_out,
  coalesce(p.target_nox, 10.0) AS target_nox, coalesce(p.p_feasible, 0.90) AS p_feasible,
  coalesce(p.hz_min, 38.0) AS hz_min, coalesce(p.hz_max, 54.0) AS hz_max,
  coalesce(p.fallback_hz, 43.0) AS fallback_hz
FROM units u LEFT JOIN plants p ON upper(trim(u.plant_code)) = upper(trim(p.plant_code))
"""


def advisory_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dose more / dose less / hold label of every published forecast."""
    a = tables(spark, base_dir).published_actions
    return a.select("unit_id", "time", F.col("SNR_NOX_PRED").alias("nox_forecast"), advice("SNR_NOX_PRED").alias("advice"))


ADVISORY_BAND_SQL = """
SELECT unit_id, time, SNR_NOX_PRED AS nox_forecast,
  CASE WHEN SNR_NOX_PRED IS NULL THEN NULL WHEN SNR_NOX_PRED > 12 THEN 'increase'
       WHEN SNR_NOX_PRED < 8 THEN 'decrease' ELSE 'hold' END AS advice
FROM published_actions
"""
