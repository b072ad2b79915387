"""Reports on how the control loop did, from what it published and what was measured."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise import settings as S
from dosewise.functions.rules import z_for_probability
from dosewise.functions.times import US, bucket_end_micros, micros, utc_to_wall
from dosewise.functions.values import finite
from dosewise.operators import gp
from dosewise.operators.control import candidate_grid, choose_from_scores
from dosewise.operators.releases import in_force, process_parameters
from dosewise.operators.timeseries import ffill_rows, grid_reindex
from dosewise.plans.base import FEED_BUCKETS_SQL, READINGS, feed_buckets, settings_of, stored, tables
from dosewise.plans.replay import REPLAY_FFILL_SEC
from dosewise.sources.plants import model_temp, with_unit_settings

HIGH_NOX = 30.0  # a forecast or reading above this counts as a spike in the report


def control_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unit and plant-local day: forecast error, spikes caught and missed, pump following, NOx over target.

    A setpoint is compared with the pump speed measured in its own 5 s bucket
    and with the NOx measured 60 s later. Repeated copies of a setpoint count
    once, and measures without any rows are NULL.
    """
    t = tables(spark, base_dir)
    # Each bucket gives its speed to its own label and its NOx to the label 60 s
    # before, so that one pass over the feed serves both comparisons.
    ahead = F.lit(S.LABEL_DELTA_SEC * US)
    none = F.lit(None).cast("double")
    given = F.array(
        F.struct(F.col("_us").alias("label"), F.round("hz", 6).alias("speed"), none.alias("actual")),
        F.struct((F.col("_us") - ahead).alias("label"), none.alias("speed"), F.round("nox", 6).alias("actual")),
    )
    measured = feed_buckets(t, with_status=False).select("unit_id", F.inline(given))
    measured = measured.groupBy("unit_id", "label").agg(F.max("speed").alias("speed"), F.max("actual").alias("actual"))

    published = t.published_actions.distinct().select(
        "unit_id",
        utc_to_wall("time").cast("date").alias("day"),
        bucket_end_micros(micros("time")).alias("label"),
        finite("ACT_SNR_PMP_BO_0").alias("setpoint"),
        finite("SNR_NOX_PRED").alias("forecast"),
    )
    rows = with_unit_settings(published.join(measured, ["unit_id", "label"], "left"), settings_of(t), ["target_nox"])
    error = F.col("forecast") - F.col("actual")
    high_forecast, high_actual = F.col("forecast") > HIGH_NOX, F.col("actual") > HIGH_NOX
    return rows.groupBy("unit_id", "day").agg(
        F.count(F.lit(1)).alias("n_setpoints"),
        F.count(error).alias("n_checked"),
        F.avg(F.abs(error)).alias("forecast_mae"),
        F.avg(error).alias("forecast_bias"),
        F.count_if(high_forecast & high_actual).alias("n_caught"),
        F.count_if(~high_forecast & high_actual).alias("n_missed"),
        F.count_if(high_forecast & ~high_actual).alias("n_false"),
        F.avg(F.abs(F.col("setpoint") - F.col("speed"))).alias("speed_gap"),
        F.avg((F.col("actual") > F.col("target_nox")).cast("double")).alias("over_target"),
    )


CONTROL_REPORT_SQL = FEED_BUCKETS_SQL + """
, target AS (
  SELECT u.unit_id, p.target_nox FROM units u LEFT JOIN plants p ON upper(trim(u.plant_code)) = upper(trim(p.plant_code))
), published AS (
  SELECT unit_id, epoch_us(time) AS us,
    CASE WHEN isfinite(ACT_SNR_PMP_BO_0) THEN ACT_SNR_PMP_BO_0 END AS setpoint,
    CASE WHEN isfinite(SNR_NOX_PRED) THEN SNR_NOX_PRED END AS forecast
  FROM (SELECT DISTINCT * FROM published_actions)
), joined AS (
  SELECT a.unit_id, (make_timestamp(a.us) + INTERVAL 9 HOUR)::DATE AS day, a.setpoint, a.forecast,
    round(now.hz, 6) AS speed, round(later.nox, 6) AS actual, coalesce(target.target_nox, 10.0) AS target_nox
  FROM published a
  LEFT JOIN buckets now ON now.unit_id = a.unit_id AND a.us > now.label_us - 5000000 AND a.us <= now.label_us
  LEFT JOIN buckets later ON later.unit_id = a.unit_id
    AND a.us + 60000000 > later.label_us - 5000000 AND a.us + 60000000 <= later.label_us
  LEFT JOIN target ON target.unit_id = a.unit_id
)
SELECT unit_id, day, count(*) AS n_setpoints, count(forecast - actual) AS n_checked,
  avg(abs(forecast - actual)) AS forecast_mae, avg(forecast - actual) AS forecast_bias,
  count(*) FILTER (WHERE forecast > 30 AND actual > 30) AS n_caught,
  count(*) FILTER (WHERE forecast <= 30 AND actual > 30) AS n_missed,
  count(*) FILTER (WHERE forecast > 30 AND actual <= 30) AS n_false,
  avg(abs(setpoint - speed)) AS speed_gap,
  avg(CASE WHEN actual > target_nox THEN 1.0 WHEN actual IS NOT NULL THEN 0.0 END) AS over_target
FROM joined GROUP BY unit_id, day
"""


def model_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each released process model is off, per day in which it was in force.

    Only buckets that hold all readings themselves count, none that were
    carried forward. Coverage is the share of readings below the upper bound
    that the setpoint search relies on; the plant's setting promises
    ``p_feasible``.
    """
    t = tables(spark, base_dir)
    rows = with_unit_settings(feed_buckets(t, with_status=False), settings_of(t), ["preset", "p_feasible"])
    rows = rows.withColumn("temp", model_temp(F.col("temp_in"), F.col("temp_out"), F.col("preset")))
    rows = rows.select("unit_id", "ts", "hz", "o2", "temp", "nox", "p_feasible").dropna(subset=["hz", "o2", "temp", "nox"])
    rows = stored(in_force(rows, t.process_models, "unit_id", F.col("ts"), "model_id").where("model_id is not null"))
    scored = gp.score_candidates(rows.withColumn("_speed", F.array("hz")), process_parameters(t.process_models, "model_id"),
                                 "_speed", "o2", "temp", "ts", key="model_id")
    mean, std = F.col("gp_mean")[0], F.col("gp_std")[0]
    return scored.groupBy("model_id", utc_to_wall("ts").cast("date").alias("day")).agg(
        F.first("unit_id").alias("unit_id"),
        F.count("*").alias("n_rows"),
        F.avg(F.abs(mean - F.col("nox"))).alias("mae"),
        F.avg(mean - F.col("nox")).alias("bias"),
        F.avg((F.col("nox") <= mean + z_for_probability("p_feasible") * std).cast("double")).alias("coverage"),
        F.first("p_feasible").alias("p_feasible"),
    )


def target_tradeoff(spark: SparkSession, base_dir: str, targets: Sequence[float] = (8.0, 9.0, 10.0, 11.0, 12.0)) -> DataFrame:
    """What other NOx targets would cost each unit in pump speed, and how often they could be met.

    All candidate speeds of a step are scored once; each target then picks
    from the same scores, as the setpoint search does.
    """
    t = tables(spark, base_dir)
    rows = grid_reindex(feed_buckets(t, with_status=False).select("unit_id", "ts", *READINGS), "unit_id", "ts", S.STEP_SEC, ntz=False)
    rows = ffill_rows(rows, ["unit_id"], "_us", READINGS, REPLAY_FFILL_SEC // S.STEP_SEC)
    rows = with_unit_settings(rows, settings_of(t), ["preset", "p_feasible", "hz_min", "hz_max"])
    rows = rows.withColumn("temp", model_temp(F.col("temp_in"), F.col("temp_out"), F.col("preset"))).dropna(subset=["o2", "temp", "nox"])
    rows = in_force(rows, t.process_models, "unit_id", F.col("ts"), "process_model").where("process_model is not null")
    rows = stored(rows.select("unit_id", "ts", "o2", "temp", "p_feasible", "process_model", candidate_grid(F.col("hz_min"), F.col("hz_max")).alias("speeds")))
    scored = gp.score_candidates(rows, process_parameters(t.process_models, "process_model"), "speeds", "o2", "temp", "ts", key="process_model")
    wanted = F.explode(F.array(*(F.lit(float(x)) for x in sorted(set(targets))))).alias("target")
    scored = scored.select("unit_id", "speeds", "gp_mean", "gp_std", "p_feasible", wanted)
    pick = choose_from_scores(F.col("speeds"), F.col("gp_mean"), F.col("gp_std"), F.col("target"), F.col("p_feasible"))
    return scored.select("unit_id", "target", pick.alias("pick")).groupBy("unit_id", "target").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("pick.ucb") <= F.col("target")).alias("n_met"),
        F.avg("pick.hz_1").alias("mean_hz"),
        F.avg("pick.mean").alias("mean_nox"),
    )
