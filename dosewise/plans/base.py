"""Shared inputs of the jobs: control rows, bucketed feed and unit settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.functions.times import bucket_end_micros, micros
from dosewise.operators.timeseries import bucket_means
from dosewise.sources import feed as feed_src
from dosewise.sources import history as hist_src
from dosewise.sources.plants import model_temp, unit_settings, with_unit_settings
from dosewise.session import checkpoint_dir
from dosewise.sources.tables import Tables

READINGS = ("o2", "hz", "temp_in", "temp_out", "nox")
BUCKET_VALUES = ("o2", "hz", "temp_in", "temp_out", "nox", "ai")

# SQL (DuckDB) of the history rows used by the control jobs: one row per unit
# and time, the copy with the greatest NOx, NaN readings as NULL, plus the
# unit's plant settings over the defaults.
HISTORY_PICK_ORDER_SQL = (
    "(icf_tms_nox_a IS NOT NULL) DESC, (snr_pmp_uw_s_1 IS NOT NULL) DESC, (br1_eo_o2_a IS NOT NULL) DESC, (icf_ccs_fg_t_1 IS NOT NULL) DESC, (icf_scs_fg_t_1 IS NOT NULL) DESC, (icf_tms_o2_a IS NOT NULL) DESC, (nox_value IS NOT NULL) DESC, (o2b_value IS NOT NULL) DESC, (acc_snr_ai_1a IS NOT NULL) DESC, (act_status IS NOT NULL) DESC, (incineratorstatus IS NOT NULL) DESC, (nox_eq_status IS NOT NULL) DESC, (o2b_eq_status IS NOT NULL) DESC, "
    "icf_tms_nox_a DESC, snr_pmp_uw_s_1 DESC, br1_eo_o2_a DESC, icf_ccs_fg_t_1 DESC, icf_scs_fg_t_1 DESC, icf_tms_o2_a DESC, nox_value DESC, o2b_value DESC, acc_snr_ai_1a DESC, act_status DESC, incineratorstatus DESC, nox_eq_status DESC, o2b_eq_status DESC"
)

CONTROL_ROWS_SQL = """
WITH h AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY unit_id, _time_gateway
      ORDER BY (icf_tms_nox_a IS NOT NULL) DESC, (snr_pmp_uw_s_1 IS NOT NULL) DESC, (br1_eo_o2_a IS NOT NULL) DESC, (icf_ccs_fg_t_1 IS NOT NULL) DESC, (icf_scs_fg_t_1 IS NOT NULL) DESC, (icf_tms_o2_a IS NOT NULL) DESC, (nox_value IS NOT NULL) DESC, (o2b_value IS NOT NULL) DESC, (acc_snr_ai_1a IS NOT NULL) DESC, (act_status IS NOT NULL) DESC, (incineratorstatus IS NOT NULL) DESC, (nox_eq_status IS NOT NULL) DESC, (o2b_eq_status IS NOT NULL) DESC,
               icf_tms_nox_a DESC, snr_pmp_uw_s_1 DESC, br1_eo_o2_a DESC, icf_ccs_fg_t_1 DESC, icf_scs_fg_t_1 DESC, icf_tms_o2_a DESC, nox_value DESC, o2b_value DESC, acc_snr_ai_1a DESC, act_status DESC, incineratorstatus DESC, nox_eq_status DESC, o2b_eq_status DESC) AS rn_
    FROM history_5s) WHERE rn_ = 1
), s AS (
  SELECT u.unit_id,
         coalesce(p.preset, 'SRS1') AS preset,
         coalesce(p.target_nox, 10.0) AS target_nox,
         coalesce(p.p_feasible, 0.90) AS p_feasible,
         coalesce(p.hz_min, 38.0) AS hz_min,
         coalesce(p.hz_max, 54.0) AS hz_max,
         p.fallback_hz AS fallback_hz
  FROM units u LEFT JOIN plants p ON upper(trim(u.plant_code)) = upper(trim(p.plant_code))
), r AS (
  SELECT h.unit_id, h._time_gateway AS ts,
         CASE WHEN isnan(snr_pmp_uw_s_1) THEN NULL ELSE snr_pmp_uw_s_1 END AS hz,
         CASE WHEN isnan(br1_eo_o2_a) THEN NULL ELSE br1_eo_o2_a END AS o2,
         CASE WHEN isnan(icf_ccs_fg_t_1) THEN NULL ELSE icf_ccs_fg_t_1 END AS temp_in,
         CASE WHEN isnan(icf_scs_fg_t_1) THEN NULL ELSE icf_scs_fg_t_1 END AS temp_out,
         CASE WHEN isnan(icf_tms_nox_a) THEN NULL ELSE icf_tms_nox_a END AS nox,
         coalesce(s.preset, 'SRS1') AS preset,
         coalesce(s.target_nox, 10.0) AS target_nox,
         coalesce(s.p_feasible, 0.90) AS p_feasible,
         coalesce(s.hz_min, 38.0) AS hz_min,
         coalesce(s.hz_max, 54.0) AS hz_max,
         s.fallback_hz AS fallback_hz
  FROM h LEFT JOIN s ON h.unit_id = s.unit_id
), rows_ AS (
  SELECT *, CASE WHEN preset = 'SRDD' THEN temp_out ELSE temp_in END AS temp FROM r
)
"""

# SQL (DuckDB) of the feed in right-closed 5 s buckets: readable UTC times,
# exact copies once, each tag the mean of its finite values.
FEED_BUCKETS_SQL = r"""
WITH pts AS (
  SELECT DISTINCT unit_id, time, BR1_EO_O2_A, SNR_PMP_UW_S_1, ICF_CCS_FG_T_1, ICF_SCS_FG_T_1,
         ICF_TMS_NOX_A, ACC_SNR_AI_1A, ACT_STATUS
  FROM feed_points
), parsed AS (
  SELECT *, CASE WHEN regexp_matches(time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)?$')
            THEN try_strptime(replace(regexp_replace(time, '(Z|\+00:00)$', ''), 'T', ' '),
                              ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS t
  FROM pts
), readable AS (
  SELECT *, epoch_us(t) AS us FROM parsed WHERE t >= TIMESTAMP '2000-01-01'
), labelled0 AS (
  SELECT *, us + ((5000000 - us % 5000000) % 5000000) AS label_us FROM readable
), labelled AS (
  SELECT *, max(CASE WHEN ACT_STATUS IS NOT NULL THEN us END)
              OVER (PARTITION BY unit_id, label_us) AS status_us
  FROM labelled0
), buckets AS (
  SELECT unit_id, label_us,
    avg(CASE WHEN isfinite(BR1_EO_O2_A) THEN BR1_EO_O2_A END) AS o2,
    avg(CASE WHEN isfinite(SNR_PMP_UW_S_1) THEN SNR_PMP_UW_S_1 END) AS hz,
    avg(CASE WHEN isfinite(ICF_CCS_FG_T_1) THEN ICF_CCS_FG_T_1 END) AS temp_in,
    avg(CASE WHEN isfinite(ICF_SCS_FG_T_1) THEN ICF_SCS_FG_T_1 END) AS temp_out,
    avg(CASE WHEN isfinite(ICF_TMS_NOX_A) THEN ICF_TMS_NOX_A END) AS nox,
    avg(CASE WHEN isfinite(ACC_SNR_AI_1A) THEN ACC_SNR_AI_1A END) AS ai,
    max(ACT_STATUS) FILTER (WHERE us = status_us) AS act_status,
    count(*) AS n_points
  FROM labelled GROUP BY unit_id, label_us
)
"""


def stored(df: DataFrame) -> DataFrame:
    """The rows computed once into the shared checkpoint folder and read back.

    Jobs whose plan reads an intermediate table several times (every
    unbounded look-back adds a per-chunk summary branch, every self join a
    second side) read it from there instead of recomputing it from the raw
    tables for each branch.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tables(spark: SparkSession, base_dir: str, models_dir: str | None = None) -> Tables:
    return Tables(spark, base_dir, models_dir)


def settings_of(t: Tables) -> DataFrame:
    return unit_settings(t.units, t.plants)


def control_rows(t: Tables, dedup: bool = True, settings_cols=None) -> DataFrame:
    """History rows with role columns, plant settings and the model temperature.

    With ``dedup`` one row per unit and time stamp is kept.
    """
    h = t.history_5s
    if dedup:
        h = hist_src.dedup_history(h)
    rows = hist_src.with_roles(h)
    cols = settings_cols or ["preset", "target_nox", "p_feasible", "hz_min", "hz_max", "fallback_override"]
    rows = with_unit_settings(rows, settings_of(t), cols)
    return rows.withColumn("temp", model_temp(F.col("temp_in"), F.col("temp_out"), F.col("preset")))


def feed_buckets(t: Tables, with_status: bool = True) -> DataFrame:
    """The feed in right-closed 5 s buckets per unit, with ``_us`` (label micros)."""
    pts = feed_src.readable_points(t.feed_points).withColumn("_label_us", bucket_end_micros(micros("ts")))
    # One shuffle by (unit, label) serves both the removal of exact copies
    # (the label is a function of the time) and the bucket aggregate.
    pts = pts.repartition("unit_id", "_label_us")
    pts = feed_src.with_roles(feed_src.distinct_points(pts, ("_label_us",)), keep=("_label_us",))
    b = bucket_means(pts, BUCKET_VALUES, ("act_status",) if with_status else ())
    return b.withColumn("_us", micros("ts"))
