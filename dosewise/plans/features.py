"""Jobs over the gateway feed in 5 s buckets: fills, rates, rolling features,
future labels, spike weights and the forecast training rows.

The feed is bucketed once per job with a (unit, label) hash aggregate;
every later window is a bounded range per (unit, chunk) or an unbounded
carry completed through per-chunk summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise import settings as S
from dosewise.operators.features import (
    feature_array,
    feature_columns,
    mean_std_names,
    momentum_names,
    rolling_features,
    with_rates,
)
from dosewise.operators.labels import episodes, high_rows, spike_labels
from dosewise.operators.timeseries import (
    ffill_rows,
    ffill_unbounded as ffill_all,
    grid_reindex,
    interpolate_by_position,
    shifted_value,
)
from dosewise.plans.base import FEED_BUCKETS_SQL, feed_buckets, settings_of, stored, tables
from dosewise.session import work_dir
from dosewise.sources.plants import model_temp, with_unit_settings
from dosewise.sources.tables import Tables

KEYS = ["unit_id"]
FILL_COLS = ("o2", "hz", "temp_in", "temp_out", "nox")
FEATURE_BASE = ("nox", "o2", "temp_in", "temp_out")
FEATURE_BASE_OUTLET = ("nox", "o2", "temp_out")


def bucket_feed_5s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each unit's 1 s points averaged into right-closed 5 s buckets."""
    b = feed_buckets(tables(spark, base_dir))
    return b.select("unit_id", "ts", "o2", "hz", "temp_in", "temp_out", "nox", "ai", "act_status", "n_points")


BUCKET_FEED_5S_SQL = FEED_BUCKETS_SQL + """
SELECT unit_id, make_timestamp(label_us) AS ts, o2, hz, temp_in, temp_out, nox, ai, act_status,
  n_points::BIGINT AS n_points FROM buckets
"""


def ffill_limited(spark: SparkSession, base_dir: str, limit_sec: int = S.FFILL_LIMIT_SEC) -> DataFrame:
    """Buckets on each unit's 5 s grid, readings carried forward at most ``limit_sec``."""
    b = feed_buckets(tables(spark, base_dir)).select("unit_id", "ts", *FILL_COLS)
    g = grid_reindex(b, "unit_id", "ts", S.STEP_SEC, ntz=False)
    g = ffill_rows(g, KEYS, "_us", FILL_COLS, limit_sec // S.STEP_SEC)
    return g.select("unit_id", "ts", "is_real", *FILL_COLS)


FFILL_LIMITED_SQL = FEED_BUCKETS_SQL + """
, b AS (SELECT unit_id, min(label_us) AS lo, max(label_us) AS hi FROM buckets GROUP BY unit_id)
, spine AS (SELECT unit_id, unnest(generate_series(lo, hi, 5000000)) AS label_us FROM b)
, g AS (SELECT s.unit_id, s.label_us, k.label_us IS NOT NULL AS is_real, k.o2, k.hz, k.temp_in, k.temp_out, k.nox
        FROM spine s LEFT JOIN buckets k USING (unit_id, label_us))
SELECT unit_id, make_timestamp(label_us) AS ts, is_real,
  coalesce(o2, last(o2 IGNORE NULLS) OVER w) AS o2, coalesce(hz, last(hz IGNORE NULLS) OVER w) AS hz,
  coalesce(temp_in, last(temp_in IGNORE NULLS) OVER w) AS temp_in,
  coalesce(temp_out, last(temp_out IGNORE NULLS) OVER w) AS temp_out,
  coalesce(nox, last(nox IGNORE NULLS) OVER w) AS nox
FROM g WINDOW w AS (PARTITION BY unit_id ORDER BY label_us RANGE BETWEEN 20000000 PRECEDING AND CURRENT ROW)
"""


def ffill_unbounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bucketed readings carried forward without limit; ``n_filled`` per row."""
    b = stored(feed_buckets(tables(spark, base_dir)).select("unit_id", "ts", "_us", *FILL_COLS))
    b = b.withColumn("_missing", F.array(*[F.col(c).isNull() for c in FILL_COLS]))
    f = ffill_all(b, KEYS, "_us", FILL_COLS)
    was = F.col("_missing")
    n_filled = sum(
        F.when(was[i] & F.col(c).isNotNull(), 1).otherwise(0) for i, c in enumerate(FILL_COLS)
    ).cast("int")
    return f.select("unit_id", "ts", *FILL_COLS, n_filled.alias("n_filled"))


FFILL_UNBOUNDED_SQL = FEED_BUCKETS_SQL + """
, f AS (
  SELECT unit_id, label_us, o2, hz, temp_in, temp_out, nox,
    coalesce(o2, last(o2 IGNORE NULLS) OVER w) AS fo2, coalesce(hz, last(hz IGNORE NULLS) OVER w) AS fhz,
    coalesce(temp_in, last(temp_in IGNORE NULLS) OVER w) AS fti,
    coalesce(temp_out, last(temp_out IGNORE NULLS) OVER w) AS fto,
    coalesce(nox, last(nox IGNORE NULLS) OVER w) AS fnox
  FROM buckets WINDOW w AS (PARTITION BY unit_id ORDER BY label_us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT unit_id, make_timestamp(label_us) AS ts, fo2 AS o2, fhz AS hz, fti AS temp_in, fto AS temp_out, fnox AS nox,
  ((o2 IS NULL AND fo2 IS NOT NULL)::INT + (hz IS NULL AND fhz IS NOT NULL)::INT
   + (temp_in IS NULL AND fti IS NOT NULL)::INT + (temp_out IS NULL AND fto IS NOT NULL)::INT
   + (nox IS NULL AND fnox IS NOT NULL)::INT)::INT AS n_filled
FROM f
"""


def interpolate_both(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gap filled by row position; edges take the nearest known value."""
    b = stored(feed_buckets(tables(spark, base_dir)).select("unit_id", "ts", "_us", *FILL_COLS))
    f = interpolate_by_position(b, KEYS, "_us", FILL_COLS)
    return f.select("unit_id", "ts", *FILL_COLS)


def _position_fill_sql(c: str) -> str:
    return f"""coalesce({c},
      CASE WHEN p_{c} IS NOT NULL AND n_{c} IS NOT NULL
           THEN pv_{c} + (nv_{c} - pv_{c}) * (rn - p_{c}) / (n_{c} - p_{c}) END, pv_{c}, nv_{c}) AS {c}"""


def _position_neighbours_sql(c: str) -> str:
    return f"""last(CASE WHEN {c} IS NOT NULL THEN rn END IGNORE NULLS) OVER wp AS p_{c},
    last({c} IGNORE NULLS) OVER wp AS pv_{c},
    first(CASE WHEN {c} IS NOT NULL THEN rn END IGNORE NULLS) OVER wn AS n_{c},
    first({c} IGNORE NULLS) OVER wn AS nv_{c}"""


INTERPOLATE_BOTH_SQL = FEED_BUCKETS_SQL + f"""
, r AS (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY label_us) AS rn FROM buckets)
, nb AS (
  SELECT *, {", ".join(_position_neighbours_sql(c) for c in FILL_COLS)}
  FROM r WINDOW wp AS (PARTITION BY unit_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                wn AS (PARTITION BY unit_id ORDER BY rn ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT unit_id, make_timestamp(label_us) AS ts, {", ".join(_position_fill_sql(c) for c in FILL_COLS)} FROM nb
"""


def rate_per_second(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change per second of each reading from the unit's preceding bucket."""
    b = stored(feed_buckets(tables(spark, base_dir)).select("unit_id", "ts", "_us", *FEATURE_BASE))
    r = with_rates(b, KEYS, "_us", FEATURE_BASE)
    return r.select("unit_id", "ts", *[f"{c}_rate" for c in FEATURE_BASE])


RATE_PER_SECOND_SQL = FEED_BUCKETS_SQL + """
, l AS (SELECT *, lag(label_us) OVER w AS pt, lag(nox) OVER w AS pnox, lag(o2) OVER w AS po2,
          lag(temp_in) OVER w AS pti, lag(temp_out) OVER w AS pto
        FROM buckets WINDOW w AS (PARTITION BY unit_id ORDER BY label_us))
SELECT unit_id, make_timestamp(label_us) AS ts,
  (nox - pnox) / ((label_us - pt) / 1e6) AS nox_rate, (o2 - po2) / ((label_us - pt) / 1e6) AS o2_rate,
  (temp_in - pti) / ((label_us - pt) / 1e6) AS temp_in_rate, (temp_out - pto) / ((label_us - pt) / 1e6) AS temp_out_rate
FROM l
"""


def rolling_mean_std(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing mean and sample std of each reading over 60, 180, 300 and 600 s."""
    b = feed_buckets(tables(spark, base_dir)).select("unit_id", "ts", "_us", *FEATURE_BASE)
    f = rolling_features(b, KEYS, "_us", FEATURE_BASE, S.MEAN_STD_WINDOWS, ())
    return f.select("unit_id", "ts", *[n for c in FEATURE_BASE for n in mean_std_names(c)])


def _mean_std_sql(c: str) -> str:
    parts = []
    for s in S.MEAN_STD_WINDOWS:
        frame = f"(PARTITION BY unit_id ORDER BY label_us RANGE BETWEEN {s * 1_000_000 - 1} PRECEDING AND CURRENT ROW)"
        parts.append(f"avg({c}) OVER {frame} AS {c}_mean_{s}s, stddev_samp({c}) OVER {frame} AS {c}_std_{s}s")
    return ", ".join(parts)


ROLLING_MEAN_STD_SQL = FEED_BUCKETS_SQL + f"""
SELECT unit_id, make_timestamp(label_us) AS ts, {", ".join(_mean_std_sql(c) for c in FEATURE_BASE)} FROM buckets
"""


def rolling_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest rise and fall rates of each reading over trailing 15, 30 and 60 s."""
    b = stored(feed_buckets(tables(spark, base_dir)).select("unit_id", "ts", "_us", *FEATURE_BASE))
    r = with_rates(b, KEYS, "_us", FEATURE_BASE)
    f = rolling_features(r, KEYS, "_us", FEATURE_BASE, (), S.MOMENTUM_WINDOWS)
    return f.select("unit_id", "ts", *[n for c in FEATURE_BASE for n in momentum_names(c)])


def _momentum_sql(c: str) -> str:
    parts = []
    for s in S.MOMENTUM_WINDOWS:
        frame = f"(PARTITION BY unit_id ORDER BY label_us RANGE BETWEEN {s * 1_000_000 - 1} PRECEDING AND CURRENT ROW)"
        parts.append(
            f"max({c}_rate) OVER {frame} AS {c}_momentum_max_up_{s}s, min({c}_rate) OVER {frame} AS {c}_momentum_max_down_{s}s"
        )
    return ", ".join(parts)


ROLLING_MOMENTUM_SQL = FEED_BUCKETS_SQL + f"""
, l AS (SELECT *, lag(label_us) OVER w AS pt, lag(nox) OVER w AS pnox, lag(o2) OVER w AS po2,
          lag(temp_in) OVER w AS pti, lag(temp_out) OVER w AS pto
        FROM buckets WINDOW w AS (PARTITION BY unit_id ORDER BY label_us))
, r AS (SELECT unit_id, label_us,
  (nox - pnox) / ((label_us - pt) / 1e6) AS nox_rate, (o2 - po2) / ((label_us - pt) / 1e6) AS o2_rate,
  (temp_in - pti) / ((label_us - pt) / 1e6) AS temp_in_rate, (temp_out - pto) / ((label_us - pt) / 1e6) AS temp_out_rate
  FROM l)
SELECT unit_id, make_timestamp(label_us) AS ts, {", ".join(_momentum_sql(c) for c in FEATURE_BASE)} FROM r
"""


def feature_rows(t: Tables, buckets: DataFrame | None = None) -> DataFrame:
    """Per bucket: the 60 (inner temperature present) or 45 (SRDD) forecast features.

    Adds ``features`` (ordered array, NULL entries kept), ``n_features`` and
    ``preset``; keeps the named feature columns too.
    """
    b = buckets if buckets is not None else stored(feed_buckets(t))
    b = b.select("unit_id", "ts", "_us", *FEATURE_BASE, "hz")
    r = with_rates(b, KEYS, "_us", FEATURE_BASE)
    f = rolling_features(r, KEYS, "_us", FEATURE_BASE)
    f = with_unit_settings(f, settings_of(t), ["preset"])
    full = feature_columns(FEATURE_BASE)
    outlet = feature_columns(FEATURE_BASE_OUTLET)
    is_outlet = F.col("preset") == S.PRESET_OUTLET
    return f.withColumn(
        "features", F.when(is_outlet, feature_array(outlet)).otherwise(feature_array(full))
    ).withColumn("n_features", F.size("features").cast("int"))


def forecast_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full forecast feature row of every 5 s bucket."""
    f = feature_rows(tables(spark, base_dir))
    return f.select("unit_id", "ts", "n_features", "features")


def future_label(spark: SparkSession, base_dir: str, delta_sec: int = S.LABEL_DELTA_SEC) -> DataFrame:
    """NOx of the same unit's bucket exactly ``delta_sec`` later."""
    b = stored(feed_buckets(tables(spark, base_dir)).select("unit_id", "ts", "_us", "nox"))
    j = shifted_value(b, KEYS, "_us", "nox", delta_sec, "label")
    return j.select("unit_id", "ts", "nox", "label", F.col("label").isNotNull().alias("has_label"))


FUTURE_LABEL_SQL = FEED_BUCKETS_SQL + """
SELECT a.unit_id, make_timestamp(a.label_us) AS ts, a.nox, b.nox AS label, b.nox IS NOT NULL AS has_label
FROM buckets a LEFT JOIN buckets b ON a.unit_id = b.unit_id AND b.label_us = a.label_us + 60000000
"""


def _labelled(t: Tables):
    b = stored(feed_buckets(t).select("unit_id", "ts", "_us", "nox"))
    rows, intervals = spike_labels(b, KEYS, "_us")
    return b, rows, intervals


def spike_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Low-to-high NOx transitions and their intervals shifted back by the horizon."""
    _, _, iv = _labelled(tables(spark, base_dir))
    delta = F.lit(S.LABEL_DELTA_SEC * 1_000_000)
    return iv.select(
        "unit_id",
        "interval_id",
        F.timestamp_micros("_low_t").alias("t_low_first"),
        F.timestamp_micros("_h").alias("t_high_first"),
        F.timestamp_micros(F.col("_low_t") - delta).alias("shifted_start"),
        F.timestamp_micros(F.col("_h") - delta).alias("shifted_end"),
        ((F.col("_h") - F.col("_low_t")) / 1_000_000).cast("double").alias("duration_sec"),
        "n_rows_hit",
        "low_value_at_first",
    )


def spike_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label 60 s ahead, spike flag and weight 10 or 1 for every bucket."""
    _, rows, _ = _labelled(tables(spark, base_dir))
    return rows.select(
        "unit_id",
        F.timestamp_micros("_us").alias("ts"),
        "label",
        "has_label",
        "in_interval",
        "is_spike",
        F.col("spike_weight").alias("weight"),
    )


def high_band_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spike weights, then weight 3 for rows whose label is inside the high band."""
    _, rows, _ = _labelled(tables(spark, base_dir))
    return rows.select("unit_id", F.timestamp_micros("_us").alias("ts"), "label", "weight")


def weight_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unit and weight: rows, share of the unit's buckets, unlabelled rows and interval count."""
    _, rows, iv = _labelled(tables(spark, base_dir))
    per_unit = rows.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("_n_unit"), F.count_if(~F.col("has_label")).alias("n_unlabelled")
    )
    n_iv = iv.groupBy("unit_id").agg(F.count(F.lit(1)).alias("n_intervals"))
    w = rows.groupBy("unit_id", "weight").agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        w.join(per_unit, "unit_id")
        .join(n_iv, "unit_id", "left")
        .select(
            "unit_id",
            "weight",
            "n_rows",
            (F.col("n_rows") / F.col("_n_unit")).alias("share"),
            "n_unlabelled",
            F.coalesce("n_intervals", F.lit(0)).cast("long").alias("n_intervals"),
        )
    )


def all_features(features: str) -> Column:
    """An array of all features; rows of plants without an inner temperature have its features as missing ones."""
    outlet, full = feature_columns(FEATURE_BASE_OUTLET), feature_columns(FEATURE_BASE)
    places = F.array(*(F.col(features)[outlet.index(f)] if f in outlet else F.lit(None).cast("double") for f in full))
    return F.when(F.size(features) == len(full), F.col(features)).otherwise(places)


def training_rows(t: Tables, drop_missing: bool = False, buckets: DataFrame | None = None) -> DataFrame:
    """Labelled, weighted forecast training rows with their ordered features.

    ``buckets`` (unit_id, ts, _us and the readings) defaults to the feed's
    5 s buckets.
    """
    b = buckets if buckets is not None else stored(feed_buckets(t))
    rows, _ = spike_labels(b.select("unit_id", "ts", "_us", "nox"), KEYS, "_us")
    f = feature_rows(t, b)
    j = f.join(rows.select("unit_id", "_us", "label", "is_spike", "weight"), ["unit_id", "_us"])
    j = j.where(F.col("label").isNotNull())
    if drop_missing:
        j = j.where(F.forall("features", lambda x: x.isNotNull()))
    return j


def forecast_training_set(spark: SparkSession, base_dir: str, drop_missing: bool = False) -> DataFrame:
    """Labelled, weighted forecast training rows, written as a snapshot with their base readings and read back."""
    base = ("nox", "o2", "temp_in", "temp_out")
    path = work_dir(spark, "training-snapshot")
    rows = training_rows(tables(spark, base_dir), drop_missing)
    rows.select("unit_id", "ts", *base, "label", "is_spike", "weight", "features").write.parquet(path)
    j = spark.read.parquet(path)
    return j.select("unit_id", "ts", "label", "is_spike", "weight", "features")


def missing_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing readings before and after carrying values forward, and incomplete rows."""
    t = tables(spark, base_dir)
    b = stored(feed_buckets(t).select("unit_id", "ts", "_us", *FILL_COLS))
    b = b.withColumn("_before", sum(F.col(c).isNull().cast("int") for c in FILL_COLS))
    f = ffill_all(b, KEYS, "_us", FILL_COLS)
    f = with_unit_settings(f, settings_of(t), ["preset"])
    temp = model_temp(F.col("temp_in"), F.col("temp_out"), F.col("preset"))
    after = sum(F.col(c).isNull().cast("int") for c in FILL_COLS)
    incomplete = F.col("o2").isNull() | F.col("hz").isNull() | F.col("nox").isNull() | temp.isNull()
    return f.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.sum("_before").cast("long").alias("n_missing_before"),
        F.sum(after).cast("long").alias("n_missing_after"),
        F.count_if(incomplete).alias("n_incomplete"),
    )


MISSING_AUDIT_SQL = FEED_BUCKETS_SQL + """
, f AS (
  SELECT unit_id, label_us,
    (o2 IS NULL)::INT + (hz IS NULL)::INT + (temp_in IS NULL)::INT + (temp_out IS NULL)::INT + (nox IS NULL)::INT AS before_,
    coalesce(o2, last(o2 IGNORE NULLS) OVER w) AS fo2, coalesce(hz, last(hz IGNORE NULLS) OVER w) AS fhz,
    coalesce(temp_in, last(temp_in IGNORE NULLS) OVER w) AS fti,
    coalesce(temp_out, last(temp_out IGNORE NULLS) OVER w) AS fto,
    coalesce(nox, last(nox IGNORE NULLS) OVER w) AS fnox
  FROM buckets WINDOW w AS (PARTITION BY unit_id ORDER BY label_us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
, s AS (SELECT u.unit_id, coalesce(p.preset, 'SRS1') AS preset FROM units u
        LEFT JOIN plants p ON upper(trim(u.plant_code)) = upper(trim(p.plant_code)))
SELECT f.unit_id, count(*)::BIGINT AS n_buckets, sum(before_)::BIGINT AS n_missing_before,
  sum((fo2 IS NULL)::INT + (fhz IS NULL)::INT + (fti IS NULL)::INT + (fto IS NULL)::INT + (fnox IS NULL)::INT)::BIGINT
    AS n_missing_after,
  count(*) FILTER (WHERE fo2 IS NULL OR fhz IS NULL OR fnox IS NULL
                   OR (CASE WHEN coalesce(s.preset, 'SRS1') = 'SRDD' THEN fto ELSE fti END) IS NULL)::BIGINT
    AS n_incomplete
FROM f LEFT JOIN s USING (unit_id) GROUP BY f.unit_id
"""


def high_episode_rows(t: Tables) -> DataFrame:
    """History rows above the high NOx level, one per time, with their episode."""
    from dosewise.functions.values import not_nan
    from dosewise.functions.times import micros

    h = t.history_5s.select("unit_id", "_time_gateway", not_nan("icf_tms_nox_a").alias("nox"))
    h = h.where(F.col("nox") > S.SPIKE_HIGH).groupBy("unit_id", "_time_gateway").agg(F.max("nox").alias("nox"))
    h = h.withColumn("_us", micros("_time_gateway"))
    return high_rows(h, KEYS, "_us", "nox", S.SPIKE_HIGH, S.EPISODE_GAP_SEC)


def high_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-NOx history episodes split by gaps over 30 s."""
    hi = high_episode_rows(tables(spark, base_dir))
    ep = episodes(hi, KEYS, "_us", "nox")
    return ep.select(
        "unit_id",
        "episode_no",
        F.timestamp_micros("_h").cast("timestamp_ntz").alias("start_ts"),
        F.timestamp_micros("_end").cast("timestamp_ntz").alias("end_ts"),
        "n_rows",
        F.col("max_value").alias("max_nox"),
    )


HIGH_EPISODES_SQL = """
WITH h AS (
  SELECT unit_id, _time_gateway, max(icf_tms_nox_a) AS nox FROM history_5s
  WHERE icf_tms_nox_a > 40 AND NOT isnan(icf_tms_nox_a) GROUP BY unit_id, _time_gateway),
g AS (SELECT *, epoch_us(_time_gateway) - lag(epoch_us(_time_gateway)) OVER (PARTITION BY unit_id ORDER BY _time_gateway) AS gap FROM h),
e AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 30000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY unit_id ORDER BY _time_gateway ROWS UNBOUNDED PRECEDING) - 1 AS episode_no FROM g)
SELECT unit_id, episode_no::BIGINT AS episode_no, min(_time_gateway) AS start_ts, max(_time_gateway) AS end_ts,
  count(*)::BIGINT AS n_rows, max(nox) AS max_nox
FROM e GROUP BY unit_id, episode_no
"""
