"""Declared schemas of the plant tables and their readers.

Tables are read with a declared schema (no inference), so a file that
drifts from it fails at read time instead of producing silently wrong
types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dosewise.session import use_utc

D = T.DoubleType()
L = T.LongType()
S = T.StringType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()

FEED_TAGS = (
    "BR1_EO_O2_A",
    "SNR_PMP_UW_S_1",
    "ICF_CCS_FG_T_1",
    "ICF_SCS_FG_T_1",
    "ICF_TMS_NOX_A",
    "ACC_SNR_AI_1A",
    "ACT_STATUS",
)
# Role name of every gateway tag.
FEED_ROLES = {
    "BR1_EO_O2_A": "o2",
    "SNR_PMP_UW_S_1": "hz",
    "ICF_CCS_FG_T_1": "temp_in",
    "ICF_SCS_FG_T_1": "temp_out",
    "ICF_TMS_NOX_A": "nox",
    "ACC_SNR_AI_1A": "ai",
    "ACT_STATUS": "act_status",
}

HISTORY_VALUES = (
    "snr_pmp_uw_s_1",
    "br1_eo_o2_a",
    "icf_ccs_fg_t_1",
    "icf_scs_fg_t_1",
    "icf_tms_nox_a",
    "icf_tms_o2_a",
    "nox_value",
    "o2b_value",
    "acc_snr_ai_1a",
    "act_status",
    "incineratorstatus",
    "nox_eq_status",
    "o2b_eq_status",
)
# Role name of the historian readings used by the control loop.
HISTORY_ROLES = {
    "snr_pmp_uw_s_1": "hz",
    "br1_eo_o2_a": "o2",
    "icf_ccs_fg_t_1": "temp_in",
    "icf_scs_fg_t_1": "temp_out",
    "icf_tms_nox_a": "nox",
}

ACTION_STAGES = ("ACT_SNR_PMP_BO_1", "ACT_SNR_PMP_BO_2", "ACT_SNR_PMP_BO_3", "ACT_SNR_PMP_BO_4", "ACT_SNR_PMP_BO_0")


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "plants": _struct(
        ("plant_code", S),
        ("preset", S),
        ("has_temp_in", T.BooleanType()),
        ("has_temp_out", T.BooleanType()),
        ("target_nox", D),
        ("p_feasible", D),
        ("hz_min", D),
        ("hz_max", D),
        ("fallback_hz", D),
        ("time_zone", S),
        ("display_name", S),
    ),
    "units": _struct(
        ("unit_id", L),
        ("plant_code", S),
        ("line_no", T.IntegerType()),
        ("unit_name", S),
        ("capacity_tpd", D),
        ("commissioned_at", TS),
    ),
    "feed_points": _struct(
        ("unit_id", L), ("plant_code", S), ("time", S), ("received_at", TS), *[(t, D) for t in FEED_TAGS]
    ),
    "history_5s": _struct(("unit_id", L), ("_time_gateway", NTZ), *[(c, D) for c in HISTORY_VALUES]),
    "run_requests": _struct(
        ("request_id", L),
        ("unit_id", L),
        ("run_date", S),
        ("run_time", S),
        ("hz_step_num", T.IntegerType()),
        ("submitted_at", TS),
    ),
    "published_actions": _struct(
        ("unit_id", L),
        ("time", TS),
        *[(c, D) for c in ACTION_STAGES],
        ("SNR_NOX_PRED", D),
        ("ACT_CODE", L),
    ),
    "model_runs": _struct(
        ("run_id", S),
        ("experiment_name", S),
        ("run_name", S),
        ("plant_code", S),
        ("unit_id", L),
        ("model_type", S),
        ("status", S),
        ("start_time", TS),
        ("end_time", TS),
        ("train_rows", L),
        ("params", S),
    ),
    "process_models": _struct(
        ("model_id", L), ("unit_id", L), ("released_at", TS), *[(f"train_{c}", T.ArrayType(D)) for c in ("hz", "o2", "temp", "nox")],
        ("constant", D), ("noise", D), ("length_scales", T.ArrayType(D)),
    ),
    "forecast_models": _struct(
        ("model_id", L), ("preset", S), ("released_at", TS), ("features", T.ArrayType(S)), ("base_value", D),
        ("split_feature", T.ArrayType(T.IntegerType())), ("split_value", T.ArrayType(D)), ("leaf_value", T.ArrayType(D)),
    ),
    "landing_objects": _struct(
        ("object_key", S), ("size_bytes", L), ("last_modified", TS), ("body", T.BinaryType())
    ),
}


#: Tables of released models.
RELEASED = ("process_models", "forecast_models")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one plant table from ``base_dir`` with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the plant tables in one folder; released models may lie in another."""

    def __init__(self, spark: SparkSession, base_dir: str, models_dir: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.models_dir = models_dir or base_dir
        use_utc(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.models_dir if name in RELEASED else self.base_dir, name)
        raise AttributeError(name)
