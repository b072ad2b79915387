"""Jobs on one made-up furnace whose few readings make every answer plain.

Readings come every 5 s from t = 0 to 200. NOx is 30, but for a dip to 20, a
rise to 45 and a fall back, so there is one spike with a low before it.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from dosewise.plans import features, reports
from dosewise.sources.tables import SCHEMAS

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
WALL = dt.datetime(2026, 3, 2, 9)  # the same instant on the plant's clock
NOX = {100: 20.0, 105: 20.0, 110: 36.0, 115: 36.0, 120: 45.0, 125: 45.0, 130: 38.0}
TIMES = range(0, 201, 5)


def speed(t: int) -> float:
    return 40.0 + t // 5 % 10


def seconds(ts: dt.datetime) -> int:
    """Seconds since the first reading; Spark returns times in the machine's zone."""
    return round(ts.timestamp() - START.timestamp())


@pytest.fixture(scope="module")
def plant(spark, tmp_path_factory) -> str:
    base = str(tmp_path_factory.mktemp("plant"))
    feed = [
        {"unit_id": 1, "plant_code": "P1", "time": f"{START + dt.timedelta(seconds=t):%Y-%m-%dT%H:%M:%SZ}",
         "received_at": START + dt.timedelta(seconds=t + 1), "SNR_PMP_UW_S_1": speed(t), "BR1_EO_O2_A": 8.0,
         "ICF_CCS_FG_T_1": 900.0, "ICF_SCS_FG_T_1": 900.0, "ICF_TMS_NOX_A": NOX.get(t, 30.0), "ACC_SNR_AI_1A": 1.0}
        for t in TIMES
    ]
    past = [
        {"unit_id": 1, "_time_gateway": WALL + dt.timedelta(seconds=5 * i), "snr_pmp_uw_s_1": 40.0 + i % 5,
         "br1_eo_o2_a": 8.0, "icf_ccs_fg_t_1": 900.0, "icf_scs_fg_t_1": 850.0,
         "icf_tms_nox_a": float("nan") if i == 6 else 10.0, "acc_snr_ai_1a": float(i % 2 == 0)}
        for i in range(20)
    ]
    published = {"unit_id": 1, "ACT_SNR_PMP_BO_1": 41.0, "ACT_SNR_PMP_BO_2": 42.0, "ACT_SNR_PMP_BO_3": 39.0, "ACT_SNR_PMP_BO_4": 44.0}
    tables = {
        "plants": [{"plant_code": "P1", "preset": "SRS1", "has_temp_in": True, "has_temp_out": True, "time_zone": "Asia/Seoul"}],
        "units": [{"unit_id": 1, "plant_code": "p1 ", "line_no": 1}],
        "feed_points": feed,
        "history_5s": past,
        "published_actions": [
            published | {"time": START - dt.timedelta(seconds=10), "ACT_SNR_PMP_BO_0": 50.0},
            published | {"time": START + dt.timedelta(seconds=60), "ACT_SNR_PMP_BO_0": 45.0, "SNR_NOX_PRED": 31.0, "ACT_CODE": 7},
            published | {"time": START + dt.timedelta(seconds=60), "ACT_SNR_PMP_BO_0": 45.0, "SNR_NOX_PRED": 31.0, "ACT_CODE": 7},
        ],
        "run_requests": [
            {"request_id": i, "unit_id": 1, "run_time": text, "hz_step_num": 2}
            for i, text in enumerate(["2026-03-02 08:59:00", "2026-03-02 09:00:32", "2026-03-02 09:01:40", "2026-03-02 09:02:30"])
        ],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_weight_summary_counts_each_weight(spark, plant):
    got = {r.weight: (r.n_rows, r.n_unlabelled, r.n_intervals) for r in features.weight_summary(spark, plant).collect()}
    assert got == {10.0: (5, 12, 1), 3.0: (1, 12, 1), 1.0: (35, 12, 1)}


def test_control_report_compares_with_readings_a_minute_later(spark, plant):
    (r,) = reports.control_report(spark, plant).collect()
    assert (r.day, r.n_setpoints, r.n_checked) == (WALL.date(), 2, 1)
    assert (r.forecast_mae, r.forecast_bias, r.n_caught, r.n_missed, r.n_false) == (14.0, -14.0, 1, 0, 0)
    assert (r.speed_gap, r.over_target) == (abs(45.0 - speed(60)), 1.0)
