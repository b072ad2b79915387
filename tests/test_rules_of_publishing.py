"""Rules that decide or describe published setpoints, on rows made up for the test."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from dosewise.plans import control
from dosewise.session import checkpoint_dir, work_dir
from dosewise.sources.plants import unit_settings
from dosewise.sources.tables import Tables


def test_fallback_is_the_upper_bound_without_an_override(spark, small_dir):
    t = Tables(spark, small_dir)
    own = unit_settings(t.units, t.plants).select("unit_id", "hz_max", "fallback_override")
    rows = control.fallback_setpoint(spark, small_dir).join(own, "unit_id").where("fallback_override is null")
    assert rows.count() > 0
    assert rows.where("hz_1 <> hz_max").count() == 0


def test_job_folders_never_meet(spark):
    assert work_dir(spark, "job") != work_dir(spark, "job")
    assert work_dir(spark, "job").startswith(checkpoint_dir(spark).rstrip("/"))
