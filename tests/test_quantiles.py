"""Exact quantiles of large, uneven and partly empty groups."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from dosewise.operators.quantiles import exact_quantiles


def test_quantiles_equal_sorted_values(spark):
    rnd = np.random.default_rng(4)
    groups = {"large": rnd.normal(size=30_000), "repeated": rnd.integers(0, 4, 5000).astype(float), "outlier": np.append(rnd.random(99), 1e300),
              "one": np.array([7.5]), "two": np.array([-1.0, 2.0])}
    rows = pd.DataFrame([(g, v) for g, own in groups.items() for v in own] + [("large", None), ("none", None)], columns=["g", "v"])
    rows = spark.createDataFrame(rows.astype({"v": object}).where(rows["v"].notna(), None), "g string, v double")
    levels = {"low": 0.0, "quarter": 0.25, "middle": 0.5, "most": 0.9, "high": 1.0}
    # Small partitions, so that one group spreads over several.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.g: r for r in exact_quantiles(rows, "g", "v", levels).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert set(got) == set(groups)
    for g, own in groups.items():
        assert [got[g][n] for n in levels] == pytest.approx(np.quantile(own, list(levels.values())))
