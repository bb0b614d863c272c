"""Ranges of profit per signup against all possible draws, and guests' profit against the cohorts'."""

from __future__ import annotations

import itertools
import os

import pytest
from pyspark.sql import functions as F
from cohort_economics.plans import confidence


@pytest.mark.parametrize("block", [50_000, 2])
def test_ranges_cover_nine_tenths_of_all_draws(spark, monkeypatch, block):
    monkeypatch.setattr(confidence, "BLOCK_GUESTS", block)
    channels = {"few earn": [0.0, 0.0, 0.0, 0.0, 0.0, 900.0], "even": [10.0, 11.0, 12.0, 14.0, 15.0, 19.0], "same": [0.1] * 7, "one": [5.0]}
    rows = [(i, name, value) for i, (name, value) in enumerate((n, v) for n, vs in channels.items() for v in vs)]
    guests = spark.createDataFrame(rows, "driver_id long, channels string, profit double")
    found = {r["channels"]: r for r in confidence.profit_range_df(guests).collect()}
    again = {r["channels"]: r for r in confidence.profit_range_df(guests.orderBy(F.desc("driver_id")).repartition(3)).collect()}
    assert found == again and found.keys() == channels.keys()
    for name in ("few earn", "even"):
        values, row = channels[name], found[name]
        means = [sum(draw) / 6 for draw in itertools.product(values, repeat=6)]
        share = 1 / len(means)
        assert row["guests"] == 6 and row["profit_per_signup"] == pytest.approx(sum(values) / 6)
        assert share * sum(m < row["profit_low"] - 1e-9 for m in means) <= 0.07 and share * sum(m <= row["profit_low"] + 1e-9 for m in means) >= 0.03
        assert share * sum(m > row["profit_high"] + 1e-9 for m in means) <= 0.07 and share * sum(m >= row["profit_high"] - 1e-9 for m in means) >= 0.03
    assert set(found["same"][2:]) == {0.1} and set(found["one"][2:]) == {5.0}
