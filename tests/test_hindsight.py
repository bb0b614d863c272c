"""Payback, tracked targets and forecast errors against hand-made cases and plain recomputation."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import data_root

from cohort_economics.plans import hindsight, targets
from cohort_economics.sources.tables import SCHEMAS

JANUARY = dt.date(2024, 1, 1)


def test_payback_is_the_first_increment_that_covers_the_cost(spark):
    profits = {"paid back": [60.0, 50.0, -20.0], "never": [1.0, 2.0, 3.0], "credited": [5.0, 5.0, 5.0], "unknown": [1.0, 1.0, 1.0]}
    triangle = spark.createDataFrame(
        [(channel, JANUARY, t + 1, 10, value) for channel, values in profits.items() for t, value in enumerate(values)],
        "channels string, signup_month date, increments_from_signup int, signups long, partial_contribution_profit_usd double")
    spend = spark.createDataFrame(
        [(1, "us ", "paid back", JANUARY, 120.0), (2, "US", "paid back", JANUARY, -20.0), (3, "US", "paid back", JANUARY, None),
         (4, "GB", "paid back", JANUARY, 900.0), (5, "US", "never", JANUARY, 100.0), (6, "US", "credited", JANUARY, -1.0)],
        SCHEMAS["marketing_spend"])
    found = {r["channels"]: (r["marketing_cost"], r["profit_to_date"], r["payback_increment"], r["recovered_share"])
             for r in hindsight.cohort_payback_df(triangle, spend).collect()}
    assert found == {"paid back": (100.0, 90.0, 2, 0.9), "never": (100.0, 6.0, None, 0.06),
                     "credited": (-1.0, 15.0, None, None), "unknown": (None, 3.0, None, None)}


def test_tracker_run_replaces_its_own_month_only(spark, tmp_path):
    base, folder = os.path.join(data_root(), "sf0.01"), str(tmp_path / "tracker")
    months = (dt.date(2024, 7, 1), dt.date(2024, 8, 1))
    first = hindsight.acquisition_tracker(spark, base, months, folder).toPandas()
    again = hindsight.acquisition_tracker(spark, base, months[1:], folder).toPandas()
    order = ["target_month", "channels"]
    assert not first.duplicated(order).any() and set(first["target_month"]) == set(months)
    assert first.sort_values(order, ignore_index=True).equals(again.sort_values(order, ignore_index=True))
    want = {r["channels"]: r["pcp_per_signup_with_halo"]
            for r in targets.targets_from_paid_days(spark, base, months[0]).collect()}
    got = first[first["target_month"] == months[0]].set_index("channels")["cps_target"].fillna(0.0).to_dict()
    assert got == pytest.approx(want)
