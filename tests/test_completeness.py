"""Reports keep every row of what they summarise, and forecasts reach the current month."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohort_economics import session
from cohort_economics.plans import cohorts, evaluation


@pytest.fixture(scope="module")
def medium(small):
    return os.path.join(os.path.dirname(small), "sf0.01")


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_summary_adds_up_to_costs_and_searches(spark, medium):
    summary = cohorts.cohort_summary(spark, medium).cache()
    assert total(summary, "total_cost") == pytest.approx(total(cohorts.cohort_costs(spark, medium), "total_cost"))
    assert total(summary, "search_sessions") == total(cohorts.cohort_searches(spark, medium), "searches")
    assert total(summary, "net_revenue_usd") == pytest.approx(total(cohorts.cohort_revenue(spark, medium), "net_revenue_usd"))


def test_profit_forecasts_are_scored_against_actual_profit(spark):
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    signups = spark.createDataFrame([(i, "Apple", january if i < 2 else february) for i in range(4)],
                                    "driver_id long, channels string, signup_month date")
    halo = spark.createDataFrame([(i, "Apple", 2.0) for i in range(4)], "driver_id long, channels string, guest_halo double")
    trips = spark.createDataFrame(
        [("Apple", january, 1, january, january, 30.0), ("Apple", february, 1, february, february, 60.0),
         ("Apple", february, 1, february, february, 40.0)],
        "channels string, signup_month date, increments_from_signup int, signup_date date, trip_end_date date, contribution_profit double")
    store = spark.createDataFrame(
        [("pcp_per_signup_halo", "Apple", january, 1, 33.0), ("pcp_per_signup_halo", "Apple", february, 1, 50.0),
         ("pcp_per_signup_halo", "Apple", february, 1, 25.0)],
        "measure string, channels string, signup_month date, increments_from_signup int, value double")
    rows = evaluation.profit_comparison_df(trips, signups, halo, store).orderBy("signup_month").collect()
    assert [(r["pcp_actual"], r["pcp_forecast_v1"], r["pcp_forecast_v2"], r["trips"]) for r in rows] == [
        (30.0, None, 33.0, 1), (100.0, 30.0, 75.0, 2)]
    assert [r["MAPE_v2"] for r in rows] == pytest.approx([0.1, 0.25]) and rows[1]["MAPE_v1"] == pytest.approx(0.7)


def test_a_cluster_needs_a_shared_checkpoint_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    cluster = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(cluster)
