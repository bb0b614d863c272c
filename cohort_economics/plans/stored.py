"""Stored forecasts and targets, read back for comparison with actuals.

Each stored measure lives in the forecast store as one row per value; exact
repeated rows are load duplicates and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_economics.plans.targets import store_measure
from cohort_economics.sources.tables import Sources


def stored_profit_forecast_df(store: DataFrame) -> DataFrame:
    """Stored profit per signup (with halo) summed per channel and cohort, all increments."""
    return (store_measure(store, "pcp_per_signup_halo")
            .groupBy("channels", "signup_month").agg(F.sum("value").alias("pcp_sum")))


def stored_nrpd_forecast_df(store: DataFrame) -> DataFrame:
    """Past NRPD forecasts as stored (one row per distinct stored row)."""
    return store_measure(store, "stored_nrpd").select(
        "forecast_month", "channels", "signup_month", "month", "increments_from_signup",
        F.col("value").alias("net_revenue_per_paid_day"))


def stored_profit_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Stored profit-per-signup forecast per channel and cohort."""
    return stored_profit_forecast_df(Sources(spark, base).forecast_store)


def stored_nrpd_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Past NRPD forecasts, unchanged."""
    return stored_nrpd_forecast_df(Sources(spark, base).forecast_store)


def stored_targets(spark: SparkSession, base: str) -> DataFrame:
    """Past acquisition targets as the tracker holds them: every row, also those issued twice or without a target."""
    return Sources(spark, base).target_tracker
