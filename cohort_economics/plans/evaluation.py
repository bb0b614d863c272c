"""Forecast evaluation: monthly actuals beside forecasts, error scorecards and chart tables.

Comparisons put each monthly actual beside two naive forecasts built from the
actuals themselves (the previous calendar month, and the mean of the three
months before) with absolute percentage errors. Scorecards average those errors
over the top channels by volume; the top-n list stays a DataFrame and is
semi-joined, never collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_economics import config as C
from cohort_economics.functions.expressions import date_lit, month_start, safe_div
from cohort_economics.operators.relational import abs_pct_error, long_series, previous_months_forecasts
from cohort_economics.plans.attribution import us_signups_df
from cohort_economics.plans.cohorts import guest_halo
from cohort_economics.plans.costs import nrpd_actuals_df, stored_cost_facts
from cohort_economics.plans.curves import paid_days_forecast_df
from cohort_economics.plans.risk_mix import risk_mix_actuals_df
from cohort_economics.plans.targets import store_measure
from cohort_economics.plans.trips import trip_economics_df
from cohort_economics.sources.tables import Sources

PERIOD = "2024-01 ~ 2024-09"
SCORE_FROM = dt.date(2024, 1, 1)


def nrpd_comparison_df(nrpd: DataFrame) -> DataFrame:
    monthly = (nrpd.where(F.col("increments_from_signup").between(1, C.TARGET_HORIZON))
               .groupBy("channels", F.col("month").alias("forecast_month"))
               .agg(F.sum("net_revenue").alias("_net"), F.sum("paid_days").alias("_days"),
                    F.sum("data_volume").alias("data_volume_y"))
               .withColumn("w_nrpd_actual", safe_div("_net", "_days")))
    out = previous_months_forecasts(monthly, ["channels"], "forecast_month", "w_nrpd_actual",
                                    "w_nrpd_forecast_v1", "w_nrpd_forecast_v2")
    return out.select("channels", "forecast_month", "w_nrpd_actual", "w_nrpd_forecast_v1", "w_nrpd_forecast_v2",
                      "data_volume_y",
                      abs_pct_error("w_nrpd_forecast_v1", "w_nrpd_actual").alias("MAPE_v1"),
                      abs_pct_error("w_nrpd_forecast_v2", "w_nrpd_actual").alias("MAPE_v2"))


def cpd_comparison_df(facts: DataFrame) -> DataFrame:
    monthly = (facts.groupBy("channels", F.col("trip_end_month").alias("forecast_month"))
               .agg(F.sum("total_costs").alias("_cost"), F.sum("paid_days").alias("_days"),
                    F.sum("trips").alias("data_volume_y"))
               .withColumn("w_cpd_actual", safe_div("_cost", "_days")))
    out = previous_months_forecasts(monthly, ["channels"], "forecast_month", "w_cpd_actual",
                                    "cpd_forecast_v1", "cpd_forecast_v2")
    return out.select("channels", "forecast_month", "w_cpd_actual", "cpd_forecast_v1", "cpd_forecast_v2",
                      "data_volume_y",
                      abs_pct_error("cpd_forecast_v1", "w_cpd_actual").alias("MAPE_v1"),
                      abs_pct_error("cpd_forecast_v2", "w_cpd_actual").alias("MAPE_v2"))


def risk_mix_comparison_df(mix: DataFrame) -> DataFrame:
    base = mix.select("channels", F.col("trip_end_month").alias("forecast_month"), "monaco_bin",
                      F.col("distribution_full").alias("monaco_actual"))
    out = previous_months_forecasts(base, ["channels", "monaco_bin"], "forecast_month", "monaco_actual",
                                    "monaco_forecast_v1", "monaco_forecast_v2")
    return out.select("channels", "forecast_month", "monaco_bin", "monaco_actual", "monaco_forecast_v1",
                      "monaco_forecast_v2",
                      abs_pct_error("monaco_forecast_v1", "monaco_actual").alias("MAPE_v1"),
                      abs_pct_error("monaco_forecast_v2", "monaco_actual").alias("MAPE_v2"))


def top_channels(df: DataFrame, volume: str, n: int) -> DataFrame:
    """The n channels with the highest mean volume (ties to the lower name), as a DataFrame."""
    return (df.groupBy("channels").agg(F.avg(volume).alias("_v"))
            .orderBy(F.desc_nulls_last("_v"), F.asc("channels")).limit(n).select("channels"))


def _scorecard(rows: DataFrame, n: int, period: str, segments: F.Column | None = None) -> DataFrame:
    keys = [] if segments is None else [F.col("Segments")]
    if segments is not None:
        rows = rows.withColumn("Segments", F.explode(segments))
    agg = rows.groupBy(*keys).agg(F.avg("MAPE_v2").alias("avg_MAPE_v2"), F.avg("MAPE_v1").alias("avg_MAPE_v1"))
    improvement = safe_div((F.col("avg_MAPE_v1") - F.col("avg_MAPE_v2")) * 100, F.col("avg_MAPE_v1"))
    return agg.select(F.lit(f"top_{n}_channels").alias("channels"), F.lit(period).alias("Period"), *keys,
                      "avg_MAPE_v2", "avg_MAPE_v1", improvement.alias("pcnt_MAPE_improvement"))


def risk_mix_accuracy_df(cpd_cmp: DataFrame, mix_cmp: DataFrame, n: int = 10, period: str = PERIOD,
                         since: dt.date = SCORE_FROM) -> DataFrame:
    recent = F.col("forecast_month") >= date_lit(since)
    top = top_channels(cpd_cmp.where(recent), "data_volume_y", n)
    rows = mix_cmp.where(recent).join(F.broadcast(top), "channels", "left_semi")
    b = F.col("monaco_bin")
    segments = F.array(F.lit("All"), F.when(b.isin(*C.LOW_RISK_BINS), F.lit("A")).otherwise(b))
    return _scorecard(rows, n, period, segments)


def nrpd_accuracy_df(nrpd_cmp: DataFrame, n: int = 10, period: str = PERIOD) -> DataFrame:
    top = top_channels(nrpd_cmp, "data_volume_y", n)
    return _scorecard(nrpd_cmp.join(F.broadcast(top), "channels", "left_semi"), n, period)


def profit_comparison_df(trips: DataFrame, signups: DataFrame, halo: DataFrame, store: DataFrame,
                         as_of: dt.date = C.AS_OF) -> DataFrame:
    """Actual profit per signup (with halo) per channel, cohort and increment beside two forecasts.

    The new forecast (v2) is the stored one; rows of one cohort and increment add up. The
    old one (v1) is naive: what the cohort of the month before earned at the same age.
    Only increments that ended before month M count.
    """
    keys = ["channels", "signup_month", "increments_from_signup"]
    sizes = (signups.join(halo, ["driver_id", "channels"], "left").groupBy("channels", "signup_month")
             .agg(F.count(F.lit(1)).alias("_n"), F.coalesce(F.avg("guest_halo"), F.lit(1.0)).alias("_halo")))
    earned = (trips.where(F.col("signup_date") <= F.col("trip_end_date")).groupBy(*keys)
              .agg(F.sum("contribution_profit").alias("_profit"), F.count(F.lit(1)).alias("trips")))
    actual = (earned.join(sizes, ["channels", "signup_month"])
              .where(F.add_months("signup_month", F.col("increments_from_signup")) < date_lit(month_start(as_of)))
              .select(*keys, "trips", (F.col("_profit") / F.col("_n") * F.col("_halo")).alias("pcp_actual")))
    stored = store_measure(store, "pcp_per_signup_halo").groupBy(*keys).agg(F.sum("value").alias("pcp_forecast_v2"))
    before = actual.select("channels", F.add_months("signup_month", 1).alias("signup_month"), "increments_from_signup",
                           F.col("pcp_actual").alias("pcp_forecast_v1"))
    return actual.join(stored, keys).join(before, keys, "left").select(
        *keys, "trips", "pcp_actual", "pcp_forecast_v1", "pcp_forecast_v2",
        abs_pct_error("pcp_forecast_v1", "pcp_actual").alias("MAPE_v1"),
        abs_pct_error("pcp_forecast_v2", "pcp_actual").alias("MAPE_v2"))


def profit_accuracy_df(profit_cmp: DataFrame, n: int = 10, period: str = PERIOD) -> DataFrame:
    top = top_channels(profit_cmp, "trips", n)
    return _scorecard(profit_cmp.join(F.broadcast(top), "channels", "left_semi"), n, period)


def cpd_series_df(cmp: DataFrame) -> DataFrame:
    return long_series(cmp, ["channels", "forecast_month"], ["cpd_forecast_v2", "cpd_forecast_v1", "w_cpd_actual"],
                       keep=["data_volume_y"])


def nrpd_series_df(cmp: DataFrame) -> DataFrame:
    return long_series(cmp, ["channels", "forecast_month"],
                       ["w_nrpd_forecast_v2", "w_nrpd_forecast_v1", "w_nrpd_actual"], keep=["data_volume_y"])


def risk_mix_series_df(cmp: DataFrame, bin_: str = "A1") -> DataFrame:
    return long_series(cmp.where(F.col("monaco_bin") == bin_), ["channels", "forecast_month"],
                       ["monaco_forecast_v2", "monaco_forecast_v1", "monaco_actual"])


def cpd_by_risk_series_df(facts: DataFrame, bin_: str = "B") -> DataFrame:
    monthly = (facts.where(F.col("risk_bin") == bin_)
               .groupBy("channels", F.col("trip_end_month").alias("forecast_month"))
               .agg(F.sum("total_costs").alias("_cost"), F.sum("paid_days").alias("_days"),
                    F.sum("trips").alias("data_volume_y"))
               .withColumn("w_cpd_raw_actual", safe_div("_cost", "_days")))
    out = previous_months_forecasts(monthly, ["channels"], "forecast_month", "w_cpd_raw_actual",
                                    "_prev", "cpd_raw_forecast")
    return long_series(out, ["channels", "forecast_month"], ["cpd_raw_forecast", "w_cpd_raw_actual"],
                       keep=["data_volume_y"])


def paid_days_series_df(forecast: DataFrame) -> DataFrame:
    """Projected paid days per signup with actual and model-scored signups stacked, long form."""
    wide = forecast.select(
        "channels", "signup_month", "increments_from_signup", "projected_paid_days",
        "num_signups_actual_by_increment",
        F.col("num_signups_from_activation").cast("double").alias("num_signups_from_activation"),
        (F.coalesce("num_signups_actual_by_increment", F.lit(0.0))
         + F.coalesce(F.col("num_signups_from_activation").cast("double"), F.lit(0.0))).alias("stacked_signups"))
    return long_series(wide, ["channels", "signup_month", "increments_from_signup"],
                       ["projected_paid_days", "num_signups_actual_by_increment", "num_signups_from_activation",
                        "stacked_signups"])


def _nrpd_cmp(src: Sources) -> DataFrame:
    return nrpd_comparison_df(nrpd_actuals_df(src))


def _cpd_cmp(src: Sources) -> DataFrame:
    return cpd_comparison_df(stored_cost_facts(src))


def _mix_cmp(src: Sources) -> DataFrame:
    return risk_mix_comparison_df(risk_mix_actuals_df(src))


def nrpd_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Monthly NRPD actual per channel beside two naive forecasts and their errors."""
    return _nrpd_cmp(Sources(spark, base))


def cpd_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Monthly cost per paid day actual per channel beside two naive forecasts."""
    return _cpd_cmp(Sources(spark, base))


def risk_mix_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Monthly risk-bin share per channel beside two naive forecasts."""
    return _mix_cmp(Sources(spark, base))


def risk_mix_accuracy(spark: SparkSession, base: str, n: int = 10, period: str = PERIOD) -> DataFrame:
    """Risk-mix forecast scorecard over the top channels by trip volume."""
    src = Sources(spark, base)
    return risk_mix_accuracy_df(_cpd_cmp(src), _mix_cmp(src), n, period)


def nrpd_accuracy(spark: SparkSession, base: str, n: int = 10, period: str = PERIOD) -> DataFrame:
    """NRPD forecast scorecard over the top channels by volume."""
    return nrpd_accuracy_df(_nrpd_cmp(Sources(spark, base)), n, period)


def profit_accuracy(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Profit-per-signup forecast scorecard over the top channels by mean trips."""
    src = Sources(spark, base)
    signups = us_signups_df(src)
    compared = profit_comparison_df(trip_economics_df(src), signups, guest_halo(src.signup_attribution),
                                    src.forecast_store)
    return profit_accuracy_df(compared.where(F.col("signup_month") >= date_lit(SCORE_FROM)), n)


def cpd_series(spark: SparkSession, base: str) -> DataFrame:
    """Chart table of new, old and actual cost per paid day, long form."""
    return cpd_series_df(_cpd_cmp(Sources(spark, base)))


def nrpd_series(spark: SparkSession, base: str) -> DataFrame:
    """Chart table of new, old and actual NRPD, long form."""
    return nrpd_series_df(_nrpd_cmp(Sources(spark, base)))


def risk_mix_series(spark: SparkSession, base: str, bin_: str = "A1") -> DataFrame:
    """Chart table of new, old and actual share of one risk bin."""
    return risk_mix_series_df(_mix_cmp(Sources(spark, base)), bin_)


def cpd_by_risk_series(spark: SparkSession, base: str, bin_: str = "B") -> DataFrame:
    """Chart table of forecast and actual cost per paid day of one risk bin."""
    return cpd_by_risk_series_df(stored_cost_facts(Sources(spark, base)), bin_)


def paid_days_series(spark: SparkSession, base: str) -> DataFrame:
    """Chart table of projected paid days per signup with stacked signup counts."""
    return paid_days_series_df(paid_days_forecast_df(Sources(spark, base)))
