"""Acquisition targets: what a new signup from each channel is worth.

target(channel) = halo x sum over t = 1..12 of paid_days_per_signup[t] x
(0.98 x net_revenue_per_paid_day[t] - cost_per_paid_day). Paid days come from the
paid-days forecast, extended past the last observed increment by multiplying the
model's step ratios; revenue and cost per day come from the stored v2 forecasts.
Everything runs per channel on a few hundred rows after the forecast, so the
final joins are small; the heavy work is upstream in the forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_economics import config as C
from cohort_economics.functions.expressions import add_months_py, date_lit, month_start, safe_div
from cohort_economics.operators.relational import densify, join_null_safe, roll_forward
from cohort_economics.plans.curves import paid_days_forecast_df
from cohort_economics.session import job_dir
from cohort_economics.sources.files import read_cpd_forecast, read_csv, read_nrpd_forecast, write_csv
from cohort_economics.sources.tables import Sources

TARGET_REPORT_SCHEMA = T.StructType([
    T.StructField("channels", T.StringType()),
    T.StructField("nrpd_forecast_v2_weighted", T.DoubleType()),
    T.StructField("cost_per_day", T.DoubleType()),
    T.StructField("pcp_per_signup", T.DoubleType()),
    T.StructField("pcp_per_signup_with_halo", T.DoubleType()),
])

COHORT = ["channels", "signup_month"]


def store_measure(store: DataFrame, measure: str) -> DataFrame:
    """Rows of one stored forecast measure, exact repeats once."""
    return store.where(F.col("measure") == measure).distinct()


def nrpd_v2(store: DataFrame) -> DataFrame:
    return store_measure(store, "nrpd_v2").select(
        "channels", "forecast_month", "increments_from_signup", F.col("value").alias("nrpd_forecast_v2"))


def cpd_v2(store: DataFrame) -> DataFrame:
    return store_measure(store, "cpd_v2").select(
        "channels", F.col("month").alias("trip_end_month"), F.col("value").alias("cost_per_day"))


def halo_pairs(halo: DataFrame) -> DataFrame:
    return halo.select(F.col("channel_lvl_5").alias("channels"), "paid_halo").distinct()


def stored_paid_days_series(store: DataFrame, forecast_month: dt.date, cutoff: dt.date) -> DataFrame:
    """Stored paid days and NRPD step ratios of one forecast issue, t = 1..12 per cohort.

    Increments whose calendar month is on or after ``cutoff`` are unobserved (0).
    """
    rows = store.where(F.col("forecast_month") == date_lit(forecast_month)).distinct()
    keys = COHORT + ["increments_from_signup"]
    v = (rows.where(F.col("measure") == "stored_paid_days").groupBy(*keys)
         .agg(F.avg("value").alias("v"), F.min("month").alias("month")))
    n = rows.where(F.col("measure") == "stored_nrpd").groupBy(*keys).agg(F.avg("value").alias("n"))
    cohorts = v.select(*COHORT).distinct()
    spine = densify(cohorts, C.TARGET_HORIZON, "increments_from_signup")
    j = join_null_safe(join_null_safe(spine, v, keys, "left"), n, keys, "left")
    w = Window.partitionBy(*COHORT).orderBy("increments_from_signup")
    prev_n = F.when(F.lag("increments_from_signup").over(w) == F.col("increments_from_signup") - 1,
                    F.lag("n").over(w))
    month = F.coalesce(F.col("month"), F.add_months("signup_month", F.col("increments_from_signup") - 1))
    return j.select(
        *keys,
        F.when(month < date_lit(cutoff), F.col("v")).otherwise(F.lit(0.0)).alias("observed"),
        F.when(F.col("increments_from_signup") == 1, F.lit(1.0)).otherwise(safe_div("n", prev_n)).alias("ratio"))


def roll_forward_df(series: DataFrame, value: str = "observed", ratio: str = "ratio") -> DataFrame:
    out = roll_forward(series, COHORT, "increments_from_signup", value, ratio, "projected_paid_days")
    return out.select(*COHORT, "increments_from_signup", "projected_paid_days")


def profit_per_signup_df(paid_days: DataFrame, store: DataFrame, halo: DataFrame,
                         target_month: dt.date, nrpd: DataFrame | None = None,
                         cpd: DataFrame | None = None) -> DataFrame:
    """Per channel and increment of the target cohort: profit per signup, weights and NRPD.

    ``paid_days`` has channels, increments_from_signup and projected_paid_days. NRPD
    joins on (channel, increment) of the target cohort's forecast, cost per day on the
    target month, and every halo of the channel (two halos give two rows). ``nrpd``
    (channels, forecast_month, increments_from_signup, nrpd_forecast_v2) and ``cpd``
    (channels, trip_end_month, cost_per_day) replace the stored v2 forecasts when given.
    """
    nrpd = nrpd if nrpd is not None else nrpd_v2(store)
    cpd = cpd if cpd is not None else cpd_v2(store)
    n = (nrpd.where(F.col("forecast_month") == date_lit(target_month))
         .select("channels", "increments_from_signup", "nrpd_forecast_v2"))
    cpd = (cpd.where(F.col("trip_end_month") == date_lit(target_month))
           .select("channels", "cost_per_day"))
    j = (paid_days.select("channels", "increments_from_signup", "projected_paid_days")
         .join(n, ["channels", "increments_from_signup"], "left")
         .join(cpd, "channels", "left")
         .join(halo_pairs(halo), "channels", "left"))
    p = F.col("projected_paid_days")
    pcp = p * (F.lit(C.NET_REVENUE_KEEP) * F.col("nrpd_forecast_v2") - F.col("cost_per_day"))
    ratio = safe_div(p, F.sum(p).over(Window.partitionBy("channels")))
    return j.select(
        "channels", "increments_from_signup", "paid_halo", "projected_paid_days", "nrpd_forecast_v2",
        "cost_per_day", pcp.alias("pcp_per_signup"), (pcp * F.col("paid_halo")).alias("pcp_per_signup_with_halo"),
        ratio.alias("projected_paid_days_ratio"),
        (F.col("nrpd_forecast_v2") * ratio).alias("nrpd_forecast_v2_weighted"))


def targets_df(per_signup: DataFrame, unknown: float | None = 0.0) -> DataFrame:
    """Sum per channel; a channel whose terms are all NULL gets ``unknown``, its cost stays NULL."""
    zero = F.lit(unknown).cast("double")
    return per_signup.groupBy("channels").agg(
        F.coalesce(F.sum("nrpd_forecast_v2_weighted"), zero).alias("nrpd_forecast_v2_weighted"),
        F.max("cost_per_day").alias("cost_per_day"),
        F.coalesce(F.sum("pcp_per_signup"), zero).alias("pcp_per_signup"),
        F.coalesce(F.sum("pcp_per_signup_with_halo"), zero).alias("pcp_per_signup_with_halo"))


def write_report(spark: SparkSession, report: DataFrame, out_dir: str | None, job: str) -> DataFrame:
    """Write the report CSV (replacing earlier output) and return it as read back."""
    path = out_dir or job_dir(spark, job)
    write_csv(report.select(*[f.name for f in TARGET_REPORT_SCHEMA.fields]), path)
    return read_csv(spark, path, TARGET_REPORT_SCHEMA)


def stand_in_paid_days(src: Sources, target_month: dt.date) -> DataFrame:
    """Stored paid days of the October 2024 issue, rolled forward, for one target cohort."""
    issue = dt.date(2024, 10, 1)
    series = stored_paid_days_series(src.forecast_store, issue, issue)
    rolled = roll_forward_df(series)
    return rolled.where((F.col("signup_month") == date_lit(target_month))
                        & F.col("channels").isin(*C.PAYBACK_CHANNELS))


def roll_forward_query(spark: SparkSession, base: str) -> DataFrame:
    """Each stored cohort's paid days per signup extended past its first unobserved increment."""
    issue = dt.date(2024, 10, 1)
    return roll_forward_df(stored_paid_days_series(Sources(spark, base).forecast_store, issue, issue))


def profit_per_signup(spark: SparkSession, base: str, target_month: dt.date = C.TARGET_MONTH) -> DataFrame:
    """Profit per signup per payback channel and increment of the target cohort."""
    src = Sources(spark, base)
    return profit_per_signup_df(stand_in_paid_days(src, target_month), src.forecast_store,
                                src.channel_halo, target_month)


def targets_from_paid_days(spark: SparkSession, base: str, target_month: dt.date = C.TARGET_MONTH,
                           out_dir: str | None = None, nrpd_csv: str | None = None,
                           cpd_csv: str | None = None) -> DataFrame:
    """Per payback channel: 12-increment profit per signup, with and without halo, as a CSV report."""
    src = Sources(spark, base)
    nrpd, cpd = forecast_inputs(spark, nrpd_csv, cpd_csv)
    per = profit_per_signup_df(stand_in_paid_days(src, target_month), src.forecast_store,
                               src.channel_halo, target_month, nrpd, cpd)
    return write_report(spark, targets_df(per), out_dir, "targets_from_paid_days")


def forecast_paid_days_for_target(src: Sources, as_of: dt.date, target_month: dt.date) -> DataFrame:
    """The paid-days forecast of the target cohort, unobserved increments rolled forward.

    Missing projections become 0 except at increment 1; from the first 0 on, each
    increment is the previous one times the model step ratio.
    """
    fc = paid_days_forecast_df(src, as_of).where(F.col("signup_month") == date_lit(target_month))
    filled = fc.withColumn(
        "projected_paid_days",
        F.when(F.col("projected_paid_days").isNull() & (F.col("increments_from_signup") != 1), F.lit(0.0))
        .otherwise(F.col("projected_paid_days")))
    out = roll_forward(filled, COHORT, "increments_from_signup", "projected_paid_days", "ds_curve", "_p")
    return out.drop("projected_paid_days").withColumnRenamed("_p", "projected_paid_days")


def forecast_inputs(spark: SparkSession, nrpd_csv: str | None, cpd_csv: str | None,
                    channels: tuple[str, ...] | None = C.PAYBACK_CHANNELS) -> tuple[DataFrame | None, DataFrame | None]:
    """NRPD and cost-per-day forecasts from CSV files when paths are given (None otherwise)."""
    nrpd = read_nrpd_forecast(spark, nrpd_csv, channels) if nrpd_csv else None
    cpd = read_cpd_forecast(spark, cpd_csv) if cpd_csv else None
    return nrpd, cpd


def acquisition_targets(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF,
                        target_month: dt.date | None = None, out_dir: str | None = None,
                        nrpd_csv: str | None = None, cpd_csv: str | None = None) -> DataFrame:
    """Flagship report: cost-per-signup target per payback channel for the target cohort.

    The target cohort defaults to the month after as_of's month, the first cohort the
    forecast projects from anchors alone. NRPD and cost per day come from the stored
    v2 forecasts, or from forecast CSV files when ``nrpd_csv`` / ``cpd_csv`` are given.
    A channel without any known term has no target (NULL).
    """
    tm = target_month or add_months_py(month_start(as_of), 1)
    src = Sources(spark, base)
    nrpd, cpd = forecast_inputs(spark, nrpd_csv, cpd_csv)
    per = profit_per_signup_df(forecast_paid_days_for_target(src, as_of, tm), src.forecast_store,
                               src.channel_halo, tm, nrpd, cpd)
    return write_report(spark, targets_df(per, unknown=None), out_dir, "acquisition_targets")
