"""What became of earlier money and predictions: payback, tracked targets, cost maturity, forecast errors.

Scale: each job joins its large tables on the guest or the reservation and aggregates map-side. A
guest's revenue is summed per day before it is lined up with predictions, so a hot guest
has at most one row per calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_economics import config as C
from cohort_economics.functions.expressions import (
    add_months_py, date_lit, month_start, norm_country, safe_div, ts_ntz_lit)
from cohort_economics.plans.attribution import us_signups_df
from cohort_economics.plans.cohorts import customer_activation_df
from cohort_economics.plans.costs import nrpd_actuals_df, stored_cost_facts
from cohort_economics.plans.curves import activation_rows, ltr_rows
from cohort_economics.plans.evaluation import cpd_comparison_df
from cohort_economics.plans.profit import COHORT, COHORT_INC, profit_triangle_df
from cohort_economics.plans.targets import profit_per_signup_df, stand_in_paid_days, targets_df
from cohort_economics.plans.trips import (
    COST_PARTS, distinct_reservations, trip_day_spread_df, valid_trips)
from cohort_economics.session import job_dir, temporary_tables
from cohort_economics.sources.tables import Sources
from cohort_economics.sources.versioned import MonthlyTable

# Ages after the trip's end, in steps of 30 days, at which its known cost is compared with the final one.
MATURITY_STEPS = 12
STEP_DAYS = 30
# Months whose acquisition targets are tracked.
TRACKED_MONTHS = tuple(dt.date(2024, month, 1) for month in range(1, 10))

TRACKER_SCHEMA = T.StructType([
    T.StructField("target_month", T.DateType()),
    T.StructField("channels", T.StringType()),
    T.StructField("cps_target", T.DoubleType()),
    T.StructField("signups", T.LongType()),
    T.StructField("marketing_cost", T.DoubleType()),
    T.StructField("cost_per_signup", T.DoubleType()),
    T.StructField("headroom", T.DoubleType()),
])


def us_marketing_cost(spend: DataFrame) -> DataFrame:
    """Marketing cost per channel and signup month in the US; credits count, unknown lines don't."""
    return (spend.where(norm_country("country") == "US")
            .groupBy(F.col("channel_lvl_5").alias("channels"), "signup_month")
            .agg(F.sum("calculated_marketing_cost").alias("marketing_cost")))


def cohort_payback_df(triangle: DataFrame, spend: DataFrame) -> DataFrame:
    """Payback of each cohort of a profit triangle.

    The payback increment is the first one whose running profit covers the cohort's US marketing
    cost; a later fall below the cost changes nothing. Without a positive cost there is
    neither a payback increment nor a recovered share.
    """
    profit = F.col("partial_contribution_profit_usd")
    so_far = F.sum(profit).over(Window.partitionBy(*COHORT).orderBy("increments_from_signup"))
    covered = (F.col("marketing_cost") > 0) & (F.col("so_far") >= F.col("marketing_cost"))
    return (triangle.withColumn("so_far", so_far).join(us_marketing_cost(spend), COHORT, "left")
            .groupBy(*COHORT)
            .agg(F.max("signups").alias("signups"), F.max("marketing_cost").alias("marketing_cost"),
                 F.sum(profit).alias("profit_to_date"),
                 F.min(F.when(covered, F.col("increments_from_signup"))).cast("int").alias("payback_increment"))
            .withColumn("recovered_share", F.when(F.col("marketing_cost") > 0,
                                                  F.col("profit_to_date") / F.col("marketing_cost"))))


def cost_maturity_df(src: Sources, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Known against final cost of old trips, 0 to 12 steps of 30 days after their end.

    A trip's known cost is that of its last profit row loaded by then, 0 without one.
    """
    last_end = as_of - dt.timedelta(days=MATURITY_STEPS * STEP_DAYS)
    trips = distinct_reservations(valid_trips(src.reservations).where(
        F.col("trip_end_ts") < ts_ntz_lit(f"{last_end + dt.timedelta(days=1)} 00:00:00"))).select(
        "reservation_id", F.to_date("trip_end_ts").alias("end_day"))
    cost = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in COST_PARTS.values()), F.lit(0.0))
    loads = (src.reservation_profit.where(F.col("loaded_at") < ts_ntz_lit(f"{as_of} 00:00:00"))
             .select("reservation_id", F.struct("loaded_at", cost.alias("cost")).alias("load")))
    steps = range(MATURITY_STEPS + 1)
    per_trip = trips.join(loads, "reservation_id").groupBy("reservation_id").agg(
        F.max("load").alias("final"),
        *[F.max(F.when(F.to_date("load.loaded_at") < F.date_add("end_day", k * STEP_DAYS), F.col("load"))).alias(f"at_{k}")
          for k in steps])
    ages = per_trip.select("final", F.explode(F.array(*[
        F.struct(F.lit(k).alias("age_months"), F.col(f"at_{k}").alias("known")) for k in steps])).alias("_a"))
    known, final = F.coalesce("_a.known.cost", F.lit(0.0)), F.col("final.cost")
    measured = ages.groupBy("_a.age_months").agg(
        F.count(F.lit(1)).alias("trips"), F.count("_a.known").alias("trips_loaded"),
        F.count_if(F.col("_a.known") == F.col("final")).alias("trips_final"),
        F.sum(known).alias("known"), F.sum(F.abs(known - final)).alias("error"), F.sum(final).alias("final"))
    spine = src.spark.range(MATURITY_STEPS + 1).select(F.col("id").cast("int").alias("age_months"))
    return spine.join(measured, "age_months", "left").select(
        "age_months", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("trips", "trips_loaded", "trips_final")],
        safe_div("known", "final").alias("known_share"), safe_div("error", "final").alias("error_share"))


def activation_outcomes(src: Sources, signups: DataFrame, as_of: dt.date) -> DataFrame:
    """Each activation prediction beside whether the guest took a first trip by that age."""
    first = customer_activation_df(src).select("driver_id", "activation_date")
    last_day = F.date_add("signup_date", F.col("month_since_signup") * C.MODEL_BUCKET_DAYS)
    rows = activation_rows(src, signups).where(last_day < date_lit(as_of))
    came = F.coalesce(F.col("activation_date") <= last_day, F.lit(False))
    return rows.join(first, "driver_id", "left").select(
        F.lit("activation").alias("model"), "channels", F.col("month_since_signup").alias("age"),
        F.col("pred_p").alias("predicted"), came.cast("double").alias("observed"))


def revenue_outcomes(src: Sources, signups: DataFrame, as_of: dt.date) -> DataFrame:
    """Each lifetime-revenue prediction beside the guest's revenue up to that day.

    Predictions and daily revenue form one series per guest, and a running sum gives each
    prediction its revenue. No prediction is paired with single days.
    """
    ends = distinct_reservations(src.reservations.where(F.col("trip_end_ts").isNotNull())).select(
        F.col("reservation_id").alias("activation_id"), F.to_date("trip_end_ts").alias("first_end"))
    guests = customer_activation_df(src).select("driver_id", "activation_id").join(ends, "activation_id")
    predictions = (ltr_rows(src, signups).where(F.col("ltr").isNotNull())
                   .join(guests.select("driver_id", "first_end"), "driver_id")
                   .select("driver_id", F.date_add("first_end", F.col("days_since_first_trip_end")).alias("day"),
                           "channels", F.col("month_since_first_trip").alias("age"), F.col("ltr").alias("predicted"))
                   .where(F.col("day") < date_lit(as_of)))
    revenue = (trip_day_spread_df(src, predictions.select("driver_id").distinct())
               .groupBy("driver_id", "day").agg(F.sum("net_revenue").alias("net_revenue")))
    by_day = (Window.partitionBy("driver_id").orderBy("day")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    series = predictions.withColumn("is_prediction", F.lit(True)).unionByName(revenue, allowMissingColumns=True)
    return (series.withColumn("observed", F.coalesce(F.sum("net_revenue").over(by_day), F.lit(0.0)))
            .where("is_prediction")
            .select(F.lit("ltr").alias("model"), "channels", "age", "predicted", "observed"))


def tracked_month(src: Sources, target_month: dt.date) -> DataFrame:
    """Targets of one month's cohorts beside the cost per signup that was really paid."""
    per_signup = profit_per_signup_df(stand_in_paid_days(src, target_month), src.forecast_store, src.channel_halo,
                                      target_month)
    targets = targets_df(per_signup, unknown=None).select("channels", F.col("pcp_per_signup_with_halo").alias("cps_target"))
    signups = (us_signups_df(src).where(F.col("signup_month") == date_lit(target_month))
               .groupBy("channels").agg(F.count(F.lit(1)).alias("signups")))
    cost = us_marketing_cost(src.marketing_spend.where(F.col("signup_month") == date_lit(target_month)))
    return (targets.join(signups, "channels", "left").join(cost.drop("signup_month"), "channels", "left")
            .select(date_lit(target_month).alias("target_month"), "channels", "cps_target",
                    F.coalesce("signups", F.lit(0)).alias("signups"), "marketing_cost")
            .withColumn("cost_per_signup", safe_div("marketing_cost", "signups"))
            .withColumn("headroom", F.col("cps_target") - F.col("cost_per_signup")))


def stored_forecast_pairs(src: Sources, as_of: dt.date) -> DataFrame:
    """Stored forecasts of months not yet past when they were issued, each beside what happened."""
    store = src.forecast_store.distinct().where(~F.coalesce(F.col("month") < F.col("forecast_month"), F.lit(False)))

    def measures(*names: str) -> DataFrame:
        return store.where(F.col("measure").isin(*names)).withColumnRenamed("value", "forecast")

    pair = ["measure", "channels", "forecast", "actual"]
    nrpd = measures("nrpd_v2", "stored_nrpd").join(
        nrpd_actuals_df(src, as_of).select("channels", "month", "increments_from_signup", F.col("nrpd").alias("actual")),
        ["channels", "month", "increments_from_signup"])
    cpd = measures("cpd_v2").join(
        cpd_comparison_df(stored_cost_facts(src, as_of)).select(
            "channels", F.col("forecast_month").alias("month"), F.col("w_cpd_actual").alias("actual")),
        ["channels", "month"])
    closed = F.add_months("signup_month", F.col("increments_from_signup") - 1) < date_lit(
        add_months_py(month_start(as_of), -1))
    triangle = profit_triangle_df(src, as_of).where(closed).select(
        *COHORT_INC, (F.col("paid_days") / F.col("signups")).alias("days_per_signup"),
        (F.col("partial_contribution_profit_usd") / F.col("signups")).alias("profit_per_signup"))
    profit = (measures("pcp_per_signup_halo").groupBy("measure", *COHORT_INC).agg(F.sum("forecast").alias("forecast")))
    cohorts = (measures("stored_paid_days").select("measure", *COHORT_INC, "forecast").unionByName(profit)
               .join(triangle, COHORT_INC)
               .withColumn("actual", F.when(F.col("measure") == "stored_paid_days", F.col("days_per_signup"))
                           .otherwise(F.col("profit_per_signup"))))
    return nrpd.select(*pair).unionByName(cpd.select(*pair)).unionByName(cohorts.select(*pair))


def cohort_payback(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    """When each paid cohort has earned back its marketing cost, and the share recovered so far."""
    src = Sources(spark, base)
    return cohort_payback_df(profit_triangle_df(src, as_of), src.marketing_spend).select(
        *COHORT, "signups", "marketing_cost", "profit_to_date", "payback_increment", "recovered_share")


def cost_maturity(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    """How much of a trip's final cost is known how long after its end."""
    return cost_maturity_df(Sources(spark, base), as_of)


def model_calibration(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Mean prediction and outcome of the activation and revenue models, per channel and age."""
    src = Sources(spark, base)
    signups = us_signups_df(src)
    rows = activation_outcomes(src, signups, as_of).unionByName(revenue_outcomes(src, signups, as_of))
    return (rows.groupBy("model", "channels", "age")
            .agg(F.count(F.lit(1)).alias("predictions"), F.avg("predicted").alias("predicted_mean"),
                 F.avg("observed").alias("observed_mean"))
            .withColumn("bias", F.col("predicted_mean") - F.col("observed_mean")))


def stored_forecast_backtest(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Mean forecast, outcome and absolute percentage error of every stored measure, per channel."""
    pairs = stored_forecast_pairs(Sources(spark, base), as_of).where(
        F.col("forecast").isNotNull() & (F.col("actual") != 0))
    return pairs.groupBy("measure", "channels").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("forecast").alias("mean_forecast"), F.avg("actual").alias("mean_actual"),
        F.avg(F.abs(F.col("forecast") - F.col("actual")) / F.abs("actual")).alias("mape"))


def acquisition_tracker(spark: SparkSession, base: str, months: tuple[dt.date, ...] = TRACKED_MONTHS,
                        tracker_dir: str | None = None) -> DataFrame:
    """Bring ``months`` of the target tracker up to date and return all months it holds.

    A run replaces its own months in ``tracker_dir`` only, each as soon as it is complete.
    """
    tracker = MonthlyTable(spark, tracker_dir or job_dir(spark, "acquisition_tracker"), TRACKER_SCHEMA)
    with temporary_tables(spark):
        src = Sources(spark, base)
        for month in months:
            tracker.replace(month, tracked_month(src, month))
    return tracker.read()
