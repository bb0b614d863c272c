"""Cost and revenue per paid day: actuals by cohort and age, trailing rates, forecasts.

The trailing rates replace seven re-scans of the monthly facts (one per rollup)
with a single scan: each fact row is exploded into every rollup segment it
belongs to and every target month whose window covers it, then aggregated once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_economics import config as C
from cohort_economics.functions.expressions import (
    add_months_py, age_increment, date_lit, first_of_month, map_values, month_start, safe_div)
from cohort_economics.plans.attribution import SIGNUP_INPUTS, us_signups_df
from cohort_economics.plans.trips import trip_economics_df, trip_day_spread_df
from cohort_economics.sources.tables import Sources

TRIP_INPUTS = (*SIGNUP_INPUTS, "reservations", "reservation_profit", "trip_claims")
FACT_SUMS = ["paid_days", "net_revenue", "contribution_profit", "gross_revenue", "protection",
             "liability", "customer_support", "payment_processing", "incidental_bad_debt",
             "chargebacks", "valet", "total_costs"]
# Cost parts that make up a trailing rate, and the names of the rates (valet is left out).
RATE_PARTS = {
    "protection": "protection_per_day",
    "liability": "liability_per_day",
    "customer_support": "customer_support_cost_per_day",
    "payment_processing": "payment_processing_hosting_per_day",
    "incidental_bad_debt": "incidental_bad_debt_per_day",
    "chargebacks": "chargebacks_per_day",
}


def _cpd(trips: DataFrame, keys: list[str]) -> DataFrame:
    t = trips.where(F.col("signup_date") <= F.col("trip_end_date"))
    return (t.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("reservations"),
                 F.sum("paid_days").alias("paid_days"),
                 F.sum("total_costs").alias("_cost"))
            .withColumn("total_cost_per_day", safe_div("_cost", "paid_days"))
            .drop("_cost"))


def cpd_actuals_df(trips: DataFrame) -> DataFrame:
    return _cpd(trips, ["channels", "signup_month", "increments_from_signup"])


def cpd_actuals_by_risk_df(trips: DataFrame) -> DataFrame:
    return _cpd(trips, ["channels", "signup_month", "increments_from_signup", "risk_bin"])


def monthly_cost_facts_df(trips: DataFrame) -> DataFrame:
    """Additive monthly facts by channel, platform, bin and trip-end month."""
    return (trips.withColumn("trip_end_month", first_of_month("trip_end_date"))
            .groupBy("channels", "platform", "risk_bin", "trip_end_month")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("paid_days").alias("paid_days"),
                 F.sum("is_claim").cast("long").alias("claims"),
                 *[F.sum(c).alias(c) for c in FACT_SUMS if c != "paid_days"]))


def stored_cost_facts(src: Sources, as_of: dt.date = C.AS_OF) -> DataFrame:
    """The monthly cost facts, stored once per job: trips join their profit and guests a single time."""
    return src.shared(f"cost_facts_{month_start(as_of)}", TRIP_INPUTS, lambda: monthly_cost_facts_df(trip_economics_df(src, as_of)))


def nrpd_actuals_df(src: Sources, as_of: dt.date = C.AS_OF, signups: DataFrame | None = None) -> DataFrame:
    """Net revenue per paid day by channel, calendar month of the cohort age and increment."""
    m = month_start(as_of)
    sig = (signups if signups is not None else us_signups_df(src)).select(
        "driver_id", "channels", "signup_date", "signup_month")
    days = trip_day_spread_df(src, sig).where(F.col("day") >= F.col("signup_month"))
    days = (days.withColumn("increments_from_signup", age_increment("signup_date", "day"))
            .withColumn("month", F.add_months("signup_month", F.col("increments_from_signup") - 1))
            .where(F.col("month") <= date_lit(add_months_py(m, -1))))
    return (days.groupBy("channels", "month", "increments_from_signup")
            .agg(F.sum("valid").cast("double").alias("paid_days"),
                 F.sum("net_revenue").alias("net_revenue"),
                 F.sum(F.col("valid") / F.col("paid_days")).alias("data_volume"))
            .withColumn("nrpd", safe_div("net_revenue", "paid_days")))


def rollup_segments() -> F.Column:
    """Every cost rollup a monthly fact row belongs to (an array, exploded once)."""
    ch, pf = F.col("channels"), F.col("platform")
    free = ch.isin(*C.FREE_CHANNELS)
    own = F.when(ch.isNotNull(), F.when(free, F.lit("all free")).otherwise(ch))
    paid = F.when(~free, F.lit("all paid"))
    by_platform = (F.when(pf == "Desktop web", "all desktop").when(pf == "Mobile web", "all mobile")
                   .when(pf == "Android native", "all android").when(pf == "iOS native", "all ios"))
    web = F.when(pf.isin("Desktop web", "Mobile web"), F.lit("all web"))
    app = F.when(pf.isin("Android native", "iOS native"), F.lit("all app"))
    google = F.when(ch.isin("Google_Desktop", "Google_Mobile"), F.lit("all google"))
    return F.array_compact(F.array(own, paid, by_platform, web, app, google, F.lit("all")))


def trailing_cost_rates_df(facts: DataFrame, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Per-day cost rates over trip-end months m-11..m-4 by segment and bin, every month m.

    Each (segment, bin) seen in the facts gets every month from the first rate month to
    M; a month whose window holds no paid days has NULL rates.
    """
    m_last = month_start(as_of)
    seg = facts.withColumn("segment", F.explode(rollup_segments()))
    parts = ["paid_days", *RATE_PARTS]
    windowed = (seg.select("segment", "risk_bin", "trip_end_month", *parts)
                .withColumn("month", F.explode(F.array(*[F.add_months("trip_end_month", k) for k in C.RATES_LAGS])))
                .where((F.col("month") >= date_lit(C.RATES_FIRST_MONTH)) & (F.col("month") <= date_lit(m_last)))
                .groupBy("segment", "risk_bin", "month")
                .agg(*[F.sum(p).alias(p) for p in parts]))
    pairs = seg.select("segment", "risk_bin").distinct()
    spine = pairs.withColumn("month", F.explode(F.sequence(date_lit(C.RATES_FIRST_MONTH), date_lit(m_last),
                                                           F.expr("INTERVAL 1 MONTH"))))
    j = spine.join(windowed, ["segment", "risk_bin", "month"], "left")
    rates = [safe_div(F.col(p), F.col("paid_days")).alias(out) for p, out in RATE_PARTS.items()]
    out = j.select("month", "segment", F.col("risk_bin").alias("monaco_bin"), *rates)
    total = sum((F.col(c) for c in RATE_PARTS.values()), F.lit(0.0))
    return out.withColumn("total_cost_per_trip_day", total)


def cpd_forecast_by_risk_df(src: Sources, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Each US signup channel gets its cost segment's trailing rates per month and bin."""
    rates = trailing_cost_rates_df(stored_cost_facts(src, as_of), as_of)
    channels = us_signups_df(src).select("channels").distinct().withColumn(
        "segment", map_values("channels", C.COST_SEGMENT_MAP, C.DEFAULT_SEGMENT))
    return channels.join(rates, "segment", "left").select(
        "channels", "segment", "month", "monaco_bin", *RATE_PARTS.values(), "total_cost_per_trip_day")


def bin_costs(store: DataFrame) -> DataFrame:
    """Static cost per trip day per risk bin: one row per known bin (at most nine rows).

    Exact repeats count once; should a bin carry two values, their mean is used.
    """
    return (store.where((F.col("measure") == "bin_cost") & F.col("risk_bin").isin(*C.ALL_BINS))
            .select("risk_bin", "value").distinct()
            .groupBy(F.col("risk_bin").alias("monaco_bin"))
            .agg(F.avg("value").alias("total_cost_per_trip_day")))


def cpd_actuals(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Actual cost per paid day by channel, cohort and trip-end increment."""
    return cpd_actuals_df(trip_economics_df(Sources(spark, base), as_of))


def cpd_actuals_by_risk(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Actual cost per paid day by channel, cohort, increment and risk bin."""
    return cpd_actuals_by_risk_df(trip_economics_df(Sources(spark, base), as_of))


def monthly_cost_facts(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Additive monthly cost facts, the base of trailing rates."""
    return monthly_cost_facts_df(trip_economics_df(Sources(spark, base), as_of))


def nrpd_actuals(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Actual net revenue per paid day by channel, month and increment."""
    return nrpd_actuals_df(Sources(spark, base), as_of)


def trailing_cost_rates(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Six trailing per-day cost rates and their total by segment, bin and month."""
    return trailing_cost_rates_df(stored_cost_facts(Sources(spark, base), as_of), as_of)


def cpd_forecast_by_risk(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Trailing cost rates of each channel's segment per month and bin."""
    return cpd_forecast_by_risk_df(Sources(spark, base), as_of)

