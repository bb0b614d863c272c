"""Reservation facts: clean reservations, risk bins, current profit, per-trip economics.

Reservations, profit rows and claims are all keyed by reservation_id, so their
de-duplication and joins share one hash partitioning; the join to guests then
re-partitions once by driver_id, where adaptive skew-join splitting handles a
fleet account holding a large share of all trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_economics import config as C
from cohort_economics.functions.expressions import (
    age_increment, date_lit, is_valid_trip, month_start, risk_bin, ts_ntz_lit)
from cohort_economics.operators.relational import expand_days
from cohort_economics.plans.attribution import us_guests_df
from cohort_economics.sources.tables import SCHEMAS, Sources

RESERVATION_COLUMNS = [f.name for f in SCHEMAS["reservations"].fields]
PROFIT_COLUMNS = [f.name for f in SCHEMAS["reservation_profit"].fields]
COST_PARTS = {
    # output name: profit column
    "protection": "protection_total",
    "liability": "liability_total",
    "customer_support": "customer_support",
    "payment_processing": "payment_processing",
    "incidental_bad_debt": "incidental_bad_debt",
    "chargebacks": "chargeback_plus_fee",
    "valet": "valet",
}


def distinct_reservations(reservations: DataFrame) -> DataFrame:
    """One row per reservation_id (rows of one id are exact copies).

    Because copies are exact, callers filter before this step: the filters then
    reach the Parquet scan and the de-duplicating shuffle carries only kept rows.
    """
    return reservations.dropDuplicates(["reservation_id"])


def valid_trips(reservations: DataFrame, started_only: bool = False) -> DataFrame:
    """Booked, not cancelled reservations; with ``started_only`` also a trip start time."""
    cond = is_valid_trip()
    if started_only:
        cond = cond & F.col("trip_start_ts").isNotNull()
    return reservations.where(cond)


def risk_bins_df(reservations: DataFrame) -> DataFrame:
    return (distinct_reservations(reservations)
            .select("reservation_id",
                    risk_bin("cost").alias("cost_bin"),
                    risk_bin("profit").alias("profit_bin"),
                    risk_bin("mix").alias("mix_bin")))


def latest_profit_df(profit: DataFrame) -> DataFrame:
    """Current profit row per reservation (greatest loaded_at) and its number of versions."""
    payload = [c for c in PROFIT_COLUMNS if c != "reservation_id"]
    agg = (profit.groupBy("reservation_id")
           .agg(F.max_by(F.struct(*payload), "loaded_at").alias("_row"),
                F.count_distinct("loaded_at").alias("versions")))
    return agg.select("reservation_id", *[F.col(f"_row.{c}").alias(c) for c in payload], "versions")


def current_profit(src: Sources) -> DataFrame:
    """The current profit row per reservation, stored once per job (several stages join it)."""
    return src.shared("latest_profit", ("reservation_profit",), lambda: latest_profit_df(src.reservation_profit).drop("versions"))


def paid_claim_flags(claims: DataFrame) -> DataFrame:
    """Reservations with at least one paid claim (one row each, no fan-out)."""
    return (claims.where(F.col("paid_claims") == 1)
            .select("reservation_id").distinct()
            .withColumn("is_claim", F.lit(1)))


def _zero_null(c: str):
    return F.coalesce(F.col(c), F.lit(0.0))


def trip_economics_df(src: Sources, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Per-trip fact of US signups' completed trips with revenue, contribution and costs."""
    m = month_start(as_of)
    res = distinct_reservations(valid_trips(src.reservations).where(
        (F.col("trip_start_ts") >= ts_ntz_lit(f"{C.FIRST_TRIP_MONTH} 00:00:00"))
        & (F.col("trip_end_ts") < ts_ntz_lit(f"{m} 00:00:00"))))
    res = res.select("reservation_id", "driver_id", "paid_days", "trip_end_ts", "gross_revenue_usd",
                     risk_bin("cost").alias("risk_bin"))
    profit = current_profit(src)
    per_res = (res.join(profit, "reservation_id")
               .join(paid_claim_flags(src.trip_claims), "reservation_id", "left"))
    guests = us_guests_df(src).select("driver_id", "channels", "signup_date", "signup_month", "platform")
    launch = F.lit(True)
    for ch, first in C.CHANNEL_LAUNCHES.items():
        launch = launch & ((F.col("channels") != ch) | (F.col("signup_month") >= date_lit(first)))
    trips = per_res.join(guests.where(launch), "driver_id")
    net = _zero_null("gaap_net_revenue")
    parts = [_zero_null(src_col).alias(out) for out, src_col in COST_PARTS.items()]
    total = sum((_zero_null(src_col) for src_col in COST_PARTS.values()), F.lit(0.0))
    trip_end_date = F.to_date("trip_end_ts")
    return trips.select(
        "reservation_id", "driver_id", "channels", "signup_date", "signup_month", "platform",
        "risk_bin",
        trip_end_date.alias("trip_end_date"),
        age_increment("signup_date", trip_end_date).alias("increments_from_signup"),
        "paid_days",
        F.coalesce(F.col("is_claim"), F.lit(0)).cast("int").alias("is_claim"),
        net.alias("net_revenue"),
        (_zero_null("partial_contribution_profit") - 0.02 * net).alias("contribution_profit"),
        _zero_null("gross_revenue_usd").alias("gross_revenue"),
        *parts,
        total.alias("total_costs"))


def trip_day_spread_df(src: Sources, guests: DataFrame | None = None) -> DataFrame:
    """Each reservation's net revenue spread evenly over its paid days (one row per day).

    With ``guests`` (one row per driver_id), only their reservations count, and days carry
    the guests' columns. Reservations join before they become days, so the join moves fewer rows.
    """
    res = distinct_reservations(src.reservations.where(F.col("paid_days") >= 1)).select(
        "reservation_id", "driver_id", "paid_days",
        F.coalesce("trip_start_ts", "current_start_ts").alias("_start"),
        is_valid_trip().cast("int").alias("valid"))
    profit = current_profit(src).select("reservation_id", "gaap_net_revenue")
    joined = res.join(profit, "reservation_id")
    if guests is not None:
        joined = joined.join(guests, "driver_id")
    days = expand_days(joined, "_start", "paid_days", "day")
    return days.select("reservation_id", "driver_id", "day", "paid_days", "valid",
                       (F.col("gaap_net_revenue") / F.col("paid_days")).alias("net_revenue"),
                       *([c for c in guests.columns if c != "driver_id"] if guests is not None else []))


def risk_bins(spark: SparkSession, base: str) -> DataFrame:
    """Risk bin of each reservation under the cost, profit and mix schemes."""
    return risk_bins_df(Sources(spark, base).reservations)


def trip_economics(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Per-trip economics of US signups' completed trips."""
    return trip_economics_df(Sources(spark, base), as_of)


def trip_day_spread(spark: SparkSession, base: str) -> DataFrame:
    """Net revenue per reservation day."""
    return trip_day_spread_df(Sources(spark, base))

