"""Guest cohorts: activation, sizes, and what each cohort did in each 30-day increment.

A cohort is (country, channel, signup month) of the launch-country signups. Each
measure is aggregated straight to cohort x increment, so guest-level rows never
leave their map tasks un-combined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_economics import config as C
from cohort_economics.functions.expressions import (
    age_increment, closed_increment, first_of_month, is_valid_trip, month_start, norm_country)
from cohort_economics.operators.relational import densify
from cohort_economics.plans.attribution import global_signups_df
from cohort_economics.plans.trips import current_profit, distinct_reservations
from cohort_economics.sources.tables import Sources

COHORT = ["country", "channels", "signup_month"]
COHORT_INC = COHORT + ["increments_from_signup"]


def customer_activation_df(src: Sources, signups: DataFrame | None = None) -> DataFrame:
    """First booking and first trip of each signed-up guest (NULL when none).

    Both firsts come from one grouped aggregate per guest (a ``min`` of an ordered
    struct each), so the valid trips are shuffled once and combined map-side. With
    the default signups the result is stored once per job.
    """
    if signups is None:
        return src.shared("customer_activation", ("signup_sessions", "signup_attribution", "reservations"),
                          lambda: customer_activation_df(src, global_signups_df(src)))
    trips = (distinct_reservations(src.reservations.where(is_valid_trip() & F.col("trip_start_ts").isNotNull()))
             .select("driver_id", "reservation_id", "created", "trip_start_ts"))
    created = F.col("created")
    per_guest = (trips.groupBy("driver_id").agg(
        F.min(F.struct(created.isNull().cast("int").alias("n"), created.alias("c"),
                       F.col("reservation_id").alias("r"))).alias("_fb"),
        F.min(F.struct(F.col("trip_start_ts").alias("s"), F.col("reservation_id").alias("r"))).alias("_ft"))
        .select("driver_id", F.col("_fb.r").alias("first_booking_id"),
                F.to_date("_fb.c").alias("first_booking_date"),
                F.col("_ft.r").alias("activation_id"), F.to_date("_ft.s").alias("activation_date")))
    return (signups.select("driver_id", "signup_date", "signup_month", "channels", "country")
            .join(per_guest, "driver_id", "left")
            .withColumn("activation_month", first_of_month("activation_date")))


def guest_halo(attribution: DataFrame) -> DataFrame:
    """Mean non-NULL halo of each guest's attribution rows, per raw channel."""
    return (attribution.groupBy("driver_id", F.col("channel_lvl_5").alias("channels"))
            .agg(F.avg("paid_halo").alias("guest_halo")))


def cohort_sizes_df(src: Sources, signups: DataFrame | None = None) -> DataFrame:
    sig = signups if signups is not None else global_signups_df(src)
    with_halo = sig.join(guest_halo(src.signup_attribution), ["driver_id", "channels"], "left")
    return (with_halo.groupBy(*COHORT)
            .agg(F.count_distinct("driver_id").alias("signups"),
                 F.avg("guest_halo").alias("avg_halo")))


def cohort_activations_df(activation: DataFrame) -> DataFrame:
    act = activation.where(F.col("activation_date").isNotNull())
    return (act.withColumn("increments_from_signup", age_increment("signup_date", "activation_date"))
            .groupBy(*COHORT_INC)
            .agg(F.count_distinct("driver_id").alias("activations")))


def cohort_searches_df(src: Sources, as_of: dt.date = C.AS_OF,
                       signups: DataFrame | None = None) -> DataFrame:
    sig = signups if signups is not None else global_signups_df(src)
    m = month_start(as_of)
    sess = (src.signup_sessions.where((F.col("search") == 1) & F.col("driver_id").isNotNull())
            .select("driver_id", "session_date"))
    j = (sig.select("driver_id", *COHORT, "signup_date").join(sess, "driver_id")
         .where((F.col("session_date") >= F.col("signup_date"))
                & (F.col("session_date") < F.lit(as_of - dt.timedelta(days=1))))
         .withColumn("increments_from_signup", age_increment("signup_date", "session_date"))
         .where(closed_increment("signup_month", "increments_from_signup", m)))
    return j.groupBy(*COHORT_INC).agg(F.count(F.lit(1)).alias("searches"))


def cohort_marketing_cost_df(src: Sources, sizes: DataFrame | None = None) -> DataFrame:
    sizes = sizes if sizes is not None else cohort_sizes_df(src)
    spend = (src.marketing_spend
             .groupBy(norm_country("country").alias("country"),
                      F.col("channel_lvl_5").alias("channels"), "signup_month")
             .agg(F.sum("calculated_marketing_cost").alias("marketing_cost")))
    return (sizes.select(*COHORT, "signups").join(spend, COHORT, "left")
            .withColumn("cost_per_signup", F.col("marketing_cost") / F.col("signups")))


def _guest_reservations(src: Sources, activation: DataFrame) -> DataFrame:
    guests = activation.where(F.col("activation_date").isNotNull()).select(
        "driver_id", *COHORT, "signup_date", "activation_date")
    res = distinct_reservations(src.reservations).select(
        "reservation_id", "driver_id", "is_ever_booked", "current_status", "modified",
        "current_start_ts", "paid_days")
    return res.join(guests, "driver_id")


def cohort_revenue_df(src: Sources, as_of: dt.date = C.AS_OF,
                      activation: DataFrame | None = None) -> DataFrame:
    """Ledger measures per cohort and increment, from activation up to the day before as_of."""
    act = activation if activation is not None else customer_activation_df(src)
    m = month_start(as_of)
    res = _guest_reservations(src, act).select(
        "reservation_id", "driver_id", *COHORT, "signup_date", "activation_date",
        is_valid_trip().alias("_valid"))
    led = (src.revenue_ledger.join(res, "reservation_id")
           .where((F.col("date") >= F.col("activation_date"))
                  & (F.col("date") < F.lit(as_of - dt.timedelta(days=1))))
           .withColumn("increments_from_signup", age_increment("signup_date", "date"))
           .where(closed_increment("signup_month", "increments_from_signup", m)))
    rental = F.col("revenue_category") == "rental_revenue"
    counted = F.col("_valid") & rental
    trip_cats = F.col("revenue_category").isin("rental_revenue", "rental_revenue_discount",
                                               "rental_revenue_boost")
    agg = led.groupBy(*COHORT_INC).agg(
        F.sum("gross_revenue_usd").alias("gross_revenue_usd"),
        F.sum(F.when(trip_cats, F.col("gross_revenue_usd")).otherwise(F.lit(0.0))).alias("trip_revenue_usd"),
        F.sum("host_payment_usd").alias("host_earnings_usd"),
        F.sum("net_revenue_usd").alias("net_revenue_usd"),
        F.sum(F.when(counted, F.col("booked_noc_days")).otherwise(F.lit(0.0))).alias("booked_noc_days"),
        F.sum(F.when(counted, F.col("paid_days")).otherwise(F.lit(0.0))).alias("paid_days"),
        F.sum(F.when(counted, F.col("gaap_trip_count")).otherwise(F.lit(0.0))).alias("trips"),
        F.count_distinct(F.when(counted, F.struct("reservation_id", "date"))).alias("trip_days"),
        F.count_distinct(F.when(counted, F.col("driver_id"))).alias("active_guests"))
    return agg.join(cohort_activations_df(act), COHORT_INC, "left")


def cost_days(src: Sources, activation: DataFrame, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Each reservation's cost parts spread over its days, per guest cohort and increment."""
    m = month_start(as_of)
    res = _guest_reservations(src, activation).where(F.col("paid_days") != 0)
    profit = current_profit(src)
    j = res.join(profit, "reservation_id")
    cancelled_day = F.when(F.col("current_status").isin(*C.CANCELLED_STATUSES),
                           F.to_date("modified"))
    start = F.to_date("current_start_ts")
    n = F.abs(F.col("paid_days")).cast("int")
    days = F.when(cancelled_day.isNotNull(), F.array(cancelled_day)).otherwise(
        F.when(n >= 1, F.sequence(start, F.date_add(start, n - 1))))
    j = j.withColumn("day", F.explode(days))
    j = (j.where((F.col("day") >= F.col("activation_date"))
                 & (F.col("day") < F.lit(as_of - dt.timedelta(days=1))))
         .withColumn("increments_from_signup", age_increment("signup_date", "day"))
         .where(closed_increment("signup_month", "increments_from_signup", m)))
    return j


COHORT_COST_NAMES = {
    "protection_total": "protection_cost",
    "liability_total": "cost_liability",
    "customer_support": "customer_support_cost",
    "payment_processing": "payment_processing_cost",
    "incidental_bad_debt": "incidental_bad_debt",
    "chargeback_plus_fee": "chargebacks",
    "valet": "valet",
}


def cohort_costs_df(src: Sources, as_of: dt.date = C.AS_OF,
                    activation: DataFrame | None = None) -> DataFrame:
    act = activation if activation is not None else customer_activation_df(src)
    j = cost_days(src, act, as_of)
    per_day = {out: F.coalesce(F.col(c), F.lit(0.0)) / F.col("paid_days") for c, out in COHORT_COST_NAMES.items()}
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in COHORT_COST_NAMES), F.lit(0.0)) / F.col("paid_days")
    return j.groupBy(*COHORT_INC).agg(
        *[F.sum(e).alias(out) for out, e in per_day.items()],
        F.sum(total).alias("total_cost"))


def cohort_summary_df(src: Sources, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Cohort measures of all increments with revenue, costs or searches, zero-filled, with adjusted contribution.

    A cohort without any of these keeps one row with a NULL increment and zero measures.
    """
    sig = global_signups_df(src)
    act = customer_activation_df(src)
    sizes = cohort_sizes_df(src, sig).select(*COHORT, "signups")
    rev = cohort_revenue_df(src, as_of, act)
    w = Window.partitionBy(*COHORT).orderBy("increments_from_signup").rowsBetween(Window.unboundedPreceding, 0)
    rev = rev.withColumn(
        "accumulated_activations",
        F.when(F.col("activations").isNull(), F.lit(None).cast("long"))
        .otherwise(F.sum(F.when(F.col("activations").isNotNull(), F.col("activations"))).over(w)))
    costs = cohort_costs_df(src, as_of, act).select(*COHORT_INC, "total_cost")
    searches = cohort_searches_df(src, as_of, sig).withColumnRenamed("searches", "search_sessions")
    # Adding up the rows of all three keeps cells that only one of them has.
    measures = [c for c in rev.columns if c not in COHORT_INC] + ["total_cost", "search_sessions"]
    cells = (rev.unionByName(costs, allowMissingColumns=True).unionByName(searches, allowMissingColumns=True)
             .groupBy(*COHORT_INC).agg(*[F.sum(c).alias(c) for c in measures]))
    j = sizes.join(cells, COHORT, "left")
    zero = ["gross_revenue_usd", "trip_revenue_usd", "host_earnings_usd", "net_revenue_usd",
            "booked_noc_days", "paid_days", "trips", "trip_days", "active_guests", "activations",
            "accumulated_activations", "total_cost", "search_sessions"]
    out = j.select(*COHORT, "signups", "increments_from_signup",
                   *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in zero])
    return out.withColumn("adjusted_contribution", F.col("net_revenue_usd") - F.col("total_cost"))


def cohort_paid_days_df(src: Sources, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Signups and paid days of each cohort's increments with revenue."""
    revenue = cohort_revenue_df(src, as_of, customer_activation_df(src))
    return cohort_sizes_df(src).select(*COHORT, "signups").join(
        revenue.select(*COHORT_INC, F.coalesce("paid_days", F.lit(0.0)).alias("paid_days")), COHORT)


def cohort_activation_triangle_df(src: Sources) -> DataFrame:
    sig = global_signups_df(src)
    sizes = cohort_sizes_df(src, sig).select(*COHORT, "signups")
    acts = cohort_activations_df(customer_activation_df(src))
    spine = densify(sizes, C.TRIANGLE_INCREMENTS, "increments_from_signup")
    j = spine.join(acts, COHORT_INC, "left").withColumn(
        "activations", F.coalesce(F.col("activations"), F.lit(0)).cast("long"))
    w = Window.partitionBy(*COHORT).orderBy("increments_from_signup").rowsBetween(Window.unboundedPreceding, 0)
    return j.withColumn("accumulated_activations", F.sum("activations").over(w)).select(
        *COHORT_INC, "signups", "activations", "accumulated_activations")


def approx_cohort_active_guests_df(src: Sources, as_of: dt.date = C.AS_OF, precision: int = 14) -> DataFrame:
    """Estimate of distinct active guests per cohort cell (same cells as revenue).

    A cell's sketch starts small and is near exact for few guests; its error stays near 1% at any size.
    """
    act = customer_activation_df(src)
    m = month_start(as_of)
    res = _guest_reservations(src, act).select(
        "reservation_id", "driver_id", *COHORT, "signup_date", "activation_date",
        is_valid_trip().alias("_valid"))
    led = (src.revenue_ledger.select("reservation_id", "date", "revenue_category").join(res, "reservation_id")
           .where((F.col("date") >= F.col("activation_date"))
                  & (F.col("date") < F.lit(as_of - dt.timedelta(days=1))))
           .withColumn("increments_from_signup", age_increment("signup_date", "date"))
           .where(closed_increment("signup_month", "increments_from_signup", m)))
    counted = F.col("_valid") & (F.col("revenue_category") == "rental_revenue")
    return led.groupBy(*COHORT_INC).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(counted, F.col("driver_id")), precision)).cast("double")
        .alias("active_guests_approx"))


def customer_activation(spark: SparkSession, base: str) -> DataFrame:
    """Each guest's first booking and first trip (activation)."""
    return customer_activation_df(Sources(spark, base))


def cohort_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct signups and mean halo per cohort."""
    return cohort_sizes_df(Sources(spark, base))


def cohort_activations(spark: SparkSession, base: str) -> DataFrame:
    """Guests activating in each 30-day increment after signup."""
    return cohort_activations_df(customer_activation_df(Sources(spark, base)))


def cohort_searches(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Search sessions per cohort and increment."""
    return cohort_searches_df(Sources(spark, base), as_of)


def cohort_marketing_cost(spark: SparkSession, base: str) -> DataFrame:
    """Marketing spend per cohort beside its signups."""
    return cohort_marketing_cost_df(Sources(spark, base))


def cohort_revenue(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Ledger revenue, paid days, trips and active guests per cohort and increment."""
    return cohort_revenue_df(Sources(spark, base), as_of)


def cohort_costs(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Seven day-spread cost parts and their total per cohort and increment."""
    return cohort_costs_df(Sources(spark, base), as_of)


def cohort_summary(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Zero-filled cohort measures with adjusted contribution."""
    return cohort_summary_df(Sources(spark, base), as_of)


def cohort_activation_triangle(spark: SparkSession, base: str) -> DataFrame:
    """Dense 60-increment triangle of activations with a running total."""
    return cohort_activation_triangle_df(Sources(spark, base))


def approx_cohort_active_guests(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Approximate distinct active guests per cohort and increment."""
    return approx_cohort_active_guests_df(Sources(spark, base), as_of)


def channel_halo_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (channel, halo) pairs of the channel map."""
    return (Sources(spark, base).channel_halo
            .select(F.col("channel_lvl_5").alias("channels"), "paid_halo").distinct())
