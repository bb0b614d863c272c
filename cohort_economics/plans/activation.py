"""How likely a guest's first trip is by each age after signup.

Past guests give the chance of a first trip on each day after signup among those still
without one, so guests whose wait is not over count for as long as they have been seen.
Channels differ by one factor on that chance. A guest who has waited for some time already
gets the chance that remains after that time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_economics import config as C
from cohort_economics.functions.expressions import date_lit, ts_ntz_lit
from cohort_economics.operators.relational import densify
from cohort_economics.plans.attribution import us_signups_df
from cohort_economics.plans.cohorts import customer_activation_df
from cohort_economics.sources.tables import Sources

SCORES_AS_OF = dt.date(2022, 10, 1)
# Ages that are scored, in buckets of the model, and the days before as_of whose signups are.
BUCKETS, SCORED_DAYS = 24, 365
LAST_DAY = BUCKETS * C.MODEL_BUCKET_DAYS
# First trips that a channel is taken to have had at the common pace, beside its own.
PRIOR_TRIPS = 20.0


def known_before(spark: SparkSession, base: str, as_of: dt.date) -> Sources:
    """The input tables as they were on the evening before ``as_of``."""
    src = Sources(spark, base)
    return Sources(spark, base, {
        "signup_attribution": src.signup_attribution.where(F.col("signup_date") < date_lit(as_of)),
        "signup_sessions": src.signup_sessions.where(F.col("session_date") < date_lit(as_of)),
        "reservations": src.reservations.where(F.col("trip_start_ts") < ts_ntz_lit(f"{as_of} 00:00:00"))})


def waits_df(src: Sources, as_of: dt.date) -> DataFrame:
    """Days from signup to the first trip per US guest, or to the last day seen: ``day`` and whether it ``ended``."""
    first_trips = customer_activation_df(src).select("driver_id", "activation_date")
    wait = F.greatest(F.datediff(F.coalesce("activation_date", date_lit(as_of - dt.timedelta(1))), "signup_date"), F.lit(0))
    return us_signups_df(src).select("driver_id", "channels", "signup_date").join(first_trips, "driver_id", "left").select(
        "driver_id", "channels", "signup_date", F.least(wait, F.lit(LAST_DAY + 1)).cast("int").alias("day"),
        (F.col("activation_date").isNotNull() & (wait <= LAST_DAY)).alias("ended"))


def pace_df(waits: DataFrame) -> DataFrame:
    """``risk``, the chances of a first trip added up from signup to each ``day``: at most one row for each day scored."""
    days = waits.groupBy("day").agg(F.count(F.lit(1)).alias("guests"), F.count_if("ended").alias("trips"))
    spine = waits.sparkSession.range(LAST_DAY + 2).select(F.col("id").cast("int").alias("day"))
    later = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chance = F.coalesce(F.try_divide("trips", F.sum("guests").over(later)), F.lit(0.0))
    return (spine.join(days, "day", "left").withColumn("chance", F.least(chance, F.lit(0.999999)))
            .select("day", F.sum(-F.log1p(-F.col("chance"))).over(earlier).alias("risk")))


def activation_scores_df(waits: DataFrame, as_of: dt.date = SCORES_AS_OF) -> DataFrame:
    """Chance of a first trip by each age for the guests of the last year. What is known by ``as_of`` is certain."""
    pace = pace_df(waits)
    faced = waits.join(F.broadcast(pace), "day")
    channels = faced.groupBy("channels").agg(
        ((F.count_if("ended") + PRIOR_TRIPS) / (F.sum("risk") + PRIOR_TRIPS)).alias("factor"))
    recent = faced.where(F.col("signup_date") >= date_lit(as_of - dt.timedelta(SCORED_DAYS))).join(channels, "channels")
    ages = densify(recent.withColumnRenamed("day", "waited").withColumnRenamed("risk", "past"), BUCKETS, "bucket").withColumn(
        "pred_day_after_signup", F.col("bucket") * C.MODEL_BUCKET_DAYS)
    scored = ages.join(F.broadcast(pace.select(F.col("day").alias("pred_day_after_signup"), "risk")), "pred_day_after_signup")
    ahead = F.greatest(F.col("risk") - F.col("past"), F.lit(0.0)) * F.col("factor")
    known = (F.col("waited") <= F.col("pred_day_after_signup")).cast("double")
    return scored.select("driver_id", "pred_day_after_signup",
                         F.when(F.col("ended"), known).otherwise(-F.expm1(-ahead)).alias("pred_p"))


def activation_scores(spark: SparkSession, base: str, as_of: dt.date = SCORES_AS_OF) -> DataFrame:
    """Score the last year's guests on their first trip, from what was known before ``as_of``."""
    src = known_before(spark, base, as_of)
    waits = src.shared("waits", ("signup_attribution", "signup_sessions", "reservations"), lambda: waits_df(src, as_of))
    return activation_scores_df(waits, as_of)
