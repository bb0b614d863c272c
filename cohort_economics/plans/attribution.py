"""Signup attribution: which channel, day and platform each guest signed up with.

Two sources credit a signup: the marketing attribution table and the paid
conversion session of the web analytics star. A US guest whose rank-1 paid
session came through 'Apple_Brand' is credited to that session; everyone else
takes the earliest attribution row. Every cohort job starts from these tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_economics import config as C
from cohort_economics.functions.expressions import first_of_month, map_values, norm_country, normalize_platform
from cohort_economics.operators.relational import first_per_key, nulls_last
from cohort_economics.sources.tables import Sources

SIGNUP_COLUMNS = ["driver_id", "signup_date", "signup_month", "channels", "platform", "country"]


SIGNUP_INPUTS = ("signup_sessions", "signup_attribution")


def session_signup_rows(sessions: DataFrame) -> DataFrame:
    """Every rank-1 paid conversion session of a known guest, unchanged."""
    return (sessions
            .where((F.col("paid_rank") == 1) & F.col("driver_id").isNotNull())
            .select("session_key", "driver_id",
                    F.col("session_date").alias("signup_date"),
                    first_of_month("session_date").alias("signup_month"),
                    F.col("channel_name").alias("channels"),
                    "platform",
                    F.col("country_code").alias("country")))


def choose_signups(sessions: DataFrame, attribution: DataFrame,
                   countries: Sequence[str] = ("US",), pool_au_google: bool = False,
                   channels: Sequence[str] | None = None, with_halo: bool = False,
                   session_halo: float | None = None,
                   month_range: tuple | None = None) -> DataFrame:
    """One signup per guest from the two sources.

    Session candidates (rank-1, US, 'Apple_Brand') beat attribution candidates. Among
    sessions the earliest day then lowest session key wins; among attribution rows the
    earliest signup date, then the lowest channel, then the lowest platform (NULL last).
    ``channels`` optionally restricts attribution rows to a channel list; ``with_halo``
    carries the attribution halo (session signups get ``session_halo``); ``month_range``
    keeps candidates whose signup month lies in the inclusive range.
    """
    sess = (sessions
            .where((F.col("paid_rank") == 1) & F.col("driver_id").isNotNull()
                   & (norm_country("country_code") == "US")
                   & (F.col("channel_name") == C.SESSION_SIGNUP_CHANNEL))
            .select("driver_id",
                    F.lit(0).alias("prio"),
                    F.col("session_date").alias("signup_date"),
                    F.col("session_key").alias("tie"),
                    F.lit(C.SESSION_SIGNUP_CHANNEL).alias("channels"),
                    "platform",
                    F.lit("US").alias("country"),
                    F.lit(session_halo).cast("double").alias("paid_halo")))
    if month_range is not None:
        lo, hi = F.lit(month_range[0]), F.lit(month_range[1])
        sess = sess.where(first_of_month("signup_date").between(lo, hi))
    country = norm_country("country")
    channel = F.col("channel_lvl_5")
    if pool_au_google:
        channel = F.when(country == "AU", map_values(channel, C.AU_CHANNEL_POOLING, channel)).otherwise(channel)
    attr = attribution.where(country.isin(*countries) & (F.col("channel_lvl_5") != C.UNATTRIBUTED_CHANNEL))
    if channels is not None:
        attr = attr.where(F.col("channel_lvl_5").isin(*channels))
    if month_range is not None:
        attr = attr.where(F.col("signup_month").between(F.lit(month_range[0]), F.lit(month_range[1])))
    attr = attr.select("driver_id",
                       F.lit(1).alias("prio"),
                       "signup_date",
                       F.lit(0).cast("long").alias("tie"),
                       channel.alias("channels"),
                       "platform",
                       country.alias("country"),
                       F.col("paid_halo"))
    cands = sess.unionByName(attr)
    order = [F.col("prio"), F.col("signup_date"), F.col("tie"), F.col("channels"),
             *nulls_last("platform"), F.col("country")]
    payload = ["signup_date", "channels", "platform", "country"] + (["paid_halo"] if with_halo else [])
    picked = first_per_key(cands, ["driver_id"], order, payload)
    cols = [F.col("driver_id"), F.col("signup_date"), first_of_month("signup_date").alias("signup_month"),
            F.col("channels"), F.col("platform"), F.col("country")]
    if with_halo:
        cols.append(F.col("paid_halo"))
    return picked.select(*cols)


def paid_signups_df(src: Sources, as_of) -> DataFrame:
    """US signups of the paid channels with their halo, cohorts from 2016-01 to the month before M.

    Session signups ('Apple_Brand') carry the fixed session halo.
    """
    m = as_of.replace(day=1)
    last = (m.replace(year=m.year - 1, month=12) if m.month == 1 else m.replace(month=m.month - 1))
    return src.shared(f"paid_signups_{last}", SIGNUP_INPUTS, lambda: choose_signups(
        src.signup_sessions, src.signup_attribution, ("US",), channels=C.PROFIT_CHANNELS, with_halo=True,
        session_halo=C.SESSION_SIGNUP_HALO, month_range=(C.PROFIT_FIRST_COHORT, last)))


def _us_guests(src: Sources) -> DataFrame:
    def build() -> DataFrame:
        platforms = resolve_platform_df(src.signup_attribution).select("driver_id", F.col("platform").alias("guest_platform"))
        return choose_signups(src.signup_sessions, src.signup_attribution, ("US",)).join(platforms, "driver_id", "left")

    return src.shared("us_guests", SIGNUP_INPUTS, build)


def us_signups_df(src: Sources) -> DataFrame:
    """One signup per US guest (stored once per job: most jobs read it several times)."""
    return _us_guests(src).drop("guest_platform")


def us_guests_df(src: Sources) -> DataFrame:
    """US signups with the one platform that all of a guest's attribution rows agree on.

    Trips join this stored table as it is. Adaptive execution splits a hot guest's partition
    only if both sides of a join come straight from a shuffle, so nothing may be joined to
    the guests in the same step.
    """
    return _us_guests(src).drop("platform").withColumnRenamed("guest_platform", "platform")


def global_signups_df(src: Sources) -> DataFrame:
    """One signup per guest of the launch countries, AU Google channels pooled (stored once per job)."""
    return src.shared("global_signups", SIGNUP_INPUTS, lambda: choose_signups(
        src.signup_sessions, src.signup_attribution, C.LAUNCH_COUNTRIES, pool_au_google=True))


def resolve_platform_df(attribution: DataFrame) -> DataFrame:
    """One platform per guest: the largest raw value (binary order), normalized."""
    return (attribution.groupBy("driver_id")
            .agg(F.max("platform").alias("raw_platform"))
            .select("driver_id", "raw_platform", normalize_platform("raw_platform").alias("platform")))


def us_signups(spark: SparkSession, base: str) -> DataFrame:
    """One attributed signup per US guest (channel, day, platform)."""
    return us_signups_df(Sources(spark, base))


def global_signups(spark: SparkSession, base: str) -> DataFrame:
    """One attributed signup per guest in the launch countries, AU Google channels pooled."""
    return global_signups_df(Sources(spark, base))


def session_signups(spark: SparkSession, base: str) -> DataFrame:
    """Signups credited to a rank-1 paid conversion session, one row per session."""
    return session_signup_rows(Sources(spark, base).signup_sessions)


def resolve_platform(spark: SparkSession, base: str) -> DataFrame:
    """One normalized platform per guest over all its attribution rows."""
    return resolve_platform_df(Sources(spark, base).signup_attribution)
