"""How far a channel's profit per signup can be trusted, when few guests earn most of it.

The range comes from drawing as many guests as there are, with replacement, many times
over. Guests lie in blocks of bounded size. How many draws of each round fall into a block
is drawn first, from the blocks' sizes alone, so the blocks can draw their guests
independently and the result is the same as one draw from all guests.
"""

from __future__ import annotations

import datetime as dt
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_economics import config as C
from cohort_economics.functions.expressions import add_months_py, date_lit, month_start
from cohort_economics.plans.attribution import paid_signups_df
from cohort_economics.plans.profit import profit_days_df
from cohort_economics.session import materialize
from cohort_economics.sources.tables import Sources

ROUNDS = 4000
BLOCK_GUESTS = 50_000
# Signup months before the running month whose first 12 increments are complete.
OLDEST_COHORT, YOUNGEST_COHORT = 24, 13


def guest_profit_df(src: Sources, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Profit, with halo, of each paid guest's first 12 increments; 0 for guests without trips."""
    m = month_start(as_of)
    signups = paid_signups_df(src, as_of).where(F.col("signup_month").between(
        date_lit(add_months_py(m, -OLDEST_COHORT)), date_lit(add_months_py(m, -YOUNGEST_COHORT))))
    earned = (profit_days_df(src, as_of, signups).where(F.col("increments_from_signup").between(1, C.TARGET_HORIZON))
              .groupBy("driver_id").agg(F.sum("partial_contribution_profit_usd").alias("profit")))
    return signups.select("driver_id", "channels").join(earned, "driver_id", "left").select(
        "driver_id", "channels", F.coalesce("profit", F.lit(0.0)).alias("profit"))


def profit_range_df(guests: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Mean profit per guest of each channel, and the 5th and 95th percentile of redrawn means.

    ``guests`` has one row per guest with ``driver_id``, ``channels`` and ``profit``. The same
    guests give the same result in whatever order they come.
    """
    spark = guests.sparkSession
    totals = guests.groupBy("channels").agg(
        F.count(F.lit(1)).alias("guests"), F.avg("profit").alias("mean"), F.min("profit").alias("least"), F.max("profit").alias("most"))
    block = F.pmod(F.xxhash64("driver_id"), F.ceil(F.col("guests") / BLOCK_GUESTS)).cast("int")
    dealt = materialize(spark, guests.join(F.broadcast(totals.select("channels", "guests")), "channels").select(
        "channels", "driver_id", "profit", block.alias("block")), "dealt_guests")
    sizes: dict[str, dict[int, int]] = {}
    for row in dealt.groupBy("channels", "block").count().collect():  # one row for every 50,000 guests
        sizes.setdefault(row["channels"], {})[row["block"]] = row["count"]

    def draw(table: pa.Table) -> pa.Table:
        channel, own = table["channels"][0].as_py(), table["block"][0].as_py()
        profit = table.sort_by("driver_id")["profit"].to_numpy()
        blocks, seed = sorted(sizes[channel]), zlib.crc32(channel.encode())
        counts = np.array([sizes[channel][b] for b in blocks])
        draws = np.random.default_rng(seed).multinomial(counts.sum(), counts / counts.sum(), rounds)[:, blocks.index(own)]
        dice = np.random.default_rng([seed, own])
        sums = [profit[dice.integers(0, len(profit), n)].sum() for n in draws]
        return pa.table({"channels": pa.repeat(channel, rounds), "round": np.arange(rounds), "profit": np.array(sums, float)})

    means = (dealt.groupBy("channels", "block").applyInArrow(draw, "channels string, round long, profit double")
             .groupBy("channels", "round").agg(F.sum("profit").alias("profit")).join(F.broadcast(totals), "channels"))
    same = F.col("least") == F.col("most")
    ranges = means.groupBy("channels", "guests", "mean", "least", "most").agg(
        F.percentile(F.col("profit") / F.col("guests"), F.array(F.lit(0.05), F.lit(0.95))).alias("edges"))
    return ranges.select("channels", "guests", *(F.when(same, F.col("least")).otherwise(value).alias(name) for name, value in (
        ("profit_per_signup", F.col("mean")), ("profit_low", F.col("edges")[0]), ("profit_high", F.col("edges")[1]))))


def profit_confidence(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF) -> DataFrame:
    """Profit per signup of each paid channel over 12 increments, and the range it may lie in."""
    guests = materialize(spark, guest_profit_df(Sources(spark, base), as_of), "guest_profit")
    return profit_range_df(guests)
