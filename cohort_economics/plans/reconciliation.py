"""Agreement of the two tables that state revenue: the ledger and the profit rows.

Targets take revenue per day from one and profit per day from the other, so a reservation
that only one of them has, or that they value differently, distorts the targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_economics.functions.expressions import first_of_month
from cohort_economics.plans.trips import current_profit, distinct_reservations
from cohort_economics.session import job_dir
from cohort_economics.sources.tables import Sources

# Amounts that differ by no more than half a cent are equal.
TOLERANCE_USD = 0.005


def compared_revenue_df(src: Sources) -> DataFrame:
    """Each reservation of either table with the revenue that both state, and whether and how they disagree.

    Ledger rows are added up before the join, so both sides have one row per reservation.
    ``finding`` is ``ledger only``, ``profit only``, ``different``, or NULL if both agree.
    """
    ledger = src.revenue_ledger.groupBy("reservation_id").agg(
        F.coalesce(F.sum("net_revenue_usd"), F.lit(0.0)).alias("ledger_net_revenue"))
    profit = current_profit(src).select(
        "reservation_id", F.coalesce("gaap_net_revenue", F.lit(0.0)).alias("profit_net_revenue"))
    months = distinct_reservations(src.reservations).select(
        "reservation_id", first_of_month(F.coalesce("trip_start_ts", "current_start_ts")).alias("trip_month"))
    one, other = F.col("ledger_net_revenue"), F.col("profit_net_revenue")
    finding = (F.when(other.isNull(), "ledger only").when(one.isNull(), "profit only")
               .when(F.abs(one - other) > TOLERANCE_USD, "different"))
    return ledger.join(profit, "reservation_id", "full").join(months, "reservation_id", "left").withColumn("finding", finding)


def revenue_reconciliation(spark: SparkSession, base: str, exceptions_dir: str | None = None) -> DataFrame:
    """Reservations and revenue per trip month in both tables, and how many disagree.

    Writes every reservation with a finding, with both amounts, to the new folder ``exceptions_dir``.
    """
    src = Sources(spark, base)
    compared = src.shared("compared_revenue", ("revenue_ledger", "reservation_profit", "reservations"),
                          lambda: compared_revenue_df(src))
    compared.where(F.col("finding").isNotNull()).write.parquet(
        exceptions_dir or job_dir(spark, "revenue_exceptions"))

    def found(name: str) -> F.Column:
        return F.count_if(F.coalesce(F.col("finding") == name, F.lit(False)))

    totals = [F.sum(F.coalesce(c, F.lit(0.0))).alias(c) for c in ("ledger_net_revenue", "profit_net_revenue")]
    return (compared.groupBy("trip_month")
            .agg(F.count(F.lit(1)).alias("reservations"), found("ledger only").alias("ledger_only"),
                 found("profit only").alias("profit_only"), found("different").alias("different"), *totals)
            .withColumn("difference", F.col("ledger_net_revenue") - F.col("profit_net_revenue")))
