"""Loading raw extracts into clean tables, with bad rows quarantined (never dropped silently).

Every load reads with the declared schema, splits rows into accepted and rejected
(with the reason), and replaces the previous load, so re-running on the same
input gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_economics.functions.expressions import first_of_month, norm_country
from cohort_economics.session import job_dir
from cohort_economics.sources.tables import SCHEMAS, read_table

LEDGER_CATEGORIES = ("rental_revenue", "rental_revenue_discount", "rental_revenue_boost",
                     "protection_revenue", "refund")


def _split(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("reject_reason", reason)
    return (tagged.where(F.col("reject_reason").isNull()).drop("reject_reason"),
            tagged.where(F.col("reject_reason").isNotNull()))


def reservation_reject_reason() -> Column:
    """Why a raw reservation row cannot be loaded, or NULL if it can."""
    start, end = F.col("trip_start_ts"), F.col("trip_end_ts")
    return (F.when(F.col("created").isNull(), F.lit("created is missing"))
            .when(F.col("paid_days") < 0, F.lit("negative paid days"))
            .when(start.isNotNull() & end.isNotNull() & (end < start), F.lit("trip ends before it starts")))


def clean_reservations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted reservations (one row per id, country normalized) and rejected rows."""
    accepted, rejected = _split(raw, reservation_reject_reason())
    cols = [norm_country("country").alias("country") if c == "country" else F.col(c)
            for c in accepted.columns]
    return accepted.dropDuplicates(["reservation_id"]).select(*cols), rejected


def ingest_reservations(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load reservations into ``<out>/reservations``, rejected rows into ``<out>/quarantine``."""
    out = out_dir or job_dir(spark, "ingest_reservations")
    accepted, rejected = clean_reservations(read_table(spark, base, "reservations"))
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    accepted.write.mode("overwrite").parquet(f"{out}/reservations")
    return spark.read.schema(SCHEMAS["reservations"]).parquet(f"{out}/reservations")


def clean_ledger(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows of known categories (repeats kept) with their month, and rejected rows."""
    known = F.col("revenue_category").isin(*LEDGER_CATEGORIES)
    reason = F.when(~known | F.col("revenue_category").isNull(), F.lit("unknown revenue category"))
    accepted, rejected = _split(raw, reason)
    return accepted.withColumn("revenue_month", first_of_month("date")), rejected


LEDGER_TABLE_SCHEMA = T.StructType(SCHEMAS["revenue_ledger"].fields
                                   + [T.StructField("revenue_month", T.DateType())])


def ingest_revenue_ledger(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load the ledger into ``<out>/revenue_ledger`` partitioned by month; quarantine the rest.

    Rows are brought together by month before the write, large months in several tasks,
    so the number of files follows the size of the table.
    """
    out = out_dir or job_dir(spark, "ingest_revenue_ledger")
    accepted, rejected = clean_ledger(read_table(spark, base, "revenue_ledger"))
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    (accepted.hint("rebalance", F.col("revenue_month")).sortWithinPartitions("revenue_month").write.mode("overwrite")
     .partitionBy("revenue_month").parquet(f"{out}/revenue_ledger"))
    return spark.read.schema(LEDGER_TABLE_SCHEMA).parquet(f"{out}/revenue_ledger")
