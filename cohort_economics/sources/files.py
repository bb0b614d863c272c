"""File inputs and outputs: forecast CSVs in, report CSVs out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NRPD_FORECAST_CSV = T.StructType([
    T.StructField("forecast_month", T.DateType()),
    T.StructField("channels", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("increments_from_signup", T.IntegerType()),
    T.StructField("forecast_nrpd_by_incre_channel", T.DoubleType()),
])

CPD_FORECAST_CSV = T.StructType([
    T.StructField("channels", T.StringType()),
    T.StructField("trip_end_month", T.DateType()),
    T.StructField("cost_per_day", T.DoubleType()),
])


def read_nrpd_forecast(spark: SparkSession, path: str, channels: Sequence[str] | None = None) -> DataFrame:
    """An NRPD forecast CSV (header row), value renamed to ``nrpd_forecast_v2``, optional channel list."""
    df = (spark.read.schema(NRPD_FORECAST_CSV).option("header", True).option("dateFormat", "yyyy-MM-dd")
          .csv(path).withColumnRenamed("forecast_nrpd_by_incre_channel", "nrpd_forecast_v2"))
    return df.where(F.col("channels").isin(*channels)) if channels is not None else df


def read_cpd_forecast(spark: SparkSession, path: str) -> DataFrame:
    """A cost-per-day forecast CSV (header row) by channel and trip-end month."""
    return spark.read.schema(CPD_FORECAST_CSV).option("header", True).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a report as CSV with a header row, replacing earlier output at ``path``.

    Reports are small (one row per channel), so they are written as one file.
    """
    # NA is a real risk bin and must never be read back as missing; write NULL as empty.
    (df.coalesce(1).write.mode("overwrite").option("header", True).option("nullValue", "")
     .option("emptyValue", '""').csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a report written by :func:`write_csv` with its schema."""
    return spark.read.schema(schema).option("header", True).csv(path)
