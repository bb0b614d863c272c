"""Models of bounded size, sent once to every executor."""

from __future__ import annotations

from pyspark import Broadcast
from pyspark.sql import SparkSession


def shared_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a fitted model, whose size its own parameters bound."""
    return spark.sparkContext.broadcast(value)
