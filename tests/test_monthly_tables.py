"""Tables of monthly results stay readable whatever happens to a run, and stored tables can be removed."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T
from cohort_economics.session import materialize, temporary_tables

JUNE, JULY = dt.date(2024, 6, 1), dt.date(2024, 7, 1)
SCHEMA = T.StructType([T.StructField("month", T.DateType()), T.StructField("n", T.LongType())])


def month_rows(spark, month, *values):
    return spark.createDataFrame([(month, value) for value in values], SCHEMA)


def test_stored_tables_go_when_their_block_ends(spark):
    outside = materialize(spark, spark.range(3), "kept")
    with temporary_tables(spark):
        inside = materialize(spark, spark.range(5), "removed")
        files = inside.inputFiles()
        assert inside.count() == 5
    assert outside.count() == 3
    assert files and not any(os.path.exists(f.removeprefix("file://")) for f in files)
