"""Cost rates, expected activations, the seasonal anchor and the ledger's files on small invented tables."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from cohort_economics.plans import costs
from cohort_economics.sources import ingest
from cohort_economics.sources.tables import SCHEMAS

D = dt.date


def test_trailing_rates_cover_eight_months_that_end_four_months_before(spark):
    parts = list(costs.RATE_PARTS)
    facts = [("Google_Desktop", "Desktop web", "A1", D(2024, 1, 1), 10.0), ("Google_Mobile", "Mobile web", "A1", D(2024, 2, 1), 30.0),
             ("Free_Google", "Desktop web", "B", D(2024, 2, 1), 5.0)]
    rows = [(*f, *[f[4] * (k + 1) * (2 if f[3].month == 2 else 1) for k in range(len(parts))]) for f in facts]
    table = spark.createDataFrame(rows, "channels string, platform string, risk_bin string, trip_end_month date, paid_days double, "
                                  + ", ".join(f"{p} double" for p in parts))
    found = {(r["segment"], r["monaco_bin"], r["month"]): r for r in costs.trailing_cost_rates_df(table, D(2024, 12, 15)).collect()}
    first = next(iter(costs.RATE_PARTS.values()))
    google = {month: found["all google", "A1", D(2024, month, 1)][first] for month in (4, 5, 6, 12)}
    # January costs 1 a day and February 2; the window of May holds January alone.
    assert google == {4: None, 5: 1.0, 6: pytest.approx(70 / 40), 12: pytest.approx(70 / 40)}
    assert found["all google", "A1", D(2024, 5, 1)]["total_cost_per_trip_day"] == sum(range(1, len(parts) + 1))
    assert found["all mobile", "A1", D(2024, 6, 1)][first] == 2.0 and ("all google", "B", D(2024, 6, 1)) not in found


def test_ledger_load_writes_few_files_a_month(spark):
    base, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    rows = [(i, D(2024, 1 + i % 3, 5), "refund" if i % 10 else "unheard of", 1.0, None, 1.0, 0.0, 0.0, 0.0) for i in range(600)]
    spark.createDataFrame(rows, SCHEMAS["revenue_ledger"]).repartition(12).write.parquet(f"{base}/revenue_ledger.parquet")
    loaded = ingest.ingest_revenue_ledger(spark, base, out)
    assert loaded.count() == 540 and loaded.select(F.input_file_name()).distinct().count() == 3
