"""Profit forecasts per cohort against a worked case and plain recomputation, and reconciled revenue."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from cohort_economics.plans import  reconciliation

KEY = ("channels", "signup_month", "increments_from_signup")


def months_after(month: dt.date, n: int) -> dt.date:
    count = month.year * 12 + month.month - 1 + n
    return dt.date(count // 12, count % 12 + 1, 1)


def test_every_disagreement_is_written_with_both_amounts(spark, tmp_path, odd):
    folder = str(tmp_path / "exceptions")
    months = reconciliation.revenue_reconciliation(spark, odd, folder).collect()
    rows = spark.read.parquet(folder).collect()
    assert len(rows) == sum(r["ledger_only"] + r["profit_only"] + r["different"] for r in months) > 0
    assert all((r["ledger_net_revenue"] is None) == (r["finding"] == "profit only") for r in rows)
