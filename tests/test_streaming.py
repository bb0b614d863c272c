"""Incremental jobs: resuming after a stop, late changes, and agreement with the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohort_economics.plans import cohorts, costs
from cohort_economics.sources.tables import SCHEMAS, read_table
from cohort_economics.streaming import upserts
from compare import diff

TS = dt.datetime


def _res(rid, modified, status, paid_days):
    return (rid, 1, 1, status, TS(2024, 1, 1), modified, None, None, TS(2024, 2, 1), TS(2024, 2, 3),
            paid_days, 0.01, "US", 10.0)


def test_change_stream_resumes_and_latest_change_wins(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, state = f"{work}/changes", f"{work}/state"
    schema = SCHEMAS["reservations"]
    first = [_res(1, TS(2024, 1, 2), 1, 2.0), _res(2, TS(2024, 1, 2), 1, 3.0), _res(2, TS(2024, 1, 2), 1, 3.0)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{source}/part=1")
    out = upserts.stream_reservation_changes(spark, "unused", state_dir=state, source=source)
    assert {r.reservation_id: r.paid_days for r in out.collect()} == {1: 2.0, 2: 3.0}

    # A later change to 1, an older (late-arriving) change to 2 that must not roll it back, a new 3.
    second = [_res(1, TS(2024, 3, 1), 2, 2.0), _res(2, TS(2023, 12, 1), 11, 9.0), _res(3, None, 1, 1.0)]
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{source}/part=2")
    out = upserts.stream_reservation_changes(spark, "unused", state_dir=state, source=source)
    got = {r.reservation_id: (r.current_status, r.paid_days) for r in out.collect()}
    assert got == {1: (2, 2.0), 2: (1, 3.0), 3: (1, 1.0)}

    # Running again with nothing new changes nothing.
    again = upserts.stream_reservation_changes(spark, "unused", state_dir=state, source=source)
    assert {r.reservation_id: (r.current_status, r.paid_days) for r in again.collect()} == got


def test_a_crash_before_the_checkpoint_changes_nothing(spark, monkeypatch):
    """The job stops after a batch is in the table but before the stream knows; batches are merged every second time."""
    monkeypatch.setattr(upserts, "MERGE_AFTER", 2)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, state = f"{work}/changes", f"{work}/state"
    commit = upserts.VersionedStore.commit

    def commit_and_crash(store, version, whole=True):
        commit(store, version, whole)
        raise RuntimeError("made-up crash")

    for day in range(1, 6):
        rows = [_res(day, TS(2024, 1, day), 1, 1.0), _res(1, TS(2024, 2, day), 1, float(day)),
                _res(2, TS(2023, 1, 9 - day), 1, 7.0 if day > 1 else 1.0)]
        spark.createDataFrame(rows, SCHEMAS["reservations"]).coalesce(1).write.parquet(f"{source}/part={day}")
        monkeypatch.setattr(upserts.VersionedStore, "commit", commit_and_crash)
        with pytest.raises(Exception, match="made-up crash"):
            upserts.stream_reservation_changes(spark, "unused", state_dir=state, source=source)
        monkeypatch.setattr(upserts.VersionedStore, "commit", commit)
        out = upserts.stream_reservation_changes(spark, "unused", state_dir=state, source=source)
        assert {r.reservation_id: r.paid_days for r in out.collect()} == {
            **{k: 1.0 for k in range(1, max(day, 2) + 1)}, 1: float(day)}


def test_streamed_cost_per_day_equals_batch(spark, small):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, state = f"{work}/reservations", f"{work}/state"
    res = read_table(spark, small, "reservations")
    # Two arrivals with an overlap: repeated reservations must count once.
    res.where(F.col("reservation_id") % 2 == 0).coalesce(1).write.parquet(f"{source}/part=1")
    res.where(F.col("reservation_id") % 3 == 0).coalesce(1).write.parquet(f"{source}/part=2")
    upserts.stream_cohort_costs(spark, small, state_dir=state, source=source)
    res.coalesce(1).write.parquet(f"{source}/part=3")
    streamed = upserts.stream_cohort_costs(spark, small, state_dir=state, source=source).toPandas()
    batch = costs.cpd_actuals(spark, small).toPandas()
    assert diff(streamed, batch[streamed.columns.tolist()]) is None


def test_latest_profit_merge_is_idempotent(spark, small):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    once = upserts.latest_reservation_profit(spark, small, state_dir=state).toPandas()
    twice = upserts.latest_reservation_profit(spark, small, state_dir=state).toPandas()
    assert diff(once, twice) is None


def test_approx_active_guests_close_to_exact(spark, small):
    exact = {(r.country, r.channels, r.signup_month, r.increments_from_signup): r.active_guests
             for r in cohorts.cohort_revenue(spark, small).collect()}
    approx = cohorts.approx_cohort_active_guests(spark, small).collect()
    assert len(approx) == len(exact)
    for r in approx:
        want = exact[(r.country, r.channels, r.signup_month, r.increments_from_signup)]
        assert abs(r.active_guests_approx - want) <= 0.05 * want
