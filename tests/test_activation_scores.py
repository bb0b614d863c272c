"""Activation scores against what the scored guests then did, and against what was already known."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from cohort_economics.plans import activation, attribution, cohorts

DAY = dt.date(2022, 10, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_scores_meet_what_happened(spark, folder):
    base = os.path.join(data_root(), folder)
    scores = activation.activation_scores(spark, base).toPandas()
    assert scores["pred_p"].between(0, 1).all() and not scores.duplicated(["driver_id", "pred_day_after_signup"]).any()
    wide = scores.pivot(index="driver_id", columns="pred_day_after_signup", values="pred_p")
    assert list(wide.columns) == list(range(28, 673, 28)) and (wide.diff(axis=1).fillna(0) >= -1e-12).all().all()
    guests = attribution.us_signups(spark, base).where(F.col("signup_date").between(DAY - dt.timedelta(365), DAY - dt.timedelta(1)))
    then = (guests.select("driver_id", "signup_date").join(
        cohorts.customer_activation(spark, base).select("driver_id", "activation_date"), "driver_id", "left").toPandas().set_index("driver_id"))
    assert set(wide.index) == set(then.index)
    for age in wide.columns:
        happened = [a is not None and a == a and (a - s).days <= age for s, a in zip(then["signup_date"], then["activation_date"])]
        assert abs(wide[age].mean() - sum(happened) / len(then)) <= 0.05 + 2 / len(then) ** 0.5, age
    for driver, row in then.iterrows():
        known = row["activation_date"] if row["activation_date"] and row["activation_date"] < DAY else None
        for age in (28, 168, 364):
            last = row["signup_date"] + dt.timedelta(age)
            if known or last < DAY:
                assert wide.loc[driver, age] == float(bool(known and known <= last))


def test_waiting_guests_get_the_chance_that_remains(spark):
    # Made-up guests: of eight, four travel on day 10 and two more on day 40; the others have been seen for 50 days.
    waits = [(i, "X", DAY - dt.timedelta(900), d, e) for i, (d, e) in enumerate([(10, True)] * 4 + [(40, True)] * 2 + [(50, False)] * 2)]
    recent = [(10, "X", DAY - dt.timedelta(21), 20, False), (11, "X", DAY - dt.timedelta(30), 10, True)]
    table = spark.createDataFrame(waits + recent, "driver_id long, channels string, signup_date date, day int, ended boolean")
    found = {(r["driver_id"], r["pred_day_after_signup"]): r["pred_p"] for r in activation.activation_scores_df(table, DAY).collect()}
    assert len(found) == 48 and found[11, 28] == 1.0 and found[10, 28] == 0.0
    assert found[10, 56] == found[10, 672] and 0.4 < found[10, 56] < 0.6  # two of the four that waited 40 days
