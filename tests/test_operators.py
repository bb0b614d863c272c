"""Reusable operators against plain-Python versions written from their definitions."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_economics.functions.expressions import age_increment, model_age, risk_bin, safe_div
from cohort_economics.operators.relational import (
    densify, expand_days, first_per_key, join_null_safe, nulls_last, previous_months_forecasts, roll_forward)


def _roll_loop(values, ratios):
    """Plain loop: from the first zero after t=1 on, p[t] = p[t-1] * ratio[t]; NULL spreads."""
    p = list(values)
    k = next((t for t in range(1, len(p)) if p[t] == 0), None)
    if k is None:
        return p
    for t in range(k, len(p)):
        if p[t - 1] is None or ratios[t] is None:
            p[t] = None
        else:
            p[t] = p[t - 1] * ratios[t]
    return p


def test_roll_forward_matches_loop(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for g in range(300):
        n = 12
        vals = [rng.choice([0.0, 0.0, None, rng.uniform(-1, 3), rng.uniform(0, 5)]) if t > 0 else
                rng.choice([0.0, None, rng.uniform(0, 5)]) for t in range(n)]
        if rng.random() < 0.3:  # a cohort without any zero after t=1
            vals = [v if v != 0.0 else 1.5 for v in vals]
        ratios = [1.0] + [rng.choice([None, 0.0, -0.5, rng.uniform(0.2, 1.5)]) for _ in range(n - 1)]
        for t in range(n):
            rows.append((g, t + 1, vals[t], ratios[t]))
        expected[g] = _roll_loop(vals, ratios)
    schema = "g int, t int, v double, r double"
    df = spark.createDataFrame(rows, schema)
    got = roll_forward(df, ["g"], "t", "v", "r", "p").select("g", "t", "p").collect()
    for row in got:
        want = expected[row.g][row.t - 1]
        if want is None:
            assert row.p is None, (row, want)
        else:
            assert row.p is not None and math.isclose(row.p, want, rel_tol=1e-9, abs_tol=1e-12), (row, want)


def test_roll_forward_gap_makes_rest_unknown(spark):
    df = spark.createDataFrame([(1, 1, 2.0, 1.0), (1, 2, 0.0, 0.5), (1, 4, 0.0, 2.0)], "g int, t int, v double, r double")
    got = {r.t: r.p for r in roll_forward(df, ["g"], "t", "v", "r", "p").collect()}
    assert got == {1: 2.0, 2: 1.0, 4: None}


def test_first_per_key_picks_smallest_order_with_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None, "x"), (1, 3, "b"), (1, 3, "a"), (2, None, "z"), (3, 5, "q"), (3, 5, "q")],
        "k int, o int, p string")
    got = {r.k: r.p for r in first_per_key(df, ["k"], nulls_last("o"), ["p"]).collect()}
    assert got == {1: "a", 2: "z", 3: "q"}


def test_age_increment_truncates_toward_zero(spark):
    origin = dt.date(2024, 3, 1)
    rows = [(origin, origin + dt.timedelta(days=d), d) for d in range(-65, 66)]
    df = spark.createDataFrame(rows, "o date, d date, n int")
    for r in df.select("n", age_increment("o", "d").alias("inc")).collect():
        q = abs(r.n) // 30 * (1 if r.n >= 0 else -1)
        assert r.inc == q + 1, r
    ages = spark.createDataFrame([(x,) for x in (-29, -28, 0, 27, 28, 55, 56)], "x int")
    got = [r.a for r in ages.select(model_age("x").alias("a")).collect()]
    assert got == [-1, -1, 0, 0, 1, 1, 2]


def test_risk_bin_bounds_and_cutover(spark):
    before, after = dt.datetime(2023, 4, 19, 18, 27, 59), dt.datetime(2023, 4, 19, 18, 28, 0)
    rows = [
        (0.0099, before, "A1", "A1", "A1"), (0.01, before, "A2", "A2", "A2"), (0.18, before, "F", "F", "F"),
        (0.0033, after, "A1", "A1", "A2"), (0.0045, after, "A2", "A1", "A2"), (0.10, after, "E", "E", "E"),
        (0.1001, after, "F", "F", "F"), (None, after, "NA", "NA", "NA"), (0.05, None, "NA", "NA", "NA"),
    ]
    schema = T.StructType([T.StructField("risk_score", T.DoubleType()), T.StructField("created", T.TimestampNTZType()),
                           T.StructField("cost", T.StringType()), T.StructField("profit", T.StringType()),
                           T.StructField("mix", T.StringType())])
    df = spark.createDataFrame(rows, schema)
    out = df.select("cost", "profit", "mix", risk_bin("cost").alias("c"), risk_bin("profit").alias("p"),
                    risk_bin("mix").alias("m")).collect()
    for r in out:
        assert (r.c, r.p, r.m) == (r.cost, r.profit, r.mix), r


def test_expand_days_guards_short_and_negative(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 30), 3.0), (2, dt.date(2024, 1, 1), 0.0),
                                (3, dt.date(2024, 1, 1), -2.0), (4, None, 2.0)], "id int, s date, n double")
    got = sorted((r.id, r.day) for r in expand_days(df, "s", "n").collect())
    assert got == [(1, dt.date(2024, 1, 30)), (1, dt.date(2024, 1, 31)), (1, dt.date(2024, 2, 1))]


def test_densify_and_safe_div(spark):
    df = spark.createDataFrame([("a",), ("b",)], "k string")
    assert densify(df, 60, "i").count() == 120
    vals = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "a double, b double")
    assert [r.q for r in vals.select(safe_div("a", "b").alias("q")).collect()] == [None, None, 1.5]


def test_join_null_safe_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("x", 2)], "k string, a int")
    right = spark.createDataFrame([(None, 10), ("x", 20), ("y", 30)], "k string, b int")
    got = sorted((r.k or "", r.a, r.b) for r in join_null_safe(left, right, ["k"], "left").collect())
    assert got == [("", 1, 10), ("x", 2, 20)]


def test_previous_months_forecasts_respects_gaps(spark):
    rows = [("c", dt.date(2024, 1, 1), 1.0), ("c", dt.date(2024, 2, 1), 2.0), ("c", dt.date(2024, 4, 1), 4.0),
            ("c", dt.date(2024, 5, 1), None)]
    df = spark.createDataFrame(rows, "ch string, month date, v double")
    got = {r.month: (r.prev, r.mean3) for r in
           previous_months_forecasts(df, ["ch"], "month", "v", "prev", "mean3").collect()}
    assert got[dt.date(2024, 1, 1)] == (None, None)
    assert got[dt.date(2024, 2, 1)] == (1.0, 1.0)
    assert got[dt.date(2024, 4, 1)] == (None, 1.5)   # March is missing
    assert got[dt.date(2024, 5, 1)] == (4.0, 3.0)    # mean of Feb and Apr; March absent
