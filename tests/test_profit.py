"""Profit triangle, historical curve, projected NRPD and targets on small tables built here.

The rows are invented for the test: a handful of guests, reservations and stored
forecasts chosen to hit the edge cases (restated profit, cancelled and unstarted
trips, zero and negative paid days, repeated rows, several claims, NULL amounts).
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from cohort_economics.plans import targets
from cohort_economics.sources.tables import SCHEMAS, Sources

D, TS = dt.date, dt.datetime
AS_OF = D(2024, 10, 15)


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def _store_row(measure, forecast_month=None, channels=None, signup_month=None, month=None, inc=None,
               risk_bin=None, value=None):
    return (measure, forecast_month, channels, signup_month, month, inc, risk_bin, value)


@pytest.fixture(scope="module")
def tables(spark):
    attribution = [
        (1, D(2024, 3, 5), D(2024, 3, 1), "Google_Desktop", "Desktop web", "US", 1.25),
        (1, D(2024, 3, 5), D(2024, 3, 1), "Google_Desktop", "Desktop web", "US", 1.25),   # exact repeat
        (2, D(2024, 3, 20), D(2024, 3, 1), "Google_Desktop", None, "us ", None),          # NULL halo
        (3, D(2024, 4, 2), D(2024, 4, 1), "Free_Other", "Mobile web", "US", 1.0),         # not a paid channel
        (4, D(2024, 5, 31), D(2024, 5, 1), "Expedia", "iOS native", "US", 1.1),
        (6, D(2024, 6, 1), D(2024, 6, 1), "Expedia", "iOS native", "CA", 1.1),            # not US
    ]
    sessions = [(100, 5, TS(2024, 4, 10, 9), D(2024, 4, 10), "Apple_Brand", "US", "iOS native", 1, 1)]
    r = []

    def res(rid, driver, booked, status, created, start, end, cstart, cend, paid_days, score):
        r.append((rid, driver, booked, status, created, None, start, end, cstart, cend, paid_days, score, "US", 10.0))

    res(11, 1, 1, 1, TS(2024, 3, 1), TS(2024, 3, 30, 10), TS(2024, 4, 2, 10), TS(2024, 3, 30), TS(2024, 4, 2), 3.0, 0.002)
    res(12, 1, 1, 2, TS(2024, 3, 8), None, None, TS(2024, 4, 10), TS(2024, 4, 12), 2.0, 0.05)      # cancelled
    res(13, 1, 0, 5, None, None, None, TS(2024, 5, 1), TS(2024, 5, 2), 1.0, None)                  # unstarted
    res(14, 1, 1, 1, TS(2024, 3, 1), TS(2024, 6, 1), TS(2024, 6, 1), TS(2024, 6, 1), TS(2024, 6, 1), 0.0, 0.01)
    res(15, 1, 1, 1, TS(2024, 3, 1), TS(2024, 6, 1), TS(2024, 6, 2), TS(2024, 6, 1), TS(2024, 6, 2), -2.0, 0.01)
    res(16, 2, 1, 1, TS(2024, 8, 1), TS(2024, 8, 20), TS(2024, 8, 30), TS(2024, 8, 20), TS(2024, 8, 30), 10.0, 0.2)
    res(17, 3, 1, 1, TS(2024, 4, 3), TS(2024, 4, 5), TS(2024, 4, 7), TS(2024, 4, 5), TS(2024, 4, 7), 2.0, 0.01)
    res(18, 4, 1, 1, TS(2024, 6, 1), TS(2024, 5, 20), TS(2024, 5, 22), TS(2024, 5, 20), TS(2024, 5, 22), 2.0, 0.004)
    res(19, 5, 1, 1, TS(2024, 7, 1), TS(2024, 7, 29), TS(2024, 8, 3), TS(2024, 7, 29), TS(2024, 8, 3), 5.0, None)
    res(20, 7, 1, 1, TS(2024, 7, 1), TS(2024, 7, 1), TS(2024, 7, 3), TS(2024, 7, 1), TS(2024, 7, 3), 2.0, 0.01)  # no signup
    r.append(r[0])  # exact repeat of reservation 11
    profit_rows = [
        (11, TS(2024, 4, 5), 90.0, 30.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        (11, TS(2024, 5, 5), 120.0, 45.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),   # restated: current
        (12, TS(2024, 4, 5), 20.0, 4.0, None, None, None, None, None, None, None),
        (13, TS(2024, 5, 5), None, 2.0, None, None, None, None, None, None, None),
        (14, TS(2024, 6, 5), 50.0, 5.0, None, None, None, None, None, None, None),
        (15, TS(2024, 6, 5), 50.0, 5.0, None, None, None, None, None, None, None),
        (16, TS(2024, 9, 5), 300.0, 60.0, None, None, None, None, None, None, None),
        (17, TS(2024, 4, 9), 40.0, 8.0, None, None, None, None, None, None, None),
        (18, TS(2024, 5, 25), 60.0, None, None, None, None, None, None, None, None),
        (19, TS(2024, 8, 5), 100.0, 25.0, None, None, None, None, None, None, None),
        (20, TS(2024, 7, 5), 30.0, 3.0, None, None, None, None, None, None, None),
    ]
    claims = [(1, 11, TS(2024, 4, 9), 1, 50.0), (2, 11, TS(2024, 4, 19), 1, 70.0), (3, 19, TS(2024, 8, 9), 0, None)]
    bin_rates = {"A1": 5.0, "A2": 6.0, "A3": 7.0, "B": 8.0, "C": 9.0, "D": 10.0, "E": 11.0, "F": 20.0, "NA": 15.0}
    store = [_store_row("bin_cost", risk_bin=b, value=v) for b, v in bin_rates.items()]
    store.append(_store_row("bin_cost", risk_bin="A1", value=5.0))  # exact repeat
    src = Sources(spark, "unused", {
        "signup_attribution": _frame(spark, "signup_attribution", attribution),
        "signup_sessions": _frame(spark, "signup_sessions", sessions),
        "reservations": _frame(spark, "reservations", r),
        "reservation_profit": _frame(spark, "reservation_profit", profit_rows),
        "trip_claims": _frame(spark, "trip_claims", claims),
        "forecast_store": _frame(spark, "forecast_store", store),
    })
    return src, bin_rates


def _profit_bin(score, created):
    if score is None or created is None:
        return "NA"
    if created >= TS(2023, 4, 19, 18, 28):
        bounds = [(0.0045, "A1"), (0.009, "A2"), (0.0135, "A3"), (0.0315, "B"), (0.05, "C"), (0.07, "D"), (0.10, "E")]
        return next((b for v, b in bounds if score <= v), "F")
    bounds = [(0.01, "A1"), (0.02, "A2"), (0.03, "A3"), (0.06, "B"), (0.09, "C"), (0.12, "D"), (0.18, "E")]
    return next((b for v, b in bounds if score < v), "F")


def _add_months(d, n):
    i = d.year * 12 + d.month - 1 + n
    return D(i // 12, i % 12 + 1, 1)


def _expected_cohort_profit(bin_rates):
    """Plain-Python cohort profit from the definitions, on the same invented rows."""
    signups = {1: ("Google_Desktop", D(2024, 3, 5), 1.25), 2: ("Google_Desktop", D(2024, 3, 20), None),
               4: ("Expedia", D(2024, 5, 31), 1.1), 5: ("Apple_Brand", D(2024, 4, 10), 0.415)}
    # (rid, driver, valid, start day, end day, paid days, score, created, net, pcp, paid claims)
    res = [
        (11, 1, True, D(2024, 3, 30), D(2024, 4, 2), 3.0, 0.002, TS(2024, 3, 1), 120.0, 45.0, 2),
        (12, 1, False, D(2024, 4, 10), D(2024, 4, 12), 2.0, 0.05, TS(2024, 3, 8), 20.0, 4.0, None),
        (13, 1, False, D(2024, 5, 1), D(2024, 5, 2), 1.0, None, None, None, 2.0, None),
        (16, 2, True, D(2024, 8, 20), D(2024, 8, 30), 10.0, 0.2, TS(2024, 8, 1), 300.0, 60.0, None),
        (18, 4, True, D(2024, 5, 20), D(2024, 5, 22), 2.0, 0.004, TS(2024, 6, 1), 60.0, None, None),
        (19, 5, True, D(2024, 7, 29), D(2024, 8, 3), 5.0, None, TS(2024, 7, 1), 100.0, 25.0, 0),
    ]
    cutoff, mature_by = D(2024, 9, 1), D(2024, 6, 1)
    acc = defaultdict(lambda: defaultdict(list))
    for rid, drv, valid, start, end, pd_, score, created, net, pcp, claims in res:
        ch, sdate, halo = signups[drv]
        smonth = sdate.replace(day=1)
        rate = bin_rates[_profit_bin(score, created)]
        for k in range(int(pd_)):
            day = start + dt.timedelta(days=k)
            n = (day - sdate).days
            inc = (abs(n) // 30) * (1 if n >= 0 else -1) + 1
            if _add_months(smonth, inc - 1) >= cutoff:
                continue
            key = (ch, smonth, inc)
            a = acc[key]
            a["paid_days"].append(1.0 if valid else 0.0)
            a["trips"].append((1.0 if valid else 0.0) / pd_)
            a["net_revenue_usd"].append(None if net is None else net / pd_)
            a["actual_partial_contribution_profit_usd"].append(None if pcp is None else pcp / pd_)
            if end <= mature_by:
                p = None if pcp is None or net is None else pcp - 0.02 * net
            else:
                p = None if net is None else net * 0.98 - rate * pd_
            a["partial_contribution_profit_usd_no_halo"].append(None if p is None else p / pd_)
            a["partial_contribution_profit_usd"].append(None if p is None or halo is None else p * halo / pd_)
            a["paid_claims"].append(None if claims is None else claims / pd_)
    out = {}
    for key, cols in acc.items():
        out[key] = {c: (None if all(v is None for v in vs) else sum(v for v in vs if v is not None))
                    for c, vs in cols.items()}
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_targets_worked_example(spark):
    # Two increments: paid days 2 and 1, NRPD 50 and 100, cost per day 9, halo 1.25.
    target = D(2024, 9, 1)
    days = spark.createDataFrame([("X", 1, 2.0), ("X", 2, 1.0)],
                                 "channels string, increments_from_signup int, projected_paid_days double")
    store = _frame(spark, "forecast_store", [
        _store_row("nrpd_v2", target, "X", target, None, 1, None, 50.0),
        _store_row("nrpd_v2", target, "X", target, None, 2, None, 100.0),
        _store_row("cpd_v2", None, "X", None, target, None, None, 9.0)])
    halo = _frame(spark, "channel_halo", [("X", 1.25)])
    row = targets.targets_df(targets.profit_per_signup_df(days, store, halo, target)).collect()[0]
    assert math.isclose(row.pcp_per_signup, 169.0)
    assert math.isclose(row.pcp_per_signup_with_halo, 211.25)
    assert math.isclose(row.nrpd_forecast_v2_weighted, 66.666667, rel_tol=1e-6)
    assert row.cost_per_day == 9.0
