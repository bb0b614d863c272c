"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohort_economics import config as C


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(d: dt.date | str) -> Column:
    """A DATE literal."""
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def ts_ntz_lit(text: str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.to_timestamp_ntz(F.lit(text))


def month_start(d: dt.date) -> dt.date:
    """First day of the month of ``d``."""
    return d.replace(day=1)


def add_months_py(d: dt.date, n: int) -> dt.date:
    """``d`` (a first of month) shifted by ``n`` months."""
    idx = d.year * 12 + d.month - 1 + n
    return dt.date(idx // 12, idx % 12 + 1, 1)


def first_of_month(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(col_or(c)), "MM")


def norm_country(c: str | Column) -> Column:
    """Country code trimmed of spaces and upper-cased ('us', 'US ' -> 'US')."""
    return F.upper(F.trim(col_or(c)))


def is_valid_trip(booked: str = "is_ever_booked", status: str = "current_status") -> Column:
    """A booked reservation that was not cancelled."""
    return (F.col(booked) == 1) & ~F.col(status).isin(*C.CANCELLED_STATUSES)


def age_increment(origin: str | Column, day: str | Column,
                  width: int = C.ACTUAL_BUCKET_DAYS) -> Column:
    """1-based age bucket: (days from origin to day) div width + 1, truncating toward zero.

    Days -29..29 give 1 and -30 gives 0 for a width of 30.
    """
    return _div_plus(F.datediff(col_or(day), col_or(origin)), width, 1)


def _div_plus(days: Column, width: int, plus: int) -> Column:
    # Truncating integer division (toward zero), unlike floor() for negative days.
    q = F.when(days >= 0, F.floor(days / width)).otherwise(-F.floor(-days / width))
    return (q + plus).cast("int")


def model_age(days: str | Column, width: int = C.MODEL_BUCKET_DAYS) -> Column:
    """Prediction age bucket: days div width, truncating toward zero (0 included)."""
    return _div_plus(col_or(days), width, 0)


def closed_increment(signup_month: str | Column, inc: str | Column, cutoff: dt.date) -> Column:
    """The cohort's calendar month at this increment lies before ``cutoff``."""
    return F.add_months(col_or(signup_month), col_or(inc) - 1) < date_lit(cutoff)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises, never infinite)."""
    return F.try_divide(col_or(num), F.nullif(col_or(den), F.lit(0.0)))


def risk_bin(scheme: str, score: str = "risk_score", created: str = "created") -> Column:
    """Band a risk score into A1..F, or NA for a missing score or creation time.

    Before the cutover every scheme uses strict bounds; after it, the scheme's own bounds.
    The first matching bound wins and anything above the last bound is F.
    """
    s, c = F.col(score), F.col(created)
    after = c >= ts_ntz_lit(C.RISK_CUTOVER)
    before_expr = F.lit(C.TOP_BIN)
    for label, bound in reversed(list(zip(C.RISK_BINS, C.BOUNDS_BEFORE))):
        before_expr = F.when(s < bound, label).otherwise(before_expr)
    after_expr = F.lit(C.TOP_BIN)
    for label, (bound, op) in reversed(list(zip(C.RISK_BINS, C.BOUNDS_AFTER[scheme]))):
        cond = s <= bound if op == "le" else s < bound
        after_expr = F.when(cond, label).otherwise(after_expr)
    return (F.when(s.isNull() | c.isNull(), F.lit(C.MISSING_BIN))
            .when(after, after_expr).otherwise(before_expr))


def normalize_platform(c: str | Column) -> Column:
    """One of the four known platforms, else 'Undefined' (NULL and other spellings included)."""
    x = col_or(c)
    return F.when(x.isin(*C.KNOWN_PLATFORMS), x).otherwise(F.lit(C.UNDEFINED_PLATFORM))


def map_values(c: str | Column, mapping: Mapping[str, str], default: str | Column) -> Column:
    """Map exact string values through ``mapping``; others get ``default``."""
    x = col_or(c)
    out = default if isinstance(default, Column) else F.lit(default)
    groups: dict[str, list[str]] = {}
    for k, v in mapping.items():
        groups.setdefault(v, []).append(k)
    for v, keys in reversed(list(groups.items())):
        out = F.when(x.isin(*keys), F.lit(v)).otherwise(out)
    return out


def seasonal_factor(month_col: str | Column) -> Column:
    """Seasonal factor of the calendar month of a date."""
    arr = F.array(*[F.lit(v) for v in C.SEASONAL_FACTORS])
    return F.element_at(arr, F.month(col_or(month_col)))
