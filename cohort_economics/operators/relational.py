"""Reusable DataFrame operators.

Each takes and returns a lazy DataFrame. "First row per key" is written as a
grouped ``min`` of a struct rather than a ``row_number`` window: the aggregate
is combined map-side, so a key that holds a third of all rows (a fleet account)
reaches the shuffle as one row per map task instead of landing whole in one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohort_economics.functions.expressions import col_or, safe_div


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  payload: Sequence[str], how: str = "min") -> DataFrame:
    """One row per key: the payload of the row with the smallest (or largest) order tuple.

    ``order`` entries are compared left to right; put a NULL flag before a nullable
    column to control where NULLs sort. Ties on the whole order tuple go to the
    smallest payload, so the result is deterministic.
    """
    fields = [col_or(o).alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(p).alias(p) for p in payload]
    agg = F.min if how == "min" else F.max
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{p}").alias(p) for p in payload])


def nulls_last(c: str | Column) -> list[Column]:
    """Order fields that sort NULL after every value in :func:`first_per_key`."""
    x = col_or(c)
    return [x.isNull().cast("int"), x]


def share_of_total(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """value / (sum of value over rows with the same keys); NULL when that sum is 0."""
    w = Window.partitionBy(*keys)
    return df.withColumn(out, safe_div(F.col(value), F.sum(value).over(w)))


def previous_value(keys: Sequence[str], order: str, value: str) -> Column:
    """Value of the previous present row of the group (NULL for the first)."""
    return F.lag(value).over(Window.partitionBy(*keys).orderBy(order))


def expand_days(df: DataFrame, start: str | Column, n_days: str | Column, out: str = "day") -> DataFrame:
    """One row per day from ``start`` through ``start + n_days - 1``; none when n_days < 1.

    The calendar range join becomes a generator, so no nested-loop join is planned.
    """
    s = F.to_date(col_or(start))
    n = col_or(n_days).cast("int")
    days = F.when(n >= 1, F.sequence(s, F.date_add(s, n - 1)))
    return df.withColumn(out, F.explode(days))


def previous_months_forecasts(df: DataFrame, keys: Sequence[str], month: str, value: str,
                              prev_out: str, mean3_out: str) -> DataFrame:
    """Naive forecasts of a monthly series, by calendar month (gaps respected).

    ``prev_out`` is the value of the calendar month before (NULL if that row is absent);
    ``mean3_out`` is the mean of the non-NULL values among the three months before.
    Built as a band join on shifted months, so months with gaps are handled exactly.
    """
    shifted = (df.select(*keys, F.col(month).alias("_src_month"), F.col(value).alias("_v"))
               .withColumn("_lag", F.explode(F.array(*[F.lit(k) for k in (1, 2, 3)])))
               .withColumn(month, F.add_months("_src_month", F.col("_lag"))))
    feats = shifted.groupBy(*keys, month).agg(
        F.max(F.when(F.col("_lag") == 1, F.col("_v"))).alias(prev_out),
        F.avg("_v").alias(mean3_out))
    return df.join(feats, on=[*keys, month], how="left")


def abs_pct_error(forecast: str | Column, actual: str | Column) -> Column:
    """abs(forecast - actual) / abs(actual); NULL if either is NULL or actual is 0."""
    f, a = col_or(forecast), col_or(actual)
    return safe_div(F.abs(f - a), F.abs(a))


def long_series(df: DataFrame, ids: Sequence[str], series: Sequence[str],
                keep: Sequence[str] = ()) -> DataFrame:
    """Wide measures to long form: one row per input row and series, NULLs kept."""
    cols = [F.col(s).cast("double").alias(s) for s in series]
    wide = df.select(*ids, *keep, *cols)
    out = wide.unpivot([*ids, *keep], list(series), "series", "value")
    return out.select(*ids, "series", "value", *keep)


def densify(keys_df: DataFrame, n: int, out: str) -> DataFrame:
    """Each row of ``keys_df`` repeated for ``out`` = 1..n (a generated spine, no cross join)."""
    return keys_df.withColumn(out, F.explode(F.sequence(F.lit(1), F.lit(n))))


def roll_forward(df: DataFrame, keys: Sequence[str], order: str, value: str, ratio: str,
                 out: str, first_order: int = 1) -> DataFrame:
    """Extend a series past its first zero by multiplying step ratios.

    With k the lowest order > ``first_order`` whose value is 0, every t >= k gets
    ``value[k-1] * prod(ratio[k..t])``; earlier values stay. The result is NULL once
    the seed or any factor so far is NULL. A series without a zero is unchanged.
    Window-only: a running product and a running NULL flag per group.
    """
    w_all = Window.partitionBy(*keys)
    w_run = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    k = F.min(F.when((F.col(value) == 0) & (F.col(order) > first_order), F.col(order))).over(w_all)
    seed = F.max(F.when(F.col(order) == F.col("_k") - 1,
                        F.struct(F.lit(1).alias("has"), F.col(value).alias("v")))).over(w_all)
    in_tail = F.col(order) >= F.col("_k")
    prod = F.product(F.when(in_tail, F.coalesce(F.col(ratio), F.lit(1.0)))).over(w_run)
    any_null = F.max(F.when(in_tail & F.col(ratio).isNull(), 1).otherwise(0)).over(w_run)
    # A missing increment inside the tail (a gap) also makes the rest unknown.
    tail_rows = F.sum(F.when(in_tail, 1).otherwise(0)).over(w_run)
    gap = F.col(order) - F.col("_k") + 1 != tail_rows
    staged = (df.withColumn("_k", k)
              .withColumn("_seed", seed)
              .withColumn("_prod", prod)
              .withColumn("_null", F.when(gap, 1).otherwise(any_null))
)
    projected = F.when(F.col("_null") == 1, F.lit(None).cast("double")).otherwise(
        F.col("_seed.v") * F.col("_prod"))
    result = F.when(F.col("_k").isNull() | (F.col(order) < F.col("_k")), F.col(value)).otherwise(projected)
    return staged.withColumn(out, result).drop("_k", "_seed", "_prod", "_null")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (a NULL key is a group of its own), keys once."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[F.col(c) for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
