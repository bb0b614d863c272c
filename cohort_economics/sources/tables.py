"""Declared schemas of the input tables and a reader that applies them.

Every input is read with its declared schema, so a job never depends on schema
inference and Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohort_economics.session import materialize

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_DT, _TS, _B = T.DateType(), T.TimestampNTZType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "signup_attribution": _schema(
        ("driver_id", _L), ("signup_date", _DT), ("signup_month", _DT), ("channel_lvl_5", _S),
        ("platform", _S), ("country", _S), ("paid_halo", _D)),
    "signup_sessions": _schema(
        ("session_key", _L), ("driver_id", _L), ("created", _TS), ("session_date", _DT),
        ("channel_name", _S), ("country_code", _S), ("platform", _S), ("paid_rank", _I),
        ("search", _I)),
    "reservations": _schema(
        ("reservation_id", _L), ("driver_id", _L), ("is_ever_booked", _I), ("current_status", _I),
        ("created", _TS), ("modified", _TS), ("trip_start_ts", _TS), ("trip_end_ts", _TS),
        ("current_start_ts", _TS), ("current_end_ts", _TS), ("paid_days", _D),
        ("risk_score", _D), ("country", _S), ("gross_revenue_usd", _D)),
    "reservation_profit": _schema(
        ("reservation_id", _L), ("loaded_at", _TS), ("gaap_net_revenue", _D),
        ("partial_contribution_profit", _D), ("protection_total", _D), ("liability_total", _D),
        ("customer_support", _D), ("payment_processing", _D), ("incidental_bad_debt", _D),
        ("chargeback_plus_fee", _D), ("valet", _D)),
    "revenue_ledger": _schema(
        ("reservation_id", _L), ("date", _DT), ("revenue_category", _S),
        ("gross_revenue_usd", _D), ("host_payment_usd", _D), ("net_revenue_usd", _D),
        ("booked_noc_days", _D), ("paid_days", _D), ("gaap_trip_count", _D)),
    "trip_claims": _schema(
        ("claim_id", _L), ("reservation_id", _L), ("filed_at", _TS), ("paid_claims", _I),
        ("claim_amount_usd", _D)),
    "ltr_predictions": _schema(
        ("driver_id", _L), ("run_id", _S), ("prediction_date", _TS),
        ("days_since_first_trip_end", _I), ("ltr", _D)),
    "activation_predictions": _schema(
        ("driver_id", _L), ("model_version", _S), ("created", _TS),
        ("pred_day_after_signup", _I), ("pred_p", _D)),
    "model_runs": _schema(
        ("run_id", _S), ("model_kind", _S), ("trained_at", _TS), ("approved", _B)),
    "channel_halo": _schema(("channel_lvl_5", _S), ("paid_halo", _D)),
    "marketing_spend": _schema(
        ("spend_line_id", _L), ("country", _S), ("channel_lvl_5", _S), ("signup_month", _DT),
        ("calculated_marketing_cost", _D)),
    "forecast_store": _schema(
        ("measure", _S), ("forecast_month", _DT), ("channels", _S), ("signup_month", _DT),
        ("month", _DT), ("increments_from_signup", _I), ("risk_bin", _S), ("value", _D)),
    "nrpd_by_cohort": _schema(
        ("channels", _S), ("signup_month", _DT), ("increments_from_signup", _I),
        ("projected_paid_days_per_signup", _D), ("net_revenue_per_paid_day", _D)),
    "target_tracker": _schema(
        ("target_month", _DT), ("channels", _S), ("issued_at", _TS), ("cps_target", _D)),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: a ``name.parquet`` file or folder."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Sources:
    """Input tables of one folder; each attribute is a lazy scan with the declared schema.

    ``overrides`` replaces named tables with given DataFrames (for example one
    micro-batch of a stream standing in for the whole reservations table).
    """

    def __init__(self, spark: SparkSession, base: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self.overrides = dict(overrides or {})
        self._shared: dict[str, DataFrame] = {}
        self._origin: tuple[Sources, str] | None = None

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.base, name)

    def shared(self, name: str, inputs: tuple[str, ...], build: Callable[[], DataFrame]) -> DataFrame:
        """A derived table that several stages of one job use, computed and stored once.

        The first call builds and stores it under the session's checkpoint folder;
        later calls return the stored table. ``inputs`` names the tables it is made from.
        Sources made by :meth:`with_table` have it in common with their origin, unless
        they replaced one of these.
        """
        if self._origin and self._origin[1] not in inputs:
            return self._origin[0].shared(name, inputs, build)
        if name not in self._shared:
            self._shared[name] = materialize(self.spark, build(), name)
        return self._shared[name]

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """The same tables, but ``name`` replaced by ``df``."""
        out = Sources(self.spark, self.base, {**self.overrides, name: df})
        out._origin = self, name
        return out

    @cached_property
    def signup_attribution(self) -> DataFrame:
        return self.table("signup_attribution")

    @cached_property
    def signup_sessions(self) -> DataFrame:
        return self.table("signup_sessions")

    @cached_property
    def reservations(self) -> DataFrame:
        return self.table("reservations")

    @cached_property
    def reservation_profit(self) -> DataFrame:
        return self.table("reservation_profit")

    @cached_property
    def revenue_ledger(self) -> DataFrame:
        return self.table("revenue_ledger")

    @cached_property
    def trip_claims(self) -> DataFrame:
        return self.table("trip_claims")

    @cached_property
    def ltr_predictions(self) -> DataFrame:
        return self.table("ltr_predictions")

    @cached_property
    def activation_predictions(self) -> DataFrame:
        return self.table("activation_predictions")

    @cached_property
    def model_runs(self) -> DataFrame:
        return self.table("model_runs")

    @cached_property
    def channel_halo(self) -> DataFrame:
        return self.table("channel_halo")

    @cached_property
    def marketing_spend(self) -> DataFrame:
        return self.table("marketing_spend")

    @cached_property
    def forecast_store(self) -> DataFrame:
        return self.table("forecast_store")

    @cached_property
    def nrpd_by_cohort(self) -> DataFrame:
        return self.table("nrpd_by_cohort")

    @cached_property
    def target_tracker(self) -> DataFrame:
        return self.table("target_tracker")
