"""The targets report from forecast CSV files equals the report from the stored forecasts."""

from __future__ import annotations

import os
import tempfile

import duckdb

from cohort_economics.plans import targets
from compare import diff


def test_targets_from_csv_forecasts_equal_stored(spark, small):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = os.path.join(small, "forecast_store.parquet")
    nrpd_csv, cpd_csv = f"{work}/nrpd.csv", f"{work}/cpd.csv"
    con = duckdb.connect()
    # The files carry the stored v2 forecasts in the forecast-file layout (exact repeats once).
    con.execute(f"""COPY (SELECT DISTINCT forecast_month, channels, month, increments_from_signup,
                                value AS forecast_nrpd_by_incre_channel
                         FROM read_parquet('{store}') WHERE measure = 'nrpd_v2')
                    TO '{nrpd_csv}' (HEADER, DELIMITER ',')""")
    con.execute(f"""COPY (SELECT DISTINCT channels, month AS trip_end_month, value AS cost_per_day
                         FROM read_parquet('{store}') WHERE measure = 'cpd_v2')
                    TO '{cpd_csv}' (HEADER, DELIMITER ',')""")
    from_store = targets.targets_from_paid_days(spark, small, out_dir=f"{work}/a").toPandas()
    from_csv = targets.targets_from_paid_days(spark, small, out_dir=f"{work}/b", nrpd_csv=nrpd_csv,
                                              cpd_csv=cpd_csv).toPandas()
    assert len(from_store) > 0
    assert diff(from_csv, from_store) is None
