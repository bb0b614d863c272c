"""Incremental jobs: keyed upserts and running aggregates that survive restarts.

Reservation changes arrive as a stream (Structured Streaming over the
reservations folder). Each micro-batch is merged into a keyed table with
``foreachBatch``: its changes are written as a committed version named by the batch id
(see :mod:`cohort_economics.sources.versioned`), so a replayed batch rewrites the same
version instead of applying twice. Every few batches the changes are merged into a
whole table. The stream checkpoint keeps
the source offsets, so a stopped job resumes where it left off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_economics import config as C
from cohort_economics.functions.expressions import safe_div
from cohort_economics.plans.trips import trip_economics_df
from cohort_economics.session import job_dir
from cohort_economics.sources.tables import SCHEMAS, Sources, table_path
from cohort_economics.sources.versioned import VersionedStore

RESERVATIONS = SCHEMAS["reservations"]
MERGE_AFTER = 16
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CPD_KEYS = ["channels", "signup_month", "increments_from_signup"]
CPD_STATE = T.StructType([
    T.StructField("channels", T.StringType()), T.StructField("signup_month", T.DateType()),
    T.StructField("increments_from_signup", T.IntegerType()), T.StructField("reservations", T.LongType()),
    T.StructField("paid_days", T.DoubleType()), T.StructField("total_costs", T.DoubleType()),
])


def latest_per_key(df: DataFrame, key: str, order: str, *more: Column) -> DataFrame:
    """The row with the greatest ``order`` per key (NULL order loses; equal order rows are copies).

    ``more`` are named aggregates of all rows of the key. A grouped ``max`` of a struct, combined
    map-side before the shuffle.
    """
    cols = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max(F.struct(F.col(order).isNotNull().alias("_has"), F.col(order).alias("_o"),
                                               *[F.col(c) for c in cols])).alias("_r"), *more)
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols], *picked.columns[2:])


def upsert_latest(current: DataFrame | None, changes: DataFrame, key: str, order: str) -> DataFrame:
    """Merge change rows into a keyed table; a row is replaced only by a later ``order``."""
    merged = changes if current is None else current.unionByName(changes)
    return latest_per_key(merged, key, order)


def latest_reservation_profit(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Merge the profit extract into the profit table and return its current row per reservation_id.

    ``state_dir`` names the table's home; a run with the same folder merges into what
    earlier runs committed, so re-running, or adding older loads, is safe. A run writes
    only its own rows; every ``MERGE_AFTER`` runs the whole table is written. ``versions``
    counts the distinct load times of a reservation.
    """
    schema = SCHEMAS["reservation_profit"]
    store = VersionedStore(spark, state_dir or job_dir(spark, "latest_reservation_profit"))
    last = store.latest()
    parts, version = store.parts(last), (last or 0) + 1
    whole = len(parts) in (0, MERGE_AFTER)
    rows = Sources(spark, base).reservation_profit
    if parts and whole:
        rows = store.read_parts("profit", schema, parts).unionByName(rows).distinct()
    store.write("profit", rows, version)
    store.commit(version, whole)
    return latest_per_key(store.read_parts("profit", schema, store.parts(version)), "reservation_id", "loaded_at",
                          F.count_distinct(F.struct("loaded_at")).alias("versions"))


def _run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process all that the source holds now; keyed state lives on disk, not in executor memory."""
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (stream.writeStream.foreachBatch(handler)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
    finally:
        conf.set(STATE_STORE, before)


def reservation_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Reservation rows as a file stream; a folder is watched for new files.

    A table stored as a single file is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(RESERVATIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(place).isFile():
        reader = reader.option("pathGlobFilter", place.getName())
        path = place.getParent().toString()
    # Keep the declared columns only: partition-style subfolders (k=v) would add columns.
    return reader.parquet(path).select(*RESERVATIONS.fieldNames())


def stream_reservation_changes(spark: SparkSession, base: str, state_dir: str | None = None,
                               source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the current reservation table up to date from a stream of change rows.

    The latest ``modified`` wins and an older change never rolls a row back. The source
    is a folder (or file) of reservation rows; ``state_dir`` holds the stream checkpoint
    and the table, so calling again with the same folder resumes after a stop. A batch
    writes only its own rows; every ``MERGE_AFTER`` batches the whole table is written.
    """
    root = state_dir or job_dir(spark, "stream_reservation_changes")
    store = VersionedStore(spark, f"{root}/table")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        parts = store.parts(store.latest(before=version))
        whole = len(parts) in (0, MERGE_AFTER)
        current = store.read_parts("reservations", RESERVATIONS, parts) if parts and whole else None
        store.write("reservations", upsert_latest(current, batch, "reservation_id", "modified"), version)
        store.commit(version, whole)

    _run_stream(reservation_stream(spark, source or table_path(base, "reservations"), max_files), upsert,
                f"{root}/checkpoint")
    parts = store.parts(store.latest())
    if not parts:
        return spark.createDataFrame([], RESERVATIONS)
    table = store.read_parts("reservations", RESERVATIONS, parts)
    return table if len(parts) == 1 else latest_per_key(table, "reservation_id", "modified").select(table.columns)


def cpd_partial(src: Sources, new_reservations: DataFrame, as_of: dt.date) -> DataFrame:
    """Additive cost-per-day sums contributed by newly seen reservations."""
    trips = trip_economics_df(src.with_table("reservations", new_reservations), as_of)
    return (trips.where(F.col("signup_date") <= F.col("trip_end_date"))
            .groupBy(*CPD_KEYS)
            .agg(F.count(F.lit(1)).alias("reservations"), F.sum("paid_days").alias("paid_days"),
                 F.sum("total_costs").alias("total_costs")))


def add_sums(current: DataFrame | None, partial: DataFrame) -> DataFrame:
    merged = partial if current is None else current.unionByName(partial)
    return merged.groupBy(*CPD_KEYS).agg(
        F.sum("reservations").alias("reservations"), F.sum("paid_days").alias("paid_days"),
        F.sum("total_costs").alias("total_costs"))


def stream_cohort_costs(spark: SparkSession, base: str, as_of: dt.date = C.AS_OF, state_dir: str | None = None,
                        source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Cost per paid day by channel, cohort and increment, maintained as reservations stream in.

    A streaming ``dropDuplicates`` on reservation_id (its state lives in the stream
    checkpoint) passes each reservation once; its trip economics are aggregated into
    additive sums that are added to the stored sums per micro-batch. The other tables
    are read whole. The result equals the batch cost-per-day actuals.
    """
    root = state_dir or job_dir(spark, "stream_cohort_costs")
    store = VersionedStore(spark, f"{root}/table")
    src = Sources(spark, base)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        current = store.read("sums", CPD_STATE, store.latest(before=version))
        store.write("sums", add_sums(current, cpd_partial(src, batch, as_of)), version)
        store.commit(version)

    stream = reservation_stream(spark, source or table_path(base, "reservations"), max_files)
    _run_stream(stream.dropDuplicates(["reservation_id"]), add_batch, f"{root}/checkpoint")
    latest = store.latest()
    sums = (store.read("sums", CPD_STATE, latest) if latest is not None
            else spark.createDataFrame([], CPD_STATE))
    return sums.select(*CPD_KEYS, "reservations", "paid_days",
                       safe_div("total_costs", "paid_days").alias("total_cost_per_day"))
