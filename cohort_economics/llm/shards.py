"""Random order at any size: a two-pass external shuffle into shards.

The first pass scatters records by seeded hashes into buckets that fit in memory. The
second shuffles each bucket by Fisher-Yates and writes it. A shard is the sequence of its
buckets, so its order is uniformly random although no task holds more than one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohort_economics.session import job_dir
from cohort_economics.sources.tables import table_path

SHARDS = 24
BUCKET_BYTES = 32 << 20
SEED = 20240901
_ADDED = ("shard", "bucket", "position")


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """Shard of a key by rendezvous hashing: the shard whose hash with the key is largest.

    Only key, seed and number of shards matter. One more shard takes keys only into itself.
    """
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), key).alias("draw"), F.lit(s).alias("shard"))
             for s in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def write_shards(records: DataFrame, path: str, key: str = "doc_id", text: str = "text", shards: int = SHARDS,
                 seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all records to ``path`` in random order, one folder per shard, and return the stored table.

    Rows keep their columns and get ``shard``, ``bucket`` and ``position`` (from 0 in the
    bucket); columns of these names are replaced. Rows with the same key share a shard,
    also those with a null key. Within a shard a row's bucket follows from its place in
    the input, so rows that repeat one key or text spread over all buckets of their shard.
    """
    records = records.drop(*_ADDED)
    size = records.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    buckets = int(size // (bucket_bytes * shards)) + 1
    placed = (records.withColumn("_place", F.monotonically_increasing_id())
              .withColumn("shard", shard_of(F.col(key), shards, seed))
              .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "_place"), F.lit(buckets)).cast("int")))
    kept = [*records.columns, "shard", "bucket"]

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        arrival = np.argsort(table["_place"].to_numpy(), kind="stable")
        dice = np.random.default_rng([seed, TaskContext.get().partitionId()])
        order = arrival[dice.permutation(len(arrival))]
        table = table.select(kept)
        for first in range(0, len(order), 4096):
            rows = table.take(pa.array(order[first:first + 4096])).combine_chunks()
            position = pa.array(np.arange(first, first + len(rows)))
            yield from rows.append_column("position", position).to_batches()

    kinds = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}"
                      for f in placed.select(*kept).schema.fields)
    (placed.repartitionById(shards * buckets, F.col("shard") * buckets + F.col("bucket"))
     .mapInArrow(shuffle, f"{kinds}, position long").write.partitionBy("shard").parquet(path))
    schema = placed.select(*records.columns, "bucket").withColumn("position", F.lit(0).cast("long"))
    return records.sparkSession.read.schema(
        schema.withColumn("shard", F.lit(0)).schema).parquet(path)


def with_slots(stored: DataFrame) -> DataFrame:
    """Add ``slot``, a record's place in its shard: gapless from 0, bucket after bucket."""
    sizes = stored.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (stored.join(starts, ["shard", "bucket"])
            .withColumn("slot", F.col("_start") + F.col("position")).drop("_start"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents into 24 shards and report where each went.

    The law is ``key``: doc_id and the number of shards decide, and ``grown_shard`` shows
    the shard if there were one more. ``size`` is the text's UTF-8 bytes plus 8; a null
    text has no bytes, so its size is 8 and its CRC-32 is 0.
    """
    documents = spark.read.parquet(table_path(base, "documents"))
    stored = write_shards(documents, job_dir(spark, "document_shards"))
    digests = stored.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "bucket", "position", shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
    return with_slots(digests).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
