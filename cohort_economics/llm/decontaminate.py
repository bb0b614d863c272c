"""Removal of benchmark passages from training text, with built-in Spark functions only.

A document holds a passage if it has all of a window's words in order. So it must have the
window's rarest word, and only documents that have it are compared, at the one place where
the window would lie. Only the few words around that place are shuffled, never a whole
document. Windows are ten words of a benchmark item, or all of a shorter one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_economics.session import materialize
from cohort_economics.sources.tables import table_path

WINDOW = 10
BUCKETS = 1 << 20

_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _split(text: Column) -> Column:
    """Words of a text: runs of digits, A-Z, a-z and characters beyond ASCII. The first and last may be empty."""
    return F.split(F.coalesce(text, F.lit("")), _GAPS)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    words = _split(text)
    edges = (words[0] == "").cast("long") + ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("long")
    return F.size(words) - edges


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the columns ``item_id`` and ``text``: their words, size and the items that have them."""
    words = F.array_remove(_split(F.translate("text", _UPPER, _LOWER)), "")
    items = benchmark.select("item_id", words.alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (items.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.expr(f"slice(words, start, {int(window)})").alias("words"))
            .groupBy("words").agg(F.collect_set("item_id").alias("items")))


def _bucket(word: Column) -> Column:
    """A number below ``BUCKETS`` for a word, whatever its case."""
    return F.pmod(F.xxhash64(F.lower(word)), F.lit(BUCKETS)).cast("int")


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of documents that lie in passages of a benchmark.

    ``documents`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``.
    Case of A-Z and signs between words do not matter. Returns per row ``doc_id``,
    ``text_key`` (a hash of the text), ``n_words``, ``n_hit`` (words inside any window's
    occurrence) and ``items``, the items found, sorted as strings. Null texts have no
    words. Rows that repeat a document each get its result. Items with a null id make
    words count as hit but are not listed.
    """
    spark = documents.sparkSession
    windows = materialize(spark, benchmark_windows(benchmark, window), "benchmark_windows")
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), _split(F.col("text")).alias("words"))

    # How common words are in all documents. Words are dealt into a fixed number of buckets, so the tables that
    # every task gets have a fixed size. A bucket that several words share makes them look more common, no more.
    vocabulary = windows.select(F.explode("words").alias("word")).select(_bucket(F.col("word")).alias("bucket")).distinct()
    counts = (texts.select(F.explode("words").alias("word")).select(_bucket(F.col("word")).alias("bucket"))
              .join(F.broadcast(vocabulary), "bucket", "left_semi").groupBy("bucket").agg(F.count(F.lit(1)).alias("n")))
    rarest = (windows.select(F.concat_ws(" ", "words").alias("passage"), F.size("words").alias("length"), "items",
                             F.posexplode("words").alias("before", "word"))
              .withColumn("bucket", _bucket(F.col("word"))).join(F.broadcast(counts), "bucket")
              .groupBy("passage", "length", "items").agg(
                  F.count(F.lit(1)).alias("found"), F.min(F.struct("n", F.lower("word").alias("word"), "before", "bucket")).alias("r"))
              .where(F.col("found") == F.col("length"))
              .select("passage", "length", "items", F.col("r.word").alias("key"), F.col("r.before").alias("before"), "r.bucket"))
    rarest = materialize(spark, rarest, "rarest_words")

    # Of the documents' words, only those that may be some window's rarest go on, each with the few words around it
    # that a window can reach. lower() also folds letters beyond ASCII, so it finds every possible match; the
    # comparison of whole windows is exact.
    reach = window - 1
    places = (texts.select("doc_id", "text_key", "words", F.posexplode("words").alias("place", "word"))
              .withColumn("bucket", _bucket(F.col("word")))
              .join(F.broadcast(rarest.select("bucket").distinct()), "bucket", "left_semi")
              .select("doc_id", "text_key", "place", F.lower("word").alias("key"), F.size("words").alias("size"),
                      F.expr(f"slice(words, greatest(place - {reach}, 0) + 1, least(place, {reach}) + {window})").alias("around")))
    first = F.col("place") - F.col("before")
    there = F.expr(f"slice(around, greatest(least(place, {reach}) - before, 0) + 1, length)")
    hits = (places.join(rarest.drop("bucket"), "key")
            .where((first >= 0) & (F.col("size") - first >= F.col("length"))
                   & (F.translate(F.concat_ws(" ", there), _UPPER, _LOWER) == F.col("passage")))
            .select("doc_id", "text_key", first.alias("start"), "length", "items"))
    spans = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    found = (hits.groupBy("doc_id", "text_key")
             .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("items").alias("items"))
             .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.size(spans).cast("long").alias("n_hit"),
                     F.array_sort(F.array_distinct(F.transform(F.flatten("items"), lambda i: i.cast("string")))).alias("items")))
    sizes = documents.select("doc_id", F.xxhash64("text").alias("text_key"), word_count(F.col("text")).cast("long").alias("n_words"))
    return (sizes.join(found, sizes["doc_id"].eqNullSafe(found["_id"]) & (F.col("text_key") == F.col("_key")), "left")
            .select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    found = find_passages(spark.read.parquet(table_path(base, "documents")), spark.read.parquet(table_path(base, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
