"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage is a function of (spark, docs, sf_dir). It gets all that the stage before kept
and returns the columns of ``documents``, but the last returns token ids. ``sf_dir`` is the
folder of the input tables, for ratings and benchmark items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_economics.llm import bpe, decontaminate, jaccard_join, language_id, quality
from cohort_economics.session import job_dir, materialize, temporary_tables
from cohort_economics.sources.tables import table_path

BROADCAST_ROWS = 1_000_000
UNIFORM_BITS = 6.0


def _marked(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Documents as ``doc``, each with the ``mark`` that ``marks`` gives its doc_id and text_key, or null."""
    marks = materialize(docs.sparkSession, marks.select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "mark").distinct(), "marked_documents")
    placed = F.broadcast(marks) if marks.count() <= BROADCAST_ROWS else marks
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_key"))
    return rows.join(placed, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("key")), "left").select("doc", "mark")


def _numbered(docs: DataFrame) -> DataFrame:
    """The same columns, but all except ``text`` named by number, so that no result column clashes with them."""
    return docs.toDF(*(name if name == "text" else f"column_{i}" for i, name in enumerate(docs.columns)))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out unreadable and abusive documents, as the rated ones teach.

    A null text, or one without words, goes too. Without ratings every other document stays.
    """
    model = quality.train(quality.rated_documents(spark, sf_dir))
    rows = _numbered(docs)
    return quality.classify(rows, model).where("keep").select(rows.columns).toDF(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents in no language that the labelled ones teach.

    These have no letter, or the best language model needs as many bits as for random bytes.
    So null and empty texts go.
    """
    model = language_id.train(docs.where(~language_id.is_held_out("doc_id")))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("bits_per_byte") < UNIFORM_BITS)
    rows = _numbered(docs)
    return language_id.predict(rows, model).where(known).select(rows.columns).toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: four fifths of their five-word shingles in common.

    Null texts and texts without words are no duplicates of each other and stay, but of
    rows that repeat both doc_id and text only one does.
    """
    groups = materialize(spark, jaccard_join.near_duplicates(docs, size=5, percent=80), "near_duplicates")
    repeated = groups.where("keep").groupBy("doc_id", "text_key").count().where("count > 1")
    marked = _marked(docs, groups.where("NOT keep").withColumn("mark", F.lit("leave")).select("doc_id", "text_key", "mark")
                     .unionByName(repeated.select("doc_id", "text_key", F.lit("once").alias("mark"))))
    once = marked.where("mark = 'once'").select("doc.*").dropDuplicates(["doc_id", "text"])
    return marked.where("mark IS NULL").select("doc.*").unionByName(once)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item. Null and empty texts hold none and stay."""
    found = decontaminate.find_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _marked(docs, found.where("n_hit > 0").withColumn("mark", F.lit("leave"))).where("mark IS NULL").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document; none for a null or empty text."""
    texts = docs.select("doc_id", "text")
    return bpe.Encoder(texts).encode(texts).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored before the next begins."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = job_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
