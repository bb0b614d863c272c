"""The corpus pipeline: every stage's decisions take effect, and clean documents stay."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_others(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    item = spark.read.parquet(f"{small}/benchmark.parquet").where(F.length("text") > 120).first()["text"]
    clean = documents.where("n_chars > 800 AND doc_id % 7 = 1").first()
    # Made-up rows: a repeated row, a near copy, a benchmark passage, and texts without words or letters.
    added = [(9001, clean["text"] + " end"), (9002, f"Before it. {item} After it."), (9003, None), (9004, ""), (9005, "12 34")]
    rows = spark.createDataFrame([(i, t, "en", "made", 0) for i, t in added], documents.schema)
    docs = documents.unionByName(rows).unionByName(documents.where(F.col("doc_id") == clean["doc_id"]))
    near = corpus_pipeline.keep_one_of_each_group(spark, docs, small)
    assert near.columns == documents.columns
    kept = [r["doc_id"] for r in near.select("doc_id").collect()]
    assert len(kept) == len(set(kept)) and clean["doc_id"] in kept and 9001 not in kept
    kept = {r["doc_id"] for r in corpus_pipeline.drop_benchmark_passages(spark, docs, small).collect()}
    assert 9002 not in kept and {9001, 9003, clean["doc_id"]} <= kept
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, small).collect()}
    assert not kept & {9003, 9004, 9005} and {9001, 9002} <= kept
    ids = corpus_pipeline.encode(spark, docs.limit(0), small)
    assert ids.columns == ["doc_id", "n_tokens", "ids"] and ids.count() == 0


def test_columns_with_the_names_of_results_pass_every_stage_unchanged(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    # Columns that the stages use themselves, filled with values of their own.
    taken = ["mark", "keep", "doc", "node", "id", "key", "words", "lang_pred", "score", "text_key", "component"]
    docs = documents.withColumns({name: F.concat(F.lit(f"{name} of "), "doc_id") for name in taken})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, small)
        assert found.columns == docs.columns, name
        assert found.count() > 100, name
        for column in taken:
            assert found.where(F.col(column) != F.concat(F.lit(f"{column} of "), "doc_id")).count() == 0, (name, column)
        assert stage(spark, docs.limit(0), small).count() == 0, name
    assert corpus_pipeline.encode(spark, docs, small).count() == docs.count()


def test_unreadable_and_abusive_documents_go(spark, small):
    base = small.replace("sf0.001", "sf0.1")
    documents = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    nothing = spark.createDataFrame([(-1, None, "en", "made", 0), (-2, "", "en", "made", 0)], documents.schema)
    kept = corpus_pipeline.keep_good(spark, documents.unionByName(nothing), base)
    assert kept.where("doc_id < 0").count() == 0
    rated = labels.join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left").groupBy("quality", "toxic").agg(
        F.avg(F.coalesce("kept", F.lit(0))).alias("share"))
    shares = {(r["quality"], r["toxic"]): r["share"] for r in rated.collect()}
    assert shares[1, 0] > 0.99 and max(shares[0, 0], shares[0, 1], shares[1, 1]) < 0.05
