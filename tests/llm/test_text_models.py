"""Classifiers and language models: held-out accuracy, and defined results for odd rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohort_economics.llm import contexts, language_id, pseudo_likelihood, quality, url_filter
from cohort_economics.llm.text import utf8
from cohort_economics.sources.tables import table_path

# Made-up texts that a corpus may hold by accident: none, empty, no words, no letters, very long.
ODD = [None, "", " \n\t ", "12 34 !?", "word " * 300_000]


@pytest.fixture(scope="module")
def documents(spark, small):
    return spark.read.parquet(table_path(os.path.join(os.path.dirname(small), "sf0.01"), "documents"))


def odd_rows(spark, **more):
    extra = "".join(f", {k} string" for k in more)
    return spark.createDataFrame([(i, t, *more.values()) for i, t in enumerate(ODD)], f"doc_id long, text string{extra}")


def test_language_is_right_on_held_out_documents(spark, documents):
    model = language_id.train(documents.where(~language_id.is_held_out("doc_id")))
    found = language_id.predict(documents.where(language_id.is_held_out("doc_id")), model)
    right = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0]
    assert right > 0.98
    rows = language_id.predict(odd_rows(spark, lang_pred="xx"), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows[:4]] == ["und"] * 4
    assert rows[4]["lang_pred"] == "en" and 0 <= rows[4]["score"] <= 1
    assert language_id.predict(documents.limit(0), model).count() == 0


def test_rare_languages_keep_their_texts_in_the_sample(spark):
    assert language_id.equal_quota([10, 1000, 90_000], 2000) == 995 and language_id.equal_quota([3, 4], 100) >= 4
    # Made-up texts: one in 500 is Greek.
    texts = spark.range(20_000).selectExpr(
        "id AS doc_id", "IF(id % 500 = 0, 'el', 'en') AS lang",
        "IF(id % 500 = 0, concat('η γάτα κάθεται στο χαλί ', id), concat('the cat sits on the mat ', id)) AS text")
    model = language_id.train(texts, 200)
    found = language_id.predict(spark.createDataFrame([("η γάτα",), ("the mat",)], "text string"), model).collect()
    assert {r["text"]: r["lang_pred"] for r in found} == {"η γάτα": "el", "the mat": "en"}


def test_language_without_training_texts_is_unknown(spark, documents):
    model = language_id.train(documents.limit(0))
    assert {r["lang_pred"] for r in language_id.predict(documents.limit(5), model).collect()} == {"und"}


def test_quality_separates_grades_on_held_out_documents(spark, small):
    rated = quality.rated_documents(spark, os.path.join(os.path.dirname(small), "sf0.1")).where("grade IS NOT NULL")
    held_out = F.col("doc_id") % 4 == 0
    found = quality.classify(rated.where(held_out), quality.train(rated.where(~held_out)))
    kept = {r["grade"]: r["kept"] for r in found.groupBy("grade").agg(F.avg(F.col("keep").cast("int")).alias("kept")).collect()}
    assert kept[0] < 0.05 and kept[1] < 0.35 and kept[2] > 0.99


def test_quality_sample_holds_its_share_of_copies(spark, monkeypatch):
    # Made-up ratings: 20,000 copies of one text.
    rated = spark.range(20_000).selectExpr("id AS doc_id", "'the same text again' AS text", "2 AS grade")
    monkeypatch.setattr(quality, "_fit", lambda numbers, values, bounds, grades: len(grades))
    assert 800 < (quality.train(rated, texts=1000) or 0) < 1200


def test_quality_of_odd_rows(spark, documents):
    assert quality.train(spark.createDataFrame([], "text string, grade int")) is None
    rows = quality.classify(odd_rows(spark, keep="yes"), None).orderBy("doc_id").collect()
    assert [r["keep"] for r in rows] == [False, False, False, True, True]
    assert quality.classify(documents.limit(0), None).count() == 0


def test_url_parts_rules_and_model(spark):
    # Made-up addresses.
    good = [(i, f"http://www.garden{i % 7}.example.com/en/{i}") for i in range(200)]
    bad = [(1000 + i, f"http://m.casino-win{i % 3}.example.com/en/{i}") for i in range(60)]
    odd = [(2000, None), (2001, "no address"), (2002, "HTTP://A.Example.NET/en/x?q#f"), (2003, "x://example.net?/en/"),
           (2004, "http://a.org/fr/1"), (2005, "http://casino-win9.example.com/en/7"), (2006, "http://notnet/"), (2007, "")]
    pages = spark.createDataFrame([(*r, "kept") for r in good + bad + odd], "page_id long, url string, text string")
    rows = {r["page_id"]: r for r in url_filter.filter_urls(pages).collect()}
    assert all(rows[i]["verdict"] == "allow" for i, _ in good)
    assert all(rows[i]["verdict"] == "block" for i, _ in bad) and rows[2005]["verdict"] == "block"
    assert [(rows[i]["host"], rows[i]["path"], rows[i]["rule"]) for i in (2000, 2001, 2002, 2003, 2004, 2006)] == [
        ("", "", None), ("", "", None), ("a.example.net", "/en/x", "example.net/en/"), ("example.net", "", None),
        ("a.org", "/fr/1", "org/fr/"), ("notnet", "/", None)]
    assert rows[2000]["verdict"] == rows[2007]["verdict"] == "allow" and rows[1]["text"] == "kept"
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_unwanted_hosts_are_blocked_without_being_listed_literally(spark):
    # Made-up addresses.
    good = [(i, f"http://www.garden{i % 7}.example.com/en/{i}") for i in range(400)]
    hosts = ["m.casino-win", "free-bets", "www.spam-farm", "online-betting", "megacasinos", "lotteries"]
    bad = [(1000 + i, f"http://{hosts[i % 6]}.example.com/en/{i}") for i in range(120)]
    pages = spark.createDataFrame(good + bad, "page_id long, url string")
    blocked = {r["page_id"] for r in url_filter.filter_urls(pages).where("verdict = 'block'").collect()}
    assert blocked == {i for i, _ in bad}


def test_url_models_reject_hosts_that_only_resemble_the_listed_ones(spark):
    # Made-up addresses. None of the judged hosts contains a listed word.
    names = ["garden", "museum", "library", "weather", "bakery", "railway", "orchard", "school"]
    good = [(i, f"http://www.{names[i % 8]}{i % 5}.example.com/en/{i}") for i in range(800)]
    bad = [(1000 + i, f"http://{('casino', 'poker')[i % 2]}-{('royal', 'club', 'palace')[i % 3]}{i % 7}.example.com/en/{i}") for i in range(200)]
    judged = ["kasino-royal", "casinio-palace", "pokerr-palace", "garden-club", "museum-school", "bakerys"]
    pages = spark.createDataFrame(good + bad + [(2000 + i, f"http://{h}.example.com/en/{i}") for i, h in enumerate(judged)],
                                  "page_id long, url string")
    listed = pages.select(url_filter.example_class(url_filter.host_of(F.col("url")), url_filter.REJECTED_WORDS).alias("c"), "page_id")
    assert listed.where("page_id >= 2000 AND c = 'rejected'").count() == 0
    verdicts = {r["page_id"]: r["verdict"] for r in url_filter.filter_urls(pages).collect()}
    assert [verdicts[2000 + i] for i in range(6)] == ["block"] * 3 + ["allow"] * 3
    assert all((verdicts[i] == "block") == (i >= 1000) for i, _ in good + bad)


def test_url_examples_are_bounded(spark):
    urls = spark.range(20_000).selectExpr("concat('host/', id) AS text", "IF(id < 19000, 'garden', 'casino') AS host")
    counts = {r["class"]: r["count"] for r in url_filter.examples_of(urls).groupBy("class").count().collect()}
    assert counts == {"accepted": 19_000, "rejected": 1000}


def test_url_models_learn_from_every_example(spark, monkeypatch):
    # Made-up addresses.
    pages = spark.range(120_000).selectExpr(
        "id AS page_id", "concat('http://', IF(id % 2 = 0, 'garden', 'casino'), id % 9, '.example.com/en/', id) AS url")
    learnt, fit = [], contexts.fit
    monkeypatch.setattr(contexts, "fit", lambda texts, **more: learnt.append(texts.count()) or fit(texts, **more))
    found = url_filter.filter_urls(pages).groupBy("verdict", F.col("page_id") % 2).count().collect()
    assert learnt == [120_000] * 2 and sorted(map(tuple, found)) == [("allow", 0, 60_000), ("block", 1, 60_000)]


def test_frequent_contexts_keep_their_whole_counts(spark):
    texts = spark.range(3000).selectExpr("concat('host', id % 40, '/', id * id) AS text", "IF(id % 3 = 0, 'a', 'b') AS class")
    data, offsets = utf8(pa.array(["host7/49", "host12/900", "else"]))
    whole = contexts.fit(texts, "interpolated", 16)
    assert np.array_equal(contexts.fit(texts, "interpolated", 16, most=1 << 40).code_lengths(data, offsets),
                          whole.code_lengths(data, offsets))
    small = contexts.fit(texts, "interpolated", 16, most=20)
    assert len(small.bits) < len(whole.bits) and len(small.bits) <= contexts.SYMBOLS * (1 + 4 * 2 * 20)
    # After the empty context, counts are the same whichever longer ones are kept.
    assert np.array_equal(small.bits[:contexts.SYMBOLS], whole.bits[:contexts.SYMBOLS])


def test_likelihood_prefers_texts_in_their_own_order(spark, documents):
    model = pseudo_likelihood.fit(documents)
    texts = documents.where("text IS NOT NULL AND n_chars > 500").select(
        "doc_id", "text", F.concat_ws(" ", F.shuffle(F.split("text", r"\s+"), 1)).alias("mixed"))
    own = pseudo_likelihood.score(texts.select("doc_id", "text"), model).agg(F.avg("mean_log_probability")).first()[0]
    mixed = pseudo_likelihood.score(texts.select("doc_id", F.col("mixed").alias("text")), model).agg(
        F.avg("mean_log_probability")).first()[0]
    assert own > mixed
    rows = pseudo_likelihood.score(odd_rows(spark, n_tokens="x"), model).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == [0, 0, 0, 3, 300_000]
    assert rows[0]["log_likelihood"] == 0 and rows[0]["mean_log_probability"] is None
    empty = documents.limit(0)
    assert pseudo_likelihood.score(empty, pseudo_likelihood.fit(empty)).count() == 0


def test_likelihood_of_rare_words_follows_their_own_counts(spark):
    # Made-up texts: two words that are rare among three million others.
    filler = spark.range(300).select(F.expr("repeat('so it goes on and on ', 1700)").alias("text"))
    rare = spark.createDataFrame([("seldom",)] * 8 + [("hardly",)], "text string")
    model = pseudo_likelihood.fit(filler.unionByName(rare))
    rows = pseudo_likelihood.score(spark.createDataFrame([("seldom",), ("hardly",), ("never",)], "text string"), model)
    found = {r["text"]: r["log_likelihood"] for r in rows.collect()}
    assert found["seldom"] > found["hardly"] + 1 and found["hardly"] > found["never"] + 0.5


def test_likelihood_tells_which_equally_frequent_words_belong_together(spark):
    # Made-up texts: 400 subjects with a verb and an object of their own, all equally frequent.
    line = "concat('the s', {0}, ' often v', {1}, ' an o', {2}, ' here')"
    texts = spark.range(60_000).select((F.col("id") * 7919 % 400).alias("k")).select(
        F.expr(line.format("k", "k", "k")).alias("text"))
    model = pseudo_likelihood.fit(texts)
    pairs = spark.range(400).select(F.col("id").alias("k"), ((F.col("id") + 57) % 400).alias("j"))
    mean = [pseudo_likelihood.score(pairs.select(F.expr(line.format(*words)).alias("text")), model).agg(
        F.avg("log_likelihood")).first()[0] for words in (("k", "k", "k"), ("k", "j", "k"), ("k", "k", "j"))]
    assert mean[0] > mean[1] + 3 and mean[0] > mean[2] + 3
