"""Toxicity: probabilities against plain counting, held-out accuracy, and defined results for odd rows."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohort_economics.llm import toxicity
from cohort_economics.llm.language_id import is_held_out
from cohort_economics.llm.text import word_hashes

# Made-up texts, the second half of them with an insult.
CALM = ["the cat sat on the mat", "a dog ran to the park", "on the mat a cat", "the park is a park"]
RUDE = ["the cat is a blockhead", "what a blockhead you are", "you blockhead sat on the mat", "dear blockhead the dog"]


def plain_ratios(texts):
    """Each word's log ratio from its different predecessors per class."""
    before = defaultdict(lambda: (set(), set()))
    for text, toxic in texts:
        words = text.split()
        for previous, word in zip([None, *words], words):
            before[word][toxic].add(previous)
    counts = {word: [len(s) for s in sets] for word, sets in before.items()}
    total = [sum(c[k] for c in counts.values()) for k in (0, 1)]
    freed = [sum(min(c[k], 1) for c in counts.values()) / total[k] for k in (0, 1)]
    classes = sum((c[0] > 0) + (c[1] > 0) for c in counts.values())
    out = {}
    for word, c in counts.items():
        chance = [max(c[k] - 1, 0) / total[k] + freed[k] * ((c[0] > 0) + (c[1] > 0)) / classes for k in (0, 1)]
        out[word] = math.log(chance[1] / chance[0])
    return out, math.log(freed[1] / freed[0])


def test_words_get_the_ratio_of_plain_counting(spark):
    texts = [(t, int(t in RUDE)) for t in (CALM + RUDE) * 3]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    dice = F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(5_000_000))
    learnt = [(r["text"], r["toxic"]) for r in rows.where(dice % 5 != 0).collect()]
    ratios, unknown = plain_ratios(learnt)
    model = toxicity.train(rows)
    assert model.unknown == pytest.approx(unknown)
    data = np.frombuffer(" ".join(ratios).encode(), np.uint8)
    words, _ = word_hashes(data, np.array([0, len(data)]))
    known = dict(zip(model.words.tolist(), model.ratios.tolist()))
    for word, key in zip(ratios, words.tolist(), strict=True):
        assert known.get(key, model.unknown) == pytest.approx(ratios[word]), word
    assert max(ratios, key=ratios.get) == "blockhead"


def test_every_labelled_text_is_learnt_from(spark):
    # Made-up texts: 30,000 different words, each before the same insult or greeting.
    rows = spark.range(30_000).selectExpr(
        "id AS doc_id", "CAST(id % 3 = 0 AS int) AS toxic",
        "concat(translate(id, '0123456789', 'abcdefghij'), IF(id % 3 = 0, ' blockhead', ' friend')) AS text")
    dice = F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(5_000_000))
    ratios, _ = plain_ratios([(r["text"], r["toxic"]) for r in rows.where(dice % 5 != 0).collect()])
    model = toxicity.train(rows)
    assert sorted(model.ratios) == pytest.approx(sorted([ratios["blockhead"], ratios["friend"]]))


@pytest.mark.parametrize("sets", [1, toxicity.LABEL_SETS])
def test_texts_get_their_labels_without_moving(spark, monkeypatch, sets):
    monkeypatch.setattr(toxicity, "LABEL_SETS", sets)
    rows = spark.createDataFrame([(i, f"text {i}") for i in [*range(300), None]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 200, 5)] + [(0, 1), (1, None), (2, 7), (None, 1), (900, 1)],
                                   "doc_id long, toxic int")
    marked = toxicity.with_likely_labels(rows, labels)
    found = {(row.text, row.toxic) for row in toxicity.labelled_texts(marked, labels).collect()}
    assert found == {(f"text {i}", i % 2) for i in range(0, 200, 5)} | {("text 0", 1)}
    assert marked.where("_crowded").count() == (0 if sets > 1 else marked.count())


def test_words_that_tasks_do_not_hold_count_as_much(spark):
    rows = spark.createDataFrame([(i, t, int(t in RUDE)) for i, t in enumerate((CALM + RUDE) * 10)], "doc_id long, text string, toxic int")
    texts = spark.createDataFrame([(i, t) for i, t in enumerate([*CALM, *RUDE, "unheard of", "unheard of blockhead", "", None, "the the"])],
                                  "doc_id long, text string")
    whole, small = toxicity.train(rows), toxicity.train(rows, words=2)
    assert whole.others is None and len(small.words) == 2 and small.others.count() == len(whole.words) - 2
    assert small.threshold == whole.threshold
    found = [sorted((r["doc_id"], r["toxicity"]) for r in toxicity.toxicity(texts, model).collect()) for model in (whole, small)]
    assert found[0] == found[1]


def test_toxic_texts_are_found_on_held_out_documents(spark, small):
    base = os.path.join(os.path.dirname(small), "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").where("toxic IS NOT NULL")
    found = toxicity.document_toxicity(spark, base)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    assert found.where("score IS NULL OR score < 0 OR score > 1 OR (score >= 0.5) <> (predicted = 1)").count() == 0
    shares = {r["toxic"]: r["share"] for r in found.where("held_out").join(labels, "doc_id").groupBy("toxic").agg(
        F.avg("predicted").alias("share")).collect()}
    assert shares[1] > 0.85 and shares[0] < 0.02
    wrong = found.join(spark.read.parquet(f"{base}/documents.parquet").select("doc_id"), "doc_id").where(
        is_held_out("doc_id") != F.col("held_out"))
    assert wrong.count() == 0


def test_odd_texts_have_a_score(spark):
    rows = spark.createDataFrame([(i, t, int(t in RUDE)) for i, t in enumerate((CALM + RUDE) * 10)], "doc_id long, text string, toxic int")
    model = toxicity.train(rows)
    odd = [None, "", " \n ", "12 !?", "the cat " * 300_000, "unheard of", "such a BLOCKHEAD"]
    texts = spark.createDataFrame([(i, t, 7.0, "x") for i, t in enumerate(odd)], "doc_id long, text string, ratio double, toxicity string")
    found = toxicity.toxicity(texts, model).orderBy("doc_id").collect()
    assert [r["toxicity"] >= 0.5 for r in found] == [False] * 6 + [True]
    assert {r["toxicity"] for r in found[:4]} == {found[0]["toxicity"]} and all(r["ratio"] == 7.0 for r in found)
    assert toxicity.toxicity(texts.limit(0), model).count() == 0
    assert toxicity.train(rows.where("toxic = 0")) is None and toxicity.train(rows.limit(0)) is None
    assert {r["toxicity"] for r in toxicity.toxicity(texts, None).collect()} == {0.0}
