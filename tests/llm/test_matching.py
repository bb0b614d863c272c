"""Joins, searches and exact codecs against brute force and round trips."""

from __future__ import annotations

import os
import random
import re
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohort_economics.llm import bpe, decontaminate, jaccard_join, shards, vector_search, warc
from cohort_economics.llm.components import connected_components
from cohort_economics.session import job_dir

LOWER = {i: i + 32 for i in range(65, 91)}


def some_texts(dice: random.Random, count: int) -> list[str | None]:
    """Made-up texts with exact copies, near copies, shared passages and odd rows."""
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", "  ", "one", "One", "one two", "É é", "one two three", "ONE two\nthree"]
    passage = " ".join(dice.choices(vocabulary, k=40))
    for _ in range(count):
        texts.append(" ".join(dice.choices(vocabulary, k=dice.randint(1, 60))))
        if dice.random() < 0.3:
            texts.append(texts[-1].upper())
        if dice.random() < 0.2:
            texts.append(f"{passage} {dice.choice(vocabulary)}")
    family = dice.choices(vocabulary, k=150)
    for _ in range(90):
        copy = list(family)
        for _ in range(dice.randint(0, 4)):
            copy[dice.randrange(len(copy))] = f"x{dice.randrange(10**6)}"
        texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, size, percent):
    texts = some_texts(random.Random(size), 120)
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= percent * len(one | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    found = jaccard_join.near_duplicates(documents.repartition(5), size, percent).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in found] == [(len(s), g) for s, g in zip(sets, group, strict=True)]
    assert [r["doc_id"] for r in found if r["keep"]] == sorted(set(group))


def test_large_groups_keep_every_link_between_blocks(spark, monkeypatch):
    """Small blocks, and made-up texts that drift apart: neighbours are similar, the ends of the chain are not."""
    monkeypatch.setattr(jaccard_join, "GROUP_BLOCK", 16)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 2)
    shared = [f"s{i}" for i in range(60)]
    chains = [[" ".join(shared + [f"{c}{k}" for k in range(i, i + 40)]) for i in range(0, 160, 4)] for c in "abc"]
    texts = [t for chain in chains for t in chain]
    order = random.Random(1).sample(range(len(texts)), len(texts))
    documents = spark.createDataFrame([(0, i, texts[k]) for i, k in enumerate(order)], "hub long, node long, text string")
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in (texts[k].split() for k in order)]
    group = list(range(len(order)))
    for i in range(len(order)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) == 3
    links = jaccard_join._group_links(documents.select("hub", "node"), documents.select("node", "text"), 3, 80)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert [found[i] for i in range(len(group))] == group


def test_near_duplicates_of_nothing(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(3, 2), (2, 3), (5, 5), (None, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {2: 2, 3: 2}


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_passages_match_a_scan_of_all_windows(spark, threshold):
    """With small tables sent to every task, and with a benchmark too large for that."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        compare_passages(spark)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def compare_passages(spark):
    dice = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["été", "Ünit"]
    items = [(i, " ".join(dice.choices(vocabulary, k=dice.randint(1, 25)))) for i in range(2, 14)] + [(20, None), (21, "?!"), (22, "rare-word")]
    texts = [None, "", "...", "Rare Word!"]
    for _ in range(80):
        words = dice.choices(vocabulary, k=dice.randint(0, 50))
        item = (dice.choice(items)[1] or "").upper().split()
        at = dice.randint(0, len(words))
        texts.append(", ".join(words[:at] + item[:dice.randint(0, 25)] + words[at:]))

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    expected = []
    for i, text in enumerate(texts):
        words, hit, which = split(text), set(), set()
        for number, item in items:
            item = split(item)
            for window in [item[k:k + 10] for k in range(max(1, len(item) - 9))] if item else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        which.add(str(number))
        expected.append((i, len(words), len(hit), sorted(which)))
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_passages(documents, benchmark).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found] == expected
    assert decontaminate.find_passages(documents.limit(0), benchmark).count() == 0
    assert decontaminate.find_passages(documents, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(spark):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    dice = random.Random(3)
    parts = ["don't", "'s", "'rest", "'", " ", "  ", "\n", "\t ", " \n", "\u3000", "é", "日本語", "😀", "12", "3½", "aaaa", "Hello",
             "!!!", "<|endoftext|>", "<|endo", "\r\n", "I'd've", " '", "\x00", "the", " the"]
    texts = [None, "", "a" * 5000, *("".join(dice.choices(parts, k=dice.randint(1, 12))) for _ in range(1500))]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoder = bpe.Encoder(documents, words=100)
    rows = encoder.decode(encoder.encode(documents)).orderBy("doc_id").collect()
    assert [r["ids"] for r in rows] == [own.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r["decoded"] for r in rows] == [t or "" for t in texts]
    empty = documents.limit(0)
    assert bpe.Encoder(empty).encode(empty).count() == 0


def test_shards_hold_every_record_once_and_grow_into_one(spark):
    rows = [(i, f"text {i}", "mine") for i in range(500)] + [(None, None, "x")] * 3 + [(7, "text 7", "mine")] * 400
    records = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    stored = shards.with_slots(shards.write_shards(records, job_dir(spark, "shards"), shards=5, bucket_bytes=2000))
    found = stored.collect()
    assert sorted((r["doc_id"] or -1, r["text"] or "") for r in found) == sorted((a or -1, b or "") for a, b, _ in rows)
    for shard in range(5):
        own = sorted((r["slot"], r["doc_id"] or -1) for r in found if r["shard"] == shard)
        assert [slot for slot, _ in own] == list(range(len(own)))
        assert [key for _, key in own] != sorted(key for _, key in own)
    assert len({r["shard"] for r in found if r["doc_id"] == 7}) == 1
    moved = spark.range(2000).select(shards.shard_of(F.col("id"), 5).alias("a"), shards.shard_of(F.col("id"), 6).alias("b")).where("a <> b")
    assert {r["b"] for r in moved.collect()} == {5}
    assert shards.write_shards(records.limit(0), job_dir(spark, "shards")).count() == 0


def test_archives_round_trip_and_open_at_any_record(spark):
    big, small = "<p>é</p>" * 200, "<p>short</p>"
    rows = [(1, "http://a/%0A\n", big), (2, None, big), (3, "http://b", big), (4, "", small), (5, "http://c", small),
            (6, "http://d", None), (7, "http://e", "\r\n\r\n" * 400), (8, "http://long", "z" * 3_000_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, refers_to string")
    folder = job_dir(spark, f"archives-{uuid.uuid4().hex}")
    index = warc.write_bundles(warc.with_revisits(pages), folder)
    found = {r["page_id"]: r for r in warc.read_records(index, folder).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), **{i: ("response", None) for i in range(3, 9)}}
    for i, url, html in rows:
        assert found[i]["url"] == url and found[i]["payload_bytes"] == len((html or "").encode())
        kept = found[found[i]["refers_to"] or i]
        assert bytes(kept["payload"]) == (html or "").encode() and kept["payload_digest"] == found[i]["payload_digest"]
    assert [r["page_id"] for r in warc.read_records(index.where("page_id = 7"), folder).collect()] == [7]


def test_search_finds_the_true_neighbours(spark):
    dice = np.random.default_rng(4)
    vectors = dice.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0] * 3), (None, [1.0] * 16), (5080, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    exact, hits = vectors.astype(float), 0
    assert sorted(found) == list(range(0, 3000, 20))
    for query, near in found.items():
        scores = (exact * exact[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        hits += len(set(best) & {i for i, _ in near})
        assert near == sorted(near, key=lambda x: (-x[1], x[0])) and len(near) == 20
        assert all(abs(scores[i] - s) < 1e-9 for i, s in near)
    assert hits / (20 * len(found)) >= 0.9
    assert vector_search.nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    few = vector_search.nearest_vectors(table.where("vec_id < 3"), F.col("vec_id") % 20 == 0).collect()
    assert len(few) == 2


def test_trial_queries_do_not_depend_on_the_order_of_rows(spark):
    rows = spark.range(5000).withColumnRenamed("id", "vec_id")
    found = [{r["vec_id"] for r in vector_search.trial_queries(table, 50).collect()}
             for table in (rows, rows.orderBy(F.desc("vec_id")).repartition(7))]
    assert found[0] == found[1] and len(found[0]) == 50
