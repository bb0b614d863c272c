"""Distances between sources against plain counting of every word."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from conftest import data_root

from cohort_economics.llm import source_divergence

LOWER = {i: i + 32 for i in range(65, 91)}


def expected(rows, least, top):
    """Count every word of every group, and compare all words of all pairs."""
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(words)
        spread[lang or ""].update(set(words))
    out = []
    for lang, own in spread.items():
        kept = [t for t, n in own.items() if n >= least]
        groups = {s: c for (other, s), c in counts.items() if other == lang}

        def chances(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: chances(c) for s, c in groups.items()}
        whole = chances(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept)) for o in groups if o != s]
            terms = [(t, (p[s][t] - whole[t]) ** 2 // (p[s][t] + whole[t])) for t in kept
                     if groups[s][t] and p[s][t] > whole[t]]
            for part, found, last in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, rank + 1) for rank, (item, value) in enumerate(found[:last])]
    return sorted(out)


@pytest.mark.parametrize("block", [100_000, 150])
def test_distances_match_plain_counting(spark, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "BLOCK_ROWS", block)
    monkeypatch.setattr(source_divergence, "LARGEST_BLOCK", block)
    dice = random.Random(block)
    vocabulary = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)] + ["É", "Été", "naïve", "日本"]
    rows = [(None, None, None), ("", "en", "empty"), ("12 34", "xx", "a"), ("rare words", "xx", "b"), (None, "xx", None)]
    for i in range(400):
        words = dice.choices(vocabulary, [1 / (k + 1) for k in range(len(vocabulary))], k=dice.randint(0, 40))
        rows.append((" ".join(w.upper() if dice.random() < 0.2 else w for w in words) + ".", dice.choice(["en", "de", None]),
                     dice.choice(["a", "b", "c", "Ä", None]) if i % 3 else "a"))
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int")
    found = source_divergence.source_divergence(documents.repartition(4), least=5, top=7)
    assert sorted(map(tuple, found.select("lang", "source", "part", "item", "value", "rank").collect())) == expected(rows, 5, 7)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables_match_plain_counting(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("text", "lang", "source").collect()]
    assert sorted(map(tuple, source_divergence.audited_sources(spark, base).collect())) == expected(rows, 10, 10)


def test_a_long_text_is_one_document(spark, monkeypatch):
    rows = [("once upon a time " * 200_000, "en", "a"), ("once", "en", "b")]
    documents = spark.createDataFrame(rows, "text string, lang string, source string")
    counts = {(r["source"], r["term"]): (r["n"], r["docs"]) for r in source_divergence.term_counts(documents).collect()}
    assert counts["a", "upon"] == (200_000, 1) and counts["b", "once"] == (1, 1)


def test_no_documents_have_no_distances(spark):
    empty = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.source_divergence(empty).count() == 0
