"""The whole-table jobs against plain Python on the smallest tables and on odd ones."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import pytest
from conftest import data_root
from tokenizers import Tokenizer

from cohort_economics.llm import bpe, decontaminate, jaccard_join, language_id, quality, shards, url_filter, vector_search, warc

LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(params=["sf0.001", "odd"])
def base(request):
    return os.path.join(data_root(), request.param)


def rows_of(spark, base, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{base}/{table}.parquet").select(*columns).collect()]


def test_shards(spark, base):
    texts = dict(rows_of(spark, base, "documents", "doc_id", "text"))
    found = shards.document_shards(spark, base).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    places = defaultdict(list)
    for r in found:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data)), r
        assert r["law"] == "key" and r["grown_shard"] in (r["shard"], 24)
        places[r["shard"]].append(r["slot"])
    assert set(places) <= set(range(24)) and all(sorted(slots) == list(range(len(slots))) for slots in places.values())


def test_language_and_quality_cover_every_document(spark, base):
    texts = dict(rows_of(spark, base, "documents", "doc_id", "text"))
    langs = {r[0] for r in rows_of(spark, base, "documents", "lang") if r[0]}
    found = {r["doc_id"]: r for r in language_id.document_languages(spark, base).collect()}
    assert found.keys() == texts.keys()
    for doc_id, r in found.items():
        lettered = any(c.isalpha() for c in texts[doc_id] or "")
        assert r["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0) and 0 <= r["score"] <= 1
        assert r["lang_pred"] in langs if lettered else r["lang_pred"] == "und"
    assert sorted(r["doc_id"] for r in quality.document_quality(spark, base).collect()) == sorted(texts)


def test_near_duplicates(spark, base):
    sets = {}
    for doc_id, text in rows_of(spark, base, "documents", "doc_id", "text"):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    holders = defaultdict(list)
    for doc_id, own in sets.items():
        for shingle in own:
            holders[shingle].append(doc_id)
    pairs = {(a, b) for ids in holders.values() for i, a in enumerate(ids) for b in ids[:i]}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_documents(spark, base).collect()}
    assert found == {doc_id: (len(own), group[doc_id]) for doc_id, own in sets.items()}


def test_contamination(spark, base):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = defaultdict(set)
    for item, text in rows_of(spark, base, "benchmark", "item_id", "text"):
        words = split(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].add(str(item))
    sizes, expected = {len(w) for w in windows}, {}
    for doc_id, text in rows_of(spark, base, "documents", "doc_id", "text"):
        words, hit, items = split(text), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    items |= windows[tuple(words[at:at + size])]
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected[doc_id] = (len(words), len(hit), len(items), digest, bool(hit))
    found = {r["doc_id"]: tuple(r)[1:] for r in decontaminate.contaminated_documents(spark, base).collect()}
    assert found == expected


def test_encoding(spark, base):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    expected = {}
    for doc_id, text in rows_of(spark, base, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[doc_id] = len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()
    assert {r["doc_id"]: tuple(r)[1:4] for r in bpe.encoded_documents(spark, base).collect()} == expected


def test_archives(spark, base):
    pages = {page_id: (html or "").encode() for page_id, html in rows_of(spark, base, "pages", "page_id", "html")}
    kept = {}
    for page_id, html in sorted(pages.items()):
        kept[html] = page_id
    expected = {}
    for page_id, html in pages.items():
        other = kept[html] if len(html) >= 1000 and kept[html] != page_id else None
        expected[page_id] = len(html), hashlib.sha1(html).hexdigest(), "response" if other is None else "revisit", other
    found = {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"])
             for r in warc.archived_pages(spark, base).collect()}
    assert found == expected


def test_url_rules(spark, base):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    found = {r["page_id"]: r for r in url_filter.page_verdicts(spark, base).collect()}
    for page_id, url in rows_of(spark, base, "pages", "page_id", "url"):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match("[^/?#]*", rest)[0]
        path, host = re.match("[^?#]*", rest[len(host):])[0], host.translate(LOWER)
        fitting = [r for r in rules if ("." + host).endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
        rule, r = max(fitting, key=len, default=None), found.pop(page_id)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule) and r["verdict"] == rules.get(rule, r["verdict"])
    assert not found


def test_neighbours(spark, base):
    vectors = {i: v for i, v in rows_of(spark, base, "embeddings", "vec_id", "embedding")
               if v and None not in v and all(abs(x) < float("inf") for x in v) and any(v)}
    found = defaultdict(list)
    for r in vector_search.embedding_neighbours(spark, base).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    queries, hits, wanted = [i for i in vectors if i % 20 == 0], 0, 0
    assert sorted(found) == sorted(queries)
    for query in queries:
        scores = {i: sum(a * b for a, b in zip(vectors[query], v)) for i, v in vectors.items() if i != query}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:20]
        wanted, hits = wanted + len(best), hits + len(set(best) & {i for i, _ in found[query]})
        assert all(score == pytest.approx(scores[i]) for i, score in found[query])
    assert hits >= 0.9 * wanted
