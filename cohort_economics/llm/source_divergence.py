"""How much the sources of a language differ in their words, and by which words.

Every source gives each word a smoothed probability. Two sources are as far apart as the
sum, over all words, of the squared difference of both probabilities over their sum.

Words that a source uses equally often have the same probability. So a source is stored as
one bitmap of word numbers per count. A bitmap of one source AND one of another has a bit
for each word with these two counts, and its number of bits times their distance adds up
the whole vocabulary without looking at single words. The bitmap of words that a source
never uses is the complement of its others. Words are dealt into blocks of similar
frequency, so rare words, nearly all of any vocabulary, need few bitmaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohort_economics.llm.text import mix, row_blocks, span_texts, utf8, word_blocks
from cohort_economics.session import materialize
from cohort_economics.sources.tables import table_path

SCALE = 1_000_000_000
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
BATCH_BYTES = 8 << 20
BLOCK_ROWS = 100_000
LARGEST_BLOCK = 2_000_000
_CELLS = 1 << 22
_NOT_LETTERS = np.array([byte < 128 and not chr(byte).isalpha() for byte in range(256)])


def _by_term_and_row(term: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by term, then row; where each term begins in it, and whether each place has a new pair of both."""
    order = np.lexsort((row, term))
    term, row = term[order], row[order]
    begins = np.concatenate([[True], term[1:] != term[:-1]])
    return order, begins, begins | np.concatenate([[True], row[1:] != row[:-1]])


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term per ``lang`` and ``source``.

    Terms are runs of letters and of characters beyond ASCII, A-Z lower-cased.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            lang, source = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.uint64) * np.uint64(len(source.dictionary)) \
                + source.indices.to_numpy().astype(np.uint64)
            for first, last in row_blocks(offsets, BATCH_BYTES):
                parts = []
                for hashes, starts, ends in word_blocks(data, offsets[first:last + 1], _NOT_LETTERS):
                    if len(hashes):
                        row = np.searchsorted(offsets, starts, "right") - 1
                        term = mix(hashes + group[row] * np.uint64(0x9E3779B97F4A7C15))
                        order, _, new = _by_term_and_row(term, row)
                        new = np.flatnonzero(new)
                        kept = order[new]
                        parts.append((term[kept], row[kept], np.diff(new, append=len(order)), starts[kept], ends[kept]))
                if not parts:
                    continue
                term, row, n, starts, ends = (np.concatenate(c) for c in zip(*parts, strict=True))
                order, begins, new = _by_term_and_row(term, row)
                begins = np.flatnonzero(begins)
                kept = order[begins]
                rows = pa.array(row[kept])
                yield pa.RecordBatch.from_pydict({
                    "lang": batch.column("lang").take(rows), "source": batch.column("source").take(rows),
                    "term": span_texts(data, starts[kept], ends[kept]).cast(pa.string()),
                    "n": np.add.reduceat(n[order], begins), "docs": np.add.reduceat(new.astype(np.int64), begins)})

    return (documents.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _chance(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed probability of a term in billionths, rounded down, plus one; exact for counts of any size."""
    exact = "decimal(20,0)"
    share = F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (n + 2).cast(exact), (total + 2 * terms).cast(exact))
    return F.lit(1).cast("long") + share


def _distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _bitmaps(number: np.ndarray, source: np.ndarray, p: np.ndarray, sources: int,
             unused: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bitmaps of term numbers per source and count, 64 terms at a time and empty pieces left out.

    Returns per piece its place, source, probability and bits, and whether the source uses the
    terms. ``unused`` is each source's probability of a term that it does not use.
    """
    order = np.lexsort((p, source, number >> 6))
    place, source, p = number[order] >> 6, source[order], p[order]
    bits = np.uint64(1) << (number[order] & 63).astype(np.uint64)
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (source[1:] != source[:-1]) | (p[1:] != p[:-1])]))
    place, source, p, bits = place[new], source[new], p[new], np.bitwise_or.reduceat(bits, new)
    places = int(place[-1]) + 1
    rest = np.full((places, sources), ~np.uint64(0))
    count = int(number.max()) + 1
    if count & 63:
        rest[-1] = (np.uint64(1) << np.uint64(count & 63)) - np.uint64(1)
    np.bitwise_and.at(rest, (place, source), ~bits)
    at, who = np.nonzero(rest)
    used = np.concatenate([np.ones(len(place), bool), np.zeros(len(at), bool)])
    place, source = np.concatenate([place, at]), np.concatenate([source, who])
    p, bits = np.concatenate([p, unused[who]]), np.concatenate([bits, rest[at, who]])
    order = np.lexsort((source, place))
    return place[order], source[order], p[order], bits[order], used[order]


def _pair_sums(place: np.ndarray, source: np.ndarray, p: np.ndarray, bits: np.ndarray, sources: int) -> np.ndarray:
    """Distance of each pair of sources: AND of their bitmaps, number of bits times the distance of both counts."""
    total = np.zeros(sources * sources, np.int64)
    bounds = np.searchsorted(place, np.arange(int(place[-1]) + 2))
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        step = max(1, _CELLS // (end - begin))
        for first in range(begin, end, step):
            part = slice(first, min(first + step, end))
            common = np.bitwise_count(bits[part, None] & bits[None, begin:end])
            i, j = np.nonzero(common)
            value = common[i, j] * _distances(p[part][i], p[begin:end][j])
            # Sums of at most 64 distances of a billion each are exact in a double.
            total += np.bincount(source[part][i] * sources + source[begin:end][j], value, sources * sources).astype(np.int64)
    return total.reshape(sources, sources)


def _leading_terms(cells: tuple[np.ndarray, ...], whole: int, top: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Terms that a source uses more than the whole language: source, value and term numbers, highest values first.

    ``whole`` is the language's own number among the sources. Stops after ``top`` terms of a
    source, but takes all terms of the last value.
    """
    place, source, p, bits, used = cells
    own, others = np.flatnonzero(source == whole), np.flatnonzero(used & (source != whole))
    begin, end = np.searchsorted(place[own], place[others]), np.searchsorted(place[own], place[others], "right")
    left = np.repeat(others, end - begin)
    right = own[np.arange(len(left)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin) + np.repeat(begin, end - begin)]
    common = bits[left] & bits[right]
    more = (common != 0) & (p[left] > p[right])
    left, right, common = left[more], right[more], common[more]
    value = _distances(p[left], p[right])
    order = np.lexsort((-value, source[left]))
    left, common, value = left[order], common[order], value[order]
    taken, last = 0, None
    for at, (who, amount) in enumerate(zip(source[left].tolist(), value.tolist(), strict=True)):
        if last is None or who != last[0]:
            taken = 0
        elif taken >= top and amount < last[1]:
            continue
        last = who, amount
        numbers = np.flatnonzero(np.unpackbits(common[at:at + 1].view(np.uint8), bitorder="little"))
        taken += len(numbers)
        yield who, amount, numbers + 64 * int(place[left[at]])


def source_divergence(documents: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart from its language.

    ``documents`` has ``text``, ``lang`` and ``source``; nulls count as empty. A language's
    terms are those of at least ``least`` of its documents. A source gives a term that it uses
    n times among N the probability (n + 2) / (N + 2 * terms), in billionths. Returns per
    language and source, as the column ``part`` says:

    - ``pair``: every other source of the language as ``item``, and the distance of both as
      ``value``, farthest first. It is 0 if the language has no terms.
    - ``term``: the ``top`` terms that add most to the distance from the whole language, of
      those that the source uses more than that.

    ``rank`` counts from 1; equal values are in the order of their items' bytes.
    """
    spark = documents.sparkSession
    texts = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    term = Window.partitionBy("lang", "term")
    counts = term_counts(texts).select(
        "lang", "source", "term", "n", F.sum("docs").over(term).alias("docs"), F.sum("n").over(term).alias("whole"),
        (F.row_number().over(term.orderBy("source")) == 1).alias("once"))
    counts = materialize(spark, counts.where(F.col("docs") >= least).drop("docs"), "source_terms")

    languages = counts.groupBy("lang").agg(F.count_if("once").alias("terms"), F.sum("n").alias("total"))
    sources = texts.select("lang", "source").distinct().join(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("own")), ["lang", "source"], "left")
    sources = materialize(spark, sources.join(languages, "lang", "left").select(
        "lang", "source", F.coalesce("own", F.lit(0)).alias("own"), "total", "terms",
        F.count(F.lit(1)).over(Window.partitionBy("lang")).alias("sources")), "audited_sources")

    level = F.floor(F.log2("whole")).cast("int")
    room = F.greatest(F.lit(BLOCK_ROWS), F.least(F.col("sources") * F.col("sources"), F.lit(LARGEST_BLOCK)))
    blocks = (counts.groupBy("lang", level.alias("level")).agg(F.count(F.lit(1)).alias("rows"))
              .join(sources.select("lang", "sources").distinct(), "lang")
              .select("lang", "level", F.ceil(F.col("rows") / room).cast("int").alias("blocks")))
    blocks = materialize(spark, blocks, "term_blocks")
    used = (counts.withColumn("level", level).join(blocks, ["lang", "level"]).join(sources.drop("sources"), ["lang", "source"])
            .select("lang", "level", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "source", "term",
                    _chance(F.col("n"), F.col("own"), F.col("terms")).alias("p"),
                    _chance(F.col("whole"), F.col("total"), F.col("terms")).alias("q")))
    unused = (blocks.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(sources, "lang")
              .select("lang", "level", "block", "source", F.lit(None).cast("string").alias("term"),
                      _chance(F.lit(0), F.col("own"), F.col("terms")).alias("p"), F.lit(None).cast("long").alias("q")))

    def compare(table: pa.Table) -> pa.Table:
        terms = table["term"].combine_chunks().dictionary_encode()
        names = table["source"].combine_chunks().dictionary_encode()
        known = terms.is_valid().to_numpy(zero_copy_only=False)
        number = terms.indices.fill_null(0).to_numpy()[known].astype(np.int64)
        source, p = names.indices.to_numpy().astype(np.int64), table["p"].to_numpy()
        size = len(names.dictionary)
        unused = np.zeros(size, np.int64)
        unused[source[~known]] = p[~known]
        found = {"source": [], "part": [], "item": [], "value": []}
        if len(number):
            _, one = np.unique(number, return_index=True)  # the language uses each of its terms
            cells = _bitmaps(np.concatenate([number, number[one]]), np.concatenate([source[known], np.full(len(one), size)]),
                             np.concatenate([p[known], table["q"].to_numpy()[known][one].astype(np.int64)]),
                             size + 1, np.append(unused, 0))
            pairs = cells[1] < size
            sums = _pair_sums(*(c[pairs] for c in cells[:4]), size)
            labels, words = names.dictionary.to_pylist(), terms.dictionary
            for i, j in zip(*np.nonzero(~np.eye(size, dtype=bool)), strict=True):
                found["source"].append(labels[i])
                found["part"].append("pair")
                found["item"].append(labels[j])
                found["value"].append(int(sums[i, j]))
            for who, value, numbers in _leading_terms(cells, size, top):
                found["source"] += [labels[who]] * len(numbers)
                found["part"] += ["term"] * len(numbers)
                found["item"] += words.take(pa.array(numbers)).to_pylist()
                found["value"] += [value] * len(numbers)
        kinds = {"source": pa.string(), "part": pa.string(), "item": pa.string(), "value": pa.int64()}
        out = {name: pa.array(found[name], kind) for name, kind in kinds.items()}
        return pa.table({"lang": pa.repeat(table["lang"][0], len(out["item"])), **out})

    kinds = "lang string, source string, part string, item string, value long"
    compared = materialize(spark, used.unionByName(unused).groupBy("lang", "level", "block").applyInArrow(compare, kinds)
                           .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")), "source_distances")
    wordless = sources.where("terms IS NULL").select("lang", "source")
    wordless = wordless.join(wordless.withColumnRenamed("source", "item"), "lang").where("source <> item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (compared.where("part = 'pair'").unionByName(wordless).withColumn("rank", rank)
            .unionByName(compared.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top)))


def audited_sources(spark: SparkSession, base: str) -> DataFrame:
    """Which sources of a language differ most, and by which words."""
    return source_divergence(spark.read.parquet(table_path(base, "documents")))
