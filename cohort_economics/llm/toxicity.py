"""Toxicity of texts from one Kneser-Ney language model per class.

A toxic text may be ordinary but for a few words. So both models, one of toxic and one of
ordinary texts, are compared per word, and the stretch of a text where the toxic model
explains the words best, relative to its length, decides. A mean never exceeds its largest
term, so this stretch is always a single word.

A word counts once for every different word before it, so copies of a text teach no more
than one of them. Each count is discounted, and what is taken off goes to a backoff that
both models share: how many of the classes know the word. Words that few texts use
therefore look the same to both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_economics.llm.broadcasts import shared_value
from cohort_economics.llm.language_id import is_held_out
from cohort_economics.llm.text import row_blocks, utf8, word_hashes
from cohort_economics.session import materialize
from cohort_economics.sources.tables import table_path

WORDS = 1 << 20
DISCOUNT = 1
# Sets of 64 bits that mark labelled documents.
LABEL_SETS = 1 << 20
_GAPS = np.array([byte < 128 and not chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """Words as sorted hashes, how much likelier each is in toxic texts, and where toxicity begins.

    ``ratios`` are differences of log probabilities; ``unknown`` is that of words seen at most
    once per class. In a large vocabulary the less frequent words are not sent to every task:
    the table ``others`` has each ``word`` with its ``own`` ratio.
    """

    words: np.ndarray
    ratios: np.ndarray
    unknown: float
    threshold: float = 0.0
    others: DataFrame | None = None

    def highest_ratios(self, column: pa.Array, missing: float | None = None) -> tuple[np.ndarray, pa.ListArray]:
        """Per text, the highest difference of both models' log-likelihoods of a word, and its words not in ``words``.

        Those count as ``missing``, or else as ``unknown``. A text without words has 0. The
        words are only listed, once each, if ``missing`` is given.
        """
        data, offsets = utf8(column)
        out, ends = np.zeros(len(offsets) - 1), np.zeros(len(offsets), np.int64)
        listed = [np.zeros(0, np.int64)]
        for first, last in row_blocks(offsets):
            words, bounds = word_hashes(data, offsets[first:last + 1], _GAPS)
            ratio, known = np.full(len(words), self.unknown if missing is None else missing), np.zeros(len(words), bool)
            if len(self.words):
                place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
                known = self.words[place] == words
                ratio = np.where(known, self.ratios[place], ratio)
            filled = np.flatnonzero(np.diff(bounds))
            if len(filled):
                out[first + filled] = np.maximum.reduceat(ratio, bounds[filled])
            ends[first + 1:last + 1] = ends[first]
            if missing is not None and not known.all():
                text = np.repeat(np.arange(last - first), np.diff(bounds))[~known]
                order = np.lexsort((words[~known], text))
                text, words = text[order], words[~known][order]
                new = np.concatenate([[True], (text[1:] != text[:-1]) | (words[1:] != words[:-1])])
                listed.append(words[new].view(np.int64))
                ends[first + 1:last + 1] += np.cumsum(np.bincount(text[new], minlength=last - first))
        return out, pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(listed)))


def _with_ratios(counted: DataFrame) -> tuple[DataFrame, float] | None:
    """Words with their log ratio of toxic to ordinary probability, and that of unknown words; None without both classes.

    ``counted`` has every word with its counts ``ordinary`` and ``toxic``. Words seen at most
    once per class have the ratio of unknown ones and are left out.
    """
    names = ("ordinary", "toxic")
    seen = counted.agg(*(F.sum(name).alias(name) for name in names),
                       *(F.count_if(F.col(name) > 0).alias(f"{name}_words") for name in names)).first()
    if not seen["ordinary"] or not seen["toxic"]:
        return None
    freed = {name: DISCOUNT * seen[f"{name}_words"] / seen[name] for name in names}
    classes = sum((F.col(name) > 0).cast("int") for name in names)
    shared = classes / float(sum(seen[f"{name}_words"] for name in names))
    ordinary, toxic = (F.greatest(F.col(name) - DISCOUNT, F.lit(0)) / float(seen[name]) + freed[name] * shared for name in names)
    often = (F.col("ordinary") > DISCOUNT) | (F.col("toxic") > DISCOUNT)
    return (counted.where(often).select("word", (F.col("ordinary") + F.col("toxic")).alias("n"),
                                        F.log(toxic / ordinary).alias("ratio")),
            float(np.log(freed["toxic"] / freed["ordinary"])))


def _threshold(ratios: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> float:
    """The ratio that parts toxic from ordinary texts with the fewest errors, in the middle of the widest gap.

    ``ordinary`` and ``toxic`` tell how many texts have each of the different ratios.
    """
    order = np.argsort(ratios)
    ratios, ordinary, toxic = ratios[order], ordinary[order], toxic[order]
    edges = np.concatenate([[ratios[0] - 1], ratios, [ratios[-1] + 1]])
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(ordinary[::-1])[::-1], [0]])
    gaps = np.diff(edges)
    best = np.flatnonzero(errors == errors.min())
    best = best[np.argmax(gaps[best])]
    return float((edges[best] + edges[best + 1]) / 2)


def with_likely_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents without most of those that have no label, with the columns ``_ordinary``, ``_toxic`` and ``_crowded``.

    A hash of ``doc_id`` gives each id a bit in sets that every task gets. Where no other id
    has the same bit, the first two columns tell the document's labels, and its text need not
    move to them. Otherwise ``_crowded`` holds, and only a join with ``labels`` can tell.
    """
    code = F.crc32(F.col("doc_id").cast("string"))
    place, bit = (code % LABEL_SETS).alias("_place"), (F.floor(code / LABEL_SETS) % 64).cast("int").alias("_bit")
    ids = labels.select("doc_id", "toxic").unionByName(documents.select("doc_id", F.lit(None).cast("int").alias("toxic")))
    marks = ids.select("*", place, bit).groupBy("_place", "_bit").agg(
        F.count_if(F.col("toxic") == 0).alias("_ordinary"), F.count_if(F.col("toxic") == 1).alias("_toxic"),
        (F.min("doc_id") != F.max("doc_id")).cast("int").alias("_crowded"))
    names = ("_ordinary", "_toxic", "_crowded")
    sets = marks.where("_ordinary + _toxic > 0").groupBy("_place").agg(
        *(F.expr(f"bit_or(if({name} > 0, shiftleft(1L, _bit), 0L))").alias(name) for name in names))
    return (documents.select("*", place, bit).join(F.broadcast(sets), "_place")
            .select(*documents.columns, *((F.getbit(name, F.col("_bit")) == 1).alias(name) for name in names))
            .where("_ordinary OR _toxic"))


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The columns ``text`` and ``toxic`` for documents from ``with_likely_labels``; few texts move."""
    classes = F.expr("filter(array(if(_ordinary, 0, null), if(_toxic, 1, null)), c -> c IS NOT NULL)")
    joined = documents.where("_crowded").join(labels.where(F.col("toxic").isin(0, 1)), "doc_id")
    return (documents.where("NOT _crowded").select("text", F.explode(classes).alias("toxic"))
            .unionByName(joined.select("text", F.col("toxic").cast("int").alias("toxic"))))


def train(documents: DataFrame, labels: DataFrame | None = None, words: int = WORDS) -> ToxicityModel | None:
    """Learn from the columns ``doc_id``, ``text`` and ``toxic`` (0 or 1); None without examples of both.

    ``labels`` is a table of ``doc_id`` and ``toxic``, if the documents lack the latter.

    Four fifths of the labelled texts give the counts, and the rest, which the models have
    not seen, the threshold; a hash of the id decides. Tasks get the ``words`` words with the
    highest counts; the others stay a table, which is joined to the texts. Rows with a null
    text or label teach nothing.
    """
    spark, documents = documents.sparkSession, documents.where(F.col("text").isNotNull())
    checks = F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(5_000_000)) % 5 == 0

    if labels is not None:
        documents = with_likely_labels(documents, labels)

    def labelled(rows: DataFrame, column: str) -> DataFrame:
        rows = rows if labels is None else rows.join(labels, "doc_id")
        return rows.where(F.col("toxic").isin(0, 1)).select(column, F.col("toxic").cast("int").alias("toxic"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            toxic = batch.column("toxic").to_numpy()
            for first, last in row_blocks(offsets):
                words, bounds = word_hashes(data, offsets[first:last + 1], _GAPS)
                before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])
                before[bounds[:-1][np.diff(bounds) > 0]] = 0
                yield pa.RecordBatch.from_pydict({
                    "toxic": np.repeat(toxic[first:last], np.diff(bounds)),
                    "word": words.view(np.int64), "before": before[:len(words)].view(np.int64)})

    taught = documents.where(~checks)
    texts = labelled(taught, "text") if labels is None else labelled_texts(taught, labels)
    counted = (texts.mapInArrow(pairs, "toxic int, word long, before long")
               .distinct().groupBy("word").agg(F.count_if(F.col("toxic") == 0).alias("ordinary"),
                                               F.count_if(F.col("toxic") == 1).alias("toxic")))
    rated = _with_ratios(materialize(spark, counted, "toxicity_words"))
    if not rated:
        return None
    known, unknown = rated
    found, others = known.orderBy(F.desc("n"), "word").limit(words).toArrow(), None
    if len(found) == words:
        last = found.slice(words - 1).to_pylist()[0]
        others = known.where((F.col("n") < last["n"]) | (F.col("n") == last["n"]) & (F.col("word") > last["word"]))
        others = None if others.isEmpty() else others.select("word", F.col("ratio").alias("own"))
    hashes = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    model = ToxicityModel(hashes[order], found["ratio"].to_numpy()[order], unknown, others=others)
    # Rated before they get their labels, so that the join need not move the texts.
    checked = labelled(_rated(documents.where(checks), model, keep_text=False), "ratio").groupBy("ratio").agg(
        F.count_if(F.col("toxic") == 0).alias("ordinary"), F.count_if(F.col("toxic") == 1).alias("toxic")).toArrow()
    return replace(model, threshold=_threshold(*(checked[name].to_numpy() for name in ("ratio", "ordinary", "toxic")))) \
        if len(checked) else model


def _rated(documents: DataFrame, model: ToxicityModel, keep_text: bool = True) -> DataFrame:
    """Add the column ``ratio``, the highest log ratio of a word."""
    shared = shared_value(documents.sparkSession, replace(model, others=None))
    names, missing = documents.columns, None if model.others is None else -np.inf
    kept = [name for name in names if keep_text or name != "text"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratio, listed = shared.value.highest_ratios(batch.column(names.index("text")), missing)
            yield pa.RecordBatch.from_arrays([*(batch.column(names.index(name)) for name in kept), pa.array(ratio), listed],
                                             [*kept, "ratio", "_others"])

    columns = [f"`{name.replace('`', '``')}`" for name in kept]
    kinds = "".join(f"{column} {documents.schema[name].dataType.simpleString()}, " for column, name in zip(columns, kept))
    rated = documents.mapInArrow(rate, f"{kinds}ratio double, _others array<long>")
    if model.others is None:
        return rated.drop("_others")
    # Stored, so that each text has one number however often its rows are read.
    rated = materialize(documents.sparkSession, rated.withColumn("_text", F.monotonically_increasing_id()), "rated_texts")
    own = (rated.select("_text", F.explode("_others").alias("word")).join(model.others, "word", "left")
           .groupBy("_text").agg(F.max(F.coalesce("own", F.lit(model.unknown))).alias("_own")))
    return rated.join(own, "_text", "left").select(*columns, F.greatest("ratio", "_own").alias("ratio"))


def toxicity(documents: DataFrame, model: ToxicityModel | None, keep_text: bool = True) -> DataFrame:
    """Add ``toxicity``, the chance from 0 to 1 that a text is toxic, to documents with a ``text`` column.

    0.5 lies at the model's threshold. Null texts and texts without a letter have the ratio
    0, like texts of words that both classes use alike. Without a model every text gets 0.
    A column of the same name is replaced. ``keep_text`` tells whether the result has the texts.
    """
    documents = documents.drop("toxicity")
    if model is None:
        return documents.drop(*([] if keep_text else ["text"])).withColumn("toxicity", F.lit(0.0))
    renamed = documents.withColumnRenamed("ratio", "_own_ratio") if "ratio" in documents.columns else documents
    rated = _rated(renamed, model, keep_text).withColumn("toxicity", _chance(F.col("ratio") - model.threshold)).drop("ratio")
    return rated.withColumnRenamed("_own_ratio", "ratio")


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted.

    Documents with ``held_out`` take no part in training, so their predictions measure accuracy.
    """
    documents = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(base, "labels")).select("doc_id", "toxic").where(
        F.col("toxic").isNotNull() & ~is_held_out("doc_id"))
    return toxicity(documents, train(documents, labels), keep_text=False).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
