"""Language identification by prediction by partial matching.

One variable-order byte context model per language gives the exact length of the code
that it would need for a text. The language with the shortest code is the prediction.
Statistics are frozen after training, so texts are scored independently of each other.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_economics.llm import contexts
from cohort_economics.llm.broadcasts import shared_value
from cohort_economics.llm.text import utf8
from cohort_economics.sources.tables import table_path

UNKNOWN = "und"
TRAINING_TEXTS = 8000
_RESULT = "lang_pred string, score double, bits_per_byte double"


def is_held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % 5 == 0, F.lit(False))


def equal_quota(counts: Collection[int], texts: int) -> float:
    """How many texts of each language make up ``texts`` if rarer languages give all they have."""
    quota, left = 0.0, float(texts)
    for rank, count in enumerate(sorted(counts)):
        quota = left / (len(counts) - rank)
        if count >= quota:
            break
        left -= count
    return quota


def train(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> contexts.ContextModel:
    """Learn from the columns ``doc_id``, ``text`` and ``lang``.

    A sample of about ``texts`` texts bounds the work, whatever the size of the input: a
    text belongs to it by a hash of its id. Languages have equal shares of it, so that rare
    ones stay known in a large corpus. Every text is used whole. Rows without text or
    language teach nothing.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    quota, limit = equal_quota(counts.values(), texts), F.lit(0)
    for lang, count in counts.items():
        limit = F.when(F.col("lang") == lang, int(np.ceil(1_000_000 * min(1.0, quota / count)))).otherwise(limit)
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limit
    return contexts.fit(labelled.where(chosen).select("text", F.col("lang").alias("class")))


def predict(documents: DataFrame, model: contexts.ContextModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to documents with a ``text`` column.

    ``score`` is the probability of the predicted language among the learned ones, all
    equally likely beforehand. A text that is null or has no letter gets ``und``, score 0
    and null bits; so does every text if no language was learned. Equal codes go to the
    first language in alphabetical order. Columns of the same names are replaced.
    """
    documents = documents.drop("lang_pred", "score", "bits_per_byte")
    shared = shared_value(documents.sparkSession, model)
    names = documents.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            text = batch.column(names.index("text"))
            lettered = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            data, offsets = utf8(text)
            lang = np.full(len(offsets) - 1, UNKNOWN, object)
            chance, rate = np.zeros(len(lang)), np.full(len(lang), np.nan)
            if len(model.classes):
                bits = model.code_lengths(data, offsets)
                best = bits.argmin(1)
                least = bits.min(1)
                lang[lettered] = np.array(model.classes, object)[best[lettered]]
                chance[lettered] = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)[lettered]
                rate[lettered] = (least / np.maximum(np.diff(offsets), 1))[lettered]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lang, pa.string()), pa.array(chance), pa.array(rate, from_pandas=True)],
                [*names, "lang_pred", "score", "bits_per_byte"])

    kinds = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in documents.schema.fields)
    return documents.mapInArrow(score, f"{kinds}, {_RESULT}")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score, bits_per_byte.

    Documents with ``held_out`` take no part in training, so their predictions measure accuracy.
    """
    documents = spark.read.parquet(table_path(base, "documents"))
    model = train(documents.where(~is_held_out("doc_id")))
    return (predict(documents.select("doc_id", "text"), model)
            .select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score", "bits_per_byte"))
