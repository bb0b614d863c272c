"""Quality classification by ordinal regression on graded ratings.

Ratings have an order: unreadable, readable but abusive, good. One set of weights over
hashed features of the text gives a document's position on that scale, and ordered
thresholds cut the scale into grades (a cumulative-link model). The chance of reaching
the best grade selects documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_economics.llm.broadcasts import shared_value
from cohort_economics.llm.text import SPACES, SpanHasher, lower_case, mix, row_blocks, utf8, word_hashes
from cohort_economics.sources.tables import table_path

GRADES = 3
FEATURES = 1 << 18
TRAINING_TEXTS = 10000
MINIMUM_CHANCE = 0.5
LEAST_TEXTS = 10
SHORT = 10
BALANCE = 0.25


@dataclass(frozen=True)
class OrdinalModel:
    """Shared feature weights and the ordered thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, positions: np.ndarray) -> np.ndarray:
        """Chance of reaching at least grade 1, 2, ... for positions on the scale."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - positions[:, None], -50, 50)))


def _byte_marks() -> np.ndarray:
    """Table that keeps only what kind of character a byte is: letters of either case, digits, each sign."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91], table[97:123], table[48:58], table[128:] = 65, 97, 48, 97
    return table


class BeginningHasher(SpanHasher):
    """Hashes of the first ``size`` bytes of each word, A-Z lower-cased: inflected words often share them."""

    def __init__(self, size: int):
        super().__init__(lower_case())
        self.size = size

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return super().__call__(data, starts, np.minimum(ends, starts + self.size))


_SHAPES = SpanHasher(_byte_marks())
_BEGINNINGS = [BeginningHasher(4), BeginningHasher(6)]
_NOT_LETTERS = np.array([byte < 128 and not chr(byte).isalpha() for byte in range(256)])


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of each row: their numbers, values and the row bounds.

    A feature is a run of letters without regard to case, the beginning of such a run, the pattern
    of letters and signs of a word, or the repetition of the word before. Words and beginnings
    count by presence, so one abusive word weighs as much in a long text as in a short
    one. Patterns and repetitions count by their share of the text, which is smoothed for
    texts of a few words.
    """
    words, word_bounds = word_hashes(data, offsets, _NOT_LETTERS)
    beginnings = [word_hashes(data, offsets, _NOT_LETTERS, hasher)[0] for hasher in _BEGINNINGS]
    shapes, bounds = word_hashes(data, offsets, SPACES, _SHAPES)
    numbers, values, sizes = [], [], []
    for row, (first, last) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        begin, end = word_bounds[row:row + 2]
        own = words[begin:end]
        present = np.unique(np.concatenate([own, *(some[begin:end] for some in beginnings)]))
        present = np.unique(present % np.uint64(FEATURES - 1)).astype(np.int64) + 1
        kinds, times = np.unique(mix(shapes[first:last]) % np.uint64(FEATURES - 1), return_counts=True)
        repeats = np.count_nonzero(own[1:] == own[:-1])
        numbers += [present, kinds.astype(np.int64) + 1, [0]]
        values += [np.full(len(present), 0.25), 4 * times / (last - first + SHORT), [4 * repeats / (len(own) + SHORT)]]
        sizes.append(len(present) + len(kinds) + 1)
    return (np.concatenate([np.zeros(0, np.int64), *numbers]), np.concatenate([np.zeros(0), *values]),
            np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))


def _steepest(numbers: np.ndarray, values: np.ndarray, rows: np.ndarray, curvature: np.ndarray) -> float:
    """Largest curvature of the loss in any direction of the weights, by power iteration, with a margin."""
    direction, size = np.bincount(numbers, minlength=FEATURES).astype(float), 0.0
    for _ in range(20):
        direction /= max(np.linalg.norm(direction), 1e-12)
        positions = np.bincount(rows, weights=direction[numbers] * values, minlength=len(curvature))
        direction = np.bincount(numbers, weights=(curvature * positions)[rows] * values, minlength=FEATURES)
        size = np.linalg.norm(direction)
    return 1.05 * size


def _fit(numbers: np.ndarray, values: np.ndarray, bounds: np.ndarray, grades: np.ndarray,
         passes: int = 600, sparsity: float = 5e-4) -> OrdinalModel:
    """Maximum likelihood of the grades with few non-zero weights, by accelerated proximal gradient steps.

    Rare grades weigh more. Features of fewer than ``LEAST_TEXTS`` texts keep weight zero:
    they would only name single texts. Features of many texts take smaller steps.
    """
    texts = np.bincount(numbers, minlength=FEATURES)
    scale = (texts >= LEAST_TEXTS) / np.sqrt(texts / len(grades) + 0.01)
    rows, at = np.repeat(np.arange(len(grades)), np.diff(bounds)), np.arange(len(grades))
    known = scale[numbers] > 0
    numbers, rows = numbers[known], rows[known]
    values = values[known] * scale[numbers]
    share = np.bincount(grades, minlength=GRADES) / len(grades)
    balance = (1 / np.maximum(share, 1e-3) ** BALANCE)[grades]
    balance /= balance.sum()
    start = np.clip(np.array([(grades >= g).mean() for g in range(1, GRADES)]), 0.01, 0.99)
    thresholds = np.log((1 - start) / start)
    step = 1 / (0.5 + _steepest(numbers, values, rows, balance * np.where((grades > 0) & (grades < GRADES - 1), 0.5, 0.25)))
    weights = ahead = np.zeros(FEATURES)
    ahead_thresholds, speed, none = thresholds, 1.0, np.zeros((len(grades), 1))
    for _ in range(passes):
        positions = np.bincount(rows, weights=ahead[numbers] * values, minlength=len(grades))
        tail = OrdinalModel(ahead, ahead_thresholds).tails(positions)
        edge, slope = np.hstack([none + 1, tail, none]), np.hstack([none, tail * (1 - tail), none])
        weight = balance / np.maximum(edge[at, grades] - edge[at, grades + 1], 1e-9)
        push = weight * (slope[at, grades] - slope[at, grades + 1])
        moved = ahead + step * np.bincount(numbers, weights=push[rows] * values, minlength=FEATURES)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        back = [np.sum((weight * slope[:, g])[grades == g - 1]) - np.sum((weight * slope[:, g])[grades == g])
                for g in range(1, GRADES)]
        moved_thresholds = np.maximum.accumulate(ahead_thresholds + step * np.array(back) + np.arange(GRADES - 1) * 1e-6)
        faster = (1 + np.sqrt(1 + 4 * speed ** 2)) / 2
        ahead = moved + (speed - 1) / faster * (moved - weights)
        ahead_thresholds = np.maximum.accumulate(moved_thresholds + (speed - 1) / faster * (moved_thresholds - thresholds))
        weights, thresholds, speed = moved, moved_thresholds, faster
    return OrdinalModel((weights * scale).astype(np.float32), thresholds)


def grade_of(quality: Column, toxic: Column) -> Column:
    """0 for unreadable text, 1 for readable but abusive text, 2 for good text; null without a rating."""
    return F.when(quality == 0, 0).when((quality == 1) & (toxic == 1), 1).when(quality == 1, 2)


def train(rated: DataFrame, texts: int = TRAINING_TEXTS) -> OrdinalModel | None:
    """Learn from the columns ``text`` and ``grade`` (0 to 2); None if no row has both.

    About ``texts`` rated texts, used whole, bound the sample. They are chosen by a hash of
    ``doc_id``, so that copies of a text are chosen one by one; without ids, by one of the text. Spark turns them into features; the driver gets those, not the texts.
    """
    key = "doc_id" if "doc_id" in rated.columns else "text"
    rated = rated.where(F.col("text").isNotNull() & F.col("grade").isNotNull()).select("text", "grade", F.col(key).alias("key"))
    share = min(1.0, texts / max(1, rated.count()))
    rated = rated.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(np.ceil(share * 1_000_000))).select("text", "grade")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for first, last in row_blocks(offsets):
                numbers, values, bounds = features(data, offsets[first:last + 1])
                yield pa.RecordBatch.from_pydict({
                    "grade": batch.column("grade").slice(first, last - first).cast(pa.int32()),
                    "numbers": pa.ListArray.from_arrays(bounds.astype(np.int32), numbers.astype(np.int32)),
                    "vals": pa.ListArray.from_arrays(bounds.astype(np.int32), values.astype(np.float32))})

    table = rated.mapInArrow(extract, "grade int, numbers array<int>, vals array<float>").toArrow()
    if not len(table):
        return None
    table = table.combine_chunks()
    numbers = table["numbers"].combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(numbers.value_lengths().to_numpy())])
    return _fit(numbers.flatten().to_numpy().astype(np.int64),
                table["vals"].combine_chunks().flatten().to_numpy().astype(float), bounds, table["grade"].to_numpy())


def classify(documents: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """Add ``expected_grade``, ``chance_good`` and ``keep`` to documents with a ``text`` column.

    ``keep`` holds when the best grade is at least as likely as not. A null text, or one
    without words, has grade 0 and is not kept. Without a model every text with words is
    kept and has no grade. Columns of the same names are replaced.
    """
    documents = documents.drop("expected_grade", "chance_good", "keep")
    shared = shared_value(documents.sparkSession, model)
    names = documents.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, offsets = utf8(batch.column(names.index("text")))
            rows = len(offsets) - 1
            expected, good, worded = np.full(rows, np.nan), np.full(rows, np.nan), np.zeros(rows, bool)
            for first, last in row_blocks(offsets):
                numbers, values, bounds = features(data, offsets[first:last + 1])
                worded[first:last] = np.diff(bounds) > 1
                if model is not None:
                    position = np.add.reduceat(model.weights[numbers] * values, bounds[:-1])
                    tails = model.tails(position) * worded[first:last, None]
                    expected[first:last], good[first:last] = tails.sum(1), tails[:, -1]
            keep = worded & ~(good < MINIMUM_CHANCE)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(expected, from_pandas=True), pa.array(good, from_pandas=True), pa.array(keep)],
                [*names, "expected_grade", "chance_good", "keep"])

    kinds = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in documents.schema.fields)
    return documents.mapInArrow(score, f"{kinds}, expected_grade double, chance_good double, keep boolean")


def rated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that have a rating, with their grade."""
    labels = spark.read.parquet(table_path(base, "labels"))
    documents = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text")
    grades = labels.select("doc_id", grade_of(F.col("quality"), F.col("toxic")).alias("grade"))
    return documents.join(grades.where(F.col("grade").isNotNull()), "doc_id")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Expected grade, chance of the best grade and the decision for every document."""
    documents = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text")
    return classify(documents, train(rated_documents(spark, base))).drop("text")
