"""Scoring of texts by masked pseudo-likelihood.

Every word is hidden in turn and predicted from three words on each side. The logarithms
of these probabilities, added up, score a text: natural text scores high, shuffled or
broken text low. A word's probability is its share of the corpus times what a small network
makes of its neighbours, scaled so that all words add up to one. The network, trained in
numpy on every text, gives each word a vector as neighbour and one as the hidden word: the
sum of two rows of a fixed table, which hardly any two words have in common. The counts of
all words stay a table: tasks hold those of frequent words, and the others are joined to
the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_economics.llm.broadcasts import shared_value
from cohort_economics.llm.text import row_blocks, utf8, word_hashes
from cohort_economics.session import materialize
from cohort_economics.sources.tables import table_path

WORDS = 1 << 16
ROWS = 1 << 15
WIDTH = 24
SIDE = 3
ROUNDS = 4
TASK_WORDS = 4_000_000
SUMS = 64
_PLACES = 2 * ROWS
_EDGE = np.uint64(0)


@dataclass(frozen=True)
class WordModel:
    """Frequent words as sorted hashes, the logarithms of their shares, and the network.

    ``rest`` is the logarithm of how many words the corpus has. ``scale`` holds words that
    stand for the whole corpus, and ``shares`` how much of it each stands for.
    """

    words: np.ndarray
    known: np.ndarray
    rest: float
    scale: np.ndarray
    shares: np.ndarray
    weights: np.ndarray | None = None

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logarithm of each word's share, but for the count of a rare word, and whether it is rare."""
        if not len(self.words):
            return np.full(len(words), -self.rest), np.ones(len(words), bool)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[place] == words
        return np.where(known, self.known[place], -self.rest), ~known

    def gains(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """By how much the neighbours raise the logarithm of each word's probability."""
        line, places = _line_up(words, bounds)
        out = np.zeros(len(line) - 2 * SIDE, np.float32)
        scale = _vectors(self.weights, self.scale, ROWS)
        for first in range(0, len(out), 4096):
            part = line[first:first + 4096 + 2 * SIDE]
            _, hidden = _hidden(self.weights, part)
            own = np.einsum("ij,ij->i", hidden, _vectors(self.weights, part[SIDE:-SIDE], ROWS))
            out[first:first + 4096] = own - np.log(np.exp(hidden @ scale.T) @ self.shares)
        return out[places - SIDE]


@dataclass(frozen=True)
class Likelihood:
    """What is sent to every task, and the table of how often each word occurs."""

    words: WordModel
    counts: DataFrame


def _line_up(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts in one line, with edges around each text, and where each word stands."""
    places = np.arange(len(words)) + SIDE * np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
    line = np.full(len(words) + SIDE * max(2, len(bounds)), _EDGE)
    line[places] = words
    return line, places


def _rows(words: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    last = np.uint64(ROWS - 1)
    return (words & last).astype(np.int64) + start, (words >> np.uint64(32) & last).astype(np.int64) + start


def _vectors(weights: np.ndarray, words: np.ndarray, start: int = 0) -> np.ndarray:
    first, second = _rows(words, start)
    return weights[first] + weights[second]


def _hidden(weights: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of all words, and the hidden layer for each word with neighbours on both sides."""
    vectors, size = _vectors(weights, line), len(line) - 2 * SIDE
    total = np.zeros((size, WIDTH), np.float32)
    for k in _NEIGHBOURS:
        total += vectors[k:k + size] * weights[_PLACES + k]
    return vectors, np.tanh(total)


_NEIGHBOURS = [k for k in range(2 * SIDE + 1) if k != SIDE]


def _count(documents: DataFrame, numbers, name: str) -> DataFrame:
    """How often each number that ``numbers`` makes of a block of texts occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for first, last in row_blocks(offsets, 8 << 20):
                new, n = np.unique(numbers(*word_hashes(data, offsets[first:last + 1])), return_counts=True)
                kept, where = np.unique(np.concatenate([kept, new]), return_inverse=True)
                times = np.bincount(where, weights=np.concatenate([times, n]), minlength=len(kept)).astype(np.int64)
        for first in range(0, len(kept), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(kept[first:first + 50_000]), pa.array(times[first:first + 50_000])],
                                             [name, "n"])

    return documents.select("text").mapInArrow(count, f"{name} long, n long").groupBy(name).agg(F.sum("n").alias("n"))


def _vocabulary(documents: DataFrame, top: int = 128, drawn: int = 256) -> Likelihood:
    """Shares of words from the counts of every word of the corpus.

    The ``top`` words stand for themselves when probabilities are scaled; of the others,
    ``drawn`` are taken by chance in proportion to their counts, or all if there are no more.
    """
    counts = materialize(documents.sparkSession, _count(documents, lambda words, _: words.view(np.int64), "word"),
                         "word_counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    # Only so many words can have this share of all words, however many tasks look for them.
    known = (counts.where(F.col("n") * (4 * WORDS) >= total).orderBy(F.desc("n"), "word")
             .limit(WORDS).toArrow())
    n, words = known["n"].to_numpy().astype(float), known["word"].to_numpy()
    chance = (F.xxhash64("word").bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    others = (counts.where(~F.col("word").isin(words[:top].tolist())).orderBy(-F.log(chance) / F.col("n"))
              .limit(drawn).toArrow())
    times = others["n"].to_numpy().astype(float)
    if len(times) == drawn:
        times = np.full(drawn, (total - n[:top].sum()) / drawn)
    scale, shares = np.concatenate([words[:top], others["word"].to_numpy()]), np.concatenate([n[:top], times])
    order, rest = np.argsort(words.view(np.uint64)), float(np.log(max(1, total)))
    return Likelihood(WordModel(words.view(np.uint64)[order], np.log(n[order]) - rest, rest, scale.view(np.uint64),
                                (shares / max(1, total)).astype(np.float32)), counts)


def _step(weights: np.ndarray, speed: np.ndarray, line: np.ndarray, dice: np.random.Generator,
          others: int = 128, rate: float = 0.1) -> None:
    """Teach the network to tell each word of a line from words drawn from the same line (Adagrad)."""
    size, middle = len(line) - 2 * SIDE, line[SIDE:-SIDE]
    inside = middle != _EDGE
    if not inside.any():
        return
    drawn = dice.choice(middle[inside], others)
    vectors, hidden = _hidden(weights, line)
    own, other = _vectors(weights, middle, ROWS), _vectors(weights, drawn, ROWS)
    right, wrong = np.exp(np.einsum("ij,ij->i", hidden, own)), np.exp(hidden @ other.T)
    share = inside / (right + wrong.sum(1))
    wrong *= share[:, None]
    right = (right * share - inside)[:, None]
    back = (wrong @ other + right * own) * (1 - hidden ** 2)
    slope, places = np.zeros_like(vectors), np.zeros((2 * SIDE + 1, WIDTH), np.float32)
    for k in _NEIGHBOURS:
        slope[k:k + size] += back * weights[_PLACES + k]
        places[k] = np.einsum("ij,ij->j", back, vectors[k:k + size])
    own, other = right * hidden, wrong.T @ hidden
    rows = np.concatenate([*_rows(line, 0), *_rows(middle, ROWS), *_rows(drawn, ROWS), _PLACES + np.arange(2 * SIDE + 1)])
    slopes = np.concatenate([slope, slope, own, own, other, other, places])
    order = np.argsort(rows)
    rows = rows[order]
    starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    rows, slopes = rows[starts], np.add.reduceat(slopes[order], starts)
    speed[rows] += np.einsum("ij,ij->i", slopes, slopes) / WIDTH
    weights[rows] -= np.float32(rate) * slopes / np.sqrt(speed[rows] + np.float32(1e-6))[:, None]


def _train(documents: DataFrame, total: int) -> np.ndarray:
    """Train the network on all texts, a part of them in each round.

    In a round every task learns from its own texts, about ``TASK_WORDS`` words or less. Then
    each row of the weights moves by the mean of the tasks' moves, weighted by how much each
    task learned about it. The moves are added up in two steps, since larger corpora take more
    tasks. Small corpora are read several times.
    """
    spark = documents.sparkSession
    dice = np.random.default_rng(11)
    weights = dice.normal(0, 0.15, (_PLACES + 2 * SIDE + 1, WIDTH)).astype(np.float32)
    weights[ROWS:_PLACES], weights[_PLACES:] = 0, 1
    speed = np.full(len(weights), 0.1, np.float32)
    repeats, block = int(np.clip(2_000_000 // max(1, total), 1, 8)), 2048
    numbered = documents.select("text", F.monotonically_increasing_id().alias("row"))

    for turn in range(ROUNDS):
        shared = shared_value(spark, (weights, speed))

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            before, slow = shared.value
            weights, speed, dice = before.copy(), slow.copy(), np.random.default_rng(12)
            for batch in batches:
                data, offsets = utf8(batch.column("text"))
                for first, last in row_blocks(offsets):
                    line, _ = _line_up(*word_hashes(data, offsets[first:last + 1]))
                    for _ in range(repeats):
                        for begin in range(0, len(line) - 2 * SIDE, 1024):
                            _step(weights, speed, line[begin:begin + 1024 + 2 * SIDE], dice)
            learned, moved = speed - slow, (weights - before).astype(np.float16)
            for first in range(0, len(weights) if learned.any() else 0, block):
                yield pa.RecordBatch.from_pydict({
                    "first": [first], "part": [TaskContext.get().partitionId() % SUMS], "tasks": [1],
                    "learned": [learned[first:first + block].tobytes()], "moved": [moved[first:first + block].tobytes()]})

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = {}
            for batch in batches:
                for row in batch.to_pylist():
                    learned = np.frombuffer(row["learned"], np.float32)
                    moved = np.frombuffer(row["moved"], np.float16).reshape(-1, WIDTH) * learned[:, None]
                    old = sums.get((row["first"], row["part"]), (0, 0, 0))
                    sums[row["first"], row["part"]] = old[0] + learned, old[1] + moved, old[2] + row["tasks"]
            for (first, part), (learned, moved, tasks) in sums.items():
                moved = moved / np.maximum(learned, np.float32(1e-12))[:, None]
                yield pa.RecordBatch.from_pydict({"first": [first], "part": [part], "tasks": [tasks], "learned": [learned.tobytes()],
                                                  "moved": [moved.astype(np.float16).tobytes()]})

        kinds = "first long, part long, tasks long, learned binary, moved binary"
        parts = (numbered.where(F.col("row") % ROUNDS == turn).select("text")
                 .coalesce(max(spark.sparkContext.defaultParallelism, -(-total // (ROUNDS * TASK_WORDS)))).mapInArrow(learn, kinds))
        sums = parts.repartition("first", "part").mapInArrow(add, kinds).withColumn("part", F.lit(0).cast("long"))
        for row in sums.repartition("first").mapInArrow(add, kinds).toArrow().to_pylist():
            rows = slice(row["first"], row["first"] + block)
            speed[rows] += np.frombuffer(row["learned"], np.float32) / np.float32(row["tasks"])
            weights[rows] += np.frombuffer(row["moved"], np.float16).reshape(-1, WIDTH)
    return weights


def fit(documents: DataFrame) -> Likelihood:
    """Learn from every word of the ``text`` column; the driver gets the network and the counts of frequent words."""
    found = _vocabulary(documents)
    return replace(found, words=replace(found.words, weights=_train(documents, round(np.exp(found.words.rest)))))


def score(documents: DataFrame, model: Likelihood, keep_text: bool = True) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` and ``mean_log_probability`` to documents with a ``text`` column.

    Logarithms are natural. A null text, or one without words, has no tokens, likelihood 0
    and a null mean. A word that the corpus lacks counts as half an occurrence. Columns of
    the same names are replaced.
    """
    documents = documents.drop("n_tokens", "log_likelihood", "mean_log_probability")
    shared = shared_value(documents.sparkSession, model.words)
    names = documents.columns
    kept = [name for name in names if keep_text or name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, offsets = utf8(batch.column(names.index("text")))
            tokens, total = np.zeros(len(offsets) - 1, np.int64), np.zeros(len(offsets) - 1)
            joined, ends = [np.zeros(0, np.int64)], np.zeros(len(offsets), np.int64)
            for first, last in row_blocks(offsets):
                words, bounds = word_hashes(data, offsets[first:last + 1])
                share, rare = model.look_up(words)
                sums = np.concatenate([[0], np.cumsum(share + model.gains(words, bounds))])
                tokens[first:last], total[first:last] = np.diff(bounds), np.diff(sums[bounds])
                joined.append(words[rare].view(np.int64))
                ends[first + 1:last + 1] = ends[first] + np.concatenate([[0], np.cumsum(rare)])[bounds[1:]]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(names.index(name)) for name in kept), pa.array(tokens), pa.array(total),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(joined)))],
                [*kept, "n_tokens", "log_likelihood", "_rare"])

    kinds = "".join(f"`{name.replace('`', '``')}` {documents.schema[name].dataType.simpleString()}, " for name in kept)
    # Stored, so that each text has one number however often its rows are read.
    found = materialize(documents.sparkSession, documents.mapInArrow(
        run, f"{kinds}n_tokens long, log_likelihood double, _rare array<long>").withColumn(
        "_text", F.monotonically_increasing_id()), "scored_texts")
    own = (found.select("_text", F.explode("_rare").alias("word")).join(model.counts, "word", "left")
           .groupBy("_text").agg(F.sum(F.log(F.coalesce("n", F.lit(0.5)))).alias("_own")))
    total = F.col("log_likelihood") + F.coalesce("_own", F.lit(0.0))
    return found.join(own, "_text", "left").select(
        *(F.col(f"`{name.replace('`', '``')}`") for name in kept), "n_tokens", total.alias("log_likelihood"),
        F.when(F.col("n_tokens") > 0, total / F.col("n_tokens")).alias("mean_log_probability"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of the whole corpus."""
    documents = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text")
    return score(documents, fit(documents), keep_text=False)
