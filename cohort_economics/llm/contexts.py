"""Variable-order byte context models with frozen statistics.

A model knows, for each class of texts (a language, accepted or rejected URLs), how
often each byte followed each context of up to four bytes. Spark counts the runs of five
bytes; the driver only gets runs seen more than once and turns them into one table of code
lengths. From large inputs it only gets the counts after frequent contexts, whose number is
bounded. Scoring a text is then one table row per byte.

Bytes are folded to 64 symbols: A-Z count as a-z, the 62 most frequent bytes of the
training texts have their own symbol, and all others share one. Symbol 0 marks the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohort_economics.llm.text import lower_case, row_blocks, utf8
from cohort_economics.session import materialize

ORDER = 4
SYMBOLS = 64
_BITS = 6
_OTHER = SYMBOLS - 1


@dataclass(frozen=True)
class ContextModel:
    """Code lengths in bits of every symbol after every known context, per class."""

    classes: tuple
    symbols: np.ndarray      # byte -> symbol
    short: np.ndarray        # last three symbols -> context
    longer: np.ndarray       # context and the symbol before it -> context
    bits: np.ndarray         # context and symbol -> bits, one column per class

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each class's model needs for each row, as rows x classes."""
        out = np.zeros((len(offsets) - 1, len(self.classes)))
        for first, last in row_blocks(offsets):
            bounds = offsets[first:last + 1]
            for begin in range(int(bounds[0]), int(bounds[-1]), 1 << 20):
                end = min(begin + (1 << 20), int(bounds[-1]))
                context = _context_codes(self.symbols, data, bounds, begin, end)
                node = self.longer[self.short[context[1]] * SYMBOLS + context[2]]
                bits = self.bits[node * SYMBOLS + context[0]]
                inner = np.clip(bounds, begin, end) - begin
                filled = np.flatnonzero(np.diff(inner))
                out[first + filled] += np.add.reduceat(bits, inner[filled], axis=0)
        return out


def _context_codes(symbols: np.ndarray, data: np.ndarray, bounds: np.ndarray,
                   begin: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per byte: its symbol, the three symbols before it as one number, and the fourth before it."""
    ahead = min(ORDER, begin - int(bounds[0]))
    text = np.zeros(ORDER + end - begin, np.int32)
    text[ORDER - ahead:] = symbols[data[begin - ahead:end]]
    size = end - begin
    before = [text[ORDER - k:ORDER - k + size] for k in range(ORDER + 1)]
    starts = bounds[(bounds > bounds[0]) & (bounds > begin - ORDER) & (bounds < end)] - begin
    if len(starts):
        before = [before[0], *(column.copy() for column in before[1:])]
        for k in range(1, ORDER + 1):
            for shift in range(k):
                at = starts + shift
                before[k][at[(at >= 0) & (at < size)]] = 0
    return before[0], before[1] | before[2] << _BITS | before[3] << 2 * _BITS, before[4]


def _symbol_table(frequencies: np.ndarray) -> np.ndarray:
    lower = lower_case()
    folded = np.bincount(lower, weights=frequencies, minlength=256)
    table = np.full(256, _OTHER, np.int32)
    known = [b for b in np.argsort(-folded, kind="stable")[:_OTHER - 1] if folded[b]]
    table[known] = np.arange(1, len(known) + 1)
    return table[lower]


def _frequent(counts: DataFrame, least: int, most: int) -> DataFrame:
    """Counts of every symbol after each frequent context of each length (``order``), from those of whole runs.

    A context is frequent if it occurs ``least`` times and makes up one in ``most`` of all
    places of some class. So each length has at most ``most`` contexts a class.
    """
    counts = materialize(counts.sparkSession, counts, "context_counts")
    totals = {row["class"]: row["n"] for row in counts.groupBy("class").agg(F.sum("n").alias("n")).collect()}
    shorter = F.array(*(F.col("run").bitwiseAND((1 << (order + 1) * _BITS) - 1) for order in range(ORDER + 1)))
    after = (counts.select("class", "n", F.posexplode(shorter).alias("order", "run"))
             .groupBy("class", "order", "run").agg(F.sum("n").alias("n")))
    context = Window.partitionBy("order", F.shiftright("run", _BITS))
    frequent = F.lit(False)
    for name, total in totals.items():
        frequent |= F.sum(F.when(F.col("class") == name, F.col("n")).otherwise(0)).over(context) * most >= total
    often = (F.col("order") == 0) | (frequent & (F.sum("n").over(context) >= least))
    return after.withColumn("often", often).where("often").drop("often")


def fit(texts: DataFrame, escape: str = "c", least: int = 8, most: int | None = None) -> ContextModel:
    """Fit a model on the columns ``text`` and ``class`` (rows with a null are left out).

    ``escape`` "c" gives each context the escape probability of prediction by partial
    matching (method C, with exclusion); "interpolated" mixes each context with the next
    shorter one (Witten-Bell). Contexts seen fewer than ``least`` times are not kept. With
    ``most``, neither are those that make up less than one in ``most`` of each class, which
    bounds the model however many texts it learns from.
    """
    texts = texts.where(F.col("text").isNotNull() & F.col("class").isNotNull()).select("text", "class")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            total += np.bincount(data[offsets[0]:offsets[-1]], minlength=256)
        yield pa.RecordBatch.from_pydict({"byte": np.arange(256), "n": total})

    seen = np.zeros(256)
    for row in texts.mapInArrow(frequencies, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        seen[row["byte"]] = row["n"]
    symbols = _symbol_table(seen)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            labels = batch.column("class").dictionary_encode()
            codes = labels.indices.to_numpy(zero_copy_only=False)
            for first, last in row_blocks(offsets, 2 << 20):
                bounds = offsets[first:last + 1]
                symbol, three, fourth = _context_codes(symbols, data, bounds, int(bounds[0]), int(bounds[-1]))
                run = symbol | three.astype(np.int64) << _BITS | fourth.astype(np.int64) << 4 * _BITS
                run |= np.repeat(codes[first:last].astype(np.int64), np.diff(bounds)) << 5 * _BITS
                run, n = np.unique(run, return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "class": labels.dictionary.take(pa.array(run >> 5 * _BITS)),
                    "run": run & ((1 << 5 * _BITS) - 1), "n": n})

    kind = texts.schema["class"].dataType.simpleString()
    counts = (texts.mapInArrow(runs, f"class {kind}, run long, n long").groupBy("class", "run")
              .agg(F.sum("n").alias("n")).where(F.col("n") >= 2))
    counts = (_frequent(counts, least, most) if most else counts).toArrow().combine_chunks()
    labels = counts["class"].combine_chunks().dictionary_encode()
    names = labels.dictionary.to_pylist()
    classes = tuple(sorted(names))
    owner = np.array([classes.index(c) for c in names], np.int64)[labels.indices.to_numpy()]
    found = owner, counts["run"].to_numpy(), counts["n"].to_numpy()
    if not most:
        return _model(classes, symbols, [found] * (ORDER + 1), escape, least)
    orders = counts["order"].to_numpy()
    return _model(classes, symbols, [tuple(column[orders == order] for column in found) for order in range(ORDER + 1)],
                  escape, least)


def _smoothed(count: np.ndarray, parent: np.ndarray, escape: str) -> np.ndarray:
    """Probabilities after contexts from their own counts and those of the next shorter contexts."""
    total, kinds = count.sum(1, keepdims=True), (count > 0).sum(1, keepdims=True)
    if escape != "c":
        return np.where(total > 0, (count + kinds * parent) / np.maximum(total + kinds, 1), parent)
    rest = np.where(count > 0, 0, parent)
    left = rest.sum(1, keepdims=True)
    leave = np.where(total > 0, np.where(left > 0, kinds / np.maximum(total + kinds, 1), 0), 1)
    return (1 - leave) * count / np.maximum(total, 1) + leave * rest / np.where(left > 0, left, 1)


def _model(classes: tuple, symbols: np.ndarray, runs: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
           escape: str, least: int) -> ContextModel:
    """Build the context tree, shortest contexts first, from the class, symbols and count of runs for each length."""
    width = max(1, len(classes))
    levels, known = [np.zeros(1, np.int64)], None
    for order in range(1, ORDER + 1):
        _, run, n = runs[order]
        context = (run >> _BITS) & ((1 << order * _BITS) - 1)
        found, back = np.unique(context, return_inverse=True)
        often = np.bincount(back, weights=n, minlength=len(found)) >= least
        if order > 1:
            often &= np.isin(found & ((1 << (order - 1) * _BITS) - 1), known)
        known = found[often]
        levels.append(known)
    starts = np.cumsum([0, *map(len, levels)])
    probability = np.zeros((starts[-1], SYMBOLS, width), np.float32)
    for order, contexts in enumerate(levels):
        owner, run, n = runs[order]
        context = (run >> _BITS) & ((1 << order * _BITS) - 1)
        by_context = np.argsort(context, kind="stable")
        context = context[by_context]
        for first in range(0, len(contexts), 2048):
            part = contexts[first:first + 2048]
            own = slice(np.searchsorted(context, part[0]), np.searchsorted(context, part[-1], "right"))
            place = np.minimum(np.searchsorted(part, context[own]), len(part) - 1)
            here = part[place] == context[own]
            rows, place = by_context[own][here], place[here]
            count = np.bincount((place * SYMBOLS + (run[rows] & (SYMBOLS - 1))) * width + owner[rows],
                                weights=n[rows], minlength=len(part) * SYMBOLS * width).reshape(-1, SYMBOLS, width)
            if order:
                shorter = np.searchsorted(levels[order - 1], part & ((1 << (order - 1) * _BITS) - 1))
                parent = probability[starts[order - 1] + shorter]
            else:
                parent = np.full((1, SYMBOLS, width), 1 / SYMBOLS)
            probability[starts[order] + first:starts[order] + first + len(part)] = _smoothed(count, parent, escape)
    nodes = np.arange(SYMBOLS ** 3)
    short = np.zeros(SYMBOLS ** 3, np.int32)
    for order in (1, 2, 3):
        if len(levels[order]):
            tail = nodes & ((1 << order * _BITS) - 1)
            place = np.minimum(np.searchsorted(levels[order], tail), len(levels[order]) - 1)
            short = np.where(levels[order][place] == tail, starts[order] + place, short)
    longer = np.repeat(np.arange(starts[-1], dtype=np.int32), SYMBOLS)
    parents = starts[3] + np.searchsorted(levels[3], levels[4] & ((1 << 3 * _BITS) - 1))
    longer[parents * SYMBOLS + (levels[4] >> 3 * _BITS)] = starts[4] + np.arange(len(levels[4]))
    np.maximum(probability, 1e-12, out=probability)
    bits = -np.log2(probability).reshape(-1, width)
    return ContextModel(classes, symbols, short.astype(np.int32), longer, bits)
