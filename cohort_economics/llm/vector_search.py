"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector is quantised on its own, so a few centroids per half span a fine grid
of cells. A query walks the centroid pairs from the nearest outwards with a heap until it
has seen enough vectors, and the vectors of those cells are ranked by their exact score.

Vectors are stored by region: all cells with the same centroid of the first half, in parts
of bounded size. A query is sent only to the regions that it visits, and joins their parts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohort_economics.llm.broadcasts import shared_value
from cohort_economics.session import materialize
from cohort_economics.sources.tables import table_path

LEAST_CENTROIDS, MOST_CENTROIDS = 16, 64
CELL_VECTORS = 200
PART_VECTORS = 1 << 17
BLOCK_VECTORS = 8192
TRAINING_VECTORS = 20_000
TRIAL_QUERIES = 256
RECALL = 0.97
QUERY_BLOCK = 512
_INDEX = "region int, part int, ids binary, vectors binary, cells binary"
_QUERIES = "region int, query_ids binary, query_vectors binary, visits binary"


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves, and after fitting the vectors per cell and how many a query has to see."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray
    enough: float

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        return _nearest(vectors[:, :half], self.first) * len(self.second) + _nearest(vectors[:, half:], self.second)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Cells in order of the summed distance of both halves; for inner products that is the negative score."""
        half = self.first.shape[1]
        one, two = -self.first @ query[:half], -self.second @ query[half:]
        rows, columns = np.argsort(one, kind="stable"), np.argsort(two, kind="stable")
        queue, known = [(one[rows[0]] + two[columns[0]], 0, 0)], {(0, 0)}
        while queue:
            _, i, j = heapq.heappop(queue)
            yield int(rows[i] * len(two) + columns[j])
            for pair in ((i + 1, j), (i, j + 1)):
                if pair[0] < len(one) and pair[1] < len(two) and pair not in known:
                    known.add(pair)
                    heapq.heappush(queue, (one[rows[pair[0]]] + two[columns[pair[1]]], *pair))

    def visits(self, queries: np.ndarray) -> np.ndarray:
        """Which cells each query looks into."""
        out = np.zeros((len(queries), len(self.first) * len(self.second)), bool)
        for row, query in zip(out, queries, strict=True):
            seen = 0
            for cell in self.walk(query):
                row[cell] = True
                seen += self.sizes[cell]
                if seen >= self.enough:
                    break
        return out


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(1) - 2 * points @ centroids.T).argmin(1)


def _centroids(points: np.ndarray, count: int, dice: np.random.Generator) -> np.ndarray:
    """k-means from random points; an empty centroid moves to a random point."""
    centroids = points[dice.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(12):
        owner = _nearest(points, centroids)
        sizes = np.bincount(owner, minlength=len(centroids))
        sums = np.stack([np.bincount(owner, weights=column, minlength=len(centroids)) for column in points.T], 1)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None],
                             points[dice.integers(len(points), size=len(centroids))])
    return centroids


def _usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _found(index: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The best ``count`` vectors of each index block for each query that visits its region, with exact scores.

    Only cells that a query visits are compared.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids, cells = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["cells"], np.int32)
                vectors = np.frombuffer(block["vectors"]).reshape(len(ids), -1)
                query_ids = np.frombuffer(block["query_ids"], np.int64)
                wanted = np.frombuffer(block["query_vectors"]).reshape(len(query_ids), -1)
                visits = np.frombuffer(block["visits"], bool).reshape(len(query_ids), -1)
                scores = np.full((len(query_ids), len(ids)), -np.inf)
                for cell in np.unique(cells):
                    here, asking = np.flatnonzero(cells == cell), np.flatnonzero(visits[:, cell])
                    scores[np.ix_(asking, here)] = wanted[asking] @ vectors[here].T
                scores[query_ids[:, None] == ids[None, :]] = -np.inf
                last = max(0, scores.shape[1] - count)
                least = np.partition(scores, last, axis=1)[:, last] - 1e-9
                rows = []
                for q, limit in enumerate(least):
                    near = np.flatnonzero((scores[q] >= limit) & (scores[q] > -np.inf))
                    exact = (vectors[near] * wanted[q]).sum(1)
                    best = np.lexsort((ids[near], -exact))[:count]
                    near = near[best]
                    rows.append((np.full(len(near), query_ids[q]), ids[near], exact[best],
                                 block["region"] * visits.shape[1] + cells[near]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c), t) for c, t in zip(
                        zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.int32()), strict=True)],
                    ["query_id", "vec_id", "score", "cell"])

    parts = index.groupBy("region").agg(F.collect_set("part").alias("parts"))
    asked = queries.join(parts, "region").select("*", F.explode("parts").alias("part")).drop("parts")
    return asked.join(index, ["region", "part"]).select(
        "region", "ids", "vectors", "cells", "query_ids", "query_vectors", "visits").mapInArrow(
            search, "query_id long, vec_id long, score double, cell int")


def _packed_queries(queries: DataFrame, index: MultiIndex) -> DataFrame:
    """Blocks of queries, each with those that visit one region and the cells they visit there."""
    shared = shared_value(queries.sparkSession, index)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, QUERY_BLOCK):
                part = batch.slice(first, QUERY_BLOCK)
                ids, vectors = part.column("vec_id").to_numpy(), _matrix(part.column("embedding"))
                visits = shared.value.visits(vectors).reshape(len(ids), len(shared.value.first), -1)
                for region in np.flatnonzero(visits.any((0, 2))):
                    asking = visits[:, region].any(1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([region], pa.int32()), *(pa.array([a[asking].tobytes()], pa.binary())
                                                           for a in (ids, vectors, visits[:, region]))],
                        ["region", "query_ids", "query_vectors", "visits"])

    return queries.select("vec_id", "embedding").mapInArrow(pack, _QUERIES)


def _stored_index(placed: DataFrame, regions: np.ndarray, width: int) -> DataFrame:
    """Vectors with their cells, packed by region in parts of about ``PART_VECTORS``.

    ``regions`` has the number of vectors per region, and ``width`` is the number of cells in one.
    """
    parts = F.array(*(F.lit(int(n)) for n in np.ceil(np.maximum(regions, 1) / PART_VECTORS)))
    region = F.floor(F.col("cell") / width).cast("int")
    dealt = placed.withColumn("region", region).withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.element_at(parts, F.col("region") + 1)).cast("int"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(kept).combine_chunks()
            column = {name: table[name].combine_chunks() for name in table.column_names}
            return pa.RecordBatch.from_arrays(
                [column["region"][:1], column["part"][:1], pa.array([column["vec_id"].to_numpy().tobytes()], pa.binary()),
                 pa.array([_matrix(column["embedding"]).tobytes()], pa.binary()),
                 pa.array([(column["cell"].to_numpy() % width).astype(np.int32).tobytes()], pa.binary())],
                ["region", "part", "ids", "vectors", "cells"])

        for batch in batches:
            if not batch.num_rows:
                continue
            place = batch.column("region").to_numpy().astype(np.int64) << 32 | batch.column("part").to_numpy()
            for first, last in _runs(place, BLOCK_VECTORS):
                run = batch.slice(first, last - first)
                same = kept and all(kept[0].column(c)[0].as_py() == run.column(c)[0].as_py() for c in ("region", "part"))
                if kept and (not same or sum(b.num_rows for b in kept) + run.num_rows > BLOCK_VECTORS):
                    yield block()
                    kept = []
                kept.append(run)
        if kept:
            yield block()

    return dealt.repartition("region", "part").sortWithinPartitions("region", "part").select(
        "region", "part", "vec_id", "embedding", "cell").mapInArrow(pack, _INDEX)


def _runs(values: np.ndarray, longest: int) -> Iterator[tuple[int, int]]:
    """Ranges of equal neighbours, none longer than ``longest``."""
    bounds = np.concatenate([[0], np.flatnonzero(np.diff(values)) + 1, [len(values)]])
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        for first in range(begin, end, longest):
            yield first, min(first + longest, end)


def trial_queries(queries: DataFrame, rows: int = TRIAL_QUERIES) -> DataFrame:
    """Queries taken by a hash of their ids, the same ones however the table is stored."""
    return queries.orderBy(F.xxhash64(F.lit(2), "vec_id"), "vec_id").limit(rows)


def nearest_vectors(vectors: DataFrame, queries: Column, count: int = 20) -> DataFrame:
    """The ``count`` nearest other vectors by inner product for the rows that ``queries`` selects.

    ``vectors`` has ``vec_id`` (whole numbers) and ``embedding``. Rows with a null id, a
    null or zero vector, a null or non-finite component, or another length than most
    vectors take no part. Equal scores go to the smaller id. The centroids come from a
    sample of about 20,000 vectors. All vectors are indexed. How many vectors a query has
    to see comes from 256 trial queries, compared with all vectors: so many that their
    true neighbours are found with a recall of 0.97. The grid grows with the table, up to
    4,096 cells. Returns query_id, rank, vec_id, score.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").collect()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == lengths[0]["n"])
    total = lengths[0]["count"]

    def chosen(rows: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(1_000_000)) < int(np.ceil(1e6 * min(1, rows / total)))

    sample = _matrix(usable.where(chosen(TRAINING_VECTORS, 1)).select("embedding").toArrow()["embedding"].combine_chunks())
    if not len(sample):
        sample = _matrix(usable.limit(1).select("embedding").toArrow()["embedding"].combine_chunks())
    half, dice = max(1, sample.shape[1] // 2), np.random.default_rng(7)
    centroids = int(np.clip(np.sqrt(total / CELL_VECTORS), LEAST_CENTROIDS, MOST_CENTROIDS))
    first, second = _centroids(sample[:, :half], centroids, dice), _centroids(sample[:, half:], centroids, dice)
    cells = len(first) * len(second)
    grid = MultiIndex(first, second, np.ones(cells), np.inf)
    shared = shared_value(spark, grid)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.cells(_matrix(batch.column("embedding"))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.astype(np.int32))], ["vec_id", "embedding", "cell"])

    vector = usable.schema["embedding"].dataType.simpleString()
    placed = materialize(spark, usable.mapInArrow(place, f"vec_id long, embedding {vector}, cell int"), "placed_vectors")
    sizes = np.zeros(cells)
    for row in placed.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    index = materialize(spark, _stored_index(placed, sizes.reshape(len(first), -1).sum(1), len(second)), "vector_index")
    usable = placed.drop("cell")

    asked = {r["vec_id"]: np.array(r["embedding"], float) for r in trial_queries(usable.where(queries)).collect()}
    trials = usable.where(F.col("vec_id").isin(list(asked)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = (_found(index, _packed_queries(trials, MultiIndex(first, second, sizes, np.inf)), count)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count))
    needed = []
    cells_of: dict[int, list[int]] = {}
    for row in true.select("query_id", "cell").collect():
        cells_of.setdefault(row["query_id"], []).append(row["cell"])
    for query, found in cells_of.items():
        walked = list(grid.walk(asked[query]))
        before = dict(zip(walked, np.cumsum(sizes[walked]), strict=True))
        needed += [before[cell] for cell in found]
    enough = float(np.quantile(needed, RECALL)) if needed else np.inf
    found = _found(index, _packed_queries(usable.where(queries), MultiIndex(first, second, sizes, enough)), count)
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth vector."""
    return nearest_vectors(spark.read.parquet(table_path(base, "embeddings")), F.col("vec_id") % 20 == 0)
