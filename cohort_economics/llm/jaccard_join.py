"""Near-duplicate documents: an exact set-similarity join on word shingles.

Every text is the set of its distinct runs of words. If two sets are similar enough, the
rarest few shingles of both, their prefixes, share one. So only documents that share a
prefix shingle are compared, if their lengths, the place of the shingle in both and the
spread of the rest allow the similarity. Each remaining pair is verified once on whole
texts. Equal sets count as one. A large group of near copies is compared in blocks that have
some members in common, and only what these leave apart is compared with the whole group.
Blocks return a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_economics.llm.broadcasts import shared_value
from cohort_economics.llm.components import connected_components
from cohort_economics.llm.text import mix, row_blocks, shingle_hashes, utf8, word_hashes
from cohort_economics.session import materialize
from cohort_economics.sources.tables import table_path

COUNTERS = 1 << 20
LARGE_GROUP = 32
GROUP_BLOCK = 512
PIVOTS = 32
BROADCAST_ROWS = 1_000_000
_PART = 4096


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The shingle set of every text of a column, as sorted hashes."""
    data, offsets = utf8(column)
    for first, last in row_blocks(offsets):
        words, bounds = word_hashes(data, offsets[first:last + 1])
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield shingle_hashes(words[begin:end], size)


def shingle_levels(documents: DataFrame, size: int) -> np.ndarray:
    """How common shingles are, on a logarithmic scale, from counters that all documents share.

    A shingle's counter follows from its hash. Counters that several shingles share only
    make these look more common, which costs time and no result. Tasks send fixed-size
    counters, which are added up in two steps.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            found = [s >> np.uint64(44) for s in _sets(batch.column("text"), size)]
            if found:
                total += np.bincount(np.concatenate(found).astype(np.int64), minlength=COUNTERS)
        parts = total.reshape(-1, _PART)
        used = np.flatnonzero(parts.any(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(np.full(len(used), TaskContext.get().partitionId() % 64), pa.int32()),
             pa.array([parts[k].astype(np.int64).tobytes() for k in used], pa.binary())], ["part", "task", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(_PART, np.int64)
        for counts in table["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.int64)
        return pa.table({"part": table["part"][:1], "task": table["task"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    kinds = "part int, task int, counts binary"
    sums = (documents.select("text").mapInArrow(count, kinds).groupBy("part", "task").applyInArrow(add, kinds)
            .groupBy("part").applyInArrow(add, kinds))
    total = np.zeros((COUNTERS // _PART, _PART))
    for row in sums.toLocalIterator():
        total[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(4 * np.log2(total.ravel() + 1), 255).astype(np.uint64)


def _least_overlap(first: Column, second: Column, percent: int) -> Column:
    """Shingles that two sets of these sizes must share."""
    return F.ceil((first + second) * percent / (100 + percent))


def _spread_distance(first: Column, second: Column) -> Column:
    """Shingles in which two sets differ at least, from their counts in eight ranges of hashes."""
    total = F.lit(0)
    for k in range(0, 64, 8):
        total = total + F.abs(F.shiftrightunsigned(first, k).bitwiseAND(255) - F.shiftrightunsigned(second, k).bitwiseAND(255))
    return total


def _described(documents: DataFrame, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per document: a number for its shingle set, the set's size and spread, and its rarest shingles in order."""
    shared = shared_value(documents.sparkSession, levels)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        for batch in batches:
            nodes, sizes, spreads, prefixes = [], [], [], []
            for tokens in _sets(batch.column("text"), size):
                n = len(tokens)
                order = np.sort(levels[tokens >> np.uint64(44)] << np.uint64(56) | tokens >> np.uint64(8))
                counts = np.minimum(np.bincount((tokens & np.uint64(7)).astype(np.int64), minlength=8), 255)
                nodes.append(mix(tokens.sum(keepdims=True, dtype=np.uint64) + np.uint64(n)).view(np.int64)[0] if n else None)
                sizes.append(n)
                spreads.append(counts.astype(np.uint8).view(np.int64)[0])
                prefixes.append(order[:n + 1 + -n * percent // 100].view(np.int64) if n else order.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(spreads, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "node", "n_shingles", "spread", "prefix"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text_key", "text").mapInArrow(
        describe, f"doc_id {key}, text_key long, node long, n_shingles long, spread long, prefix array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(_sets(batch.column("text_a"), size), _sets(batch.column("text_b"), size), strict=True):
                common = len(one) + len(other) - len(np.union1d(one, other))
                linked.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long"))


def _forest(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups of a block's documents: per document, the one that it was reached from, and the first of its group.

    The first document of a group was reached from itself.
    """
    tokens, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    row, kept = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), times[place] > 1
    row, place = row[kept], column[place[kept]]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, 2048):
        begin, end = np.searchsorted(place, [first, first + 2048])
        present = np.zeros((len(sets), 2048), np.float32)
        present[row[begin:end], place[begin:end] - first] = 1
        common += present @ present.T
    sizes = np.array([len(s) for s in sets])
    both = sizes[:, None] + sizes[None, :]
    linked = common.astype(np.int64) * (100 + percent) >= percent * both
    parents, firsts, new = np.arange(len(sets)), np.arange(len(sets)), np.ones(len(sets), bool)
    for root in range(len(sets)):
        if new[root]:
            new[root], edge = False, [root]
            while edge:
                at = edge.pop()
                found = np.flatnonzero(linked[at] & new)
                new[found], parents[found], firsts[found] = False, at, root
                edge += found.tolist()
    return parents, firsts


def _group_links(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links inside large groups, given as the columns ``hub`` and ``node``; a link to itself means nothing.

    Every member is compared within one block, and a few members, the pivots, are in all blocks
    of their group. Members that links join to the group's most frequent pivot are settled.
    Only the others are compared with the whole group, so near copies of one text cost time
    in proportion to their number.
    """
    n, place = F.col("n"), F.xxhash64("node")
    own = (members.join(members.groupBy("hub").agg(F.count(F.lit(1)).alias("n")), "hub")
           .withColumn("blocks", F.ceil(n / GROUP_BLOCK).cast("int"))
           .withColumn("pivot", F.pmod(F.xxhash64(F.lit(PIVOTS), "node"), F.ceil(n / PIVOTS)) == 0))
    blocks = F.when(F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(place, F.col("blocks")).cast("int")))

    def settle(table: pa.Table) -> pa.Table:
        nodes, pivot = table["node"].to_numpy(), table["pivot"].to_numpy()
        parents, firsts = _forest(list(_sets(table["text"], size)), percent)
        none = np.iinfo(np.int64).max
        least = np.full(len(nodes), none)
        np.minimum.at(least, firsts[pivot], nodes[pivot])
        joined = least[firsts]
        return pa.table({"hub": table["hub"], "node": nodes, "parent": nodes[parents],
                         "joined": pa.array(joined, mask=joined == none), "blocks": table["blocks"]})

    near = materialize(members.sparkSession, own.select("hub", "node", "pivot", "blocks", F.explode(blocks).alias("block"))
                       .join(texts, "node").groupBy("hub", "block")
                       .applyInArrow(settle, "hub long, node long, parent long, joined long, blocks int"), "group_blocks")

    joined = near.where("blocks > 1").groupBy("hub", "node").agg(F.min("joined").alias("joined"))
    most = (joined.where("joined IS NOT NULL").groupBy("hub", "joined").count()
            .groupBy("hub").agg(F.max(F.struct("count", "joined"))["joined"].alias("most")))
    parted = joined.join(most, "hub", "left").select(
        "hub", "node", F.coalesce(F.col("joined") != F.col("most"), F.lit(True)).alias("apart"))
    counts = parted.groupBy("hub").agg(
        F.ceil(F.count_if("apart") / GROUP_BLOCK).cast("int").alias("apart_blocks"),
        F.ceil(F.count_if(~F.col("apart")) / GROUP_BLOCK).cast("int").alias("other_blocks")).where("apart_blocks > 0")
    apart, first, rest = F.col("apart"), F.col("apart_blocks"), F.col("other_blocks")
    block = F.when(apart, F.pmod(place, first)).otherwise(first + F.pmod(place, F.greatest(rest, F.lit(1)))).cast("int")
    met = F.sequence(F.lit(0), F.when(apart, first + rest).otherwise(first) - 1)
    dealt = parted.join(counts, "hub").select("hub", "node", block.alias("block"), F.explode(met).alias("other"))
    dealt = dealt.select("hub", "node", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))

    def link(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        parents, _ = _forest(list(_sets(table["text"], size)), percent)
        return pa.table({"a": nodes, "b": nodes[parents]})

    across = dealt.join(texts, "node").groupBy("hub", "one", "two").applyInArrow(link, "a long, b long")
    return near.selectExpr("node AS a", "parent AS b").unionByName(across)


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents with similar texts; ``documents`` has ``doc_id`` and ``text``.

    Two texts are linked if the shingles that both have are at least ``percent`` percent
    of those that either has. Shingles are runs of ``size`` words between ASCII white space,
    A-Z lower-cased; a shorter text is one shingle. Returns per row:

    - ``doc_id`` and ``text_key`` (a hash of the text),
    - ``n_shingles``, the size of its set; 0 for a null text or one without words, which is linked with nothing,
    - ``component_id``, the smallest doc_id that links reach, its own included,
    - ``keep``, true for the row with the smallest doc_id and text_key of its group. Rows
      that repeat both are kept or left together.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    described = materialize(spark, _described(documents, size, percent, shingle_levels(documents, size)), "shingle_sets")
    nodes = materialize(spark, described.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key", "n_shingles", "spread", "prefix")).alias("r")).select("node", "r.*"),
        "distinct_shingle_sets")
    prefixes = nodes.select("node", "n_shingles", F.posexplode("prefix").alias("place", "shingle"))
    shared = prefixes.groupBy("shingle").agg(F.count(F.lit(1)).alias("members"), F.min("node").alias("hub")).where("members > 1")
    members = materialize(spark, prefixes.join(shared, "shingle").join(nodes.select("node", "spread"), "node"), "shared_shingles")

    a, b = members.where(F.col("members") <= LARGE_GROUP).alias("a"), members.alias("b")
    n_a, n_b = F.col("a.n_shingles"), F.col("b.n_shingles")
    overlap = _least_overlap(n_a, n_b, percent)
    pairs = materialize(spark, a.join(b, (F.col("a.shingle") == F.col("b.shingle"))
        & ((n_a < n_b) | ((n_a == n_b) & (F.col("a.node") < F.col("b.node"))))
        & (n_a * 100 >= n_b * percent)
        & (F.least(n_a - F.col("a.place"), n_b - F.col("b.place")) >= overlap)
        & (_spread_distance(F.col("a.spread"), F.col("b.spread")) <= n_a + n_b - 2 * overlap))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct(), "candidate_pairs")
    groups = materialize(spark, members.where(F.col("members") > LARGE_GROUP).select("hub", "node").distinct(), "large_groups")

    needed = pairs.selectExpr("a AS node").unionByName(pairs.selectExpr("b AS node")).unionByName(groups.select("node")).distinct()
    wanted = materialize(spark, nodes.join(needed, "node").select("node", "doc_id", "text_key"), "compared_sets")
    sets = wanted.count()
    lookup = F.broadcast(wanted) if sets <= BROADCAST_ROWS else wanted
    texts = materialize(spark, documents.join(lookup, documents["doc_id"].eqNullSafe(wanted["doc_id"])
                                              & (documents["text_key"] == wanted["text_key"]))
                        .select("node", "text"), "compared_texts")
    if texts.count() > sets:  # rows that repeat both doc_id and text
        texts = materialize(spark, texts.dropDuplicates(["node"]), "distinct_compared_texts")
    links = _verified(pairs, texts, size, percent).unionByName(_group_links(groups, texts, size, percent))
    found = materialize(spark, connected_components(links), "linked_sets")

    # Rows without shingles are linked with nothing and take no part in the joins. The other side of each
    # join is a stored table, so the rows of a large group can be split over several tasks.
    names = ["doc_id", "text_key", "n_shingles"]
    rows = materialize(spark, described.where("n_shingles > 0").select(*names, "node").join(found, "node", "left")
                       .withColumn("component", F.coalesce("component", "node")), "grouped_documents")
    smallest = materialize(spark, rows.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min(F.struct("doc_id", "text_key")).alias("kept")), "kept_documents")
    empty = described.where("n_shingles = 0").select(*names)
    own = F.struct("doc_id", "text_key")
    grouped = rows.join(smallest, "component").select(*names, "component_id", "kept")
    return grouped.unionByName(empty, allowMissingColumns=True).select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(own.eqNullSafe(F.col("kept")) | F.col("kept").isNull(), F.lit(True)).alias("keep"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    documents = spark.read.parquet(table_path(base, "documents"))
    return near_duplicates(documents, size=3, percent=90).select("doc_id", "n_shingles", "component_id")
