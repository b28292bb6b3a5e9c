"""Link documents whose word n-gram sets are similar: an exact Jaccard join.

The documents and their n-grams form a sparse incidence matrix; its product with its own
transpose holds the overlap of every pair.  The product is computed in blocks, and size
bounds keep it sparse:

1. Documents with equal sets are one row of the matrix.
2. A document of n n-grams needs an overlap of ``need(n)`` at least with any partner, so
   two partners share one of the first ``n - need(n) + 1`` columns of both, in any order
   of the columns.  Frequent columns come last in that order, by approximate counts over
   all documents, so few unrelated rows meet in one column.
3. Rows that meet in a column are compared by their counts in a few column groups.  The
   differences add up to a lower bound of the sets' difference; pairs that cannot be
   similar enough are discarded.
4. What remains connects the documents into small clusters.  Within each, the overlaps
   are counted exactly in blocks of rows.

Columns and clusters with many rows, and clusters of long texts, are dealt out as pairs of
bounded row blocks, so none has to fit into one task.  A document without words links with
nothing.  Null text counts as empty.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.batches import slices, texts
from stratum.operators.components import connected_components
from stratum.operators.joins import small_side
from stratum.llm.shingles import shingle_sets
from stratum.session import shared_dir

#: Column groups whose counts bound a pair's difference, one byte each: the least number, and the n-grams
#: for each.  Larger sets get twice the groups, and so on, as random differences grow slower than the sets.
GROUPS, GROUP_SIZE = 64, 8
#: Cells of the table of approximate column frequencies.
CELLS = 1 << 20
#: Rows of one block of a large column or cluster.
COLUMN_ROWS, CLUSTER_ROWS = 2048, 512
#: Columns are compared in so many rounds, each of which frees its shuffle files before the next.
ROUNDS = 3
#: A block of a cluster also holds about this many n-grams at most, so long texts form smaller blocks.
CLUSTER_GRAMS = 1 << 20


def need(sizes, percent: int):
    """The least overlap of a set of this size with any similar one."""
    return -(-sizes * percent // 100)


def _group_counts(shingles: np.ndarray) -> np.ndarray:
    """How many n-grams fall into each group, at most 255; the groups of half the number merge two of these."""
    groups = GROUPS
    while groups * GROUP_SIZE < len(shingles):
        groups *= 2
    found = np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
    return np.minimum(found, 255).astype(np.uint8)


class _Bounds:
    """Lower bounds of the differences between sets, from their group counts."""

    def __init__(self, counts: list[bytes]):
        self._width = np.array([len(c) for c in counts])
        self._place = np.zeros(len(counts), dtype=np.int64)
        self._rows = {}
        for width in np.unique(self._width).tolist():
            own = np.flatnonzero(self._width == width)
            self._place[own] = np.arange(len(own))
            packed = b"".join(counts[k] for k in own)
            self._rows[width, width] = np.frombuffer(packed, np.uint8).reshape(-1, width).astype(np.int32)
        self._widths = [width for width, _ in self._rows]

    def _merged(self, width: int, common: int) -> np.ndarray:
        """The rows of ``width`` groups with these merged into ``common`` ones."""
        if (width, common) not in self._rows:
            self._rows[width, common] = self._rows[width, width].reshape(-1, width // common, common).sum(axis=1, dtype=np.int32)
        return self._rows[width, common]

    def apart(self, k: int, others: np.ndarray) -> np.ndarray:
        out = np.zeros(len(others), dtype=np.int64)
        own = int(self._width[k])
        for width in self._widths:
            which = self._width[others] == width
            if which.any():
                common = min(width, own)
                theirs = self._merged(width, common)[self._place[others[which]]]
                theirs -= self._merged(own, common)[self._place[k]]
                out[which] = np.abs(theirs, out=theirs).sum(axis=1, dtype=np.int32)
        return out


def _frequent(documents: DataFrame, words: int) -> np.ndarray:
    """For each cell of hashed n-grams a rank by frequency, 0 for all but the frequent ones.

    Every task counts its n-grams by cell and reports the cells that stand out, so what
    reaches the driver is bounded by the number of cells.
    """
    def count(batches):
        cells = np.zeros(CELLS, dtype=np.int64)
        for part in slices(batches, "text"):
            found = np.concatenate(shingle_sets(texts(part, "text"), words))
            np.add.at(cells, (found >> np.uint64(44)).astype(np.int64), 1)
        high = np.flatnonzero(cells > 16 + 4 * cells.mean())
        yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(cells[high])], ["cell", "n"])

    rows = documents.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    ranks = np.zeros(CELLS, dtype=np.uint8)
    for cell, n in rows:
        ranks[cell] = n.bit_length()
    return ranks


def _matrix(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, size, content, groups, columns): content tells equal sets, columns are the first ones in order."""
    ranks = documents.sparkSession.sparkContext.broadcast(_frequent(documents, words))

    def describe(batches):
        for part in slices(batches, "text"):
            rows = []
            for s in shingle_sets(texts(part, "text"), words):
                first = len(s) - need(len(s), percent) + 1 if len(s) else 0
                order = np.argsort(ranks.value[(s >> np.uint64(44)).astype(np.int64)], kind="stable")[:first]
                rows.append((len(s), blake2b(s.tobytes(), digest_size=16).digest(), _group_counts(s).tobytes(),
                             s[order].view(np.int64)))
            size, content, groups, columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(size, pa.int64()), pa.array(content), pa.array(groups),
                 pa.array(columns, pa.list_(pa.int64()))], ["id", "size", "content", "groups", "columns"])

    return documents.mapInArrow(describe, "id long, size long, content binary, groups binary, columns array<long>")


def _row_blocks(rows: DataFrame, key: str, count: str, limit: int) -> DataFrame:
    """Deal the rows of each key out to pairs of its row blocks, so that any two rows of a key meet somewhere.

    ``count`` holds the key's number of rows, or more if they are large.  Adds ``pair``; up to ``limit`` there is one block.
    """
    blocks = F.ceil(F.col(count) / limit)
    own = F.pmod(F.xxhash64("id", F.lit(7)), blocks)
    pair = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                       lambda k: F.least(own, k) * blocks + F.greatest(own, k))
    return rows.withColumn("pair", F.explode(pair)).drop(count)


def _groups_of(batches, names: tuple[str, ...]) -> Iterator[pa.Table]:
    """The runs of rows that agree in ``names``, put together across batches."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        if not table.num_rows:
            continue
        keys = np.stack([table[n].to_numpy() for n in names])
        edges = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1]).tolist()
        for a, b in zip(edges[:-1], edges[1:]):
            yield table.slice(a, b - a)
        held = table.slice(edges[-1])
    if held is not None and held.num_rows:
        yield held


def _spanning(size: int, linked) -> list[tuple[int, int]]:
    """Links that connect what all links connect: each found row searches only the rows not reached yet.

    ``linked(k, rest)`` tells which of the rows ``rest`` row ``k`` links with.
    """
    rest, out = np.arange(size), []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            k = queue.pop()
            hit = linked(k, rest)
            reached = rest[hit]
            out += [(k, r) for r in reached.tolist()]
            queue += reached.tolist()
            rest = rest[~hit]
    return out


def _distinct_columns(cells: DataFrame) -> DataFrame:
    """(column, n): the columns with more than one row, and one only of those that hold the same rows.

    Similar documents share most of their columns, which would all give the same comparisons.
    Sets of rows are told apart by their size, their ends and sums of hashes.
    """
    mark = F.xxhash64("id")
    rows = {"n": F.count("*"), "first": F.min("id"), "last": F.max("id"),
            "high": F.sum(F.shiftrightunsigned(mark, 32)), "low": F.sum(mark.bitwiseAND(F.lit(0xFFFFFFFF)))}
    shared = cells.groupBy("column").agg(*[c.alias(name) for name, c in rows.items()]).where("n > 1")
    return shared.groupBy(*rows).agg(F.min("column").alias("column")).select("column", "n")


def _candidates(matrix: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all pairs that share one of their first columns and may be similar."""
    found = []
    for k in range(ROUNDS):
        found.append(_met_in(matrix, percent, F.pmod("column", F.lit(ROUNDS)) == k).checkpoint())
        _free_shuffles(matrix.sparkSession)
    return reduce(DataFrame.unionByName, found)


def _met_in(matrix: DataFrame, percent: int, chosen: Column) -> DataFrame:
    """The links of :func:`_candidates` that the ``chosen`` columns give."""
    # Both uses of the cells read one shuffle, as long as neither needs a filter of its own.
    cells = matrix.where("id IS NOT NULL").select("id", F.explode("columns").alias("column")).where(chosen).repartition("column")
    cells = _row_blocks(cells.join(_distinct_columns(cells), "column"), "column", "n", COLUMN_ROWS)
    met = cells.join(matrix.select("id", "size", "groups"), "id")
    met = met.repartition("column", "pair").sortWithinPartitions("column", "pair", "id")

    def connect(batches):
        known: set[tuple[int, int]] = set()
        for group in _groups_of(batches, ("column", "pair")):
            ids, sizes = group["id"].to_numpy(), group["size"].to_numpy()
            if len(ids) == 2 and (ids[0], ids[1]) in known:
                continue
            bounds = _Bounds(group["groups"].to_pylist())

            def possible(k, rest):
                return (100 + percent) * bounds.apart(k, rest) <= (100 - percent) * (sizes[rest] + sizes[k])

            links = {(int(ids[a]), int(ids[b])) for a, b in _spanning(len(ids), possible)} - known
            if len(known) > 1_000_000:
                known.clear()
            known |= links
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return met.mapInArrow(connect, "a long, b long")


def _similar(documents: DataFrame, clusters: DataFrame, sizes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents of each cluster, by exact overlaps.

    ``sizes`` tells the set size of every document, which bounds the blocks of a cluster.
    """
    rows = F.greatest(F.count("*"), F.sum("size") * CLUSTER_ROWS / CLUSTER_GRAMS)
    members = clusters.join(clusters.join(sizes, "id").groupBy("component").agg(rows.alias("n")), "component")
    # Most texts belong to no cluster: a table of bounded size keeps them out of the shuffle.
    cell = F.pmod(F.xxhash64("id"), F.lit(CELLS)).alias("cell")
    cells = F.broadcast(clusters.select(cell).distinct())
    held = documents.withColumn("cell", cell).join(cells, "cell", "left_semi").drop("cell").join(members, "id")
    held = _row_blocks(held, "component", "n", CLUSTER_ROWS)
    held = held.repartition("component", "pair").sortWithinPartitions("component", "pair", "id")

    def compare(batches):
        for group in _groups_of(batches, ("component", "pair")):
            ids = group["id"].to_numpy()
            sets = [s for batch in slices(group.to_batches(), "text") for s in shingle_sets(texts(batch, "text"), words)]
            sizes = np.array([len(s) for s in sets])
            columns, place = np.unique(np.concatenate(sets), return_inverse=True)
            row = np.repeat(np.arange(len(sets)), sizes)
            first = np.cumsum(sizes) - sizes
            held = np.zeros(len(columns), dtype=bool)

            def similar(k, rest):
                own = place[first[k] : first[k] + sizes[k]]
                held[own] = True
                overlap = np.bincount(row[held[place]], minlength=len(sets))[rest]
                held[own] = False
                return 100 * overlap >= percent * (sizes[rest] + sizes[k] - overlap)

            if links := _spanning(len(ids), similar):
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return held.mapInArrow(compare, "a long, b long")


def _free_shuffles(spark: SparkSession) -> None:
    """Let go of finished steps: Spark deletes their shuffle files once the driver has collected its garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` (the size of its set) and ``component_id``.

    Two documents link if their sets of ``words``-word n-grams have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest id reachable by links.  Ids are
    whole numbers; documents that share an id count as one in links.
    """
    shared_dir(documents.sparkSession)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    matrix = _matrix(rows, words, percent).checkpoint()
    equal = matrix.where("size > 0").groupBy("content").agg(F.min("id").alias("a"))
    copies = matrix.where("size > 0").select("content", "id").join(equal, "content").where("id <> a").checkpoint()
    distinct = matrix.where("size > 0").join(small_side(copies.select("content", "id")), ["content", "id"], "left_anti")
    copies = copies.select("a", F.col("id").alias("b"))
    clusters = connected_components(_candidates(distinct, percent), "a", "b").checkpoint()
    _free_shuffles(documents.sparkSession)
    found = connected_components(_similar(rows, clusters, distinct.select("id", "size"), words, percent).unionByName(copies), "a", "b")
    _free_shuffles(documents.sparkSession)
    return matrix.select("id", "size").join(found, "id", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate documents by 4-word n-grams at a similarity of 0.85."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), words=4, percent=85)
