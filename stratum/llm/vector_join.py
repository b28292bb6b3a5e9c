"""Link vectors whose cosine reaches a threshold, by an epsilon grid order join.

For unit vectors a cosine limit is a distance limit, epsilon.  The vectors are projected
on their leading principal components and sorted by the grid cells (of width epsilon)
that they fall into there.  The sorted sequence is cut into blocks.  Only blocks whose
bounding boxes lie within epsilon are joined, and a join halves both sequences again and
again, skipping halves that are provably too far apart, before it compares vectors in
double precision.  Projection never lengthens a distance, so no link is lost.  Equal
vectors are compared once and count as often as they occur, so a vector that fills a
large part of the table costs no more than a rare one.

Only vectors of the same length with equal, non-null labels are compared; each length is
joined by itself.  A null or zero vector and one with null or non-finite components links
with nothing.  Rows that share an id are compared as separate vectors.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.components import local_roots
from stratum.operators.components import connected_components
from stratum.session import shared_dir

DIMENSIONS = 4
BLOCK_ROWS = 512
LEAF_ROWS = 64


def _sound(vector) -> F.Column:
    value = F.coalesce(vector, F.array())
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return finite & F.exists(value, lambda x: x != 0)


def _let(value, use) -> F.Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _unit(vector) -> F.Column:
    """The vector at length 1; it is scaled by its largest component first, so that squares stay finite."""
    scaled = _let(F.array_max(F.transform(vector, F.abs)), lambda largest: F.transform(vector, lambda x: x / largest))
    squares = lambda v: F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x)
    return _let(scaled, lambda v: _let(F.sqrt(squares(v)), lambda length: F.transform(v, lambda x: x / length)))


def _prepared(vectors: DataFrame) -> DataFrame:
    """(id, label, unit vector, content) of every vector that can link; equal vectors of one label share their content.

    The rows are stored, so that later filters cannot move below the normalisation and repeat it.
    """
    rows = vectors.select(F.col("vec_id").alias("id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("label").isNotNull() & F.col("id").isNotNull() & F.coalesce(_sound(F.col("vector")), F.lit(False)))
    unit = rows.withColumn("vector", _unit(F.col("vector"))).checkpoint()
    return unit.withColumn("content", F.concat_ws(":", F.xxhash64("label", "vector"), F.xxhash64(F.lit(1), "vector", "label")))


def _distinct(rows: DataFrame) -> DataFrame:
    """One row per content, with its smallest id and its number of copies."""
    return rows.groupBy("content").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("label").alias("label"), F.any_value("vector").alias("vector"))


def _blocks(rows: DataFrame, epsilon: float) -> DataFrame:
    """Runs of the grid order: label, block number, bounding box, and the members' ids, contents, copies and packed vectors."""
    size = F.size("vector")
    widths = rows.select(size).head(2)
    # A single vector has no principal components; any axis will do.
    axes = np.eye(widths[0][0], 1) if widths else np.zeros((0, 0))
    if len(widths) > 1:
        model = PCA(k=min(DIMENSIONS, widths[0][0]), inputCol="point", outputCol="projected").fit(
            rows.select(array_to_vector("vector").alias("point")))
        axes = model.pc.toArray()
    place = [F.aggregate(F.zip_with("vector", F.lit([float(x) for x in axis]), lambda v, a: v * a),
                         F.lit(0.0), lambda total, x: total + x) for axis in axes.T]
    rows = rows.withColumn("place", F.array(*place).cast("array<double>"))
    cells = [F.floor(F.col("place")[k] / epsilon) for k in range(len(place))]
    ordered = rows.repartitionByRange("label", *cells, "id").sortWithinPartitions("label", *cells, "id")

    def cut(batches):
        for batch in batches:
            labels = batch["label"].to_pylist()
            at = 0
            while at < len(labels):
                end = at + 1
                while end < min(len(labels), at + BLOCK_ROWS) and labels[end] == labels[at]:
                    end += 1
                part = batch.slice(at, end - at)
                place = np.array(part["place"].to_pylist()).reshape(len(part), -1)
                vectors = np.array(part["vector"].to_pylist())
                yield pa.RecordBatch.from_pylist([{
                    "label": labels[at], "low": place.min(axis=0).tolist(), "high": place.max(axis=0).tolist(),
                    "ids": part["id"].to_pylist(), "contents": part["content"].to_pylist(), "copies": part["copies"].to_pylist(),
                    "places": place.tobytes(), "vectors": vectors.tobytes()}],
                    schema=pa.schema([("label", batch["label"].type), ("low", pa.list_(pa.float64())),
                                      ("high", pa.list_(pa.float64())), ("ids", pa.list_(pa.int64())),
                                      ("contents", pa.list_(pa.string())), ("copies", pa.list_(pa.int64())),
                                      ("places", pa.binary()), ("vectors", pa.binary())]))
                at = end

    label = rows.schema["label"].dataType.simpleString()
    blocks = ordered.mapInArrow(cut, f"label {label}, low array<double>, high array<double>, ids array<long>, "
                                     "contents array<string>, copies array<long>, places binary, vectors binary")
    return blocks.withColumn("block", F.monotonically_increasing_id()).checkpoint()


def _near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs of blocks (first <= second) of one label whose boxes lie within epsilon.

    Blocks meet in slabs of width epsilon along the first dimension; of several common
    slabs, the first counts.
    """
    slab = lambda edge: F.floor(edge / epsilon)
    boxes = blocks.select("label", "block", "low", "high")
    a = boxes.select("label", F.col("block").alias("first"), F.col("low").alias("low_a"), F.col("high").alias("high_a"),
                     F.explode(F.sequence(slab(F.col("low")[0]), slab(F.col("high")[0]))).alias("slab"))
    b = boxes.select("label", F.col("block").alias("second"), F.col("low").alias("low_b"), F.col("high").alias("high_b"),
                     F.explode(F.sequence(slab(F.col("low")[0]) - 1, slab(F.col("high")[0]) + 1)).alias("slab"))
    gap = F.aggregate(
        F.arrays_zip("low_a", "high_a", "low_b", "high_b"), F.lit(0.0),
        lambda total, d: total + F.pow(F.greatest(d["low_a"] - d["high_b"], d["low_b"] - d["high_a"], F.lit(0.0)), F.lit(2.0)))
    once = F.col("slab") == F.greatest(slab(F.col("low_a")[0]), slab(F.col("low_b")[0]) - 1)
    return a.join(b, ["label", "slab"]).where((F.col("first") <= F.col("second")) & once & (gap <= epsilon**2)).select("first", "second")


def join_sequences(places_a, vectors_a, places_b, vectors_b, epsilon: float, cosine: float, same: bool):
    """Index pairs (a, b) of the linked vectors of two sequences; of a sequence with itself, each pair once."""
    found = []

    def join(a: slice, b: slice) -> None:
        if same and a.start >= b.stop:
            return
        one, two = places_a[a], places_b[b]
        gap = np.maximum(0, np.maximum(one.min(axis=0) - two.max(axis=0), two.min(axis=0) - one.max(axis=0)))
        if gap @ gap > epsilon**2:
            return
        if max(len(one), len(two)) <= LEAF_ROWS:
            i, j = np.nonzero(vectors_a[a] @ vectors_b[b].T >= cosine)
            found.append(np.stack([i + a.start, j + b.start]))
            return
        halves = lambda s: [s] if s.stop - s.start <= LEAF_ROWS else [
            slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop)]
        for x in halves(a):
            for y in halves(b):
                join(x, y)

    join(slice(0, len(places_a)), slice(0, len(places_b)))
    i, j = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)
    return (i[i < j], j[i < j]) if same else (i, j)


def _links(blocks: DataFrame, pairs: DataFrame, epsilon: float, cosine: float) -> DataFrame:
    """(content, id, links, root) per pair of blocks: each linked vector's number of links and an id that it is connected with."""
    packed = ("ids", "contents", "copies", "places", "vectors")
    left = blocks.select(F.col("block").alias("first"), *(F.col(c).alias(f"{c}_a") for c in packed))
    right = blocks.select(F.col("block").alias("second"), *(F.col(c).alias(f"{c}_b") for c in packed))
    met = pairs.join(left, "first").join(right, "second")

    def compare(batches):
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                same = row["first"] == row["second"]
                ids, contents, copies = (row[f"{c}_a"] if same else row[f"{c}_a"] + row[f"{c}_b"] for c in packed[:3])
                unpack = lambda name, side: np.frombuffer(row[f"{name}_{side}"]).reshape(len(row[f"ids_{side}"]), -1)
                i, j = join_sequences(unpack("places", "a"), unpack("vectors", "a"), unpack("places", "b"),
                                      unpack("vectors", "b"), epsilon, cosine, same)
                j = j if same else j + len(row["ids_a"])
                ids, copies = np.array(ids, dtype=np.int64), np.array(copies, dtype=np.int64)
                links = np.zeros(len(ids), dtype=np.int64)
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                root, linked = ids[local_roots(len(ids), i, j)], np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([contents[k] for k in linked], pa.string()), pa.array(ids[linked]), pa.array(links[linked]),
                     pa.array(root[linked])], ["content", "id", "links", "root"])

    return met.mapInArrow(compare, "content string, id long, links long, root long")


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept (whether it stands for its component).

    ``vectors`` holds vec_id, embedding and label.
    """
    shared_dir(vectors.sparkSession)
    # A little wider than the exact distance, to be safe from rounding; cosines decide.
    epsilon = math.sqrt(2 - 2 * cosine) + 1e-6
    rows = _prepared(vectors)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().where("count > 1").orderBy("size").collect()
    joined = []
    for size in [r["size"] for r in sizes] or [0]:
        blocks = _blocks(_distinct(rows.where(F.size("vector") == size)), epsilon)
        joined.append((blocks.select(F.inline(F.arrays_zip("contents", "ids", "copies"))).toDF("content", "root", "copies"),
                       _links(blocks, _near_blocks(blocks, epsilon), epsilon, cosine)))
    distinct, links = (reduce(DataFrame.unionByName, parts) for parts in zip(*joined))
    links = links.checkpoint()
    others = links.groupBy("content").agg(F.sum("links").alias("links"))
    groups = distinct.join(
        others, "content", "left").withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1).where("links > 0")
    members = rows.select("id", "content").join(groups, "content").select("id", "root", "links").checkpoint()
    counts = members.groupBy("id").agg(F.sum("links").alias("n_links"))
    edges = links.select("id", "root").unionByName(members.select("id", "root"))
    found = connected_components(edges, "id", "root").join(counts, "id", "full").withColumnRenamed("id", "vec_id")
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings of one label."""
    return near_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
