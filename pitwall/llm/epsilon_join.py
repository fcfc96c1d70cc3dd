"""Embedding near-duplicates by an epsilon grid order join.

Vectors are scaled to length 1, so that a cosine of at least c means a distance of at most
sqrt(2 - 2c).  They are sorted by the grid cells, as wide as that distance, of their leading
principal dimensions.  Intervals of the sorted sequence are then joined recursively, and
two intervals whose bounding boxes lie further apart are skipped (Boehm et al., "Epsilon
grid order", 2001).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from pitwall.llm.components import connected_components
from pitwall.llm.shared import Scratch, column

GRID_DIMENSIONS = 12
LEAF_ROWS = 1024
SLACK = 1e-5
ID_BITS = 33


def near_duplicates(vectors: DataFrame, key: str, embedding: str, least_cosine: float = 0.95, block_rows: int = 8192) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their cosine, in double precision, is at least ``least_cosine``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    key reachable by links and ``kept`` tells whether that is the vector itself.  Keys are
    integers.  A vector that is missing, zero, empty or holds missing or non-finite
    components links with nothing, nor do vectors of different lengths.  Repeated rows link
    with each other; an empty table stays empty.

    Equal vectors are joined once and carry their number.  The sequence is cut into blocks
    of ``block_rows`` vectors; a task holds two of them.  It returns a count and one link
    per vector rather than all pairs, which keeps dense groups small and components whole.
    """
    scratch = Scratch(vectors.sparkSession, "embeddings")
    rows = vectors.select(column(key).cast("long").alias("id"), F.when(_usable(column(embedding)), column(embedding)).alias("vector"))
    distinct = scratch.save(rows.filter(F.col("vector").isNotNull()).groupBy("vector")
                            .agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct")
    reach = math.sqrt(2 - 2 * least_cosine)
    sequence = _grid_order(distinct, reach, block_rows, scratch)
    near = _near_blocks(sequence, reach)
    sides = [near.select("a", "b", F.col(side).alias("block"), F.lit(side == "b").alias("right")) for side in "ab"]
    dealt = sequence.join(sides[0].unionByName(sides[1].filter("a < b")), "block")

    def join(table: pa.Table) -> pa.Table:
        return _join_blocks(table, least_cosine, reach)

    found = scratch.save(dealt.select("a", "b", "right", "first", "copies", "vector", "place").groupBy("a", "b")
                         .applyInArrow(join, "id long, links long, other long"), "found")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")), scratch)
    linked = scratch.save(distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), F.col("first") == F.col("id"), "left")
                          .join(components, F.col("first") == F.col("node"), "left")
                          .select(F.col("vector").alias("same"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                                  F.coalesce("component", "first").alias("component")), "linked")
    out = rows.join(linked, F.col("vector") == F.col("same"), "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (F.col("id") == component).alias("kept"))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def _units(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length, scaled to length 1 in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = np.asarray(vectors.flatten(), float).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the leading axes of the second moments of all vectors."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, units in _by_length(batch["vector"]):
                sums[size] = sums.get(size, 0) + units.T @ units
        for size, total in sums.items():
            i, j = np.indices(total.shape)
            yield pa.record_batch({"size": np.full(total.size, size), "i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

    summed = vectors.select("vector").mapInArrow(moments, "size long, i long, j long, v double").groupBy("size", "i", "j").agg(F.sum("v").alias("v"))
    matrices: dict[int, np.ndarray] = {}
    for r in summed.toLocalIterator():
        matrices.setdefault(r["size"], np.zeros((r["size"], r["size"])))[r["i"], r["j"]] = r["v"]
    return {size: np.linalg.eigh(m)[1][:, ::-1][:, :GRID_DIMENSIONS] for size, m in matrices.items()}


def _by_length(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    lengths = np.asarray(vectors.value_lengths())
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        yield int(size), rows, _units(vectors.take(pa.array(rows)))


def _grid_order(distinct: DataFrame, reach: float, block_rows: int, scratch: Scratch) -> DataFrame:
    """The sorted sequence, with every vector's place on the axes and the number of its block."""
    spark = distinct.sparkSession
    axes = spark.sparkContext.broadcast(_principal_axes(distinct))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places: list = [None] * len(batch)
            for size, rows, units in _by_length(batch["vector"]):
                for row, place in zip(rows, (units @ axes.value[size]).tolist()):
                    places[row] = place
            yield pa.record_batch([*batch.columns, pa.array(places, pa.list_(pa.float64()))], names=[*batch.schema.names, "place"])

    located = distinct.mapInArrow(locate, StructType([*distinct.schema, StructField("place", ArrayType(DoubleType()))]))
    located = located.withColumn("size", F.size("vector")).withColumn("cells", F.transform("place", lambda x: F.floor(x / reach)))
    order = ["size", "cells", "place", "first"]
    stored = scratch.save(located.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("at", F.monotonically_increasing_id()), "sequence")
    part = F.shiftright("at", ID_BITS)
    counts = stored.groupBy("size", part.alias("part")).agg(F.count("*").alias("n"), F.min("at").alias("from"))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = scratch.save(counts.select(F.col("size").alias("of_size"), "part", "from", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "starts")
    number = F.floor((F.col("before") + F.col("at") - F.col("from")) / block_rows)
    return stored.join(starts, (part == starts["part"]) & (F.col("size") == F.col("of_size"))).select(
        "first", "copies", "vector", "place", "size", F.col("cells")[0].alias("cell"), F.struct("size", number.alias("number")).alias("block"))


def _near_blocks(sequence: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks, in sequence order, whose bounding boxes come within reach.

    A later block starts in a cell of the first axis that the earlier one covers, or in
    the next; all others are too far away.
    """
    corners = [f(F.get("place", F.lit(i))).alias(f"{name}{i}") for i in range(GRID_DIMENSIONS) for f, name in ((F.min, "low"), (F.max, "high"))]
    boxes = sequence.groupBy("block").agg(F.min("cell").alias("from"), F.max("cell").alias("to"), *corners)
    early = boxes.select("*", F.explode(F.sequence("from", F.col("to") + 1)).alias("cell")).alias("early")
    late = boxes.alias("late")
    gap = lambda i: F.coalesce(F.greatest(F.col(f"early.low{i}") - F.col(f"late.high{i}"), F.col(f"late.low{i}") - F.col(f"early.high{i}"), F.lit(0.0)), F.lit(0.0))
    apart = sum((gap(i) * gap(i) for i in range(1, GRID_DIMENSIONS)), gap(0) * gap(0))
    same_size = F.col("early.block.size") == F.col("late.block.size")
    return early.join(late, same_size & (F.col("early.cell") == F.col("late.from")) & (F.col("early.block") <= F.col("late.block"))
                      & (apart <= reach * reach + SLACK)).select(F.col("early.block").alias("a"), F.col("late.block").alias("b"))


def _join_blocks(table: pa.Table, least_cosine: float, reach: float) -> pa.Table:
    """Links between two blocks, or within one: for each vector how many, and one that leads to its local component."""
    ids, copies = np.asarray(table["first"]), np.asarray(table["copies"])
    units, right = _units(table["vector"]), np.asarray(table["right"])
    place = np.asarray(table["place"].combine_chunks().flatten()).reshape(len(ids), -1)
    order = np.lexsort([*np.floor(place / reach).T[::-1], right])
    ids, copies, units, place = ids[order], copies[order], units[order], place[order]
    middle = int((~right).sum())
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))

    def box(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        return place[a:b].min(axis=0), place[a:b].max(axis=0)

    def join(a: int, b: int, c: int, d: int) -> None:
        (low, high), (other_low, other_high) = box(a, b), box(c, d)
        gap = np.maximum(0, np.maximum(low - other_high, other_low - high))
        if gap @ gap > reach * reach + SLACK:
            return
        if max(b - a, d - c) > LEAF_ROWS:
            halves = [(a, (a + b) // 2), ((a + b) // 2, b)] if b - a > LEAF_ROWS else [(a, b)]
            others = [(c, (c + d) // 2), ((c + d) // 2, d)] if d - c > LEAF_ROWS else [(c, d)]
            for x in halves:
                for y in others:
                    if (a, b) != (c, d) or x <= y:
                        join(*x, *y)
            return
        i, j = np.nonzero(units[a:b] @ units[c:d].T >= least_cosine)
        i, j = i + a, j + c
        if (a, b) == (c, d):
            i, j = i[i < j], j[i < j]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        _unite(root, i, j)

    join(0, middle, *((middle, len(ids)) if middle < len(ids) else (0, middle)))
    linked = np.flatnonzero(links)
    return pa.table({"id": ids[linked], "links": links[linked], "other": ids[root[linked]]})


def _unite(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the trees of linked rows; every row points straight at its root afterwards."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j = i[apart], j[apart]
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(up := root[root], root):
            root[:] = up
