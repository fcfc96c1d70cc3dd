"""Uniform shuffling into shards of exact size, by a hypergeometric communication matrix.

Each input partition permutes its rows, a random matrix says how many of them go to each
shard, and each shard permutes what it gets.  Drawing the matrix from the multivariate
hypergeometric distribution makes every arrangement of the rows equally likely while the
shard sizes stay exact (Sanders, "Random permutations on distributed, external and
hierarchical memory", 1998).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.shared import Scratch, packed, unpacked

ROUND_ROWS = 900_000_000
RANGE_BITS = 12
LOCAL_BITS = 33


def draw_counts(partition_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each partition sends to each shard; shard totals differ by one at most.

    The generator draws from fewer than a billion rows at a time, so partitions are
    served in rounds of that many rows, each with its exact part of every shard.
    """
    generator = np.random.default_rng(seed)
    quota = lambda n: np.array([n // shards + (s < n % shards) for s in range(shards)], np.int64)
    counts, served, room, left = [], 0, quota(0), 0
    for at, rows in enumerate(partition_rows):
        parts = np.zeros(shards, np.int64)
        while rows:
            if not left:
                left = min(ROUND_ROWS, sum(partition_rows) - served)
                room = quota(served + left) - quota(served)
                served += left
            drawn = generator.multivariate_hypergeometric(room, min(rows, left))
            parts, room, rows, left = parts + drawn, room - drawn, rows - int(drawn.sum()), left - int(drawn.sum())
        counts.append(parts.tolist())
    return counts


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 29) -> DataFrame:
    """Put every row into one of ``shards`` shards and give it a place there.

    Adds ``shard`` (0 to ``shards - 1``) and ``slot``, counting from 0 without gaps in
    each shard; existing columns of these names are replaced.  Shards differ by one row
    at most.  Repeated rows are separate rows.  An empty table stays empty.

    The rows are stored once with the order their partition drew for them, so a lost
    executor can't change an order that others already rely on.  Per partition, only its
    row count and matrix row pass through the driver.  Slots are numbered by ranges of a
    second random key, so no task has to hold a whole shard.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "shards")
    permuted = (docs.select(packed(docs)).withColumn("draw", F.rand(seed)).sortWithinPartitions("draw")
                .select("row", F.monotonically_increasing_id().alias("id")))
    rows = scratch.save(permuted, "rows").withColumn("part", F.shiftright("id", LOCAL_BITS)).withColumn(
        "local", F.col("id").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1)))
    sizes = rows.groupBy("part").agg(F.count("*").alias("n")).orderBy("part").collect()
    matrix = np.cumsum(draw_counts([r["n"] for r in sizes], shards, seed), axis=1).tolist() if sizes else []
    # Stored, so that Spark knows how small the matrix is and sends it to the rows, not the rows to it.
    ends = scratch.save(spark.createDataFrame([(r["part"], line) for r, line in zip(sizes, matrix)], "of long, ends array<long>"), "matrix")

    second = F.xxhash64("id", F.lit(seed))
    dealt = (rows.join(ends, F.col("part") == F.col("of"))
             .withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("local"))))
             .select("row", "id", "shard", second.alias("place"), F.shiftrightunsigned(second, 64 - RANGE_BITS).alias("range")))
    upto = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = scratch.save(dealt.groupBy("shard", "range").agg(F.count("*").alias("n"))
                           .select("shard", "range", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("offset")), "offsets")
    inside = Window.partitionBy("shard", "range").orderBy("place", "id")
    placed = dealt.withColumn("nth", F.row_number().over(inside) - 1).join(offsets, ["shard", "range"])
    return unpacked(placed, docs.columns, {"shard": F.col("shard"), "slot": F.col("offset") + F.col("nth")})
