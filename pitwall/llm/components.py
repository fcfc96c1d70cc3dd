"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction, repeated
    links, self-links and links with a null end make no difference.  Returns ``node``
    and ``component``, one row per node that isn't its component's smallest; nodes
    without a row are their own component.

    Each step re-hangs neighbours on the smallest node in sight, so the number of
    rounds grows with the logarithm of the longest chain.  Only minima are gathered
    per node; the joins read stored tables on both sides, so that adaptive execution
    can split a node that has very many links.
    """
    a, b = F.col("a"), F.col("b")
    edges = scratch.save(links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges-0")
    turn = 0
    while True:
        count, loose = _state(edges)
        if not loose:
            break
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        stars = _rehang(both, both.filter(b > a), count, scratch, f"large-{turn}")
        edges = _rehang(stars, stars, 2 * count, scratch, f"small-{turn}", keep_centres=True)
        scratch.drop("edges-0", f"large-{turn}", f"small-{turn - 1}")
        turn += 1
    return edges.select(a.alias("node"), b.alias("component"))


def _rehang(neighbours: DataFrame, moved: DataFrame, rows: int, scratch: Scratch, name: str,
            keep_centres: bool = False) -> DataFrame:
    """Link the far end of each moved edge to the smallest neighbour of its near end."""
    least = scratch.save(neighbours.groupBy("a").agg(F.min("b").alias("least"))
                         .select("a", F.least("a", "least").alias("least")), f"{name}-least", rows)
    links = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if keep_centres:
        links = links.unionByName(least.select("a", F.col("least").alias("b")))
    out = scratch.save(links.filter(F.col("a") != F.col("b")).distinct(), name, rows)
    scratch.drop(f"{name}-least")
    return out


def _state(edges: DataFrame) -> tuple[int, int]:
    """How many links there are, and how many nodes don't hang on exactly one centre yet."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end")).select("end.*")
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    loose = (F.col("up") > 1) | ((F.col("up") == 1) & (F.col("least") == 0))
    return tuple(nodes.agg(F.coalesce(F.sum("up"), F.lit(0)), F.count(F.when(loose, 1))).first())
