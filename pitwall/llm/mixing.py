"""Mixing sources to target weights: random keys, prefix sums of sizes, and a cut at each source's budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.shared import Scratch, column, packed, unpacked

RANGE_BITS = 12


def budgets(sizes: DataFrame, most_epochs: float = 3.0, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give every source its share of the total size.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Sources in
    code-point order, a missing one last, take the weights in turn.  No target exceeds
    ``most_epochs`` times the source's size; what a source can't use is shared out again
    by weight until none is above.  Adds ``target``.

    Sources fill up in the order of their limit per weight.  The final level, in size per
    unit of weight, is the highest that leaves the next source room.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    limit = F.col("source_size") * F.lit(float(most_epochs))
    ranked = sizes.withColumn("weight", weight).withColumn("full_at", limit / F.col("weight"))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = ranked.withColumn("level", level)
    final = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everyone)
    return levels.withColumn("final", final).select(
        "source", "source_size", F.when(F.col("full_at") <= F.coalesce("final", "full_at"), limit)
        .otherwise(F.col("final") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, key: str, source: str, size: Column, most_epochs: float = 3.0,
        weights: tuple[int, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """Decide how many copies of each row the mix takes.

    Adds ``size`` (of this row), ``source_size``, ``target`` (both of its source),
    ``taken`` (the size taken of this row, repeats counted) and ``copies`` (the same in
    whole rows).  Whole epochs take every row; the last, partial one takes rows in a
    random order, fixed by ``key`` and ``seed``, and ends inside the row at which the
    budget is used up.  So ``taken`` meets each target exactly, ``copies`` within half a
    row, and reruns agree.  Rows with equal keys at the cut share what is left.  A missing
    source is a source of its own, and a source without any size is taken once.  Existing
    columns of the five names are replaced; an empty table stays empty.

    Each source's random keys fall into equal ranges whose sizes are summed first; only
    the range in which the budget runs out is sorted, to find the key at the cut.  Every
    row is then decided by comparing its key with that one.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    place = F.xxhash64(column(key), F.lit(seed))
    rows = docs.select(packed(docs), column(source).alias("source"), place.alias("place"),
                       F.shiftrightunsigned(place, 64 - RANGE_BITS).alias("range"), size.cast("long").alias("size"))
    ranges = scratch.save(rows.groupBy("source", "range").agg(F.sum("size").alias("size")), "ranges")

    plan = budgets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), most_epochs, weights)
    plan = plan.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1))
    plan = plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    reached = _of_source(ranges.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))).drop("size"), plan)
    plan = scratch.save(reached.filter(F.col("before") <= F.col("rest")).groupBy("source", "source_size", "target", "epochs", "rest")
                        .agg(F.max("range").alias("cut"), F.max("before").alias("before")), "plan")

    last = _of_source(rows.select("source", "place", "range", "size"), plan).filter(F.col("range") == F.col("cut"))
    sums = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    last = (last.groupBy("source", "place", "rest", "before").agg(F.sum("size").alias("size"))
            .withColumn("left", F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(sums), F.lit(0)))
            .filter((F.col("left") >= 0) & (F.col("left") < F.col("size")))
            .select("source", F.col("place").alias("last"), (F.col("left") / F.col("size")).alias("share")))
    plan = scratch.save(_of_source(plan, last, "left"), "cuts")

    in_cut = F.when(F.col("place") < F.col("last"), 1.0).when(F.col("place") == F.col("last"), F.col("share")).otherwise(0.0)
    part = F.when(F.col("range") < F.col("cut"), 1.0).when(F.col("range") == F.col("cut"), in_cut).otherwise(0.0)
    epochs = F.when(F.col("source_size") > 0, F.col("epochs") + part).otherwise(1)
    return unpacked(_of_source(rows, plan), docs.columns, {
        "size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"),
        "taken": F.round(epochs * F.col("size")).cast("long"), "copies": F.round(epochs).cast("int")})


def _of_source(rows: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Join facts known per source, a missing source included."""
    facts = facts.withColumnRenamed("source", "of")
    return rows.join(facts, rows["source"].eqNullSafe(facts["of"]), how).drop("of")
