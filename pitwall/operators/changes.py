"""Row-level changes as pure DataFrame operators.

They follow SQL ``MERGE`` semantics: a NULL key never matches, unmatched target
rows stay, unmatched source rows are inserted.  The caller stores the result
(see ``pitwall.sinks``); nothing here mutates files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_match(keys: Sequence[str], left: str = "t", right: str = "s") -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}") == F.col(f"{right}.{k}")
        cond = c if cond is None else cond & c
    return cond


def refuse_repeated_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise if two source rows share a key; NULL keys match nothing and may repeat."""
    repeated = source.dropna(subset=list(keys)).groupBy(*keys).count().filter("count > 1").drop("count").first()
    if repeated is not None:
        raise ValueError(f"several source rows have the key {repeated.asDict()}")


def upsert_all(target: DataFrame, source: DataFrame, keys: Sequence[str], checked: bool = False) -> DataFrame:
    """Replace target rows whose key is in ``source`` and insert the rest.

    Two source rows with one key are an error; ``checked`` says that the caller has
    already made the keys unique.

    One anti join plus a union: both sides shuffle on the key (or the smaller
    one is broadcast when Spark measures it small enough).
    """
    if not checked:
        refuse_repeated_keys(source, keys)
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert the source rows whose key is absent from the target; keep the target as is."""
    missing = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(missing.select(*target.columns))


def upsert_columns(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   update: Mapping[str, Column], insert: Mapping[str, Column]) -> DataFrame:
    """Merge with separate update and insert assignments.

    Expressions refer to the target as ``t.<col>`` and the source as ``s.<col>``.
    A matched row takes ``update[c]`` for the listed columns and keeps the rest;
    an unmatched source row becomes ``insert[c]`` (NULL where absent); an
    unmatched target row is unchanged.  A source NULL overwrites on update.  Two
    source rows with one key are an error.
    """
    refuse_repeated_keys(source, keys)
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    s = source.withColumn("_in_source", F.lit(True)).alias("s")
    joined = t.join(s, _key_match(keys), "full_outer")
    in_t = F.col("t._in_target").isNotNull()
    in_s = F.col("s._in_source").isNotNull()
    cols = []
    for name, field in zip(target.columns, target.schema.fields):
        old = F.col(f"t.{name}")
        new_on_match = update.get(name, old)
        new_on_insert = insert.get(name, F.lit(None))
        cols.append(
            F.when(in_t & in_s, new_on_match)
             .when(in_t, old)
             .otherwise(new_on_insert)
             .cast(field.dataType)
             .alias(name)
        )
    return joined.select(*cols)


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Assign expressions to rows where ``condition`` is true, computed from the old row.

    Rows where the condition is false or NULL are unchanged; no row is added or removed.
    """
    return df.withColumns({
        name: F.when(condition, expr).otherwise(F.col(name)).cast(df.schema[name].dataType)
        for name, expr in assignments.items()
    })


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(condition, F.lit(False)))
