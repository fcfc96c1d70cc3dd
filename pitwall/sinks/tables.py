"""Storing DataFrames as Parquet tables, by catalog name or by path.

Partition-level replacement uses Spark's dynamic partition overwrite, which
commits new partitions only after the whole job has run; never a cache, which
could be evicted and recomputed from files already replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> bool:
    """True when a Parquet table can be opened at ``path``."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        reader.parquet(path)
        return True
    except AnalysisException:
        return False


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate files; only for folders the calling run made itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def replace_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a catalog table's rows, schema and layout."""
    writer = clustered(df, partition_by).write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def create_table_as(df: DataFrame, name: str) -> None:
    """Store a query result as a new table; fails, changing nothing, if it exists."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(name)


def write_external_table(df: DataFrame, name: str, path: str) -> None:
    """A catalog table whose files live at ``path``; dropping the table keeps them."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)


def write_path(df: DataFrame, path: str, mode: str = "errorifexists",
               partition_by: Sequence[str] = (), cluster: bool = True) -> None:
    """Write files with no catalog entry; ``errorifexists`` refuses an existing folder.

    ``cluster`` groups rows by output partition first (see ``clustered``); leave
    it off for tables with few, large partitions such as race buckets.
    """
    writer = (clustered(df, partition_by) if cluster else df).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def insert_by_position(df: DataFrame, name: str) -> None:
    """Append rows to an existing table by column position, keeping duplicates."""
    df.write.insertInto(name, overwrite=False)


def write_merge_schema(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Overwrite a table's rows; its schema becomes the union of the old and new one.

    Old columns keep their order and type; new columns follow; an old column
    missing from ``df`` is NULL on every row.
    """
    old = spark.table(name).schema
    new_names = set(df.columns)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in new_names
            else F.lit(None).cast(f.dataType).alias(f.name) for f in old.fields]
    old_names = {f.name for f in old.fields}
    cols += [F.col(c) for c in df.columns if c not in old_names]
    df.select(*cols).write.mode("overwrite").format("parquet").saveAsTable(name)


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows grouped by their output partition before a partitioned write.

    Without this every task writes a file into every partition it holds rows
    for (tasks x partitions small files).  Adaptive execution sizes the groups
    as the data turns out: a large partition is split over several tasks, and
    small ones share a task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (creating the table if absent).

    ``df`` may read the very partitions it replaces: in dynamic mode Spark
    writes into a staging folder under ``path`` and swaps the partitions only
    when the job commits, after every task has finished reading.  A job that fails
    before that leaves the old partitions as they were, and a retried task reads the
    same old files.  The commit itself deletes and renames one partition after the
    other; ``finish_interrupted_overwrite`` completes one that was stopped.  (A static
    overwrite deletes first, so it cannot read ``path``.)
    """
    (clustered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def finish_interrupted_overwrite(spark: SparkSession, path: str, schema: T.StructType | str, partition_by: Sequence[str]) -> None:
    """Complete partition replacements whose commit was stopped part-way.

    Such a commit has deleted old partitions and not yet moved all new ones into
    place, but the new ones are still whole in Spark's staging folder under ``path``.
    They are written to the table again.  Call it before reading a table to change it;
    a table has one writer at a time.  The staging folder stays, marked as finished.
    """
    for copy in complete_copies(spark, path, ".spark-staging-"):
        overwrite_partitions(spark.read.schema(schema).parquet(copy), path, partition_by)
        mark_finished(spark, copy)


def complete_copies(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Folders under ``path`` that were written to their end and are not marked as finished, oldest first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    inside = lambda copy, name: files.exists(spark._jvm.org.apache.hadoop.fs.Path(copy.getPath(), name))
    found = [copy for copy in files.listStatus(folder) if copy.isDirectory() and copy.getPath().getName().startswith(prefix)
             and inside(copy, "_SUCCESS") and not inside(copy, "_FINISHED")]
    return [copy.getPath().toString() for copy in sorted(found, key=lambda copy: (copy.getModificationTime(), copy.getPath().getName()))]


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Note that nothing in ``folder`` is waiting any more."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(folder, "_FINISHED")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark).close()


def stored_labels(labels: DataFrame, folder: str) -> DataFrame:
    """Store a few partition labels and read them back, to prune a table's scan by joining them.

    Spark knows the size of stored rows, so it sends them to the scan and skips the
    partitions they don't name.  It only does so for rows that a filter has selected,
    hence the constant.
    """
    labels.distinct().withColumn("wanted", F.lit(1)).write.parquet(folder)
    back = labels.sparkSession.read.schema(T.StructType([*labels.schema, T.StructField("wanted", T.IntegerType())])).parquet(folder)
    return back.filter(F.col("wanted") == 1).drop("wanted")
