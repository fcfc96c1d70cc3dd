"""Helpers the corpus jobs share: scratch tables, column handling and bounded text batches."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from pitwall.session import checkpoint_root

LEAST_FILES = 8
ROWS_IN_FILE = 1_000_000
WORD_SEPARATORS = r"\x20\x09-\x0D"


class Scratch:
    """Parquet tables of one run, in the shared folder named by ``spark.checkpoint.dir``.

    Saving a step here cuts its lineage: if an executor is lost, later steps read
    the files again.  ``drop`` removes a table as soon as nothing reads it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = f"{checkpoint_root(spark).rstrip('/')}/pitwall/{label}-{uuid.uuid4().hex[:12]}"
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
        """Store a step and read it back; ``rows``, if known, says how many it may have, so that few rows make few files."""
        path = f"{self.path}/{name}"
        (df if rows is None else df.coalesce(LEAST_FILES + rows // ROWS_IN_FILE)).write.parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def free_shuffles(self) -> None:
        """Let Spark delete the shuffle files of finished steps, which it does once the driver has forgotten their plans."""
        gc.collect()
        self.spark._jvm.System.gc()

    def drop(self, *names: str) -> None:
        for name in self._made.intersection(names):
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self._made.discard(name)


def column(name: str) -> Column:
    """A top-level column by its exact name, dots and blanks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(df: DataFrame, name: str = "row") -> Column:
    """All columns as one struct, so that working columns beside it can't clash with them."""
    return F.struct(*[column(c) for c in df.columns]).alias(name)


def unpacked(df: DataFrame, columns: Sequence[str], added: dict[str, Column], row: str = "row") -> DataFrame:
    """The struct's columns again, then the added ones; an added column replaces one of the same name."""
    new = {name.lower() for name in added}
    kept = [F.col(row).getField(c).alias(c) for c in columns if c.lower() not in new]
    return df.select(*kept, *[value.alias(name) for name, value in added.items()])


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a missing text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{WORD_SEPARATORS}]++")), F.lit(0)).cast("long")


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts, dealt by the CRC-32 of its key as text."""
    return F.crc32(key.cast("string")) % folds == fold


def by_size(texts: Sequence[str], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``most`` characters each; a longer text stands alone."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def slices(texts: pa.Array, most_bytes: int = 8_000_000) -> Iterator[tuple[int, int]]:
    """Row ranges with about ``most_bytes`` of text each, to bound what a worker holds at once."""
    held = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(held)) + 1).tolist(), len(texts)]
    return ((a, b) for a, b in zip(edges, edges[1:]) if a < b)


def annotate(docs: DataFrame, text: str, read: Callable[..., dict[str, Sequence]], fields: dict[str, str],
             keep: Sequence[str] | None = None, given: Sequence[str] = ()) -> DataFrame:
    """Add columns computed from a text column in Python, batch by batch.

    ``read`` takes a batch's texts, and its values of the ``given`` columns, and returns
    the values of every column in ``fields`` (name to Spark type).  ``keep`` names the columns to return beside them, all by
    default; leaving long texts out saves moving them back.  An added column replaces
    one of the same name.
    """
    keep = [c for c in docs.columns if keep is None or c in keep]
    rows = docs.select(packed(docs.select(*map(column, keep))) if keep else F.struct(F.lit(0).alias("none")).alias("row"),
                       column(text).cast("string").alias("text"),
                       *[column(c).alias(f"given-{i}") for i, c in enumerate(given)])
    schema = StructType([rows.schema["row"], *[StructField(name, DataType.fromDDL(kind)) for name, kind in fields.items()]])
    types = {name: to_arrow_type(schema[name].dataType) for name in fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (batch.slice(a, b - a) for batch in batches for a, b in slices(batch["text"])):
            found = read(*[values.to_pylist() for values in piece.columns[1:]])
            yield pa.record_batch([piece["row"], *[pa.array(found[name], types[name]) for name in fields]], names=["row", *fields])

    return unpacked(rows.mapInArrow(run, schema), keep, {name: F.col(name) for name in fields})
