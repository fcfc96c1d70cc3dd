"""Readers for the feed's own file formats.

The feed delivers CSV (with or without a header line, one file or a folder of
parts) and JSON (one object per line, or multi-line arrays).  Readers take the
fixed schema of the dataset; values that do not parse become NULL (PERMISSIVE
mode) and the rest of the row survives.  An empty CSV field is NULL; the feed's
``\\N`` marker stays text unless ``null_value`` asks otherwise, since loading
jobs keep it as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# File format and reader options of each dataset as the feed delivers it.  Names may
# hold quotes (doubled) and line breaks; lap times are numbers, so their files can be split.
NAMES_CSV = {"header": "true", "multiLine": "true", "escape": '"'}
FEED_FORMATS = {
    "circuits": ("csv", NAMES_CSV),
    "races": ("csv", NAMES_CSV),
    "constructors": ("json", {}),
    "drivers": ("json", {}),
    "results": ("json", {}),
    "pit_stops": ("json", {"multiLine": "true"}),
    "lap_times": ("csv", {"header": "false"}),
    "qualifying": ("json", {"multiLine": "true"}),
}


def read_feed_files(spark: SparkSession, root: str, dataset: str, schema: T.StructType) -> DataFrame:
    """All drops of a dataset from the feed's own files, ``<root>/<dataset>/file_date=<drop>/``."""
    kind, options = FEED_FORMATS[dataset]
    return spark.read.format(kind).options(**options).schema(schema).load(f"{root.rstrip('/')}/{dataset}")


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
             null_value: str | None = None) -> DataFrame:
    """A CSV file or folder of headerless parts under a fixed schema."""
    reader = spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """CSV with no schema and no header option: columns ``_c0``... are text and a
    header line is an ordinary row."""
    return spark.read.csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One JSON object per line, under a fixed (possibly nested) schema."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_json_multiline(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Multi-line JSON (arrays of objects), from one file or a folder of files."""
    return spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE").json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with the schema inferred by the reader (columns come out alphabetical)."""
    return spark.read.json(path)


def describe_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: 1-based ordinal, name and Spark's simple type name."""
    schema = T.StructType([T.StructField("ordinal", T.IntegerType()),
                           T.StructField("column_name", T.StringType()),
                           T.StructField("data_type", T.StringType())])
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, schema)
