"""SQL tables declared over feed files in place, without copying data.

Each dataset's files sit under ``<root>/<dataset>/file_date=<drop>/``, so the
drop is a partition column and a query on one drop reads one folder.  The
catalog tracks the partitions, so a newly arrived drop folder is registered
with ``refresh_drops``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall.schemas import DATASETS, LOAD_ORDER
from pitwall.sources.files import FEED_FORMATS

def ddl(schema: T.StructType) -> str:
    """Column list of a CREATE TABLE statement for ``schema``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def declare_feed_table(spark: SparkSession, database: str, dataset: str, root: str) -> str:
    """Declare ``<database>.raw_<dataset>`` over the files under ``<root>/<dataset>``."""
    fmt, options = FEED_FORMATS[dataset]
    spec = DATASETS[dataset]
    name = f"`{database}`.`{spec.raw_table}`"
    opts = ", ".join(f"'{k}' '{v}'" for k, v in options.items())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({ddl(spec.raw_schema)}, `file_date` string) USING {fmt} "
        f"{'OPTIONS (' + opts + ')' if opts else ''} PARTITIONED BY (file_date) "
        f"LOCATION '{root.rstrip('/')}/{dataset}'"
    )
    refresh_drops(spark, name)
    return name


def refresh_drops(spark: SparkSession, table: str) -> None:
    """Register drop folders that arrived since the table was declared."""
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def declare_feed_tables(spark: SparkSession, database: str, root: str) -> dict[str, str]:
    """Declare all eight raw tables; returns dataset -> qualified table name."""
    return {d: declare_feed_table(spark, database, d, root) for d in LOAD_ORDER}


def rows_per_drop(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Rows per dataset and drop, counted through the declared SQL tables."""
    parts = [f"SELECT '{d}' AS table_name, file_date, count(*) AS rows FROM {t} GROUP BY file_date"
             for d, t in tables.items()]
    return spark.sql(" UNION ALL ".join(parts))
