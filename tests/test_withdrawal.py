"""Taking a drop back leaves every stored table as a rebuild from the other drops."""

import pytest
from pyspark.sql import functions as F
from pitwall.plans.ingest import WITHDRAWN_SCHEMA, load_fact_drop, open_store, read_table, run_ingest_batch
from pitwall.plans.tables import dimension_state
from pitwall.schemas import DATASETS
from pitwall.sinks.tables import overwrite_partitions
from pitwall.sources.feed import drop_dates


def _feed_without(spark, feed_dir, out, dropped):
    for spec in DATASETS.values():
        raw = spark.read.parquet(f"{feed_dir}/{spec.raw_table}.parquet")
        raw.filter(F.col("file_date") != dropped).write.parquet(f"{out}/{spec.raw_table}.parquet")
    return str(out)


def test_a_drop_taken_back_is_not_loaded_again(spark, small_feed_dir):
    store = open_store(spark)
    note = spark.createDataFrame([("2021-03-28", None)], WITHDRAWN_SCHEMA)
    overwrite_partitions(note, store.withdrawn, ["file_date"])
    with pytest.raises(ValueError, match="taken back"):
        run_ingest_batch(spark, small_feed_dir, store, "2021-03-28")
