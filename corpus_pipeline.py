"""From raw documents to training shards, stage by stage.

Every stage takes what the one before kept, and its result is stored before the next
one reads it.  All stages but the last return the columns they were given; the last adds
``shard`` and ``slot``.  Missing texts and languages, repeated rows and empty tables are
fine: a document without text has no language and goes in the first stage.

    spark-submit corpus_pipeline.py /path/to/tables /path/to/output
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import contamination, language_id, mixing, sharding, simhash
from pitwall.llm.shared import Scratch, in_fold, packed, word_count

LEAST_CERTAINTY = 0.5
SHARDS = 40


def wrapped(docs: DataFrame) -> DataFrame:
    """The whole row as ``document`` beside its text, so that no extra column can clash with a result."""
    return docs.select(packed(docs, "document"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language is a toss-up."""
    model = language_id.train(docs.filter(~in_fold(F.col("doc_id"), 5, 0)))
    judged = language_id.identify(wrapped(docs), model, keep=["document"])
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY)
    return judged.filter(known).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows are told apart by a number of their own: a document without an id is kept if no
    other is like it, and so are different texts that share an id.  In a group, documents
    without an id come last.
    """
    scratch = Scratch(spark, "near-duplicates")
    rows = scratch.save(docs.select(packed(docs, "document"), F.monotonically_increasing_id().alias("row")), "numbered")
    groups = simhash.near_duplicates(rows.select("row", "document.text"), "row", "text", shingle_words=3, max_bits=2)
    rank = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "row")
    kept = groups.join(rows, "row").groupBy("component_id").agg(F.min(rank)["row"].alias("row")).select("row")
    return rows.join(kept, "row", "left_semi").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    marked = contamination.mark_passages(wrapped(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.filter(~contamination.is_contaminated()).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    rows = docs.select(packed(docs, "document"), "doc_id", "source")
    mixed = mixing.mix(rows, "doc_id", "source", word_count(F.col("document.text")))
    return mixed.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents uniformly into shards of equal row counts."""
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the sharded result."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for step, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{step}")
        scratch.drop(f"stage-{step - 1}")
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.partitionBy("shard").parquet(sys.argv[2])
