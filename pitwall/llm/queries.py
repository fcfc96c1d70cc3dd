"""The corpus jobs over a folder of tables: each reads its whole table and returns one row per item."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import contamination, epsilon_join, kneser_ney, language_id, lexical_search, line_dedup, main_text, mixing, packing, sharding, simhash, url_rules
from pitwall.llm.shared import in_fold, word_count

SHARDS = 40
LONGEST_NGRAM = 3
HOUSE_RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
]


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return simhash.near_duplicates(docs, "doc_id", "text", shingle_words=3, max_bits=2)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from the labelled documents outside the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = language_id.train(docs.filter(~held_out))
    return language_id.identify(docs, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    marked = contamination.mark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    names = F.array_sort(F.col("items").cast("array<string>"))
    return marked.select("doc_id", "n_words", contamination.hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
                         contamination.is_contaminated().alias("contaminated"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return mixing.mix(docs, "doc_id", "source", word_count(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A uniform shuffle of the whole documents into shards whose row counts differ by one at most.

    Size and checksum are taken from the texts as they lie in their shards.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit(""))
    return sharding.shuffle_into_shards(docs, SHARDS).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its URL, by the house rules or by what labelled documents teach.

    A page's URL ends in the number of the document it was made from, which leads to the
    document's label; documents of low quality and toxic ones are bad.
    """
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    number = F.regexp_extract(url_rules.path_of(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    labelled = pages.join(labels, number.try_cast("long") == F.col("doc_id")).select("url", "bad")
    mined = url_rules.mine_rules(labelled, min_support=0.002, min_confidence=0.5)
    return url_rules.judge_urls(pages, "url", HOUSE_RULES, mined)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return main_text.extract_main_text(pages, keep=["page_id", "url"])


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's number of near-duplicates and its group."""
    return epsilon_join.near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding", least_cosine=0.95)


def document_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's log10 probability under a trigram model learned from six sevenths of the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    model = kneser_ney.train(docs.filter(~held_out), order=LONGEST_NGRAM)
    return kneser_ney.score(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without the lines that repeat, or nearly repeat, an earlier line of the corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, "doc_id", "text")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each token of the documents lies in training sequences of at most 1,024 tokens.

    The vocabulary is read from the folder that ``TOKENIZER_DIR`` names.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sequences = packing.pack(docs, "text", f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", longest=1024, keep=["doc_id"])
    return sequences.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that answer each benchmark item best, by the words they share."""
    index = lexical_search.build_index(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return lexical_search.search(index, items, "text", k=20).select("item_id", "rank", F.col("key").alias("doc_id"), "score")
