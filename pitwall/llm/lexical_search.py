"""Ranked search by words, with small sketches that bound every document's score.

A document's sketch is a short row of bytes.  Each word hashes to one of them, which holds
the highest impact of all words that share it.  Multiplying the sketches of many documents
with the weights of many queries gives upper bounds of all their scores at once.  Exact
scores are then worked out from the highest bound down, until no bound reaches the worst of
the best documents found (Bruch et al., "An approximate algorithm for maximum inner product
search over streaming sparse vectors", 2023).
"""

from __future__ import annotations

import re
import zlib
from bisect import insort
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from pitwall.llm.shared import Scratch, column, packed, slices, unpacked

TERM_CHARS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
TERM = re.compile(TERM_CHARS.encode())
WIDTH = 2048
IMPACT_STEP = 4000
DOCS_AT_ONCE = 1024
INDEX_BYTES = 2_000_000
TERMS_IN_BLOCK = 200_000
QUERIES_IN_BLOCK = 2000
ROUNDING = 1.001


class Index(NamedTuple):
    """A searchable table: one row per document, with how many have a word and how many words they have in all."""

    rows: DataFrame
    documents: int
    words: int


def terms_of(text: bytes | None) -> Counter:
    """The words of a UTF-8 text and how often each occurs; only A to Z are lower-cased."""
    return Counter(TERM.findall((text or b"").lower()))


def impact(times, length_part):
    """What a word adds to a score per unit of its weight; it grows with ``times`` and stays below 1,000,000."""
    return 1_000_000_000 * times // (1000 * times + 12 * length_part)


def build_index(docs: DataFrame, key: str, text: str) -> Index:
    """Store each document's words, their counts and its sketch.

    ``key`` is a number or a string that orders equal scores.  A missing text has no words.
    The whole table is read twice, once to count all words and once to index them.
    """
    scratch = Scratch(docs.sparkSession, "search-index")
    rows = docs.select(column(key).alias("key"), column(text).cast("string").alias("text"))
    size = F.coalesce(F.regexp_count("text", F.lit(TERM_CHARS)), F.lit(0)).cast("long")
    documents, words = rows.select(size.alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (batch.slice(a, b - a) for batch in batches for a, b in slices(batch["text"], INDEX_BYTES)):
            found = [terms_of(t) for t in piece["text"].to_pylist()]
            each = np.array([len(f) for f in found])
            flat = [t for f in found for t in f]
            times = np.fromiter((n for f in found for n in f.values()), np.int64, len(flat))
            parts = np.array([75 + 25 * f.total() * documents // max(words, 1) for f in found])
            slots = {t: zlib.crc32(t) % WIDTH for t in set(flat)}
            sketches = np.zeros((len(found), WIDTH), np.uint8)
            cells = np.repeat(np.arange(len(found)) * WIDTH, each) + np.fromiter(map(slots.__getitem__, flat), np.int64, len(flat))
            np.maximum.at(sketches.ravel(), cells, (impact(times, np.repeat(parts, each)) // IMPACT_STEP + 1).astype(np.uint8))
            ends = pa.array(np.concatenate([[0], np.cumsum(each)]), pa.int32())
            yield pa.record_batch([piece["key"], pa.array(parts, pa.int64()),
                                   pa.ListArray.from_arrays(ends, pa.array(flat, pa.binary()).cast(pa.string())),
                                   pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()).cast(pa.int32())), pa.array([s.tobytes() for s in sketches], pa.binary())],
                                  names=["key", "length_part", "terms", "times", "sketch"])

    schema = StructType([rows.schema["key"], *DataType.fromDDL("length_part long, terms array<string>, times array<int>, sketch binary")])
    binary = rows.select("key", F.col("text").cast("binary").alias("text"))
    return Index(scratch.save(binary.mapInArrow(read, schema), "documents"), documents, words)


def search(index: Index, queries: DataFrame, text: str, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each query, with scores above zero.

    Adds ``rank`` (from 1), ``key`` (the document's) and ``score`` to the queries' columns,
    replacing any of the same names.  Equal scores are ordered by key, a missing one last.
    Each row of ``queries`` is asked on its own, repeated ones too; one without a known
    word finds nothing.

    A word occurring ``t`` times adds ``w * impact(t, m)`` each time it is asked for.  Its
    weight ``w`` falls with the documents that hold it, and ``m`` grows with the length of
    the document.  Queries are asked in blocks of about 200,000 different words or 2,000
    queries; the index is read once per block.  A task returns no more than ``k`` documents
    per query.
    """
    scratch = Scratch(queries.sparkSession, "search")
    asked = scratch.save(queries.select(packed(queries, "query"), F.monotonically_increasing_id().alias("id"),
                                        F.regexp_extract_all(F.translate(column(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                                                             F.lit(TERM_CHARS), F.lit(0)).alias("terms")), "queries")
    wanted = asked.select("id", F.explode("terms").alias("term")).groupBy("id", "term").agg(F.count("*").alias("asked"))
    known = index.rows.select(F.explode("terms").alias("term")).join(wanted.select("term").distinct(), "term", "left_semi")
    weight = F.floor(1000 * F.log((2 * F.lit(index.documents) + 2) / (2 * F.col("n") + 1)))
    weights = known.groupBy("term").agg(F.count("*").alias("n")).select("term", weight.alias("weight"))
    wanted = scratch.save(wanted.join(weights, "term"), "words")

    blocks = 1 + max(wanted.count() // TERMS_IN_BLOCK, asked.count() // QUERIES_IN_BLOCK)
    best = None
    for block in range(blocks):
        mine = wanted.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        found = rank_block(index.rows, mine.collect(), k)
        best = found if best is None else best.unionByName(found)
    order = Window.partitionBy("id").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    ranked = scratch.save(best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k), "best")
    return unpacked(ranked.join(asked.select("id", "query"), "id"), queries.columns,
                    {"rank": F.col("rank"), "key": F.col("key"), "score": F.col("score")}, row="query")


def rank_block(rows: DataFrame, words: Sequence, k: int) -> DataFrame:
    """Each task's best ``k`` documents for each query of a block, as ``id``, ``key`` and ``score``."""
    ids = sorted({r["id"] for r in words})
    place = {query: at for at, query in enumerate(ids)}
    number = {term: at for at, term in enumerate(sorted({r["term"] for r in words}))}
    vocabulary = pa.array(number, pa.string())
    terms: list[dict[int, int]] = [{} for _ in ids]
    lookup = np.zeros((WIDTH, len(ids)), np.float32)
    for r in words:
        at, weight = place[r["id"]], r["weight"] * r["asked"]
        terms[at][number[r["term"]]] = weight
        lookup[zlib.crc32(r["term"].encode()) % WIDTH, at] += weight

    schema = StructType().add("id", "long").add(rows.schema["key"]).add("score", "long")
    out = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in ids]
        least = np.ones(len(ids))
        for piece in (b.slice(at, DOCS_AT_ONCE) for b in batches for at in range(0, len(b), DOCS_AT_ONCE)):
            score_piece(piece, terms, vocabulary, lookup, best, least, k)
        found = [(query, key, -score) for query, top in zip(ids, best) for score, _, key in top]
        if found:
            yield pa.record_batch([pa.array(values, field.type) for values, field in zip(zip(*found), out)], schema=out)

    return rows.select("key", "length_part", "terms", "times", "sketch").mapInArrow(read, schema)


def score_piece(piece: pa.RecordBatch, terms: list[dict[int, int]], vocabulary: pa.Array, lookup: np.ndarray,
                best: list[list[tuple]], least: np.ndarray, k: int) -> None:
    """Let some documents into the ``best`` of each query; ``least`` is the score they have to reach."""
    sketches = np.frombuffer(b"".join(piece["sketch"].to_pylist()), np.uint8).reshape(-1, WIDTH)
    bounds = sketches.astype(np.float32) @ lookup * np.float32(IMPACT_STEP * ROUNDING)
    keys, held = piece["key"].to_pylist(), {}
    asked = pc.fill_null(pc.index_in(piece["terms"].flatten(), vocabulary), -1).to_numpy()
    sizes = pc.list_value_length(piece["terms"]).to_numpy()
    impacts = impact(piece["times"].flatten().to_numpy().astype(np.int64), np.repeat(piece["length_part"].to_numpy(), sizes))[asked >= 0]
    ends = np.concatenate([[0], np.cumsum(asked >= 0)])[np.concatenate([[0], np.cumsum(sizes)])]
    asked = asked[asked >= 0]
    for query in np.flatnonzero((bounds >= least).any(axis=0)):
        top, bound, weights = best[query], bounds[:, query], terms[query]
        near = np.flatnonzero(bound >= least[query])
        for doc in near[np.argsort(-bound[near])].tolist():
            if bound[doc] < least[query]:
                break
            if doc not in held:
                mine = slice(ends[doc], ends[doc + 1])
                held[doc] = dict(zip(asked[mine].tolist(), impacts[mine].tolist()))
            adds = held[doc]
            score = sum([weights[term] * adds[term] for term in weights.keys() & adds.keys()])
            if score >= least[query]:
                insort(top, (-score, keys[doc] is None, keys[doc]))
                del top[k:]
                if len(top) == k:
                    least[query] = -top[-1][0]
