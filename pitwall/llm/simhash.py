"""SimHash near-duplicates: covering locality-sensitive hashing over 64-bit fingerprints.

Two fingerprints within ``max_bits`` differing bits agree, for at least one of
``2 ** (max_bits + 1) - 1`` structured masks, on every bit that the mask keeps
(Pagh, "CoveringLSH", 2016): no pair within the radius can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.shared import Scratch, column

BITS = 64
SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority vote of the bits of all word shingles' XXH64 values; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle_words, len(words))
    spans = list(zip(starts[:len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist()))
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(spans), BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[at:at + BLOCK]], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(spans), bitorder="little").view("<u8")[0])


def covering_masks(max_bits: int) -> list[int]:
    """Masks of which at least one keeps none of any ``max_bits`` chosen bit positions.

    Each position gets a nonzero vector of ``max_bits + 1`` bits; the mask of a vector v
    keeps the positions whose own vector has an odd number of bits in common with v.
    """
    vectors = (1 << (max_bits + 1)) - 1
    own = [1 + i % vectors for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (own[i] & v).bit_count() % 2) for v in range(1, vectors + 1)]


def near_duplicates(docs: DataFrame, key: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits (0 to 3);
    ``component_id`` is the smallest key reachable by links.  Texts that are missing or
    have no words share fingerprint 0 and link like any other.  Rows may repeat; every
    row is returned.  An empty table gives an empty result.

    Equal fingerprints are one node.  Those that share a bucket of some mask are checked
    bit by bit without listing a bucket's pairs: two fingerprints lie within the radius
    exactly if they meet at a third value about halfway, which at most 65 fingerprints
    can reach for up to two bits.  So a huge group of near copies costs no more per
    document than a small one.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    scratch = Scratch(docs.sparkSession, "simhash")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.record_batch([batch["key"], pa.array(bits.view(np.int64))], names=["key", "bits"])

    rows = docs.select(column(key).alias("key"), column(text).alias("text"))
    prints = scratch.save(rows.mapInArrow(hashed, rows.select("key").schema.add("bits", "long")), "prints")
    nodes = scratch.save(prints.groupBy("bits").agg(F.min("key").alias("first")), "nodes")
    links = _links(nodes, max_bits, scratch)
    labels = connected_components(links, scratch)
    known = scratch.save(nodes.join(labels, nodes["first"] == labels["node"], "left")
                         .select("bits", F.coalesce("component", "first").alias("component")), "labels")
    return prints.join(known, "bits").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def _links(nodes: DataFrame, max_bits: int, scratch: Scratch) -> DataFrame:
    """Links that connect every pair of nodes within the radius, directly or through a common third."""
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    masks = F.array(*[F.lit(signed(m)).cast("long") for m in covering_masks(max_bits)])
    tables = nodes.select("bits", "first", F.posexplode(masks).alias("table", "mask")).withColumn(
        "bucket", F.col("bits").bitwiseAND(F.col("mask"))).drop("mask")
    shared = scratch.save(tables.groupBy("table", "bucket").agg(F.count("*").alias("n")).filter("n > 1").drop("n"), "shared")
    near = tables.join(shared, ["table", "bucket"]).select("bits", "first").distinct()

    half = max_bits // 2
    flips = [(0, 0)] + [(signed(sum(1 << i for i in at)), n) for n in range(1, max_bits - half + 1) for at in combinations(range(BITS), n)]
    steps = F.from_json(F.lit("[" + ",".join(f'{{"flip":{f},"steps":{n}}}' for f, n in flips) + "]"),
                        "array<struct<flip:long,steps:int>>")
    meeting = (near.select("bits", "first", F.inline(steps))
               .select(F.col("bits").bitwiseXOR(F.col("flip")).alias("middle"), "first", "steps")
               .groupBy("middle")
               .agg(F.min(F.when(F.col("steps") <= half, F.col("first"))).alias("b"), F.collect_set("first").alias("all")))
    return meeting.filter(F.col("b").isNotNull() & (F.size("all") > 1)).select(F.explode("all").alias("a"), "b")
