"""The tree of shared beginnings of conversations, built shard by shard around a skeleton.

Conversations that start alike can share work: the turns they have in common need to be
read only once.  Every distinct sequence of first turns is a node of the tree.

Each conversation becomes a path, a string of turn digests, and paths are dealt to shards
by ranges.  The paths at which ranges begin, the splitters, form a small tree of their own,
the skeleton.  A node that isn't on it has all its members in one shard, which finishes it
in one pass over its sorted paths.  Only nodes on the skeleton can reach into several
shards; each shard returns its part of them, and the parts are added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import Scratch, column, word_count

DIGEST = 32
SPLITTER_TURNS = 64
BLOCK_BITS = 16
ROWS_OUT = 20_000
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def turn_key(role: Column, text: Column) -> Column:
    """What tells turns apart, a digest of role and text, with the number of words; missing values are empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.struct(F.md5(F.concat(F.length(role), F.lit(" "), role, text)).alias("digest"), word_count(text).alias("words"))


def gather_turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation, ``conv_id`` and its ``turns`` in order, from a table of turns.

    A missing turn number comes first; turns with equal numbers are ordered by their
    digest, so that reruns agree.  Rows without a conversation belong to none and are left
    out.  Texts are digested before they are gathered, so a turn takes about 50 bytes.
    """
    keyed = rows.filter(column(conversation).isNotNull()).select(
        column(conversation).cast("long").alias("conv_id"),
        F.struct(column(turn).isNotNull().alias("numbered"), column(turn).alias("number"), turn_key(column(role), column(text)).alias("key")).alias("turn"))
    return keyed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn"))["key"].alias("turns"))


def build(conversations: DataFrame) -> DataFrame:
    """The nodes of the tree, one row each, from rows of ``conv_id`` and ``turns`` as ``gather_turns`` returns them.

    A node is the first ``depth`` turns of its smallest member, ``conv_id``; its members are
    the conversations that begin so.  Further columns: ``parent_conv_id`` (the parent's
    smallest member; null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes without children at or below it), ``saved_tokens`` (over all nodes at or below
    it, the words of the last turn for every member but one) and ``ends_sha256`` (SHA-256 of
    the ids of members that end there, ascending and joined by commas).  Ids must be
    unique.  A conversation without turns ends at the root.  No conversations, no nodes.

    Equal conversations are merged before they are dealt, in blocks of at most 65,536 ids,
    so a large group of copies is a few rows.  Splitters are cut after 64 turns, which
    bounds the skeleton by 64 nodes per shard; it steers only who finishes a node.
    """
    spark = conversations.sparkSession
    scratch = Scratch(spark, "prefix-tree")
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    copies = scratch.save(
        conversations.select("conv_id", F.array_join(F.col("turns")["digest"], "").alias("path"), F.col("turns")["words"].alias("words"))
        .groupBy("path", F.shiftright("conv_id", BLOCK_BITS).alias("block"))
        .agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), F.array_join(ids, ",").alias("ids"), F.first("words").alias("words")), "copies")

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    starts = copies.select(F.substring("path", 1, DIGEST * SPLITTER_TURNS).alias("path")).repartitionByRange(shards, "path")
    splitters = sorted({r["path"] for r in starts.groupBy(F.spark_partition_id()).agg(F.min("path").alias("path")).collect()})
    skeleton = skeleton_of(splitters)

    @F.pandas_udf("int")
    def shard_of(paths: pd.Series) -> pd.Series:
        return paths.map(lambda path: max(bisect_right(splitters, path) - 1, 0))

    dealt = copies.withColumn("shard", shard_of("path")).repartitionById(shards, F.col("shard")).sortWithinPartitions("path", "block")
    found = scratch.save(dealt.mapInArrow(lambda batches: walk(batches, skeleton), f"{NODE}, on_skeleton int, below_skeleton int, words long"), "nodes")
    scratch.drop("copies")

    parts = found.filter("on_skeleton is not null").groupBy("on_skeleton").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("ends_sha256").alias("ends_sha256"), F.max("words").alias("words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    joined = add_up({r["on_skeleton"]: r.asDict() for r in parts.collect()}, skeleton)
    top = scratch.save(spark.createDataFrame(joined, f"{NODE}, node int"), "skeleton")
    parents = top.select(F.col("node").alias("below_skeleton"), F.col("conv_id").alias("above"))
    names = [c.split()[0] for c in NODE.split(", ")]
    rest = found.filter("on_skeleton is null").join(parents, "below_skeleton", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return top.select(*names).unionByName(rest.select(*names))


def skeleton_of(splitters: list[str]) -> dict[tuple[int, str], int]:
    """Number the nodes on the splitters' paths, by parent and digest; the root is 0 and parents come before children."""
    nodes: dict[tuple[int, str], int] = {}
    for path in splitters:
        node = 0
        for at in range(0, len(path), DIGEST):
            node = nodes.setdefault((node, path[at:at + DIGEST]), len(nodes) + 1)
    return nodes


class Node:
    """An open node: what is known of it from the paths read so far."""

    __slots__ = ("digest", "words", "number", "first", "members", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, digest: str, words: int, number: int | None):
        self.digest, self.words, self.number = digest, words, number
        self.first, self.members, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.waiting = None, []

    def add(self, first: int, members: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.members += members

    def end_here(self, ids: str) -> None:
        if self.ends is None:
            self.ends = hashlib.sha256(ids.encode())
        else:
            self.ends.update(b"," + ids.encode())


def walk(batches: Iterator[pa.RecordBatch], skeleton: dict[tuple[int, str], int]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes of one shard, given its paths in order; nodes on the skeleton are returned as they stand.

    Only the nodes of the current path are open.  A finished node waits for its parent,
    whose smallest member may still come; children of skeleton nodes don't wait.
    """
    names = [c.split()[0] for c in NODE.split(", ")] + ["on_skeleton", "below_skeleton", "words"]
    kinds = [pa.string() if n == "ends_sha256" else pa.int32() if n.endswith("_skeleton") else pa.int64() for n in names]
    out: list[tuple] = []

    def close(depth: int) -> None:
        while len(open_nodes) > depth:
            node, parent = open_nodes.pop(), open_nodes[-1] if open_nodes else None
            level, ends = len(open_nodes), node.ends.hexdigest() if node.ends else None
            out.extend((*row[:2], node.first, *row[3:]) for row in node.waiting)
            if node.number is not None:
                out.append((node.first, level, None, node.members, node.children, node.leaves, node.saved, ends, node.number, None, node.words))
            else:
                node.leaves += not node.children
                node.saved += (node.members - 1) * node.words
                row = (node.first, level, None, node.members, node.children, node.leaves, node.saved, ends or hashlib.sha256().hexdigest(), None, parent.number, None)
                (parent.waiting if parent.number is None else out).append(row)
                parent.children += 1
            if parent:
                parent.add(node.first, node.members)
                parent.leaves += node.leaves
                parent.saved += node.saved

    def flush() -> pa.RecordBatch:
        batch = pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*out), kinds)], names=names)
        out.clear()
        return batch

    open_nodes: list[Node] = []
    for batch in batches:
        for path, n, first, ids, words in zip(*[batch[c].to_pylist() for c in ("path", "n", "first", "ids", "words")]):
            if not open_nodes:
                open_nodes.append(Node("", 0, 0))
            turns = [path[at:at + DIGEST] for at in range(0, len(path), DIGEST)]
            shared = 0
            while shared < min(len(turns), len(open_nodes) - 1) and open_nodes[shared + 1].digest == turns[shared]:
                shared += 1
            close(shared + 1)
            for digest, count in zip(turns[shared:], words[shared:]):
                above = open_nodes[-1].number
                open_nodes.append(Node(digest, count, None if above is None else skeleton.get((above, digest))))
            open_nodes[-1].add(first, n)
            open_nodes[-1].end_here(ids)
            if len(out) >= ROWS_OUT:
                yield flush()
    close(0)
    if out:
        yield flush()


def add_up(parts: dict[int, dict], skeleton: dict[tuple[int, str], int]) -> list[tuple]:
    """Finish the skeleton's nodes from the leaves up: what lies beside the skeleton is counted already."""
    parent = {node: above for (above, _), node in skeleton.items()}
    leaves, saved, children = ({node: 0 for node in parts} for _ in range(3))
    for node in sorted(parts, reverse=True):
        part = parts[node]
        leaves[node] += part["n_children"] + children[node] == 0
        saved[node] += (part["n_convs"] - 1) * part["words"] if node else 0
        if node:
            above = parent[node]
            leaves[above], saved[above], children[above] = leaves[above] + leaves[node], saved[above] + saved[node], children[above] + 1
    return [(p["conv_id"], p["depth"], parts[parent[node]]["conv_id"] if node else None, p["n_convs"], p["n_children"] + children[node],
             p["n_leaves"] + leaves[node], p["saved_tokens"] + saved[node], p["ends_sha256"] or hashlib.sha256().hexdigest(), node)
            for node, p in parts.items()]
