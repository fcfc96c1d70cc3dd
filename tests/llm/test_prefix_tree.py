"""The tree of shared beginnings against a plain tree over all prefixes; all chat turns are made up here."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitwall.llm import prefix_tree

TURNS = "conv_id long, turn long, role string, text string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        words = len(path[-1][1].split()) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * words
    digest = lambda path: hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p], digest(p)) for p, m in members.items())


def rows_of(tree) -> list[tuple]:
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in tree.collect())


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_tree_equals_a_plain_one(spark, shards):
    rng = np.random.default_rng(shards)
    said = [("user", "hello there"), ("user", "hi"), ("bot", "hello there"), ("", ""), ("bot", "one two three")]
    conversations = {int(c): [said[i] for i in rng.integers(0, 5, rng.integers(1, 6))] for c in rng.choice(400_000, 300, replace=False)}
    conversations |= {c: said * 20 for c in range(500_000, 500_200)} | {600_000: said * 20 + said[:1], 70: said[:2] * 50}
    rows = [(c, n, *t) for c, turns in conversations.items() for n, t in enumerate(turns)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        gathered = prefix_tree.gather_turns(spark.createDataFrame(rows, TURNS), "conv_id", "turn", "role", "text")
        assert rows_of(prefix_tree.build(gathered)) == plain_tree(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_missing_values_ties_and_empty_conversations(spark):
    rows = [(1, 5, "a", "later"), (1, None, None, "x y"), (2, 0, "", "x y"), (2, 9, "a", "later"), (2, 9, "a", "later"), (None, 0, "a", "lost")]
    gathered = prefix_tree.gather_turns(spark.createDataFrame(rows, TURNS), "conv_id", "turn", "role", "text")
    silent = spark.createDataFrame([(0,)], "conv_id long").selectExpr("conv_id", "cast(array() as array<struct<digest:string,words:long>>) as turns")
    first, later = ("", "x y"), ("a", "later")
    assert rows_of(prefix_tree.build(gathered.unionByName(silent))) == plain_tree({0: [], 1: [first, later], 2: [first, later, later]})


def test_no_conversations(spark):
    gathered = prefix_tree.gather_turns(spark.createDataFrame([], TURNS), "conv_id", "turn", "role", "text")
    assert prefix_tree.build(gathered).count() == 0
