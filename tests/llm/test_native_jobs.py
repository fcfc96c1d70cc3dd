"""Mixing, sharding and URL filters on small rows made up here."""

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import mixing, queries, sharding, url_rules


def test_targets_fill_up_by_weight(spark):
    sizes = {"a": 10, "b": 500, "c": 90, "d": 400, None: 100}
    out = {r["source"]: r["target"] for r in mixing.budgets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights, capped = dict(zip(sizes, (1, 2, 3, 1, 2))), set()
    while True:
        level = (1100 - sum(3 * sizes[s] for s in capped)) / sum(w for s, w in weights.items() if s not in capped)
        above = {s for s in sizes if s not in capped and level * weights[s] > 3 * sizes[s]}
        if not above:
            break
        capped |= above
    assert out == pytest.approx({s: 3 * sizes[s] if s in capped else level * weights[s] for s in sizes})


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [None, "x", "y", "z"][i % 4 if i % 3 else 1], int(n)) for i, n in enumerate(rng.integers(0, 50, 600))] + [(0, "x", 9)] * 3
    frame = spark.createDataFrame(rows, "id long, target string, words long")
    mixed = mixing.mix(frame, "id", "target", F.col("words"))
    out = mixed.collect()
    assert len(out) == len(rows) and sorted(out) == sorted(mixed.collect())
    taken, targets = Counter(), defaultdict(set)
    for r in out:
        assert r["taken"] <= 3 * r["size"] and abs(r["copies"] * r["size"] - r["taken"]) <= r["size"] / 2 + 1
        taken[r["source_size"]] += r["taken"]
        targets[r["source_size"]].add(r["target"])
    assert all(abs(taken[s] - t) <= 2 for s, (t,) in targets.items())
    assert mixing.mix(frame.limit(0), "id", "target", F.col("words")).count() == 0


def test_a_source_without_words_is_taken_once(spark):
    frame = spark.createDataFrame([(i, "silent", 0) for i in range(20)] + [(99, "loud", 7)], "id long, source string, words long")
    out = mixing.mix(frame, "id", "source", F.col("words")).filter("source = 'silent'").collect()
    assert [(r["taken"], r["copies"]) for r in out] == [(0, 1)] * 20


def test_matrix_keeps_all_totals(monkeypatch):
    monkeypatch.setattr(sharding, "ROUND_ROWS", 100)
    rows = [0, 7, 250, 3, 91]
    drawn = np.array(sharding.draw_counts(rows, 6, seed=1))
    assert drawn.sum(axis=1).tolist() == rows and np.ptp(drawn.sum(axis=0)) <= 1


def test_shards_are_even_and_whole(spark):
    frame = spark.range(1003).select((F.col("id") % 500).alias("shard"), F.lit("x").alias("text")).repartition(7)
    out = sharding.shuffle_into_shards(frame.withColumn("old", F.col("shard")), 10).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [100] * 7 + [101] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(r["old"] for r in out) == Counter(i % 500 for i in range(1003))
    assert sharding.shuffle_into_shards(frame.limit(0), 10).count() == 0


def test_whole_documents_are_dealt(spark, tmp_path, monkeypatch):
    texts = [None, "", "two words", "gr\u00fc\u00dfe"] * 30
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    dealt, shuffle = [], sharding.shuffle_into_shards
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda rows, shards: dealt.append(rows.columns) or shuffle(rows, shards))
    out = queries.document_shards(spark, str(tmp_path)).collect()
    assert dealt == [docs.columns]
    held = [(t or "").encode() for t in texts]
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in out) == [(i, len(t) + 16, crc32(t)) for i, t in enumerate(held)]
    assert Counter(r["shard"] for r in out) == {shard: 3 for shard in range(40)}


def test_longest_stated_rule_and_mined_rules_decide(spark):
    rules = [("allow", "com", "/"), ("block", "shop.com", "/en/"), ("allow", "www.shop.com", "/en/")]
    labelled = [(f"http://host{i % 7}.org/{'cheap/pills' if i % 3 == 0 else 'cheap' if i % 3 == 1 else 'pills'}/{i}", i % 3 == 0) for i in range(300)]
    mined = url_rules.mine_rules(spark.createDataFrame([*labelled, (None, True), ("x", None)], "url string, bad boolean"), 0.05, 0.9)
    urls = ["HTTP://Shop.COM/en/1", "http://www.shop.com/en/1?a", "http://a.shop.com/fr", "http://notshop.com", "http://new.org/pills/cheap/9", "http://new.org/cheap",
            None, "no scheme", "http://new.org/pills/cheap/10"]
    out = url_rules.judge_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "host long, url string").withColumnRenamed("host", "id"), "url", rules, mined)
    got = [tuple(r)[2:] for r in out.orderBy("id").collect()]
    assert got == [("shop.com", "/en/1", "shop.com/en/", "block"), ("www.shop.com", "/en/1", "www.shop.com/en/", "allow"), ("a.shop.com", "/fr", "com/", "allow"),
                   ("notshop.com", "", None, "allow"), ("new.org", "/pills/cheap/9", None, "block"), ("new.org", "/cheap", None, "allow"),
                   ("", "", None, "allow"), ("", "", None, "allow"), ("new.org", "/pills/cheap/10", None, "block")]


def test_no_labels_give_no_rules(spark):
    assert url_rules.mine_rules(spark.createDataFrame([], "url string, bad boolean"), 0.05, 0.9).count() == 0
