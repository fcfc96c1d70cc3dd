"""Ranked search against scores worked out for every document and query."""

import math
from collections import Counter

import numpy as np

from pitwall.llm import lexical_search


def plain_search(docs, queries, k):
    words = lambda text: Counter("".join(c if c.isalnum() or ord(c) > 127 else " " for c in text or "").lower().split())
    held = [(key, words(text)) for key, text in docs]
    n, total = sum(1 for _, w in held if w), sum(w.total() for _, w in held)
    holds = Counter(t for _, w in held for t in w)
    found = []
    for query, text in queries:
        scores = []
        for key, counts in held:
            part = 75 + 25 * counts.total() * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holds[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * part))
                        for t, times in words(text).items() if t in counts)
            if score:
                scores.append((-score, key is None, key))
        found += [(query, rank + 1, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:k])]
    return Counter(found)


def test_search_finds_the_best_of_all(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(3000)] + ["été", "Ab", "x1"]
    chances = 1 / np.arange(1, len(vocabulary) + 1)
    text = lambda n: " ".join(rng.choice(vocabulary, n, p=chances / chances.sum()))
    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(400)] + [(1000 + i, "the same-text, again AGAIN") for i in range(50)]
    docs += [(2000, text(20_000)), (2001, None), (2002, ""), (2003, "!?"), (None, "again"), (7, "again w1")]
    queries = [(i, text(25)) for i in range(30)] + [(90, "again the"), (90, "again the"), (91, None), (92, "unheard"), (93, "AB été x1 x1")]
    frame = spark.createDataFrame(docs, "doc long, text string").repartition(5)
    index = lexical_search.build_index(frame, "doc", "text")
    asked = spark.createDataFrame(queries, "score long, text string")
    want = plain_search(docs, queries, 10)
    for most in (2000, 7):
        monkeypatch.setattr(lexical_search, "QUERIES_IN_BLOCK", most)
        found = lexical_search.search(index, asked.withColumnRenamed("score", "query").withColumn("rank", asked["text"]), "text", k=10)
        assert found.columns == ["query", "text", "rank", "key", "score"]
        assert Counter((r["query"], r["rank"], r["key"], r["score"]) for r in found.collect()) == want


def test_empty_tables_find_nothing(spark):
    none = spark.createDataFrame([], "doc string, text string")
    some = spark.createDataFrame([("a", "word")], "doc string, text string")
    assert lexical_search.search(lexical_search.build_index(none, "doc", "text"), some, "text").count() == 0
    assert lexical_search.search(lexical_search.build_index(some, "doc", "text"), none, "text").count() == 0
