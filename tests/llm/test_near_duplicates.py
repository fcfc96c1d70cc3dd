"""SimHash and embedding near-duplicates against plain comparisons of all pairs."""

import numpy as np
import pytest

from pitwall.llm import epsilon_join, simhash


def smallest_reachable(keys, linked):
    label = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_every_close_pair_agrees_on_some_mask():
    for radius in range(4):
        masks = simhash.covering_masks(radius)
        rng = np.random.default_rng(radius)
        for _ in range(200):
            flipped = sum(1 << int(i) for i in rng.choice(64, radius, replace=False))
            assert any(mask & flipped == 0 for mask in masks)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_simhash_groups_match_all_pairs(spark, max_bits):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(30)]
    base = list(rng.choice(words, 200))
    texts = [None, "", " \t ", "one", "one", "Two words", "two\nWORDS"]
    for _ in range(60):
        copy = list(base)
        for at in rng.integers(0, 200, rng.integers(0, 4)):
            copy[at] = str(rng.choice(words))
        texts.append(" ".join(copy))
    rows = [(i, t) for i, t in enumerate(texts)]
    out = simhash.near_duplicates(spark.createDataFrame(rows, "doc long, body string"), "doc", "body", 3, max_bits).collect()
    prints = {r["doc"]: int(r["fingerprint"], 16) for r in out}
    assert prints == {i: simhash.fingerprint(t, 3) for i, t in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits]
    assert {r["doc"]: r["component_id"] for r in out} == smallest_reachable(prints, linked)


def test_simhash_of_an_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc long, body string"), "doc", "body", 3, 2).count() == 0


def test_embedding_groups_match_all_pairs(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(20, 8))
    vectors = [(c + rng.normal(size=8) * 0.12).tolist() for c in centres for _ in range(15)]
    vectors += [vectors[0], [2 * x for x in vectors[0]], None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None], [1.0, 2.0], [2.0, 4.0]]
    rows = list(enumerate(vectors))
    frame = spark.createDataFrame(rows, "id long, v array<double>")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    linked = [(a, b) for a in unit for b in unit if a < b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.95]
    label = smallest_reachable([i for i, _ in rows], linked)
    for block_rows in (8192, 50):
        out = epsilon_join.near_duplicates(frame, "id", "v", block_rows=block_rows).collect()
        assert {r["id"]: r["component_id"] for r in out} == label
        assert {r["id"]: r["n_links"] for r in out} == {i: sum(i in pair for pair in linked) for i, _ in rows}
        assert all(r["kept"] == (r["id"] == r["component_id"]) for r in out)


def test_embeddings_of_an_empty_table(spark):
    assert epsilon_join.near_duplicates(spark.createDataFrame([], "id long, v array<double>"), "id", "v").count() == 0
