"""Language, scoring, decontamination, line and page jobs on small rows made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pitwall.llm import contamination, kneser_ney, language_id, line_dedup, main_text


def texts(spark, values, extra=""):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "doc long, text string")


def test_languages_are_told_apart(spark):
    rng = np.random.default_rng(1)
    alphabets = {"aa": "abcde", "bb": "defgh", "cc": "äöüße"}
    rows = [(name, " ".join("".join(rng.choice(list(letters), 5)) for _ in range(12))) for name, letters in alphabets.items() for _ in range(40)]
    model = language_id.train(spark.createDataFrame(rows[::2] + [(None, "x"), ("aa", None)], "lang string, text string"))
    judged = spark.createDataFrame(rows[1::2], "score string, text string")
    assert all(r["lang_pred"] == name and r["score"] > 0.5 for r, (name, _) in zip(language_id.identify(judged, model).collect(), rows[1::2]))
    odd = language_id.identify(texts(spark, [None, "", "12 %%", "a" * 250_001]), model).collect()
    assert [(r["lang_pred"], r["score"]) for r in odd[:3]] == [("und", 0.0)] * 3
    assert odd[3]["lang_pred"] == "aa"


def test_language_model_without_rows(spark):
    model = language_id.train(spark.createDataFrame([], "lang string, text string"))
    assert language_id.identify(texts(spark, ["abc"]), model).first()["lang_pred"] == "und"


def test_scores_are_those_of_the_formula(spark):
    rng = np.random.default_rng(2)
    rows = [" ".join(rng.choice(list("abcdefghijklmnop"), rng.integers(1, 30), p=np.arange(1, 17) / 136)) for _ in range(40)] + [None, " ", "A a"]
    model = kneser_ney.train(texts(spark, rows))
    scored = {r["doc"]: r for r in kneser_ney.score(texts(spark, rows + ["unseen a"]), model).collect()}
    tokens = [(t or "").lower().split() + ["</s>"] for t in rows]
    words, pairs = Counter(w for t in tokens for w in t), Counter(p for t in tokens for p in zip(["<s>", *t], t))
    preceding, context = Counter(w for _, w in pairs), Counter()
    off = lambda counts: [0.0, *kneser_ney.discounts([sum(v == k for v in counts.values()) for k in (1, 2, 3, 4)])]
    pair_off, word_off, left = off(pairs), off(preceding), Counter()
    for (a, _), n in pairs.items():
        context[a] += n
        left[a] += pair_off[min(n, 3)]
    spare = sum(word_off[min(n, 3)] for n in preceding.values()) / len(pairs)
    alone = lambda w: (preceding[w] - word_off[min(preceding[w], 3)]) / len(pairs) + spare / (len(words) + 1)
    chance = lambda a, w: alone(w) if not context[a] else (pairs[a, w] - pair_off[min(pairs[a, w], 3)] + left[a] * alone(w)) / context[a]
    for i, t in enumerate([*tokens, ["unseen", "a", "</s>"]]):
        assert scored[i]["score"] == pytest.approx(sum(math.log10(chance(a, w)) for a, w in zip(["<s>", *t], t)))
        assert scored[i]["base_score"] == pytest.approx(sum(math.log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in t))
        assert (scored[i]["n_tokens"], scored[i]["n_known"]) == (len(t), sum(w in words for w in t))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_longer_contexts_are_scored_by_the_formula(spark, order):
    rng = np.random.default_rng(3)
    rows = [" ".join(rng.choice(list("abcdef"), rng.integers(1, 30), p=np.arange(1, 7) / 21)) for _ in range(40)] + [None, "rare", "a b"]
    asked = [*rows, "unseen a b c", "f e d unseen f e d c"]
    model = kneser_ney.train(texts(spark, rows), order=order)
    scored = {r["doc"]: r["score"] for r in kneser_ney.score(texts(spark, asked), model).collect()}
    framed = [("<s>", *(t or "").split(), "</s>") for t in asked]
    plain = [Counter(t[i:i + n] for t in framed[:len(rows)] for i in range(len(t) - n + 1)) for n in range(order + 1)]
    levels = {order: plain[order]}
    for n in range(order - 1, 0, -1):
        before = Counter(g[1:] for g in plain[n + 1])
        levels[n] = Counter({g: before[g] or plain[n][g] for g in plain[n] if g != ("<s>",)})
    off = {n: [0.0, *kneser_ney.discounts([sum(v == k for v in c.values()) for k in (1, 2, 3, 4)])] for n, c in levels.items()}
    total, left = Counter(), Counter()
    for n, counts in levels.items():
        for gram, count in counts.items():
            total[gram[:-1]] += count
            left[gram[:-1]] += off[n][min(count, 3)]

    def chance(gram):
        shorter = chance(gram[1:]) if len(gram) > 1 else 1 / (len(levels[1]) + 1)
        count = levels[len(gram)][gram]
        return (count - off[len(gram)][min(count, 3)] + left[gram[:-1]] * shorter) / total[gram[:-1]] if total[gram[:-1]] else shorter

    for i, t in enumerate(framed):
        assert scored[i] == pytest.approx(sum(math.log10(chance(t[max(0, at - order + 1):at + 1])) for at in range(1, len(t))))


def test_a_model_without_texts_scores_evenly(spark):
    model = kneser_ney.train(texts(spark, []))
    assert kneser_ney.score(texts(spark, ["a b", None]), model).select("n_tokens", "score").collect() == [(3, 0.0), (1, 0.0)]


@pytest.mark.parametrize("block_words", [200_000, 5])
def test_passages_are_marked_in_place(spark, block_words):
    items = spark.createDataFrame([(1, "a b c d e"), (2, "Short one"), (None, "z z"), (3, None), (4, "...")], "item long, question string")
    rows = ["x A, b; C d? y", None, "", "short-ONE short", "a b", "zz z z", "b c d e"]
    marked = contamination.mark_passages(texts(spark, rows), items, item="item", item_text="question", window=4, block_words=block_words)
    out = {r["doc"]: r for r in marked.withColumn("bad", contamination.is_contaminated()).collect()}
    assert [[rows[i][h["start"]:h["end"]] for h in out[i]["hits"]] for i in range(7)] == [["A, b; C d"], [], [], ["short-ONE"], [], ["z z"], ["b c d e"]]
    assert [out[i]["items"] for i in range(7)] == [[1], [], [], [2], [], [], [1]]
    assert [out[i]["bad"] for i in range(7)] == [True, False, False, True, False, True, True]


def test_repeated_lines_go_where_an_earlier_one_matches(spark):
    long_line = " ".join(f"word{i}" for i in range(20))
    near = long_line.replace("word3 ", "other ")
    rows = [f"{long_line}\nfirst only", None, "", f"first  ONLY\n\n{near}\nnew line here", f"{near}\n{long_line} a b c d e f"]
    out = line_dedup.remove_repeated_lines(texts(spark, rows), "doc", "text").orderBy("doc").collect()
    assert [r["text"] for r in out] == [rows[0], None, "", "\nnew line here", f"{long_line} a b c d e f"]
    assert [r["n_removed"] for r in out] == [0, 0, 0, 2, 1]


def test_article_text_is_all_that_stays(spark):
    story = "A long sentence, with commas, follows here. " * 8
    page = (f"<html><head><title>T</title><script>if (a < b) x('</p>')</script></head><body><header>Site</header><nav><a>Home</a></nav>"
            f"<div class='cookie-notice'><p>{story}</p></div><div id=content><h1>Head &amp; line</h1><p>{story}<br>end<p>Next  <b>one</b>.\n</p>"
            f"<ul><li>short<li>list</ul><form><input><label>Mail</label></form></div><section id='comments'><p>{story}</p></section><footer>(c)</footer>")
    frame = spark.createDataFrame([(page,), (None,), ("",), ("plain &lt;text",), ("<a href='cut",)], "html string")
    out = [r["text"] for r in main_text.extract_main_text(frame).collect()]
    assert out == [f"Head & line\n{story}end\nNext one.\nshort\nlist", "", "", "plain <text", ""]


def test_a_page_without_a_wrapper_keeps_its_lists_and_tables():
    long = "A sentence of the article, with commas, goes on for a while. " * 5
    page = f"<body><nav>Home</nav><p>{long}</p><ul><li>first point<li>second point</ul><div class=ads>Buy</div><table><tr><td>cell</table><p>{long}</p></body>"
    assert main_text.main_text(page).split("\n") == [long.strip(), "first point", "second point", "cell", long.strip()]


def test_a_deeply_nested_page_is_read_in_one_pass():
    assert main_text.main_text("<div>word " * 100_000).split() == ["word"] * 100_000


def test_pages_of_an_empty_table_and_clashing_names(spark):
    pages = spark.createDataFrame([("<article><p>A long enough sentence, really.</p></article>", 5, "kept")], "html string, n_chars int, row string")
    assert [tuple(r) for r in main_text.extract_main_text(pages, keep=["n_chars", "row"]).collect()] == [("kept", "A long enough sentence, really.", 31)]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_documents_without_a_key_keep_their_lines(spark):
    frame = spark.createDataFrame([(None, "one two three\nonly here"), (1, "one two three"), (2, "one two three\nsome more words")], "doc long, text string")
    out = {r["doc"]: (r["text"], r["n_removed"]) for r in line_dedup.remove_repeated_lines(frame, "doc", "text").collect()}
    assert out == {None: ("one two three\nonly here", 0), 1: ("one two three", 0), 2: ("some more words", 1)}


@pytest.mark.parametrize("listed", [1, 2])
def test_repeated_lines_equal_a_comparison_of_all_pairs(spark, monkeypatch, listed):
    monkeypatch.setattr(line_dedup, "LISTED", listed)
    monkeypatch.setattr(line_dedup, "SETS_IN_PART", 100)
    chance = random.Random(5)
    rows = ["\n".join(" ".join(chance.sample("abcdefghijkl", chance.randint(1, 11))) for _ in range(4)) for _ in range(150)]
    seen, expected = [], []
    for row in rows:
        sets = [set(line.split()) for line in row.split("\n")]
        gone = [any(len(s & e) >= 0.8 * len(s | e) - 1e-9 for e in seen + sets[:i]) for i, s in enumerate(sets)]
        seen += sets
        expected.append("\n".join(line for line, left_out in zip(row.split("\n"), gone) if not left_out))
    out = line_dedup.remove_repeated_lines(texts(spark, rows), "doc", "text").orderBy("doc").collect()
    assert [r["text"] for r in out] == expected


def test_lines_to_compare_are_read_without_moving_whole_texts(spark, monkeypatch):
    plans, save = {}, line_dedup.Scratch.save

    def watched(self, df, name, *rest):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return save(self, df, name, *rest)

    monkeypatch.setattr(line_dedup.Scratch, "save", watched)
    rows = ["one two three four five six", "one two three four five seven", "one two three four five six eight\tTwo"]
    out = line_dedup.remove_repeated_lines(texts(spark, rows), "doc", "text").orderBy("doc").collect()
    assert [r["n_removed"] for r in out] == [0, 0, 1]
    listed = [plan for name, plan in plans.items() if name.startswith("listed")]
    assert listed and not any("Join" in plan for plan in listed)


def test_texts_meet_their_kept_lines_without_a_second_copy(spark):
    out = line_dedup.remove_repeated_lines(texts(spark, ["one two\nthree four", "one two"]), "doc", "text")
    plan = out._jdf.queryExecution().executedPlan().toString()
    above, below = re.split(r"\w+Join ", plan, maxsplit=1)
    assert "split(" in above and "split(" not in below
