"""Benchmark decontamination: one Aho-Corasick automaton over normalised test questions and answers."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import repeat

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import Scratch, annotate, column

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
NORMAL = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
BLOCK_WORDS = 200_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


def mark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                  window: int = 13, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Find every benchmark passage in every text.

    A passage is ``window`` consecutive words of an item, or the whole item if it is
    shorter; case, punctuation and spacing make no difference.  Adds

    - ``n_words``: words of the text (0 if it is missing),
    - ``hits``: stretches of words covered by passages, in text order and never
      touching: ``first_word`` and ``words`` count words, ``start`` and ``end`` are
      character offsets in the original text,
    - ``items``: the different ids of the items found; an item without an id still marks
      words, but isn't listed.

    Columns of these names are replaced.  Items without words match nothing; an empty
    benchmark leaves every text clean.

    A benchmark of up to ``block_words`` words makes one automaton, built once and
    broadcast, and each text is scanned once.  A larger one is taken in blocks of that
    size, each adding to what those before it found.
    """
    kind = benchmark.schema[item].dataType.simpleString()
    fields = {"n_words": "long", "hits": "array<struct<first_word:int,words:int,start:int,end:int>>", "items": f"array<{kind}>"}
    scratch = Scratch(docs.sparkSession, "passages")
    marked = docs
    for turn, automaton in enumerate(_automata(benchmark.select(column(item), column(item_text)), window, block_words)):
        if turn:
            marked = scratch.save(marked, f"block-{turn}")
            scratch.drop(f"block-{turn - 1}")
        marked = annotate(marked, text, _scanner(docs.sparkSession.sparkContext.broadcast(automaton)), fields,
                          given=("hits", "items") if turn else ())
    return marked


def _automata(items: DataFrame, window: int, block_words: int) -> Iterator[tuple]:
    """Pairs of word numbers and automaton for blocks of the benchmark; one empty pair if it has no words."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple, set] = {}
    held, made = 0, False
    for key, text in items.toLocalIterator():
        codes = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        for at in range(max(1, len(codes) - window + 1) if codes else 0):
            owners.setdefault(tuple(codes[at:at + window]), set()).add(key)
        held += len(codes)
        if held >= block_words:
            yield _automaton(numbers, owners)
            numbers, owners, held, made = {}, {}, 0, True
    if owners or not made:
        yield _automaton(numbers, owners)


def _automaton(numbers: dict[bytes, int], owners: dict[tuple, set]) -> tuple:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for passage, keys in owners.items():
        automaton.add_word(passage, (len(passage), keys))
    automaton.make_automaton()
    return numbers, automaton


def _scanner(shared):
    """A reader that merges a block's hits with earlier ones."""

    def scan(texts: Sequence[str | None], earlier: Sequence = (), found: Sequence = ()) -> dict[str, Sequence]:
        numbers, automaton = shared.value
        out: dict[str, list] = {"n_words": [], "hits": [], "items": []}
        for i, text in enumerate(texts):
            codes = tuple(map(numbers.get, words_of(text), repeat(0)))
            spans = [(h["first_word"], h["first_word"] + h["words"]) for h in earlier[i]] if earlier else []
            items = set(found[i]) if found else set()
            for last, (length, keys) in automaton.iter(codes) if len(automaton) else ():
                spans.append((last + 1 - length, last + 1))
                items |= keys
            out["n_words"].append(len(codes))
            out["hits"].append(_stretches(text, spans))
            out["items"].append([k for k in items if k is not None])
        return out

    return scan


def _stretches(text: str | None, spans: list[tuple[int, int]]) -> list[dict]:
    """Overlapping or touching word spans as one, with their place in the original text."""
    merged: list[list[int]] = []
    for first, end in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([first, end])
    if not merged:
        return []
    places = [m.span() for m in WORD.finditer(text)]
    return [{"first_word": a, "words": b - a, "start": places[a][0], "end": places[b - 1][1]} for a, b in merged]


def is_contaminated(one_in: int = 20) -> Column:
    """Whether at least one word in ``one_in`` lies in a benchmark passage."""
    return (hit_words() > 0) & (one_in * hit_words() >= F.col("n_words"))


def hit_words() -> Column:
    return F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["words"])
