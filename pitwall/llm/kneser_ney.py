"""Interpolated modified Kneser-Ney model of any order over words.

Two overlapping n-grams make one of the next length, so each is keyed by their two rows in
the table of the shorter ones: keys are exact at every length.  Counts are gathered from all training texts: partial counts leave each task as sorted,
compressed blocks, dealt out by the leading bits of a hash, and are merged into sorted hash
arrays.  The model is as large as the corpus makes it, so it is neither collected nor
broadcast; workers map its files into memory and look up each batch's distinct words and
n-grams (Chen and Goodman, 1999; Heafield, "KenLM", 2011).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.hash_files import HashTable, pack, unpack, write_part
from pitwall.llm.shared import Scratch, annotate, column, slices

# Neither is a word, as words hold no white space.
START, END = (xxhash.xxh64_intdigest(mark) for mark in (b"\t", b"\n"))
MOST_PART_BITS = 12
SPREAD = 0x9E3779B97F4A7C15
GATHER = pow(SPREAD, -1, 1 << 64)
BLOCK = "part int, role int, n long, keys binary, counts binary"
FOUND = f"{BLOCK}, name string, census array<long>"
MOST_ROWS = 1 << 32
# What blocks say of an n-gram: how many words precede it, how many follow it once, twice and more often, and how often the last do.
OWN, PRECEDE, FOLLOW, OFTEN = -1, 0, 1, 4


@dataclass
class NgramModel:
    """One table for each length of n-gram with what all lookups share.

    An n-gram's count is, below the longest, the number of different words before it; one
    that begins a text has none there and keeps its plain count.
    """

    words: HashTable  # hash, occurrences, count, sum of the counts that it is the context of, weight it then leaves to shorter contexts
    grams: list[HashTable]  # from pairs on: mixed pair of rows, count, and for all but the longest the last two of the above
    discounts: list[list[float]]  # for words, pairs and so on
    tokens: int
    types: int
    pairs: int
    word_types: list[int]  # words with counts 1, 2 and more


def discounts(census: Sequence[int]) -> list[float]:
    """What to take off counts of 1, 2 and more, from how many entries have counts 1 to 4.

    Tables too small to show all four counts take off half of each step instead.
    """
    one, two, three, four = census
    if min(census) == 0:
        return [0.5, 1.0, 1.5]
    y = one / (one + 2 * two)
    raw = [1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three]
    return [min(max(d, 0.0), float(k)) for k, d in enumerate(raw, 1)]


def train(docs: DataFrame, text: str = "text", order: int = 2) -> NgramModel:
    """Count every text; a missing one counts as empty.  An empty table gives a model that knows no word.

    ``order`` is the length of the longest n-grams, at least 2: a word is judged by up to ``order - 1`` words before it.
    """
    if order < 2:
        raise ValueError(f"order must be at least 2, got {order}")
    scratch = Scratch(docs.sparkSession, "kneser-ney")
    texts = docs.select(column(text).cast("string").alias("text"))
    last = texts.select(F.spark_partition_id().alias("at")).agg(F.max("at")).first()[0]
    bits = min(MOST_PART_BITS, max(1, (last or 0).bit_length()))

    vocabulary = texts.mapInArrow(_counter(bits, []), BLOCK).groupBy("part").applyInArrow(
        _word_writer(f"{scratch.path}/grams-1"), "part int, name string, n long, tokens long")
    parts = sorted(tuple(r) for r in scratch.save(vocabulary, "vocabulary").toLocalIterator())
    tables = [HashTable(f"{scratch.path}/grams-1", bits, ("<u8",), [p[:3] for p in parts])]

    counted = []
    for length in range(2, order + 1):
        folder = f"{scratch.path}/grams-{length}"
        counted.append(scratch.save(texts.mapInArrow(_counter(bits, tables), BLOCK).groupBy("part").applyInArrow(
            _gram_writer(folder, tables[-1], length == order), FOUND), f"counted-{length}"))
        files, census = _files(counted[-1])
        tables.append(HashTable(folder, bits, ("<u8",), files))
        scratch.free_shuffles()

    levels, off = [tables[-1]], [discounts(census[:4])]
    follow = counted[-1]
    for length in range(order - 1, 0, -1):
        # Every part of the table has a row here, also one whose n-grams are whole texts, which nothing precedes or follows.
        facts = counted[length - 1].filter("name is null")
        if length < order - 1:
            facts = facts.unionByName(follow.filter("name is null"))
        if length > 1:
            facts = facts.unionByName(counted[length - 2].filter("name is not null"))
        follow = scratch.save(facts.drop("name", "census").groupBy("part").applyInArrow(
            _weight_writer(tables[length - 1], tables[length - 2] if length > 1 else None, off[0]), FOUND), f"weighted-{length}")
        files, census = _files(follow)
        levels.insert(0, HashTable(tables[length - 1].folder, bits, (*(("<u8",) if length == 1 else ()), "<u8", "<u8", "<f8"), files))
        off.insert(0, discounts(census[:4]))
        scratch.drop(f"counted-{length + 1}", f"weighted-{length + 1}")
    scratch.drop("weighted-1")
    return NgramModel(levels[0], levels[1:], off, sum(p[3] for p in parts), max(sum(p[2] for p in parts) - 1, 0),
                      sum(n for _, _, n in tables[1].parts), [census[0], census[1], sum(census[2:])])


def _files(found: DataFrame) -> tuple[list[tuple[int, str, int]], list[int]]:
    """The written parts in order, and how many of their entries have counts 1 to 4 and more."""
    rows = sorted(tuple(r) for r in found.filter("name is not null").select("part", "name", "n", "census").toLocalIterator())
    return [r[:3] for r in rows], [sum(r[3][k] for r in rows) for k in range(5)]


def score(docs: DataFrame, model: NgramModel, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add the text's log10 probability and its parts to every row.

    - ``n_tokens``: words plus one end; ``n_known``: those that the training texts hold,
    - ``base_score``: log10 probability by single words with add-one smoothing,
    - ``score``: log10 probability by the model, end included,
    - ``perplexity``: 10 to the power of minus ``score`` per token.

    A missing text counts as empty.  ``keep`` names the columns to return beside these,
    all by default; columns that have one of the names are replaced.
    """

    def read(texts: Sequence[str | None]) -> dict[str, Sequence]:
        out: dict[str, list] = {"n_tokens": [], "n_known": [], "base_score": [], "score": []}
        for lengths, hashes, now, before in _token_slices(pa.array(texts, pa.string())):
            first = np.cumsum(lengths) - lengths
            row, count, preceding, total, weight = model.words.find(hashes)
            known = count > 0
            base = np.log10((count + 1.0) / (model.tokens + model.types + 1.0))
            chance = _alone(model, preceding)[now]
            at, place = np.arange(len(now)), _places(lengths)
            context, last, total, weight = row[before], row[now], total[before], weight[before]
            for table, off in zip(model.grams, model.discounts[1:]):
                keys, inverse = np.unique(_joined(context, last), return_inverse=True)
                usable = (context >= 0) & (last >= 0)
                found, seen, *rest = (np.where(usable, values[inverse], none) for values, none in zip(table.find(keys), (-1, 0, 0, 0)))
                taken = np.array([0.0, *off])[np.minimum(seen, 3)]
                chance[at] = np.where(total > 0, (seen - taken) / np.maximum(total, 1) + weight * chance[at], chance[at])
                if rest:
                    later = np.flatnonzero(place > 0)
                    context, last, total, weight = found[later - 1], found[later], rest[0][later - 1], rest[1][later - 1]
                    at, place = at[later], place[later] - 1
            out["n_tokens"].extend(lengths)
            out["n_known"].extend(np.add.reduceat(known[now].astype(np.int64), first))
            out["base_score"].extend(np.add.reduceat(base[now], first))
            out["score"].extend(np.add.reduceat(np.log10(chance), first))
        return out

    scored = annotate(docs, text, read, {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}, keep)
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def _alone(model: NgramModel, preceding: np.ndarray) -> np.ndarray:
    """Probability of words without context, by how many different words they follow; the rest is shared by all and one unknown."""
    total = model.pairs
    if not total:
        return np.full(len(preceding), 1 / (model.types + 1))
    taken = np.array([0.0, *model.discounts[0]])[np.minimum(preceding, 3)]
    left = sum(d * n for d, n in zip(model.discounts[0], model.word_types)) / total
    return (preceding - taken) / total + left / (model.types + 1)


def _token_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Tokens of the texts, some at a time.

    Gives each text's number of tokens (its words and one end), the distinct tokens' hashes,
    and for every token the places of itself and of the one before it in that list.
    """
    texts = texts.fill_null("")
    for start, end in slices(texts):
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts[start:end]))
        words = split.flatten()
        owner = np.repeat(np.arange(end - start), np.asarray(split.value_lengths()))
        filled = np.asarray(pc.binary_length(words)) > 0
        coded = words.filter(pa.array(filled)).dictionary_encode()
        owner = owner[filled]
        hashes = [xxhash.xxh64_intdigest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()]
        lengths = np.bincount(owner, minlength=end - start) + 1
        now = np.full(lengths.sum(), len(hashes))
        now[np.arange(len(owner)) + owner] = np.asarray(coded.indices)
        before = np.roll(now, 1)
        before[np.cumsum(lengths) - lengths] = len(hashes) + 1
        yield lengths, np.array([*hashes, END, START], np.uint64), now, before


def _places(lengths: np.ndarray) -> np.ndarray:
    """Each token's place in its text."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _joined(context: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of the n-grams made of two overlapping ones, given by their rows."""
    return (context.astype(np.uint64) << np.uint64(32) | last.astype(np.uint64) & np.uint64(0xFFFFFFFF)) * np.uint64(SPREAD)


def _counter(bits: int, tables: list[HashTable]) -> Callable:
    """Partial counts of each batch's words or, given the tables of all shorter n-grams, of its n-grams."""
    tables = list(tables)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = [], []
            for lengths, hashes, now, before in _token_slices(batch["text"]):
                if not tables:
                    found = hashes, np.bincount(now, minlength=len(hashes))
                else:
                    rows, place = tables[0].find(hashes)[0], _places(lengths)
                    context, last = rows[before], rows[now]
                    for table in tables[1:]:
                        held, inverse = np.unique(_joined(context, last), return_inverse=True)
                        rows, later = table.find(held)[0][inverse], np.flatnonzero(place > 0)
                        context, last, place = rows[later - 1], rows[later], place[later] - 1
                    found = np.unique(_joined(context, last), return_counts=True)
                keys.append(found[0])
                counts.append(found[1])
            if keys:
                yield from _blocks(*_summed(np.concatenate(keys), np.concatenate(counts)), bits, _steps if tables else None)

    return count


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _blocks(keys: np.ndarray, counts: np.ndarray, bits: int, fold: Callable | None) -> Iterator[pa.RecordBatch]:
    """Ascending keys and their counts, cut by leading bits; ``fold`` turns a block's keys into values that take less space."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64)
    for a, b in _runs(part) if len(part) else ():
        if fold:
            yield _block(int(part[a]), 0, *fold(keys[a:b], counts[a:b]), ascending=False)
        else:
            yield _block(int(part[a]), 0, keys[a:b], counts[a:b])


def _steps(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows behind n-gram keys, ordered by context: above, the step from the context before; below, the last word or n-gram."""
    pairs = keys * np.uint64(GATHER)
    order = np.argsort(pairs)
    pairs = pairs[order]
    context = pairs >> np.uint64(32)
    return np.diff(context, prepend=np.uint64(0)) << np.uint64(32) | pairs & np.uint64(0xFFFFFFFF), counts[order]


def _keys(steps: np.ndarray) -> np.ndarray:
    """The n-gram keys again."""
    return _joined(np.cumsum(steps >> np.uint64(32), dtype=np.uint64), steps)


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(values, prepend=values[:1] - 1, append=values[-1:] + 1))
    return zip(edges[:-1].tolist(), edges[1:].tolist())


def _block(part: int, role: int, keys: np.ndarray, counts: np.ndarray, ascending: bool = True) -> pa.RecordBatch:
    return pa.record_batch({"part": pa.array([part], pa.int32()), "role": pa.array([role], pa.int32()), "n": pa.array([len(keys)], pa.int64()),
                            "keys": [pack(keys.astype("<u8"), ascending)], "counts": [pack(counts.astype("<u8"))]})


def _read(table: pa.Table, role: int = 0, unfold: Callable | None = None) -> tuple[np.ndarray, np.ndarray]:
    rows = [r for r in table.select(["role", "n", "keys", "counts"]).to_pylist() if r["role"] == role]
    keys = [unfold(unpack(r["keys"], "<u8", r["n"])) if unfold else unpack(r["keys"], "<u8", r["n"], ascending=True) for r in rows]
    counts = [unpack(r["counts"], "<u8", r["n"]).astype(np.int64) for r in rows]
    return _summed(np.concatenate([np.zeros(0, "<u8"), *keys]), np.concatenate([np.zeros(0, np.int64), *counts]))


def _word_writer(folder: str) -> Callable:
    def write(table: pa.Table) -> pa.Table:
        keys, counts = _read(table)
        return pa.table({"part": table["part"][:1].cast(pa.int32()), "name": [write_part(folder, keys, counts.astype("<u8"))],
                         "n": [len(keys)], "tokens": [int(counts.sum())]})

    return write


def _gram_writer(folder: str, shorter: HashTable, longest: bool) -> Callable:
    """Write a part of an n-gram table and pass on how many different words precede each shorter n-gram there.

    The longest n-grams also tell what follows the shorter ones.
    """
    _check_rows(shorter)

    def write(table: pa.Table) -> pa.Table:
        keys, counts = _read(table, unfold=_keys)
        sides = [(PRECEDE, *np.unique(keys * np.uint64(GATHER) & np.uint64(0xFFFFFFFF), return_counts=True))]
        return _written(table["part"][0].as_py(), write_part(folder, keys, counts.astype("<u8")), counts,
                        _passed_on(shorter, sides + (_following(keys, counts) if longest else [])))

    return write


def _check_rows(table: HashTable) -> None:
    rows = sum(n for _, _, n in table.parts)
    if rows >= MOST_ROWS:
        raise ValueError(f"{rows} different n-grams of one length are too many to number with 32 bits; train a lower order")


def _following(keys: np.ndarray, counts: np.ndarray) -> list[tuple]:
    """For every context, how many n-grams of counts 1, 2 and more it begins, and the sum of the last."""
    context = keys * np.uint64(GATHER) >> np.uint64(32)
    often = counts > 2
    return [*((FOLLOW + k, *np.unique(context[np.minimum(counts, 3) == k + 1], return_counts=True)) for k in range(3)),
            (OFTEN, *_summed(context[often], counts[often]))]


def _passed_on(shorter: HashTable, sides: list[tuple]) -> list[pa.RecordBatch]:
    """Blocks of facts on rows of the shorter n-grams' table, for the parts that hold those rows."""
    ends = np.cumsum([n for _, _, n in shorter.parts])
    blocks = []
    for role, rows, values in sides:
        owner = np.searchsorted(ends, rows.astype(np.int64), side="right")
        blocks += [_block(shorter.parts[owner[a]][0], role, rows[a:b], values[a:b]) for a, b in (_runs(owner) if len(rows) else ())]
    return blocks


def _written(part: int, name: str, counts: np.ndarray, blocks: list[pa.RecordBatch]) -> pa.Table:
    """A row for the written part, then the blocks it passes on."""
    census = [*(int((counts == k).sum()) for k in range(1, 5)), int((counts > 4).sum())]
    own = pa.record_batch({"part": pa.array([part], pa.int32()), "role": pa.array([OWN], pa.int32()), "n": pa.array([len(counts)], pa.int64()),
                           "keys": [b""], "counts": [b""]})
    found = pa.Table.from_batches([own, *blocks])
    return (found.append_column("name", pa.array([name, *[None] * (len(found) - 1)], pa.string()))
            .append_column("census", pa.array([census, *[None] * (len(found) - 1)], pa.list_(pa.int64()))))


def _weight_writer(grams: HashTable, shorter: HashTable | None, off: list[float]) -> Callable:
    """Write beside a part's keys everything that scoring needs of its n-grams, and pass on what follows the shorter ones."""
    base = dict(zip([p[0] for p in grams.parts], np.cumsum([0, *(p[2] for p in grams.parts)]).tolist()))
    names = {number: (name, n) for number, name, n in grams.parts}

    def write(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        name, n = names[part]
        keys, plain = grams.columns(name)
        preceding, total, left = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)

        def facts(role: int) -> tuple[np.ndarray, np.ndarray]:
            rows, values = _read(table, role)
            return rows.astype(np.int64) - base[part], values

        rows, times = facts(PRECEDE)
        preceding[rows] = times
        for k, discount in enumerate(off):
            rows, times = facts(FOLLOW + k)
            left[rows] += discount * times
            total[rows] += (k + 1) * times.astype(np.int64) if k < 2 else 0
        rows, sums = facts(OFTEN)
        total[rows] += sums.astype(np.int64)
        counts = np.where(preceding > 0, preceding, plain).astype(np.int64)
        columns = [*([] if shorter else [plain]), counts.astype("<u8"), total.astype("<u8"), left / np.maximum(total, 1)]
        return _written(part, write_part(grams.folder, name, *columns), counts, _passed_on(shorter, _following(np.asarray(keys), counts)) if shorter else [])

    return write
