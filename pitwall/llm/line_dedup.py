"""Near-duplicate lines across documents, by an exact set-similarity join.

A line is the set of its words.  Words are ordered by rarity; two lines whose Jaccard
similarity reaches the threshold share a word among the rarest few of each (prefix filter).
Lengths, positions and two 64-bit parity sketches rule out most other pairs before the words
themselves are compared (Xiao et al., "Efficient similarity joins", 2008).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.hash_files import pack, unpack
from pitwall.llm.shared import Scratch, column, packed, unpacked

SKETCH_BITS = 20
WORD_BITS = 44
PART_BITS = 30
SLICE_LINES = 1 << 15
SETS_IN_PART = 100_000
# Size of the table that tells which lines are compared word by word, and the tasks that fill it.
MARK_BITS = 26
MARKING_TASKS = 8
# Earlier sets that a set lists for each rare word; if none of them matches, all others follow.
LISTED = 2
SETS = "doc long, line int, words long, size int, parity long, parity2 long, prefix array<long>"
COLUMNS = {"word": "<u8", "doc": "<i8", "line": "<i4", "size": "<i4", "at": "<i4", "parity": "<u8", "parity2": "<u8"}
POSTS = "part long, n long, " + ", ".join(f"{name} binary" for name in COLUMNS)
LINES = "doc long, line int, text binary"
PAIRS = "doc long, line int, other_doc long, other_line int, more boolean"


def remove_repeated_lines(docs: DataFrame, key: str, text: str, threshold: float = 0.8) -> DataFrame:
    """Remove every line that repeats, or nearly repeats, an earlier one.

    Lines are compared as sets of words, A to Z in lower case; earlier means a smaller
    integer key, then a smaller line number.  A line goes if any earlier line, itself
    removed or not, has a Jaccard similarity of at least ``threshold``.  Lines without words
    stay.  Replaces the text by what is left of it and adds ``n_lines`` and ``n_removed``,
    replacing columns of these names.  A missing text stays missing and has no lines.  Rows
    with equal keys and texts are one document; an empty table stays empty.  A document without
    a key has no place in the order: it keeps all its lines, and no other loses any to it.

    Equal lines are one set.  Sets that share a rare word meet in one place, where each
    lists a few earlier ones that may match it.  Only sets that match none of those, and
    had more, meet all earlier ones: large groups of near copies never list all their pairs.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    texts = docs.select(column(key).cast("long").alias("doc"), column(text).cast("string").alias("text")).filter("text is not null and doc is not null")
    rarity = docs.sparkSession.sparkContext.broadcast(_frequencies(texts))
    place = F.struct("doc", "line")
    lines = texts.mapInArrow(_line_sets(rarity, threshold), SETS)
    sets = scratch.save(lines.groupBy("words", "size").agg(F.min(place).alias("first"), F.min_by(F.struct("parity", "parity2", "prefix"), place).alias("rest"))
                        .select("first.*", "size", "rest.*"), "sets")
    scratch.free_shuffles()

    parts = 1 + sets.count() // SETS_IN_PART
    pairs = scratch.save(sets.mapInArrow(_by_rare_word(parts), POSTS).groupBy("part").applyInArrow(_likely_pairs(threshold), PAIRS), "pairs")
    scratch.free_shuffles()
    late = scratch.save(_verified(pairs, texts, threshold, scratch, "listed"), "late")
    scratch.drop("listed-texts")
    scratch.free_shuffles()
    unsettled = pairs.filter("more").select("doc", "line").distinct().join(late, ["doc", "line"], "left_anti")
    # Stored, so that Spark knows when they are few and need not shuffle all others.
    unsettled = scratch.save(sets.join(unsettled, ["doc", "line"], "left_semi"), "unsettled")
    if not unsettled.isEmpty():
        met = scratch.save(_all_pairs(sets, unsettled, threshold), "met")
        scratch.free_shuffles()
        late = late.unionByName(_verified(met, texts, threshold, scratch, "met"))

    firsts = sets.select("doc", "line").join(late, ["doc", "line"], "left_anti")
    kept = scratch.save(firsts.groupBy("doc").agg(F.collect_set("line").alias("kept")), "kept")
    scratch.drop("sets", "pairs", "late", "unsettled", "met", "met-texts")
    scratch.free_shuffles()
    rows = docs.select(packed(docs), column(key).cast("long").alias("doc")).join(kept.withColumnRenamed("doc", "of"), F.col("doc") == F.col("of"), "left")
    judged = rows.select("row", "doc", F.split(F.col("row").getField(text).cast("string"), "\n", -1).alias("lines"),
                         F.coalesce("kept", F.array().cast("array<int>")).alias("kept"))
    marked = judged.withColumn("left", F.filter("lines", lambda line, i: F.col("doc").isNull() | F.array_contains("kept", i) | ~line.rlike(r"[^\x20\x09-\x0D]")))
    return unpacked(marked, docs.columns, {
        text: F.array_join("left", "\n"), "n_lines": F.coalesce(F.size("lines"), F.lit(0)),
        "n_removed": F.coalesce(F.size("lines") - F.size("left"), F.lit(0))})


def _by_rare_word(parts: int):
    """Each set once for every rare word of it, in packed blocks for the part of the words it belongs to."""

    def packed_blocks(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = pa.Table.from_batches(held).combine_chunks()
        prefix = sets["prefix"].combine_chunks()
        counts = np.asarray(prefix.value_lengths()).astype(np.int64)
        word = np.asarray(prefix.flatten()).astype(np.uint64)
        order = np.argsort(word)
        owner = np.repeat(np.arange(len(counts)), counts)[order]
        at = (np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts))[order]
        columns = [word[order], *(np.asarray(sets[name])[owner] for name in ("doc", "line", "size")), at.astype(np.int32), *(np.asarray(sets[name])[owner] for name in ("parity", "parity2"))]
        part = (columns[0] >> np.uint64(WORD_BITS - PART_BITS)).astype(np.int64) * parts >> PART_BITS
        edges = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(part)]
        for low, high in zip(edges, edges[1:]):
            blocks = [[pack(values[low:high], ascending=i == 0)] for i, values in enumerate(columns)]
            yield pa.record_batch([pa.array([part[low]], pa.int64()), pa.array([high - low], pa.int64()), *blocks], names=["part", "n", *COLUMNS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= SETS_IN_PART:
                yield from packed_blocks(held)
                held = []
        if held:
            yield from packed_blocks(held)

    return run


def _likely_pairs(threshold: float):
    """Earlier sets that each set may match, a few for every word they share, and whether there were more."""

    def run(table: pa.Table) -> pa.Table:
        blocks = zip(*(table[name].to_pylist() for name in ("n", *COLUMNS)))
        read = [[unpack(data, kind, n, ascending=i == 0) for i, (data, kind) in enumerate(zip(block, COLUMNS.values()))] for n, *block in blocks]
        word, doc, line, size, at, parity, parity2 = (np.concatenate(values) for values in zip(*read))
        order = np.lexsort((size, word))
        word, doc, line, size, at, parity, parity2 = (values[order] for values in (word, doc, line, size, at, parity, parity2))
        first = np.flatnonzero(np.diff(word, prepend=~word[:1]) != 0)
        place = np.arange(len(word)) - np.repeat(first, np.diff(first, append=len(word)))
        listed, found = np.zeros(len(word), np.int64), []
        one, step = np.flatnonzero(place > 0), 1
        while len(one):
            other = one - step
            # Sizes ascend: a set too small for this one has only smaller ones before it.
            one = one[size[other] >= threshold * size[one] - 1e-9]
            other = one - step
            both = size[one] + size[other]
            overlap = np.ceil(both * (threshold / (1 + threshold)) - 1e-9).astype(np.int64)
            likely = np.bitwise_count(parity[one] ^ parity[other]) <= both - 2 * overlap
            a, b, overlap = one[likely], other[likely], overlap[likely]
            likely = ((np.bitwise_count(parity2[a] ^ parity2[b]) <= size[a] + size[b] - 2 * overlap)
                      & (np.minimum(size[a] - at[a], size[b] - at[b]) >= overlap))
            a, b = a[likely], b[likely]
            a_later = (doc[a] > doc[b]) | (doc[a] == doc[b]) & (line[a] > line[b])
            for late, early in ((a[a_later], b[a_later]), (b[~a_later], a[~a_later])):
                few = listed[late] < LISTED
                found.append((late[few], early[few]))
                listed[late] += 1
            step += 1
            one = one[place[one] >= step]
        late, early = (np.concatenate(side).astype(np.int64) for side in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        return pa.table({"doc": doc[late], "line": line[late], "other_doc": doc[early], "other_line": line[early], "more": listed[late] > LISTED})

    return run


def _all_pairs(sets: DataFrame, chosen: DataFrame, threshold: float) -> DataFrame:
    """The chosen sets with all earlier ones that they may match."""
    facts = ["doc", "line", "size", "parity", "parity2", "at"]
    others = _posts(sets).select("word", F.struct(*facts).alias("other"))
    met = _posts(chosen).join(others, "word").filter(_may_match(threshold))
    return met.select("doc", "line", F.col("other.doc").alias("other_doc"), F.col("other.line").alias("other_line"))


def _posts(sets: DataFrame) -> DataFrame:
    return sets.select("doc", "line", "size", "parity", "parity2", F.posexplode("prefix").alias("at", "word"))


def _slots(doc: np.ndarray, line: np.ndarray) -> np.ndarray:
    mixed = doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + line.astype(np.uint64)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed >> np.uint64(64 - MARK_BITS)


def _marked(places: DataFrame) -> Broadcast:
    """A table of bits, of fixed size, that holds every given place of a line and lets few others through."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << MARK_BITS, bool)
        for batch in batches:
            bits[_slots(np.asarray(batch["doc"]), np.asarray(batch["line"]))] = True
        for at, piece in enumerate(np.split(np.packbits(bits), 64)):
            yield pa.record_batch({"at": [at], "bits": [pack(piece)]})

    def either(table: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce([unpack(b, "u1", 1 << MARK_BITS - 9) for b in table["bits"].to_pylist()])
        return pa.table({"at": table["at"][:1], "bits": [pack(bits)]})

    pieces = places.coalesce(MARKING_TASKS).mapInArrow(mark, "at long, bits binary").groupBy("at").applyInArrow(either, "at long, bits binary")
    marks = np.zeros((64, 1 << MARK_BITS - 9), np.uint8)
    for at, found in pieces.collect():
        marks[at] = unpack(found, "u1", 1 << MARK_BITS - 9)
    return places.sparkSession.sparkContext.broadcast(marks.ravel())


def _is_marked(marks: np.ndarray, doc: np.ndarray, line: np.ndarray) -> np.ndarray:
    slots = _slots(doc, line)
    return marks[slots >> np.uint64(3)] >> (np.uint64(7) - (slots & np.uint64(7))).astype(np.uint8) & 1 == 1


def _may_match(threshold: float) -> Column:
    """Whether an earlier set can reach the threshold, by sizes, places of the shared word and parity sketches."""
    size, other = F.col("size"), F.col("other.size")
    overlap = F.ceil((size + other) * threshold / (1 + threshold) - 1e-9)
    rest = F.least(size - F.col("at"), other - F.col("other.at"))
    differing = F.greatest(*[F.bit_count(F.col(p).bitwiseXOR(F.col(f"other.{p}"))) for p in ("parity", "parity2")])
    return ((F.struct("other.doc", "other.line") < F.struct("doc", "line")) & (F.least(size, other) >= threshold * F.greatest(size, other) - 1e-9)
            & (rest >= overlap) & (differing <= size + other - 2 * overlap))


def _verified(candidates: DataFrame, texts: DataFrame, threshold: float, scratch: Scratch, name: str) -> DataFrame:
    """Places of sets whose words really match those of one of their candidates."""
    pairs = candidates.select("doc", "line", "other_doc", "other_line").distinct()
    wanted = candidates.select(F.inline(F.array(F.struct("doc", "line"), F.struct(F.col("other_doc").alias("doc"), F.col("other_line").alias("line")))))
    found = texts.mapInArrow(_marked_lines(_marked(wanted)), LINES).dropDuplicates(["doc", "line"])
    found = scratch.save(found, f"{name}-texts")
    scratch.free_shuffles()
    both = (pairs.join(found.withColumnRenamed("text", "left"), ["doc", "line"])
            .join(found.select(F.col("doc").alias("other_doc"), F.col("line").alias("other_line"), F.col("text").alias("right")), ["other_doc", "other_line"]))
    return both.select("doc", "line", "left", "right").mapInArrow(_alike(threshold), "doc long, line int").distinct()


def _alike(threshold: float):
    """Places of the lines whose words match those of the other line."""

    def match(left: bytes, right: bytes) -> bool:
        a, b = set(left.lower().split()), set(right.lower().split())
        common = len(a & b)
        return common >= threshold * (len(a) + len(b) - common) - 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (batch[side].to_pylist() for side in ("left", "right"))
            yield batch.select(["doc", "line"]).filter(pa.array(map(match, *sides), pa.bool_()))

    return run


def _frequencies(texts: DataFrame) -> np.ndarray:
    """How often the words of each hash bucket occur, on a scale of doublings: a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.uint64)
        for batch in batches:
            words = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"])).flatten()
            counted = words.value_counts()
            hashes = _hashed(counted.field("values"))
            np.add.at(total, hashes >> np.uint64(WORD_BITS - SKETCH_BITS), np.asarray(counted.field("counts")).astype(np.uint64))
        for at, piece in enumerate(np.split(total, 64)):
            yield pa.record_batch({"at": [at], "counts": [pack(piece)]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(unpack(c, "<u8", 1 << SKETCH_BITS - 6) for c in table["counts"].to_pylist())
        return pa.table({"at": table["at"][:1], "counts": [pack(total)]})

    summed = texts.select("text").mapInArrow(count, "at long, counts binary").groupBy("at").applyInArrow(add, "at long, counts binary")
    counts = np.zeros((64, 1 << SKETCH_BITS - 6), np.uint64)
    for at, found in summed.collect():
        counts[at] = unpack(found, "<u8", 1 << SKETCH_BITS - 6)
    return np.minimum(np.log2(counts.ravel() + 1.0), 31).astype(np.uint8)


def _hashed(words: pa.Array) -> np.ndarray:
    digests = [xxhash.xxh64_intdigest(w) for w in words.cast(pa.binary()).to_pylist()]
    return np.array(digests, np.uint64) >> np.uint64(64 - WORD_BITS)


def _numbered_lines(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines of a batch of texts, with their documents and their numbers there."""
    lines = pc.split_pattern(batch["text"], "\n")
    counts = np.asarray(lines.value_lengths())
    doc = np.repeat(np.asarray(batch["doc"]), counts)
    return lines.flatten(), doc, np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)


def _marked_lines(marks: Broadcast):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, doc, number = _numbered_lines(batch)
            chosen = _is_marked(marks.value, doc, number)
            yield pa.record_batch({"doc": doc[chosen], "line": number[chosen].astype(np.int32), "text": lines.filter(pa.array(chosen)).cast(pa.binary())})

    return read


def _line_sets(rarity: Broadcast, threshold: float):
    """Every line with words, as a set: a hash of it, its size, two parity sketches and its rarest words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, doc, number = _numbered_lines(batch)
            for start in range(0, len(doc), SLICE_LINES):
                chosen = slice(start, start + SLICE_LINES)
                yield from _as_sets(lines[chosen], doc[chosen], number[chosen], rarity.value, threshold)

    return read


def _as_sets(lines: pa.Array, doc: np.ndarray, number: np.ndarray, rarity: np.ndarray, threshold: float) -> Iterator[pa.RecordBatch]:
    split = pc.ascii_split_whitespace(pc.ascii_lower(lines))
    words = split.flatten()
    filled = np.asarray(pc.binary_length(words)) > 0
    owner = np.repeat(np.arange(len(doc)), np.asarray(split.value_lengths()))[filled].astype(np.uint64)
    if not len(owner):
        return
    coded = words.filter(pa.array(filled)).dictionary_encode()
    hashes = _hashed(coded.dictionary)
    rare = rarity[hashes >> np.uint64(WORD_BITS - SKETCH_BITS)].astype(np.uint64)
    ranked = (rare << np.uint64(WORD_BITS) | hashes)[np.asarray(coded.indices)]
    # Line number, rarity and hash in one value: sorting it orders each line's words.
    ordered = np.sort(owner << np.uint64(WORD_BITS + 5) | ranked)
    ordered = ordered[np.diff(ordered, prepend=~ordered[:1]) != 0]
    owner = (ordered >> np.uint64(WORD_BITS + 5)).astype(np.int64)
    hashes = ordered & np.uint64((1 << WORD_BITS) - 1)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    size = np.diff(first, append=len(owner))
    mixed = (hashes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    parity, parity2 = (np.bitwise_xor.reduceat(np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63)), first) for shift in (58, 52))
    taken = size - np.ceil(threshold * size - 1e-9).astype(np.int64) + 1
    in_prefix = np.arange(len(owner)) - np.repeat(first, size) < np.repeat(taken, size)
    prefix = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(taken)]), pa.int32()), pa.array(hashes[in_prefix].astype(np.int64)))
    line = owner[first]
    yield pa.record_batch([pa.array(doc[line]), pa.array(number[line].astype(np.int32)), pa.array(np.add.reduceat(mixed, first).view(np.int64)),
                           pa.array(size.astype(np.int32)), pa.array(parity.view(np.int64)), pa.array(parity2.view(np.int64)), prefix],
                          names=["doc", "line", "words", "size", "parity", "parity2", "prefix"])
