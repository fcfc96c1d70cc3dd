"""Packing documents into training sequences without padding, by powers of two.

Every document is cut into pieces whose lengths are powers of two, the longest first, and
each piece is a sequence of its own.  So no sequence crosses documents, none needs padding,
and sequences of equal length make up whole batches (Pouransari et al., "Dataset
decomposition", 2024).
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import annotate, column, packed, unpacked

# How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_GAP = re.compile(r"[^\S\x1C-\x1F]{10000,}")


def encoder(ranks: bytes) -> Callable[[str], list[int]]:
    """Token ids of a text under a byte-level BPE vocabulary, given as lines of base64 bytes and rank.

    Names of special tokens in a text are ordinary text.  The splitting pattern overflows
    on very long runs of white space, so those are merged apart from it; all but the last
    character of such a run is one word to the pattern.
    """
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    by_word, as_one = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=merges, special_tokens={})
                       for name, pattern in (("words", SPLIT), ("one", "(?s:.+)")))

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for gap in LONG_GAP.finditer(text):
            end = gap.end() - (gap.end() < len(text))
            ids += by_word.encode_ordinary(text[at:gap.start()]) + as_one.encode_ordinary(text[gap.start():end])
            at = end
        return ids + by_word.encode_ordinary(text[at:])

    return encode


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to ``tokens``: as many of ``longest`` as fit, then the binary digits of the rest."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, text: str, ranks_file: str, longest: int = 1024, end_token: int = 0,
         keep: Sequence[str] | None = None) -> DataFrame:
    """Tokenise documents and cut them into sequences of 1, 2, 4 ... ``longest`` tokens.

    ``ranks_file`` is a byte-level BPE vocabulary the driver can read; tasks get its
    contents.  Every document ends in ``end_token``; a missing text is an empty one, so it
    makes one sequence of that token alone.  Repeated rows are separate documents, and an
    empty table gives no sequences.

    Returns one row per sequence: the columns of its document named in ``keep`` (all by
    default), ``sequence_id``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens`` (of the whole document) and ``ids``, the tokens as little-endian 32-bit
    numbers.  These replace existing columns of the same names.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    ranks = Path(ranks_file).read_bytes()
    encode: list[Callable[[str], list[int]]] = []

    def cut(texts: list[str | None]) -> dict[str, list]:
        if not encode:
            encode.append(encoder(ranks))
        found = {"doc_tokens": [], "pieces": []}
        for value in texts:
            ids = np.array([*encode[0](value or ""), end_token], "<u4")
            ends = np.cumsum(piece_lengths(len(ids), longest)).tolist()
            found["doc_tokens"].append(len(ids))
            found["pieces"].append([{"start": a, "ids": ids[a:b].tobytes()} for a, b in zip([0, *ends], ends)])
        return found

    kept = [c for c in docs.columns if keep is None or c in keep]
    rows = docs.select(packed(docs.select(*map(column, kept))) if kept else F.lit(None).alias("row"), column(text).alias("text"))
    documents = annotate(rows, "text", cut, {"doc_tokens": "long", "pieces": "array<struct<start:long,ids:binary>>"}, keep=["row"])
    pieces = documents.select("row", "doc_tokens", F.explode("pieces").alias("piece"))
    return unpacked(pieces, kept, {
        "sequence_id": F.monotonically_increasing_id(), "start": F.col("piece.start"),
        "length": (F.octet_length("piece.ids") / 4).cast("long"), "doc_tokens": F.col("doc_tokens"), "ids": F.col("piece.ids")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, so that a loader can fill each batch with equal lengths."""
    sequences.write.partitionBy("length").parquet(path)
