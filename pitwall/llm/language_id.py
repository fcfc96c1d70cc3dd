"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import annotate, by_size, column, slices

UNDETERMINED = "und"
SPACE = 32
PIECE_CHARS = 100_000


@dataclass(frozen=True)
class LanguageModel:
    """Per language, the log prior and the log probability of every n-gram bucket."""

    languages: list[str]
    log_prior: np.ndarray
    log_gram: np.ndarray  # buckets x languages
    longest: int


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3,
          buckets: int = 1 << 16, smoothing: float = 0.1, most_languages: int = 500) -> LanguageModel:
    """Count character n-grams (one to ``longest`` characters) of every labelled text, per language.

    Rows without a text or a language are left out.  The counts form a fixed table of
    ``buckets`` values per language, so what reaches the driver and is later broadcast
    doesn't grow with the rows; more than ``most_languages`` labels is an error.
    """
    rows = labelled.select(column(text).alias("text"), column(lang).alias("lang")).dropna()
    documents = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).limit(most_languages + 1).collect()}
    if len(documents) > most_languages:
        raise ValueError(f"more than {most_languages} different languages in column {lang}")
    languages = sorted(documents)
    code = {name: i for i, name in enumerate(languages)}
    letters = labelled.sparkSession.sparkContext.broadcast(_letters())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for piece in (batch.slice(a, b - a) for batch in batches for a, b in slices(batch["text"])):
            codes = [code[name] for name in piece["lang"].to_pylist()]
            for owner, grams in _grams(piece["text"].to_pylist(), longest, buckets, letters.value):
                owner_code = np.take(codes, owner)
                for k in np.unique(owner_code):
                    found = np.bincount(grams[owner_code == k], minlength=buckets)
                    seen[k] = seen[k] + found if k in seen else found
        for k, found in seen.items():
            used = np.flatnonzero(found)
            yield pa.record_batch({"code": np.full(len(used), k, np.int32), "gram": used.astype(np.int32), "n": found[used]})

    counts = np.zeros((buckets, len(languages)))
    summed = rows.mapInArrow(count, "code int, gram int, n long").groupBy("code", "gram").agg(F.sum("n").alias("n"))
    for r in summed.toLocalIterator():
        counts[r["gram"], r["code"]] = r["n"]
    share = np.array([documents[name] for name in languages], float)
    return LanguageModel(languages, np.log(share / max(share.sum(), 1)),
                         np.log((counts + smoothing) / (counts.sum(axis=0) + smoothing * buckets)), longest)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's posterior probability) to every row.

    A text that is missing or has no letter is ``und`` with score 0, as is every text
    when the model knows no language.  Ties go to the first language in code-point
    order.  ``keep`` names the columns to return beside the two, all by default; columns
    that already have one of the two names are replaced.
    """
    languages, longest, buckets = model.languages, model.longest, len(model.log_gram)
    shared = docs.sparkSession.sparkContext.broadcast((model.log_prior, model.log_gram, _letters()))

    def score(texts: Sequence[str | None]) -> dict[str, Sequence]:
        log_prior, log_gram, letters = shared.value
        total = np.tile(log_prior, (len(texts), 1))
        for owner, grams in _grams(texts, longest, buckets, letters):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            if len(starts):
                np.add.at(total, owner[starts], np.add.reduceat(log_gram[grams], starts, axis=0))
        names, best = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        lettered = [i for i, t in enumerate(texts) if languages and t and any(map(str.isalpha, t))]
        if lettered:
            top = total[lettered].argmax(axis=1)
            best[lettered] = 1 / np.exp(total[lettered] - total[lettered].max(axis=1, keepdims=True)).sum(axis=1)
            for i, k in zip(lettered, top):
                names[i] = languages[k]
        return {"lang_pred": names, "score": best}

    return annotate(docs, text, score, {"lang_pred": "string", "score": "double"}, keep)


def _grams(texts: Sequence[str | None], longest: int, buckets: int,
           letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of the texts and the index of the text that each belongs to.

    Letters are lower-cased; every run of other characters, and either end of a text,
    counts as one blank.  Long texts come in pieces that overlap by ``longest - 1``
    characters, so that every n-gram is met exactly once.
    """
    pieces, owners, fresh = [], [], []
    for i, text in enumerate(texts):
        padded = f" {(text or '').lower()} "
        for at in range(0, len(padded), PIECE_CHARS):
            pieces.append(padded[at:at + PIECE_CHARS + longest - 1])
            owners.append(i)
            fresh.append(min(PIECE_CHARS, len(padded) - at))
    for start, end in by_size(pieces, PIECE_CHARS):
        points = np.frombuffer("".join(pieces[start:end]).encode("utf-32-le", "surrogatepass"), np.uint32)
        points = np.where(letters[points], points, SPACE).astype(np.uint64)
        lengths = np.array([len(p) for p in pieces[start:end]])
        first = np.repeat(np.cumsum(lengths) - lengths, lengths)
        place = np.arange(len(points)) - first
        left = np.repeat(lengths, lengths) - place
        own = place < np.repeat(fresh[start:end], lengths)
        owner = np.repeat(owners[start:end], lengths)
        every, whose = [], []
        code = np.zeros(len(points), np.uint64)
        blank = np.ones(len(points), bool)
        for n in range(1, longest + 1):
            ahead = np.full(len(points), SPACE, np.uint64)
            ahead[:len(points) - n + 1] = points[n - 1:]
            code = (code + ahead + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
            blank &= ahead == SPACE
            used = own & (left >= n) & ~blank
            every.append((code[used] >> np.uint64(20)) % np.uint64(buckets))
            whose.append(owner[used])
        owner, grams = np.concatenate(whose), np.concatenate(every).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        yield owner[order], grams[order]


def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])
