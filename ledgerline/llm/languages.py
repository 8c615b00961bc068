"""Language identification by rank order of character n-grams (out-of-place distance).

A profile lists the most frequent n-grams of one to three characters, most frequent first.
A text is of the language whose profile has the text's own n-grams at the nearest ranks.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import byte_runs

PROFILE = 400               # n-grams of a language's profile, and of a text's
HELD = 2_000_000            # counts that a task holds before it passes them on
PIECE = 1 << 20             # characters whose n-grams are counted at once
GAP = np.uint32(32)
_BITS = np.uint64(21)
_END = np.uint64(0x1FFFFF)  # no character; stands after each text when several are counted together


def _letters(text: str) -> np.ndarray:
    """Code points in lower case, with one space for each run of characters that aren't letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter(points)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    if len(keep):
        keep[0] = True
    return np.where(letter, points, GAP)[keep]


_KINDS: list[np.ndarray] = []


def _is_letter(points: np.ndarray) -> np.ndarray:
    if not _KINDS:
        _KINDS.append(np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)]))
    return _KINDS[0][points]


def _ngrams(points: np.ndarray, starts: int) -> np.ndarray:
    """The n-grams of one to three characters that begin at the first ``starts`` ones, as numbers."""
    one = points.astype(np.uint64)
    two = one[:-1] << _BITS | one[1:]
    single = one[:starts]
    return np.concatenate([single[single != GAP], two[:starts], two[:-1] << _BITS | one[2:]])


Counts = tuple[np.ndarray, np.ndarray]


def _add(parts: list[Counts]) -> Counts:
    """The sums of several counts by n-gram, in order of the n-gram."""
    if len(parts) == 1:
        return parts[0]
    grams, counts = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    at = np.flatnonzero(np.diff(grams, prepend=~np.uint64(0)))
    return grams[at], np.add.reduceat(counts[order], at) if len(at) else counts


def _counted(points: np.ndarray) -> Counts:
    """All n-grams of a text with their counts; a long text is counted piece by piece."""
    parts = []
    for start in range(0, max(len(points), 1), PIECE):
        grams = np.sort(_ngrams(points[start:start + PIECE + 2], PIECE))
        at = np.flatnonzero(np.diff(grams, prepend=~np.uint64(0)))
        parts.append((grams[at], np.diff(at, append=len(grams))))
    return _add(parts)


def _counted_together(texts: list[str]) -> Counts:
    """The n-grams of several texts with their counts; none reaches from one text into the next."""
    end = np.array([_END], np.uint32)
    grams, counts = _counted(np.concatenate([part for text in texts for part in (_letters(text), end)] or [end]))
    inside = ((grams & _END) != _END) & ((grams >> _BITS & _END) != _END) & ((grams >> _BITS >> _BITS) != _END)
    return grams[inside], counts[inside]


def _most_frequent(counted: Counts) -> np.ndarray:
    """The n-grams of a profile, most frequent first; ties in order of the n-gram."""
    grams, counts = counted
    return grams[np.argsort(-counts, kind="stable")[:PROFILE]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by language and n-gram.  They are added up within a task, as far as HELD allows."""
    held: dict[str, list[Counts]] = defaultdict(list)

    def size() -> int:
        return sum(len(grams) for parts in held.values() for grams, _ in parts)

    def passed_on() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            grams, counts = _add(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)],
                                             ["lang", "gram", "n"])
        held.clear()

    for batch in batches:
        for lang in pc.unique(batch.column(0)).to_pylist():
            texts = pc.filter(batch.column(1), pc.equal(batch.column(0), lang))
            for run in byte_runs(texts, 2_000_000):
                held[lang].append(_counted_together(texts[run].to_pylist()))
                if size() > HELD:
                    for name, parts in held.items():
                        held[name] = [_add(parts)]
                    if size() > HELD // 2:
                        yield from passed_on()
    yield from passed_on()


def learn(texts: DataFrame, text: str, lang: str) -> dict[str, np.ndarray]:
    """The profile of each language: its PROFILE most frequent n-grams over all given texts.

    Every n-gram counts.  Rows with a null text or language are left out.
    """
    rows = texts.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).dropna()
    counts = rows.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE)
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "gram"))).alias("grams")))
    return {r.lang: np.array([g.gram for g in r.grams], np.int64).view(np.uint64) for r in best.collect()}


def identify(text: str, profiles: dict[str, np.ndarray]) -> Column:
    """A struct column with ``lang`` and ``score`` (0 to 1) for each text.

    The distance to a profile is the mean difference of ranks, at most PROFILE, which is
    also that of an n-gram the profile lacks.  The score is how far the nearest profile
    lies before the next one, as a share of the next one's distance, raised to between
    one half and 1.  A null text or one without letters gets ``und`` and 0, as does any
    text where there is no profile.
    """
    names = sorted(profiles)
    ranks = [np.argsort(profiles[n]) for n in names]
    grams = [profiles[n][r] for n, r in zip(names, ranks)]

    def guess(column: pa.Array) -> pa.Array:
        best, score = [], []
        for text in pc.fill_null(column, ""):
            points = _letters(text.as_py())
            if not names or not (points != GAP).any():
                best.append("und")
                score.append(0.0)
                continue
            own = _most_frequent(_counted(points))
            apart = []
            for known, rank in zip(grams, ranks):
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                apart.append(np.where(known[at] == own, np.abs(rank[at] - np.arange(len(own))), PROFILE).mean())
            order = np.argsort(apart, kind="stable")
            best.append(names[order[0]])
            next_ = apart[order[1]] if len(order) > 1 else PROFILE
            score.append(0.5 + 0.5 * float(next_ - apart[order[0]]) / max(float(next_), 1e-9))
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return F.arrow_udf(guess, "lang string, score double")(F.col(text).cast("string"))
