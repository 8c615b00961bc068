"""Alignment of the tokens of two vocabularies over the same texts.

Both tokenizers spell the same bytes, so tokens meet where both have an end at the same byte.  A
text's ends are searched for among those of the other tokenizer; the ends in both, in
order, cut the two lists of tokens into groups.  Within a group, every end of either list closes the
link between the two tokens that are open there.

How often a pair of tokens is linked is counted over all texts.  Pairs are looked up in two tiers:
those of the FREQUENT leaders go to every worker, and only the others are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tokens import _byte_letters, pieces
from ledgerline.llm.words import byte_runs

FREQUENT = 200_000          # pairs whose counts are sent to every worker
CACHED = 300_000            # pre-tokens that a worker remembers
LONGEST = 64                # bytes of a pre-token that is remembered
PART = 250_000              # bytes of texts that are aligned and handed on at once
_LOW = (1 << 32) - 1


class _ByteLevel(dict):
    """A byte-level vocabulary: ``spelled`` has the bytes of each token, the dictionary the tokens of pre-tokens."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        tokenizer = Tokenizer.from_str(definition)
        self.split, self.letters = tokenizer.model.tokenize, _byte_letters()
        back = {letter: byte for byte, letter in self.letters.items()}
        known = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=False).items()}
        self.spelled = [bytes(back.get(letter, 0) for letter in known.get(i, "")) for i in range(max(known) + 1)]

    def __missing__(self, piece: str) -> list[int]:
        found = [t.id for t in self.split(piece.encode().decode("latin-1").translate(self.letters))]
        if len(piece) <= LONGEST and len(self) < CACHED:       # frequent ones are met early
            self[piece] = found
        return found

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, pieces(" " + text))))


class _Pieces:
    """A vocabulary of text pieces that itself puts a space before each text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        own = SentencePieceProcessor(model_proto=model)
        self.encode = own.encode
        self.spelled = [bytes([int(own.id_to_piece(i)[3:-1], 16)]) if own.is_byte(i) else own.id_to_piece(i).replace("▁", " ").encode() for i in range(own.get_piece_size())]


class Aligner:
    """Aligns token lists of two vocabularies, given the bytes of each token by its id."""

    def __init__(self, a_spelled: list[bytes], b_spelled: list[bytes]):
        self.spelled = [pa.array(s, pa.large_binary()) for s in (a_spelled, b_spelled)]
        self.lengths = [np.fromiter(map(len, s), np.int64) for s in (a_spelled, b_spelled)]
        #: Each token as written before another one of its list, as the last one of its group, and as the last of a text.
        self.names = pa.array([f"{i}{mark}" for s, marks in ((a_spelled, (",", "|")), (b_spelled, (",", ";", ""))) for mark in marks for i in range(len(s))], pa.string())

    def _fit(self, side: int, tokens: np.ndarray, bounds: np.ndarray, texts: list[bytes]) -> np.ndarray:
        """Whether the tokens of each text spell it."""
        _, ends, data = self.spelled[side].take(pa.array(tokens)).buffers()
        ends = np.frombuffer(ends, np.int64)[bounds].tolist() if len(tokens) else [0] * len(bounds)
        return np.array([hi - lo == len(t) and (not t or data.slice(lo, hi - lo).to_pybytes() == t) for lo, hi, t in zip(ends, ends[1:], texts)], bool)

    def align(self, a: list[list[int]], b: list[list[int]], texts: list[bytes]) -> list[pa.Array]:
        """Align the tokens of some texts, which are laid end to end.

        Returns for each text the numbers of tokens in ``a``, in ``b``, of groups and of links, the groups as text
        (``a1,a2|b1;a3|b2``), and its distinct links as a * 2**32 + b with how often each occurs.  A
        text that either list doesn't spell has no tokens.
        """
        sizes = [np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b)]
        a, b = (np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in zip((a, b), sizes))
        bounds = [np.append(0, np.cumsum(n)) for n in sizes]
        fit = self._fit(0, a, bounds[0], texts) & self._fit(1, b, bounds[1], texts)
        if not fit.all():
            a, b = (x[np.repeat(fit, n)] for x, n in zip((a, b), sizes))
            sizes = [n * fit for n in sizes]
            bounds = [np.append(0, np.cumsum(n)) for n in sizes]
        a_ends, b_ends = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        over = np.searchsorted(b_ends, a_ends)                # the second token that is open where a first one ends
        last = b_ends[over] == a_ends
        a_cuts, b_cuts = np.flatnonzero(last) + 1, over[last] + 1
        n_groups = np.diff(np.append(0, np.cumsum(last))[bounds[0]])

        # The text lists the first tokens of a group, then the second ones: a token moves by what other groups put before it.
        order = np.empty(len(a) + len(b), np.int64)
        n_first, n_second = map(len, self.lengths)
        names = a + last * n_first, b + 2 * n_first
        names[1][b_cuts - 1] += n_second
        names[1][bounds[1][1:][sizes[1] > 0] - 1] += n_second
        order[np.arange(len(a)) + np.repeat(np.append(0, b_cuts)[:len(b_cuts)], np.diff(a_cuts, prepend=0))] = names[0]
        order[np.arange(len(b)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))] = names[1]
        _, ends, data = self.names.take(pa.array(order)).buffers()
        ends = np.frombuffer(ends, np.int32)[bounds[0] + bounds[1]] if len(order) else np.zeros(len(texts) + 1, np.int32)
        groups = pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends), data)

        inside = np.delete(np.arange(len(b)), b_cuts - 1)     # second tokens that end where no first one does
        links = a << 32 | b[over], a[np.searchsorted(a_ends, b_ends[inside])] << 32 | b[inside]
        at = bounds[0].tolist(), np.searchsorted(inside, bounds[1]).tolist()
        found = [np.unique(np.concatenate([links[0][i:j], links[1][k:m]]), return_counts=True) for i, j, k, m in zip(at[0], at[0][1:], at[1], at[1][1:])]
        starts = pa.array(np.append(0, np.cumsum([len(p) for p, _ in found])), pa.int32())
        return [*map(pa.array, (*sizes, n_groups, sizes[0] + sizes[1] - n_groups)), groups, *(pa.ListArray.from_arrays(starts, pa.array(np.concatenate(x))) for x in zip(*found))]


@lru_cache(maxsize=1)
def _vocabularies(definition: str, model: bytes) -> tuple[_ByteLevel, _Pieces, Aligner]:
    a, b = _ByteLevel(definition), _Pieces(model)
    return a, b, Aligner(a.spelled, b.spelled)


SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<bigint>, times array<bigint>"


def align(texts: DataFrame, row_id: str, text: str, byte_level_file: str, pieces_file: str) -> DataFrame:
    """Align the tokens of each text in a byte-level vocabulary (.json) and one of pieces (.model).

    The files must be readable where the job starts.  Texts are encoded with a space before them and
    without special tokens; strings that look like special tokens are plain text.  Returns for each row
    ``row_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (see :meth:`Aligner.align`) and the
    linked ``pairs`` with how many ``times`` each.  A text that is null or empty, or that either
    tokenizer doesn't spell exactly, has no tokens and so no groups.  Other columns aren't carried.
    """
    with open(byte_level_file, encoding="utf-8") as file, open(pieces_file, "rb") as other:
        shared = texts.sparkSession.sparkContext.broadcast((file.read(), other.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, aligner = _vocabularies(*shared.value)
        for batch in batches:
            for part in (batch[run] for run in byte_runs(batch.column(1), PART) if len(batch)):
                contents = [t or "" for t in part.column(1).to_pylist()]
                tokens = ([encode(t) if t else [] for t in contents] for encode in (first.encode, second.encode))
                columns = aligner.align(*tokens, [f" {t}".encode() if t else b"" for t in contents])
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", *(f.split()[0] for f in SCHEMA.split(", "))])

    rows = texts.select(F.col(row_id).alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {SCHEMA}").withColumnRenamed("id", row_id)


def rate_links(aligned: DataFrame, folder: str) -> DataFrame:
    """Add ``count_sum`` and ``n_best`` to stored rows of :func:`align`.

    A pair's count is how many links hold it in all rows.  ``count_sum`` adds up the counts of a
    row's links; ``n_best`` tells for how many the second token has no pair with a higher count.
    ``folder`` is a new folder for the counts.
    """
    spark = aligned.sparkSession
    listed = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    listed.groupBy("p.pairs").agg(F.sum("p.times").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    second = F.col("pairs").bitwiseAND(F.lit(_LOW))
    tops = counts.groupBy(second.alias("b")).agg(F.max("n").alias("top")).toArrow()             # a row for each token at most
    most = np.zeros(max(tops["b"].to_pylist(), default=0) + 1, np.int64)
    most[tops["b"].to_numpy()] = tops["top"].to_numpy()
    leaders = counts.orderBy(F.desc("n"), "pairs").limit(FREQUENT).toArrow().sort_by("pairs")
    shared = spark.sparkContext.broadcast((leaders["pairs"].to_numpy(), leaders["n"].to_numpy(), most))

    def look_up(pairs: pa.Array, times: pa.Array) -> pa.Array:
        known, number, most = shared.value
        offsets = pairs.offsets.to_numpy() - pairs.offsets[0].as_py()
        keys, times = pairs.flatten().to_numpy(), times.flatten().to_numpy()
        at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
        hit = known[at] == keys if len(known) else np.zeros(len(keys), bool)
        count = np.where(hit, number[at], 0) if len(known) else np.zeros(len(keys), np.int64)
        add = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[offsets])
        missed = pa.array(np.concatenate([[0], np.cumsum(~hit)])[offsets].astype(np.int32))
        rest = [pa.ListArray.from_arrays(missed, pa.array(x[~hit])) for x in (keys, times)]
        return pa.StructArray.from_arrays([pa.array(add(count * times)), pa.array(add(times * (hit & (count == most[keys & _LOW])))), *rest], ["count_sum", "n_best", "pairs", "times"])

    kind = "struct<count_sum: bigint, n_best: bigint, pairs: array<bigint>, times: array<bigint>>"
    found = aligned.withColumn("_row", F.monotonically_increasing_id()).withColumn("_found", F.arrow_udf(look_up, kind)("pairs", "times")).drop("pairs", "times")
    found.write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    rare = found.select("_row", F.explode(F.arrays_zip("_found.pairs", "_found.times")).alias("p")).select("_row", F.col("p.pairs").alias("pairs"), F.col("p.times").alias("times"))
    best = spark.createDataFrame(tops).select(F.col("b").alias("_b"), "top")
    rated = (rare.join(counts, "pairs").join(best, second == F.col("_b")).groupBy("_row")
             .agg(F.sum(F.col("n") * F.col("times")).alias("_sum"), F.sum(F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0)).alias("_best")))
    whole = lambda own, rest: (F.col(f"_found.{own}") + F.coalesce(rest, F.lit(0))).alias(own)
    return found.join(rated, "_row", "left").select(*(c for c in aligned.columns if c not in ("pairs", "times")), whole("count_sum", "_sum"), whole("n_best", "_best"))
