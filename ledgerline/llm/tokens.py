"""Token counts of whole texts with a given tokenizer file, without encoding most words.

Byte-pair encoding never joins bytes of two pre-tokens, so a text has as many tokens as
its pre-tokens together.  Each worker looks lengths up in two tiers: a table of the
pre-tokens that are frequent in these texts, sent to every worker, and a bounded cache
of those it met itself.  Only a miss in both is encoded, and no pre-token is shuffled.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space as the tokenizer library's patterns have it.
_S = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The pre-tokens of byte-level vocabularies: contractions, letters, digits, other marks, white space.
PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
#: The same for texts without the characters of ODD, on which the faster standard module agrees.
PLAIN = re.compile(r" ?[^\W\d_]+|'(?:s|t|re|ve|m|ll|d)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
ODD = re.compile("[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0900-\u1fff\u2070-\u303f\u3100-\u33ff\ua000-\uabff\ud7a4-\U0010ffff]")
FREQUENT = 20_000           # entries of the table that is sent out
PER_TASK = 5_000            # candidates for it from each batch of texts
CACHED = 300_000            # pre-tokens that a worker remembers
LONGEST = 64                # characters of a pre-token that is remembered


@lru_cache(maxsize=1)
def _pattern() -> regex.Pattern:
    return regex.compile(PIECES)


def pieces(text: str) -> list[str]:
    """The pre-tokens of a text, which joined give the text."""
    return (_pattern() if ODD.search(text) else PLAIN).findall(text)


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte that UTF-8 uses."""
    from tokenizers.pre_tokenizers import ByteLevel

    spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    letters = {}
    for point in [*range(0x800), *range(0x800, 0xD800, 0x800), 0xE000, 0xF000, *range(0x10000, 0x110000, 0x40000), 0x10FFFF]:
        letters.update(zip(chr(point).encode(), spell(chr(point))[0][0]))
    return letters


class _Lengths(dict):
    """Tokens of a pre-token; encodes what it hasn't seen."""

    def __init__(self, tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.split, self.frequent, self.letters = tokenizer.model.tokenize, frequent, _byte_letters()

    def __missing__(self, piece: str) -> int:
        n = len(self.split(piece.encode().decode("latin-1").translate(self.letters)))
        if len(piece) <= LONGEST:
            if len(self) >= CACHED + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[piece] = n
        return n


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(definition)
    made.no_truncation()
    made.no_padding()
    return made


def _added(definition: str) -> list[str]:
    return [t.content for t in _tokenizer(definition).get_added_tokens_decoder().values()]


def frequent_pieces(texts: DataFrame, text: str) -> list[str]:
    """The most frequent pre-tokens over all texts, of those that lead in some batch of them."""
    def lead(batches):
        for batch in batches:
            seen = Counter()
            for t in batch.column(0):
                seen.update(pieces(t.as_py() or ""))
            best = heapq.nlargest(PER_TASK, ((n, p) for p, n in seen.items() if len(p) <= LONGEST))
            yield pa.RecordBatch.from_arrays([pa.array([p for _, p in best], pa.string()), pa.array([n for n, _ in best], pa.int64())], ["piece", "n"])

    counts = texts.select(F.col(text).cast("string")).mapInArrow(lead, "piece string, n long")
    top = counts.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(FREQUENT)
    return [r.piece for r in top.collect()]


def token_counter(texts: DataFrame, text: str, tokenizer_file: str) -> Column:
    """A column with the number of tokens of each text; null counts as empty.

    ``tokenizer_file`` names a byte-level BPE definition for the ``tokenizers`` library
    (.json), readable where the job starts; workers get its contents.  The count is that of the
    library without added begin or end tokens, truncation or padding.  Texts that contain
    one of the vocabulary's special strings are encoded whole by the library.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    encode = _tokenizer(definition).encode
    frequent = {p: len(encode(p, add_special_tokens=False).ids) for p in frequent_pieces(texts, text)}
    context = texts.sparkSession.sparkContext
    shared = context.broadcast((definition, frequent))
    special = regex.compile("|".join(map(regex.escape, _added(definition))) or r"(?!)")
    state = {}

    def count(column: pa.Array) -> pa.Array:
        if not state:
            definition, frequent = shared.value
            state["lengths"], state["encode"] = _Lengths(_tokenizer(definition), frequent), _tokenizer(definition).encode
        length = state["lengths"].__getitem__
        out = []
        for t in pc.fill_null(column, ""):
            t = t.as_py()
            out.append(len(state["encode"](t, add_special_tokens=False).ids) if special.search(t) else sum(map(length, pieces(t))))
        return pa.array(out, pa.int64())

    return F.arrow_udf(count, "long")(F.col(text).cast("string"))
