"""Language-model scores of whole texts, by a word-pair model too large for one machine.

1. Texts become *blocks*: a few million tokens as numbers into the block's own word
   list, stored in the shared folder.
2. Each block sends its distinct words and word pairs, with their training counts, to
   *shards* of the model.  A shard merges them into an Elias-Fano trie and looks every
   pair up in it; the answer goes back to the block that asked.
3. A block adds up the probabilities of its texts from the answers.

No task holds more than a block or a shard, and the number of both follows the corpus.
Pairs of a very common first word are spread over all shards by their second word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.trie import Trie, restore
from ledgerline.llm.words import words_of
from ledgerline.session import work_dir

BLOCK_TOKENS = 3_000_000
SHARD_TOKENS = 2_000_000
END = np.uint64(1)            # stands before a text and after it
COMMON = 0.005                # share of all tokens from which a first word is spread
DISCOUNT, STRENGTH = 0.75, 20.0


def _pack(array: np.ndarray) -> bytes:
    raw = np.ascontiguousarray(array).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(data: bytes, dtype) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, codec="zstd") if size else b"", dtype)


def _encode(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, held, text = batch.columns
        found = words_of(text)
        ends = found.bounds[1:] + np.arange(1, len(batch) + 1)        # with one end for each text
        lo = 0
        while lo < len(batch):
            base = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, base + BLOCK_TOKENS, side="right")))
            tokens = np.full(ends[hi - 1] - base, END)
            word = np.ones(len(tokens), bool)
            word[ends[lo:hi] - base - 1] = False
            tokens[word] = found.hashes[found.bounds[lo]:found.bounds[hi]]
            vocabulary, numbers = np.unique(tokens, return_inverse=True)
            counts = np.bincount(numbers)
            top = np.flatnonzero(counts >= COMMON * len(tokens))
            out = {"block": [int.from_bytes(np.random.bytes(7), "little")], "tokens": [len(tokens)],
                   "top": [vocabulary[top].view(np.int64)], "top_counts": [counts[top]],
                   "ids": pa.ListArray.from_arrays(pa.array([0, hi - lo], pa.int32()), ids[lo:hi]),
                   "held": [_pack(held[lo:hi].to_numpy(zero_copy_only=False).astype(np.uint8))],
                   "lengths": [_pack(np.diff(ends[lo:hi], prepend=base).astype(np.int64))],
                   "numbers": [_pack(numbers.astype(np.uint32))], "vocabulary": [vocabulary.tobytes()]}
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) if f.name != "ids" else out["ids"].cast(f.type) for f in schema], schema=schema)
            lo = hi


class _Pairs:
    """The distinct words and word pairs of a block, in the order in which shards get them."""

    def __init__(self, numbers: bytes, vocabulary: bytes, lengths: bytes, held: bytes, shards: int, common: np.ndarray):
        self.words = np.frombuffer(vocabulary, np.uint64)
        self.numbers = _unpack(numbers, np.uint32).view(np.int32)
        self.lengths = _unpack(lengths, np.int64)
        self.held = _unpack(held, np.uint8).astype(bool)
        learn = np.repeat(~self.held, self.lengths)
        self.counts = np.bincount(self.numbers[learn], minlength=len(self.words))
        size = len(self.words)
        marked = self.keys()
        marked *= 2
        marked += learn
        marked.sort()                              # arrays as long as the block are few and short-lived
        new = np.append(True, marked[1:] >> 1 != marked[:-1] >> 1).nonzero()[0]
        self.pairs = marked[new] >> 1
        marked &= 1
        self.pair_counts = np.add.reduceat(marked, new)
        del marked, new, learn
        self.first, self.second = ((f(self.pairs, size)).astype(np.int32) for f in (np.floor_divide, np.remainder))
        by = np.where(np.isin(self.words, common)[self.first], self.words[self.second], self.words[self.first])
        to = (by % np.uint64(shards)).astype(np.int32)
        self.order = np.argsort(to, kind="stable")
        self.cuts = np.searchsorted(to[self.order], np.arange(shards + 1))
        to = (self.words % np.uint64(shards)).astype(np.int32)
        self.word_order = np.argsort(to, kind="stable")
        self.word_cuts = np.searchsorted(to[self.word_order], np.arange(shards + 1))

    def keys(self) -> np.ndarray:
        """The pair that each token makes with the one before it, as first * number of words + second."""
        keys = np.empty(len(self.numbers), np.int64)
        keys[0], keys[1:] = np.searchsorted(self.words, END), self.numbers[:-1]
        keys *= len(self.words)
        keys += self.numbers
        return keys

    def of(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the shard's words, and of its pairs."""
        return (self.word_order[self.word_cuts[shard]:self.word_cuts[shard + 1]],
                self.order[self.cuts[shard]:self.cuts[shard + 1]])


def _runs(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


def _ask(batches: Iterator[pa.RecordBatch], shards: int, common: np.ndarray, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in (batch[i:i + 1].to_pylist()[0] for i in range(len(batch))):
            block = None                           # before the next one is built
            block = _Pairs(*(row[k] for k in ("numbers", "vocabulary", "lengths", "held")), shards, common)
            for shard in range(shards):
                words, pairs = block.of(shard)
                first = block.first[pairs]
                runs = _runs(first)
                short = block.words[block.second[pairs]].view(np.uint8).reshape(-1, 8)[:, :6]
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "block": row["block"], "words": block.words[words].tobytes(),
                    "counts": _pack(block.counts[words]), "contexts": block.words[first[runs]].tobytes(),
                    "runs": _pack(np.diff(runs, append=len(pairs)).astype(np.int64)),
                    "followers": short.tobytes(), "pair_counts": _pack(block.pair_counts[pairs])}], schema)


def _answer(table: pa.Table, common: np.ndarray, schema: pa.Schema) -> pa.Table:
    """Merge what all blocks sent to one shard, and answer each of them."""
    rows = table.to_pylist()
    words = [np.frombuffer(r["words"], np.uint64) for r in rows]
    vocabulary, at = np.unique(np.concatenate(words), return_inverse=True)
    totals = np.bincount(at, np.concatenate([_unpack(r["counts"], np.int64) for r in rows]), len(vocabulary)).astype(np.int64)
    contexts = [np.repeat(np.frombuffer(r["contexts"], np.uint64), _unpack(r["runs"], np.int64)) for r in rows]
    followers = []
    for r in rows:
        wide = np.zeros((len(r["followers"]) // 6, 8), np.uint8)
        wide[:, :6] = np.frombuffer(r["followers"], np.uint8).reshape(-1, 6)
        followers.append(wide.view(np.uint64).ravel())
    trie = Trie(np.concatenate(contexts), np.concatenate(followers),
                np.concatenate([_unpack(r["pair_counts"], np.int64) for r in rows]), DISCOUNT)
    facts = np.array([totals.sum(), (totals > 0).sum(), (totals == 1).sum()], np.int64)
    spread = trie.n_followers(common)
    return pa.Table.from_pylist([{
        "block": r["block"], "shard": r["shard"], "facts": facts.tobytes(), "spread": spread.tobytes(),
        "totals": _pack(totals[np.searchsorted(vocabulary, w)]), "codes": _pack(trie.lookup(c, f)),
        "kinds": _pack(trie.n_followers(np.frombuffer(r["contexts"], np.uint64)))}
        for r, w, c, f in zip(rows, words, contexts, followers)], schema)


def _score(block: pa.Table, answers: pa.Table, shards: int, common: np.ndarray, schema: pa.Schema) -> pa.Table:
    row = {k: block[k][0].as_py() for k in ("numbers", "vocabulary", "lengths", "held")}
    own = _Pairs(*row.values(), shards, common)
    count, kinds, mass = np.zeros(len(own.words)), np.zeros(len(own.words)), np.zeros(len(own.pairs))
    facts, spread = np.zeros(3, np.int64), np.zeros(len(common), np.int64)
    for a in answers.to_pylist():
        words, pairs = own.of(a["shard"])
        first = own.first[pairs]
        count[words] = _unpack(a["totals"], np.int64)
        mass[pairs] = restore(_unpack(a["codes"], np.uint16))
        kinds[first[_runs(first)]] = _unpack(a["kinds"], np.int64)
        facts += np.frombuffer(a["facts"], np.int64)
        spread += np.frombuffer(a["spread"], np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, own.words), len(common) - 1)
        kinds = np.where(common[at] == own.words, spread[at], kinds)
    total, distinct, once = (int(x) for x in facts)
    base = np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))
    unknown = (once + 1) / (total + 2)
    single = np.where(count > 0, (1 - unknown) * count / max(total, 1), unknown)
    pair = (mass + (STRENGTH + DISCOUNT * kinds[own.first]) * single[own.second]) / (STRENGTH + count[own.first])
    each = np.log10(pair)[np.searchsorted(own.pairs, own.keys())]
    starts = np.cumsum(own.lengths) - own.lengths
    add = lambda x: np.add.reduceat(x, starts)
    return pa.Table.from_arrays([block["ids"].combine_chunks().flatten(), pa.array(own.held), pa.array(own.lengths),
                                 pa.array(add((count > 0)[own.numbers].astype(np.int64))), pa.array(np.full(len(starts), total)),
                                 pa.array(add(base[own.numbers])), pa.array(add(each))], schema=schema)


def score_texts(texts: DataFrame, row_id: str, text: str, held_out: Column) -> DataFrame:
    """Score every text with a model learnt from the texts that aren't held out.

    Tokens are the words of :mod:`ledgerline.llm.words` and one end for each text.  The
    model is a bigram with Pitman-Yor smoothing over word frequencies; all words that
    the training texts lack share one probability, taken from how many words occur once.

    Returns one row for each input row: ``row_id``, held_out, n_tokens, n_known (tokens
    that training texts have), train_tokens, base_score (log10 probability with
    single-word counts plus 0.1) and score (the model's).  A null or blank text is its
    end alone; a null ``held_out`` counts as false.  Other columns aren't carried.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = texts.sparkSession
    rows = texts.select(F.col(row_id).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held"),
                        F.col(text).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType
    longs = T.ArrayType(T.LongType())
    block_schema = T.StructType().add("block", "long").add("tokens", "long").add("top", longs) \
        .add("top_counts", longs).add("ids", T.ArrayType(id_type)).add("held", "binary") \
        .add("lengths", "binary").add("numbers", "binary").add("vocabulary", "binary")
    arrow = to_arrow_schema(block_schema)
    folder = work_dir(spark, "scoring-blocks")
    rows.mapInArrow(lambda batches: _encode(batches, arrow), block_schema).write.parquet(folder)
    blocks = spark.read.schema(block_schema).parquet(folder)

    tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
    shards = 1 + tokens // SHARD_TOKENS
    common = np.sort(np.array(
        [r[0] for r in blocks.select(F.explode(F.arrays_zip("top", "top_counts")).alias("t"))
         .groupBy("t.top").agg(F.sum("t.top_counts").alias("n")).where(F.col("n") >= COMMON * tokens).collect()],
        np.int64).view(np.uint64))       # at most 1 / COMMON words

    ask = T._parse_datatype_string("shard int, block long, words binary, counts binary, contexts binary, runs binary, followers binary, pair_counts binary")
    reply = T._parse_datatype_string("block long, shard int, facts binary, spread binary, totals binary, codes binary, kinds binary")
    result = T.StructType().add(row_id, id_type).add("held_out", "boolean").add("n_tokens", "long").add("n_known", "long") \
        .add("train_tokens", "long").add("base_score", "double").add("score", "double")
    ask_arrow, reply_arrow, result_arrow = map(to_arrow_schema, (ask, reply, result))
    body = blocks.select("block", "ids", "numbers", "vocabulary", "lengths", "held")
    answers = (body.drop("ids").mapInArrow(lambda b: _ask(b, shards, common, ask_arrow), ask)
               .groupBy("shard").applyInArrow(lambda t: _answer(t, common, reply_arrow), reply))
    return body.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda b, a: _score(b, a, shards, common, result_arrow), result)
