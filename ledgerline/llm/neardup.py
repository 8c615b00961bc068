"""Near-duplicate texts by b-bit MinHash, confirmed on whole shingle sets.

1. Each text gets minima of hashed shingles, more of them for a lower limit.  Runs of ROWS minima
   are band keys; the low two bits of each minimum are packed into a signature.  Equal texts form a *class*.
2. Classes that share a band, directly or through others, form a *family*.  A large family is
   dealt into blocks, and each pair of blocks goes to a task of its own.
3. A task follows links from text to text.  The next text is compared only with those not
   reached yet, and among them only with those that its signature makes likely: the bit
   count, corrected for chance agreement, estimates the similarity.  Whole shingle sets
   decide.  The task links each text reached to the first, which keeps all connections.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import byte_runs, chain, mix, words_of
from ledgerline.session import work_dir

SHINGLE = 5
ROWS = 5                    # minima in a band
MISSED = 5e-7               # of texts as similar as the limit, one pair in two million shares no band
MARGIN = 0.2                # below the limit, over five standard errors of the estimate
BLOCK = 3_000_000           # shingles in a block of a family


def band_count(percent: int) -> int:
    """Bands that all but MISSED of the pairs with ``percent`` of their shingles in common share one of."""
    apart = 1 - (percent / 100) ** ROWS
    return max(1, math.ceil(math.log(MISSED) / math.log(apart))) if apart > 0 else 1


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct hashed shingles of a text; all its words are one where they are too few."""
    return np.unique(chain(words, min(SHINGLE, len(words)))) if len(words) else words


def _class(words: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(words.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketch(sets: list[np.ndarray], bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed low bits of the minima for some sets with members."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    factors = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 62, bands * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    minima = np.stack([np.minimum.reduceat(flat * odd, starts) for odd in factors], 1)
    minima = mix(minima)
    keys = np.stack([chain(minima[:, k:k + ROWS].ravel(), ROWS)[::ROWS] for k in range(0, bands * ROWS, ROWS)], 1)
    bits = np.zeros((len(sets), -(-bands * ROWS // 32) * 32), np.uint64)
    bits[:, :bands * ROWS] = minima & np.uint64(3)
    packed = (bits.reshape(len(sets), -1, 32) << (np.arange(32, dtype=np.uint64) * np.uint64(2))).sum(2, dtype=np.uint64)
    return keys + np.arange(bands, dtype=np.uint64), packed


def _signatures(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    for batch in (b[run] for b in batches for run in byte_runs(b.column(1))):
        found = words_of(batch.column(1))
        lo = 0
        while lo < len(batch):                # some ten thousand shingles at a time stay in the processor's cache
            hi = max(lo + 1, int(np.searchsorted(found.bounds, found.bounds[lo] + 30_000)) - 1)
            texts = [found.hashes[a:b] for a, b in zip(found.bounds[lo:hi], found.bounds[lo + 1:hi + 1])]
            sets = [shingles(t) for t in texts]
            full = [i for i, s in enumerate(sets) if len(s)]
            bands, packed = [None] * len(sets), [None] * len(sets)
            if full:
                for i, b, p in zip(full, *_sketch([sets[i] for i in full], n_bands)):
                    bands[i], packed[i] = b.view(np.int64), p.view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[lo:hi], pa.array([_class(t) if len(t) else None for t in texts], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(bands, pa.list_(pa.int64())), pa.array(packed, pa.list_(pa.int64())), batch.column(2)[lo:hi]], ["id", "class", "n_shingles", "bands", "bits", "text_hash"])
            lo = hi


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text in the last column by its shingles, once for each class in a partition."""
    seen = set()
    for batch in (b[run] for b in batches for run in byte_runs(b.column(b.num_columns - 1))):
        fresh = [i for i, c in enumerate(batch.column(0).to_pylist()) if not (c in seen or seen.add(c))]
        batch = batch.take(pa.array(fresh, pa.int64()))
        found = words_of(batch.column(batch.num_columns - 1))
        sets = pa.array([shingles(found.hashes[a:b]).tobytes() for a, b in zip(found.bounds, found.bounds[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sets], [*batch.schema.names[:-1], "set"])


def _links(table: pa.Table, percent: int) -> pa.Table:
    """The linked texts of one task as pairs (a, b) of classes; b is the least that links lead to."""
    classes, first = np.unique(table["class"].to_numpy(), return_index=True)
    table = table.take(pa.array(first))
    sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in table["set"]]
    sizes = np.array([len(x) for x in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(flat.astype(np.int32), np.cumsum(sizes)[:-1])
    bits = np.array(table["bits"].to_pylist(), np.int64).view(np.uint64)
    minima = band_count(percent) * ROWS
    marked = np.zeros(flat.max() + 1, bool)
    left, queue, links = np.arange(len(sets)), [], []
    while len(left):
        if not queue:
            root = left[0]                    # the least class, as they are in order
            queue.append(root)
            left = left[1:]
        own = queue.pop()
        apart = bits[left] ^ bits[own]
        apart = np.bitwise_count((apart | apart >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(1)
        near = np.flatnonzero((1 - apart / minima / 0.75 >= percent / 100 - MARGIN)
                              & (100 * np.minimum(sizes[left], sizes[own]) >= percent * np.maximum(sizes[left], sizes[own])))
        if not len(near):
            continue
        other = left[near]
        marked[sets[own]] = True
        both = np.add.reduceat(marked[np.concatenate([sets[i] for i in other])], np.cumsum(sizes[other]) - sizes[other], dtype=np.int64)
        marked[sets[own]] = False
        linked = 100 * both >= percent * (sizes[other] + sizes[own] - both)
        queue += other[linked].tolist()
        links += [(classes[i], classes[root]) for i in other[linked]]
        left = np.delete(left, near[linked])
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def components(edges: DataFrame, folder: str) -> DataFrame:
    """(class, root) for every class on an edge (a, b); root is the least class it can reach.

    Large-star and small-star steps in turn hang all members onto their least neighbour;
    each step is stored, and the loop ends when a round changes nothing.
    """
    spark = edges.sparkSession
    both = lambda e: e.select(F.col("a").alias("u"), F.col("b").alias("v")).union(e.select("b", "a"))

    def store(edges: DataFrame, number: int) -> tuple[DataFrame, tuple]:
        edges.write.parquet(f"{folder}-{number}")
        edges = spark.read.parquet(f"{folder}-{number}")
        return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, before = store(edges, 0)           # a round reads them more than once
    for number in itertools.count(1):
        near = both(edges)
        least = near.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        edges = near.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        near = edges.where("a > b").distinct()
        least = near.groupBy("a").agg(F.min("b").alias("m"))
        edges = near.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m")).where("a > b").distinct()
        edges, state = store(edges, number)
        if state == before:
            return edges.select(F.col("a").alias("class"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state


def group_near_duplicates(texts: DataFrame, row_id: str, text: str, percent: int = 85) -> DataFrame:
    """``row_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Texts are linked if their sets of SHINGLE-word shingles have at least ``percent`` of
    their union in common.  ``component_id`` is the least id that links lead to, and ``kept``
    tells whether it is the row's own.  A text without words, or a null, is linked with
    nothing.  Repeated rows share their fate; a null id counts as no id within a group.
    """
    spark = texts.sparkSession
    folder = work_dir(spark, "near-duplicates")
    rows = texts.select(F.col(row_id).alias("id"), F.col(text).cast("string").alias("text"), F.xxhash64(text).alias("text_hash"))
    kind = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(lambda batches: _signatures(batches, band_count(percent)), f"id {kind}, class long, n_shingles long, bands array<bigint>, bits array<bigint>, text_hash long") \
        .write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    # One row stands for each class; of the classes, those that share a band go on.
    classes = signed.where("class is not null").groupBy("class").agg(
        F.min(F.struct("id", "text_hash")).alias("row"), F.first("bands").alias("bands"), F.first("bits").alias("bits"), F.first("n_shingles").alias("n"))
    bands = classes.select("class", F.explode("bands").alias("band"))
    stars = bands.groupBy("band").agg(F.min("class").alias("b"), F.max("class").alias("most")).where("b < most")
    edges = bands.join(stars, "band").where("class != b").select(F.col("class").alias("a"), "b").distinct()
    families = components(edges, f"{folder}/family").withColumnRenamed("root", "family")

    sized = families.join(classes.drop("bands"), "class")
    blocks = sized.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    dealt = (sized.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
             .select("class", "family", "bits", "blocks", "block", F.col("row.id").alias("_id"), F.col("row.text_hash").alias("_hash")))

    sets = (rows.join(dealt, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
            .select("class", "family", "bits", "blocks", "block", "text")
            .mapInArrow(_sets, "class long, family long, bits array<bigint>, blocks int, block int, set binary"))
    # A block meets itself and every other block of its family once.
    tasks = sets.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "class", "bits", "set")
    links = tasks.groupBy("family", "low", "high").applyInArrow(lambda t: _links(t, percent), "a long, b long")
    roots = components(links, f"{folder}/component")

    joined = signed.select("id", "class", "n_shingles").join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    joined.write.parquet(f"{folder}/joined")
    joined = spark.read.parquet(f"{folder}/joined")
    least = joined.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    group = F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("least"))
    return joined.join(least, "root", "left").select(F.col("id").alias(row_id), "n_shingles", group.alias("component_id"), F.col("id").eqNullSafe(group).alias("kept"))
