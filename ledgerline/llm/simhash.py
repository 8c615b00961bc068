"""Near-duplicate texts by SimHash fingerprints, matched by multi-index hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all SHINGLE-word
shingles.  Two fingerprints within DISTANCE = 2 bits either agree in the high half but for one
bit, or agree in the low half entirely.  So each half has a table from its value to the
fingerprints that have it.  A fingerprint looks up every value within one bit of its high half and
its own low half, and whole distances confirm what is found.

A value that more than CROWDED fingerprints share isn't looked up, as its matches would grow with
the square of their number.  Fingerprints with such a value meet at *centres* instead: every
pair within two bits has a 64-bit value within one bit of both, and all those within one bit of
the same value are linked.  No centre has more than 65 of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.neardup import components
from ledgerline.session import work_dir

SHINGLE = 3
SEED = 42
CROWDED = 32                # fingerprints that share a half, from which centres take over
PART = 1 << 20              # bytes of a text that are split into words at once
BLANK = re.compile(rb"[\x20\x09-\x0D]")


def fingerprint(text: bytes) -> int:
    """The fingerprint of a UTF-8 text as a signed number; 0 without words.

    A-Z are lower-cased.  A text of fewer than SHINGLE words is one shingle.
    """
    ones, total, words, at = np.zeros(64, np.int64), 0, [], 0
    while at < len(text):
        cut = BLANK.search(text, at + PART)
        end = cut.start() if cut else len(text)
        words += text[at:end].lower().split()
        at = end
        if len(words) >= SHINGLE:
            runs = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE))))
            hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.uint64)
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            total += len(hashes)
            words = words[1 - SHINGLE:]
    if not total:
        return int(np.uint64(xxh64_intdigest(b" ".join(words), SEED)).view(np.int64)) if words else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary())
        found = [fingerprint(t.as_py() or b"") for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])


def _within_one(value: Column, bits: int) -> Column:
    """The value, and those that differ from it in one of its lowest bits."""
    flips = [1 << k if k < 63 else -1 << 63 for k in range(bits)]
    return F.array(value, *(value.bitwiseXOR(F.lit(flip).cast("long")) for flip in flips))


def close_pairs(found: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all distinct values of ``fingerprint`` within two bits of each other."""
    own = F.col("fingerprint")
    high, low = F.shiftrightunsigned(own, 32), own.bitwiseAND(F.lit((1 << 32) - 1)) + F.lit(1 << 32)     # told apart by bit 32
    table = found.select(F.explode(F.array(high, low)).alias("half"), own.alias("other"))
    crowded = table.groupBy("half").count().where(F.col("count") > CROWDED).select("half")
    sought = found.select(own, F.explode(F.concat(_within_one(high, 32), F.array(low))).alias("half"))
    near = (sought.join(table.join(crowded, "half", "left_anti"), "half")
            .where((own != F.col("other")) & (F.bit_count(own.bitwiseXOR(F.col("other"))) <= 2))
            .select(F.greatest(own, "other").alias("a"), F.least(own, "other").alias("b")))
    dense = table.join(crowded, "half", "left_semi").select(F.col("other").alias("fingerprint")).distinct()
    centres = dense.select(own, F.explode(_within_one(own, 64)).alias("centre")).groupBy("centre").agg(F.collect_list(own).alias("near"))
    met = centres.where(F.size("near") > 1).select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a != b")
    return near.union(met)


def group_by_fingerprint(texts: DataFrame, row_id: str, text: str) -> DataFrame:
    """``row_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row.

    Texts are linked if their fingerprints differ in at most two bits; ``component_id`` is the least
    id that links lead to.  Null, empty and blank texts have the fingerprint zero, which is linked
    like any other.  Repeated rows stay; a row with a null id is grouped but never gives its
    group the id.  Other columns aren't carried.
    """
    spark, folder = texts.sparkSession, work_dir(texts.sparkSession, "fingerprints")
    rows = texts.select(F.col(row_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(_fingerprints, f"id {kind}, fingerprint long").write.parquet(f"{folder}/rows")
    signed = spark.read.parquet(f"{folder}/rows")
    signed.groupBy("fingerprint").agg(F.min("id").alias("first")).write.parquet(f"{folder}/distinct")
    found = spark.read.parquet(f"{folder}/distinct")

    roots = components(close_pairs(found.select("fingerprint")), f"{folder}/component").withColumnRenamed("class", "fingerprint")
    linked = found.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    linked.write.parquet(f"{folder}/linked")
    linked = spark.read.parquet(f"{folder}/linked")
    groups = linked.join(linked.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fingerprint", "component_id")
    return signed.join(groups, "fingerprint").select(
        F.col("id").alias(row_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
