"""Benchmark passages in training texts, found by winnowing, with DataFrame functions only.

Every text has many runs of SPAN words.  Of the GRAM-word hashes in a run, winnowing keeps
the least as its fingerprint, so texts that share a run share that fingerprint, while few
hashes are compared.  Where fingerprints meet, the runs around them are compared word by
word.  Nothing of SPAN shared words or more is missed, and nothing else is reported.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN, GRAM = 10, 4
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Test fingerprints that are sent to every executor; more of them are joined by a shuffle.
SENT = 300_000


def words(text: str | Column) -> Column:
    """Words of letters, digits and non-ASCII characters, A-Z in lower case; null has none."""
    low = F.translate(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.filter(F.split(low, BREAKS), lambda w: w != "")


def _hashes(words: str) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _grams(hashes: Column, size: int) -> Column:
    """The hash of the ``size`` hashed words from each word on; fewer at the end."""
    return hashes if size == 1 else F.transform(hashes, lambda w, i: F.xxhash64(w, *(F.get(hashes, i + k) for k in range(1, size))))


def _prints(grams: Column, width: int) -> Column:
    """The distinct least hashes of all runs of ``width`` hashes, shorter at the end."""
    return F.array_distinct(grams if width == 1 else F.transform(grams, lambda g, i: F.least(g, *(F.get(grams, i + k) for k in range(1, width)))))


def find_passages(texts: DataFrame, row_id: str, text: str, tests: DataFrame, test_id: str, test_text: str) -> DataFrame:
    """Passages of test items in each text that has any.

    A passage is SPAN consecutive words of an item, or all words of an item with fewer.
    Returns ``_id`` and ``_text_hash`` of the text, ``n_hit`` (its words inside any passage)
    and ``items`` (the distinct ids of those items as sorted strings).  Rows with the same id and
    text give one row.  Items without words never match, and an empty table matches nothing.
    """
    items = tests.select(F.col(test_id).cast("string").alias("item"), words(test_text).alias("item_words")).where(F.size("item_words") > 0) \
        .withColumn("span", F.least(F.size("item_words"), F.lit(SPAN)))
    spans = sorted(r.span for r in items.select("span").distinct().collect())           # at most SPAN numbers
    # Spark repeats the array expression below a plain explode, once for each of its elements, in
    # order to drop empty arrays early; the outer form doesn't, and the joins drop the nulls.
    body = texts.select(F.col(row_id).alias("_id"), F.xxhash64(text).alias("_text_hash"), words(text).alias("words")).withColumn("hashes", _hashes("words"))
    hits = None
    for span in spans or [SPAN]:
        size = GRAM if span == SPAN else span
        width = span - size + 1
        known = (items.where(F.col("span") == span).withColumn("hashes", _hashes("item_words")).withColumn("item_grams", _grams(F.col("hashes"), size))
                 .withColumn("print", F.explode_outer(_prints(F.col("item_grams"), width))))
        known = known.groupBy("print").agg(F.collect_set(F.struct("item", "item_words", "item_grams")).alias("sources"))
        if known.limit(SENT + 1).count() <= SENT:
            known = F.broadcast(known)
        met = (body.withColumn("grams", _grams(F.col("hashes"), size)).withColumn("prints", _prints(F.col("grams"), width))
               .select("_id", "_text_hash", "words", "grams", F.explode_outer("prints").alias("print")).join(known, "print")
               .withColumn("source", F.explode_outer("sources")).select("_id", "_text_hash", "words", "grams", "print", "source.*"))
        here = lambda grams: F.explode_outer(F.filter(F.sequence(F.lit(0), F.size(grams) - 1), lambda i: F.get(F.col(grams), i) == F.col("print")))
        aligned = met.withColumn("at", here("grams")).withColumn("item_at", here("item_grams"))
        shift = F.col("at") - F.col("item_at")
        first = F.greatest(F.lit(0), F.col("item_at") - (width - 1), -shift)
        last = F.least(F.col("item_at"), F.size("item_words") - span, F.size("words") - span - shift)
        same = lambda i: F.slice("words", shift + i + 1, span) == F.slice("item_words", i + 1, span)
        found = aligned.where(first <= last).select("_id", "_text_hash", "item", F.explode_outer(F.filter(F.sequence(first, last), same)).alias("i"), shift.alias("shift")).where(F.col("i").isNotNull()) \
            .select("_id", "_text_hash", "item", F.struct((F.col("shift") + F.col("i")).alias("start"), (F.col("shift") + F.col("i") + span).alias("end")).alias("passage"))
        hits = found if hits is None else hits.union(found)
    # Passages in order: each adds the words behind the furthest end so far.
    covered = F.aggregate(
        F.array_sort("passages"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, p: F.struct((done["n"] + F.greatest(F.lit(0), p["end"] - F.greatest(p["start"], done["end"]))).alias("n"), F.greatest(done["end"], p["end"]).alias("end")),
        lambda done: done["n"].cast("long"))
    return (hits.groupBy("_id", "_text_hash").agg(F.collect_set("passage").alias("passages"), F.array_sort(F.collect_set("item")).alias("items"))
            .select("_id", "_text_hash", covered.alias("n_hit"), "items"))


def mark_passages(texts: DataFrame, row_id: str, text: str, tests: DataFrame, test_id: str, test_text: str) -> DataFrame:
    """Add ``n_hit`` (0 without passages) and ``items`` of :func:`find_passages` to every row."""
    found = find_passages(texts, row_id, text, tests, test_id, test_text)
    return texts.join(found, F.col(row_id).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_text_hash")), "left").select(
        *(texts[c] for c in texts.columns if c not in ("n_hit", "items")), F.coalesce(found["n_hit"], F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(found["items"], F.array().cast("array<string>")).alias("items"))
