"""Queries over whole tables of a corpus: each applies one operator and returns compact columns.

All take (spark, folder) and read ``<folder>/<table>.parquet``: ``documents`` (doc_id, text,
lang, ...), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``embeddings``
(vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (alignment, chat, languages, leaks, lines, mixing, neardup, quality, scoring, sharding, simhash,
                            tokens, whitening)
from ledgerline.session import work_dir

TOKEN_LIMIT = 1024
SHARDS = 40
COMPONENTS = 8              # whitened coordinates of an embedding
LABELLED = 20_000           # labelled documents that a classifier learns from, about
#: Shares of the languages in a mixed corpus; poor and toxic texts have none.
MIX = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _remainder(parts: int) -> Column:
    """A fixed part of the documents, by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of each document, learnt from nine tenths of them."""
    return scoring.score_texts(_documents(spark, folder), "doc_id", "text", _remainder(10) == 0)


def labelled_texts(spark: SparkSession, documents: DataFrame, folder: str, sample: int = LABELLED) -> DataFrame:
    """About ``sample`` labelled documents to learn from, or all if there are fewer.

    Labels are chosen by the hash of the id before texts are read, so texts need no shuffle.
    Of repeated labels the worst counts.
    """
    labels = (spark.read.parquet(f"{folder}/labels.parquet").join(documents.select("doc_id"), "doc_id", "left_semi")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")))
    share = int((1 << 30) * min(1.0, sample / max(labels.count(), 1)))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)
    return documents.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")


def judged(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Add ``verdict``, with insults in all languages learnt from the labelled documents."""
    insults = quality.insult_words(labelled_texts(spark, documents, folder), "text", "toxic", "lang")
    return quality.judge(documents, "text", "verdict", insults)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, verdict and probability of being good for each document."""
    v = "verdict."
    return judged(spark, _documents(spark, folder).select("doc_id", "text", "lang"), folder).select(
        "doc_id", *(v + c for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good")))


def conversation_windows(turns: DataFrame) -> DataFrame:
    """Format conversations as training windows and describe what they hold when read back."""
    read = chat.read_windows(chat.format_windows(turns, "conv_id", "turn", "role", "text"), "conv_id")
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, by the vocabulary in TOKENIZER_DIR."""
    documents = _documents(spark, folder)
    count = tokens.token_counter(documents, "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal documents into shards of near equal bytes; equal texts stay together where they can."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, folder).select("doc_id", F.crc32(text).alias("text_crc32"), F.octet_length(text).alias("bytes"), F.xxhash64(text).alias("same"))
    placed = sharding.assign_shards(rows, F.col("bytes") + 16, F.col("same"), F.col("doc_id"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def mixed(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Add ``mix`` with the rate and the number of copies that bring languages to their weights in MIX."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").otherwise(F.col("lang"))
    labelled = labelled_texts(spark, documents, folder).select("text", domain.alias("domain"))
    return mixing.mix(documents, "doc_id", "text", labelled, "text", "domain", MIX)


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to repeat each document in a corpus with the weights of MIX."""
    return mixed(spark, _documents(spark, folder).select("doc_id", "text", "lang"), folder).select("doc_id", "mix.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents; the one with the least id stays."""
    return neardup.group_near_duplicates(_documents(spark, folder), "doc_id", "text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from the languages of three quarters of them."""
    documents, held_out = _documents(spark, folder), F.coalesce(_remainder(4) == 2, F.lit(False))
    profiles = languages.learn(documents.where(~held_out), "text", "lang")
    return documents.select("doc_id", held_out.alias("held_out"), languages.identify("text", profiles).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the long lines that they share with many later ones."""
    cut = lines.drop_shared_lines(_documents(spark, folder).select("doc_id", "text"), "doc_id", "text")
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside passages of benchmark items, and which items."""
    documents = _documents(spark, folder).select("doc_id", "text")
    found = leaks.mark_passages(documents, "doc_id", "text", spark.read.parquet(f"{folder}/benchmark.parquet"), "item_id", "text")
    return found.select("doc_id", F.size(leaks.words("text")).cast("long").alias("n_words"), "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the least id among those that it leads to."""
    return simhash.group_by_fingerprint(_documents(spark, folder), "doc_id", "text")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies in TOKENIZER_DIR line up in each document, and how usual their links are."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    path = work_dir(spark, "alignment")
    alignment.align(_documents(spark, folder), "doc_id", "text", *files).withColumn("groups_sha256", digest).drop("groups").write.parquet(f"{path}/rows")
    return alignment.rate_links(spark.read.parquet(f"{path}/rows"), path).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of each embedding, with how well they are whitened.

    Entries are first scaled to whole numbers.  ``deviation`` is the squared distance of an embedding
    from the mean, times the square of their number; ``explained`` is the share of a component in the
    whole variance; ``identity_error`` is how far the coordinates' covariances are from 1 and 0 at most.
    """
    usable = whitening.usable(spark.read.parquet(f"{folder}/embeddings.parquet"), "embedding")
    whole = usable.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000).alias("x"))
    model = whitening.fit(whole, "x")
    if model is None or not len(model.variances):
        return spark.createDataFrame([], f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    path = work_dir(spark, "whitened")
    whitening.whiten(whole, "x", model, COMPONENTS).write.parquet(path)
    stored, k = spark.read.parquet(path), min(COMPONENTS, len(model.variances))
    cells = [(i, j) for i in range(k) for j in range(i + 1)]
    covariances = stored.agg(*(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in cells)).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariances, cells))
    off = F.zip_with("x", F.lit([int(s) for s in model.sums]), lambda x, s: x * model.n - s)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: total + d * d)
    shares = F.lit([float(v / model.total) for v in model.variances[:k]])
    return stored.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(float(error)).alias("identity_error"))
