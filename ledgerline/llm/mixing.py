"""Rates at which to repeat documents so that domains reach target weights.

A document may belong to several domains in part.  A classifier learnt from labelled texts
gives each document a probability for every domain; projected gradient descent then finds
nonnegative rates, one for each document, for which the expected tokens of every domain
match its target.  A step needs only the domains' totals under the current rates, which
Spark sums; each document's rate follows from the few gradients so far.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import words_of
from ledgerline.session import work_dir

BUCKETS = 1 << 15           # hashed words that the classifier tells apart
SAMPLE = 20_000             # labelled texts it learns from at most
EVIDENCE = 200              # words after which further ones count less, as words of a text aren't independent
STEPS, TOLERANCE = 40, 1e-3


class Domains(NamedTuple):
    """Names in order, and the log odds of each hashed word and of each domain by itself."""
    names: list[str]
    words: np.ndarray
    prior: np.ndarray


def learn_domains(labelled: DataFrame, text: str, domain: str, sample: int = SAMPLE) -> Domains:
    """Learn domains from up to ``sample`` labelled texts, chosen by the hash of the text.

    Rows with a null text or domain are left out; without any row there are no domains.
    """
    def count(batches):
        for batch in batches:
            names = batch.column(1).to_numpy(zero_copy_only=False)
            found = words_of(batch.column(0))
            for name in sorted(set(names)):
                mine = np.repeat(names == name, np.diff(found.bounds))
                n = np.bincount((found.hashes[mine] % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([name] * (len(at) + 1)), pa.array(np.append(at, -1)), pa.array(np.append(n[at], (names == name).sum()))],
                                                 ["domain", "bucket", "n"])

    rows = labelled.select(F.col(text).cast("string").alias("t"), F.col(domain).cast("string").alias("d")).dropna() \
        .orderBy(F.xxhash64("t"), "d").limit(sample)
    counts = rows.mapInArrow(count, "domain string, bucket long, n long").groupBy("domain", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["domain"].unique())
    table, prior = np.full((BUCKETS, len(names)), 0.5), np.zeros(len(names))
    column = counts["domain"].map({n: i for i, n in enumerate(names)}).to_numpy(np.int64)
    bucket, n, whole = counts["bucket"].to_numpy(np.int64), counts["n"].to_numpy(float), counts["bucket"].to_numpy() < 0
    table[bucket[~whole], column[~whole]] += n[~whole]
    prior[column[whole]] = n[whole]
    return Domains(names, np.log(table / table.sum(0)).astype(np.float32), np.log(prior / max(prior.sum(), 1)))


def membership(text: str, domains: Domains, steps: list[np.ndarray] = ()) -> Column:
    """A struct column with ``tokens`` (words and one end), ``share`` of each domain, and ``rate``.

    The shares are probabilities; the rate is what the gradient ``steps`` make of it.
    """
    def classify(column: pa.Array) -> pa.Array:
        found = words_of(column)
        sizes = np.diff(found.bounds)
        scores = np.zeros((len(column), len(domains.names)))
        full = np.flatnonzero(sizes)
        lo = 0
        while lo < len(full):                 # a limited number of words at a time
            hi = max(lo + 1, int(np.searchsorted(found.bounds[full], found.bounds[full[lo]] + 200_000)))
            part = full[lo:hi]
            start, end = found.bounds[part[0]], found.bounds[part[-1] + 1]
            scores[part] = np.add.reduceat(domains.words[(found.hashes[start:end] % np.uint64(BUCKETS)).astype(np.int64)], found.bounds[part] - start, dtype=np.float64)
            lo = hi
        scores = domains.prior + scores / (1 + sizes / EVIDENCE)[:, None]
        shares = np.exp(scores - scores.max(1, keepdims=True, initial=-np.inf))
        shares /= np.maximum(shares.sum(1, keepdims=True), 1e-300)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * len(domains.names), pa.int32()), pa.array(shares.ravel()))
        return pa.StructArray.from_arrays([pa.array(sizes + 1), lists, pa.array(_rates(shares, steps))], ["tokens", "share", "rate"])

    return F.arrow_udf(classify, "tokens long, share array<double>, rate double")(F.col(text).cast("string"))


def _rates(shares: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    rates = np.ones(len(shares))
    for step in steps:
        rates = np.maximum(0.0, rates - shares @ step)
    return rates


def fit_rates(members: DataFrame, domains: Domains, targets: dict[str, float]) -> list[np.ndarray]:
    """The gradient steps that lead from rates of 1 to the target weights.

    ``members`` has the fields of :func:`membership` as columns.  A domain that no target
    names gets 0.  Weights count in proportion to each other, among domains that have
    documents, however few: some words must leave the domain half its share of the labelled
    texts, as every document has a trace of every domain.  The total is the least for which
    no wanted domain has to shrink.
    """
    width = len(domains.names)

    def totals(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each domain, and its greatest share in a document with words."""
        def add(batches):
            for batch in batches:
                shares = batch.column(1).flatten().to_numpy().reshape(len(batch), width)
                tokens = batch.column(0).to_numpy()
                sums = (tokens * _rates(shares, steps)) @ shares
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(sums), pa.array(shares[tokens > 1].max(0, initial=0.0))], ["domain", "tokens", "most"])

        sums, most = np.zeros(width), np.zeros(width)
        for r in members.select("tokens", "share").mapInArrow(add, "domain long, tokens double, most double").groupBy("domain").agg(F.sum("tokens"), F.max("most")).collect():
            sums[r[0]], most[r[0]] = r[1], r[2]
        return sums, most

    own, most = totals([])
    wanted = np.array([targets.get(n, 0.0) for n in domains.names]) * (most >= np.exp(domains.prior) / 2)
    if not wanted.sum():
        return []
    wanted = wanted / wanted.sum()
    goal = wanted * max(own[wanted > 0] / wanted[wanted > 0]) * (1 + 2 * TOLERANCE)
    steps, now = [], own
    while len(steps) < STEPS and np.abs(now - goal).max() > TOLERANCE * goal.sum():
        steps.append(np.divide(now - goal, own, out=np.zeros(width), where=own > 0))
        now, _ = totals(steps)
    return steps


def mix(documents: DataFrame, row_id: str, text: str, labelled: DataFrame, label_text: str, domain: str, targets: dict[str, float]) -> DataFrame:
    """Add a struct column ``mix`` with tokens, share, rate and copies; all rows are kept.

    ``copies`` is the rate as a whole number: its fraction rounds up for as large a part of
    the documents, by the hash of ``row_id`` and text.  Documents of wanted domains get at
    least one.  Without labelled texts or targets every rate is 1.
    """
    domains = learn_domains(labelled, label_text, domain)
    folder = work_dir(documents.sparkSession, "mixing")
    documents.select(membership(text, domains).alias("m")).select("m.*").write.parquet(folder)
    steps = fit_rates(documents.sparkSession.read.parquet(folder), domains, targets)
    part = F.pmod(F.xxhash64(row_id, text), F.lit(1 << 20)) / (1 << 20)
    return (documents.withColumn("mix", membership(text, domains, steps))
            .withColumn("mix", F.col("mix").withField("copies", F.floor(F.col("mix.rate") + part).cast("int"))))
