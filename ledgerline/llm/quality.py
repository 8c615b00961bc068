"""Weakly supervised text quality: rules vote or abstain, and how far to trust each is learnt.

For each *aspect* (form, civility) expectation-maximisation
explains the votes of its rules by a hidden good-or-bad text and by how often each rule is
right about either.  The probability that a text is good in every aspect then decides,
instead of a demand that it pass all rules.
"""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import byte_runs, chain, find_words, mix, SPACE, text_bytes

WINDOW = 8                  # words of a repeated passage
SYMBOLS = "#*$%&|<>"
#: English insults; texts count them with or without a mark after the word.
INSULTS = ("clown dimwit disgusting dumb freak garbage idiot imbecile jerk loser lunatic moron pathetic pig "
           "scum stupid trash ugly vermin worthless").split()
BLANKS = " \t\n\v\f\r"

#: What a rule votes: bad (-1) where the second condition on the counts holds, else good (1) where the
#: first does, else nothing.  A kind of junk shows in one or two counts only, so that the others look fine says
#: little: most rules about form abstain unless they find fault, and two vote for ordinary prose.
RULES = {
    "form": {
        "symbols": (None, lambda c: c.n_symbols > 0.04 * c.word_chars),
        "capitals": (None, lambda c: c.n_capitals > 0.4 * c.word_chars),
        "marks": (None, lambda c: c.n_marks > 0.8 * c.n_words),
        "passages": (None, lambda c: c.n_repeat_words > 0.3 * c.n_words),
        "lines": (None, lambda c: (c.n_dup_lines > 2) & (c.n_dup_lines > 0.3 * c.n_lines)),
        "variety": (None, lambda c: (c.n_words > 20) & (c.n_words < 2000) & (c.n_distinct < 0.15 * c.n_words)),
        "clean_marks": (lambda c: (c.n_symbols < 0.02 * c.word_chars) & (c.n_marks < 0.5 * c.n_words) & (c.n_capitals < 0.3 * c.word_chars),
                        lambda c: c.n_symbols + c.n_marks > 0.15 * c.word_chars),
        "prose": (lambda c: (c.n_words >= 20) & (c.n_symbols < 0.03 * c.word_chars) & (c.n_capitals < 0.25 * c.word_chars),
                  lambda c: c.n_words < 5),
    },
    "civility": {
        "any_insult": (lambda c: c.n_insults < 2, lambda c: c.n_insults > 2),
        "insult_rate": (lambda c: (c.n_insults < 0.002 * c.n_words) | (c.n_insults < 2),
                        lambda c: (c.n_insults > 0.005 * c.n_words) & (c.n_insults > 1)),
        "insult_kinds": (lambda c: c.n_insult_kinds < 2, lambda c: c.n_insult_kinds > 2),
    },
}
NAMES = [name for rules in RULES.values() for name in rules]
#: Texts that are too short or mostly repeat themselves are dropped without a vote.
LEAST_WORDS, MOST_REPEATED = 20, 30         # words, percent of words

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks",
         "n_lines", "n_distinct", "n_insults", "n_insult_kinds")


def _flags(characters: str) -> np.ndarray:
    out = np.zeros(256, np.uint8)
    out[list(characters.encode())] = 1
    return out


_INSULT_WORDS = [w + mark for w in INSULTS for mark in ("", ".", ",", "!", "?", ";", ":")]
_INSULT_HASHES = find_words(*text_bytes(pa.array([" ".join(_INSULT_WORDS)]))).hashes
_CHAR = (~SPACE & ((np.arange(256) < 128) | (np.arange(256) >= 192))).astype(np.uint8)
_COUNTED = {"word_chars": _CHAR, "n_symbols": _flags(SYMBOLS), "n_capitals": _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "n_marks": _flags(".!?;:")}


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words of each row that lie in a window found twice or more in the row."""
    windows = chain(hashes, WINDOW)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = np.flatnonzero(row[:len(windows)] == row[WINDOW - 1:][:len(windows)])
    keys = mix(windows[inside] + row[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int32)
    at = inside[twice]
    edges[at] += 1
    edges[at + WINDOW] -= 1
    return _sums(np.cumsum(edges)[:-1] > 0, bounds)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _distinct(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    keys = np.sort(mix(hashes ^ mix(row.astype(np.uint64) + np.uint64(1))) >> np.uint64(24) | row.astype(np.uint64) << np.uint64(40))
    return np.bincount((keys[np.flatnonzero(np.diff(keys, prepend=np.uint64(1 << 63)))] >> np.uint64(40)).astype(np.int64), minlength=rows)


def measure(column: pa.Array, insults: np.ndarray = _INSULT_HASHES) -> dict[str, np.ndarray]:
    """The counts of STATS for each text; a null text has no words and no lines."""
    found = [_measure(column[part], insults) for part in byte_runs(column)]
    return {k: np.concatenate([f[k] for f in found]) for k in STATS}


def _measure(column: pa.Array, insults: np.ndarray) -> dict[str, np.ndarray]:
    data, offsets = text_bytes(column)
    exact = find_words(data, offsets, fold=False)
    out = {"n_words": np.diff(exact.bounds)}
    for name, flags in _COUNTED.items():
        out[name] = _sums(flags[data], offsets)
    out["n_repeat_words"] = _repeated_words(exact.hashes, exact.bounds)
    row = np.repeat(np.arange(len(column)), out["n_words"])
    out["n_distinct"] = _distinct(exact.hashes, row, len(column))
    folded = find_words(data, offsets).hashes
    likely = np.zeros(1 << 16, bool)
    likely[insults & np.uint64(0xFFFF)] = True
    hit = np.flatnonzero(likely[folded & np.uint64(0xFFFF)])
    hit = hit[np.isin(folded[hit], insults)]
    out["n_insults"] = np.bincount(row[hit], minlength=len(column))
    out["n_insult_kinds"] = _distinct(folded[hit], row[hit], len(column))
    lines, repeats = [], []
    for text in pc.fill_null(column, ""):
        found = [line for line in text.as_py().split("\n") if line.strip(BLANKS)]
        lines.append(len(found))
        repeats.append(len(found) - len(set(found)))
    out |= {"n_lines": np.array(lines, np.int64), "n_dup_lines": np.array(repeats, np.int64)}
    return {k: out[k].astype(np.int64) for k in STATS}


def insult_words(labelled: DataFrame, text: str, insulting: str, language: str, sample: int = 20_000) -> np.ndarray:
    """Hashes of words typical of texts labelled as insulting, in any language, and of INSULTS.

    Looks at up to ``sample`` labelled texts, chosen by their hash.  Each language is counted by
    itself, so that a rare one has its words too.  A word is typical if at least 5 and a fiftieth
    of the insulting texts of a language have it, and 20 times as large a share of them as of
    its others, and as of those of all languages, where it may be an ordinary word; at most 5,000
    of a language are kept.  Null texts and null labels are left out; null languages are one.
    """
    def distinct(batches):
        for batch in (b[part] for b in batches for part in byte_runs(b.column(0), 2_000_000)):
            for name in pc.unique(batch.column(2)):
                mine = batch.filter(pc.equal(batch.column(2), name))
                found = find_words(*text_bytes(mine.column(0)))
                bad = np.repeat(mine.column(1).to_numpy(zero_copy_only=False), np.diff(found.bounds))
                row = np.repeat(np.arange(len(mine)), np.diff(found.bounds))
                _, first = np.unique(mix(found.hashes ^ mix(row.astype(np.uint64) + np.uint64(1))), return_index=True)
                words, at = np.unique(found.hashes[first], return_inverse=True)
                n_bad = np.bincount(at, bad[first], len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * len(words), pa.string()), pa.array(words.view(np.int64)), pa.array(n_bad),
                                                  pa.array(np.bincount(at, minlength=len(words)) - n_bad)], ["lang", "word", "bad", "fine"])

    rows = (labelled.select(F.col(text).cast("string").alias("text"), F.col(insulting).cast("boolean").alias("bad"),
                            F.coalesce(F.col(language).cast("string"), F.lit("")).alias("lang")).dropna()
            .groupBy(F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"), F.max("bad").alias("bad"), F.min("lang").alias("lang"))
            .orderBy("key").limit(sample).drop("key"))
    totals = rows.groupBy("lang").agg(F.count_if("bad"), F.count_if(~F.col("bad"))).collect()       # a row for each language
    sizes = labelled.sparkSession.createDataFrame([tuple(r) for r in totals], "lang string, all_bad long, all_fine long")
    share = F.col("bad") / F.greatest("all_bad", F.lit(1))
    fine = (F.col("fine") + 0.1) / F.greatest("all_fine", F.lit(1))
    fine_anywhere = (F.sum("fine").over(Window.partitionBy("word")) + 0.1) / max(sum(r[2] for r in totals), 1)
    found = (rows.mapInArrow(distinct, "lang string, word long, bad long, fine long").groupBy("lang", "word").agg(F.sum("bad").alias("bad"), F.sum("fine").alias("fine"))
             .withColumn("fine_anywhere", fine_anywhere).where("bad >= 5").join(F.broadcast(sizes), "lang")
             .where((F.col("bad") >= F.col("all_bad") / 50) & (share >= 20 * fine) & (share >= 20 * F.col("fine_anywhere")))
             .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("bad"), "word"))).where("place <= 5000").select("word").distinct())
    return np.union1d(_INSULT_HASHES, np.array([r.word for r in found.collect()], np.int64).view(np.uint64))


def verdicts(text: str, insults: np.ndarray, models: dict[str, tuple[float, np.ndarray]] | None = None) -> Column:
    """A struct column: STATS, the vote of each rule, and with fitted ``models`` the judgement."""
    def look(column: pa.Array) -> pa.Array:
        counts = measure(column, insults)
        seen, good = SimpleNamespace(**counts), np.ones(len(column))
        out = dict(counts)
        for aspect, rules in RULES.items():
            for name, (fine, bad) in rules.items():
                out[name] = np.where(bad(seen), -1, fine(seen) if fine else 0).astype(np.int64)
            if models:
                start, weights = models[aspect]
                good /= 1 + np.exp(-start - sum(w[out[name] + 1] for name, w in zip(rules, weights)))
        out["good"] = good
        out["base_failed"] = (seen.n_words < LEAST_WORDS) | (100 * seen.n_repeat_words > MOST_REPEATED * seen.n_words)
        out["kept"] = ~out["base_failed"] & (good >= 0.5)
        return pa.StructArray.from_arrays([pa.array(v) for v in out.values()], list(out))

    fields = [f"{k} long" for k in (*STATS, *NAMES)] + ["good double", "base_failed boolean", "kept boolean"]
    return F.arrow_udf(look, ", ".join(fields))(F.col(text).cast("string"))


def fit(patterns: np.ndarray, weights: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Explain votes by a hidden class: returns its log odds, and each rule's weight by vote.

    ``patterns`` holds distinct vote rows of -1, 0 and 1.  ``log_odds + sum of weights[rule,
    vote + 1]`` is the log odds that a text is good.  Each rule starts as right more often
    than wrong, with the strength of a few texts, which also decides where there are none.
    """
    rules = patterns.shape[1] if patterns.ndim == 2 else 0
    votes = (patterns[:, :, None] == np.array([-1, 0, 1])).astype(float)
    start = np.array([[0.05, 0.25, 0.7], [0.45, 0.35, 0.2]])          # votes about good, and about bad texts
    chance, good = np.repeat(start[:, None], rules, 1), 0.8
    for _ in range(rounds):
        log = np.log(good / (1 - good)) + np.einsum("prv,rv->p", votes, np.log(chance[0] / chance[1]))
        belief = 1 / (1 + np.exp(-np.clip(log, -500, 500)))
        for k, share in enumerate((belief, 1 - belief)):
            seen = np.einsum("p,prv->rv", weights * share, votes) + 10 * start[k]
            chance[k] = seen / seen.sum(1, keepdims=True)
        good = (weights @ belief + 8) / (weights.sum() + 10)
    return float(np.log(good / (1 - good))), np.log(chance[0] / chance[1])


def judge(texts: DataFrame, text: str, out: str = "verdict", insults: np.ndarray = _INSULT_HASHES) -> DataFrame:
    """Add a struct column ``out``: STATS, each rule's vote, ``good``, ``base_failed`` and ``kept``.

    ``good`` is the probability that the text is good in every aspect of RULES; ``kept`` asks for
    one half, and that the text isn't too short or repetitive.  The votes of all texts are
    counted by pattern, of which there are at most 3 to the number of rules, so the models
    are fitted on a table of bounded size.  All rows and columns are kept (null texts count
    as empty, so they are bad); a column that is already named ``out`` is replaced.
    """
    votes = texts.select(verdicts(text, insults).alias("v")).groupBy(*(F.col("v")[n].alias(n) for n in NAMES)).count().toPandas()
    models = {aspect: fit(votes[list(rules)].to_numpy(np.int64), votes["count"].to_numpy(float)) for aspect, rules in RULES.items()}
    return texts.withColumn(out, verdicts(text, insults, models))
