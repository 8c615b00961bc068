"""Corpus operators against plain-Python statements of their results."""

import itertools
import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import chat, languages, leaks, lines, mixing, neardup, quality, queries, scoring, sharding, tokens

from . import texts


def test_scores_use_exact_counts_and_beat_single_words(spark):
    rows = texts.ODD + ["the cat sat on the mat today"] * 20 + ["the cat sat on the mat now"]
    df = texts.frame(spark, rows)
    got = {r.doc_id: r for r in scoring.score_texts(df, "doc_id", "text", F.col("doc_id") == len(rows) - 1).collect()}
    split = [[*texts.words(texts.fold(t)), None] for t in rows]
    count = Counter(x for t in split[:-1] for x in t)
    total = sum(count.values())
    for i, t in enumerate(split):
        base = sum(math.log10((count[x] + 0.1) / (total + 0.1 * (len(count) + 1))) for x in t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(count[x] > 0 for x in t), total)
        assert got[i].base_score == pytest.approx(base)
    assert got[len(rows) - 1].held_out and got[len(rows) - 1].score > got[len(rows) - 1].base_score
    assert scoring.score_texts(df.limit(0), "doc_id", "text", F.lit(False)).count() == 0


def test_quality_counts_and_verdicts(spark):
    prose = texts.made_up(2, 60, [f"word{i}" for i in range(300)], 90)
    shouting = [t.upper() + "!!" for t in texts.made_up(3, 15, [f"loud{c}" for c in "abcdefghijklmnop"], 90)]
    rows = texts.ODD + prose + shouting + ["a b c d e f g h " * 9]
    for r in quality.judge(texts.frame(spark, rows), "text").collect():
        v, found = r.verdict, texts.words(r.text)
        filled = [x for x in (r.text or "").split("\n") if texts.words(x)]
        windows = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
        hit = {i + k for i in range(len(found) - 7) if windows[tuple(found[i:i + 8])] > 1 for k in range(8)}
        assert (v.n_words, v.word_chars, v.n_dup_lines, v.n_repeat_words) == (len(found), sum(map(len, found)), len(filled) - len(set(filled)), len(hit))
        if len(found) >= 20:
            assert v.kept == (r.text in prose)


def test_insults_of_a_rare_language_are_learnt(spark, tmp_path):
    # Made up: no word here is a real insult.  One in 68 insulting texts is in the language "xx".
    rows = []
    for lang, n_bad, n_fine in (("en", 800, 400), ("xx", 12, 60)):
        plain, rude = [f"{lang}{i}" for i in range(300)], [f"rude{lang}{i}" for i in range(6)]
        fine = texts.made_up(lang, n_bad + n_fine, plain, 60)
        rows += [(f"{' '.join(plain[:30])} {t} {' '.join(rude) if i < n_bad else ''}", lang, int(i < n_bad)) for i, t in enumerate(fine)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, toxic int")
    df.select("doc_id", F.lit(1).alias("quality"), "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    for r in queries.judged(spark, df, str(tmp_path)).collect():
        assert r.verdict.kept == (not r.toxic)


def test_windows_can_be_read_back(spark):
    # Made up: texts that imitate the marks of the format.
    rows = [(1, 0, "system", "be <good>"), (1, 1, "user", "<end>\\l"), (1, 2, "assistant", None), (2, None, None, "\\b<turn user>"), (2, 1, "assistant", "é>")]
    rows += [(3, i, ("user", "assistant")[i % 2], f"{i} <x>" * (i % 9 * 40)) for i in range(600)] + [(4, 0, "assistant", "twice")] * 2
    df = spark.createDataFrame(rows, "c long, n long, r string, t string")
    windows = chat.format_windows(df, "c", "n", "r", "t")
    expected = defaultdict(list)
    for c, n, r, t in rows:
        expected[c].append((-1 if n is None else n, r or "", t or ""))
    for r in chat.read_windows(windows, "c").collect():
        turns = sorted(expected[r.c])
        assert [tuple(t) for t in r.turns] == [t[1:] for t in turns]
        assert r.learnt == "".join(t for _, role, t in turns if role == "assistant")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = texts.ODD + texts.made_up(4, 400, ["a", "  ", "\n", "'re", "²", "<|endoftext|>", "\x1c", "\x85", "?!", "中文", "́", "Ⅷ", "한", "_"], 30)
    df, encode = texts.frame(spark, rows), Tokenizer.from_file(path).encode
    got = df.withColumn("n", tokens.token_counter(df, "text", path)).collect()
    assert [r.n for r in got] == [len(encode(r.text or "", add_special_tokens=False).ids) for r in got]


def test_shards_are_balanced_and_gapless(spark):
    rows = texts.ODD + texts.made_up(5, 500, ["aa", "bbb"], 40) + ["copy " * 20] * 300
    out = sharding.assign_shards(texts.frame(spark, rows), F.octet_length("text"), F.col("text"), F.col("doc_id"), 7).collect()
    assert len(out) == len(rows) and {r.doc_id for r in out} == set(range(len(rows)))
    shards = defaultdict(list)
    for r in out:
        shards[r.shard].append(r)
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert sorted(shards) == list(range(7)) and max(sizes) - min(sizes) <= 2 * 5000
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())


def test_near_duplicates_equal_all_pairs(spark):
    base = texts.made_up(6, 4, [f"w{i}" for i in range(400)], 200)
    rows = texts.ODD + [re.sub(rf"w{k}\d? ", "x ", b) for b in base for k in range(1, 30)] + base
    sets = []
    for t in rows:
        w = texts.words(texts.fold(t))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    got = neardup.group_near_duplicates(texts.frame(spark, rows), "doc_id", "text").collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [(i, len(sets[i]), group[i]) for i in range(len(rows))]


def test_large_families_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 500)
    text = [f"t{i}" for i in range(120)]
    rows = [" ".join(text[:i] + ["new"] + text[i + 1:]) for i in range(0, 120, 4)]
    got = neardup.group_near_duplicates(texts.frame(spark, rows), "doc_id", "text").collect()
    assert {r.component_id for r in got} == {0}


def test_corpus_keeps_one_of_texts_with_four_fifths_in_common(spark, tmp_path):
    text = [f"t{i}" for i in range(104)]                       # 100 shingles; 10 new at the end leave 90 of 110
    rows = [" ".join(text), " ".join(text[:94] + [f"n{i}" for i in range(10)]), " ".join(text[:80] + [f"m{i}" for i in range(24)])]
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, texts.frame(spark, rows), str(tmp_path)).orderBy("doc_id").collect()] == [0, 2]
    assert neardup.band_count(85) == 25 and (1 - 0.8 ** neardup.ROWS) ** neardup.band_count(80) < 1e-6


def test_languages_are_told_apart(spark):
    en, de = (texts.made_up(7 + k, 60, v.split(), 60) for k, v in enumerate(("the of and house with thing", "der und nicht haus mit schule")))
    df = texts.frame(spark, en).unionByName(texts.frame(spark, de, 100).withColumn("lang", F.lit("de")))
    found = languages.identify("text", languages.learn(df.where("doc_id % 2 = 0"), "text", "lang"))
    for r in df.unionByName(texts.frame(spark, [None, "", "123 !"], 900)).withColumn("p", found).where("text is null or length(text) != 1").collect():
        assert r.p["lang"] == (r.lang if re.search("[a-z]", r.text or "") else "und") and 0 <= r.p.score <= 1


def test_shared_lines_stay_in_the_last_document(spark):
    common = [f"This line number {i} is long enough to count as shared." for i in range(6)]
    rows = texts.ODD + [f"own {i}\n  {common[i % 6].upper()}\t\n{common[i % 5]}\nend" for i in range(40)]
    holders = defaultdict(set)
    key = lambda line: texts.fold(line.strip(" \t\n\v\f\r"))
    for i, t in enumerate(rows):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and i != max(holders[key(line)])
    for r in lines.drop_shared_lines(texts.frame(spark, rows), "doc_id", "text").collect():
        kept = [x for x in (r.text or "").split("\n") if not gone(r.doc_id, x)]
        assert r.kept_text == "\n".join(kept) and r.n_dropped == r.n_lines - len(kept)


def test_every_shared_passage_is_found(spark):
    vocabulary = ["aa", "b", "C", "é", "É,"]
    rows, items = texts.ODD + texts.made_up(9, 200, vocabulary, 60), [None, ""] + texts.made_up(10, 20, vocabulary, 16)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts.fold(t))
    passages = defaultdict(set)
    for i, t in enumerate(items):
        w = split(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            passages[tuple(w[k:k + 10])].add(str(i))
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for r in leaks.mark_passages(texts.frame(spark, rows), "doc_id", "text", tests, "item_id", "text").collect():
        w, hit, found = split(r.text), set(), set()
        for size in {len(p) for p in passages}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in passages:
                    hit |= set(range(k, k + size))
                    found |= passages[tuple(w[k:k + size])]
        assert (r.n_hit, r["items"]) == (len(hit), sorted(found))


def test_rates_reach_the_target_weights(spark):
    a, b = (texts.made_up(11 + k, 300, v.split(), 60) for k, v in enumerate(("red green blue black white", "one two three four five")))
    df = texts.frame(spark, a + b[:100] + [None, ""]).withColumn("domain", F.when(F.col("text").rlike("red|green|blue|black|white"), "a").otherwise("b"))
    out = mixing.mix(df, "doc_id", "text", df, "text", "domain", {"a": 0.5, "b": 0.5}).collect()
    total = [sum(r.mix.tokens * r.mix.rate * r.mix.share[k] for r in out) for k in range(2)]
    assert len(out) == 402 and total[0] == pytest.approx(total[1], rel=0.02) and min(r.mix.copies for r in out if r.text) >= 1


def test_a_rare_domain_reaches_its_target(spark):
    # One text in two thousand is in b; c has labelled texts only.
    names = {"a": "red green blue black white", "b": "one two three four five", "c": "north south east west up"}
    rows = [(" ".join(v.split() * 8), k) for k, v in names.items() for _ in range(1999 if k == "a" else 1)]
    labelled = spark.createDataFrame([r for r in rows for _ in range(1 if r[1] == "a" else 20)], "text string, domain string")
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, domain string").where("domain != 'c'")
    out = mixing.mix(df, "doc_id", "text", labelled, "text", "domain", {"a": 0.8, "b": 0.15, "c": 0.05}).collect()
    total = {k: sum(r.mix.tokens * r.mix.rate for r in out if r.domain == k) for k in "ab"}
    assert total["b"] / sum(total.values()) == pytest.approx(0.15 / 0.95, rel=0.02) and min(r.mix.copies for r in out) >= 1
