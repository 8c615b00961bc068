"""Language profiles and n-gram counts against plain counting."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.llm import languages

# Made-up texts, with letters outside the first planes, repeated rows and an empty text.
TEXTS = [("a", "Abba  abba 12 ab"), ("a", "Abba  abba 12 ab"), ("b", "\U00030001\U00030002 x"), ("b", ""), ("a", "z" * 50), ("b", "1\n2 ça va"), ("b", None), (None, "q")]


def plain(text):
    kept = ""
    for c in text.lower():
        kept += c if c.isalpha() else " " if not kept or kept[-1] != " " else ""
    return Counter(kept[i:i + n] for n in (1, 2, 3) for i in range(len(kept) - n + 1) if kept[i:i + n] != " ")


def number(gram):
    total = 0
    for c in gram:
        total = total << 21 | ord(c)
    return total


def total(lang):
    return sum((plain(t) for l, t in TEXTS if l == lang and t), Counter())


def test_long_texts_are_counted_piece_by_piece(monkeypatch):
    for piece in (1, 2, 3, 7, 1000):
        monkeypatch.setattr(languages, "PIECE", piece)
        for _, text in TEXTS:
            grams, counts = languages._counted(languages._letters(text or ""))
            assert dict(zip(grams.tolist(), counts.tolist())) == {number(g): n for g, n in plain(text or "").items()}


def test_no_count_is_lost_when_a_task_passes_them_on(monkeypatch):
    rows = [r for r in TEXTS if None not in r]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "text"])
    for held in (1, 20, 10_000):
        monkeypatch.setattr(languages, "HELD", held)
        found = Counter()
        for out in languages._count(iter([batch, batch])):
            for lang, gram, n in zip(*(c.to_pylist() for c in out.columns)):
                found[lang, gram] += n
        for lang in "ab":
            assert {g: n for (l, g), n in found.items() if l == lang} == {number(g): 2 * n for g, n in total(lang).items()}


def test_profiles_and_guesses(spark):
    texts = spark.createDataFrame(TEXTS, "lang string, text string")
    profiles = languages.learn(texts, "text", "lang")
    for lang in "ab":
        counts = {number(g): n for g, n in total(lang).items()}
        best = sorted(counts, key=lambda g: (-counts[g], g))
        assert np.array_equal(profiles[lang], np.array(best[:languages.PROFILE], np.uint64))
    guess = {r.text: r.found.lang for r in texts.withColumn("found", languages.identify("text", profiles)).collect()}
    assert guess["Abba  abba 12 ab"] == "a" and guess["\U00030001\U00030002 x"] == "b" and guess[""] == guess[None] == "und"
    assert languages.learn(texts.where(F.lit(False)), "text", "lang") == {}
