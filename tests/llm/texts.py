"""Plain-Python statements of what the corpus operators return, and small made-up texts."""

import random
import re

BLANK = "\x20\x09-\x0D"


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(f"[^{BLANK}]+", text or "")


def made_up(seed, n, vocabulary, longest):
    pick = random.Random(seed)
    return [" ".join(pick.choices(vocabulary, k=pick.randrange(longest))) for _ in range(n)]


#: Odd texts: null, empty, blank, one long word, repeats, control characters.
ODD = [None, "", " \n\t ", "x" * 5000, "Same text", "Same text", "é É\x0bA a", "a\nb\n\nb\n b"]


def frame(spark, texts, first=0):
    """Documents with a column whose name an operator also adds."""
    rows = [(first + i, t, "en", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, size int")
