"""SimHash fingerprints against every bit and every pair."""

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerline.llm import simhash

from . import texts


def expected_fingerprint(text):
    words = texts.words(texts.fold(text))
    size = min(3, len(words))
    hashes = [xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def least_reachable(values):
    """For each value the least position that steps between values of at most two different bits lead to."""
    group = list(range(len(values)))
    for i, x in enumerate(values):
        for k in range(i):
            if bin(x ^ values[k]).count("1") <= 2 and group[i] != group[k]:
                old, new = max(group[i], group[k]), min(group[i], group[k])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("part", [1 << 20, 10])
def test_groups_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART", part)
    long = texts.made_up(1, 3, [f"W{i}" for i in range(900)], 2000)
    rows = texts.ODD + long + [t.replace("W7 ", "w8 ") for t in long] + ["one", "one two", "One  two\tthree", "one two three"]
    expected = [expected_fingerprint(t) for t in rows]
    assert [simhash.fingerprint((t or "").encode()) % (1 << 64) for t in rows] == expected
    got = simhash.group_by_fingerprint(texts.frame(spark, rows), "doc_id", "text").collect()
    assert sorted(map(tuple, got)) == [(i, f"{f:016x}", g) for i, (f, g) in enumerate(zip(expected, least_reachable(expected)))]


@pytest.mark.parametrize("crowded", [0, 3, 32])
def test_pairs_connect_all_close_values(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    pick = np.random.default_rng(3)
    values = {0, 1 << 63, (1 << 64) - 1}
    for _ in range(12):                       # values that differ from a first one in up to five bits of either half
        first = int(pick.integers(1 << 62))
        for _ in range(12):
            flips = pick.choice(64, pick.integers(6), replace=False)
            values.add(first ^ sum(1 << int(b) for b in flips))
    values = sorted(values)
    found = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    group = list(range(len(values)))
    for a, b in simhash.close_pairs(found).collect():
        a, b = a % (1 << 64), b % (1 << 64)
        assert bin(a ^ b).count("1") <= 2
        i, k = values.index(a), values.index(b)
        old, new = max(group[i], group[k]), min(group[i], group[k])
        group = [new if g == old else g for g in group]
    assert group == least_reachable(values)


def test_empty_table_null_ids_and_clashing_columns(spark):
    df = spark.createDataFrame([(None, "a b c d", 1), (5, "a b c d", 2), (3, "a b c d", 3), (None, "other words here", 4)], "fingerprint long, text string, root int")
    got = simhash.group_by_fingerprint(df, "fingerprint", "text").toPandas()
    assert got.component_id.dropna().tolist() == [3, 3, 3] and len(got) == 4
    assert simhash.group_by_fingerprint(df.limit(0), "fingerprint", "text").count() == 0
