import numpy as np
import pyarrow as pa

from ledgerline.llm import neardup, quality, words as w
from ledgerline.llm.trie import EliasFano, Trie, quantise, restore

from . import texts


def test_words_match_a_regular_expression_at_any_slice_size(monkeypatch):
    column = texts.ODD + texts.made_up(1, 50, ["aa", "B", "Éé", "\n", "x" * 40], 30)
    whole = w.words_of(pa.array(column))
    expected = [[x for x in texts.words(texts.fold(t))] for t in column]
    assert np.diff(whole.bounds).tolist() == [len(x) for x in expected]
    flat = sum(expected, [])
    by_hash = dict(zip(whole.hashes.tolist(), flat))
    assert [by_hash[h] for h in whole.hashes.tolist()] == flat and len(by_hash) == len(set(flat))
    monkeypatch.setattr(w, "SLICE", 7)
    monkeypatch.setattr(w, "_TABLES", {})
    assert w.words_of(pa.array(column)).hashes.tolist() == whole.hashes.tolist()


def test_elias_fano_finds_exactly_its_members():
    pick = np.random.default_rng(1)
    for n, universe in ((0, 5), (1, 1), (1000, 1001), (5000, 10 ** 12), (70_000, 10 ** 7)):
        values = np.unique(pick.integers(0, universe, n))
        level = EliasFano(values, universe)
        assert level.get(np.arange(len(values))).tolist() == values.tolist()
        asked = np.concatenate([values, pick.integers(0, universe, 500)])
        at = {v: i for i, v in enumerate(values.tolist())}
        assert level.find(asked).tolist() == [at.get(x, -1) for x in asked.tolist()]


def test_trie_adds_repeated_pairs_and_counts_followers():
    c, f, n = (np.array(x, np.uint64) for x in ([5, 5, 9, 5, 7], [1, 2, 1, 1, 3], [2, 1, 4, 1, 0]))
    trie = Trie(c, f, n.astype(np.int64), 0.75)
    assert trie.n_followers(np.array([5, 9, 7, 1], np.uint64)).tolist() == [2, 1, 0, 0]
    found = restore(trie.lookup(np.array([5, 5, 9, 7], np.uint64), np.array([1, 3, 1, 3], np.uint64)))
    assert np.allclose(found, [2.25, 0, 3.25, 0], rtol=1e-3)
    assert quantise(np.array([0.25]))[0] > 0


def test_scratch_memory_is_a_small_part_of_a_worker():
    import tracemalloc

    column = pa.array([f"word{i} other words " * 40 for i in range(5000)])          # 4 MB
    batch = pa.RecordBatch.from_arrays([pa.array(range(5000)), column, pa.array(range(5000))], ["id", "text", "text_hash"])
    steps = {"signatures": lambda: sum(len(b) for b in neardup._signatures([batch], 37)), "counts": lambda: len(quality.measure(column)["n_words"])}
    for name, step in steps.items():
        tracemalloc.start()
        assert step() == 5000
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 30e6, name
