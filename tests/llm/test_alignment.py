"""Token alignment against a walk over both lists of tokens."""

import os
from collections import Counter

import pytest

from ledgerline.llm import alignment

from . import texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")


def walk(first, second):
    """Groups and links of two lists of (token, bytes) that spell the same."""
    groups, links, i, j, a_end, b_end = [([first[0][0]], [second[0][0]])], [], 0, 0, len(first[0][1]), len(second[0][1])
    while True:
        links.append((first[i][0], second[j][0]))
        if a_end == b_end:
            i, j = i + 1, j + 1
            if i == len(first):
                return ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups), links
            groups.append(([first[i][0]], [second[j][0]]))
            a_end, b_end = a_end + len(first[i][1]), b_end + len(second[j][1])
        elif a_end < b_end:
            i += 1
            a_end += len(first[i][1])
            groups[-1][0].append(first[i][0])
        else:
            j += 1
            b_end += len(second[j][1])
            groups[-1][1].append(second[j][0])


@pytest.mark.parametrize("frequent", [0, 40, 200_000])
def test_alignment_equals_a_walk(spark, tmp_path, monkeypatch, frequent):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    monkeypatch.setattr(alignment, "PART", 300)
    names = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    one, two = Tokenizer.from_file(names[0]), SentencePieceProcessor(model_file=names[1])
    one.encode_special_tokens = True
    # Made up: strings that look like special tokens, and a character that the second vocabulary uses for spaces.
    rows = texts.ODD + texts.made_up(8, 60, ["Alignment", "  ", "unbelievably", "<|endoftext|>", "<s>", "naïve", "12345", "\n", "don't", "strengths"], 30) + ["a ▁ b"]
    expected, counts = [], Counter()
    for i, t in enumerate(rows):
        a, b = one.encode(f" {t}", add_special_tokens=False), two.encode(t or "")
        # Here every token of the first vocabulary is whole text.
        first = [(x, ByteLevel().decode([one.id_to_token(x)]).encode()) for x in a.ids]
        second = [(x, bytes([int(p[3:5], 16)]) if two.is_byte(x) else p.replace("▁", " ").encode()) for x, p in zip(b, map(two.id_to_piece, b))]
        if not t or "▁" in t:
            first = second = []
        groups, links = walk(first, second) if first else ("", [])
        counts.update(links)
        expected.append((i, len(first), len(second), groups, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    alignment.align(texts.frame(spark, rows), "doc_id", "text", *names).write.parquet(f"{tmp_path}/rows")
    got = alignment.rate_links(spark.read.parquet(f"{tmp_path}/rows"), str(tmp_path)).collect()
    assert sorted((r.doc_id, r.n_a, r.n_b, r.groups, r.n_links, r.n_groups, r.count_sum, r.n_best) for r in got) == [
        (i, a, b, g, len(links), g.count("|"), sum(counts[x] for x in links), sum(counts[x] == best[x[1]] for x in links)) for i, a, b, g, links in expected]


def test_empty_table(spark, tmp_path):
    names = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    alignment.align(texts.frame(spark, ["a"]).limit(0), "doc_id", "text", *names).write.parquet(f"{tmp_path}/rows")
    assert alignment.rate_links(spark.read.parquet(f"{tmp_path}/rows"), str(tmp_path)).count() == 0


def test_texts_are_aligned_together():
    """Texts next to each other keep their own groups, also beside one that isn't spelled by its tokens."""
    aligner = alignment.Aligner([b" ", b"a", b"b", b"ab"], [b" a", b"b", b"bb", b" "])
    found = aligner.align([[0, 3], [0, 1], [], [0, 1, 2, 2]], [[0, 1], [1], [], [0, 2]], [b" ab", b" a", b"", b" abb"])
    assert list(zip(*(x.to_pylist() for x in found))) == [
        (2, 2, 1, 3, "0,3|0,1", [0, 3 << 32, 3 << 32 | 1], [1, 1, 1]), (0, 0, 0, 0, "", [], []), (0, 0, 0, 0, "", [], []),
        (4, 2, 2, 4, "0,1|0;2,2|2", [0, 1 << 32, 2 << 32 | 2], [1, 1, 2])]
