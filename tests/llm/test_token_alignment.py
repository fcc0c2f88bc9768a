import glob
import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from vitrine.llm import token_alignment as alignment

ODD = ["", None, " ", "  a  b ", "a   b 　 c  d", "x▁y z", "<|endoftext|> <s> hi </s>", "tab\tnew\nline \n  z", "é è ﬁ ＡＢ",
       "😀 😃x 12345 67", "don't I'll we've", "\x1c a\x1f b", "a\u0085 b  c​ d ", "\x00 z", "a" * 3000 + " " + "b c " * 50, "hi hi", "hi hi"]


@pytest.fixture(scope="module")
def sides():
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    return alignment.ByteTokens(paths[0]), alignment.PieceTokens(paths[1]), paths


def brute(rows, sides):
    """Every text encoded as a whole, and every pair of tokens compared along the text."""
    first = Tokenizer.from_file(sides[2][0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=sides[2][1])
    texts, counts = [], Counter()
    for i, text in rows:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        spelled = [[side.table[t] for t in ids] for side, ids in zip(sides, (a, b))]
        if text and any(b"".join(s) != (" " + text).encode() for s in spelled):
            a, b, spelled = [], [], ([], [])
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelled]
        begins = [[0, *e[:-1]] for e in ends]
        links, j = [], 0
        for x in range(len(a)):
            while ends[1][j] <= begins[0][x]:
                j += 1
            y = j
            while y < len(b) and begins[1][y] < ends[0][x]:
                links.append((a[x], b[y]))
                y += 1
        shown, cuts = [], sorted(set(ends[0]) & set(ends[1]))
        for low, high in zip([0, *cuts[:-1]], cuts):
            shown.append("|".join(",".join(str(t) for t, e in zip(ids, side) if low < e <= high) for ids, side in zip((a, b), ends)))
        counts.update(links)
        texts.append((i, len(a), len(b), len(cuts), links, ";".join(shown)))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(i, a, b, n, len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links), shown)
            for i, a, b, n, links, shown in texts]


def result(df, sides, **options):
    return sorted((tuple(r) for r in alignment.align(df, *sides[:2], **options).collect()), key=str)


def test_equals_whole_texts_on_odd_rows(spark, sides):
    rows = [*enumerate(ODD), (None, "hi"), (3, "again")]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_a int")
    assert result(df, sides) == sorted(brute(rows, sides), key=str)


def test_equals_whole_texts_and_digest(spark, sides, sf0001):
    df = spark.read.parquet(f"{sf0001}/documents.parquet")
    expected = brute([(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()], sides)
    hashed = [(*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "") for row in expected]
    assert result(df, sides, digest=True) == sorted(hashed, key=str)


def test_gallop_equals_binary_search():
    rnd = np.random.default_rng(1)
    longer = np.unique(rnd.integers(0, 5000, 2000))
    shorter = np.sort(rnd.integers(0, longer[-1] + 1, 300))
    expected = np.searchsorted(longer, shorter)
    for start in (np.zeros_like(expected), expected // 2, expected):
        assert (alignment.gallop(shorter, longer, start) == expected).all()


def test_empty_table(spark, sides):
    assert result(spark.createDataFrame([], "doc_id long, text string"), sides) == []


def test_few_blocks_are_held_at_once(spark, sides, monkeypatch):
    monkeypatch.setattr(alignment, "_TEXT", 1)  # a block for every text
    rows = [(i, f"word{i} and the same words") for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    pattern = spark.conf.get("spark.checkpoint.dir") + "/vitrine/token-alignment-*/blocks-0/*.parquet"
    before = set(glob.glob(pattern))
    assert result(df, sides) == sorted(brute(rows, sides), key=str)
    stored = [pq.ParquetFile(path).metadata for path in set(glob.glob(pattern)) - before]
    groups = [m.row_group(k).num_rows for m in stored for k in range(m.num_row_groups)]
    assert sum(groups) == 20 and max(groups) <= 4
