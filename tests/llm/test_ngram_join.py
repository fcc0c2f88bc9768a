import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from vitrine.llm import ngram_join
from vitrine.llm.ngram_join import near_duplicate_classes


def brute(rows, n, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    part = {i: i for i in sets}

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                p, q = sorted((root(a), root(b)))
                part[q] = p
    return {i: (len(sets[i]), root(i)) for i in ids}


def result(df, **k):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(df, **k).collect()}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_equals_all_pairs(spark, sf0001, n, percent):
    df = spark.read.parquet(f"{sf0001}/documents.parquet")
    expected = brute([(r.doc_id, r.text) for r in df.collect()], n, percent)
    assert result(df, n=n, percent=percent) == expected


def test_chain_of_edits_copies_and_odd_rows(spark):
    # Made-up texts: each differs from the one before in one word, so the ends of the chain don't match.
    words = [f"w{k}" for k in range(60)]
    rows = []
    for k in range(30):
        words[(7 * k) % 60] = f"x{k}"
        rows.append((100 + k, " ".join(words)))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one\ttwo"), (6, "two one"), (7, rows[3][1].upper())]
    rows += [(200 + k, "same words again and again") for k in range(50)]
    df = spark.createDataFrame([(i, t, "a", "b") for i, t in rows], "doc_id long, text string, rep string, gram string")
    got = result(df, n=3, percent=80)
    assert got == brute(rows, 3, 80)
    sizes = defaultdict(int)
    for _, c in got.values():
        sizes[c] += 1
    assert sizes[200] == 50


def test_empty_table(spark):
    assert result(spark.createDataFrame([], "doc_id long, text string")) == {}


def test_a_task_counts_in_little_more_than_one_table():
    texts = [pa.array([f"a{k} b{k % 7} c{k % 5} d{k}", None, ""]) for k in range(40)]
    tracemalloc.start()
    try:
        counted = sum(np.frombuffer(counts, np.int64).sum() for batch in ngram_join._task_counts(iter(texts), 3)
                      for counts in batch.column(1).to_pylist())
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == 80
    assert peak < 1.9 * 8 * ngram_join.BUCKETS
