import math
import re
from collections import Counter

import pytest

from vitrine.llm import term_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(documents, items, k):
    held = [(i, Counter(terms(text))) for i, text in documents]
    n = sum(1 for _, c in held if c)
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item in sorted({i for i, _ in items}):
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for i, text in items if i == item for t in terms(text)}
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n // max(1, total)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items() if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return out


def found(documents, items, k=10):
    return sorted(tuple(r) for r in term_search.search(documents, items, k).select("item_id", "rank", "doc_id", "score").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_all_scores(spark, sf0001, folder):
    root = sf0001.replace("sf0.001", folder)
    documents, items = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = brute([(r.doc_id, r.text) for r in documents.collect()], [(r.item_id, r.text) for r in items.collect()], 10)
    assert found(documents, items) == sorted(expected)


def test_ties_long_items_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(term_search, "ITEM_BYTES", 400)  # several blocks of items
    words = [f"w{k}" for k in range(150)]
    documents = [(i, " ".join(words[i % 7::i % 5 + 2]) + " common") for i in range(120)]
    documents += [(200, None), (201, ""), (202, "?! -"), (None, "common rare"), (203, "Common É rare"), (203, "Common É rare")]
    items = [(1, " ".join(words)), (2, "COMMON é"), (3, None), (4, "absent"), (5, "rare"), (5, "w1 w2"), (6, "w3 " * 300)]
    df = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, score int").repartition(3)
    got = found(df, spark.createDataFrame(items, "item_id long, text string"), 7)
    assert got == sorted(brute(documents, items, 7))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert found(none, items) == []
    assert found(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items.limit(0)) == []
