import glob
import math
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from vitrine.llm.language_model import score_texts


def test_counts_and_gain_on_unseen_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    seen = F.col("doc_id") % 5 != 1
    got = {r.doc_id: r for r in score_texts(docs, seen).collect()}
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", lower(r.text)), None] for r in docs.collect()}
    counts = Counter(t for i, own in tokens.items() if i % 5 != 1 for t in own)
    total, types = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert abs(got[i].base_score - sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (types + 1))) for t in own)) < 1e-6
    unseen = [r for i, r in got.items() if i % 5 == 1]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_short_words_are_contexts(spark):
    texts = ["a b"] * 9 + ["c d"] * 9 + ["a b", "a d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 18).collect()}
    assert got[18] > got[19] + 0.3


def test_pairs_seen_once_count_in_every_block(spark):
    texts = ["extraordinary circumstances", "uncharacteristic misunderstanding", "extraordinary circumstances", "extraordinary misunderstanding"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(4, "doc_id")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 2).collect()}
    assert got[2] > got[3] + 0.1


def test_a_certain_pair_needs_few_tables(spark):
    docs = spark.range(1000).selectExpr("id as doc_id", "'extraordinary circumstances' as text")
    assert score_texts(docs, F.lit(True)).first().score > -0.1


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 2), (2, "", 2), (3, "a " * 9000, 2)], "doc_id long, text string, block int")
    assert {r.doc_id: r.n_tokens for r in score_texts(docs, F.lit(False)).collect()} == {1: 1, 2: 1, 3: 9001}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_a_missing_id_changes_no_other_row(spark):
    texts = [(None, "a b a b"), (1, "a b c"), (2, "a c b"), (1, "a b")]
    score = lambda rows: {r.doc_id: (r.n_known, round(r.base_score, 9)) for r in score_texts(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), F.lit(True)).collect()}
    assert score([(7, "a b a b"), *texts[1:3]])[2] == score(texts[:3])[2]
    assert score(texts[:3])[1][0] == 4 and score(texts)[None][0] == 5


def test_few_blocks_are_held_at_once(spark, monkeypatch):
    monkeypatch.setattr("vitrine.llm.language_model._TEXT", 1)
    docs = spark.createDataFrame([(i, f"word{i} and the same words") for i in range(10)], "doc_id long, text string").coalesce(1)
    pattern = spark.conf.get("spark.checkpoint.dir") + "/vitrine/language-model-*/blocks-0/*.parquet"
    before, name = set(glob.glob(pattern)), "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    spark.conf.set(name, 1)  # a block for every text
    try:
        assert {r.n_known for r in score_texts(docs, F.lit(True)).collect()} == {6}
    finally:
        spark.conf.set(name, usual)
    stored = [pq.ParquetFile(path).metadata for path in set(glob.glob(pattern)) - before]
    groups = [m.row_group(k).num_rows for m in stored for k in range(m.num_row_groups)]
    assert sum(groups) == 10 and max(groups) <= 4
