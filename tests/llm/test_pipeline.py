"""Stages of the corpus pipeline on small tables made up for the test."""

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"{a}{b}" for a in ("ma", "lo", "ti", "re", "su", "ne") for b in ("ra", "lin", "ved", "kos", "pum", "dar", "fes", "gil")]


def text(start, n=40):
    return " ".join(WORDS[(start * 7 + k * (start % 5 + 1)) % len(WORDS)] + str((start + k) % 9) for k in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in texts], SCHEMA)


def test_one_of_each_group_and_rows_without_id_stay(spark):
    same = text(1)
    docs = frame(spark, [(3, same), (5, same), (6, same + " more"), (7, text(2)), (None, same), (8, None), (9, "")])
    kept = pipeline.one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([3, 7, 8, 9, None], key=str)


def test_repeated_passages_go(spark):
    passage = text(3, 60)
    docs = frame(spark, [(1, "First one. " + passage), (2, passage + " Last one."), (3, text(4, 50))])
    out = {r.doc_id: r.text for r in pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert len(out[1]) < 30 and len(out[2]) < 30 and out[3] == text(4, 50)


def test_all_stages(spark, sf0001):
    result = pipeline.run(spark, sf0001)
    rows = result.collect()
    given = {r.doc_id for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert 0.5 * len(given) < len({r.doc_id for r in rows}) and {r.doc_id for r in rows} <= given
    assert all(r.exact and r.n_pieces == len(r.pieces) for r in rows)
