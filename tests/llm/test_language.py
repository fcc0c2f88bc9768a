from pyspark.sql import functions as F

from vitrine.llm.language import held_out, identify, train


def test_held_out_accuracy_and_odd_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    tagger = train(docs.where(~held_out(F.col("doc_id"))), steps=30)
    rows = identify(docs.where(held_out(F.col("doc_id"))), tagger).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)

    # Made-up texts: none, no letters, and two languages on one line.
    english, german = (next(r.text for r in rows if r.lang == x and r.n_chars > 500).replace("\n", " ")[:250] for x in ("en", "de"))
    odd = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "12 ... !\n", 5), (4, f"{english} {german}", 5)], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in identify(odd, tagger).collect()}
    assert all((got[k].lang_pred, got[k].score, got[k].lang_runs) == ("und", 0.0, []) for k in (1, 2, 3))
    long = [run.lang for run in got[4].lang_runs if run.words > 10]
    assert long[0] == "en" and long[-1] == "de"


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert train(docs) is None
    assert identify(docs, None).first().lang_pred == "und"
    assert identify(docs.limit(0), None).count() == 0
