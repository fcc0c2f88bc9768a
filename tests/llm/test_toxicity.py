import random

from vitrine.llm import toxicity

WORDS = "mara solin teve kuro balan fidor osse lamin terre vado pilu cande rosti mevar dolin".split()
#: Made up for the test; they stand in for abusive words.
MARKS = ["zugbatz", "morfkin", "vilkrag"]


def texts(n: int, toxic: bool, seed: int) -> list[str]:
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        words = [rnd.choice(WORDS) + rnd.choice(WORDS)[:3] for _ in range(rnd.randint(30, 200))]
        for _ in range(3 if toxic else 0):
            words.insert(rnd.randrange(len(words)), rnd.choice(MARKS))
        out.append(" ".join(words).capitalize() + ".")
    return out


def frames(spark, rows):
    docs = spark.createDataFrame([(i, t, 0.5) for i, (t, _) in enumerate(rows)], "doc_id long, text string, score double")
    return docs, spark.createDataFrame([(i, x) for i, (_, x) in enumerate(rows)], "doc_id long, toxic int")


def test_tells_unseen_texts_apart(spark):
    learned = [(t, 1) for t in texts(60, True, 1)] + [(t, 0) for t in texts(200, False, 2)]
    docs, labels = frames(spark, learned)
    model = toxicity.train(labels, docs)
    new = [(t, 1) for t in texts(40, True, 3)] + [(t, 0) for t in texts(100, False, 4)]
    got = {r.doc_id: r.score for r in toxicity.score(frames(spark, new)[0], model).collect()}
    right = [(got[i] >= 0.5) == bool(x) for i, (_, x) in enumerate(new)]
    assert sum(right) >= 0.95 * len(right)
    assert not any(got[i] >= 0.5 for i, (_, x) in enumerate(new) if not x)


def test_whole_text_is_read(spark):
    docs, labels = frames(spark, [(t, 1) for t in texts(60, True, 1)] + [(t, 0) for t in texts(200, False, 2)])
    model = toxicity.train(labels, docs)
    long = " ".join(texts(400, False, 5))
    tail = long + " zugbatz morfkin vilkrag zugbatz"
    scores = [r.score for r in toxicity.score(frames(spark, [(long, 0), (tail, 1)])[0], model).orderBy("doc_id").collect()]
    assert scores[0] < 0.5 <= scores[1]


def test_odd_rows(spark):
    rows = [(None, 1), ("", 0), ("...", None), ("é" * 500, 1), ("Mara mara", 0), ("Mara mara", 0), ("zugbatz", 1)]
    docs, labels = frames(spark, rows)
    labels = labels.unionByName(spark.createDataFrame([(None, 1), (1, 7), (1, 0)], "doc_id long, toxic int"))
    out = toxicity.score(docs, toxicity.train(labels, docs)).orderBy("doc_id").collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    assert out[0].score == out[1].score == out[2].score and out[4].score == out[5].score


def test_without_labels(spark):
    docs, labels = frames(spark, [("mara", 0), ("solin", 0)])
    assert toxicity.train(labels, docs) is None
    assert [r.score for r in toxicity.score(docs, None).collect()] == [0, 0]
    assert toxicity.train(labels.limit(0), docs.limit(0)) is None
