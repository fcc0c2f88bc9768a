import random
from collections import Counter

from vitrine.llm.repeats import repeated_spans, without_repeats


def brute(rows, length):
    seen = Counter()
    for _, t in rows:
        data = (t or "").encode()
        seen.update(data[i:i + length] for i in range(len(data) - length + 1))
    out = {}
    for i, t in rows:
        data, spans = (t or "").encode(), []
        for p in range(len(data) - length + 1):
            if seen[data[p:p + length]] > 1:
                if spans and p <= spans[-1][1]:
                    spans[-1][1] = p + length
                else:
                    spans.append([p, p + length])
        if spans:
            out[i] = [tuple(s) for s in spans]
    return out


def made_up_texts():
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(n) for n in (8, 12, 15, 20, 40)]
    texts = [text(rnd.randint(0, 30)) + rnd.choice(passages)[rnd.randint(0, 9):] + text(rnd.randint(0, 60)) for _ in range(60)]
    texts += ["a" * 300, "b" + "a" * 99, "ab" * 120 + "c", None, "", texts[3], texts[3], text(80)]
    return [(i, t) for i, t in enumerate(texts)]


def test_equals_all_windows(spark):
    rows = made_up_texts()
    df = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], "doc_id long, text string, spans string, lo int")
    got = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in repeated_spans(df, 100).collect()}
    assert got == brute(rows, 100)


def test_real_documents(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in df.collect()]
    got = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in repeated_spans(df, 400).collect()}
    assert got == brute(rows, 400)


def test_cuts_passages_and_keeps_other_columns(spark):
    passage = "é passage that two documents share " * 5
    rows = [(1, "first " + passage + "end", 9), (2, passage, 9), (3, "clean", 5), (4, "", 0), (5, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in without_repeats(df, 120).collect()}
    assert got[3] == ("clean", 5) and got[4] == ("", 0) and got[5] == (None, None)
    assert got[1][0].startswith("first") and got[1][0].endswith("end") and len(got[1][0]) < 15 and 2 not in got


def test_empty_table(spark):
    assert repeated_spans(spark.createDataFrame([], "doc_id long, text string"), 400).count() == 0
