from vitrine.llm.mixing import mix_sources, mixed_documents


def made_up(spark):
    rows = [(i, "w " * (i % 50 + 20), "big") for i in range(300)] + [(1000 + i, "x " * 40, "small") for i in range(30)]
    rows += [(2000 + i, "y " * 30, None) for i in range(100)] + [(3000, None, "big"), (3001, "", "none"), (3002, "one", "tiny")]
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, taken int")


def test_shares_limits_and_reruns(spark):
    docs = made_up(spark)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    size, taken, target = {}, {}, {}
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        s = source[r.doc_id]
        size[s], taken[s], target[s] = size.get(s, 0) + r["size"], taken.get(s, 0) + r.taken, r.target
        assert r.taken <= 3 * r["size"]
    # big, none, small, tiny and null weigh 1, 2, 3, 1, 2; all but big end at their limits.
    assert target["small"] == 3 * size["small"] and target["tiny"] == 3 and target["none"] == 0
    assert target[None] == 3 * size[None]
    assert abs(target["big"] - (sum(size.values()) - target["small"] - 3 - target[None])) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 1 + 0.02 * target[s] for s in target)
    assert sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())
    assert mixed_documents(docs).columns == docs.columns


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None, "a")], "doc_id long, text string, source string")
    assert mix_sources(docs).first().taken == 0
    assert mix_sources(docs.limit(0)).count() == 0
