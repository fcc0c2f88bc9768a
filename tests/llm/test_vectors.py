import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm.neighbour_graph import _recall, near_duplicate_vectors
from vitrine.llm.neighbours import nearest_neighbours


@pytest.fixture(scope="module")
def made_up():
    """Random vectors, a large group of near copies, exact copies and unusable rows."""
    rnd = np.random.default_rng(1)
    x = rnd.standard_normal((900, 16))
    x[100:400] = x[100] + 0.1 * rnd.standard_normal((300, 16))
    x[500:520] = x[500]
    rows = [(i, v) for i, v in enumerate(x.astype(np.float32).astype(float).tolist())]
    return rows, [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2020, None)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, n_links int")


def test_links_equal_all_pairs(spark, made_up):
    good, bad = made_up
    x = np.array([v for _, v in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    got = {r.vec_id: r for r in near_duplicate_vectors(frame(spark, good + bad)).collect()}
    links = near.sum(axis=1) - 1
    assert sum(got[i].n_links for i in range(900)) >= 0.99 * links.sum()
    assert all(got[i].n_links <= links[i] for i in range(900))
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i, _ in bad)
    assert got[519].component_id == 500


def test_groups_of_close_copies_are_joined(spark):
    """Each group alone fills the lists of its members; only links between groups join them."""
    rnd = np.random.default_rng(2)
    a, turn = np.eye(32)[0], np.eye(32)[1]
    b = 0.97 * a + np.sqrt(1 - 0.97 ** 2) * turn
    exact = [a] * 20 + [b] * 20
    tight = [v + 0.002 * rnd.standard_normal(32) for v in (-a, -b) for _ in range(300)]
    rows = [(i, v.tolist()) for i, v in enumerate([*exact, *tight, *rnd.standard_normal((2000, 32))])]
    got = {r.vec_id: r for r in near_duplicate_vectors(frame(spark, rows)).collect()}
    assert {(got[i].component_id, got[i].n_links) for i in range(40)} == {(0, 39)}
    assert {(got[i].component_id, got[i].n_links) for i in range(40, 640)} == {(40, 599)}


def test_small_groups_count_in_the_audit(spark):
    """One large group is found whole, of ten pairs only half."""
    large = [(i, 0, 0, 999) for i in range(300)]
    pairs = [(1000 + 2 * i, 1000 + 2 * i, 1000 + 2 * i + i % 2, 1) for i in range(10)]
    assert _recall(spark.createDataFrame(large + pairs, "a long, own long, b long, n long")) < 0.6


def test_neighbours_recall_order_and_ties(spark, made_up):
    good, bad = made_up
    x = np.array([v for _, v in good])
    rows = nearest_neighbours(frame(spark, good + bad), F.col("vec_id") % 20 == 0).collect()
    assert {r.query_id for r in rows} == set(range(0, 900, 20))
    hits = 0
    for q in range(0, 900, 20):
        scores = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:20]
        own = sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in own)
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        hits += len(set(best) & {r.vec_id for r in own})
    assert hits >= 0.9 * 20 * 45


def test_no_usable_vector(spark, made_up):
    df = frame(spark, made_up[1])
    assert nearest_neighbours(df, F.lit(True)).count() == 0
    assert near_duplicate_vectors(df).count() == len(made_up[1])
