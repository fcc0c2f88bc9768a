"""Customer segments: features against DuckDB, and the clustering's own properties."""

import numpy as np

from tests.oracle import duck
from vitrine.plans.customers import _CUSTOMER_LINES_SQL, SEGMENTS, customer_segments
from vitrine.sources.tables import RetailTables

FEATURES = ["spend", "visits", "avg_basket_value", "avg_basket_lines", "active_days", "span_days",
            "families", "discount_share", "return_share"]


def test_segments_cover_every_customer_with_exact_features(spark, sf001):
    t = RetailTables.load(spark, sf001)
    got = customer_segments(t).collect()
    want = {
        r[0]: r[1:]
        for r in duck(sf001).execute(f"""
            SELECT party_id, CAST(coalesce(sum(line_total), 0) AS DOUBLE), count(DISTINCT ticket_no),
                   count(DISTINCT f.family_code)
            FROM ({_CUSTOMER_LINES_SQL}) c LEFT JOIN article_families f USING (article_id)
            GROUP BY party_id""").fetchall()
    }
    assert len(got) == len(want) == len({r.party_id for r in got})
    for r in got:
        spend, visits, families = want[r.party_id]
        assert abs(r.spend - spend) < 1e-6 * max(1.0, abs(spend))
        assert (r.visits, r.families) == (visits, families)
    assert {r.segment for r in got} <= set(range(SEGMENTS))
    assert len({r.segment for r in got}) > 1


def test_segments_are_repeatable_and_compact(spark, sf001):
    t = RetailTables.load(spark, sf001)
    first = {r.party_id: r for r in customer_segments(t, seed=3).collect()}
    second = {r.party_id: r.segment for r in customer_segments(t, seed=3).collect()}
    assert {k: r.segment for k, r in first.items()} == second
    # On standardised features the clusters hold points closer to their own
    # centre than a random relabelling does.
    x = np.array([[float(getattr(r, c)) for c in FEATURES] for r in first.values()])
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    labels = np.array([r.segment for r in first.values()])

    def within(lab):
        return sum(((x[lab == k] - x[lab == k].mean(axis=0)) ** 2).sum() for k in set(lab))

    shuffled = np.random.default_rng(0).permutation(labels)
    assert within(labels) < 0.8 * within(shuffled)
