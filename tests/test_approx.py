"""Approximate and sampled views checked against brute force on the same rows."""

from collections import Counter, defaultdict

import pytest

from tests.oracle import duck
from vitrine.plans import approx
from vitrine.plans.sales_analytics import VALID_LINES_SQL
from vitrine.sources.tables import RetailTables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return RetailTables.load(spark, sf001)


def test_distinct_customers_within_five_percent(t, sf001):
    exact = dict(((r[0], r[1]), r[2]) for r in duck(sf001).execute(
        f"SELECT store_id, doc_date, count(DISTINCT party_id) FROM ({VALID_LINES_SQL}) v "
        "WHERE store_id IS NOT NULL AND party_id IS NOT NULL GROUP BY 1, 2").fetchall())
    got = {(r.store_id, r.doc_date): r.customers for r in approx.approx_distinct_customers(t).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_ticket_quantiles_are_ranked_values(t, sf001):
    values = defaultdict(list)
    for store, value in duck(sf001).execute(
            f"SELECT store_id, sum(line_total) FROM ({VALID_LINES_SQL}) v WHERE store_id IS NOT NULL "
            "GROUP BY store_id, ticket_no HAVING sum(line_total) IS NOT NULL").fetchall():
        values[store].append(value)
    for row in approx.ticket_value_quantiles(t).collect():
        ordered = sorted(values[row.store_id])
        n = len(ordered)
        assert row.tickets == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_audit_sample_is_repeatable_and_valid(t, sf001):
    first = approx.audit_sample_per_store(t, k=5, seed=3).collect()
    again = approx.audit_sample_per_store(t, k=5, seed=3).collect()
    other = approx.audit_sample_per_store(t, k=5, seed=4).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert sorted(map(tuple, first)) != sorted(map(tuple, other))
    valid = Counter(duck(sf001).execute(
        f"SELECT ticket_no, line_no, store_id, doc_date, article_id, line_total FROM ({VALID_LINES_SQL}) v"
    ).fetchall())
    per_store = Counter(r.store_id for r in first)
    sizes = Counter(k[2] for k in valid.elements())
    for store, n in sizes.items():
        assert per_store[store] == min(5, n)
    drawn = Counter(tuple(r) for r in first)
    assert all(valid[k] >= c for k, c in drawn.items())
