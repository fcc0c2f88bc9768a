"""Steps that keep what moves between tasks, and what one task holds, small on large tables."""

import os
import tempfile

import pytest
from vitrine.plans import accounts, customers, ingest
from vitrine.sources.tables import RetailTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(df) -> list:
    return sorted(map(str, df.collect()))


@pytest.fixture
def tables(spark, sf0001):
    return RetailTables.load(spark, sf0001)


def test_new_lines_are_added_without_rewriting_their_ticket_range(spark, tables):
    target = tempfile.mkdtemp(prefix="upsert-") + "/t"
    files = lambda: {(folder, name) for folder, _, names in os.walk(target) for name in names if name.startswith("part-")}
    ingest.upsert_receipt_lines(spark, tables.receipt_lines.where("ticket_no % 2 = 0"), target)
    before = files()
    both = ingest.upsert_receipt_lines(spark, tables.receipt_lines.where("ticket_no % 2 = 1"), target)
    assert before < files()
    assert both.count() == tables.receipt_lines.select("ticket_no", "line_no").distinct().count()


def test_each_day_of_the_sales_table_gets_few_files(spark, tables):
    out = tempfile.mkdtemp(prefix="ingest-")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ingest.ingest_receipt_lines(spark, tables.receipt_lines, f"{out}/t", f"{out}/q")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    days = [names for folder, _, names in os.walk(f"{out}/t") if "doc_date=" in folder]
    assert sum(name.startswith("part-") for names in days for name in names) <= len(days) + 8


def test_returns_drop_copies_after_the_shuffle(tables, monkeypatch):
    seen = []
    traced = accounts.with_last_value
    monkeypatch.setattr(accounts, "with_last_value", lambda df, *rest: seen.append(df) or traced(df, *rest))
    accounts.returns_matched_to_sales(tables)
    before, shuffle, after = _plan(seen[0]).rpartition("Exchange rangepartitioning")
    assert shuffle and "Aggregate" in before and "Aggregate" not in after


def test_purchase_summary_does_not_repeat_lines_for_its_distinct_counts(tables):
    plan = _plan(customers.customer_purchase_summary(tables))
    assert "Expand" not in plan
