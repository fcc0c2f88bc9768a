"""Filters and joins of the report queries on small made-up rows."""

from pyspark.sql import functions as F

from vitrine.operators import filters
from vitrine.operators.enrich import join_code_label, join_store

LINES = ("ticket_no bigint, doc_type string, line_type string, party_kind string, "
         "cancelled_flag string, store_id string")


def test_null_codes_never_pass_and_codes_compare_exactly(spark):
    # Made-up lines: NULL line type, NULL flag, odd-case codes.
    rows = [(1, "FFO", "ART", "CLI", "-", "008"), (2, "FFO", None, "CLI", "-", "008"),
            (3, "FFO", "ART", "CLI", None, "008"), (4, "ffo ", "ART", "CLI", "-", "008"),
            (5, "FFO", "ART", "CLI", "x ", "008"), (6, "FFO", "TOT", "CLI", "-", "008"),
            (7, "FFO", "ART", None, "-", "008"), (8, "FFO", "ART", "CLI", "X", "008")]
    df = spark.createDataFrame(rows, LINES)
    kept = sorted(r.ticket_no for r in filters.filter_valid_sales_lines(df).collect())
    assert kept == [1, 5]


def test_store_listed_twice_doubles_lines(spark):
    lines = spark.createDataFrame([(1, "FFO", "ART", "CLI", "-", "008")], LINES)
    stores = spark.createDataFrame([("008", "A", None, None), ("008", "A", None, None)],
                                   "store_id string, store_name string, gln string, city string")
    assert join_store(lines, stores).count() == 2


def test_label_of_another_code_type_is_not_used(spark):
    facts = spark.createDataFrame([("a1", "029"), ("a2", "001")], "article_id string, family_code string")
    labels = spark.createDataFrame([("FN3", "029", "Other"), ("FN4", "001", "Coat")],
                                   "code_type string, code string, label string")
    got = {r.article_id: r.label for r in join_code_label(facts, labels).collect()}
    assert got == {"a1": None, "a2": "Coat"}


def test_stock_filters(spark):
    # Made-up stock records: closed, retired, negative and unknown-status rows.
    rows = [("a", 2.0, "-", "UNI", "-"), ("b", 2.0, " X", "DIM", "-"), ("c", 2.0, "X", "UNI", "-"),
            ("d", 2.0, "-", "uni ", "-"), ("e", -1.0, "-", "UNI", "-"), ("f", 2.0, "-", "UNI", None)]
    df = spark.createDataFrame(rows, "article_id string, on_hand double, closed_flag string, "
                                     "status string, retired_flag string")
    kept = sorted(r.article_id for r in filters.filter_reportable_stock(df).collect())
    assert kept == ["a", "b"]
    assert filters.filter_discounted(df.withColumn("discount", F.col("on_hand"))).count() == 5
