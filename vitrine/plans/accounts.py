"""Customer accounts: duplicates by name, and returns traced to their purchases."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vitrine.functions.predicates import valid_sales_line
from vitrine.operators.latest import with_last_value
from vitrine.operators.similar import similar_pairs
from vitrine.operators.tables import together
from vitrine.sources.tables import RetailTables

MAX_NAME_EDITS = 2


@F.pandas_udf(StringType())
def _decomposed(names: pd.Series) -> pd.Series:
    """Letters apart from their accents; Spark has no function for it."""
    return names.map(lambda name: name and unicodedata.normalize("NFD", name))


def plain_name(name: Column) -> Column:
    """Upper-case letters and digits only: no accents, blanks or punctuation."""
    return F.regexp_replace(F.upper(_decomposed(name)), r"[^\p{L}\p{Nd}]", "")


def duplicate_customer_accounts(t: RetailTables, max_distance: int = MAX_NAME_EDITS) -> DataFrame:
    """Pairs of accounts whose names are equal or up to ``max_distance`` typing errors apart.

    Names are compared in plain form; an account has every name it occurs with, and the
    closest two names of a pair count. Accounts without letters or digits in any name are
    left out.
    """
    names = (t.receipt_lines.where("party_id is not null and party_name is not null")
             .select("party_id", "party_name").distinct())
    forms = names.select("party_id", plain_name(F.col("party_name")).alias("form")).where("form != ''").distinct()
    a, b = (forms.select(F.col("party_id").alias(f"party_{x}"), F.col("form").alias(x)) for x in "ab")
    equal = a.join(b, a.a == b.b).where("party_a < party_b").select("party_a", "party_b", F.lit(0).alias("distance"))
    close = similar_pairs(forms, "form", max_distance).join(a, "a").join(b, "b").where("party_a != party_b").select(
        F.least("party_a", "party_b").alias("party_a"), F.greatest("party_a", "party_b").alias("party_b"), "distance")
    return equal.unionByName(close).groupBy("party_a", "party_b").agg(F.min("distance").alias("distance"))


def returns_matched_to_sales(t: RetailTables) -> DataFrame:
    """Each returned line with the latest earlier purchase of the article by the same account.

    ``excess`` is what was refunded per unit above the price paid. Redelivered lines count
    once. A return without account, article or time has no purchase, nor has one without
    an earlier sale. The walk-in account is an account like any other.
    """
    lines = together(t.receipt_lines.where(valid_sales_line() & (F.col("quantity") != 0))).distinct()
    known = F.col("party_id").isNotNull() & F.col("article_id").isNotNull() & F.col("created_at").isNotNull()
    sold = lines.select(
        "ticket_no", "line_no", "store_id", "party_id", "article_id", "created_at", "quantity", "unit_net_price",
        F.when(known & (F.col("quantity") > 0), F.struct("ticket_no", "created_at", "unit_net_price")).alias("sale"))
    # Of equal times returns come first, so that only earlier sales lie before them.
    order = [F.col("created_at").asc_nulls_first(), (F.col("quantity") > 0).asc(), F.col("ticket_no").asc(),
             F.col("line_no").asc(), F.col("unit_net_price").asc_nulls_first()]
    traced = with_last_value(sold, ["party_id", "article_id"], order, "sale", "purchase")
    purchase = lambda name: F.when(known, F.col(f"purchase.{name}"))
    return traced.where("quantity < 0").select(
        "ticket_no", "line_no", "store_id", "party_id", "article_id", F.col("created_at").alias("returned_at"),
        (-F.col("quantity")).cast("decimal(18,4)").alias("units"),
        purchase("ticket_no").alias("sale_ticket_no"), purchase("created_at").alias("sold_at"),
        (F.col("unit_net_price") - purchase("unit_net_price")).cast("decimal(38,4)").alias("excess"))


def duplicate_customer_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_customer_accounts(RetailTables.load(spark, root))


def returns_matched_to_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return returns_matched_to_sales(RetailTables.load(spark, root))


# Reference SQL (DuckDB) of the traced returns, used by the tests.
RETURNS_MATCHED_TO_SALES_SQL = """
WITH v AS (
  SELECT DISTINCT * FROM receipt_lines
  WHERE doc_type = 'FFO' AND line_type <> 'COM' AND line_type <> 'TOT' AND party_kind = 'CLI' AND cancelled_flag <> 'X'),
r AS (SELECT row_number() OVER () AS id, * FROM v WHERE quantity < 0),
m AS (
  SELECT r.id, s.ticket_no, s.created_at, s.unit_net_price,
         row_number() OVER (PARTITION BY r.id ORDER BY s.created_at DESC, s.ticket_no DESC, s.line_no DESC,
                            s.unit_net_price DESC NULLS LAST) AS n
  FROM r JOIN v s ON s.party_id = r.party_id AND s.article_id = r.article_id AND s.created_at < r.created_at AND s.quantity > 0)
SELECT r.ticket_no, r.line_no, r.store_id, r.party_id, r.article_id, r.created_at AS returned_at, -r.quantity AS units,
       m.ticket_no AS sale_ticket_no, m.created_at AS sold_at,
       CAST(r.unit_net_price - m.unit_net_price AS DECIMAL(38,4)) AS excess
FROM r LEFT JOIN m ON m.id = r.id AND m.n = 1
"""
