"""Moving spare stock to the stores that will run short of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.predicates import flag_clear, valid_sales_line
from vitrine.plans.stock_analytics import PERIOD_END
from vitrine.sources.tables import RetailTables

DEMAND_DAYS = 28


def stock_balances(t: RetailTables, as_of: dt.date = PERIOD_END, days: int = DEMAND_DAYS) -> DataFrame:
    """(article_id, depot_id, balance): open stock less what the last ``days`` days sold, in whole units."""
    stock = t.stock_records.where(flag_clear("closed_flag")).select("article_id", "depot_id", F.col("on_hand").alias("units"))
    day = F.col("doc_date")
    sold = t.receipt_lines.where(valid_sales_line() & (day > as_of - dt.timedelta(days)) & (day <= as_of)).select(
        "article_id", F.col("store_id").alias("depot_id"), (-F.col("quantity")).alias("units"))
    return (stock.unionByName(sold).where("article_id is not null and depot_id is not null").groupBy("article_id", "depot_id")
            .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("balance")))


def stock_transfer_proposals(t: RetailTables, as_of: dt.date = PERIOD_END, days: int = DEMAND_DAYS) -> DataFrame:
    """Units to move between depots, article by article.

    The spare units of an article stand in one line, depot by depot and the greatest spare
    first; the missing units stand in another, the greatest lack first. Units at the same
    place in both lines belong together. The running totals of both lines cut them into
    stretches with one sender and one receiver, so no depot is compared with another.
    An article has at most one row for each depot here, however many lines it sold.
    """
    sides = stock_balances(t, as_of, days).where("balance != 0").withColumn("spare", F.col("balance") > 0)
    line = Window.partitionBy("article_id", "spare").orderBy(F.abs("balance").desc(), "depot_id").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (sides.withColumn("end", F.sum(F.abs("balance")).over(line)).groupBy("article_id", "end").agg(
        F.max(F.when(F.col("spare"), F.col("depot_id"))).alias("from_depot"),
        F.max(F.when(~F.col("spare"), F.col("depot_id"))).alias("to_depot")))
    order = Window.partitionBy("article_id").orderBy("end")
    ahead = order.rowsBetween(0, Window.unboundedFollowing)
    # The next cut of a line names its depot; after the end of the shorter line there is none.
    return cuts.select(
        "article_id", F.first("from_depot", ignorenulls=True).over(ahead).alias("from_depot"),
        F.first("to_depot", ignorenulls=True).over(ahead).alias("to_depot"),
        (F.col("end") - F.lag("end", 1, 0).over(order)).alias("units"),
    ).where("from_depot is not null and to_depot is not null")


def stock_transfer_proposals_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_transfer_proposals(RetailTables.load(spark, root))


# Reference SQL (DuckDB): spare and missing stretches joined where they overlap.
STOCK_TRANSFER_PROPOSALS_SQL = """
WITH u AS (
  SELECT article_id, depot_id, on_hand AS units FROM stock_records WHERE closed_flag <> 'X'
  UNION ALL
  SELECT article_id, store_id, -quantity FROM receipt_lines
  WHERE doc_type = 'FFO' AND line_type <> 'COM' AND line_type <> 'TOT' AND party_kind = 'CLI' AND cancelled_flag <> 'X'
    AND doc_date > DATE '2019-01-03' AND doc_date <= DATE '2019-01-31'),
b AS (SELECT article_id, depot_id, CAST(trunc(coalesce(sum(units), 0)) AS BIGINT) AS balance FROM u
      WHERE article_id IS NOT NULL AND depot_id IS NOT NULL GROUP BY ALL),
l AS (SELECT *, balance > 0 AS spare, CAST(sum(abs(balance)) OVER (PARTITION BY article_id, balance > 0
        ORDER BY abs(balance) DESC, depot_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS e FROM b WHERE balance <> 0)
SELECT s.article_id, s.depot_id AS from_depot, m.depot_id AS to_depot,
       least(s.e, m.e) - greatest(s.e - abs(s.balance), m.e - abs(m.balance)) AS units
FROM l s JOIN l m ON s.article_id = m.article_id AND s.spare AND NOT m.spare
 AND s.e > m.e - abs(m.balance) AND m.e > s.e - abs(s.balance)
"""
