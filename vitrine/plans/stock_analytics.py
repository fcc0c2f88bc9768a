"""Stock analytics: negative positions, stock by family, cover, sell-through,
dead stock and valuation.

Open stock means records that are not closed (exact flag test; ' X' counts
as open) and carry a quantity. Stock is aggregated by its key before any join
with sales, so joins see one row per position, not one per record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.predicates import FLAG_SET, flag_clear, open_stock, valid_sales_line
from vitrine.operators.enrich import with_family_label
from vitrine.sources.tables import RetailTables

BIG_AMOUNT = "decimal(38,4)"
PERIOD_START = dt.date(2018, 11, 1)
PERIOD_END = dt.date(2019, 1, 31)


def _open(t: RetailTables) -> DataFrame:
    return t.stock_records.where(open_stock())


def negative_stock_positions(t: RetailTables) -> DataFrame:
    """Article and depot positions whose open stock nets below zero."""
    pos = _open(t).groupBy("depot_id", "article_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("on_hand").cast(BIG_AMOUNT).alias("net"),
        F.min("on_hand").alias("most_negative"),
    )
    return pos.where(F.col("net") < 0)


def stock_by_family_depot(t: RetailTables) -> DataFrame:
    """Open stock units and value at list price per depot and family label."""
    # 19 digits leave the product with a list price all its decimals.
    held = _open(t).groupBy("depot_id", "article_id").agg(F.sum("on_hand").cast("decimal(19,4)").alias("on_hand"))
    stock = held.join(t.articles.select("article_id", "list_price"), "article_id", "inner")
    stock = with_family_label(stock, t)
    return stock.groupBy("depot_id", "label").agg(
        F.countDistinct("article_id").alias("articles"),
        F.sum("on_hand").cast(BIG_AMOUNT).alias("units"),
        F.sum(F.col("on_hand") * F.col("list_price")).cast(BIG_AMOUNT).alias("value"),
    )


def _sold(t: RetailTables, by_store: bool) -> DataFrame:
    keys = ["store_id", "article_id"] if by_store else ["article_id"]
    lines = t.receipt_lines.where(valid_sales_line())
    for k in keys:
        lines = lines.where(F.col(k).isNotNull())
    return lines.groupBy(*keys).agg(F.sum("quantity").cast(BIG_AMOUNT).alias("sold"))


def stock_cover_days(t: RetailTables, period_start: dt.date = PERIOD_START,
                     period_end: dt.date = PERIOD_END) -> DataFrame:
    """Days of stock cover per store and article: stock / average daily units sold."""
    days = (period_end - period_start).days + 1
    stock = (_open(t).where(F.col("depot_id").isNotNull() & F.col("article_id").isNotNull())
             .groupBy("depot_id", "article_id").agg(F.sum("on_hand").cast(BIG_AMOUNT).alias("stock")))
    sold = _sold(t, by_store=True).withColumnRenamed("store_id", "depot_id")
    both = stock.join(sold, ["depot_id", "article_id"], "full")
    stock_c = F.coalesce(F.col("stock"), F.lit(0).cast(BIG_AMOUNT))
    sold_c = F.coalesce(F.col("sold"), F.lit(0).cast(BIG_AMOUNT))
    rate = sold_c.cast("double") / F.lit(float(days))
    return both.select(
        "depot_id", "article_id", stock_c.alias("stock"), sold_c.alias("sold"),
        F.when(rate > 0, stock_c.cast("double") / rate).alias("cover_days"),
    )


def sell_through_rate(t: RetailTables) -> DataFrame:
    """Share of available units sold per article across the chain."""
    stock = (_open(t).groupBy("article_id")
             .agg(F.greatest(F.sum("on_hand"), F.lit(0)).cast(BIG_AMOUNT).alias("stock")))
    both = _sold(t, by_store=False).join(stock, "article_id", "full")
    sold_c = F.coalesce(F.col("sold"), F.lit(0).cast(BIG_AMOUNT))
    stock_c = F.coalesce(F.col("stock"), F.lit(0).cast(BIG_AMOUNT))
    total = sold_c + stock_c
    return both.select(
        "article_id", sold_c.alias("sold"), stock_c.alias("stock"),
        F.when(total > 0, sold_c.cast("double") / total.cast("double")).alias("rate"),
    )


def dead_stock(t: RetailTables, as_of: dt.date = PERIOD_END, days: int = 30) -> DataFrame:
    """Positions with stock on hand but no sale of the article in that store in the
    last ``days`` days up to ``as_of``."""
    stock = (t.stock_records.where(flag_clear("closed_flag"))
             .groupBy("depot_id", "article_id").agg(F.sum("on_hand").cast(BIG_AMOUNT).alias("stock"))
             .where(F.col("stock") > 0))
    window_start = as_of - dt.timedelta(days=days)
    sales = (
        t.receipt_lines.where(valid_sales_line() & (F.col("doc_date") <= F.lit(as_of)))
        .groupBy(F.col("store_id").alias("depot_id"), "article_id")
        .agg(F.max("doc_date").alias("last_sale"))
    )
    positions = stock.join(sales, ["depot_id", "article_id"], "left")
    dead = positions.where(F.col("last_sale").isNull() | (F.col("last_sale") <= F.lit(window_start)))
    priced = dead.join(t.articles.select("article_id", "list_price"), "article_id", "left")
    return priced.select(
        "depot_id", "article_id", "stock",
        (F.col("stock") * F.col("list_price")).cast(BIG_AMOUNT).alias("value"), "last_sale",
    )


def stock_valuation_by_depot(t: RetailTables) -> DataFrame:
    """Open positive stock per depot valued at list price, with the retired part."""
    stock = _open(t).where(F.col("on_hand") > 0).join(
        t.articles.select("article_id", "list_price", "retired_flag"), "article_id", "inner")
    value = F.col("on_hand") * F.col("list_price")
    return stock.groupBy("depot_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("article_id").alias("articles"),
        F.sum("on_hand").cast(BIG_AMOUNT).alias("units"),
        F.sum(value).cast(BIG_AMOUNT).alias("value"),
        F.sum(F.when(F.col("retired_flag") == FLAG_SET, value)).cast(BIG_AMOUNT).alias("retired_value"),
    )


def _job(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(RetailTables.load(spark, root))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


negative_stock_positions_job = _job(negative_stock_positions)
stock_by_family_depot_job = _job(stock_by_family_depot)
stock_cover_days_job = _job(stock_cover_days)
sell_through_rate_job = _job(sell_through_rate)
dead_stock_job = _job(dead_stock)
stock_valuation_by_depot_job = _job(stock_valuation_by_depot)

# Reference SQL (DuckDB) of the stock analytics, used by the tests.
_OPEN_SQL = "SELECT * FROM stock_records WHERE closed_flag <> 'X' AND on_hand IS NOT NULL"
_VALID_SQL = """SELECT * FROM receipt_lines WHERE doc_type = 'FFO' AND line_type <> 'COM'
  AND line_type <> 'TOT' AND party_kind = 'CLI' AND cancelled_flag <> 'X'"""

NEGATIVE_STOCK_POSITIONS_SQL = f"""
SELECT depot_id, article_id, count(*) AS records, CAST(sum(on_hand) AS DECIMAL(38,4)) AS net,
       min(on_hand) AS most_negative
FROM ({_OPEN_SQL}) s GROUP BY depot_id, article_id HAVING sum(on_hand) < 0
"""

STOCK_BY_FAMILY_DEPOT_SQL = f"""
SELECT s.depot_id, l.label, count(DISTINCT s.article_id) AS articles,
       CAST(sum(s.on_hand) AS DECIMAL(38,4)) AS units,
       CAST(sum(s.on_hand * a.list_price) AS DECIMAL(38,4)) AS value
FROM ({_OPEN_SQL}) s JOIN articles a ON s.article_id = a.article_id
LEFT JOIN article_families f ON s.article_id = f.article_id
LEFT JOIN code_labels l ON l.code_type = 'FN4' AND l.code = f.family_code
GROUP BY s.depot_id, l.label
"""

STOCK_COVER_DAYS_SQL = f"""
WITH st AS (SELECT depot_id, article_id, CAST(sum(on_hand) AS DECIMAL(38,4)) AS stock
            FROM ({_OPEN_SQL}) s WHERE depot_id IS NOT NULL AND article_id IS NOT NULL GROUP BY 1, 2),
so AS (SELECT store_id AS depot_id, article_id, CAST(sum(quantity) AS DECIMAL(38,4)) AS sold
       FROM ({_VALID_SQL}) v WHERE store_id IS NOT NULL AND article_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT coalesce(st.depot_id, so.depot_id) AS depot_id,
             coalesce(st.article_id, so.article_id) AS article_id,
             coalesce(stock, 0) AS stock, coalesce(sold, 0) AS sold
      FROM st FULL JOIN so ON st.depot_id = so.depot_id AND st.article_id = so.article_id)
SELECT depot_id, article_id, CAST(stock AS DECIMAL(38,4)) AS stock, CAST(sold AS DECIMAL(38,4)) AS sold,
       CASE WHEN CAST(sold AS DOUBLE) / 92 > 0 THEN CAST(stock AS DOUBLE) / (CAST(sold AS DOUBLE) / 92) END
         AS cover_days
FROM b
"""

SELL_THROUGH_RATE_SQL = f"""
WITH so AS (SELECT article_id, CAST(sum(quantity) AS DECIMAL(38,4)) AS sold
            FROM ({_VALID_SQL}) v WHERE article_id IS NOT NULL GROUP BY 1),
st AS (SELECT article_id, CAST(greatest(sum(on_hand), 0) AS DECIMAL(38,4)) AS stock
       FROM ({_OPEN_SQL}) s GROUP BY 1),
b AS (SELECT coalesce(so.article_id, st.article_id) AS article_id,
             CAST(coalesce(sold, 0) AS DECIMAL(38,4)) AS sold, CAST(coalesce(stock, 0) AS DECIMAL(38,4)) AS stock
      FROM so FULL JOIN st ON so.article_id = st.article_id)
SELECT article_id, sold, stock,
       CASE WHEN sold + stock > 0 THEN CAST(sold AS DOUBLE) / CAST(sold + stock AS DOUBLE) END AS rate
FROM b
"""

DEAD_STOCK_SQL = f"""
WITH st AS (SELECT depot_id, article_id, CAST(sum(on_hand) AS DECIMAL(38,4)) AS stock
            FROM stock_records WHERE closed_flag <> 'X' GROUP BY 1, 2 HAVING sum(on_hand) > 0),
so AS (SELECT store_id AS depot_id, article_id, max(doc_date) AS last_sale
       FROM ({_VALID_SQL}) v WHERE doc_date <= DATE '2019-01-31' GROUP BY 1, 2)
SELECT st.depot_id, st.article_id, st.stock, CAST(st.stock * a.list_price AS DECIMAL(38,4)) AS value,
       so.last_sale
FROM st LEFT JOIN so ON st.depot_id = so.depot_id AND st.article_id = so.article_id
LEFT JOIN articles a ON a.article_id = st.article_id
WHERE so.last_sale IS NULL OR so.last_sale <= DATE '2019-01-01'
"""

STOCK_VALUATION_BY_DEPOT_SQL = f"""
SELECT s.depot_id, count(*) AS records, count(DISTINCT s.article_id) AS articles,
       CAST(sum(s.on_hand) AS DECIMAL(38,4)) AS units,
       CAST(sum(s.on_hand * a.list_price) AS DECIMAL(38,4)) AS value,
       CAST(sum(CASE WHEN a.retired_flag = 'X' THEN s.on_hand * a.list_price END) AS DECIMAL(38,4))
         AS retired_value
FROM ({_OPEN_SQL}) s JOIN articles a ON s.article_id = a.article_id
WHERE s.on_hand > 0 GROUP BY s.depot_id
"""
