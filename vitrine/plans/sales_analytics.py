"""Sales analytics over the valid till-receipt lines.

Every job aggregates by key with Spark's two-phase aggregation (partial
aggregates before the shuffle), so a hot store or account only adds rows to
map-side buffers, never a hot reducer. Distinct counts are planned by Spark
as a (key, value) pre-aggregation, which spreads a busy store-day over many
tasks. Windows run only on already-aggregated rows (a store's days, a day's
stores), never on raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import measures as M
from vitrine.functions.predicates import FLAG_SET, TILL_RECEIPT, valid_sales_line
from vitrine.operators.enrich import with_family_label
from vitrine.operators.ranking import running_totals
from vitrine.operators.sessions import number_sessions
from vitrine.sources.tables import RetailTables

BIG_AMOUNT = "decimal(38,4)"


def _sum(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(BIG_AMOUNT)


def _valid(t: RetailTables) -> DataFrame:
    return t.receipt_lines.where(valid_sales_line())


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def store_day_sales_totals(t: RetailTables) -> DataFrame:
    """Tickets, lines, units, revenue, gross value and discounts per store and day."""
    return _valid(t).groupBy("store_id", "doc_date").agg(
        F.countDistinct("ticket_no").alias("tickets"),
        F.count(F.lit(1)).alias("lines"),
        _sum("quantity").alias("units"),
        _sum("line_total").alias("revenue"),
        _sum(M.sale_value()).alias("gross"),
        (_sum(M.sale_value()) - _sum("line_amount")).cast(BIG_AMOUNT).alias("discount_value"),
    )


def family_day_sales(t: RetailTables) -> DataFrame:
    """Lines, units and revenue per level-4 family label and day."""
    per_article = _valid(t).groupBy("article_id", "doc_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
    )
    return with_family_label(per_article, t).groupBy("label", "doc_date").agg(
        F.sum("lines").alias("lines"),
        _sum("units").alias("units"),
        _sum("revenue").alias("revenue"),
    )


def top_articles_per_store(t: RetailTables, k: int = 10) -> DataFrame:
    """The k best-selling articles of each store by units.

    The rank filter lets Spark cut each store to k rows per task before the
    shuffle by store (window group limit), so a store with a huge assortment
    never sends all its articles to one task.
    """
    per_article = (
        _valid(t).where(F.col("article_id").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("store_id", "article_id")
        .agg(_sum("quantity").alias("units"), _sum("line_total").alias("revenue"))
    )
    w = Window.partitionBy("store_id").orderBy(F.col("units").desc_nulls_last(), F.col("article_id"))
    return (
        per_article.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("store_id", "rank", "article_id", "units", "revenue")
    )


def returns_by_store(t: RetailTables) -> DataFrame:
    """Returned units and value per store and month, and the return rate."""
    is_return = F.col("quantity") < 0
    monthly = _valid(t).groupBy("store_id", M.month_start().alias("month")).agg(
        F.coalesce(-_sum(F.when(is_return, F.col("quantity"))), F.lit(0)).cast(BIG_AMOUNT).alias("returned_units"),
        F.coalesce(-_sum(F.when(is_return, F.col("line_total"))), F.lit(0)).cast(BIG_AMOUNT).alias("returned_value"),
        F.coalesce(_sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).cast(BIG_AMOUNT).alias("sold_units"),
    )
    return monthly.withColumn("return_rate", _ratio(F.col("returned_units"), F.col("sold_units")))


def cancelled_ticket_rate(t: RetailTables) -> DataFrame:
    """Share of till receipts cancelled per store and day."""
    receipts = t.receipt_lines.where(F.col("doc_type") == TILL_RECEIPT)
    counts = receipts.groupBy("store_id", "doc_date").agg(
        F.countDistinct("ticket_no").alias("tickets"),
        F.countDistinct(F.when(F.col("cancelled_flag") == FLAG_SET, F.col("ticket_no"))).alias("cancelled"),
    )
    return counts.withColumn("rate", _ratio(F.col("cancelled"), F.col("tickets")))


def basket_stats(t: RetailTables) -> DataFrame:
    """Average basket per store and day: lines, units and value per receipt."""
    baskets = _valid(t).groupBy("store_id", "doc_date", "ticket_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("value"),
    )
    return baskets.groupBy("store_id", "doc_date").agg(
        F.count(F.lit(1)).alias("baskets"),
        (F.sum("lines") / F.count(F.lit(1))).cast("double").alias("avg_lines"),
        (F.sum("units").cast("double") / F.count(F.lit(1))).alias("avg_units"),
        (F.sum("value").cast("double") / F.count(F.lit(1))).alias("avg_value"),
        F.max("value").cast(BIG_AMOUNT).alias("max_value"),
    )


def hourly_sales_profile(t: RetailTables) -> DataFrame:
    """Tickets, lines and revenue per store and hour of day."""
    lines = _valid(t).where(F.col("created_at").isNotNull())
    return lines.groupBy("store_id", F.hour("created_at").alias("hour")).agg(
        F.countDistinct("ticket_no").alias("tickets"),
        F.count(F.lit(1)).alias("lines"),
        _sum("line_total").alias("revenue"),
    )


def daily_store_revenue(t: RetailTables) -> DataFrame:
    """Revenue per (store, day) with a valid line; NULL stores left out."""
    return (
        _valid(t).where(F.col("store_id").isNotNull())
        .groupBy("store_id", "doc_date")
        .agg(_sum("line_total").alias("revenue"))
    )


def rolling_7day_store_sales(t: RetailTables) -> DataFrame:
    """Trailing seven-day revenue per store for every day with sales."""
    w = (Window.partitionBy("store_id").orderBy(F.unix_date("doc_date")).rangeBetween(-6, 0))
    return daily_store_revenue(t).select(
        "store_id", "doc_date", "revenue",
        F.sum("revenue").over(w).cast(BIG_AMOUNT).alias("revenue_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_with_sales"),
    )


def week_over_week_growth(t: RetailTables) -> DataFrame:
    """Weekly revenue per store (weeks start on Monday) and change on the week before."""
    weekly = (
        _valid(t).where(F.col("store_id").isNotNull())
        .groupBy("store_id", F.trunc("doc_date", "week").alias("week"))
        .agg(_sum("line_total").alias("revenue"))
    )
    prev = weekly.select("store_id", F.date_add("week", 7).alias("week"), F.col("revenue").alias("previous"))
    out = weekly.join(prev, ["store_id", "week"], "left")
    return out.select(
        "store_id", "week", "revenue", "previous",
        F.when(F.col("previous") != 0,
               (F.col("revenue") - F.col("previous")).cast("double") / F.col("previous").cast("double")
               ).alias("growth"),
    )


def sales_rollup_store_family_month(t: RetailTables) -> DataFrame:
    """Revenue and units by (store, family label, month), (store, month), (month) and overall."""
    per_article = _valid(t).groupBy("article_id", "store_id", M.month_start().alias("month")).agg(
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
    )
    rolled = with_family_label(per_article, t).rollup("month", "store_id", "label").agg(
        F.grouping_id().alias("_gid"),
        _sum("units").alias("units"),
        _sum("revenue").alias("revenue"),
    )
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return rolled.select(level.cast("int").alias("level"), "store_id", "label", "month", "units", "revenue")


def store_revenue_rank(t: RetailTables) -> DataFrame:
    """Dense rank of each store by revenue within each day."""
    stores = t.stores.select("store_id", "store_name")
    daily = daily_store_revenue(t).join(stores, "store_id", "left")
    w = Window.partitionBy("doc_date").orderBy(F.col("revenue").desc_nulls_last())
    return daily.select("doc_date", "store_id", "store_name", "revenue",
                        F.dense_rank().over(w).cast("int").alias("rank"))


def discount_depth_by_store(t: RetailTables) -> DataFrame:
    """How often and how deeply each store discounts, per month."""
    discounted = F.col("discount") > 0
    return _valid(t).groupBy("store_id", M.month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(discounted, F.lit(1))).alias("discounted_lines"),
        F.avg(F.when(discounted, F.col("discount"))).cast("double").alias("avg_discount"),
        _sum((F.col("unit_price") - F.col("unit_net_price")) * F.col("quantity")).alias("discount_value"),
    )


def margin_by_family(t: RetailTables) -> DataFrame:
    """Revenue, cost of goods sold and gross margin per family label and month."""
    per_article = (
        _valid(t).where(F.col("line_total").isNotNull() & F.col("unit_cost").isNotNull())
        .groupBy("article_id", M.month_start().alias("month")).agg(
            F.sum("line_total").alias("revenue"),
            F.sum(F.col("unit_cost") * F.col("quantity")).alias("cost"),
        )
    )
    monthly = with_family_label(per_article, t).groupBy("label", "month").agg(
        _sum("revenue").alias("revenue"),
        _sum("cost").alias("cost"),
    )
    margin = (F.col("revenue") - F.col("cost")).cast(BIG_AMOUNT)
    return monthly.select("label", "month", "revenue", "cost", margin.alias("margin"),
                          _ratio(margin, F.col("revenue")).alias("margin_rate"))


def currency_mix(t: RetailTables) -> DataFrame:
    """Lines and revenue per store, day and currency with the currency's share of lines."""
    per_currency = _valid(t).groupBy("store_id", "doc_date", "currency").agg(
        F.count(F.lit(1)).alias("lines"), _sum("line_total").alias("revenue")
    )
    day = Window.partitionBy("store_id", "doc_date")
    return per_currency.withColumn(
        "share", F.col("lines").cast("double") / F.sum("lines").over(day).cast("double")
    )


def till_sessions(t: RetailTables, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Working sessions of each till and day, split at idle gaps longer than ``gap``.

    Lines are first reduced to tickets (summed map-side); the tickets are
    then cut into sessions by range partitioning on (till, day, time), so one
    till's day with a very large share of the tickets still spreads over many
    tasks.
    """
    tickets = (
        t.receipt_lines.where(F.col("created_at").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("store_id", "till_id", "doc_date", "ticket_no")
        .agg(F.min("created_at").alias("at"))
    )
    till_day = ["store_id", "till_id", "doc_date"]
    numbered = number_sessions(tickets, till_day, "at", "ticket_no", gap)
    return numbered.groupBy(*till_day, "session_no").agg(
        F.min("at").alias("started_at"),
        F.max("at").alias("ended_at"),
        F.count(F.lit(1)).alias("tickets"),
    )


def article_abc_classes(t: RetailTables, a_share: int = 80, b_share: int = 95) -> DataFrame:
    """ABC classes of articles by revenue, for assortment and replenishment.

    Articles are ranked by revenue (highest first, then article id). Class A
    holds the articles ranked before the first ``a_share`` percent of all
    positive revenue is reached (the article that crosses the mark included),
    class B those up to ``b_share`` percent, class C the rest and every
    article without positive revenue. The running revenue is an exact prefix
    sum over the whole ranking, spread over range partitions.
    """
    per_article = (
        _valid(t).where(F.col("article_id").isNotNull())
        .groupBy("article_id")
        .agg(F.coalesce(_sum("line_total"), F.lit(0)).cast(BIG_AMOUNT).alias("revenue"))
        .withColumn("_one", F.lit(1))
    )
    ranked = running_totals(per_article, [F.col("revenue").desc(), F.col("article_id").asc()],
                            ["_one", "revenue"])
    # Total positive revenue, as a scalar subquery over the written ranking
    # (the lines are scanned once).
    total = ranked.where(F.col("revenue") > 0).select(F.sum("revenue")).scalar()
    before = F.col("running_revenue") - F.col("revenue")
    abc = (F.when(F.col("revenue") <= 0, "C")
           .when(before * 100 < total * a_share, "A")
           .when(before * 100 < total * b_share, "B")
           .otherwise("C"))
    return ranked.select(
        "article_id", "revenue", F.col("running__one").cast("bigint").alias("rank"),
        (F.col("running_revenue").cast("double") / total.cast("double")).alias("cumulative_share"),
        abc.alias("abc_class"),
    )


def article_price_deviation(t: RetailTables) -> DataFrame:
    """Articles sold at a till price other than their list price, with the price range seen.

    Lines are first reduced to (article, store, price) counts, so an article
    that holds a large share of all lines is summed map-side before the
    shuffle; only those distinct combinations meet the article table.
    ``min_price``/``max_price`` span all priced lines of the article,
    ``stores`` counts the stores of the deviating lines.
    """
    priced = (
        _valid(t).where(F.col("unit_price").isNotNull() & F.col("article_id").isNotNull())
        .groupBy("article_id", "store_id", "unit_price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    listed = t.articles.select("article_id", "list_price")
    joined = priced.join(listed, "article_id")
    deviates = F.col("unit_price") != F.col("list_price")
    return (
        joined.groupBy("article_id")
        .agg(
            F.sum("n").alias("lines"),
            F.sum(F.when(deviates, F.col("n")).otherwise(0)).alias("deviating_lines"),
            F.first("list_price").alias("list_price"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
            F.countDistinct(F.when(deviates, F.col("store_id"))).alias("stores"),
        )
        .where(F.col("deviating_lines") > 0)
        .select(
            "article_id",
            F.col("lines").cast("bigint"),
            F.col("deviating_lines").cast("bigint"),
            F.col("list_price").cast("decimal(18,4)"),
            F.col("min_price").cast("decimal(18,4)"),
            F.col("max_price").cast("decimal(18,4)"),
            "stores",
        )
    )


def _job(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(RetailTables.load(spark, root))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


store_day_sales_totals_job = _job(store_day_sales_totals)
family_day_sales_job = _job(family_day_sales)
top_articles_per_store_job = _job(top_articles_per_store)
returns_by_store_job = _job(returns_by_store)
cancelled_ticket_rate_job = _job(cancelled_ticket_rate)
basket_stats_job = _job(basket_stats)
hourly_sales_profile_job = _job(hourly_sales_profile)
rolling_7day_store_sales_job = _job(rolling_7day_store_sales)
week_over_week_growth_job = _job(week_over_week_growth)
sales_rollup_store_family_month_job = _job(sales_rollup_store_family_month)
store_revenue_rank_job = _job(store_revenue_rank)
discount_depth_by_store_job = _job(discount_depth_by_store)
margin_by_family_job = _job(margin_by_family)
currency_mix_job = _job(currency_mix)
till_sessions_job = _job(till_sessions)
article_price_deviation_job = _job(article_price_deviation)
article_abc_classes_job = _job(article_abc_classes)


# Reference SQL (DuckDB) of the analytics above, used by the tests.
VALID_LINES_SQL = """
SELECT * FROM receipt_lines
WHERE doc_type = 'FFO' AND line_type <> 'COM' AND line_type <> 'TOT'
  AND party_kind = 'CLI' AND cancelled_flag <> 'X'
"""

_LABELLED_SQL = f"""
SELECT v.*, l.label FROM ({VALID_LINES_SQL}) v
LEFT JOIN article_families f ON v.article_id = f.article_id
LEFT JOIN code_labels l ON l.code_type = 'FN4' AND l.code = f.family_code
"""

STORE_DAY_SALES_TOTALS_SQL = f"""
SELECT store_id, doc_date, count(DISTINCT ticket_no) AS tickets, count(*) AS lines,
       CAST(sum(quantity) AS DECIMAL(38,4)) AS units,
       CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue,
       CAST(sum(unit_price * quantity) AS DECIMAL(38,4)) AS gross,
       CAST(sum(unit_price * quantity) AS DECIMAL(38,4)) - CAST(sum(line_amount) AS DECIMAL(38,4))
         AS discount_value
FROM ({VALID_LINES_SQL}) v GROUP BY store_id, doc_date
"""

FAMILY_DAY_SALES_SQL = f"""
SELECT label, doc_date, count(*) AS lines, CAST(sum(quantity) AS DECIMAL(38,4)) AS units,
       CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue
FROM ({_LABELLED_SQL}) v GROUP BY label, doc_date
"""

TOP_ARTICLES_PER_STORE_SQL = f"""
WITH a AS (
  SELECT store_id, article_id, CAST(sum(quantity) AS DECIMAL(38,4)) AS units,
         CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue
  FROM ({VALID_LINES_SQL}) v WHERE article_id IS NOT NULL AND store_id IS NOT NULL
  GROUP BY store_id, article_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY store_id
                 ORDER BY units DESC NULLS LAST, article_id) AS INTEGER) AS rank FROM a)
SELECT store_id, rank, article_id, units, revenue FROM r WHERE rank <= 10
"""

RETURNS_BY_STORE_SQL = f"""
WITH m AS (
  SELECT store_id, CAST(date_trunc('month', doc_date) AS DATE) AS month,
         CAST(coalesce(-sum(CASE WHEN quantity < 0 THEN quantity END), 0) AS DECIMAL(38,4)) AS returned_units,
         CAST(coalesce(-sum(CASE WHEN quantity < 0 THEN line_total END), 0) AS DECIMAL(38,4)) AS returned_value,
         CAST(coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0) AS DECIMAL(38,4)) AS sold_units
  FROM ({VALID_LINES_SQL}) v GROUP BY 1, 2)
SELECT *, CASE WHEN sold_units <> 0
               THEN CAST(returned_units AS DOUBLE) / CAST(sold_units AS DOUBLE) END AS return_rate
FROM m
"""

CANCELLED_TICKET_RATE_SQL = """
SELECT store_id, doc_date, count(DISTINCT ticket_no) AS tickets,
       count(DISTINCT CASE WHEN cancelled_flag = 'X' THEN ticket_no END) AS cancelled,
       CAST(count(DISTINCT CASE WHEN cancelled_flag = 'X' THEN ticket_no END) AS DOUBLE)
         / count(DISTINCT ticket_no) AS rate
FROM receipt_lines WHERE doc_type = 'FFO' GROUP BY store_id, doc_date
"""

BASKET_STATS_SQL = f"""
WITH b AS (
  SELECT store_id, doc_date, ticket_no, count(*) AS lines, sum(quantity) AS units,
         sum(line_total) AS value
  FROM ({VALID_LINES_SQL}) v GROUP BY 1, 2, 3)
SELECT store_id, doc_date, count(*) AS baskets, CAST(sum(lines) AS DOUBLE) / count(*) AS avg_lines,
       CAST(sum(units) AS DOUBLE) / count(*) AS avg_units,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg_value,
       CAST(max(value) AS DECIMAL(38,4)) AS max_value
FROM b GROUP BY store_id, doc_date
"""

HOURLY_SALES_PROFILE_SQL = f"""
SELECT store_id, CAST(hour(created_at) AS INTEGER) AS hour, count(DISTINCT ticket_no) AS tickets,
       count(*) AS lines, CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue
FROM ({VALID_LINES_SQL}) v WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

_DAILY_REVENUE_SQL = f"""
SELECT store_id, doc_date, CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue
FROM ({VALID_LINES_SQL}) v WHERE store_id IS NOT NULL GROUP BY store_id, doc_date
"""

ROLLING_7DAY_STORE_SALES_SQL = f"""
WITH d AS ({_DAILY_REVENUE_SQL})
SELECT a.store_id, a.doc_date, a.revenue, CAST(sum(b.revenue) AS DECIMAL(38,4)) AS revenue_7d,
       CAST(count(*) AS INTEGER) AS days_with_sales
FROM d a JOIN d b ON a.store_id = b.store_id AND b.doc_date BETWEEN a.doc_date - 6 AND a.doc_date
GROUP BY a.store_id, a.doc_date, a.revenue
"""

WEEK_OVER_WEEK_GROWTH_SQL = f"""
WITH w AS (
  SELECT store_id, CAST(date_trunc('week', doc_date) AS DATE) AS week,
         CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue
  FROM ({VALID_LINES_SQL}) v WHERE store_id IS NOT NULL GROUP BY 1, 2)
SELECT a.store_id, a.week, a.revenue, p.revenue AS previous,
       CASE WHEN p.revenue <> 0
            THEN CAST(a.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM w a LEFT JOIN w p ON p.store_id = a.store_id AND p.week = a.week - 7
"""

SALES_ROLLUP_STORE_FAMILY_MONTH_SQL = f"""
SELECT CASE WHEN grouping(label) = 0 THEN 3 WHEN grouping(store_id) = 0 THEN 2
            WHEN grouping(month) = 0 THEN 1 ELSE 0 END AS level,
       store_id, label, month, CAST(sum(quantity) AS DECIMAL(38,4)) AS units,
       CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue
FROM (SELECT *, CAST(date_trunc('month', doc_date) AS DATE) AS month FROM ({_LABELLED_SQL}) x) v
GROUP BY GROUPING SETS ((store_id, label, month), (store_id, month), (month), ())
"""

STORE_REVENUE_RANK_SQL = f"""
WITH d AS ({_DAILY_REVENUE_SQL})
SELECT d.doc_date, d.store_id, s.store_name, d.revenue,
       CAST(dense_rank() OVER (PARTITION BY d.doc_date ORDER BY d.revenue DESC NULLS LAST) AS INTEGER)
         AS rank
FROM d LEFT JOIN stores s ON s.store_id = d.store_id
"""

DISCOUNT_DEPTH_BY_STORE_SQL = f"""
SELECT store_id, CAST(date_trunc('month', doc_date) AS DATE) AS month, count(*) AS lines,
       count(CASE WHEN discount > 0 THEN 1 END) AS discounted_lines,
       CAST(avg(CASE WHEN discount > 0 THEN discount END) AS DOUBLE) AS avg_discount,
       CAST(sum((unit_price - unit_net_price) * quantity) AS DECIMAL(38,4)) AS discount_value
FROM ({VALID_LINES_SQL}) v GROUP BY 1, 2
"""

MARGIN_BY_FAMILY_SQL = f"""
WITH m AS (
  SELECT label, CAST(date_trunc('month', doc_date) AS DATE) AS month,
         CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue,
         CAST(sum(unit_cost * quantity) AS DECIMAL(38,4)) AS cost
  FROM ({_LABELLED_SQL}) v WHERE line_total IS NOT NULL AND unit_cost IS NOT NULL GROUP BY 1, 2)
SELECT label, month, revenue, cost, CAST(revenue - cost AS DECIMAL(38,4)) AS margin,
       CASE WHEN revenue <> 0 THEN CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END
         AS margin_rate
FROM m
"""

CURRENCY_MIX_SQL = f"""
WITH c AS (
  SELECT store_id, doc_date, currency, count(*) AS lines,
         CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue
  FROM ({VALID_LINES_SQL}) v GROUP BY 1, 2, 3)
SELECT *, CAST(lines AS DOUBLE) / sum(lines) OVER (PARTITION BY store_id, doc_date) AS share FROM c
"""

TILL_SESSIONS_SQL = """
WITH tk AS (
  SELECT store_id, till_id, doc_date, ticket_no, min(created_at) AS ticket_at FROM receipt_lines
  WHERE created_at IS NOT NULL AND store_id IS NOT NULL GROUP BY 1, 2, 3, 4),
s AS (
  SELECT *, CASE WHEN lag(ticket_at) OVER w IS NULL OR ticket_at - lag(ticket_at) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_session
  FROM tk WINDOW w AS (PARTITION BY store_id, till_id, doc_date ORDER BY ticket_at, ticket_no)),
n AS (
  SELECT *, sum(new_session) OVER (PARTITION BY store_id, till_id, doc_date ORDER BY ticket_at, ticket_no
                                   ROWS UNBOUNDED PRECEDING) AS session_no
  FROM s)
SELECT store_id, till_id, doc_date, CAST(session_no AS INTEGER) AS session_no,
       min(ticket_at) AS started_at, max(ticket_at) AS ended_at, count(*) AS tickets
FROM n GROUP BY 1, 2, 3, 4
"""

ARTICLE_PRICE_DEVIATION_SQL = f"""
WITH l AS (
  SELECT v.article_id, v.store_id, v.unit_price, a.list_price
  FROM ({VALID_LINES_SQL}) v JOIN articles a ON v.article_id = a.article_id
  WHERE v.unit_price IS NOT NULL)
SELECT article_id, count(*) AS lines,
       count(CASE WHEN unit_price <> list_price THEN 1 END) AS deviating_lines,
       CAST(any_value(list_price) AS DECIMAL(18,4)) AS list_price,
       CAST(min(unit_price) AS DECIMAL(18,4)) AS min_price,
       CAST(max(unit_price) AS DECIMAL(18,4)) AS max_price,
       count(DISTINCT CASE WHEN unit_price <> list_price THEN store_id END) AS stores
FROM l GROUP BY article_id
HAVING count(CASE WHEN unit_price <> list_price THEN 1 END) > 0
"""

ARTICLE_ABC_CLASSES_SQL = f"""
WITH a AS (
  SELECT article_id, CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,4)) AS revenue
  FROM ({VALID_LINES_SQL}) v WHERE article_id IS NOT NULL GROUP BY article_id),
r AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, article_id) AS rank,
         sum(revenue) OVER (ORDER BY revenue DESC, article_id ROWS UNBOUNDED PRECEDING) AS running
  FROM a),
t AS (SELECT sum(revenue) AS total FROM a WHERE revenue > 0)
SELECT article_id, revenue, rank, CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'C'
            WHEN (running - revenue) * 100 < total * 80 THEN 'A'
            WHEN (running - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM r, t
"""
