"""Sketch-based and sampled views for dashboards and audits.

Distinct customers use HyperLogLog++ and ticket quantiles use Spark's
approximate percentile sketch; both merge partial sketches, so their memory
does not grow with the data. Top articles per store come from exact counts
(a cheap two-phase aggregation) cut to k per store with a window group limit.
The audit sample gives every stored row a seeded pseudo-random key derived
from its file and row position, so a draw is repeatable and independent of
how the input is split into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.predicates import valid_sales_line
from vitrine.sources.tables import RetailTables

BIG_AMOUNT = "decimal(38,4)"
SKETCH_BITS = 14  # 2**14 registers: exact or nearly so for the customers of a store-day
PERCENTILE_ACCURACY = 10_000  # rank error of at most 1/accuracy of the tickets


def _valid(t: RetailTables) -> DataFrame:
    return t.receipt_lines.where(valid_sales_line())


def approx_distinct_customers(t: RetailTables, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct customer accounts per store and day."""
    lines = _valid(t).where(F.col("store_id").isNotNull() & F.col("party_id").isNotNull())
    return lines.groupBy("store_id", "doc_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("party_id", bits)).alias("customers"))


def ticket_value_quantiles(t: RetailTables, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile ticket value per store."""
    tickets = (
        _valid(t).where(F.col("store_id").isNotNull())
        .groupBy("store_id", "ticket_no").agg(F.sum("line_total").alias("value"))
        .where(F.col("value").isNotNull())
    )
    q = tickets.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select("store_id", "tickets",
                    *[F.col("_q")[i].cast(BIG_AMOUNT).alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def approx_top_articles(t: RetailTables, k: int = 20) -> DataFrame:
    """Most frequently sold articles per store (line counts), at most k per store."""
    counts = (
        _valid(t).where(F.col("store_id").isNotNull() & F.col("article_id").isNotNull())
        .groupBy("store_id", "article_id").agg(F.count(F.lit(1)).alias("estimate"))
    )
    w = Window.partitionBy("store_id").orderBy(F.col("estimate").desc(), "article_id")
    return counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def audit_sample_per_store(t: RetailTables, k: int = 50, seed: int = 7) -> DataFrame:
    """A repeatable random sample of k valid lines per store (NULL store is a stratum).

    The draw depends on the seed and the lines alone; equal lines are told apart
    by a copy number, so moving or rewriting the table changes nothing.
    """
    columns = ["ticket_no", "line_no", "store_id", "doc_date", "article_id", "line_total"]
    lines = (_valid(t).groupBy(*columns).count().withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "count")))
             .withColumn("_key", F.xxhash64(F.lit(seed), *columns, "_copy")))
    w = Window.partitionBy("store_id").orderBy("_key", *columns, "_copy")
    picked = lines.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    return picked.select(*columns)


def store_day_revenue_anomalies(t: RetailTables, threshold: float = 3.0) -> DataFrame:
    """Store-days whose revenue lies more than ``threshold`` standard deviations
    from the store's mean daily revenue."""
    daily = (_valid(t).where(F.col("store_id").isNotNull())
             .groupBy("store_id", "doc_date").agg(F.sum("line_total").cast(BIG_AMOUNT).alias("revenue")))
    stats = daily.groupBy("store_id").agg(
        F.avg(F.col("revenue").cast("double")).alias("mean"),
        F.stddev_samp(F.col("revenue").cast("double")).alias("_sd"),
    )
    scored = daily.join(stats, "store_id").withColumn(
        "z", F.when(F.col("_sd") != 0, (F.col("revenue").cast("double") - F.col("mean")) / F.col("_sd")))
    return scored.where(F.abs("z") > threshold).select("store_id", "doc_date", "revenue", "mean", "z")


def _job(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(RetailTables.load(spark, root))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


approx_distinct_customers_job = _job(approx_distinct_customers)
ticket_value_quantiles_job = _job(ticket_value_quantiles)
approx_top_articles_job = _job(approx_top_articles)
audit_sample_per_store_job = _job(audit_sample_per_store)
store_day_revenue_anomalies_job = _job(store_day_revenue_anomalies)

_VALID_SQL = """SELECT * FROM receipt_lines WHERE doc_type = 'FFO' AND line_type <> 'COM'
  AND line_type <> 'TOT' AND party_kind = 'CLI' AND cancelled_flag <> 'X'"""

# Reference SQL (DuckDB): exact counts, a valid answer for the approximate top list
# when ties are broken by article id.
APPROX_TOP_ARTICLES_SQL = f"""
WITH c AS (SELECT store_id, article_id, count(*) AS estimate FROM ({_VALID_SQL}) v
           WHERE store_id IS NOT NULL AND article_id IS NOT NULL GROUP BY 1, 2)
SELECT store_id, article_id, estimate FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY estimate DESC, article_id) AS r FROM c) x
WHERE r <= 20
"""

STORE_DAY_REVENUE_ANOMALIES_SQL = f"""
WITH d AS (SELECT store_id, doc_date, CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue
           FROM ({_VALID_SQL}) v WHERE store_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT store_id, avg(CAST(revenue AS DOUBLE)) AS mean, stddev_samp(CAST(revenue AS DOUBLE)) AS sd
      FROM d GROUP BY store_id),
z AS (SELECT d.*, s.mean, CASE WHEN s.sd <> 0 THEN (CAST(d.revenue AS DOUBLE) - s.mean) / s.sd END AS z
      FROM d JOIN s ON d.store_id = s.store_id)
SELECT store_id, doc_date, revenue, mean, z FROM z WHERE abs(z) > 3
"""
