"""Customer views over valid till receipts: lifetime summary, RFM scores and
repeat visits.

The walk-in account holds a large share of all tickets. Every job here
aggregates per account with map-side partial aggregation, and distinct
ticket counts are pre-aggregated on (account, ticket), so that account is
spread over many tasks instead of landing on one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import measures as M
from vitrine.functions.predicates import valid_sales_line
from vitrine.operators.ranking import count_smaller_within
from vitrine.session import new_run_dir
from vitrine.sources.tables import RetailTables

BIG_AMOUNT = "decimal(38,4)"
RFM_AS_OF = dt.date(2019, 1, 31)
RFM_BANDS = 5


def _customer_lines(t: RetailTables) -> DataFrame:
    return t.receipt_lines.where(valid_sales_line() & F.col("party_id").isNotNull())


def customer_purchase_summary(t: RetailTables) -> DataFrame:
    """Lifetime tickets, lines, units, spend, stores and dates per customer account.

    Each distinct count has its own pass over the columns it needs. In one pass Spark would
    repeat every line for each of them, and sort the lines because a greatest name is asked for.
    """
    lines = _customer_lines(t)

    def of_distinct(column: str, value: Column) -> DataFrame:
        return lines.select("party_id", column).distinct().groupBy("party_id").agg(value)

    totals = lines.groupBy("party_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast(BIG_AMOUNT).alias("units"),
        F.sum("line_total").cast(BIG_AMOUNT).alias("spend"),
        F.min("doc_date").alias("first_date"),
        F.max("doc_date").alias("last_date"),
    )
    return (totals.join(of_distinct("party_name", F.max("party_name").alias("party_name")), "party_id")
            .join(of_distinct("ticket_no", F.count("ticket_no").alias("tickets")), "party_id")
            .join(of_distinct("store_id", F.count("store_id").alias("stores")), "party_id")
            .select("party_id", "party_name", "tickets", "lines", "units", "spend", "stores", "first_date", "last_date"))


def customer_rfm_segments(t: RetailTables, as_of: dt.date = RFM_AS_OF, bands: int = RFM_BANDS) -> DataFrame:
    """Recency, frequency and spend of every customer scored in ``bands`` bands.

    A score counts the customers that do worse (longer since the last visit,
    fewer tickets, lower spend); equal values share a score. Ranks are exact
    and computed without a single-partition window: the three measures are
    stacked and ranked in one distributed pass.
    """
    base = _customer_lines(t).groupBy("party_id").agg(
        F.datediff(F.lit(as_of), F.max("doc_date")).alias("recency_days"),
        F.countDistinct("ticket_no").alias("frequency"),
        F.sum(F.coalesce(F.col("line_total"), F.lit(0))).cast(BIG_AMOUNT).alias("monetary"),
    )
    spark = t.receipt_lines.sparkSession
    path = new_run_dir(spark, "rfm-base")
    base.write.parquet(path)
    base = spark.read.parquet(path)
    # Larger is better for every stacked value, so recency enters negated.
    measures = {"r": -F.col("recency_days"), "f": F.col("frequency"), "m": F.col("monetary")}
    stacked = base.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("measure"), v.cast(BIG_AMOUNT).alias("value")) for k, v in measures.items()
    ])).alias("_m")).select("_m.*")
    ranks = count_smaller_within(stacked, "measure", "value")
    score = (F.floor(F.col("smaller") * bands / F.col("total")) + 1).cast("int")
    scored = base
    for k, v in measures.items():
        band = ranks.where(F.col("measure") == k).select(F.col("value").alias(f"_{k}"), score.alias(f"{k}_score"))
        scored = scored.join(band, v.cast(BIG_AMOUNT) == F.col(f"_{k}"), "left")
    return scored.select(
        "party_id", F.col("recency_days").cast("int").alias("recency_days"), "frequency", "monetary",
        "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("segment"),
    )


def repeat_customer_rate(t: RetailTables) -> DataFrame:
    """Share of customers with two or more receipts in the same store and month."""
    visits = (
        _customer_lines(t).where(F.col("store_id").isNotNull())
        .groupBy("store_id", M.month_start().alias("month"), "party_id")
        .agg(F.countDistinct("ticket_no").alias("tickets"))
    )
    out = visits.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("tickets") >= 2, F.lit(1))).alias("repeat_customers"),
    )
    return out.withColumn("rate", F.col("repeat_customers").cast("double") / F.col("customers").cast("double"))


def _job(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(RetailTables.load(spark, root))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


customer_purchase_summary_job = _job(customer_purchase_summary)
customer_rfm_segments_job = _job(customer_rfm_segments)
repeat_customer_rate_job = _job(repeat_customer_rate)

_CUSTOMER_LINES_SQL = """SELECT * FROM receipt_lines WHERE doc_type = 'FFO' AND line_type <> 'COM'
  AND line_type <> 'TOT' AND party_kind = 'CLI' AND cancelled_flag <> 'X' AND party_id IS NOT NULL"""

# Reference SQL (DuckDB) of the customer views, used by the tests.
CUSTOMER_PURCHASE_SUMMARY_SQL = f"""
SELECT party_id, max(party_name) AS party_name, count(DISTINCT ticket_no) AS tickets, count(*) AS lines,
       CAST(sum(quantity) AS DECIMAL(38,4)) AS units, CAST(sum(line_total) AS DECIMAL(38,4)) AS spend,
       count(DISTINCT store_id) AS stores, min(doc_date) AS first_date, max(doc_date) AS last_date
FROM ({_CUSTOMER_LINES_SQL}) c GROUP BY party_id
"""

CUSTOMER_RFM_SEGMENTS_SQL = f"""
WITH b AS (
  SELECT party_id, CAST(DATE '2019-01-31' - max(doc_date) AS INTEGER) AS recency_days,
         count(DISTINCT ticket_no) AS frequency,
         CAST(sum(coalesce(line_total, 0)) AS DECIMAL(38,4)) AS monetary
  FROM ({_CUSTOMER_LINES_SQL}) c GROUP BY party_id),
n AS (SELECT count(*) AS n FROM b),
s AS (
  SELECT b.*,
    CAST(1 + floor(5.0 * (SELECT count(*) FROM b x WHERE x.recency_days > b.recency_days) / n.n) AS INTEGER) AS r_score,
    CAST(1 + floor(5.0 * (SELECT count(*) FROM b x WHERE x.frequency < b.frequency) / n.n) AS INTEGER) AS f_score,
    CAST(1 + floor(5.0 * (SELECT count(*) FROM b x WHERE x.monetary < b.monetary) / n.n) AS INTEGER) AS m_score
  FROM b, n)
SELECT party_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment
FROM s
"""

REPEAT_CUSTOMER_RATE_SQL = f"""
WITH v AS (
  SELECT store_id, CAST(date_trunc('month', doc_date) AS DATE) AS month, party_id,
         count(DISTINCT ticket_no) AS tickets
  FROM ({_CUSTOMER_LINES_SQL}) c WHERE store_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT store_id, month, count(*) AS customers, count(CASE WHEN tickets >= 2 THEN 1 END) AS repeat_customers,
       CAST(count(CASE WHEN tickets >= 2 THEN 1 END) AS DOUBLE) / count(*) AS rate
FROM v GROUP BY store_id, month
"""


SEGMENTS = 5


def customer_features(t: RetailTables) -> DataFrame:
    """Per customer: spend, visits, basket value and size, range of families,
    discount and return shares, and how spread out the visits are."""
    lines = _customer_lines(t)
    families = (t.article_families.select("article_id", "family_code"))
    lines = lines.join(families, "article_id", "left")
    per_ticket = lines.groupBy("party_id", "ticket_no").agg(
        F.sum("line_total").alias("_value"), F.count(F.lit(1)).alias("_lines"),
        F.min("doc_date").alias("_day"))
    visits = per_ticket.groupBy("party_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg(F.col("_value").cast("double")).alias("avg_basket_value"),
        F.avg("_lines").alias("avg_basket_lines"),
        F.countDistinct("_day").alias("active_days"),
        (F.datediff(F.max("_day"), F.min("_day")) + 1).alias("span_days"),
    )
    mix = lines.groupBy("party_id").agg(
        F.sum(F.col("line_total")).cast("double").alias("spend"),
        F.countDistinct("family_code").alias("families"),
        F.avg(F.when(F.col("discount") > 0, 1.0).otherwise(0.0)).alias("discount_share"),
        F.avg(F.when(F.col("quantity") < 0, 1.0).otherwise(0.0)).alias("return_share"),
    )
    return visits.join(mix, "party_id").na.fill(0.0)


def customer_segments(t: RetailTables, k: int = SEGMENTS, seed: int = 1) -> DataFrame:
    """Cluster customers into ``k`` segments with k-means on scaled features
    (Spark ML, trained and applied on the cluster)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    features = customer_features(t)
    spark = t.receipt_lines.sparkSession
    path = new_run_dir(spark, "customer-features")
    features.write.parquet(path)
    features = spark.read.parquet(path)
    columns = ["spend", "visits", "avg_basket_value", "avg_basket_lines", "active_days", "span_days",
               "families", "discount_share", "return_share"]
    # On a log scale a few very large accounts don't take a segment of their own.
    scaled = [F.signum(c) * F.log1p(F.abs(c)) for c in columns]
    features = features.select("*", *[x.alias(f"_log_{c}") for c, x in zip(columns, scaled, strict=True)])
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_log_{c}" for c in columns], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed),
    ]).fit(features)
    return model.transform(features).select("party_id", F.col("segment").cast("int").alias("segment"), *columns)


customer_segments_job = _job(customer_segments)
