"""Replenishment forecast of weekly units per store and article.

Per (store, article) the job takes units sold in the last ``window`` weeks
of seven days up to the last day with sales, and in the ``window`` weeks before those; weeks
without sales count as zero. The level is the recent weekly mean and the trend
the change between the two means per week. The trend is damped (Gardner and
McKenzie's damped trend): the forecast for week h ahead is
level + (phi + phi^2 + ... + phi^h) x trend, never below zero, so a recent
surge (a holiday peak) is not carried forward without end. Every figure is a conditional sum in one
aggregation by (store, article), so the job is a single shuffle on that key.
Open stock of the same depot and article is attached with the weeks it covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.predicates import open_stock, valid_sales_line
from vitrine.sources.tables import RetailTables

BIG_AMOUNT = "decimal(38,4)"
FORECAST_START = dt.date(2019, 2, 4)  # the Monday after the last business week
DAMPING = 0.5


def weekly_demand_forecast(t: RetailTables, start: dt.date = FORECAST_START, horizon: int = 4,
                           window: int = 4, damping: float = DAMPING) -> DataFrame:
    """Units forecast for the ``horizon`` weeks from ``start`` (a Monday)."""
    last_day = t.receipt_lines.where(F.col("doc_date") < F.lit(start)).agg(F.max("doc_date")).first()[0] or start
    # Weeks end on the last day with sales, so a week that has just begun counts no empty days.
    weeks_back = F.floor(F.datediff(F.lit(last_day), "doc_date") / 7) + 1
    lines = (t.receipt_lines.where(valid_sales_line() & F.col("store_id").isNotNull()
                                   & F.col("article_id").isNotNull() & (F.col("doc_date") < F.lit(start)))
             .withColumn("_back", weeks_back))
    recent = F.col("_back").between(1, window)
    earlier = F.col("_back").between(window + 1, 2 * window)
    history = lines.groupBy("store_id", "article_id").agg(
        F.coalesce(F.sum(F.when(recent, F.col("quantity"))), F.lit(0)).alias("_recent"),
        F.coalesce(F.sum(F.when(earlier, F.col("quantity"))), F.lit(0)).alias("_earlier"),
        F.max("doc_date").alias("last_sale"),
    )
    level = F.col("_recent").cast("double") / window
    trend = (F.col("_recent").cast("double") - F.col("_earlier").cast("double")) / (window * window)
    stock = (t.stock_records.where(open_stock())
             .groupBy(F.col("depot_id").alias("store_id"), "article_id")
             .agg(F.sum("on_hand").cast(BIG_AMOUNT).alias("stock_on_hand")))
    base = history.select("store_id", "article_id", "last_sale", level.alias("level"), trend.alias("trend"))
    base = base.join(stock, ["store_id", "article_id"], "left")
    ahead = base.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    # phi + phi^2 + ... + phi^h; with phi = 1 this is h (an undamped trend).
    steps = (F.col("horizon").cast("double") if damping == 1.0 else
             F.lit(damping) * (1 - F.pow(F.lit(damping), F.col("horizon"))) / (1 - damping))
    forecast = F.greatest(F.col("level") + steps * F.col("trend"), F.lit(0.0))
    return ahead.select(
        "store_id", "article_id",
        F.date_add(F.lit(start), (F.col("horizon") - 1) * 7).alias("week"),
        F.col("horizon").cast("int").alias("horizon"),
        forecast.alias("forecast_units"),
        "stock_on_hand",
        F.when(F.col("level") > 0, F.col("stock_on_hand").cast("double") / F.col("level")).alias("weeks_of_cover"),
        "last_sale",
    )


def weekly_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_demand_forecast(RetailTables.load(spark, root))
