"""Alerts for positions whose stock the arriving sales have used up.

Spark keeps a running total for every watched position in the query's state, so a
restart goes on from its checkpoint. Lines that arrived at the same moment count
together, even if they come in different micro-batches: until a later line arrives, an
alert for that moment can still change, and its rows in the alert table are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.predicates import flag_clear, valid_sales_line
from vitrine.functions.times import instant_as_wall_clock, wall_clock_as_instant
from vitrine.operators.tables import table_exists
from vitrine.session import new_run_dir
from vitrine.sources.tables import RetailTables
from vitrine.streaming.source import receipt_stream, run_available

_UNIT = 10_000  # quantities have four decimals; totals are kept in whole numbers of them


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per position and moment of a batch, so that a busy position sends little."""
    for batch in batches:
        keys = ["depot_id", "article_id", "stock", "at"]
        yield from pa.Table.from_batches([batch]).group_by(keys).aggregate([("units", "sum")]).rename_columns(
            [*keys, "units"]).to_batches()


def _follow(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Add new sales to a position's total and tell if that changes its alert.

    The state is what was sold before the latest moment, that moment, what was sold in it,
    and whether the position's alert is final.
    """
    before, latest, within, final = state.get if state.exists else (0, -(1 << 62), 0, False)
    new = [(frame["at"].to_numpy(), frame["units"].to_numpy(), frame["stock"].iat[0]) for frame in frames]
    if final:
        return
    stock = int(new[0][2])
    alerted = state.exists and before + within >= stock
    if state.exists:
        new.append(([latest], [within], stock))
    # A line that comes later than it should counts for the latest moment.
    at = np.maximum(np.concatenate([moments for moments, _, _ in new]), latest)
    order = np.argsort(at)
    at, sold = at[order], before + np.cumsum(np.concatenate([units for _, units, _ in new])[order])
    ends = np.flatnonzero(np.append(at[1:] != at[:-1], True))  # the last line of each moment
    at, sold = at[ends], sold[ends]
    reached = np.flatnonzero(sold >= stock)
    before = int(sold[-2]) if len(sold) > 1 else before
    state.update((before, int(at[-1]), int(sold[-1]) - before, bool(len(reached) and reached[0] < len(sold) - 1)))
    if len(reached) or alerted:
        moment, total = (int(at[reached[0]]), int(sold[reached[0]])) if len(reached) else (None, None)
        yield pd.DataFrame({"depot_id": [key[0]], "article_id": [key[1]], "stock": [stock],
                            "at": pd.array([moment], "Int64"), "sold": pd.array([total], "Int64")})


def streaming_stockout_alerts(spark: SparkSession, stream: DataFrame, stock_records: DataFrame, out: str) -> DataFrame:
    """The first moment at which the sales of an article reached a depot's opening stock.

    Opening stock is what the open stock records hold when the job first runs on ``out``;
    only positions with some are watched. Returns reduce what was sold but do not withdraw
    an alert. ``stream`` must bring lines in the order of ``loaded_at``; the alerts are the
    same for any split into micro-batches.
    """
    opening, alerts = f"{out}/opening", f"{out}/alerts"
    if not table_exists(spark, opening):
        (stock_records.where(flag_clear("closed_flag") & F.col("depot_id").isNotNull() & F.col("article_id").isNotNull())
         .groupBy("depot_id", "article_id").agg((F.sum("on_hand") * _UNIT).cast("long").alias("stock"))
         .where("stock > 0").write.parquet(opening))
    sales = stream.where(valid_sales_line() & (F.col("quantity") != 0) & F.col("loaded_at").isNotNull()).select(
        F.col("store_id").alias("depot_id"), "article_id", F.unix_micros(wall_clock_as_instant("loaded_at")).alias("at"),
        (F.col("quantity") * _UNIT).cast("long").alias("units"))
    watched = sales.join(spark.read.parquet(opening), ["depot_id", "article_id"]).select("depot_id", "article_id", "stock", "at", "units")
    changes = watched.mapInArrow(_summed, watched.schema).groupBy("depot_id", "article_id").applyInPandasWithState(
        _follow, "depot_id string, article_id string, stock long, at long, sold long",
        "before long, latest long, within long, final boolean", "update", "NoTimeout")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{alerts}/batch={batch_id}")  # a replay writes the same rows again

    run_available(changes.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", f"{out}/_checkpoint"))
    amount = lambda c: (F.col(c).cast("decimal(38,4)") / _UNIT).cast("decimal(38,4)")
    return (spark.read.schema("depot_id string, article_id string, stock long, at long, sold long, batch long").parquet(alerts)
            .groupBy("depot_id", "article_id").agg(F.max_by(F.struct("stock", "at", "sold"), "batch").alias("last"))
            .select("depot_id", "article_id", "last.*").where("at is not null")
            .select("depot_id", "article_id", amount("stock").alias("stock"),
                    instant_as_wall_clock(F.timestamp_micros("at")).alias("sold_out_at"), amount("sold").alias("sold")))


def streaming_stockout_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    # A stream source takes a pattern where it would refuse the path of a single file.
    return streaming_stockout_alerts(spark, receipt_stream(spark, f"{root}/receipt_lines.parque[t]"),
                                     RetailTables.load(spark, root).stock_records, new_run_dir(spark, "stockout-alerts"))


# Reference SQL (DuckDB): the first running total that reaches the stock.
STREAMING_STOCKOUT_ALERTS_SQL = """
WITH o AS (SELECT depot_id, article_id, sum(on_hand) AS stock FROM stock_records WHERE closed_flag <> 'X' GROUP BY 1, 2 HAVING sum(on_hand) > 0),
s AS (SELECT store_id AS depot_id, article_id, loaded_at, sum(quantity) AS q FROM receipt_lines
      WHERE doc_type = 'FFO' AND line_type <> 'COM' AND line_type <> 'TOT' AND party_kind = 'CLI' AND cancelled_flag <> 'X' GROUP BY 1, 2, 3),
r AS (SELECT o.*, loaded_at, sum(q) OVER (PARTITION BY o.depot_id, o.article_id ORDER BY loaded_at) AS sold
      FROM o JOIN s ON o.depot_id = s.depot_id AND o.article_id = s.article_id)
SELECT depot_id, article_id, CAST(stock AS DECIMAL(38,4)) AS stock, loaded_at AS sold_out_at, CAST(sold AS DECIMAL(38,4)) AS sold
FROM r WHERE sold >= stock QUALIFY row_number() OVER (PARTITION BY depot_id, article_id ORDER BY loaded_at) = 1
"""
