"""Loading delivered data into typed warehouse tables.

``ingest_receipt_lines`` keeps one copy of redelivered lines and quarantines
lines without a store; ``ingest_stock_records`` quarantines records without a
quantity; ``upsert_receipt_lines`` keeps the latest version of every ticket
line. All three take a load as a DataFrame and a target folder, so they run
the same for one big load or many small ones.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.tables import append_new_rows, partition_values, table_exists
from vitrine.schemas import RECEIPT_COLUMNS, RECEIPT_LINES, STOCK_RECORDS
from vitrine.session import new_run_dir
from vitrine.sources.tables import RetailTables

STOCK_COLUMNS = [f.name for f in STOCK_RECORDS.fields]
UPSERT_KEY = ("ticket_no", "line_no")
TICKETS_PER_RANGE = 1_000_000  # ticket numbers in one part of the current-lines table, the unit of rewrite


def ingest_receipt_lines(spark: SparkSession, load: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Add one load of receipt lines to the sales table at ``table`` (partitioned
    by doc_date), keeping one copy of rows equal in every column; rows without a
    store go to ``quarantine``. Returns the sales table."""
    load = load.select(*RECEIPT_COLUMNS)
    for rows, path in ((load.where(F.col("store_id").isNull()), quarantine),
                       (load.where(F.col("store_id").isNotNull()), table)):
        append_new_rows(spark, rows, path, "doc_date", RECEIPT_LINES)
    return spark.read.schema(RECEIPT_LINES).parquet(table).select(*RECEIPT_COLUMNS)


def ingest_stock_records(spark: SparkSession, records: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write stock records to ``table`` partitioned by depot_id, as they are,
    and records without a quantity to ``quarantine``. Returns the stock table."""
    records = records.select(*STOCK_COLUMNS)
    records.where(F.col("on_hand").isNull()).write.mode("overwrite").parquet(quarantine)
    (records.where(F.col("on_hand").isNotNull())
     .write.mode("overwrite").partitionBy("depot_id").parquet(table))
    return spark.read.schema(STOCK_RECORDS).parquet(table).select(*STOCK_COLUMNS)


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per (ticket_no, line_no): the latest loaded_at wins; among rows with
    the same latest loaded_at the greatest row wins, so the choice is repeatable."""
    others = [c for c in RECEIPT_COLUMNS if c not in (*UPSERT_KEY, "loaded_at")]
    best = rows.groupBy(*UPSERT_KEY).agg(F.max(F.struct("loaded_at", *others)).alias("_v"))
    return best.select(*UPSERT_KEY, "_v.*").select(*RECEIPT_COLUMNS)


def upsert_receipt_lines(spark: SparkSession, load: DataFrame, table: str,
                         tickets_per_range: int = TICKETS_PER_RANGE) -> DataFrame:
    """Merge one load into the current-lines table at ``table``, keyed by
    (ticket_no, line_no). The table is partitioned by ranges of ticket numbers.
    A range is only rewritten if it holds a key of the load; other ranges get the
    new lines added. Applying a load twice leaves the table unchanged. A table keeps
    the ``tickets_per_range`` it was first written with."""
    # Lines without a ticket number share the range below the first ticket.
    ticket_range = F.floor(F.coalesce("ticket_no", F.lit(-1)) / tickets_per_range).cast("int")
    # Several steps read the load. Kept on disk, it is taken from its source only once.
    load = load.select(*RECEIPT_COLUMNS).withColumn("_range", ticket_range).persist(StorageLevel.DISK_ONLY)

    def latest(rows: DataFrame) -> DataFrame:
        # Versions of a line meet in ranges of keys, so that each range of tickets gets few files.
        return latest_versions(rows.repartitionByRange(*UPSERT_KEY)).withColumn("_range", ticket_range)

    try:
        rewritten = []
        if table_exists(spark, table):
            current = spark.read.parquet(table)
            same = [current[c].eqNullSafe(load[c]) for c in ("_range", *UPSERT_KEY)]
            held = current.where(F.col("_range").isin(partition_values(load, "_range")))
            rewritten = partition_values(held.join(load.select("_range", *UPSERT_KEY), same, "left_semi"), "_range")
        if rewritten:
            staged = new_run_dir(spark, "upsert-stage")
            both = current.select(*load.columns).unionByName(load)
            latest(both.where(F.col("_range").isin(rewritten))).write.parquet(staged)
            (spark.read.parquet(staged).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("_range").parquet(table))
        latest(load.where(~F.col("_range").isin(rewritten))).write.mode("append").partitionBy("_range").parquet(table)
    finally:
        load.unpersist()
    return spark.read.parquet(table).select(*RECEIPT_COLUMNS)


def ingest_receipt_lines_job(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables.load(spark, root)
    run = new_run_dir(spark, "ingest-receipt-lines")
    return ingest_receipt_lines(spark, t.receipt_lines, f"{run}/receipt_lines", f"{run}/quarantine")


def ingest_stock_records_job(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables.load(spark, root)
    run = new_run_dir(spark, "ingest-stock-records")
    return ingest_stock_records(spark, t.stock_records, f"{run}/stock_records", f"{run}/quarantine")


def upsert_receipt_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply the delivered lines in daily loads by loaded_at, oldest first."""
    t = RetailTables.load(spark, root)
    run = new_run_dir(spark, "upsert-receipt-lines")
    days = sorted(d for d in partition_values(t.receipt_lines.select(F.to_date("loaded_at").alias("d")), "d"))
    result = None
    # Loads are applied week by week: a realistic delivery rhythm and few jobs.
    for i in range(0, len(days), 7):
        week = days[i:i + 7]
        load = t.receipt_lines.where(F.to_date("loaded_at").isin(week))
        result = upsert_receipt_lines(spark, load, f"{run}/current")
    return result


_ALL = ", ".join(RECEIPT_COLUMNS)

# Reference SQL (DuckDB) of the ingestion results, used by the tests.
INGEST_RECEIPT_LINES_SQL = f"SELECT DISTINCT {_ALL} FROM receipt_lines WHERE store_id IS NOT NULL"
INGEST_STOCK_RECORDS_SQL = "SELECT article_id, depot_id, on_hand, closed_flag, updated_at FROM stock_records WHERE on_hand IS NOT NULL"
