"""Parallel partitioned reads from a relational database.

The sales line table of a store database is read with Spark's JDBC source in
``num_partitions`` range reads over a numeric partition column, with the
date range and store list sent to the database as WHERE clauses. Credentials
come from Spark configuration (``spark.vitrine.jdbc.user`` and
``spark.vitrine.jdbc.password``) or the caller, never from code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.schemas import RECEIPT_COLUMNS, RECEIPT_LINES

USER_KEY = "spark.vitrine.jdbc.user"
PASSWORD_KEY = "spark.vitrine.jdbc.password"


def credentials(spark: SparkSession) -> dict[str, str]:
    props = {}
    user = spark.conf.get(USER_KEY, None)
    password = spark.conf.get(PASSWORD_KEY, None)
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    return props


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              **options: str) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range reads over
    ``partition_column``; every row is read exactly once (the first and last
    ranges are open-ended)."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .options(**credentials(spark))
        .options(**options)
        .load()
    )


def load_receipt_lines_jdbc(spark: SparkSession, url: str, table: str = "receipt_lines",
                            partition_column: str = "ticket_no", lower_bound: int = 0,
                            upper_bound: int = 1_000_000, num_partitions: int = 16,
                            date_from: dt.date | None = None, date_to: dt.date | None = None,
                            stores: Sequence[str] | None = None, **options: str) -> DataFrame:
    """Copy receipt lines from the store database with typed columns.

    The date range and store list become filters on the JDBC relation, which
    Spark sends to the database in each range query's WHERE clause.
    """
    df = scan_jdbc(spark, url, table, partition_column, lower_bound, upper_bound, num_partitions, **options)
    if date_from is not None:
        df = df.where(F.col("doc_date") >= F.lit(date_from))
    if date_to is not None:
        df = df.where(F.col("doc_date") <= F.lit(date_to))
    if stores is not None:
        df = df.where(F.col("store_id").isin(list(stores)))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RECEIPT_LINES.fields]).select(
        *RECEIPT_COLUMNS)
