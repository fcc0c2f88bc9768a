"""Exact ranks and running totals over a whole table without a single-partition window.

``count_smaller`` tells, for every distinct value of a column, how many rows
hold a strictly smaller value. Values are first reduced to a histogram; the
histogram is range-partitioned and written once (fixing its partitions),
each partition takes its local prefix sums, and a table with one row per
partition supplies the offsets. The sort is spread over the cluster and no
task ever holds more than its own value range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import new_run_dir


def count_smaller(df: DataFrame, value_col: str, partitions: int | None = None) -> DataFrame:
    """(value_col, smaller, rows): rows holding the value and rows strictly below it.

    NULL values are left out.
    """
    ranked = count_smaller_within(df.withColumn("_group", F.lit(0)), "_group", value_col, partitions)
    return ranked.select(value_col, "smaller", "rows")


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    values: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``running_<v>`` for each column ``v`` of ``values``: its sum over all
    rows up to and including each row, in the total order ``order``.

    The rows are range-partitioned on ``order`` and written once; each
    partition sums locally and a one-row-per-partition table of partition
    totals supplies the offsets, so no task sees more than its own range.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, "running")
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .withColumn("_part", F.spark_partition_id())
     .withColumn("_pos", F.monotonically_increasing_id())
     .write.parquet(path))
    ranged = spark.read.parquet(path)
    local = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    for v in values:
        ranged = ranged.withColumn(f"_local_{v}", F.sum(v).over(local))
    totals = ranged.groupBy("_part").agg(*[F.sum(v).alias(f"_total_{v}") for v in values])
    # One row per partition: a bounded table, broadcast to every task.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[
        F.coalesce(F.sum(f"_total_{v}").over(earlier), F.lit(0)).alias(f"_offset_{v}") for v in values])
    out = ranged.join(F.broadcast(offsets), "_part")
    for v in values:
        out = out.withColumn(f"running_{v}", F.col(f"_offset_{v}") + F.col(f"_local_{v}"))
    return out.drop("_part", "_pos", *[f"_local_{v}" for v in values], *[f"_offset_{v}" for v in values])


def count_smaller_within(df: DataFrame, group_col: str, value_col: str,
                         partitions: int | None = None) -> DataFrame:
    """(group_col, value_col, smaller, rows, total) for every distinct non-NULL
    value of each group: rows of the group strictly below the value, rows
    holding it, and all rows of the group.

    Meant for a few groups (several measures ranked in one pass): values of
    all groups share one histogram, one range partitioning and one write.
    ``group_col`` must not be NULL.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hist = (df.where(F.col(value_col).isNotNull()).groupBy(group_col, value_col)
            .agg(F.count(F.lit(1)).alias("rows")))
    path = new_run_dir(spark, "histogram")
    (hist.repartitionByRange(n, group_col, value_col).sortWithinPartitions(group_col, value_col)
     .withColumn("_part", F.spark_partition_id()).write.parquet(path))
    ranged = spark.read.parquet(path)
    local = Window.partitionBy("_part", group_col).orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_local", F.coalesce(F.sum("rows").over(local), F.lit(0)))
    # At most one row per partition and group: range partitions hold
    # contiguous (group, value) ranges.
    totals = ranged.groupBy("_part", group_col).agg(F.sum("rows").alias("_rows"))
    earlier = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", group_col,
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(group_col)).alias("total"),
    )
    return ranged.join(offsets, ["_part", group_col]).select(
        group_col, value_col, (F.col("_offset") + F.col("_local")).alias("smaller"), "rows", "total"
    )
