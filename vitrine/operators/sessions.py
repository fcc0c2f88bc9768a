"""Split ordered events into sessions at idle gaps, without hot groups.

A window partitioned by the group would send every event of one group to a
single task; when one till's day holds a large share of all tickets, that
task is the whole job. Here the events are range-partitioned on (group,
time) instead, so a big group is spread over many tasks. Each task finds
the gaps among its own rows; a small table with one row per task and group
tells whether the first row of a task continues the session of the task
before it, and how many sessions earlier tasks already opened.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import new_run_dir


def number_sessions(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    tie_col: str,
    gap: dt.timedelta,
    name: str = "session_no",
    partitions: int | None = None,
) -> DataFrame:
    """Add column ``name``: the session of each row within its group, from 1.

    Rows are ordered by ``time_col`` then ``tie_col`` (both non-NULL); a new
    session starts at a group's first row and at every row whose time exceeds
    the time of the row before it by more than ``gap``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in (*group_cols, time_col, tie_col)]
    path = new_run_dir(spark, "sessions")
    (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    ranged = spark.read.parquet(path)

    # Within one task and group: which rows open a session after a gap.
    local = Window.partitionBy("_part", *group_cols).orderBy("_pos")
    prev = F.lag(time_col).over(local)
    ranged = ranged.withColumn(
        "_step", F.when(prev.isNotNull() & ((F.col(time_col) - prev) > F.lit(gap)), 1).otherwise(0)
    ).withColumn("_local", F.sum("_step").over(local.rowsBetween(Window.unboundedPreceding, 0)))

    # One row per task and group: does its first row open a session, and how
    # many sessions were opened by the earlier tasks of the group.
    parts = ranged.groupBy("_part", *group_cols).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"), F.sum("_step").alias("_steps")
    )
    order = Window.partitionBy(*group_cols).orderBy("_part")
    before = F.lag("_last").over(order)
    parts = parts.withColumn(
        "_opens", F.when(before.isNull() | ((F.col("_first") - before) > F.lit(gap)), 1).otherwise(0)
    )
    parts = parts.withColumn(
        "_offset",
        F.coalesce(F.sum(F.col("_opens") + F.col("_steps")).over(
            order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", *[F.col(c).alias(f"_g_{c}") for c in group_cols], "_opens", "_offset")

    cond = ranged["_part"].eqNullSafe(parts["_part"])
    for c in group_cols:
        cond = cond & ranged[c].eqNullSafe(parts[f"_g_{c}"])
    joined = ranged.join(parts, cond, "inner")
    return joined.withColumn(
        name, (F.col("_offset") + F.col("_opens") + F.col("_local")).cast("int")
    ).drop("_part", "_pos", "_step", "_local", "_opens", "_offset", *[f"_g_{c}" for c in group_cols])
