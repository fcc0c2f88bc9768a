"""The last value before each row of a group, without hot groups.

A window over the group would send all its rows to one task. Here the rows are
range-partitioned on (group, order), so a big group is spread over many tasks. Each task
looks back among its own rows; a value from an earlier task is only missing where a group
goes on from one task to the next, which happens at most once per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import new_run_dir


def with_last_value(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], value: str, name: str,
                    partitions: int | None = None) -> DataFrame:
    """Add column ``name``: the last non-NULL ``value`` of the group up to and including each row.

    NULLs in ``group_cols`` form their own groups. Rows that are equal in ``order`` may
    come either way round.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*[F.col(c).asc_nulls_first() for c in group_cols], *order]
    path = new_run_dir(spark, "latest")
    (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
     .withColumns({"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}).write.parquet(path))
    ranged = spark.read.parquet(path)
    local = Window.partitionBy("_part", *group_cols).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_own", F.last(value, ignorenulls=True).over(local))
    ends = ranged.groupBy("_part", *group_cols).agg(F.max_by("_own", "_pos").alias("_end"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_before", F.last("_end", ignorenulls=True).over(earlier)).where(
        F.col("_before").isNotNull()).select(F.col("_part").alias("_next"), "_before", *[F.col(c).alias(f"_g_{c}") for c in group_cols])
    same = F.col("_part") == F.col("_next")
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    # At most one row for each task: a bounded table.
    return (ranged.join(F.broadcast(carried), same, "left").withColumn(name, F.coalesce("_own", "_before"))
            .drop("_part", "_pos", "_own", "_next", "_before", *[f"_g_{c}" for c in group_cols]))
