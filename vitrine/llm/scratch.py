"""Intermediate tables of one run, below the folder in ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import new_run_dir


class Scratch:
    """Writes tables that several later steps read, which also cuts the lineage.

    A lost executor costs only a new read. ``drop`` deletes a table that this
    object has written as soon as no step needs it; tables behind a returned
    DataFrame stay.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder, self.made = spark, new_run_dir(spark, label), []

    def keep(self, df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
        """Write ``df`` and read it back. A task holds ``rows_at_once`` rows in memory to write or
        read them; tables whose rows take megabytes need a low number."""
        path = f"{self.folder}/{name}-{len(self.made)}"
        self.made.append(path)
        writer = df.write
        if rows_at_once:
            writer = writer.option("parquet.block.row.count.limit", rows_at_once)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for path in [p for p in self.made if p.rpartition("/")[2].rpartition("-")[0] == name]:
            where = jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(conf).delete(where, True)
            self.made[self.made.index(path)] = ""
