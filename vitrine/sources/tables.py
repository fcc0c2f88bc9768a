"""Typed access to the retail tables stored as Parquet.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Reads use the explicit schemas of :mod:`vitrine.schemas`, so a file with an
unexpected type fails early instead of silently changing a result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitrine import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one retail table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RetailTables:
    """The seven inputs of the reporting jobs, as lazy DataFrames."""

    receipt_lines: DataFrame
    stock_records: DataFrame
    articles: DataFrame
    article_families: DataFrame
    code_labels: DataFrame
    stores: DataFrame
    report_inbox: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "RetailTables":
        return cls(**{name: read_table(spark, root, name) for name in schemas.TABLES})

    def replace(self, **tables: DataFrame) -> "RetailTables":
        """A copy with some tables swapped, e.g. a stream batch for receipt_lines."""
        values = {name: getattr(self, name) for name in schemas.TABLES}
        values.update(tables)
        return RetailTables(**values)
