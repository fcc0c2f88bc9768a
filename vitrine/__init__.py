"""vitrine: retail sales and stock reporting on Apache Spark.

Till receipt lines, stock records and product master data go in; daily sales
extracts, stock snapshots, nested XML reports for trading partners, data
quality checks and sales analytics come out. Every job is a lazy DataFrame
plan: Catalyst pushes filters and column pruning into the Parquet scans and
the work is spread over the cluster by key.
"""

__version__ = "0.1.0"
