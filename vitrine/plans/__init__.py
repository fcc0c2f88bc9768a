"""Whole jobs. Each module holds DataFrame functions over RetailTables and a
``*_job(spark, root)`` entry point that reads the tables under ``root``."""
