"""Loads applied in pieces, twice, or all at once give the same tables."""

import os
import tempfile

from pyspark.sql import functions as F

from vitrine.plans import ingest
from vitrine.sources.tables import RetailTables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_split_and_repeated_loads(spark, sf0001):
    lines = RetailTables.load(spark, sf0001).receipt_lines
    once = ingest.upsert_receipt_lines(spark, lines, tempfile.mkdtemp(prefix="upsert-") + "/t")
    target = tempfile.mkdtemp(prefix="upsert-") + "/t"
    early = lines.where(F.col("loaded_at") < "2018-12-20")
    late = lines.where(F.col("loaded_at") >= "2018-12-20")
    ingest.upsert_receipt_lines(spark, early, target)
    ingest.upsert_receipt_lines(spark, late, target)
    split = ingest.upsert_receipt_lines(spark, early, target)
    assert _rows(once) == _rows(split)
    keys = split.groupBy("ticket_no", "line_no").count()
    assert keys.where("count > 1").count() == 0
    latest = lines.groupBy("ticket_no", "line_no").agg(F.max("loaded_at").alias("m"))
    assert split.join(latest, ["ticket_no", "line_no"]).where(F.col("loaded_at") != F.col("m")).count() == 0


def test_ingest_rerun_adds_nothing(spark, sf0001):
    lines = RetailTables.load(spark, sf0001).receipt_lines
    base = tempfile.mkdtemp(prefix="ingest-")
    first = _rows(ingest.ingest_receipt_lines(spark, lines, f"{base}/t", f"{base}/q"))
    again = _rows(ingest.ingest_receipt_lines(spark, lines, f"{base}/t", f"{base}/q"))
    assert first == again
    assert spark.read.parquet(f"{base}/q").where(F.col("store_id").isNotNull()).count() == 0


def test_small_upsert_rewrites_only_its_ticket_range(spark, sf0001):
    lines = RetailTables.load(spark, sf0001).receipt_lines
    target = tempfile.mkdtemp(prefix="upsert-") + "/t"

    def files():
        return {path: set(os.listdir(f"{target}/{path}")) for path in os.listdir(target) if path.startswith("_range=")}

    before = _rows(ingest.upsert_receipt_lines(spark, lines, target, tickets_per_range=100))
    old = files()
    assert len(old) > 5
    small = lines.where("ticket_no between 210 and 220")
    assert small.count() > 0
    after = _rows(ingest.upsert_receipt_lines(spark, small, target, tickets_per_range=100))
    new = files()
    assert after == before
    assert [path for path in new if new[path] != old.get(path)] == ["_range=2"]


def test_upsert_reads_each_load_once(spark, sf0001):
    lines = RetailTables.load(spark, sf0001).receipt_lines
    target = tempfile.mkdtemp(prefix="upsert-") + "/t"
    ingest.upsert_receipt_lines(spark, lines.where("ticket_no % 2 = 0"), target)
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        read.add(1)
        return True

    merged = ingest.upsert_receipt_lines(spark, lines.where(counted("ticket_no")), target)
    assert read.value == lines.count()
    assert merged.count() == lines.select("ticket_no", "line_no").distinct().count()


def test_upsert_keeps_lines_without_a_ticket_and_repeated_lines_once(spark, sf0001):
    lines = RetailTables.load(spark, sf0001).receipt_lines.limit(20).cache()
    no_ticket = lines.limit(1).withColumn("ticket_no", F.lit(None).cast("long"))
    load = lines.unionByName(lines).unionByName(no_ticket)
    target = tempfile.mkdtemp(prefix="upsert-") + "/t"
    once = _texts(ingest.upsert_receipt_lines(spark, load, target))
    assert len(once) == lines.select("ticket_no", "line_no").distinct().count() + 1
    assert _texts(ingest.upsert_receipt_lines(spark, load, target)) == once


def _texts(df):
    return sorted(map(str, df.collect()))
