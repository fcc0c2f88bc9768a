"""Mixing the sources of a corpus to target weights.

Each source gets a number of words by weight, at most a few times what it has.
The mix is a sequence of slots, one block of words each. Multiples of the golden
ratio, taken modulo one, fall into the sources' shares of the unit interval, so
after any number of slots every source is within a few slots of its share. The
slots of a source take its blocks in turn; the blocks are equal runs of words
over its documents in shuffled order.

All of it is joins, counts and running sums by (source, group), so a source
with most of the rows is spread over as many groups as it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.scratch import Scratch
from vitrine.operators.ranking import running_totals

WORD = r"[^\x20\x09-\x0D]+"
_STEP, _UNIT = 2654435769, 1 << 32  # the golden ratio as a share of 2**32
_CELLS = 1 << 12
_GROUP = 1024


def source_targets(sizes: DataFrame, weights: Sequence[int], repeats: int) -> DataFrame:
    """(source, place, source_size, docs, target) per source of ``sizes`` (source, size).

    Sources in code point order, null last, take the weights in turn. They share
    the sum of all sizes by weight; none gets more than ``repeats`` times its
    size, and what it can't take is shared again among the others.
    """
    scratch = Scratch(sizes.sparkSession, "sources")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    ranked = running_totals(totals.withColumn("one", F.lit(1)), [F.col("source").asc_nulls_last()], ["one"])
    turn = ((F.col("running_one") - 1) % len(weights) + 1).cast("int")
    table = scratch.keep(ranked.select(
        "source", F.col("running_one").alias("place"), "source_size", "docs",
        F.element_at(F.array(*map(F.lit, weights)), turn).cast("double").alias("weight")), "sources")
    most = F.col("source_size") * repeats
    everything = table.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None
    while everything:  # the sources at their limit only grow in number
        capped = most <= F.col("weight") * level
        filled, open_ = table.agg(F.sum(F.when(capped, most).otherwise(0)), F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))).first()
        if filled == full or not open_:
            break
        full, level = filled, (everything - filled) / open_
    return table.select("source", "place", "source_size", "docs", F.least(most, F.col("weight") * level).cast("double").alias("target"))


def _running(df: DataFrame, by: Sequence[str], group: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same ``by``, from sums per ``group``."""
    sums = df.groupBy(*by, group).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*by).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*by, group, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*by, group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_inner", F.coalesce(F.sum(value).over(inner), F.lit(0))).join(offsets, [*by, group])
            .withColumn(name, F.col("_offset") + F.col("_inner")).drop("_offset", "_inner"))


def schedule(targets: DataFrame, block: int = 4096) -> DataFrame:
    """(slot, place, block_no, length): which block of which source each slot of the mix
    takes, and how many of its words; the last slot of a source ends at its target.

    Blocks have ``block`` words, or fewer where a source has under 256 of them.
    """
    spark = targets.sparkSession
    width = F.greatest(F.lit(1), F.least(F.lit(block), F.expr("source_size div 256")))
    used = targets.where("target >= 1").withColumn("width", width).withColumn("share", F.col("target") / F.col("width"))
    whole = used.agg(F.sum("share"), F.count("*")).first()
    slots = int((whole[0] or 0) * 17 / 16) + 8 * whole[1]  # enough for the source with the worst luck
    parts = running_totals(used, [F.col("place")], ["share"]).withColumn(
        "till", (F.col("running_share") / F.lit(whole[0] or 1.0) * _UNIT).cast("long"))
    parts = parts.withColumn("since", ((F.col("running_share") - F.col("share")) / F.lit(whole[0] or 1.0) * _UNIT).cast("long"))
    cell = _UNIT // _CELLS
    parts = parts.withColumn("cell", F.explode(F.sequence(F.expr(f"since div {cell}"), F.expr(f"till div {cell}"))))
    points = (spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", F.pmod(F.col("slot") % _UNIT * _STEP, F.lit(_UNIT)))
              .withColumn("cell", F.expr(f"point div {cell}")))
    placed = (points.join(parts, "cell").where("point >= since and point < till")
              .select("slot", "place", "source_size", "width", "target", F.lit(1).alias("one"), F.expr(f"slot div {1 << 16}").alias("stretch")))
    ranked = _running(placed, ["place"], "stretch", ["slot"], "one", "rank")
    blocks = F.expr("(source_size + width - 1) div width")
    ranked = ranked.withColumn("block_no", F.col("rank") % blocks).withColumn("start", F.col("block_no") * F.col("width"))
    before = F.expr("rank div ((source_size + width - 1) div width)") * F.col("source_size") + F.col("start")
    length = F.least(F.col("width"), F.col("source_size") - F.col("start"), F.floor("target") - before)
    return ranked.select("slot", "place", "width", "block_no", length.alias("length")).where("length > 0")


def mix_sources(documents: DataFrame, weights: Sequence[int] = (1, 2, 3), repeats: int = 3,
                block: int = 4096, seed: int = 17) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``documents``.

    ``size`` counts the words of the text (null: 0), ``taken`` the words that the
    mix takes from the document, repeats counted; never more than ``repeats``
    times its size. The same rows and seed give the same mix. Documents without
    words, or with a null doc_id, are taken 0 times; doc_id must be unique.
    Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "mix")
    sizes = scratch.keep(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = scratch.keep(source_targets(sizes, weights, repeats), "targets")
    slots = schedule(targets, block)
    known = sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    hashed = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 32))
    order = known.where("size > 0 and doc_id is not null").select(
        "doc_id", "place", "size", hashed.alias("key"), F.expr(f"docs div {_GROUP} + 1").alias("groups"))
    order = order.withColumn("part", F.expr(f"key * groups div {1 << 32}"))
    placed = _running(order, ["place"], "part", ["key", "doc_id"], "size", "begin")
    widths = slots.select("place", "width").distinct()
    pieces = (placed.join(widths, "place").withColumn("end", F.col("begin") + F.col("size"))
              .withColumn("block_no", F.explode(F.sequence(F.expr("begin div width"), F.expr("(end - 1) div width"))))
              .select("doc_id", "place", "block_no",
                      F.greatest(F.col("begin") - F.col("block_no") * F.col("width"), F.lit(0)).alias("since"),
                      F.least(F.col("end") - F.col("block_no") * F.col("width"), "width").alias("till")))
    taken = (pieces.join(slots.drop("slot", "width"), ["place", "block_no"]).where("length > since")
             .groupBy("doc_id").agg(F.sum(F.least("till", "length") - F.col("since")).alias("taken")))
    return known.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """``documents`` as often as the mix takes them, with all their columns.

    A document that the mix cuts counts as taken once more if at least half of
    it was. Options are those of ``mix_sources``.
    """
    times = mix_sources(documents, **options).where("taken > 0").select(
        F.col("doc_id").alias("_doc"), F.round(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    return (documents.join(times, documents["doc_id"] == F.col("_doc")).where("_times > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*documents.columns))


def source_mix_job(spark, root: str) -> DataFrame:
    """How many words of every document a mix of all sources by weights 1, 2, 3 takes."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
