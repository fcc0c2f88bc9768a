"""Near-duplicate vectors by descent on a neighbour graph.

Equal vectors count as one. Every vector starts with neighbours from a few random
cuts of the space. Then neighbours of neighbours are compared, round by round, and
the nearest stay on the list. Whatever is compared and close enough is linked at
once, whether or not it stays on a list. A list full of members of its own group
would hide the groups beside it, so it is enlarged by the nearest vectors outside
the group. In the end the members of each group are compared block by block and
their links counted. Each round adds new random cuts and an audit that compares a
sample of vectors with all others; the descent goes on until both find next to
nothing new.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.scratch import Scratch
from vitrine.llm.vectors import dimension, rows, usable
from vitrine.operators.graph import connected_components

NEIGHBOURS = 6
_CUTS = 8
_BLOCK = 128
_GROUP = 48
_EDGES = "a long, b long, cos double, linked boolean"


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def _joined(near: np.ndarray) -> np.ndarray:
    """The first member of each row's group, where ``near`` tells which rows are linked."""
    group = np.arange(len(near))
    some = np.flatnonzero(near.any(axis=1))
    near = near[np.ix_(some, some)]
    while len(some):
        least = np.minimum(group[some], np.where(near, group[some][None, :], len(group)).min(axis=1))
        if (least == group[some]).all():
            break
        group[some] = least
    return group


def _compared(ids: np.ndarray, vectors: np.ndarray, k: int, threshold: float) -> tuple[np.ndarray, ...]:
    """Edges of a small set of vectors: from each to its ``k`` nearest, to the ``k`` nearest that
    are not linked with it, and links that join all whose cosine reaches the threshold."""
    cos = vectors @ vectors.T
    cos[ids[:, None] == ids[None, :]] = -2
    group = _joined(cos >= threshold)
    k = min(k, len(ids) - 1)
    a, b = [np.flatnonzero(group != np.arange(len(ids)))], []
    b.append(group[a[0]])
    grouped = np.flatnonzero(np.bincount(group, minlength=len(ids))[group] > 1)
    outside = np.where(group[grouped][:, None] == group[None, :], -2, cos[grouped])
    for of, near in ((np.arange(len(ids)), cos), (grouped, outside)) if k else ():
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        real = np.take_along_axis(near, best, axis=1) > -2
        a.append(np.repeat(of, k)[real.ravel()])
        b.append(best[real])
    linked = np.arange(sum(map(len, a))) < len(a[0])
    a, b = np.concatenate(a), np.concatenate(b)
    other = ids[a] != ids[b]
    return ids[a][other], ids[b][other], cos[a, b][other], linked[other]


def _edge_batch(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    none = [np.zeros(0, np.int64)] * 2 + [np.zeros(0), np.zeros(0, bool)]
    parts = [np.concatenate(x) for x in zip(*found, strict=True)] if found else none
    return pa.record_batch(dict(zip("a b cos linked".split(), parts, strict=True)))


def _cut_lists(vectors: DataFrame, size: int, threshold: float, seed: int) -> DataFrame:
    """Neighbours among the vectors next in order of the side they take at random planes."""
    bits = max(1, math.ceil(math.log2(max(2, vectors.count() / _BLOCK))))
    planes = vectors.sparkSession.sparkContext.broadcast(
        np.random.default_rng(seed).standard_normal((_CUTS, size, min(bits + 3, 40))))

    def place(batches):
        for batch in batches:
            data = rows(batch.column(1))
            for cut, normals in enumerate(planes.value):
                code = ((data @ normals) > 0) @ (1 << np.arange(normals.shape[1])[::-1])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(data), cut)), pa.array(code), *batch.columns],
                                                 names=["cut", "code", "id", "vector"])

    def compare(batches):
        for batch in batches:
            ids, data = batch.column(0).to_numpy(), _unit(rows(batch.column(1)))
            yield _edge_batch([_compared(ids[k:k + 2 * _BLOCK], data[k:k + 2 * _BLOCK], NEIGHBOURS, threshold)
                               for k in range(0, max(1, len(ids) - _BLOCK), _BLOCK)])

    placed = vectors.mapInArrow(place, "cut long, code long, id long, vector array<float>")
    order = ["cut", "code", F.xxhash64("id", F.lit(seed))]
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.select("id", "vector").mapInArrow(compare, _EDGES)


def _shortened(edges: DataFrame, parts: DataFrame) -> DataFrame:
    """The NEIGHBOURS nearest of each vector in its own group and as many outside it."""
    side = lambda k: parts.select(F.col("node").alias(k), F.col("component").alias(f"c{k}"))
    near = Window.partitionBy("a", "outside").orderBy(F.desc("cos"), "b")
    return (edges.join(side("a"), "a", "left").join(side("b"), "b", "left")
            .withColumn("outside", F.coalesce(F.col("ca") != F.col("cb"), F.lit(True)))
            .withColumn("_rank", F.row_number().over(near)).where(F.col("_rank") <= NEIGHBOURS).select("a", "b", "cos"))


def _descend(lists: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Compare the vectors that share a neighbour; one that very many share has several groups."""
    ends = lists.select(F.col("a").alias("w"), F.col("b").alias("id")).unionByName(
        lists.select(F.col("b").alias("w"), F.col("a").alias("id"))).distinct()
    groups = ends.groupBy("w").agg(F.ceil(F.count("*") / _GROUP).alias("groups"))
    met = (ends.join(groups, "w").withColumn("part", F.pmod(F.xxhash64("id", "w"), F.col("groups"))).join(vectors, "id")
           .groupBy("w", "part").agg(F.collect_list("id").alias("ids"), F.flatten(F.collect_list("vector")).alias("data")))

    def compare(batches):
        for batch in batches:
            found = []
            for ids, data in zip(batch.column(0), batch.column(1), strict=True):
                ids = ids.values.to_numpy()
                found.append(_compared(ids, _unit(data.values.to_numpy().astype(np.float64).reshape(len(ids), -1)), 3, threshold))
            yield _edge_batch(found)

    return met.select("ids", "data").mapInArrow(compare, _EDGES)


def _links_in_groups(grouped: DataFrame, threshold: float, block: int = 512) -> DataFrame:
    """(id, near) for vectors (id, copies, vector, component): how many rows of the component,
    its own included, are within the threshold. Members are dealt to blocks, and blocks meet in pairs."""
    sizes = grouped.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = grouped.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Every member goes to the pairs of its block with each block, once to be counted for and once to be counted.
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    left = pairs.select("component", F.col("own").alias("x"), F.col("other").alias("y"), F.lit(0).alias("side"), "id", "copies", "vector")
    right = pairs.select("component", F.col("other").alias("x"), F.col("own").alias("y"), F.lit(1).alias("side"), "id", "copies", "vector")
    met = left.unionByName(right).groupBy("component", "x", "y").agg(
        F.collect_list("side").alias("sides"), F.collect_list("id").alias("ids"), F.collect_list("copies").alias("copies"),
        F.flatten(F.collect_list("vector")).alias("data"))

    def count(batches):
        for batch in batches:
            out_ids, out = [], []
            for sides, ids, copies, data in zip(*batch.columns, strict=True):
                sides, ids, copies = (x.values.to_numpy() for x in (sides, ids, copies))
                data = _unit(data.values.to_numpy().astype(np.float64).reshape(len(ids), -1))
                near = data[sides == 0] @ data[sides == 1].T >= threshold
                near |= ids[sides == 0][:, None] == ids[sides == 1][None, :]
                out_ids.append(ids[sides == 0])
                out.append(near @ copies[sides == 1])
            yield pa.record_batch({"id": np.concatenate(out_ids), "n": np.concatenate(out).astype(np.int64)})

    return met.select("sides", "ids", "copies", "data").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("near"))


def _audited(vectors: DataFrame, parts: DataFrame, threshold: float, sample: int, seed: int) -> DataFrame:
    """(a, own, b, n): how many links each of about ``sample`` vectors ``a`` of group ``own`` has
    with the members of group ``b``, found by comparing it with all vectors."""
    placed = vectors.join(parts, vectors["id"] == parts["node"], "left").select("id", "vector", F.coalesce("component", "id").alias("part"))
    share = min(1.0, sample / max(1, vectors.count()))
    chosen = placed.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30))).toPandas()
    data = _unit(np.stack(chosen["vector"]).astype(np.float64)) if len(chosen) else None
    known = vectors.sparkSession.sparkContext.broadcast((chosen["id"].to_numpy(np.int64), chosen["part"].to_numpy(np.int64), data))

    def compare(batches):
        ids, own, data = known.value
        for batch in batches if len(ids) else ():
            other, part = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            row, at = np.nonzero(_unit(rows(batch.column(1))) @ data.T >= threshold)
            row, at = row[other[row] != ids[at]], at[other[row] != ids[at]]
            groups, number = np.unique(part, return_inverse=True)
            met, n = np.unique(at * len(groups) + number[row], return_counts=True)
            at, group = np.divmod(met, max(1, len(groups)))
            yield pa.record_batch({"a": ids[at], "own": own[at], "b": groups[group], "n": n.astype(np.int64)})

    return placed.mapInArrow(compare, "a long, own long, b long, n long")


def _recall(audit: DataFrame) -> float:
    """Share of the audited links whose ends are in one group. A vector with many links
    weighs less by their number, so that every group counts the same."""
    each = audit.groupBy("a").agg(F.sum("n").alias("all"), F.sum(F.when(F.col("own") == F.col("b"), F.col("n")).otherwise(0)).alias("found"))
    weight = 1 / (F.col("all") + 1)
    return each.agg(F.sum(weight * F.col("found") / F.col("all")) / F.sum(weight)).first()[0] or float(each.isEmpty())


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.99,
                           sample: int = 1000, key: str = "vec_id", column: str = "embedding", seed: int = 5) -> DataFrame:
    """(key, n_links, component_id) for every row of ``vectors``.

    Vectors link when their cosine is at least ``threshold``; component_id is
    the smallest key reachable by links. The descent ends when an audit of about
    ``sample`` vectors finds the share ``recall`` of their links, and a round with new
    random cuts has joined fewer than the remaining share of the groups. Vectors that
    are null, zero or hold null or non-finite components link with nothing. Keys must
    be unique; a null key gives a null component.
    """
    scratch = Scratch(vectors.sparkSession, "neighbour-graph")
    usable_rows = vectors.where(F.col(key).isNotNull() & usable(column)).select(
        F.col(key).cast("long").alias("id"), F.col(column).cast("array<float>").alias("vector"))
    prints = scratch.keep(usable_rows.select("id", F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")), "prints")
    copies = scratch.keep(prints.groupBy("h1", "h2").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "copies")
    good = scratch.keep(usable_rows.join(copies.select(F.col("rep").alias("id"), "copies"), "id"), "vectors")
    size, single = dimension(good, "vector"), good.select("id", "vector")
    lists = parts = None
    joined = 0
    for turn in itertools.count():
        found = _cut_lists(single, size, threshold, seed + turn)
        if turn:
            found = found.unionByName(_descend(lists, single, threshold)).unionByName(lists.withColumn("linked", F.lit(False)))
        found = scratch.keep(found.groupBy("a", "b").agg(F.max("cos").alias("cos"), F.max("linked").alias("linked")), "found")
        links = found.where("linked").select("a", "b")
        if turn:
            links = links.unionByName(parts.toDF("a", "b")).unionByName(audit.where("own != b").select("a", "b"))
        parts = scratch.keep(connected_components(links, "a", "b"), "parts")
        lists = scratch.keep(_shortened(found, parts), "lists")
        scratch.drop("found")
        audit = scratch.keep(_audited(single, parts, threshold, sample, seed + turn), "audit")
        before, (joined, groups) = joined, parts.agg(*[F.coalesce(F.count_if(x), F.lit(0)) for x in (
            F.col("node") != F.col("component"), F.col("node") == F.col("component"))]).first()
        if _recall(audit) >= recall and joined - before <= (1 - recall) * groups:
            break
    near = _links_in_groups(good.join(parts.withColumnRenamed("node", "id"), "id"), threshold)
    known = copies.join(parts, copies["rep"] == parts["node"], "left").join(near, F.col("rep") == near["id"], "left").select(
        "h1", "h2", (F.coalesce("near", "copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component"))
    found = prints.join(known, ["h1", "h2"]).select("id", "n_links", "component")
    return vectors.select(key).join(found, F.col(key) == F.col("id"), "left").select(
        key, F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component", key).alias("component_id"))


def embedding_copies_job(spark, root: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.95 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
