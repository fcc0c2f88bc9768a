"""Near-duplicate documents by a Jaccard join on word n-grams.

Every document is the set of its distinct word n-grams. Two sets can only
reach the threshold if they share an n-gram among the first few of a common
order, so documents meet on those prefixes alone. The order puts frequent
n-grams last, which keeps the groups that meet small. Prefixes are a little
longer than they must be, so matching sets share not one n-gram in them but a
fiftieth of their size. Pairs then pass the length and positional filters
and a bound from how many n-grams of each set fall in each of 16 hash ranges, and
are verified once on the full sets.

Copies cost nothing extra: equal sets are one class from the start, and a
group that meets on an n-gram first links its members to two hubs. Only pairs
that are still in different components after that are looked at one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.scratch import Scratch
from vitrine.llm.textbytes import Chunk, chunks, mix, prefix_hashes, span_hashes
from vitrine.operators.graph import connected_components

#: N-grams are ordered by the count of their hash range. The table of counts has
#: this many ranges, 4 bytes each, at every size of the corpus.
BUCKETS = 1 << 22
PARTS = 1 << 10
_BINS = 16
_SHARED = 50
_PARTS_AT_ONCE = 32
_TEXT = 1 << 18  # bytes of text that a task looks at together


def document_ngrams(chunk: Chunk, n: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, sorted; a text with fewer words is one n-gram."""
    data = chunk.lowered()
    starts, ends, bounds = chunk.words()
    words = span_hashes(prefix_hashes(data), starts, ends)
    rolled = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        rolled = mix(rolled + words[k:len(rolled) + k])
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= n:
            yield np.unique(rolled[a:b - n + 1])
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for word in words[a:b]:
                whole = mix(whole + word)
            yield whole + np.uint64(b - a)
        else:
            yield words[:0]


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def _pieces(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch({"part": pa.array(list(rows), pa.int32()),
                            "counts": pa.array([c.tobytes() for c in rows.values()], pa.binary())})


def _task_counts(texts: Iterator[pa.Array], n: int) -> Iterator[pa.RecordBatch]:
    """How many n-grams of ``texts`` fall in each hash range, in PARTS rows.

    They are handed over some at a time, so that no second table stands beside the counts.
    """
    counts = np.zeros(BUCKETS, np.int64)
    for column in texts:
        for chunk in chunks(column, _TEXT):
            found, times = np.unique(np.concatenate([_bucket(g) for g in document_ngrams(chunk, n)]), return_counts=True)
            counts[found] += times
    parts = counts.reshape(PARTS, -1)
    for first in range(0, PARTS, _PARTS_AT_ONCE):
        yield _pieces(dict(enumerate(parts[first:first + _PARTS_AT_ONCE], first)))


def _gram_counts(documents: DataFrame, n: int) -> np.ndarray:
    """How many n-grams of all documents fall in each of the BUCKETS hash ranges.

    The counts only decide an order; the join is exact for any order that all
    documents share. Each task sends its counts in PARTS pieces, so the table
    is added up in pieces as well.
    """
    def count(batches):
        yield from _task_counts((batch.column(0) for batch in batches), n)

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield _pieces(sums)

    schema = "part int, counts binary"
    rows = documents.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toPandas()
    table = np.zeros((PARTS, BUCKETS // PARTS), np.uint32)
    for part, counts in zip(rows["part"], rows["counts"], strict=True):
        table[part] = np.minimum(np.frombuffer(counts, np.int64), np.iinfo(np.uint32).max)
    return table.ravel()


def _profiles(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, h1, h2, bins, prefix): the set's size, a 128-bit
    fingerprint, how many n-grams fall in each hash range, and its first n-grams."""
    spark = documents.sparkSession
    table = spark.sparkContext.broadcast(_gram_counts(documents, n))

    def profile(batches):
        counts = table.value
        for batch in batches:
            ids = batch.column(0)
            for chunk in chunks(batch.column(1), _TEXT):
                sizes, h1, h2, bins, prefixes = [], [], [], [], []
                for own in document_ngrams(chunk, n):
                    size = len(own)
                    sizes.append(size)
                    h1.append(int(own.sum(dtype=np.uint64)))
                    h2.append(int(mix(own ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64)))
                    bins.append(np.bincount(own >> np.uint64(60), minlength=_BINS).astype(np.int32))
                    # The least overlap with a set of any size that can match is percent of this one.
                    length = size - -(-size * percent // 100) + max(1, size // _SHARED) if size else 0
                    rare_first = np.argsort(counts[_bucket(own)], kind="stable")
                    prefixes.append(own[rare_first[:length]].view(np.int64))
                k = len(sizes)
                bounds = np.zeros(k + 1, np.int32)
                np.cumsum([len(p) for p in prefixes], out=bounds[1:])
                yield pa.record_batch({
                    "doc_id": ids.slice(chunk.first, k),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "h1": np.array(h1, np.uint64).view(np.int64), "h2": np.array(h2, np.uint64).view(np.int64),
                    "bins": pa.ListArray.from_arrays(np.arange(k + 1, dtype=np.int32) * _BINS, np.concatenate(bins)),
                    "prefix": pa.ListArray.from_arrays(bounds, np.concatenate(prefixes)),
                })

    return documents.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, n_shingles long, h1 long, h2 long, bins array<int>, prefix array<long>")


def _least_overlap(percent: int):
    """|x & y| >= t / (1 + t) * (|x| + |y|) in whole numbers."""
    return lambda overlap: overlap * (100 + percent) >= (F.col("na") + F.col("nb")) * percent


def _filtered(meetings: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that pass the filters.

    A row of ``meetings`` is an n-gram that two sets share: ``a`` and ``b``,
    their sizes ``na`` and ``nb``, and its places ``pa`` and ``pb`` in the prefixes.
    """
    enough = _least_overlap(percent)
    shared = F.greatest(F.lit(1), F.floor(F.least("na", "nb") / _SHARED))
    room = F.least(F.col("na") - F.col("pa"), F.col("nb") - F.col("pb"))
    # Before the k-th common n-gram, all but k - 1 belong to one set alone. Only the
    # first few common ones are asked for, so later ones need not meet this bound.
    pairs = (meetings.where((F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent) & enough(room + shared - 1))
             .groupBy("a", "b", "na", "nb").agg(F.count("*").alias("common"), F.min("pa").alias("pa"), F.min("pb").alias("pb"))
             .where((F.col("common") >= shared) & enough(room)).select("a", "b", "na", "nb"))
    side = lambda x: classes.select(F.col("rep").alias(x), F.col("bins").alias(f"b{x}"))
    inside = F.aggregate(F.zip_with("ba", "bb", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(enough(inside)).select("a", "b", "na", "nb")


def _verified(scratch: Scratch, pairs: DataFrame, documents: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold; only their texts are read again."""
    def grams(batches):
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                own = list(document_ngrams(chunk, n))
                bounds = np.zeros(len(own) + 1, np.int32)
                np.cumsum([len(g) for g in own], out=bounds[1:])
                yield pa.record_batch({"rep": batch.column(0).slice(chunk.first, len(own)),
                                       "grams": pa.ListArray.from_arrays(bounds, np.concatenate(own).view(np.int64))})

    # As a table of known size, a short list of ids spares the texts a shuffle.
    wanted = scratch.keep(pairs.select(F.explode(F.array("a", "b")).alias("rep")).distinct(), "wanted")
    texts = documents.select(F.col("doc_id").alias("rep"), "text").join(wanted, "rep", "left_semi")
    sets = scratch.keep(texts.mapInArrow(grams, "rep long, grams array<long>"), "sets")
    left = sets.select(F.col("rep").alias("a"), F.col("grams").alias("ga"))
    right = sets.select(F.col("rep").alias("b"), F.col("grams").alias("gb"))
    same = F.size(F.array_intersect("ga", "gb"))
    return pairs.join(left, "a").join(right, "b").where(_least_overlap(percent)(same)).select("a", "b")


def near_duplicate_classes(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    Documents link when the Jaccard similarity of their distinct word n-grams
    is at least ``percent`` hundredths; component_id is the smallest doc_id
    reachable by links. A-Z count as lower case. A text with fewer than ``n``
    words is one n-gram; an empty or null text has none and links with nothing.
    Rows with a null doc_id keep a null component and take no part; doc_id must
    be unique otherwise. Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "ngram-join")
    profiles = scratch.keep(_profiles(documents, n, percent), "profiles")
    usable = profiles.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    copies = usable.groupBy("h1", "h2", "n_shingles").agg(F.min("doc_id").alias("rep"))
    keys = ["h1", "h2", "n_shingles"]
    classes = scratch.keep(usable.join(copies, keys).where("doc_id = rep").select("rep", "n_shingles", "bins", "prefix"), "classes")
    postings = classes.select("rep", F.col("n_shingles").alias("size"), F.posexplode("prefix").alias("pos", "gram")).repartition("gram")
    member = F.struct("rep", "size", "pos")
    hubs = postings.groupBy("gram").agg(F.min(member).alias("low"), F.max(member).alias("high")).where("low.rep < high.rep")
    met = scratch.keep(postings.join(hubs, "gram"), "met")

    def meeting(rows: DataFrame, x, y) -> DataFrame:
        return rows.select(*[v[c].alias(f"{name}{k}" if name else k) for k, v in (("a", x), ("b", y))
                             for c, name in (("rep", ""), ("size", "n"), ("pos", "p"))])

    to_hub = lambda hub, rows: meeting(rows, F.least(member, F.col(hub)), F.greatest(member, F.col(hub)))
    starred = to_hub("low", met.where("rep != low.rep")).unionByName(to_hub("high", met.where("rep != low.rep and rep != high.rep")))
    tried = scratch.keep(_filtered(starred, classes, percent), "tried")
    links = scratch.keep(_verified(scratch, tried, documents, n, percent), "links")
    parts = scratch.keep(connected_components(links, "a", "b"), "parts")

    # What the hubs have not joined: members of one group in different components.
    # A document with a match shares at least this many n-grams with others.
    shared = F.greatest(F.lit(1), F.floor(F.col("size") / _SHARED))
    wanted = met.groupBy("rep", "size").count().where(F.col("count") >= shared).select("rep")
    placed = met.select("gram", "rep", "size", "pos").join(wanted, "rep", "left_semi").join(
        parts.withColumnRenamed("node", "rep"), "rep", "left").withColumn("part", F.coalesce("component", "rep")).drop("component")
    mixed = placed.groupBy("gram").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p < q").select("gram")
    open_ = scratch.keep(placed.join(mixed, "gram", "left_semi"), "open")
    x, y = (open_.select("gram", F.col("rep").alias(k), F.col("size").alias(f"n{k}"), F.col("pos").alias(f"p{k}"),
                         F.col("part").alias(f"part_{k}")) for k in "ab")
    across = x.join(y, "gram").where("a < b and part_a != part_b")
    rest = scratch.keep(_filtered(across, classes, percent), "rest").join(tried, ["a", "b"], "left_anti")
    more = scratch.keep(_verified(scratch, rest, documents, n, percent), "more")
    joined = links.unionByName(more)
    final = scratch.keep(connected_components(joined, "a", "b"), "final")
    for name in ("met", "wanted", "sets", "tried", "open", "rest", "parts", "links", "more"):
        scratch.drop(name)

    names = copies.join(final, copies.rep == final.node, "left").select(
        "h1", "h2", "n_shingles", F.coalesce("component", "rep").alias("class"))
    return profiles.join(names, keys, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("class")))
        .otherwise(F.col("doc_id")).alias("component_id"))


def near_copies_job(spark, root: str) -> DataFrame:
    """Near-duplicate classes of all documents: three-word shingles, similarity 0.9."""
    return near_duplicate_classes(spark.read.parquet(f"{root}/documents.parquet"), n=3, percent=90)
