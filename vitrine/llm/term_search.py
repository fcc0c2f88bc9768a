"""Ranked lexical search over a tree of documents.

For one item, every document is the list of the item's terms that it holds, rarest
first. Documents with the same beginning share a path of a tree. A subtree knows the
greatest term frequencies and the least length among its documents, which bounds every
score inside. The search goes depth first, into the side that holds the rarer term
first, and leaves out subtrees that can't reach the best documents found so far.

The trees are kept flat: documents are sorted by which terms they hold, so a node is a
range of them. Each task searches its own documents; the best of all tasks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.scratch import Scratch
from vitrine.llm.textbytes import Chunk, chunks, prefix_hashes, span_hashes

#: Letters, digits and everything beyond ASCII, with A-Z in lower case; the rest parts terms.
_TERM_BYTES = np.array([b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                        for b in range(256)], np.uint8)
#: Items are searched in blocks with about this many bytes of text, each in its own pass.
ITEM_BYTES = 16 << 20
_ROWS = 8192
_CELLS = 1 << 24
_LEAF = 64


def _terms(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, and bounds: text i has terms ``bounds[i]:bounds[i+1]``."""
    plain = Chunk(_TERM_BYTES[chunk.data], chunk.offsets, chunk.first)
    starts, ends, bounds = plain.words()
    return span_hashes(prefix_hashes(plain.data), starts, ends), bounds


@dataclass
class _Items:
    """Ids of some items, the hashes of all their terms in order, and each item's places in these."""

    ids: list
    vocabulary: np.ndarray
    places: list[np.ndarray]


def _item_blocks(items: DataFrame) -> Iterator[_Items]:
    items = items.where("item_id is not null and text is not null").select("item_id", "text")
    number = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    for k in range(number):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(number)) == k).groupBy("item_id").agg(
            F.concat_ws(" ", F.collect_list("text")).alias("text")).toPandas()
        if len(rows):
            (chunk,) = chunks(pa.array(rows["text"], pa.string()), limit=1 << 40)
            terms, bounds = _terms(chunk)
            vocabulary, place = np.unique(terms, return_inverse=True)
            yield _Items(rows["item_id"].tolist(), vocabulary,
                         [np.unique(place[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])


def _vectors(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, size, terms, tf): the number of all terms of each text, the places of its
    terms in ``vocabulary`` and how often each occurs."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        known = shared.value
        likely = np.zeros(1 << 20, bool)
        likely[known >> np.uint64(44)] = True
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                terms, bounds = _terms(chunk)
                at = np.flatnonzero(likely[terms >> np.uint64(44)])
                place = np.minimum(np.searchsorted(known, terms[at]), len(known) - 1)
                hit = known[place] == terms[at]
                text = np.searchsorted(bounds, at[hit], "right") - 1
                pairs, tf = np.unique(text * len(known) + place[hit], return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(len(chunk) + 1) * len(known)).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(chunk.first, len(chunk)), "size": pa.array(np.diff(bounds).astype(np.int64)),
                    "terms": pa.ListArray.from_arrays(cuts, (pairs % len(known)).astype(np.int32)),
                    "tf": pa.ListArray.from_arrays(cuts, tf.astype(np.int32))})

    return documents.select("doc_id", "text").mapInArrow(run, T.StructType([
        documents.schema["doc_id"], *T.StructType.fromDDL("size long, terms array<int>, tf array<int>").fields]))


class _Tree:
    """Some documents as a tree of one item's terms: ``tf`` has a row for each term, rarest
    first, and a column for each document; ``length`` is the documents' m."""

    def __init__(self, tf: np.ndarray, length: np.ndarray, weight: np.ndarray):
        self.depth = min(len(tf), 63)
        keys = np.zeros(tf.shape[1], np.int64)
        for row in tf[:self.depth]:
            keys = keys << 1 | (row > 0)
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.tf, self.length, self.weight = keys[self.order], tf[:, self.order], length[self.order], weight[:, None]
        # A subtree without the rarest terms starts at the first document, so running extremes give its bound.
        self.most, self.least = np.maximum.accumulate(self.tf, axis=1), np.minimum.accumulate(self.length)

    def scores(self, tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        return (self.weight * (1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 8 * length))).sum(axis=0)

    def bound(self, a: int, b: int) -> int:
        if a:
            most, least = self.tf[:, a:b].max(axis=1), self.length[a:b].min()
        else:
            most, least = self.most[:, b - 1], self.least[b - 1]
        return int(self.scores(most[:, None], np.array([least]))[0])

    def search(self, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (score, id) among ``best`` and these documents, equal scores by id."""
        stack = [(0, len(self.keys), 0)]
        while stack:
            a, b, depth = stack.pop()
            most = self.bound(a, b)
            if most == 0 or (len(best[0]) == k and most < best[0][-1]):
                continue
            cut = a
            while b - a > _LEAF and depth < self.depth and cut in (a, b):
                depth += 1
                place = self.depth - depth
                cut = a + int(np.searchsorted(self.keys[a:b], (self.keys[a] >> place | 1) << place))
            if a < cut < b:
                stack += [(a, cut, depth), (cut, b, depth)]
                continue
            score = np.concatenate([best[0], self.scores(self.tf[:, a:b], self.length[a:b])])
            found = np.concatenate([best[1], ids[self.order[a:b]]])
            first = np.lexsort((found, -score))[:k]
            first = first[score[first] > 0]
            best = score[first], found[first]
        return best


def _found(vectors: DataFrame, items: _Items, weights: np.ndarray, documents: int, terms: int, k: int) -> DataFrame:
    """The best documents of each task for each item."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches):
        items, weights = shared.value
        own = [places[np.argsort(-weights[places], kind="stable")] for places in items.places]
        rows = max(1, min(_ROWS, _CELLS // max([1, *map(len, own)])))
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(own)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                n = part.num_rows
                length = 100 - 90 + 90 * part.column(1).to_numpy() * documents // max(1, terms)
                of = np.repeat(np.arange(n), pa.compute.list_value_length(part.column(2)).to_numpy())
                place, tf = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()
                order = np.argsort(place, kind="stable")
                cuts = np.searchsorted(place[order], np.arange(len(items.vocabulary) + 1))
                of, tf, ids = of[order], tf[order], part.column(0).to_numpy()
                for i, places in enumerate(own):
                    held = places[cuts[places] < cuts[places + 1]]
                    if len(held):
                        table = np.zeros((len(held), n), np.int32)
                        for row, p in zip(table, held, strict=True):
                            row[of[cuts[p]:cuts[p + 1]]] = tf[cuts[p]:cuts[p + 1]]
                        best[i] = _Tree(table, length, weights[held]).search(ids, best[i], k)
        size = [len(score) for score, _ in best]
        yield pa.record_batch({
            "item": pa.array(np.repeat(np.arange(len(best)), size).astype(np.int32)),
            "doc_id": pa.array(np.concatenate([none, *(ids for _, ids in best)])),
            "score": pa.array(np.concatenate([none, *(score for score, _ in best)]))})

    return vectors.mapInArrow(run, "item int, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item the ``k`` documents with the highest
    score above 0, equal scores by ascending doc_id.

    Both tables have a ``text``. Terms are runs of letters, digits and characters beyond
    ASCII, with only A-Z in lower case; each counts once per item. A term in df of the N
    documents with terms weighs w = floor(1000 * ln((2N + 2) / (2df + 1))) and adds
    w * (10^9 * tf div (1000 * tf + 8m)) to a score, where m is 10 for an empty document
    and 100 for one of average length. All but the logarithm is whole numbers.

    Null and empty texts have no terms. Items that share an item_id are one item, and
    documents that share a doc_id are ranked one by one. A document without doc_id counts
    in N, df and the average but is not returned; doc_id must be a whole number.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "term-search")
    schema = T.StructType([items.schema["item_id"], *T.StructType.fromDDL("rank int, doc_id long, score long").fields])
    out = spark.createDataFrame([], schema)
    for block in _item_blocks(items):
        if not len(block.vocabulary):
            continue
        vectors = scratch.keep(_vectors(documents, block.vocabulary), "vectors")
        with_terms, terms = vectors.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
        held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
        df = np.zeros(len(block.vocabulary), np.int64)
        df[held["term"]] = held["count"]
        weights = np.floor(1000 * np.log((2 * with_terms + 2) / (2 * df + 1))).astype(np.int64)
        found = scratch.keep(_found(vectors.where("doc_id is not null"), block, weights, with_terms, terms, k), "found")
        scratch.drop("vectors")
        names = spark.createDataFrame(list(enumerate(block.ids)), T.StructType([T.StructField("item", T.IntegerType()), items.schema["item_id"]]))
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        out = out.unionByName(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                              .join(names, "item").select(*schema.names))
    return out


def benchmark_matches_job(spark, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
