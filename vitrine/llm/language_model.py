"""Scoring texts with a hierarchical Pitman-Yor language model.

Every word has a restaurant whose customers are the words that followed it; all
restaurants share one parent, the restaurant of single words, whose own parent
gives every word the same chance. Each customer sits at a table with its word or opens a new one, and each new table
sends one customer to the parent. Sweep by sweep, the customers of each word in a restaurant
are seated anew, given the tables that the last sweep left in the restaurant and its
parent; predictions use the average over the sweeps after the first.

The corpus is packed into blocks of some megabytes. A block lists its distinct
words and word pairs once, asks for their counts in all training texts, and
scores its own texts with the answer. So the vocabulary is never in one place,
and what moves between tasks is a fraction of the tokens. A pair that only one
block has, once, gets no answer: that block knows all about it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.scratch import Scratch
from vitrine.llm.textbytes import chunks, mix, prefix_hashes, span_hashes

END = np.uint64(0x5151_7E0F_7E27_0001)  # the token after the last word
DISCOUNT, STRENGTH = 0.8, 1.0
SWEEPS = 4
_TEXT = 4 << 20
_AT_ONCE = 4  # blocks that a task holds to write or read them
_PACKED = "block long, ids array<long>, train array<boolean>, bounds array<int>, tokens array<int>, words array<long>"


def _pack(documents: DataFrame, training: Column) -> DataFrame:
    """Blocks of texts: their tokens as places in a sorted list of distinct word hashes."""
    def pack(batches):
        held, size, number = [], 0, TaskContext.get().partitionId() << 32

        def block(name: int):
            words = np.unique(np.concatenate([h[3] for h in held]))
            tokens = np.concatenate([np.searchsorted(words, h[3])[h[2]] for h in held]).astype(np.int32)
            length = np.concatenate([h[1] for h in held])
            ids = pa.concat_arrays([h[0] for h in held])
            lists = [ids, pa.concat_arrays([h[4] for h in held]), pa.array(np.cumsum([0, *length]), pa.int32()),
                     pa.array(tokens), pa.array(words.view(np.int64))]
            return pa.record_batch([pa.array([name], pa.int64()), *(
                pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)],
                names=[c.split()[0] for c in _PACKED.split(", ")])

        for batch in batches:
            for chunk in chunks(batch.column(2)):
                data = chunk.lowered()
                starts, ends, bounds = chunk.words()
                hashes = np.insert(span_hashes(prefix_hashes(data), starts, ends), bounds[1:], END)
                words, word = np.unique(hashes, return_inverse=True)
                rows = slice(chunk.first, chunk.first + len(chunk))
                held.append((batch.column(0)[rows], np.diff(bounds) + 1, word, words, batch.column(1)[rows]))
                size += len(data)
                if size >= _TEXT:
                    yield block(number)
                    held, size, number = [], 0, number + 1
        if held:
            yield block(number)

    return documents.select("doc_id", F.coalesce(training, F.lit(True)).alias("t"), "text").mapInArrow(pack, _PACKED)


class _Block:
    """One packed block: its tokens, and the pairs of neighbours in a text."""

    def __init__(self, row: dict):
        self.id = row["block"].as_py()
        get = lambda name: row[name].values.to_numpy(zero_copy_only=False)
        self.ids, self.train, self.bounds = row["ids"].values, get("train"), get("bounds")
        self.tokens, self.words = get("tokens"), get("words")
        self.number = np.diff(self.bounds)
        self.trained = np.repeat(self.train, self.number)
        inner = np.ones(len(self.tokens), bool)
        inner[self.bounds[:-1]] = False
        self.after = np.flatnonzero(inner)
        self.context = self.tokens[self.after - 1]
        pairs = self.context.astype(np.int64) * len(self.words) + self.tokens[self.after]
        self.pairs, self.pair = np.unique(pairs, return_inverse=True)
        self.own = np.bincount(self.pair[self.trained[self.after]], minlength=len(self.pairs))

    def keys(self):
        """(context, word, trained) of distinct words (context 0), contexts (word 0) and pairs."""
        n = len(self.words)
        count = lambda of, where, size: np.bincount(of[where], minlength=size)
        own = self.trained[self.after]
        contexts, at = np.unique(self.context, return_inverse=True)
        none = np.zeros(n, np.int64)
        return (np.concatenate([none, self.words[contexts], self.words[self.pairs // n]]),
                np.concatenate([self.words, none[:len(contexts)], self.words[self.pairs % n]]),
                np.concatenate([count(self.tokens, self.trained, n), count(at, own, len(contexts)), self.own]))


def _rows(batches):
    for batch in batches:
        for k in range(len(batch)):
            yield {name: batch.column(name)[k] for name in batch.schema.names}


def _seated(customers: np.ndarray, parent: np.ndarray, others: np.ndarray, rnd) -> np.ndarray:
    """Seat the customers of many dishes anew and return their tables.

    A customer opens a table in proportion to (strength + discount * tables of the
    restaurant) * parent, or joins one in proportion to the customers there less
    the discount. ``others`` are the restaurant's tables with other dishes.
    Customers arrive in groups of up to an eighth of those seated.
    """
    tables = np.minimum(customers, 1)
    done = tables.copy()
    while (left := customers - done).any():
        group = np.minimum(left, np.maximum(1, done // 8))
        weight = (STRENGTH + DISCOUNT * (others + tables)) * parent
        tables = tables + rnd.binomial(group, weight / (weight + done - DISCOUNT * tables))
        done = done + group
    return tables


def _sweep(state: DataFrame, turn: int) -> DataFrame:
    """Seat the rows (context, word, c, tables, total, parent, opened) anew; ``total`` adds up
    the tables of all sweeps but the first."""
    def seat(batches):
        for batch in batches:
            c, tables, total, parent, opened = (batch.column(k).to_numpy() for k in ("c", "tables", "total", "parent", "opened"))
            rnd = np.random.default_rng([turn, *np.abs(batch.column("word").to_numpy()[:4]).tolist()])
            tables = _seated(c, parent, np.maximum(opened - tables, 0), rnd)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tables), pa.array(total + tables * (turn > 0))],
                                             names=["context", "word", "c", "tables", "total"])

    return state.select("context", "word", "c", "tables", "total", "parent", "opened").mapInArrow(
        seat, "context long, word long, c long, tables long, total long")


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``documents``.

    The model learns from the rows where ``training`` holds. Tokens are the words
    of the text, A-Z in lower case, and one end. ``score`` is the model's log10
    probability of the text; ``base_score`` that of single words with 0.5 added
    to their counts; ``n_known`` counts tokens seen in training. An empty or null
    text is its end alone. Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "language-model")
    blocks = scratch.keep(_pack(documents, training), "blocks", _AT_ONCE)

    def keys(batches):
        for row in _rows(batches):
            block = _Block(row)
            context, word, n = block.keys()
            yield pa.record_batch({"block": np.full(len(n), block.id), "context": context, "word": word, "n": n.astype(np.int64)})

    asked = blocks.mapInArrow(keys, "block long, context long, word long, n long")
    key = Window.partitionBy("context", "word")
    known = scratch.keep(asked.withColumns({"c": F.sum("n").over(key), "first": F.col("block") == F.min("block").over(key)})
                         .where("c > 1 or c = 1 and (n = 0 or context = 0 or word = 0)").drop("n"), "known")
    counts = known.where("first").select("context", "word", "c")
    single = counts.where("context = 0")
    tokens, types = single.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    once = F.lit(1).cast("long")
    contexts = counts.where("context != 0 and word = 0")
    # A pair seen once always has one table, so only the others are seated.
    seated = counts.where("context != 0 and word != 0 and c > 1").withColumns({"tables": once, "total": F.lit(0).cast("long")})
    root = single.withColumns({"tables": once, "total": F.lit(0).cast("long")})
    tables = types

    def fewer(tables: Column, by: str) -> DataFrame:
        return seated.groupBy(by).agg(F.sum(F.col("c") - tables).alias("less"))

    def left(rows: DataFrame, tables: Column, by: str) -> DataFrame:
        """Add ``n``: the customers of ``rows`` without those who joined a table that was open."""
        return rows.join(fewer(tables, by), by, "left").withColumn("n", F.col("c") - F.coalesce("less", F.lit(0)))

    def shared(tables_below: Column, turn: int) -> tuple[DataFrame, int, float]:
        """The parent restaurant: who sits there are first words and one customer for each table below."""
        guests = left(root.select("context", "word", "c", "tables"), tables_below, "word").select(
            "context", "word", F.greatest(F.lit(1), F.round("n")).cast("long").alias("c"), "tables", F.lit(0).cast("long").alias("total"),
            F.lit(1 / (types + 1)).alias("parent"), F.lit(tables).cast("long").alias("opened"))
        new = scratch.keep(_sweep(guests, turn), f"root{turn}")
        return new, *new.agg(F.coalesce(F.sum("c"), F.lit(0)), F.coalesce(F.sum("tables"), F.lit(0))).first()

    mean = F.col("total") / (SWEEPS - 1)
    for turn in range(SWEEPS):
        parent, guests, tables = shared(F.col("tables"), turn)
        chance = (F.col("c") - DISCOUNT * F.col("tables") + (STRENGTH + DISCOUNT * tables) / (types + 1)) / (STRENGTH + guests)
        root = single.join(parent.select("word", "tables"), "word")
        seated = scratch.keep(_sweep(seated.join(parent.select("word", chance.alias("parent")), "word").join(
            left(contexts, F.col("tables"), "context").select("context", F.col("n").alias("opened")), "context"), turn), f"seated{turn}")
        for name in (f"root{turn - 1}", f"seated{turn - 1}"):
            scratch.drop(name)
    parent, guests, tables = shared(mean, SWEEPS)
    seen = single.join(parent.select("word", (F.col("c") - DISCOUNT * F.col("tables")).alias("x")), "word")
    answers = (seen.select("context", "word", "x")
               .unionByName(left(contexts, mean, "context").select("context", "word", F.col("n").cast("double").alias("x")))
               .unionByName(seated.select("context", "word", (F.col("c") - DISCOUNT * mean).alias("x"))))
    once_seen = F.expr("c = 1 and context != 0 and word != 0")
    told = known.where(~once_seen).join(answers, ["context", "word"]).select("block", "context", "word", "c", "x").unionByName(
        known.where(once_seen).select("block", "context", "word", "c", F.lit(1 - DISCOUNT).alias("x")))

    def score(packed: pa.Table, told: pa.Table) -> pa.Table:
        block = _Block(next(_rows(packed.to_batches())))
        context, word, c, x = (told[k].to_numpy() for k in ("context", "word", "c", "x"))
        known, key = mix(context.view(np.uint64)) + word.view(np.uint64), None
        order = np.argsort(known)
        known = known[order]

        def look(contexts, words, values):
            key = mix(contexts.view(np.uint64)) + words.view(np.uint64)
            at = np.minimum(np.searchsorted(known, key), max(len(known) - 1, 0))
            return np.where(known[at] == key, values[order][at], 0) if len(known) else np.zeros(len(key))

        n, none = len(block.words), np.zeros(len(block.words), np.int64)
        count = look(none, block.words, c)
        base = np.log10((count + 0.5) / (tokens + 0.5 * (types + 1)))
        single = (look(none, block.words, x) + (STRENGTH + DISCOUNT * tables) / (types + 1)) / (STRENGTH + guests)
        chance = single[block.tokens]
        of, words = block.words[block.pairs // n], block.words[block.pairs % n]
        customers, opened = look(of, 0 * of, c), look(of, 0 * of, x)
        own = look(of, words, x)
        own = np.where(own > 0, own, (1 - DISCOUNT) * block.own)
        mixed = (own + (STRENGTH + DISCOUNT * opened) * single[block.pairs % n]) / (STRENGTH + customers)
        chance[block.after] = mixed[block.pair]
        sums = lambda values: np.add.reduceat(values, block.bounds[:-1])
        return pa.table({
            "doc_id": block.ids, "n_tokens": block.number.astype(np.int64), "n_known": sums((count > 0)[block.tokens].astype(np.int64)),
            "base_score": sums(base[block.tokens]), "score": sums(np.log10(chance))})

    return (blocks.groupBy("block").cogroup(told.groupBy("block"))
            .applyInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(int(tokens)).cast("long")))


def text_scores_job(spark, root: str) -> DataFrame:
    """Score of every document by a model that has not seen a fifth of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
