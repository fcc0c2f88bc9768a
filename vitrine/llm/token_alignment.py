"""Aligning the tokens that two tokenizers make of the same texts.

Both token sequences cut the same bytes. Where a token of each ends at the same
byte, they can be cut into groups. These places are found by a galloping
intersection: every end in the shorter list is looked up in the longer one, in
growing steps from where its word begins and then by halving the last step. The
ranks found on the way also tell which tokens of the longer list a token overlaps.

No token of either kind reaches from a word over the space after it, so each
distinct word of some megabytes of text is encoded and aligned once.
"""

from __future__ import annotations

import hashlib
import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.scratch import Scratch
from vitrine.llm.textbytes import Chunk, chunks, prefix_hashes, span_hashes

#: How byte-level vocabularies part a text before merging.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_TEXT = 4 << 20  # bytes of a block; the larger it is, the more often its words recur
_AT_ONCE = 4  # blocks that a task holds to write or read them
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_BLOCK = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
          "groups array<string>, cuts array<int>, pair array<int>, times array<int>, pairs array<long>")


class ByteTokens:
    """A byte-level BPE vocabulary from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = [model["vocab"]["".join(m)] for m in merges]
        if ids != list(range(256, 256 + len(ids))):
            raise ValueError("the ids of the vocabulary do not follow its merges")
        self.table = {i: bytes(byte[c] for c in token) for token, i in model["vocab"].items() if i < 256 + len(ids)}

    def load(self) -> None:
        import tiktoken

        self.model = tiktoken.Encoding("bytes", pat_str=PARTS, special_tokens={}, mergeable_ranks={v: k for k, v in self.table.items()})

    def encode(self, words: list[str]) -> list[list[int]]:
        return [self.model.encode_ordinary(word) for word in words]


class PieceTokens:
    """A SentencePiece model, which puts a space before a text."""

    def __init__(self, path: str):
        import sentencepiece

        with open(path, "rb") as file:
            self.proto = file.read()
        model = sentencepiece.SentencePieceProcessor(model_proto=self.proto)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the model has pieces that reach over a space")
        self.table = {i: bytes([int(name[3:-1], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)}

    def load(self) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=self.proto)

    def encode(self, words: list[str]) -> list[list[int]]:
        found = self.model.encode([word[1:] for word in words], num_threads=1)
        space = [self.model.piece_to_id("▁")]  # the model puts no space before nothing
        return [ids if len(word) > 1 else space for ids, word in zip(found, words, strict=True)]


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of the ranges ``begin:begin + size``, one after the other."""
    return np.arange(int(size.sum())) + np.repeat(begin - np.cumsum(size) + size, size)


def gallop(shorter: np.ndarray, longer: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each value of ``shorter`` the place of the first value in ``longer`` that is not less,
    searched from ``start``, which must not lie behind it. ``longer`` is sorted and ends with
    a value at least as great as any in ``shorter``."""
    low, high, step = start.copy(), start.copy(), 1
    open_ = np.flatnonzero(longer[high] < shorter)
    while len(open_):
        low[open_] = high[open_] + 1
        high[open_] = np.minimum(high[open_] + step, len(longer) - 1)
        open_, step = open_[longer[high[open_]] < shorter[open_]], 2 * step
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        less = longer[middle] < shorter[open_]
        low[open_] = np.where(less, middle + 1, low[open_])
        high[open_] = np.where(less, high[open_], middle)
        open_ = open_[low[open_] < high[open_]]
    return low


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray, begin_a: np.ndarray, begin_b: np.ndarray):
    """Links and groups of two token sequences over the same bytes.

    ``begin`` holds, for each token, the first token of its word. Returns the places in a and b
    of every pair of tokens that overlap, in order, and those of the last tokens of all groups.
    """
    swapped = len(ends_a) > len(ends_b)
    shorter, longer = (ends_b, ends_a) if swapped else (ends_a, ends_b)
    word, first = (begin_b, begin_a) if swapped else (begin_a, begin_b)
    # A word has as many first tokens in either list, so the n-th word's begin in the longer list is known.
    heads = np.unique(first)
    number = np.cumsum(np.append(True, word[1:] != word[:-1])) - 1 if len(word) else word
    last = gallop(shorter, longer, heads[number])
    common = longer[last] == shorter
    begin = np.append(0, last + common)[:-1]
    size = last - begin + 1
    links = np.repeat(np.arange(len(shorter)), size), _ranges(begin, size)
    groups = np.flatnonzero(common), last[common]
    return (*links[::-1], *groups[::-1]) if swapped else (*links, *groups)


def _words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all words with the space before them, and bounds of the texts in words. A
    space only starts a word if it surely follows none of Unicode's other spaces."""
    data, starts = chunk.data, chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
    before = [np.append(np.zeros(k, np.uint8), data[:-k])[:len(data)] for k in (1, 2, 3)]
    solid = (before[0] > 32) & (before[0] < 127) | (before[0] >= 128) & (before[1] != 0xC2) & ((before[2] < 0xE1) | (before[2] > 0xE3))
    new = (data == 32) & solid
    new[starts] = True
    starts = np.flatnonzero(new)
    return starts, np.searchsorted(starts, chunk.offsets)


class _Aligner:
    def __init__(self, first, second):
        self.sides = first, second
        self.size, self.names = [], []
        for side, end in zip(self.sides, "|;", strict=True):
            side.load()
            ids = range(max(side.table) + 1)
            self.size.append(np.array([len(side.table.get(i, b"")) for i in ids]))
            self.names += [f"{i}," for i in ids] + [f"{i}{end}" for i in ids]

    def _encoded(self, words: list[bytes]):
        """The ids of all words on both sides, how many each word has, and which words both spell exactly."""
        texts = [word.decode() for word in words]
        tokens = [side.encode(texts) for side in self.sides]
        spelled = [[b"".join(map(side.table.__getitem__, chain.from_iterable(ids)))] for side, ids in zip(self.sides, tokens, strict=True)]
        exact = np.ones(len(words), bool)
        if any(both != [b"".join(words)] for both in spelled):
            exact[:] = [all(b"".join(map(side.table.__getitem__, ids)) == word for side, ids in zip(self.sides, both, strict=True))
                        for word, *both in zip(words, *tokens, strict=True)]
            tokens = [[ids if good else [] for ids, good in zip(side, exact, strict=True)] for side in tokens]
        count = [np.fromiter(map(len, side), np.int64, len(words)) for side in tokens]
        return [np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(tokens, count, strict=True)], count, exact

    def words(self, words: list[bytes]):
        """For distinct words: a row of ``_COUNTS`` each, their groups as text, the id pairs of
        their links with the bounds of each word, and which words both sides spell exactly."""
        flat, count, exact = self._encoded(words)
        cuts = [np.append(0, np.cumsum(n)) for n in count]
        a, b, last_a, last_b = overlaps(*(np.cumsum(size[ids]) for size, ids in zip(self.size, flat, strict=True)),
                                        *(np.repeat(c[:-1], n) for c, n in zip(cuts, count, strict=True)))
        linked, grouped = np.searchsorted(a, cuts[0]), np.searchsorted(last_a, cuts[0])
        # In the text of the groups, a's tokens follow b's tokens of all earlier groups, and b's those of a up to their own.
        shown, n = np.zeros(len(flat[0]) + len(flat[1]), np.int64), len(self.size[0])
        ends = [np.isin(np.arange(len(ids)), last) for ids, last in zip(flat, (last_a, last_b), strict=True)]
        group = [np.cumsum(end) - end for end in ends]
        shown[np.arange(len(flat[0])) + np.append(0, last_b + 1)[group[0]]] = flat[0] + n * ends[0]
        shown[np.arange(len(flat[1])) + (last_a + 1)[group[1]]] = flat[1] + 2 * n + len(self.size[1]) * ends[1]
        shown, bounds = list(map(self.names.__getitem__, shown.tolist())), (cuts[0] + cuts[1]).tolist()
        return (np.column_stack([*count, np.diff(grouped), np.diff(linked)]),
                ["".join(shown[x:y]) for x, y in zip(bounds[:-1], bounds[1:], strict=True)],
                flat[0][a] << 32 | flat[1][b], linked, exact)

    def block(self, chunk: Chunk) -> dict:
        """The counts, groups and id pairs of each text."""
        starts, bounds = _words(chunk)
        ends = np.append(starts[1:], len(chunk.data))
        _, one, number = np.unique(span_hashes(prefix_hashes(chunk.data), starts, ends), return_index=True, return_inverse=True)
        data = chunk.data.tobytes()
        counts, groups, pairs, linked, exact = self.words([data[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist(), strict=True)])
        sums = lambda values: np.diff(np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])[bounds], axis=0)
        whole = (sums((~exact)[number].astype(np.int64)) == 0) & (np.diff(bounds) > 0)
        totals = sums(counts[number]) * whole[:, None]
        of, cuts = number.tolist(), bounds.tolist()
        shown = ["".join(map(groups.__getitem__, of[a:b]))[:-1] if good else None for a, b, good in zip(cuts[:-1], cuts[1:], whole, strict=True)]
        pairs, pair = np.unique(pairs, return_inverse=True)
        text = np.repeat(np.arange(len(chunk)), np.diff(bounds))
        number, text = number[whole[text]], text[whole[text]]
        size = np.diff(linked)[number]
        held, times = np.unique(np.repeat(text, size) * max(1, len(pairs)) + pair[_ranges(linked[number], size)], return_counts=True)
        return {**{name: totals[:, k] for k, name in enumerate(_COUNTS)}, "groups": shown,
                "cuts": np.searchsorted(held, np.arange(len(chunk) + 1) * max(1, len(pairs))),
                "pair": held % max(1, len(pairs)), "times": times, "pairs": pairs}


def _blocks(documents: DataFrame, first, second, digest: bool) -> DataFrame:
    """Blocks of aligned texts. A text's id pairs are places in the block's list of pairs."""
    shared = documents.sparkSession.sparkContext.broadcast((first, second))
    schema = T.StructType.fromDDL(_BLOCK)

    def run(batches):
        aligner, number = _Aligner(*shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for chunk in chunks(batch.column(1), limit=_TEXT):
                found = aligner.block(chunk)
                if digest:
                    found["groups"] = [text and hashlib.sha256(text.encode()).hexdigest() for text in found["groups"]]
                found["doc_id"] = batch.column(0).slice(chunk.first, len(chunk))
                columns = [pa.array([number])]
                for field in schema.fields[1:]:
                    values = found[field.name]
                    kind = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}[field.dataType.elementType.simpleString()]
                    values = values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
                    columns.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
                yield pa.record_batch(columns, names=schema.names)
                number += 1

    return documents.select("doc_id", F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).alias("text")).mapInArrow(run, schema)


def _rows(batches):
    """Each block as a dictionary of arrays."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: batch.column(name)[k] for name in batch.schema.names}


def align(documents: DataFrame, first, second, digest: bool = False) -> DataFrame:
    """How the tokens of ``first`` (a) and ``second`` (b) match in the texts of ``documents``.

    Each text is encoded with a space before it. Returns doc_id, the numbers of tokens
    ``n_a`` and ``n_b``, of groups and of links, which are pairs of tokens that overlap;
    ``n_best``: links whose id pair is the most frequent one in the corpus for its b id, ties
    included; ``count_sum``: over all links, how many links of the corpus have the same id
    pair; and ``groups``, like ``a1,a2|b1;a3|b2``, or its SHA-256 with ``digest``.

    A null or empty text, and one that either side can't spell exactly, has no tokens:
    its numbers are 0 and ``groups`` is empty. Every row is returned, also with a null or
    repeated doc_id, which must be a whole number. Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "token-alignment")
    blocks = scratch.keep(_blocks(documents, first, second, digest), "blocks", _AT_ONCE)

    def ask(batches):
        for row in _rows(batches):
            pairs = row["pairs"].values.to_numpy()
            number = np.bincount(row["pair"].values.to_numpy(), row["times"].values.to_numpy(), len(pairs))
            yield pa.record_batch({"block": np.full(len(pairs), row["block"].as_py()), "pair": pairs, "n": number.astype(np.int64)})

    asked = scratch.keep(blocks.select("block", "pair", "times", "pairs").mapInArrow(ask, "block long, pair long, n long"), "asked")
    totals = scratch.keep(asked.groupBy("pair").agg(F.sum("n").alias("total")), "totals")
    second_id = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")
    best = totals.groupBy(second_id).agg(F.max("total").alias("most"))
    known = totals.withColumn("b", second_id).join(best, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("top"))
    told = scratch.keep(asked.join(known, "pair").select("block", "pair", "total", "top"), "told")

    def finish(block: pa.Table, told: pa.Table) -> pa.Table:
        row = next(_rows(block.to_batches()))
        pair, times, cuts = (row[name].values.to_numpy() for name in ("pair", "times", "cuts"))
        order = np.argsort(told["pair"].to_numpy())  # as the block lists its pairs
        total, top = (told[name].to_numpy()[order] for name in ("total", "top"))
        sums = lambda values: np.diff(np.append(0, np.cumsum(values))[cuts])
        return pa.table({
            "doc_id": row["doc_id"].values, **{name: row[name].values for name in _COUNTS},
            "n_best": pa.array(sums(times * top[pair]).astype(np.int64)), "count_sum": pa.array(sums(times * total[pair]).astype(np.int64)),
            "groups": pa.compute.fill_null(row["groups"].values, "")})

    done = blocks.drop("pairs").groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        finish, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
    for name in ("asked", "totals"):
        scratch.drop(name)
    return done


def aligned_documents_job(spark, root: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How byte-level tokens and SentencePiece pieces match in every document."""
    folder = os.environ["TOKENIZER_DIR"] if not (first and second) else ""
    a = ByteTokens(first or os.path.join(folder, "byte_bpe_50k.json"))
    b = PieceTokens(second or os.path.join(folder, "piece_bpe_32k.model"))
    return align(spark.read.parquet(f"{root}/documents.parquet"), a, b, digest=True).withColumnRenamed("groups", "groups_sha256")
