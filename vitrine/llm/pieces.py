"""N-best segmentation of texts into the pieces of a SentencePiece model, and back.

A forward Viterbi pass over the lattice of pieces gives every position the
score of its best prefix. Those scores are an exact heuristic for an A* search
from the end of the text to its start, which then yields segmentations in order
of score. No piece reaches over a space that follows a letter, or over a line
break, so the lattice falls apart into words and each word is searched once.

Models that were trained as unigram models score pieces by log-probability.
Merge-based models only rank them; a rank is turned into a log-probability by
Zipf's law. The vocabulary and the ids are the model's own in both cases.
"""

from __future__ import annotations

import heapq
import itertools
import math
import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.textbytes import Chunk, chunks, prefix_hashes, span_hashes

SPACE = "▁"
_CACHED = 20_000
_REMEMBERED = 200_000
_ENCODED = ("pieces array<int>, score double, others array<struct<score:double,"
            "changes:array<struct<at:int,old:int,pieces:array<int>>>>>")


@dataclass
class Pieces:
    """A vocabulary: id and score of each piece, ids of the 256 single bytes."""

    ids: dict[str, tuple[int, float]]
    single: list[int]
    single_score: float
    size: int
    ranked: dict = field(default_factory=dict)

    def __post_init__(self):
        self.longest = max(map(len, self.ids), default=1)
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the model has pieces that reach over a space")

    @classmethod
    def load(cls, path: str) -> Pieces:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        usual = [i for i in range(size) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        scores = [model.get_score(i) for i in usual]
        if all(s == int(s) for s in scores):  # ranks 0, -1, -2, ...
            total = math.log(sum(1 / (1 - s) for s in scores))
            scores = [-math.log(1 - s) - total for s in scores]
        single = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(not model.is_byte(i) for i in single):
            raise ValueError("the model has no pieces for single bytes")
        return cls({model.id_to_piece(i): (i, s) for i, s in zip(usual, scores, strict=True)}, single, min(scores) - 1, size)

    def _lattice(self, word: str) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """Edges that end at each position: (start, score, ids). A literal block sign and
        characters without a piece are spelled in bytes."""
        n, shown = len(word), word.replace(SPACE, "\0").replace(" ", SPACE)
        into: list[list] = [[] for _ in range(n + 1)]
        for i in range(n):
            for j in range(i + 1, min(n, i + self.longest) + 1):
                if found := self.ids.get(shown[i:j]):
                    into[j].append((i, found[1], (found[0],)))
            if shown[i] not in self.ids:
                data = word[i].encode()
                into[i + 1].append((i, self.single_score * len(data), tuple(self.single[b] for b in data)))
        return into

    def nbest(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations (score, ids), by A* from the end of the word."""
        if (known := self.ranked.get((word, n))) is not None:
            return known
        into = self._lattice(word)
        prefix = [0.0]
        for edges in into[1:]:
            prefix.append(max(prefix[i] + score for i, score, _ in edges))
        queue = [(-prefix[-1], 0, len(word), 0.0, ())]
        count, found = itertools.count(1), []
        while queue and len(found) < n:
            value, _, at, behind, ids = heapq.heappop(queue)
            if at == 0:
                found.append((-value, ids))
                continue
            for start, score, own in into[at]:
                heapq.heappush(queue, (-(prefix[start] + score + behind), next(count), start, score + behind, own + ids))
        if len(self.ranked) >= _CACHED:
            self.ranked.clear()
        self.ranked[word, n] = found
        return found

    def variants(self, words: list[str], places: list[int], starts: list[int], score: float, n: int) -> list[dict]:
        """The ``n - 1`` texts after the best one, which only depart from it in ``words``.
        ``starts`` holds the index of each word's first piece and of the one after its last."""
        choices, losses = [self.nbest(word, n) for word in words], [(0.0, ())]
        for ranked in choices:  # the n best of the words so far hold those of all words
            losses = heapq.nsmallest(n, ((loss + ranked[0][0] - own, (*pick, i)) for loss, pick in losses for i, (own, _) in enumerate(ranked)))
        return [{"score": score - loss, "changes": [
            {"at": a, "old": b - a, "pieces": list(c[i][1])}
            for _, (a, b), c, i in sorted(zip(places, starts, choices, pick, strict=True), key=lambda x: x[0]) if i]}
            for loss, pick in losses[1:]]

    def spelling(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all pieces in one array, and the bounds of each id in it."""
        table = [b""] * self.size
        for piece, (i, _) in self.ids.items():
            table[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.single):
            table[i] = bytes([b])
        return np.frombuffer(b"".join(table), np.uint8), np.cumsum([0, *map(len, table)])


class Viterbi:
    """The forward pass for many words at once, on their bytes."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        none = np.zeros(1, np.int64)
        self.memory = (np.zeros(1, np.uint64), np.zeros(1), np.zeros(1), none, none, np.zeros(0, np.int32))
        table: dict[int, list[tuple[bytes, int, float]]] = {}
        for piece, (i, score) in pieces.ids.items():
            data = piece.replace(SPACE, " ").encode()
            table.setdefault(len(data), []).append((data, i, score))
        self.tables = {}
        for length, rows in sorted(table.items()):
            data = np.frombuffer(b"".join(r[0] for r in rows), np.uint8)
            at = np.arange(len(rows)) * length
            keys = span_hashes(prefix_hashes(data), at, at + length)
            order = np.argsort(keys)
            likely = np.zeros(1 << 18, bool)
            likely[keys >> np.uint64(46)] = True
            begins = np.zeros(1 << 16, bool)
            begins[data[at].astype(int) << 8 | (data[at + 1] if length > 1 else 0)] = True
            self.tables[length] = (keys[order], np.array([r[1] for r in rows], np.int32)[order],
                                   np.array([r[2] for r in rows])[order], likely, begins)

    def _edges(self, data: np.ndarray, until: np.ndarray):
        """By length: where pieces end, their scores and ids."""
        sums = prefix_hashes(data)
        two = data.astype(int) << 8
        pairs = two.copy()
        pairs[:-1] |= data[1:]
        lead = (data & 0xC0) != 0x80
        width = np.select([data < 0x80, data < 0xE0, data < 0xF0], [1, 2, 3], 4)
        known = ~lead
        edges = {}
        for length, (keys, ids, scores, likely, begins) in self.tables.items():
            at = np.flatnonzero(begins[pairs if length > 1 else two] & lead & (np.arange(len(data)) + length <= until))
            found = span_hashes(sums, at, at + length)
            keep = likely[found >> np.uint64(46)]
            at, found = at[keep], found[keep]
            place = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            keep = keys[place] == found
            at, place = at[keep], place[keep]
            if length <= 4:
                known[at[width[at] == length]] = True
            edges[length] = (at + length, scores[place], ids[place])
        starts = np.flatnonzero(lead)
        at = np.flatnonzero(~np.repeat(known[starts], np.diff(np.append(starts, len(data)))))
        spelled = (at + 1, np.full(len(at), self.pieces.single_score), np.array(self.pieces.single, np.int32)[data[at]])
        edges[1] = tuple(map(np.concatenate, zip(edges[1], spelled, strict=True))) if 1 in edges else spelled
        return edges

    def _search(self, data: np.ndarray, begin: np.ndarray, size: np.ndarray):
        """For the words ``data[begin:begin + size]``, which follow each other: score, what the
        second segmentation loses, the ids of all words and the number of ids of each."""
        own = np.arange(len(begin))
        word = np.repeat(own, size)
        # Positions of a word are shifted by its number, so each has a place for its start and its end.
        base = begin + own
        edges = []
        for length, (end, scores, ids) in self._edges(data, (begin + size)[word]).items():
            offset = end - begin[word[end - 1]]
            order = np.argsort(offset, kind="stable")
            cuts = np.searchsorted(offset[order], np.arange(size.max(initial=0) + 2))
            edges.append((length, (end + word[end - 1])[order], scores[order], ids[order], cuts))
        first, second = np.full(len(data) + len(begin), -np.inf), np.full(len(data) + len(begin), -np.inf)
        back, name = np.zeros(len(first), np.int32), np.zeros(len(first), np.int32)
        first[base] = 0
        for offset in range(1, int(size.max(initial=0)) + 1):
            for length, places, scores, ids, cuts in edges:
                a, b = cuts[offset], cuts[offset + 1]
                if a < b:
                    at, score = places[a:b], scores[a:b]
                    value, top = first[at - length] + score, first[at]
                    second[at] = np.maximum(np.maximum(second[at], np.minimum(top, value)), second[at - length] + score)
                    better = np.flatnonzero(value > top)
                    at = at[better]
                    first[at], back[at], name[at] = value[better], length, ids[a:b][better]
        left, steps = size.copy(), []
        words = own[size > 0]
        while len(words):
            at = base[words] + left[words]
            steps.append((words, name[at]))
            left[words] -= back[at]
            words = words[left[words] > 0]
        number = np.zeros(len(begin), np.int64)
        for words, _ in steps:
            number[words] += 1
        ends, flat = np.cumsum(number), np.zeros(int(number.sum()), np.int32)
        for k, (words, ids) in enumerate(steps):
            flat[ends[words] - 1 - k] = ids
        last = base + size
        return first[last], first[last] - second[last], flat, number

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray):
        """``_search`` for distinct words anywhere in ``data`` with sorted hashes ``keys``; words
        seen before in this task are looked up."""
        known, score, loss, begin, count, ids = self.memory
        place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        new = np.flatnonzero(known[place] != keys)
        if len(new):
            size = (ends - starts)[new]
            found = self._search(data[_expand(starts[new], size)], np.cumsum(size) - size, size)
            if len(known) > _REMEMBERED:  # start again with the words of this chunk
                old = np.unique(place[known[place] == keys])
                ids = ids[_expand(begin[old], count[old])]
                known, score, loss, count = known[old], score[old], loss[old], count[old]
                begin = np.cumsum(count) - count
            merged = np.append(known, keys[new])
            order = np.argsort(merged, kind="stable")
            self.memory = (merged[order], np.append(score, found[0])[order], np.append(loss, found[1])[order],
                           np.append(begin, len(ids) + np.cumsum(found[3]) - found[3])[order],
                           np.append(count, found[3])[order], np.append(ids, found[2]))
            known, score, loss, begin, count, ids = self.memory
            place = np.searchsorted(known, keys)
        return score[place], loss[place], begin[place], count[place], ids


def _expand(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indices of the ranges ``begin:begin + size``, one after the other."""
    return np.arange(int(size.sum())) + np.repeat(begin - np.cumsum(size) + size, size)


def _segmented(chunk: Chunk, search: Viterbi, n: int):
    """Ids of the texts with their bounds, scores, and the further segmentations."""
    data, offsets = chunk.data, chunk.offsets
    before = np.append(np.uint8(10), data[:-1])
    new = (data == 10) | (before == 10) | ((data == 32) & (before != 32))
    new[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))
    bounds = np.searchsorted(starts, offsets)
    keys, one, number = np.unique(span_hashes(prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)
    score, loss, begin, count, ids = search(data, starts[one], ends[one], keys)
    at = np.append(0, np.cumsum(count[number]))
    flat = ids[_expand(begin[number], count[number])]
    sums = np.append(0, np.cumsum(score[number]))[bounds]
    others = []
    for text, total in enumerate(np.diff(sums)) if n > 1 else ():
        a, b = bounds[text], bounds[text + 1]
        # The n best only depart from the best one where that costs least.
        own = loss[number[a:b]]
        near = np.argpartition(own, n - 2)[:n - 1] if len(own) > n - 1 else np.arange(len(own))
        places = sorted((a + near).tolist(), key=lambda k: (loss[number[k]], k))
        words = [data[starts[k]:ends[k]].tobytes().decode() for k in places]
        pieces = [(int(at[k] - at[a]), int(at[k + 1] - at[a])) for k in places]
        others.append(search.pieces.variants(words, places, pieces, float(total), n))
    return flat, at[bounds], np.diff(sums), others or [[]] * len(chunk)


def _extended(df: DataFrame, names: str, dropped: tuple[str, ...]) -> tuple[DataFrame, T.StructType]:
    own = df.select(*[c for c in df.columns if c not in dropped])
    return own, T.StructType(own.schema.fields + T.StructType.fromDDL(names).fields)


def _read_back(ids: np.ndarray, cuts: np.ndarray, spelling: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """The texts of ``ids``, cut at ``cuts``, without the space before each."""
    data, bounds = spelling
    size = (bounds[1:] - bounds[:-1])[ids]
    spelled = data[_expand(bounds[ids], size)].tobytes()
    at = np.append(0, np.cumsum(size))[cuts].tolist()
    return [spelled[a + 1:b].decode(errors="replace") for a, b in zip(at[:-1], at[1:], strict=True)]


def encode(documents: DataFrame, pieces: Pieces, n: int = 1, read_back: bool = False) -> DataFrame:
    """Add ``pieces``, ``score`` and ``others`` to ``documents``.

    ``pieces`` are the ids of the best segmentation of ``text`` with a space
    before it. ``others`` lists the next ``n - 1`` segmentations, best first, as
    changes to the best: at index ``at``, ``old`` ids give way to ``pieces``.
    Equal scores come in a fixed order. A null text has null pieces; an empty
    one is the space alone. Columns with the new names are replaced. ``read_back``
    adds ``decoded`` like ``decode``, in the same pass.
    """
    own, schema = _extended(documents, _ENCODED + (", decoded string" if read_back else ""),
                            ("pieces", "score", "others", *(("decoded",) if read_back else ())))
    model = documents.sparkSession.sparkContext.broadcast(pieces)

    def run(batches):
        search, spelling = Viterbi(model.value), model.value.spelling()
        for batch in batches:
            text = batch.schema.get_field_index("text")
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                column = pa.compute.binary_join_element_wise("", part.column(text), " ")
                for chunk in chunks(column):
                    rows = len(chunk)
                    ids, bounds, score, others = _segmented(chunk, search, n)
                    missing = column.slice(chunk.first, rows).is_null()
                    none = missing.to_pylist()
                    decoded = [None if gone else x for gone, x in zip(none, _read_back(ids, bounds, spelling), strict=True)] if read_back else None
                    yield pa.RecordBatch.from_arrays([
                        *part.slice(chunk.first, rows).columns,
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids), mask=missing),
                        pa.array(score, mask=np.array(none, bool)),
                        pa.array([None if gone else x for gone, x in zip(none, others, strict=True)], pa.list_(pa.struct([
                            ("score", pa.float64()), ("changes", pa.list_(pa.struct([
                                ("at", pa.int32()), ("old", pa.int32()), ("pieces", pa.list_(pa.int32()))])))]))),
                        *([pa.array(decoded, pa.string())] if read_back else [])], names=schema.names)

    return own.mapInArrow(run, schema)


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``decoded``: the text of ``pieces``, without the space before it. Null stays null;
    bytes that are no UTF-8 become replacement characters."""
    own, schema = _extended(encoded, "decoded string", ("decoded",))
    table = encoded.sparkSession.sparkContext.broadcast(pieces.spelling())

    def run(batches):
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("pieces"))
            texts, step = [], 512
            for first in range(0, len(column), step):
                part = column.slice(first, step)
                number = pa.compute.fill_null(pa.compute.list_value_length(part), 0).to_numpy()
                found = _read_back(part.flatten().to_numpy(), np.append(0, np.cumsum(number)), table.value)
                texts += [text if known else None for text, known in zip(found, part.is_valid().to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return own.mapInArrow(run, schema)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_segmentations_job(spark, root: str, model: str | None = None, n: int = 3) -> DataFrame:
    """The ``n`` best segmentations of every document, and whether the best reads back exactly."""
    pieces = Pieces.load(model or default_model())
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode(documents, pieces, n, read_back=True).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", "score", "others",
        F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))
