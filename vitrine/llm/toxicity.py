"""Toxicity of texts by compression distance.

Two zstandard dictionaries are learned from labelled texts: one holds the phrases
that toxic texts use and ordinary ones do not, the other the reverse. A window of
text that compresses better with the first than with the second speaks for a toxic
text. How much better it must be, and what several such windows are worth, is
calibrated on texts that the dictionaries in question were not learned from.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.scratch import Scratch
from vitrine.llm.textbytes import chunks, mix

_GRAM = 6
_WINDOW = 192
_OVERLAP = 12
_DICTIONARY = 32 << 10
#: Lower-case letters and all bytes of other scripts; the rest parts words.
_PLAIN = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Stands at the end of every window and of both dictionaries, and nowhere else. So each
#: window has a match, whose fixed costs would otherwise hide what one phrase saves.
_ANCHOR = bytes(range(1, 25))


@dataclass
class Distance:
    """The two dictionaries and the calibration of what windows save with them."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def _plain(text: bytes) -> bytes:
    return b" " + b" ".join(text.translate(_PLAIN).split()) + b" "


def _grams(text: bytes) -> np.ndarray:
    """All strings of ``_GRAM`` bytes as numbers."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    code = np.zeros(max(0, len(data) - _GRAM + 1), np.uint64)
    for k in range(_GRAM):
        code = code << np.uint64(8) | data[k:len(code) + k]
    return code


def _surroundings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every string, and in how many different surroundings it stands. Copies of a text
    add nothing to these counts."""
    grams, keys = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for text in texts:
        code = _grams(b" " * _GRAM + text + b" " * _GRAM)
        middle = code[_GRAM:-_GRAM]
        grams.append(middle)
        keys.append(mix(mix(code[:-2 * _GRAM] + middle) + code[2 * _GRAM:]))
    _, one = np.unique(np.concatenate(keys), return_index=True)
    return np.unique(np.concatenate(grams)[one], return_counts=True)


def _marks(own, other) -> tuple[np.ndarray, np.ndarray]:
    """The strings that are several times as frequent in one class as in the other, and
    how strong the evidence for that is."""
    (grams, count), (known, others) = own, other
    if not len(grams) or not len(known):
        return grams[:0], np.zeros(0)
    place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    ratio = (count / count.sum()) / ((np.where(known[place] == grams, others[place], 0) + 1) / others.sum())
    kept = (ratio >= 4) & (count >= 3)
    return grams[kept], count[kept] * np.log(ratio[kept])


def _dictionary(texts: list[bytes], marks: np.ndarray) -> bytes:
    """The phrases made of ``marks`` that recur in ``texts``, the most frequent one first."""
    found: Counter[bytes] = Counter()
    for text in texts:
        edges = np.diff(np.isin(_grams(text), marks).astype(np.int8), prepend=0, append=0)
        found.update(text[a:b + _GRAM - 1] for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True))
    out = b""
    for phrase, times in sorted(found.items(), key=lambda x: (-x[1], x[0])):
        if times > 1 and phrase not in out and len(out) + len(phrase) < _DICTIONARY:
            out += b"\0" + phrase
    return out + b"\0" + _ANCHOR


def dictionaries(ordinary: list[bytes], toxic: list[bytes]) -> tuple[bytes, bytes]:
    """A dictionary of each class. Evidence counts beside that for the best string of either
    class, so a class without phrases of its own gets next to none."""
    known = _surroundings(ordinary), _surroundings(toxic)
    sides = _marks(*known), _marks(*known[::-1])
    least = max(12.0, *(evidence.max(initial=0) / 20 for _, evidence in sides))
    return tuple(_dictionary(texts, marks[evidence >= least])
                 for texts, (marks, evidence) in zip((ordinary, toxic), sides, strict=True))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        compression_level=1, strategy=zstandard.STRATEGY_FAST, min_match=6, window_log=16, hash_log=12,
        write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT))


class _Windows:
    """What each text's windows save with the toxic dictionary."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.sides = _compressor(ordinary), _compressor(toxic)

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """Per plain text: the best saving, the second best, and the logarithm of all savings."""
        data = np.frombuffer(b"".join(t + b" " * _WINDOW for t in texts), np.uint8)
        begin = np.append(0, np.cumsum([len(t) + _WINDOW for t in texts]))[:-1]
        step = _WINDOW - _OVERLAP
        number = np.array([max(1, -(-(len(t) - _OVERLAP) // step)) for t in texts])
        first = np.cumsum(number) - number
        starts = np.repeat(begin - first * step, number) + np.arange(int(number.sum())) * step
        width = _WINDOW + len(_ANCHOR)
        rows = np.empty((len(starts), width), np.uint8)
        rows[:, :_WINDOW] = np.lib.stride_tricks.sliding_window_view(data, _WINDOW)[starts]
        rows[:, _WINDOW:] = np.frombuffer(_ANCHOR, np.uint8)
        bounds = np.stack([np.arange(len(starts)) * width, np.full(len(starts), width)], axis=1).astype(np.uint64)
        block = zstandard.BufferWithSegments(rows.tobytes(), bounds.tobytes())
        ordinary, toxic = ([len(x) for x in side.multi_compress_to_buffer(block, threads=1)] for side in self.sides)
        saved = np.subtract(ordinary, toxic)
        total = np.log1p(np.add.reduceat(np.maximum(saved - 1, 0), first))
        text = np.repeat(np.arange(len(texts)), number)
        ranked = saved[np.lexsort((-saved, text))]
        second = np.where(number > 1, ranked[np.minimum(first + 1, len(ranked) - 1)], 0)
        return np.column_stack([np.maximum(ranked[first], 0), np.maximum(second, 0), total])


def _calibrated(savings: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps."""
    x = np.column_stack([savings, np.ones(len(savings))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 0.5 * w
        w = w + np.linalg.solve((x.T * (weight * np.maximum(p * (1 - p), 1e-6))) @ x + 0.5 * np.eye(len(w)), slope)
    return w


def train(labelled: DataFrame, documents: DataFrame, per_class: int = 800, longest: int = 32 << 10, seed: int = 5) -> Distance | None:
    """Learn from ``labelled`` (doc_id, toxic) and the ``text`` of ``documents``.

    The fit uses about ``per_class`` documents with toxic = 1 and as many with 0,
    chosen by a hash of doc_id, whatever the size of the tables; texts of more than
    ``longest`` bytes are left out of it. Rows with a null take no part. None if
    either class has no text.
    """
    known = labelled.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.when(F.col("toxic") == 1, min(1.0, per_class / counts[1])).otherwise(min(1.0, per_class / counts[0]))
    # As a table of known size, a short list of ids spares the texts a shuffle.
    scratch = Scratch(documents.sparkSession, "toxicity")
    chosen = scratch.keep(known.where(draw < share).groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "chosen")
    rows = documents.where(F.octet_length("text") <= longest).select("doc_id", "text").join(chosen, "doc_id").toPandas()
    scratch.drop("chosen")
    rows = rows.sort_values(["doc_id", "text"]).drop_duplicates("text")
    texts, toxic = [_plain(t.encode()) for t in rows["text"]], rows["toxic"].to_numpy()
    if len(set(toxic)) < 2:
        return None

    def learned(part: np.ndarray) -> tuple[bytes, bytes]:
        return dictionaries(*([texts[i] for i in np.flatnonzero(part & (toxic == label))] for label in (0, 1)))

    half = np.zeros(len(texts), bool)
    for label in (0, 1):
        half[np.flatnonzero(toxic == label)[::2]] = True
    savings = np.zeros((len(texts), 3))
    for learn, apply in ((half, ~half), (~half, half)):
        if apply.any():
            savings[apply] = _Windows(*learned(learn))([texts[i] for i in np.flatnonzero(apply)])
    # The sample holds both classes in equal parts; the weights restore their true shares.
    true = np.where(toxic == 1, counts[1], counts[0]) / (counts[0] + counts[1])
    weight = true / np.where(toxic == 1, toxic.mean(), 1 - toxic.mean())
    return Distance(*learned(np.ones(len(texts), bool)), _calibrated(savings, toxic, weight))


def score(documents: DataFrame, model: Distance | None) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, to ``documents``.

    The whole text is read, window by window. A null text counts as an empty one;
    like a text without letters, it has nothing that speaks for toxicity. Without a
    model every score is 0. Only the text is read; a column named ``score`` is replaced.
    """
    own = documents.select(*[c for c in documents.columns if c != "score"])
    schema = T.StructType([*own.schema.fields, T.StructField("score", T.DoubleType())])
    if model is None:
        return own.withColumn("score", F.lit(0.0))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        windows = _Windows(model.ordinary, model.toxic)
        for batch in batches:
            for chunk in chunks(batch.column(batch.schema.get_field_index("text")), limit=1 << 20):
                data, cuts = chunk.data.tobytes(), chunk.offsets.tolist()
                savings = windows([_plain(data[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
                value = np.clip(savings @ model.weights[:-1] + model.weights[-1], -30, 30)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(chunk.first, len(chunk)).columns, pa.array(1 / (1 + np.exp(-value)))], names=schema.names)

    return own.mapInArrow(run, schema)


def held_out(key: Column) -> Column:
    """A fifth of all rows, by a checksum of the key, that training never sees."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_documents_job(spark, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = train(labels.where(~held_out(F.col("doc_id"))), documents)
    return score(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
