"""Language identification word by word with a linear-chain conditional random field.

Every word gets a score per language from its affixes, its inner byte n-grams
and itself as a lexicon entry; learned transitions tie neighbouring words
together. Forward-backward over each line gives every word a distribution over
languages, so a text that switches language is labelled part by part. The
language of a document is the one with the largest share of its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.textbytes import Chunk, chunks, mix, prefix_hashes, span_hashes

UNKNOWN = "und"
_BITS = 18
_ORDERS = (2, 3, 4)
#: Words of a line that are labelled together; a longer line is several chains.
_CHAIN = 64
#: Bytes of text that a task labels at once. Its working memory is some hundred times as large.
_TEXT = 1 << 18


@dataclass
class Tagger:
    """Languages, feature weights (one row per hashed feature) and transition weights."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _lowered(data: np.ndarray) -> np.ndarray:
    """Lower case for A-Z and the accented Latin letters of U+00C0 to U+00DE."""
    out = np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8)
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    out[accented] |= 0x20
    return out


def _vocabulary(chunk: Chunk):
    """Bytes of the distinct words with a space around each, their starts, the number of
    each word of the text, which words hold letters, the first words of the chains, the texts' bounds
    in words, and the distinct words' hashes."""
    data = _lowered(chunk.data)
    starts, ends, bounds = chunk.words()
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    _, one, number = np.unique(hashes, return_index=True, return_inverse=True)
    size = ends[one] - starts[one] + 1
    begin = np.cumsum(size) - size + 1
    packed = np.full(int(size.sum()) + 1, 32, np.uint8)
    length = size - 1
    within = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    packed[np.repeat(begin, length) + within] = data[np.repeat(starts[one], length) + within]
    letter = (packed >= 0x80) | ((packed >= 97) & (packed <= 122))
    packed[~letter] = 32  # digits and signs part letters as the ends of a word do
    worded = np.add.reduceat(letter, begin) > 0 if len(one) else np.zeros(0, bool)
    breaks = np.cumsum(data == 10)[starts] if len(starts) else starts
    new = np.append(True, breaks[1:] != breaks[:-1]) if len(starts) else np.zeros(0, bool)
    new[bounds[:-1][bounds[:-1] < len(starts)]] = True
    lines = np.flatnonzero(new)
    within = np.arange(len(starts)) - np.repeat(lines, np.diff(np.append(lines, len(starts))))
    return packed, begin, number, worded, np.flatnonzero(within % _CHAIN == 0), bounds, hashes[one]


def _features(packed: np.ndarray, begin: np.ndarray, hashes: np.ndarray):
    """(word, feature) pairs in the order of words, one array pair per n-gram order.
    N-grams that take in the space before or after a word are its affixes."""
    space = packed == 32
    word = np.searchsorted(begin, np.arange(len(packed)), "right") - 1
    code = np.zeros(len(packed), np.uint64)
    for n in _ORDERS:
        code = code[:len(packed) - n + 1] * np.uint64(257) + packed[n - 1:]
        valid = np.ones(len(code), bool)
        for k in range(1, n - 1):
            valid &= ~space[k:len(code) + k]
        if n == 2:
            valid &= ~(space[:-1] & space[1:])
        at = np.flatnonzero(valid)
        yield word[np.minimum(at + space[at], len(word) - 1)], mix(code[at] + np.uint64(n)) >> np.uint64(64 - _BITS)
    yield np.arange(len(begin)), mix(hashes) >> np.uint64(64 - _BITS)


def _forward_backward(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray, pairs: bool = False):
    """Distribution over labels of every word; ``first`` holds the first word of each chain.
    With ``pairs`` also the expected number of each transition.

    Chains run side by side, longest first, one word of each at a time.
    """
    n, labels = scores.shape
    emit = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)
    move = np.exp(transitions).astype(np.float32)
    length = np.diff(np.append(first, n))
    order = np.argsort(-length, kind="stable")
    begin, length = first[order], length[order]
    active = np.searchsorted(-length, -np.arange(1, length[0] + 1), "right")
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    state = emit[begin]
    ahead[begin] = state = state / state.sum(axis=1, keepdims=True)
    for t in range(1, len(active)):
        rows = begin[:active[t]] + t
        state = (state[:active[t]] @ move) * emit[rows]
        state /= state.sum(axis=1, keepdims=True)
        ahead[rows] = state
    expected = np.zeros((labels, labels))
    for t in range(len(active) - 1, 0, -1):
        rows = begin[:active[t]] + t
        later = emit[rows] * behind[rows]
        if pairs:
            joint = ahead[rows - 1][:, :, None] * move * later[:, None, :]
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        state = later @ move.T
        behind[rows - 1] = state / state.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True), expected


def _scores(features, weights: np.ndarray, words: int) -> np.ndarray:
    out = np.zeros((words, weights.shape[1]))
    for word, feature in features:
        of = weights[feature]
        for k in range(weights.shape[1]):
            out[:, k] += np.bincount(word, of[:, k], words)
    return out


def _switched(texts: list[str], labels: list[int], seed: int) -> tuple[list[str], list[np.ndarray]]:
    """Training lines: those of the texts, and as many made of parts of two texts."""
    rnd = np.random.default_rng(seed)
    lines = [(line.split(), label) for text, label in zip(texts, labels, strict=True) for line in text.split("\n") if line.strip()]
    lines = [(words[k:k + 40], label) for words, label in lines for k in range(0, len(words), 40)]
    out = [(words, np.full(len(words), label)) for words, label in lines]
    for i, j in rnd.integers(0, len(lines), (len(lines), 2)) if lines else ():
        parts = []
        for words, label in (lines[i], lines[j]):
            a = int(rnd.integers(0, len(words)))
            part = words[a:a + int(rnd.integers(1, 12))]
            parts.append((part, np.full(len(part), label)))
        out.append((parts[0][0] + parts[1][0], np.concatenate([p[1] for p in parts])))
    return [" ".join(words) for words, _ in out], [label for _, label in out]


def train(documents: DataFrame, per_language: int = 60, steps: int = 50, seed: int = 11) -> Tagger | None:
    """Fit a tagger to the ``lang`` of ``documents``; None if no row has text and lang.

    The fit uses a sample of about ``per_language`` documents of each language,
    chosen by a hash of doc_id, whatever the size of the table; a language with
    fewer gives all. Lines with a change of language are made by joining parts
    of sampled lines, so transitions are learned from both kinds.
    """
    labelled = documents.where("doc_id is not null and text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / counts[lang]))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = labelled.where(draw < share[F.col("lang")]).select("doc_id", "text", "lang").toPandas().sort_values(["doc_id", "text"])
    lines, labels = _switched(rows["text"].tolist(), [languages.index(x) for x in rows["lang"]], seed)
    tagger = Tagger(languages, np.zeros((1 << _BITS, len(languages)), np.float32), np.zeros((len(languages),) * 2))
    if not lines:
        return tagger
    # Words are split on the separators of the byte helpers, so other white space counts as part of a word there.
    (chunk,) = chunks(pa.array(lines), limit=1 << 40)
    packed, begin, number, _, first, bounds, hashes = _vocabulary(chunk)
    gold = np.concatenate([np.resize(y, n) for y, n in zip(labels, np.diff(bounds), strict=True)])
    features = list(_features(packed, begin, hashes))
    truth = np.eye(len(languages))[gold]
    inner = np.setdiff1d(np.arange(len(gold)), first)
    seen = np.zeros_like(tagger.transitions)
    np.add.at(seen, (gold[inner - 1], gold[inner]), 1)
    weights = np.zeros(tagger.weights.shape)
    past = [np.zeros_like(weights), np.full_like(weights, 1e-8), np.zeros_like(seen), np.full_like(seen, 1e-8)]
    for step in range(steps):
        likely, expected = _forward_backward(_scores(features, weights, len(begin))[number], first, tagger.transitions, pairs=True)
        miss = np.stack([np.bincount(number, (truth - likely)[:, k], len(begin)) for k in range(len(languages))], axis=1)
        slope = -0.5 * weights
        for word, feature in features:
            for k in range(len(languages)):
                slope[:, k] += np.bincount(feature.astype(np.int64), miss[word, k], len(weights))
        for value, g, m, v in ((weights, slope, past[0], past[1]), (tagger.transitions, seen - expected - 0.5 * tagger.transitions, past[2], past[3])):
            m += 0.1 * (g - m)
            v += 0.05 * (g * g - v)
            value += 0.1 * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(v / (1 - 0.95 ** (step + 1))) + 1e-3)
    tagger.weights[:] = weights
    return tagger


def identify(documents: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_runs`` to ``documents``.

    ``lang_runs`` lists the stretches of words with one most likely language,
    as (lang, words). ``score`` is the mean probability of ``lang_pred`` over
    the words with letters. A text that is null or has no letter, or any text
    if ``tagger`` is None, gives ``und``, 0 and no runs. Only the text is read;
    columns that have one of the three names are replaced.
    """
    own = [c for c in documents.columns if c not in ("lang_pred", "score", "lang_runs")]
    schema = T.StructType(documents.select(*own).schema.fields + T.StructType.fromDDL(
        "lang_pred string, score double, lang_runs array<struct<lang:string,words:int>>").fields)
    model = documents.sparkSession.sparkContext.broadcast(tagger)

    def predict(batches):
        tagger = model.value
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for chunk in chunks(column, _TEXT):
                rows = len(chunk)
                best, score, runs = np.full(rows, -1), np.zeros(rows), [[] for _ in range(rows)]
                packed, begin, number, worded, first, bounds, hashes = _vocabulary(chunk)
                if len(number) and tagger:
                    likely, _ = _forward_backward(
                        _scores(_features(packed, begin, hashes), tagger.weights, len(begin))[number], first, tagger.transitions)
                    counted = worded[number]
                    sums = np.zeros((len(number) + 1, likely.shape[1] + 1))
                    np.cumsum(np.column_stack([likely * counted[:, None], counted]), axis=0, out=sums[1:])
                    sums = sums[bounds[1:]] - sums[bounds[:-1]]
                    with_words = sums[:, -1] > 0
                    best = np.where(with_words, sums[:, :-1].argmax(axis=1), -1)
                    score = np.where(with_words, sums[:, :-1].max(axis=1) / np.maximum(sums[:, -1], 1), 0)
                    label = likely.argmax(axis=1)
                    cut = np.append(True, label[1:] != label[:-1])
                    cut[bounds[:-1][bounds[:-1] < len(label)]] = True
                    start = np.flatnonzero(cut)
                    size = np.diff(np.append(start, len(label)))
                    of = np.searchsorted(start, bounds)
                    runs = pa.ListArray.from_arrays(of.astype(np.int32), pa.StructArray.from_arrays(
                        [pa.array(tagger.languages).take(pa.array(label[start])), pa.array(size.astype(np.int32))], ["lang", "words"]))
                else:
                    runs = pa.array(runs, pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())])))
                names = pa.array([*(tagger.languages if tagger else ()), UNKNOWN])
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(chunk.first, rows).columns, names.take(pa.array(best % len(names))), pa.array(np.clip(score, 0, 1)), runs],
                    names=[*batch.schema.names, "lang_pred", "score", "lang_runs"])

    out = documents.select(*own).mapInArrow(predict, schema)
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return out.select(*own, F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                      F.when(lettered, F.col("score")).otherwise(0.0).alias("score"),
                      F.when(lettered, F.col("lang_runs")).otherwise(F.array().cast("array<struct<lang:string,words:int>>")).alias("lang_runs"))


def held_out(key: Column) -> Column:
    """A third of all rows, by a checksum of the key, that training never sees."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def document_languages_job(spark, root: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    tagger = train(documents.where(~held_out(F.col("doc_id"))))
    return identify(documents.select("doc_id", "text"), tagger).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score")
