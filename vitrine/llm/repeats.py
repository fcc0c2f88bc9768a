"""Removal of long passages that occur more than once in a corpus.

The work follows prefix-free parsing: a trigger found by a rolling hash cuts
the texts into overlapping phrases, repeated phrases are counted in a
dictionary, and only dictionary entries are compared in detail.

* The trigger of a window of ``length`` bytes is the ``anchor``-gram with the
  least hash inside it, so equal windows have equal triggers wherever they
  stand. Consecutive windows with one trigger form a phrase: their start
  positions, and as content all bytes that they cover. No phrase is longer
  than twice the window, however odd the text.
* All windows of a phrase whose content occurs twice are repeats. A phrase
  whose trigger occurs nowhere else holds none. What remains are phrases at
  the edges of repeated passages. One copy of each goes into the dictionary,
  with its bytes.
* Dictionary phrases are cut into slices of ``SLICE`` windows and then into
  single windows by the same rule: what all windows of a slice share takes the
  part of the trigger.

Where a sorted suffix array compares neighbours, this groups equal hashes, so
every step is a count by key that Spark combines before the shuffle; nothing
needs one sorted order of the whole corpus, and a passage in a third of all
documents is one key with a count. Keys are pairs of 64-bit hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.scratch import Scratch
from vitrine.llm.textbytes import Chunk, chunks, mix, prefix_hashes, span_hashes

SLICE = 16
_PLACE = np.uint64((1 << 28) - 1)


def _windowed_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the least value (its upper 36 bits; the first of equals) in
    each window of ``width`` values, from block-wise running minima."""
    n = len(values)
    keys = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    keys[:n] = (values & ~_PLACE) | np.arange(n, dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n - width + 1], ahead[width - 1:n])
    return (least & _PLACE).astype(np.int64)


def _phrases(chunk: Chunk, length: int, anchor: int) -> dict[str, np.ndarray] | None:
    """Text number, first and last window start, trigger position and hashes of each phrase."""
    data, offsets = chunk.data, chunk.offsets
    if len(data) < length:
        return None
    sums = prefix_hashes(data)
    at = np.arange(len(data) - anchor + 1)
    grams = span_hashes(sums, at, at + anchor)
    trigger = _windowed_argmin(grams, length - anchor + 1)
    text = np.repeat(np.arange(len(chunk)), np.diff(offsets))[:len(trigger)]
    inside = np.flatnonzero(at[:len(trigger)] + length <= offsets[1:][text])
    if not len(inside):
        return None
    own = trigger[inside]
    cuts = np.flatnonzero((np.diff(own) != 0) | (np.diff(inside) != 1))
    lo, hi = inside[np.append(0, cuts + 1)], inside[np.append(cuts, len(inside) - 1)]
    place, text = trigger[lo], text[lo]
    whole = mix(span_hashes(sums, lo, hi + length) + (place - lo).astype(np.uint64))
    begin = offsets[text]
    return {"text": text, "lo": lo - begin, "hi": hi - begin, "place": place - begin,
            "trigger": grams[place].view(np.int64), "content": whole.view(np.int64)}


def _phrase_table(documents: DataFrame, length: int, anchor: int) -> DataFrame:
    def parse(batches):
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                if found := _phrases(chunk, length, anchor):
                    ids = batch.column(0).take(pa.array(found.pop("text") + chunk.first))
                    yield pa.record_batch({"doc_id": ids} | {
                        k: v.astype(np.int32) if k in ("lo", "hi", "place") else v for k, v in found.items()})

    return documents.mapInArrow(parse, "doc_id long, lo int, hi int, place int, trigger long, content long")


def _ambiguous(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split counted units (trigger, content, copies): contents that occur twice,
    and one copy of each content whose trigger has several."""
    counted = units.groupBy("trigger", "content").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("doc_id", "phrase", "lo", "hi", "place")).alias("one"))
    several = (counted.groupBy("trigger").agg(F.min("content").alias("p"), F.max("content").alias("q"))
               .where("p < q").select("trigger"))
    open_ = counted.join(several, "trigger", "left_semi").select("trigger", "copies", "one.*")
    return counted.where("copies > 1").select("trigger", "content"), open_


def _cut(units: DataFrame, length: int, width: int) -> DataFrame:
    """Cut units with their bytes into slices of ``width`` windows, aligned at the trigger.

    ``units``: trigger, copies, doc_id, phrase, lo, hi, place, piece; ``piece``
    starts at byte ``phrase`` of the document.
    """
    def cut(batches):
        for batch in batches:
            column = dict(zip(batch.schema.names, batch.columns, strict=True))
            for chunk in chunks(column["piece"]):
                rows = slice(chunk.first, chunk.first + len(chunk))
                lo, hi, place, phrase, trigger = (column[k].to_numpy()[rows].astype(np.int64)
                                                  for k in ("lo", "hi", "place", "phrase", "trigger"))
                first, last = (place - hi) // width, (place - lo) // width  # distances to the trigger, in slices
                number = last - first + 1
                of = np.repeat(np.arange(len(chunk)), number)
                block = np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number) + first[of]
                a = np.maximum(lo[of], place[of] - block * width - width + 1)
                b = np.minimum(hi[of], place[of] - block * width)
                shift = (chunk.offsets[:-1] - phrase)[of]
                sums = prefix_hashes(chunk.data)
                core = place[of] - block * width + shift
                shared = mix(span_hashes(sums, core, core + length - width + 1) + mix(
                    trigger.view(np.uint64)[of] + block.astype(np.uint64)))
                whole = mix(span_hashes(sums, a + shift, b + length + shift) + (place[of] - a).astype(np.uint64))
                take = pa.array(of + chunk.first)
                yield pa.record_batch({
                    "doc_id": column["doc_id"].take(take), "phrase": column["phrase"].take(take),
                    "lo": a.astype(np.int32), "hi": b.astype(np.int32), "place": column["place"].take(take),
                    "copies": column["copies"].take(take),
                    "trigger": shared.view(np.int64), "content": whole.view(np.int64)})

    return units.select("trigger", "copies", "doc_id", "phrase", "lo", "hi", "place", "piece").mapInArrow(
        cut, "doc_id long, phrase int, lo int, hi int, place int, copies long, trigger long, content long")


def _pieces(documents: DataFrame, dictionary: DataFrame, length: int) -> DataFrame:
    """Add to each dictionary phrase the bytes that its windows cover."""
    spans = dictionary.groupBy("doc_id").agg(
        F.collect_list(F.struct("trigger", "copies", "phrase", "lo", "hi", "place")).alias("phrases"))
    found = documents.join(spans, "doc_id").select("doc_id", F.encode("text", "UTF-8").alias("data"), F.explode("phrases").alias("u"))
    return found.select("doc_id", "u.*", F.substring("data", F.col("u.lo") + 1, F.col("u.hi") - F.col("u.lo") + length).alias("piece"))


def repeated_spans(documents: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, spans) of the documents that share a string of ``length`` bytes with
    another place, in another document or their own.

    ``spans`` is an array of (start, end): maximal byte ranges of the UTF-8 text,
    in order, covered by strings of ``length`` bytes that also start elsewhere.
    Strings don't cross documents. Texts that are null or shorter than
    ``length`` have no spans; rows with a null doc_id are left out, and doc_id
    must be unique. Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "repeats")
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    phrases = scratch.keep(_phrase_table(documents, length, length * 8 // 25), "phrases")
    units = phrases.select("*", F.col("lo").alias("phrase"), F.lit(1).cast("long").alias("copies"))
    twice, open_ = _ambiguous(units)
    found = [phrases.join(twice, ["trigger", "content"], "left_semi").select("doc_id", "lo", "hi")]
    dictionary = scratch.keep(_pieces(documents, open_, length), "dictionary")
    pieces = dictionary
    for width in (SLICE, 1):
        slices = scratch.keep(_cut(pieces, length, width), "slices")
        twice, open_ = _ambiguous(slices)
        found.append(slices.where("copies = 1").join(twice, ["trigger", "content"], "left_semi").select("doc_id", "lo", "hi"))
        if width > 1:
            pieces = open_.join(dictionary.select("doc_id", "phrase", "piece"), ["doc_id", "phrase"])
    ranges = found[0].unionByName(found[1]).unionByName(found[2])
    spans = ranges.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("lo").alias("start"), (F.col("hi") + length).alias("end")))).alias("spans"))
    return spans.select("doc_id", _merged("spans").alias("spans"))


def _merged(spans: str):
    """Join overlapping and touching ranges of a sorted array."""
    @F.pandas_udf("array<struct<start:int,end:int>>")
    def merge(column):
        def one(ranges):
            start = np.array([r["start"] for r in ranges])
            end = np.maximum.accumulate([r["end"] for r in ranges])
            new = np.append(True, start[1:] > end[:-1])
            last = np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)
            return [{"start": a, "end": b} for a, b in zip(start[new].tolist(), end[last].tolist(), strict=True)]
        return column.map(one)
    return merge(spans)


def _kept(data: bytes, spans) -> bytes:
    at, parts = 0, []
    for span in spans if spans is not None else ():
        parts.append(data[at:span["start"]])
        at = span["end"]
    return b"".join([*parts, data[at:]])


def without_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """``documents`` with every repeated passage cut out of ``text``.

    Bytes of a character that a cut has split go as well. Documents of which
    nothing but white space is left are dropped, unless they came that way.
    All columns are kept; an existing ``n_chars`` is counted anew.
    """
    @F.pandas_udf("string")
    def cut(text, spans):
        return text.combine(spans, lambda t, s: _kept(t.encode(), s).decode(errors="ignore"))

    spans = repeated_spans(documents, length).select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans"))
    joined = documents.join(spans, documents["doc_id"] == F.col("_doc"), "left")
    hit = F.col("_spans").isNotNull()
    text = joined.withColumn("text", F.when(hit, cut(F.when(hit, F.col("text")).otherwise(""), "_spans")).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        text = text.withColumn("n_chars", F.when(hit, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return text.where(~hit | F.col("text").rlike(r"\S")).select(*documents.columns)


def repeated_passages_job(spark, root: str) -> DataFrame:
    """What stays of every document when strings of 400 bytes that occur twice are removed."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")

    def digest(batches):
        for batch in batches:
            ids, texts, spans = batch.columns
            rows = []
            for text, own in zip(texts.cast(pa.binary()), spans, strict=True):
                data, own = text.as_py() or b"", own.as_py()
                kept = _kept(data, own)
                rows.append((len(data), len(data) - len(kept), len(own or ()), hashlib.sha256(kept).hexdigest()))
            sizes = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.record_batch([ids, *(pa.array(v, t) for v, t in zip(
                sizes, (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return (documents.join(repeated_spans(documents), "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
