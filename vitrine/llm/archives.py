"""Web archives: legacy ARC files to WARC, and WARC files as tables.

An ARC file begins with a version block that names the fields of the header
lines to follow; each record is such a line, then as many bytes as it declares.
The conversion parses those lines by version and makes what WARC wants and ARC
lacks: record identifiers, ISO timestamps, record types and payload digests.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a header line by version of the archive; the address comes first and may hold spaces.
ARC_FIELDS = {
    b"1": ("ip", "date", "type", "length"),
    b"2": ("ip", "date", "type", "code", "checksum", "location", "offset", "filename", "length"),
}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, target_uri string, ip string, date string, content_type string, "
           "head binary, payload binary, payload_bytes long, payload_digest string")


def arc_records(data: bytes) -> Iterator[dict]:
    """The records of one ARC file, without its version block. A length that leads
    past the end, or to no header line, is an error that names the place."""
    line, _, _ = data.partition(b"\n")
    at = len(line) + 1
    version = data[at:].split(b" ", 1)[0]
    if version not in ARC_FIELDS:
        raise ValueError(f"unknown ARC version {version[:20]!r}")
    fields, archive = ARC_FIELDS[version], line.split(b" ")[0].decode(errors="replace")
    at += int(line.rsplit(b" ", 1)[1])
    while at < len(data):
        if data[at] in b"\r\n":  # a line end parts the records
            at += 1
            continue
        end = data.find(b"\n", at)
        parts = data[at:end].strip().rsplit(b" ", len(fields)) if end > 0 else []
        if len(parts) <= len(fields) or not parts[-1].isdigit() or end + 1 + int(parts[-1]) > len(data):
            raise ValueError(f"{archive}: no whole record at byte {at}")
        values = dict(zip(("url", *fields), (p.decode(errors="replace") for p in parts), strict=True))
        begin, until = end + 1, end + 1 + int(parts[-1])
        block = data[begin:until]
        cut = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
        payload = block[cut:] if cut != 3 else b""
        date = (values["date"] + "00000101000000"[len(values["date"]):])[:14]
        yield {
            "record_id": uuid.uuid5(uuid.NAMESPACE_URL, f"{archive}#{at}").urn,
            "target_uri": values["url"], "ip": values["ip"], "content_type": values["type"],
            "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:]}Z",
            "head": block[:cut] if cut != 3 else block, "payload": payload, "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest(),
        }
        at = until


def _table(rows: list[dict], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], t) for n, t in fields], names=[n for n, _ in fields])


def _in_batches(parse, fields):
    """Run ``parse`` on each archive and pass its records on in batches of about 8 MB."""
    def run(batches):
        for batch in batches:
            for data in batch.column(0):
                rows, size = [], 0
                for record in parse(data.as_py()):
                    rows.append(record)
                    size += len(record.get("payload") or b"")
                    if size > 8 << 20:
                        yield _table(rows, fields)
                        rows, size = [], 0
                yield _table(rows, fields)
    return run


_ARC_COLUMNS = [(n, {"binary": pa.binary(), "long": pa.int64()}.get(t, pa.string()))
                for n, t in (c.split() for c in RECORDS.split(", "))]


def read_arc(archives: DataFrame) -> DataFrame:
    """Records of ARC files, given as rows with a binary ``content``. Each has the
    identifier, timestamp and digest of its later WARC record; null contents are skipped."""
    return archives.where("content is not null").select("content").mapInArrow(_in_batches(arc_records, _ARC_COLUMNS), RECORDS)


def with_revisits(records: DataFrame, newest: Column, least_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to`` and ``refers_to_uri``: for all but one of the records with the same
    payload of at least ``least_bytes``, the one they repeat, which has the largest ``newest``.

    ``newest`` must be unique. Shorter payloads never repeat anything.
    """
    # Payloads stay out of the comparison: a page that is repeated often would bring them all to one task.
    keyed = records.where(F.col("payload_bytes") >= least_bytes).select("record_id", "payload_digest", "payload_bytes", "target_uri", newest.alias("_order"))
    kept = keyed.groupBy("payload_digest", "payload_bytes").agg(F.max(F.struct("_order", "record_id", "target_uri")).alias("_last"))
    revisits = keyed.join(kept, ["payload_digest", "payload_bytes"]).where(F.col("_order") < F.col("_last._order")).groupBy("record_id").agg(
        F.max("_last.record_id").alias("refers_to"), F.max("_last.target_uri").alias("refers_to_uri"))
    return records.join(revisits, "record_id", "left")


def write_warc(records: DataFrame, path: str, per_file: int = 5000) -> None:
    """Write gzipped WARC 1.1 files of at most ``per_file`` records below ``path``.

    A record with ``refers_to`` becomes a revisit: it keeps its headers and the
    length and digest of its payload, not the payload.
    """
    revisit = F.col("refers_to").isNotNull()
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    bare = lambda c: F.translate(c, "\r\n", "")
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", bare("target_uri")), line("WARC-IP-Address", bare("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        line("WARC-Refers-To-Target-URI", bare("refers_to_uri")), line("WARC-Profile", F.when(revisit, PROFILE)),
        line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        line("Content-Type", F.when(F.length("head") > 0, "application/http; msgtype=response").otherwise(bare("content_type"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    (records.select(F.concat(header.cast("binary"), block).cast("string").alias("value")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path))


def warc_records(data: bytes) -> Iterator[dict]:
    """The records of one WARC file by their declared lengths."""
    data, at = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data, 0
    while at < len(data):
        cut = data.find(b"\r\n\r\n", at)
        if not data.startswith(b"WARC/1.", at) or cut < 0:
            raise ValueError(f"no record at byte {at}")
        names = dict(x.split(": ", 1) for x in data[at:cut].decode(errors="replace").split("\r\n")[1:])
        at = cut + 4 + int(names["Content-Length"])
        block = data[cut + 4:at]
        if len(block) < int(names["Content-Length"]):
            raise ValueError(f"the record at byte {cut} is cut off")
        body = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
        payload = block[body:]
        revisit = names["WARC-Type"] == "revisit"
        yield {
            "record_id": names["WARC-Record-ID"].strip("<>"), "record_type": names["WARC-Type"],
            "target_uri": names.get("WARC-Target-URI"), "date": names.get("WARC-Date"),
            "payload": None if revisit else payload,
            "payload_bytes": int(names["X-Payload-Length"]) if revisit and "X-Payload-Length" in names else len(payload),
            "payload_digest": names["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
            "refers_to": names.get("WARC-Refers-To", "").strip("<>") or None, "refers_to_uri": names.get("WARC-Refers-To-Target-URI"),
        }
        at += 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files below ``path``; digests are taken anew where a payload is there."""
    names = "record_id record_type target_uri date payload payload_bytes payload_digest refers_to refers_to_uri".split()
    kinds = {"payload": ("binary", pa.binary()), "payload_bytes": ("long", pa.int64())}
    fields = [(n, kinds.get(n, ("", pa.string()))[1]) for n in names]
    schema = ", ".join(f"{n} {kinds.get(n, ('string',))[0]}" for n in names)
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_in_batches(warc_records, fields), schema)
