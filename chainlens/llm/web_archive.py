"""Web archives (WARC): crawled pages are written as archive files, and archives are read as captures.

A capture is a transaction of several records: the request, the response (or a revisit, which names
an earlier response with the same payload instead of repeating it), and metadata. Each record names
others of its transaction in ``WARC-Concurrent-To``. :func:`assemble_captures` follows these links and
returns one nested row per capture.

Archives are plain gzip files written and read by Spark's text source, so they can lie in any store.
"""

from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chainlens.llm.common import as_batches, batch_rows, stored

VERSION = "WARC/1.1"
EOL = "\r\n"
#: Files of an archive hold about this many records, so that many tasks can read it.
RECORDS_PER_FILE = 100_000

_TEXTS = pa.list_(pa.string())
_RECORD = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", _TEXTS), ("refers_to", pa.string()),
    ("uri", pa.string()), ("date", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
    ("intact", pa.bool_()), ("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary()),
])


# ---------------------------------------------------------------- writing


def _id(kind: str) -> Column:
    """A record id that stays the same when a task is repeated."""
    digest = F.md5(F.concat_ws("\n", F.lit(kind), F.coalesce(F.col("page_id").cast("string"), F.lit("")), "uri", "digest"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines of the fields that are not null."""
    return F.concat_ws("", *[
        F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"), F.lit(EOL))
        for name, value in fields])


def _record(kind: str | Column, headers: Column, block: Column) -> Column:
    """One record, but for its last byte: the text source ends each row with that line feed."""
    return F.concat(
        F.lit(VERSION + EOL), _lines(("WARC-Type", kind)), headers, _lines(("Content-Length", F.octet_length(block))),
        F.lit(EOL), block, F.lit(EOL + "\r"))


def _base32(digest: Column) -> Column:
    """Upper-case base32 of a SHA-1 in hex. Each 10 hex digits make 8 digits to the base of 32."""
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id, url, html``) as WARC files under ``folder``, which must not exist.

    Each page gives a request, a response and a metadata record that holds its ``page_id``. Of pages
    with equal payloads of at least ``least_bytes`` bytes, only the one with the smallest ``page_id`` is
    written out; the others become revisits of it. A null payload or URL counts as empty. Rows alike in
    all three columns are one capture. A null ``page_id`` ranks last. Other columns are ignored.
    """
    known = pages.select("page_id", F.coalesce("url", F.lit("")).alias("uri"), F.coalesce("html", F.lit("")).alias("html"))
    known = known.withColumns({"digest": F.sha1("html"), "bytes": F.octet_length("html")})
    rank = F.struct(F.col("page_id").isNull(), "page_id", "uri", _id("response").alias("id"))
    first = known.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(
        F.min(rank).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    # the payloads themselves are not shuffled by digest, where one popular page would fill a task
    repeats = known.select("page_id", "uri", "digest").join(first, "digest").select(
        _id("response").alias("response_id"), F.col("first.id").alias("original")).where("response_id != original").distinct()
    rows = known.withColumn("response_id", _id("response")).join(repeats, "response_id", "left")
    link, original = F.col("response_id"), F.col("original")
    common = [("WARC-Date", date), ("WARC-Target-URI", F.regexp_replace("uri", r"[\x00-\x20]", "%20"))]
    host = F.regexp_extract("uri", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#\s]*)", 1)
    path = F.regexp_replace(F.regexp_extract("uri", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#\s]*([^#]*)", 1), r"[\x00-\x20]", "%20")
    asked = F.concat(F.lit("GET "), F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)),
                     F.lit(" HTTP/1.1" + EOL), _lines(("Host", host)), F.lit(EOL))
    answered = F.concat(F.lit("HTTP/1.1 200 OK" + EOL), _lines(("Content-Type", "text/html; charset=utf-8"),
                                                               ("Content-Length", F.col("bytes"))), F.lit(EOL))
    request = _record("request", _lines(
        ("WARC-Record-ID", _id("request")), ("WARC-Concurrent-To", link), *common,
        ("Content-Type", "application/http;msgtype=request")), asked)
    response = _record(F.when(original.isNull(), "response").otherwise("revisit"), _lines(
        ("WARC-Record-ID", link), *common, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32(F.col("digest")))),
        ("WARC-Refers-To", original),
        ("WARC-Profile", F.when(original.isNotNull(), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", "application/http;msgtype=response")),
        F.when(original.isNull(), F.concat(answered, "html")).otherwise(answered))
    metadata = _record("metadata", _lines(
        ("WARC-Record-ID", _id("metadata")), ("WARC-Concurrent-To", link), *common, ("Content-Type", "application/warc-fields")),
        _lines(("page-id", F.col("page_id"))))
    rows.select(F.explode(F.array(request, response, metadata)).alias("value")).write.option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


# ---------------------------------------------------------------- reading


def _fields(lines: list[bytes]) -> list[tuple[str, str]]:
    """Names in lower case and values of header lines; a line that starts with a blank continues the last."""
    out: list[tuple[str, str]] = []
    for line in lines:
        text = line.decode("utf-8", "replace")
        if text[:1] in (" ", "\t") and out:
            out[-1] = (out[-1][0], f"{out[-1][1]} {text.strip()}")
        elif ":" in text:
            name, value = text.split(":", 1)
            out.append((name.strip().lower(), value.strip()))
    return out


def _parse(head: bytes, block: bytes) -> tuple:
    """One record. The payload of an HTTP message is what follows its own header lines."""
    fields = _fields(head.split(b"\r\n"))
    named = dict(fields)
    kind, payload, headers = named.get("warc-type"), block, []
    if "application/http" in named.get("content-type", ""):
        top, _, payload = block.partition(b"\r\n\r\n")
        headers = _fields(top.split(b"\r\n")[1:])
    elif "application/warc-fields" in named.get("content-type", ""):
        headers = _fields(block.split(b"\r\n"))
    stated = named.get("warc-payload-digest", "").removeprefix("sha1:") or None
    found, n_bytes = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    intact = stated in (None, found)
    if kind == "revisit":  # it has no payload of its own, only the header lines of the repeated answer
        length = dict(headers).get("content-length", "")
        found, n_bytes, intact = stated, int(length) if length.isdigit() else None, True
    return (named.get("warc-record-id"), kind, [v for k, v in fields if k == "warc-concurrent-to"], named.get("warc-refers-to"),
            named.get("warc-target-uri"), named.get("warc-date"), found, n_bytes, intact, list(dict(headers).items()), payload)


def _records(pieces, mark: bytes):
    """Records from the pieces of files between version marks, given in order as ``(file, piece)``.

    A payload may hold such a mark itself. ``Content-Length`` tells, and the pieces are joined again.
    """
    current, head, parts, size, missing = None, b"", [], 0, 0
    for file, piece in pieces:
        if file != current:
            current, missing = file, 0
        if missing > 0:
            parts.append(mark + piece)
            missing -= len(parts[-1])
        else:
            head, _, block = piece.partition(b"\r\n\r\n")
            length = dict(_fields(head.split(b"\r\n"))).get("content-length", "")
            if not length.isdigit():
                continue  # what comes before the first mark of a file
            size, parts = int(length), [block]
            missing = size - len(block)
        if missing <= 0:
            yield _parse(head, b"".join(parts)[:size])


def read_records(spark: SparkSession, folder: str, version: str = VERSION) -> DataFrame:
    """All records of the gzip archives under ``folder``, one row each.

    ``headers`` are those of the HTTP message or the fields of a metadata record, names in lower case.
    ``payload_digest`` is the SHA-1 of the payload in base32 and ``payload_bytes`` its length; revisits state both
    for the payload that they repeat. ``intact`` is false if a payload doesn't match its stated digest. A
    gzip file is read by one task as a stream, one record in memory at a time. A record cut off at the
    end of its file is left out.
    """
    mark = (version + EOL).encode()

    def parse(batches):
        return as_batches(_records(batch_rows(batches), mark), _RECORD, size=64)

    text = spark.read.option("lineSep", version + EOL).text(folder)
    return text.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(parse, from_arrow_schema(_RECORD))


def _by_id(a: Column, b: Column) -> Column:
    return F.when(a["record_id"] < b["record_id"], -1).otherwise(1)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id, response, requests, metadata``, each a record or a list of them.

    ``records`` are those of :func:`read_records`; without ``payload``, the captures have none either.
    A record belongs to the response or revisit that it names as concurrent, that names it, or that a
    record which it names belongs to. Records that lead to no response make a capture without one, by
    the first record that they name. A record delivered twice counts once. Records without an id are left out.
    """
    records = stored(records.where("record_id is not null").dropDuplicates(["record_id"]), "archive-records")
    is_answer = F.col("type").isin("response", "revisit", "resource", "conversion")
    names = records.select("record_id", is_answer.alias("is_answer"), F.explode(F.array_distinct(F.concat(
        F.array("record_id"), "concurrent_to"))).alias("name"))
    others = names.where("not is_answer")
    answers = names.where("is_answer").select("name", F.col("record_id").alias("capture_id"))
    direct = others.join(answers, "name").groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
    through = others.join(direct, "record_id").select("name", "capture_id")
    # the second step only adds records that the first has not placed
    indirect = others.join(direct, "record_id", "left_anti").join(through, "name").groupBy("record_id").agg(
        F.min("capture_id").alias("capture_id"))
    record = F.struct(*records.columns)
    parts = (
        records.where(~is_answer).join(direct.unionByName(indirect), "record_id", "left")
        .select(F.coalesce("capture_id", F.get("concurrent_to", 0), "record_id").alias("capture_id"), "type", record.alias("record"))
    )
    grouped = parts.groupBy("capture_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("type") == "request", F.col("record"))), _by_id).alias("requests"),
        F.array_sort(F.collect_list(F.when(F.col("type") != "request", F.col("record"))), _by_id).alias("metadata"))
    answer = records.where(is_answer).select(F.col("record_id").alias("capture_id"), record.alias("response"))
    return answer.join(grouped, "capture_id", "full").select("capture_id", "response", "requests", "metadata")
