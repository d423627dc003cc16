"""WARC archives of web pages: a deduplicating writer and a reader that salvages damaged files.

Every record is a gzip member of its own, so that damage to one leaves the others readable.

The reader checks every record (version line, length, closing blank lines, digest).  After a
failed check it looks for the next valid gzip member or version line, goes on from there, and
reports the bytes it had to leave out.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.shared import table, tidy, utf8
from comptoir.session import new_run_dir

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 10_000
END = "\r\n\r\n"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
GZIP = b"\x1f\x8b\x08"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
VERSION = re.compile(rb"WARC/1\.[01]\r\n")


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte, which is always zero."""
    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            members = []
            for record in batch.column(0).slice(start, 100).to_pylist():
                member = gzip.compress(record, mtime=0)
                # A member ends with its unpacked length; that of an empty one ends with zero, whatever the record's size.
                members.append((member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes one record for each row of ``pages`` (``page_id``, ``url``, ``html``) to the new ``folder``.

    Of rows with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, those with the smallest
    ``page_id`` are responses and the others revisits that refer to it.  Smaller payloads are always
    responses.  A null ``html`` is an empty payload, a null ``url`` is left out; rows with a null id
    are written too, and never referred to.  The files are gzip archives, though their names end in ``.txt``.
    """
    rows = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", "%0D%0A").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"), F.sha2(utf8("html"), 256).alias("digest"),
                        F.octet_length(F.coalesce("html", F.lit(""))).alias("size"))
    firsts = rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def header(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    page = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    common = [F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
              header("WARC-Record-ID", page("page_id")), header("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
              F.coalesce(header("WARC-Target-URI", F.col("url")), F.lit("")),
              header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
              header("Payload-Length", F.col("size").cast("string"))]
    response = [header("Content-Type", F.lit("application/http; msgtype=response")),
                header("Content-Length", (F.col("size") + len(HTTP_HEADER)).cast("string")),
                F.lit("\r\n" + HTTP_HEADER), F.col("html")]
    reference = [header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                 header("WARC-Refers-To", page("first")), header("Content-Length", F.lit("0")), F.lit("\r\n")]
    records = rows.join(firsts, "digest", "left").select(F.concat(
        *common, F.when(revisit, F.concat(*reference)).otherwise(F.concat(*response)), F.lit(END)).cast("binary").alias("value"))
    # The text writer puts bytes down as they are; its line separator is the last byte of every member.
    records.mapInArrow(tidy(_members), "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\0").option(
        "compression", "none").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _record(data: bytes, at: int) -> tuple[dict, int] | str:
    """The record at ``at`` and where it ends, or what is wrong with it."""
    if not VERSION.match(data, at):
        return "no version line"
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        return "unfinished header"
    fields = {}
    for line in data[at:head].split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not fields.get("content-length", "").isdecimal():
        return "no length"
    start = head + 4
    end = start + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return "wrong length"
    block = data[start:end]
    if "application/http" in fields.get("content-type", ""):
        block = block[block.find(b"\r\n\r\n") + 4:]
    digest = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") != "revisit":
        found = hashlib.sha256(block).hexdigest()
        if digest.startswith("sha256:") and digest != f"sha256:{found}":
            return "wrong digest"
        digest = f"sha256:{found}"
    return {"type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"), "url": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "digest": digest.removeprefix("sha256:"),
            "payload_bytes": int(fields.get("payload-length") or len(block)), "payload": block}, end + 4


def _records(data: bytes, shift: int = 0, scale: bool = True) -> Iterator[dict]:
    """Records and gaps of uncompressed ``data``; offsets count from ``shift``."""
    at = 0
    while at < len(data):
        found = _record(data, at)
        if isinstance(found, tuple):
            record, end = found
            yield {"offset": shift + at * scale, "length": end - at, **record}
            at = end
            continue
        start, reason = at, found
        # The next version line with a valid record behind it; anything before it is lost.
        at = len(data)
        for line in VERSION.finditer(data, start + 1):
            if isinstance(_record(data, line.start()), tuple):
                at = line.start()
                break
        yield {"offset": shift + start * scale, "length": at - start, "problem": reason}


def _unpacked(data: bytes, start: int) -> tuple[bytes, int | None]:
    """What a gzip member at ``start`` holds, up to any damage, and where it ends if it has none."""
    member, made, at = zlib.decompressobj(31), [], start
    try:
        while at < len(data) and not member.eof:
            made.append(member.decompress(data[at:at + 65536]))
            at += 65536
    except zlib.error:
        return b"".join(made), None
    return b"".join(made), min(at, len(data)) - len(member.unused_data) if member.eof else None


def _packed_records(data: bytes) -> Iterator[dict]:
    """Records and gaps of a gzip archive."""
    at = lost = 0
    while (start := data.find(GZIP, at)) >= 0:
        plain, end = _unpacked(data, start)
        at = end or start + 1
        if end or VERSION.match(plain):
            if start > lost:
                yield {"offset": lost, "length": start - lost, "problem": "damaged member"}
            yield from _records(plain, start, False)
            lost = at
    if lost < len(data):
        yield {"offset": lost, "length": len(data) - lost, "problem": "damaged member"}


def salvage(data: bytes) -> Iterator[dict]:
    """All records of one archive, plain or gzip, in order, and its gaps (with ``problem`` set).

    An archive with a damaged beginning is read in the way that finds more records.
    In gzip archives ``offset`` is that of the member, and a gap inside a member that
    unpacks has the member's offset and the gap's unpacked length.
    """
    packed = data.startswith(GZIP)
    if not packed and GZIP in data and not VERSION.match(data):
        plain_count, packed_count = (sum("problem" not in row for row in read(data)) for read in (_records, _packed_records))
        packed = packed_count > plain_count
    yield from _packed_records(data) if packed else _records(data)


RECORD = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
                    ("type", pa.string()), ("record_id", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                    ("digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
RECORD_SCHEMA = ("file string, offset bigint, length bigint, problem string, type string, record_id string, url string, "
                 "refers_to string, digest string, payload_bytes bigint, payload binary")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            name, rows, held = batch.column(0)[i].as_py(), [], 0
            for row in salvage(batch.column(1)[i].as_py()):
                rows.append({"file": name, **row})
                held += row["length"]
                if held > 1 << 24:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, RECORD)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record and each gap of the archives in ``folder`` (files of less than 2 GB)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(_read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes ``pages`` as archives (in a new run folder by default) and reads one row per page back."""
    folder = folder or new_run_dir(pages.sparkSession, "warc")
    write_archives(pages, folder)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d*)>$", 1).try_cast("bigint")
    return read_archives(pages.sparkSession, folder).where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``pages`` table written as WARC archives and read back."""
    return archive_pages(table(spark, data_dir, "pages"))
