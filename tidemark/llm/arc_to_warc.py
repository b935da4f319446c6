"""Convert legacy ARC web archives to WARC, and read WARC files back.

An ARC record is one header line, whose fields depend on the version, and as
many bytes as the line declares.  The converter turns each into a WARC record
with an identifier, timestamp, type and digest of its own; pages whose content
was archived before become revisit records that point to the first one.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_run_dir

# Fields of the header line by ARC version; the last is the length of what follows.
HEADER_FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}
BREAK = "\r\n\r\n"
# Payloads below this size are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
RECORDS_PER_FILE = 20_000
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _bytes(column: str | Column) -> Column:
    return F.coalesce(column if isinstance(column, Column) else F.col(column), F.lit(b""))


def parse_arc(records: DataFrame) -> DataFrame:
    """ARC records as columns: ``key, url, ip, date, block, payload_at, payload_bytes, payload_digest``.

    ``records`` has a unique integer ``key``, the ARC ``version`` and the bytes
    of one ``record``.  ``block`` holds as many bytes as the header declares;
    its payload starts after the HTTP headers, or at once if there are none.
    A null record counts as empty.
    """
    lined = records.select("key", "version", _bytes("record").alias("record")).withColumn(
        "line", F.substring_index(F.col("record").cast("string"), "\n", 1)
    )
    fields = F.split("line", " ")

    def field(name: str) -> Column:
        places = F.create_map(
            *(F.lit(v) for version, names in HEADER_FIELDS.items() for v in (version, names.index(name) + 1))
        )
        return F.try_element_at(fields, places[F.col("version").cast("int")])

    length = F.coalesce(field("length").try_cast("int"), F.lit(0))
    blocks = lined.select(
        "key", *(field(name).alias(name) for name in ("url", "ip", "date")), F.substring("record", F.octet_length("line") + 2, length).alias("block")
    )
    text = F.col("block").cast("string")
    headers = F.when(F.startswith(text, F.lit("HTTP/")), F.octet_length(F.substring_index(text, BREAK, 1)) + len(BREAK)).otherwise(0)
    payload = F.substring("block", F.col("payload_at") + 1, F.octet_length("block"))
    return (
        blocks.withColumn("payload_at", F.least(headers, F.octet_length("block")))
        .withColumn("payload_bytes", F.octet_length(payload).cast("long"))
        .withColumn("payload_digest", F.sha2(payload, 256))
    )


def record_id(key: Column) -> Column:
    """A version 8 UUID that holds the 64-bit key."""
    digits = F.lpad(F.hex(key), 16, "0")
    parts = (digits.substr(1, 8), digits.substr(9, 4), F.concat(F.lit("8"), digits.substr(13, 3)), F.concat(F.lit("8"), digits.substr(16, 1), F.lit("00")), F.lit("0" * 12))
    return F.concat(F.lit("<urn:uuid:"), F.lower(F.concat_ws("-", *parts)), F.lit(">"))


def key_of(identifier: str) -> int:
    """The key in an identifier made by :func:`record_id`."""
    digits = re.sub("[^0-9a-f]", "", identifier.rpartition(":")[2])
    unsigned = int(digits[:12] + digits[13:16] + digits[17], 16)
    return unsigned - (1 << 64) if unsigned >> 63 else unsigned


def to_warc(parsed: DataFrame) -> DataFrame:
    """Parsed ARC records as WARC records, one binary ``warc`` each, without the closing blank lines.

    Of equal payloads of at least ``LEAST_REVISIT_BYTES``, the one with the
    smallest key is a response and the others revisit it.
    """
    first = (
        parsed.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("holders"))
        .where("holders > 1")
        .select("payload_digest", "first")
    )
    joined = parsed.join(first, "payload_digest", "left")
    revisit = F.col("first") < F.col("key")
    block = F.when(revisit, F.substring("block", F.lit(1), F.col("payload_at"))).otherwise(F.col("block"))
    date = F.date_format(F.try_to_timestamp("date", F.lit("yyyyMMddHHmmss")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    lines = (
        F.lit("WARC/1.0"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("key"))),
        F.concat(F.lit("WARC-Date: "), F.coalesce(date, F.lit("1970-01-01T00:00:00Z"))),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-IP-Address: "), F.col("ip")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("first")))),
        F.when(revisit, f"WARC-Profile: {PROFILE}"),
        F.concat(F.lit("X-Payload-Length: "), F.col("payload_bytes").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    header = F.concat(F.concat_ws("\r\n", *lines), F.lit(BREAK)).cast("binary")
    return joined.select(F.concat(header, block).alias("warc"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write binary ``warc`` records as gzipped WARC files into the new folder ``path``."""
    writer = records.select(F.col("warc").cast("string").alias("value")).write
    writer.option("lineSep", BREAK).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


WARC_SCHEMA = (
    "key long, record_type string, url string, date string, payload_bytes long, payload_digest string, refers_to long, payload binary"
)


def warc_records(data: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content block of every record in an open, unpacked WARC file."""
    while line := data.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := data.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(": ")
            headers[name.lower()] = value
        length = int(headers["content-length"])
        block = data.read(length)
        if len(block) < length:
            raise ValueError(f"record {headers.get('warc-record-id')} ends after {len(block)} of {length} bytes")
        yield headers, block


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of the gzipped WARC files in ``path`` that :func:`write_warc` wrote.

    Size and digest of a response are taken from the payload itself, those of a
    revisit from its headers.
    """

    def row(headers: dict[str, str], block: bytes) -> tuple:
        kind = headers["warc-type"]
        payload = block.partition(BREAK.encode())[2] if block.startswith(b"HTTP/") else block
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        if kind == "revisit":
            size, digest = int(headers["x-payload-length"]), headers["warc-payload-digest"].partition(":")[2]
        refers_to = key_of(headers["warc-refers-to"]) if "warc-refers-to" in headers else None
        return (
            key_of(headers["warc-record-id"]), kind, headers.get("warc-target-uri"), headers["warc-date"],
            size, digest, refers_to, payload if with_payload else None,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, WARC_SCHEMA.split(", "))])
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for headers, block in warc_records(gzip.open(io.BytesIO(content.as_py()))):
                    rows.append(row(headers, block))
                    size += len(block)
                    if size > 8 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(
                            [dict(zip(schema.names, r, strict=True)) for r in rows], schema
                        )
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, WARC_SCHEMA)


def split_arc(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, version and bytes of every record in an unpacked ARC file; its first record names the version."""
    at, version = 0, None
    while at < len(data):
        end = data.find(b"\n", at)
        if end <= at:
            at += 1
            if end < 0:
                return
            continue
        stop = end + 1 + int(data[at:end].rpartition(b" ")[2])
        if version is None:
            version = int(data[end + 1 : stop].split()[0])
        else:
            yield at, version, data[at:stop]
        at = stop


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ``.arc`` and ``.arc.gz`` files in ``path``, keyed by file and offset, for :func:`parse_arc`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                data = content.as_py()
                data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                for offset, version, record in split_arc(data):
                    yield pa.RecordBatch.from_pydict(
                        {"file": [name.as_py()], "at": [offset], "version": [version], "record": [record]}
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.arc*").load(path).select("path", "content")
    return files.mapInArrow(run, "file string, at long, version long, record binary").select(
        F.xxhash64("file", "at").alias("key"), "version", "record"
    )


def convert_archive(records: DataFrame, path: str | None = None) -> DataFrame:
    """Convert ARC records to WARC files in ``path`` and return what those files hold, without the payloads."""
    spark = records.sparkSession
    path = path or f"{new_run_dir(spark, 'warc')}/files"
    write_warc(to_warc(parse_arc(records)), path)
    return read_warc(spark, path, with_payload=False).drop("payload")
