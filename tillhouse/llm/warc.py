"""Read and write web archives (WARC 1.1, ISO 28500) with payload deduplication.

A *capture* is a row with ``page_id``, ``url``, ``date``, ``http_head`` and ``payload``. When writing
captures, only their headers are shuffled by payload digest. One capture per payload becomes the
``response``; the others are joined to it and become ``revisit`` records that reference it. Skew, such
as a payload shared by a third of the crawl, is handled by partial aggregation before the shuffle and
by splitting the hot key in the join.

All file I/O goes through Spark, so any storage that Spark supports works, and a retried task leaves
no partial output.
"""

from __future__ import annotations

import gzip
import io
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime
from hashlib import sha1
from math import ceil
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    desc,
    format_string,
    lit,
    lpad,
    md5,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.measures import null_to_zero
from tillhouse.functions.times import to_utc
from tillhouse.llm.tasks import SLICE_BYTES, Batches, map_batches
from tillhouse.operators.joins import explode_sequence, join_dimension, union_by_name
from tillhouse.operators.ranking import first_per_key
from tillhouse.sources.storage import Location, materialise

RECORD_SCHEMA = (
    "record_type string, record_id string, refers_to string, payload_digest string, "
    "page_id long, url string, date string, http_head binary, payload binary"
)
# The standard WARC profile for a revisit with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:invalid"
_HEADER_FIELDS = ("page_id", "url", "date", "http_head")
_HEADER_BYTES = 500
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 in upper-case base32 (RFC 4648), the encoding used in WARC files."""
    hex_chunks = regexp_extract_all(F.sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def pages_to_captures(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert ``page_id``, ``url`` and ``html`` rows to HTTP 200 captures. Null HTML is treated as empty."""
    payload = coalesce("html", lit("")).cast("binary")
    http_head_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return pages.select(
        "page_id",
        "url",
        lit(f"{to_utc(captured_at):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        format_string(http_head_template, F.length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame, output_dir: str, file_bytes: int = 2**28
) -> None:
    """Write one record per capture, with regenerated WARC headers, to ``.warc.gz`` files in a new directory.

    Among captures with the same payload, the one with the largest ``page_id`` is the response; null ids
    sort lowest, and the remaining header fields break ties. Exact duplicate rows become revisits too. A
    null payload is treated as empty and deduplicated like any other. Characters that are invalid in a
    header line are percent-encoded in the URL. The number of records per file is ``file_bytes`` divided
    by the mean uncompressed record size.
    """
    captures = captures.select(
        struct(*_HEADER_FIELDS).alias("header"),
        coalesce("payload", lit(b"")).alias("payload"),
    )
    captures = captures.withColumn("digest", payload_digest("payload"))
    headers = materialise(
        captures.select("digest", "header", F.length("payload").alias("size"))
    )
    revisit_counts = materialise(_find_revisits(headers))
    (mean_size,) = headers.agg(null_to_zero(avg("size")) + _HEADER_BYTES).first()

    # Join on digest and header rather than digest alone, so a common payload does not become a hot key.
    join_keys = ["digest", "header"]
    responses = [captures.join(revisit_counts, join_keys, "left_anti")]
    if not (
        duplicated_originals := revisit_counts.where(col("header") == col("original"))
    ).isEmpty():
        responses.append(
            first_per_key(
                captures.join(duplicated_originals, join_keys, "left_semi"),
                join_keys,
                ["digest"],
            )
        )
    revisits = explode_sequence(
        revisit_counts, join_keys, col("revisits"), "copy"
    ).drop("revisits")

    records = union_by_name([*responses, revisits]).withColumns(
        {
            "record_id": _record_id("header", coalesce("copy", lit(0))),
            "refers_to": when(
                col("original").isNotNull(), _record_id("original", lit(0))
            ),
        }
    )
    _write_gzip_members(
        map_batches(records, _to_gzip_members, "member binary"),
        output_dir,
        ceil(file_bytes / mean_size),
    )


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return each ``digest`` and ``header`` that has revisits, with the ``revisits`` count and ``original`` header."""
    digest_stats = headers.groupBy("digest").agg(
        F.max("header").alias("original"), count("*").alias("captures")
    )
    duplicates = join_dimension(
        headers, digest_stats.where("captures > 1"), "digest", "inner"
    )
    revisit_count = count("*") - (col("header") == col("original")).cast("int")
    return (
        duplicates.groupBy("digest", "header", "original")
        .agg(revisit_count.alias("revisits"))
        .where("revisits > 0")
    )


def _record_id(header: str, copy_index: Column) -> Column:
    """Build a deterministic name-based UUID, so a revisit can reference its response before that is written."""
    md5_hex = md5(concat_ws(" ", to_json(header), "digest", copy_index))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _to_gzip_members(batches: Batches) -> Batches:
    """Compress each record as its own gzip member so readers can seek to it, omitting the trailing zero byte."""
    for batch in batches:
        members = []
        for record in batch.to_struct_array():
            member = zlib.compress(
                _serialize_record(**record.as_py()), wbits=_GZIP_WBITS
            )
            # A member ends with its uncompressed size, whose top byte is 0 below 16 MiB. Otherwise append an empty member.
            members.append(
                (
                    member + zlib.compress(b"", wbits=_GZIP_WBITS)
                    if member[-1]
                    else member
                )[:-1]
            )
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _write_gzip_members(
    members: DataFrame, output_dir: str, records_per_file: int
) -> None:
    """Write members with Spark's text writer, which preserves raw bytes. The line separator restores the last byte."""
    writer = members.select(col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    location = Location(members.sparkSession, output_dir)
    for name in location.names():
        if name.endswith(".txt") and not (location / name).rename(
            location / f"{name.removesuffix('.txt')}.warc.gz"
        ):
            raise OSError(f"could not name the archive {name} in {output_dir}")


def _serialize_record(
    header: dict,
    digest: str,
    record_id: str,
    payload: bytes | None,
    original: dict | None,
    refers_to: str | None,
    **_,
) -> bytes:
    block = (header["http_head"] or b"") + (payload or b"")
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": header["date"],
        "WARC-Target-URI": _encode_target_uri(header),
        "Page-ID": header["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{b32encode(sha1(block).digest()).decode()}",
        "Content-Type": (
            "application/http; msgtype=response"
            if header["http_head"]
            else "application/octet-stream"
        ),
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": refers_to,
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": original["date"],
        }
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in fields.items() if value is not None],
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def _encode_target_uri(header: dict) -> str:
    return quote(header["url"] or PLACEHOLDER_URL, safe=_VISIBLE_ASCII)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read responses and revisits from ``.warc`` and ``.warc.gz`` files as ``RECORD_SCHEMA`` rows.

    A task loads a whole file, which must be under 2 GB, and parses it record by record. ``payload`` is
    null for revisits, and ``page_id`` is null for third-party archives. A corrupt file raises an error.
    """
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = (
        spark.read.format("binaryFile")
        .options(**options)
        .load(input_dir)
        .select("content")
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_batches(batches: Batches) -> Batches:
        records, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in _parse_records(
                io.BufferedReader(pa.BufferReader(content.as_buffer()))
            ):
                records.append(record)
                buffered_bytes += sum(
                    len(value)
                    for value in record.values()
                    if isinstance(value, bytes | str)
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return map_batches(files, parse_batches, RECORD_SCHEMA)


def _parse_records(file: io.BufferedReader) -> Iterator[dict]:
    stream = gzip.open(file) if file.peek().startswith(_GZIP_MAGIC) else file
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record cannot start with {line[:40]!r}")
        fields = _fields(stream)
        block = stream.read(length := int(fields["content-length"]))
        if len(block) != length:
            raise ValueError(f"the record {fields.get('warc-record-id')} is cut off")
        if (record_type := fields["warc-type"]) not in ("response", "revisit"):
            continue
        is_http = fields.get("content-type", "").startswith("application/http")
        http_head, separator, payload = (
            block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
        )
        url = fields.get("warc-target-uri", PLACEHOLDER_URL)
        yield {
            "record_type": record_type,
            "record_id": fields.get("warc-record-id"),
            "refers_to": fields.get("warc-refers-to"),
            "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2]
            or None,
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "url": None if url == PLACEHOLDER_URL else url,
            "date": fields.get("warc-date"),
            "http_head": http_head + separator,
            "payload": payload if record_type == "response" else None,
        }


def _fields(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the next blank line, keyed by lower-case name. Indented lines continue the previous field."""
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Copy ``inherited_cols``, such as ``payload``, to each revisit from the response with the same payload digest.

    ``original_page_id`` and ``original_record_id`` identify that response; if several match, the one with
    the largest ``page_id`` is used. Both are null for responses and for revisits with no matching response.
    """
    is_revisit = col("record_type") == "revisit"
    id_cols = {"original_page_id": "page_id", "original_record_id": "record_id"}
    responses = records.where(~is_revisit).select(
        "payload_digest", struct(*id_cols.values(), *inherited_cols).alias("original")
    )
    originals = first_per_key(
        responses,
        ["payload_digest"],
        [desc(f"original.{name}") for name in id_cols.values()],
    )
    revisits = records.where(is_revisit).select(
        "payload_digest", struct("*").alias("row")
    )
    row = col("row")
    for name, source in (id_cols | dict(zip(inherited_cols, inherited_cols))).items():
        row = row.withField(name, col("original")[source])
    resolved = (
        join_dimension(revisits, originals, "payload_digest")
        .select(row.alias("row"))
        .select("row.*")
    )
    return union_by_name(
        [resolved, records.where(~is_revisit.eqNullSafe(True)).drop(*id_cols)]
    )


def deduplicate_archives(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Rewrite the archives under ``input_dir``, e.g. from several crawls, so that each payload is stored once.

    Raises ``ValueError`` if a revisit has no response in any archive, because its payload would be lost.
    """
    captures = materialise(resolve_revisits(read_archives(spark, input_dir), "payload"))
    if orphan := captures.where(col("payload").isNull()).select("record_id").first():
        raise ValueError(
            f"no archive in {input_dir} has the response that {orphan.record_id} revisits"
        )
    write_archives(captures, output_dir)
