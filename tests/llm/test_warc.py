from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.helpers import utc_timestamp, create_df, collect_rows, values
from tests.llm.corpus import with_clashing_columns, check_and_drop_clashing_columns
from tillhouse.llm import warc
from tillhouse.llm.jobs import archive_pages

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages. One payload mimics WARC record framing, and one URL attempts header injection.
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>é</p>"),
    (7, "http://b.example/", "<p>é</p>"),
    (None, None, "<p>é</p>"),
    (2, "http://c.example/", None),
    (3, "http://c.example/", ""),
    (4, "http://d.example/", "twin"),
    (4, "http://d.example/", "twin"),
    (4, "http://d.example/", "twin"),
    (
        4,
        "http://e.example/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
    ),
    (5, "http://f.example/", "long " * 3_500_000),
]


def write(
    pages: list[tuple], output_dir: str, date: str = "2025-01-02 03:04:05"
) -> None:
    pages_df = with_clashing_columns(
        create_df(PAGE_SCHEMA, pages), "payload", "digest", "header"
    )
    warc.write_archives(
        warc.pages_to_captures(pages_df, utc_timestamp(date)), output_dir
    )


def members(archive_dir: str) -> list[bytes]:
    gzip_members = []
    for path in Path(archive_dir).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            gzip_members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    return [member for member in gzip_members if member]


@pytest.mark.parametrize("broadcast_bytes", ["10MB", "-1"])
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, output, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    write(EDGE_CASE_PAGES, output)
    records = with_clashing_columns(
        warc.read_archives(spark, output), "original", "original_page_id"
    )
    rows = check_and_drop_clashing_columns(warc.resolve_revisits(records, "payload"))
    assert Counter(
        (row["page_id"], row["payload"].decode()) for row in rows
    ) == Counter((page_id, html or "") for page_id, _, html in EDGE_CASE_PAGES)
    revisits = [
        (row["page_id"], row["original_page_id"])
        for row in rows
        if row["record_type"] == "revisit"
    ]
    assert Counter(revisits) == Counter([(1, 7), (None, 7), (2, 3), (4, 4), (4, 4)])
    assert all(row["refers_to"] == row["original_record_id"] for row in rows)
    assert (
        len({row["record_id"] for row in rows})
        == len(members(output))
        == len(EDGE_CASE_PAGES)
    )
    assert {None, "http://e.example/%0D%0AWARC-Type:%20revisit"} < {
        row["url"] for row in rows
    }
    assert b"".join(members(output)).count("<p>é</p>".encode()) == 1


def test_records_conform_to_warc_spec(output):
    write(
        [(1, "http://a.example/", "hello"), (2, "http://b.example/", "hello")], output
    )
    records = {}
    for member in members(output):
        header, _, body = member.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = body[: int(fields["Content-Length"])]
        assert (version, body[len(block) :]) == ("WARC/1.1", b"\r\n\r\n")
        assert (
            fields["WARC-Block-Digest"]
            == f"sha1:{b32encode(sha1(block).digest()).decode()}"
        )
        assert fields["WARC-Payload-Digest"] == "sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N"
        assert block.endswith(
            b"Content-Length: 5\r\n\r\n"
            + b"hello" * (fields["WARC-Type"] == "response")
        )
        records[fields["WARC-Type"]] = fields
    assert records["revisit"]["WARC-Refers-To"] == records["response"]["WARC-Record-ID"]
    assert records["revisit"]["WARC-Refers-To-Target-URI"] == "http://b.example/"
    assert (
        records["revisit"]["WARC-Refers-To-Date"]
        == records["response"]["WARC-Date"]
        == "2025-01-02T03:04:05Z"
    )


def test_large_partition_is_split_into_size_limited_files(output):
    pages = create_df(
        PAGE_SCHEMA, [(page_id, "u", f"{page_id:04}" * 250) for page_id in range(100)]
    ).coalesce(1)
    warc.write_archives(
        warc.pages_to_captures(pages, utc_timestamp("2025-01-01")),
        output,
        file_bytes=30_000,
    )
    sizes = [
        len(gzip.decompress(path.read_bytes()))
        for path in Path(output).glob("*.warc.gz")
    ]
    assert len(sizes) == 5 and max(sizes) <= 30_000


def test_deduplicates_archives_across_crawls(spark, tmp_path):
    write(
        [(1, "u1", "same"), (2, "u2", "same"), (3, "u3", "own")],
        f"{tmp_path}/crawls/january",
    )
    write([(4, "u4", "same")], f"{tmp_path}/crawls/march", "2025-03-01")
    (tmp_path / "crawls" / "foreign.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n u5\r\nContent-Length: 3\r\n\r\nown\r\n\r\n"
    )
    warc.deduplicate_archives(spark, f"{tmp_path}/crawls", f"{tmp_path}/merged")
    merged = warc.resolve_revisits(warc.read_archives(spark, f"{tmp_path}/merged"))
    assert values(merged, "url", "date", "payload", "original_page_id") == [
        ("u1", "2025-01-02T03:04:05Z", None, 4),
        ("u2", "2025-01-02T03:04:05Z", None, 4),
        ("u3", "2025-01-02T03:04:05Z", b"own", None),
        ("u4", "2025-03-01T00:00:00Z", b"same", None),
        ("u5", None, None, 3),
    ]


def test_orphaned_revisits_and_truncated_records_raise(spark, tmp_path):
    # Synthetic archives that are intentionally malformed.
    (tmp_path / "a.warc").write_bytes(
        b"WARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    with pytest.raises(ValueError, match="revisits"):
        warc.deduplicate_archives(spark, str(tmp_path), f"{tmp_path}/merged")
    (tmp_path / "b.warc").write_bytes(
        b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 99\r\n\r\nshort"
    )
    with pytest.raises(PythonException, match="cut off"):
        warc.read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("count", [0, 3000])
def test_job_reports_archived_record_metadata(spark, tmp_path, count):
    htmls = [
        "common" if page_id % 3 == 0 else f"päge {page_id // 2}"
        for page_id in range(count)
    ]
    pages = create_df(
        PAGE_SCHEMA, [(page_id, "u", html) for page_id, html in enumerate(htmls)]
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    last_id_by_html = {html: page_id for page_id, html in enumerate(htmls)}
    assert sorted(
        collect_rows(archive_pages(spark, str(tmp_path))),
        key=lambda row: row["page_id"],
    ) == [
        {
            "page_id": page_id,
            "payload_bytes": len(html.encode()),
            "payload_digest": b32encode(sha1(html.encode()).digest()).decode(),
            "record_type": (
                "response" if last_id_by_html[html] == page_id else "revisit"
            ),
            "refers_to": (
                None if last_id_by_html[html] == page_id else last_id_by_html[html]
            ),
        }
        for page_id, html in enumerate(htmls)
    ]
