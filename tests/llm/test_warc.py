"""Tests for WARC writing, reading and capture assembly. All pages and records are synthetic."""

import gzip
import zlib

from pyspark.sql import functions as F

from postlake.llm import captures
from postlake.llm.captures import assemble_captures, resolve_revisits
from postlake.llm.warc import read_records, write_archives

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_type, record_id, *concurrent_to, block=b"", extra=""):
    concurrent_headers = "".join(
        f"WARC-Concurrent-To: <{other_id}>\r\n" for other_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}{extra}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def summarize_captures(captures_df):
    def concat_ids(records):
        return "".join(record.record_id for record in records)

    rows = captures_df.collect()
    return sorted(
        (
            r.capture_id,
            r.response is not None,
            concat_ids(r.requests),
            concat_ids(r.metadata),
        )
        for r in rows
    )


def test_payloads_round_trip_byte_for_byte(spark, tmp_path):
    nested = make_warc_record("response", "inner", block=b"x").decode()
    htmls = [
        f"<p>\n{nested}{nested}",
        "ünï 😀\0\r\n\r\n",
        "",
        None,
        "\nWARC/",
        "long " * 3_500_000,
    ]
    rows = [(n, f"http://example.org/{n} é\r\n", html) for n, html in enumerate(htmls)]
    write_archives(
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2), str(tmp_path / "out")
    )

    assembled = assemble_captures(read_records(spark, str(tmp_path / "out"))).collect()
    assembled.sort(key=lambda capture: capture.response.target_uri)
    assert [bytes(c.response.payload) for c in assembled] == [
        (html or "").encode() for html in htmls
    ]
    for n, capture in enumerate(assembled):
        assert [record.http_line for record in capture.requests] == [
            f"GET /{n}%20%C3%A9%0D%0A HTTP/1.1"
        ]
        assert [record.fields for record in capture.metadata] == [[("page-id", str(n))]]


def test_each_record_is_a_gzip_member(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, None, "a"), (2, None, "b")], PAGE_SCHEMA
    ).coalesce(1)
    write_archives(pages, str(tmp_path / "out"))
    (archive_path,) = (tmp_path / "out").glob("*.warc.gz")

    remaining, members = archive_path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
        assert decompressor.eof
    assert len(members) == 6
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )


def test_concurrent_to_links_resolve_bidirectionally_across_files(
    spark, tmp_path, either_size
):
    first = [
        make_warc_record("warcinfo", "i"),
        make_warc_record("request", "q1", "r1"),
        make_warc_record("response", "r2", "q2"),
    ]
    first += [
        make_warc_record("metadata", "m2", "q2", "gone"),
        make_warc_record("request", "lost", "gone"),
    ]
    second = [
        make_warc_record("response", "r1"),
        make_warc_record("request", "q2"),
        make_warc_record("metadata", "m3", "m2"),
    ]
    second += [
        make_warc_record("metadata", "both", "r2", "r1"),
        make_warc_record("response", "alone"),
        *first[1:3],
    ]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(first)))
    (tmp_path / "b.warc").write_bytes(b"".join(second))

    assert summarize_captures(
        assemble_captures(read_records(spark, str(tmp_path)))
    ) == [
        ("<alone>", True, "", ""),
        ("<lost>", False, "<lost>", ""),
        ("<r1>", True, "<q1>", "<both>"),
        ("<r2>", True, "<q2>", "<m2><m3>"),
    ]


def test_oversized_capture_is_split_across_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(captures, "MAX_COMPANIONS", 10)
    metadata_records = b"".join(
        make_warc_record("metadata", f"m{n}", "r") for n in range(45)
    )
    (tmp_path / "a.warc").write_bytes(
        make_warc_record("response", "r") + metadata_records
    )

    rows = (
        assemble_captures(read_records(spark, str(tmp_path))).orderBy("part").collect()
    )
    assert [(row.part, row.response is not None) for row in rows] == [
        (n, n == 0) for n in range(5)
    ]
    assert sum(len(row.metadata) for row in rows) == 45


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    # Deliberately corrupt: a non-numeric Content-Length and a file truncated mid-record.
    folded_header_record = make_warc_record(
        "response", "b", block=b"\xff\xfe", extra="WARC-Date:\r\n 2024-03-01\r\n"
    )
    content = (
        make_warc_record("response", "a").replace(b"Length: 0", b"Length: ?")
        + folded_header_record
    )
    (tmp_path / "a.warc").write_bytes(
        content + make_warc_record("response", "c", block=b"x" * 50)[:-20]
    )

    rows = read_records(spark, str(tmp_path)).collect()
    assert [row.error for row in rows] == ["no valid Content-Length", None, "cut off"]
    assert (rows[1].date, bytes(rows[1].payload)) == ("2024-03-01", b"\xff\xfe")


def test_handles_edge_case_rows(spark, tmp_path, either_size):
    html = "x" * 100
    rows = [
        (7, None, html),
        (7, None, html),
        (None, None, html),
        *((n, None, html) for n in range(8, 20)),
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA).withColumns(
        {"digest": F.lit(1), "first": F.lit(2)}
    )
    write_archives(pages, str(tmp_path / "out"))

    resolved = resolve_revisits(
        assemble_captures(read_records(spark, str(tmp_path / "out")))
    ).collect()
    original_page_ids = [
        row.original.metadata[0].fields[0].value for row in resolved if row.original
    ]
    assert (len(resolved), original_page_ids) == (14, ["7"] * 13)
    assert all((row.response.payload is None) == bool(row.original) for row in resolved)
