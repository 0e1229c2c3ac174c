"""Test writing, normalising and reading WARC archives. All pages and corrupt archives are synthetic."""

import gzip
import json
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace.llm import warc
from millrace.llm.warc_files import (
    CorruptArchiveError,
    normalise_archive,
    parse_http_message,
)
from tests.llm.plain import payload_length_and_digest
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"


def make_external_record(record_number: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: file:{record_number}\r\nNote: two\r\n lines\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def round_trip(pages, folder: Path, **options):
    warc.write_archives(pages, str(folder / "as written"), **options)
    warc.normalise_archives(
        pages.sparkSession, str(folder / "as written"), str(folder / "normalised é")
    )
    return warc.read_records(
        pages.sparkSession, str(folder / "normalised é"), range_bytes=1000
    )


def test_pages_round_trip_with_revisits_for_duplicate_payloads(spark, tmp_path):
    long_html = generate_text(500_000, 1)
    responses = [
        (1, "u:1", "<p>same"),
        (2, None, WARC_LIKE_PAYLOAD),
        (3, "u:3", None),
        (4, "u:4", long_html),
    ]
    responses += [(1, "u:1", "<p>same"), (None, "u:none", "no id")]
    revisits = {
        (9, "u:9", "<p>same"): 1,
        (None, "u:n", "<p>same"): 1,
        (8, "u:8", ""): 3,
        (7, "u:7", long_html): 4,
    }
    pages = with_conflicting_columns(
        make_df(spark, [*revisits, *responses], PAGES_SCHEMA),
        "page",
        "original",
        "record",
    )
    records = round_trip(pages, tmp_path)
    expected = [
        (id_, url, html or "", *payload_length_and_digest(html), "response", None)
        for id_, url, html in responses
    ]
    expected += [
        (id_, url, None, *payload_length_and_digest(html), "revisit", refers_to)
        for (id_, url, html), refers_to in revisits.items()
    ]
    assert_same_rows(warc.records_to_pages(records), expected)

    headers = [row.fields for row in records.select("fields").collect()]
    page_id_by_record_id = {
        fields["warc-record-id"]: fields.get("page-id") for fields in headers
    }
    assert sorted(
        page_id_by_record_id[fields["warc-refers-to"]]
        for fields in headers
        if "warc-refers-to" in fields
    ) == [*"1134"]
    for archive in (tmp_path / "as written").iterdir():
        decompressor = zlib.decompressobj(wbits=31)
        assert (
            decompressor.decompress(archive.read_bytes()).startswith(b"WARC/1.1\r\n")
            and not decompressor.unused_data
        )


def test_deduplicates_only_payloads_of_at_least_min_revisit_bytes(
    spark, tmp_path, as_if_large
):
    rows = [(n, "u:a\r\nWARC-Type: x", "ab" if n < 3 else "abc") for n in range(400)]
    pages = warc.records_to_pages(
        round_trip(make_df(spark, rows, PAGES_SCHEMA), tmp_path, min_revisit_bytes=3)
    )
    url = "u:a%0D%0AWARC-Type:%20x"
    counts = pages.groupBy("url", "record_type", "refers_to").count()
    assert_same_rows(counts, [(url, "response", None, 4), (url, "revisit", 3, 396)])


def test_resolve_revisits_restores_html_unless_response_is_missing(
    spark, tmp_path, as_if_large
):
    rows = [
        (1, "u:1", "<p>é"),
        (2, "u:2", "<p>é"),
        (2, "u:2", "<p>é"),
        (3, "u:3", ""),
        (4, "u:4", ""),
        (5, "u:5", "x"),
    ]
    pages = warc.records_to_pages(
        round_trip(
            make_df(
                spark, [*rows, rows[0], (6, "u:6", "y"), (7, "u:7", "y")], PAGES_SCHEMA
            ),
            tmp_path,
        )
    )
    restored = warc.resolve_revisits(pages.filter(F.col("page_id") != 6))
    assert restored.columns == pages.columns
    assert_same_rows(
        restored.select("page_id", "url", "html"), [*rows, rows[0], (7, "u:7", None)]
    )


@pytest.mark.parametrize("line_end", [b"\r\n", b"\n"])
def test_http_body_starts_after_first_blank_line_with_crlf_or_lf(line_end):
    header = line_end.join([b"HTTP/1.0 200 OK", b"Server: old"])
    body = b"\none\r\n\r\ntwo\n\n"
    assert parse_http_message(header + 2 * line_end + body) == ({"server": "old"}, body)
    assert parse_http_message(header) == ({"server": "old"}, b"")


def test_each_record_becomes_gzip_member_at_indexed_offset(spark, tmp_path):
    records = [make_external_record(n, bytes(range(256)) * n) for n in range(6)]
    raw_archive = b"".join(records)
    archives = {
        "one": gzip.compress(raw_archive),
        "two": gzip.compress(raw_archive[:500]) + gzip.compress(raw_archive[500:]),
    }
    for name, content in archives.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "crawl.warc.gz").write_bytes(content)
    report = warc.normalise_archives(
        spark, str(tmp_path / "in" / "*"), str(tmp_path / "out")
    )
    assert collect_tuples(report.select("n_records", "damage")) == [(6, None)] * 2

    sidecars = list((tmp_path / "out").glob("*.idx"))
    assert len(sidecars) == 2
    for sidecar in sidecars:
        content, entries = sidecar.with_suffix("").read_bytes(), map(
            json.loads, sidecar.read_text().splitlines()
        )
        assert [
            gzip.decompress(content[entry["offset"] :][: entry["length"]])
            for entry in entries
        ] == records
    fetched = warc.fetch_records(
        warc.read_index(spark, str(tmp_path / "out")).filter(F.col("url") == "file:1")
    )
    assert (
        collect_tuples(fetched.select("fields.note", "payload"))
        == [("two lines", bytes(range(256)))] * 2
    )


@pytest.mark.parametrize(
    "damage",
    [
        gzip.compress(make_external_record(2, b"cut off")[:-8]),
        gzip.compress(b"WARC/1.0\r\nContent-Length: 999999999999999999\r\n\r\nshort"),
        gzip.compress(b"junk"),
        gzip.compress(b"x" * 99)[:-9],
        b"junk",
    ],
    ids=["short block", "huge length", "no record", "short member", "no member"],
)
def test_corrupt_archive_raises_unless_salvage_is_enabled(tmp_path, damage):
    source = tmp_path / "crawl.warc.gz"
    target = tmp_path / "out"
    source.write_bytes(gzip.compress(make_external_record(1, b"whole")) + damage)
    target.mkdir()
    with pytest.raises(CorruptArchiveError, match="after 1 records"):
        normalise_archive(source.as_uri(), target.as_uri(), level=1, salvage=False)
    assert list(target.iterdir()) == []
    report, rerun_report = (
        normalise_archive(source.as_uri(), target.as_uri(), level=1, salvage=True)
        for _ in range(2)
    )
    assert report == rerun_report and report["n_records"] == 1 and report["damage"]
    assert len(list(target.glob("*.warc.gz*"))) == 2


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        collect_tuples(
            warc.records_to_pages(
                round_trip(make_df(spark, [], PAGES_SCHEMA), tmp_path)
            )
        )
        == []
    )


def test_read_rejects_incomplete_folder_and_write_rejects_existing_folder(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        warc.read_records(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        warc.write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path))
