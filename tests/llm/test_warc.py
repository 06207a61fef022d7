"""WARC read and write tests. All pages and corrupt records are synthetic."""

import gzip
import hashlib
import io
import zlib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from hearthcast.llm.jobs import archived_pages
from hearthcast.llm.warc import read_archives, resolve_revisits, write_archives
from hearthcast.llm.warc_records import (
    CorruptArchiveError,
    read_records,
    serialize_record,
)
from hearthcast.sources.tables import create_small_dataframe
from tests.llm.corpora import collect_row_counts, read_stored_rows, add_clashing_columns

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40
EDGE_CASE_PAGES = [
    *((n, f"http://example.com/{n}", "é" * 500) for n in range(100, 400)),
    *((n, "http://example.com/small", "x" * 999) for n in (1, 2)),
    *[(3, "http://example.com/a b\r\nWARC-Type: ü", RECORD_LIKE_PAYLOAD)] * 2,
    (None, None, RECORD_LIKE_PAYLOAD),
    (4, None, None),
    (5, "", ""),
    (5, "", "<p>long\0</p>" * 200_000),
]


def create_pages_df(spark, rows):
    return add_clashing_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    )


def reference_records(rows) -> Counter:
    original_ids, records = {}, Counter()
    for page_id, _, html in sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or 0), reverse=True
    ):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", original_ids[payload])
            if payload in original_ids
            else ("response", None)
        )
        records[
            page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref
        ] += 1
        if len(payload) >= 1000:
            original_ids.setdefault(payload, page_id)
    return records


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "none"])
def test_records_match_brute_force(spark, tmp_path, as_if_large, rows):
    create_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    assert collect_row_counts(
        archived_pages(spark, str(tmp_path)), "*"
    ) == reference_records(rows)


def test_generated_pages_match_brute_force(spark, sample):
    assert collect_row_counts(archived_pages(spark, sample), "*") == reference_records(
        read_stored_rows(sample, "pages")
    )


def test_payloads_round_trip_and_are_deduplicated_on_disk(spark, tmp_path):
    archive_dir = str(tmp_path / "with space")
    write_archives(create_pages_df(spark, EDGE_CASE_PAGES), archive_dir)
    resolved_df = resolve_revisits(read_archives(spark, archive_dir))
    expected = Counter(
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    )
    assert collect_row_counts(resolved_df, "page_id", "payload") == expected
    assert len(collect_row_counts(resolved_df, "record_id")) == len(EDGE_CASE_PAGES)
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(archive_dir).glob("*.gz")
    )
    assert archive_bytes.count("é".encode() * 500) == 1
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, []), archive_dir)


def test_revisit_record_has_standard_warc_headers(spark, out_dir):
    rows = [(n, f"http://example.com/{n}", "same") for n in (1, 2)]
    write_archives(
        create_pages_df(spark, rows),
        out_dir,
        1,
        captured_at=datetime(2024, 5, 6, tzinfo=UTC),
    )
    records = {}
    for path in Path(out_dir).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            [record] = read_records(io.BytesIO(decompressor.decompress(remaining)))
            records[record.headers["warc-type"]], remaining = (
                record,
                decompressor.unused_data,
            )
    assert records.keys() == {"warcinfo", "response", "revisit"}
    assert records["revisit"].block + b"same" == records["response"].block
    assert records["revisit"].headers.items() >= {
        ("warc-refers-to", records["response"].headers["warc-record-id"]),
        ("warc-payload-digest", records["response"].headers["warc-payload-digest"]),
        ("warc-refers-to-target-uri", "http://example.com/2"),
        ("warc-refers-to-date", "2024-05-06T00:00:00Z"),
        (
            "warc-profile",
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
    }


def test_third_party_revisits_are_resolved_by_digest(spark, tmp_path):
    def make_record(record_id: str, record_type: str, payload: bytes) -> bytes:
        digest = f"sha1:{hashlib.sha1(payload).hexdigest()}"
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Payload-Digest": digest,
        }
        return gzip.decompress(
            serialize_record(headers, payload if record_type == "response" else b"")
        )

    (tmp_path / "old.warc").write_bytes(make_record("a", "response", b"page"))
    revisits = make_record("b", "revisit", b"page") + make_record(
        "c", "revisit", b"lost"
    )
    (tmp_path / "new.warc").write_bytes(revisits)
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    payloads = dict(resolved_df.select("record_id", "payload").collect())
    assert payloads == {"a": b"page", "b": b"page", "c": None}


def test_detects_corrupt_records():
    valid_record = gzip.decompress(
        serialize_record({"WARC-Type": "resource"}, b"some content")
    )
    for corrupt_record in (
        valid_record[:-9],
        valid_record[:30],
        valid_record.replace(b"some", b"same"),
        valid_record[1:],
    ):
        with pytest.raises(CorruptArchiveError):
            list(read_records(io.BytesIO(corrupt_record)))
