"""Write pages to deduplicated WARC archives, read archives, and resolve revisit records.

Only headers are shuffled by payload digest. Among pages with the same payload, one is written as a
response and the others as revisit records that refer to it. Payloads are partitioned by page, so
even a payload shared by a third of all pages does not cause skew.
"""

import gzip
import io
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from hearthcast.llm.storage import keep, create_output_dir
from hearthcast.llm.task_files import new_file, open_file, write_manifest
from hearthcast.llm.warc_records import (
    Record,
    format_digest_header,
    parse_digest_header,
    read_records,
    serialize_record,
)
from hearthcast.llm.words import SLICE_BYTES, iter_slices

# Deduplicating smaller payloads saves no space, as the revisit headers are at least as large.
MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_FALLBACK_URI = "about:blank"

_PAGE_TYPE = "struct<page_id: long, url: string, digest: string, n_bytes: int>"
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string,"
    " payload_digest string, refers_to_record string, payload binary"
)


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URI_PUNCTUATION) if url else _FALLBACK_URI


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return serialize_record(
        headers, b"software: hearthcast\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(row: dict, date: str) -> bytes:
    page, original = row["page"], row["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page, row["repeat"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": format_digest_header(bytes.fromhex(page["digest"])),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original, 1),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['n_bytes']}\r\n\r\n"
    )
    return serialize_record(headers, http_headers.encode() + row["payload"])


def _assign_originals(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return each row's ``page`` header with its ``payload`` or its ``original`` page's header."""
    payload = F.coalesce(pages_df["html"], F.lit("")).cast("binary")
    page = F.struct("page_id", "url", F.sha1(payload), F.length(payload)).cast(
        _PAGE_TYPE
    )
    payloads_df = pages_df.select(page.alias("page"), payload.alias("payload"))

    dedup_keys = ["digest", "n_bytes"]
    headers_df = keep(payloads_df.select("page", "page.digest", "page.n_bytes"))
    originals_df = keep(
        headers_df.where(F.col("n_bytes") >= min_bytes)
        .groupBy(*dedup_keys)
        .agg(F.max("page").alias("original"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    # Both join sides are materialized, so Spark can split a skewed digest's headers across tasks.
    duplicates_df = keep(
        headers_df.join(originals_df, dedup_keys).select("page", "original").distinct()
    )

    # Apply the window first so the join can reuse its shuffle, regardless of join strategy.
    row_number = F.row_number().over(Window.partitionBy("page").orderBy("page"))
    numbered_df = payloads_df.withColumn("repeat", row_number).join(
        duplicates_df, "page", "left"
    )
    is_revisit = F.expr("original IS NOT NULL AND (original <> page OR repeat > 1)")
    return numbered_df.withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the manifest.

    Among identical payloads of at least ``min_revisit_bytes``, the page with the highest ID is
    written as the response. All headers are newly generated and dated ``captured_at`` (default:
    now). The output directory must be new or empty.

    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and a null ID
    sorts lowest. Duplicate rows each get a record, with later ones written as revisits of the
    first. Other columns are ignored. Empty input produces an empty manifest and no archive.
    """
    output_dir = create_output_dir(pages_df.sparkSession, output_dir)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():06}.warc.gz"
        n_records = 0
        with new_file(output_dir, file_name) as stream:
            stream.write(_build_warcinfo_record(file_name, date))
            for batch in chain([first_batch], batches):
                for row_slice in iter_slices(batch["payload"]):
                    rows = batch[row_slice].to_pylist()
                    stream.write(
                        b"".join(_build_page_record(row, date) for row in rows)
                    )
                n_records += len(batch)
        yield pa.record_batch({"file": [file_name], "n_records": [n_records]})

    records_df = _assign_originals(pages_df, min_revisit_bytes)
    return write_manifest(
        records_df.mapInArrow(write_partition, "file string, n_records long"),
        output_dir,
    )


def _record_to_row(record: Record) -> dict:
    headers, block = record
    if headers.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload_digest": parse_digest_header(headers.get("warc-payload-digest")),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": block if headers["warc-type"] == "response" else None,
    }


def _read_archive(path: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    with open_file(path) as stream:
        open_reader = gzip.open if path.endswith(".gz") else io.BufferedReader
        rows, n_bytes = [], 0
        for record in read_records(open_reader(stream)):
            if record.headers.get("warc-type") in ("response", "revisit"):
                rows.append(_record_to_row(record))
                n_bytes += len(record.block)
            if n_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response and revisit records from a directory's ``.warc`` and ``.warc.gz`` files.

    Archives are streamed, so they can be any size. A revisit has a null ``payload`` until it is
    resolved. The read fails on a truncated record or a block digest mismatch.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _read_archive(path, arrow_schema)

    files_df = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return files_df.select("path").mapInArrow(read_partition, schema)


def resolve_revisits(
    records_df: DataFrame, content: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``content`` columns from the response it refers to.

    The response's page ID is added as ``refers_to``. A revisit with no ``refers_to_record`` is
    matched by payload digest to the response with the highest (``page_id``, ``record_id``). If
    its response is missing from the input, its content columns are null.
    """
    records_df = keep(records_df)
    responses_df = records_df.where("record_type = 'response'")
    revisits_df = records_df.where("record_type = 'revisit'").drop(*content)

    last_record_id = F.max(F.struct("page_id", "record_id")).record_id.alias(
        "refers_to_record"
    )
    missing_refs_df = revisits_df.where("refers_to_record IS NULL").drop(
        "refers_to_record"
    )
    digest_lookup_df = keep(
        responses_df.join(
            missing_refs_df.select("payload_digest").distinct(),
            "payload_digest",
            "semi",
        )
        .groupBy("payload_digest")
        .agg(last_record_id)
    )
    with_refs_df = revisits_df.where("refers_to_record IS NOT NULL").unionByName(
        missing_refs_df.join(digest_lookup_df, "payload_digest", "left")
    )
    originals_df = responses_df.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *content
    )
    resolved_df = with_refs_df.join(originals_df, "refers_to_record", "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)
