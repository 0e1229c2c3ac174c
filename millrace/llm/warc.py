"""Write web archives (WARC 1.1, ISO 28500), make them seekable, and read them in parallel.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially.
``normalise_archives`` does this once, rewriting each record as its own gzip member and adding a sidecar offset index.
The archive can then be split across any number of tasks, and individual records can be fetched by offset.
"""

from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.arrays import let
from millrace.llm.batches import SLICE_BYTES, flatten_utf8
from millrace.llm.corpus import text_or_empty
from millrace.llm.warc_files import (
    ARCHIVE_SUFFIX,
    INDEX_SUFFIX,
    RECORD_END,
    normalise_archive,
    read_members,
    parse_http_message,
    write_single_gzip_stream,
)
from millrace.plans.checkpoints import checkpoint, checkpoint_as_table
from millrace.plans.joins import Lookup, lookup_join, with_group_aggregates
from millrace.session import get_shuffle_partitions
from millrace.sources.folders import (
    has_success_marker,
    make_folder,
    write_success_marker,
)

# Target number of compressed bytes to fetch and decompress per read.
RANGE_BYTES = 8 * 2**20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_REPORT_SCHEMA = (
    "source string, archive string, n_records bigint, n_bytes bigint, damage string"
)
_INDEX_SCHEMA = (
    "offset bigint, length bigint, record_type string, record_id string, url string"
)
_RECORD_SCHEMA = "archive string, fields map<string, string>, http_fields map<string, string>, payload binary"


def _base32_sha1(payload: Column) -> Column:
    def hex_to_base32(digest: Column) -> Column:
        # Every 10 hex digits (40 bits) map to 8 base32 digits.
        digits = [
            F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        ]
        return F.translate(
            F.concat(*digits),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return let(F.sha1(payload), hex_to_base32)


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header, including its terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(page_id: Column, digest: Column) -> Column:
    uuid_hex = F.md5(F.concat_ws(" ", page_id, F.hex(digest)))
    return F.regexp_replace(
        uuid_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int | None) -> DataFrame:
    """Return ``page``, ``url`` and ``html``, plus the revisit target (``original``) for duplicate payloads."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(_NO_URL))
    for whitespace in "\r\n\t ":
        url = F.replace(url, F.lit(whitespace), F.lit(f"%{ord(whitespace):02X}"))
    page_key = F.struct(
        "page_id", F.unhex(F.sha2(text_or_empty("html"), 256)).alias("digest")
    )
    keyed_pages = pages.select(page_key, url, text_or_empty("html")).toDF(
        "page", "url", "html"
    )
    is_eligible = (
        F.lit(False)
        if min_revisit_bytes is None
        else F.octet_length("html") >= min_revisit_bytes
    )
    digests = checkpoint_as_table(
        keyed_pages.where(is_eligible).select("page", "page.digest", "url"), "payloads"
    )
    sort_key = F.struct(
        F.col("page.page_id").isNull().alias("lacks_id"),
        F.col("page.page_id").alias("id"),
        "url",
    )
    revisits = Lookup.of(
        with_group_aggregates(
            digests, ["digest"], "copies", min_size=2, original=F.min(sort_key)
        )
        .where(~F.col("page.page_id").eqNullSafe(F.col("original.id")))
        .select("page", "original")
        .distinct()
    )
    return revisits.join_to_even(keyed_pages, ["page"], "left")


def _serialize_records(pages: DataFrame, date: datetime) -> DataFrame:
    is_revisit = F.col("original").isNotNull()
    digest = F.col("page.digest")
    timestamp = date.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length("html"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, "").otherwise(F.col("html"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page.page_id"), digest),
        "WARC-Date": timestamp,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32_sha1(F.col("html"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original.id"), digest)),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, timestamp),
        "Page-ID": F.col("page.page_id"),
        "Refers-To-Page-ID": F.col("original.id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    record = F.concat(
        _format_header("WARC/1.1", warc_fields),
        http_header,
        body,
        F.lit(RECORD_END.decode()),
    )
    return pages.select(record.cast("binary").alias("record"))


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int | None = 0,
    date: datetime | None = None,
    level: int = 1,
) -> None:
    """Write each (``page_id``, ``url``, ``html``) row as a WARC record to a new folder, one gzip stream per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    record and the rest as revisit records with no payload. Pass ``None`` to write every page as a response. Rows tied
    for the smallest id are all responses, and null ids sort last. Null ``html`` is written as an empty payload.
    Whitespace in URLs is percent-encoded, and a null URL is written as ``about:blank``. Other columns are ignored, and
    empty input gives an empty folder.
    """
    output_uri = make_folder(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (flatten_utf8(batch["record"])[0] for batch in batches)
        if (first_chunk := next(chunks, None)) is not None:
            archive = f"{output_uri}/pages-{TaskContext.get().partitionId():06d}{ARCHIVE_SUFFIX}"
            write_single_gzip_stream(archive, chain([first_chunk], chunks), level)
            yield pa.record_batch({"archive": [archive]})

    records = _serialize_records(
        _with_revisit_targets(pages, min_revisit_bytes),
        date or datetime.now(timezone.utc),
    )
    records.mapInArrow(write_partition, "archive string").write.format("noop").mode(
        "append"
    ).save()


def normalise_archives(
    spark: SparkSession, source: str, folder: str, salvage: bool = False, level: int = 4
) -> DataFrame:
    """Rewrite and index the ``.warc.gz`` files at a path or glob into a new folder, with one gzip member per record.

    Record bytes and order are preserved for both single- and multi-member input. A corrupt archive fails the job unless
    ``salvage`` is set, in which case the records before the corruption are kept. Returns one row per archive:
    ``source``, ``archive``, ``n_records``, ``n_bytes`` and ``damage`` (the error message, if any).
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(source)
    )
    output_uri = make_folder(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(_REPORT_SCHEMA))

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                normalise_archive(path, output_uri, level, salvage)
                for path in batch["file_path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, schema)

    report = checkpoint(
        files.select("_metadata.file_path").mapInArrow(
            normalise_partition, _REPORT_SCHEMA
        )
    )
    write_success_marker(spark, folder)
    return report


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of normalised archives: ``archive``, ``offset``, ``length``, type, id and ``url`` per record."""
    if not has_success_marker(spark, folder):
        raise FileNotFoundError(
            f"{folder} is not a folder of archives that were normalised to the end"
        )
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        folder, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    path = F.col("_metadata.file_path")
    return entries.select(
        F.left(path, F.length(path) - len(INDEX_SUFFIX)).alias("archive"), "*"
    )


def fetch_records(ranges: DataFrame) -> DataFrame:
    """Fetch the records for index rows, or for any (``archive``, ``offset``, ``length``) ranges of whole gzip members.

    Returns ``archive``, the WARC header ``fields``, ``http_fields`` and ``payload``. Field names are lowercased.
    Payloads are returned as the server sent them, without dechunking or decompression. For non-HTTP records, the
    payload is the entire content block.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
            for record in read_members(**byte_range):
                is_http = record.fields.get("content-type", "").startswith(
                    "application/http"
                )
                http_fields, payload = (
                    parse_http_message(record.block) if is_http else ({}, record.block)
                )
                rows.append(
                    dict(
                        zip(
                            schema.names,
                            (
                                byte_range["archive"],
                                record.fields,
                                http_fields,
                                payload,
                            ),
                        )
                    )
                )
                if (
                    buffered_bytes := buffered_bytes
                    + len(record.head)
                    + len(record.block)
                ) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # Set the partition count explicitly so AQE does not coalesce these rows, which are small but expensive to process.
    repartitioned = ranges.repartition(
        get_shuffle_partitions(ranges.sparkSession), "archive", "offset"
    )
    return repartitioned.select("archive", "offset", "length").mapInArrow(
        fetch_partition, _RECORD_SCHEMA
    )


def read_records(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all records of normalised archives via ``fetch_records``, splitting archives across tasks by byte range."""
    ranges = (
        read_index(spark, folder)
        .groupBy("archive", F.floor(F.col("offset") / range_bytes))
        .agg(F.min("offset").alias("offset"), F.sum("length").alias("length"))
    )
    return fetch_records(ranges)


def records_to_pages(records: DataFrame) -> DataFrame:
    """Convert response and revisit records to pages: ``page_id``, ``url``, ``html``, ``record_type`` and ``refers_to``.

    ``payload_bytes`` and ``payload_digest`` are computed from the payload for responses and read from the headers for
    revisits. A revisit has the original page's id in ``refers_to`` and null ``html``; ``resolve_revisits`` fills it in.
    """
    fields = F.col("fields")
    payload = F.col("payload")
    is_response = fields["warc-type"] == "response"
    declared_bytes = F.col("http_fields")["content-length"].try_cast("long")
    declared_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    return records.where(fields["warc-type"].isin("response", "revisit")).select(
        fields["page-id"].try_cast("long").alias("page_id"),
        F.nullif(fields["warc-target-uri"], F.lit(_NO_URL)).alias("url"),
        F.when(is_response, F.make_valid_utf8(payload.cast("string"))).alias("html"),
        F.when(is_response, F.length(payload))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(is_response, _base32_sha1(payload))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].try_cast("long").alias("refers_to"),
    )


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Fill in each revisit's ``html`` in ``records_to_pages`` output from a response with the same ``payload_digest``.

    ``html`` stays null if the input has no matching response. Revisits of a very common payload are spread across tasks
    to avoid skew.
    """
    pages, join_key = checkpoint_as_table(pages, "pages"), ["payload_digest"]
    responses, revisits = (
        pages.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    payloads = lookup_join(
        responses.select(*join_key, "html"),
        revisits.select(*join_key).distinct(),
        join_key,
        "left_semi",
    )
    return responses.unionByName(
        lookup_join(
            revisits.drop("html"), payloads.dropDuplicates(join_key), join_key, "left"
        )
    )
