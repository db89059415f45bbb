"""Write pages to WARC 1.1 archives, read their records, and assemble records into captures.

A crawler stores one fetch as several records: the request, the response and metadata. They can be
anywhere in a set of archives, and reference each other in ``WARC-Concurrent-To`` fields. Assembly
joins them on these IDs into one nested row per capture.
"""

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from haulview.functions.columns import ColumnOrName, as_column
from haulview.llm.tasks import TRANSFER_BYTES, map_batches
from haulview.operators.joins import join_many_to_one
from haulview.sources.scratch import Workspace, materialize

# Payloads of at least this size are deduplicated across pages.
MIN_REVISIT_BYTES = 1000

# Each archive is read by a single task, so this bounds that task's memory.
RECORDS_PER_ARCHIVE = 20_000

_RESPONSE_TYPES = ("response", "revisit", "resource")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RECORD_END = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"

# Estimated size of a record in a batch, excluding its payload.
_HEADER_BYTES = 1024

# Header fields that are extracted into their own columns.
_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_HEADER_FIELDS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "other_fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    request: ColumnOrName | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write ``page_id, url, html`` to gzipped archives in a new directory, ignoring other columns.

    Each row becomes a response with the UTF-8 encoded HTML as its payload, a metadata record with
    the page ID, and a request record if ``request`` provides the request text. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is written as a
    response, and the others as revisits that refer to it.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank`` and a null ID sorts
    lowest. Control characters in URLs are percent-encoded. Duplicate rows are all written, with the
    same record IDs. A naive ``captured_at`` is treated as UTC.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    prepared = pages.select(
        "page_id",
        _sanitize_url(
            F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
        ).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        (F.lit(None) if request is None else as_column(request))
        .cast("binary")
        .alias("request"),
    ).withColumn("own_id", _record_id("page_id", "url", "digest"))
    utc_time = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at

    with Workspace(pages.sparkSession) as workspace:
        duplicates = (
            prepared.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(
                F.expr("max(struct(page_id, own_id)).own_id original"),
                F.expr("count(*) pages"),
            )
            .where("pages > 1")
        )
        # Duplicates are often few. Materializing tells Spark their size, which can avoid a shuffle.
        originals = workspace.materialize(duplicates.select("digest", "original"))
        records = join_many_to_one(prepared, originals, "digest").select(
            F.explode(_build_capture_records(f"{utc_time:%Y-%m-%dT%H:%M:%SZ}")).alias(
                "record"
            )
        )
        writer = records.where("record IS NOT NULL").selectExpr("string(record)").write
        writer.option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).option(
            "zlib.compress.level", "BEST_SPEED"
        ).text(output_dir, compression="gzip", lineSep=_RECORD_END)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the archives at ``path``: plain, or gzipped per file or per record.

    The columns are the main header fields, ``other_fields`` keyed by lowercase name, the
    ``http_head`` of an HTTP message, and the rest of the block as ``payload``, with its size and
    SHA-1 hex digest. A task holds one raw archive in memory and decompresses it a few records at a
    time. A corrupt or truncated archive fails the job.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(
        files, _parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    ).withColumns(
        {
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": F.sha1("payload"),
        }
    )


def drop_response_payloads(records: DataFrame) -> DataFrame:
    """Set response payloads to null, for jobs that only need their size and digest.

    Assembling the result shuffles headers instead of whole pages.
    """
    is_response = F.col("record_type").isin(*_RESPONSE_TYPES)
    return records.withColumn("payload", F.when(~is_response, F.col("payload")))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture, with ``capture_id``, ``response``, ``requests`` and ``metadata``.

    The response may be a revisit or a resource. Another record is assigned to it if either lists
    the other as concurrent or, failing that, if they are linked through one intermediate record. If
    several responses match, the lowest ID is used. An unmatched record becomes its own capture with
    a null response. Duplicate responses produce duplicate rows; other records are deduplicated.
    Records that do not describe a fetch, such as ``warcinfo``, are dropped.
    """
    records = materialize(records)
    record_type = F.col("record_type")
    responses = records.where(record_type.isin(*_RESPONSE_TYPES))
    auxiliary = records.where(record_type.isin("request", "metadata")).dropDuplicates(
        ["record_id"]
    )

    references = records.select("record_id", F.explode("concurrent_to").alias("other"))
    edges = references.union(references.select("other", "record_id"))

    def propagate_ids(assigned: DataFrame, edges: DataFrame) -> DataFrame:
        joined = join_many_to_one(
            edges, assigned.toDF("other", "capture_id"), "other", "inner"
        )
        return joined.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))

    roots = responses.select(
        "record_id", F.col("record_id").alias("capture_id")
    ).distinct()
    one_hop = materialize(propagate_ids(roots, edges))
    unmatched = edges.join(one_hop.union(roots), "record_id", "left_anti")
    assigned = auxiliary.join(
        one_hop.union(propagate_ids(one_hop, unmatched)), "record_id", "left"
    )

    record = F.struct(*records.columns)
    grouped = assigned.groupBy(
        F.coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(
        F.collect_list(F.when(record_type == "request", record)).alias("requests"),
        F.collect_list(F.when(record_type == "metadata", record)).alias("metadata"),
    )
    captures = responses.withColumn("capture_id", F.col("record_id"))
    return captures.join(grouped, "capture_id", "full").select(
        "capture_id",
        F.when(record_type.isNotNull(), record).alias("response"),
        *(_sort_by_record_id(name).alias(name) for name in ("requests", "metadata")),
    )


def page_index(captures: DataFrame, *fields: str) -> DataFrame:
    """Return ``page_id, url, record_type, refers_to`` per capture written by ``write_archives``.

    ``refers_to`` is the ID of the page that a revisit refers to. The given response ``fields``,
    such as ``payload``, are appended; a revisit takes them from the response it refers to.
    """
    metadata = F.get("metadata", 0).payload.cast("string")
    page_id = (
        F.regexp_extract(metadata, r"page-id: (-?\d+)", 1)
        .try_cast("long")
        .alias("page_id")
    )
    content = F.struct(
        page_id, *(F.col("response")[name].alias(name) for name in fields)
    )
    pages = materialize(
        captures.select(
            "response.url",
            "response.record_type",
            F.coalesce("response.refers_to", "capture_id").alias("holder"),
            content.alias("own"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    originals = (
        pages.where(~is_revisit)
        .selectExpr("holder", "own AS held")
        .dropDuplicates(["holder"])
    )
    return join_many_to_one(pages, originals, "holder").select(
        "own.page_id",
        "url",
        "record_type",
        F.when(is_revisit, F.col("held.page_id")).alias("refers_to"),
        *(f"held.{name}" for name in fields),
    )


def _sort_by_record_id(column: str) -> Column:
    """Sort an array of records by ID, treating null as an empty array."""

    def compare(left: Column, right: Column) -> Column:
        return F.when(left.record_id < right.record_id, -1).otherwise(1)

    return F.array_sort(F.coalesce(column, F.array()), compare)


def _build_capture_records(date: str) -> Column:
    """Build a row's request, response or revisit, and metadata records, without terminators."""

    def build_record(
        warc_type: str, block: Column, content_type: str, **fields: Column
    ) -> Column:
        is_response = warc_type in _RESPONSE_TYPES
        header = {
            "WARC-Type": F.lit(warc_type),
            "WARC-Record-ID": (
                F.col("own_id")
                if is_response
                else _record_id("own_id", F.lit(warc_type))
            ),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": F.col("url"),
            **({} if is_response else {"WARC-Concurrent-To": F.col("own_id")}),
            **{
                f"WARC-{name.replace('_', '-')}": value
                for name, value in fields.items()
            },
            "Content-Type": F.lit(content_type),
            "Content-Length": F.length(block).cast("string"),
        }
        lines = (
            part
            for name, value in header.items()
            for part in (F.lit(f"\r\n{name}: "), value)
        )
        header_text = F.concat(F.lit("WARC/1.1"), *lines, F.lit("\r\n\r\n"))
        return F.concat(header_text.cast("binary"), block)

    mime_prefix = "application/http; msgtype="
    http_head = F.lit(_HTTP_HEAD.encode())
    digest = F.concat(F.lit("sha1:"), "digest")
    message = F.concat(http_head, "payload")
    response = build_record(
        "response", message, f"{mime_prefix}response", Payload_Digest=digest
    )
    revisit = build_record(
        "revisit",
        http_head,
        f"{mime_prefix}response",
        Payload_Digest=digest,
        Profile=F.lit(_REVISIT_PROFILE),
        Refers_To=F.col("original"),
    )
    metadata = F.concat_ws("", F.lit("page-id: "), "page_id", F.lit("\r\n")).cast(
        "binary"
    )
    return F.array(
        build_record("request", F.col("request"), f"{mime_prefix}request"),
        F.when(F.col("original") != F.col("own_id"), revisit).otherwise(response),
        build_record("metadata", metadata, "application/warc-fields"),
    )


def _record_id(*values: ColumnOrName) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same IDs."""
    digest = F.md5(F.concat_ws("\n", *values))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _sanitize_url(url: Column) -> Column:
    def escape_char(char: Column) -> Column:
        return F.when(char < " ", F.format_string("%%%02X", F.ascii(char))).otherwise(
            char
        )

    escaped_url = F.array_join(F.transform(F.split(url, ""), escape_char), "")
    return F.when(url.rlike(r"[\x00-\x1F]"), escaped_url).otherwise(url)


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            try:
                for record in _parse_records(_open_archive(content.as_buffer())):
                    records.append(record)
                    buffered_bytes += len(record["payload"]) + _HEADER_BYTES
                    if buffered_bytes > TRANSFER_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
            except (ValueError, EOFError, OSError) as error:
                raise ValueError(
                    f"{path} is not a whole WARC archive: {error}"
                ) from error
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _open_archive(content: pa.Buffer) -> BinaryIO:
    stream = pa.BufferReader(content)
    is_gzip = memoryview(content)[:2].tobytes() == _GZIP_MAGIC
    return io.BufferedReader(
        gzip.GzipFile(fileobj=stream, mode="rb") if is_gzip else stream, 2**16
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield an archive's records. Blocks are read by length, so they may contain any bytes."""
    for line in stream:
        if not line.strip():
            continue
        fields, concurrent_to = _parse_header(stream)
        length = fields.pop("content-length", "")
        if not (
            line.startswith(b"WARC/")
            and length.isdigit()
            and "warc-record-id" in fields
        ):
            raise ValueError("a record lacks its version, its length or its id")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError("the last record is cut off")

        record = {
            column: fields.pop(name, None) for column, name in _HEADER_FIELDS.items()
        }
        if (record["content_type"] or "").startswith("application/http"):
            http_head, _, block = block.partition(b"\r\n\r\n")
            record["http_head"] = http_head.decode(errors="replace")
        yield record | {
            "concurrent_to": concurrent_to,
            "other_fields": fields,
            "payload": block,
        }


def _parse_header(stream: BinaryIO) -> tuple[dict[str, str], list[str]]:
    """Parse fields up to a blank line; return the repeatable ``WARC-Concurrent-To`` separately."""
    fields, concurrent_to, name = {}, [], None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name in fields:
            fields[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if name == "warc-concurrent-to":
            concurrent_to.append(value)
        else:
            fields[name] = value
    return fields, concurrent_to
