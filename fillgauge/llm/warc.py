"""Read and write ``.warc.zst`` archives of web pages, one file per task, streaming one record at a time."""

import io
import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fillgauge import files
from fillgauge.llm.warc_format import (
    ArchiveReader,
    WarcFormatError,
    Record,
    serialize_record,
    sha1_base32,
    start_archive,
)
from fillgauge.operators.skew import join_key_aggregates
from fillgauge.scratch import materialize

NO_URL = "about:blank"
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_BYTES_AT_ONCE = 2**21
_INVALID_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")


def _resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _serialize_page(page: Mapping, date: str) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    digest = sha1_base32(payload)

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"

    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_FIELD_CHARS.sub(
            lambda match: quote(match[0]), page["url"] or NO_URL
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original_id is None:
        return serialize_record(fields, headers + payload)
    fields["WARC-Profile"] = (
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    )
    fields["WARC-Refers-To"] = make_record_id(original_id)
    return serialize_record(fields, headers)


def _write_archive(
    records: Iterator[bytes], output_dir: str, file_name: str, level: int
) -> int:
    """Write the records, if any, to a temporary file, rename it on completion, and return the record count."""
    samples, sample_bytes = [], 0
    for record in records:
        samples.append(record)
        if (sample_bytes := sample_bytes + len(record)) >= _BYTES_AT_ONCE:
            break
    if not samples:
        return 0
    dictionary_frame, compressor = start_archive(samples, level)
    file_system, fs_path = _resolve_arrow_path(output_dir)
    temp_path = f"{fs_path}/.{uuid.uuid4().hex}.open"
    count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BYTES_AT_ONCE
    ) as stream:
        stream.write(dictionary_frame)
        for record in chain(samples, records):
            stream.write(compressor.compress(record))
            count += 1
    file_system.move(temp_path, f"{fs_path}/{file_name}")
    return count


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``: for duplicate pages, the lowest page id with the same payload. Only digests are aggregated."""
    pages = pages.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    digests = materialize(
        pages.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    min_ids = digests.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisits = (
        join_key_aggregates(digests, min_ids, ["digest"])
        .where(F.col("page_id") > F.col("original"))
        .distinct()
    )
    return pages.join(materialize(revisits), ["page_id", "digest"], "left").drop(
        "digest"
    )


def write(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    level: int = 3,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to new archives in ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a response
    and the others as revisits of it. Returns each new ``archive`` and its ``n_records``. A retried task overwrites its
    own file, so executor loss causes no missing or duplicate records.

    Null html is written as an empty payload, and long html is never truncated. A missing url defaults to ``NO_URL``. A
    page with a null id is always a response, and duplicate rows produce duplicate records. Other columns are ignored,
    and empty input writes no files.
    """
    spark = pages.sparkSession
    run_id = uuid.uuid4().hex
    output_dir = files.qualify_path(spark, output_dir)
    files.make_folder(spark, output_dir)
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        records = (
            _serialize_page(page, date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        file_name = f"{run_id}-{TaskContext.get().partitionId():06}.warc.zst"
        if count := _write_archive(records, output_dir, file_name, level):
            yield pa.record_batch(
                {"archive": [f"{output_dir}/{file_name}"], "n_records": [count]}
            )

    payloads = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    with_originals = _with_original_ids(payloads, min_revisit_bytes)
    return materialize(
        with_originals.mapInArrow(write_partition, "archive string, n_records long")
    )


def _record_to_row(record: Record | WarcFormatError) -> dict:
    if isinstance(record, WarcFormatError):
        return {"error": str(record)}
    return {
        "record_type": record.fields["warc-type"],
        "record_id": record.fields["warc-record-id"],
        "url": record.fields.get("warc-target-uri"),
        "fields": record.fields,
        "http_head": record.http_head,
        "payload": record.payload,
    }


def _read_archive(path: str, strict: bool) -> Iterator[pa.RecordBatch]:
    file_system, fs_path = _resolve_arrow_path(path)
    rows, batch_bytes = [], 0
    with io.BufferedReader(
        file_system.open_input_stream(fs_path, compression=None), _BYTES_AT_ONCE
    ) as stream:
        for offset, frame_bytes, record in ArchiveReader(stream):
            if strict and isinstance(record, WarcFormatError):
                raise WarcFormatError(f"{path} at byte {offset}: {record}")
            rows.append(
                {
                    "archive": path,
                    "offset": offset,
                    "frame_bytes": frame_bytes,
                    **_record_to_row(record),
                }
            )
            batch_bytes += frame_bytes + len(rows[-1].get("payload", b""))
            if batch_bytes >= _BYTES_AT_ONCE:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` as ``RECORD_SCHEMA`` rows, validating headers, lengths and digests.

    Corrupt data fails the job if ``strict``. Otherwise it produces a row with its archive, offset and ``error``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["file_path"].to_pylist():
                yield from _read_archive(unquote(uri), strict)

    archive_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )
    return archive_files.select("_metadata.file_path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct to each revisit with ``columns`` (e.g. the payload) from the response it refers to.

    The struct is null for other record types, and when the referenced response is not in ``records``.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = records.where(F.col("record_type") == "response").groupBy(
        F.col("record_id").alias("target")
    )
    originals = responses.agg(F.first(F.struct(*columns)).alias("original"))
    revisits = records.where(is_revisit).withColumn(
        "target", F.col("fields")["warc-refers-to"]
    )
    resolved = join_key_aggregates(revisits, originals, ["target"]).drop("target")
    return resolved.unionByName(records.where(~is_revisit), allowMissingColumns=True)
