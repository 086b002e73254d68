"""Write pages to WARC archives, make gzipped archives seekable, and read records by offset.

An archive compressed as a single gzip stream is not splittable. `normalise` decompresses it once, rewrites each
record as a separate gzip member and adds a sidecar index. Multiple tasks can then read the file in parallel, and
individual records can be fetched by filtering the index.

Executors open the files directly, so folders must be on shared storage. Files have deterministic names and are moved
into place only when complete, so task retries are idempotent.
"""

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from dinelink.llm.warc_records import (
    RECORD_END,
    CorruptArchiveError,
    parse_header_fields,
    read_block,
    read_header,
    serialize_record,
)
from dinelink.operators.salting import lookup_join
from dinelink.session import get_shuffle_partitions
from dinelink.sources.files import Folder
from dinelink.sources.scratch import materialized
from dinelink.sources.task_files import open_input_file, published

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 10_000

_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_NORMALISED_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "index": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_INDEX_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "type": pa.string(),
        "url": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": _FIELDS_TYPE,
        "http_fields": _FIELDS_TYPE,
        "payload": pa.binary(),
    }
)


def write_pages(
    pages: DataFrame,
    folder: Folder,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    compression_level: int = 1,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row and return the `path` of each archive.

    Each archive is a single gzip stream of about `file_bytes` uncompressed bytes. The payload is the UTF-8 encoded
    HTML, or empty if it is null. Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    ID becomes a response record, and the others become revisit records containing only the HTTP header. IDs are
    stored in the Page-ID and Refers-To-Page-ID fields.

    A page with a null ID is always a response. A null URL is written as about:blank, and invalid URI characters are
    percent-encoded. Duplicate rows produce duplicate records, extra columns are ignored, and empty input writes no files.
    """
    folder.create_if_missing()
    output_dir = folder.path
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_serialize_page(page, warc_date) for page in _iter_rows(batches))
        for file_index, first_record in enumerate(records):
            path = f"{output_dir}/pages-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz"
            with published(path) as file, gzip.GzipFile(
                "", "wb", compression_level, file, mtime=0
            ) as archive:
                archive.write(first_record)
                while archive.tell() < file_bytes and (record := next(records, None)):
                    archive.write(record)
            yield pa.record_batch({"path": [path]})

    sorted_pages = _mark_revisits(pages, min_revisit_bytes).sortWithinPartitions(
        "page_id", "digest", "url"
    )
    return materialized(sorted_pages.mapInArrow(write_partition, "path string"))


def list_archives(folder: Folder) -> DataFrame:
    """Recursively list the `path` of every non-empty *.warc.gz file in `folder`."""
    files = folder.spark.read.load(
        folder.path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path")


def normalise(
    archives: DataFrame, folder: Folder, compression_level: int = 4
) -> DataFrame:
    """Rewrite each distinct non-null `path` of `archives` into `folder`, with one gzip member per record.

    The input may have one or more gzip members with arbitrary boundaries. Records are streamed byte for byte rather
    than loaded into memory. The index, <file>.idx, has a JSON line per record with its `offset`, `length`, `type`
    and `url`.

    Returns the `source`, the new `path`, its `index`, the number of `records`, and an `error` message, which is null
    unless the archive is corrupt. Records preceding the corruption are kept.
    """
    folder.create_if_missing()
    output_dir = folder.path

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _iter_record_batches(
            (
                _rewrite_archive(row["path"], output_dir, compression_level)
                for row in _iter_rows(batches)
            ),
            _NORMALISED_SCHEMA,
        )

    source_paths = _repartition_files(archives.select("path").dropna().distinct())
    return materialized(
        source_paths.mapInArrow(
            rewrite_partition, from_arrow_schema(_NORMALISED_SCHEMA)
        )
    )


def read_index(normalised: DataFrame) -> DataFrame:
    """Read the `path`, `offset`, `length`, `type` and `url` of every record in the archives returned by `normalise`."""

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for archive in _iter_rows(batches):
            with open_input_file(archive["index"]) as index_file:
                yield from (
                    {"path": archive["path"], **json.loads(line)} for line in index_file
                )

    files = _repartition_files(normalised.select("path", "index"))
    return files.mapInArrow(
        lambda batches: _iter_record_batches(iter_entries(batches), _INDEX_SCHEMA),
        from_arrow_schema(_INDEX_SCHEMA),
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by `index` as `path`, `offset`, `fields`, `http_fields` and `payload`.

    Field names are lowercased. For non-HTTP records, the payload is the entire block. Records are range-partitioned
    evenly across tasks, regardless of file size or count.
    """

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for path, entries in groupby(_iter_rows(batches), itemgetter("path")):
            with open_input_file(path) as archive:
                for entry in entries:
                    archive.seek(entry["offset"])
                    yield entry | _parse_record(
                        zlib.decompress(archive.read(entry["length"]), _GZIP_WBITS)
                    )

    byte_ranges = materialized(index.select("path", "offset", "length"))
    sorted_ranges = byte_ranges.repartitionByRange(
        get_shuffle_partitions(index), "path", "offset"
    ).sortWithinPartitions("path", "offset")
    return sorted_ranges.mapInArrow(
        lambda batches: _iter_record_batches(iter_records(batches), _RECORDS_SCHEMA),
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `payload`, `digest` and, for duplicates, the `refers_to` ID. Duplicate detection shuffles digests, not HTML."""
    pages = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    pages = pages.withColumn("digest", sha2("payload", 256))
    digests = materialized(
        pages.where(length("payload") >= min_revisit_bytes).select("page_id", "digest")
    )
    id_bounds = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    )
    duplicates = lookup_join(
        digests,
        id_bounds.where(col("refers_to") < col("last")).drop("last"),
        ["digest"],
    )
    revisits = materialized(
        duplicates.where(col("page_id") > col("refers_to")).distinct()
    )
    return pages.join(revisits, ["page_id", "digest"], "left")


def _serialize_page(page: dict, warc_date: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ':'.join([str(page_id), page['digest']])).urn}>"

    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(page["refers_to"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return serialize_record(
        fields,
        http_header % len(page["payload"]) + (b"" if is_revisit else page["payload"]),
    )


def _rewrite_archive(source: str, output_dir: str, compression_level: int) -> dict:
    """Rewrite and index one archive.

    A partially written gzip member can't be rolled back, so a corrupt archive is recopied up to its last valid record.
    """
    stem = source.rsplit("/", 1)[-1].removesuffix(".warc.gz")
    path = f"{output_dir}/{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    result = {
        "source": source,
        "path": path,
        "index": f"{path}.idx",
        "records": 0,
        "error": None,
    }

    def copy_records(limit: int | None) -> None:
        with open_input_file(source) as source_file, published(
            result["index"]
        ) as index_file, published(path) as target_file:
            for count, entry in enumerate(
                islice(
                    _copy_as_gzip_members(
                        gzip.open(source_file), target_file, compression_level
                    ),
                    limit,
                ),
                start=1,
            ):
                index_file.write(json.dumps(entry).encode() + b"\n")
                result["records"] = count

    try:
        copy_records(None)
    except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        result["error"] = str(exc)
        copy_records(result["records"])
    return result


def _copy_as_gzip_members(
    source: BinaryIO, target: BinaryIO, compression_level: int
) -> Iterator[dict]:
    """Copy each record as a separate gzip member and yield its index entry."""
    while header := read_header(source):
        fields = parse_header_fields(header)
        offset = target.tell()
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
        for chunk in chain([header], read_block(source, fields), [RECORD_END]):
            target.write(compressor.compress(chunk))
        target.write(compressor.flush())
        byte_range = {"offset": offset, "length": target.tell() - offset}
        yield byte_range | {
            "type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"),
        }


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    fields = parse_header_fields(read_header(stream))
    http_header = b""
    payload = b"".join(read_block(stream, fields))
    if fields.get("content-type", "").startswith("application/http"):
        http_header, payload, *_ = *re.split(rb"\r?\n\r?\n", payload, maxsplit=1), b""
    return {
        "fields": fields,
        "http_fields": parse_header_fields(http_header),
        "payload": payload,
    }


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition explicitly: paths are tiny compared to their files, so size-based partitioning gives too few tasks."""
    return files.repartition(get_shuffle_partitions(files))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _iter_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload", b""))
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
