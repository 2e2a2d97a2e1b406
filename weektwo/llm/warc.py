"""Read and write Zstandard-compressed web archives."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from weektwo.llm.arrays import slice_by_size
from weektwo.llm.skew import salt
from weektwo.llm.tasks import map_batches, workspace
from weektwo.llm.warc_format import (
    Record,
    Span,
    WarcError,
    build_dictionary_frame,
    format_record,
    read_records,
    format_sha1_digest,
    split_archive,
)
from weektwo.sources.folders import Folder

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
_SPAN_SCHEMA = pa.schema(
    {"path": pa.string(), **dict.fromkeys(Span._fields, pa.int64())}
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20
_DICTIONARY_BYTES = 64 << 10
_DICTIONARY_SAMPLE_BYTES = 2 << 20


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 256 << 20,
    stream_above: int = 64 << 20,
    span_bytes: int = 32 << 20,
) -> DataFrame:
    """Read the `.warc.zst` files at `path` into one `RECORD_SCHEMA` row per record.

    Validates each record's frame checksum, headers, length and digests. An error fails the job if
    `strict` is set, and otherwise produces a row with only `archive`, `offset` and `error`. Revisit
    records have no payload but report the original's size and digest. Empty files produce no rows.

    Spark loads files of up to `stream_above` bytes whole. Larger files are split at frame boundaries
    into spans of about `span_bytes`, which separate tasks stream through Arrow's file systems,
    one record at a time. Neither setting affects the result.
    """
    if span_bytes < 1:
        raise ValueError("span_bytes must be positive")
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )
    is_large = F.col("length") > stream_above
    splits = archives.where(~is_large).select("path", "content")
    large_archives = archives.where(is_large)
    if num_partitions := large_archives.agg(
        F.sum(F.ceil(F.col("length") / span_bytes))
    ).first()[0]:
        split_fn = partial(
            _split_archives, span_bytes=span_bytes, max_bytes=max_record_bytes
        )
        spans = map_batches(
            large_archives.select("path"),
            split_fn,
            from_arrow_schema(_SPAN_SCHEMA).toDDL(),
        )
        splits = splits.unionByName(
            spans.repartition(num_partitions), allowMissingColumns=True
        )
    decode_fn = partial(_decode_archives, strict=strict, max_bytes=max_record_bytes)
    return map_batches(splits, decode_fn, from_arrow_schema(RECORD_SCHEMA).toDDL())


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 << 20,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return the count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID becomes
    a response record and the others become revisit records. IDs are stored in the `WARC-Page-ID` and
    `WARC-Refers-To-Page-ID` headers. Output rolls over to a new archive at `archive_bytes`. Each
    archive embeds a compression dictionary unless there is too little data to train one.

    Null `html` is written as empty, a null or empty `url` as `about:blank`, and other columns are
    ignored. Duplicates of a response's row are also written as responses. Revisit records never
    refer to a page with a null ID.
    """
    spark = pages.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
        salt(spark, "page_id", "url").alias("salt"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(
        _write_archives, folder=folder.uri(), date=date, archive_bytes=archive_bytes
    )
    with workspace(spark) as materialize:
        digests = materialize(
            hashed_pages.where(F.length("payload") >= min_revisit_bytes).drop("payload")
        )
        first_page = F.min(
            F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
        )
        digest_counts = digests.groupBy("digest").agg(
            first_page.alias("original"), F.count("*").alias("n")
        )
        salts = digests.select("digest", "salt").distinct()
        originals = salts.join(digest_counts.where("n > 1"), "digest")
        # Sort deterministically so that a retried task writes the same files under the same names.
        records = (
            hashed_pages.join(originals, ["digest", "salt"], "left")
            .sortWithinPartitions("digest", "salt", "page_id", "url")
            .select("page_id", "url", "payload", "original")
        )
        return (
            map_batches(records, write_fn, "records long")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def _split_archives(
    batches: Iterator[pa.RecordBatch], span_bytes: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            with _open_archive(path) as stream:
                spans = list(split_archive(stream, span_bytes, max_bytes))
            yield pa.RecordBatch.from_pylist(
                [{"path": path, **s._asdict()} for s in spans], _SPAN_SCHEMA
            )


def _decode_archives(
    batches: Iterator[pa.RecordBatch], strict: bool, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, stream, span in _open_spans(batches):
        for offset, result in read_records(stream, max_bytes, span):
            if strict and isinstance(result, WarcError):
                raise WarcError(f"{path}, offset {offset}: {result}")
            rows.append({"archive": path, "offset": offset, **_record_to_row(result)})
            buffered_bytes += 1024 + len(rows[-1].get("payload") or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _open_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, BinaryIO, Span]]:
    """Open a stream for each row, which holds either a whole archive's `content` or a file span."""
    for batch in batches:
        for row_index, (path, content) in enumerate(
            zip(batch["path"].to_pylist(), batch["content"])
        ):
            if content.is_valid:
                yield path, io.BytesIO(content.as_py()), Span()
            else:
                with _open_archive(path) as stream:
                    yield path, stream, Span(
                        *(batch[name][row_index].as_py() for name in Span._fields)
                    )


def _open_archive(path: str) -> BinaryIO:
    fs, file_path = FileSystem.from_uri(quote(path, safe=":/@"))
    return io.BufferedReader(fs.open_input_file(file_path), 1 << 20)


def _record_to_row(result: Record | WarcError) -> dict:
    if isinstance(result, WarcError):
        return {"error": str(result)}
    digest = result.headers.get("warc-payload-digest")
    if digest is None and result.payload is not None:
        digest = format_sha1_digest(result.payload)
    return {
        "record_type": result.headers["warc-type"],
        "target_uri": result.headers.get("warc-target-uri"),
        "headers": result.headers,
        "http_headers": result.http_headers,
        "payload": result.payload,
        "payload_bytes": result.payload_bytes,
        "payload_digest": digest,
    }


def _write_archives(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    records = (
        _format_page_record(date=date, **page)
        for batch in batches
        for row_slice in slice_by_size(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    sample = list(_take_up_to_bytes(records, _DICTIONARY_SAMPLE_BYTES))
    dictionary = _train_dictionary(sample)
    dictionary_frame = b"" if dictionary is None else build_dictionary_frame(dictionary)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    frames = map(compressor.compress, chain(sample, records))
    partition_id = TaskContext.get().partitionId()
    records_written = 0
    for file_index, first_frame in enumerate(frames):
        temp_path = f"{root}/.{uuid4().hex}.tmp"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            archive.write(dictionary_frame)
            for frame in _take_up_to_bytes(chain([first_frame], frames), archive_bytes):
                archive.write(frame)
                records_written += 1
        fs.move(temp_path, f"{root}/pages-{partition_id:06d}-{file_index:04d}.warc.zst")
    yield pa.record_batch({"records": [records_written]})


def _take_up_to_bytes(items: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Yield items until their total length reaches or exceeds `size` bytes."""
    for item in items:
        yield item
        if (size := size - len(item)) <= 0:
            return


def _train_dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    size = min(_DICTIONARY_BYTES, sum(map(len, sample)) // 8)
    try:
        return zstandard.train_dictionary(size, sample, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _format_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    digest = format_sha1_digest(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEAD % len(payload)
    if original is None or original["page_id"] == page_id:
        return format_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return format_record(headers | revisit_headers, http_headers)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_PUNCTUATION)
