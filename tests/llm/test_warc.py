"""Tests for WARC write/read round trips and corruption reporting."""

from __future__ import annotations

import io
import random
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, tuples
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    create_df,
    random_text,
)
from weektwo.llm.warc import read_warc, write_warc
from weektwo.llm.warc_format import (
    Record,
    build_dictionary_frame,
    format_record,
    read_records,
    format_sha1_digest,
    split_archive,
)

PAGES = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:uuid:00000000-0000-0000-0000-000000000001>",
    "WARC-Date": "2024-05-01T10:00:00Z",
    "WARC-Target-URI": "https://example.org/",
}
RECORD = format_record(HEADERS, b"some content")
compress = zstandard.ZstdCompressor(write_checksum=True).compress


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def read_payloads_and_errors(archive: bytes, max_bytes: int = 1 << 20) -> list:
    results = [record for _, record in read_records(io.BytesIO(archive), max_bytes)]
    return [
        result.payload if isinstance(result, Record) else str(result)
        for result in results
    ]


def collect_records(records_df):
    id_exprs = (
        f"bigint(headers['warc-{name}'])" for name in ("page-id", "refers-to-page-id")
    )
    return tuples(
        records_df.selectExpr(
            *id_exprs, "record_type", "string(payload)", "payload_bytes"
        )
    )


@pytest.mark.parametrize("stream_above", [0, 1 << 20])
def test_payloads_round_trip_with_dictionary_compression(spark, tmp_path, stream_above):
    rng = random.Random(1)
    output_dir = tmp_path / "web archives"
    texts = [f"<html>{random_text(rng, 200)}</html>" for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS[1:], RECORD.decode(), random_text(rng, 300_000)]
    pages_df = create_df(
        spark, PAGES, ((n, f"https://example.org/{n}", t) for n, t in enumerate(texts))
    )
    assert write_warc(pages_df, str(output_dir), archive_bytes=20_000) == len(texts)

    magic_numbers = [file.read_bytes()[:4] for file in output_dir.iterdir()]
    assert len(magic_numbers) > 5 and set(magic_numbers) == {bytes.fromhex("5d2a4d18")}
    expected = [
        (n, None, "response", text, len(text.encode())) for n, text in enumerate(texts)
    ]
    assert_same_rows(
        collect_records(read_warc(spark, str(output_dir), stream_above=stream_above)),
        expected,
    )


def test_duplicate_payloads_become_revisit_records_referencing_smallest_id(
    spark, tmp_path
):
    # The CRLF simulates a header injection attempt.
    urls = ["http://a.example/\r\nWARC-Type: revisit", None, ""]
    rows = [
        (5, urls[0], "same"),
        (3, urls[1], "same"),
        (3, urls[1], "same"),
        (None, "x", "same"),
    ]
    rows += [(7, urls[2], None), (8, "x", ""), (None, "x", "alone")]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES, rows), "digest", "payload", "salt", "original"
    )
    write_warc(pages_df, str(tmp_path / "all"))
    records_df = read_warc(spark, str(tmp_path / "all"))
    assert_same_rows(
        collect_records(records_df),
        [(3, None, "response", "same", 4)] * 2
        + [
            (5, 3, "revisit", None, 4),
            (None, 3, "revisit", None, 4),
            (8, 7, "revisit", None, 0),
        ]
        + [(7, None, "response", "", 0), (None, None, "response", "alone", 5)],
    )
    all_headers = [row.headers for row in records_df.collect()]
    digests = {
        headers["warc-record-id"]: headers["warc-payload-digest"]
        for headers in all_headers
    }
    for revisit in (
        headers for headers in all_headers if headers["warc-type"] == "revisit"
    ):
        assert digests[revisit["warc-refers-to"]] == revisit["warc-payload-digest"]

    write_warc(pages_df, str(tmp_path / "large"), min_revisit_bytes=1)
    assert (
        read_warc(spark, str(tmp_path / "large"))
        .filter("record_type = 'revisit'")
        .count()
        == 2
    )


def test_write_is_deterministic_and_never_overwrites(spark, tmp_path):
    pages_df = create_df(spark, PAGES, ((n, "x", str(n % 7)) for n in range(50)))
    for name in "ab":
        write_warc(pages_df, str(tmp_path / name), datetime(2024, 5, 1, tzinfo=UTC))
    first, second = (
        {f.name: f.read_bytes() for f in (tmp_path / name).iterdir()} for name in "ab"
    )
    assert first == second
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path / "a"))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(create_df(spark, PAGES, []), str(tmp_path / "none")) == 0
    assert read_warc(spark, str(tmp_path / "none")).isEmpty()


@pytest.mark.parametrize("wrap", [bytes, compress])
def test_loads_raw_or_compressed_dictionary(wrap):
    samples = [
        format_record(HEADERS, random_text(random.Random(n), 50).encode())
        for n in range(200)
    ]
    dictionary = zstandard.train_dictionary(4000, samples)
    record = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dictionary_frame = make_skippable_frame(0x184D2A5D, wrap(dictionary.as_bytes()))
    extension_frame = make_skippable_frame(0x184D2A50, b"index")
    assert (
        read_payloads_and_errors(dictionary_frame + record + extension_frame + record)
        == [b"some content"] * 2
    )
    assert "cannot be decoded" in read_payloads_and_errors(record)[0]


def archive_with_dictionary(seed: int) -> bytes:
    """Build an archive of 200 text records plus one whose payload embeds another record's frame."""
    rng = random.Random(seed)
    records = [
        format_record(HEADERS, random_text(rng, 50).encode()) for _ in range(200)
    ]
    dictionary = zstandard.train_dictionary(4000, records)
    records.insert(100, format_record(HEADERS, rng.randbytes(5000) + compress(RECORD)))
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return build_dictionary_frame(dictionary) + b"".join(
        map(compressor.compress, records)
    )


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "joined.warc.zst").write_bytes(
        b"".join(map(archive_with_dictionary, (1, 2)))
    )
    (tmp_path / "small.warc.zst").write_bytes(compress(RECORD))
    columns = "archive", "offset", "payload_digest"
    expected = tuples(read_warc(spark, str(tmp_path)).select(*columns))
    split_df = read_warc(spark, str(tmp_path), stream_above=1000, span_bytes=10_000)
    assert_same_rows(tuples(split_df.select(*columns)), expected)
    partition_sizes = [
        n for _, n in tuples(split_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 403 and max(partition_sizes) < 100


@pytest.mark.parametrize("span_bytes", [1, 3000, 1 << 20])
def test_split_read_returns_same_records_and_errors_as_full_read(span_bytes):
    rng = random.Random(3)
    intact = b"".join(map(archive_with_dictionary, (1, 2)))
    # Simulate corruption by zeroing bytes or truncating. The first offset is inside the dictionary.
    offsets = [20, *rng.sample(range(len(intact)), 5)]
    corrupted = [
        intact[:offset] + bytes(size) + intact[offset + size :]
        for offset in offsets
        for size in (1, 500)
    ]
    for archive in (intact, b"", intact[:-5], *corrupted):
        spans = split_archive(io.BytesIO(archive), span_bytes, 1 << 20)
        actual = [
            result
            for span in spans
            for result in read_records(io.BytesIO(archive), 1 << 20, span)
        ]
        assert [*map(repr, actual)] == [
            *map(repr, read_records(io.BytesIO(archive), 1 << 20))
        ]


def test_accepts_format_variants_from_other_writers():
    folded_header_record = RECORD.replace(b"WARC/1.1", b"WARC/1.0").replace(
        b"WARC-Date: ", b"warc-date:\r\n\t"
    )
    compress_unsized = zstandard.ZstdCompressor(write_content_size=False).compress
    rle_record = format_record(HEADERS, bytes(600_000))
    assert read_payloads_and_errors(
        compress_unsized(folded_header_record) + compress(rle_record)
    ) == [b"some content", bytes(600_000)]


# Each record is deliberately corrupted for this test.
@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (compress(RECORD.replace(b"WARC/1.1", b"WARC/9")), "unknown version"),
        (compress(RECORD.replace(b"Length: 12", b"Length: 11")), "does not end after"),
        (compress(RECORD.replace(b"Length: 12", b"Length: 99")), "does not end after"),
        (
            compress(RECORD.replace(b"Length: 12", b"Length: -1")),
            "malformed content-length",
        ),
        (compress(RECORD.replace(b"2024-05-01T", b"May ")), "malformed warc-date"),
        (compress(RECORD.replace(b"WARC-Date:", b"Date:")), "missing header warc-date"),
        (compress(RECORD.replace(b"WARC-Date:", b"WARC-Type:")), "repeated header"),
        (
            compress(RECORD.replace(b"WARC-Type:", b"WARC Type")),
            "malformed header line",
        ),
        (compress(RECORD.replace(b"some", b"same")), "warc-block-digest"),
        (
            compress(
                format_record(
                    HEADERS | {"WARC-Payload-Digest": format_sha1_digest(b"")}, b"x"
                )
            ),
            "payl",
        ),
        (compress(RECORD + RECORD), "does not end after"),
        (compress(RECORD)[:-4] + bytes(4), "cannot be decoded"),
        (compress(bytes(2 << 20)), "more than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, complaint):
    error, payload = read_payloads_and_errors(damaged + compress(RECORD))
    assert complaint in error and payload == b"some content"


def test_invalid_framing_raises_in_strict_mode_and_yields_error_rows_otherwise(
    spark, tmp_path
):
    # The archives are deliberately truncated or padded with invalid bytes.
    frame = compress(RECORD)
    for name, content in (
        ("cut", frame + frame[:-9]),
        ("padded", frame + b"junk"),
        ("empty", b""),
    ):
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
    with pytest.raises(Exception, match=f"offset {len(frame)}"):
        read_warc(spark, str(tmp_path)).collect()
    assert_same_rows(
        tuples(read_warc(spark, str(tmp_path), strict=False).select("offset", "error")),
        [(0, None), (len(frame), "the archive ends inside a frame")]
        + [(0, None), (len(frame), "not a Zstandard frame")],
    )
