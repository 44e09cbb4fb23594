"""Tests for WARC reading and writing. Pages are synthetic test data, and archives are deliberately corrupted."""

import base64
import hashlib
import io
from random import Random

import pytest
import zstandard

from fillgauge.llm import queries, warc
from fillgauge.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    ArchiveReader,
    WarcFormatError,
    Record,
    serialize_record,
    start_archive,
)
from tests.llm.corpus import (
    assert_matches_sql,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

HEADER_FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2024-02-29T00:00:00Z",
}
BLOCKS = [generate_text(seed, 200).encode() for seed in range(60)]
RECORDS = [serialize_record(HEADER_FIELDS, block) for block in BLOCKS]


def make_skippable_frame(content: bytes, magic: int = DICTIONARY_FRAME_MAGIC) -> bytes:
    return magic.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


def read_payloads(archive: bytes) -> list[bytes | None]:
    return [
        getattr(record, "payload", None)
        for _, _, record in ArchiveReader(io.BytesIO(archive))
    ]


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def frames() -> list[bytes]:
    dictionary_frame, compressor = start_archive(RECORDS, level=3)
    return [dictionary_frame, *map(compressor.compress, RECORDS)]


def test_reader_requires_compressed_or_uncompressed_dictionary(frames):
    uncompressed_frame = make_skippable_frame(zstandard.decompress(frames[0][8:]))
    assert (
        read_payloads(b"".join(frames))
        == read_payloads(b"".join([uncompressed_frame, *frames[1:]]))
        == BLOCKS
    )
    assert read_payloads(b"".join(frames[1:4])) == [None] * 3
    assert read_payloads(make_skippable_frame(b"no dictionary") + frames[1]) == [None]


def test_record_offsets_and_sizes_match_frame_boundaries(frames):
    archive = b"".join(frames)
    assert [
        archive[offset : offset + size]
        for offset, size, _ in ArchiveReader(io.BytesIO(archive))
    ] == frames[1:]


def test_reads_frames_from_other_writers():
    def compress_streaming(block):
        compressor = zstandard.ZstdCompressor(write_checksum=False).compressobj()
        return (
            compressor.compress(serialize_record(HEADER_FIELDS, block))
            + compressor.flush()
        )

    blocks = [b"", bytes(1_000_000), Random(0).randbytes(300_000)]
    assert (
        read_payloads(
            make_skippable_frame(b"an extension", 0x184D2A50).join(
                map(compress_streaming, blocks)
            )
        )
        == blocks
    )


def test_reader_continues_after_corrupt_record_but_stops_at_invalid_framing(frames):
    corrupt_frame = frames[2][:-9] + bytes([frames[2][-9] ^ 1]) + frames[2][-8:]
    assert read_payloads(b"".join([*frames[:2], corrupt_frame, frames[3]])) == [
        BLOCKS[0],
        None,
        BLOCKS[2],
    ]
    assert read_payloads(b"".join([*frames[:2], b"junk", frames[3]])) == [
        BLOCKS[0],
        None,
    ]
    for truncated_size in range(1, len(frames[2])):
        assert read_payloads(b"".join([*frames[:2], frames[2][:truncated_size]])) == [
            BLOCKS[0],
            None,
        ]


@pytest.mark.parametrize(
    ("sound", "unsound"),
    [
        (b"WARC/1.1", b"WARC/9.9"),
        (b"WARC-Date", b"Other-Date"),
        (b"WARC-Type: ", b"WARC-Type "),
        (b"Length: 4", b"Length: 3"),
        (b"Length: 4", b"Length: 5"),
        (b"Length: 4", b"Length: -4"),
        (b"Length: 4", b"Length: 4\r\nContent-Length: 4"),
        (b"Length: 4", b"Length: 4\r\nWARC-Block-Digest: sha1:AAAA"),
        (b"Length: 4", b"Length: 4\r\nWARC-Payload-Digest: sha1:AAAA"),
        (b"body\r\n\r\n", b"body\r\n"),
        (b"body\r\n\r\n", b"body\r\n\r\n" + serialize_record(HEADER_FIELDS, b"")),
    ],
)
def test_rejects_malformed_records(sound, unsound):
    with pytest.raises(WarcFormatError):
        Record.parse(serialize_record(HEADER_FIELDS, b"body").replace(sound, unsound))


def test_parses_case_insensitive_header_names_and_folded_values():
    assert (
        Record.parse(
            serialize_record(HEADER_FIELDS | {"x-NOTE": "one\r\n\t two"}, b"")
        ).fields["x-note"]
        == "one two"
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    special_html = "é\r\n\r\nWARC/1.1\r\n\0"
    long_html = generate_text(0, 500_000)
    output_dir = f"{tmp_path}/100% odd"
    rows = [
        (3, "u", special_html),
        (2, "a b\r\nX: y", special_html),
        (None, "u", special_html),
        (4, None, None),
        (5, "", ""),
    ]
    rows += [*[(6, "u", long_html)] * 2, *[(7, "u", long_html)] * 2]
    manifest_df = warc.write(pages(spark, rows), output_dir, min_revisit_bytes=1)
    records_df = warc.resolve_revisits(warc.read(spark, output_dir), "payload")
    result_df = records_df.selectExpr(
        "fields['page-id']",
        "url",
        "record_type",
        "string(nvl(original.payload, payload))",
    )
    expected = [
        ("3", "u", "revisit", special_html),
        ("2", "a%20b%0D%0AX:%20y", "response", special_html),
    ]
    expected += [
        (None, "u", "response", special_html),
        *((page_id, warc.NO_URL, "response", "") for page_id in "45"),
    ]
    expected += [
        ("6", "u", "response", long_html),
        ("7", "u", "revisit", long_html),
    ] * 2
    assert_same_rows(result_df.collect(), expected)
    assert sum(row.n_records for row in manifest_df.collect()) == len(rows)


def test_archive_write_is_atomic_and_idempotent_on_task_retry(spark, tmp_path):
    def yield_records_then_fail():
        yield from RECORDS * 30
        raise ConnectionError

    with pytest.raises(ConnectionError):
        warc._write_archive(
            yield_records_then_fail(), f"file:{tmp_path}", "a.warc.zst", 3
        )
    assert warc.read(spark, str(tmp_path)).count() == 0
    for _ in range(2):
        warc._write_archive(iter(RECORDS), f"file:{tmp_path}", "a.warc.zst", 3)
    assert warc.read(spark, str(tmp_path)).count() == len(RECORDS)


def test_truncated_archive_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path, frames
):
    (tmp_path / "cut.warc.zst").write_bytes(b"".join(frames)[:-1])
    with pytest.raises(Exception, match="cut.warc.zst at byte"):
        warc.read(spark, str(tmp_path)).collect()
    errors = [
        row.error for row in warc.read(spark, str(tmp_path), strict=False).collect()
    ]
    assert errors == [None] * (len(RECORDS) - 1) + ["The archive ends inside a frame."]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        warc.write(pages(spark, []), str(tmp_path)).collect()
        == warc.read(spark, str(tmp_path)).collect()
        == []
    )


def test_query_round_trips_every_sample_page(spark, sample_dir, tmp_path):
    result_df = queries.archived_pages(spark, sample_dir, str(tmp_path))
    assert_matches_sql(result_df, "page_revisits", sample_dir)
    digests = {
        page["page_id"]: hashlib.sha1(page["html"].encode())
        for page in read_sample_rows(sample_dir, "pages")
    }
    assert all(
        base64.b32decode(row.payload_digest) == digests[row.page_id].digest()
        for row in result_df.collect()
    )
    assert next(tmp_path.glob("*.warc.zst")).read_bytes()[
        :4
    ] == DICTIONARY_FRAME_MAGIC.to_bytes(4, "little")
