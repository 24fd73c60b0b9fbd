"""Tests for reading and writing WARC files. All archives, including the corrupt ones, are synthetic."""

import hashlib
import io
import struct
from pathlib import Path

import pytest
import zstandard

from tests.llm.support import PAGE_SCHEMA, prose, with_clashing_columns
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_dicts,
    create_df,
)
from topicmill.llm import queries, warc, warc_format


def record(record_id, block=b"hello", **headers):
    required_headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:x:{record_id}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    overrides = {name.replace("_", "-"): value for name, value in headers.items()}
    return warc_format.format_record(required_headers | overrides, block)


def read_payloads_or_errors(archive):
    results = warc_format.read_archive(io.BytesIO(archive))
    return [
        result if isinstance(result, str) else result.payload for _, result in results
    ]


def test_sample_pages_round_trip(spark, sample):
    records_df = queries.archived_pages(spark, sample.path)
    assert_matches_sql(records_df, queries.PAGE_RECORDS_SQL, sample)


def test_edge_case_pages_round_trip_exactly(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    rows = [(n, f"http://example.com/{n}", large_html) for n in (1, 9, 9, 3, None)]
    rows += [
        (10, None, None),
        (11, "", ""),
        (12, "a b\r\nX: é", warc_like_html),
        (13, "u", small_html),
        (14, "u", small_html),
    ]
    rows += [(-15, "u", prose(1, 400_000)), (None, "u", prose(2, 500))]
    output_dir = str(tmp_path / "an archive 100%")
    assert warc.write_archives(
        with_clashing_columns(create_df(spark, rows, PAGE_SCHEMA)), output_dir
    ) == len(rows)

    pages = [
        (page_id, (html or "").encode(), html == large_html and page_id != 9)
        for page_id, _, html in rows
    ]
    records_df = warc.read_archives(spark, output_dir)
    expected_payloads = [
        (page_id, b"" if is_revisit else html, None)
        for page_id, html, is_revisit in pages
    ]
    assert_rows_equal(
        records_df.select("page_id", "payload", "problem"), expected_payloads
    )
    fields_by_revisit = {True: ("revisit", 9), False: ("response", None)}
    assert_rows_equal(
        records_df.filter("page_id IN (10, 12)").select("url"),
        [("about:blank",), ("a%20b%0D%0AX:%20%C3%A9",)],
    )
    assert_rows_equal(
        warc.resolve_revisits(records_df).select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        [
            (
                n,
                len(html),
                hashlib.sha1(html).hexdigest(),
                *fields_by_revisit[is_revisit],
            )
            for n, html, is_revisit in pages
        ],
    )


def test_writes_empty_input_and_rejects_existing_output_dir(spark, output):
    pages_df = create_df(spark, [], PAGE_SCHEMA)
    assert warc.write_archives(pages_df, output) == 0
    assert collect_dicts(warc.resolve_revisits(warc.read_archives(spark, output))) == []
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, output)


def test_records_decompress_independently_with_embedded_dictionary(spark, output):
    warc.write_archives(
        create_df(
            spark, [(n, "u", prose(n)) for n in range(400)], PAGE_SCHEMA
        ).coalesce(1),
        output,
    )
    for row in collect_dicts(warc.read_archives(spark, output))[::37]:
        archive = Path(row["path"].removeprefix("file:")).read_bytes()
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        decoded = (
            zstandard.ZstdDecompressor(dictionary)
            .decompressobj()
            .decompress(archive[row["offset"] :])
        )
        assert magic == 0x184D2A5D and decoded.startswith(b"WARC/1.1\r\n")
        assert decoded.endswith(prose(row["page_id"]).encode() + b"\r\n\r\n")


def test_reads_third_party_archives():
    blocks = [*(prose(n).encode() for n in range(100)), b"\0" * 400_000]
    records = [record(n, block, X_Folded="a\r\n b") for n, block in enumerate(blocks)]
    dictionary = zstandard.train_dictionary(4096, records)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary.as_bytes()))
        + dictionary.as_bytes()
    )
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    assert (
        read_payloads_or_errors(
            dictionary_frame + extension_frame.join(map(compressor.compress, records))
        )
        == blocks
    )
    assert "ictionary" in read_payloads_or_errors(compressor.compress(records[0]))[0]


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (b"HTTP/1.1 200 OK\r\n\r\n", "no WARC header"),
        (record(2, WARC_Date=None), "warc-date is missing"),
        (record(2, WARC_Record_ID="2"), "warc-record-id is missing or malformed"),
        (
            record(2).replace(b"Length: 5", b"Length: 4"),
            "content-length does not match",
        ),
        (
            record(2).replace(b"Length: 5", b"Length: 50"),
            "content-length does not match",
        ),
        (record(2) + record(3), "content-length does not match"),
        (
            record(2, WARC_Block_Digest="sha1:" + "A" * 32),
            "warc-block-digest does not match",
        ),
        (
            record(2, WARC_Payload_Digest="sha1:" + "0" * 40),
            "warc-payload-digest does not match",
        ),
        (record(2, WARC_Payload_Digest="sha1:?"), "warc-payload-digest is malformed"),
    ],
)
def test_invalid_record_does_not_affect_adjacent_records(content, problem):
    before, error, after = read_payloads_or_errors(
        b"".join(map(zstandard.compress, (record(1), content, record(4))))
    )
    assert before == after == b"hello" and problem in error


def test_corrupt_frames_are_reported(spark, tmp_path):
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(record(1))
    corrupt_frame = frame[:-1] + bytes([frame[-1] ^ 1])
    archives = {
        "flipped": corrupt_frame + frame,
        "cut": frame + frame[:-9],
        "junk": frame + b"junk",
        "empty": b"",
    }
    for name, archive in archives.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(archive)
    rows = collect_dicts(warc.read_archives(spark, str(tmp_path)))
    assert [row["payload"] for row in rows if not row["problem"]] == [b"hello"] * 3
    errors = {
        Path(row["path"]).name.split(".")[0]: (row["offset"], row["problem"])
        for row in rows
        if row["problem"]
    }
    assert "checksum" in errors.pop("flipped")[1]
    assert errors.pop("cut") == (len(frame), "the file ends inside a frame")
    assert errors == {"junk": (len(frame), "no Zstandard frame starts here")}
