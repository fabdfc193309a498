"""Test WARC round trips on synthetic pages, using byte ranges that split records."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime, timezone

import pytest

from rookhouse.llm.warc import read_warc, resolve_revisits, write_warc
from tests.llm.builders import with_conflicting_columns


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    ).coalesce(2)


def make_warc_record(target_uri: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {target_uri}\r\ncontent-length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def compute_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("gzip_level", [None, 3])
def test_round_trip_deduplicates_payloads(spark, tmp_path, gzip_level):
    nested_warc = make_warc_record("inner", b"x").decode() * 30
    large_payload = random.Random(13).randbytes(40_000).hex()
    cases = [
        ((1, "http://a/", "same é"), 9),
        ((9, "http://b/ é\r\nWARC-Type: forged", "same é"), None),
        ((9, None, "same é"), None),
        ((None, "", "same é"), 9),
        ((2, "http://c/", None), 3),
        ((3, "http://d/", ""), None),
        (
            (4, "http://e/" + "x" * 2_000_000, nested_warc + "WARC/1.1\r\n" * 20_000),
            None,
        ),
        ((5, "http://f/", large_payload), None),
        ((None, "http://g/", "\r\n\r\n"), None),
    ]
    output_dir = str(tmp_path / "with space %41")
    write_stats_df = write_warc(
        make_pages_df(spark, [page for page, _ in cases]),
        output_dir,
        gzip_level=gzip_level,
    )
    assert sum(row.records for row in write_stats_df.collect()) == len(cases)

    records_df = read_warc(
        spark, output_dir, range_bytes=9000 if gzip_level else 300_000
    )
    expected = [
        (
            page[0],
            *compute_length_and_digest(page[2]),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page, refers_to in cases
    ]
    assert Counter(map(tuple, resolve_revisits(records_df).collect())) == Counter(
        expected
    )
    expected_payloads = [
        (
            page[0],
            b"" if refers_to else (page[2] or "").encode(),
            f"sha1:{compute_length_and_digest(page[2])[1]}",
        )
        for page, refers_to in cases
    ]
    assert Counter(
        (row.page_id, row.payload, row.stated_digest) for row in records_df.collect()
    ) == Counter(expected_payloads)


@pytest.mark.parametrize(
    "pack", [bytes, lambda content: gzip.compress(content, 0)], ids=["plain", "gzip"]
)
def test_nested_archives_are_not_parsed_as_records(spark, tmp_path, pack):
    inner_archive = b"".join(
        pack(make_warc_record("inner", b"decoy")) for _ in range(12)
    )
    # Without its final terminator, an uncompressed inner archive chains directly into the next outer record.
    blocks = [
        inner_archive,
        b"short",
        inner_archive[:-4],
        b"WARC/1.1\r\n",
        make_warc_record("inner", b"")[:-8] + b"99999\r\n\r\n",
        b"",
    ]
    members = [
        pack(make_warc_record(f"outer-{i}", block)) for i, block in enumerate(blocks)
    ]
    (tmp_path / "nested.warc").write_bytes(b"".join(members))
    actual = sorted(
        read_warc(spark, str(tmp_path), range_bytes=311)
        .select("offset", "target_uri", "payload")
        .collect()
    )
    assert actual == [
        (sum(map(len, members[:i])), f"outer-{i}", block)
        for i, block in enumerate(blocks)
    ]


def test_output_conforms_to_warc_spec(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(1, "http://a/", "hi"), (2, "http://b/", "hi")]
    ).coalesce(1)
    write_warc(
        pages_df,
        str(tmp_path),
        datetime(2024, 3, 1, tzinfo=timezone.utc),
        min_revisit_bytes=3,
    )
    (archive_path,) = tmp_path.iterdir()
    warc_header, http_header, payload, second_warc_header, *_ = gzip.decompress(
        archive_path.read_bytes()
    ).split(b"\r\n\r\n")
    lines = warc_header.decode().split("\r\n")
    assert (
        lines[0] == "WARC/1.1"
        and lines[-1] == f"Content-Length: {len(http_header) + 4 + len(payload)}"
    )
    assert {
        "WARC-Type: response",
        "WARC-Date: 2024-03-01T00:00:00Z",
        "WARC-Target-URI: http://a/",
    } < set(lines)
    assert payload == b"hi" and b"WARC-Type: response" in second_warc_header
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_truncated_archive_raises_unless_damage_is_allowed(spark, tmp_path):
    complete_record = make_warc_record("first", b"one")
    # Deliberately corrupt the archive by truncating the second record.
    (tmp_path / "cut.warc").write_bytes(
        complete_record + make_warc_record("second", b"two")[:-6]
    )
    with pytest.raises(
        ValueError, match=f"no whole record at offset {len(complete_record)}"
    ):
        read_warc(spark, str(tmp_path))
    assert [
        row.target_uri
        for row in read_warc(spark, str(tmp_path), allow_damage=True).collect()
    ] == ["first"]
