import base64
import gzip
import hashlib
from datetime import datetime

import pytest

from lakestar.llm.warc import read_warc, resolve_revisits, write_warc
from lakestar.llm.warc_format import extract_http_payload, build_http_response
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import multiset, create_df, collect_as_dict, values

PAGE_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2025, 1, 1, 12)
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def make_warc_record(block, **fields):
    """Build a WARC record manually to simulate output from a third-party writer."""
    warc_headers = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    content_headers = (
        f"Content-Type:\r\n application/http\r\nContent-Length: {len(block)}\r\n"
    )
    return (
        f"WARC/1.0\r\n{warc_headers}{content_headers}\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_segmented_records(record_id, block, stated_length=None):
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        make_warc_record(
            block[:20], Type="response", Record_ID=record_id, Segment_Number=1
        ),
        make_warc_record(
            block[20:50],
            Record_ID=f"{record_id}2",
            Segment_Number=2,
            **continuation_fields,
        ),
        make_warc_record(
            block[50:],
            Segment_Number=3,
            Segment_Total_Length=stated_length or len(block),
            **continuation_fields,
        ),
    ]


def test_pages_round_trip_when_segments_span_files(spark, tmp_path):
    long_text = generate_text(1, 30_000)
    framing_text = "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né"
    rows = [
        (5, "https://a.example/é x", long_text),
        (3, "https://b.example/\r\nWARC-Type: revisit", long_text),
        (None, None, long_text),
        (7, "https://c.example/", framing_text),
        (7, "https://c.example/", framing_text),
        (8, "", None),
        (9, "https://d.example/", ""),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, PAGE_SCHEMA), "payload", "place", "first"
    )
    files_df = write_warc(
        pages_df, tmp_path / "a b[1]", NOON, segment_bytes=5000, file_bytes=20_000
    )
    assert files_df.count() > 4 and (tmp_path / "a b[1]" / "_SUCCESS").exists()

    records = resolve_revisits(read_warc(spark, tmp_path / "a b[1]")).collect()
    assert multiset(
        *(
            (row.page_id, row.record_type, row.refers_to, row.payload.decode())
            for row in records
        )
    ) == multiset(
        (3, "response", None, long_text),
        (5, "revisit", 3, long_text),
        (None, "revisit", 3, long_text),
        (7, "response", None, framing_text),
        (7, "revisit", 7, framing_text),
        (8, "response", None, ""),
        (9, "revisit", 8, ""),
    )
    assert len({row.record_id for row in records}) == len(rows)
    assert {row.url for row in records if row.page_id in (5, None)} == {
        "https://a.example/%C3%A9%20x",
        "about:blank",
    }
    for row in records:
        digest = base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
        assert (row.payload_bytes, row.payload_digest, row.problem) == (
            len(row.payload),
            digest,
            None,
        )


def test_small_payloads_are_not_deduplicated_and_output_is_not_overwritten(
    spark, tmp_path
):
    pages_df = create_df(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "aé"), (4, "u", "aé")],
        PAGE_SCHEMA,
    )
    write_warc(pages_df, tmp_path, NOON, min_revisit_bytes=3)
    record_types = collect_as_dict(read_warc(spark, tmp_path), "page_id", "record_type")
    assert record_types == {1: "response", 2: "response", 3: "response", 4: "revisit"}
    with pytest.raises(FileExistsError):
        write_warc(pages_df, tmp_path, NOON)


def test_reports_corrupt_records_without_failing(spark, tmp_path):
    # These archives are corrupted on purpose for the test.
    block = (
        CHUNKED_RESPONSE_HEADER
        + b"5;note=1\r\nhello\r\nA\r\n, archive!\r\n0\r\nTrailer: x\r\n\r\n"
    )
    complete, missing_middle, missing_first, missing_last = (
        make_segmented_records(record_id, block)
        for record_id in ("good", "gap", "headless", "tailless")
    )
    invalid_records = [
        *make_segmented_records("short", block, stated_length=999),
        make_warc_record(
            CHUNKED_RESPONSE_HEADER + b"9\r\nhello\r\n0\r\n\r\n",
            Type="response",
            Record_ID="chunks",
        ),
        make_warc_record(
            block,
            Type="response",
            Record_ID="digest",
            Payload_Digest="sha1:" + "A" * 32,
        ),
        make_warc_record(b"", Type="revisit", Record_ID="orphan", Refers_To="gap"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                complete[2],
                missing_middle[0],
                missing_middle[2],
                *missing_first[1:],
                *missing_last[:2],
                *invalid_records,
            ]
        )
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [complete[1], complete[0], complete[1]]))
    )
    gzip_member = gzip.compress(
        make_warc_record(
            b"HTTP/1.1 200 OK\r\n\r\nplain", Type="response", Record_ID="plain"
        )
    )
    (tmp_path / "c.warc.gz").write_bytes(gzip_member + gzip_member[:30])

    assert values(
        resolve_revisits(read_warc(spark, tmp_path)), "record_id", "payload", "problem"
    ) == multiset(
        ("good", b"hello, archive!", None),
        ("plain", b"plain", None),
        ("gap", None, "missing segment"),
        ("headless", None, "missing segment"),
        ("tailless", None, "missing segment"),
        ("short", None, "wrong total length"),
        ("chunks", None, "broken chunk framing"),
        ("digest", None, "wrong digest"),
        ("orphan", None, "missing response"),
        (None, None, "damaged file"),
    )


@pytest.mark.parametrize("size", [0, 1, 8192, 8193, 50_000])
def test_chunked_framing_round_trip(size):
    payload = (b"\r\n0\r\n\r\n" * size)[:size]
    assert extract_http_payload(build_http_response(payload)) == payload
