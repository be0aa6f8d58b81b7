"""Test WARC record parsing and revisit resolution. All records are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import warc
from tallyhouse.llm.warc import (
    RECORD_SCHEMA,
    canonicalize_url,
    parse_records,
    resolve_revisits,
)
from tests.llm.support import table
from tests.support import physical_plan, rows_of

NOT_MODIFIED = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
TAG = ("ETag", '"1"')
WEAK_TAG = ("etag", 'W/"1"')
MONDAY = ("Last-Modified", "Mon, 02 Dec 2024 00:00:00 GMT")


def date(minute: int) -> str:
    return f"2025-01-01T{minute // 60:02}:{minute % 60:02}:00Z"


def response(record_id, url_path, minute, *headers, **overrides) -> dict:
    warc_fields = {
        "record_id": record_id,
        "target_uri": f"http://example.com/{url_path}",
        "warc_date": date(minute),
    }
    http_fields = {
        "status": 200,
        "headers": list(headers),
        "payload": f"body of {record_id}".encode(),
    }
    return {"warc_type": "response"} | warc_fields | http_fields | overrides


def revisit(record_id, url_path, minute, *headers, **overrides) -> dict:
    revisit_fields = {
        "warc_type": "revisit",
        "profile": NOT_MODIFIED,
        "status": 304,
        "payload": b"",
    }
    return response(record_id, url_path, minute, *headers) | revisit_fields | overrides


def test_splits_records_by_content_length_regardless_of_payload(spark):
    def make_record(warc_type: bytes, block: bytes, missing: int = 0) -> bytes:
        return b"WARC/1.1\r\nwarc-type: %s\r\nContent-Length: %d\r\n\r\n%s" % (
            warc_type,
            len(block) + missing,
            block,
        )

    payload = b"\xff\r\n\r\n" + make_record(b"nested", b"x" * 5_000_000)
    complete_record = make_record(
        b"response", b"HTTP/1.1 200 OK\r\nA: 1\r\n  folded\r\nA: 2:3\r\n\r\n" + payload
    )
    archive = b"\r\n\r\n".join(
        [
            complete_record,
            b"junk",
            make_record(b"revisit", b""),
            make_record(b"resource", b"cut", missing=9),
        ]
    )
    parsed_df = parse_records(
        table(spark, zip([archive, None, b""]), content=pa.binary())
    )
    assert rows_of(
        parsed_df, "warc_type", "truncated", "status", "headers", "payload"
    ) == [
        ("resource", "unspecified", None, None, b"cut"),
        (
            "response",
            None,
            200,
            [{"name": "A", "value": "1 folded"}, {"name": "A", "value": "2:3"}],
            payload,
        ),
        ("revisit", None, None, None, b""),
    ]


def test_canonicalizes_url_variants(spark):
    expected = {
        "<HTTP://user@Example.COM.:80>": "http://example.com/",
        "https://example.com:443/a/./b/../C?z=1&utm_source=x&&a=2#top": "https://example.com/a/C?a=2&z=1",
        "https://example.com:80/a/..?utm_medium=x": "https://example.com:80/",
        "http://example.com:8080/../.hidden/": "http://example.com:8080/.hidden/",
        "not a url": None,
        None: None,
    }
    urls_df = table(spark, zip(expected), url=pa.string())
    assert (
        dict(urls_df.select("url", canonicalize_url(F.col("url"))).collect())
        == expected
    )


REVISIT_CASES = [
    (revisit("same tag", "a?utm_term=x#y", 5, TAG), "resolved"),
    (revisit("weak tag", "a", 5, WEAK_TAG), "resolved"),
    (revisit("same date", "a", 5, MONDAY), "resolved"),
    (revisit("neither has one", "bare", 5, headers=None), "resolved"),
    (revisit(None, "a", 6, TAG), "resolved"),
    (
        revisit("tag outranks date", "a", 5, ("ETag", '"2"'), MONDAY),
        "validator_mismatch",
    ),
    (revisit("strong against weak", "weak", 5, TAG), "validator_mismatch"),
    (revisit("only an older response fits", "a", 11, TAG), "validator_mismatch"),
    (revisit("silent", "a", 5), "no_validator"),
    (revisit("same moment", "a", 1, TAG), "no_original"),
    (revisit("other page", "A", 5, TAG), "no_original"),
    (revisit("no url", "a", 5, TAG, target_uri=None), "no_original"),
    (revisit("bad date", "a", 5, TAG, warc_date="soon"), "no_original"),
]
STORED_HEADERS = [
    TAG,
    ("Content-Length", "9"),
    ("Set-Cookie", "a"),
    ("Set-Cookie", "b"),
    ("Server", "s"),
    ("X-Hop", "old"),
]
HOP_BY_HOP_HEADERS = [("Connection", "close, X-Hop"), ("X-Hop", "new")]
REVISIT_HEADERS = [
    TAG,
    ("content-length", "0"),
    ("set-cookie", "c"),
    *HOP_BY_HOP_HEADERS,
    ("Age", "1"),
]


@pytest.fixture(scope="module")
def resolved(spark) -> list:
    records = [
        *[response("a1", "a", 1, TAG, MONDAY)] * 2,
        response("a0", "a", 1, ("ETag", '"0"')),
        response("missing", "a", 2, status=404),
        response("partial", "a", 3, truncated="length"),
        response("a2", "a", 10, ("ETag", '"2"')),
        response("bare", "bare", 1, payload=None),
        response("weak", "weak", 1, WEAK_TAG),
        response("nowhere", "a", 1, TAG, target_uri=None),
        response("timeless", "A", 1, TAG, warc_date=None),
        response("stored", "headers", 1, *STORED_HEADERS),
        revisit("fresh", "headers", 2, *REVISIT_HEADERS),
        revisit("other profile", "a", 5, TAG, profile="identical-payload-digest"),
        {},
        *[record for record, _ in REVISIT_CASES] * 2,
    ]
    records_df = spark.createDataFrame(records, RECORD_SCHEMA).withColumns(
        {"url": F.lit(1), "outcome": F.lit(2)}
    )
    return resolve_revisits(records_df).collect()


def test_each_revisit_has_one_outcome_and_a_payload_only_if_resolved(resolved):
    expected = {record["record_id"]: outcome for record, outcome in REVISIT_CASES} | {
        "fresh": "resolved"
    }
    assert {row.record_id: row.outcome for row in resolved} == expected and len(
        resolved
    ) == len(expected)
    payloads = {
        row.record_id: row.payload for row in resolved if row.payload is not None
    }
    assert payloads.pop("fresh") == b"body of stored"
    assert payloads == dict.fromkeys(
        ["same tag", "weak tag", "same date", None], b"body of a1"
    )


def test_only_permitted_headers_are_updated(resolved):
    (row,) = (row for row in resolved if row.record_id == "fresh")
    assert row.headers == [
        ("Content-Length", "9"),
        *STORED_HEADERS[-2:],
        TAG,
        ("set-cookie", "c"),
        ("Age", "1"),
    ]


def test_revisits_of_skewed_url_resolve_to_latest_response_across_slices(
    spark, as_if_large
):
    rng = random.Random(1)
    records = []
    expected = {}
    latest_response_id = None
    for minute in range(400):
        if rng.random() < 0.05:
            records.append(
                response(latest_response_id := f"r{minute}", "hot", minute, TAG)
            )
        else:
            records.append(revisit(f"v{minute}", "hot", minute, TAG))
            expected[f"v{minute}"] = latest_response_id
    result_df = resolve_revisits(spark.createDataFrame(records, RECORD_SCHEMA))
    assert dict(rows_of(result_df, "record_id", "original_record_id")) == expected


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(
        parse_records(table(spark, [], content=pa.binary()))
    ).isEmpty()


def test_skips_unfolding_for_headers_without_folded_lines(monkeypatch):
    folded = b"HTTP/1.1 200 OK\nA: 1\n\tmore\n\n"
    plain = b"HTTP/1.1 200 OK\r\nA: 1 more\r\n\r\n"
    assert warc._parse_header_fields(folded, 0, len(folded)) == (
        [("A", "1 more")],
        len(folded),
    )
    monkeypatch.setattr(warc, "_FOLD", None)
    assert warc._parse_header_fields(plain, 0, len(plain)) == (
        [("A", "1 more")],
        len(plain),
    )


def test_batch_header_parsing_matches_per_block_parsing():
    # The malformed header blocks are synthetic.
    rng = random.Random(2)
    fragments = [
        b"a",
        b"B",
        b":",
        b": ",
        b"\n",
        b"\r\n",
        b" ",
        b"\t",
        b"\x1c",
        b"\xff",
        "\xa0".encode(),
        b"\nc:",
    ]
    blocks = [
        b"".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)
    ]
    batched = warc._parse_header_blocks(
        [None, *(warc._read_header_block(block, 0, len(block))[0] for block in blocks)]
    ).to_pylist()
    per_block = (warc._parse_header_fields(block, 0, len(block))[0] for block in blocks)
    assert batched == [
        None,
        *(
            [{"name": name, "value": value} for name, value in fields]
            for fields in per_block
        ),
    ]


def test_url_is_parsed_at_most_once(spark):
    expected = {
        "https://a.example/b.html#c": "https://a.example/b.html",
        "https://a.example./b": "https://a.example/b",
        "https://a.example/b/../c": "https://a.example/c",
        "https://a.example/./c": "https://a.example/c",
        "https://a.example#c/d": "https://a.example/",
        "a#b#c#d": None,
        "": None,
    }
    urls_df = (
        table(spark, zip(expected), url=pa.string())
        .repartition(2)
        .select("url", canonicalize_url(F.col("url")))
    )
    assert physical_plan(urls_df.toDF("url", "canonical")).count("[A-Za-z0-9+.-]") == 1
    assert dict(urls_df.collect()) == expected
