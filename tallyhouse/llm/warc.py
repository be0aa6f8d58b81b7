"""Resolve "server not modified" revisit records in a web archive to their original content.

A crawler that receives an HTTP 304 stores no body (WARC 1.1, section 6.7.3). If the cache validators match, the page is
reconstructed from the latest earlier full response, with its headers updated from the 304 (RFC 9111, sections 3.2 and
4.3.4).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import list_offsets, map_blocks, lengths_to_offsets
from tallyhouse.operators.joins import as_of_join, join_summary
from tallyhouse.scratch import materialize, materialize_with_metrics

RECORD_SCHEMA = """
    record_id string, warc_type string, target_uri string, warc_date string, profile string, truncated string,
    status int, headers array<struct<name: string, value: string>>, payload binary
"""
_WARC_FIELDS = (
    "warc-record-id",
    "warc-type",
    "warc-target-uri",
    "warc-date",
    "warc-profile",
    "warc-truncated",
)
# Headers that a 304 must not update: those that describe the stored body, followed by hop-by-hop headers.
_PROTECTED_HEADERS = """
    content-length content-encoding content-range content-type content-md5
    connection keep-alive te trailer transfer-encoding upgrade
    proxy-authenticate proxy-authentication-info proxy-authorization proxy-connection
""".split()
_URL_PATTERN = r"^\s*<?([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#>\s]+)([^?#>]*?)(?:\?([^#>]*?))?(?:#.*?)?>?\s*$"
# Fast path: most URLs only need their fragment stripped.
_SIMPLE_URL_PATTERN = (
    r"^https?://[a-z0-9.-]++(?<!\.)(?!.*/\.)/[\w/.%~-]*+(?:#[!-~]*+)?\z"
)
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"
_RECORD_START = re.compile(rb"^WARC/\d\.\d+\r?\n", re.MULTILINE)
_BLANK_LINE = re.compile(rb"\n\r?\n")
_FOLD = re.compile(r"\r?\n[ \t]+")
_FOLDED_LINE = re.compile(rb"\n[ \t]")
_WHITESPACE_CHARS = " \t\r\v\f\x1c\x1d\x1e\x1f"
_CONTENT_LENGTH_LINE = re.compile(
    f"\n[{_WHITESPACE_CHARS}]*+(?i:content-length)[{_WHITESPACE_CHARS}]*+:(.*)".encode()
)
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")


def parse_records(archives: DataFrame, column: str = "content") -> DataFrame:
    """Parse the uncompressed bytes in ``column`` into one ``RECORD_SCHEMA`` row per WARC record.

    An input value may contain several records. ``status`` and ``headers`` come from the record's HTTP response, and are
    null if it has none. Incomplete records are marked as ``truncated``. Null input and bytes outside any record produce
    no rows.
    """

    def parse_block(contents: pa.Array) -> list:
        records = [
            record
            for content in contents.to_pylist()
            for record in _iter_records(content or b"")
        ]
        if not records:
            return [[]] * (len(_WARC_FIELDS) + 3)
        warc_headers, is_truncated, statuses, http_headers, payloads = zip(*records)
        *fields, truncated = _last_header_values(
            _parse_header_blocks(warc_headers), _WARC_FIELDS
        )
        truncated = pc.if_else(
            pa.array(is_truncated), truncated.fill_null("unspecified"), truncated
        )
        return [
            *fields,
            truncated,
            statuses,
            _parse_header_blocks(http_headers),
            payloads,
        ]

    return map_blocks(
        archives.select(F.col(column).cast("binary")), RECORD_SCHEMA, parse_block
    )


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    The scheme and host are lower-cased. User info, default port, fragment and tracking parameters are removed, dot
    segments are resolved, and the remaining query parameters are sorted.
    """
    # "#" is a safe delimiter, as no part can contain it. Binding the parts to a lambda argument runs the regex only once.
    parts = F.split(
        F.regexp_replace(url, f"{_URL_PATTERN}|(?s:.+)", "$1#$2#$3#$4"), "#"
    )
    canonical_url = F.transform(
        F.array(parts),
        lambda url_parts: _build_url(*(F.get(url_parts, i) for i in range(4))),
    )[0]
    return F.when(
        url.rlike(_SIMPLE_URL_PATTERN), F.substring_index(url, "#", 1)
    ).otherwise(canonical_url)


def _build_url(scheme: Column, host: Column, path: Column, query: Column) -> Column:
    origin = F.lower(F.concat(scheme, F.lit("://"), host))
    origin = F.regexp_replace(
        origin, r"^(?:(http:.*?)\.?(?::80)?|(https:.*?)\.?(?::443)?)$", "$1$2"
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    resolved_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    path = F.when(path.contains("/."), resolved_path).otherwise(path)
    query_params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query_string = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.when(
        scheme != "",
        F.concat_ws(
            "?", F.concat(origin, F.regexp_replace(path, "^$", "/")), query_string
        ),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per distinct not-modified revisit in ``records`` (see ``RECORD_SCHEMA``), with its ``outcome``:

    ======================  =========================================================================================
    ``no_original``         no untruncated 200 response has the same canonical URL and a strictly earlier date
    ``validator_mismatch``  the revisit's ETag (or Last-Modified, if absent) does not match the latest such response
    ``no_validator``        the revisit has no validator, but that response does
    ``resolved``            ``payload`` and ``headers`` come from that response, with the revisit's headers merged in
    ======================  =========================================================================================

    ``payload`` and ``headers`` are null unless resolved. Ties on response date go to the greatest ``record_id``.
    Records with a null or unparseable URL or date are never matched. Null headers are treated as empty, and a null
    payload stays null. Duplicate records count once, other columns are ignored, and empty input returns no rows.

    The as-of join carries headers but not payloads, and splits hot URLs into slices to handle skew. Payloads are
    shuffled only once.
    """
    is_revisit = (F.lower("warc_type") == "revisit") & F.col("profile").contains(
        "/server-not-modified"
    )
    is_full_response = (
        (F.lower("warc_type") == "response")
        & (F.col("status") == 200)
        & F.isnull("truncated")
    )
    content_hash = F.xxhash64(
        "target_uri", "warc_date", "headers", F.isnull("payload"), "payload"
    )
    capture_key = F.struct("record_id", content_hash.alias("content")).alias("capture")
    metadata = records.filter(is_revisit | is_full_response).select(
        capture_key,
        is_full_response.eqNullSafe(True).alias("is_full"),
        "target_uri",
        canonicalize_url(F.col("target_uri")).alias("url"),
        F.unix_micros(F.col("warc_date").try_cast("timestamp")).alias("time"),
        F.coalesce("headers", F.array()).alias("headers"),
    )
    captures, metrics = materialize_with_metrics(
        metadata.groupBy(*metadata.columns).count(),
        repeated=F.count_if(F.expr("is_full AND count > 1")),
    )
    # Shift responses by one microsecond so that they match only strictly later revisits.
    responses = captures.filter("is_full AND url IS NOT NULL AND time IS NOT NULL")
    joined = as_of_join(
        captures.filter("NOT is_full"),
        responses.withColumn("since", F.col("time") + 1).drop("is_full", "target_uri"),
        ["url"],
        event_order=("time", "capture"),
        state_order=("since", "capture"),
        name="original",
    )
    # Spark re-evaluates higher-order functions at every use, so project the frequently used ones as columns first.
    joined = joined.withColumns(
        {
            "names": _header_names("headers"),
            "old_names": _header_names("original.headers"),
        }
    )
    joined = joined.withColumns(
        _cache_validators() | {"protected": _protected_header_names()}
    ).withColumn("outcome", _revisit_outcome())

    is_resolved = F.col("outcome") == "resolved"
    revisits = joined.select(
        "capture",
        "capture.record_id",
        "target_uri",
        F.timestamp_micros("time").alias("warc_date"),
        "outcome",
        F.col("original.capture.record_id").alias("original_record_id"),
        F.timestamp_micros("original.time").alias("original_date"),
        F.when(is_resolved, _merge_headers()).alias("headers"),
        # Unresolved revisits join on their own key, which matches no payload. This avoids the skew of a null join key.
        F.when(is_resolved, F.col("original.capture"))
        .otherwise(F.col("capture"))
        .alias("source"),
        (is_resolved & (F.col("original.count") > 1)).alias("has_copies"),
    )
    payloads = records.filter(is_full_response).select(
        capture_key.alias("source"), "payload"
    )
    resolved = join_summary(materialize(revisits), payloads, ["source"], "left")
    if metrics["repeated"]:
        resolved = resolved.filter("NOT has_copies").union(
            resolved.filter("has_copies").dropDuplicates(["capture"])
        )
    return resolved.drop("capture", "source", "has_copies")


def _header_names(headers: str) -> Column:
    return F.transform(headers, lambda header: F.lower(header["name"]))


def _cache_validators() -> dict[str, Column]:
    return {
        prefix
        + column: F.trim(
            F.get(headers, F.array_position(f"{prefix}names", name).cast("int") - 1)[
                "value"
            ]
        )
        for prefix, headers in (("", "headers"), ("old_", "original.headers"))
        for column, name in (("tag", "etag"), ("modified", "last-modified"))
    }


def _revisit_outcome() -> Column:
    etag, modified, original_etag, original_modified = map(
        F.col, ("tag", "modified", "old_tag", "old_modified")
    )
    # A weak ETag also matches a response with the equivalent strong ETag, but not vice versa.
    etag_matches = (etag == original_etag) | (
        etag == F.concat(F.lit("W/"), original_etag)
    )
    validator_matches = F.when(etag.isNotNull(), etag_matches).otherwise(
        modified == original_modified
    )
    return (
        F.when(F.isnull("original"), "no_original")
        .when(
            validator_matches
            | F.coalesce(etag, modified, original_etag, original_modified).isNull(),
            "resolved",
        )
        .when(F.coalesce(etag, modified).isNull(), "no_validator")
        .otherwise("validator_mismatch")
    )


def _protected_header_names() -> Column:
    connection_values = F.filter(
        "headers", lambda header: F.lower(header["name"]) == "connection"
    )["value"]
    hop_by_hop_names = F.split(
        F.trim(F.lower(F.array_join(connection_values, ","))), r"\s*,\s*"
    )
    extended_names = F.when(
        F.array_contains("names", "connection"),
        F.concat(F.lit(_PROTECTED_HEADERS), hop_by_hop_names),
    )
    return extended_names.otherwise(F.lit([*_PROTECTED_HEADERS, ""]))


def _merge_headers() -> Column:
    def should_keep_original(_: Column, index: Column) -> Column:
        name = F.get("old_names", index)
        return ~F.exists(
            "names", lambda revisit_name: revisit_name.eqNullSafe(name)
        ) | F.array_contains("protected", name)

    updates = F.filter(
        "headers",
        lambda _, index: ~F.array_contains("protected", F.get("names", index)),
    )
    return F.concat(F.filter("original.headers", should_keep_original), updates)


def _iter_records(content: bytes) -> Iterator[tuple]:
    """Yield each record's WARC header block, truncation flag, HTTP status, HTTP header block and payload."""
    position, size = 0, len(content)
    while start := _RECORD_START.search(content, position):
        warc_header, position = _read_header_block(content, start.start(), size)
        lengths = _CONTENT_LENGTH_LINE.findall(warc_header)
        length = lengths[-1].decode().strip() if lengths else ""
        end = position + int(length) if length.isdecimal() else position
        status_match = _STATUS_LINE.match(content, position, end)
        http_header = None
        if status_match:
            http_header, position = _read_header_block(content, position, end)
        is_truncated = end > size or not length.isdecimal()
        yield warc_header, is_truncated, status_match and int(
            status_match[1]
        ), http_header, content[position:end]
        position = end


def _read_header_block(content: bytes, start: int, end: int) -> tuple[bytes, int]:
    """Return the header lines up to the next blank line, unfolded and with only ASCII padding, and the body offset."""
    blank_line = _BLANK_LINE.search(content, start, end)
    body_start = blank_line.end() if blank_line else end
    header_block = content[start:body_start]
    if not header_block.isascii() or _FOLDED_LINE.search(header_block):
        header_block = "".join(
            f"\n{name}:{value}"
            for name, value in _parse_header_fields(content, start, end)[0]
        ).encode()
    return header_block, body_start


def _parse_header_blocks(header_blocks: Sequence[bytes | None]) -> pa.ListArray:
    """Parse normalized header blocks in bulk, as a vectorized version of :func:`_parse_header_fields`."""
    texts = pa.array(header_blocks, pa.binary()).cast(pa.string())
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    parts = pc.split_pattern(lines.flatten(), ":", max_splits=1)
    line_offsets = list_offsets(lines)
    part_offsets = list_offsets(parts)
    tokens = pc.ascii_trim(parts.flatten(), _WHITESPACE_CHARS)
    is_field = np.diff(part_offsets) == 2
    is_field[line_offsets[:-1]] = False
    name_indices = part_offsets[:-1][is_field]
    fields = pa.StructArray.from_arrays(
        [tokens.take(name_indices), tokens.take(name_indices + 1)], ["name", "value"]
    )
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(is_field)[line_offsets], pa.int32()),
        fields,
        mask=texts.is_null(),
    )


def _last_header_values(
    headers: pa.ListArray, field_names: Sequence[str]
) -> list[pa.Array]:
    """Return one array per name in ``field_names``, holding each row's last value for that header, or null."""
    names, values = headers.flatten().flatten()
    field_indices = (
        pc.index_in(pc.ascii_lower(names), pa.array(field_names))
        .fill_null(len(field_names))
        .to_numpy()
    )
    row_indices = np.repeat(np.arange(len(headers)), np.diff(list_offsets(headers)))
    last_indices = np.full(len(headers) * (len(field_names) + 1), -1)
    np.maximum.at(
        last_indices,
        row_indices * (len(field_names) + 1) + field_indices,
        np.arange(len(names)),
    )
    return [
        values.take(pa.array(indices, mask=indices < 0))
        for indices in last_indices.reshape(len(headers), -1).T[:-1]
    ]


def _parse_header_fields(
    content: bytes, start: int, end: int
) -> tuple[list[tuple[str, str]], int]:
    """Return the ``name: value`` fields between the start line and the next blank line, and the body offset."""
    blank_line = _BLANK_LINE.search(content, start, end)
    body_start = blank_line.end() if blank_line else end
    header_block = content[start:body_start].decode(errors="replace")
    if "\n " in header_block or "\n\t" in header_block:
        header_block = _FOLD.sub(" ", header_block)
    parts = [line.partition(":") for line in header_block.split("\n")[1:]]
    return [
        (name.strip(), value.strip()) for name, colon, value in parts if colon
    ], body_start
