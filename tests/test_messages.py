"""Tests for the message format. All payloads, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
import random
import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from typing import NamedTuple

import pytest

from tallyhouse.plans.quality.profiles import profile_json_keys
from tallyhouse.schemas import BOOLEAN, INTEGER, TEXT, TIME, TRANSACTION, Field
from tallyhouse.sources.tables import read_table
from tests.support import at, frame, make_message, rows_of, transaction

VALID_PAYLOAD = json.dumps(transaction("t1"))

MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "12",
    '"text"',
    VALID_PAYLOAD[:-1],
    VALID_PAYLOAD + "}",
    VALID_PAYLOAD + " trailing",
    VALID_PAYLOAD + VALID_PAYLOAD,
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    f"[{VALID_PAYLOAD}]",
    f'{VALID_PAYLOAD}],"whole":true}}',
    VALID_PAYLOAD.replace('"', "'"),
    "\ufeff" + VALID_PAYLOAD,
    '{"a": 1,}',
    "{a: 1}",
    "{1: 1}",
    "{true: 1}",
    VALID_PAYLOAD[:-1] + ",}",
    "{" + "\t|x" * 13,
    '{"a": NaN}',
    '{"a": -Infinity}',
    '{"a": 01}',
    '{"a": +1}',
    '{"a": 1.}',
    '{"a": .5}',
    '{"a": 1.5.5}',
    '{"a": "\\x"}',
    '{"a": "line\nbreak"}',
    '{"a": 1 /* note */}',
    '{"a": [1, {"b": tru}]}',
]

# (field name, raw JSON value, expected decoded value)
VALID_FIELD_CASES = [
    ("user_id", "9223372036854775807", 2**63 - 1),
    ("user_id", "-0", 0),
    ("amount", "999999999999999.99994", Decimal("999999999999999.9999")),
    ("amount", "1.00005", Decimal("1.0001")),
    ("amount", "-1.00005", Decimal("-1.0001")),
    ("amount", "1.000049999999999999999999999999999999999999999", Decimal("1")),
    ("amount", "1.5E+3", Decimal("1500")),
    ("amount", "0e999", Decimal("0")),
    ("amount", "1e-999999999", Decimal("0")),
    ("latitude", "24.2499996", Decimal("24.25")),
    ("currency", '"😀😀😀"', "😀😀😀"),
    ("currency", '""', ""),
    ("category", '" \\u00e9\\n\\"|12| "', ' é\n"|12| '),
    ("category", '"true"', "true"),
    ("category", "null", None),
    ("transaction_time", '"2025-03-09 02:30:00.5"', at("2025-03-09T02:30:00.5")),
    ("transaction_time", '"2024-01-02T03:04:05+02:00"', at("2024-01-02T03:04:05")),
    (
        "transaction_time",
        '"2024-02-29T23:59:59.999999Z"',
        at("2024-02-29T23:59:59.999999"),
    ),
    ("transaction_time", '"0001-01-01T00:00:00"', datetime.min),
]

# (field name, raw JSON value, violated constraint)
INVALID_FIELD_CASES = [
    ("user_id", "null", "missing"),
    ("user_id", '"12"', "wrong_type"),
    ("user_id", "12.0", "wrong_type"),
    ("user_id", "1e2", "wrong_type"),
    ("user_id", "9223372036854775808", "out_of_range"),
    ("amount", '"10"', "wrong_type"),
    ("amount", "true", "wrong_type"),
    ("amount", "999999999999999.99995", "out_of_range"),
    ("amount", "1e999999999", "out_of_range"),
    ("latitude", "1000", "out_of_range"),
    ("currency", '"EURO"', "too_long"),
    ("category", "12", "wrong_type"),
    ("category", '["FOOD"]', "wrong_type"),
    ("category", "{}", "wrong_type"),
    ("transaction_time", "1740830400", "wrong_type"),
    ("transaction_time", '"2025-02-29T00:00:00"', "bad_time"),
    ("transaction_time", '"2025-03-01"', "bad_time"),
    ("transaction_time", '"2025-03-01T24:00:00"', "bad_time"),
    ("transaction_time", '"2025-03-01T12:00:00.1234567"', "bad_time"),
    ("transaction_time", '"2025-03-01T12:00:00\\n"', "bad_time"),
]


def payload_with_override(field: str, raw_value: str) -> str:
    """Return the valid payload with a duplicate key appended to override one field."""
    return f'{VALID_PAYLOAD[:-1]}, "{field}": {raw_value}}}'


class JsonNumber(NamedTuple):
    text: str


def parse_object(payload: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            payload,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def expected_decoded_value(field: Field, value):
    """Decode a parsed JSON value with a pure-Python reference implementation, returning None if it is invalid."""
    if field.type == BOOLEAN:
        return value if isinstance(value, bool) else None
    if not isinstance(value, str if field.type in (TEXT, TIME) else JsonNumber):
        return None
    if field.type == TEXT:
        return value if len(value) <= field.max_length else None
    if field.type == INTEGER:
        return (
            int(value.text)
            if re.fullmatch(r"-?\d+", value.text)
            and -(2**63) <= int(value.text) < 2**63
            else None
        )
    if field.type == TIME:
        match = re.fullmatch(
            r"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?)(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?",
            value,
        )
        try:
            return at(match[1]) if match else None
        except ValueError:
            return None
    unit = Decimal(10) ** -field.type.scale
    limit = Decimal(10) ** (field.type.precision - field.type.scale)
    with localcontext(prec=100):
        number = Decimal(value.text)
        return (
            number.quantize(unit, ROUND_HALF_UP)
            if number.copy_abs() < limit - unit / 2
            else None
        )


def fuzz_payload(original: dict, count: int) -> list[str]:
    """Return copies of a payload with a few random character insertions, deletions or replacements."""
    rng = random.Random(1)
    tokens = ["", *'"\\{}[]:,|.-+eE0159 \t\né', "null", "true", '""', '\\"', '"x":']
    payloads = []
    for _ in range(count):
        extra = rng.choice([{}, {}, {"extra": [1.5, {"a": "b"}]}])
        text = json.dumps(
            original | extra,
            separators=rng.choice([(",", ":"), (", ", ": "), (" , ", " : ")]),
        )
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(tokens)
                + text[position + rng.randint(0, 1) :]
            )
        payloads.append(text)
    return payloads


def test_json_key_profile_of_fuzzed_payloads_matches_python_reference(spark):
    kinds = {
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    payloads = (
        fuzz_payload(transaction("t1", category=None, is_flagged=True), 4_000)
        + MALFORMED_PAYLOADS[1:]
    )
    payloads += [
        payload_with_override(field, text)
        for field, text, _ in VALID_FIELD_CASES + INVALID_FIELD_CASES
    ]
    members = (
        member
        for payload in payloads
        for member in (parse_object(payload) or {}).items()
    )
    expected = Counter((key, kinds[type(value)]) for key, value in members)

    messages = frame(
        spark,
        "transaction_messages",
        *(make_message(n, text) for n, text in enumerate(payloads)),
    )
    profile = rows_of(
        profile_json_keys(messages, "transactions", TRANSACTION),
        "json_key",
        "json_kind",
        "messages",
    )
    assert {(key, kind): count for key, kind, count in profile} == expected
