"""Test message and response parsing. All payloads, including malformed ones, are synthetic."""

import datetime as dt
import json
import random
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import START, at, collect_sorted_rows
from tickflow import schemas
from tickflow.operators import messages, quotes
from tickflow.queries import inputs
from tickflow.sources.bus import kafka_records_to_messages
from tickflow.sources.tables import create_small_dataframe

VALID_MESSAGE = (
    '{"symbol": "A", "price": 1.5, "volume": 10, "change_percent": "0%",'
    ' "timestamp": "2026-03-26T06:00:01.000123"}'
)
TIME = "2026-03-26T06:00:01.000123"


def create_messages_df(spark, payloads):
    return create_small_dataframe(
        spark, [(0, i, START, p) for i, p in enumerate(payloads)], schemas.MESSAGE
    )


def parse_outcomes(spark, payloads) -> list:
    """Return each payload's rejection reason, or its parsed tick if it is valid."""
    parsed_df = messages.parse_messages(create_messages_df(spark, payloads))
    rows = collect_sorted_rows(parsed_df, "bus_offset", "reason", *schemas.TICK_COLUMNS)
    return [reason or tuple(fields) for _, reason, *fields in rows]


def test_invalid_messages_get_expected_rejection_reason(spark):
    cases = {
        None: "malformed",
        "": "malformed",
        VALID_MESSAGE[:-9]: "malformed",
        VALID_MESSAGE + "}": "malformed",
        VALID_MESSAGE + "," + VALID_MESSAGE: "malformed",
        f"[{VALID_MESSAGE}]": "malformed",
        VALID_MESSAGE.replace('"', "'"): "malformed",
        VALID_MESSAGE.replace("1.5", "NaN"): "malformed",
        VALID_MESSAGE.replace("1.5", "01.5"): "malformed",
        VALID_MESSAGE.replace("1.5", '"1.5"'): "wrong_type",
        VALID_MESSAGE.replace('"A"', "7"): "wrong_type",
        VALID_MESSAGE.replace(": 10", ": 10.0"): "wrong_type",
        VALID_MESSAGE.replace(": 10", ": 1e1"): "wrong_type",
        VALID_MESSAGE.replace(": 10", f": {2**63}"): "wrong_type",
        VALID_MESSAGE.replace('"A"', "null"): "no_symbol",
        VALID_MESSAGE.replace("symbol", "Symbol"): "no_symbol",
        VALID_MESSAGE.replace("1.5", "0.00004"): "bad_price",
        VALID_MESSAGE.replace("1.5", "-1"): "bad_price",
        VALID_MESSAGE.replace("1.5", "99999999999999.99995"): "bad_price",
        VALID_MESSAGE.replace("1.5", "1e999"): "bad_price",
        VALID_MESSAGE.replace(TIME, "2026-02-30T06:00:00"): "bad_timestamp",
        VALID_MESSAGE.replace(TIME, "2026-03-26T24:00:00"): "bad_timestamp",
        VALID_MESSAGE.replace(TIME, "2026-03-26 06:00:00"): "bad_timestamp",
        VALID_MESSAGE.replace(TIME, TIME + "\\n"): "bad_timestamp",
    }
    assert dict(zip(cases, parse_outcomes(spark, cases), strict=True)) == cases


def test_equivalent_payloads_parse_to_same_tick(spark):
    variants = [
        VALID_MESSAGE,
        f" {json.dumps(json.loads(VALID_MESSAGE), indent=2, sort_keys=True)}\n",
        VALID_MESSAGE.replace('"A"', '"\\u0041"'),
        VALID_MESSAGE.replace("1.5", "15e-1"),
        VALID_MESSAGE.replace("1.5", "1.49995"),
        VALID_MESSAGE.replace("{", '{"price": 9, "book": {"price": [null]}, '),
        VALID_MESSAGE.replace(TIME, TIME + "999Z"),
        VALID_MESSAGE.replace(TIME, "2026-03-26T01:00:01.000123-05:00"),
        VALID_MESSAGE.replace(TIME, "2026-03-26T05:30:01.000123-00:30"),
        VALID_MESSAGE.replace(
            TIME, "2026-03-27T05:59:01.000123" + "4" * 5000 + "+23:59"
        ),
    ]
    assert set(parse_outcomes(spark, variants)) == {
        ("A", Decimal("1.5"), 10, "0%", at(TIME))
    }


def expected_outcome(payload: str):
    """Return the expected tick or rejection reason, using Python's JSON parser as a reference."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        event = json.loads(payload, parse_float=Decimal, parse_constant=reject_constant)
    except ValueError:
        return "malformed"
    if not isinstance(event, dict):
        return "malformed"
    symbol, price, volume, change, raw_timestamp = map(event.get, schemas.TICK_COLUMNS)
    has_valid_types = all(
        type(value) in (str, type(None)) for value in (symbol, change, raw_timestamp)
    )
    has_valid_types &= type(price) in (int, Decimal, type(None))
    if not has_valid_types or not (
        volume is None or type(volume) is int and -(2**63) <= volume < 2**63
    ):
        return "wrong_type"
    if symbol is None:
        return "no_symbol"
    if price is None or not Decimal("0.00005") <= price < Decimal(
        "99999999999999.99995"
    ):
        return "bad_price"
    iso_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
    try:
        timestamp = dt.datetime.fromisoformat(
            re.fullmatch(iso_pattern, raw_timestamp, re.ASCII)[0]
        )
    except (TypeError, ValueError):
        return "bad_timestamp"
    rounded_price = Decimal(price).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return (
        symbol,
        rounded_price,
        volume,
        change,
        timestamp.replace(tzinfo=timestamp.tzinfo or dt.UTC),
    )


def test_fuzzed_messages_match_reference_parser(spark):
    rng = random.Random(0)
    tokens = [*'{}[]",:\\ \t\n0195.eE-+ZTé', "null", "true", "", "", '"x":1,', '\\"']
    templates = [
        VALID_MESSAGE,
        VALID_MESSAGE.replace(": ", ":"),
        VALID_MESSAGE.replace("{", '{"b": {"c": [1]},'),
    ]

    def make_fuzzed_payload() -> str:
        payload = rng.choice(templates)
        for _ in range(rng.randrange(1, 4)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos] + rng.choice(tokens) + payload[pos + rng.randrange(3) :]
            )
        return payload

    payloads = [make_fuzzed_payload() for _ in range(20_000)]
    results = parse_outcomes(spark, payloads)
    assert sum(isinstance(result, tuple) for result in results) > 1000
    for payload, result in zip(payloads, results, strict=True):
        assert result == expected_outcome(payload), payload


def test_event_encoding_round_trip(spark):
    events = [
        ('Ö"\\\n', Decimal("99999999999999.9999"), 2**63 - 1, None, at(TIME)),
        ("A", Decimal("0.0001"), 0, "0%", at("2026-03-26T06:00:01")),
    ]
    encoded_df = messages.encode_events(
        create_small_dataframe(spark, events, schemas.TICK)
    )
    payloads = [payload for (payload,) in collect_sorted_rows(encoded_df)]
    assert payloads[0] == (
        '{"symbol":"A","price":0.0001,"volume":0,"change_percent":"0%",'
        '"timestamp":"2026-03-26T06:00:01"}'
    )
    assert (
        parse_outcomes(spark, payloads)
        == collect_sorted_rows(messages.decode_events(encoded_df))
        == events[::-1]
    )


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    payloads = ['{"price": 1, "price": "1", "x": {}}', "[1]"]
    drift_df = messages.detect_schema_drift(create_messages_df(spark, payloads))
    assert collect_sorted_rows(
        drift_df, "field", "json_type", "messages", "expected"
    ) == [
        ("price", "string", 1, False),
        ("x", "object", 1, False),
    ]


def test_converts_kafka_records_to_messages(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    messages_df = kafka_records_to_messages(
        create_small_dataframe(
            spark, [(None, VALID_MESSAGE.encode(), 1, 7, START)], schema
        )
    )
    assert messages_df.dtypes == create_messages_df(spark, []).dtypes
    assert collect_sorted_rows(messages_df) == [(1, 7, START, VALID_MESSAGE)]


def quote(**fields) -> str:
    keys = {
        "price": quotes.PRICE_KEY,
        "volume": quotes.VOLUME_KEY,
        "change": quotes.CHANGE_KEY,
    }
    return json.dumps(
        {quotes.QUOTE_KEY: {keys[name]: value for name, value in fields.items()}}
    )


@pytest.mark.parametrize(
    "cases",
    [
        {
            quote(price="12.5000", volume="300", change="-1.25%"): (
                Decimal("12.5"),
                300,
                "-1.25%",
            ),
            quote(price=12.5, volume=300, change=None): (Decimal("12.5"), 300, None),
            quote(price="-0.00005"): (Decimal("-0.0001"), 0, "0%"),
            quote(): (0, 0, "0%"),
            '{"Note": "slow down"}': (0, 0, "0%"),
            '{"global quote": null}': (0, 0, "0%"),
        },
        {
            quote(price=invalid): "bad_price"
            for invalid in ("n/a", None, "", "1,204", True, "NaN", 1e14)
        },
        {
            quote(price="1", volume=invalid): "bad_volume"
            for invalid in ("1.5", 12.0, None, "", str(2**63))
        },
        dict.fromkeys(
            [
                None,
                "",
                "<html>",
                "[]",
                quote()[:-1],
                quote() + "x",
                '{"Global Quote": null}',
            ]
            + [
                '{"Global Quote": "{}"}',
                '{"Global Quote": ""}',
                '{"Global Quote": []}',
            ],
            "bad_response",
        ),
    ],
)
def test_parses_quote_responses(spark, cases):
    rows = [(f"{i:02}", START, body) for i, body in enumerate(cases)]
    parsed_df = quotes.parse_responses(
        create_small_dataframe(spark, rows, schemas.QUOTE_RESPONSE)
    )
    parsed_rows = collect_sorted_rows(
        parsed_df, "symbol", "reason", "price", "volume", "change_percent"
    )
    results = [reason or tuple(fields) for _, reason, *fields in parsed_rows]
    assert dict(zip(cases, results, strict=True)) == cases
    assert quotes.select_valid_events(parsed_df).count() + quotes.quote_errors(
        parsed_df
    ).count() == len(cases)


# Suffixes that try to close any JSON wrapper added by the parser and inject trailing content.
INJECTION_SUFFIXES = [
    ",null]} junk",
    ',null],"x":[1',
    ',{}],"x":[1',
    "]}",
    '],"items":[{},{}',
    ',{"_seal":null}]}',
    ',"whole":true}',
    ',"whole":true,"x":"',
    ',"x":{"y":1',
]


def test_rejects_json_injection_payloads(spark):
    payloads = [VALID_MESSAGE + suffix for suffix in INJECTION_SUFFIXES]
    assert parse_outcomes(spark, payloads) == ["malformed"] * len(payloads)
    assert messages.detect_schema_drift(create_messages_df(spark, payloads)).isEmpty()
    bodies = [
        '{"Global Quote": {"05. price": "1.5"}}' + suffix
        for suffix in ["", *INJECTION_SUFFIXES]
    ]
    responses_df = create_small_dataframe(
        spark, [("A", START, body) for body in bodies], schemas.QUOTE_RESPONSE
    )
    reasons = collect_sorted_rows(quotes.parse_responses(responses_df), "reason")
    assert reasons == [(None,)] + [("bad_response",)] * len(INJECTION_SUFFIXES)


def test_schema_drift_reports_only_top_level_fields(spark):
    payloads = [
        '{"a":{"k":1,"k":2},"b":1}',
        r'{"a":"{\"k\\", "b":"1", "b":-1e999, "c":[{"k":1,"k":2}], "":"true", "\u0064":false}',
        '{"a":null, "_seal":"x", "e":"' + r"\n" * 20_000 + '"}',
        '{"a":{"k":NaN}}',
        '{"a":["\\x"]}',
    ]
    drift_df = messages.detect_schema_drift(create_messages_df(spark, payloads))
    assert collect_sorted_rows(drift_df, "field", "json_type", "messages") == [
        ("", "string", 1),
        ("_seal", "string", 1),
        ("a", "null", 1),
        ("a", "object", 1),
        ("a", "string", 1),
        ("b", "number", 2),
        ("c", "array", 1),
        ("d", "boolean", 1),
        ("e", "string", 1),
    ]


def test_resumed_messages_match_reference_parser(spark, sample_dir):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_object(payload) -> dict | None:
        try:
            parsed = json.loads(payload, parse_constant=reject_constant)
        except (TypeError, ValueError):
            return None
        return parsed if isinstance(parsed, dict) else None

    messages_df = inputs.resumed_messages(spark, sample_dir)
    rows = collect_sorted_rows(messages.parse_messages(messages_df), "value", "reason")
    assert [
        p for p, reason in rows if (reason == "malformed") != (parse_object(p) is None)
    ] == []
    json_types = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    expected = Counter(
        (name, json_types.get(type(value), "number"))
        for payload, _ in rows
        for name, value in (parse_object(payload) or {}).items()
    )
    drift_df = (
        messages.detect_schema_drift(messages_df)
        .groupBy("field", "json_type")
        .sum("messages")
    )
    assert {
        (name, json_type): count
        for name, json_type, count in collect_sorted_rows(drift_df)
    } == expected


def test_quarantine_distinguishes_duplicate_nested_keys_from_malformed_json(spark):
    # These invalid payloads are synthetic.
    expected_reasons = {
        VALID_MESSAGE.replace('"A"', '{"k": 1, "k": 2}'): "wrong_type",
        VALID_MESSAGE.replace("1.5", '[{"k": 1, "k": 2}]'): "wrong_type",
        VALID_MESSAGE.replace("1.5", '{"k": 1, "k": 2,}'): "malformed",
        VALID_MESSAGE.replace("1.5", "NaN"): "malformed",
        VALID_MESSAGE + ",null]} junk": "malformed",
        None: "malformed",
    }
    rows = [(0, offset, payload) for offset, payload in enumerate(expected_reasons)]
    messages_df = create_small_dataframe(
        spark, rows, "bus_partition long, bus_offset long, value string"
    )
    quarantined_df = messages.rejected(messages.parse_messages(messages_df))
    assert dict(quarantined_df.select("value", "reason").collect()) == expected_reasons


# Valid JSON object members that parsers commonly reject.
OVERSIZED_FIELDS = [
    '"x": ' + "[" * 50_000 + "]" * 50_000,
    '"x": ' + '{"k":' * 1200 + "1" + "}" * 1200,
    '"x": ' + "7" * 100_000,
    '"x": 0.' + "7" * 1200 + "e-" + "9" * 30,
    '"' + "n" * 60_000 + '": 1',
    '"x": {"' + "\\n" * 60_000 + '": "{}[]:,"}',
    '"price": {"k": 1, "k": 2}',
    '"symbol": ' + "[" * 1200 + "]" * 1200,
    '"whole": true, "members": [], "fault": 1, "name": "price", "in{": 2',
]


def test_parses_valid_ticks_with_oversized_or_duplicate_fields(spark):
    payloads = [
        VALID_MESSAGE.replace("{", f"{{{extra}, ") for extra in OVERSIZED_FIELDS
    ]
    assert parse_outcomes(spark, payloads) == [
        ("A", Decimal("1.5"), 10, "0%", at(TIME))
    ] * len(payloads)
    drift_df = messages.detect_schema_drift(create_messages_df(spark, payloads))
    assert (
        collect_sorted_rows(drift_df.filter("expected"), "messages")
        == [(len(payloads),)] * 5
    )
    assert collect_sorted_rows(drift_df.filter("length(field) > 99"), "field") == [
        ("n" * 60_000,)
    ]

    unbalanced = [
        payloads[0].replace("[]", "[}"),
        payloads[0].replace("[]", "["),
        payloads[1][:-1],
    ]
    assert parse_outcomes(spark, unbalanced) == ["malformed"] * 3
    assert parse_outcomes(
        spark, [VALID_MESSAGE[:-1] + f", {OVERSIZED_FIELDS[7]}}}"]
    ) == ["wrong_type"]


def test_parses_prices_without_intermediate_rounding(spark):
    cases = {
        "1.2345678901234567e13": "12345678901234.567",
        "0.0000" + "4" + "9" * 45: None,
        "0.00005" + "0" * 45: "0.0001",
        "1.00004" + "9" * 200_000: "1",
        "0." + "0" * 1200 + "25E+1201": "2.5",
        "25" + "0" * 1200 + "e-1201": "2.5",
        "99999999999999.99994" + "9" * 30: "99999999999999.9999",
        "9999999999999999995e-5": None,
        "1e-999999999": None,
        "1e" + "9" * 400: None,
        "0e" + "9" * 400: None,
        "1e" + "0" * 400: "1",
    }
    outcomes = parse_outcomes(
        spark, [VALID_MESSAGE.replace("1.5", literal) for literal in cases]
    )
    assert [
        outcome if outcome == "bad_price" else outcome[1] for outcome in outcomes
    ] == [Decimal(price) if price else "bad_price" for price in cases.values()]


def test_random_token_sequences_match_reference_parser(spark):
    rng = random.Random(1)
    tokens = [
        *"{}[],:",
        "{}",
        "[]",
        '"a":',
        '"whole":true',
        '"}"',
        '"\\""',
        '"',
        "1",
        " ",
        "null",
    ]
    payloads = [
        rng.choice(["{", '{"a":', '{"a":[', ""])
        + "".join(rng.choices(tokens, k=rng.randrange(6)))
        + rng.choice(["}", "}", "]}", ""])
        for _ in range(30_000)
    ]
    results = parse_outcomes(spark, payloads)
    assert results.count("no_symbol") > 1000
    assert [
        p for p, result in zip(payloads, results) if result != expected_outcome(p)
    ] == []


def test_parses_valid_responses_with_oversized_or_duplicate_fields(spark):
    fields = '"05. price": 1.2345678901234567e13, "06. volume": "7"'
    bodies = [
        f'{{{extra}, "Global Quote": {{{extra}, {fields}}}}}'
        for extra in OVERSIZED_FIELDS
    ]
    bodies.append(f'{{"Global Quote": "busy", "Global Quote": {{{fields}}}}}')
    bodies.append(
        f'{{"Global Quote": {{{fields}, "10. change percent": {{"k": 1, "k": 2}}}}}}'
    )
    responses_df = create_small_dataframe(
        spark, [("A", START, body) for body in bodies], schemas.QUOTE_RESPONSE
    )
    assert collect_sorted_rows(
        quotes.parse_responses(responses_df), "reason", "price", "volume"
    ) == [(None, Decimal("12345678901234.567"), 7)] * len(bodies)
