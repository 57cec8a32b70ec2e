"""Tests for parsing response bodies and JSON files. The malformed bodies are synthetic."""

import json
import random
from collections import Counter

import pytest

from tests.support import body, make_dataframe, quote, make_response, values
from tickerloom.quality.service import response_schema_drift
from tickerloom.schema import QUOTE_FIELDS, RESPONSES
from tickerloom.sources.json_files import infer_json_schema, read_quote_json
from tickerloom.sources.responses import (
    ServiceError,
    parse_responses,
    require_success,
    quarantine_invalid_responses,
    unnest_quotes,
)

VALID_BODIES = [
    '{"data":[]}',
    ' \n{"meta": [1, {"data": 2}], "data": [{}]}\n',
    '{"data":[{"price":1,"volume":-9223372036854775808,"is_extended_hours_price":null}]}',
    '{"data":[{"PRICE":"text","lot":{"size":[]}}],"corrupt":1,"parts":"x"}',
]
MALFORMED_BODIES = [
    '{"data":[]},null]} junk',
    '{"data":[]},{}]} junk',
    '{"data":[]},null],"more":[1',
    '{}],"parts":[{"data":[]}',
    None,
    "",
    "null",
    "<html></html>",
    "{}",
    '{"data":null}',
    '{"data":{"price":1}}',
    '[{"data":[]}]',
    '{"data":[]',
    '{"data":[]} trailing',
    '{"data":[]}{"data":[]}',
    '{"data":[]},{"data":[]}',
    '{"data":[]}]}',
    "{'data':[]}",
    '{"data":[null]}',
    '{"data":[1]}',
    '{"data":[{},]}',
    '{"data":[{"price":"1"}]}',
    '{"data":[{"price":"NaN"}]}',
    '{"data":[{"price":NaN}]}',
    '{"data":[{"volume":1.5}]}',
    '{"data":[{"volume":9223372036854775808}]}',
    '{"data":[{"is_extended_hours_price":"true"}]}',
    '{"data":[{"market_cap":01.5}]}',
]


def landed(spark, *payloads):
    return make_dataframe(
        spark,
        [make_response(1, n, payload) for n, payload in enumerate(payloads)],
        RESPONSES,
    )


def test_only_malformed_bodies_are_flagged_unreadable(spark):
    parsed_df = parse_responses(landed(spark, *VALID_BODIES, *MALFORMED_BODIES))
    expected = dict.fromkeys(VALID_BODIES) | dict.fromkeys(
        MALFORMED_BODIES, "unreadable"
    )
    assert dict(values(parsed_df, "body", "fault")) == expected


def generate_mutated_bodies(count):
    """Yield copies of a valid body, each with up to three random single-character edits."""
    rng = random.Random(8)
    valid_payload = (
        '{"meta": {"n": [1]}, "data": [{"ticker": "A\\"B", "price": -1.5e1, "volume": 10},'
        ' {"market_cap": 20.5, "is_extended_hours_price": true, "x": [{}], "name": null}]}'
    )
    for _ in range(count):
        payload = valid_payload
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(payload) + 1)
            replacement = rng.choice(["", "", *'{}[],:"\\ \n\t01.e-$~'])
            payload = payload[:pos] + replacement + payload[pos + rng.randrange(2) :]
        yield payload


def parse_data_array(payload):
    try:
        document = json.loads(payload)
    except ValueError:
        return None
    data = document.get("data") if isinstance(document, dict) else None
    return data if isinstance(data, list) else None


def test_parsing_matches_strict_json_parser_on_fuzzed_bodies(spark):
    allowed_types = {
        "price": (int, float),
        "volume": (int,),
        "is_extended_hours_price": (bool,),
    }
    type_names = {str: "string", int: "number", float: "number", bool: "boolean"}
    type_names |= {type(None): "null", list: "array", dict: "object"}
    payloads = sorted(set(generate_mutated_bodies(6000)))
    valid_payloads, field_type_counts = [], Counter()
    for payload in payloads:
        data = parse_data_array(payload)
        quotes = [item for item in data or [] if isinstance(item, dict)]
        fields = [field for item in quotes for field in item.items()]
        field_type_counts.update(
            (name, type_names[type(value)]) for name, value in fields
        )
        has_valid_types = all(
            v is None or type(v) in allowed_types.get(name, [type(v)])
            for name, v in fields
        )
        if data is not None and len(quotes) == len(data) and has_valid_types:
            valid_payloads.append(payload)

    responses = landed(spark, *payloads)
    assert len(valid_payloads) > 500
    assert (
        values(parse_responses(responses).filter("fault IS NULL"), "body")
        == valid_payloads
    )
    drift = values(
        response_schema_drift(responses), "field_name", "json_type", "quote_count"
    )
    assert {
        (name, json_type): count for name, json_type, count in drift
    } == field_type_counts


def test_numbers_in_string_fields_preserve_precision(spark):
    market_caps = [
        "9007199254740993.5",
        "2.82879384806159E17",
        "123456789012345678901",
        "-0.10",
    ]
    payload = '{"data":[%s]}' % ",".join(
        f'{{"market_cap" : {cap} }}' for cap in market_caps
    )
    quotes = unnest_quotes(parse_responses(landed(spark, payload)))
    assert values(quotes, "pos", "market_cap") == list(enumerate(market_caps))


def test_string_value_resembling_json_field_is_unchanged(spark):
    name = 'Odd "market_cap": 1.5, Inc'
    quotes = unnest_quotes(parse_responses(landed(spark, body(quote(name=name)))))
    assert values(quotes, "name") == [name]


def test_invalid_responses_are_quarantined_with_reason(spark, tmp_path):
    valid_response = make_response(1, 0, body(quote("AAA"), quote("AAA")))
    rows = [
        valid_response,
        valid_response,
        make_response(1, 1, body(quote("BBB")), 203),
        make_response(1, 2, "cut {"),
    ]
    for _ in range(2):
        valid_df, quarantine_df = quarantine_invalid_responses(
            make_dataframe(spark, rows, RESPONSES), str(tmp_path / "t")
        )
    assert values(unnest_quotes(valid_df), "pos", "ticker") == [(0, "AAA"), (1, "AAA")]
    assert values(quarantine_df, "group_id", "fault", "body") == [
        (1, "bad_status", rows[2]["body"]),
        (2, "unreadable", "cut {"),
    ]


@pytest.mark.parametrize("status", [203, 429, None])
def test_non_200_status_raises_service_error(spark, status):
    rows = [make_response(1, 0, body()), make_response(1, 1, body(), status)]
    with pytest.raises(ServiceError, match="request 1"):
        require_success(make_dataframe(spark, rows, RESPONSES))


def test_schema_drift_distinguishes_types_and_uses_last_duplicate_key(spark):
    payload = r"""{"data": [
        {"price": "12", "price": 12, "Price": "12", "ab": [], "": {"x": 1, "x": 2}},
        "{\"price\": true}", 7, null, [{"price": true}],
        {"price": null, "flag": false, "note": "say \"true\" \\"}
    ]}"""
    drift = response_schema_drift(landed(spark, payload, '{"data": [{"lost": 1}]} x'))
    assert values(drift, "field_name", "json_type", "quote_count", "known") == [
        ("", "object", 1, False),
        ("Price", "string", 1, False),
        ("ab", "array", 1, False),
        ("flag", "boolean", 1, False),
        ("note", "string", 1, False),
        ("price", "null", 1, True),
        ("price", "number", 1, True),
    ]


def test_json_fields_are_matched_by_name_across_file_schemas(spark, tmp_path):
    file_contents = [
        [{"ticker": "AAA", "price": 3, "market_cap": 9007199254740993, "Price": "new"}],
        [
            {
                "market_cap": 12.9,
                "ticker": "BBB",
                "last_trade_time": "2024-01-02T10:00:00.0",
            },
            {},
        ],
        [],
    ]
    for index, quotes in enumerate(file_contents):
        (tmp_path / f"{index}.json").write_text(json.dumps(quotes, indent=2))
    expected_fields = ["Price", "last_trade_time", "market_cap", "price", "ticker"]
    assert infer_json_schema(spark, str(tmp_path)).names == expected_fields

    quotes, inferred_schema = read_quote_json(spark, str(tmp_path))
    assert inferred_schema.simpleString().startswith(
        "struct<Price:string,last_trade_time:string"
    )
    assert tuple(quotes.columns) == QUOTE_FIELDS
    assert values(
        quotes, "ticker", "price", "market_cap", "last_trade_time", "volume"
    ) == [
        (None, None, None, None, None),
        ("AAA", 3.0, 9007199254740993, None, None),
        ("BBB", None, 12, "2024-01-02T10:00:00.0", None),
    ]


def test_json_market_cap_is_truncated_without_float_rounding(spark, tmp_path):
    market_caps = [
        "9007199254740993.9",
        "9.007199254740995E15",
        "0.99999999999999999999",
    ]
    (tmp_path / "0.json").write_text(
        "[" + ",\n".join(f'{{"market_cap": {cap}}}' for cap in market_caps) + "]"
    )
    quotes = read_quote_json(spark, str(tmp_path)).quotes
    assert values(quotes, "market_cap") == [0, 9007199254740993, 9007199254740995]
