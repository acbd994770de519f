"""Tests for flattening JSON responses. All responses, including malformed ones, are synthetic."""

import json
import random
from datetime import datetime

import pytest
from tallydesk.plans.quotes.exports import validate_responses
from tallydesk.plans.quotes.responses import (
    RAW_TEXT,
    explode_envelope_benefits,
    classify_responses,
    records,
)
from tallydesk.sources.sliced_table import PartitionedTable
from tests.support import collect_sorted, table

MALFORMED_JSON = [
    '{"quotes":[{}]',
    '{"quotes":[{}]} x',
    "{}]",
    "{},{}",
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":[1,]}',
]


def responses(spark, *payloads: str | None):
    rows = [
        (response_id, "https://one.example/", payload, datetime(2024, 4, 1))
        for response_id, payload in enumerate(payloads)
    ]
    return table(spark, "quote_responses", *rows)


def envelope(product_json: str) -> str:
    return (
        '{"Envelope":{"Body":{"policyResponse":{"products":{"product":'
        + product_json
        + "}}}}}"
    )


def test_validation_classifies_strictly_and_quarantines_invalid_responses(
    spark, tmp_path
):
    invalid_cases = {
        **dict.fromkeys([None, "", " \t\n"], "missing"),
        **dict.fromkeys(MALFORMED_JSON, "malformed"),
        **dict.fromkeys(
            ["null", "[]", "7", '{"Quotes":[{}]}', '{"quotes":"[{}]"}'], "other"
        ),
    }
    cases = {
        **{payload: (status, 0) for payload, status in invalid_cases.items()},
        ' {"quotes":[{},null,[],{}]} ': ("quotes", 2),
        '{"quotes":[{}],"premiums":[]}': ("premiums", 0),
        '{"quotes":[],"quotes":[{}],"premiums":null}': ("quotes", 1),
        envelope("{}"): ("envelope", 1),
    }
    quarantine = PartitionedTable(spark, str(tmp_path))
    result_rows = collect_sorted(
        validate_responses(responses(spark, *cases), quarantine)
    )
    assert {payload: row[2:] for payload, row in zip(cases, result_rows)} == cases
    assert dict(collect_sorted(quarantine.read(), RAW_TEXT, "status")) == invalid_cases


def test_invalid_field_becomes_null_without_affecting_other_fields(spark):
    prices = ["-5", '"007"', '"-5"', "12.0", "1e2", '"on request"', str(2**63), "[1]"]
    quotes = [
        f'{{"plan":"\\u00e9","price":{{"cents":{cents},"currency":36}}}}'
        for cents in prices
    ]
    payload = (
        '{"quotes":[' + ",".join([*quotes, "null", '{"plan":{},"price":"free"}']) + "]}"
    )
    result_rows = collect_sorted(
        records(classify_responses(responses(spark, payload))),
        "position",
        "plan",
        "price_cents",
        "currency",
    )
    null_price_rows = [(position, "é", None, None) for position in range(2, 8)]
    assert result_rows == [
        (0, "é", -5, None),
        (1, "é", 7, None),
        *null_price_rows,
        (9, None, None, None),
    ]


def test_single_benefit_is_treated_as_array_and_cap_text_is_preserved(spark):
    single_benefit = envelope(
        '{"benefits":{"benefit":{"name":"bags","cap":"unlimited"}}}'
    )
    multiple_benefits = envelope(
        '[{"benefits":{"benefit":[3,{"name":1.5,"cap":2.50},{"cap":10},{"cap":true}]}}]'
    )
    benefits_df = explode_envelope_benefits(
        responses(spark, single_benefit, multiple_benefits)
    )
    assert collect_sorted(
        benefits_df,
        "response_id",
        "benefit_position",
        "benefit_name",
        "cap_text",
        "cap_amount",
    ) == [
        (0, 0, "bags", "unlimited", None),
        (1, 1, None, "2.50", None),
        (1, 2, None, "10", 10),
        (1, 3, None, None, None),
    ]


def flatten_dict(value, path: str = "") -> dict:
    if not isinstance(value, dict):
        return {path.removeprefix("."): value}
    return {
        name: leaf
        for key, child in value.items()
        for name, leaf in flatten_dict(child, f"{path}.{key}").items()
    }
