"""Tests for strict JSON field extraction. All malformed payloads are synthetic."""

import json
import random

from tallyhouse.operators.core.json_fields import extract_json_fields
from tests.helpers import make_df, get_executed_plan


def collect_json_fields(spark, payloads):
    df = make_df(spark, {"text": "string", "json": "string"}, zip(payloads, payloads))
    return {
        row.text: (row.a, row.b)
        for row in extract_json_fields(df, "json", ["a", "b"]).collect()
    }


def test_extraction_requires_single_well_formed_object(spark):
    malformed = [
        '{"a": "x", "b": "cut',
        '{"a": "x"} tail',
        '{"a": "x"}]',
        '{"a": "x"},{}',
        "{'a': 'x'}",
    ]
    malformed += [
        '{"a": "x"}}',
        '{"a": "x"}, "c": 1',
        '{"a": "x", "b": "\\q"}',
        '{"a": "x", "c": NaN}',
    ]
    malformed += ['{"a": "x"},{"_end_mark":""}', '{"a": "x"},{"_end_mark":""}]}']
    missing_fields = [
        '{"c": {"a": "inner"}}',
        '{"a": null}',
        '[{"a": "x"}]',
        '{"A": "x"}',
        "null",
        "",
        None,
    ]
    cases = {' {"c": {"a": "inner"}, "a": " \\u042e\\""} ': (' Ю"', None)}
    cases |= dict.fromkeys(malformed + missing_fields, (None, None))
    assert collect_json_fields(spark, list(cases)) == cases


def test_extraction_matches_stdlib_parser_on_fuzzed_payloads(spark):
    valid_json = (
        '{"c": {"a": "inner", "d": [1, true]}, "a": "x\\"y", "e": "\\u00e9", "b": "z"}'
    )
    rng = random.Random(0)
    payloads = {valid_json[:length] for length in range(len(valid_json) + 1)}
    for _ in range(3000):
        offset = rng.randrange(len(valid_json) + 1)
        payloads.add(
            valid_json[:offset]
            + rng.choice('{}[]",:\\ 0\n')
            + valid_json[offset + rng.randrange(3) :]
        )

    def parse_with_stdlib(payload):
        try:
            parsed = json.loads(payload)
        except ValueError:
            return None, None
        return parsed.get("a"), parsed.get("b")

    assert collect_json_fields(spark, list(payloads)) == {
        payload: parse_with_stdlib(payload) for payload in payloads
    }


def test_filtering_on_extracted_fields_parses_json_once(spark):
    df = extract_json_fields(
        spark.range(1).selectExpr("string(id) AS json"), "json", ["a", "b"]
    )
    assert get_executed_plan(df.filter("a = 'x' AND b <> 'y'")).count("from_json") == 1
