"""Fuzz tests comparing JSON field extraction with Python's parser on randomly corrupted synthetic records."""

import json
import random

import pytest

from hearthbook.operators.json_fields import may_contain_text, with_json_fields
from hearthbook.sources.literals import create_local_df
from tests.support import sorted_rows

RECORDS = [
    '{"a.b":"word"}',
    '{"a.b":"w\\u006frd \\"1.5\\" \\\\","n":12.50,"a":{"b":"inner","n":3.0}}',
    '{ "n" : -1.25e2 , "list" : [1.0, "x", null], "a.b" : "7.0" }',
    '{"n":"é🏠","a.b":true,"other":"\\n"}',
]


def corrupted_records(count: int) -> list[str]:
    rng, records = random.Random(11), set(RECORDS)
    while len(records) < count:
        text = rng.choice(RECORDS)
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *"{}[]\",:\\ .-+e05\t'n/"])
            text = (
                text[:position]
                + inserted
                + text[position + rng.choice([0, 0, 1, 1, 99]) :]
            )
        records.add(text)
    return sorted(records)


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_float=str, parse_int=str)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def records(spark):
    return create_local_df(
        spark, ([text] for text in corrupted_records(6000)), "raw string"
    ).repartition(4)


@pytest.mark.parametrize(
    "fields", [{"dotted": "a.b"}, {"dotted": "a.b", "number": "n"}]
)
def test_validity_and_values_match_python_parser(records, fields):
    for raw, is_valid, *values in sorted_rows(
        with_json_fields(records, "raw", fields, "ok"), "raw", "ok", *fields
    ):
        record = parse_json_object(raw)
        assert is_valid == (record is not None), raw
        for key, value in zip(fields.values(), values):
            expected = (record or {}).get(key)
            if not isinstance(expected, list | dict):
                assert value == ("true" if expected is True else expected), raw


def test_text_prefilter_has_no_false_negatives(records):
    excluded_rows = sorted_rows(records.filter(~may_contain_text("raw", "word")))
    assert excluded_rows and not any(
        "word" in str(parse_json_object(raw)) for (raw,) in excluded_rows
    )
