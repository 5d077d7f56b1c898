"""Tests for data ingestion. Payloads are synthetic, and many are intentionally malformed."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from hearthbook.operators.intake import conform_lines, conform_table, get_field_specs
from hearthbook.plans.inputs import read_table
from hearthbook.plans.intake import load_loan_applications, table_append, table_snapshot
from hearthbook.sources import catalog
from hearthbook.sources.files import read_json_lines
from hearthbook.sources.literals import create_local_df
from tests.builders import AS_OF, applicant, loan
from tests.support import (
    retry_on_injected_failure,
    sorted_rows,
    stopping_before_every_commit,
    write_tables,
)


def conform_payloads(spark, table_name, payloads):
    lines_df = create_local_df(
        spark, enumerate(payloads), "line_id bigint, payload string"
    )
    return (
        conform_lines(lines_df, get_field_specs(table_name, AS_OF))
        .orderBy("line_id")
        .collect()
    )


def assert_field_conforms(spark, table_name, field, cases):
    rows = conform_payloads(
        spark, table_name, [f'{{"{field}": {value}}}' for value in cases]
    )
    assert {value: row[field] for value, row in zip(cases, rows)} == cases
    assert all((field in row.bad_fields) == (row[field] is None) for row in rows)


def test_decimals_are_rounded_exactly_before_overflow_check(spark):
    cases = {
        "91250.125": Decimal("91250.13"),
        '"-0.005"': Decimal("-0.01"),
        "0.00499999999999999999999": Decimal("0.00"),
        "999999999999.994999": Decimal("999999999999.99"),
        "12345678.5": Decimal("12345678.50"),
        "1.5e3": Decimal(1500),
        '"007"': Decimal(7),
        "999999999999.995": None,
        "1e400": None,
        **dict.fromkeys(
            [
                '"1.5e3"',
                '"1,000"',
                '" 5"',
                '"5\\n"',
                '"+5"',
                '".5"',
                '"5."',
                '""',
                "true",
                "null",
                "[1]",
            ]
        ),
    }
    assert_field_conforms(spark, "loan_applications", "loan_amount", cases)


def test_credit_score_is_limited_to_four_digits(spark):
    assert_field_conforms(
        spark,
        "applicant_profiles",
        "credit_score",
        {"688.5": 689, "-9999": -9999, "9999.5": None},
    )


def test_strings_are_length_checked_in_code_points_and_preserved(spark):
    cases = {
        json.dumps("🏠" * 20): "🏠" * 20,
        json.dumps("x" * 21): None,
        '""': "",
        '" a "': " a ",
        "1.50": "1.50",
    }
    assert_field_conforms(spark, "loan_applications", "application_id", cases)


def test_timestamps_must_be_valid_and_match_expected_format(spark):
    invalid_timestamps = [
        "2025-02-29 10:00:00",
        "2025-02-11 24:00:00",
        "2025-02-11T16:40:07",
        "2025-02-11",
        "03/02/2025 9:15",
    ]
    cases = {
        '"2025-02-11 16:40:07.25"': datetime(2025, 2, 11, 16, 40, 7, 250_000),
        '"2025-02-11 16:40:07.1234567"': None,
        **dict.fromkeys(map(json.dumps, invalid_timestamps)),
    }
    assert_field_conforms(spark, "exception_logs", "logged_at", cases)


def test_default_applies_to_missing_field_but_not_explicit_null(spark):
    rows = conform_payloads(
        spark,
        "loan_applications",
        ["{}", '{"status":null}', '{"other":{"status":"x"}}'],
    )
    assert [row.status for row in rows] == ["Pending", None, "Pending"]
    assert conform_payloads(spark, "exception_logs", ["{}"])[0].logged_at == AS_OF


def test_all_fields_fail_unless_payload_is_single_json_object(spark):
    payloads = [
        None,
        "",
        "null",
        "5",
        "[]",
        '[{"status":"a"}]',
        '{"status":"a"',
        "{'status':'a'}",
        "{}{}",
        "{},{}",
    ]
    assert [
        len(row.bad_fields)
        for row in conform_payloads(spark, "loan_applications", payloads)
    ] == [6] * len(payloads)


def test_conform_table_applies_same_rules_to_typed_columns(spark):
    schema = """
        application_id string, applicant_id string, loan_amount double, property_value string, loan_purpose string"""
    input_df = create_local_df(
        spark,
        [("A", "P", 1.5e7, "20000000", "Investment"), (None, "P", 1e13, "tbc", "")],
        schema,
    )
    conformed_df = conform_table(input_df, get_field_specs("loan_applications", AS_OF))
    assert sorted_rows(conformed_df, "loan_amount", "status", "bad_fields") == [
        (Decimal(15_000_000), "Pending", []),
        (None, "Pending", ["application_id", "loan_amount", "property_value"]),
    ]


def test_line_numbers_are_independent_of_file_splits(spark, tmp_path):
    (tmp_path / "a b+é").mkdir()
    file_names = ["a b+é/one.jsonl", "_two.jsonl", ".three"]
    for name in file_names:
        (tmp_path / name).write_text(
            "".join(f"line {number}\n" for number in range(1, 301))
        )
    lines = set(
        sorted_rows(
            read_json_lines(spark, str(tmp_path), split_bytes=500).drop("source")
        )
    )
    assert lines == {
        (number, name, f"line {number}")
        for name in file_names
        for number in range(1, 301)
    }


def test_lines_are_loaded_exactly_once_across_retries_and_reruns(
    spark, store, tmp_path
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    valid_line = json.dumps(loan("APP-1"), default=str)

    def run_load():
        return load_loan_applications(
            spark, "", store_dir=store.folder, export_dir=str(export_dir)
        )

    (export_dir / "monday.jsonl").write_text(
        f"{valid_line}\n{valid_line}\n{valid_line[:30]}\n"
    )
    with stopping_before_every_commit():
        retry_on_injected_failure(run_load)
    (export_dir / "tuesday.jsonl").write_text(json.dumps(loan("APP-2"), default=str))
    assert run_load().count() == 4

    loaded_df = read_table(spark, store.folder, "loan_applications")
    assert sorted_rows(loaded_df, "application_id") == [
        ("APP-1",),
        ("APP-1",),
        ("APP-2",),
    ]
    quarantine_df = store.table(catalog.INTAKE_QUARANTINE).read()
    assert sorted_rows(quarantine_df, "file_name", "line_id", "payload") == [
        ("monday.jsonl", 3, valid_line[:30])
    ]


def test_exports_with_same_file_name_are_fully_loaded(spark, store, tmp_path):
    for subdir, app_ids in [
        ("one", ["A1", "A2"]),
        ("two", ["A1", "B2", "B3"]),
        ("one", ["A1", "C2"]),
    ]:
        (tmp_path / subdir).mkdir(exist_ok=True)
        (tmp_path / subdir / "loans.jsonl").write_text(
            "\n".join(json.dumps(loan(app_id), default=str) for app_id in app_ids)
        )
        load_loan_applications(
            spark, "", store_dir=store.folder, export_dir=str(tmp_path / subdir)
        )
    loaded_rows = sorted_rows(
        read_table(spark, store.folder, "loan_applications"), "application_id"
    )
    assert loaded_rows == [(app_id,) for app_id in ("A1", "A1", "A2", "B2", "B3", "C2")]


def test_snapshot_overwrites_profiles_and_append_adds_loans_idempotently(
    spark, store, tmp_path
):
    for name in ("first", "second", "second"):
        data_dir = write_tables(
            tmp_path / name,
            applicant_profiles=[applicant(name)],
            loan_applications=[loan(name)],
        )
        profiles_df = table_snapshot(spark, data_dir, store_dir=store.folder)
        loans_df = table_append(spark, data_dir, store_dir=store.folder, delivery=name)
    assert set(sorted_rows(profiles_df, "applicant_id")) == {("second",)}
    assert sorted_rows(loans_df, "application_id") == [("first",), ("second",)]


def test_load_rejects_restricted_role(spark, store, tmp_path):
    with pytest.raises(PermissionError):
        load_loan_applications(
            spark,
            "",
            store_dir=store.folder,
            export_dir=str(tmp_path),
            role="LENDING_USER",
        )
