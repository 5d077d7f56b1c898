import json
from datetime import datetime, timedelta

import pytest

from hearthbook.cli import COMMANDS, build_parser, main
from hearthbook.operators.loan_book import LoanBook
from tests.builders import applicant, loan
from tests.support import sorted_rows, write_tables


@pytest.mark.parametrize("arguments", [[], *([name] for name in COMMANDS)])
def test_every_command_prints_help(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*arguments, "--help"])
    assert "usage: hearthbook" in capsys.readouterr().out


def test_config_groups_are_exposed_as_cli_options():
    options = build_parser().parse_args(["auto_flag_stream", "data", "--follow"])
    assert options.follow and options.every == timedelta(minutes=5)


def test_rules_and_as_of_options_are_passed_to_job(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", loan_applications=[loan()], applicant_profiles=[applicant()]
    )
    rules_path = tmp_path / "rules.json"
    output_path = str(tmp_path / "breaches")
    rules_path.write_text(
        json.dumps([{"rule_name": "ltv", "limit": 49.5, "doc_category": "LTV Limits"}])
    )
    main(
        [
            "compliance_breaches",
            data_dir,
            "--rules",
            str(rules_path),
            "--as-of",
            "2025-06-01T12:00+02:00",
            "--save",
            output_path,
        ]
    )
    breaches_df = spark.read.parquet(output_path)
    assert sorted_rows(breaches_df, "breach_flags", "flagged_at") == [
        (["LTV_BREACH"], datetime(2025, 6, 1, 10))
    ]


def test_demo_data_can_be_queried(spark, tmp_path, capsys):
    main(["generate_demo_data", str(tmp_path), "--applications", "321", "--show", "0"])
    main(
        [
            "semantic_query",
            str(tmp_path),
            "--metrics",
            "total applications",
            "--dimensions",
            "--filters",
            "[]",
        ]
    )
    assert " 321|" in capsys.readouterr().out


def test_flag_application_command_is_idempotent(spark, store, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", loan_applications=[loan("APP-1050")])
    flag_args = [
        "--application-id",
        "APP-1050",
        "--reason",
        "LTV",
        "--as-of",
        "2025-04-01",
        "--role",
        "LENDING_ADMIN",
    ]
    for _ in range(2):
        main(["flag_application", data_dir, "--store-dir", store.folder, *flag_args])
        assert "APP-1050 successfully flagged" in capsys.readouterr().out
    book = LoanBook(store)
    assert (
        sorted_rows(book.read(), "status") == [("Exception Review",)]
        and book.audit.read().count() == 1
    )


def test_permission_error_prints_message_and_exits_nonzero(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["lending_release_run", str(tmp_path), "--role", "LENDING_USER"])
    assert "not change them" in capsys.readouterr().err
