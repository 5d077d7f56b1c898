"""Tests for extracting limits from policy text. The sentences are synthetic."""

import pytest

from hearthbook.functions.limit_wording import extract_limits

LONG_PARENTHETICAL = ", ".join(["the adjusted annual review"] * 30)
CASES = {
    "The LTV must not exceed 80% and the DTI must not exceed 40%.": [
        "ltv Any Any 80",
        "dti Any Any 40",
    ],
    "The maximum LTV is 90%, except for investment loans.": [
        "ltv Any Owner-Occupier 90"
    ],
    "The maximum LTV is 90%, except for investment loans, where it is 82.5%.": [
        "ltv Any Owner-Occupier 90",
        "ltv Any Investment 82.5",
    ],
    "A maximum of 80% LTV applies to investment loans.": ["ltv Any Investment 80"],
    "For PAYG borrowers, the FICO score must be at least 620 and the DTI is capped at 41 per cent.": [
        "credit_score PAYG Any 620",
        "dti PAYG Any 41",
    ],
    "ANY INCOME MULTIPLE ABOVE 5.5\nIS NOT PERMITTED FOR SELF-EMPLOYED APPLICANTS WITH INVESTMENT LOANS.": [
        "income_multiple Self-Employed Investment 5.5"
    ],
    f"The debt-to-income ratio, as worked out from {LONG_PARENTHETICAL}, must not exceed 39%.": [
        "dti Any Any 39"
    ],
    "Loans with an LTV above 70% attract a fee of 1.5%.": [],
    "Applicants with a credit score of at least 808 receive a discount of 1.5%.": [],
    "The former maximum LTV of 47% no longer applies.": [],
    "Last quarter the average DTI was 34%.": [],
    "The desk may compare a maximum income multiple within 13 days (see clause 20).": [],
}


@pytest.mark.parametrize("sentence", CASES)
def test_extracts_each_limit_with_its_metric_and_segment(sentence):
    assert [" ".join(map(str, limit)) for limit in extract_limits(sentence)] == CASES[
        sentence
    ]
