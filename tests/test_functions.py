import random
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from hearthbook.functions.labels import matching_condition_names, stable_uuid
from hearthbook.functions.ratios import dti_ratio, ltv_ratio, mean_half_up
from hearthbook.functions.text import (
    html_to_text,
    normalize_whitespace,
    tokens,
    decode_utf8,
)
from hearthbook.functions.times import DAY, HALF_HOUR, period_end, time_literal
from hearthbook.functions.vectors import is_valid_vector
from hearthbook.sources.literals import create_local_df


def values(spark, schema, rows, expression):
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).select(expression).collect()
    ]


def round_half_away_from_zero(value: Fraction, places: int) -> Decimal:
    unscaled = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-places)


def test_ltv_matches_exact_rational_arithmetic(spark):
    rng = random.Random(1)
    edge_cases = [
        0,
        1,
        -1,
        3,
        90_004_999,
        90_005_000,
        -90_005_000,
        100_000_000,
        10**14 - 1,
        1 - 10**14,
    ]
    cents = [(a, b) for a in edge_cases for b in edge_cases]
    cents += [
        (rng.randrange(-(10**9), 10**9), rng.randrange(-(10**6), 10**6))
        for _ in range(2000)
    ]
    rows = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in cents]
    expected = [
        round_half_away_from_zero(Fraction(100 * a, b), 2) if b else None
        for a, b in cents
    ]
    assert (
        values(
            spark,
            "loan_amount decimal(14,2), property_value decimal(14,2)",
            rows,
            ltv_ratio(),
        )
        == expected
    )


def test_dti_annualises_monthly_debt(spark):
    rows = [
        (Decimal(4000), Decimal(120_000)),
        (Decimal("4000.50"), Decimal(120_000)),
        (Decimal(1), Decimal(0)),
    ]
    schema = "monthly_debt_obligations decimal(10,2), annual_income decimal(12,2)"
    assert values(spark, schema, rows, dti_ratio()) == [
        Decimal("40.00"),
        Decimal("40.01"),
        None,
    ]


def test_mean_avoids_double_rounding(spark):
    rows = [
        (Decimal("0.000001"), 2),
        (Decimal("-0.000001"), 2),
        (Decimal("4999.999999"), 10**10),
        (Decimal(1), 0),
    ]
    mean = mean_half_up(F.col("total"), F.col("n"), places=6)
    assert values(spark, "total decimal(28,6), n bigint", rows, mean) == [
        Decimal("1e-6"),
        Decimal("-1e-6"),
        0,
        None,
    ]


def test_period_is_start_inclusive_and_end_exclusive(spark):
    boundary = datetime(2025, 3, 9, 2, 30)
    rows = [
        (boundary,),
        (boundary - timedelta(microseconds=1),),
        (datetime(1969, 12, 31, 23, 45),),
    ]
    assert values(spark, "t timestamp_ntz", rows, period_end("t", HALF_HOUR)) == [
        datetime(2025, 3, 9, 3),
        datetime(2025, 3, 9, 2, 30),
        datetime(1970, 1, 1),
    ]
    assert values(spark, "t timestamp_ntz", rows[:1], period_end("t", DAY)) == [
        datetime(2025, 3, 10)
    ]
    with pytest.raises(ValueError, match="divide a day"):
        period_end("t", timedelta(minutes=7))


@pytest.mark.parametrize("zone", [UTC, timezone(timedelta(hours=13))])
def test_time_literal_converts_aware_datetime_to_utc(spark, zone):
    timestamp = datetime(2025, 3, 15, tzinfo=UTC).astimezone(zone)
    assert spark.range(1).select(time_literal(timestamp)).first()[0] == datetime(
        2025, 3, 15
    )


def test_matching_condition_names_preserves_order_and_skips_nulls(spark):
    names = matching_condition_names({"b": F.col("x") > 0, "a": F.col("x") > 1})
    assert values(spark, "x int", [(2,), (1,), (None,)], names) == [
        ["b", "a"],
        ["b"],
        [],
    ]


def test_stable_uuids_are_valid_and_distinct(spark):
    ids = (
        spark.range(50)
        .select(F.explode(F.array(stable_uuid("a", "id"), stable_uuid("b", "id"))))
        .collect()
    )
    assert len({str(UUID(row[0])) for row in ids} & {row[0] for row in ids}) == 100


def test_tokens_are_lowercase_alphanumeric_sequences(spark):
    texts = [
        ("Self-Employed, 80% café_ЗАЙМ 貸款",),
        ("İz ΟΔΟΣ",),
        (" -- ",),
        ("",),
        (None,),
    ]
    assert values(spark, "text string", texts, tokens("text")) == [
        ["self", "employed", "80", "café", "займ", "貸款"],
        ["İz".lower(), "οδος"],
        [],
        [],
        [],
    ]


def test_decode_utf8_returns_null_for_invalid_bytes(spark):
    rows = [(b"\xef\xbb\xbfcaf\xc3\xa9",), (b"caf\xe9",), (b"\xed\xa0\x80",), (b"",)]
    assert values(spark, "content binary", rows, decode_utf8(F.col("content"))) == [
        "café",
        None,
        None,
        "",
    ]


def test_html_to_text_strips_markup_and_decodes_entities_once(spark):
    cases = {
        "<!DOCTYPE html><title>T</title>a<b>b</b>": "T a b",
        "a<SCRIPT type='x'>1 < 2 <p></script >b<style>p {}</STYLE>c<!-- x > y -->d": "a b c d",
        "<!-- <script> -->kept<scripted>too": "kept too",
        '<a title="1 > 0">link</a> 1 < 2 > 0': "link 1 < 2 > 0",
        "&lt;b&gt; &amp;lt; &#38;amp; &quot;&#233;&#xE9;&#x1F3E0;&nbsp;": '<b> &lt; &amp; "éé🏠&nbsp;',
        "a&#10;&#32;b &#55296; &#99999999999;": "a b"
        + " \N{REPLACEMENT CHARACTER}" * 2,
        "<p></p>": "",
    }
    text = normalize_whitespace(html_to_text(F.col("html")))
    assert values(spark, "html string", [(html,) for html in cases], text) == list(
        cases.values()
    )


def test_valid_vector_is_finite_non_null_and_nonzero(spark):
    nan, infinity = float("nan"), float("inf")
    vectors = [
        [0.0, -1.0],
        [2.0],
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, infinity],
        [-infinity, 1.0],
    ]
    valid_flags = values(
        spark,
        "embedding array<float>",
        [(vector,) for vector in vectors],
        is_valid_vector(),
    )
    assert [bool(flag) for flag in valid_flags] == [True, True] + [False] * 7
