"""Tests comparing column functions with plain Python. The malformed strings are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import create_df
from tillworks.functions import dates, money, parsing, text
from tillworks.model import PERCENT, QUANTITY


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = create_df(spark, [(value,) for value in values], f"value {data_type}")
        return dict(df.select("value", column_fn(col("value"))).collect())

    return evaluate


def random_texts(alphabet: str, count: int = 3000) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(count)]


def test_title_case_matches_python(apply):
    texts = random_texts("abZ Q-'2éÉßǆǅİıжЖ岚ミﬁŉ\t\xa0ª\u0301") + [
        "ΟΔΟΣ ΣΟΣ",
        "kid's 4k tv",
    ]
    assert apply(text.title_case, texts) == {value: value.title() for value in texts}


def test_strip_matches_python(apply):
    texts = random_texts("ab \t\n\r\x0b\x85\xa0 \u3000\u200b\ufeff")
    assert apply(text.strip, texts) == {value: value.strip() for value in texts}


def test_strip_takes_linear_time_on_inner_spaces(apply):
    long_text = "a" + " " * 500_000 + "b"
    assert apply(text.strip, [f" {long_text} "]) == {f" {long_text} ": long_text}


def test_email_validation_checks_only_first_at_sign_and_later_dot(apply):
    emails = random_texts("a@. \n")
    expected = {email: 0 < email.find("@") < email.rfind(".") for email in emails}
    assert apply(text.is_valid_email, [*emails, None]) == {**expected, None: False}


def test_detects_missing_values(apply):
    expected = dict.fromkeys([None, "", " \t\xa0", "NA", "n/a", "None"], True)
    expected |= dict.fromkeys([" NA", "na", "UNKNOWN", "0", "\u200b"], False)
    assert apply(text.is_missing, expected) == expected


def test_parse_integer(apply):
    expected = {
        "7": 7,
        "\t+007\xa0": 7,
        "-0": 0,
        "0" * 40 + "5": 5,
        str(-(2**63)): -(2**63),
    }
    expected |= dict.fromkeys(
        [str(2**63), "1.0", "1e3", "٣", "1 2", "+", "", "#1", None]
    )
    assert apply(parsing.parse_integer, expected) == expected
    expected_int32 = {"2147483647": 2147483647, "2147483648": None}
    assert (
        apply(lambda value: parsing.parse_integer(value, QUANTITY), expected_int32)
        == expected_int32
    )


def test_parse_decimal_rounds_half_away_from_zero_before_overflow_check(apply):
    valid_cases = {
        "1.": "1",
        ".5": "0.5",
        "2.005": "2.01",
        "-2.005": "-2.01",
        " 999.994 ": "999.99",
    }
    valid_cases["0" * 60 + "1.004" + "9" * 60] = "1"
    expected = {value: Decimal(number) for value, number in valid_cases.items()}
    expected |= dict.fromkeys(
        ["999.995", ".", "1,5", "1e1", "NaN", "5%", "1.2.3", "9" * 60]
    )
    assert (
        apply(lambda value: parsing.parse_decimal(value, PERCENT), expected) == expected
    )


def test_parse_timestamp(apply):
    expected = {
        "2024-03-05 14:07:09": datetime(2024, 3, 5, 14, 7, 9),
        "\t2024-3-10 2:30:0\xa0": datetime(2024, 3, 10, 2, 30),
        "5-3-2024": datetime(2024, 3, 5),
        "29-02-2024": datetime(2024, 2, 29),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
    }
    unparseable = [
        "2024-03-05",
        "31-02-2024",
        "05-03-2024 10:00:00",
        "2024-03-05T10:00:00",
        "junk",
    ]
    unparseable += [
        "2024-03-05 24:00:00",
        "2024-03-05 23:59:60",
        "2024-03-05 10:00:00.5",
        "5-3-24",
    ]
    unparseable += [
        "2024-03-05  10:00:00",
        "2024/03/05 10:00:00",
        "0000-01-01 00:00:00",
        "",
        None,
    ]
    expected |= dict.fromkeys(unparseable)
    assert apply(parsing.parse_timestamp, expected) == expected


@pytest.mark.parametrize("places", [1, 2, 4])
def test_rounded_ratio_avoids_double_rounding(spark, places):
    rng = random.Random(places)
    midpoint = Decimal(5).scaleb(-places - 1)
    pairs = [
        (Decimal(rng.randint(-999, 999)), Decimal(rng.randint(-40, 40)))
        for _ in range(500)
    ]
    for offset in ("-0.000001", "0", "0.000001"):
        pairs += [
            (midpoint * 10**15 + Decimal(offset), Decimal(sign * 10**15))
            for sign in (1, -1)
        ]
    df = create_df(spark, pairs, "a decimal(38,6), b decimal(38,6)")
    ratio = money.rounded_ratio(col("a"), col("b"), places)
    for a, b, actual in df.withColumn("ratio", ratio).collect():
        if b == 0:
            assert actual is None
        else:
            exact = Fraction(a) / Fraction(b) * 10**places
            assert (
                actual
                == math.copysign(int(abs(exact) + Fraction(1, 2)), exact) / 10**places
            )


def test_revenue_is_exact_at_data_type_limits(spark):
    item = (-(2**31), Decimal("9999999999.99"), Decimal("-999.99"))
    schema = "quantity int, unit_price decimal(12,2), discount_percent decimal(5,2)"
    totals_df = create_df(spark, [item] * 1000, schema).agg(
        F.sum(money.net_revenue()), F.sum(money.units_returned())
    )
    revenue, units_returned = totals_df.first()
    assert Fraction(revenue) == 1000 * item[0] * Fraction(item[1]) * (
        1 - Fraction(item[2]) / 100
    )
    assert units_returned == 1000 * 2**31


def test_date_functions_ignore_daylight_saving(spark):
    dst_gap_ts = dates.timestamp_literal(datetime(2024, 3, 10, 2, 30, 5, 250_000))
    result_df = spark.range(1).select(
        dates.format_timestamp(dst_gap_ts),
        dates.hour_start(dst_gap_ts),
        dates.seconds_between(
            dates.timestamp_literal(datetime(2024, 3, 10)), dst_gap_ts
        ),
        dates.month_label(dates.month_index(dst_gap_ts) - 3),
        dates.period_start("weekly", dst_gap_ts.cast("date")),
    )
    assert tuple(result_df.first()) == (
        "2024-03-10 02:30:05",
        datetime(2024, 3, 10, 2),
        Decimal("9005.25"),
        "2023-12",
        date(2024, 3, 4),
    )
