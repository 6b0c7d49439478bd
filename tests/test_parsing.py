from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count

from tests.support import configured, create_df
from tillroll.functions.money import (
    line_price,
    line_revenue,
    round_amount,
    rounded_ratio,
    total,
)
from tillroll.functions.parsing import parse_number, parse_time
from tillroll.functions.periods import month_of, seconds_between, week_of

# The malformed values below are synthetic test data.
NUMBER_CASES = {
    **dict.fromkeys(["6", "6.0", " 6 ", "\t6\n", "+6", "60E-1", "6.", "006"], 6.0),
    "-.5": -0.5,
    "0.001": 0.001,
    **dict.fromkeys(
        [
            None,
            "",
            " ",
            "six",
            "NaN",
            "Infinity",
            "-inf",
            "1e999",
            "1,200",
            "£2.55",
            "12 pcs",
        ]
    ),
    **dict.fromkeys(
        ["6d", "6f", "0x1p3", "1.2.3", ".", "+", "e5", "1e", "- 6", "1_000", "\u0666"]
    ),
}
TIMESTAMP_CASES = {
    **dict.fromkeys(
        ["5/12/2024 9:03", "05/12/2024 09:03", "2024-05-12 09:03"],
        datetime(2024, 5, 12, 9, 3),
    ),
    **dict.fromkeys(
        ["2024-05-12 09:03:41", " 2024-05-12T09:03:41\t"],
        datetime(2024, 5, 12, 9, 3, 41),
    ),
    "2024-05-12T09:03:41.5+02:00": datetime(2024, 5, 12, 9, 3, 41, 500000),
    "2024-05-12": datetime(2024, 5, 12),
    "2/29/2024 0:00": datetime(2024, 2, 29),
    "3/31/2024 1:30": datetime(2024, 3, 31, 1, 30),
    **dict.fromkeys(
        [None, "", "2/30/2024 9:00", "13/1/2024 9:00", "5/12/24 9:03", "5/12/2024 9:3"]
    ),
    **dict.fromkeys(
        [" 5/12/2024 9:03", "5/12/2024 9:03\n", "5/12/2024", "5/12/2024 9:03:41"]
    ),
    **dict.fromkeys(
        [
            "5/12/2024 24:00",
            "2024-5-12",
            "2024-05-12 9:03",
            "0000-00-00 00:00:00",
            "0000-01-01",
        ]
    ),
    **dict.fromkeys(["2024", "45377.4271", "27.03.2024 10:15", "now", "09:03:41"]),
}


def run_parser(spark, parser, raw_values) -> dict:
    df = create_df(spark, [(value,) for value in raw_values], "text string")
    return dict(df.select("text", parser("text")).collect())


def test_parse_number(spark):
    assert run_parser(spark, parse_number, NUMBER_CASES) == NUMBER_CASES


def test_parse_time(spark):
    assert run_parser(spark, parse_time, TIMESTAMP_CASES) == TIMESTAMP_CASES


def test_parsing_is_unchanged_with_ansi_mode_disabled(spark):
    with configured(spark, {"spark.sql.ansi.enabled": False}):
        assert run_parser(spark, parse_number, NUMBER_CASES) == NUMBER_CASES
        assert run_parser(spark, parse_time, TIMESTAMP_CASES) == TIMESTAMP_CASES


@given(st.lists(st.datetimes(min_value=datetime(1000, 1, 1)), min_size=20, max_size=50))
def test_timestamps_round_trip_in_us_and_iso_formats(spark, timestamps):
    truncated_timestamps = [ts.replace(second=0, microsecond=0) for ts in timestamps]
    cases = {
        f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts.minute:02}": ts
        for ts in truncated_timestamps
    }
    cases |= {ts.isoformat(): ts for ts in timestamps}
    assert run_parser(spark, parse_time, cases) == cases


@given(
    st.lists(
        st.tuples(
            st.decimals("0.001", "999", places=3),
            st.decimals("0.001", "99999", places=3),
        ),
        min_size=1,
        max_size=50,
    )
)
def test_money_sums_and_rounding_match_decimal_arithmetic(spark, lines):
    df = create_df(
        spark,
        [tuple(map(float, pair)) for pair in lines],
        "Quantity double, UnitPrice double",
    )
    revenue = total(line_revenue())
    actual = df.agg(
        round_amount(revenue, 2), rounded_ratio(revenue, count("*"), 2)
    ).first()
    exact_total = sum(quantity * price for quantity, price in lines)
    expected = [
        amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in (exact_total, exact_total / len(lines))
    ]
    assert list(actual) == list(map(float, expected))


@given(st.lists(st.decimals("-9999999", "9999999", places=8), min_size=20, max_size=50))
def test_line_price_preserves_eight_decimal_places_and_large_values(spark, prices):
    prices += map(
        Decimal,
        ["0.00000001", "1.005", "9999999.99999999", "10000000", "123456789012.345"],
    )
    df = create_df(spark, [(float(price),) for price in prices], "UnitPrice double")
    assert [
        Decimal(price.whole) + price.rest
        for price, in df.select(line_price()).collect()
    ] == prices


@given(
    st.lists(
        st.tuples(st.floats(-1000, 1000), st.floats(-1e10, 1e10)),
        min_size=20,
        max_size=50,
    )
)
def test_line_revenue_preserves_fifteen_significant_digits_per_factor(
    spark, factor_pairs
):
    lines = [tuple(float(f"{value:.15g}") for value in pair) for pair in factor_pairs]
    lines += [
        (1e-20, 1.005e20),
        (0.333333333333, 1.004999999),
        (0.0, 1e300),
        (5e-324, 1e-300),
    ]
    rows = (
        create_df(spark, lines, "Quantity double, UnitPrice double")
        .select(line_revenue())
        .collect()
    )
    for ((whole, remainder),), (quantity, price) in zip(rows, lines, strict=True):
        error = (
            Fraction(whole)
            + Fraction(remainder)
            - Fraction(repr(quantity)) * Fraction(repr(price))
        )
        assert abs(error) < Fraction(1, 10**22)


def test_periods_ignore_dst_transitions(spark):
    df = create_df(
        spark,
        [(datetime(2024, 3, 31, 0, 30), datetime(2024, 3, 31, 2, 30, 0, 250000))],
        "InvoiceDate timestamp_ntz, received_at timestamp_ntz",
    )
    month, week, seconds = df.select(
        month_of(), week_of(), seconds_between("InvoiceDate", "received_at")
    ).first()
    assert (month, str(week), seconds) == ("2024-03", "2024-03-25", 7200.25)
