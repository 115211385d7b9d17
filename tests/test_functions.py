"""Test row-level and aggregate expressions."""

import datetime
import itertools
import math

import pytest

from arrivalcast.functions import aggregates, schedule
from arrivalcast.functions.distributions import chi_square_quantile
from arrivalcast.functions.sql import double, quoted, text
from arrivalcast.functions.text import (
    is_decimal,
    is_plain,
    normalize_join_key,
    parse_padded_integer,
    parse_plain_integer,
    sanitize_text,
    parse_strict_integer,
    normalize_name,
)
from arrivalcast.sources.tables import create_stats_table


def assert_expression_results(spark, expression, sql_type, cases):
    df = create_stats_table(spark, zip(cases), f"v {sql_type}")
    assert dict(df.selectExpr("v", expression).collect()) == cases


def test_parse_strict_integer_accepts_only_optional_sign_and_ascii_digits(spark):
    valid = {
        "12": 12,
        "+7": 7,
        "-0": 0,
        "0745": 745,
        "-2147483648": -(2**31),
        "0" * 40 + "1": 1,
    }
    invalid = dict.fromkeys(
        ["2147483648", " 12", "12\n", "12.0", "1e3", "7:45", "-", "", "١٢", None]
    )
    assert_expression_results(
        spark, parse_strict_integer("v"), "string", valid | invalid
    )


def test_plain_integer_fast_path_matches_strict_parser(spark):
    tokens = [
        "",
        "0",
        "7",
        "2147483647",
        "-",
        "+",
        ",",
        ".",
        "A",
        "E",
        "L",
        " ",
        "\t",
        "\n",
        "\x7f",
        "١",
    ]
    df = create_stats_table(
        spark, zip(map("".join, itertools.product(tokens, repeat=3))), "v string"
    )
    parsed_rows = (
        df.filter(is_plain("v"))
        .selectExpr(parse_plain_integer("v"), parse_strict_integer("v"))
        .collect()
    )
    assert len(parsed_rows) == 9**3 and all(
        fast == strict for fast, strict in parsed_rows
    )


def test_parse_padded_integer_allows_only_surrounding_whitespace(spark):
    cases = {
        " 1994 ": 1994,
        "0000": 0,
        "199?": None,
        "None": None,
        "19 94": None,
        "1994.0": None,
    }
    assert_expression_results(spark, parse_padded_integer("v"), "string", cases)


def test_is_decimal(spark):
    cases = dict.fromkeys(["1", "1.", ".5", "-1.5e-3"], True) | dict.fromkeys(
        [".", "NaN", "1d", "1e", " 1"], False
    )
    assert_expression_results(spark, is_decimal("v"), "string", cases)


def test_sanitize_text_trims_only_spaces_and_nulls_only_exact_placeholder(spark):
    assert_expression_results(
        spark,
        sanitize_text("v"),
        "string",
        {" a ": "a", " None ": None, "none": "none", " ": "", "a\t": "a\t"},
    )


def test_key_and_name_normalization_follows_unicode_case_rules(spark):
    assert_expression_results(
        spark,
        normalize_join_key("v"),
        "string",
        {" é1 ": "É1", "n1\t": "N1\t", None: None},
    )
    assert_expression_results(spark, normalize_name("v"), "string", {" ÖSKA ": "öska"})


def test_hour_of_rounds_down_without_wrapping(spark):
    assert_expression_results(
        spark,
        schedule.hour_of("v"),
        "int",
        {5: 0, 959: 9, 2400: 24, -30: -1, None: None},
    )


def test_weekend_flag(spark):
    assert_expression_results(
        spark, schedule.weekend_flag("v"), "int", {5: 0, 6: 1, 7: 1, None: None}
    )


def test_years_since_returns_null_on_overflow(spark):
    assert_expression_results(
        spark,
        schedule.years_since("v", "2008"),
        "int",
        {2000: 8, 2030: -22, -(2**31): None},
    )


def test_calendar_date_returns_null_for_invalid_dates(spark):
    cases = {
        2008: datetime.date(2008, 2, 29),
        2007: None,
        0: None,
        10000: None,
        None: None,
    }
    assert_expression_results(
        spark, schedule.calendar_date("v", "2", "29"), "int", cases
    )


def test_rounded_mean_rounds_half_away_from_zero(spark):
    assert_expression_results(
        spark,
        aggregates.rounded_mean("v", "2"),
        "int",
        {5: 3, -5: -3, 4: 2, None: None},
    )


def test_regression_metrics(spark):
    df = create_stats_table(spark, [(1.0, 2), (5.0, 4), (9.0, 6)], "p double, y int")
    actual = df.selectExpr(
        *(
            metric("p", "y")
            for metric in (aggregates.bias, aggregates.rmse, aggregates.r_squared)
        )
    ).first()
    assert tuple(actual) == pytest.approx((1, math.sqrt(11 / 3), 1 - 11 / 8))


def test_r_squared_is_null_for_constant_label(spark):
    df = spark.range(1000, numPartitions=7).selectExpr("id AS p", "0.1D AS y")
    assert df.selectExpr(aggregates.r_squared("p", "y")).first()[0] is None


def test_identifiers_and_literals_round_trip_through_sql(spark):
    column_name = "a `b`.c"
    string_value = "it's \\n -- x"
    numbers = [0.1, -1e-300, 1e22, math.inf]
    row = (
        spark.range(1)
        .selectExpr(
            f"{text(string_value)} AS {quoted(column_name)}", *map(double, numbers)
        )
        .first()
    )
    assert row[column_name] == string_value and list(row[1:]) == numbers


@pytest.mark.parametrize(
    "probability, degrees, tabulated",
    [
        (0.95, 1, 3.841459),
        (0.999, 2, 13.815511),
        (0.999, 4, 18.466827),
        (0.999, 11, 31.264134),
        (0.05, 100, 77.929465),
    ],
)
def test_chi_square_quantile_matches_reference_values(probability, degrees, tabulated):
    assert chi_square_quantile(probability, degrees) == pytest.approx(
        tabulated, abs=5e-7
    )


def test_chi_square_quantile_rejects_probability_of_one():
    with pytest.raises(ValueError):
        chi_square_quantile(1.0, 3)
