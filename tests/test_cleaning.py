"""Test schema validation, text cleaning and imputation."""

import pytest

from arrivalcast.errors import SchemaError, VerificationError
from arrivalcast.functions.text import cast_or_null
from arrivalcast.operators.cleaning import sanitize
from arrivalcast.operators.imputation import (
    fill_constants,
    fill_from_group_mean,
    learn_fill_values,
    load_fill_values,
)
from arrivalcast.operators.validation import (
    conform_to_schema,
    drop_and_verify_columns,
    require_columns,
)
from arrivalcast.sources.tables import create_stats_table, write_table
from tests.compare import assert_same_rows


def test_schema_error_lists_all_mismatches(spark):
    df = create_stats_table(spark, [], "a string, B int, c double, extra int")
    with pytest.raises(
        SchemaError,
        match="a is string instead of int; b is missing; c is double instead of string",
    ):
        require_columns(df, {"a": "int", "b": "int", "c": "string"}, "the table")


def test_conform_to_schema_drops_extra_columns_and_downcasts_bigints(spark):
    df = create_stats_table(
        spark, [(9, 1, "x"), (9, 2**40, None)], "extra int, a bigint, b string"
    )
    conformed_df = conform_to_schema(df, {"b": "string", "a": "int"}, "the table")
    assert conformed_df.dtypes == [("b", "string"), ("a", "int")]
    assert_same_rows(conformed_df, [("x", 1), (None, None)])


def test_drop_ignores_missing_columns_but_rejects_case_mismatch(spark):
    df = create_stats_table(spark, [], "a int, b int")
    assert drop_and_verify_columns(df, ["a", "absent"]).columns == ["b"]
    with pytest.raises(VerificationError):
        drop_and_verify_columns(df, ["A"])


def test_sanitize_then_cast_parses_padded_numbers(spark):
    dirty_rows = [(" a ", " 12 ", "1.5"), (" None", "12.0", "x"), ("", "None", None)]
    df = create_stats_table(spark, dirty_rows, "s string, n string, d string")
    typed_df = sanitize(df).selectExpr(
        "s", cast_or_null("n", "int"), cast_or_null("d", "double")
    )
    assert_same_rows(typed_df, [("a", 12, 1.5), (None, None, None), ("", None, None)])


def test_group_mean_imputation_matches_null_keys_and_drops_all_null_groups(spark):
    observed_rows = [("a", None, 2), ("a", None, 3), (None, "a", -2), (None, "a", -3)]
    rows_to_impute = [("a", None, None), (None, "a", None), ("z", "z", None)]
    df = create_stats_table(
        spark, observed_rows + rows_to_impute, "g string, h string, x int"
    )
    assert_same_rows(
        fill_from_group_mean(df, "x", ["g", "h"]),
        [*observed_rows, ("a", None, 3), (None, "a", -3)],
    )


def test_fill_constants_only_replaces_nulls_in_existing_columns(spark):
    df = create_stats_table(
        spark, [(None, None, None), (1, "", 2)], "x int, s string, y int"
    )
    filled_df = fill_constants(df, {"x": 7.9, "s": "z", "y": None, "absent": 1})
    assert_same_rows(filled_df, [(7, "z", None), (1, "", 2)])


def test_learned_fill_values_round_trip_through_disk(spark, tmp_path):
    df = create_stats_table(
        spark,
        [
            (2, 1, "b", None, None),
            (3, 2, "a", None, None),
            (None, 9, None, None, None),
            (None, 50, None, None, None),
        ],
        "x int, y int, s string, no_text string, no_number int",
    )
    strategies = {
        "x": "mean",
        "y": "median",
        "s": "mode",
        "no_text": "mode",
        "no_number": "median",
    }
    write_table(learn_fill_values(df, strategies), str(tmp_path))
    assert load_fill_values(spark, str(tmp_path)) == {
        "x": 3,
        "y": 2,
        "s": "a",
        "no_text": None,
        "no_number": None,
    }


def test_rejects_unknown_fill_strategy(spark):
    with pytest.raises(ValueError, match="guess"):
        learn_fill_values(spark.range(1), {"id": "guess"})
