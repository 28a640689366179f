"""Tests for missing value imputation and outlier detection against hand-computed results."""

import math
from datetime import date

from tests.support import create_df, values
from tillcast.operators import cleaning
from tillcast.operators.continuity import with_empty_periods


def test_fill_with_mean_imputes_null_and_nan_but_skips_string_and_all_null_columns(
    spark,
):
    df = create_df(
        spark,
        "count int, length double, nothing int, name string",
        [(1, 2.0, None, "a"), (2, math.nan, None, None), (None, 4.0, None, "c")],
    )
    assert [tuple(row) for row in cleaning.fill_with_mean(df).collect()] == [
        (1, 2, None, "a"),
        (2, 3, None, None),
        (1.5, 4, None, "c"),
    ]


def test_fill_with_constant_only_fills_type_compatible_columns(spark):
    df = create_df(
        spark, "n int, x double, name string, day date", [(None, math.nan, None, None)]
    )
    assert tuple(cleaning.fill_with_constant(df, -1).first()) == (-1, -1, "-1", None, 3)
    assert tuple(cleaning.fill_with_constant(df, "n/a").first()) == (
        None,
        None,
        "n/a",
        None,
        1,
    )


def test_boundary_and_missing_values_are_not_outliers(spark):
    amounts = [-6.0, -5.0, 10.0, 12.0, 15.0, 18.0, 20.0, 35.0, 36.0, None, math.nan]
    df = create_df(
        spark, "amount double, nothing double", [(amount, None) for amount in amounts]
    )
    flags = cleaning.outlier_flags(df, ["amount", "nothing"])
    assert values(df, flags["amount"]) == [True] + [False] * 7 + [True, False, False]
    assert values(df, flags["nothing"]) == [False] * 11


def test_fills_missing_periods_across_dst_transition(spark):
    # In the session time zone, DST skips midnight on Sunday 2012-10-21.
    sundays = [date(2012, 10, 14), date(2012, 10, 21), date(2012, 11, 11)]
    weekly_rows = zip(sundays, [2, 1, 1], [5.0, 6.0, 7.0])
    trend_df = create_df(
        spark, "week date, row_count bigint, mean_sales double", weekly_rows
    )
    filled_df = with_empty_periods(trend_df, [], "week", "7 days").orderBy("week")
    assert values(filled_df, "row_count") == [2, 1, 0, 0, 1]
