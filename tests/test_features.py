"""Tests for calendar, Fourier, Easter and retail features, category encoding and scaling."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from dateutil.easter import easter
from pyspark.sql import functions as F

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    consecutive_dates,
    create_df,
    read_records,
    values,
)
from tillcast.functions import dates, retail
from tillcast.operators import features
from tillcast.operators.encoding import CategoryCodes, Scaling
from tillcast.plans.features import (
    build_training_features,
    scoring_features,
    standardized_features,
    store_category_codes,
)
from tillcast.sources.inputs import SCORING_DAYS, STORE_PROFILES
from tillcast.sources.outputs import Table


def test_day_of_week_is_overwritten_with_monday_as_zero(spark):
    dates_df = create_df(
        spark,
        "sale_date date, day_of_week int",
        zip(consecutive_dates("2015-01-01", 5), [9] * 5),
    )
    rows = features.with_calendar(dates_df).collect()
    assert (rows[0].year, rows[0].month, rows[0].day, rows[0].day_of_month) == (
        2015,
        1,
        1,
        1,
    )
    assert [row.day_of_week for row in rows] == [3, 4, 5, 6, 0]
    assert [row.is_weekend for row in rows] == [0, 0, 1, 1, 0]


def test_transforms_accept_date_strings(spark):
    df = create_df(spark, "Date string", ["2014-04-20"])
    for transform in (
        features.with_calendar,
        features.with_fourier,
        features.with_easter,
    ):
        df = transform(df, "Date")
    assert tuple(df.select("day_of_week", "days_to_easter").first()) == (6, 0)


def test_transforms_are_noops_when_input_columns_are_missing(spark):
    df = create_df(spark, "other int", [1])
    assert features.with_retail(features.with_calendar(df)).columns == ["other"]


def test_fourier_terms_lie_on_unit_circle_and_repeat_yearly(spark):
    fourier_df = features.with_fourier(
        create_df(spark, "sale_date date", consecutive_dates("2015-01-01", 366))
    )
    pdf = fourier_df.toPandas()
    assert fourier_df.columns[1:] == [
        f"fourier_{fn}_{i}" for i in (1, 2, 3) for fn in ("sin", "cos")
    ]
    np.testing.assert_allclose(pdf.fourier_sin_3**2 + pdf.fourier_cos_3**2, 1)
    assert pdf.fourier_sin_1[365] == pytest.approx(pdf.fourier_sin_1[0], abs=0.01)


def test_fourier_term_is_exactly_zero_at_zero_crossing(spark):
    epoch_plus_44_years_df = create_df(spark, "sale_date date", [date(2014, 1, 1)])
    (term,) = values(features.with_fourier(epoch_plus_44_years_df), "fourier_sin_2")
    assert (term, math.copysign(1, term)) == (0, 1)


def test_easter_effect_covers_one_week_before_and_after(spark):
    df = features.with_easter(
        create_df(spark, "sale_date date", consecutive_dates("2014-04-12", 17))
    )
    assert values(df, "days_to_easter") == list(range(-8, 9))
    assert values(df, "easter_effect") == [0] + [1] * 15 + [0]


def test_days_to_easter_uses_sentinel_for_unlisted_years_unless_any_year_is_set(spark):
    dates_df = create_df(
        spark, "sale_date date", [date(2012, 4, 8), date(2017, 4, 17), None]
    )
    assert values(features.with_easter(dates_df), "days_to_easter") == [999, 999, 999]
    assert values(features.with_easter(dates_df, any_year=True), "days_to_easter") == [
        0,
        1,
        None,
    ]


def test_easter_sunday_matches_dateutil_for_all_gregorian_years(spark):
    years = range(1583, 10000)
    actual = values(
        create_df(spark, "year int", years), dates.easter_sunday(F.col("year"))
    )
    assert actual == [easter(year) for year in years]
    assert set(dates.LISTED_EASTERS) < set(actual)


def test_holiday_codes_and_labels_require_exact_match(spark):
    df = create_df(
        spark, "text string", ["a", "b", "c", "A", "0", "Easter", "easter", None]
    )
    assert values(df, retail.holiday_value(F.col("text"))) == [1, 2, 3, 0, 0, 0, 0, 0]
    assert "".join(values(df, retail.holiday_code(F.col("text")))) == "00000b00"


def test_competition_features_use_defaults_for_missing_values_and_future_openings(
    spark,
):
    day = date(2015, 3, 31)
    stores_df = create_df(
        spark,
        "sale_date date, competition_distance double, competition_since_year int, "
        "competition_since_month int",
        [(day, 50.0, 2013, 11), (day, None, 2015, 4), (day, math.nan, 2013, None)],
    )
    result_df = features.with_retail(stores_df)
    assert values(result_df, "competition_distance") == [50, 100000, 100000]
    assert values(result_df, "competition_open_time") == [16, 0, 0]


def test_target_transform_round_trips(spark):
    sales_df = create_df(spark, "sales bigint", [0, 1, 5263])
    restored_sales = retail.from_target(retail.to_target(F.col("sales")))
    assert values(sales_df, restored_sales) == pytest.approx([0, 1, 5263])


def test_negative_nan_and_null_forecasts_become_zero(spark):
    forecasts_df = create_df(spark, "forecast double", [2.5, -1.0, math.nan, None])
    assert values(forecasts_df, retail.non_negative(F.col("forecast"))) == [
        2.5,
        0,
        0,
        0,
    ]


def test_feature_sets_have_expected_sizes():
    sizes = {name: len(columns) for name, columns in features.FEATURE_SETS.items()}
    assert sizes == {"full": 26, "retrain": 23, "warmup": 23, "no_fourier": 16}


def test_saved_category_codes_are_stable_on_new_data(spark, output):
    schema = "store_id bigint, store_type string, assortment string"
    stores_df = create_df(
        spark, schema, [(1, "d", "a"), (2, "B", "a"), (3, "untrained", "c")]
    )
    CategoryCodes.fit(
        create_df(spark, "store_id bigint", [1, 1, 2, 404]), stores_df
    ).save(output)

    updated_stores_df = create_df(
        spark, schema, [(1, "d", "a"), (2, None, None), (3, "untrained", "c")]
    )
    encoded_df = CategoryCodes.load(spark, output).apply(updated_stores_df)
    assert sorted(map(tuple, encoded_df.collect())) == [(1, 1, 0), (2, 2, 1), (3, 3, 2)]


def test_scaling_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = create_df(
        spark, "x bigint, same double", [(10**15 + offset, 0.1) for offset in (1, 2, 3)]
    )
    scaling = Scaling.fit(df, ["x", "same"])
    assert values(scaling.apply(df), "x") == pytest.approx([-(1.5**0.5), 0, 1.5**0.5])
    unseen_row = scaling.apply(
        create_df(spark, "x bigint, same double", [(10**15 + 4, 7.0)])
    ).first()
    assert tuple(unseen_row) == pytest.approx((2 * 1.5**0.5, 0))


def test_feature_table_is_saved_with_feature_order_and_category_codes(
    spark, awkward, output
):
    features_df = build_training_features(spark, awkward, output=output)
    order_df = Table(spark, f"{output}/feature_order").read().orderBy("feature_no")
    assert values(order_df, "feature") == features_df.columns[2:-1]
    codes_df = (
        Table(spark, f"{output}/category_codes")
        .read()
        .where("attribute = 'store_type'")
    )
    assert set(values(codes_df, "code")) == set(values(features_df, "store_type"))


def test_scaling_parameters_are_saved_for_scoring(spark, awkward, output):
    standardized_df = standardized_features(spark, awkward, output=output)
    scaling = Scaling.from_table(Table(spark, f"{output}/scaling").read())
    assert scaling.deviations["school_holiday"] == 0 < scaling.deviations["promo"]
    unscaled_df = build_training_features(spark, awkward).join(
        standardized_df, "row_id", "left_semi"
    )
    assert_same_rows(scaling.apply(unscaled_df).drop("sale_date"), standardized_df)


def test_scoring_with_saved_codes_does_not_require_history(
    spark, awkward, data_dir, output
):
    store_category_codes(spark, awkward, output=output)
    for table in (SCORING_DAYS, STORE_PROFILES):
        append_parquet_file(data_dir, table, read_records(awkward, table))
    encoded_df = scoring_features(
        spark, data_dir, saved_codes=f"{output}/category_codes"
    )
    assert_same_rows(encoded_df, scoring_features(spark, awkward))


def test_fourier_by_time_varies_within_a_day(spark):
    timestamps_df = create_df(
        spark, "at timestamp_ntz", [datetime(2014, 10, 19, hour) for hour in (0, 6, 12)]
    )
    fourier_df = features.with_fourier_by_time(timestamps_df, "at", period=1, order=1)
    assert values(fourier_df, "fourier_cos_1") == pytest.approx([1, 0, -1], abs=1e-9)
