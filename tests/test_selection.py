"""Tests for date filters, row limits, random splits and sampling."""

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    consecutive_dates,
    create_df,
    read_pandas_table,
    values,
)
from tillcast.operators import selection
from tillcast.plans.exploration import competition_sample
from tillcast.plans.features import train_test_split
from tillcast.sources.inputs import DAILY_SALES, STORE_PROFILES
from tillcast.sources.outputs import Table


def get_holdout_ids(split_df):
    return set(values(split_df.where("is_test"), "row_id"))


def test_date_range_includes_start_and_excludes_end(spark):
    days = consecutive_dates("2015-01-01", 5)
    df = create_df(spark, "sale_date date", days)
    assert (
        values(selection.filter_date_range(df, days[1], days[3]), "sale_date")
        == days[1:3]
    )
    assert values(selection.filter_date_range(df, end=days[1]), "sale_date") == days[:1]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("oldest", [False, True])
@pytest.mark.parametrize("size", [1, 25])
def test_cutoff_filters_match_sort_and_limit(spark, size, oldest):
    rng = random.Random(5)
    days = consecutive_dates("2015-01-01", 8)
    rows = [(rng.choice(days + days[3:4] * 8), rng.getrandbits(63)) for _ in range(90)]
    df = create_df(spark, "sale_date date, row_id bigint", rows)
    filters = selection.build_cutoff_filters(
        df, [*days, date(2016, 1, 1)], size, oldest=oldest
    )
    for cutoff, predicate in filters.items():
        expected = sorted((row for row in rows if row[0] < cutoff), reverse=not oldest)[
            :size
        ]
        assert set(map(tuple, df.where(predicate).collect())) == set(expected)


@pytest.mark.parametrize(
    ("count", "share", "expected"),
    [
        (0, 0.2, 0),
        (1, 0.2, 1),
        (15, 0.2, 3),
        (100, 0.07, 7),
        (5001, 0.2, 1001),
        (9, 1, 9),
        (9, 0, 0),
    ],
)
def test_random_split_has_exact_holdout_size(spark, count, share, expected):
    split_df = selection.with_random_split(spark.range(count).toDF("row_id"), share)
    assert len(get_holdout_ids(split_df)) == expected


def test_random_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500).toDF("row_id")
    shuffled_df = df.repartition(3).sortWithinPartitions(F.desc("row_id"))
    holdout_ids = get_holdout_ids(selection.with_random_split(df))
    assert get_holdout_ids(selection.with_random_split(shuffled_df)) == holdout_ids
    assert (
        len(get_holdout_ids(selection.with_random_split(df, seed=43)) & holdout_ids)
        < 40
    )


def test_random_split_rejects_invalid_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        selection.with_random_split(spark.range(5).toDF("row_id"), 20)


def test_train_test_split_is_balanced_across_stores_and_writes_four_tables(
    spark, sample, output
):
    split_pdf = train_test_split(spark, sample, output=output).toPandas()
    assert split_pdf.is_test.sum() == math.ceil(len(split_pdf) / 5)
    for _, is_test in split_pdf.groupby("store_id").is_test:
        assert len(is_test) < 500 or abs(is_test.mean() - 0.2) <= 2.5 / math.sqrt(
            len(is_test)
        )
    for subset, pdf in (
        ("test", split_pdf[split_pdf.is_test]),
        ("train", split_pdf[~split_pdf.is_test]),
    ):
        inputs_df, target_df = (
            Table(spark, f"{output}/{subset}_{p}").read() for p in ("inputs", "target")
        )
        assert "sales_amount" not in inputs_df.columns and target_df.columns == [
            "row_id",
            "sales_amount",
        ]
        assert (
            set(values(inputs_df, "row_id"))
            == set(values(target_df, "row_id"))
            == set(pdf.row_id)
        )


def test_random_sample_ignores_partitioning_and_returns_all_rows_of_small_input(spark):
    df = spark.range(300).toDF("row_id")
    sample_df = selection.random_sample(df, 20)
    assert_same_rows(selection.random_sample(df.repartition(7), 20), sample_df)
    assert_same_rows(selection.random_sample(df, 301), df)


def test_competition_sample_matches_history_distribution(spark, sample):
    sample_pdf = competition_sample(spark, sample).toPandas()
    history_pdf = read_pandas_table(sample, DAILY_SALES).merge(
        read_pandas_table(sample, STORE_PROFILES), "left"
    )
    assert (
        sample_pdf.row_id.nunique()
        == len(sample_pdf.merge(history_pdf[sample_pdf.columns]))
        == 2000
    )
    for key_fn in (
        lambda pdf: pdf.store_id,
        lambda pdf: pdf.sale_date.map(date.weekday),
    ):
        actual, expected = (
            key_fn(pdf).value_counts(normalize=True)
            for pdf in (sample_pdf, history_pdf)
        )
        assert actual.sub(expected, fill_value=0).abs().max() < 0.03


@pytest.mark.parametrize("size", [0, 1, 700, 5000])
def test_take_first_rows_handles_clustered_and_extreme_ids(spark, monkeypatch, size):
    monkeypatch.setattr(selection, "_SPARE_ROWS", 10)
    ids = [-(2**63), *range(-1500, 1500), 10**12, 2**63 - 1]
    result_df = selection.take_first_rows(
        create_df(spark, "row_id bigint", ids[::-1]), "row_id", size
    )
    assert values(result_df, "row_id") == ids[:size]
