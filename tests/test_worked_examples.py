"""Tests that run jobs on small inputs and compare against hand-calculated results."""

from datetime import date, datetime

import pytest

from tests.support import append_parquet_file, consecutive_dates, make_sales_report
from tillcast.plans import (
    benchmark,
    cleaning,
    exploration,
    holidays,
    monitoring,
    quality,
)
from tillcast.sources.inputs import (
    COUNTRY_HOLIDAYS,
    COUNTRY_SALES,
    DAILY_SALES,
    STORE_PROFILES,
)


@pytest.fixture
def run(spark, data_dir):
    def run_and_collect(job, reports=(), profiles=()):
        append_parquet_file(data_dir, DAILY_SALES, reports)
        append_parquet_file(data_dir, STORE_PROFILES, profiles)
        return sorted(map(tuple, job(spark, data_dir).collect()))

    return run_and_collect


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


REPORTS_WITH_GAPS = [
    make_sales_report(1, "2015-01-30"),
    make_sales_report(2, "2015-02-02", is_open=0, sales_amount=None),
    make_sales_report(3, "2015-02-04"),
    make_sales_report(4, "2015-02-04", sales_amount=4000),
    make_sales_report(5, "2015-03-01", store_id=2),
]


def test_missing_dates_are_within_per_store_date_range(run):
    missing_dates = [date(2015, 1, 31), date(2015, 2, 1), date(2015, 2, 3)]
    assert run(quality.missing_store_dates, REPORTS_WITH_GAPS) == [
        (1, day) for day in missing_dates
    ]


def test_continuity_includes_stores_missing_profile_or_history(run):
    assert run(
        quality.store_continuity, REPORTS_WITH_GAPS, [{"store_id": 1}, {"store_id": 3}]
    ) == [
        (1, True, date(2015, 1, 30), date(2015, 2, 4), 4, 3, 3, 2, 2),
        (2, False, date(2015, 3, 1), date(2015, 3, 1), 1, 1, 0, 0, 0),
        (3, True, None, None, 0, 0, 0, 0, 0),
    ]


def test_store_directory_lists_only_stores_with_profiles(run):
    profiles = [{"store_id": 3}, {"store_id": 1, "store_type": "a"}]
    assert run(exploration.store_directory, REPORTS_WITH_GAPS, profiles) == [
        (1, "a", None, None, None, None, 3, 2000, date(2015, 2, 4)),
        (3, None, None, None, None, None, 0, None, None),
    ]


def test_repeated_store_days_distinguishes_exact_duplicates_from_revisions(run):
    reports = [
        make_sales_report(
            1, "2015-01-01", sales_amount=700, received_at=datetime(2015, 1, 9)
        ),
        make_sales_report(2, "2015-01-01"),
        make_sales_report(3, "2015-01-01"),
        make_sales_report(4, "2015-01-02", sales_amount=None),
        make_sales_report(5, "2015-01-02", sales_amount=None),
        make_sales_report(6, "2015-01-03"),
    ]
    assert run(quality.repeated_store_days, reports) == [
        (1, date(2015, 1, 1), 3, 2, 700, 1000, 1),
        (1, date(2015, 1, 2), 2, 1, None, None, 5),
    ]


def test_filter_funnel_counts_each_row_in_first_matching_category(run):
    cases = [(None, 1), (0, 0), (-5, 1), (9, 0), (9, None), (9, 2), (9, 1)]
    reports = [
        make_sales_report(1, "2015-01-31", sales_amount=x, is_open=is_open)
        for x, is_open in cases
    ]
    assert run(
        quality.training_filter_funnel, [*reports, make_sales_report(2, "2015-03-01")]
    ) == [
        (date(2015, 1, 1), 7, 3, 1, 2, 1, 3),
        (date(2015, 3, 1), 1, 0, 0, 0, 1, 1),
    ]


def test_cleaning_keeps_sales_at_iqr_bound_and_imputes_from_retained_rows(run):
    # Q1 and Q3 of the five trading days are 40 and 60, so the IQR outlier bounds are 10 and 90.
    sales_and_customers = [(10, 1), (40, 2), (50, None), (60, 6), (91, 500), (0, 900)]
    days = consecutive_dates("2015-01-01", 6)
    reports = [
        make_sales_report(i, days[i], sales_amount=x, customers=c)
        for i, (x, c) in enumerate(sales_and_customers)
    ]
    assert run(
        cleaning.cleaned_sales_history, [make_sales_report(-1, days[1]), *reports]
    ) == [
        (1, days[0], 0, 10, 0, 1),
        (1, days[1], 1, 40, 0, 2),
        (1, days[2], 2, 50, 0, 3),
        (1, days[3], 3, 60, 0, 6),
    ]


def test_distance_sales_correlation_uses_only_complete_pairs(run):
    stores = [(1, "a", 100.0), (2, "a", 300.0), (3, "a", float("nan")), (4, "b", 50.0)]
    profiles = [
        dict(zip(("store_id", "store_type", "competition_distance"), s)) for s in stores
    ]
    sales = [
        (1, 10),
        (1, 30),
        (2, 30),
        (2, 50),
        (2, None),
        (3, 99),
        (4, 7),
        (4, 9),
        (5, 1),
    ]
    reports = [
        make_sales_report(i, "2015-01-01", store_id=s, sales_amount=x)
        for i, (s, x) in enumerate(sales)
    ]
    assert run(
        exploration.competition_distance_effect, reports, profiles
    ) == approx_rows(("a", 3, 6, 4, 200, 30, 0.5**0.5), ("b", 1, 2, 2, 50, 8, None))


def test_promo_lift_ignores_null_promo_and_zero_sales(run):
    sales = [
        (1, 1, 300),
        (1, 0, 100),
        (1, 0, 200),
        (1, 0, 0),
        (1, None, 9),
        (2, 1, 50),
        (3, 1, 0),
    ]
    reports = [
        make_sales_report(1, "2015-01-01", store_id=s, promo=p, sales_amount=x)
        for s, p, x in sales
    ]
    assert run(exploration.promo_lift_by_store, reports) == [
        (1, 1, 2, 300, 150, 2),
        (2, 1, 0, 50, None, None),
    ]


def test_correction_factor_check_finds_optimal_factor(run):
    # The forecast is 200, so the two recent days with a forecast have forecast/actual ratios 2 and 1.
    sales = [("2015-01-01", 0, 100), ("2015-03-01", None, 300), ("2015-03-02", 0, 100)]
    sales += [("2015-03-31", 0, 200), ("2015-03-31", 1, 5)]
    reports = [
        make_sales_report(i, day, promo=p, sales_amount=x)
        for i, (day, p, x) in enumerate(sales)
    ]
    assert run(benchmark.correction_factor_check, reports) == approx_rows(
        ("best", 0.6, 2, 100 * 0.1**0.5, 50),
        ("none", 1, 2, 100 * 0.5**0.5, 50),
        ("standard", 0.985, 2, 100 * ((0.97**2 + 0.015**2) / 2) ** 0.5, 50),
    )


def test_store_drift_uses_first_week_of_each_store_as_baseline(run):
    # Store 1's baseline weekday is Saturday (5); Friday is exactly 20% lower and Monday 100% lower.
    store_1_reports = [
        make_sales_report(1, day)
        for day in ("2015-01-03", "2015-01-16", "2015-01-19", "2015-02-02")
    ]
    store_2_reports = [
        make_sales_report(2, "2015-01-12", store_id=2),
        make_sales_report(3, "2015-01-23", store_id=2, promo=1),
    ]
    assert run(monitoring.store_drift_summary, store_1_reports + store_2_reports) == [
        (1, date(2015, 1, 3), 4, 2, date(2015, 1, 17), date(2015, 1, 31)),
        (2, date(2015, 1, 10), 2, 0, None, None),
    ]


@pytest.fixture
def abroad(data_dir):
    sales = [
        (1, "2015-01-01", "Norvik", "shop", "cap", 30),
        (1, "2015-01-01", "Norvik", "shop", "cap", 30),
        (2, "2015-01-01", "Norvik", None, "cap", 10),
        (3, "2015-01-02", "Norvik", "shop", "cap", 999),
        (4, "2015-01-03", "Norvik", "shop", "cap", 5),
        (5, "2015-01-01", "NORVIK", "shop", "cap", 7),
        (6, "2015-02-30", "Norvik", "shop", "cap", 7),
    ]
    calendar = [
        ("2015-01-01", "Norvik", "New Year"),
        ("2015-01-01", "Norvik", "New Year"),
        ("2015-01-02", "Norvik", None),
        (None, "Norvik", "Undated"),
    ]
    columns = ("entry_id", "date_text", "country", "shop", "product", "units_sold")
    append_parquet_file(
        data_dir, COUNTRY_SALES, [dict(zip(columns, row)) for row in sales]
    )
    columns = ("date_text", "country", "holiday")
    append_parquet_file(
        data_dir, COUNTRY_HOLIDAYS, [dict(zip(columns, row)) for row in calendar]
    )


@pytest.mark.usefixtures("abroad")
def test_holiday_effect_uses_dates_absent_from_calendar_as_baseline(run):
    assert run(holidays.country_holiday_effect) == [("Norvik", "New Year", 2, 20, 5, 4)]


@pytest.mark.usefixtures("abroad")
def test_holiday_join_fans_out_on_duplicate_keys_and_matches_null_dates(run):
    assert run(holidays.diagnose_holiday_join) == [
        ("holiday", "New Year", 6),
        ("holiday", "Undated", 1),
        ("size", "complete_rows", 4),
        ("size", "holiday_rows", 4),
        ("size", "joined_rows", 10),
        ("size", "null_holiday_rows", 3),
        ("size", "sales_rows", 7),
    ]
