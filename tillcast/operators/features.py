"""Model features as `DataFrame.transform` steps, which Spark collapses into a single projection.

The steps are stateless and row-wise, so they work on historical data, future dates and streams.
The column named by `day` may contain dates, timestamps or ISO strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import dates, retail
from tillcast.operators.encoding import CategoryCodes
from tillcast.operators.joins import with_stores

MODEL_FOURIER_ORDER = 5

# Input features of the production model, in the order the trees expect.
FULL_FEATURES = (
    "store_id",
    "day_of_week",
    "promo",
    "state_holiday",
    "school_holiday",
    "year",
    "month",
    "day",
    "is_weekend",
    "day_of_month",
    "competition_distance",
    "competition_open_time",
    "store_type",
    "assortment",
    *dates.fourier_names(MODEL_FOURIER_ORDER),
    "days_to_easter",
    "easter_effect",
)


def _features_except(*excluded: str) -> tuple[str, ...]:
    return tuple(name for name in FULL_FEATURES if name not in excluded)


# Features that depend only on date, promotion and holidays. The rest depend on store and month.
DAY_FEATURES = _features_except(
    "store_id",
    "competition_distance",
    "competition_open_time",
    "store_type",
    "assortment",
)
# Store-level features that vary by month.
MONTHLY_FEATURES = ("competition_open_time",)
# Features that depend only on the date.
DATE_FEATURES = tuple(
    name
    for name in DAY_FEATURES
    if name not in ("promo", "state_holiday", "school_holiday")
)
RETRAIN_FEATURES = _features_except("competition_open_time", "store_type", "assortment")
WARMUP_FEATURES = _features_except("store_id", "store_type", "assortment")
FEATURE_SETS = {
    "full": FULL_FEATURES,
    "retrain": RETRAIN_FEATURES,
    "warmup": WARMUP_FEATURES,
    "no_fourier": _features_except(*dates.fourier_names(MODEL_FOURIER_ORDER)),
}


def with_calendar(rows: DataFrame, day: str = "sale_date") -> DataFrame:
    """Add calendar features derived from the date column, if it exists.

    An existing `day_of_week` (Monday = 1) is overwritten with the derived value (Monday = 0).
    """
    return (
        rows.withColumns(dates.calendar_parts(_as_date(day)))
        if day in rows.columns
        else rows
    )


def with_fourier(
    rows: DataFrame,
    day: str = "sale_date",
    period: float = dates.DAYS_PER_YEAR,
    order: int = 3,
) -> DataFrame:
    """Add `order` pairs of Fourier terms with a period of `period` days, at daily resolution."""
    return rows.withColumns(
        dates.fourier_terms(F.unix_date(_as_date(day)), period, order)
    )


def with_fourier_by_time(
    rows: DataFrame, time: str, period: float = dates.DAYS_PER_YEAR, order: int = 3
) -> DataFrame:
    """Add Fourier terms from a timestamp column, so they also vary within a day."""
    return rows.withColumns(
        dates.fourier_terms(dates.elapsed_days(F.col(time)), period, order)
    )


def with_easter(
    rows: DataFrame, day: str = "sale_date", any_year: bool = False
) -> DataFrame:
    """Add `days_to_easter` and `easter_effect`."""
    easter_df = rows.withColumn(
        "days_to_easter", dates.days_to_easter(_as_date(day), any_year)
    )
    return easter_df.withColumn(
        "easter_effect", dates.easter_effect(F.col("days_to_easter"))
    )


def with_retail(rows: DataFrame, day: str = "sale_date") -> DataFrame:
    """Convert any holiday and competition columns present in `rows` to numeric features."""
    available_cols, features = set(rows.columns), {}
    if "state_holiday" in available_cols:
        features["state_holiday"] = retail.holiday_value(F.col("state_holiday"))
    if "competition_distance" in available_cols:
        distance = F.col("competition_distance")
        features["competition_distance"] = retail.competition_distance(distance)
    opening_cols = ("competition_since_year", "competition_since_month")
    if available_cols.issuperset({day, *opening_cols}):
        months_open = retail.competition_months(
            _as_date(day), *map(F.col, opening_cols)
        )
        features["competition_open_time"] = months_open
    return rows.withColumns(features)


def with_target(rows: DataFrame) -> DataFrame:
    """Add `target`, the log-transformed sales that the model is trained on."""
    return rows.withColumn("target", retail.to_target(F.col("sales_amount")))


def with_model_features(rows: DataFrame, any_year_easter: bool = False) -> DataFrame:
    """Apply all feature transforms to store-day rows already joined with store attributes.

    Categorical encoding is not included because it must be fitted; see `CategoryCodes`.
    """
    return (
        rows.fillna(0, ["promo", "school_holiday"])
        .transform(with_calendar)
        .transform(with_retail)
        .transform(with_fourier, order=MODEL_FOURIER_ORDER)
        .transform(with_easter, any_year=any_year_easter)
    )


def build_training_table(
    reports: DataFrame,
    stores: DataFrame,
    features: Sequence[str],
    encoder: CategoryCodes | None = None,
) -> DataFrame:
    """Return `row_id`, `sale_date`, `features` and `target` for the trading days in `reports`."""
    join_stores = with_stores if encoder is None else encoder.with_stores
    joined_df = join_stores(reports.filter(retail.is_trading()), stores, "row_id")
    return with_target(with_model_features(joined_df)).select(
        "row_id", "sale_date", *features, "target"
    )


def _as_date(name: str) -> Column:
    return F.col(name).cast("date")
