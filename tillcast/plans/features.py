"""Feature tables for training and scoring, plus standalone tables for each feature group."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions import dates
from tillcast.functions.retail import is_closed, is_confirmed_trading, is_trading
from tillcast.functions.text import strict_date
from tillcast.models.retraining import REFIT_ROWS
from tillcast.operators.drift import MONITORING_START
from tillcast.operators.encoding import CategoryCodes, Scaling
from tillcast.operators.features import (
    FULL_FEATURES,
    MODEL_FOURIER_ORDER,
    RETRAIN_FEATURES,
    WARMUP_FEATURES,
    build_training_table,
    with_calendar,
    with_easter,
    with_fourier,
    with_fourier_by_time,
    with_model_features,
    with_retail,
)
from tillcast.operators.selection import (
    SEED,
    TEST_FRACTION,
    split_inputs_and_targets,
    take_rows_before,
    with_random_split,
)
from tillcast.plans.ingestion import enriched_history
from tillcast.sizing import repartition_if_small
from tillcast.sources.inputs import (
    COUNTRY_SALES,
    DAILY_SALES,
    SCORING_DAYS,
    STORE_PROFILES,
)
from tillcast.sources.outputs import Table, publish_tables
from tillcast.workspace import make_scratch_path, create_small_dataframe

RETRAINING_CUTOFF = date(2015, 8, 1)


def build_training_features(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the 26 model features and the log target for every trading day.

    Overwrites the tables `features` (returned), `feature_order` and `category_codes` under
    `output`.
    """
    history = DAILY_SALES.read(spark, data_dir)
    stores = STORE_PROFILES.read(spark, data_dir)
    codes = _fit_category_codes(history, stores)
    sales = repartition_if_small(history)
    feature_order = [
        {"feature_no": i, "feature": name}
        for i, name in enumerate(FULL_FEATURES, start=1)
    ]
    tables = {
        "features": build_training_table(sales, stores, FULL_FEATURES, codes),
        "feature_order": create_small_dataframe(
            spark, feature_order, "feature_no int, feature string"
        ),
        "category_codes": codes.table,
    }
    return publish_tables(
        spark, output or make_scratch_path(spark, "features"), tables
    )["features"]


def store_category_codes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Assign an integer code to each store type and assortment observed on a trading day.

    Overwrites the table `category_codes` under `output`.
    """
    history = DAILY_SALES.read(spark, data_dir)
    stores = STORE_PROFILES.read(spark, data_dir)
    table = Table(
        spark, f"{output or make_scratch_path(spark, 'codes')}/category_codes"
    )
    return table.replace(_fit_category_codes(history, stores).table)


def scoring_features(
    spark: SparkSession, data_dir: str, *, saved_codes: str | None = None
) -> DataFrame:
    """Build features for future store-days that are not closed, using the training encoding.

    `saved_codes` points to the `category_codes` table written by `store_category_codes` or
    `build_training_features`. If omitted, the codes are refitted on the history.
    """
    stores = STORE_PROFILES.read(spark, data_dir)
    if saved_codes:
        codes = CategoryCodes.load(spark, saved_codes)
    else:
        codes = _fit_category_codes(DAILY_SALES.read(spark, data_dir), stores)
    scoring_days = SCORING_DAYS.read(spark, data_dir).filter(~is_closed())
    encoded = codes.with_stores(scoring_days, stores, "scoring_id")
    return with_model_features(encoded).select(
        "scoring_id", "sale_date", *FULL_FEATURES
    )


def retraining_features(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = RETRAINING_CUTOFF,
    rows: int = REFIT_ROWS,
    oldest: bool = False,
) -> DataFrame:
    """Build the retraining set from trading days in the latest `rows` records before `cutoff`."""
    sales = take_rows_before(
        DAILY_SALES.read(spark, data_dir), cutoff, rows, oldest=oldest
    )
    return build_training_table(
        sales, STORE_PROFILES.read(spark, data_dir), RETRAIN_FEATURES
    )


def warmup_features(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = MONITORING_START,
    rows: int = REFIT_ROWS,
) -> DataFrame:
    """Build the warm-up model's training set from trading days in the first `rows` records."""
    sales = take_rows_before(
        DAILY_SALES.read(spark, data_dir), cutoff, rows, oldest=True
    )
    return build_training_table(
        sales, STORE_PROFILES.read(spark, data_dir), WARMUP_FEATURES
    )


def standardized_features(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Standardize the model features for days that pass the strict training filter.

    Overwrites the table `scaling` under `output` with each feature's mean and standard deviation.
    """
    history = DAILY_SALES.read(spark, data_dir)
    stores = STORE_PROFILES.read(spark, data_dir)
    codes = _fit_category_codes(history, stores)
    confirmed_sales = repartition_if_small(history).filter(is_confirmed_trading())
    features = build_training_table(confirmed_sales, stores, FULL_FEATURES, codes)
    scaler = Scaling.fit(features, FULL_FEATURES)
    output = output or make_scratch_path(spark, "standardized")
    Table(spark, f"{output}/scaling").replace(scaler.as_table(spark))
    return scaler.apply(features).drop("sale_date")


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Flag an exact fraction of the records as test rows using a reproducible random split.

    Overwrites the tables `train_inputs`, `train_target`, `test_inputs` and `test_target` under
    `output`. Their join key is `row_id`.
    """
    split = with_random_split(DAILY_SALES.read(spark, data_dir), test_share, seed)
    tables = split_inputs_and_targets(split, "sales_amount")
    publish_tables(spark, output or make_scratch_path(spark, "split"), tables)
    return split.select("row_id", "store_id", "sale_date", "sales_amount", "is_test")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract calendar features for each international sale; invalid dates yield nulls."""
    return with_calendar(_read_sale_dates(spark, data_dir))


def easter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days to Easter for each international sale, in the model and any-year variants."""
    return (
        with_easter(_read_sale_dates(spark, data_dir))
        .withColumn(
            "days_any_year", dates.days_to_easter(F.col("sale_date"), any_year=True)
        )
        .withColumn("effect_any_year", dates.easter_effect(F.col("days_any_year")))
    )


def fourier_features(
    spark: SparkSession,
    data_dir: str,
    *,
    period: float = dates.DAYS_PER_YEAR,
    order: int = 3,
) -> DataFrame:
    """Compute seasonal Fourier terms (sine and cosine) for every sales record."""
    sale_dates = DAILY_SALES.read(spark, data_dir).select("row_id", "sale_date")
    return with_fourier(sale_dates, period=period, order=order)


def timestamp_features(
    spark: SparkSession,
    data_dir: str,
    *,
    time_column: str = "received_at",
    period: float = dates.DAYS_PER_YEAR,
    order: int = MODEL_FOURIER_ORDER,
) -> DataFrame:
    """Derive date features from each record's timestamp; Fourier terms include the time of day."""
    return (
        DAILY_SALES.read(spark, data_dir)
        .select("row_id", time_column)
        .transform(with_calendar, time_column)
        .transform(with_fourier_by_time, time_column, period, order)
        .transform(with_easter, time_column)
        .drop("day_of_month")
    )


def retail_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holiday code, competitor distance and months of competition for every record."""
    return with_retail(enriched_history(spark, data_dir)).select(
        "row_id",
        "store_id",
        "sale_date",
        F.col("state_holiday").alias("holiday_code"),
        "competition_distance",
        "competition_open_time",
    )


def _fit_category_codes(history: DataFrame, stores: DataFrame) -> CategoryCodes:
    return CategoryCodes.fit(history.filter(is_trading()), stores)


def _read_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    sale_date = strict_date(F.col("date_text")).alias("sale_date")
    return COUNTRY_SALES.read(spark, data_dir).select("entry_id", sale_date)
