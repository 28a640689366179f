"""Exploratory data analysis of the sales history: sales drivers and their effect sizes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import month_label, week_end
from tillcast.functions.numbers import weighted_mean
from tillcast.functions.retail import is_closed_with_sales, is_trading, to_target
from tillcast.operators.bootstrap import bootstrap_mean_intervals
from tillcast.operators.continuity import with_empty_periods
from tillcast.operators.distribution import QUARTILES, Distribution
from tillcast.operators.joins import join_lookup
from tillcast.operators.ranking import top_n_per_group
from tillcast.operators.selection import SEED, take_first_rows, random_sample
from tillcast.plans.ingestion import enriched_history
from tillcast.sizing import with_known_size
from tillcast.sources.inputs import DAILY_SALES, STORE_PROFILES
from tillcast.sources.outputs import publish_tables
from tillcast.workspace import (
    cached,
    materialize,
    make_scratch_path,
    create_small_dataframe,
)

PREVIEW_ROWS = 5000
SAMPLE_ROWS = 2000
RECENT_REPORTS = 10

# Approximate quartiles have a relative rank error of at most 1 / accuracy.
_QUARTILE_ACCURACY = 400

# Sketches of 2**14 hashes count distinct values with a standard error below 0.8%.
_SKETCH_SIZE_BITS = 14

# Number of salt buckets used to pre-merge the monthly sketches produced by the scan tasks.
_MERGE_LANES = 64


def explore_sales_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute row counts and mean sales by dimension.

    Groups by weekday, day of month, week, promotion, store type and violated integrity rule.
    Overwrites the tables `studies` (returned), `histograms`, `promo_boxes` and
    `competition_sample` under `output`.
    """
    history = DAILY_SALES.read(spark, data_dir)
    stores = STORE_PROFILES.read(spark, data_dir)
    with cached(_count_positive_amounts(history, "promo")) as amount_counts:
        tables = {
            "studies": _aggregate_by_dimension(history, stores),
            "histograms": _sales_distribution_by_scale(amount_counts).histogram(),
            "promo_boxes": _promo_box_stats(amount_counts),
            "competition_sample": competition_sample(spark, data_dir),
        }
        return publish_tables(
            spark, output or make_scratch_path(spark, "study"), tables
        )["studies"]


def history_preview(
    spark: SparkSession, data_dir: str, *, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `rows` raw sales records in ingestion order."""
    preview = take_first_rows(
        DAILY_SALES.read(spark, data_dir).drop("received_at"), "row_id", rows
    )
    row_no = F.row_number().over(Window.orderBy("row_id")).alias("row_no")
    return preview.select("row_id", row_no, *preview.drop("row_id").columns)


def store_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stores available to planners, with attributes and sales stats, ordered by ID."""
    trading_stats = (
        DAILY_SALES.read(spark, data_dir)
        .filter(is_trading())
        .groupBy("store_id")
        .agg(
            F.count("*").alias("trading_rows"),
            F.avg("sales_amount").alias("mean_sales"),
            F.max("sale_date").alias("last_trading_date"),
        )
    )
    directory = STORE_PROFILES.read(spark, data_dir).join(
        trading_stats, "store_id", "left"
    )
    return directory.fillna(0, "trading_rows").orderBy("store_id")


def store_recent_history(
    spark: SparkSession, data_dir: str, *, reports: int = RECENT_REPORTS
) -> DataFrame:
    """Return the latest records for each store, ranked by `recency` (1 is the newest)."""
    newest_first = [F.desc("sale_date"), F.desc("row_id")]
    history = DAILY_SALES.read(spark, data_dir)
    return top_n_per_group(
        history, ["store_id"], newest_first, reports, "recency"
    ).select(
        "store_id", "recency", "row_id", "sale_date", "sales_amount", "is_open", "promo"
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for the history's numeric columns."""
    columns = [
        "sales_amount",
        "customers",
        "is_open",
        "promo",
        "school_holiday",
        "competition_distance",
    ]
    return Distribution.of_columns(enriched_history(spark, data_dir), columns).summary


def monthly_mean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales for each month in the history's date range, including empty months."""
    month = F.trunc("sale_date", "month").alias("month_start")
    monthly = (
        DAILY_SALES.read(spark, data_dir)
        .groupBy(month)
        .agg(*_count_and_mean_aggregates())
    )
    return with_empty_periods(monthly, [], "month_start", "1 month").select(
        F.last_day("month_start").alias("month_end"), "row_count", "mean_sales"
    )


def weekly_mean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly (Monday-Sunday) mean sales per store and chain-wide, including empty weeks."""
    weekly = (
        DAILY_SALES.read(spark, data_dir)
        .withColumn("week_end", week_end(F.col("sale_date")))
        .groupingSets([["store_id", "week_end"], ["week_end"]], "store_id", "week_end")
        .agg(*_count_and_mean_aggregates())
    )
    return with_empty_periods(weekly, ["store_id"], "week_end", "7 days").select(
        _series_name(), "week_end", "row_count", "mean_sales"
    )


def sales_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of positive sales and log sales to show how the log removes skew."""
    return _sales_distribution_by_scale(
        _count_positive_amounts(DAILY_SALES.read(spark, data_dir))
    ).histogram()


def sales_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smooth density curves for positive sales and log sales."""
    return _sales_distribution_by_scale(
        _count_positive_amounts(DAILY_SALES.read(spark, data_dir))
    ).density()


def promo_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for positive sales with and without a promotion."""
    return _promo_box_stats(
        _count_positive_amounts(DAILY_SALES.read(spark, data_dir), "promo")
    )


def promo_lift_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's mean sales on promo and non-promo trading days, and their ratio."""
    promo_sales, non_promo_sales = (
        F.when(F.col("promo") == flag, F.col("sales_amount")) for flag in (1, 0)
    )
    return (
        DAILY_SALES.read(spark, data_dir)
        .filter(is_trading())
        .groupBy("store_id")
        .agg(
            F.count(promo_sales).alias("promo_rows"),
            F.count(non_promo_sales).alias("plain_rows"),
            F.avg(promo_sales).alias("promo_mean"),
            F.avg(non_promo_sales).alias("plain_mean"),
            (F.avg(promo_sales) / F.avg(non_promo_sales)).alias("lift_ratio"),
        )
    )


def competition_distance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record-level correlation between sales and competitor distance by store type.

    Distance is constant within a store, so the per-store count, mean and variance are sufficient
    statistics, and only one row per store is joined to the profiles.
    """
    distance = F.col("competition_distance")
    sales = F.col("store_mean")
    pairs = F.col("pairs")
    store_stats = materialize(
        DAILY_SALES.read(spark, data_dir)
        .groupBy("store_id")
        .agg(
            F.count("*").alias("reports"),
            F.count("sales_amount").alias("amounts"),
            F.avg("sales_amount").alias("store_mean"),
            F.var_pop("sales_amount").alias("store_variance"),
            F.min("sales_amount").alias("lowest"),
            F.max("sales_amount").alias("highest"),
        )
        .join(
            STORE_PROFILES.read(spark, data_dir).dropna(subset="store_type"), "store_id"
        )
        .withColumn(
            "pairs", F.when(distance.isNotNull(), F.col("amounts")).otherwise(0)
        )
    )
    means = store_stats.groupBy("store_type").agg(
        F.count("*").alias("store_count"),
        F.sum("reports").alias("row_count"),
        F.sum(pairs).alias("pair_count"),
        weighted_mean(distance, pairs).alias("mean_distance"),
        weighted_mean(sales, pairs).alias("mean_sales"),
    )

    def has_variance(min_col: Column, max_col: Column) -> Column:
        return F.min(F.when(pairs > 0, min_col)) < F.max(F.when(pairs > 0, max_col))

    dx = distance - F.col("mean_distance")
    dy = sales - F.col("mean_sales")
    sum_sq_product = F.sum(pairs * dx * dx) * F.sum(
        pairs * (dy * dy + F.col("store_variance"))
    )
    is_defined = has_variance(distance, distance) & has_variance(
        F.col("lowest"), F.col("highest")
    )
    correlation = F.when(
        is_defined, F.try_divide(F.sum(pairs * dx * dy), F.sqrt(sum_sq_product))
    )
    joined = join_lookup(
        store_stats, with_known_size(means), ["store_type"], spread_by="store_id"
    )
    return joined.groupBy(means.columns).agg(correlation.alias("correlation"))


def competition_sample(
    spark: SparkSession, data_dir: str, *, rows: int = SAMPLE_ROWS, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible random sample for plotting sales against competitor distance."""
    history = DAILY_SALES.read(spark, data_dir)
    sales = history.select("row_id", "store_id", "sale_date", "sales_amount")
    distances = STORE_PROFILES.read(spark, data_dir).select(
        "store_id", "competition_distance"
    )
    sample = random_sample(sales, rows, seed).join(distances, "store_id", "left")
    return sample.select(*sales.columns, "competition_distance")


def weekday_mean_intervals(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Compute mean sales per reported weekday, including closed days, with a 95% bootstrap CI."""
    history = DAILY_SALES.read(spark, data_dir)
    intervals = bootstrap_mean_intervals(
        history, "day_of_week", "sales_amount", seed=seed
    )
    return intervals.withColumnRenamed("mean_value", "mean_sales")


def approx_store_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min/max and approximate quartiles of sales, per store and chain-wide."""
    amount = F.col("sales_amount")
    quartiles = F.percentile_approx(
        amount.cast("double"), [*QUARTILES.values()], _QUARTILE_ACCURACY
    )
    agg_exprs = [
        F.count("*").alias("value_count"),
        F.min(amount).alias("min_sales"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max(amount).alias("max_sales"),
    ]
    sales = DAILY_SALES.read(spark, data_dir).filter(amount.isNotNull())
    # Sketching many groups requires a sort; computing the chain-wide sketch separately avoids it.
    chain_sales = sales.withColumn("store_id", F.lit(None))
    stats = [
        df.groupBy("store_id").agg(_series_name(), *agg_exprs)
        for df in (sales, chain_sales)
    ]
    return DataFrame.union(*stats).drop("store_id")


def approx_store_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct store and store-day counts, per month and overall.

    Theta sketches retain the smallest hashes of a set, so estimates are unaffected by duplicates
    or row order. The overall counts come from merging the monthly sketches.
    """
    metrics = {
        "store_count": "store_id",
        "store_day_count": F.xxhash64("store_id", "sale_date"),
    }
    salt = F.spark_partition_id() % _MERGE_LANES
    monthly_sketches = (
        DAILY_SALES.read(spark, data_dir)
        .withColumns({"month_start": F.trunc("sale_date", "month"), "lane": salt})
        .groupBy("month_start", "lane")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.theta_sketch_agg(key, _SKETCH_SIZE_BITS).alias(name)
                for name, key in metrics.items()
            ),
        )
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_SIZE_BITS)).alias(name)
        for name in metrics
    ]
    counts = monthly_sketches.rollup("month_start").agg(
        F.sum("row_count").alias("row_count"), *estimates
    )
    period_name = F.coalesce(month_label(F.col("month_start")), F.lit("all"))
    return counts.select(period_name.alias("period_name"), "row_count", *metrics)


def _count_and_mean_aggregates() -> list[Column]:
    return [F.count("*").alias("row_count"), F.avg("sales_amount").alias("mean_sales")]


def _series_name() -> Column:
    """Return the store ID as a string, or 'chain' for chain-wide rows (null `store_id`)."""
    return F.coalesce(F.col("store_id").cast("string"), F.lit("chain")).alias("series")


def _count_positive_amounts(history: DataFrame, *keys: str) -> DataFrame:
    return (
        history.filter(F.col("sales_amount") > 0).groupBy(*keys, "sales_amount").count()
    )


def _sales_distribution_by_scale(amount_counts: DataFrame) -> Distribution:
    amount = F.col("sales_amount").cast("double")
    scales = [amount.alias("sales"), to_target(amount).alias("log_sales")]
    unpivoted = amount_counts.unpivot("count", scales, "variable", "value")
    return Distribution.of(unpivoted, ["variable"], weight="count")


def _promo_box_stats(amount_counts: DataFrame) -> DataFrame:
    valid_counts = amount_counts.filter(F.isnotnull("promo"))
    return Distribution.of(
        valid_counts, ["promo"], "sales_amount", weight="count"
    ).box_stats()


def _aggregate_by_dimension(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Pre-aggregate sales by day and by store, then roll the results up to each dimension.

    Only the per-store aggregates are joined to the profiles, avoiding a join on the full history.
    """
    sale_date = F.col("sale_date")
    agg_exprs = [
        *_count_and_mean_aggregates(),
        F.count("sales_amount").alias("amounts"),
    ]

    def unpivot_dimensions(
        df: DataFrame, dimensions: dict[str, Column], rule: str, is_violation: Column
    ) -> DataFrame:
        dimension_structs = [
            F.struct(
                F.lit(name).alias("study"), value.cast("string").alias("group_value")
            )
            for name, value in (
                dimensions | {"integrity": F.when(is_violation, rule)}
            ).items()
        ]
        return df.select(
            F.inline(F.array(*dimension_structs)), "row_count", "mean_sales", "amounts"
        )

    promo = F.when(F.col("sales_amount") > 0, F.col("promo")).alias("promo")
    daily_groups = history.groupBy(
        sale_date, "day_of_week", promo, is_closed_with_sales().alias("broken")
    )
    day_dimensions = {
        "weekday": F.col("day_of_week"),
        "day_of_month": F.dayofmonth(sale_date),
        "week": week_end(sale_date),
        "promo": F.col("promo"),
    }
    store_stats = (
        history.groupBy("store_id").agg(*agg_exprs).join(stores, "store_id", "left")
    )
    store_dimensions = {"store_type": F.col("store_type")}
    rules = ["closed_with_sales", "missing_distance"]
    unpivoted = unpivot_dimensions(
        daily_groups.agg(*agg_exprs), day_dimensions, rules[0], F.col("broken")
    ).union(
        unpivot_dimensions(
            store_stats, store_dimensions, rules[1], F.isnull("competition_distance")
        )
    )
    # Keep rules with no violations in the output.
    rule_placeholders = create_small_dataframe(
        history.sparkSession,
        [{"study": "integrity", "group_value": rule, "row_count": 0} for rule in rules],
        "study string, group_value string, row_count bigint",
    )
    return (
        unpivoted.filter(F.isnotnull("group_value"))
        .unionByName(rule_placeholders, allowMissingColumns=True)
        .groupBy("study", "group_value")
        .agg(
            F.sum("row_count").alias("row_count"),
            weighted_mean(F.col("mean_sales"), F.col("amounts")).alias("mean_sales"),
        )
    )
