"""Holiday calendar joins and analysis for international sales.

Countries are matched exactly, and strings that are not valid YYYY-MM-DD dates are parsed as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numbers import weighted_mean
from tillcast.functions.text import strict_date
from tillcast.operators.joins import join_lookup
from tillcast.sources.inputs import COUNTRY_HOLIDAYS, COUNTRY_SALES
from tillcast.workspace import materialize

_COUNTRY_DAY_KEYS = ["sale_date", "country"]


def country_sales_with_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sales to the holiday calendar on date and country, using null-safe equality.

    Each sale appears once per matching calendar entry, or once with `matched` set to false.
    """
    sales = _with_sale_date(COUNTRY_SALES.read(spark, data_dir))
    calendar = _with_sale_date(COUNTRY_HOLIDAYS.read(spark, data_dir)).withColumn(
        "matched", F.lit(True)
    )
    joined = join_lookup(
        sales, calendar, _COUNTRY_DAY_KEYS, spread_by="entry_id", null_safe=True
    )
    return joined.fillna(False, "matched")


def diagnose_holiday_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts for `country_sales_with_holidays`: total, per holiday and without nulls.

    Both sides are counted per join key and the counts multiplied, so the check stays cheap even
    when fan-out would make the full join expensive.
    """
    is_complete = ~F.greatest(
        *map(F.isnull, ("country", "shop", "product", "units_sold"))
    )
    raw_date_counts = (
        COUNTRY_SALES.read(spark, data_dir)
        .groupBy("date_text", "country")
        .agg(F.count("*").alias("sales"), F.count_if(is_complete).alias("filled"))
    )
    sales_counts = materialize(_with_sale_date(raw_date_counts))
    calendar = _with_sale_date(COUNTRY_HOLIDAYS.read(spark, data_dir))
    calendar_counts = calendar.groupBy(*_COUNTRY_DAY_KEYS, "holiday").agg(
        F.count("*").alias("entries")
    )

    fan_out = F.coalesce("entries", F.lit(1))
    complete_count = F.when(
        F.isnotnull("sale_date") & F.isnotnull("holiday"), F.col("filled") * fan_out
    )
    holiday_counts = (
        join_lookup(
            sales_counts,
            calendar_counts,
            _COUNTRY_DAY_KEYS,
            spread_by="sales",
            null_safe=True,
        )
        .groupBy("holiday")
        .agg(
            F.sum(F.col("sales") * fan_out).alias("joined"),
            F.sum(complete_count).alias("complete"),
        )
    )
    totals = holiday_counts.agg(
        F.sum("joined").alias("joined_rows"),
        F.sum(F.when(F.isnull("holiday"), F.col("joined"))).alias("null_holiday_rows"),
        F.sum("complete").alias("complete_rows"),
    ).select(
        sales_counts.agg(F.sum("sales")).scalar().alias("sales_rows"),
        calendar.agg(F.count("*")).scalar().alias("holiday_rows"),
        "*",
    )
    unpivoted_totals = totals.fillna(0).unpivot(
        [], totals.columns, "subject", "row_count"
    )
    non_null_holidays = holiday_counts.filter(F.isnotnull("holiday"))
    return unpivoted_totals.select(F.lit("size").alias("check_name"), "*").union(
        non_null_holidays.select(F.lit("holiday"), "holiday", "joined")
    )


def country_holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean units sold on each holiday with the country's days that have no calendar entry.

    Rows with a null date or country are dropped, and sales are deduplicated.
    """
    sales = (
        COUNTRY_SALES.read(spark, data_dir).drop("shop", "product").dropna().distinct()
    )
    raw_date_stats = sales.groupBy("date_text", "country").agg(
        F.count("*").alias("entries"), F.avg("units_sold").alias("mean_units")
    )
    daily_stats = materialize(_with_sale_date(raw_date_stats).dropna())
    calendar = _with_sale_date(COUNTRY_HOLIDAYS.read(spark, data_dir))

    mean_units = weighted_mean(F.col("mean_units"), F.col("entries"))
    holiday_stats = (
        daily_stats.join(calendar.dropna().distinct(), _COUNTRY_DAY_KEYS)
        .groupBy("country", "holiday")
        .agg(F.sum("entries").alias("entry_count"), mean_units.alias("holiday_mean"))
    )
    baseline = (
        daily_stats.join(calendar, _COUNTRY_DAY_KEYS, "left_anti")
        .groupBy("country")
        .agg(mean_units.alias("ordinary_mean"))
    )
    joined = holiday_stats.join(baseline, "country", "left")
    return joined.withColumn("ratio", F.try_divide("holiday_mean", "ordinary_mean"))


def _with_sale_date(rows: DataFrame) -> DataFrame:
    """Replace the `date_text` column with a parsed `sale_date` column."""
    parsed = rows.withColumn("date_text", strict_date(F.col("date_text")))
    return parsed.withColumnRenamed("date_text", "sale_date")
