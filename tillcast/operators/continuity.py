"""Detect missing days, weeks and months in a time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def aggregate_store_months(history: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate reports by store and `month_start`, with optional extra `aggregates`.

    `day_bits` is a bitmask of the reported days of the month, so a month of report dates,
    including duplicates, is shuffled as a single integer.
    """
    sale_date = F.col("sale_date")
    return history.groupBy(
        "store_id", F.trunc(sale_date, "month").alias("month_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.min(sale_date).alias("first_date"),
        F.max(sale_date).alias("last_date"),
        F.bit_or(F.expr("shiftleft(1, dayofmonth(sale_date) - 1)")).alias("day_bits"),
        *aggregates,
    )


def with_gaps(monthly_df: DataFrame) -> DataFrame:
    """Add the `gaps` closed by each month's reports to the output of `aggregate_store_months`.

    A gap is a run of missing days between two reported dates, given by its `start` and `length`.
    """
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(30)), lambda i: F.getbit("day_bits", i) == 1
    )
    reported_dates = F.transform(
        offsets, lambda offset: F.date_add("month_start", offset)
    )
    prev_last_date = F.lag("last_date").over(
        Window.partitionBy("store_id").orderBy("month_start")
    )

    def get_preceding_gap(report_date: Column, index: Column) -> Column:
        prev_date = F.coalesce(F.get("reported", index - 1), "month_before")
        start = F.date_add(prev_date, 1)
        return F.struct(
            start.alias("start"), F.datediff(report_date, start).alias("length")
        )

    gaps = F.filter(
        F.transform("reported", get_preceding_gap), lambda gap: gap["length"] > 0
    )
    dates_df = monthly_df.withColumns(
        {"reported": reported_dates, "month_before": prev_last_date}
    )
    return dates_df.select(*monthly_df.columns, gaps.alias("gaps"))


def with_empty_periods(
    trend_df: DataFrame, keys: Sequence[str], period_col: str, step: str
) -> DataFrame:
    """Fill in missing periods between the first and last period of each series in `keys`.

    `trend_df` has one row per series and period, with `row_count` and `mean_sales`; these are 0
    and null for added periods. `step` is the period length, such as '7 days' or '1 month'.
    """
    period = F.col(period_col)
    interval = F.expr(f"INTERVAL {step}")
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    period_range = F.sequence(
        period, F.coalesce(F.col("following") - interval, period), interval
    )
    is_reported = F.col("covered") == period
    return (
        trend_df.withColumn("following", next_period)
        .withColumn("covered", F.explode(period_range))
        .select(
            *keys,
            F.col("covered").alias(period_col),
            F.when(is_reported, F.col("row_count")).otherwise(0).alias("row_count"),
            F.when(is_reported, F.col("mean_sales")).alias("mean_sales"),
        )
    )
