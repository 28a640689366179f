"""The benchmark forecast: historical mean sales by store and promotion state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import weighted_mean
from tillcast.functions.retail import is_closed, is_trading
from tillcast.operators.joins import join_lookup
from tillcast.operators.selection import RECENT_DAYS, get_date_range, split_by_date
from tillcast.sizing import with_known_size
from tillcast.workspace import materialize

_GROUP_KEYS = ("store_id", "promo_state")


def split_recent_history(
    history_df: DataFrame, days: int = RECENT_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split trading rows into those before and within the last `days` days of the full history."""
    return split_by_date(
        history_df.filter(is_trading()), get_date_range(history_df).before_last(days)
    )


def with_benchmark(recent_df: DataFrame, earlier_df: DataFrame) -> DataFrame:
    """Add a `forecast` to `recent_df` from the means of `earlier_df`, dropping unmatched rows."""
    keyed_df = _with_promo_state(recent_df)
    means_df = with_known_size(_store_promo_means(earlier_df).drop("days"))
    return join_lookup(
        keyed_df, means_df, _GROUP_KEYS, spread_by="row_id", how="inner"
    ).drop("promo_state")


def forecast_with_benchmark(future_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add `predicted` sales and the prediction's `basis` to every future store-day.

    In order of precedence, `basis` is 'closed' (zero sales), 'store_promo' (the store's mean for
    that promotion state) or 'chain' (the chain-wide mean).
    """
    means_df = materialize(_store_promo_means(history_df.filter(is_trading())))
    chain_mean = means_df.agg(weighted_mean(F.col("forecast"), F.col("days"))).scalar()
    basis = F.when(is_closed(), "closed").when(F.isnotnull("forecast"), "store_promo")
    predicted = F.when(is_closed(), 0.0).otherwise(
        F.coalesce("forecast", chain_mean, F.lit(0.0))
    )
    return join_lookup(
        _with_promo_state(future_df), means_df, _GROUP_KEYS, spread_by="scoring_id"
    ).select(
        *future_df.columns,
        predicted.alias("predicted"),
        basis.otherwise("chain").alias("basis")
    )


def _store_promo_means(trading_df: DataFrame) -> DataFrame:
    return (
        _with_promo_state(trading_df)
        .groupBy(*_GROUP_KEYS)
        .agg(F.avg("sales_amount").alias("forecast"), F.count("*").alias("days"))
    )


def _with_promo_state(df: DataFrame) -> DataFrame:
    return df.withColumn("promo_state", F.coalesce("promo", F.lit(0)))
