"""Retail business rules: trading days, holidays, competition and forecast bands."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# State holiday mappings: report code to model encoding, and planner form label to report code.
NO_HOLIDAY = "0"
HOLIDAY_VALUES = {"a": 1, "b": 2, "c": 3}
HOLIDAY_LABELS = {"Public Holiday": "a", "Easter": "b", "Christmas": "c"}

# Imputed distance to the nearest competitor, in metres.
DEFAULT_COMPETITION_DISTANCE = 100000.0

# Percentage errors penalise over-forecasts more heavily, so planner forecasts are scaled down.
CORRECTION_FACTOR = 0.985

# Multipliers for the lower and upper bounds of the forecast band.
BAND_LOW, BAND_HIGH = 0.9, 1.1


def is_closed() -> Column:
    """Check whether the store is reported closed. A null status counts as open."""
    return F.col("is_open").eqNullSafe(0)


def is_trading() -> Column:
    """Return the lenient training filter: positive sales on a day not reported closed."""
    return (F.col("sales_amount") > 0) & ~is_closed()


def is_confirmed_trading() -> Column:
    """Return the strict training filter: positive sales on a day reported open."""
    return (F.col("sales_amount") > 0) & (F.col("is_open") == 1)


def is_closed_with_sales() -> Column:
    """Flag invalid reports in which a closed store has positive sales."""
    return (F.col("sales_amount") > 0) & is_closed()


def holiday_value(code: Column) -> Column:
    """Encode a state holiday code as an integer feature; 0 for null or unknown codes."""
    return _map_values(code, HOLIDAY_VALUES, 0)


def holiday_code(label: Column) -> Column:
    """Map a planner form label to its state holiday code, defaulting to `NO_HOLIDAY`."""
    return _map_values(label, HOLIDAY_LABELS, NO_HOLIDAY)


def competition_distance(distance: Column) -> Column:
    """Impute a null or NaN distance to the nearest competitor with a large default."""
    return F.coalesce(
        F.nanvl(distance, F.lit(DEFAULT_COMPETITION_DISTANCE)),
        F.lit(DEFAULT_COMPETITION_DISTANCE),
    )


def competition_months(day: Column, since_year: Column, since_month: Column) -> Column:
    """Return the months the competitor has been open as of `day`; 0 if unknown or not yet open."""
    months = 12 * (F.year(day) - since_year.cast("bigint")) + F.month(day) - since_month
    return F.greatest(months, F.lit(0))


def to_target(sales: Column) -> Column:
    """Transform sales to the model target, ln(1 + sales), so that errors are relative."""
    return F.log1p(sales)


def from_target(output: Column) -> Column:
    """Transform model output back to the sales scale."""
    return F.expm1(output)


def non_negative(forecast: Column) -> Column:
    """Replace negative, null and NaN forecasts with 0."""
    return F.greatest(F.nanvl(forecast, F.lit(0.0)), F.lit(0.0))


def forecast_band(forecast: Column) -> list[Column]:
    """Return `band_low` and `band_high`, 10% below and above the forecast."""
    return [
        (forecast * BAND_LOW).alias("band_low"),
        (forecast * BAND_HIGH).alias("band_high"),
    ]


def _map_values(
    column: Column, mapping: Mapping[str, int | str], default: int | str
) -> Column:
    result = F.lit(default)
    for key, value in mapping.items():
        result = F.when(column == key, value).otherwise(result)
    return result
