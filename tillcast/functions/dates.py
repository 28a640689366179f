"""Calendar features, week and window boundaries, Fourier terms and Easter offsets.

Dates and timestamps are timezone-naive, so results do not depend on the session time zone or locale.
"""

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.numbers import snap_to_zero

DAYS_PER_YEAR = 365.25

# Easter Sundays used by the model; dates in other years get UNKNOWN_EASTER_DISTANCE.
LISTED_EASTERS = (
    date(2013, 3, 31),
    date(2014, 4, 20),
    date(2015, 4, 5),
    date(2016, 3, 27),
)
UNKNOWN_EASTER_DISTANCE = 999
EASTER_EFFECT_DAYS = 7


def date_literal(day: date | None) -> Column:
    """Return a date literal. None (e.g. from an empty table) becomes null and matches no rows."""
    return F.lit(day and day.isoformat()).cast("date")


def calendar_parts(day: Column) -> dict[str, Column]:
    """Extract year, month, day, weekday (Monday = 0) and a weekend flag (0 for null dates)."""
    weekday = F.weekday(day)
    day_of_month = F.dayofmonth(day)
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": day_of_month,
        "day_of_month": day_of_month,
        "day_of_week": weekday,
        "is_weekend": F.when(weekday >= 5, 1).otherwise(0),
    }


def weekday_name(day: Column) -> Column:
    """Return the English weekday name, such as 'Monday'."""
    return F.date_format(day, "EEEE")


def week_end(day: Column) -> Column:
    """Return the Sunday on or after `day`."""
    return F.date_add(day, 6 - F.weekday(day))


def month_label(day: Column) -> Column:
    """Format `day` as YYYY-MM."""
    date_str = day.cast("string")
    return F.left(date_str, F.length(date_str) - len("-DD"))


def window_start(day: Column, origin: date | None, window_days: int) -> Column:
    """Return the start date of the tumbling window containing `day`, aligned to `origin`."""
    return F.date_sub(
        day, F.pmod(F.datediff(day, date_literal(origin)), F.lit(window_days))
    )


def fourier_names(order: int) -> tuple[str, ...]:
    """Return the column names of `fourier_terms`, in order."""
    return tuple(
        f"fourier_{func}_{i}" for i in range(1, order + 1) for func in ("sin", "cos")
    )


def elapsed_days(ts: Column) -> Column:
    """Convert a timezone-naive timestamp to fractional days since the Unix epoch."""
    seconds = 3600 * F.hour(ts) + 60 * F.minute(ts) + F.extract(F.lit("SECOND"), ts)
    return F.unix_date(ts.cast("date")) + seconds.cast("double") / 86_400


def fourier_terms(epoch_days: Column, period: float, order: int) -> dict[str, Column]:
    """Return sine and cosine terms for the first `order` harmonics of `period` at `epoch_days`."""
    angles = [epoch_days * (2 * math.pi * i) / period for i in range(1, order + 1)]
    terms = [snap_to_zero(func(angle)) for angle in angles for func in (F.sin, F.cos)]
    return dict(zip(fourier_names(order), terms))


def easter_sunday(year: Column) -> Column:
    """Compute Western Easter Sunday using Lichtenberg's (1997) closed form of Gauss's algorithm."""
    century = F.floor(year / 100)
    skipped_leap_days = F.floor((3 * century + 3) / 4)
    lunar_shift = 15 + skipped_leap_days - F.floor((8 * century + 13) / 25)
    lunar_year = year % 19
    moon_age = (19 * lunar_year + lunar_shift) % 30
    days_after_equinox = moon_age - F.floor((moon_age + F.floor(lunar_year / 11)) / 29)
    full_moon = F.date_add(
        F.make_date(year, F.lit(3), F.lit(21)), days_after_equinox.cast("int")
    )
    return F.next_day(full_moon, "Sun")


def days_to_easter(day: Column, any_year: bool = False) -> Column:
    """Return the days since Easter Sunday of the same year, negative before Easter.

    Unless `any_year` is set, null dates and unlisted years return `UNKNOWN_EASTER_DISTANCE`.
    """
    year = F.year(day)
    if any_year:
        return F.datediff(day, easter_sunday(year))
    easter_date = F.get(
        F.array(*map(date_literal, LISTED_EASTERS)), year - LISTED_EASTERS[0].year
    )
    return F.coalesce(F.datediff(day, easter_date), F.lit(UNKNOWN_EASTER_DISTANCE))


def easter_effect(days_from_easter: Column) -> Column:
    """Return 1 within a week of Easter, otherwise 0."""
    return F.when(F.abs(days_from_easter) <= EASTER_EFFECT_DAYS, 1).otherwise(0)
