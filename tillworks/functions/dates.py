"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    floor,
    inline,
    lit,
    make_date,
    month,
    pmod,
    struct,
    substring_index,
    trunc,
    year,
)

from tillworks.model import DAY, TIME

GRAINS = ("daily", "weekly", "monthly")
SECONDS_PER_DAY = 86_400


def date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast(DAY)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timezone-naive literal; `lit` would interpret the value in the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast(TIME)


def format_timestamp(timestamp: Column) -> Column:
    """Format `timestamp` as `yyyy-MM-dd HH:mm:ss`."""
    return substring_index(timestamp.cast("string"), ".", 1)


def hour_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour."""
    return concat(
        substring_index(timestamp.cast("string"), ":", 1), lit(":00:00")
    ).cast(TIME)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`."""
    return (end - start).cast("decimal(20,6)")


def month_index(timestamp: Column | str) -> Column:
    """Encode calendar months as consecutive integers, which are cheap to group by and subtract."""
    return year(timestamp) * 12 + month(timestamp) - 1


def year_from_month_index(index: Column) -> Column:
    return floor(index / 12)


def month_of_year(index: Column) -> Column:
    return pmod(index, 12) + 1


def month_label(index: Column) -> Column:
    """Format a `month_index` as `yyyy-MM`."""
    first_day = make_date(
        year_from_month_index(index).cast("int"), month_of_year(index), lit(1)
    )
    return substring_index(first_day.cast("string"), "-", 2)


def period_start(grain: str, day: Column) -> Column:
    """Truncate `day` to the start of its day, week (Monday) or month, depending on `grain`."""
    return {"daily": day, "weekly": trunc(day, "week"), "monthly": trunc(day, "month")}[
        grain
    ]


def explode_periods(day: Column, grains: tuple[str, ...]) -> Column:
    """Explode `day` into one (`grain`, `period_start`) row for each of `grains`."""
    periods = (
        struct(
            lit(grain).alias("grain"), period_start(grain, day).alias("period_start")
        )
        for grain in grains
    )
    return inline(array(*periods))
