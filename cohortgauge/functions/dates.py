"""Strict date parsing and calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    make_date,
    months_between,
    unix_seconds,
    weekday,
    when,
)

DAYS_PER_YEAR = 365
_SECONDS_PER_DAY = 86_400


def iso_date(name: str) -> Column:
    """Parse the first ten characters of a string column as ``yyyy-MM-dd``; null if invalid."""
    # A cast is several times faster than a pattern or a regular expression, but it also accepts
    # signs, padding, short fields and the year 0. The guard rules those out.
    return expr(f"""CASE WHEN `{name}` >= '0001'
                  AND substr(`{name}`, 5, 1) = '-'
                  AND substr(`{name}`, 8, 1) = '-'
                  AND ascii(substr(`{name}`, 10, 1)) BETWEEN ascii('0') AND ascii('9')
                 THEN try_cast(substr(`{name}`, 1, 10) AS DATE) END""")


def parse_compact_date(name: str) -> Column:
    """Parse a string column of exactly eight digits as ``yyyyMMdd``; null if invalid."""
    return expr(
        f"""CASE WHEN octet_length(`{name}`) = 8 AND `{name}` RLIKE '^(?!0000)[0-9]{{8}}'
                 THEN try_cast(concat_ws('-', substr(`{name}`, 1, 4), substr(`{name}`, 5, 2),
                                         substr(`{name}`, 7, 2)) AS DATE) END"""
    )


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of a month; null unless the year is 1-9999 and the month 1-12."""
    return when(
        year.between(1, 9999) & month.between(1, 12), make_date(year, month, lit(1))
    )


def midyear(year: Column) -> Column:
    """Return 30 June of ``year``, the reference date for population estimates."""
    return make_date(year, lit(6), lit(30))


def file_year_end(year: Column) -> Column:
    """Return the last day (31 March) of the April-to-March year starting in ``year``."""
    return make_date(year + 1, lit(3), lit(31))


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def days_to_whole_years(days: Column) -> Column:
    """Convert days to completed 365-day years. Ignoring leap days can slightly overstate age."""
    return floor(days / DAYS_PER_YEAR).cast("int")


def calendar_age(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age in completed years on ``as_of_date``, as stated on a death certificate."""
    return floor(months_between(as_of_date, birth_date) / 12).cast("int")
