"""Time arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    From 23:00 to 01:00 the next day is 0, minus 36 hours is -1. NULL when
    either side is NULL. Calendar-day functions such as ``datediff`` count
    midnights instead and would give 1 for the first example.
    """
    diff = F.unix_micros(end) - F.unix_micros(start)
    # Casting the quotient to long truncates toward zero; micro-second
    # differences stay far below 2**53, so the double quotient is exact enough
    # to never cross a whole day by rounding.
    return (diff / F.lit(float(_MICROS_PER_DAY))).cast("long")


def elapsed_hours(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(_MICROS_PER_HOUR))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp; the jobs run with the session zone at UTC."""
    return F.to_date(ts)


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")
