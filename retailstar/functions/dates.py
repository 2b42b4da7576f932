"""Date expressions: parsing extract texts and calendar attributes.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date texts the extract is allowed to carry, after trimming blanks:
# ISO day, ISO day with a zero time, and day-month-year.
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DAY_ZERO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00\z"
DAY_MONTH_YEAR = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"


def parse_date_text(text: Column | str) -> Column:
    """Parse an extract date text to a date, or NULL when it is not a real day.

    Accepted after trimming leading and trailing blanks: `YYYY-MM-DD`,
    `YYYY-MM-DD 00:00:00` and `DD-MM-YYYY`. Null, blank and every other text give
    NULL, as does a day that does not exist (`2013-02-30`).
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    iso = F.substring(t, 1, 10)
    dmy = F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 4, 2), F.lit("-"),
                   F.substring(t, 1, 2))
    normal = (F.when(t.rlike(ISO_DAY) | t.rlike(ISO_DAY_ZERO_TIME), iso)
              .when(t.rlike(DAY_MONTH_YEAR), dmy))
    return F.try_to_date(normal, "yyyy-MM-dd")


def date_key(d: Column) -> Column:
    """The day as the number yyyymmdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def day_of_week(d: Column) -> Column:
    """0 for Sunday up to 6 for Saturday."""
    return F.dayofweek(d) - 1


def padded_name(d: Column, pattern: str) -> Column:
    """Lower-case English month or day name, right-padded with blanks to 9 characters."""
    return F.rpad(F.lower(F.date_format(d, pattern)), 9, " ")


def calendar_columns(d: Column) -> dict[str, Column]:
    """Every calendar attribute of the date dimension, keyed by column name."""
    dow = day_of_week(d)
    return {
        "date_key": date_key(d),
        "full_date": d,
        "year": F.year(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "month_name": padded_name(d, "MMMM"),
        "day_name": padded_name(d, "EEEE"),
        "day_of_week": dow,
        "is_weekend": dow.isin(0, 6),
    }


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def year_start(d: Column) -> Column:
    return F.trunc(d, "year")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from the month of `earlier` to the month of `later`."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
