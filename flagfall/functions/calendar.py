"""Calendar features for local timestamps.

Trip timestamps have no time zone. Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp`` convert them
through the session time zone, which shifts them around daylight-saving transitions, so these helpers use
the date and time fields instead.
"""

import re
from dataclasses import dataclass
from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    date_add,
    datediff,
    dayofmonth,
    get,
    hour,
    left,
    length,
    lit,
    make_dt_interval,
    minute,
    raise_error,
    regexp_substr,
    second,
    trunc,
    weekofyear,
    when,
)

MONTH_PATTERN = r"[0-9]{4}-(?:0[1-9]|1[0-2])"
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKDAY, WEEKEND = "Weekday", "Weekend"


@dataclass(frozen=True)
class Month:
    """A calendar month."""

    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> "Month":
        if not re.fullmatch(MONTH_PATTERN, text):
            raise ValueError(f"Expected a month written yyyy-MM, got {text!r}")
        return cls(int(text[:4]), int(text[5:]))

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    def next(self) -> "Month":
        return Month(self.year + self.month // 12, self.month % 12 + 1)

    def contains(self, moment: Column) -> Column:
        """Return a range predicate for this month that Spark can push down to the scan; null for null input."""
        return (moment >= timestamp_ntz_literal(f"{self}-01")) & (
            moment < timestamp_ntz_literal(f"{self.next()}-01")
        )


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO string."""
    return lit(text).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds. Any other non-null value raises an error."""
    parsed = when(
        text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z"),
        text.try_cast("timestamp_ntz"),
    )
    parse_error = raise_error(concat(lit("Not a time: "), text))
    return when(text.isNotNull(), coalesce(parsed, parse_error))


def format_date(moment: Column) -> Column:
    """Format the date as ``yyyy-MM-dd``."""
    return moment.cast("date").cast("string")


def month_text(moment: Column) -> Column:
    """Format the month as ``yyyy-MM``."""
    date_str = format_date(moment)
    return left(date_str, length(date_str) - len("-dd"))


def month_in(text: Column) -> Column:
    """Extract the first ``yyyy-MM`` from a string such as a file name; null if there is no match."""
    return regexp_substr(text, lit(MONTH_PATTERN))


def iso_week(moment: Column) -> Column:
    """Return the ISO 8601 week of the year, 1 to 53."""
    return weekofyear(moment.cast("date"))


def week_start(moment: Column) -> Column:
    """Return the Monday of the week."""
    return trunc(moment.cast("date"), "week")


def week_range(moment: Column) -> Column:
    """Return the week's Monday and Sunday as a JSON string, for compatibility with both CSV and databases."""
    monday = week_start(moment)
    sunday = date_add(monday, 6)
    return concat(
        lit('["'), monday.cast("string"), lit('","'), sunday.cast("string"), lit('"]')
    )


def week_of_month(moment: Column) -> Column:
    """Return the week of the month: 0 on the 1st, 1 from the 2nd to the 8th, and so on up to 5."""
    return ceil((dayofmonth(moment.cast("date")) - 1) / 7).cast("int")


def weekday(moment: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(moment.cast("date"))


def day_name(weekday_number: Column) -> Column:
    """Return the full English name of a :func:`weekday`, regardless of locale."""
    return get(lit(list(DAY_NAMES)), weekday_number)


def is_weekend(moment: Column) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday; null for null input."""
    return weekday(moment) >= DAY_NAMES.index("Saturday")


def day_type(moment: Column) -> Column:
    """Return ``Weekend`` for Saturday and Sunday, otherwise ``Weekday`` (including for null input)."""
    return when(is_weekend(moment), WEEKEND).otherwise(WEEKDAY)


def second_of_day(moment: Column) -> Column:
    return hour(moment) * 3600 + minute(moment) * 60 + second(moment)


def in_daily_window(moment: Column, start: time, end: time) -> Column:
    """Check whether the time of day is between ``start`` (inclusive) and ``end`` (exclusive)."""
    start_second, end_second = (
        bound.hour * 3600 + bound.minute * 60 + bound.second for bound in (start, end)
    )
    return second_of_day(moment).between(start_second, end_second - 1)


def hour_start(moment: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return moment.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(moment)
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Return wall-clock minutes from ``start`` to ``end``, each truncated to seconds; negative if ``end`` is earlier."""
    days = datediff(end.cast("date"), start.cast("date")).cast("long")
    return (days * 86_400 + second_of_day(end) - second_of_day(start)) / 60
