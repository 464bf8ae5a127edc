"""Date arithmetic on ``timestamp_ntz`` values. Results are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.text import full_match

# yyyy-MM-dd HH:mm:ss. Spark's cast also accepts shorter formats, a "T" separator and year 0.
DATE_TIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Month length that SQL databases use to compare and average calendar intervals.
DAYS_PER_MONTH = 30

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_date_time(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string, returning null for other formats and invalid dates."""
    return F.when(full_match(text, DATE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the whole seconds from start to end. Summing seconds avoids interval overflow."""
    return (end - start).cast("bigint")


def elapsed_seconds_ceil(start: Column, end: Column) -> Column:
    """Return the seconds from start to end, rounded up for exact threshold comparisons."""
    whole_seconds = elapsed_seconds(start, end)
    return whole_seconds + (end - start > whole_seconds.cast("interval second")).cast(
        "int"
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")


def calendar_age(birthday: Column, as_of: date) -> tuple[Column, Column]:
    """Return the age on ``as_of`` as whole months and remaining days, ignoring the time of day.

    Partial months use the length of the birth month, so the remaining days are always between 0 and 30.
    """
    birth_date = birthday.cast("date")
    month_borrow = (F.day(birth_date) > as_of.day).cast("int")
    months = (
        12 * (as_of.year - F.year(birth_date))
        + as_of.month
        - F.month(birth_date)
        - month_borrow
    )
    days = as_of.day - F.day(birth_date) + month_borrow * F.day(F.last_day(birth_date))
    return months, days


def age_in_days(birthday: Column, as_of: date) -> Column:
    """Return the calendar age in days, using 30-day months, so it can be averaged."""
    months, days = calendar_age(birthday, as_of)
    return DAYS_PER_MONTH * months + days
