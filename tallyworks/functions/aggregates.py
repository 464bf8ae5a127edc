"""Aggregate expressions for use in ``agg``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.dates import elapsed_seconds


def share(condition: Column) -> Column:
    """Return the fraction of rows that satisfy the condition, ignoring rows where it is null."""
    return F.try_divide(F.count_if(condition), F.count(condition))


def holds_for_all(condition: Column) -> Column:
    """Return whether all rows satisfy the condition, ignoring rows where it is null."""
    return F.count_if(~condition) == 0


def total_duration(start: Column, end: Column) -> Column:
    """Sum interval durations in whole seconds, skipping open intervals. Return null if all are open."""
    return F.sum(elapsed_seconds(start, end))


def time_span_seconds(timestamp: Column) -> Column:
    """Return the whole seconds between the earliest and latest timestamps."""
    return elapsed_seconds(F.min(timestamp), F.max(timestamp))
