"""Numeric parsing and arithmetic expressions."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.text import full_match

# Valid formats for each numeric type. Spark's casts also accept padding, "Infinity" and "1f".
BIGINT_PATTERN = r"-?[0-9]{1,18}"
INTEGRAL_DECIMAL_PATTERN = r"-?[0-9]{1,38}([.]0+)?"
DOUBLE_PATTERN = r"-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]{1,2})?"


def parse_double(text: Column) -> Column:
    """Parse a string as a double, returning null if it does not match ``DOUBLE_PATTERN``."""
    return F.when(full_match(text, DOUBLE_PATTERN), text.try_cast("double"))


def parse_whole_decimal(text: Column) -> Column:
    """Parse an integer of up to 38 digits, returning null if invalid. ``7.0`` becomes 7; ``7.5`` becomes null."""
    integer_part = F.substring_index(text, ".", 1)
    return F.when(
        full_match(text, INTEGRAL_DECIMAL_PATTERN),
        integer_part.try_cast("decimal(38,0)"),
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, discarding the remainder; ``/`` would cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def negate_between(value: Column, low: float, high: float) -> Column:
    """Negate values strictly between the bounds."""
    return F.when((value > low) & (value < high), -value).otherwise(value)


def sum_amounts(amounts: Column) -> Column:
    """Return the exact sum of an array of amounts with two decimal places, or 0 for an empty array."""
    money_type = "decimal(28,2)"
    return F.aggregate(
        amounts,
        F.lit(0).cast(money_type),
        lambda acc, amount: (acc + amount).cast(money_type),
    )


def bin_label(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the bin ``(edges[i], edges[i + 1]]`` containing the value, or null if out of range."""
    if not labels or len(edges) != len(labels) + 1:
        raise ValueError("bins need at least one label, and one more edge than labels")
    if any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"bin edges must rise: {list(edges)}")
    label_expr = F.when(value <= edges[0], None)
    for high, label in zip(edges[1:], labels):
        label_expr = label_expr.when(value <= high, label)
    return label_expr
