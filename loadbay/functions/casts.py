"""Strict casts from strings.

Spark's casts are too permissive for file parsing: ``3d`` and ``0x1p3`` become numbers, ``y``
becomes true and ``2020`` a date. Each conversion here validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

from loadbay.functions.text import matches

NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
DATE = r"(?!0000)\d{4}-\d\d-\d\d"
UTC_TIMESTAMP_PATTERN = DATE + r"T\d\d:\d\d:\d\dZ"


def pattern_for_type(data_type: DataType, is_export: bool = False) -> str:
    """Return the regex for valid string representations of `data_type` in a file.

    With `is_export`, also accept infinities, NaN and fractional seconds, which are invalid in uploads.
    """
    match data_type:
        case DoubleType() if is_export:
            return f"{NUMBER_PATTERN}|-?Infinity|NaN"
        case TimestampType() | TimestampNTZType() if is_export:
            return UTC_TIMESTAMP_PATTERN.removesuffix("Z") + r"(?:\.\d{1,6})?Z"
        case LongType() | IntegerType():
            return r"[+-]?\d++"
        case DoubleType():
            return NUMBER_PATTERN
        case DecimalType(scale=scale):
            return rf"[+-]?(?=\.?\d)\d*+(?:\.\d{{0,{scale}}}+0*+)?"
        case BooleanType():
            return "(?i)true|false"
        case DateType():
            return DATE
        case TimestampType() | TimestampNTZType():
            return UTC_TIMESTAMP_PATTERN
    raise ValueError(f"no text form is defined for {data_type.simpleString()}")


def parse(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null if it is malformed, out of range or would lose digits."""
    return F.when(
        matches(text, pattern_for_type(data_type)),
        text.try_cast(data_type.simpleString()),
    )


def has_digit(text: Column) -> Column:
    """Check whether `text` contains an ASCII digit. Non-numeric strings such as ``9pts`` also match."""
    return text.rlike("[0-9]")


def is_number(text: Column) -> Column:
    """Check whether `text` is a decimal number, allowing an exponent and surrounding whitespace."""
    return matches(text, rf"\s*+{NUMBER_PATTERN}\s*+")


def to_float64(text: Column, strict: bool = False) -> Column:
    """Parse `text` as a double, returning null if it is not numeric.

    With `strict`, only placeholders without a digit (``NA``, ``''``) become null, and malformed values
    such as ``9pts`` fail the job.
    """
    number = F.when(is_number(text), text.try_cast("double"))
    if strict:
        return number.when(
            has_digit(text),
            F.raise_error(F.format_string("'%s' is not a number", text)),
        )
    return number


def to_count(text: Column, max_digits: int = 9) -> Column:
    """Parse `text` as an integer if it consists of one to `max_digits` ASCII digits; otherwise return null."""
    return F.when(matches(text, rf"\d{{1,{max_digits}}}"), text.try_cast("int"))


def equals_whole_number(text: Column | str, number: int) -> Column:
    """Check whether `text` equals the non-negative `number`, allowing a plus sign, leading zeros and whitespace."""
    return matches(text, rf"\s*+\+?0*{number:d}\s*+")
