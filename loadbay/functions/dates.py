"""Column expressions for years, timestamps and local dates.

Timestamps are ``timestamp_ntz`` values in UTC. Functions such as ``date_format`` would convert them
using the session time zone, so these expressions avoid those functions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from loadbay.functions.casts import parse
from loadbay.functions.text import matches

# Time zone used to date-stamp extracts and archives.
LOCAL_ZONE = "America/Santiago"


def year_prefix(date_text: Column | str) -> Column:
    """Return the text before the first dash, or the whole string if there is none. The date is not parsed."""
    return F.substring_index(date_text, "-", 1)


def calendar_year(date_text: Column | str) -> Column:
    """Return `year_prefix` if it is four ASCII digits, otherwise null."""
    prefix = year_prefix(date_text)
    return F.when(matches(prefix, r"\d{4}"), prefix)


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a timestamp in the exact format ``yyyy-MM-ddTHH:mm:ssZ``, returning null if it is invalid."""
    return parse(text, TimestampNTZType())


def parse_us_date(text: Column | str) -> Column:
    """Parse a date in the exact format ``MM/dd/yyyy``, returning null if it is invalid."""
    iso_date = F.concat_ws(
        "-", F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2)
    )
    return F.when(matches(text, r"\d\d/\d\d/(?!0000)\d{4}"), iso_date.try_cast("date"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, rounded towards negative infinity."""
    return F.floor((end - start).cast("decimal(20,6)")).cast("long")


def format_iso_date(timestamp: Column) -> Column:
    """Format the date part of `timestamp` as ``yyyy-MM-dd``."""
    return timestamp.cast("date").cast("string")


def date_stamp(timestamp: Column | str, time_zone: str = LOCAL_ZONE) -> Column:
    """Format a UTC timestamp as ``yyyyMMdd`` in `time_zone`, accounting for daylight saving time."""
    return F.replace(
        format_iso_date(F.convert_timezone(F.lit("UTC"), F.lit(time_zone), timestamp)),
        F.lit("-"),
    )
