"""Column expressions for splitting and cleaning plain text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether `text` fully matches `pattern`. Unlike ``$``, this does not allow a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def count_occurrences(text: Column | str, character: str) -> Column:
    """Count the occurrences of an ASCII character in `text`."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def has_quoted_comma(line: Column | str) -> Column:
    """Check whether any comma in `line` is preceded by an odd number of double quotes."""
    return F.regexp_like(line, F.lit(r'\A(?:[^"]*+"[^",]*+")*+[^"]*+"[^",]*+,'))


def split_literal(text: Column | str, delimiter: str = ",", limit: int = -1) -> Column:
    """Split on a literal delimiter, keeping empty strings. With `limit`, the last element holds the remainder."""
    return F.split(text, re.escape(delimiter), limit)


def array_to_columns(values: Column | str, column_names: Sequence[str]) -> list[Column]:
    """Map array elements to named columns by position. Extra elements are dropped and missing ones are null."""
    return [
        F.get(values, position).alias(name)
        for position, name in enumerate(column_names)
    ]


def json_document(values: Column | str, field_names: Sequence[str]) -> Column:
    """Serialise `values` as compact JSON keyed by `field_names`, in order. Null or missing values are omitted."""
    return F.to_json(
        F.struct(*array_to_columns(values, field_names)), {"ignoreNullFields": "true"}
    )


def strip_quotes(text: Column | str) -> Column:
    """Remove all double quotes."""
    return F.replace(text, F.lit('"'))


def strip_quotes_and_crlf(text: Column | str) -> Column:
    """Remove all double quotes, then all CRLF pairs in one pass. A standalone CR or LF is preserved."""
    return F.replace(strip_quotes(text), F.lit("\r\n"))


def drop_trailing_cr(line: Column | str) -> Column:
    """Drop the single trailing CR left by a CRLF line ending."""
    return F.when(
        F.endswith(line, F.lit("\r")), F.left(line, F.length(line) - 1)
    ).otherwise(_to_column(line))


def drop_byte_order_mark(text: Column | str) -> Column:
    """Drop one leading byte order mark."""
    has_bom = F.startswith(text, F.lit(BYTE_ORDER_MARK))
    return F.when(has_bom, F.substr(text, F.lit(2))).otherwise(_to_column(text))


def word_count(text: Column | str) -> Column:
    """Count the words in `text`, treating only the space character as a separator."""
    return F.array_size(F.array_remove(F.split(text, " "), ""))


def detect_charset(content: Column | str) -> Column:
    """Return UTF-8 if `content` is valid UTF-8, otherwise ISO-8859-1, which accepts any byte sequence."""
    return F.when(
        F.is_valid_utf8(_to_column(content).cast("string")), "UTF-8"
    ).otherwise("ISO-8859-1")


def decode(content: Column | str) -> Column:
    """Decode `content` losslessly using the charset that `detect_charset` reports."""
    return F.coalesce(
        F.try_validate_utf8(_to_column(content).cast("string")),
        F.decode(content, "ISO-8859-1"),
    )


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
