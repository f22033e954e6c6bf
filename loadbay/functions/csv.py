"""RFC 4180 CSV parsing as column expressions.

Spark's CSV reader tolerates malformed quoting, rewrites line endings inside quotes and does not report
where or why a record failed. Use these expressions for loads that need exact parsing or error details.
Possessive quantifiers keep matching linear in time and avoid stack growth on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.text import drop_byte_order_mark

_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n|\z))++'
_FIELD_PATTERN = r'\G((?:"[^"]*")++|[^",]*),'


def split_records(text: Column | str) -> Column:
    """Split a file's contents into records, dropping line endings and skipping empty lines."""
    return F.regexp_extract_all(drop_byte_order_mark(text), F.lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, quotes included, stopping at the first field with malformed quoting."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. An empty unquoted field becomes null."""
    inner = F.substring(field.cast("binary"), 2, F.octet_length(field) - 2).cast(
        "string"
    )
    unquoted = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unquoted).when(field != "", field)
