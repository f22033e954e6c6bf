"""Parse delimited lines into records and JSON documents. All but `skip_header_lines` also support streaming.

Splitting is not quote-aware: quotes do not escape a delimiter. Use `loadbay.sources.csv` for full CSV parsing.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.functions.text import (
    array_to_columns,
    json_document,
    split_literal,
    strip_quotes_and_crlf,
)
from loadbay.operators.columns import with_column_no_pushdown
from loadbay.operators.joins import broadcast_if_small


def _other_columns(lines: DataFrame, column: str) -> list[str]:
    return [name for name in lines.columns if name != column]


def to_records(
    lines: DataFrame,
    field_names: Sequence[str],
    column: str = "value",
    delimiter: str = ",",
    strip_quotes: bool = True,
) -> DataFrame:
    """Replace the line in `column` with its fields, mapped to `field_names` by position.

    Extra fields are dropped, missing ones are null and empty ones stay ``''``. Values are not trimmed or
    cast. `strip_quotes` first removes all double quotes and CRLF pairs.
    """
    text = strip_quotes_and_crlf(column) if strip_quotes else column
    split_lines = with_column_no_pushdown(
        lines, column, split_literal(text, delimiter, limit=len(field_names) + 1)
    )
    return split_lines.select(
        *_other_columns(lines, column), *array_to_columns(column, field_names)
    )


def to_json_lines(
    lines: DataFrame,
    field_names: Sequence[str],
    column: str = "value",
    delimiter: str = ",",
) -> DataFrame:
    """Replace the line in `column` with `json_text`, a JSON object of its string fields keyed by `field_names`.

    Quotes are kept as data, extra fields are dropped and the keys of missing fields are omitted.
    """
    split_lines = lines.withColumn(
        column, split_literal(column, delimiter, limit=len(field_names) + 1)
    )
    return split_lines.select(
        *_other_columns(lines, column),
        json_document(column, field_names).alias("json_text"),
    )


def map_lines(
    lines: DataFrame,
    parse: Callable[[str], object],
    schema: StructType | str,
    column: str = "value",
) -> DataFrame:
    """Replace the line in `column` with the fields returned by the caller's `parse` function.

    `parse` returns a tuple in `schema` order, or a dict in which missing keys become null. It runs on the
    executors as an Arrow-optimised UDF. Any exception it raises fails the job.
    """
    parse_udf = F.udf(parse, schema, useArrow=True)
    return lines.withColumn(column, parse_udf(column)).select(
        *_other_columns(lines, column), f"{column}.*"
    )


def skip_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the line with the smallest `line_no` of each `file_name`.

    The join key includes both file and line number, so a huge file is not shuffled to a single task.
    """
    headers = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    return lines.join(broadcast_if_small(headers), ["file_name", "line_no"], "anti")
