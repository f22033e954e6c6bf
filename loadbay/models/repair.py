"""Repair malformed delimited lines by realigning their fields with the expected columns.

Each column is profiled from the well-formed lines by counting its values and token shapes, such as
``Aa`` for a name or ``99/99/9999`` for a date. Every token of a malformed line is scored against every
column by joining to those counts, and the highest-scoring left-to-right alignment is selected.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.text import (
    array_to_columns,
    drop_trailing_cr,
    has_quoted_comma,
    count_occurrences,
)
from loadbay.operators.columns import union_with_source
from loadbay.operators.joins import skew_join
from loadbay.operators.lines import skip_header_lines
from loadbay.session import materialize, run_concurrently
from loadbay.sources.datasets import LINE_FIELDS, read_dataset

# Log probability of each kind of defect, applied as a penalty to the alignment score.
SKIPPED_COLUMN_LOG_PROB = math.log(0.1)
EXTRA_TOKEN_LOG_PROB = math.log(0.005)
COMMA_IN_VALUE_LOG_PROB = math.log(0.005)
# A token after an embedded comma need not resemble a complete value, so its score has a floor.
MIN_CONTINUATION_LOG_PROB = math.log(0.05)
# Smoothing term: the expected fraction of values in any column that match none of its usual shapes.
RARE_VALUE_SHARE = 0.001
# Delimiters that some upstream sources use instead of a comma.
OTHER_DELIMITERS = ";\t|"

_LINE_KEY = ("file_name", "line_no")
_TOKEN_PATTERN = r'((?:"[^"]*+"|[^,])*+),'


def _viterbi_alignment(n_columns: int) -> Column:
    """Return the cumulative token count per column, then surplus, for the best-scoring alignment of `pieces`.

    Runs the Viterbi algorithm as a fold over the tokens' `fits`, keeping the best path into each column. Column
    indices never decrease. A repeated index merges two tokens, and the index after the last column is surplus.
    """
    step_score_sql = f"""
        greatest(place - path.last - 1, 0) * {SKIPPED_COLUMN_LOG_PROB!r}D + CASE place
            WHEN {n_columns} THEN {EXTRA_TOKEN_LOG_PROB!r}D
            WHEN path.last THEN {COMMA_IN_VALUE_LOG_PROB!r}D + greatest(fits[place], {MIN_CONTINUATION_LOG_PROB!r}D)
            ELSE fits[place] END"""
    candidates_sql = f"transform(filter(paths, path -> path.last <= place), path -> (path.total + ({step_score_sql}) AS total, path))"
    return F.expr(
        f"""
        aggregate(
            pieces.fits,
            array((0D AS total, -1 AS last, array_repeat(0, {n_columns + 1}) AS ends)),
            (paths, fits) -> transform(
                transform(sequence(0, {n_columns}), place -> array_max({candidates_sql})),
                (best, place) -> (
                    best.total AS total, place AS last, transform(best.path.ends, (n, i) -> n + int(i >= place)) AS ends
                )),
            paths -> array_max(transform(paths, path -> (path.total, -path.last, path.ends AS ends))).ends)"""
    )


def _aligned_fields() -> Column:
    """Concatenate `pieces` into fields at the offsets in `ends`. A field with no tokens is null."""
    start_sql = "nvl(get(ends, i - 1), 0)"
    field_sql = (
        f"array_join(slice(pieces.piece, {start_sql} + 1, n - {start_sql}), ',')"
    )
    return F.expr(f"transform(ends, (n, i) -> if(n > {start_sql}, {field_sql}, NULL))")


def _token_shape(column: str) -> Column:
    letters_masked = F.regexp_replace(
        F.regexp_replace(F.trim(column), r"[\p{L}&&\P{Lu}]++", "a"), r"\p{Lu}", "A"
    )
    return F.regexp_replace(letters_masked, r"\d", "9")


def _tokenize_lines(lines: DataFrame) -> DataFrame:
    """Explode each `line` into one row per token (`position`, `piece`), without splitting on quoted commas."""
    quote_aware_split = F.regexp_extract_all(
        F.concat("line", F.lit(",")), F.lit(_TOKEN_PATTERN), 1
    )
    token_array = F.when(F.col("line").contains('"'), quote_aware_split).otherwise(
        F.split("line", ",")
    )
    tokens = lines.select(
        "*", F.posexplode(token_array).alias("position", "piece")
    ).drop("line")
    return tokens.withColumn(
        "piece",
        F.expr("""if(piece LIKE '"%"', substr(piece, 2, length(piece) - 2), piece)"""),
    )


def _classify_lines(lines: DataFrame, n_columns: int) -> DataFrame:
    """Drop empty lines, normalise delimiters to commas and add the defect type as `damage` (null if well-formed)."""
    lines = lines.select(
        *_LINE_KEY, drop_trailing_cr("line_text").alias("line")
    ).filter("line <> ''")
    n_commas = count_occurrences("line", ",")
    comma_delimited = F.translate("line", OTHER_DELIMITERS, ",,,")
    defect_type = (
        F.when(
            (n_commas == 0)
            & (count_occurrences(comma_delimited, ",") == n_columns - 1),
            "delimiter",
        )
        .when(has_quoted_comma("line"), "quoted_comma")
        .when(n_commas < n_columns - 1, "short")
        .when(n_commas > n_columns - 1, "long")
    )
    classified = lines.withColumn("damage", defect_type)
    return classified.withColumn(
        "line",
        F.when(F.col("damage") == "delimiter", comma_delimited).otherwise(
            F.col("line")
        ),
    )


def _score_tokens(
    tokens: DataFrame, valid_tokens: DataFrame, n_columns: int
) -> DataFrame:
    """Add `fits`, a score per column from the token's shape frequency and its value count relative to other columns.

    Well-formed lines have no embedded commas, so a quoted token is scored on the text before its first comma.
    """
    positions = range(n_columns)
    value_aggs = (F.expr(f"count_if(position = {i}) AS value_{i}") for i in positions)
    value_counts = materialize(
        valid_tokens.groupBy(F.col("piece").alias("value")).agg(*value_aggs)
    )
    shape_aggs = (F.expr(f"sum(value_{i}) AS shape_{i}") for i in positions)
    shape_counts = value_counts.groupBy(_token_shape("value").alias("shape")).agg(
        *shape_aggs
    )
    n_lines = value_counts.selectExpr("nvl(sum(value_0), 1)").first()[0]

    keyed = tokens.withColumn("value", F.substring_index("piece", ",", 1)).withColumn(
        "shape", _token_shape("value")
    )
    with_counts = skew_join(
        skew_join(keyed, value_counts, ["value"], "left"),
        shape_counts,
        ["shape"],
        "left",
    ).fillna(0)
    max_count_sql = f"greatest(0, {', '.join(f'value_{i}' for i in positions)})"
    score_exprs = (
        f"ln(shape_{i} / {n_lines} + {RARE_VALUE_SHARE}) + ln((value_{i} + 0.1) / ({max_count_sql} + 0.1))"
        for i in positions
    )
    return with_counts.selectExpr(
        *tokens.columns, f"array({', '.join(score_exprs)}) AS fits"
    )


def repair_lines(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return one row per malformed line (`file_name`, `line_no`, `line_text`), realigned to `field_names`.

    `damage` is ``short``, ``long``, ``quoted_comma`` or ``delimiter``. Missing fields are null.
    No token is dropped: tokens that are not assigned to a column are kept in `surplus`.
    """
    classified = _classify_lines(lines, len(field_names))
    valid_tokens, malformed_tokens = (
        _tokenize_lines(classified.filter(f"damage IS {null_check}"))
        for null_check in ("NULL", "NOT NULL")
    )
    scored = _score_tokens(malformed_tokens, valid_tokens, len(field_names)).groupBy(
        *_LINE_KEY, "damage"
    )
    tokens_by_line = scored.agg(
        F.expr("sort_array(collect_list((position, piece, fits))) AS pieces")
    )
    aligned = tokens_by_line.withColumn(
        "ends", _viterbi_alignment(len(field_names))
    ).withColumn("fields", _aligned_fields())
    return aligned.select(
        *_LINE_KEY, "damage", *array_to_columns("fields", [*field_names, "surplus"])
    )


def shifted_field_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the malformed birth-name and people lines. Fields that belong to the other `source` are null."""

    def repair_source(source: str) -> tuple[str, DataFrame]:
        lines = read_dataset(spark, data_dir, source)
        return source, repair_lines(
            skip_header_lines(lines) if source == "name_lines" else lines,
            LINE_FIELDS[source],
        )

    repaired = union_with_source(
        dict(run_concurrently(spark, repair_source, ["name_lines", "people_lines"]))
    )
    return repaired.selectExpr("source", "* EXCEPT (source, surplus)", "surplus")
