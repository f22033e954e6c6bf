"""Birth-name counts, from raw lines of state, gender, year, name, number and created_date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.functions.dates import parse_us_date
from loadbay.functions.text import (
    array_to_columns,
    drop_trailing_cr,
    split_literal,
    strip_quotes,
)
from loadbay.operators.columns import with_column_no_pushdown
from loadbay.operators.lines import skip_header_lines
from loadbay.operators.ranking import top_per_group
from loadbay.session import materialize, create_scratch_database, new_scratch_path
from loadbay.sinks.csv import export_csv
from loadbay.sinks.tables import replace_table
from loadbay.sources.datasets import NAME_FIELDS, read_dataset

_REJECTION_REASON = r"""
    CASE WHEN size(fields) < 6 THEN 'too_few_fields'
         WHEN size(fields) > 6 THEN 'too_many_fields'
         WHEN gender NOT IN ('F', 'M') THEN 'bad_gender'
         WHEN year NOT RLIKE r'\A\d{4}\z' THEN 'bad_year'
         WHEN name = '' THEN 'no_name'
         WHEN number NOT RLIKE r'\A\d{1,9}\z' THEN 'bad_number' END"""


def validate_name_lines(lines: DataFrame) -> DataFrame:
    """Skip each file's header, split lines into string columns and set a rejection `reason` on invalid rows."""
    fields = split_literal(strip_quotes(drop_trailing_cr("line_text")))
    split_lines = with_column_no_pushdown(skip_header_lines(lines), "fields", fields)
    parsed_lines = split_lines.select("*", *array_to_columns("fields", NAME_FIELDS))
    return parsed_lines.withColumn("reason", F.expr(_REJECTION_REASON)).drop("fields")


def get_valid_name_records(validated_lines: DataFrame) -> DataFrame:
    """Cast the valid rows from `validate_name_lines`. An invalid date becomes null without rejecting the row."""
    return validated_lines.filter("reason IS NULL").select(
        "state",
        "gender",
        F.expr("int(year) AS year"),
        "name",
        F.expr("bigint(number) AS number"),
        parse_us_date("created_date").alias("created_date"),
    )


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_name_records(
        validate_name_lines(read_dataset(spark, data_dir, "name_lines"))
    )


def names_typed_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Overwrite the ``names`` table, partitioned by year, and write rejected lines to ``names_quarantine``.

    Rebalancing writes one file for a small partition and splits a large partition across multiple tasks.
    """
    database = database or create_scratch_database(spark, "names")
    validated_lines = validate_name_lines(read_dataset(spark, data_dir, "name_lines"))
    rejected = validated_lines.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )
    replace_table(rejected, f"{database}.names_quarantine")
    records = get_valid_name_records(validated_lines).hint("rebalance", "year")
    return replace_table(records, f"{database}.names", partition_by=["year"]).select(
        *NAME_FIELDS
    )


def names_top_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` names per year and gender, with each name's share of the group's births."""
    group_cols = ["year", "gender"]
    births = (
        _read_records(spark, data_dir)
        .groupBy(*group_cols, "name")
        .agg(F.sum("number").alias("births"))
    )
    totals = births.groupBy(*group_cols).agg(F.sum("births").alias("all_births"))
    top_names = top_per_group(births, group_cols, [F.desc("births"), "name"], k).join(
        totals, group_cols
    )
    return top_names.selectExpr(
        *group_cols,
        "place",
        "name",
        "births",
        "try_divide(births, all_births) AS share",
    )


def names_gender_align(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Pivot births by gender for each name and year, and export the result as CSV to `export_dir`."""
    grouped = _read_records(spark, data_dir).groupBy("name", "year")
    births = materialize(
        grouped.agg(
            F.expr("sum(number) FILTER (WHERE gender = 'F') AS female_births"),
            F.expr("sum(number) FILTER (WHERE gender = 'M') AS male_births"),
        )
    )
    export_csv(births, export_dir or new_scratch_path(spark, "births"))
    return births


NAMES_TYPED_LOAD_SQL = rf"""
SELECT state, gender, year::INT AS year, name, number::BIGINT AS number,
       CASE WHEN regexp_full_match(created_date, '\d\d/\d\d/\d\d\d\d')
            THEN try_strptime(created_date, '%m/%d/%Y')::DATE END AS created_date
FROM (SELECT {sql.UNQUOTED_FIELDS} AS fields, {sql.select_fields_by_position(NAME_FIELDS)} FROM {sql.NAME_LINES_AFTER_HEADER})
WHERE len(fields) = 6 AND gender IN ('F', 'M') AND regexp_full_match(year, '\d\d\d\d')
  AND name <> '' AND regexp_full_match(number, '\d{{1,9}}')"""

NAMES_TOP_PER_YEAR_SQL = f"""
SELECT year, gender, row_number() OVER (PARTITION BY year, gender ORDER BY sum(number) DESC, name)::INT AS place,
       name, sum(number)::BIGINT AS births,
       sum(number) / nullif(sum(sum(number)) OVER (PARTITION BY year, gender), 0) AS share
FROM ({NAMES_TYPED_LOAD_SQL}) GROUP BY year, gender, name QUALIFY place <= 10"""

NAMES_GENDER_ALIGN_SQL = f"""
SELECT name, year, (sum(number) FILTER (gender = 'F'))::BIGINT AS female_births,
       (sum(number) FILTER (gender = 'M'))::BIGINT AS male_births
FROM ({NAMES_TYPED_LOAD_SQL}) GROUP BY ALL"""
