"""Header parsing and validation for CSV files stored as one row per file (`table_name`, `csv_text`)."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.csv import split_fields
from loadbay.functions.text import (
    drop_byte_order_mark,
    drop_trailing_cr,
    split_literal,
    strip_quotes,
)
from loadbay.operators.records import split_csv_records
from loadbay.schemas import Manifest


def comparable_name(name: Column | str) -> Column:
    """Lowercase the ASCII letters of a field name for case-insensitive matching. Whitespace is preserved."""
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)


def with_field_names(files: DataFrame, manifest: Manifest) -> DataFrame:
    """Add the field names from each file's table schema (`declared`) and from its header line (`found`)."""
    names_by_table = F.map_from_arrays(
        F.lit(list(manifest)), F.lit([schema.names for schema in manifest.values()])
    )
    header = drop_trailing_cr(
        drop_byte_order_mark(F.substring_index("csv_text", "\n", 1))
    )
    return files.withColumns(
        {
            "declared": names_by_table.cast("map<string,array<string>>")[
                F.col("table_name")
            ],
            "found": split_literal(strip_quotes(header)),
        }
    )


def parse_records_by_header(files: DataFrame, manifest: Manifest) -> DataFrame:
    """Like `split_csv_records`, but reorder fields to match the declared schema and drop undeclared ones.

    Fields are matched by name, never by position. If a declared name is missing or duplicated in the header,
    every record in the file gets the `fault` ``bad_header``. A record whose field count differs from the
    header's gets ``too_few_fields`` or ``too_many_fields``. Invalid records are left unchanged.
    """
    header_names = F.transform("found", comparable_name)

    def find_position(name: Column) -> Column:
        is_unique = (
            F.size(header_names)
            - F.size(F.array_remove(header_names, comparable_name(name)))
            == 1
        )
        return F.when(
            is_unique, F.array_position(header_names, comparable_name(name)) - 1
        )

    with_positions = with_field_names(files, manifest).select(
        *files.columns,
        "declared",
        F.transform("declared", find_position).alias("positions"),
        F.size("found").alias("width")
    )
    fault_sql = """
        CASE WHEN exists(positions, i -> i IS NULL)
             THEN array('bad_header', filter(declared, (name, i) -> positions[i] IS NULL)[0])
             WHEN size(fields) < width THEN array('too_few_fields', NULL)
             WHEN size(fields) > width THEN array('too_many_fields', NULL) END"""
    reorder_sql = """
        CASE WHEN fault IS NULL AND array_join(fields, ',') = record
             THEN array_join(transform(positions, i -> fields[i]), ',') ELSE record END"""
    records = split_csv_records(with_positions).withColumn(
        "fields", split_fields(F.col("record"))
    )
    validated = records.withColumn("fault", F.expr(fault_sql)).withColumn(
        "record", F.expr(reorder_sql)
    )
    return validated.drop("declared", "positions", "width", "fields")
