"""Explicit schema definitions. The library never infers types from data."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from loadbay.functions.casts import parse

# Maps declared type names to Spark types. INTEGER and FLOAT are 64-bit here, but 32-bit in Spark SQL.
SPARK_TYPES = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "INT64": LongType(),
    "FLOAT": DoubleType(),
    "FLOAT64": DoubleType(),
    "NUMERIC": DecimalType(38, 9),
    "BOOLEAN": BooleanType(),
    "BOOL": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
}
MAX_MANIFEST_ENTRIES = 10_000

Manifest = Mapping[str, StructType]


def _parse_field(field_spec: Mapping[str, str]) -> StructField:
    name = field_spec["name"]
    type_name = field_spec["type"].upper()
    mode = (field_spec.get("mode") or "NULLABLE").upper()
    if type_name not in SPARK_TYPES:
        raise ValueError(f"field {name!r} has the unknown type {field_spec['type']!r}")
    if mode not in ("NULLABLE", "REQUIRED"):
        raise ValueError(f"field {name!r} has the unknown mode {field_spec['mode']!r}")
    return StructField(name, SPARK_TYPES[type_name], nullable=mode == "NULLABLE")


def schema_from_fields(fields: Iterable[Mapping[str, str]]) -> StructType:
    """Build a schema from ``{"name", "type", "mode"}`` entries. The mode defaults to NULLABLE."""
    schema = StructType([_parse_field(field_spec) for field_spec in fields])
    if not schema.names or len({name.lower() for name in schema.names}) < len(
        schema.names
    ):
        raise ValueError(
            f"a schema needs fields with distinct names, not {schema.names}"
        )
    return schema


def schema_from_pairs(text: str) -> StructType:
    """Parse a schema from a ``name:TYPE,name:TYPE`` string."""
    pairs = (pair.partition(":") for pair in text.split(","))
    return schema_from_fields(
        {"name": name.strip(), "type": type_name.strip()}
        for name, _, type_name in pairs
    )


def manifest_from_json(text: str) -> Manifest:
    """Parse a manifest from a JSON object that maps each table name to its field list."""
    return {
        table: schema_from_fields(fields) for table, fields in json.loads(text).items()
    }


def manifest_from_table(manifest_df: DataFrame) -> Manifest:
    """Load a manifest from `table_name` and `fields_json` rows. It is collected to the driver, so it must be small."""
    rows = manifest_df.select("table_name", "fields_json").take(
        MAX_MANIFEST_ENTRIES + 1
    )
    if len(rows) > MAX_MANIFEST_ENTRIES:
        raise ValueError(f"a manifest may name at most {MAX_MANIFEST_ENTRIES} tables")
    return {
        table: schema_from_fields(json.loads(fields_json))
        for table, fields_json in sorted(rows)
    }


def quoted(name: str) -> str:
    """Quote `name` as a single Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _cast_strict(field: StructField) -> Column:
    raw_value = F.col(quoted(field.name))
    cast_error = F.raise_error(
        F.concat(F.lit(f"field {field.name} cannot hold "), raw_value)
    )
    return F.when(
        raw_value.isNotNull(), F.coalesce(parse(raw_value, field.dataType), cast_error)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return `df` with exactly the column names, order and types of `schema`.

    The job fails if a string cannot be parsed as its declared type or a REQUIRED field is null.
    """
    string_columns = {name.lower() for name, dtype in df.dtypes if dtype == "string"}
    casts = {
        field.name: _cast_strict(field)
        for field in schema
        if field.name.lower() in string_columns and field.dataType != StringType()
    }
    null_checks = {
        field.name: F.coalesce(
            quoted(field.name), F.raise_error(f"REQUIRED field {field.name} is null")
        )
        for field in schema
        if not field.nullable
    }
    return df.withColumns(casts).to(schema.toNullable()).withColumns(null_checks)
