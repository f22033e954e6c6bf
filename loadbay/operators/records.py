"""Parse raw CSV records into typed rows, with a rejection reason for every invalid record.

Input rows have `file_path`, `record_no` and `record` columns. Rejection reasons, in the order they are checked:

``too_long``          the record is too long to be read; its text is null
``bad_encoding``      the record is not valid UTF-8
``open_quote``        it has an unterminated quote
``stray_quote``       it has a quote in the middle of a field
``too_few_fields``    it has fewer fields than the schema
``too_many_fields``   it has more fields than the schema
``missing_required``  its first invalid field is REQUIRED but null
``bad_value``         its first invalid field cannot be parsed as the declared type
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from loadbay.functions.casts import pattern_for_type
from loadbay.functions.csv import unquote_field, split_fields, split_records
from loadbay.operators.columns import with_column_no_pushdown
from loadbay.schemas import Manifest


def split_csv_records(files: DataFrame, text_col: str = "csv_text") -> DataFrame:
    """Split small CSV files, each stored whole in `text_col`, into records, skipping the header."""
    records = files.select(
        "*", F.posexplode_outer(split_records(text_col)).alias("record_no", "record")
    )
    return (
        records.drop(text_col)
        .filter("record_no > 0")
        .withColumn("record_no", F.expr("bigint(record_no)"))
    )


def _error_if(condition: str, reason: str, field_name: str | None = None) -> Column:
    return F.when(F.expr(condition), F.array(F.lit(reason), F.lit(field_name)))


def _cast_field_sql(position: int, data_type: DataType) -> str:
    return f"""try_cast(replace(get(fields, {position}), '"') AS {data_type.simpleString()})"""


def _syntax_error() -> Column:
    """Detect schema-independent errors. A non-null record is malformed if its rejoined fields differ from it."""
    cause = F.coalesce(
        _error_if("NOT is_valid_utf8(record)", "bad_encoding"),
        _error_if("""regexp_count(record, '"') % 2 = 1""", "open_quote"),
        _error_if("true", "stray_quote"),
    )
    return _error_if("record IS NULL", "too_long").when(
        F.expr("array_join(fields, ',') <> record"), cause
    )


def _schema_error(schema: StructType, exported: bool) -> Column:
    errors = [
        _error_if(f"size(fields) < {len(schema)}", "too_few_fields"),
        _error_if(f"size(fields) > {len(schema)}", "too_many_fields"),
    ]
    for position, field in enumerate(schema):
        raw_value = f"get(fields, {position})"
        if not field.nullable:
            errors.append(
                _error_if(f"{raw_value} = ''", "missing_required", field.name)
            )
        if field.dataType != StringType():
            matches_pattern = rf"""{raw_value} RLIKE r'\A("?)(?:{pattern_for_type(field.dataType, exported)})\1\z'"""
            is_valid = f"{matches_pattern} AND {_cast_field_sql(position, field.dataType)} IS NOT NULL"
            errors.append(
                _error_if(
                    f"{raw_value} <> '' AND NOT ({is_valid})", "bad_value", field.name
                )
            )
    return F.coalesce(*errors)


def validate_records(
    records: DataFrame,
    schema_or_manifest: StructType | Manifest,
    exported: bool = False,
) -> DataFrame:
    """Add each record's raw `fields`, and the `reason` and `field_name` of its first validation error, if any.

    Given a manifest, each record is validated against the schema of its `table_name` in a single pass. An
    existing `fault` column (an array of reason and field name) takes precedence over schema errors.
    """
    if isinstance(schema_or_manifest, StructType):
        errors = [_schema_error(schema_or_manifest, exported)]
    else:
        errors = [
            F.when(F.col("table_name") == name, _schema_error(s, exported))
            for name, s in schema_or_manifest.items()
        ]
    if "fault" in records.columns:
        errors.insert(0, F.col("fault"))
    with_fields = with_column_no_pushdown(
        records, "fields", split_fields(F.col("record"))
    )
    validated = with_column_no_pushdown(
        with_fields, "fault", F.coalesce(_syntax_error(), *errors)
    )
    return validated.selectExpr(
        "* EXCEPT (fault)", "fault[0] AS reason", "fault[1] AS field_name"
    )


def cast_fields(schema: StructType) -> list[Column]:
    """Return columns that cast a validated record's `fields` to the types in `schema`, aliased to its names."""
    values = (
        (
            unquote_field(F.get("fields", i))
            if field.dataType == StringType()
            else F.expr(_cast_field_sql(i, field.dataType))
        )
        for i, field in enumerate(schema)
    )
    return [value.alias(name) for value, name in zip(values, schema.names)]


def get_valid_rows(
    validated: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the valid records as the `keep` columns followed by the typed fields."""
    return validated.filter("reason IS NULL").select(*keep, *cast_fields(schema))


def get_invalid_records(validated: DataFrame) -> DataFrame:
    """Return the invalid records with their raw text and rejection reason."""
    return validated.filter("reason IS NOT NULL").drop("fields")


def parse_records_strict(
    records: DataFrame,
    schema: StructType,
    keep: Sequence[str] = (),
    exported: bool = False,
) -> DataFrame:
    """Parse all records into typed rows. Any invalid record fails the job, whichever columns are selected."""
    message = (
        "concat_ws(' ', file_path, 'record', record_no || ':', reason, field_name)"
    )
    validated = validate_records(records, schema, exported).filter(
        f"if(reason IS NULL, true, raise_error({message}))"
    )
    return validated.select(*keep, *cast_fields(schema))
