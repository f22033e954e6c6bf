import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from loadbay.schemas import (
    conform_to_schema,
    schema_from_fields,
    schema_from_pairs,
    manifest_from_json,
)
from tests.support import assert_rows, create_df


def test_declared_types_are_64_bit_and_nullable_by_default():
    fields_json = '[{"name": "Id", "type": "INTEGER", "mode": "REQUIRED"}, {"name": "x", "type": "float"}]'
    expected = StructType().add("Id", LongType(), nullable=False).add("x", DoubleType())
    assert manifest_from_json(f'{{"T": {fields_json}}}') == {"T": expected}
    assert schema_from_pairs("a:STRING, b:INT64") == StructType().add(
        "a", StringType()
    ).add("b", LongType())


@pytest.mark.parametrize(
    "fields",
    [
        [{"name": "a", "type": "GEOGRAPHY"}],
        [{"name": "a", "type": "STRING", "mode": "REPEATED"}],
        [{"name": "a", "type": "STRING"}, {"name": "A", "type": "STRING"}],
        [],
    ],
)
def test_invalid_field_definitions_are_rejected(fields):
    with pytest.raises(ValueError):
        schema_from_fields(fields)


def test_conform_to_schema_renames_reorders_and_casts_columns(spark):
    df = create_df(
        spark, [("x", "7", 0), ("y", None, 0)], "name string, n string, other int"
    )
    conformed_df = conform_to_schema(df, schema_from_pairs("N:INTEGER,Name:STRING"))
    assert conformed_df.dtypes == [("N", "bigint"), ("Name", "string")]
    assert_rows(conformed_df, [(7, "x"), (None, "y")])


def test_conform_to_schema_raises_on_invalid_cast(spark):
    with pytest.raises(Exception, match="field n cannot hold 7.5"):
        conform_to_schema(
            create_df(spark, [("7.5",)], "n string"), schema_from_pairs("n:INTEGER")
        ).collect()
