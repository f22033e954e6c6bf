"""CSV read and export tests. All inputs, including the malformed ones, are synthetic."""

import csv
import io
import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay import storage
from loadbay.operators.records import (
    get_invalid_records,
    validate_records,
    split_csv_records,
)
from loadbay.plans.uploads import load_uploads
from loadbay.schemas import schema_from_fields, schema_from_pairs
from loadbay.sinks import copying
from loadbay.sinks.csv import export_csv, export_csv_file, export_csv_files
from loadbay.sources import csv as csv_source
from loadbay.sources.csv import list_csv_files, read_csv, scan_records
from tests.brute_force import split_records_reference
from tests.odd_rows import EDGE_CASE_TEXTS
from tests.support import (
    assert_rows,
    create_df,
    make_hadoop_only_uri,
    read_files,
    collect_rows,
    write_files,
)

NOTES_SCHEMA = schema_from_fields(
    [
        {"name": "id", "type": "INTEGER", "mode": "REQUIRED"},
        {"name": "note", "type": "STRING"},
    ]
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text('ñ,"\r\n\n\ufeff', max_size=40), min_size=60, max_size=60, unique=True
    ),
    st.integers(1, 7),
)
def test_records_are_independent_of_split_boundaries(
    spark, tmp_path_factory, texts, range_bytes
):
    files = {f"{i}.csv": text for i, text in enumerate(texts)}
    expected = [
        (name, *record)
        for name, text in files.items()
        for record in enumerate(split_records_reference(text)[1:], 1)
    ]
    files_df = list_csv_files(
        spark, write_files(tmp_path_factory.mktemp("files"), files)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv_source, "LOOKAHEAD_BYTES", 5)
        assert_rows(scan_records(files_df, range_bytes=range_bytes), expected)
    assert_rows(
        split_csv_records(
            create_df(spark, files.items(), "file_path string, csv_text string")
        ),
        expected,
    )


def test_single_file_is_read_in_parallel(spark, tmp_path):
    write_files(
        tmp_path,
        {"big.csv": "id,note\n" + "".join(f'{i},"a\n{i},b\n"\n' for i in range(2000))},
    )
    records_df = scan_records(
        list_csv_files(spark, f"{tmp_path}/big.csv"), range_bytes=1000
    )
    partition_ids = collect_rows(records_df.selectExpr("spark_partition_id()"))
    assert len(partition_ids) == 2000
    assert len(set(partition_ids)) >= min(2, spark.sparkContext.defaultParallelism)


def test_invalid_records_report_rejection_reason(spark):
    errors = {
        '1,"cut': ("open_quote", None),
        '1,a"b"': ("stray_quote", None),
        '1,a,"b"c': ("stray_quote", None),
        "x": ("too_few_fields", None),
        "x,a,": ("too_many_fields", None),
        ",a": ("missing_required", "id"),
        '"",a': ("bad_value", "id"),
        '"""1""",a': ("bad_value", "id"),
    }
    df = create_df(
        spark, [(record,) for record in [*errors, '"1",', '1,""']], "record string"
    )
    assert_rows(
        get_invalid_records(validate_records(df, NOTES_SCHEMA)),
        [(record, *error) for record, error in errors.items()],
    )


def test_invalid_value_fails_read_even_if_column_is_pruned(spark, tmp_path):
    write_files(tmp_path, {"notes.csv": "id,note\n1,a\nx,b\n"})
    with pytest.raises(Exception, match="notes.csv record 2: bad_value id"):
        read_csv(spark, f"{tmp_path}/notes.csv", NOTES_SCHEMA).select("note").count()


def test_non_utf8_input_requires_explicit_encoding(spark, tmp_path):
    path = write_files(tmp_path, {"notes.csv": b"id,note\n1,a\xf1o\n"}) + "/notes.csv"
    assert_rows(
        read_csv(spark, path, NOTES_SCHEMA, encoding="ISO-8859-1"), [(1, "año")]
    )
    with pytest.raises(Exception, match="bad_encoding"):
        read_csv(spark, path, NOTES_SCHEMA).collect()


def test_export_round_trips_with_read_csv_and_stdlib_reader(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    export_csv_file(
        create_df(spark, rows, "id bigint, note string").repartition(3),
        f"{tmp_path}/notes.csv",
    )
    assert list(tmp_path.iterdir()) == [tmp_path / "notes.csv"]
    assert_rows(read_csv(spark, f"{tmp_path}/notes.csv", NOTES_SCHEMA), rows)
    header, *records = csv.reader(
        io.StringIO((tmp_path / "notes.csv").read_bytes().decode(), newline="")
    )
    assert header == ["id", "note"]
    assert sorted(records) == sorted([str(row_id), note or ""] for row_id, note in rows)


@pytest.mark.parametrize("mounted", [True, False])
def test_single_file_export_preserves_partition_order_on_any_filesystem(
    spark, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(copying, "RANGE_BYTES", 500)
    monkeypatch.setattr(storage, "is_mounted", lambda uri: mounted)
    export_csv_file(spark.range(1000, numPartitions=3), f"{tmp_path}/ids.csv")
    assert (tmp_path / "ids.csv").read_text().split("\n") == [
        "id",
        *map(str, range(1000)),
        "",
    ]


def test_export_round_trips_all_schema_types(spark, tmp_path):
    schema = schema_from_pairs(
        "i:INTEGER,f:FLOAT,n:NUMERIC,b:BOOLEAN,d:DATE,t:TIMESTAMP"
    )
    rows = [
        (
            -(2**63),
            0.1 + 0.2,
            Decimal("1e-9"),
            True,
            date(2020, 2, 29),
            datetime(2018, 3, 11, 7, 30, tzinfo=UTC),
        ),
        (0, 1e300, Decimal(0), None, None, None),
        (
            1,
            -math.inf,
            None,
            False,
            None,
            datetime(2020, 1, 2, 3, 4, 5, 60, tzinfo=UTC),
        ),
        (2, math.nan, None, None, None, None),
    ]
    df = create_df(spark, rows, schema.toDDL())
    assert_rows(read_csv(spark, export_csv(df, tmp_path), schema), collect_rows(df))


def test_empty_export_writes_header(spark, tmp_path):
    empty_df = create_df(spark, [], "id bigint, `a,b` string")
    export_csv_file(empty_df, f"{tmp_path}/one.csv")
    assert (tmp_path / "one.csv").read_bytes() == b'id,"a,b"\n'
    export_csv(empty_df, tmp_path / "parts")
    assert [part.read_bytes() for part in tmp_path.glob("parts/*")] == [b'id,"a,b"\n']


def test_export_overwrites_previous_output_only_on_success(spark, tmp_path):
    export_csv(spark.range(10).repartition(4), tmp_path)
    export_csv(spark.range(1), tmp_path)
    with pytest.raises(Exception, match="broken"):
        export_csv(
            spark.range(1).selectExpr("string(raise_error('broken')) AS id"), tmp_path
        )
    assert_rows(read_csv(spark, tmp_path, schema_from_pairs("id:INTEGER")), [(0,)])
    for recursive in (False, True):
        assert_rows(
            spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=recursive),
            [("0",)],
        )
    assert [path.parent for path in tmp_path.rglob("*.csv")] == [tmp_path]
    assert len(list(tmp_path.glob("_superseded/*/*.csv.old"))) == 4


def test_export_overwrites_previous_output_on_hadoop_only_filesystem(spark, tmp_path):
    output_uri = f"{make_hadoop_only_uri(spark, tmp_path)}/a b%20"
    local_dir = tmp_path / "a b%20"
    df = spark.range(1, 4, numPartitions=3).selectExpr("id", "-id AS minus")
    export_csv(df, output_uri)
    assert sorted(path.read_text() for path in local_dir.glob("part-*")) == [
        f"id,minus\n{n},-{n}\n" for n in (1, 2, 3)
    ]
    export_csv(df.select("id").limit(0), output_uri)
    assert [path.read_text() for path in local_dir.glob("part-*")] == ["id\n"]
    assert len(list(local_dir.glob("_superseded/*/*.csv.old"))) == 3


def test_single_column_export_preserves_nulls(spark, tmp_path):
    df = create_df(
        spark, zip([None, *EDGE_CASE_TEXTS, None, None]), "note string"
    ).repartition(2)
    export_csv_file(df, f"{tmp_path}/one.csv")
    for path in (export_csv(df, tmp_path / "parts"), f"{tmp_path}/one.csv"):
        assert_rows(read_csv(spark, path, df.schema), collect_rows(df))
    export_csv(df.limit(0), tmp_path / "none")
    assert [path.read_text() for path in tmp_path.glob("none/*.csv")] == ["note\n"]


def test_uploads_reject_only_files_with_oversized_or_invalid_records(
    spark, tmp_path, database, monkeypatch
):
    limits = {
        "MAX_RANGE_BYTES": 100,
        "LOOKAHEAD_BYTES": 10,
        "MAX_UNCLOSED_BYTES": 50,
        "MAX_RECORD_BYTES": 1_000,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(csv_source, name, limit)
    files = {
        "open.csv": 'x,note\n1,a\n2,"' + "ñ,b\n" * 900,
        "huge.csv": f'x,note\n1,"{"b" * 2_000}"\n2,c\n',
        "infinite.csv": "x,note\nInfinity,a\n",
        "sound.csv": f'x,note\n1,"{"b" * 900}"\n',
    }
    loaded_df = load_uploads(
        spark,
        write_files(tmp_path, files),
        schema_from_pairs("x:FLOAT,note:STRING"),
        f"{database}.t",
    )
    assert_rows(loaded_df, [("sound.csv", 1.0, "b" * 900)])
    rejections = [
        ("open.csv", 1, 2, "open_quote"),
        ("huge.csv", 1, 1, "too_long"),
        ("infinite.csv", 1, 1, "bad_value"),
    ]
    assert_rows(spark.table(f"{database}.t_rejected").drop("field_name"), rejections)


def test_export_by_file_name_writes_one_header_per_file(spark, tmp_path):
    df = create_df(
        spark,
        [(1, "a 100%.csv"), (1, "a 100%.csv"), (2, "b.csv")],
        "id int, file_name string",
    )
    export_csv_files(df.repartition(3), tmp_path)
    exported = {
        name: content
        for name, content in read_files(tmp_path).items()
        if not name.startswith("_commits/")
    }
    assert exported == {"a 100%.csv": b"id\n1\n1\n", "b.csv": b"id\n2\n"}
