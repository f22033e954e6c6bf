"""Tests for table writes, archives and upload loading. All inputs, including the malformed ones, are synthetic."""

import pytest

from loadbay import sql_fragments as sql
from loadbay.plans.uploads import (
    csv_bad_record_quarantine,
    csv_load_by_header,
    load_uploads,
)
from loadbay.reports.names import names_typed_load
from loadbay.schemas import schema_from_fields
from loadbay.sinks.archive import archive_by_date, read_archive
from loadbay.sinks.retention import list_superseded_files, list_superseded_table_files
from loadbay.sinks.tables import replace_table, staged, save_query_as_table
from tests.odd_rows import EDGE_CASE_DATASETS
from tests.support import (
    assert_rows,
    create_df,
    make_hadoop_only_uri,
    run_sql,
    list_table_names,
    write_datasets,
    write_files,
)

REQUIRED_ID_SCHEMA = schema_from_fields(
    [{"name": "id", "type": "INTEGER", "mode": "REQUIRED"}]
)


def test_table_can_be_replaced_from_itself_with_new_schema(spark, database):
    original_df = replace_table(spark.range(3), f"{database}.t")
    save_query_as_table(
        spark,
        f"SELECT 'n' || id AS name FROM {database}.t WHERE id > 0",
        f"{database}.t",
    )
    assert_rows(spark.table(f"{database}.t"), [("n1",), ("n2",)])
    assert_rows(original_df, [(0,), (1,), (2,)])
    assert list_table_names(spark, database) == ["t"]


def test_failed_replacement_leaves_table_unchanged(spark, tmp_path):
    spark.sql("CREATE DATABASE spaced LOCATION {folder}", folder=f"{tmp_path}/a b")
    replace_table(spark.range(1), "spaced.t", REQUIRED_ID_SCHEMA)
    with pytest.raises(Exception, match="REQUIRED field id is null"):
        replace_table(
            create_df(spark, [(1,), (None,)], "id bigint").coalesce(1),
            "spaced.t",
            REQUIRED_ID_SCHEMA,
        )
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        save_query_as_table(spark, "SELECT * FROM nowhere", "spaced.t")
    assert_rows(spark.table("spaced.t"), [(0,)])
    assert list_table_names(spark, "spaced") == ["t"]
    assert len(list((tmp_path / "a b" / "t.versions").iterdir())) == 1


def test_table_swap_rolls_back_on_partial_failure(spark, database, monkeypatch):
    replace_table(spark.range(1), f"{database}.t")
    original_sql = spark.sql

    def fail_on_staging_rename(statement):
        if statement.startswith(f"ALTER TABLE `{database}`.staging_"):
            raise ConnectionError
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(spark, "sql", fail_on_staging_rename)
        replace_table(spark.range(2), f"{database}.t")
    assert_rows(spark.table(f"{database}.t"), [(0,)])
    assert list_table_names(spark, database) == ["t"]


def test_replacing_managed_table_preserves_data_files(spark, database):
    spark.range(2).write.saveAsTable(f"{database}.t")
    assert_rows(replace_table(spark.range(1), f"{database}.t"), [(0,)])
    (superseded_table,) = set(list_table_names(spark, database)) - {"t"}
    assert_rows(spark.table(f"{database}.{superseded_table}"), [(0,), (1,)])


def test_nested_staging_tables_are_isolated_and_always_dropped(spark, database):
    with pytest.raises(ZeroDivisionError), staged(spark.range(1), database) as outer_df:
        with staged(spark.range(2), database) as inner_df:
            assert inner_df.count() == 2
        assert outer_df.count() == 1
        raise ZeroDivisionError
    assert list_table_names(spark, database) == []


def test_archive_rerun_overwrites_only_affected_date_partitions(spark, tmp_path):
    schema = "note string, date_stamp string"
    archive_by_date(
        create_df(
            spark,
            [("old", "20200101"), ("old", "20200102"), ("old", "20200102")],
            schema,
        ),
        tmp_path,
    )
    archive_by_date(
        create_df(spark, [("new", "20200102"), ("new", "20200103")], schema), tmp_path
    )
    assert_rows(
        read_archive(spark, tmp_path),
        [("old", "20200101"), ("new", "20200102"), ("new", "20200103")],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path)),
        [("old", 20200101), ("new", 20200102), ("new", 20200103)],
    )
    assert (
        len(list(tmp_path.glob("date_stamp=*")))
        == len(list(tmp_path.rglob("*.parquet")))
        == 3
    )


def test_archive_overwrites_date_partition_on_hadoop_only_filesystem(spark, tmp_path):
    folder = f"{make_hadoop_only_uri(spark, tmp_path)}/archive"
    schema = "note string, date_stamp string"
    archive_by_date(
        create_df(spark, [("old", "20200101"), ("old", "20200102")], schema), folder
    )
    archive_by_date(
        create_df(spark, [("new", "20200102"), ("new", None)], schema), folder
    )
    assert_rows(
        read_archive(spark, folder),
        [("old", "20200101"), ("new", "20200102"), ("new", None)],
    )
    assert [path.parent.name for path in tmp_path.rglob("*.parquet.old")] == [
        "date_stamp=20200102"
    ]


def test_only_replaced_files_are_listed_as_superseded(spark, tmp_path, database):
    def get_parquet_names(paths):
        names = (path.rpartition("/")[2].removesuffix(".old") for path in paths)
        return {name for name in names if name.endswith(".parquet")}

    df = spark.range(1).selectExpr("id", "'20200101' AS date_stamp")
    table = f"{database}.t"
    old_table_files = replace_table(df, table, partition_by=["date_stamp"]).inputFiles()
    replace_table(df, table, partition_by=["date_stamp"])
    archive_by_date(df, tmp_path)
    old_archive_files = read_archive(spark, tmp_path).inputFiles()
    archive_by_date(df, tmp_path)
    assert get_parquet_names(
        row.path for row in list_superseded_table_files(spark, table).collect()
    ) == get_parquet_names(old_table_files)
    assert get_parquet_names(
        row.path for row in list_superseded_files(spark, tmp_path).collect()
    ) == get_parquet_names(old_archive_files)


def test_load_uploads_rejects_entire_file_with_invalid_records(
    spark, tmp_path, database
):
    folder = write_files(
        tmp_path,
        {
            "a/sound.csv": "id\n1\n1\n",
            "a/faulty.csv": "id\n2\nx\n3,4\n",
            "empty.csv": "",
        },
    )
    assert_rows(
        load_uploads(spark, folder, REQUIRED_ID_SCHEMA, f"{database}.t"),
        [("a/sound.csv", 1)] * 2,
    )
    assert_rows(
        spark.table(f"{database}.t_rejected"),
        [("a/faulty.csv", 2, 2, "bad_value", "id")],
    )


def test_every_uploaded_record_is_either_loaded_or_quarantined(
    spark, odd_dir, database
):
    csv_bad_record_quarantine(spark, odd_dir, database)
    n_stored = sum(
        spark.table(f"{database}.{name}").count()
        for name in list_table_names(spark, database)
    )
    assert [(n_stored,)] == run_sql(
        odd_dir, f"SELECT count(*) FROM {sql.UPLOADED_RECORDS}"
    )
    assert_rows(spark.table(f"{database}.tags"), [("a/widths.csv", 3, "c\n\nc")])
    quarantined_df = spark.table(f"{database}.quarantined_records").filter(
        "table_name = 'Tags'"
    )
    assert_rows(quarantined_df.select("record"), [("1",), ("2,b,",), ('4,"cut\n',)])


def test_load_by_header_maps_columns_by_name_and_quarantines_unmappable_records(
    spark, tmp_path, database
):
    csv_files = {
        "swapped.csv": '\ufeff"TAG",questionid\r\n"a,""b",1\r\n"",2\r\nshort\r\n',
        "wider.csv": "QuestionId,Note,Tag\n3,dropped,\n3,a note\n",
        "renamed.csv": "Rank,QuestionId\n1,4\n",
        "ambiguous.csv": "Tag,Tag,QuestionId\na,b,5\n",
    }
    uploads = [(name, "Tags", content) for name, content in csv_files.items()]
    data_dir = write_datasets(
        tmp_path, csv_uploads=uploads, load_manifest=EDGE_CASE_DATASETS["load_manifest"]
    )
    expected_quarantined = [
        ("swapped.csv", 3, "too_few_fields", None),
        ("wider.csv", 2, "too_few_fields", None),
    ]
    expected_quarantined += [
        ("renamed.csv", 1, "bad_header", "Tag"),
        ("ambiguous.csv", 1, "bad_header", "Tag"),
    ]
    assert_rows(csv_load_by_header(spark, data_dir, database), expected_quarantined)
    expected_loaded = [(1, 'a,"b'), (2, ""), (3, None)]
    assert_rows(spark.table(f"{database}.tags").drop("file_path"), expected_loaded)


def test_every_name_line_is_either_stored_or_quarantined(spark, odd_dir, database):
    stored_df = names_typed_load(spark, odd_dir, database)
    n_lines = stored_df.count() + spark.table(f"{database}.names_quarantine").count()
    assert [(n_lines,)] == run_sql(
        odd_dir, f"SELECT count(*) FROM {sql.NAME_LINES_AFTER_HEADER}"
    )
    assert all("/year=" in path for path in stored_df.inputFiles())
