"""Tests for the report pipeline. All inputs, including the malformed ones, are synthetic."""

import json

import pytest
from pyspark.sql.types import StructType

from loadbay.cli import main
from loadbay.plans import report_run
from loadbay.plans.report_run import (
    EXPORT_FILE_NAME,
    compute_control_totals,
    load_query_export,
    load_tables,
    mean_scores,
)
from loadbay.reports.scores import REPORT_SCHEMA, build_score_report
from loadbay.schemas import manifest_from_json
from loadbay.sources.csv import read_csv
from loadbay.sources.datasets import SCHEMAS
from tests.support import (
    make_answer,
    assert_rows,
    create_df,
    read_files,
    list_table_names,
    write_datasets,
    write_files,
)

FIELDS = [
    {"name": name, "type": "STRING"}
    for name in ("OwnerUserId", "CreationDate", "Score", "Body")
]
MANIFEST_JSON = json.dumps({"Answers": FIELDS, "Questions": FIELDS})
MANIFEST = manifest_from_json(MANIFEST_JSON)
DUMPS = {
    "data/Answers.csv": '''OwnerUserId,CreationDate,Score,Body
10,2019-03-01T10:00:00Z,4,plain
10,2019-07-15T08:30:00Z,-1,"two
lines, with ""quotes"""
10,2020-01-01T00:00:00Z,7,one side only
20,2019-05-05T05:05:05Z,NA,no digit
NA,2019-02-02T02:02:02Z,2,placeholder key
,2019-02-02T02:02:02Z,3,null key
"",11/28/2016,1.5,no dash
40,2018-01-01T00:00:00Z,,null score
''',
    "data/Questions.csv": """OwnerUserId,CreationDate,Score,Body
10,2019-01-01T00:00:00Z,10,
20,2019-06-06T06:06:06Z,0,
NA,2019-09-09T09:09:09Z,6,
,2019-09-09T09:09:09Z,5,
50,,8,
""",
}
EXPECTED_REPORT = [
    ("10", "2019", 1.5, 10.0),
    ("10", "2020", 7.0, None),
    ("20", "2019", None, 0.0),
    ("NA", "2019", 2.0, 6.0),
    (None, "2019", 3.0, None),
    (None, "2019", None, 5.0),
    ("", "11/28/2016", 1.5, None),
    ("50", None, None, 8.0),
]


@pytest.fixture
def root(tmp_path):
    return write_files(tmp_path / "root", DUMPS)


def test_failed_run_delivers_nothing_and_retry_succeeds(
    spark, root, database, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    destination = write_files(output_dir, {EXPORT_FILE_NAME: "earlier"})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(report_run, "export_csv_file", lambda df, path: 1 / 0)
        load_query_export(spark, root, database, MANIFEST, mean_scores, destination)
    assert read_files(output_dir) == {EXPORT_FILE_NAME: b"earlier"}
    assert list_table_names(spark, database) == ["answers", "questions"]

    load_query_export(spark, root, database, MANIFEST, mean_scores, destination)
    assert read_files(output_dir) == read_files(tmp_path / "root" / "data")
    assert_rows(
        read_csv(
            spark, f"{output_dir}/{EXPORT_FILE_NAME}", StructType.fromDDL(REPORT_SCHEMA)
        ),
        EXPECTED_REPORT,
    )
    assert list_table_names(spark, database) == ["answers", "questions"]


def test_malformed_dump_leaves_existing_table_unchanged(
    spark, root, database, tmp_path
):
    manifest = {"Questions": MANIFEST["Questions"]}
    load_tables(spark, root, database, manifest)
    write_files(tmp_path / "root", {"data/Questions.csv": "h\n1,2,3\n"})
    with pytest.raises(Exception, match="Questions.csv record 1: too_few_fields"):
        load_tables(spark, root, database, manifest)
    expected_totals = [
        ("OwnerUserId", 1, 5, 1, 8),
        ("CreationDate", 2, 5, 1, 80),
        ("Score", 3, 5, 0, 6),
        ("Body", 4, 5, 5, 0),
    ]
    assert_rows(
        compute_control_totals({"Q": spark.table(f"{database}.questions")}),
        [("Q", *row) for row in expected_totals],
    )


def test_missing_dump_raises_before_loading_any_table(spark, root, database):
    with pytest.raises(FileNotFoundError, match="Tags.csv"):
        load_tables(spark, root, database, {**MANIFEST, "Tags": MANIFEST["Answers"]})
    assert list_table_names(spark, database) == []


def test_rerun_overwrites_yearly_files_and_supersedes_stale_year(spark, tmp_path):
    write_files(tmp_path / "out", {"scores_of_others.csv": "foreign"})
    for rows in (
        [("2018", 1.0), ("2019", 1.0), (None, 1.0)],
        [("2019", 2.0), (None, 2.0)],
    ):
        report_df = create_df(spark, rows, "year string, mean double")
        report_run.deliver_by_year(report_df, tmp_path / "export", tmp_path / "out")
    expected = {
        "scores_2019.csv": b"year,mean\n2019,2.0\n",
        "scores_other.csv": b"year,mean\n,2.0\n",
    }
    csv_files = {
        name: content
        for name, content in read_files(tmp_path / "out").items()
        if name.endswith(".csv")
    }
    assert csv_files == expected | {"scores_of_others.csv": b"foreign"}
    assert [path.name for path in tmp_path.glob("out/_superseded/*/*")] == [
        "scores_2018.csv.old"
    ]


def test_yearly_report_round_trips_infinite_mean_and_excludes_stale_year(
    spark, tmp_path
):
    destination = write_files(
        tmp_path / "out", {"scores_2011.csv": "h\nu,2011,1,1\n", "notes.csv": "h\nx\n"}
    )
    data_dir = write_datasets(tmp_path / "in", answers=[make_answer(1, score="1e999")])
    delivered_df = report_run.report_files_by_year(spark, data_dir, destination)
    assert_rows(delivered_df, [("scores_2019.csv", "u", "2019", float("inf"), None)])


def test_strict_report_skips_placeholders_and_rejects_malformed_numbers(spark):
    def build_strict_report(*scores):
        posts_df = create_df(
            spark, [make_answer(1, score=score) for score in scores], SCHEMAS["answers"]
        )
        return build_score_report(posts_df, posts_df, strict=True)

    assert_rows(build_strict_report("2", "NA", "", None), [("u", "2019", 2.0, 2.0)])
    with pytest.raises(Exception, match="'12abc' is not a number"):
        build_strict_report("2", "12abc").collect()


def test_cli_runs_sql_file_and_audits_delivery(spark, root, database, tmp_path, capsys):
    write_files(
        tmp_path,
        {
            "manifest.json": MANIFEST_JSON,
            "q.sql": f"SELECT count(*) AS n FROM {database}.answers",
        },
    )
    path_args = ["--root", root, "--destination", f"{tmp_path}/out"]
    input_args = [
        "--manifest",
        f"{tmp_path}/manifest.json",
        "--query",
        f"{tmp_path}/q.sql",
    ]
    main(["run-report", "--database", database, *path_args, *input_args])
    main(["deliver", "--audit-only", *path_args])
    assert capsys.readouterr().out == "delivered 3 files\nequal: 3\n"
    assert (tmp_path / "out" / EXPORT_FILE_NAME).read_text() == "n\n8\n"
