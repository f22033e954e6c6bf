import pytest

from loadbay.cli import main
from loadbay.sinks.topics import read_topic
from tests.support import assert_rows, write_files


def test_text_jobs(spark, tmp_path, database, capsys):
    input_args = ["--input", write_files(tmp_path / "in", {"a.csv": "h\n7,x\n"})]
    main(
        [
            "text-to-table",
            *input_args,
            "--output",
            f"{database}.t",
            "--schema",
            "n:INTEGER",
        ]
    )
    main(["lines-to-json", *input_args, "--folder", f"{tmp_path}/json"])
    for _ in range(2):
        main(
            [
                "text-to-topic",
                *input_args,
                "--topic",
                f"{tmp_path}/topic",
                "--checkpoint",
                f"{tmp_path}/seen",
            ]
        )
    assert capsys.readouterr().out == "loaded 1 rows\n"
    assert_rows(spark.table(f"{database}.t"), [(7,)])
    assert_rows(
        spark.read.text(f"{tmp_path}/json"),
        [('{"location":"h"}',), ('{"location":"7","name":"x"}',)],
    )
    assert_rows(read_topic(spark, f"{tmp_path}/topic"), [("h",), ("7,x",)])


def test_named_query_writes_result_to_table(spark, odd_dir, database):
    main(
        [
            "query",
            "quality.posts.score_cast_failures",
            "--data-dir",
            odd_dir,
            "--table",
            f"{database}.t",
        ]
    )
    expected = [
        *(("answers", score) for score in ("9pts", "2,400", "3d", "0x1A")),
        ("questions", "9pts"),
    ]
    assert_rows(spark.table(f"{database}.t").select("source", "score"), expected)


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["text-to-topic", "--input", "x"],
        ["text-to-topic", "--topic", "x"],
        ["query", "no.such", "--data-dir", "x"],
    ],
)
def test_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
