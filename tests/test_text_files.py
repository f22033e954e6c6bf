"""Tests for text file ingestion. All inputs, including the malformed ones, are synthetic."""

import gzip
import itertools
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadbay.functions.text import BYTE_ORDER_MARK
from loadbay.operators.lines import map_lines, to_json_lines, to_records
from loadbay.plans import text_files
from loadbay.plans.compressed_files import load_people_files
from loadbay.sinks.topics import read_topic
from loadbay.sources.datasets import NAME_FIELDS, PEOPLE_FIELDS
from loadbay.sources.lines import (
    read_lines_from_files,
    read_lines,
    split_lines,
    iter_line_blocks,
)
from loadbay.sources.listing import list_files
from tests.support import assert_rows, create_df, write_files

FILES = {
    "file-1.csv": "h\na\n\nh\n",
    "file-2.csv": "h\r\nb\rc",
    "file-3.csv/inner": "x\n",
    "other.txt": "x\n",
    "_log.csv": "x\n",
}


def create_lines_df(spark, lines):
    return create_df(spark, [(line,) for line in lines], "value string")


def test_to_records_maps_fields_by_position(spark):
    cases = {
        '"TX","M",1950,"Sam",12,01/02/2016\r\n': (
            "TX",
            "M",
            "1950",
            "Sam",
            "12",
            "01/02/2016",
        ),
        'NY,F,1980,"Ann, Marie",7,03/04/2016': (
            "NY",
            "F",
            "1980",
            "Ann",
            " Marie",
            "7",
        ),
        "CA,M,1999": ("CA", "M", "1999", None, None, None),
        "WA,,2001,,,": ("WA", "", "2001", "", "", ""),
        "OR,F\r": ("OR", "F\r", None, None, None, None),
        "": ("", None, None, None, None, None),
    }
    assert_rows(to_records(create_lines_df(spark, cases), NAME_FIELDS), cases.values())


def test_to_json_lines_omits_missing_fields(spark):
    cases = {
        "Quito,Luis,40,,mocha,extra": '{"location":"Quito","name":"Luis","age":"40","color":"","coffee":"mocha"}',
        '"La Paz, BO",ñ🙂/\t\\': r'{"location":"\"La Paz","name":" BO\"","age":"ñ🙂/\t\\"}',
        "": '{"location":""}',
    }
    assert_rows(
        to_json_lines(create_lines_df(spark, cases), PEOPLE_FIELDS), zip(cases.values())
    )


def test_map_lines_accepts_partial_dicts(spark):
    lines_df = create_lines_df(spark, ["1;2", "3"])
    records_df = map_lines(
        lines_df, lambda line: dict(zip("ab", line.split(";"))), "a string, b string"
    )
    assert_rows(records_df, [("1", "2"), ("3", None)])


def test_map_lines_propagates_callback_errors(spark):
    with pytest.raises(Exception, match="invalid literal"):
        map_lines(
            create_lines_df(spark, ["x"]), lambda line: (int(line),), "n int"
        ).collect()


@given(
    st.lists(st.sampled_from([b"a", b"bc", b"\n", b"\r"])).map(b"".join),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_lines_are_independent_of_split_boundaries(content, range_bytes, chunk_bytes):
    lines = []
    for start in range(0, len(content), range_bytes):
        chunks = map(
            bytes, itertools.batched(content[max(start - 1, 0) :], chunk_bytes)
        )
        blocks = iter_line_blocks(chunks, start, start + range_bytes)
        lines += [line for block in blocks for line in split_lines(block).to_pylist()]
    expected = content.removesuffix(b"\n").split(b"\n") if content else []
    assert lines == [line.removesuffix(b"\r") for line in expected]


@pytest.mark.parametrize("range_bytes", [1, 400, None])
def test_skips_one_header_per_file_regardless_of_partitioning(
    spark, tmp_path, range_bytes
):
    bodies = {
        f"{size}.csv": ["h" if i % 7 == 0 else f"{size}-{i}" for i in range(size)]
        for size in (0, 1, 2, 9, 300)
    }
    write_files(
        tmp_path, {name: "\n".join(["h", *body, ""]) for name, body in bodies.items()}
    )
    lines_df = read_lines_from_files(
        list_files(spark, tmp_path), skip_header=True, range_bytes=range_bytes
    )
    assert_rows(lines_df, [(line,) for body in bodies.values() for line in body])
    assert_rows(lines_df.filter("value LIKE '2-%'"), [("2-1",)])


@pytest.mark.parametrize(
    ("pattern", "numbers"),
    [
        ("", "012345"),
        ("*.csv", "012"),
        ("_x.csv", "1"),
        ("_dir", "3"),
        ("*/x.csv", "34"),
        ("[_.]?.{csv,txt}", "125"),
    ],
)
def test_read_lines_includes_hidden_files_and_preserves_bom(
    spark, tmp_path, pattern, numbers
):
    names = ["x.csv", "_x.csv", ".x.csv", "_dir/x.csv", "a b/x.csv/part", "_y.txt"]
    root = write_files(
        tmp_path,
        {name: f"{BYTE_ORDER_MARK}{number}\n" for number, name in enumerate(names)},
    )
    assert_rows(
        read_lines(spark, f"{root}/{pattern}"),
        [(BYTE_ORDER_MARK + number,) for number in numbers],
    )


def test_read_lines_ignores_spark_checksum_files(spark, tmp_path):
    create_lines_df(spark, ["a"]).write.text(f"{tmp_path}/out")
    assert_rows(read_lines(spark, f"{tmp_path}/out"), [("a",)])


def test_read_first_matching_file_includes_hidden_files(spark, tmp_path):
    root = write_files(tmp_path, {"_Quay.csv": "first\n", "aQuay.csv": "second\n"})
    assert_rows(text_files.read_first_matching_file(spark, root, "Quay"), [("first",)])


@pytest.mark.parametrize("range_bytes", [4, None])
def test_loads_gzipped_and_uncompressed_people_files_together(
    spark, tmp_path, database, range_bytes
):
    utf8 = 'h\r\nñ,"a,b\r\n\nx,,2,3,4,5'.encode()
    latin1 = "h\nñ\n".encode() + b"\xf1\n"
    files = {
        "_a.csv": utf8,
        "x/.a.csv.gz": gzip.compress(utf8[:4]) + gzip.compress(utf8[4:]),
        "l.csv": latin1,
    }
    files |= {
        "cut.csv.gz": gzip.compress(utf8)[:-3],
        "plain.csv.gz": utf8,
        "none.csv.gz": b"",
    }
    root = write_files(
        tmp_path, files | {"none.csv": b"", "a.CSV": utf8, "a.csv.bak": utf8}
    )

    records = [
        (2, "ñ", '"a', "b", None, None),
        (3, "", None, None, None, None),
        (4, "x", "", "2", "3", "4"),
    ]
    expected = [
        (name, *record) for name in ("_a.csv", "x/.a.csv.gz") for record in records
    ]
    expected += [
        ("l.csv", 2, "Ã±", None, None, None, None),
        ("l.csv", 3, "ñ", None, None, None, None),
    ]
    assert_rows(
        load_people_files(spark, root, f"{database}.people", range_bytes), expected
    )
    rejected = [
        ("cut.csv.gz", "cut_short"),
        ("none.csv.gz", "cut_short"),
        ("plain.csv.gz", "not_gzip"),
    ]
    assert_rows(spark.table(f"{database}.people_rejected"), rejected)


def test_read_lines_supports_compressed_files(spark, tmp_path):
    write_files(tmp_path, {"a.csv.gz": gzip.compress(b"h\nx\r\n")})
    assert_rows(read_lines(spark, f"{tmp_path}/*.gz", skip_header=True), [("x",)])


def test_publishing_appends_every_line(spark, tmp_path):
    pattern = write_files(tmp_path / "in", FILES) + "/file-*.csv"
    topic = f"{tmp_path}/topic"
    text_files.text_to_topic(spark, pattern, topic)
    text_files.text_to_topic(spark, pattern, topic)
    assert_rows(read_topic(spark, topic), zip(["h", "a", "", "h", "h", "b\rc"] * 2))


@pytest.mark.parametrize(
    "pattern", ["missing-*.csv", "file-3.*", "missing.csv", "*.CSV"]
)
def test_raises_when_pattern_matches_no_files(spark, tmp_path, pattern):
    with pytest.raises(FileNotFoundError):
        text_files.text_to_topic(
            spark, f"{write_files(tmp_path, FILES)}/{pattern}", f"{tmp_path}/topic"
        )


def test_text_to_table_overwrites_only_on_success(spark, tmp_path):
    pattern = (
        write_files(tmp_path, {"names.csv": "h\nKS,F,1923,Ada,654,11/28/2016\n"})
        + "/*.csv"
    )
    text_files.text_to_table(spark, pattern)
    text_files.text_to_table(spark, pattern)
    with pytest.raises(Exception, match="cannot hold KS"):
        text_files.text_to_table(spark, pattern, schema="state:INTEGER")
    assert_rows(
        spark.table("lake.usa_names"), [("KS", "F", "1923", "Ada", "654", "11/28/2016")]
    )


def test_json_round_trips_with_explicit_schema(spark, tmp_path, database):
    text_files.lines_to_json(
        spark,
        write_files(tmp_path / "in", {"p.csv": "Lima,A\rna\r\n\n"}),
        f"{tmp_path}/json",
    )
    df = text_files.json_to_table(
        spark, f"{tmp_path}/json", f"{database}.people", "location:STRING,name:STRING"
    )
    assert_rows(df, [("Lima", "A\rna"), ("", None)])


def test_extract_episode_reads_first_matching_top_level_file(spark, tmp_path):
    script = "index,season,episode\n0,1,1,Opening,Kim,Wait, what?\n1,01,1\r\n2,1,2,Second,Al,Again\n"
    root = write_files(
        tmp_path,
        {"A/Quay.csv": "7,1,1\n", "Quay [1].csv": script, "Quay2.csv": "8,1,1\n"},
    )
    episode_df = text_files.extract_episode(
        spark, root, "Quay", run_at=datetime(2020, 5, 7, 2, 30, tzinfo=UTC)
    )
    expected = [
        ("0", "1", "1", "Opening", "Kim", "Wait"),
        ("1", "01", "1\r", None, None, None),
    ]
    assert_rows(episode_df, [(*fields, "20200506") for fields in expected])
    assert_rows(text_files.extract_episode(spark, root, "quay"), [])
