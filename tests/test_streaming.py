"""Streaming tests that restart each query between inputs and force it to replay its last micro-batch.

All inputs, including the malformed ones, are synthetic.
"""

import os
from datetime import datetime
from pathlib import Path

import pytest

from loadbay.functions.text import BYTE_ORDER_MARK
from loadbay.operators.sessions import find_adjacent_spans
from loadbay.reports.scores import REPORT_COLUMNS
from loadbay.schemas import schema_from_pairs
from loadbay.sinks.topics import read_topic
from loadbay.sources.datasets import SCHEMAS
from loadbay.sources.inbox import Inbox
from loadbay.streaming import files, messages, posts
from loadbay.streaming.runner import run_available_now, start
from tests.support import (
    make_answer,
    assert_rows,
    create_df,
    make_question,
    read_files,
    write_files,
)


class StreamHarness:
    """Test harness that manages the input, output and checkpoint folders of a streaming query."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.inbox = write_files(folder / "in box", {})
        self.out = str(folder / "out")

    def stream(self, dataset):
        return self.spark.readStream.schema(SCHEMAS[dataset]).parquet(
            write_files(self.folder / dataset, {})
        )

    def arrivals(self, pattern=""):
        return Inbox(
            self.spark, f"{self.inbox}/{pattern}", f"{self.folder}/announced"
        ).arrivals()

    def arrive(self, build_job, new_files=None, **datasets):
        write_files(self.folder / "in box", new_files or {})
        for name, rows in datasets.items():
            create_df(self.spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
                f"{self.folder}/{name}", mode="append"
            )
        run_available_now(
            self.spark, build_job(), f"{self.folder}/checkpoint", state_partitions=2
        )

    def crash_before_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash after the last micro-batch wrote its output."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_lines_are_published_exactly_once(spark, rig):
    def build_job():
        return files.publish_lines(rig.arrivals("*.csv"), rig.out)

    rig.arrive(build_job, {"1.csv": "h\r\n\na\n", "1.txt": "x\n"})
    rig.crash_before_last_commit()
    os.utime(
        write_files(Path(rig.inbox), {"dated long ago.csv": "h\nb"})
        + "/dated long ago.csv",
        (0, 0),
    )
    rig.arrive(
        build_job, {"_2.csv": f"{BYTE_ORDER_MARK}c", ".3.csv": "d", "empty.csv": ""}
    )
    rig.arrive(build_job)
    assert_rows(
        read_topic(spark, rig.out),
        zip(["h", "", "a", "h", "b", f"{BYTE_ORDER_MARK}c", "d"]),
    )


def test_running_stream_processes_files_from_later_polls(spark, rig):
    inbox = Inbox(spark, rig.inbox, f"{rig.folder}/announced")
    query = start(
        spark,
        files.publish_lines(inbox.arrivals(), rig.out),
        f"{rig.folder}/checkpoint",
    )
    try:
        write_files(Path(rig.inbox), {"_dir/later.csv": "a\n"})
        inbox.poll()
        query.processAllAvailable()
    finally:
        query.stop()
    inbox.feed(query)
    assert_rows(read_topic(spark, rig.out), [("a",)])


def test_append_records_skips_headers(spark, rig):
    def build_job():
        return files.append_records(rig.arrivals("*.csv"), rig.out, "a:STRING,b:STRING")

    rig.arrive(build_job, {"1.csv": 'h\n"x",y,z\nh\n', "2.csv": "h\n"})
    rig.crash_before_last_commit()
    rig.arrive(build_job, {"3.csv": "\n\n"})
    assert_rows(spark.read.parquet(rig.out), [("x", "y"), ("h", None), ("", None)])


def test_invalid_upload_is_rejected_without_stopping_stream(spark, rig):
    schema = schema_from_pairs("id:INTEGER")

    def build_job():
        return files.load_uploads(rig.arrivals(), schema, rig.out)

    rig.arrive(build_job, {"a/ñ 1.csv": "id\n1\n", "faulty.csv": "id\n2\nx\n"})
    rig.crash_before_last_commit()
    rig.arrive(build_job, {"2.csv": "id\n3\n"})
    tables = files.get_upload_tables(spark, rig.out, schema)
    assert_rows(tables.read("rows"), [("a/ñ 1.csv", 1), ("2.csv", 3)])
    assert_rows(tables.read("rejected"), [("faulty.csv", 1, 2, "bad_value", "id")])


def test_delivery_keeps_max_object_name_regardless_of_arrival_order(spark, rig):
    destination = rig.folder / "destination"

    def build_job():
        return files.deliver_arrivals(rig.arrivals(), "data", str(destination), rig.out)

    rig.arrive(build_job, {"data2/a.csv": "wins", "data/b.csv": "loses"})
    initial_mtime_ns = (destination / "a.csv").stat().st_mtime_ns
    rig.crash_before_last_commit()
    rig.arrive(
        build_job,
        {
            "data/a.csv": "loses",
            "data2/b.csv": "wins",
            "data/c.txt": "stays",
            "data/_e.csv": "",
        },
    )
    assert read_files(destination) == {
        "a.csv": b"wins",
        "b.csv": b"wins",
        "_e.csv": b"",
    }
    assert (destination / "a.csv").stat().st_mtime_ns == initial_mtime_ns
    receipts_df = files.get_receipt_tables(spark, rig.out).read("receipts")
    assert_rows(
        receipts_df.select("object_name"),
        [("data2/a.csv",), ("data2/b.csv",), ("data/_e.csv",)],
    )


EARLY_MESSAGE = (1, datetime(2020, 3, 8, 2, 59, 59), "a,b,c,d,ñ")
SAME_HOUR_MESSAGE = (2, datetime(2020, 3, 8, 2), "")
MUCH_LATER_MESSAGE = (3, datetime(2021, 1, 1), "")


def test_redelivered_messages_are_deduplicated_regardless_of_lateness(spark, rig):
    def build_job():
        return messages.forward_as_json(rig.stream("topic_messages"), rig.out)

    rig.arrive(
        build_job,
        topic_messages=[SAME_HOUR_MESSAGE, MUCH_LATER_MESSAGE, MUCH_LATER_MESSAGE],
    )
    rig.crash_before_last_commit()
    rig.arrive(build_job, topic_messages=[SAME_HOUR_MESSAGE])
    expected = [
        (id, timestamp, '{"location":""}')
        for id, timestamp, _ in (SAME_HOUR_MESSAGE, MUCH_LATER_MESSAGE)
    ]
    assert_rows(read_topic(spark, rig.out, messages.DOCUMENTS_SCHEMA), expected)


def test_late_messages_update_hourly_aggregates(spark, rig):
    def build_job():
        return messages.track_hourly_volume(rig.stream("topic_messages"), rig.out)

    rig.arrive(build_job, topic_messages=[EARLY_MESSAGE, MUCH_LATER_MESSAGE])
    rig.crash_before_last_commit()
    rig.arrive(build_job, topic_messages=[EARLY_MESSAGE, SAME_HOUR_MESSAGE])
    hourly_df = messages.get_volume_tables(spark, rig.out).read("hours")
    assert_rows(
        hourly_df,
        [(datetime(2020, 3, 8, 2), 3, 2, 10, 1), (datetime(2021, 1, 1), 1, 1, 0, 1)],
    )


def test_score_report_updates_from_answer_and_question_streams(spark, rig):
    def build_job():
        return posts.track_score_report(
            rig.stream("answers"), rig.stream("questions"), rig.out
        )

    rig.arrive(
        build_job,
        answers=[
            make_answer(1, score="1"),
            make_answer(2, None, score="7"),
            make_answer(3, "x", score="NA"),
        ],
    )
    rig.crash_before_last_commit()
    rig.arrive(
        build_job,
        answers=[make_answer(1, score="2")],
        questions=[make_question(1, score="4"), make_question(2, None, score="9")],
    )
    report_df = (
        posts.get_report_tables(spark, rig.out).read("report").select(*REPORT_COLUMNS)
    )
    assert_rows(
        report_df,
        [("u", "2019", 1.5, 4.0), (None, "2019", 7.0, None), (None, "2019", None, 9.0)],
    )


def test_stream_join_matches_answers_to_late_question_after_cluster_resize(spark, rig):
    cluster_sizes = [2, 400]
    assert list(map(posts.salts_for, cluster_sizes)) == [4, 20]

    def build_job():
        return posts.write_fast_answers(
            rig.stream("answers"), rig.stream("questions"), rig.out, cluster_sizes.pop()
        )

    timestamps = [
        "2019-01-01T11:59:59Z",
        "2019-01-01T12:00:00Z",
        "2019-01-02T12:00:00Z",
        "2019-01-02T12:00:01Z",
        "NA",
    ]
    answers = [
        make_answer(id, date=timestamp, parent=7)
        for id, timestamp in enumerate(timestamps)
    ]
    rig.arrive(build_job, answers=answers)
    rig.crash_before_last_commit()
    rig.arrive(
        build_job,
        answers=answers[:2],
        questions=[make_question(7, date=timestamps[1])] * 2,
    )
    assert_rows(spark.read.parquet(rig.out), [(7, 1, 0), (7, 2, 86_400)])


def test_late_answer_merges_two_sessions(spark, rig):
    def build_job():
        return posts.track_sessions(rig.stream("answers"), rig.out)

    def make_answers_at(*times):
        return [make_answer(1, date=f"2019-03-10T{time}Z") for time in times]

    def make_session(start_time, end_time, n_answers):
        return (
            "u",
            *(
                datetime.fromisoformat(f"2019-03-10T{time}")
                for time in (start_time, end_time)
            ),
            n_answers,
        )

    rig.arrive(build_job, answers=make_answers_at("01:50:00", "02:50:00", "03:20:01"))
    rig.crash_before_last_commit()
    rig.arrive(build_job, answers=make_answers_at("02:20:00", "02:50:00"))
    sessions_df = posts.get_session_tables(spark, rig.out).read("sessions")
    assert_rows(
        sessions_df,
        [
            make_session("01:50:00", "02:50:00", 3),
            make_session("03:20:01", "03:20:01", 1),
        ],
    )


def test_find_adjacent_spans_returns_only_sessions_within_gap_of_new_events(spark):
    def make_spans(*hour_ranges):
        return [
            ("u", datetime(2020, 1, 1, start), datetime(2020, 1, 1, end))
            for start, end in hour_ranges
        ]

    schema = "userid string, started_at timestamp_ntz, ended_at timestamp_ntz"
    stored_sessions = make_spans((0, 1), (4, 12), (15, 16), (20, 21))
    new_events = make_spans((8, 8), (19, 19))
    adjacent_df = find_adjacent_spans(
        create_df(spark, stored_sessions, schema),
        create_df(spark, new_events, schema),
        ["userid"],
        3_600,
    )
    assert_rows(adjacent_df, make_spans((4, 12), (20, 21)))
