"""Test reports and data quality checks on a small synthetic Q&A dataset against hand-computed results.

Question 10 is corrected in 2020 and answer 2 in 2019. Answer 5 is duplicated, 6 has no parent and 7 an unknown one.
"""

import json
from datetime import date, datetime

import pytest

from loadbay.plans import conversions, tables, thread_documents
from loadbay.quality import columns, lines, posts, reconciliation, uploads
from loadbay.reports import names, people, scores, scripts, tags, threads, users
from tests.support import (
    make_answer,
    assert_rows,
    make_question,
    run_cases_concurrently,
    write_datasets,
)

LANDED_AT = datetime(2019, 6, 1)
SITE_DATASETS = {
    "questions": [
        make_question(10, "ann", "2019-05-31T00:00:00Z", "2", "NA", text=("T", "old")),
        make_question(
            10,
            "ann",
            "2019-05-31T00:00:00Z",
            "4",
            "2020-01-01T00:00:00Z",
            "2020-02-01",
            ("T", 'é "a"\n'),
        ),
        make_question(20, "NA", "2018-01-01T00:00:00Z", "9pts", "", text=(None, None)),
    ],
    "answers": [
        make_answer(1, "bob", "2019-05-31T00:01:00Z", "6", 10),
        make_answer(2, "bob", "2019-05-30T23:00:00Z", "0", 10),
        make_answer(2, "bob", "2019-05-30T23:00:00Z", "6", 10, "2019-07-01"),
        make_answer(3, "bob", "2019-05-31", "0", 10),
        make_answer(4, "bob", "2020-01-05T00:00:00Z", "8", 10, "2020-01-05"),
        make_answer(5, "ann", "2018-02-01T00:00:00Z", "-1", 20),
        make_answer(5, "ann", "2018-02-01T00:00:00Z", "-1", 20),
        make_answer(6, " 7", None, "NA", None),
        make_answer(7, None, "2019-05-31T12:00:00Z", None, 99),
    ],
    "question_tags": [
        (10, " A"),
        (10, "a"),
        (10, "b"),
        (20, "a"),
        (20, ""),
        (30, "a"),
        (30, "b"),
        (40, "c"),
    ],
    "name_lines": [
        ("n", line_number, line)
        for line_number, line in enumerate(
            [
                "TX,F,1990,Header,1,",
                'TX,F,1990,"Ada",30,02/29/2016\r',
                "NY,F,1990,Ada,30,02/30/2016",
                "NY,F,1990,Kim,20,",
                "NY,M,1990,Kim,0,",
                'NY,M,1990,"Al, Jr",5,',
                "",
            ]
        )
    ],
    "people_lines": [
        ("p", line_number, line)
        for line_number, line in enumerate(
            [
                "Lima,A,30,c,Mocha\r",
                " Lima,B,x,c,mocha ",
                "Lima,C,,c,latte",
                "few",
                "few",
            ]
        )
    ],
    "script_lines": [
        ("s", 1, "i,s,e,n,a,l"),
        ("s", 2, "0,01, 2,N,Kim,So, go on"),
        ("s", 3, "1,1,2,N,Kim,No"),
    ],
    "topic_messages": [
        (1, LANDED_AT, "few"),
        (1, LANDED_AT, "few"),
        (2, LANDED_AT, "?"),
        (3, LANDED_AT, "Lima,A,30,c,Mocha"),
    ]
    + [(4, LANDED_AT, "Lima,C,,c,latte"), (5, LANDED_AT, "Lima,C,,c,latte")],
    "load_manifest": [
        (
            "T",
            "d",
            json.dumps(
                [{"name": "Id", "type": "INTEGER"}, {"name": "Day", "type": "DATE"}]
            ),
        )
    ],
    "csv_uploads": [
        ("sound", "T", '"id",DAY\r\n1,2020-02-29\r\n\r\n,'),
        ("faulty", "T", 'Id, Day,x\n1,2021-02-29\n2,\n3,"'),
        ("empty", "T", ""),
        ("other", "Unknown", "x"),
    ],
    "bucket_objects": [
        ("data/a.csv", LANDED_AT, b"\xf1"),
        ("data2/a.csv", LANDED_AT, "ñ".encode()),
        ("data/b.csv", LANDED_AT, b""),
    ],
    "remote_files": [("a.csv", b"\xc3"), ("c", b"")],
}


def make_thread_row(question_fields: dict, tag_list: list, *answers: tuple) -> tuple:
    answer_keys = ("id", "owneruserid", "creationdate", "score", "body")
    document = question_fields | {
        "tags": tag_list,
        "answers": [dict(zip(answer_keys, (*fields, ""))) for fields in answers],
    }
    return question_fields["id"], json.dumps(
        document, ensure_ascii=False, separators=(",", ":")
    )


EXPECTED = {
    scores.user_year_presence_flags: [
        ("bob", "2019", 3.0, None, 4, 0, True, False),
        ("bob", "2020", 8.0, None, 1, 0, True, False),
        ("ann", "2018", -1.0, None, 2, 0, True, False),
        ("ann", "2019", None, 3.0, 0, 2, False, True),
    ],
    scores.report_change_diff: [
        ("answers", "bob", "2020", "added", None, 8.0),
        ("questions", "ann", "2019", "changed", 2.0, 4.0),
    ],
    users.top_users_per_year: [("2019", 1, "bob", 3, 4.0)],
    users.user_score_trend: [
        ("ann", "2018", -1.0, None, None, -1.0),
        ("bob", "2019", 4.0, None, None, 4.0),
        ("bob", "2020", 8.0, "2019", 4.0, 5.0),
    ],
    users.user_year_median_scores: [
        ("ann", "2018", -1.0, None),
        ("ann", "2019", None, 4.0),
        ("bob", "2019", 6.0, None),
        ("bob", "2020", 8.0, None),
    ],
    users.year_score_rollup: [
        ("answers", "2018", 1, -1.0, 1, -1.0),
        ("answers", "2019", 3, 4.0, 1, 4.0),
        ("answers", "2020", 1, 8.0, 1, 8.0),
        ("answers", "all", 5, 3.8, 2, 2.0),
        ("questions", "2019", 1, 4.0, 1, 4.0),
        ("questions", "all", 1, 4.0, 1, 4.0),
        ("all", "2018", 1, -1.0, 1, -1.0),
        ("all", "2019", 4, 4.0, 2, 4.0),
        ("all", "2020", 1, 8.0, 1, 8.0),
        ("all", "all", 6, 23 / 6, 2, 3.25),
    ],
    users.user_cohort_retention: [
        ("2018", "2018", 1, 1.0),
        ("2018", "2019", 1, 1.0),
        ("2019", "2019", 1, 1.0),
        ("2019", "2020", 1, 1.0),
    ],
    tags.tag_year_scores: [
        ("a", "2018", 0, 1, None, -1.0),
        *((tag, "2019", 1, 3, 4.0, 4.0) for tag in "ab"),
        *((tag, "2020", 0, 1, None, 8.0) for tag in "ab"),
    ],
    tags.tag_top_answerers: [
        ("a", 1, "bob", 20.0, 4),
        ("a", 2, "ann", -1.0, 1),
        ("b", 1, "bob", 20.0, 4),
    ],
    tags.tag_pair_counts: [("a", "b", 2, 4 / 3)],
    threads.question_answer_summary: [
        (10, 4, 4, 8.0, 60),
        (20, 1, 5, -1.0, 31 * 86_400),
    ],
    threads.user_communities: [("ann", "ann", 2), ("bob", "ann", 2), (" 7", " 7", 1)],
    tables.query_to_table: [("a", 2, 5, 0), ("b", 1, 4, 0)],
    thread_documents.thread_documents_to_topic: [
        make_thread_row(
            {"id": 10, "owneruserid": "ann", "creationdate": "2019-05-31T00:00:00Z"}
            | {
                "closeddate": "2020-01-01T00:00:00Z",
                "score": "4",
                "title": "T",
                "body": 'é "a"\n',
            },
            ["a", "b"],
            (1, "bob", "2019-05-31T00:01:00Z", "6"),
            (2, "bob", "2019-05-30T23:00:00Z", "6"),
            (3, "bob", "2019-05-31", "0"),
            (4, "bob", "2020-01-05T00:00:00Z", "8"),
        ),
        make_thread_row(
            {
                "id": 20,
                "owneruserid": "NA",
                "creationdate": "2018-01-01T00:00:00Z",
                "closeddate": "",
                "score": "9pts",
            },
            ["a"],
            (5, "ann", "2018-02-01T00:00:00Z", "-1"),
        ),
    ],
    posts.score_cast_failures: [("questions", 20, "9pts", LANDED_AT)],
    posts.report_input_audit: [
        ("answers", "2018", 2, 2, 0, 0, 0, 0, 1),
        ("answers", "2019", 5, 4, 1, 0, 0, 1, 1),
        ("answers", "2020", 1, 1, 0, 0, 0, 0, 0),
        ("answers", "other", 1, 0, 0, 1, 0, 0, 0),
        ("questions", "2018", 1, 0, 0, 0, 1, 1, 0),
        ("questions", "2019", 2, 2, 0, 0, 0, 0, 1),
    ],
    posts.orphan_post_check: [
        ("before_question", 2, 10),
        ("no_parent", 6, None),
        ("unknown_parent", 7, 99),
        ("unknown_tagged_question", 30, 30),
        ("unknown_tagged_question", 40, 40),
    ],
    posts.late_arrival_report: [
        ("answers", "2019-06", 6, 2, 2, 1, 485 * 86_400),
        ("answers", "2020-01", 1, 0, 0, 0, 0),
        ("questions", "2019-06", 2, 0, 1, 1, 516 * 86_400),
    ],
    posts.post_correction_report: [
        *(("answers", field, 7, 0, None) for field in ("owneruserid", "creationdate")),
        *(
            ("questions", field, 2, 0, None)
            for field in ("owneruserid", "creationdate")
        ),
        ("answers", "score", 7, 1, 30 * 86_400),
        ("questions", "score", 2, 1, 245 * 86_400),
    ],
    posts.owner_spelling_variants: [("7", " 7", 1, 0)],
    columns.post_column_profile: [
        ("answers", "owneruserid", 9, 1, 0, 0, 0, 3, 3),
        ("answers", "creationdate", 9, 1, 0, 0, 0, 6, 20),
        ("answers", "score", 9, 1, 0, 1, 0, 5, 2),
        ("answers", "body", 9, 0, 9, 0, 0, 1, 0),
        ("questions", "owneruserid", 3, 0, 0, 1, 0, 2, 3),
        ("questions", "creationdate", 3, 0, 0, 0, 0, 2, 20),
        ("questions", "closeddate", 3, 0, 1, 1, 0, 3, 20),
        ("questions", "score", 3, 0, 0, 0, 0, 3, 4),
        ("questions", "title", 3, 1, 0, 0, 0, 1, 1),
        ("questions", "body", 3, 1, 0, 0, 1, 2, 6),
        ("question_tags", "tag", 8, 0, 1, 0, 0, 5, 2),
    ],
    columns.column_type_suggestions: [
        ("answers", "owneruserid", "STRING", "NULLABLE", 8, 0),
        ("answers", "creationdate", "STRING", "NULLABLE", 8, 0),
        ("answers", "score", "INTEGER", "NULLABLE", 7, 1),
        ("answers", "body", "STRING", "NULLABLE", 0, 0),
        ("questions", "owneruserid", "STRING", "NULLABLE", 2, 0),
        ("questions", "creationdate", "TIMESTAMP", "REQUIRED", 3, 0),
        ("questions", "closeddate", "TIMESTAMP", "NULLABLE", 1, 2),
        ("questions", "score", "STRING", "REQUIRED", 3, 0),
        ("questions", "title", "STRING", "NULLABLE", 2, 0),
        ("questions", "body", "STRING", "NULLABLE", 2, 0),
        ("question_tags", "tag", "STRING", "NULLABLE", 7, 0),
    ],
    names.names_typed_load: [
        ("TX", "F", 1990, "Ada", 30, date(2016, 2, 29)),
        ("NY", "F", 1990, "Ada", 30, None),
        ("NY", "F", 1990, "Kim", 20, None),
        ("NY", "M", 1990, "Kim", 0, None),
    ],
    names.names_top_per_year: [
        (1990, "F", 1, "Ada", 60, 0.75),
        (1990, "F", 2, "Kim", 20, 0.25),
        (1990, "M", 1, "Kim", 0, None),
    ],
    names.names_gender_align: [("Ada", 1990, 60, None), ("Kim", 1990, 20, 0)],
    people.people_coffee_by_location: [
        ("Lima", "mocha", 2, 2 / 3, 30.0),
        ("Lima", "latte", 1, 1 / 3, None),
    ],
    scripts.script_speaker_stats: [("s", 1, 2, "Kim", 2, 4, 1)],
    lines.line_width_audit: [
        ("name_lines", "n", 7, 1, 0, 5, 1, 1, 7),
        ("people_lines", "p", 5, 0, 2, 3, 0, 0, 5),
        ("script_lines", "s", 3, 0, 0, 2, 1, 0, 7),
    ],
    uploads.csv_file_validation: [
        ("sound", "T", 2, 0, True),
        ("faulty", "T", 3, 2, False),
        ("empty", "T", 0, 0, True),
    ],
    uploads.csv_header_drift: [("faulty", 2, "Day", " Day"), ("faulty", 3, None, "x")],
    reconciliation.delivery_reconciliation: [
        ("a.csv", "truncated", 2, 1),
        ("b.csv", "missing", 0, None),
        ("c", "unexpected", None, 0),
    ],
    reconciliation.publish_reconciliation: [
        ("few", 2, 1, "lost"),
        (" Lima,B,x,c,mocha ", 1, 0, "lost"),
        ("?", 0, 1, "foreign"),
        ("Lima,C,,c,latte", 1, 2, "doubled"),
    ],
    conversions.decode_text: [
        ("data/a.csv", "ISO-8859-1", "ñ", 1),
        ("data2/a.csv", "UTF-8", "ñ", 1),
        ("data/b.csv", "UTF-8", "", 0),
    ],
    conversions.local_date_archive: [("20190531", 5, 51, LANDED_AT, LANDED_AT)],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_datasets(tmp_path_factory.mktemp("site"), **SITE_DATASETS)

    def check_query(query) -> None:
        assert_rows(query(spark, data_dir), EXPECTED[query])

    return run_cases_concurrently(
        request, spark, test_query_gives_the_rows_worked_out_by_hand, check_query
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_gives_the_rows_worked_out_by_hand(results, query):
    results[query].result()
