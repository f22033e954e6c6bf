"""Test individual steps of the report, text and delivery jobs on synthetic data against hand-computed results."""

from datetime import datetime

import pytest

from loadbay.plans import report_steps, text_steps
from tests.support import (
    make_answer,
    assert_rows,
    make_question,
    run_cases_concurrently,
    write_datasets,
)

NIGHT = datetime(2020, 3, 2, 1)
NOON = datetime(2020, 3, 2, 12)
ANSWERS = [
    (1, "ann", "2019-05-31", "1"),
    (1, "ann", "2019-05-31", "1"),
    (2, "ann", "2019", "1e1"),
    (3, "ann", "05/31/2019", "9pts"),
    (4, None, "2019-01-01", "-2.5"),
    (5, "bob", None, "NA"),
    (6, "bob", "", None),
]
OBJECTS = ["data/a.csv", "data2/a.csv.bak", "data/old/b.csv", "data/C.CSV", "top.csv"]
DATASETS = {
    "answers": [make_answer(*row) for row in ANSWERS],
    "questions": [
        make_question(10, "ann", score="3", text=("", 'é "a"\r\nb\rc\n')),
        make_question(11, None, score="5", text=("", '\r"\n')),
        make_question(12, "bob", score="7", text=("", None)),
    ],
    "people_lines": [("p", 1, 'Lima,"A",,red,mocha\r'), ("p", 2, "few")],
    "name_lines": [("n", 1, 'NY,M,1990,"Al, Jr",5,01/02/2016'), ("n", 2, "")],
    "script_lines": [
        ("s", 1, '0,01, 1,N,Kim,"So, go on"'),
        ("s", 2, "1,1.0,1,N,Kim,No"),
        ("s", 3, "2,1"),
    ],
    "bucket_objects": [(name, NOON, b"") for name in OBJECTS],
    "topic_messages": [(1, NIGHT, ""), (2, NOON, "")],
}
# Null join keys never match, so posts without an owner produce one row for each side of the join.
EXPECTED_REPORT = [
    ("ann", "2019", 4.0, 3.0),
    (None, "2019", -2.5, None),
    (None, "2019", None, 5.0),
    ("bob", "2019", None, 7.0),
]
ANSWERS_WITH_DIGIT = [
    (1, "ann", "2019", "1"),
    (1, "ann", "2019", "1"),
    (2, "ann", "2019", "1e1"),
    (3, "ann", "05/31/2019", "9pts"),
    (4, None, "2019", "-2.5"),
]
FIRST_LINE = ("s", 1, "0", "01", " 1", "N", "Kim", '"So')
EXPECTED = {
    report_steps.stored_answers: ANSWERS,
    report_steps.keyed_answers: [
        *ANSWERS_WITH_DIGIT,
        (5, "bob", None, "NA"),
        (6, "bob", "", None),
    ],
    report_steps.answers_with_digit: ANSWERS_WITH_DIGIT,
    report_steps.answer_years: [
        (1, "2019-05-31", "2019"),
        (1, "2019-05-31", "2019"),
        (2, "2019", "2019"),
        (3, "05/31/2019", "05/31/2019"),
        (4, "2019-01-01", "2019"),
        (5, None, None),
        (6, "", ""),
    ],
    report_steps.answer_digit_tests: [
        (1, "1", True),
        (1, "1", True),
        (2, "1e1", True),
        (3, "9pts", True),
        (4, "-2.5", True),
        (5, "NA", False),
        (6, None, None),
    ],
    report_steps.answer_score_values: [
        (1, "1", 1.0),
        (1, "1", 1.0),
        (2, "1e1", 10.0),
        (3, "9pts", None),
        (4, "-2.5", -2.5),
        (5, "NA", None),
        (6, None, None),
    ],
    report_steps.answer_group_sizes: [
        ("ann", "2019", 3),
        ("ann", "05/31/2019", 1),
        (None, "2019", 1),
        ("bob", None, 1),
        ("bob", "", 1),
    ],
    report_steps.answer_means: [("ann", "2019", 4.0), (None, "2019", -2.5)],
    report_steps.joined_means: EXPECTED_REPORT,
    report_steps.report_from_query_text: EXPECTED_REPORT,
    report_steps.exported_report: EXPECTED_REPORT,
    report_steps.leading_means: [
        ("ann", "2019", 4.0),
        (None, "2019", -2.5),
        (None, "2019", 5.0),
        ("bob", "2019", 7.0),
    ],
    text_steps.strip_quotes_crlf: [(10, "é ab\rc\n", 4), (11, "", 3), (12, None, None)],
    text_steps.people_pieces: [
        ("p", 1, 0, "Lima"),
        ("p", 1, 1, '"A"'),
        ("p", 1, 2, ""),
        ("p", 1, 3, "red"),
        ("p", 1, 4, "mocha\r"),
        ("p", 2, 0, "few"),
    ],
    text_steps.people_fields: [
        ("p", 1, "Lima", '"A"', "", "red", "mocha\r"),
        ("p", 2, "few", None, None, None, None),
    ],
    text_steps.people_documents: [
        (
            "p",
            1,
            r'{"location":"Lima","name":"\"A\"","age":"","color":"red","coffee":"mocha\r"}',
        ),
        ("p", 2, '{"location":"few"}'),
    ],
    text_steps.published_people_lines: [('Lima,"A",,red,mocha',), ("few",)],
    text_steps.name_records: [
        ("n", 1, "NY", "M", "1990", "Al", " Jr", "5"),
        ("n", 2, "", *[None] * 5),
    ],
    text_steps.script_records: [
        FIRST_LINE,
        ("s", 2, "1", "1.0", "1", "N", "Kim", "No"),
        ("s", 3, "2", "1", None, None, None, None),
    ],
    text_steps.script_kept_text: [
        ("s", 1, '0,01, 1,N,Kim,"So'),
        ("s", 2, "1,1.0,1,N,Kim,No"),
        ("s", 3, "2,1"),
    ],
    text_steps.first_episodes: [FIRST_LINE],
    text_steps.object_segments: [
        ("data/a.csv", "data", "a.csv"),
        ("data2/a.csv.bak", "data2", "a.csv.bak"),
        ("data/old/b.csv", "data", "old"),
        ("data/C.CSV", "data", "C.CSV"),
        ("top.csv", "top.csv", None),
    ],
    text_steps.object_marker_tests: list(zip(OBJECTS, [True, True, True, False, True])),
    text_steps.deliverable_objects: [
        ("data/a.csv", "a.csv"),
        ("data2/a.csv.bak", "a.csv.bak"),
    ],
    text_steps.message_dates: [(1, NIGHT, "20200301"), (2, NOON, "20200302")],
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    data_dir = write_datasets(tmp_path_factory.mktemp("steps"), **DATASETS)

    def check_step(step):
        assert_rows(step(spark, data_dir), EXPECTED[step])

    return run_cases_concurrently(
        request, spark, test_a_step_gives_the_rows_worked_out_by_hand, check_step
    )


@pytest.mark.parametrize("step", EXPECTED, ids=lambda step: step.__name__)
def test_a_step_gives_the_rows_worked_out_by_hand(outcomes, step):
    outcomes[step].result()
