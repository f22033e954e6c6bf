"""Test models against exact solutions or by their accuracy on held-out data."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from loadbay import sql_fragments as sql
from loadbay.models import closure, repair, tagging, themes, users
from loadbay.reports import threads
from loadbay.sources.datasets import NAME_FIELDS, SCHEMAS
from tests.brute_force import exact_page_rank
from tests.support import (
    make_answer,
    assert_rows,
    require_data_folder,
    create_df,
    make_question,
    collect_rows,
    run_sql,
    write_datasets,
)


def test_adjusted_scores_match_least_squares_solution_on_skewed_data(spark, tmp_path):
    rng = random.Random(6)
    samples = [
        (rng.randrange(36), rng.randrange(40), rng.randint(-5, 30)) for _ in range(400)
    ]
    samples += [
        (hot_key, hot_key, 50 - 3 * hot_key)
        for hot_key in range(30)
        for _ in range(int(1.37**hot_key))
    ]
    invalid_answers = [
        make_answer(-1, "NA", parent=0),
        make_answer(-2, "1", parent=None),
        make_answer(-3, "1", score="NA", parent=0),
    ]
    answers = [
        make_answer(i, str(user), score=str(score), parent=thread)
        for i, (user, thread, score) in enumerate(samples)
    ]

    user_ids, thread_ids, scores = map(np.array, zip(*samples))
    design = np.hstack([np.eye(36)[user_ids], np.eye(40)[thread_ids]])
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(76), design.T @ (scores - scores.mean())
    )
    rows = collect_rows(
        users.user_adjusted_scores(
            spark, write_datasets(tmp_path, answers=answers + invalid_answers)
        )
    )
    assert len(rows) == 36
    for user, *metrics in rows:
        user_scores = scores[user_ids == int(user)]
        assert metrics == pytest.approx(
            [len(user_scores), user_scores.mean(), scores.mean() + effects[int(user)]],
            rel=1e-7,
        )


def test_authority_rank_matches_exact_page_rank_on_generated_data(spark):
    data_dir = require_data_folder("sf0.001")
    expected = exact_page_rank(run_sql(data_dir, threads.ANSWER_LINKS_SQL))
    assert dict(
        collect_rows(threads.user_authority_rank(spark, data_dir))
    ) == pytest.approx(expected, rel=1e-7)


def test_forecasts_outperform_global_mean_baseline(spark):
    data_dir = require_data_folder("sf0.1")
    baseline_sql = f"SELECT avg(score) FROM {sql.CURRENT_ANSWERS} WHERE year < '2020' AND userid IS NOT NULL"
    _, weights, actual, forecast = map(
        np.array, zip(*collect_rows(users.user_score_forecast(spark, data_dir)))
    )
    assert weights @ abs(actual - forecast) < 0.75 * (
        weights @ abs(actual - run_sql(data_dir, baseline_sql)[0][0])
    )


def test_forecasts_are_finite_and_have_no_target_leakage(spark, tmp_path):
    train_rows = [
        make_answer(i, user, score=score)
        for i, (user, score) in enumerate(zip("aabbc", ["1", "3", "1e999", "9", "0"]))
    ]

    def get_forecasts(score: str) -> list[tuple]:
        test_rows = [
            make_answer(10 + i, user, "2020-01-01", score)
            for i, user in enumerate("abz")
        ]
        data_dir = write_datasets(tmp_path / score, answers=train_rows + test_rows)
        return sorted(
            collect_rows(
                users.user_score_forecast(spark, data_dir).select("userid", "forecast")
            )
        )

    low_score_forecasts = get_forecasts("1")
    assert low_score_forecasts == get_forecasts("100")
    assert [
        user for user, forecast in low_score_forecasts if np.isfinite(forecast)
    ] == ["a", "b"]


def test_user_segments_converge_to_compact_clusters(spark):
    rows = np.array(
        [
            row[1:]
            for row in collect_rows(
                users.user_segments(spark, require_data_folder("sf0.01"))
            )
        ]
    )
    points = np.sign(rows[:, :4]) * np.log1p(abs(rows[:, :4]))
    segments = rows[:, 4].astype(int)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_closed_questions_get_higher_probabilities(spark):
    _, closed, p = map(
        np.array,
        zip(
            *collect_rows(
                closure.question_closure_model(spark, require_data_folder("sf0.01"))
            )
        ),
    )
    assert ((0 <= p) & (p <= 1)).all()
    assert (p[closed][:, None] > p[~closed]).mean() >= 0.8
    assert p.mean() == pytest.approx(closed.mean(), abs=0.04)


def test_tag_suggestions_outperform_popularity_baseline(spark):
    data_dir = require_data_folder("sf0.01")
    true_tags = defaultdict(set)
    suggested = defaultdict(dict)
    for id, tag in run_sql(data_dir, f"FROM {sql.TAGS}"):
        true_tags[id].add(tag)
    for id, rank, tag in collect_rows(
        tagging.question_tag_suggestions(spark, data_dir)
    ):
        suggested[id][tag] = rank
    assert all(sorted(ranks.values()) == [1, 2, 3] for ranks in suggested.values())

    tag_counts = Counter(
        tag for id, tags in true_tags.items() if id not in suggested for tag in tags
    )
    top_tags = {tag for tag, _ in tag_counts.most_common(3)}
    n_hits = sum(bool(true_tags[id] & set(tags)) for id, tags in suggested.items())
    assert n_hits >= 2.5 * sum(bool(true_tags[id] & top_tags) for id in suggested)


def test_suggests_only_training_tags_for_question_without_text(spark, tmp_path):
    questions = [
        make_question(1, landed="2018-01-01", text=("a", "b")),
        make_question(2, text=(None, None)),
    ]
    data_dir = write_datasets(
        tmp_path,
        questions=questions,
        question_tags=[(1, " X"), (1, "y"), (2, "unseen")],
    )
    assert_rows(
        tagging.question_tag_suggestions(spark, data_dir), [(2, 1, "x"), (2, 2, "y")]
    )


def test_sparse_join_ranks_all_tags_exactly(spark):
    gains = [(None, tag, 0.01 * i) for i, tag in enumerate("abcdef")] + [
        ("x", "a", 0.5),
        ("y", "b", 0.035),
    ]
    model_df = create_df(spark, gains, "word string, tag string, gain double")
    questions_df = create_df(
        spark, [(1, ["y", "unknown", "x"]), (2, [])], "id bigint, words array<string>"
    )
    expected = [
        (id, *ranked_tag)
        for id, tags in [(1, "afb"), (2, "fed")]
        for ranked_tag in enumerate(tags, 1)
    ]
    assert_rows(tagging.suggest_tags(model_df, questions_df), expected)


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    rng = random.Random(7)

    def generate_text(topic: str) -> tuple[str, str]:
        topic_words, common_words = (
            [f"{stem}{rng.randrange(8)}" for _ in range(6)] for stem in (topic, "any")
        )
        return " ".join(topic_words).upper(), f"<p>{' '.join(common_words)}</p>"

    questions = [
        make_question(i, score=str(i % 3), text=generate_text("xyz"[i % 3]))
        for i in range(300)
    ]
    rows = collect_rows(
        themes.question_topics(
            spark, write_datasets(tmp_path, questions=questions), n_themes=3
        )
    )
    actual = sorted(
        (*{word[0] for word in words.split()}, year, n, mean)
        for _, words, year, n, mean in rows
    )
    assert actual == [
        ("x", "2019", 100, 0.0),
        ("y", "2019", 100, 1.0),
        ("z", "2019", 100, 2.0),
    ]


def corrupt_line(line: str, kind: int) -> tuple[str, tuple]:
    """Apply one of 13 synthetic corruptions to a birth-name line. Return it with its expected fields and surplus."""
    fields = line.split(",")
    surplus = "revised,again" if kind in (10, 11) else None
    if kind < 6:
        fields[kind] = None
    elif kind in (6, 7):
        fields[3] += ", Jr"
    elif kind in (8, 9):
        fields[4] = "1,204"
    elif kind == 10:
        fields[3] = "?#?"
    csv_fields = [
        f'"{field}"' if kind in (7, 9) and "," in field else field
        for field in fields
        if field
    ]
    return (";" if kind == 12 else ",").join(csv_fields + [surplus] * bool(surplus)), (
        *fields,
        surplus,
    )


def test_repairs_held_out_lines_for_every_corruption_type(spark):
    pattern = r"[A-Z]{2},[FM],\d{4},[A-Z][a-z]+,\d{1,3},\d\d/\d\d/\d{4}"
    lines = [
        line
        for _, _, line in run_sql(require_data_folder("sf0.01"), "FROM name_lines")
        if re.fullmatch(pattern, line)
    ]
    lines[:260], expected = zip(
        *(corrupt_line(line, i % 13) for i, line in enumerate(lines[:260]))
    )

    lines_df = create_df(
        spark, [("f", i, line) for i, line in enumerate(lines)], SCHEMAS["name_lines"]
    )
    repaired = {
        row[1]: row[3:]
        for row in collect_rows(repair.repair_lines(lines_df, NAME_FIELDS))
    }
    assert set(repaired) == set(range(260))
    errors_by_kind = Counter(
        i % 13 for i, fields in enumerate(expected) if repaired[i] != fields
    )
    assert (
        max(errors_by_kind.values(), default=0) <= 1
        and errors_by_kind.total() <= 0.03 * 260
    )


def test_every_user_with_valid_score_is_assigned_a_segment(spark, odd_dir):
    features_sql = f"""
        SELECT userid, count(*) FILTER (source = 'answers'), count(*) FILTER (source = 'questions'),
               coalesce(avg(score) FILTER (source = 'answers'), 0),
               coalesce(avg(score) FILTER (source = 'questions'), 0)
        FROM {sql.CURRENT_POSTS} WHERE userid IS NOT NULL AND score IS NOT NULL GROUP BY userid"""
    segments_df = users.user_segments(spark, odd_dir).filter("segment BETWEEN 0 AND 4")
    assert_rows(segments_df.drop("segment"), run_sql(odd_dir, features_sql))


def test_closure_model_falls_back_to_base_rate_for_single_class_training_data(
    spark, tmp_path
):
    questions = [
        make_question(1, landed="2018-01-01"),
        make_question(2, closed="2019-07-01", text=(None, None)),
    ]
    predictions_df = closure.question_closure_model(
        spark, write_datasets(tmp_path, questions=questions)
    )
    assert_rows(predictions_df, [(2, True, 1 / 3)])


def test_repairs_fields_with_quoted_commas(spark, odd_dir):
    repaired_df = repair.shifted_field_repair(spark, odd_dir).filter(
        "name = 'Ann, Marie' OR location = 'La Paz, BO'"
    )
    expected = [
        ("name_lines", "quoted_comma", "7"),
        *[("people_lines", "quoted_comma", None)] * 2,
    ]
    assert_rows(repaired_df.select("source", "damage", "number"), expected)
