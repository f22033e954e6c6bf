"""Check that sketches and sampling stay within their documented error bounds."""

import bisect
import itertools
import math
from collections import defaultdict

import pytest

from loadbay import sql_fragments as sql
from loadbay.plans.tables import user_sample_extract
from loadbay.reports import sketches
from tests.support import assert_rows, require_data_folder, collect_rows, run_sql


@pytest.fixture(params=["generated", "odd", "empty"])
def data_dir(request):
    return (
        require_data_folder("sf0.1")
        if request.param == "generated"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def test_approx_active_users_are_within_five_percent(spark, data_dir):
    users = defaultdict(set)
    for source, year, user in run_sql(
        data_dir, f"SELECT source, year, userid FROM {sql.TYPED_POSTS}"
    ):
        for group in (
            itertools.product([source, "all"], [year, "all"]) if year and user else ()
        ):
            users[group].add(user)
    estimates = {
        (source, year): n
        for source, year, n in collect_rows(
            sketches.approx_active_users(spark, data_dir)
        )
    }
    assert estimates == pytest.approx(
        {group: len(members) for group, members in users.items()}, rel=0.05
    )


def test_approx_quantiles_are_observed_scores_within_rank_error(spark, data_dir):
    sorted_scores_sql = f"""
        SELECT source, year, list(score ORDER BY score) FROM {sql.TYPED_POSTS}
        WHERE year IS NOT NULL AND score IS NOT NULL GROUP BY ALL"""
    scores_by_group = {
        (source, year): scores
        for source, year, scores in run_sql(data_dir, sorted_scores_sql)
    }
    for source, year, n, *estimates in collect_rows(
        sketches.approx_score_quantiles(spark, data_dir)
    ):
        scores = scores_by_group.pop((source, year))
        assert n == len(scores)
        for p, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_rank = bisect.bisect_left(scores, estimate)
            upper_rank = bisect.bisect_right(scores, estimate)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (p + 0.002) * n + 1
                and upper_rank >= (p - 0.002) * n - 1
            )
    assert not scores_by_group


def test_approx_hot_owners_includes_all_heavy_hitters_and_no_rare_owners(
    spark, data_dir
):
    counts = dict(
        run_sql(
            data_dir,
            "SELECT owneruserid, count(*) FROM answers WHERE owneruserid NOT NULL GROUP BY 1",
        )
    )
    total = sum(counts.values())
    estimates = dict(collect_rows(sketches.approx_hot_owners(spark, data_dir)))
    assert {owner for owner, n in counts.items() if n >= 0.005 * total} <= set(
        estimates
    )
    for owner, estimate in estimates.items():
        assert counts[owner] >= 0.0025 * total >= abs(estimate - counts[owner])


def test_sample_contains_all_rows_for_about_ten_percent_of_users(spark, data_dir):
    sample_df = user_sample_extract(spark, data_dir)
    posts = run_sql(
        data_dir,
        f"SELECT source, id, owneruserid, creationdate, score FROM {sql.POSTS}",
    )
    users = {post[2] for post in posts} - {None, "", "NA"}
    sampled_users = {row[2] for row in collect_rows(sample_df)}
    assert (
        sampled_users <= users
        and abs(len(sampled_users) - 0.1 * len(users))
        <= 1.2 * math.sqrt(len(users)) + 1
    )
    assert_rows(sample_df, [post for post in posts if post[2] in sampled_users])
