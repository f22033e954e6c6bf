import math

import duckdb
import numpy as np
import pytest

from loadbay.llm import search
from tests.llm.corpus import write_corpus
from tests.support import (
    assert_rows,
    require_data_folder,
    get_executed_plan,
    create_df,
    collect_rows,
)

VECTORS_SCHEMA = "vec_id long, vector array<long>, score string, query_block string"


def brute_force_top_k(queries, candidates, k, metric):
    def compute_score(left, right):
        dot_product = sum(x * y for x, y in zip(left, right))
        return (
            dot_product
            if metric == "inner_product"
            else 2 * dot_product - sum(x * x for x in [*left, *right])
        )

    for query_id, query in queries:
        ranked = sorted(
            (-compute_score(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1)
        )


def create_vectors_df(spark, rows):
    return create_df(spark, [(*row, "clash", "clash") for row in rows], VECTORS_SCHEMA)


def generate_clustered_vectors(n_rows, n_dims, seed):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-200, 200, (20, n_dims)).cumsum(axis=1)
    return centres[rng.integers(0, 20, n_rows)] + rng.integers(-3, 4, (n_rows, n_dims))


@pytest.mark.parametrize("metric", search.METRICS)
def test_blockwise_top_k_matches_brute_force(spark, metric):
    vectors = generate_clustered_vectors(600, 21, 1)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -100))
    top_k_df = search.top_k(
        create_vectors_df(spark, rows[::2]),
        create_vectors_df(spark, rows),
        4,
        metric,
        block_components=1_000,
    )
    assert_rows(top_k_df, brute_force_top_k(rows[::2], rows, 4, metric))
    assert (
        "Broadcast" not in (plan := get_executed_plan(top_k_df))
        and "Cartesian" not in plan
    )


def test_lower_bounds_tighten_per_level_and_never_exceed_distance():
    vectors = generate_clustered_vectors(60, 45, 2).astype(float)
    bounds = [
        ((level[:, None] - level) ** 2).sum(axis=2)
        for level in [*search.segment_statistics(vectors), vectors]
    ]
    assert len(bounds) == 4 and all(
        (coarse <= fine + 1e-3).all() for coarse, fine in zip(bounds, bounds[1:])
    )
    assert bounds[0].sum() > 0.5 * bounds[-1].sum()


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [3, 4]),
        (2, [3]),
        (3, []),
        (4, [0, 0, 9]),
        (5, [-2, 1]),
        (6, [3, 4]),
    ]
    invalid_rows = [(None, [9, 9]), (7, None), (8, [9, None]), (5, [9, 9]), (6, [3, 4])]
    vectors_df = create_vectors_df(spark, valid_rows + invalid_rows)
    assert_rows(
        search.top_k(vectors_df, vectors_df, 9),
        brute_force_top_k(valid_rows, valid_rows, 9, "inner_product"),
    )
    assert collect_rows(search.top_k(vectors_df, vectors_df.limit(0), 2)) == []


def test_large_scores_are_exact_until_they_saturate(spark):
    query_df = create_vectors_df(spark, [(0, [2**31, 1])])
    candidates_df = create_vectors_df(
        spark, [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**40, 0]), (4, [-(2**40), 0])]
    )
    expected = [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**62 + 2),
        (0, 3, 1, 2**62 + 1),
        (0, 4, 4, -(2**63)),
    ]
    assert_rows(search.top_k(query_df, candidates_df, 4), expected)


def test_quantize_clamps_components_to_long_range(spark):
    embeddings_df = create_df(
        spark, [([3e38, -3e38, -0.001, 0.5],)], "embedding array<float>"
    )
    assert_rows(
        embeddings_df.select(search.quantize("embedding")),
        [([2**63 - 1, -(2**63), -1, 128],)],
    )


def test_nearest_embeddings_match_reference_sql(spark, tmp_path, empty_corpus):
    edge_case_rows = [
        (0, [0.5, -0.001]),
        (50, [math.nan, 1.0]),
        (100, None),
        (1, [math.inf, 0.0]),
        (2, [None, 1.0]),
    ]
    edge_case_rows += [
        (3, [-math.inf, 0.0]),
        (4, [1.0, 1.0]),
        (150, [1.0, 1.0]),
        (5, [1.0, 1.0]),
    ]
    for data_dir in (
        write_corpus(tmp_path, embeddings=edge_case_rows),
        empty_corpus,
        require_data_folder("sf0.01"),
    ):
        connection = duckdb.connect()
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        expected = connection.sql(search.NEAREST_EMBEDDINGS_SQL).fetchall()
        assert_rows(search.nearest_embeddings(spark, data_dir), expected)
