"""Exact top-k search over integer vectors, pruned using multi-resolution segment statistics.

Split two vectors into aligned segments of `n` components. By the Cauchy-Schwarz inequality, their squared
distance is at least the sum over the segments of ``n * ((mean - mean')^2 + (std - std')^2)``.
Shorter segments cost more but give a tighter bound. As ``2 <q, x> = |q|^2 + |x|^2 - |q - x|^2``, a lower bound
on the distance also gives an upper bound on the inner product. Bounds are checked from coarse to fine, and a
pair is pruned as soon as it cannot reach the query's k-th best score. Only the remaining pairs are scored exactly.

Queries and candidates are hash-partitioned into bounded blocks, and each pair of blocks is searched within a
Spark task, so neither side needs to fit in memory.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.corpus import read_corpus_table
from loadbay.operators.ranking import top_per_group

METRICS = ("inner_product", "euclidean")
# Vector components per candidate block. Query blocks are larger, since each one replicates all candidates.
BLOCK_COMPONENTS = 1 << 20
QUERY_BLOCK_FACTOR = 4
QUERIES_PER_TILE = 128
CANDIDATES_PER_TILE = 2_048
# Above this fraction of unpruned pairs in a tile, one matrix product is cheaper than per-pair products.
DENSITY_THRESHOLD = 1 / 32
COMPONENT_BATCH_SIZE = 1 << 17

_INT64_INFO = np.iinfo(np.int64)
# Floating-point error in a bound is far below this fraction of the sum of the two squared norms.
_ROUNDING_TOLERANCE = 1e-9


class _Tile(NamedTuple):
    """Vectors sorted by id, with their squared norms and coarse-to-fine segment statistics."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    statistics: list[np.ndarray]


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute segment means and standard deviations, scaled by sqrt(segment length), from coarse to fine.

    Returns one matrix per resolution. The distance between two rows is a lower bound on that of their vectors.
    """
    levels, length = [], 2
    while not levels or length <= 2 * vectors.shape[1]:
        segments = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length))).reshape(
            len(vectors), -1, length
        )
        levels.append(
            math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
        )
        length *= 4
    return levels[::-1]


def _iter_tiles(
    block: pa.Table, dim: int, initial_rows: int, max_rows: int
) -> Iterator[_Tile]:
    """Split a block into tiles that double in size, so a pruning threshold is set before the large tiles."""
    block, n_rows = block.sort_by("id"), initial_rows
    while block.num_rows:
        rows = block[:n_rows]
        block = block[n_rows:]
        n_rows = min(2 * n_rows, max_rows)
        vectors = np.zeros((rows.num_rows, dim), np.int64)
        value_mask = (
            np.arange(dim) < pc.list_value_length(rows["vector"]).to_numpy()[:, None]
        )
        vectors[value_mask] = pc.list_flatten(rows["vector"]).to_numpy()
        float_vectors = vectors.astype(float)
        yield _Tile(
            rows["id"].to_numpy(),
            vectors,
            (float_vectors**2).sum(axis=1),
            segment_statistics(float_vectors),
        )


def _pair_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows), left.dtype)
    batch_size = max(COMPONENT_BATCH_SIZE // left.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[rows[batch]], right[columns[batch]]
        )
    return products


def _prune_pairs(
    queries: _Tile, candidates: _Tile, cutoffs: np.ndarray, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs whose score bound reaches the query's cutoff at every resolution."""
    sq_norm_sums = queries.squares[:, None] + candidates.squares
    max_sq_distance = (
        sq_norm_sums - 2.0 * cutoffs[:, None]
        if metric == "inner_product"
        else -1.0 * cutoffs[:, None]
    )
    # The statistics preserve each vector's norm, so the bound is `sq_norm_sums` minus twice their inner product.
    min_product = (sq_norm_sums * (1 - _ROUNDING_TOLERANCE) - max_sq_distance) / 2
    min_product[cutoffs == _INT64_INFO.min] = -np.inf
    keep_mask = queries.ids[:, None] != candidates.ids
    for left, right in zip(queries.statistics, candidates.statistics):
        if np.count_nonzero(keep_mask) > DENSITY_THRESHOLD * keep_mask.size:
            keep_mask &= left @ right.T >= min_product
        else:
            pairs = np.nonzero(keep_mask)
            keep_mask[pairs] = _pair_products(left, right, *pairs) >= min_product[pairs]
    return np.nonzero(keep_mask)


def _exact_scores(
    queries: _Tile,
    candidates: _Tile,
    rows: np.ndarray,
    columns: np.ndarray,
    metric: str,
) -> np.ndarray:
    def compute_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        products = _pair_products(left, right, rows, columns)
        if metric == "inner_product":
            return products
        return (
            2 * products
            - (left * left).sum(axis=1)[rows]
            - (right * right).sum(axis=1)[columns]
        )

    exact = compute_scores(queries.vectors, candidates.vectors)
    if 4 * max(queries.squares.max(), candidates.squares.max()) >= _INT64_INFO.max:
        approx = compute_scores(
            queries.vectors.astype(float), candidates.vectors.astype(float)
        )
        exact[approx >= _INT64_INFO.max], exact[approx <= _INT64_INFO.min] = (
            _INT64_INFO.max,
            _INT64_INFO.min,
        )
    return exact


def _find_top_matches(
    queries: _Tile, candidate_tiles: list[_Tile], k: int, metric: str
) -> pa.RecordBatch:
    rows, ids, scores = np.empty((3, 0), np.int64)
    cutoffs = np.full(len(queries.ids), _INT64_INFO.min)
    for candidates in candidate_tiles:
        new_rows, columns = _prune_pairs(queries, candidates, cutoffs, metric)
        new_scores = _exact_scores(queries, candidates, new_rows, columns, metric)
        new_matches = np.array([new_rows, candidates.ids[columns], new_scores])[
            :, new_scores >= cutoffs[new_rows]
        ]
        rows, ids, scores = matches = np.hstack([[rows, ids, scores], new_matches])
        rows, ids, scores = matches = matches[:, np.lexsort((ids, ~scores, rows))]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        cutoffs[rows[rank == k - 1]] = scores[rank == k - 1]
        rows, ids, scores = matches[:, rank < k]
    return pa.record_batch(
        {"query_id": queries.ids[rows], "vec_id": ids, "score": scores}
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(vector AS array<long>) AS vector"
    )
    return typed_df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _replicate_blocks(
    vectors: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other: int
) -> DataFrame:
    """Deduplicate by id, hash each id to a block, and replicate it for each of the other side's blocks."""
    deduplicated = vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = (
        f"pmod(xxhash64(id), {n_blocks}) AS {block_col}",
        f"explode(sequence(0L, {n_other - 1})) AS {other_col}",
    )
    return deduplicated.selectExpr("id", "vector", *blocks)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. The score is the inner
    product or, for ``euclidean``, the negative squared distance. It is exact, but saturates at the int64
    limits. Self-matches are excluded by id, and ties are broken by the smaller id.

    Rows with a null id, vector or component are dropped. Short or empty vectors are zero-padded. Rows are
    deduplicated by id, keeping the smallest vector. A query gets fewer than `k` rows if there are too few
    candidates, and the result is empty if either input is empty.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    all_vectors = queries.selectExpr("true AS asks", "vector").union(
        candidates.selectExpr("false", "vector")
    )
    sizes = all_vectors.selectExpr(
        "count_if(asks)", "count_if(NOT asks)", "greatest(max(size(vector)), 1)"
    )
    n_queries, n_candidates, dim = sizes.first()
    n_query_blocks = max(
        math.ceil(n_queries * dim / (QUERY_BLOCK_FACTOR * block_components)), 1
    )
    n_candidate_blocks = max(math.ceil(n_candidates * dim / block_components), 1)

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        candidate_tiles = list(
            _iter_tiles(
                candidate_block,
                dim,
                min(8 * k, CANDIDATES_PER_TILE),
                CANDIDATES_PER_TILE,
            )
        )
        query_tiles = _iter_tiles(query_block, dim, QUERIES_PER_TILE, QUERIES_PER_TILE)
        matches = [
            _find_top_matches(tile, candidate_tiles, k, metric) for tile in query_tiles
        ]
        return pa.Table.from_batches(
            matches,
            pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64())),
        )

    keys = ["query_block", "candidate_block"]
    query_groups = _replicate_blocks(
        queries, keys[0], n_query_blocks, keys[1], n_candidate_blocks
    ).groupBy(keys)
    candidate_groups = _replicate_blocks(
        candidates, keys[1], n_candidate_blocks, keys[0], n_query_blocks
    ).groupBy(keys)
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        search_block_pair, "query_id long, vec_id long, score long"
    )
    top_matches = top_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_matches.selectExpr("query_id", "place AS rank", "vec_id", "score")


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""
    return F.transform(
        embedding,
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale)),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Return the top `k` quantized embeddings by inner product for each id divisible by `query_stride`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % query_stride == 0), vectors, k)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5"""
