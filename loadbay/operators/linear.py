"""Iterative solvers for large sparse linear systems, built on joins and aggregations.

A vector is a DataFrame of `node` and `value`. A linear step is a DataFrame of terms: each row adds
``offset + weight * value(node)`` to the new value of its `target`.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.session import materialize, temporary_folder

HISTORY_SIZE = 8
# Residuals this small are floating-point noise, which further iterations cannot reduce.
NOISE_FLOOR = 1e-13

Step = Callable[[DataFrame], DataFrame]


@contextmanager
def linear_step(terms: DataFrame) -> Iterator[Step]:
    """Yield a function that applies the stored `terms` to a vector, for use within the ``with`` block.

    The terms are partitioned by node once and cached, so that only vectors and partial sums are shuffled
    afterwards. A hot node, with more terms than the average partition, is salted across all partitions.
    There are always fewer hot nodes than partitions.
    """
    n_partitions = int(terms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_nodes = (
        terms.groupBy("node")
        .count()
        .filter(F.col("count") > terms.count() / n_partitions)
    )
    n_salts = F.when(
        F.col("node").isin([row.node for row in hot_nodes.collect()]), n_partitions
    ).otherwise(1)
    salted_terms = terms.withColumn("salt", F.pmod(F.hash("target"), n_salts))
    cached_terms = salted_terms.repartition(n_partitions, "node", "salt").persist()

    def apply(vector: DataFrame) -> DataFrame:
        replicated = vector.select(
            "node", "value", F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt")
        )
        joined = cached_terms.join(replicated.hint("shuffle_hash"), ["node", "salt"])
        return joined.groupBy(F.col("target").alias("node")).agg(
            F.expr("sum(offset + weight * value) AS value")
        )

    try:
        yield apply
    finally:
        cached_terms.unpersist()


def _require_finite(*values: float) -> None:
    if not all(map(math.isfinite, values)):
        raise ArithmeticError("the system holds values that are not finite")


def solve_conjugate_gradient(
    system: DataFrame, coupling: Step, tolerance: float = 1e-9
) -> DataFrame:
    """Solve ``own * value - coupling(value) = given`` at each `node` of a positive definite `system`.

    `diagonal` holds the diagonal of the system matrix. Dividing by it (Jacobi preconditioning) keeps high-degree
    nodes from slowing convergence. The recurrence is arranged so that each iteration applies `coupling` once
    and needs one set of inner products. It stops when no value changes by more than `tolerance`, which is
    relative for magnitudes above 1. There is no iteration limit.
    """
    initial_columns = dict.fromkeys(["solution", "way", "pull"], F.lit(0.0))
    state = system.selectExpr(
        "node", "own", "diagonal", "given AS residual"
    ).withColumns(initial_columns)
    step_size = prev_rho = None
    with temporary_folder(system.sparkSession) as temp_dir:
        while True:
            state = state.withColumn("value", F.expr("residual / diagonal"))
            coupled = state.join(coupling(state).toDF("node", "inflow"), "node")
            state = materialize(
                coupled.withColumn("image", F.expr("own * value - inflow")).drop(
                    "inflow"
                ),
                temp_dir,
            )
            change_sql = f"greatest(abs(value), abs({step_size or 0.0!r}D * way)) / greatest(1, abs(solution))"
            stats = state.selectExpr(
                "sum(residual * value)", "sum(image * value)", f"max({change_sql})"
            )
            rho, curvature, max_change = stats.fillna(0.0).first()
            _require_finite(rho, curvature, max_change)
            if max_change <= tolerance or rho == 0:
                return materialize(state.selectExpr("node", "solution AS value"))
            beta = rho / prev_rho if step_size else 0.0
            step_size, prev_rho = (
                rho / (curvature - (beta * rho / step_size if step_size else 0.0)),
                rho,
            )
            state = state.withColumns(
                {
                    "way": F.col("value") + beta * F.col("way"),
                    "pull": F.col("image") + beta * F.col("pull"),
                }
            ).withColumns(
                {
                    "solution": F.col("solution") + step_size * F.col("way"),
                    "residual": F.col("residual") - step_size * F.col("pull"),
                }
            )


def _compute_residual_stats(
    history: DataFrame, history_size: int
) -> tuple[float, np.ndarray]:
    """Return the latest iteration's maximum relative residual and the Gram matrix of the recent residuals."""
    scaled_residuals = history.selectExpr(
        *(
            f"changes[{i}] / greatest(1, abs(results[0])) AS change_{i}"
            for i in range(history_size)
        )
    )
    product_exprs = (
        f"sum(change_{max(i, j)} * change_{min(i, j)})"
        for i in range(history_size)
        for j in range(history_size)
    )
    max_residual, inner_products = scaled_residuals.selectExpr(
        "max(abs(change_0))", f"array({', '.join(product_exprs)})"
    ).first()
    return max_residual or 0.0, np.array(inner_products, dtype=float).reshape(
        history_size, history_size
    )


def _anderson_mix(gram_matrix: np.ndarray) -> Column:
    """Return the weighted mean of the recent results whose weights minimise the combined residual norm."""
    norms = np.sqrt(np.diag(gram_matrix))
    correlations = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(len(norms))
    weights = np.linalg.solve(correlations, 1 / norms) / norms
    return F.expr(
        " + ".join(
            f"{w!r}D * results[{i}]"
            for i, w in enumerate((weights / weights.sum()).tolist())
        )
    )


def _run_iteration(steps: Sequence[Step], history: DataFrame) -> DataFrame:
    """Apply `steps` to each node's `value`, and prepend the result and the residual to its history."""
    vector = history
    for step in steps:
        vector = step(vector)
    return history.join(vector.toDF("node", "result"), "node").selectExpr(
        "node",
        f"slice(array(result) || results, 1, {HISTORY_SIZE}) AS results",
        f"slice(array(result - value) || changes, 1, {HISTORY_SIZE}) AS changes",
    )


def solve_fixed_point(
    steps: Sequence[Step], initial_vector: DataFrame, tolerance: float = 1e-8
) -> DataFrame:
    """Return the fixed point of `steps` applied in order. Their composition must be a contraction.

    Plain iteration converges slowly when the data has closed cycles or very large groups. Each iteration
    therefore starts from the best combination of recent results (Anderson acceleration), which cancels those
    slow modes. Only a few inner products per iteration are collected to the driver. The loop stops when neither
    the steps nor the mixing change any value by more than `tolerance`, which is relative for magnitudes above 1.
    """
    history = initial_vector.selectExpr(
        "node", "value", "array() AS results", "array() AS changes"
    )
    not_converged_sql = (
        f"abs(value - results[0]) > {tolerance!r}D * greatest(1, abs(results[0]))"
    )
    with temporary_folder(initial_vector.sparkSession) as temp_dir:
        for iteration in itertools.count(1):
            history = materialize(_run_iteration(steps, history), temp_dir)
            max_residual, gram_matrix = _compute_residual_stats(
                history, min(iteration, HISTORY_SIZE)
            )
            _require_finite(max_residual)
            if max_residual <= NOISE_FLOOR:
                break
            history = history.withColumn("value", _anderson_mix(gram_matrix))
            if (
                max_residual <= tolerance
                and history.filter(not_converged_sql).isEmpty()
            ):
                break
        return materialize(history.selectExpr("node", "results[0] AS value"))
