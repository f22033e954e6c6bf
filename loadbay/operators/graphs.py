"""Graph algorithms on a DataFrame of edges from `node` to `target`."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import skew_join
from loadbay.operators.linear import solve_fixed_point, linear_step
from loadbay.session import materialize, temporary_folder

STEPS_PER_PASS = 4


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array((node, target), (target AS node, node AS target)))"
    )


def page_rank(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank (`rank`) of each `node` in `edges`, weighted by `weight`. Ranks sum to 1.

    A dangling node (no outgoing edges) distributes its rank uniformly. As that only scales the solution,
    it is enough to solve ``x = 1 + damping * inflow(x)`` and to normalise once at the end.
    `edges` is read several times, so it should be stored or materialized.
    """
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outflow"))
    transitions = skew_join(edges, out_weights, ["node"]).selectExpr(
        "node", "target", f"{damping!r}D * weight / outflow AS weight", "0D AS offset"
    )
    nodes = _symmetrize_edges(edges).select("node").distinct()
    terms = materialize(transitions.union(nodes.selectExpr("node", "node", "0D", "1D")))
    initial_ranks = terms.filter("offset = 1").selectExpr("node", "1D AS value")
    with linear_step(terms) as step:
        solution = solve_fixed_point([step] * STEPS_PER_PASS, initial_ranks)
    total = solution.agg(F.sum("value")).first()[0] or 1.0
    return solution.select("node", (F.col("value") / total).alias("rank"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(node, target) AS node", "greatest(node, target) AS target"
    )
    return ordered.filter("node <> target").distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's `leader`: whichever of itself and its neighbours has the lowest hash under `seed`."""
    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr(f"min_by(target, xxhash64({seed}, target)) AS best"))
    )
    return min_neighbours.selectExpr(
        "node",
        f"if(xxhash64({seed}, best) < xxhash64({seed}, node), best, node) AS leader",
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for _ in ("node", "target"):
        edges = skew_join(edges, leaders, ["node"]).selectExpr(
            "target AS node", "leader AS target"
        )
    return _simplify_edges(edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` to each `node` that has an edge to another node, ignoring edge direction.

    A component is identified by one of its nodes. Each level of contraction merges nodes into a randomly
    chosen neighbour, which shrinks the graph by a constant factor. Even a long chain therefore takes a
    logarithmic number of levels, each cheaper than the last.
    """
    with temporary_folder(edges.sparkSession) as temp_dir:
        levels = []
        edges = materialize(_simplify_edges(edges), temp_dir)
        for seed in itertools.count():
            levels.append(materialize(_choose_leaders(edges, seed), temp_dir))
            edges = materialize(_contract_edges(edges, levels[-1]), temp_dir)
            if edges.isEmpty():
                break

        labels = levels.pop()
        for leaders in reversed(levels):
            propagated = skew_join(
                leaders, labels.toDF("leader", "component"), ["leader"], "left"
            )
            labels = propagated.select("node", F.coalesce("component", "leader"))
        return materialize(labels.toDF("node", "component"))
