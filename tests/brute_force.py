"""Brute-force reference implementations for checking the library's optimized algorithms."""

import numpy as np


def split_records_reference(text: str) -> list[str]:
    """Split file contents into records by scanning one character at a time."""
    records, in_quotes = [""], False
    for character in text.removeprefix("\ufeff"):
        in_quotes ^= character == '"'
        if character == "\n" and not in_quotes:
            records[-1:] = [records[-1].removesuffix("\r"), ""]
        else:
            records[-1] += character
    if not in_quotes:
        records[-1] = records[-1].removesuffix("\r")
    return [record for record in records if record]


def exact_page_rank(edges: list[tuple]) -> dict:
    """Compute PageRank for (source, target, weight) edges by solving the dense linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )
