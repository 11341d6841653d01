"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized to shared storage, which truncates lineage and survives executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyweir.workspace import materialize

# Enough to contract a star graph, or several stars whose centres form a star.
_VALUE_ORDERED_ITERATIONS = 2


def find_roots(links: DataFrame) -> DataFrame:
    """Follow ``node -> parent`` links to the root, returning ``node``, ``root`` and ``depth``.

    Each node must have at most one parent. Nodes that lead into a cycle get a null root and depth.
    Uses pointer jumping: each iteration moves to the ancestor's ancestor, doubling the distance.
    """
    links = materialize(links.select("node", "parent"), "links")
    non_root_nodes = links.selectExpr("node AS parent", "false AS at_root")
    ancestors, pending_count = _materialize_iteration(
        links.join(non_root_nodes, "parent", "left").selectExpr(
            "node",
            "parent AS ancestor",
            "1L AS depth",
            "coalesce(at_root, true) AS at_root",
        )
    )
    while pending_count:
        next_hops = ancestors.toDF(
            "ancestor", "next_ancestor", "next_depth", "next_at_root"
        )
        advanced = (
            ancestors.where("NOT at_root")
            .join(next_hops, "ancestor")
            .selectExpr("node", "next_ancestor", "depth + next_depth", "next_at_root")
        )
        previous_count = pending_count
        ancestors, pending_count = _materialize_iteration(
            ancestors.where("at_root").union(advanced)
        )
        if pending_count == previous_count:
            # Only cyclic paths remain: an acyclic one would have resolved at least one more node.
            break
    return ancestors.selectExpr(
        "node",
        "if(at_root, ancestor, NULL) AS root",
        "if(at_root, depth, NULL) AS depth",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected edges ``(a, b)``; connected nodes share a ``component``.

    Uses randomized contraction: each iteration maps every node to the neighbour (or itself) with
    the smallest hash and drops the resulting self-loops, which shrinks any graph by a constant
    factor on average. See Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020.

    The first iterations pick the smallest neighbour by value instead. Groups are usually linked to
    their first member, and such a star contracts in one iteration, versus ln(size) with hashing.
    """
    mappings = []
    edges = materialize(edges.select("a", "b").where("a <> b"), "edges")
    for iteration in count():
        rank_expr = (
            "neighbour"
            if iteration < _VALUE_ORDERED_ITERATIONS
            else f"xxhash64(neighbour, {iteration})"
        )
        mapping = materialize(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
            .groupBy("node")
            .agg(F.expr(f"min_by(neighbour, {rank_expr}) AS component")),
            "renaming",
        )
        mappings.append(mapping)
        edges = materialize(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .where("new_a <> new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct(),
            "edges",
        )
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _materialize_iteration(ancestors: DataFrame) -> tuple[DataFrame, int]:
    """Materialize one :func:`find_roots` iteration and count the nodes not yet at a root."""
    observation = Observation()
    observed = ancestors.observe(
        observation, F.expr("count_if(NOT at_root) AS pending")
    )
    return materialize(observed, "ancestors"), observation.get["pending"]
