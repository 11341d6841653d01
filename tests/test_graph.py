from collections import defaultdict
from random import Random

from tallyweir.operators import graph
from tallyweir.operators.graph import connected_components, find_roots
from tallyweir.workspace import materialize
from tests.support import collect_sorted


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(table):
    parents = {node: node - 1 for node in range(1, 70)}
    parents |= {node: 30 for node in range(100, 200)}
    parents |= {300: 301, 301: 302, 302: 300, 303: 302, 400: 400}

    def find_root_and_depth(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = find_roots(table("node bigint, parent bigint", list(parents.items())))
    assert collect_sorted(roots_df) == [
        (node, *find_root_and_depth(node)) for node in sorted(parents)
    ]


def test_connected_components_match_brute_force(table):
    rng = Random(3)
    edges = [(node, node + 1) for node in range(60)] + [
        (100, node) for node in range(101, 200)
    ]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(50)] + [
        (5, 5),
        (1, 0),
    ]

    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected |= dict.fromkeys(merged, merged)

    actual = defaultdict(set)
    for node, component in collect_sorted(
        connected_components(table("a bigint, b bigint", edges))
    ):
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == set(expected.values())


def test_large_star_graphs_centered_on_min_node_converge_in_two_iterations(
    table, monkeypatch
):
    materialized_labels = []

    def materialize_spy(df, label):
        materialized_labels.append(label)
        return materialize(df, label)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    edges = [(node % 10, node) for node in range(10, 20_000)] + [(0, 1), (1, 0), (0, 2)]
    components_df = connected_components(table("a bigint, b bigint", edges))
    assert collect_sorted(components_df.groupBy("component").count(), "count") == [
        (2000,)
    ] * 7 + [(6000,)]
    assert materialized_labels.count("renaming") == 2
