"""Tests for connected components and PageRank against brute-force reference implementations."""

import random
from collections import Counter

from claimloom.analytics.queries import provider_referral_rank
from claimloom.operators.frames import create_literal_df
from claimloom.operators.graphs import connected_components, page_rank
from tests.support import assert_same_rows, settings, run_equivalent_sql, values

SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def reference_connected_components(edges) -> set[frozenset]:
    components: list[set] = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*overlapping)
        ]
    return set(map(frozenset, components))


def reference_pagerank(edges, iterations=20, damping=0.85) -> dict[str, float]:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        contribs = {node: dangling_mass / len(nodes) for node in nodes}
        for source, target in edges:
            contribs[target] += scores[source] / out_degree[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contribs[node]
            for node in nodes
        }
    return scores


def test_connected_components_merges_chains_and_hubs_across_batches(spark):
    randrange = random.Random(3).randrange
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(150)]
    hub = [("hub", f"s{i}") for i in range(100)]
    sparse = [(f"r{randrange(150)}", f"r{randrange(150)}") for _ in range(80)]
    edges = [*chain, *hub, *hub[:5], *sparse, ("loop", "loop"), ("é", "É ")]
    edges_df = create_literal_df(spark, edges, "source string, target string")
    with settings(spark, SMALL_BATCH_CONF):
        labels = values(connected_components(edges_df))

    assert len(labels) == len(dict(labels))
    actual = {
        frozenset(node for node, label in labels if label == component)
        for _, component in labels
    }
    assert actual == reference_connected_components(edges)


def test_page_rank_handles_cycles_weights_and_dangling_nodes(spark):
    weights = {
        ("a", "b"): 3,
        ("b", "c"): 1,
        ("c", "a"): 1,
        ("a", "end"): 1,
        ("start", "b"): 2,
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_literal_df(
        spark, rows, "source string, target string, weight bigint"
    )
    expected = reference_pagerank(
        list(Counter(weights).elements()), iterations=7, damping=0.5
    )
    assert_same_rows(
        page_rank(edges_df, iterations=7, damping=0.5).collect(), expected.items()
    )


def test_referral_rank_matches_reference_pagerank(spark, any_tables):
    referrals = run_equivalent_sql(any_tables, "referrals")
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in referrals) for endpoint in (0, 1)
    )
    scores = reference_pagerank(referrals)
    expected = [
        (npi, in_degree[npi], out_degree[npi], score) for npi, score in scores.items()
    ]
    assert_same_rows(provider_referral_rank(spark, any_tables).collect(), expected)
