"""Graph algorithms over edge tables with the columns `source` and `target`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators import graph_tasks
from claimloom.operators.frames import union_all
from claimloom.operators.joins import lookup_join
from claimloom.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list with a `component` ID, which is one of its member nodes.

    Each iteration contracts the connected nodes within each partition, then continues with the
    edges between the contracted groups. Partitions hold whole neighbourhoods and roots are chosen
    at random, so the graph shrinks by a constant factor per iteration even if it is one long
    chain, where label propagation would need one iteration per edge.
    """
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        node_roots = materialize(_contract_partitions(edges, seed=len(levels)), "stars")
        levels.append(node_roots.groupBy("node").agg(F.min("root").alias("component")))
        conflicts = lookup_join(node_roots, levels[-1], ["node"]).filter(
            "root <> component"
        )
        root_edges = conflicts.selectExpr(
            "root AS source", "component AS target"
        ).distinct()
        edges = materialize(root_edges, "edges")

    components = levels.pop()
    for labels in reversed(levels):
        component_mapping = components.toDF("component", "merged_into")
        relabelled = lookup_join(labels, component_mapping, ["component"]).selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
        components = materialize(relabelled, "components")
    return components


def _contract_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` in each partition to the `root` of its partition-local component.

    Edges are emitted in both directions and range-partitioned, so that the edges of a high-degree
    node are spread over several tasks.
    """
    both_directions = (
        "array(struct(source, target), struct(target AS source, source AS target))"
    )
    symmetric_edges = edges.selectExpr(f"inline({both_directions})").withColumns(
        {
            f"{endpoint}_lot": F.xxhash64(endpoint, F.lit(seed))
            for endpoint in ("source", "target")
        }
    )
    node_type = dict(edges.dtypes)["source"]
    return (
        symmetric_edges.repartitionByRange("source_lot", "target_lot")
        .sortWithinPartitions("source_lot", "target_lot")
        .mapInArrow(graph_tasks.collapse, f"node {node_type}, root {node_type}")
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each node's PageRank `score` after a fixed number of iterations from a uniform start.

    `edges` must have a `weight` column and is read several times. A dangling node (one without
    outgoing edges) distributes its score across all nodes.

    Apart from the flow along edges, each iteration adds the same amount to every node. The scores
    are therefore a weighted sum of `flow(k)`, the result of propagating an all-ones vector for k
    damped steps. The flows need no global aggregation between steps, and their weights are derived
    from their totals at the end.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    share = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    edge_shares = lookup_join(edges, out_weights, ["source"]).select(
        "source", "target", share
    )
    transitions = materialize(edge_shares.withColumnRenamed("source", "node"), "links")

    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    flow = nodes.selectExpr("node", "1d AS flow", "0 AS step")
    checkpoints, pending = [], [flow]
    for step in range(1, iterations + 1):
        flow = (
            lookup_join(transitions, flow.drop("step"), ["node"], "inner")
            .groupBy(F.col("target").alias("node"))
            .agg(F.expr("sum(share * flow) AS flow"), F.lit(step).alias("step"))
        )
        pending.append(flow)
        if step % _CHECKPOINT_INTERVAL == 0:
            checkpoints.append(materialize(union_all(pending), "flows"))
            flow = checkpoints[-1].filter(F.col("step") == step)
            pending = []
    flows = union_all(checkpoints + pending)

    # Only one row per iteration is collected to the driver.
    totals = dict(flows.groupBy("step").agg(F.sum("flow")).collect())
    weights = F.array(*map(F.lit, _flow_weights(totals, iterations)))
    return flows.groupBy("node").agg(
        F.sum(F.col("flow") * weights[F.col("step")]).alias("score")
    )


def _flow_weights(totals: dict[int, float], iterations: int) -> list[float]:
    """Return the weight of each `flow(k)`: the uniform amount added k steps before the end."""
    weights: list[float] = []
    for _ in range(iterations + 1):
        edge_mass = sum(
            weight * totals.get(step, 0.0) for step, weight in enumerate(weights, 1)
        )
        weights.insert(0, (1 - edge_mass) / totals.get(0, 1.0))
    return weights
