"""Graph algorithms whose iteration count is logarithmic in the path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from rollbook.operators.keys import null_safe_join
from rollbook.workspace import materialize, materialize_to_parquet


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its component's lowest node (`group_id`) and size (`group_size`).

    `edges` has the integer columns a and b. Each iteration merges every node into the lowest-ranked
    of itself and its neighbours, and drops the resulting self-loops. Ranking by a new hash each
    time shrinks even a long chain by a constant factor per iteration (randomised contraction:
    Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions = []
    edges = materialize_to_parquet(_deduplicate_edges(edges))
    while not edges.isEmpty():
        # Edges usually point to their component's lowest id, so ranking by id first removes most.
        rank_expr = f"xxhash64({len(contractions)}, near)" if contractions else "near"
        representatives = materialize(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
            .groupBy("node")
            .agg(expr(f"min_by(near, {rank_expr}) AS leader"))
        )
        contractions.append(representatives)
        contracted = _relabel(
            _relabel(edges, "a", representatives), "b", representatives
        )
        edges = materialize_to_parquet(_deduplicate_edges(contracted))

    # Compose the mappings in reverse so that the later, smaller ones are joined first.
    mappings = [nodes.selectExpr("node", "node AS leader"), *contractions]
    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), "leader", labels)
    labels = materialize(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return null_safe_join(labels, components, ["leader"]).drop("leader")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    new_labels = representatives.selectExpr(f"node AS {column}", "leader AS _label")
    relabelled = null_safe_join(df, new_labels, [column], "left")
    return relabelled.withColumn(column, coalesce("_label", column)).drop("_label")


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each node to its final target, returning node, target, hops and cyclic.

    `edges` has at most one (node, target) row per node. Each iteration doubles the length of the
    unresolved paths (pointer jumping). If an iteration resolves none of them, all remaining paths
    lead to a cycle, and their target and hops are null.
    """
    paths = materialize_to_parquet(
        edges.selectExpr("node", "target", "1L AS hops", "false AS ended")
    )
    previous_count = None
    unresolved_count = paths.count()
    while unresolved_count not in (0, previous_count):
        next_paths = paths.selectExpr(
            "node AS target", "struct(target, hops, ended) AS onward"
        )
        extended = null_safe_join(
            paths.filter("NOT ended"), next_paths, ["target"], "left"
        ).selectExpr(
            "node",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        paths = materialize_to_parquet(paths.filter("ended").unionByName(extended))
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT ended").count()
    return paths.selectExpr(
        "node",
        "if(ended, target, NULL) AS target",
        "if(ended, int(hops), NULL) AS hops",
        "NOT ended AS cyclic",
    )
