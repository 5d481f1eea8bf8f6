"""Graph algorithms on a table of directed edges from ``source`` to ``target``.

Each iteration runs a few joins and aggregations and writes the result to the shared checkpoint directory,
which truncates the lineage. Neighbours are never collected into lists or paired with each other, so even a
node with a third of all edges is just a hot join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.operators.joins import anti_join, lookup
from civicmill.operators.sets import union_batches
from civicmill.sources.scratch import checkpoint, materialize, materialize_measured
from civicmill.sources.sinks import write_with_metrics

# Broadcast threshold for scores. Each row's size is estimated as its node ID plus a fixed overhead.
_BROADCAST_BYTES = 10 << 20
_ROW_BYTES = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node connected to it (``component``), ignoring edge direction.

    The smallest node of each component is omitted. This alternates the large-star and small-star
    steps of Kiveris et al. (2014): the edge count never grows, and path lengths halve in each iteration.
    """
    links = materialize(
        edges.filter("source <> target")
        .selectExpr(
            "greatest(source, target) AS node", "least(source, target) AS lower"
        )
        .distinct()
    )
    while True:
        min_neighbours = links.groupBy(F.col("node").alias("lower")).agg(
            F.min(links.lower).alias("lowest")
        )
        large_star = lookup(links, min_neighbours, ["lower"]).selectExpr(
            "node", "coalesce(lowest, lower) AS lower", "lowest IS NOT NULL AS moved"
        )
        min_neighbours = large_star.groupBy("node").agg(F.min("lower").alias("lowest"))
        small_star = lookup(large_star, min_neighbours, ["node"]).selectExpr(
            "if(lower = lowest, node, lower) AS node",
            "lowest AS lower",
            "moved OR lower <> lowest AS moved",
        )
        links, metrics = materialize_measured(
            small_star.groupBy("node", "lower").agg(F.bool_or("moved").alias("moved")),
            moved=F.count_if("moved"),
        )
        if not metrics["moved"]:
            return links.selectExpr("node", "lower AS component")


def nearest_sinks(edges: DataFrame) -> DataFrame:
    """Find the nearest ``sink`` (a node with no outgoing edges) and its ``distance`` for each non-sink ``node``.

    Ties are broken by the smallest sink. Nodes that can reach only cycles are omitted.

    Uses policy iteration. Each node selects one outgoing edge, which reduces any graph to chains that can be
    resolved by pointer jumping. Nodes then switch to another edge if it gives a better path, and this repeats
    until no path improves.
    """
    non_sinks = edges.selectExpr("source AS via", "true AS open").distinct()
    hops = lookup(
        edges.selectExpr("source AS node", "target AS via"), non_sinks, ["via"]
    )
    hops = materialize(hops.selectExpr("node", "via", "open IS NOT NULL AS open"))
    next_hops = (
        hops.groupBy("node")
        .agg(F.expr("min(struct(open, via)) AS step"))
        .select("node", "step.*")
    )
    while True:
        next_hops = materialize(next_hops)
        paths = _resolve_paths(next_hops)
        candidates = lookup(
            hops, paths.withColumnRenamed("node", "via"), ["via"]
        ).filter("distance > 0 OR NOT open")
        candidate_expr = "struct(struct(zeroifnull(distance) + 1 AS distance, coalesce(sink, via) AS sink) AS route, open, via)"
        best_candidates = lookup(
            candidates.groupBy("node").agg(F.expr(f"min({candidate_expr}) AS offer")),
            paths,
            ["node"],
        )
        improved = best_candidates.filter(
            "distance IS NULL OR offer.route < struct(distance, sink)"
        )
        updates, metrics = materialize_measured(
            improved.select("node", "offer.open", "offer.via"), nodes=F.count("*")
        )
        if not metrics["nodes"]:
            return paths
        next_hops = anti_join(next_hops, updates, ["node"]).unionByName(updates)


def _resolve_paths(next_hops: DataFrame) -> DataFrame:
    """Return the ``distance`` and ``sink`` of each node that reaches a sink by following ``next_hops``.

    A path is ``open`` while its last node, ``via``, has outgoing edges. Each iteration doubles the length of the
    open paths and materializes only those. If an iteration resolves none of them, the rest lead into cycles.
    """
    paths = next_hops.withColumn("distance", F.expr("1L"))
    resolved = []
    while True:
        successors = union_batches(paths, *resolved).selectExpr(
            "node AS via", "struct(open, via, distance) AS ahead"
        )
        resolved.append(paths.filter("NOT open"))
        extended = lookup(paths.filter("open"), successors, ["via"])
        paths, metrics = materialize_measured(
            extended.selectExpr(
                "node",
                "ahead.open",
                "ahead.via",
                "distance + ahead.distance AS distance",
            ),
            routes=F.count("*"),
            open=F.count_if("open"),
        )
        if metrics["open"] in (0, metrics["routes"]):
            return union_batches(paths.filter("NOT open"), *resolved).selectExpr(
                "node", "distance", "via AS sink"
            )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` over a fixed number of iterations.

    ``edges`` has one row per node pair, with its ``weight``. The scores of dangling nodes (no outgoing edges)
    are redistributed evenly across all nodes, so the scores always sum to 1.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = lookup(edges, out_weights, ["source"]).selectExpr(
        "source AS node", "target", "weight / outgoing AS share"
    )
    # Add zero-weight self-loops so that nodes with no incoming edges are retained in every iteration.
    transitions = checkpoint(
        transitions.unionByName(
            nodes.selectExpr("node", "node AS target", "0D AS share")
        )
    )
    contributions, size_metrics = write_with_metrics(
        nodes.selectExpr("node", "0D AS received"),
        checkpoint,
        rows=F.count("*"),
        bytes=F.sum(F.octet_length("node") + _ROW_BYTES),
    )
    if not size_metrics["rows"]:
        return contributions.withColumnRenamed("received", "score")

    def compute_scores(contributions: DataFrame, total: float) -> DataFrame:
        # Score not propagated along an edge is distributed evenly across all nodes.
        return contributions.selectExpr(
            "node",
            f"received * {damping}D + {(1 - damping * total) / size_metrics['rows']}D AS score",
        )

    scores = compute_scores(contributions, total=0)
    for _ in range(iterations):
        scored_edges = lookup(
            transitions,
            (
                F.broadcast(scores)
                if size_metrics["bytes"] <= _BROADCAST_BYTES
                else scores
            ),
            ["node"],
        )
        contributions = scored_edges.groupBy(F.expr("target AS node")).agg(
            F.expr("sum(share * score) AS received")
        )
        contributions, metrics = write_with_metrics(
            contributions, checkpoint, total=F.sum("received")
        )
        scores = compute_scores(contributions, metrics["total"])
    return scores
