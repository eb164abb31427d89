"""Graph algorithms on the zone flow graph, as iterative DataFrame jobs.

Nodes are the zones of the lookup and edges are aggregated trips, so the graph is bounded by
the zone dimension however many trips there are. Each iteration is a join and an aggregation;
lineage is cut with ``DataFrame.checkpoint()`` (reliable storage in the session's checkpoint
folder) every few iterations so plans stay small and lost executors recompute little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dims import DEFAULT_BROADCAST_ROWS
from tripmart.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)  # makes sure a checkpoint folder is set
    return df.checkpoint(eager=True)


def flow_edges(clean: DataFrame) -> DataFrame:
    """Directed edge weights: valid trips per (src, dst), self-trips included."""
    return clean.groupBy(F.col("pickup_location_id").alias("src"),
                         F.col("dropoff_location_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("w"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, error: float = 1e-8,
             steps: int = 8) -> DataFrame:
    """Weighted PageRank with dangling mass spread uniformly, as (``id``, ``r``); scores sum to 1.

    ``nodes`` has ``id``; ``edges`` has ``src``, ``dst``, ``w`` between those ids. Mass that dangling
    nodes spread uniformly only adds the same amount to every node, so the scores are those of
    x(b) = 1 + d * sum_a x(a) w(a,b)/W(a), divided by their sum. As no x is below 1, a bound on the
    absolute error of x bounds the relative error of each score.

    ``steps`` iterations, each one join and one aggregation, form one job. They shrink the L1 distance
    to the solution by damping^steps at least, so the change over a job bounds what is left; jobs go
    on until every score is within ``error`` of its value, relatively.
    """
    nodes = _cut(nodes.where("id IS NOT NULL").select("id").distinct())
    n = nodes.count()
    # The rank vector has one row per node; broadcast it only when the node count is bounded.
    small = n <= DEFAULT_BROADCAST_ROWS
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    trans = _cut(edges.join(out_w, "src")
                 .select("src", "dst", (damping * F.col("w") / F.col("out_weight")).alias("p")))
    ones = nodes.select("id", F.lit(1.0).alias("v"))
    linked = trans.select(F.col("src").alias("id"), F.lit(damping).alias("passed")).distinct()
    start = nodes.join(linked, "id", "left").select("id", F.coalesce("passed", F.lit(0.0)).alias("passed"))
    x, scale = ones.select("id", F.col("v").alias("x")), 1.0 / (1.0 - damping)
    left = damping ** steps / (1.0 - damping ** steps)
    while True:
        first = x.select("id", (F.col("x") * scale).alias("x"))
        now = first
        for _ in range(steps):
            sent = trans.join(F.broadcast(now) if small else now, F.col("src") == F.col("id"))
            now = (sent.select(F.col("dst").alias("id"), (F.col("p") * F.col("x")).alias("v"))
                   .unionByName(ones).groupBy("id").agg(F.sum("v").alias("x")))
        x = _cut(now)
        change, total, passed = (
            x.join(first.withColumnRenamed("x", "x0"), "id").join(start, "id")
            .select(F.sum(F.abs(F.col("x") - F.col("x0"))), F.sum("x"), F.sum(F.col("x") * F.col("passed")))).first()
        # Sums of doubles carry rounding errors in proportion to the total, which no iteration removes.
        if not n or left * change <= max(error, 1e-15 * total):
            return x.select("id", (F.col("x") / F.lit(total)).alias("r"))
        # The solution's sum is n plus what linked nodes pass on; scaling to that saves iterations.
        scale = n / (total - passed)


def zone_flow_pagerank(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """PageRank score of every zone id in the trip-flow graph."""
    nodes = zones.select(F.col("location_id").alias("id"))
    ranks = pagerank(nodes, flow_edges(clean))
    return ranks.select(F.col("id").alias("location_id"), F.col("r").alias("score"))


def component_stars(edges: DataFrame) -> DataFrame:
    """Undirected components of an edge list, as (``id``, ``component``) rows.

    ``edges`` has ``src`` and ``dst``. ``component`` is the smallest id reachable; the smallest
    node of a component and nodes without edges to others have no row. Null ends are ignored.

    Every round hooks each node's larger neighbours to its smallest neighbour, then its smaller
    neighbours likewise, which at least halves long chains: the number of rounds grows with the
    logarithm of the longest path, not with the path. Rounds go on until no edge changes.
    """
    shared_dir(edges.sparkSession)
    links = _cut(edges.where("src != dst").select(F.least("src", "dst").alias("lo"),
                                                  F.greatest("src", "dst").alias("hi")).distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
        state = now
        least = (links.unionByName(links.select(F.col("hi").alias("lo"), F.col("lo").alias("hi")))
                 .groupBy(F.col("lo").alias("at")).agg(F.min(F.least("lo", "hi")).alias("to")))
        hooked = (links.join(least, F.col("lo") == F.col("at"))
                  .select(F.col("to").alias("lo"), "hi").distinct())
        least = hooked.groupBy(F.col("hi").alias("at")).agg(F.min("lo").alias("to"))
        moved = hooked.join(least, F.col("hi") == F.col("at"))
        links = _cut(moved.select(F.col("to").alias("lo"), F.explode(F.array("lo", "hi")).alias("hi"))
                     .where("lo != hi").distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``component_stars`` for every row of ``nodes`` (``id``), as (``id``, ``label``)."""
    stars = component_stars(edges)
    return (nodes.select("id").distinct().join(stars, "id", "left")
            .select("id", F.coalesce("component", "id").alias("label")))


def route_graph_components(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Component of every zone id in the undirected graph of valid trips, with its size."""
    nodes = zones.select(F.col("location_id").alias("id"))
    edges = flow_edges(clean)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("location_id"), F.col("label").alias("component_id"),
        F.col("component_size").cast("long"))
