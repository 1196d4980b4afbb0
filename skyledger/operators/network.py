"""The route network as a graph: reachability, connected groups and hub importance.

Vertices are airport codes and edges are routes with flights.  Every
algorithm is an iteration of joins and aggregates over the edge table,
which Spark partitions by vertex; the driver only receives one or two
numbers per round to decide when to stop.  Each round's result is
checkpointed to the session's checkpoint folder so the plan never grows
with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.validation import PERIOD

DAMPING = 0.85
RANK_TOLERANCE = 1e-10
MAX_RANK_ROUNDS = 500


def require_checkpoint_dir(df: DataFrame) -> None:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        raise RuntimeError("set spark.checkpoint.dir (a folder shared by the cluster) before iterative jobs")


def operated_edges(flights: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) pairs with at least one operated flight."""
    return (flights.where(~F.col("Cancelled") & F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
            .select(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).distinct())


def busiest_origin(flights: DataFrame) -> str | None:
    """The Origin with the most flights, ties to the smallest code."""
    row = (flights.where(F.col("Origin").isNotNull()).groupBy("Origin").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("Origin").asc()).first())
    return row["Origin"] if row else None


def reachability(edges: DataFrame, hub: str) -> DataFrame:
    """(airport, hops): fewest directed legs from ``hub``; unreachable airports have no row.

    Breadth-first: each round joins the newest frontier to the edges and keeps
    airports not seen before.  Rounds = the hub's eccentricity.
    """
    require_checkpoint_dir(edges)
    spark = edges.sparkSession
    edges = edges.checkpoint()
    visited = spark.createDataFrame([(hub, 0)], "airport string, hops int")
    frontier = visited
    hops = 0
    while True:
        hops += 1
        nxt = (frontier.join(edges, frontier["airport"] == edges["src"])
               .select(F.col("dst").alias("airport")).distinct()
               .join(visited, "airport", "left_anti")
               .withColumn("hops", F.lit(hops)).checkpoint())
        if nxt.isEmpty():
            return visited
        visited = visited.unionByName(nxt).checkpoint()
        frontier = nxt


def components(flights: DataFrame) -> DataFrame:
    """Per period and airport: the connected group (undirected) as its smallest code, and its size.

    Min-label propagation: every airport starts with its own code as label
    and repeatedly takes the smallest label among itself and its neighbours,
    until no label changes.
    """
    require_checkpoint_dir(flights)
    ends = flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull()).select(
        *PERIOD, F.col("Origin").alias("a"), F.col("Dest").alias("b"))
    pairs = ends.distinct()
    edges = (pairs.unionByName(pairs.select(*PERIOD, F.col("b").alias("a"), F.col("a").alias("b")))
             .where(F.col("a") != F.col("b")).distinct().checkpoint())
    labels = (ends.select(*PERIOD, F.col("a").alias("airport"))
              .unionByName(ends.select(*PERIOD, F.col("b").alias("airport"))).distinct()
              .withColumn("label", F.col("airport")).checkpoint())
    while True:
        offers = (labels.withColumnRenamed("airport", "a").join(edges, PERIOD + ["a"])
                  .groupBy(*PERIOD, F.col("b").alias("airport")).agg(F.min("label").alias("offer")))
        new = (labels.join(offers, PERIOD + ["airport"], "left")
               .select(*PERIOD, "airport", F.least("label", F.coalesce("offer", "label")).alias("label"),
                       (F.coalesce(F.col("offer"), F.col("label")) < F.col("label")).alias("_changed"))
               .checkpoint())
        if new.where("_changed").isEmpty():
            labels = new.drop("_changed")
            break
        labels = new.drop("_changed")
    sizes = labels.groupBy(*PERIOD, "label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, PERIOD + ["label"])
            .select(*PERIOD, "airport", F.col("label").alias("component_id"), "component_size"))


def hub_rank(flights: DataFrame, damping: float = DAMPING, tolerance: float = RANK_TOLERANCE,
             max_rounds: int = MAX_RANK_ROUNDS) -> DataFrame:
    """Flight-weighted PageRank of airports; ranks sum to 1.

    rank(v) = (1-d)/N + d * (sum_u rank(u) w(u,v)/W(u) + dangling/N), where
    w counts flights u->v (cancelled included), W(u) is u's out-weight and
    the dangling mass is the rank of airports without departures.  Each round
    is one join and one aggregate; the mass not passed along an edge is spread
    evenly, which keeps the total at 1.  Stops when the L1 change of a round
    is below ``tolerance``.
    """
    require_checkpoint_dir(flights)
    f = flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    w = f.groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))
    out_w = w.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    edges = (w.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
             .checkpoint())
    vertices = (f.select(F.col("Origin").alias("airport"))
                .unionByName(f.select(F.col("Dest").alias("airport"))).distinct().checkpoint())
    n = vertices.count()
    if n == 0:
        return vertices.withColumn("rank", F.lit(None).cast("double"))
    rank = vertices.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    for _ in range(max_rounds):
        contrib = (rank.join(edges, rank["airport"] == edges["src"])
                   .groupBy(F.col("dst").alias("airport")).agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        partial = (rank.join(contrib, "airport", "left")
                   .select("airport", F.col("rank").alias("old"),
                           (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("r")))
        partial = partial.checkpoint()
        s = partial.agg(F.sum("r").alias("s")).first()["s"]
        spread = (1.0 - s) / n
        rank = partial.select("airport", (F.col("r") + F.lit(spread)).alias("rank"), "old").checkpoint()
        delta = rank.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("d")).first()["d"]
        rank = rank.select("airport", "rank")
        if delta < tolerance:
            break
    return rank
