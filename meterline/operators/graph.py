"""Graph algorithms on DataFrames: edges(src, dst[, weight]) and vertices(id, ...).

Every algorithm is a loop of joins and aggregations. Loops are bounded by a
maximum number of rounds (exceeding it raises), and the working tables are
checkpointed to the shared folder every few rounds so lineage stays short and
a lost executor does not replay all earlier rounds.
"""

from __future__ import annotations

from pyspark.ml.clustering import PowerIterationClustering
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.money import exact_mean
from meterline.sources.storage import cut_lineage

RESET = 0.15
DAMPING = 0.85
CHECKPOINT_EVERY = 4


def zone_edges(bronze: DataFrame) -> DataFrame:
    """Directed zone graph: distinct (src, dst) pickup/dropoff pairs, both non-NULL, no self-loops."""
    pu, do = F.col("pickup_location_id"), F.col("dropoff_location_id")
    return (bronze.filter(pu.isNotNull() & do.isNotNull() & (pu != do))
            .groupBy(pu.alias("src"), do.alias("dst")).agg(F.count(F.lit(1)).alias("_n")).select("src", "dst"))


def vertices_of(edges: DataFrame) -> DataFrame:
    """Distinct ids appearing at either end of an edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, distinct; one pass, no self-union."""
    both = F.explode(F.array(F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
                             F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    return edges.select(both.alias("e")).select("e.src", "e.dst").distinct()


def _out_weights(edges: DataFrame) -> DataFrame:
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    return edges.join(deg, "src").select("src", "dst", (1.0 / F.col("outdeg")).alias("share"))


def pagerank_fixed(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """(id, rank) after ``rounds`` rounds starting from 1.0 on every source.

    Each round a ranked vertex sends rank / out-degree along its out-edges and
    a vertex's new rank is 0.15 + 0.85 x what it received; vertices that
    receive nothing drop out, and mass of vertices without out-edges is lost.
    """
    links = cut_lineage(_out_weights(edges.distinct()))
    ranks = links.select(F.col("src").alias("id")).distinct().withColumn("rank", F.lit(1.0))
    for i in range(rounds):
        sent = links.join(ranks, links.src == ranks.id).select("dst", (F.col("rank") * F.col("share")).alias("c"))
        ranks = sent.groupBy(F.col("dst").alias("id")).agg((RESET + DAMPING * F.sum("c")).alias("rank"))
        if (i + 1) % CHECKPOINT_EVERY == 0:
            ranks = cut_lineage(ranks)
    return ranks


def pagerank_converged(edges: DataFrame, tol: float = 1e-4, max_rounds: int = 500) -> DataFrame:
    """(id, rank) solving r(v) = 0.15 + 0.85 * sum over in-edges of r(u) / outdeg(u).

    Iterates from 0.15 on every vertex until no rank can still be more than
    ``tol`` from the fixed point: with a contraction factor of 0.85 the
    remaining error is at most 0.85 / 0.15 times the last round's largest
    change, so rounds stop when that bound drops below ``tol``.
    """
    links = cut_lineage(_out_weights(edges.distinct()))
    verts = cut_lineage(vertices_of(links))
    ranks = verts.withColumn("rank", F.lit(RESET))
    for i in range(max_rounds):
        sent = (links.join(ranks, links.src == ranks.id).groupBy("dst")
                .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow")))
        new = (verts.join(sent, verts.id == sent.dst, "left")
               .select("id", (RESET + DAMPING * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank")))
        new = cut_lineage(new)
        delta = (new.alias("n").join(ranks.alias("o"), "id")
                 .agg(F.max(F.abs(F.col("n.rank") - F.col("o.rank")))).first()[0])
        ranks = new
        if delta is None or delta * DAMPING / (1 - DAMPING) < tol:
            return ranks
    raise RuntimeError(f"link ranking did not converge within {max_rounds} rounds")


def transitive_closure(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """All (src, dst) joined by a directed path of one or more edges (semi-naive iteration).

    Each round extends only the pairs found in the previous round by one edge
    and keeps those not yet known, so no pair is derived twice from the same
    frontier. A vertex on a cycle pairs with itself.
    """
    base = cut_lineage(edges.select("src", "dst").distinct())
    closure = base
    frontier = base
    for _ in range(max_rounds):
        step = (frontier.alias("f").join(base.alias("e"), F.col("f.dst") == F.col("e.src"))
                .select(F.col("f.src").alias("src"), F.col("e.dst").alias("dst")).distinct())
        frontier = cut_lineage(step.join(closure, ["src", "dst"], "left_anti"))
        if frontier.isEmpty():
            return closure
        closure = cut_lineage(closure.unionByName(frontier))
    raise RuntimeError(f"closure did not finish within {max_rounds} rounds")


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(id, component) with component the smallest vertex id reachable ignoring direction.

    Each round ties every vertex and its larger neighbours to the smallest of
    them, and then its smaller ones, which halves long chains: the rounds grow
    with the logarithm of the longest path. It ends when all edges lead straight to a smallest vertex.
    """
    links = cut_lineage(_to_smaller(edges))
    for _ in range(max_rounds):
        both = undirected(links)
        least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("least"))
        large = both.filter("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        large = cut_lineage(_to_smaller(large))
        under = large.groupBy("src").agg(F.min("dst").alias("least"))
        ties = F.array(F.struct("src", F.col("least").alias("dst")), F.struct(F.col("dst").alias("src"), F.col("least").alias("dst")))
        new = cut_lineage(_to_smaller(large.join(under, "src").select(F.inline(ties))))
        ends = new.select(F.col("dst").alias("src")).distinct()
        if new.join(ends, "src", "left_semi").isEmpty() and new.groupBy("src").count().filter("count > 1").isEmpty():
            heads = ends.select(F.col("src").alias("id"), F.col("src").alias("component"))
            return new.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionByName(heads)
        links = new
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller vertex."""
    return edges.filter("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()


def shortest_paths(edges: DataFrame, source, max_rounds: int = 10000) -> DataFrame:
    """(id, dist): least total weight of a directed path from ``source`` (Bellman-Ford rounds).

    Only vertices whose distance improved in a round relax their out-edges in
    the next. Unreachable vertices get +Infinity; the source gets 0.
    """
    w = cut_lineage(edges.select("src", "dst", "weight"))
    verts = cut_lineage(vertices_of(w).unionByName(w.sparkSession.createDataFrame([(source,)], "id int")).distinct())
    dist = cut_lineage(w.sparkSession.createDataFrame([(source, 0.0)], "id int, dist double"))
    frontier = dist
    for _ in range(max_rounds):
        cand = (frontier.join(w, frontier.id == w.src).groupBy("dst")
                .agg(F.min(F.col("dist") + F.col("weight")).alias("cand")))
        better = (cand.join(dist, cand.dst == dist.id, "left")
                  .filter(F.col("dist").isNull() | (F.col("cand") < F.col("dist")))
                  .select(F.col("dst").alias("id"), F.col("cand").alias("dist")))
        better = cut_lineage(better)
        if better.isEmpty():
            return (verts.join(dist, "id", "left")
                    .select("id", F.coalesce("dist", F.lit(float("inf"))).alias("dist")))
        dist = cut_lineage(dist.join(better, "id", "left_anti").unionByName(better))
        frontier = better
    raise RuntimeError(f"shortest paths did not settle within {max_rounds} rounds")


def triangle_count(edges: DataFrame) -> DataFrame:
    """(id, triangles) on the undirected simple graph.

    Edges are oriented from the lower-degree end to the higher-degree end
    (ties by id), so each triangle is found once, from its lowest-ordered
    vertex, and a hub never expands its full neighbourhood: the wedges
    formed are bounded by O(m^1.5) for m edges.
    """
    und = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    und = cut_lineage(und)
    deg = (und.select(F.explode(F.array("a", "b")).alias("id"))
           .groupBy("id").agg(F.count(F.lit(1)).alias("d")))
    da = deg.select(F.col("id").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("id").alias("b"), F.col("d").alias("db"))
    first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = cut_lineage(und.join(da, "a").join(db, "b").select(
        F.when(first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(first, F.col("b")).otherwise(F.col("a")).alias("v")))
    e1 = oriented.select(F.col("u").alias("x"), F.col("v").alias("y"))
    e2 = oriented.select(F.col("u").alias("x"), F.col("v").alias("z"))
    wedges = e1.join(e2, "x").filter(F.col("y") != F.col("z"))
    closing = oriented.select(F.col("u").alias("y"), F.col("v").alias("z"))
    tri = wedges.join(closing, ["y", "z"])
    per_vertex = (tri.select(F.explode(F.array("x", "y", "z")).alias("id"))
                  .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    return (vertices_of(und.select(F.col("a").alias("src"), F.col("b").alias("dst")))
            .join(per_vertex, "id", "left").select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def higher_neighbor_levels(edges: DataFrame, levels: DataFrame) -> DataFrame:
    """(id, n_higher, mean_higher): in-neighbours whose level exceeds the vertex's own."""
    lu = levels.select(F.col("id").alias("src"), F.col("level").alias("lu"))
    lv = levels.select(F.col("id").alias("dst"), F.col("level").alias("lv"))
    joined = edges.join(lu, "src").join(lv, "dst").filter(F.col("lu") > F.col("lv"))
    return joined.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n_higher"),
                                                        F.avg("lu").alias("mean_higher"))


def zone_cost_levels(bronze: DataFrame) -> DataFrame:
    """(id, level): mean non-NULL total amount of trips picked up in each zone."""
    return (bronze.filter(F.col("pickup_location_id").isNotNull())
            .groupBy(F.col("pickup_location_id").alias("id")).agg(exact_mean(F.col("total_amount")).alias("level")))


def power_iteration_clusters(affinities: DataFrame, k: int, iterations: int = 30, seed: int = 7) -> DataFrame:
    """(id, cluster) by power iteration clustering over (src, dst, weight) affinities."""
    pic = PowerIterationClustering(k=k, maxIter=iterations, initMode="degree", srcCol="src", dstCol="dst",
                                   weightCol="weight")
    return pic.assignClusters(affinities).select(F.col("id").cast("int").alias("id"), "cluster")
