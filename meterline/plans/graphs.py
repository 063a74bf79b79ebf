"""Zone-graph jobs: the directed graph of pickup -> dropoff zones that trips connect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.operators import graph
from meterline.operators.joins import bounded_broadcast
from meterline.plans.trips import BRONZE_SQL, EXACT_MEAN_SQL, load_bronze
from meterline.sources.tables import read_table

SOURCE_ZONE = 42


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.zone_edges(load_bronze(spark, root))


def zone_pagerank_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Link rank of pickup zones after ten fixed rounds."""
    return graph.pagerank_fixed(_edges(spark, root), 10).select(F.col("id").cast("int"), "rank")


def zone_pagerank_converged(spark: SparkSession, root: str) -> DataFrame:
    """Converged link rank of every zone, with zone names; NULL for zones outside the graph."""
    ranks = graph.pagerank_converged(_edges(spark, root))
    zones = read_table(spark, root, "taxi_zones").select(F.col("LocationID").cast("int").alias("id"),
                                                        F.col("Zone").alias("zone"))
    return zones.join(ranks, "id", "left").select("id", "zone", "rank")


def zone_reachability(spark: SparkSession, root: str) -> DataFrame:
    """All zone pairs connected by a directed chain of trips."""
    return graph.transitive_closure(_edges(spark, root))


def zone_connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Zones grouped by undirected connectivity; the component is its smallest zone id."""
    return graph.connected_components(_edges(spark, root))


def zone_shortest_distance(spark: SparkSession, root: str) -> DataFrame:
    """Least total trip distance from zone 42 to every zone of the graph."""
    bronze = load_bronze(spark, root)
    weighted = (bronze.filter(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
                              & (F.col("pickup_location_id") != F.col("dropoff_location_id")))
                .groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"))
                .agg(F.min(F.when(F.col("trip_distance") >= 0, F.col("trip_distance"))).alias("weight")))
    all_edges = weighted.select("src", "dst")
    dist = graph.shortest_paths(weighted.filter(F.col("weight").isNotNull()), SOURCE_ZONE)
    verts = graph.vertices_of(all_edges).union(spark.createDataFrame([(SOURCE_ZONE,)], "id int")).distinct()
    return verts.join(dist, "id", "left").select(
        "id", F.coalesce("dist", F.lit(float("inf"))).alias("dist"))


def zone_triangle_count(spark: SparkSession, root: str) -> DataFrame:
    """Triangles through each zone of the undirected zone graph."""
    return graph.triangle_count(_edges(spark, root))


def neighbor_cost_average(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, count and mean cost level of in-neighbours with a higher level."""
    bronze = load_bronze(spark, root)
    return graph.higher_neighbor_levels(graph.zone_edges(bronze), graph.zone_cost_levels(bronze))


def top_ranked_named_zones(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top k zones by converged link rank within the subgraph of named, known-borough zones."""
    zones = read_table(spark, root, "taxi_zones")
    kept = zones.filter(F.col("Zone").isNotNull() & (F.col("Borough") != "Unknown")).select(
        F.col("LocationID").cast("int").alias("id"), F.col("Zone").alias("zone"))
    ids = bounded_broadcast(kept.select("id"))
    edges = (_edges(spark, root).join(ids.withColumnRenamed("id", "src"), "src")
             .join(ids.withColumnRenamed("id", "dst"), "dst"))
    ranks = graph.pagerank_converged(edges)
    first = ranks.join(kept, "id").orderBy(F.desc("rank"), F.asc("id")).limit(k)
    position = F.row_number().over(Window.orderBy(F.desc("rank"), F.asc("id")))  # over the first k alone
    return first.select(position.cast("int").alias("rank_position"), "id", "zone", "rank")


def cluster_zone_graph(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Zones clustered into k groups by power iteration over symmetric trip-count affinities."""
    bronze = load_bronze(spark, root)
    pairs = (bronze.filter(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
                           & (F.col("pickup_location_id") != F.col("dropoff_location_id")))
             .select(F.least("pickup_location_id", "dropoff_location_id").cast("long").alias("src"),
                     F.greatest("pickup_location_id", "dropoff_location_id").cast("long").alias("dst")))
    affinities = pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return graph.power_iteration_clusters(affinities, k)


_EDGES_SQL = f"""
SELECT DISTINCT pickup_location_id AS src, dropoff_location_id AS dst FROM ({BRONZE_SQL})
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AND pickup_location_id <> dropoff_location_id
"""

ZONE_REACHABILITY_SQL = f"""
WITH RECURSIVE e AS ({_EDGES_SQL}),
r(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM r JOIN e ON r.dst = e.src)
SELECT src, dst FROM r
"""

ZONE_CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS ({_EDGES_SQL}),
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
r(src, dst) AS (SELECT src, dst FROM u UNION SELECT r.src, u.dst FROM r JOIN u ON r.dst = u.src)
SELECT src AS id, CAST(least(src, min(dst)) AS INTEGER) AS component FROM r GROUP BY src
"""

ZONE_TRIANGLE_COUNT_SQL = f"""
WITH e AS ({_EDGES_SQL}),
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e),
t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM u x JOIN u y ON x.a = y.a AND x.b < y.b
      JOIN u z ON z.a = x.b AND z.b = y.b),
v AS (SELECT a AS id FROM u UNION SELECT b FROM u),
c AS (SELECT id, count(*) AS n FROM (SELECT p AS id FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t) GROUP BY id)
SELECT v.id, coalesce(c.n, 0) AS triangles FROM v LEFT JOIN c USING (id)
"""

NEIGHBOR_COST_AVERAGE_SQL = f"""
WITH bronze AS ({BRONZE_SQL}),
e AS ({_EDGES_SQL}),
l AS (SELECT pickup_location_id AS id, {EXACT_MEAN_SQL.format(c='total_amount')} AS level FROM bronze
      WHERE pickup_location_id IS NOT NULL GROUP BY 1)
SELECT e.dst AS id, count(*) AS n_higher, avg(lu.level) AS mean_higher
FROM e JOIN l lu ON lu.id = e.src JOIN l lv ON lv.id = e.dst
WHERE lu.level > lv.level GROUP BY e.dst
"""
