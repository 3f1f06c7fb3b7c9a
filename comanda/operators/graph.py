"""Graph jobs over the user-restaurant graph, as iterated DataFrame joins.

Edges are distinct (user, restaurant) pairs. Each iteration is a join of
the edges with the current node values and a grouped aggregate per node;
a restaurant with a large share of all edges is aggregated map-side before
the shuffle. Every round writes its state to the run folder, which cuts the
lineage so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def bipartite_edges(*links: DataFrame) -> DataFrame:
    """Distinct (user_id, restaurant_id) pairs from tables holding both."""
    edges = None
    for df in links:
        e = df.select("user_id", "restaurant_id").filter(
            F.col("user_id").isNotNull() & F.col("restaurant_id").isNotNull())
        edges = e if edges is None else edges.unionByName(e)
    return edges.distinct()


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def connected_components(spark: SparkSession, edges: DataFrame, work: str) -> DataFrame:
    """Label every node with the smallest restaurant id of its component.

    Min-label propagation: users take the smallest label of their
    restaurants, restaurants the smallest label of their users, until no
    restaurant label changes. Returns ``kind, node_id, component,
    component_size``.
    """
    edges = _stored(spark, edges, f"{work}/edges")
    labels = edges.select(F.col("restaurant_id"), F.col("restaurant_id").alias("label")).distinct()
    labels = _stored(spark, labels, f"{work}/labels/0")
    step = 0
    while True:
        step += 1
        users = (edges.join(labels, "restaurant_id").groupBy("user_id").agg(F.min("label").alias("label")))
        new = (edges.join(users, "user_id").groupBy("restaurant_id").agg(F.min("label").alias("label")))
        new = _stored(spark, new, f"{work}/labels/{step}")
        changed = new.join(labels.withColumnRenamed("label", "old"), "restaurant_id") \
            .filter(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    users = edges.join(labels, "restaurant_id").groupBy("user_id").agg(F.min("label").alias("component"))
    nodes = (labels.select(F.lit("restaurant").alias("kind"), F.col("restaurant_id").alias("node_id"),
                           F.col("label").alias("component"))
             .unionByName(users.select(F.lit("user").alias("kind"), F.col("user_id").alias("node_id"), "component")))
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(sizes, "component").select("kind", "node_id", "component", "component_size")


def pagerank(spark: SparkSession, edges: DataFrame, work: str, damping: float = 0.85,
             tol: float = 1e-10, max_iter: int = 1000) -> DataFrame:
    """PageRank of every node of an undirected bipartite graph.

    Teleport is uniform over all nodes; every node passes its score equally
    to its neighbours. Iterates until no score changes by more than ``tol``
    between two rounds, and fails if that takes more than ``max_iter``
    rounds. Returns ``kind, node_id, score``.

    A round passes the restaurants' scores to the users and back. Since the
    graph is undirected, this map has real eigenvalues between 0 and
    ``damping`` squared, so Chebyshev steps reach its fixed point in about a
    third of the rounds that repeating it takes.
    """
    edges = _stored(spark, edges, f"{work}/edges")
    # Nodes are numbered, since every round moves their keys.
    number = F.monotonically_increasing_id()
    users = _stored(spark, edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("du")).withColumn("u", number), f"{work}/users")
    venues = _stored(spark, edges.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("dr")).withColumn("r", number), f"{work}/venues")
    e = _stored(spark, edges.join(users, "user_id").join(venues, "restaurant_id").select("u", "r", "du", "dr"), f"{work}/weighted")
    # The edges are dealt once by each end and kept; a round only moves scores.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_user = e.select("u", "r", "du").repartition(tasks, "u").persist()
    by_venue = e.select("u", "r", "dr").repartition(tasks, "r").persist()
    n_nodes = users.count() + venues.count()
    base = (1.0 - damping) / n_nodes

    def to_users(rr: DataFrame) -> DataFrame:
        return by_venue.join(rr.select("r", "rr"), "r").groupBy("u").agg(
            (F.lit(base) + F.lit(damping) * F.sum(F.col("rr") / F.col("dr"))).alias("ru"))

    centre = 2 / (2 - damping ** 2)
    spread = damping ** 2 / (2 - damping ** 2)
    ranks = venues.select("r", F.lit(1.0 / n_nodes).alias("rr"), F.lit(0.0).alias("old"))
    weight, delta = 1.0, None
    try:
        for it in range(1, max_iter + 1):
            # The next score mixes what the users pass on with the last two scores.
            passed = by_user.join(to_users(ranks), "u").select("r", (F.lit(weight * centre * damping) * F.col("ru") / F.col("du")).alias("part"),
                                                               F.lit(None).cast("double").alias("old"))
            own = ranks.select("r", (F.lit(weight * centre * base) + F.lit(weight * (1 - centre)) * F.col("rr")
                                     + F.lit(1 - weight) * F.col("old")).alias("part"), F.col("rr").alias("old"))
            ranks = _stored(spark, passed.unionByName(own).groupBy("r").agg(F.sum("part").alias("rr"), F.max("old").alias("old")),
                            f"{work}/ranks/{it}")
            # No user's score changes by more than the restaurants' scores do in all.
            delta = ranks.agg(F.sum(F.abs(F.col("rr") - F.col("old")))).first()[0]
            if delta is None or delta <= tol:
                break
            weight = 1 / (1 - spread ** 2 * weight / (2 if it == 1 else 4))
        else:
            raise RuntimeError(f"scores still change by {delta} after {max_iter} rounds")
    finally:
        by_user.unpersist()
        by_venue.unpersist()
    return (ranks.join(venues, "r").select(F.lit("restaurant").alias("kind"), F.col("restaurant_id").alias("node_id"),
                                           F.col("rr").alias("score"))
            .unionByName(to_users(ranks).join(users, "u").select(F.lit("user").alias("kind"), F.col("user_id").alias("node_id"),
                                                                 F.col("ru").alias("score"))))
