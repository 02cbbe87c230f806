"""K-means over whole numbers, with the same result on every run and every cluster.

Components are scaled and rounded down to integers, so distances and sums are exact and
do not depend on the order of the rows. Distances to the centroids, which are literals of
the query, and the choice of the nearest one are Spark expressions; a round's new
centroids are the sums of columns, combined in each task before they are shuffled. The
driver holds the centroids alone.

A vector takes part if it has the wanted number of components, none null or non-finite
and none of 2^17 or more in size, beyond which squared distances may not fit 64 bits.
Rows that repeat are vectors of their own. With fewer vectors than clusters, each starts
one. Without vectors the result is empty.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import checkpoint_root
from tarmac.sources.tables import table_path

CLUSTERS = 8
DIMENSIONS = 64
ROUNDS = 10
SCALE = 1024
SEED = 3
#: Components must be smaller than this.
LIMIT = 1 << 17

Centroids = list[list[int]]


def whole_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """The vectors that take part: vec_id and ``x``, their components as integers."""
    values = F.col("embedding").cast("array<double>")
    usable = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LIMIT), F.lit(False)))
    return embeddings.where((F.size("embedding") == dimensions) & usable).select(
        "vec_id", F.transform(values, lambda x: F.floor(x * SCALE)).alias("x")
    )


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> Centroids:
    """The vectors whose seeded hashes of their ids are smallest."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [list(row["x"]) for row in vectors.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()]


def constant(values: list[int] | list[str], element: str) -> Column:
    """An array that Spark folds into one literal of the plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{element}>")


def nearest(x: Column, centroids: Centroids) -> Column:
    """The squared distance to the nearest centroid, and its number; the smaller number wins a tie."""

    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with(x, constant(centroid, "bigint"), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    found = [F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]
    return F.array_min(F.array(*found))


def moved(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """The floor of the mean of each centroid's vectors; one without vectors stays."""
    sums = vectors.groupBy(nearest(F.col("x"), centroids)["cluster"].alias("cluster")).agg(
        F.count(F.lit(1)), *[F.expr(f"sum(x[{i}])") for i in range(len(centroids[0]))]
    )
    found = {cluster: [total // count for total in totals] for cluster, count, *totals in sums.collect()}
    return [found.get(i, centroid) for i, centroid in enumerate(centroids)]


def centroid_clusters(
    embeddings: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    seed: int = SEED,
) -> tuple[DataFrame, Centroids]:
    """Per vector its cluster and squared distance, and the final centroids."""
    checkpoint_root(embeddings.sparkSession)
    vectors = whole_vectors(embeddings, dimensions).checkpoint()
    centroids = first_centroids(vectors, clusters, seed)
    for _ in range(rounds if centroids else 0):
        centroids, before = moved(vectors, centroids), centroids
        if centroids == before:
            break
    if not centroids:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    best = vectors.select("vec_id", nearest(F.col("x"), centroids).alias("best"))
    return best.select("vec_id", "best.cluster", "best.distance"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its cluster, the inertia of the cluster and of all, and a digest of its centroid."""
    found, centroids = centroid_clusters(spark.read.parquet(table_path(data_dir, "embeddings")))
    found = found.checkpoint()
    inertia = {row[0]: row[1] for row in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    own = constant([inertia.get(i, 0) for i in range(len(centroids))], "bigint")
    return found.select(
        "vec_id", "cluster", "distance",
        F.get(own, "cluster").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.get(constant(digests, "string"), "cluster").alias("centroid_sha256"),
    )
