"""Centroid clustering of vectors in whole numbers, inside Spark's own expressions.

The centroids are few and go into the plan as literal arrays.  Every row computes its
squared distance to each, takes the least, and the new centroids are sums of columns
for each cluster.  Integers make the result the same in any order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import stored


def whole_vectors(embeddings: DataFrame, width: int, scale: int) -> DataFrame:
    """Vectors of ``width`` finite components as ``components``, floor(scale x component) each.

    A component too large for distances to fit 64 bits fails the job.
    """
    largest = int((2 ** 63 / width) ** 0.5 / 2)
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("components", lambda x: F.abs(x) < largest)
    return (embeddings.where(F.size("embedding") == width).where(sound)
            .select("vec_id", scaled.alias("components"))
            .select("vec_id", F.when(fits, F.col("components"))
                    .otherwise(F.raise_error(F.lit(f"a scaled component is {largest} or more"))).alias("components")))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes, in their order; ones without id come last."""
    by = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r["components"] for r in vectors.orderBy(by.asc_nulls_last(), "components").limit(clusters).collect()]


def _nearest(centroids: list[list[int]]) -> Column:
    """The nearest centroid as a struct of ``distance`` (squared) and ``cluster``; ties go to the smaller number."""

    def candidate(centroid: Column, number: Column) -> Column:
        steps = F.zip_with("components", centroid, lambda x, y: x - y)
        return F.struct(F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step * step).alias("distance"),
                        number.alias("cluster"))

    return F.array_min(F.transform(F.lit(centroids).cast("array<array<bigint>>"), candidate))


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the floor of its vectors' mean; those without vectors stay."""
    sums = [F.sum(F.col("components")[i]).alias(f"c{i}") for i in range(len(centroids[0]))]
    totals = (vectors.select("components", _nearest(centroids)["cluster"].alias("cluster"))
              .groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums)).collect()
    moved = {cluster: [total // n for total in row] for cluster, n, *row in totals}
    return [moved.get(i, old) for i, old in enumerate(centroids)]


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256,
                    seed: int = 2) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` of moving them.

    Returns vec_id, cluster, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances added up over the cluster and over all) and ``centroid_sha256``, the digest
    of the cluster's centroid.  Vectors of another width, or with a component that is null
    or not finite, take no part.  Repeated rows, and rows without vec_id, count each time.
    With fewer vectors than clusters, each vector starts one.
    """
    # distances cost far more than reading: short files spread them over many tasks
    vectors = stored(whole_vectors(embeddings, width, scale), "vectors", rows_per_file=5000)
    centroids = first_centroids(vectors, clusters, seed)
    if not centroids:
        return vectors.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia",
                                  "'' as centroid_sha256")
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    placed = stored(vectors.select("vec_id", _nearest(centroids).alias("nearest"))
                    .select("vec_id", "nearest.cluster", "nearest.distance"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    texts = [",".join(map(str, c)) for c in centroids]
    own = F.lit([inertia.get(i, 0) for i in range(len(centroids))]).cast("array<bigint>")
    return placed.select(
        "vec_id", "cluster", "distance", own[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        F.array(*[F.sha2(F.lit(t), 256) for t in texts])[F.col("cluster")].alias("centroid_sha256"))
