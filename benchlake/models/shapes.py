"""Cluster jobs by the shape of their latency distribution, independent of its scale."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, col

from benchlake.results.latency import compute_block_quantiles
from benchlake.session import materialize, run_concurrently

SEEDS = (1, 2, 3)
MIN_PARTITIONS = 16
POINTS_PER_PARTITION = 1_000_000


def latency_shapes(runs: DataFrame) -> DataFrame:
    """Compute `head` = log2(p50 / p5) and `tail` = log2(p99.9 / p50) per run, job and direction.

    A long `head` suggests caching and a long `tail` suggests stalls. Blocks with a zero-latency bin are excluded.
    """
    return (
        compute_block_quantiles(runs, {"low": "0.05", "median": "0.5", "high": "0.999"})
        .where("get(histogram, 0).latency > 0")
        .selectExpr(
            "run_id",
            "job_no",
            "direction",
            "log2(median / low) AS head",
            "log2(high / median) AS tail",
        )
    )


def cluster_shapes(shapes_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add each shape's k-means `cluster` label, numbered from 0 in sorted centroid order."""
    shapes_df = materialize(shapes_df)
    centroids = _fit_centroids(shapes_df.groupBy("head", "tail").count(), num_clusters)
    distances = array(
        *(
            (col("head") - head) ** 2 + (col("tail") - tail) ** 2
            for head, tail in centroids
        )
    )
    return shapes_df.withColumn(
        "cluster", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _fit_centroids(
    points_df: DataFrame, num_clusters: int
) -> list[tuple[float, float]]:
    """Fit k-means on the distinct, weighted points once per seed and return the lowest-cost model's centroids.

    K-means initialization samples per partition, so the points are partitioned and sorted deterministically.
    """
    num_points = points_df.count()
    if num_points <= num_clusters:
        return sorted((row["head"], row["tail"]) for row in points_df.collect()) or [
            (0.0, 0.0)
        ]
    features_df = materialize(
        points_df.repartition(
            MIN_PARTITIONS + num_points // POINTS_PER_PARTITION, "head", "tail"
        )
        .sortWithinPartitions("head", "tail")
        .select(array_to_vector(array("head", "tail")).alias("features"), "count")
    )
    estimators = (
        KMeans(k=num_clusters, seed=seed, weightCol="count") for seed in SEEDS
    )
    models = run_concurrently(
        points_df.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators),
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return sorted(
        (round(float(head), 9), round(float(tail), 9))
        for head, tail in best_model.clusterCenters()
    )
