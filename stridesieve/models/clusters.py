"""Unsupervised clustering of movement intensity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from stridesieve.sources.scratch import materialize

FEATURES = ["mean_magnitude", "sd_magnitude"]


def cluster_minutes(
    minutes: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add ``cluster_id`` using k-means on each minute's magnitude mean and standard deviation.

    Clusters are numbered by ascending standard deviation, so 0 is the least active.
    """
    minutes = materialize(minutes, "minutes")
    if minutes.isEmpty():
        return minutes.withColumn("cluster_id", lit(0))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        minutes
    )
    model = KMeans(k=n_clusters, seed=seed, maxIter=100, tol=1e-4).fit(vectors)
    stddevs = [centroid[1] for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(stddevs)), key=stddevs.__getitem__)
    cluster_id = array_position(lit(cluster_order), col("prediction")) - 1
    return model.transform(vectors).select(
        *minutes.columns, cluster_id.cast("int").alias("cluster_id")
    )
