"""Customer clustering on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    element_at,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
)

from tallyhouse.sources.scratch import materialize

_MEASURES = ("customer_id", "recency", "frequency", "monetary")


def _standardize_features(customers: DataFrame) -> list[Column]:
    """Return RFM z-scores. Frequency and spend are log-scaled so wholesalers do not dominate."""
    spend = greatest(F.col("monetary").cast("double"), lit(0.0))
    features = [F.col("recency").cast("double"), log1p("frequency"), log1p(spend)]
    stats = customers.agg(
        *(array(avg(col), stddev_pop(col)) for col in features)
    ).first()
    return [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(features, stats)
    ]


def cluster_customers(
    customers: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each customer a k-means cluster (numbered by ascending spend) and centroid distance."""
    customers = materialize(customers.select(*_MEASURES))
    if customers.isEmpty():
        return customers.withColumns({"cluster_id": lit(1), "distance": lit(0.0)})
    features = _standardize_features(customers)
    features_df = customers.withColumn("features", array_to_vector(array(*features)))
    # The default solver can fail when there are fewer distinct points than clusters.
    estimator = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3, solver="row")
    predictions = estimator.fit(features_df).transform(features_df)

    means = (
        predictions.groupBy("prediction")
        .agg(array(*map(avg, features)).alias("mean"))
        .collect()
    )
    means.sort(key=lambda cluster: cluster.mean[::-1])
    labels, centroids = (lit(list(column)) for column in zip(*means))
    centroid = element_at(centroids, F.col("cluster_id"))
    distance = sqrt(
        sum((col - centroid[index]) ** 2 for index, col in enumerate(features))
    )
    cluster_id = (
        array_position(labels, F.col("prediction")).cast("int").alias("cluster_id")
    )
    return predictions.select(*_MEASURES, cluster_id).withColumn("distance", distance)
