"""Cluster customers by their payments, claims and number of policies."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, get, lit, log1p

from coverbook.feeds import CLAIMS, PAYMENTS
from coverbook.plans.book import Book
from coverbook.plans.totals import segment_totals
from coverbook.sources.scratch import materialize

FEATURE_COLUMNS = ("policies", "total_payments", "claims")


def customer_clusters(book: Book, num_clusters: int = 5, seed: int = 1) -> DataFrame:
    """Return the features and k-means ``cluster`` of each customer with a policy.

    Features are log-transformed so that a few very large accounts don't dominate the clustering.
    Clusters are numbered in ascending order of their centroid's claims.
    """
    totals = segment_totals(book, ["customer_id"], feeds=[CLAIMS, PAYMENTS])
    customers = materialize(totals.select("customer_id", *FEATURE_COLUMNS))
    if customers.isEmpty():
        return customers.withColumn("cluster", lit(0))

    features_df = customers.withColumn(
        "features", array_to_vector(array(*map(log1p, FEATURE_COLUMNS)))
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3).fit(features_df)

    centroids = [tuple(centroid[::-1]) for centroid in model.clusterCenters()]
    cluster_ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    cluster = get(cluster_ranks, "prediction").alias("cluster")
    return model.transform(features_df).select("customer_id", *FEATURE_COLUMNS, cluster)
