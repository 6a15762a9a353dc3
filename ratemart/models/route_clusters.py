"""K-means clustering of routes by damage profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.feeds import BULKY, FRAGILE, FRESH, NOT_BAGGED, SEVERE
from ratemart.operators.cleaning import in_known_provinces
from ratemart.session import materialize

# Route profile features. Each is the share of reports matching a (column, value) pair.
SHARES = {
    "loose_share": ("bagged", NOT_BAGGED),
    "severe_share": ("severity", SEVERE),
    "fresh_share": ("product_type", FRESH),
    "fragile_share": ("product_type", FRAGILE),
    "bulky_share": ("product_type", BULKY),
}


def route_profiles(damage_detail: DataFrame, min_reports: int = 30) -> DataFrame:
    """Compute the `SHARES` features for each route with enough reports to estimate them reliably."""
    n_reports = F.count("*")
    shares = [
        (F.count_if(F.col(column) == value) / n_reports).alias(name)
        for name, (column, value) in SHARES.items()
    ]
    profiles = (
        in_known_provinces(damage_detail)
        .groupBy("route")
        .agg(n_reports.alias("damaged"), *shares)
    )
    return profiles.filter(F.col("damaged") >= min_reports)


def cluster_routes(
    damage_detail: DataFrame, n_clusters: int = 4, n_init: int = 3, seed: int = 42
) -> DataFrame:
    """Return route profiles with a k-means `cluster_no`, so corrective action can be planned per cluster.

    K-means can converge to a poor local optimum, so it is run `n_init` times and the lowest-cost model is used.
    """
    profiles = materialize(route_profiles(damage_detail))
    if profiles.select(*SHARES).distinct().count() < 2:
        return profiles.withColumn("cluster_no", F.lit(0))
    features = VectorAssembler(inputCols=list(SHARES), outputCol="features").transform(
        profiles
    )
    kmeans = KMeans(k=n_clusters, predictionCol="cluster_no", maxIter=50)
    models = [kmeans.setSeed(seed + run).fit(features) for run in range(n_init)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features)
        .drop("features")
    )
