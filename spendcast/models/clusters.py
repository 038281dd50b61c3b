"""Unsupervised clustering of customers by their features."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, count, create_map, lit, row_number

from spendcast.models.inputs import log_features, repartition_for_training
from spendcast.operators.ranking import unpartitioned_window
from spendcast.operators.sampling import SEED
from spendcast.runtime import run_concurrently, materialize, log_summary
from spendcast.schemas import FEATURE_COLUMNS


@dataclass(frozen=True)
class ClusteringResult:
    """All customers with their assigned ``cluster_no``, plus each cluster's size and feature means."""

    customers: DataFrame
    profiles: list[Row]


def cluster_customers(
    customers: DataFrame, num_clusters: int = 3, restarts: int = 3, seed: int = SEED
) -> ClusteringResult:
    """Run k-means on standardized log features, numbering clusters from 1 by ascending mean monetary value.

    The log transform prevents a few very large accounts from forming their own cluster. Of the ``restarts`` runs, the
    one with the lowest training cost is kept.
    """
    customers = materialize(customers)
    # MLlib fails when asked for more clusters than there are distinct points.
    num_clusters = (
        customers.select(*FEATURE_COLUMNS).distinct().limit(num_clusters).count()
    )
    if num_clusters == 0:
        return ClusteringResult(customers.withColumn("cluster_no", lit(1)), [])
    if num_clusters == 1:
        assigned = customers.withColumn("centre", lit(0))
    else:
        assigned = _fit_predict_kmeans(customers, num_clusters, restarts, seed)

    means = assigned.groupBy("centre").agg(
        count("*").alias("customers"),
        *(avg(name).alias(f"mean_{name}") for name in FEATURE_COLUMNS),
    )
    cluster_no = (
        row_number()
        .over(unpartitioned_window("mean_monetary", "mean_recency", "centre"))
        .alias("cluster_no")
    )
    profiles = log_summary("Customer cluster", means.select(cluster_no, "*"))
    cluster_no_map = create_map(
        *(lit(value) for row in profiles for value in (row.centre, row.cluster_no))
    )
    return ClusteringResult(
        assigned.select(
            *customers.columns, cluster_no_map[col("centre")].alias("cluster_no")
        ),
        profiles,
    )


def _fit_predict_kmeans(
    customers: DataFrame, num_clusters: int, restarts: int, seed: int
) -> DataFrame:
    train_df = repartition_for_training(customers).withColumn("logs", log_features())
    scaled_df = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(train_df)
        .transform(train_df)
    )

    def fit_kmeans(restart: int) -> KMeansModel:
        params = {
            "initSteps": 3,
            "maxIter": 100,
            "tol": 1e-3,
            "predictionCol": "centre",
        }
        return KMeans(k=num_clusters, seed=seed + restart, **params).fit(scaled_df)

    models = run_concurrently(customers.sparkSession, fit_kmeans, range(restarts))
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        scaled_df
    )
