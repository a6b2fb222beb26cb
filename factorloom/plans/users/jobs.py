"""Jobs that segment users by the recency, frequency and monetary value (RFM) of their purchases."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.models.clustering import kmeans
from factorloom.models.preparation import fit_scaling
from factorloom.operators.spending import (
    RFM_MEASURES,
    user_rfm_measures,
    with_rfm_scores,
)
from factorloom.runtime import output_folder
from factorloom.sources.storage import save_table, create_small_dataframe
from factorloom.sources.tables import read_table


def user_rfm_segments(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score each user from 1 to 5 on recency, frequency and spend, and save the result as ``segments``."""
    segments = with_rfm_scores(
        user_rfm_measures(read_table(spark, data_dir, "purchases"))
    )
    return save_table(segments, output_folder(spark, output_dir), "segments")


def user_kmeans_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    clusters: int = 4,
    restarts: int = 3,
) -> DataFrame:
    """Cluster users with k-means on their log-transformed, standardised RFM measures.

    Saves each cluster's size and centroid, in standardised units, as ``clusters``.
    """
    clustering = kmeans(*_build_user_features(spark, data_dir), [clusters], restarts)[
        clusters
    ]
    centroids = [
        (cluster_id, cluster.size, *cluster.centre)
        for cluster_id, cluster in clustering.clusters.items()
    ]
    schema = (
        "cluster_id int, n_users bigint, recency double, frequency double, spend double"
    )
    save_table(
        create_small_dataframe(spark, centroids, schema),
        output_folder(spark, output_dir),
        "clusters",
    )
    return clustering.with_distances().select(
        "user_id", *RFM_MEASURES, "cluster_id", "sq_distance"
    )


def user_cluster_count_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    fewest: int = 2,
    most: int = 6,
) -> DataFrame:
    """Run k-means for each k from ``fewest`` to ``most`` inclusive, and return silhouette scores per user and k.

    Saves the mean silhouette score for each k as ``cluster_counts``, with the highest flagged.
    """
    clusterings = kmeans(
        *_build_user_features(spark, data_dir), range(fewest, most + 1)
    )
    silhouettes = reduce(
        DataFrame.unionByName,
        (
            clustering.with_silhouettes().select(
                F.lit(k).alias("n_clusters"), "user_id", "cluster_id", "silhouette"
            )
            for k, clustering in clusterings.items()
        ),
    )
    mean_scores = dict(
        sorted(silhouettes.groupBy("n_clusters").avg("silhouette").collect())
    )
    summary = [
        (k, score, k == max(mean_scores, key=mean_scores.get))
        for k, score in mean_scores.items()
    ]
    schema = "n_clusters int, mean_silhouette double, is_best boolean"
    save_table(
        create_small_dataframe(spark, summary, schema),
        output_folder(spark, output_dir),
        "cluster_counts",
    )
    return silhouettes


def _build_user_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return the users with their log-transformed, standardised RFM features, and the feature column names."""
    log_features = {f"log_{name}": F.log1p(name) for name in RFM_MEASURES}
    users = user_rfm_measures(read_table(spark, data_dir, "purchases")).withColumns(
        log_features
    )
    scaler = fit_scaling(users, list(log_features))
    return scaler.apply(users), scaler.columns
