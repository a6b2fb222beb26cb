"""Tests for user clustering against brute-force distance calculations."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from factorloom.plans.users import jobs
from factorloom.sources.storage import load_table
from tests.helpers import add_file, load, standardise, to_pandas


def compute_rfm_features(data_dir):
    purchases = (
        load(data_dir, "purchases")
        .drop_duplicates("purchase_id")
        .query("amount_cents > 0")
    )
    by_user = purchases.groupby("user_id")
    last_purchase_date = by_user.purchased_at.max().dt.normalize()
    recency = (last_purchase_date.max() - last_purchase_date).dt.days
    return pd.DataFrame(
        {
            "recency_days": recency,
            "frequency": by_user.size(),
            "spend_cents": by_user.amount_cents.sum(),
        }
    )


def distances_to_centres(points, labels):
    centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def compute_silhouette_scores(points, labels):
    sizes, scores = np.bincount(labels), []
    for point, label in zip(points, labels, strict=True):
        dist_sums = np.bincount(labels, ((points - point) ** 2).sum(axis=1))
        intra_dist = dist_sums[label] / max(sizes[label] - 1, 1)
        inter_dist = np.delete(dist_sums / sizes, label).min()
        scores.append(
            0
            if sizes[label] == 1
            else (inter_dist - intra_dist) / max(intra_dist, inter_dist)
        )
    return scores


def write_users(data_dir, spends):
    timestamp = datetime(2022, 1, 1)
    rows = [
        {"purchase_id": i, "user_id": i, "purchased_at": timestamp, "amount_cents": x}
        for i, x in enumerate(spends)
    ]
    add_file(data_dir, "purchases", rows)


def test_users_are_assigned_to_nearest_cluster(spark, data_dir, sample_dir, tmp_path):
    result = to_pandas(
        jobs.user_kmeans_segments(spark, data_dir, output_dir=tmp_path)
    ).sort_values("user_id")
    features = compute_rfm_features(data_dir)
    np.testing.assert_array_equal(result[features.columns], features)
    points = standardise(np.log1p(features))
    labels = result.cluster_id.to_numpy()
    distances = distances_to_centres(points, labels)
    assert set(labels) == {0, 1, 2, 3}
    np.testing.assert_allclose(
        result.sq_distance, distances[np.arange(len(labels)), labels], atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    clusters = to_pandas(load_table(spark, tmp_path, "clusters")).sort_values(
        "cluster_id"
    )
    np.testing.assert_array_equal(clusters.n_users, np.bincount(labels))
    if data_dir == sample_dir:
        assert result.sq_distance.sum() <= 0.35 * (points**2).sum()


def test_silhouette_scores_match_pairwise_definition(
    spark, data_dir, sample_dir, tmp_path
):
    result = to_pandas(
        jobs.user_cluster_count_selection(spark, data_dir, output_dir=tmp_path)
    )
    points = standardise(np.log1p(compute_rfm_features(data_dir)))
    for n_clusters, assignments in result.sort_values("user_id").groupby("n_clusters"):
        labels = assignments.cluster_id.to_numpy()
        assert set(labels) == set(range(n_clusters))
        assert (
            distances_to_centres(points, labels).argmin(axis=1) == labels
        ).mean() >= 0.99
        np.testing.assert_allclose(
            assignments.silhouette, compute_silhouette_scores(points, labels), atol=1e-9
        )
    mean_scores = result.groupby("n_clusters").silhouette.mean()
    summary = to_pandas(load_table(spark, tmp_path, "cluster_counts")).sort_values(
        "n_clusters"
    )
    assert list(mean_scores.index) == [2, 3, 4, 5, 6]
    np.testing.assert_allclose(summary.mean_silhouette, mean_scores)
    assert summary[summary.is_best].n_clusters.item() == mean_scores.idxmax()
    if data_dir == sample_dir:
        assert mean_scores.min() >= 0.25


def test_four_distinct_points_with_many_duplicates_form_four_clusters(spark, tmp_path):
    write_users(tmp_path, [100] * 300 + [101, 10**4, 10**12])
    result = to_pandas(jobs.user_kmeans_segments(spark, tmp_path))
    assert result.cluster_id.nunique() == 4
    assert result.sq_distance.max() == pytest.approx(0)


@pytest.mark.parametrize("spends", [[], [100, 100, 100]])
def test_handles_empty_input_and_identical_users(spark, tmp_path, spends):
    write_users(tmp_path, spends)
    result = jobs.user_cluster_count_selection(spark, tmp_path, most=2).collect()
    assert [(row.cluster_id, row.silhouette) for row in result] == [(0, 0.0)] * len(
        spends
    )
