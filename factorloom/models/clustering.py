"""K-means clustering, exact silhouette scores without pairwise distances, and hierarchical clustering."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.sql import literal, quote
from factorloom.models.preparation import FEATURES
from factorloom.models.training import SEED, repartition_for_training
from factorloom.operators.columnwise import column_moments
from factorloom.runtime import checkpoint, run_concurrently

_MAX_ITERATIONS = 100
# Convergence threshold: stop once no centroid moves further than this, in standardised feature units.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Cluster:
    """A non-empty cluster's size, centroid and scatter (mean squared distance to the centroid)."""

    size: int
    centre: list[float]
    scatter: float


@dataclass(frozen=True)
class Clustering:
    """A clustering result: rows labelled with ``cluster_id``, and cluster statistics keyed by that id."""

    assigned: DataFrame
    columns: Sequence[str]
    clusters: dict[int, Cluster]

    @property
    def cost(self) -> float:
        """The within-cluster sum of squared distances (inertia)."""
        return sum(cluster.size * cluster.scatter for cluster in self.clusters.values())

    def with_distances(self) -> DataFrame:
        """Add ``sq_distance``, the squared Euclidean distance to the row's assigned centroid."""
        centroids = {
            label: literal(cluster.centre) for label, cluster in self.clusters.items()
        } or {0: literal([0])}
        point = f"array({', '.join(map(quote, self.columns))})"
        sq_diffs = f"zip_with({point}, {_cluster_case_sql(centroids)}, (x, centre) -> (x - centre) * (x - centre))"
        return self.assigned.withColumn(
            "sq_distance", F.expr(f"aggregate({sq_diffs}, 0D, (total, x) -> total + x)")
        )

    def with_silhouettes(self) -> DataFrame:
        """Add the ``silhouette`` score, using squared Euclidean distance.

        The score is 0 for singleton clusters and when there is only one cluster. A point's mean squared
        distance to a cluster's members equals its squared distance to the centroid plus the cluster's
        scatter, so no pairwise distances are needed.
        """
        if len(self.clusters) < 2:
            return self.assigned.withColumn("silhouette", F.lit(0.0))
        mean_distances = {
            f"_mean_{label}": F.expr(
                f"{self._distance_sql(cluster)} + {literal(cluster.scatter)}"
            )
            for label, cluster in self.clusters.items()
        }
        intra_dists = {
            label: f"_mean_{label} * {literal(cluster.size / (cluster.size - 1))}"
            for label, cluster in self.clusters.items()
            if cluster.size > 1
        }
        inter_dists = ", ".join(
            f"IF(cluster_id = {label}, NULL, _mean_{label})" for label in self.clusters
        )
        return (
            self.assigned.withColumns(mean_distances)
            .withColumns(
                {
                    "_own": F.expr(_cluster_case_sql(intra_dists)),
                    "_next": F.expr(f"least({inter_dists})"),
                }
            )
            .withColumn(
                "silhouette",
                F.expr("coalesce(try_divide(_next - _own, greatest(_next, _own)), 0D)"),
            )
            .drop(*mean_distances, "_own", "_next")
        )

    def _distance_sql(self, cluster: Cluster) -> str:
        diffs = (
            f"({quote(x)} - {literal(c)})"
            for x, c in zip(self.columns, cluster.centre, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)


@dataclass(frozen=True)
class Node:
    """A dendrogram node. ``path`` encodes the branches from the root; leaves have a ``cluster_id``."""

    path: str
    size: int
    merge_cost: float
    cluster_id: int | None


def kmeans(
    points: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int],
    restarts: int = 1,
) -> dict[int, Clustering]:
    """Run MLlib k-means on finite, standardised columns for each k in ``k_values``.

    Keep the best of ``restarts`` fits. A result has fewer than k clusters only if there are too few
    distinct points.
    """
    n_rows = points.count()
    if n_rows == 0:
        return dict.fromkeys(
            k_values, Clustering(points.withColumn("cluster_id", F.lit(0)), columns, {})
        )
    features = array_to_vector(F.array(*map(quote, columns))).alias(FEATURES)
    points = checkpoint(repartition_for_training(points, n_rows, inputs=columns))

    def fit(k: int, seed: int, seeding_passes: int = 2) -> Clustering:
        estimator = KMeans(
            k=k,
            seed=seed,
            initSteps=seeding_passes,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        # The default block solver fails when initialisation finds fewer than k centroids.
        model = (
            estimator.setSolver("row")
            .fit(points.select(features))
            .setPredictionCol("cluster_id")
        )
        return _summarise_clusters(
            model.transform(points.select("*", features)).drop(FEATURES), columns
        )

    def fit_with_restarts(k: int) -> tuple[int, Clustering]:
        results = run_concurrently(
            points.sparkSession, partial(fit, k), range(SEED, SEED + restarts)
        )
        if all(len(result.clusters) < min(k, n_rows) for result in results):
            # Initialisation samples at random and can miss a rare point when nearly all are duplicates.
            results.append(fit(k, SEED + restarts, seeding_passes=2 * k))
        return k, min(
            results, key=lambda result: (-len(result.clusters), np.float32(result.cost))
        )

    return dict(run_concurrently(points.sparkSession, fit_with_restarts, k_values))


def ward_hierarchy(clusters: dict[int, Cluster]) -> list[Node]:
    """Build a dendrogram by repeatedly merging the pair that least increases inertia (Ward, 1963)."""
    trees = [
        (np.array(c.centre), [Node("", c.size, 0.0, label)])
        for label, c in sorted(clusters.items())
    ]

    def merge_cost(pair: tuple[int, int]) -> float:
        (centroid_a, (a, *_)), (centroid_b, (b, *_)) = trees[pair[0]], trees[pair[1]]
        return float(
            a.size * b.size / (a.size + b.size) * np.sum((centroid_a - centroid_b) ** 2)
        )

    while len(trees) > 1:
        pair = min(combinations(range(len(trees)), 2), key=merge_cost)
        centroids, subtrees = zip(*(trees[index] for index in pair), strict=True)
        sizes = [nodes[0].size for nodes in subtrees]
        merged = [Node("", sum(sizes), merge_cost(pair), None)]
        for prefix, nodes in zip("01", subtrees, strict=True):
            merged += [
                Node(prefix + n.path, n.size, n.merge_cost, n.cluster_id) for n in nodes
            ]
        trees[pair[0]] = (np.average(centroids, axis=0, weights=sizes), merged)
        del trees[pair[1]]
    return trees[0][1] if trees else []


def _summarise_clusters(assigned: DataFrame, columns: Sequence[str]) -> Clustering:
    moments = {
        (row.cluster_id, row.factor): row
        for row in column_moments(assigned, columns, ["cluster_id"]).collect()
    }
    clusters = {}
    for label in sorted({label for label, _ in moments}):
        column_stats = [moments[label, name] for name in columns]
        size = column_stats[0].n_values
        scatter = (
            sum((stats.sigma or 0.0) ** 2 for stats in column_stats) * (size - 1) / size
        )
        clusters[label] = Cluster(
            size, [stats.centre for stats in column_stats], scatter
        )
    return Clustering(assigned, columns, clusters)


def _cluster_case_sql(values: dict[int, str]) -> str:
    cases = " ".join(f"WHEN {label} THEN {value}" for label, value in values.items())
    return f"CASE cluster_id {cases} END" if cases else literal(None)
