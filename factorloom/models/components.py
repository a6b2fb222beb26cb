"""Principal component analysis (PCA) of preprocessed features in a single pass over the data."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from factorloom.models.preparation import LinearForm, Preparation
from factorloom.operators.covariance import table_moments


@dataclass(frozen=True)
class Component:
    """A unit eigenvector of the sample covariance matrix, signed so that its largest-magnitude entry is positive."""

    loadings: list[float]
    eigenvalue: float
    explained_share: float


def principal_components(
    df: DataFrame, preparation: Preparation, n_components: int
) -> list[Component]:
    """Return the top ``n_components`` by descending eigenvalue, or an empty list if all inputs are constant."""
    if not 1 <= n_components <= len(preparation.inputs):
        raise ValueError(
            f"cannot take {n_components} components of {len(preparation.inputs)} features"
        )
    moments = table_moments(preparation.apply(df), preparation.columns)
    if moments is None or not moments.covariance.any():
        return []
    covariance = moments.covariance * moments.count / (moments.count - 1)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    components = []
    for index in np.argsort(-eigenvalues)[:n_components]:
        vector = eigenvectors[:, index]
        variance = max(float(eigenvalues[index]), 0.0)
        loadings = vector * np.sign(vector[np.abs(vector).argmax()])
        components.append(
            Component(loadings.tolist(), variance, variance / float(covariance.trace()))
        )
    return components


def fit_projection(
    train: DataFrame, preparation: Preparation, n_components: int
) -> PipelineModel:
    """Fit a model that adds component scores ``pc1``, ``pc2``, etc. Scores are null if all inputs were constant."""
    forms = [
        LinearForm(0.0, component.loadings)
        for component in principal_components(train, preparation, n_components)
    ]
    return preparation.linear_model(
        {f"pc{n}": form for n, form in enumerate(forms or [None] * n_components, 1)}
    )
