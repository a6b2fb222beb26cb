"""Tree models: random forests, gradient-boosted trees and decision rule extraction."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.sql import literal
from factorloom.models.preparation import Preparation
from factorloom.models.training import SEED, fit_model

# Use smaller partitions: training many trees at once costs far more per row than a gradient step.
_FOREST_ROWS_PER_TASK = 5_000
_BRANCH = re.compile(
    r"(?P<indent> +)(?:If|Else) \(feature (?P<feature>\d+) (?P<test><=|>) (?P<value>\S+)\)"
)


@dataclass(frozen=True)
class DecisionRules:
    """A fitted decision tree and the decision path of each leaf, ordered left to right."""

    model: PipelineModel
    conditions: list[str]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a ``conditions`` column containing the decision path to each row's leaf."""
        conditions = F.expr(f"{literal(self.conditions)}[int(leaf)]")
        return self.model.transform(df).select(
            *df.columns, conditions.alias("conditions")
        )


def fit_random_forest(
    train: DataFrame, preparation: Preparation, target: str, trees: int, depth: int
) -> PipelineModel:
    """Fit a random forest regressor that outputs a ``prediction`` column."""
    estimator = RandomForestRegressor(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=20, seed=SEED
    )
    return fit_model(estimator, preparation, train, target, _FOREST_ROWS_PER_TASK)


def fit_boosted_trees(
    train: DataFrame,
    preparation: Preparation,
    label: str,
    trees: int,
    depth: int,
    learning_rate: float,
) -> PipelineModel:
    """Fit a gradient-boosted classifier on a 0/1 label. The model outputs a ``probability`` column."""
    estimator = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate,
        minInstancesPerNode=20,
        seed=SEED,
    )
    return fit_model(estimator, preparation, train, label)


def feature_importances(
    model: PipelineModel, preparation: Preparation
) -> dict[str, float]:
    """Return normalised impurity-based feature importances, or uniform values if no tree has a split."""
    importances = model.stages[-1].featureImportances.toArray()
    if not importances.any():
        importances = np.full(len(importances), 1 / len(importances))
    return dict(zip(preparation.inputs, importances.tolist(), strict=True))


def fit_decision_rules(
    train: DataFrame,
    preparation: Preparation,
    label: str,
    depth: int = 4,
    min_leaf_fraction: float = 0.005,
) -> DecisionRules:
    """Fit a decision tree on a 0/1 label and extract its rules.

    Uses a regressor, whose splits match those of the Gini criterion. MLlib's classifier would merge
    sibling leaves with the same majority class, even when their positive rates differ widely.
    """
    estimator = DecisionTreeRegressor(
        maxDepth=depth,
        maxBins=64,
        minWeightFractionPerNode=min_leaf_fraction,
        leafCol="leaf",
        seed=SEED,
    )
    model = fit_model(estimator, preparation, train, label)
    return DecisionRules(
        model,
        list(
            _parse_leaf_conditions(
                model.stages[-1].toDebugString, list(preparation.inputs)
            )
        ),
    )


def _parse_leaf_conditions(debug_string: str, features: Sequence[str]) -> Iterator[str]:
    """Parse each leaf's decision path from MLlib's debug string, the only public Python API exposing the splits."""
    path: list[str] = []
    for line in debug_string.splitlines()[1:]:
        if branch := _BRANCH.fullmatch(line):
            threshold = np.format_float_positional(float(branch["value"]), trim="0")
            path[len(branch["indent"]) - 2 :] = [
                f"{features[int(branch['feature'])]} {branch['test']} {threshold}"
            ]
        else:
            yield " and ".join(path)
