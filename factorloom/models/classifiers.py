"""Linear and neural network classifiers for binary (0/1) labels."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.models.preparation import LinearForm, Preparation
from factorloom.models.training import MAX_ITERATIONS, SEED, fit_model
from factorloom.runtime import collect_aggregates, run_concurrently


def positive_probability() -> Column:
    """Return the positive-class probability from a probabilistic classifier's output."""
    return vector_to_array(F.col("probability"))[1]


def positive_margin(raw_prediction: str = "rawPrediction") -> Column:
    """Return a linear classifier's signed margin, where positive values favour class 1."""
    return vector_to_array(F.col(raw_prediction))[1]


def has_both_outcomes(train: DataFrame, label: str) -> bool:
    """Check whether a binary label column contains both classes."""
    return bool(train.agg(F.min(label) < F.max(label)).first()[0])


def fit_logistic(
    train: DataFrame, preparation: Preparation, label: str, penalty: float
) -> tuple[LinearForm, float]:
    """Minimise mean log loss plus ``penalty`` * sum(coef^2). Return the log-odds model and final objective value."""
    # MLlib's L2 penalty is regParam / 2 times the sum of squared coefficients.
    estimator = LogisticRegression(
        regParam=2 * penalty,
        standardization=False,
        family="binomial",
        maxIter=MAX_ITERATIONS,
        tol=1e-8,
    )
    model = fit_model(estimator, preparation, train, label).stages[-1]
    log_odds = LinearForm(model.intercept, model.coefficients.toArray().tolist())
    return log_odds, model.summary.objectiveHistory[-1]


def fit_linear_svm(
    train: DataFrame,
    preparation: Preparation,
    label: str,
    penalty: float,
    tolerance: float,
) -> PipelineModel:
    """Fit a soft-margin linear SVM, stopping when the objective improves by less than ``tolerance``."""
    return fit_model(
        LinearSVC(regParam=penalty, maxIter=MAX_ITERATIONS, tol=tolerance),
        preparation,
        train,
        label,
    )


def fit_neural_network(
    train: DataFrame,
    preparation: Preparation,
    label: str,
    hidden_layers: Sequence[int],
    iterations: Sequence[int],
    held_out: Column,
) -> PipelineModel:
    """Fit a feed-forward network with sigmoid hidden layers.

    MLlib's network has no weight decay, so early stopping is used to prevent overfitting. A model is trained for each
    value in ``iterations``, with the ``held_out`` rows as the validation set, and the value with the lowest validation
    log loss is used to refit on all rows. If either split is empty, the middle value is used.
    """

    def fit(df: DataFrame, max_iter: int) -> PipelineModel:
        layers = [len(preparation.inputs), *hidden_layers, 2]
        estimator = MultilayerPerceptronClassifier(
            layers=layers, maxIter=max_iter, seed=SEED
        )
        return fit_model(estimator, preparation, df, label)

    def validation_loss(max_iter: int) -> float:
        predictions = fit(train.where(~held_out), max_iter).transform(
            train.where(held_out)
        )
        true_class_prob = vector_to_array(F.col("probability"))[
            F.col(label).cast("int")
        ]
        return collect_aggregates(
            predictions, loss=-F.avg(F.log(true_class_prob + 1e-15))
        )["loss"]

    n_iter = iterations[len(iterations) // 2]
    if len(iterations) > 1 and has_both_outcomes(
        train.select(held_out.alias("held_out")), "held_out"
    ):
        _, n_iter = min(
            zip(
                run_concurrently(train.sparkSession, validation_loss, iterations),
                iterations,
                strict=True,
            )
        )
    return fit(train, n_iter)
