"""Persistable text classifiers over unigrams and bigrams. Scoring is row-wise, so it also works on streams.

Feature hashing retains every term while keeping the feature dimension fixed for any vocabulary size.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.sql import quote
from factorloom.functions.text import terms_sql
from factorloom.models.classifiers import positive_margin
from factorloom.models.preparation import FEATURES
from factorloom.models.training import LABEL, MAX_ITERATIONS, repartition_for_training
from factorloom.runtime import checkpoint, run_concurrently
from factorloom.validation import require_choice

KINDS = ("naive_bayes", "logistic", "linear_svm")
TERM_BUCKETS = 1 << 16
TOLERANCE = 1e-3

_PENALTY = 0.001
# Naive Bayes additive smoothing applies to every hash bucket, including empty ones.
_SMOOTHING = 0.1
_ROWS_PER_TASK = 5_000
# Each task shuffles a full-size gradient vector per iteration, regardless of its row count.
_MAX_SMALL_TASKS = 12
# The tokeniser and the vectoriser.
_SHARED_STAGES = 2
_SCORES, _MARGIN = "_scores", "_margin_"


def fit_text_classifiers(
    train: DataFrame,
    text: str,
    label: str,
    kinds: Sequence[str] = KINDS,
    buckets: int = TERM_BUCKETS,
    tolerance: float = TOLERANCE,
) -> dict[str, PipelineModel]:
    """Fit one model per kind with convergence ``tolerance``. ``label`` must be a non-null, low-cardinality integer."""
    for kind in kinds:
        require_choice("text classifier", kind, KINDS)
    class_sizes = dict(sorted(train.groupBy(label).count().collect()))
    if not class_sizes:
        raise ValueError("there are no rows to train on")
    tokeniser = SQLTransformer(statement=_tokeniser_sql(text, list(class_sizes)))
    if len(class_sizes) == 1:
        return {kind: PipelineModel([tokeniser]) for kind in kinds}

    n_rows = sum(class_sizes.values())
    df = repartition_for_training(
        train.select(text, label),
        n_rows,
        _ROWS_PER_TASK,
        max_small_tasks=_MAX_SMALL_TASKS,
    )
    class_index = F.expr(f"array_position(_classes, {quote(label)}) - 1").alias(
        "_position"
    )
    vectoriser = HashingTF(
        inputCol="_grams", outputCol=FEATURES, numFeatures=buckets, binary=True
    )
    features_df = checkpoint(
        vectoriser.transform(tokeniser.transform(df)).select(FEATURES, class_index)
    )

    def fit(task: tuple[str, Estimator, Column]) -> tuple[str, object]:
        kind, estimator, target = task
        return kind, estimator.fit(features_df.withColumn(LABEL, target.cast("double")))

    tasks = [
        (kind, *task)
        for kind in kinds
        for task in _build_estimators(kind, len(class_sizes), tolerance)
    ]
    fitted = run_concurrently(train.sparkSession, fit, tasks)
    return {
        kind: PipelineModel(
            [
                tokeniser,
                vectoriser,
                *(stage for stage_kind, stage in fitted if stage_kind == kind),
            ]
        )
        for kind in kinds
    }


def classify(
    model: PipelineModel, df: DataFrame, name: str = "prediction"
) -> DataFrame:
    """Add the predicted class to every row, including rows with null or empty text."""
    return classify_with_models({name: model}, df)


def classify_with_models(
    models: Mapping[str, PipelineModel], df: DataFrame
) -> DataFrame:
    """Add one prediction column per model. The models share hashed features, so they must come from the same fit."""
    result_df = PipelineModel(
        next(iter(models.values())).stages[:_SHARED_STAGES]
    ).transform(df)
    for name, model in models.items():
        scored = PipelineModel(model.stages[_SHARED_STAGES:]).transform(result_df)
        prediction = F.expr(
            "_classes[int(array_position(_ranking, array_max(_ranking))) - 1]"
        ).alias(name)
        result_df = scored.withColumn("_ranking", _class_scores(scored)).select(
            *map(quote, result_df.columns), prediction
        )
    return result_df.select(*map(quote, [*df.columns, *models]))


def _class_scores(scored: DataFrame) -> Column:
    if _SCORES in scored.columns:
        return vector_to_array(F.col(_SCORES))
    margins = [
        positive_margin(column)
        for column in scored.columns
        if column.startswith(_MARGIN)
    ]
    return F.array(*margins) if margins else F.array(F.lit(0.0))


def _tokeniser_sql(text: str, classes: Sequence[int]) -> str:
    """Build SQL that extracts unigrams and bigrams, pairing the first word with a start token."""
    bigrams_sql = "transform(_words, (word, i) -> concat(coalesce(get(_words, i - 1), '^'), ' ', word))"
    return f"""
        SELECT *, concat(_words, {bigrams_sql}) AS _grams, array({", ".join(map(str, classes))}) AS _classes
        FROM (SELECT *, {terms_sql(text)} AS _words FROM __THIS__)
    """


def _build_estimators(
    kind: str, n_classes: int, tolerance: float
) -> list[tuple[Estimator, Column]]:
    """Return the (estimator, target column) pairs for one kind of classifier."""
    class_index = F.col("_position")
    output_params = {
        "rawPredictionCol": _SCORES,
        "probabilityCol": "",
        "predictionCol": "",
    }
    linear_params = {
        "regParam": _PENALTY,
        "maxIter": MAX_ITERATIONS,
        "tol": tolerance,
        "standardization": False,
    }
    if kind == "naive_bayes":
        return [(NaiveBayes(smoothing=_SMOOTHING, **output_params), class_index)]
    if kind == "logistic":
        return [
            (
                LogisticRegression(
                    family="multinomial", **linear_params, **output_params
                ),
                class_index,
            )
        ]
    # Fit one binary SVM per class. PySpark's OneVsRest would combine them in a row-at-a-time Python UDF.
    return [
        (
            LinearSVC(
                rawPredictionCol=f"{_MARGIN}{index}", predictionCol="", **linear_params
            ),
            class_index == index,
        )
        for index in range(n_classes)
    ]
