"""Classification metrics. Rows are pre-aggregated into counts, so groups can be arbitrarily large."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numbers import all_finite
from factorloom.operators.ranking import with_running_totals


def confusion_counts(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Return the row count ``n`` per group, ``label`` and ``prediction``, skipping null labels and predictions."""
    pairs = df.select(
        *by, F.col(label).alias("label"), F.col(prediction).alias("prediction")
    )
    valid_pairs = pairs.where("label IS NOT NULL AND prediction IS NOT NULL")
    return valid_pairs.groupBy(*by, "label", "prediction").agg(F.count("*").alias("n"))


def class_report(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for each class that appears as a label or prediction.

    ``mistaken_for`` is the class's most frequent misclassification, with ties broken by the lowest class ID.
    """
    is_label = F.col("label") == F.col("class_id")
    is_prediction = F.col("prediction") == F.col("class_id")
    is_false_negative = is_label & ~is_prediction
    counts = (
        confusion.withColumn(
            "class_id", F.explode(F.array_distinct(F.array("label", "prediction")))
        )
        .groupBy(*by, "class_id")
        .agg(
            _count_where(is_label & is_prediction).alias("tp"),
            _count_where(~is_label).alias("fp"),
            _count_where(is_false_negative).alias("fn"),
            F.min(F.when(is_false_negative, F.struct(-F.col("n"), "prediction"))).alias(
                "commonest_miss"
            ),
        )
    )
    return counts.selectExpr(
        "* EXCEPT (commonest_miss)",
        "try_divide(tp, tp + fp) AS class_precision",
        "try_divide(tp, tp + fn) AS class_recall",
        "2 * tp / (2 * tp + fp + fn) AS class_f1",
        "commonest_miss.prediction AS mistaken_for",
    )


def classification_metrics(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, macro-averaged F1 and support-weighted F1."""
    support = F.col("tp") + F.col("fn")
    return (
        class_report(confusion, by)
        .groupBy(*by)
        .agg(
            F.sum(support).alias("n_rows"),
            (F.sum("tp") / F.sum(support)).alias("accuracy"),
            F.avg("class_f1").alias("macro_f1"),
            (F.sum(F.col("class_f1") * support) / F.sum(support)).alias("weighted_f1"),
        )
    )


def flatten_confusion_matrix(n_classes: int) -> Column:
    """Aggregate ``confusion_counts`` output into a flat array indexed by ``n_classes * label + prediction``."""
    count_exprs = (
        f"sum(IF({n_classes} * label + prediction = {index}, n, 0))"
        for index in range(n_classes**2)
    )
    return F.expr(f"array({', '.join(count_exprs)})")


def discrimination_metrics(
    df: DataFrame, score: str, is_positive: Column, by: Sequence[str]
) -> DataFrame:
    """Compute the exact ROC AUC and Kolmogorov-Smirnov statistic without binning scores.

    ``auc`` is the fraction of positive-negative pairs in which the positive scores higher; ties count as 0.5.
    ``ks`` is the maximum distance between the two classes' empirical CDFs. Both use cumulative counts
    over distinct scores, and both are null if ``n_positive`` or ``n_negative`` is 0.
    """
    score_counts = (
        df.where(all_finite(score) & is_positive.isNotNull())
        .groupBy(*by, score)
        .agg(
            F.count_if(is_positive).alias("positives_here"),
            F.count_if(~is_positive).alias("negatives_here"),
        )
    )
    count_columns = {
        "positives": F.col("positives_here"),
        "negatives": F.col("negatives_here"),
    }
    u_statistic = "sum(positives_here * (negatives - negatives_here / 2))"
    cdf_difference = "try_divide(positives, positives_total) - try_divide(negatives, negatives_total)"
    return (
        with_running_totals(score_counts, by, [score], count_columns)
        .groupBy(*by)
        .agg(
            F.sum("positives_here").alias("n_positive"),
            F.sum("negatives_here").alias("n_negative"),
            F.expr(
                f"try_divide({u_statistic}, double(sum(positives_here)) * sum(negatives_here))"
            ).alias("auc"),
            F.expr(f"max(abs({cdf_difference}))").alias("ks"),
        )
    )


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))
