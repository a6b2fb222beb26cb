"""Jobs that read the logs and the stored predictions of earlier training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.operators.classification import (
    class_report,
    classification_metrics,
    confusion_counts,
)
from factorloom.operators.run_logs import (
    LINE_KEY,
    compare_runs,
    other_lines,
    parse_score_lines,
)
from factorloom.runtime import output_folder
from factorloom.sources import files
from factorloom.sources.keyed_table import KeyedTable
from factorloom.sources.tables import SCHEMAS, read_table
from factorloom.sources.text_logs import read_log_lines

_SCORES_SCHEMA = (
    "log_file string, line_no bigint, logged_at timestamp_ntz, log_level string, split string, "
    "acc double, f1 double"
)
_RUN_SPLIT_KEY = ("run_id", "split")


def run_log_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    log_dir: str | None = None
) -> DataFrame:
    """Parse the score lines of training logs into a typed table.

    Reads the plain-text files under ``log_dir`` if given, and otherwise the ``run_log_lines`` table.
    Inserts only rows with new keys into the keyed tables ``scores`` and ``other_lines``.
    """
    lines = _load_log_lines(spark, data_dir, log_dir)
    output_path = output_folder(spark, output_dir)
    scores_table = KeyedTable(
        spark, files.join_child_path(output_path, "scores"), _SCORES_SCHEMA, LINE_KEY
    )
    other_lines_table = KeyedTable(
        spark,
        files.join_child_path(output_path, "other_lines"),
        SCHEMAS["run_log_lines"],
        LINE_KEY,
    )
    scores_table.insert_new(parse_score_lines(lines))
    other_lines_table.insert_new(other_lines(lines))
    return scores_table.read()


def run_log_comparison(
    spark: SparkSession, data_dir: str, *, log_dir: str | None = None
) -> DataFrame:
    """Pair each run's training and test scores, measure overfitting, and rank runs by test F1 within each log."""
    return compare_runs(parse_score_lines(_load_log_lines(spark, data_dir, log_dir)))


def accuracy_f1_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro F1 and weighted F1 for each classification run and split."""
    return classification_metrics(
        _confusion_counts_by_run(spark, data_dir), _RUN_SPLIT_KEY
    )


def class_confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class metrics and each class's most frequent misclassification, by run and split."""
    return class_report(_confusion_counts_by_run(spark, data_dir), _RUN_SPLIT_KEY)


def _load_log_lines(
    spark: SparkSession, data_dir: str, log_dir: str | None
) -> DataFrame:
    return (
        read_log_lines(spark, log_dir)
        if log_dir
        else read_table(spark, data_dir, "run_log_lines")
    )


def _confusion_counts_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = read_table(spark, data_dir, "class_predictions").where(
        F.isnotnull("split")
    )
    return confusion_counts(
        predictions.withColumn("split", F.lower("split")), _RUN_SPLIT_KEY
    )
