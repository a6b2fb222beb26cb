"""Format and parse score lines in training logs, and compare the runs they record.

Example score line: ``[2021-03-02 09:00:00,100][INFO] ## Test - acc: 0.70000000, f1: 0.60000000``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.operators.latest import deduplicate
from factorloom.operators.ranking import with_dense_rank, with_running_totals

TRAINING, TEST = "Training", "Test"
LINE_KEY = ("log_file", "line_no")

_SCORE_LINE_PATTERN = (
    r"\A\[(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d,\d{3}\]\[[A-Z]++\] "
    rf"## ({TRAINING}|{TEST}) - acc: \d++\.\d++, f1: \d++\.\d++[ \r]*+\z"
)


def format_score_line(
    logged_at: datetime, split: str, accuracy: float, f1: float
) -> str:
    """Format a score line, including the trailing newline."""
    timestamp = f"{logged_at:%Y-%m-%d %H:%M:%S},{logged_at.microsecond // 1000:03d}"
    return f"[{timestamp}][INFO] ## {split} - acc: {accuracy:.8f}, f1: {f1:.8f}\n"


def parse_score_lines(lines: DataFrame) -> DataFrame:
    """Parse score lines into typed rows, deduplicated by file and line number. Supports streaming input."""
    scores = lines.where(_score_line_timestamp().isNotNull()).select(
        *LINE_KEY,
        _parse_leading_timestamp().alias("logged_at"),
        _substring_between("][", "]").alias("log_level"),
        _substring_between("## ", " ").alias("split"),
        _substring_between("acc: ", ",").try_cast("double").alias("acc"),
        _substring_between("f1: ", "\r").try_cast("double").alias("f1"),
    )
    return deduplicate(scores, LINE_KEY)


def other_lines(lines: DataFrame) -> DataFrame:
    """Return the non-score lines, deduplicated by file and line number."""
    return deduplicate(
        lines.where(_score_line_timestamp().isNull()).select(*LINE_KEY, "line_text"),
        LINE_KEY,
    )


def compare_runs(scores: DataFrame) -> DataFrame:
    """Pair each Training line with the Test line directly after it, if any, and rank each file's runs by test F1.

    Lines are ordered by timestamp, then line number. Runs are numbered by a running count of Training lines,
    which turns the next-line lookup into an aggregation and avoids processing a large file in a single task.
    """
    is_training = F.col("split") == TRAINING
    order_cols = ["logged_at", "line_no"]
    numbered = with_running_totals(
        scores.drop("log_level"),
        ["log_file"],
        order_cols,
        {"run_no": is_training.cast("int")},
    )
    score_struct = F.struct(*order_cols, "acc", "f1")
    runs = (
        numbered.where("run_no > 0")
        .groupBy("log_file", "run_no")
        .agg(
            F.min(F.when(is_training, score_struct)).alias("train"),
            F.min(F.when(~is_training, score_struct)).alias("test"),
        )
        .selectExpr(
            "log_file",
            "run_no",
            "train.logged_at",
            "train.acc AS train_acc",
            "train.f1 AS train_f1",
            "test.acc AS test_acc",
            "test.f1 AS test_f1",
            "train.acc - test.acc AS acc_gap",
            "train.f1 - test.f1 AS f1_gap",
        )
    )
    return with_dense_rank(runs, ["log_file"], "test_f1", "f1_rank")


def _parse_leading_timestamp() -> Column:
    return F.replace(F.substring("line_text", 2, 23), F.lit(","), F.lit(".")).try_cast(
        "timestamp_ntz"
    )


def _score_line_timestamp() -> Column:
    """Return a score line's timestamp, or null for non-score lines and invalid timestamps."""
    return F.when(
        F.col("line_text").rlike(_SCORE_LINE_PATTERN), _parse_leading_timestamp()
    )


def _substring_between(start_delimiter: str, end_delimiter: str) -> Column:
    return F.substring_index(
        F.substring_index("line_text", start_delimiter, -1), end_delimiter, 1
    )
