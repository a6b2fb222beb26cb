"""Tests for reading, ingesting and comparing training logs. All log lines are synthetic."""

from datetime import datetime

import pytest

from factorloom.operators.run_logs import format_score_line
from factorloom.plans.experiments.jobs import run_log_comparison, run_log_ingest
from factorloom.sources.keyed_table import KeyedTable
from factorloom.sources.text_logs import read_log_lines
from tests.helpers import collect_column, configured, collect_rows

LOG = (
    "[2024-01-01 09:00:00,100][INFO] ## Training - acc: 0.90000000, f1: 0.80000000\n"
    "[2024-01-01 09:00:00,102][INFO] ## Test - acc: 0.70000000, f1: 0.60000000\r\n"
    "progress 10%\rprogress 100%\n"
    "[2024-01-01 10:00:00,100][INFO] ## Training - acc: 0.85000000, f1: 0.75000000\n"
    "[2024-01-01 10:00:00,102][INFO] ## Test - acc: 0.80000000, f1: 0.70000000\n"
)


@pytest.fixture
def log_dir(tmp_path):
    (tmp_path / "logs" / "nested").mkdir(parents=True)
    (tmp_path / "logs" / "nested" / "a.log").write_bytes(LOG.encode())
    return tmp_path / "logs"


def test_formatted_score_line_matches_input_log_format():
    assert LOG.startswith(
        format_score_line(datetime(2024, 1, 1, 9, 0, 0, 100_999), "Training", 0.9, 0.8)
    )


def test_log_scores_are_paired_into_runs_and_ranked(spark, log_dir):
    runs = run_log_comparison(spark, "", log_dir=log_dir)
    assert collect_column(runs, "f1_gap", "run_no") == pytest.approx([0.2, 0.05])
    assert collect_column(runs, "f1_rank", "run_no") == [2, 1]


def test_ingestion_is_idempotent_and_incremental(spark, log_dir, tmp_path):
    def ingest():
        return collect_column(
            run_log_ingest(spark, "", log_dir=log_dir, output_dir=tmp_path / "out"),
            "line_no",
            "line_no",
        )

    assert ingest() == ingest() == [1, 2, 4, 5]
    (log_dir / "nested" / "a.log").write_bytes(2 * LOG.encode())
    assert ingest() == [1, 2, 4, 5, 6, 7, 9, 10]
    unmatched_df = KeyedTable.open(spark, tmp_path / "out" / "other_lines").read()
    assert collect_column(unmatched_df, "line_no", "line_no") == [3, 8]


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    for name in ("a.log", "b.log"):
        (tmp_path / name).write_text(
            "".join(f"{line_no if line_no % 5 else ''}\n" for line_no in range(1, 2001))
        )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = read_log_lines(spark, tmp_path)
    assert lines.rdd.getNumPartitions() > 4
    expected = [
        (line_no, str(line_no) if line_no % 5 else "") for line_no in range(1, 2001)
    ]
    assert (
        collect_rows(lines.select("line_no", "line_text"), "log_file", "line_no")
        == expected * 2
    )
