"""Tests that streaming results match batch results regardless of batch size, arrival order, restarts and failures."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from factorloom.models.text_classifiers import classify
from factorloom.plans.catalog import sql_definition
from factorloom.plans.streams import jobs
from factorloom.sources.storage import load_model
from factorloom.sources.tables import read_table, stream_table
from factorloom.streaming.summaries import live_month_end_prices
from tests.helpers import add_file, assert_same_table, load, run_sql, to_pandas

parametrize_summary_jobs = pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_forecast_scores, "forecasts"),
        (jobs.stream_month_end_prices, "price_quotes"),
        (jobs.stream_strategy_drawdown, "strategy_returns"),
        (jobs.stream_user_activity, "purchases"),
        (jobs.stream_daily_run_scores, "run_log_lines"),
    ],
)


def assert_matches_batch_sql(result, job, data_dir):
    assert_same_table(result.toArrow(), run_sql(sql_definition(job), data_dir))


def read_input_batches(data_dir, table):
    return [
        pq.read_table(file)
        for file in sorted(Path(data_dir, f"{table}.parquet").iterdir())
    ]


@pytest.mark.parametrize(
    ("job", "table", "version", "value"),
    [
        (jobs.stream_forecast_scores, "forecasts", "forecast_id", "y_pred"),
        (jobs.stream_strategy_drawdown, "strategy_returns", "entry_id", "ret"),
    ],
)
def test_group_is_removed_when_corrections_invalidate_all_rows(
    spark, awkward_dir, tmp_path, job, table, version, value
):
    df = load(awkward_dir, table).head(30)
    add_file(tmp_path, table, df)
    assert not job(spark, tmp_path, output_dir=tmp_path / "out").isEmpty()
    add_file(
        tmp_path, table, df.assign(**{version: df[version] + 10**6, value: np.inf})
    )
    assert job(spark, tmp_path, output_dir=tmp_path / "out").isEmpty()


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, tiny_dir, tmp_path
):
    jobs.stream_user_activity(spark, tiny_dir, output_dir=tmp_path)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "progress" / "offsets" / "0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_clipping_bounds_persist_across_restarts(spark, awkward_dir, tmp_path):
    job = jobs.stream_clip_with_saved_bounds
    panel = load(awkward_dir, "factor_panel")
    add_file(tmp_path, "factor_panel", panel)
    before = to_pandas(job(spark, tmp_path, output_dir=tmp_path / "out"))
    add_file(
        tmp_path, "factor_panel", panel.assign(row_id=panel.row_id + 10**6, volume=1e9)
    )
    after = to_pandas(job(spark, tmp_path, output_dir=tmp_path / "out"))
    assert len(after) == after.row_id.nunique() == 2 * len(panel)
    assert set(after.query("row_id >= 1000000").volume) == {before.volume.max()}


def test_streaming_labels_match_batch_inference(spark, sample_dir, tmp_path):
    news = load(sample_dir, "news_sentences")
    output_dir = tmp_path / "out"
    is_historical = news.published_at < "2020"
    for batch in (news[is_historical], news[~is_historical]):
        add_file(tmp_path, "news_sentences", batch)
        labelled_df = jobs.stream_sentiment_labels(
            spark, tmp_path, output_dir=output_dir
        )
    expected_df = classify(
        load_model(spark, output_dir, "model"),
        read_table(spark, sample_dir, "news_sentences"),
    )
    assert_same_table(
        labelled_df.toArrow(), expected_df.select(labelled_df.columns).toArrow()
    )

    test = to_pandas(expected_df).query(
        "label in (0, 1, 2) and '2020' <= published_at < '2022'"
    )
    class_masks = [
        (test.label == label, test.prediction == label) for label in range(3)
    ]
    assert (
        np.mean(
            [
                2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum())
                for y_true, y_pred in class_masks
            ]
        )
        >= 0.5
    )


def test_running_query_processes_new_files(spark, awkward_dir, tmp_path):
    source_dir = tmp_path / "in" / "price_quotes.parquet"
    staging_dir = tmp_path / "staged"
    source_dir.mkdir(parents=True)
    for batch in read_input_batches(awkward_dir, "price_quotes"):
        add_file(staging_dir, "price_quotes", batch)
    live_summary = live_month_end_prices(
        stream_table(spark, source_dir.parent, "price_quotes"), str(tmp_path / "out")
    )
    assert live_summary.read().isEmpty()
    query = live_summary.follow("100 milliseconds")
    try:
        for file in sorted((staging_dir / "price_quotes.parquet").iterdir()):
            (source_dir / file.name).hardlink_to(file)
            query.processAllAvailable()
            assert_matches_batch_sql(
                live_summary.read(), jobs.stream_month_end_prices, source_dir.parent
            )
    finally:
        query.stop()
