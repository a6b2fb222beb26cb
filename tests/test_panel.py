"""Tests for column roles, feed ingestion and restatements."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from factorloom.operators.feed import StoredPanel
from factorloom.operators.panel import select_factors, to_standard_names
from factorloom.plans.catalog import sql_definition
from factorloom.plans.panel import jobs
from factorloom.roles import CHINESE_FACTORS, CHINESE_ROLES, FACTORS, TARGETS
from factorloom.sources import files
from factorloom.sources.keyed_table import KeyedTable
from factorloom.sources.tables import enforce_schema, read_table
from tests.helpers import (
    NAN,
    assert_same_table,
    make_dataframe,
    load,
    run_sql,
    to_pandas,
)


@pytest.fixture
def chinese_panel(spark):
    numeric_fields = ", ".join(
        f"`{name}` double" for name in (*CHINESE_ROLES.targets, *CHINESE_FACTORS)
    )
    row = (date(2020, 1, 31), "A", "银行", *[1.0] * 21, NAN)
    return make_dataframe(
        spark,
        [row],
        f"datetime date, instrument string, `行业` string, {numeric_fields}",
    )


def test_selects_chinese_factor_columns_by_exclusion(chinese_panel):
    selected = select_factors(chinese_panel, CHINESE_ROLES)
    assert selected.columns == ["datetime", "instrument", *CHINESE_FACTORS]
    assert (
        selected.first()
        == select_factors(chinese_panel, CHINESE_ROLES, CHINESE_FACTORS).first()
    )
    assert selected.first()["市值"] is None


def test_chinese_columns_map_to_standard_names(chinese_panel):
    assert to_standard_names(chinese_panel).columns == [
        "trade_date",
        "instrument",
        "industry",
        *TARGETS,
        *FACTORS,
    ]


def test_missing_or_non_numeric_columns_raise_descriptive_errors(chinese_panel):
    with pytest.raises(ValueError, match="absent columns: 3M"):
        select_factors(chinese_panel.drop("3M"), CHINESE_ROLES)
    with pytest.raises(ValueError, match="not numeric: note"):
        select_factors(chinese_panel.withColumn("note", F.lit("x")), CHINESE_ROLES)


def test_input_is_validated_against_declared_schema(spark, tiny_dir):
    feed = read_table(spark, tiny_dir, "panel_feed")
    with pytest.raises(
        ValueError, match="feed_id is string, not bigint; remark is absent"
    ):
        enforce_schema(
            feed.drop("remark").withColumn("feed_id", F.lit("x")), "panel_feed"
        )
    assert (
        enforce_schema(
            feed.withColumn("feed_id", feed.feed_id.cast("int")), "panel_feed"
        ).dtypes
        == feed.dtypes
    )


def test_invalid_records_are_quarantined_once_with_raw_text(
    spark, awkward_dir, tmp_path
):
    feed = (
        load(awkward_dir, "panel_feed").drop_duplicates("feed_id").set_index("feed_id")
    )
    for _ in range(2):
        assert jobs.panel_feed_ingest(
            spark, awkward_dir, output_dir=tmp_path
        ).count() == len(feed)
    assert spark.read.parquet(f"{tmp_path}/*/0*").count() == len(feed)
    quarantined = to_pandas(KeyedTable.open(spark, tmp_path / "quarantine").read())
    assert "ok" not in set(quarantined.status)
    assert list(quarantined.instrument_text) == list(
        feed.instrument[quarantined.feed_id]
    )


def test_strict_date_parsing_reports_invalid_value(spark, awkward_dir):
    with pytest.raises(SparkRuntimeException, match="not a date: '"):
        jobs.coerce_feed_dates(spark, awkward_dir, strict=True).collect()


def test_restatement_upserts_are_atomic_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    feed = read_table(spark, awkward_dir, "panel_feed")
    stored_panel = StoredPanel(spark, str(tmp_path))
    stored_panel.initialise(read_table(spark, awkward_dir, "factor_panel"))
    initial_snapshot = stored_panel.read().toArrow()

    def fail_before_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_marker", fail_before_commit)
        stored_panel.merge(feed)
    assert_same_table(stored_panel.read().toArrow(), initial_snapshot)

    for day in (3, 1, 2, 1):
        stored_panel.merge(feed.where(F.dayofmonth("sent_at") == day))
    assert_same_table(
        stored_panel.read().toArrow(),
        run_sql(sql_definition(jobs.panel_restatement_upsert), awkward_dir),
    )
