"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from factorloom.operators.panel import get_latest_rows
from factorloom.operators.splits import YearSplit
from factorloom.plans.catalog import all_jobs
from factorloom.roles import FACTORS
from factorloom.sources.tables import read_table
from tests.helpers import get_physical_plan

JOBS = all_jobs()


@pytest.mark.parametrize(
    ("table", "date"),
    [("factor_panel", "trade_date"), ("news_sentences", "published_at")],
)
def test_split_filters_are_pushed_down(spark, tiny_dir, table, date):
    train_df = read_table(spark, tiny_dir, table).where(
        YearSplit(2020).contains(date, "train")
    )
    assert f"LessThan({date},2018-01-01" in get_physical_plan(train_df)


def test_scoring_scans_four_columns_once_and_shuffles_only_aggregates(spark, tiny_dir):
    plan = get_physical_plan(JOBS["score_per_date"](spark, tiny_dir))
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert scans == ["model_id:bigint,trade_date:date,y_true:double,y_pred:double"]
    assert plan.count("Exchange") == 1
    assert "partial_var_pop" in plan


@pytest.mark.parametrize(
    "name",
    [
        "clip_percentile_default",
        "cross_section_standardise",
        "industry_size_neutralise",
        "sentence_tfidf",
        "trim_mad_per_factor",
        "walk_forward_folds",
    ],
)
def test_row_transforms_avoid_shuffles_and_python_udfs(spark, tiny_dir, name):
    assert not re.search(
        r"\bExchange|Python", get_physical_plan(JOBS[name](spark, tiny_dir))
    )


def test_top_picks_are_limited_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(JOBS["top_stock_picks"](spark, tiny_dir)),
    )


def test_wide_rows_are_deduplicated_before_shuffle(spark, tiny_dir):
    plan = get_physical_plan(
        get_latest_rows(read_table(spark, tiny_dir, "factor_panel"), FACTORS)
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan) and "max_by" not in plan


def test_large_table_quantiles_avoid_collect_list_and_percentile(
    spark, tiny_dir, large_table_plans
):
    assert not re.search(
        "collect_list|percentile",
        get_physical_plan(JOBS["bounds_mad"](spark, tiny_dir)),
    )


def test_rank_windows_partition_large_cross_sections_by_slice(
    spark, awkward_dir, large_table_plans
):
    windows = re.findall(
        r"Window .*", get_physical_plan(JOBS["factor_rank_ic"](spark, awkward_dir))
    )
    assert windows
    assert all("_slice" in window for window in windows)
