"""Tests for outlier bounds, clipping and trimming against hand-computed values."""

import pytest

from factorloom.operators.outliers import (
    OutlierRule,
    clip,
    percentile_bounds,
    treat_outliers,
)
from factorloom.plans.outliers import jobs
from factorloom.sources.storage import load_table, save_table
from tests.helpers import INF, NAN, collect_column, make_dataframe, load, collect_rows

VALUES = [1.0, 2.0, 3.0, 4.0, 100.0, None, NAN]


def table(spark, values):
    return make_dataframe(spark, list(enumerate(values)), "id int, `市值` double")


@pytest.mark.parametrize(
    ("values", "rule", "bounds", "clipped", "kept"),
    [
        (
            VALUES,
            OutlierRule("MAD"),
            (-2, 8),
            [1, 2, 3, 4, 8, None, None],
            [1, 2, 3, 4],
        ),
        (VALUES, OutlierRule("MAD", n_mad=1), (2, 4), [2, 2, 3, 4, 4, None, None], [3]),
        (
            VALUES,
            OutlierRule("Sigma"),
            (-108.852971, 152.852971),
            [*VALUES[:5], None, None],
            VALUES[:5],
        ),
        (
            VALUES,
            OutlierRule(),
            (1.4, 61.6),
            [1.4, 2, 3, 4, 61.6, None, None],
            [2, 3, 4],
        ),
        ([5, 5, 5, 9, INF, -INF], OutlierRule("MAD"), (5, 5), [5] * 6, []),
        ([None, INF], OutlierRule(), (None, None), [None, INF], []),
    ],
)
def test_outlier_treatment_matches_hand_computed_values(
    spark, either_plan, values, rule, bounds, clipped, kept
):
    df = table(spark, values)
    result = treat_outliers(df, ["市值"], rule)
    assert tuple(
        result.bounds.select("lower_bound", "upper_bound").first()
    ) == pytest.approx(bounds)
    assert collect_column(result.data, "市值", "id") == pytest.approx(clipped)
    assert collect_rows(clip(result.data, result.bounds, ["市值"])) == collect_rows(
        result.data
    )
    assert (
        collect_column(
            treat_outliers(df, ["市值"], rule, action="trim").data, "factor_value", "id"
        )
        == kept
    )


def test_standalone_percentile_bounds_default_to_five_percent_tails(spark):
    (row,) = percentile_bounds(table(spark, VALUES), ["市值"]).collect()
    assert (row.n_values, row.lower_bound, row.upper_bound) == pytest.approx(
        (5, 1.2, 80.8)
    )


def test_bounds_fitted_on_one_table_apply_to_another(spark):
    result = treat_outliers(
        table(spark, [-10, 0, 50]),
        ["市值"],
        OutlierRule("MAD"),
        fit_on=table(spark, VALUES),
    )
    assert collect_column(result.data, "市值", "id") == [-2, 0, 8]


def test_grouped_bounds_match_null_keys_and_skip_unseen_groups(spark, either_plan):
    train_df = make_dataframe(
        spark, [("a", 1), ("a", 3), (None, 10), (None, 30)], "industry string, x int"
    )
    df = make_dataframe(
        spark, [("a", 99), (None, 99), ("new", 99)], "industry string, x int"
    )
    result = treat_outliers(
        df, ["x"], OutlierRule(lower=0, upper=1), fit_on=train_df, by=["industry"]
    )
    assert collect_rows(result.data) == [(None, 30), ("a", 3), ("new", 99)]


@pytest.mark.parametrize(
    "options", [{"method": "mad"}, {"lower": 0.9, "upper": 0.1}, {"n_sigma": -1}]
)
def test_invalid_rules_are_rejected(options):
    with pytest.raises(ValueError):
        OutlierRule(**options)


def test_datasets_are_partitioned_by_split_and_overwritten_on_rerun(
    spark, tiny_dir, tmp_path
):
    jobs.prepare_model_datasets(spark, tiny_dir, output_dir=tmp_path)
    jobs.prepare_model_datasets(
        spark, tiny_dir, output_dir=tmp_path, valid_years=None, method="Sigma"
    )
    assert sorted(path.name for path in (tmp_path / "datasets").glob("split=*")) == [
        "split=test",
        "split=train",
    ]
    train_df = spark.read.parquet(str(tmp_path / "datasets" / "split=train"))
    assert (
        train_df.count() == (load(tiny_dir, "factor_panel").trade_date < "2020").sum()
    )
    assert "sigma" in load_table(spark, tmp_path, "bounds").columns


def test_missing_or_incomplete_saved_bounds_raise_descriptive_errors(
    spark, tiny_dir, tmp_path
):
    with pytest.raises(FileNotFoundError, match="sigma_bounds"):
        jobs.apply_saved_bounds(spark, tiny_dir, bounds_dir=tmp_path)
    save_table(
        jobs.bounds_sigma(spark, tiny_dir).where("factor != 'roe'"),
        tmp_path,
        "sigma_bounds",
    )
    with pytest.raises(ValueError, match="for factors: roe"):
        jobs.apply_saved_bounds(spark, tiny_dir, bounds_dir=tmp_path)
