"""Tests for forecast metrics: hand-computed cases and invariance properties."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from factorloom.operators.metrics import METRICS, demean, evaluate
from factorloom.plans.evaluation.jobs import write_evaluation_report
from factorloom.sources.storage import load_table
from tests.helpers import INF, NAN, make_dataframe, collect_rows

SCHEMA = "day int, y_true double, y_pred double, weight double"
DOUBLED = [(1, 1, 2, 1), (1, 2, 4, 1), (1, 3, 6, 1)]
SHIFTED = [(2, 1, 11, 1), (2, 2, 12, 1), (2, 3, 13, 1), (2, 6, 16, 1)]
CONSTANT_TRUTH = [(3, 0.1, 1, 1), (3, 0.1, 2, 1), (3, 0.1, 3, 1)]


def scores(spark, rows, **options):
    return tuple(
        evaluate(make_dataframe(spark, rows, SCHEMA), metric="all", **options)
        .select(*METRICS)
        .first()
    )


@pytest.mark.parametrize(
    ("rows", "options", "expected"),
    [
        pytest.param(DOUBLED, {}, (2 / 3, 0, 0.5), id="not squared correlation"),
        pytest.param(SHIFTED, {}, (0, 1, 1), id="an offset is free"),
        pytest.param(
            DOUBLED + SHIFTED,
            {"date": "day"},
            (1 / 3, 0.5, 0.75),
            id="dates count equally",
        ),
        pytest.param(
            DOUBLED + SHIFTED, {}, (15.959184, -5.306452, 0.207815), id="pooled"
        ),
        pytest.param(
            DOUBLED, {"weight": 3}, (2, 0, 0.5), id="a scalar weight scales msfe only"
        ),
        pytest.param(DOUBLED, {"weight": 0}, (0, None, None), id="zero weight"),
        pytest.param(
            [(1, 1, 2, 1), (1, 2, 1, 2), (1, 6, 3, 3)],
            {"weight": "weight"},
            (16 / 3, 17 / 33, 2.2),
            id="weights",
        ),
        pytest.param([(1, 5, 7, 1)], {}, (0, None, None), id="one row"),
        pytest.param([], {"date": "day"}, (None, None, None), id="no rows"),
        pytest.param(CONSTANT_TRUTH, {}, (2 / 3, None, 0), id="constant truth"),
        pytest.param(
            CONSTANT_TRUTH,
            {"weight": "weight"},
            (2 / 3, None, 0),
            id="weighted constant truth",
        ),
        pytest.param(
            DOUBLED + CONSTANT_TRUTH,
            {"date": "day"},
            (2 / 3, None, 0.25),
            id="undefined date, strict",
        ),
        pytest.param(
            DOUBLED + CONSTANT_TRUTH,
            {"date": "day", "missing": "drop"},
            (2 / 3, 0, 0.25),
            id="undefined date, drop",
        ),
    ],
)
def test_metrics_match_hand_computed_values(spark, rows, options, expected):
    assert scores(spark, rows, **options) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "broken", [(1, 9, None, 1), (1, NAN, 1, 1), (1, 9, -INF, 1), (None, 9, 1, 1)]
)
def test_missing_value_gives_null_scores_only_in_strict_mode(spark, broken):
    assert scores(spark, [*DOUBLED, broken], date="day") == (None, None, None)
    assert scores(
        spark, [*DOUBLED, broken], date="day", missing="drop"
    ) == pytest.approx((2 / 3, 0, 0.5))


@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.integers(-9, 9), st.integers(-9, 9)),
        min_size=6,
        max_size=20,
    )
)
def test_scores_are_invariant_to_per_date_offsets_and_unit_weights(spark, rows):
    baseline = scores(
        spark, [(day, y, p, 1) for day, y, p in rows], date="day", missing="drop"
    )
    shifted = [(day, y, p + 1000 * day, 1) for day, y, p in rows]
    assert scores(
        spark, shifted, date="day", missing="drop", weight="weight"
    ) == pytest.approx(baseline, abs=1e-9)


def test_supports_decimal_and_integer_columns_with_special_names(spark):
    df = spark.sql("SELECT decimal(id + 1) AS `1M`, 2 * id AS `预测.值` FROM range(3)")
    assert evaluate(df, "1M", "预测.值", metric="biascs").first().asDict() == {
        "n_rows": 3,
        "biascs": 0.5,
    }


def test_multiple_column_pairs_are_pooled(spark):
    wide_df = make_dataframe(
        spark,
        [(1, 1, 2, 11), (2, 2, 4, 12), (3, 3, 6, 13)],
        "y1 int, y3 double, p1 double, p3 double",
    )
    pooled = evaluate(wide_df, ["y1", "y3"], ["p1", "p3"], metric="all").first()
    assert tuple(pooled) == pytest.approx((6, *scores(spark, DOUBLED + SHIFTED[:3])))


def test_demean_without_groups_uses_global_mean(spark):
    demeaned_df = demean(
        make_dataframe(spark, [(1.0,), (2.0,), (6.0,)], "x double"), {"x": "a"}
    )
    assert collect_rows(demeaned_df) == [(1, -2), (2, -1), (6, 3)]


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"metric": "mse"}, "unknown metric 'mse'"),
        ({"missing": "keep"}, "unknown missing mode"),
        ({"date": "when"}, "absent columns: when"),
        ({"weight": "name"}, r"not numeric: name \(string\)"),
    ],
)
def test_invalid_arguments_raise_descriptive_errors(spark, options, message):
    with pytest.raises(ValueError, match=message):
        evaluate(make_dataframe(spark, [], f"{SCHEMA}, name string"), **options)


def test_unknown_metric_is_rejected_before_reading_data(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown metric"):
        write_evaluation_report(spark, tmp_path / "absent", metric="mse")


def test_report_is_timestamped_and_overwrites_previous_report(
    spark, tiny_dir, tmp_path
):
    n_rows = write_evaluation_report(
        spark, tiny_dir, output_dir=tmp_path, metric="all", date="trade_date"
    ).count()
    write_evaluation_report(spark, tiny_dir, output_dir=tmp_path)
    report = load_table(spark, tmp_path, "evaluation_report")
    assert report.columns == ["model_id", "missing_mode", "n_rows", "msfe", "run_at"]
    assert (
        report.where(report.run_at.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$")).count()
        == n_rows
    )
