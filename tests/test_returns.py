"""Tests for performance indicators against hand-computed values."""

from datetime import date

import pytest

from factorloom.operators.returns import performance_indicators, rolling_indicators
from tests.helpers import NAN, make_dataframe, collect_rows

SCHEMA = "series int, day date, r double"


def compute_indicators(spark, returns, **options):
    df = make_dataframe(
        spark,
        [(1, date(2020, month, 28), r) for month, r in enumerate(returns, 1)],
        SCHEMA,
    )
    return (
        performance_indicators(df, ["series"], "day", "r", **options)
        .drop("series")
        .first()
    )


@pytest.mark.parametrize(
    ("returns", "expected"),
    [
        ([0.1, -0.2, 0.05, 0.1], (4, 0.0164, 0.497494, 0.301511, -0.2, 0.433013, 1.25)),
        (
            [None, -0.1, NAN, 0.05, None],
            (2, -0.055, 0.367423, -0.816497, -0.1, -1.224745, 0.5),
        ),
        ([0.1, 0.1, 0.1], (3, 0.331, 0, None, 0, None, None)),
        ([NAN], (0, *[None] * 6)),
    ],
)
def test_indicators_match_hand_computed_values(spark, returns, expected):
    assert tuple(compute_indicators(spark, returns)) == pytest.approx(
        expected, abs=1e-6
    )


def test_later_gains_do_not_offset_total_loss(spark):
    actual = compute_indicators(spark, [0.1, -1.0, 0.5])
    assert (actual.cumulative_return, actual.max_drawdown) == (-1, -1)


def test_periods_per_year_scale_volatility(spark):
    assert compute_indicators(
        spark, [-0.1, 0.05], periods_per_year=48
    ).volatility == pytest.approx(2 * 0.367423, abs=1e-5)


def test_rolling_window_excludes_expired_total_loss_and_later_days_in_month(spark):
    days = [date(2020, 1, 1), date(2020, 12, 31), date(2021, 1, 1), date(2021, 1, 31)]
    df = make_dataframe(
        spark,
        [(1, day, r) for day, r in zip(days, [-1.0, 1.0, 1.0, -0.5], strict=True)],
        SCHEMA,
    )
    actual = rolling_indicators(df, ["series"], "day", "r").select(
        "n_periods", "cumulative_return", "max_drawdown"
    )
    assert collect_rows(actual, "day") == [
        (1, -1, -1),
        (2, -1, -1),
        (2, 3, 0),
        (3, 1, -0.5),
    ]
