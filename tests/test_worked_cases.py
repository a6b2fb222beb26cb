"""Tests for jobs on small inputs against hand-calculated results."""

from datetime import date, datetime
from math import e, log, sqrt

import pytest

from factorloom.plans.catalog import all_jobs
from factorloom.sources.storage import load_table
from factorloom.sources.tables import SCHEMAS
from tests.helpers import INF, NAN, add_file, collect_rows

JOBS = all_jobs()
JAN = date(2020, 1, 31)
FEB = date(2020, 2, 28)
MAR = date(2020, 3, 31)
MAY = date(2020, 5, 29)
PAST_DATE = date(2015, 6, 30)
FORECAST_COLUMNS = "model_id trade_date instrument y_true y_pred"


@pytest.fixture
def given(tmp_path):
    """Write an input table from a subset of its columns. If omitted, the first column auto-increments from 1."""

    def write_table(table, columns, *rows):
        id_column = SCHEMAS[table].split()[0]
        records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
        add_file(
            tmp_path,
            table,
            [{id_column: row_id} | record for row_id, record in enumerate(records, 1)],
        )

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **options: JOBS[name](spark, str(tmp_path), **options)


def assert_rows(result, columns, *expected):
    assert collect_rows(result.select(*columns.split())) == [
        pytest.approx(row, abs=1e-12) for row in expected
    ]


def test_woe_bins(given, run):
    closed_loans = [
        (PAST_DATE, 1, "a", 1),
        (PAST_DATE, 2, "a", 1),
        (PAST_DATE, 2, "A", 0),
        (PAST_DATE, 4, "A", 0),
        (PAST_DATE, 5, "A", 0),
    ]
    edge_cases = [
        (PAST_DATE, INF, None, 0),
        (PAST_DATE, 0, "open", None),
        (JAN, 0, "later", 1),
    ]
    given(
        "loan_applications",
        "applied_on amount purpose defaulted",
        *closed_loans,
        *edge_cases
    )
    bins = run("credit_woe_bins")
    amount_bins = [
        ("1", 0, 1),
        ("2", 1, 1),
        ("4", 1, 0),
        ("5", 1, 0),
        ("missing", 1, 0),
    ]
    assert_rows(bins.where("feature = 'amount'"), "bin n_good n_bad", *amount_bins)
    purpose_iv = -log(0.1) + 0.75 * log(3.5) + 0.25 * log(1.5)
    purpose_bins = [
        ("=A", log(3.5), purpose_iv),
        ("=a", log(0.1), purpose_iv),
        ("missing", log(1.5), purpose_iv),
    ]
    assert_rows(
        bins.where("feature = 'purpose'"), "bin woe information_value", *purpose_bins
    )


def test_population_stability(given, run):
    stable_rows = [(date(2021, 1, 1), 0.5), (date(2021, 12, 31), 1.5)]
    given(
        "loan_applications",
        "applied_on amount",
        (PAST_DATE, 1),
        (PAST_DATE, 2),
        (JAN, 3),
        (JAN, NAN),
        *stable_rows
    )
    expected = [("amount", 2020, 2, 4 * log(3) / 7.5), ("amount", 2021, 2, 0)]
    assert_rows(
        run("credit_population_stability"), "feature applied_year n_rows psi", *expected
    )


def test_gains_table(given, run):
    loans = [(500, 1), (600, 1), (600, 0), (700, 1), (None, 1), (400, None)]
    given("loan_applications", "bureau_score defaulted", *loans)
    assert_rows(
        run("credit_gains_table", bands=2),
        "band refused_share captured_share",
        (1, 3 / 4, 2 / 3),
        (2, 1, 1),
    )


def test_spend_features_use_only_purchases_before_application_date(given, run):
    given(
        "loan_applications",
        "user_id applied_on",
        (7, date(2020, 7, 1)),
        (7, date(2021, 7, 1)),
        (8, JAN),
    )
    rows = [
        (1, (1, 2), 1),
        (2, (1, 3), 10),
        (2, (1, 3), 10),
        (3, (6, 29), 100),
        (4, (6, 30), -5),
        (5, (7, 1), 1000),
    ]
    purchases = [
        (purchase_id, 7, datetime(2020, *month_day, 23), cents)
        for purchase_id, month_day, cents in rows
    ]
    given("purchases", "purchase_id user_id purchased_at amount_cents", *purchases)
    columns = "loan_id recency_days frequency_180d spend_cents_180d"
    assert_rows(
        run("applicant_spend_features"),
        columns,
        (1, 2, 2, 110),
        (2, 365, 0, 0),
        (3, None, 0, 0),
    )


def test_rfm_segments(given, run):
    rows = [
        (1, 10, 100),
        (1, 1, 50),
        (2, 10, 900),
        (3, 4, 20),
        (3, 20, -20),
        (None, 30, 5),
    ]
    given(
        "purchases",
        "user_id purchased_at amount_cents",
        *[(user, datetime(2020, 1, day), cents) for user, day, cents in rows]
    )
    expected = [(1, 0, 2, 150, "242"), (2, 0, 1, 900, "214"), (3, 6, 1, 20, "111")]
    assert_rows(
        run("user_rfm_segments"),
        "user_id recency_days frequency spend_cents segment",
        *expected
    )


def test_tfidf(given, run):
    given("news_sentences", "sentence", ["Up up 3.5%"], ["up é"], [None])
    expected = [(1, "3", 1, log(2)), (1, "5", 1, log(2)), (1, "up", 2, 2 * log(4 / 3))]
    expected += [(2, "up", 2, log(4 / 3)), (2, "é", 1, log(2))]
    assert_rows(run("sentence_tfidf"), "sentence_id term doc_count tfidf", *expected)


def test_sentiment_window_spans_previous_month_start_to_day_before_trade(given, run):
    given("factor_panel", "trade_date instrument", (FEB, "A"), (FEB, "B"))
    in_window = [
        (datetime(2020, 1, 1), 2),
        (datetime(2020, 2, 27, 23, 59), 2),
        (datetime(2020, 2, 1), 1),
    ]
    excluded = [
        (datetime(2019, 12, 31, 23), 0),
        (datetime(2020, 2, 28), 0),
        (datetime(2020, 2, 1), None),
    ]
    given(
        "news_sentences",
        "instrument published_at label",
        *[("A", *news) for news in in_window + excluded]
    )
    assert_rows(
        run("news_sentiment_factor"),
        "row_id n_sentences tone",
        (1, 3, 2 / 3),
        (2, 0, None),
    )


def test_event_study_weeks_end_on_sunday_and_returns_do_not_span_gaps(given, run):
    closes = [("A", 5, 10), ("A", 6, 99), ("A", 12, 13), ("A", 13, 13), ("A", 27, 50)]
    closes += [("B", 3, 10), ("B", 10, 11), ("B", 11, 0), ("B", 17, 12.1)]
    given(
        "price_quotes",
        "instrument quote_date close_price",
        *[(stock, date(2020, 1, day), price) for stock, day, price in closes]
    )
    given(
        "news_sentences",
        "instrument published_at label",
        *[("A", datetime(2020, 1, 19, 23), label) for label in (2, 1, 1)]
    )
    expected = [("positive", -1, 1, 0.1, 0.1), ("positive", 0, 1, -0.05, 0.05)]
    assert_rows(
        run("news_event_study"),
        "tone week_offset n_events mean_abnormal cumulative_abnormal",
        *expected
    )


def test_outliers_are_clipped_before_standardisation(given, run):
    given(
        "factor_panel",
        "trade_date roe",
        (JAN, 1),
        (JAN, 2),
        (JAN, 100),
        (JAN, INF),
        (FEB, 5),
    )
    stddev = sqrt(31 / 3)
    expected = [
        (1, -7 / 3 / stddev),
        (2, -4 / 3 / stddev),
        (3, 11 / 3 / stddev),
        (4, None),
        (5, 0),
    ]
    assert_rows(run("cross_section_standardise"), "row_id roe", *expected)


def test_neutralisation_uses_one_slope_for_all_industries(given, run):
    stocks = [
        ("x", 1, 0),
        ("x", e**2, 2),
        (None, 1, 10),
        (None, e**2, 16),
        ("lone", 5, 3),
        ("x", 0, 1),
    ]
    given(
        "factor_panel",
        "trade_date industry market_value roe",
        *[(JAN, *stock) for stock in stocks]
    )
    assert_rows(
        run("industry_size_neutralise"),
        "row_id roe",
        (1, 1),
        (2, -1),
        (3, -1),
        (4, 1),
        (5, 0),
        (6, None),
    )


def test_imputation_prefers_forward_fill_then_industry_then_market(
    given, run, either_plan
):
    history = [(JAN, "A", "x", 1), (FEB, "A", "x", NAN), (FEB, "B", "x", 2)]
    may = [
        ("A", "x", None),
        ("B", "x", INF),
        ("C", "x", 10),
        ("D", "x", 20),
        ("E", None, 90),
        ("F", None, None),
    ]
    given(
        "factor_panel",
        "trade_date instrument industry roe",
        *history,
        *[(MAY, *row) for row in may]
    )
    filled = run("factor_gap_fill").where(
        "n_carried + n_from_industry + n_from_market > 0"
    )
    expected = [
        (FEB, "A", 1, 1, 0, 0),
        (MAY, "A", 15, 0, 1, 0),
        (MAY, "B", 2, 1, 0, 0),
        (MAY, "F", 20, 0, 0, 1),
    ]
    assert_rows(
        filled,
        "trade_date instrument roe n_carried n_from_industry n_from_market",
        *expected
    )


def test_rank_correlation_by_horizon(given, run):
    stocks = [("A", 1, 1, 1, 7, None), ("B", 2, 5, 3, 7, 2), ("C", 9, 6, 2, 7, 1)]
    given(
        "factor_panel",
        "trade_date instrument roe ret_1m ret_3m ret_5m ret_10m",
        *[(JAN, *x) for x in stocks]
    )
    decay = run("factor_ic_decay").where("factor = 'roe'")
    assert_rows(
        decay,
        "n_dates_3m n_dates_5m mean_ic_1m mean_ic_3m mean_ic_5m mean_ic_10m",
        (1, 0, 1, 0.5, None, -1),
    )


def test_factor_premia_exclude_dates_without_exposure(given, run):
    pairs_by_date = {
        JAN: [(0, 0), (1, 1)],
        FEB: [(0, 0), (1, 3)],
        MAR: [(5, 0), (5, 1)],
        MAY: [(None, 0), (1, 1)],
    }
    rows = [
        (day, stock, *pair)
        for day, pairs in pairs_by_date.items()
        for stock, pair in zip("AB", pairs, strict=True)
    ]
    given("factor_panel", "trade_date instrument roe ret_1m", *rows)
    result = run("factor_premia_significance").where("factor IN ('roe', 'volume')")
    unit_premium = sqrt(2) / 4 / 0.6
    expected = [
        ("roe", 2, 2 * unit_premium, unit_premium, 2),
        ("volume", 0, None, None, None),
    ]
    assert_rows(result, "factor n_dates mean_premium std_error t_statistic", *expected)


def test_factor_weights_use_only_prior_months(spark, given, run, tmp_path):
    january = [(JAN, "A", 1, 3, 0.1), (JAN, "B", 2, 1, 0.2), (JAN, "C", 3, 2, 0.3)]
    february = [
        (FEB, "A", 9, 1, -0.4),
        (FEB, "B", 5, 2, 0.7),
        (FEB, "C", None, None, None),
    ]
    beyond_lookback = (date(2021, 3, 1), "A", 1, 1, 0)
    given(
        "factor_panel",
        "trade_date instrument roe volume ret_1m",
        *january,
        *february,
        beyond_lookback
    )
    scores = run("multi_factor_stock_selection", output_dir=tmp_path / "out")
    assert_rows(
        scores,
        "instrument score held",
        ("A", 0.375, True),
        ("B", -0.375, False),
        ("C", 0, False),
    )
    weights, report = (
        load_table(spark, tmp_path / "out", name)
        for name in ("factor_weights", "backtest_report")
    )
    assert_rows(
        weights, "trade_date factor weight", (FEB, "roe", 1), (FEB, "volume", -0.5)
    )
    assert_rows(report, "n_periods cumulative_return", (1, -0.4))


def test_backtest_report(given, run):
    january = [
        (1, JAN, "A", 0.9, 0),
        (1, JAN, "A", 0.3, 2),
        (1, JAN, "B", 0.5, 2),
        (1, JAN, "C", NAN, 3),
    ]
    given("forecasts", FORECAST_COLUMNS, *january, (1, FEB, "A", -0.1, 1))
    expected = (
        2,
        0.17,
        sqrt(0.08 * 12),
        0.1 * sqrt(12 / 0.08),
        -0.1,
        0.1 * sqrt(12 / 0.005),
        3,
    )
    columns = "n_periods cumulative_return volatility sharpe max_drawdown sortino omega"
    assert_rows(run("forecast_backtest_report"), columns, expected)


def test_turnover_counts_increases_in_weight(given, run, either_plan):
    january = [(1, JAN, stock, 0.1, 1) for stock in "ABCDEF"]
    given(
        "forecasts",
        FORECAST_COLUMNS,
        *january,
        (1, FEB, "A", 0.2, 1),
        (1, MAY, "B", 0, 1)
    )
    expected = [
        (JAN, 2, 2, 0, 1, 1.08),
        (FEB, 1, 0, 1, 0.5, 1.08 * 1.19),
        (MAY, 1, 1, 1, 1, 1.08 * 1.19 * 0.98),
    ]
    columns = "trade_date n_holdings n_bought n_sold turnover net_wealth"
    assert_rows(run("portfolio_turnover_costs", cost=0.02), columns, *expected)


def test_excess_returns_count_unmatched_periods_and_keep_every_model(given, run):
    market = [(JAN, "A", 0.4, 1), (JAN, "B", 0, 3), (FEB, "A", 0.2, 1)]
    given("factor_panel", "trade_date instrument ret_1m market_value", *market)
    returns = [(1, JAN, 0.3), (1, FEB, 0.5), (1, MAR, 9), (2, MAR, 9)]
    given(
        "forecasts",
        FORECAST_COLUMNS,
        *[(model, day, "A", value, 0) for model, day, value in returns]
    )
    expected = [
        (1, 2, 1, 3, 2, 1.2, sqrt(0.06), 3 / sqrt(0.06)),
        (2, 0, 1, None, None, None, None, None),
    ]
    columns = "model_id n_periods n_unmatched excess_return beta alpha tracking_error information_ratio"
    assert_rows(run("forecast_excess_returns"), columns, *expected)


def test_quintile_returns_and_long_short_spread(given, run):
    january = [
        ("A", 1, 0.1, 1),
        ("B", 1, 0.3, 3),
        ("C", 2, 0, 0),
        ("D", 3, 0, 1),
        ("E", 4, 0.7, 1),
        ("F", 0, None, 1),
    ]
    rows = [*[(JAN, *stock) for stock in january], (FEB, "A", 1, 0.5, 1)]
    given("factor_panel", "trade_date instrument roe ret_1m market_value", *rows)
    expected = [
        (JAN, 1, 2, 0.2, 0.25),
        (JAN, 3, 1, 0, None),
        (JAN, 4, 1, 0, 0),
        (JAN, 5, 1, 0.7, 0.7),
    ]
    columns = "trade_date quintile n_stocks equal_return weighted_return"
    assert_rows(
        run("quintile_portfolio_returns").where("factor = 'roe'"),
        columns,
        *expected,
        (FEB, 1, 1, 0.5, 0.5)
    )
    spreads = [("market_value", 1, 0.3, None), ("roe", 1, 0.5, None)]
    assert_rows(
        run("factor_long_short_report"),
        "factor n_periods cumulative_return sharpe",
        *spreads
    )


def test_top_picks(given, run):
    forecasts = [
        (JAN, "A", 1),
        (JAN, "B", 2),
        (JAN, "C", 1),
        (MAR, "C", 3),
        (MAR, "B", 2),
        (MAY, "A", 1),
    ]
    given(
        "forecasts",
        "model_id trade_date instrument y_pred",
        *[(1, *forecast) for forecast in forecasts]
    )
    expected = [
        (JAN, 1, "B", True),
        (JAN, 2, "A", True),
        (MAR, 1, "C", True),
        (MAR, 2, "B", False),
    ]
    picks = run("top_stock_picks", size=2)
    assert_rows(
        picks, "trade_date pick_rank instrument is_new", *expected, (MAY, 1, "A", True)
    )


def test_industry_benchmarks(given, run):
    stocks = [
        ("A", "x", 9, 9),
        ("A", "x", 0.1, 1),
        ("B", "x", 0.5, 3),
        ("C", None, -0.1, 1),
        ("D", "x", 1, 0),
    ]
    given(
        "factor_panel",
        "trade_date instrument industry ret_1m market_value",
        *[(JAN, *stock) for stock in stocks]
    )
    columns = "industry n_stocks market_share industry_return market_return"
    assert_rows(
        run("industry_benchmark_returns"),
        columns,
        ("unknown", 1, 0.2, -0.1, 0.3),
        ("x", 2, 0.8, 0.4, 0.3),
    )


def test_ensemble_is_robust_to_forecast_offset_and_scale(given, run):
    forecasts = [
        (1, "A", 1),
        (1, "B", 3),
        (2, "A", 1000),
        (2, "B", 1004),
        (3, "A", 50),
        (3, "C", -50),
    ]
    given(
        "forecasts",
        "trade_date model_id instrument y_pred",
        *[(JAN, *forecast) for forecast in forecasts]
    )
    assert_rows(
        run("forecast_ensemble"),
        "instrument n_models consensus",
        ("A", 3, -1),
        ("B", 2, 1.5),
        ("C", 1, -50),
    )


def test_models_are_compared_on_shared_stocks(given, run):
    model_a = [
        (JAN, "A", 0),
        (JAN, "B", 2),
        (JAN, "C", 99),
        (FEB, "A", 0),
        (FEB, "B", 0),
        (MAR, "A", 5),
    ]
    model_b = [
        (JAN, "A", 0),
        (JAN, "B", 4),
        (FEB, "A", 0),
        (FEB, "B", 2),
        (MAR, "A", 0),
    ]
    rows = [
        (model, day, stock, 0, x)
        for model, preds in enumerate([model_a, model_b], 1)
        for day, stock, x in preds
    ]
    given("forecasts", FORECAST_COLUMNS, *rows)
    columns = "model_a model_b n_dates n_shared mean_diff std_error"
    assert_rows(run("model_pair_comparison"), columns, (1, 2, 2, 4, -2, 1))


def test_models_are_ranked_by_validation_error_only(given, run):
    given(
        "model_specs",
        "test_start_year valid_year_span",
        (2020, 1),
        (2020, 1),
        (2020, -1),
    )
    spreads = [
        (1, date(2019, 1, 1), 4),
        (1, JAN, 0),
        (2, date(2019, 12, 31), 2),
        (2, JAN, 6),
        (2, PAST_DATE, 99),
    ]
    rows = [
        (model, day, "A", 0, x)
        for model, day, spread in [*spreads, (3, PAST_DATE, 2)]
        for x in (0, spread)
    ]
    given("forecasts", FORECAST_COLUMNS, *rows)
    expected = [(1, 4, 0, 2), (2, 1, 9, 1), (3, None, None, None)]
    assert_rows(
        run("model_selection_by_validation"),
        "model_id valid_msfe test_msfe valid_rank",
        *expected
    )


def test_industry_scores_demean_across_industries(given, run):
    given(
        "factor_panel",
        "trade_date instrument industry",
        (JAN, "A", "old"),
        (JAN, "A", "x"),
        (JAN, "B", "x"),
    )
    given(
        "forecasts",
        FORECAST_COLUMNS,
        (1, JAN, "A", 0, 10),
        (1, JAN, "B", 2, 12),
        (1, JAN, "C", 4, 11),
    )
    expected = [("unknown", 1, 4, 0, None), ("x", 2, 1, 0.5, 1)]
    assert_rows(run("score_by_industry"), "industry n_rows msfe r2cs biascs", *expected)


def test_trailing_year_window_uses_calendar_months(given, run):
    pred_by_date = {date(2019, 2, 1): 0, JAN: 2, FEB: 6}
    given(
        "forecasts",
        FORECAST_COLUMNS,
        *[
            (1, day, "A", *pair)
            for day, x in pred_by_date.items()
            for pair in [(0, 0), (2, x)]
        ]
    )
    expected = [
        (date(2019, 2, 1), 1, 1, 0, None),
        (JAN, 2, 0.5, 0.5, 1),
        (FEB, 2, 2, -1, 2 / 3),
    ]
    assert_rows(
        run("score_trailing_year"), "trade_date n_dates msfe r2cs biascs", *expected
    )


def test_horizons_are_paired_by_position(given, run):
    targets = [(JAN, "A", 9, 9, 9, 9), (JAN, "A", 1, NAN, INF, 4)]
    given(
        "factor_panel", "trade_date instrument ret_1m ret_3m ret_5m ret_10m", *targets
    )
    given(
        "horizon_forecasts",
        "trade_date instrument preds",
        (JAN, "A", [None, 0.2, 0.3]),
        (JAN, "a", None),
    )
    expected = [
        (1, "10M", 4, None),
        (1, "1M", 1, None),
        (1, "3M", None, 0.2),
        (1, "5M", INF, 0.3),
    ]
    expected += [(2, horizon, None, None) for horizon in ("10M", "1M", "3M", "5M")]
    assert_rows(
        run("flatten_horizon_pairs"), "vector_id horizon y_true y_pred", *expected
    )


def test_confusion_report(given, run):
    predictions = [
        ("Test", 0, 0),
        ("test", 0, 1),
        ("TEST", 0, -1),
        ("Test", 1, 1),
        ("Test", 1, None),
    ]
    given(
        "class_predictions",
        "run_id split label prediction",
        *[(1, *row) for row in predictions]
    )
    expected = [
        (-1, 0, 1, 0, 0, None, 0, None),
        (0, 1, 0, 2, 1, 1 / 3, 0.5, -1),
        (1, 1, 1, 0, 0.5, 1, 2 / 3, None),
    ]
    columns = "class_id tp fp fn class_precision class_recall class_f1 mistaken_for"
    assert_rows(run("class_confusion_report"), columns, *expected)


def test_key_audit_and_coverage(given, run):
    values = [(JAN, None), (JAN, NAN), (FEB, 0.0), (FEB, -0.0), (MAY, 1), (MAY, -INF)]
    given(
        "factor_panel",
        "instrument trade_date roe",
        *[("A", *value) for value in values]
    )
    columns = (
        "first_date last_date n_rows n_dates n_repeated n_conflicting n_gap_months"
    )
    assert_rows(run("panel_key_audit"), columns, (JAN, MAY, 6, 3, 3, 1, 2))
    coverage = run("factor_coverage_by_year").where("factor = 'roe'")
    assert_rows(
        coverage,
        "trade_year n_rows n_null n_nan n_infinite n_zero finite_share",
        (2020, 6, 1, 1, 1, 2, 0.5),
    )


def test_walk_forward_folds_assign_splits_and_flag_leakage(given, run):
    given("factor_panel", "trade_date", [date(2014, 10, 1)], [date(2004, 12, 31)])
    expected = [
        (2014, "test", False),
        (2015, "valid", True),
        (2016, "valid", False),
        (2017, "train", True),
    ]
    expected += [(year, "train", False) for year in range(2018, 2022)]
    assert_rows(run("walk_forward_folds"), "test_year split leaks", *expected)


def test_split_sizes_cap_only_explicit_training_spans(given, run):
    given(
        "model_specs",
        "test_start_year train_year_span valid_year_span",
        (2020, 30, 0),
        (2020, 0, 5),
    )
    early_date = date(2003, 12, 31)
    given(
        "factor_panel",
        "trade_date instrument",
        (early_date, "A"),
        (PAST_DATE, "A"),
        (JAN, "A"),
        (JAN, "B"),
        (FEB, "A"),
    )
    capped = [
        (1, "test", 3, 2, 2, JAN),
        (1, "train", 1, 1, 1, PAST_DATE),
        (1, "valid", 0, 0, 0, None),
    ]
    uncapped = [
        (2, "test", 3, 2, 2, JAN),
        (2, "train", 1, 1, 1, early_date),
        (2, "valid", 1, 1, 1, PAST_DATE),
    ]
    assert_rows(
        run("split_sizes_per_model"),
        "model_id split n_rows n_dates n_instruments first_date",
        *capped,
        *uncapped
    )


def test_rank_autocorrelation_pairs_consecutive_months_only(given, run):
    roe_by_date = {JAN: (1, 2, 3), FEB: (10, 20, 90), MAR: (3, 2, 1), MAY: (3, 2, 1)}
    rows = [
        (day, stock, x)
        for day, values in roe_by_date.items()
        for stock, x in zip("ABC", values, strict=True)
    ]
    given("factor_panel", "trade_date instrument roe", (FEB, "A", 99), *rows)
    result = run("factor_rank_autocorrelation").where("factor IN ('roe', 'volume')")
    columns = "factor n_dates mean_autocorrelation min_autocorrelation mean_rank_change"
    assert_rows(result, columns, ("roe", 2, 0, -1, 2 / 9), ("volume", 0, None, None, 0))


def test_holdings_exposure_counts_holdings_missing_from_panel(given, run):
    january = [(JAN, stock, x) for stock, x in zip("ABCD", (4, 3, 2, 1), strict=True)]
    given(
        "factor_panel",
        "trade_date instrument roe",
        *january,
        (FEB, "A", NAN),
        (FEB, "B", 1)
    )
    forecasts = [
        (1, day, stock, 0, y)
        for day in (JAN, FEB, MAR)
        for stock, y in [("A", 2), ("B", 1)]
    ]
    given("forecasts", FORECAST_COLUMNS, *forecasts, (2, JAN, "Z", 0, 1))
    result = run("holdings_factor_exposure").where("factor = 'roe'")
    expected = [(1, 2, 1, 0.1875, 0.375 / sqrt(2)), (2, 0, 1, None, None)]
    assert_rows(
        result, "model_id n_dates n_unmatched mean_exposure std_exposure", *expected
    )
