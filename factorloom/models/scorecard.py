"""A credit scorecard that bins features and assigns points to each bin.

The scorecard is a human-readable table that contains everything needed to score an application.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.sql import finite_sql, literal, quote
from factorloom.models.categories import (
    category_bin,
    category_inputs,
    smoothed_woe,
    with_categories,
)
from factorloom.models.classifiers import fit_logistic
from factorloom.models.preparation import Preparation
from factorloom.operators.columnwise import collect_statistics
from factorloom.operators.credit import MISSING_BIN
from factorloom.operators.quantiles import cut_points
from factorloom.runtime import checkpoint
from factorloom.sources.storage import create_small_dataframe

# A score of 600 corresponds to good:bad odds of 50:1, and every 20 points doubles the odds.
BASE_POINTS = 600
BASE_ODDS = 50
POINTS_TO_DOUBLE_ODDS = 20

CARD_SCHEMA = "feature string, kind string, bin string, upper double, n_good bigint, n_bad bigint, woe double, points double"

_NUMERIC = "numeric"
_CATEGORICAL = "categorical"
_CONSTANT = "constant"
_POINTS_PER_LOG_ODDS = POINTS_TO_DOUBLE_ODDS / math.log(2)
_POINTS_AT_EVEN_ODDS = BASE_POINTS - _POINTS_PER_LOG_ODDS * math.log(BASE_ODDS)


@dataclass(frozen=True)
class _Bin:
    """A non-categorical scorecard row. The last interval of a feature has no ``upper`` bound."""

    feature: str
    kind: str
    bin: str
    upper: float | None = None
    n_good: int = 0
    n_bad: int = 0
    woe: float = 0.0
    points: float = 0.0


def fit_scorecard(
    train: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    outcome: str,
    n_bins: int = 10,
    penalty: float = 0.001,
) -> DataFrame:
    """Fit a scorecard on loans whose ``outcome`` is 1 for a default and 0 otherwise.

    Fits a logistic regression on the features' weights of evidence (WoE). Each category in the training data
    gets its own bin. Unseen categories and bins with no training rows score 0 points.
    """
    train = checkpoint(train.select(*map(quote, [outcome, *numeric, *categorical])))
    bins = list(_init_numeric_bins(train, numeric, n_bins))
    bin_exprs = {
        name: F.expr(sql) for name, sql in _feature_lookup_sqls(bins, "bin").items()
    }
    bin_exprs |= {name: category_bin(name) for name in categorical}
    woe_df = smoothed_woe(train.withColumns(bin_exprs), list(bin_exprs), outcome)
    is_numeric = F.col("feature").isin(*numeric)
    numeric_rows = woe_df.where(is_numeric).collect()
    if not numeric_rows or numeric_rows[0].woe is None:
        raise ValueError("a scorecard needs both repaid and defaulted loans")
    bin_stats = {
        (row.feature, row.bin): {x: row[x] for x in ("n_good", "n_bad", "woe")}
        for row in numeric_rows
    }
    bins = [replace(row, **bin_stats.get((row.feature, row.bin), {})) for row in bins]

    preparation = Preparation(_feature_lookup_sqls(bins, "woe")) + category_inputs(
        categorical
    )
    log_odds, _ = fit_logistic(
        with_categories(train, woe_df, categorical), preparation, outcome, penalty
    )
    points_per_woe = {
        name: -_POINTS_PER_LOG_ODDS * weight
        for name, weight in preparation.terms(log_odds)[:-1]
    }
    bins = [replace(row, points=points_per_woe[row.feature] * row.woe) for row in bins]
    intercept_points = _POINTS_AT_EVEN_ODDS - _POINTS_PER_LOG_ODDS * log_odds.intercept
    bins.append(_Bin("(base)", _CONSTANT, "all", points=intercept_points))
    scale = F.map_from_arrays(
        F.lit(list(points_per_woe)), F.lit(list(points_per_woe.values()))
    )[F.col("feature")]
    categorical_df = woe_df.where(~is_numeric).withColumns(
        {"kind": F.lit(_CATEGORICAL), "points": scale * F.col("woe")}
    )
    bins_df = create_small_dataframe(
        train.sparkSession, map(astuple, bins), CARD_SCHEMA
    )
    return bins_df.unionByName(categorical_df, allowMissingColumns=True)


def apply_scorecard(df: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add the total score as ``points`` and the implied probability of default as ``p_default``."""
    is_category = F.col("kind") == _CATEGORICAL
    bins = [_Bin(**row.asDict()) for row in scorecard.where(~is_category).collect()]
    categorical = sorted(
        name
        for (name,) in scorecard.where(is_category)
        .select("feature")
        .distinct()
        .collect()
    )
    category_cols = category_inputs(categorical).inputs
    points = F.expr(
        " + ".join(
            sql
            for _, sql in sorted(
                {**_feature_lookup_sqls(bins, "points"), **category_cols}.items()
            )
        )
    )
    scored = (
        with_categories(df, scorecard, categorical, "points")
        .withColumn("points", points)
        .drop(*category_cols.values())
    )
    odds_of_repayment = F.exp(
        (F.col("points") - _POINTS_AT_EVEN_ODDS) / _POINTS_PER_LOG_ODDS
    )
    return scored.withColumn("p_default", 1 / (1 + odds_of_repayment))


def _init_numeric_bins(
    train: DataFrame, numeric: Sequence[str], n_bins: int
) -> Iterator[_Bin]:
    quantile_rows = collect_statistics(
        cut_points(train, numeric, n_bins), numeric, ["quantiles"]
    )
    for feature, row in zip(numeric, quantile_rows, strict=True):
        edges = [-math.inf, *sorted(set(row["quantiles"]) - {None})]
        yield from (
            _Bin(feature, _NUMERIC, f"({low}, {high}]", upper=high)
            for low, high in pairwise(edges)
        )
        yield _Bin(feature, _NUMERIC, f"({edges[-1]}, inf)")
        yield _Bin(feature, _NUMERIC, MISSING_BIN)


def _feature_lookup_sqls(bins: Sequence[_Bin], field: str) -> dict[str, str]:
    """Build a SQL expression per feature that returns ``field`` of the row's matching bin."""
    features = dict.fromkeys(row.feature for row in bins)
    return {
        name: _lookup_sql([row for row in bins if row.feature == name], field)
        for name in features
    }


def _lookup_sql(bins: Sequence[_Bin], field: str) -> str:
    column = quote(bins[0].feature)
    cases = []
    default = None
    for row in sorted(
        bins, key=lambda row: math.inf if row.upper is None else row.upper
    ):
        result = literal(getattr(row, field))
        if row.bin == MISSING_BIN:
            cases.insert(0, f"WHEN isnull({finite_sql(column)}) THEN {result}")
        elif row.upper is not None:
            cases.append(f"WHEN {column} <= {literal(row.upper)} THEN {result}")
        else:
            default = result
    return f"CASE {' '.join(cases)} ELSE {default} END" if cases else default
