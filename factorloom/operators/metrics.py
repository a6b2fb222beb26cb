"""Cross-sectional forecast metrics.

Within a group, a and b are truth and forecast minus their unweighted means, and w is the weight:

    msfe   = sum(w (a - b)^2) / n            invariant to a constant offset in the forecast
    r2cs   = 1 - sum(w (a - b)^2) / sum(w a^2)   can be negative; undefined for constant truth
    biascs = sum(w a b) / sum(w b^2)         slope of truth on forecast, ideally 1

Null, NaN and infinite values are treated as missing. In ``strict`` mode any missing value, or any date on which
a metric is undefined, makes that metric null. In ``drop`` mode such rows and dates are skipped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numbers import all_finite, exact_mean, varies
from factorloom.functions.sql import quote
from factorloom.operators.groups import with_group_aggregates
from factorloom.validation import require_choice, require_columns, require_numeric

METRICS = ("msfe", "r2cs", "biascs")
MISSING_MODES = ("strict", "drop")

_MIN_DENOMINATOR = 1e-18


def resolve_metric_names(metric: str) -> tuple[str, ...]:
    """Validate ``metric`` (a metric name or ``all``) and return the selected metric names."""
    require_choice("metric", metric, (*METRICS, "all"))
    return METRICS if metric == "all" else (metric,)


def evaluate(
    df: DataFrame,
    truth: str | Sequence[str] = "y_true",
    forecast: str | Sequence[str] = "y_pred",
    *,
    metric: str = "msfe",
    date: str | None = None,
    weight: str | float = 1,
    by: Sequence[str] = (),
    missing: str = "strict",
) -> DataFrame:
    """Score forecasts, returning one row per ``by`` group with ``n_rows`` and a column per metric.

    With a ``date`` column, each date is scored separately, the result is the unweighted mean over dates,
    and ``n_dates`` is added. Otherwise all rows are pooled. ``weight`` is a column name or a number.
    ``missing`` is ``strict``, ``drop`` or ``both``. ``both`` returns one row per mode from a single scan,
    labelled by ``missing_mode``.

    Lists of truth and forecast columns are paired by position, unpivoted to one row per pair and scored together.
    """
    metric_names = resolve_metric_names(metric)
    require_choice("missing mode", missing, (*MISSING_MODES, "both"))
    date_cols = [date] if date else []
    require_columns(df, [*by, *date_cols])
    if not isinstance(truth, str):
        df = _flatten_pairs(df, truth, forecast)
        truth = "_truth"
        forecast = "_forecast"
    require_numeric(
        df, [truth, forecast, *([weight] if isinstance(weight, str) else [])]
    )

    scores = _score_complete_rows(df, truth, forecast, weight, by, date)
    keys, is_drop_mode = list(by), F.lit(missing == "drop")
    if missing == "both":
        scores = scores.withColumn(
            "missing_mode", F.explode(F.lit(list(MISSING_MODES)))
        )
        keys, is_drop_mode = [*by, "missing_mode"], F.col("missing_mode") == "drop"
    is_valid_score = is_drop_mode | (F.col("n_complete") == F.col("n_all"))
    scores = scores.select(
        *keys,
        *date_cols,
        F.when(is_drop_mode, F.col("n_complete"))
        .otherwise(F.col("n_all"))
        .alias("n_rows"),
        *(F.when(is_valid_score, F.col(name)).alias(name) for name in metric_names),
    )
    if not date:
        return scores
    return scores.groupBy(*keys).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.count(F.when(F.col("n_rows") > 0, F.col(date))).alias("n_dates"),
        *(
            F.when(is_drop_mode | (F.count(name) == F.count("*")), F.avg(name)).alias(
                name
            )
            for name in metric_names
        ),
    )


def demean(
    df: DataFrame, columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Subtract the group's unweighted mean. ``columns`` maps each input column to its output column.

    A column that is constant within its group gives exactly 0.
    """
    mean_cols = {source: f"_mean_{index}" for index, source in enumerate(columns)}
    with_means = with_group_aggregates(
        df,
        by,
        **{mean_col: exact_mean(source) for source, mean_col in mean_cols.items()},
    )
    deviations = {
        columns[source]: F.col(quote(source)) - F.col(mean_col)
        for source, mean_col in mean_cols.items()
    }
    return with_means.withColumns(deviations).drop(*mean_cols.values())


def deviation_metrics(
    truth: str, forecast: str, weight: str | None = None
) -> list[Column]:
    """Build aggregate expressions for the three metrics over columns already centred by ``demean``."""
    a, b = F.col(truth), F.col(forecast)
    w = F.col(weight) if weight else F.lit(1.0)
    loss = w * (a - b) * (a - b)
    return [
        F.avg(loss).alias("msfe"),
        (1 - _ratio(F.sum(loss), F.sum(w * a * a))).alias("r2cs"),
        _ratio(F.sum(w * a * b), F.sum(w * b * b)).alias("biascs"),
    ]


def _flatten_pairs(
    df: DataFrame, truth_cols: Sequence[str], forecast_cols: Sequence[str]
) -> DataFrame:
    if isinstance(forecast_cols, str) or len(truth_cols) != len(forecast_cols):
        raise ValueError("every truth column needs its own forecast column")
    require_numeric(df, [*truth_cols, *forecast_cols])
    stack_args = ", ".join(
        f"double({quote(name)})"
        for pair in zip(truth_cols, forecast_cols, strict=True)
        for name in pair
    )
    return df.selectExpr(
        "*", f"stack({len(truth_cols)}, {stack_args}) AS (_truth, _forecast)"
    )


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.when(
        F.abs(denominator) >= _MIN_DENOMINATOR, F.try_divide(numerator, denominator)
    )


def _score_complete_rows(
    df: DataFrame,
    truth: str,
    forecast: str,
    weight: str | float,
    by: Sequence[str],
    date: str | None,
) -> DataFrame:
    """Compute ``n_all``, ``n_complete`` and the metrics over complete rows, per group and date."""
    keys = [*by, date] if date else list(by)
    input_cols = {"_y": truth, "_p": forecast} | (
        {"_w": weight} if isinstance(weight, str) else {}
    )
    is_complete = all_finite(*input_cols.values())
    if date:
        is_complete &= F.col(date).isNotNull()
    masked_df = df.select(
        *keys,
        *(
            F.when(is_complete, df[quote(name)].cast("double")).alias(alias)
            for alias, name in input_cols.items()
        ),
    )
    counts = [F.count("*").alias("n_all"), F.count("_y").alias("n_complete")]
    if isinstance(weight, str):
        centred_df = demean(masked_df, {"_y": "_a", "_p": "_b"}, keys)
        return centred_df.groupBy(*keys).agg(
            *counts, *deviation_metrics("_a", "_b", "_w")
        )
    return masked_df.groupBy(*keys).agg(
        *counts, *_moment_metrics("_y", "_p", float(weight))
    )


def _moment_metrics(truth: str, forecast: str, weight: float) -> list[Column]:
    """Build single-pass metric aggregates from variances and covariances. Requires a constant weight."""
    error_variance = F.var_pop(F.col(truth) - F.col(forecast))
    r2cs = 1 - F.try_divide(error_variance, F.var_pop(truth))
    biascs = F.try_divide(F.covar_pop(truth, forecast), F.var_pop(forecast))
    return [
        (error_variance * weight).alias("msfe"),
        F.when(varies(truth) & F.lit(weight != 0), r2cs).alias("r2cs"),
        F.when(varies(forecast) & F.lit(weight != 0), biascs).alias("biascs"),
    ]
