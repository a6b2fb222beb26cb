"""Portfolio construction from forecasts and factors. Inputs must be unique by series, date and instrument."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.numbers import all_finite, exact_mean
from factorloom.functions.sql import quote
from factorloom.operators.columnwise import column_name_from_position
from factorloom.operators.groups import GroupSizes, group_sizes, lookup_join
from factorloom.operators.quantiles import binned_cells, cut_points, exact_quantiles
from factorloom.operators.ranking import with_running_totals
from factorloom.runtime import checkpoint, max_group_rows


def flag_top_fraction(
    df: DataFrame, by: Sequence[str], instrument: str, score: str, divisor: int = 5
) -> DataFrame:
    """Flag the top ceil(n / ``divisor``) of a group's n rows by score as ``held``. Break ties by ascending instrument.

    Group sizes are computed once. If every group fits in a task, rows are ranked with a window; otherwise they are
    compared with a cutoff.
    """
    scored = checkpoint(df.withColumn("_order", -F.col(score)))
    sizes = group_sizes(scored, by)
    if sizes.largest <= max_group_rows(df.sparkSession):
        group_window = Window.partitionBy(*by)
        row_index = F.row_number().over(group_window.orderBy("_order", instrument)) - 1
        return scored.withColumn(
            "held", row_index * divisor < F.count("*").over(group_window)
        ).drop("_order")
    is_held = F.expr(
        f"_order < _cut OR _order = _cut AND {quote(instrument)} <= _last_tied"
    )
    flagged = lookup_join(
        scored, _selection_cutoffs(scored, by, instrument, divisor, sizes), by
    ).withColumn("held", is_held)
    return flagged.drop("_order", "_cut", "_last_tied")


def portfolio_returns(flagged: DataFrame, by: Sequence[str], returns: str) -> DataFrame:
    """Compute ``n_holdings`` and the mean return ``ret`` over each group's ``held`` rows with a finite return."""
    holdings = flagged.where(F.col("held") & all_finite(returns))
    return holdings.groupBy(*by).agg(
        F.count("*").alias("n_holdings"), exact_mean(returns).alias("ret")
    )


def turnover(
    holdings: DataFrame, by: Sequence[str], date: str, instrument: str, returns: str
) -> DataFrame:
    """Compute an equal-weighted portfolio's buys, sells, ``turnover`` and ``gross_return`` per rebalance date.

    ``turnover`` is the sum of all weight increases. To avoid a self-join, holdings are grouped by the date they were
    last held. The most recent group counts as retained if its date is the portfolio's previous rebalance date.
    """
    last_held = F.lag(date).over(Window.partitionBy(*by, instrument).orderBy(date))
    date_stats = (
        holdings.withColumn("_last_held", last_held)
        .groupBy(*by, date, "_last_held")
        .agg(F.count("*").alias("_size"), exact_mean(returns).alias("_mean"))
        .groupBy(*by, date)
        .agg(
            F.sum("_size").alias("n_holdings"),
            exact_mean("_mean", weight="_size").alias("gross_return"),
            F.max("_last_held").alias("_last_held"),
            F.max_by("_size", "_last_held").alias("_size"),
        )
    )
    date_window = Window.partitionBy(*by).orderBy(date)
    n_current = F.col("n_holdings")
    n_previous = F.lag("n_holdings", default=0).over(date_window)
    n_retained = F.when(
        F.col("_last_held") == F.lag(date).over(date_window), F.col("_size")
    ).otherwise(0)
    trades = (n_current - n_retained).alias("n_bought"), (
        n_previous - n_retained
    ).alias("n_sold")
    unchanged_weight = n_retained / F.greatest(n_current, n_previous)
    return date_stats.select(
        *by,
        date,
        n_current,
        *trades,
        (1 - unchanged_weight).alias("turnover"),
        "gross_return",
    )


def top_picks(
    df: DataFrame,
    by: Sequence[str],
    date: str,
    instrument: str,
    score: str,
    top_n: int = 10,
) -> DataFrame:
    """Return each date's ``top_n`` rows by score, with ``pick_rank``.

    ``is_new`` flags instruments not held on the previous date. Spark applies the limit within each partition
    before the shuffle, so a date with many rows is not a bottleneck.
    """
    rank_window = Window.partitionBy(*by, date).orderBy(F.desc(score), instrument)
    last_held = F.lag("_turn").over(
        Window.partitionBy(*by, instrument).orderBy("_turn")
    )
    return (
        df.withColumn("pick_rank", F.row_number().over(rank_window))
        .where(F.col("pick_rank") <= top_n)
        .withColumn("_turn", F.dense_rank().over(Window.partitionBy(*by).orderBy(date)))
        .withColumn("is_new", ~last_held.eqNullSafe(F.col("_turn") - 1))
        .drop("_turn")
    )


def quantile_portfolio_returns(
    df: DataFrame,
    factors: Sequence[str],
    date: str,
    returns: str,
    size: str,
    layers: int = 5,
) -> DataFrame:
    """Bin each date's stocks into ``layers`` quantile portfolios per factor and compute each ``layer``'s return.

    ``equal_return`` is the unweighted mean; ``weighted_return`` weights by ``size`` where it is finite and
    positive. Equal factor values share a layer. Binning uses cut points to avoid sorting the rows.
    """
    valid_df = checkpoint(
        df.where(all_finite(returns)).select(
            date,
            df[quote(returns)].alias("_return"),
            F.when(_is_valid_size(size), df[quote(size)]).alias("_weight"),
            *map(quote, factors),
        )
    )
    cuts = cut_points(valid_df, factors, layers, [date])
    return (
        binned_cells(
            valid_df, [date, "_return", "_weight"], cuts, factors, layers, [date]
        )
        .groupBy("position", date, F.col("bin").alias("layer"))
        .agg(
            F.count("bin").alias("n_stocks"),
            F.avg("_return").alias("equal_return"),
            F.expr("try_divide(sum(_weight * _return), sum(_weight))").alias(
                "weighted_return"
            ),
        )
        .where("n_stocks > 0")
        .select(
            column_name_from_position(factors),
            date,
            "layer",
            "n_stocks",
            "equal_return",
            "weighted_return",
        )
    )


def benchmark_returns(
    df: DataFrame, date: str, industry: str, returns: str, size: str
) -> DataFrame:
    """Compute size-weighted industry and market returns, and each industry's market share."""
    industry_totals = (
        df.where(all_finite(returns) & _is_valid_size(size))
        .groupBy(date, industry)
        .agg(
            F.count("*").alias("n_stocks"),
            F.sum(size).alias("_size"),
            F.sum(F.col(size) * F.col(returns)).alias("_gain"),
        )
    )
    market_window = Window.partitionBy(date)
    return industry_totals.select(
        date,
        industry,
        "n_stocks",
        (F.col("_size") / F.sum("_size").over(market_window)).alias("market_share"),
        (F.col("_gain") / F.col("_size")).alias("industry_return"),
        (F.sum("_gain").over(market_window) / F.sum("_size").over(market_window)).alias(
            "market_return"
        ),
    )


def _selection_cutoffs(
    df: DataFrame, by: Sequence[str], instrument: str, divisor: int, sizes: GroupSizes
) -> DataFrame:
    """Return the ``_order`` of each group's last selected row as ``_cut``, and its instrument as ``_last_tied``.

    Only rows tied at the cutoff are sorted. Higher-scoring rows are aggregated into a single row that sorts first.
    """
    cuts = exact_quantiles(
        df, ["_order"], [1 / divisor], by, interpolate=False, sizes=sizes
    )
    candidate_counts = (
        lookup_join(
            df, cuts.select(*by, "n_values", F.col("quantiles")[0].alias("_cut")), by
        )
        .where("_order <= _cut")
        .groupBy(
            *by,
            "n_values",
            "_cut",
            F.when(F.col("_order") == F.col("_cut"), F.col(instrument)).alias("_tied"),
        )
        .count()
    )
    return (
        with_running_totals(
            candidate_counts,
            by,
            [F.asc_nulls_first("_tied")],
            {"_held": F.col("count")},
        )
        .where((F.col("_held") - 1) * divisor < F.col("n_values"))
        .groupBy(*by, "_cut")
        .agg(F.max("_tied").alias("_last_tied"))
    )


def _is_valid_size(size: str) -> Column:
    return all_finite(size) & (F.col(quote(size)) > 0)
