"""Cross-sectional factor research. A cross-section is the set of rows for a single date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.functions.numbers import (
    all_finite,
    exact_mean,
    finite_or_null,
    finite_columns,
    varies,
)
from factorloom.functions.sql import finite_sql, quote
from factorloom.operators import kernels
from factorloom.operators.columnwise import (
    cell_moments,
    cells_with_statistics,
    column_moments,
    column_name_from_position,
    cell_expression,
    rewrite_columns,
    unpivot_to_cells,
)
from factorloom.operators.covariance import ridge_by_group
from factorloom.operators.groups import Lookup, large_lookup_join, lookup_join
from factorloom.operators.outliers import (
    BOUND_COLUMNS,
    CLIP_FINITE_TEMPLATE,
    OutlierRule,
)
from factorloom.operators.ranking import with_centred_ranks, with_running_totals
from factorloom.runtime import checkpoint, max_group_rows
from factorloom.validation import require_numeric

_DEFAULT_MAD_RULE = OutlierRule("MAD")


def standardise(
    df: DataFrame,
    columns: Sequence[str],
    date: str,
    rule: OutlierRule = _DEFAULT_MAD_RULE,
) -> DataFrame:
    """Clip outliers and convert each column to z-scores within each date.

    Missing and infinite values become null. If a date's clipped values are constant, their z-scores are 0.
    """
    cells = cells_with_statistics(
        df, [date], columns, rule.fit(df, columns, [date]), BOUND_COLUMNS, [date]
    )
    moments = cell_moments(
        cells.withColumn("value", cell_expression(CLIP_FINITE_TEMPLATE)),
        columns,
        [date, *BOUND_COLUMNS],
    )
    return rewrite_columns(
        df,
        _with_zscore_scale(moments),
        columns,
        f"({CLIP_FINITE_TEMPLATE} - {{centre}}) * {{scale}}",
        [date],
    )


def neutralise(
    df: DataFrame, columns: Sequence[str], date: str, industry: str, size: str
) -> DataFrame:
    """Replace each column with its residual from a per-date regression on industry fixed effects and ln(``size``).

    The pooled slope is a ratio of within-industry centred sums, so no design matrix is needed. The residual is
    null unless the value is finite and the size is finite and positive. Null industries form their own group.
    """
    require_numeric(df, [*columns, size])
    log_size_df = df.withColumn("_size", F.expr(f"ln({finite_sql(quote(size))})"))
    cells = unpivot_to_cells(log_size_df, [date, industry, "_size"], columns).where(
        all_finite("value", "_size")
    )
    industry_stats = cells.groupBy(date, industry, "position").agg(
        column_name_from_position(columns),
        F.avg("value").alias("centre"),
        exact_mean("_size").alias("mean_size"),
        F.when(varies("_size"), F.regr_sxy("value", "_size")).alias("products"),
        F.when(varies("_size"), F.regr_sxx("value", "_size")).alias("squares"),
    )
    factor_window = Window.partitionBy(date, "factor")
    slope = F.try_divide(
        F.sum("products").over(factor_window), F.sum("squares").over(factor_window)
    )
    coefficients = industry_stats.repartition(date).withColumn(
        "slope", F.coalesce(slope, F.lit(0.0))
    )
    residual = finite_sql("{x}") + " - {centre} - {slope} * (_size - {mean_size})"
    return rewrite_columns(
        log_size_df, coefficients, columns, residual, [date, industry]
    ).drop("_size")


def rank_correlations(
    df: DataFrame, columns: Sequence[str], target: str, date: str
) -> DataFrame:
    """Compute the Spearman correlation (``ic``) between each ``factor`` and the target on each date.

    Ranks use only rows where both values are finite. Dates on which either is constant are omitted.
    Cross-sections that fit in a single task are ranked in memory; larger ones use distributed ranking.
    """
    require_numeric(df, [*columns, target])
    valid_df = df.where(all_finite(target))
    factor_df = checkpoint(
        valid_df.select(date, df[quote(target)].alias("_target"), *map(quote, columns))
    )
    small_df, large_df = _split_by_group_size(factor_df, date)
    schema = (
        StructType([small_df.schema[date]])
        .add("position", "integer")
        .add("ic", "double")
    )
    correlations = small_df.groupBy(date).applyInArrow(
        kernels.rank_correlations, schema
    )
    if large_df is not None:
        correlations = correlations.unionByName(
            _distributed_rank_correlations(large_df, columns, date)
        )
    return correlations.select(date, column_name_from_position(columns), "ic")


def rank_exposures(df: DataFrame, columns: Sequence[str], date: str) -> DataFrame:
    """Replace each column with its rank among the date's finite values, scaled to between -0.5 and 0.5.

    Ties get their average rank and missing values become 0. The remaining columns must uniquely identify each row.
    """
    require_numeric(df, columns)
    names = list(columns)
    id_columns = [name for name in df.columns if name not in columns]
    small_df, large_df = _split_by_group_size(
        df.withColumns(finite_columns(columns)), date
    )
    exposures = small_df.groupBy(date).applyInArrow(
        lambda group: kernels.rank_exposures(names, group), small_df.schema
    )
    if large_df is None:
        return exposures
    cells = unpivot_to_cells(large_df, id_columns, columns)
    join_keys = [date, "position", "value"]
    value_counts = cells.where("value IS NOT NULL").groupBy(*join_keys).count()
    cum_counts = with_running_totals(
        value_counts, [date, "position"], ["value"], {"_up_to": F.col("count")}
    )
    ranks = cum_counts.select(
        *join_keys,
        F.expr("(_up_to - (count + _up_to_total) / 2) / _up_to_total AS _exposure"),
    )
    pivots = (
        F.expr(f"coalesce(max(IF(position = {i}, _exposure, NULL)), 0D)").alias(c)
        for i, c in enumerate(names)
    )
    return exposures.unionByName(
        large_lookup_join(cells, ranks, join_keys).groupBy(*id_columns).agg(*pivots)
    )


def factor_premia(
    df: DataFrame, columns: Sequence[str], target: str, date: str, penalty: float
) -> DataFrame:
    """Estimate each ``factor``'s ``premium`` as its coefficient in a per-date ridge regression of the target.

    Factors are standardised within each date and missing values are mean-imputed. If a factor is constant
    on a date, ``varies`` is false and the premium is a placeholder of 0.
    """
    require_numeric(df, [*columns, target])
    valid_df = df.where(all_finite(target)).withColumns(finite_columns(columns))
    factor_df = checkpoint(valid_df.select(date, *map(quote, [target, *columns])))
    moments = _with_zscore_scale(column_moments(factor_df, columns, [date]))
    exposures = rewrite_columns(
        factor_df, moments, columns, "coalesce(({x} - {centre}) * {scale}, 0D)", [date]
    )
    premia = ridge_by_group(exposures, columns, target, [date], penalty)
    return premia.withColumnRenamed("coefficient", "premium")


def _split_by_group_size(
    df: DataFrame, date: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into date groups that fit in a single task and oversized groups (``None`` if there are none)."""
    is_oversized = F.col("count") > max_group_rows(df.sparkSession)
    large_dates = Lookup.of(
        df.groupBy(date).count().where(is_oversized).withColumnRenamed("count", "_size")
    )
    if not large_dates.size:
        return df, None
    joined = lookup_join(df, large_dates, [date])
    return joined.where("_size IS NULL").drop("_size"), joined.where(
        "_size IS NOT NULL"
    ).drop("_size")


def _with_zscore_scale(moments: DataFrame) -> DataFrame:
    """Add the z-score multiplier ``scale``: 1 / ``sigma``, or 0 for constant columns."""
    return moments.withColumn("scale", F.expr("coalesce(try_divide(1D, sigma), 0D)"))


def _distributed_rank_correlations(
    df: DataFrame, columns: Sequence[str], date: str
) -> DataFrame:
    """Compute Spearman correlations by ranking distinct values, so ties of any size are aggregated before sorting."""
    ranked = lookup_join(df, _target_ranks(df, columns, date), [date, "_target"])
    target_rank = F.col("_ranks")[F.col("position")]
    value_stats = (
        unpivot_to_cells(ranked, [date, "_ranks"], columns)
        .where(all_finite("value"))
        .groupBy(date, "position", "value")
        .agg(
            F.count("*").alias("tied"),
            F.sum(target_rank).alias("y"),
            F.sum(target_rank * target_rank).alias("yy"),
        )
    )
    return (
        with_centred_ranks(value_stats, [date, "position"], "value", {"x": "tied"})
        .groupBy(date, "position")
        .agg(F.expr("try_divide(sum(x * y), sqrt(sum(tied * x * x) * sum(yy))) AS ic"))
        .where("ic IS NOT NULL")
    )


def _target_ranks(df: DataFrame, columns: Sequence[str], date: str) -> DataFrame:
    """Compute ``_ranks`` for each date and target value: one rank per column, over rows where that column is finite."""
    count_names = {
        f"rank_{position}": f"tied_{position}" for position in range(len(columns))
    }
    tie_counts = (
        F.count(finite_or_null(c)).alias(name)
        for c, name in zip(columns, count_names.values(), strict=True)
    )
    ranks = with_centred_ranks(
        df.groupBy(date, "_target").agg(*tie_counts), [date], "_target", count_names
    )
    return ranks.select(date, "_target", F.array(*count_names).alias("_ranks"))
