"""Operators for a panel's factor columns, keys and target horizons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from factorloom.functions.calendar import month_number
from factorloom.functions.numbers import nan_to_null
from factorloom.functions.sql import quote
from factorloom.operators.columnwise import column_name_from_position, unpivot_to_cells
from factorloom.operators.groups import large_lookup_join, build_range_filter
from factorloom.operators.latest import latest_per_key
from factorloom.roles import (
    CHINESE_FACTORS,
    CHINESE_ROLES,
    FACTORS,
    STANDARD_ROLES,
    PanelRoles,
)
from factorloom.runtime import collect_aggregates
from factorloom.validation import require_columns, require_numeric

UNKNOWN_INDUSTRY = "unknown"


def factor_names(panel: DataFrame, roles: PanelRoles = STANDARD_ROLES) -> list[str]:
    """Return all column names except identifiers, industry and targets. Market value counts as a factor."""
    reserved = {*roles.identifiers, roles.industry, *roles.targets}
    return [name for name in panel.columns if name not in reserved]


def select_factors(
    panel: DataFrame,
    roles: PanelRoles = STANDARD_ROLES,
    factors: Sequence[str] | None = None,
) -> DataFrame:
    """Select the identifiers and ``factors`` (inferred by exclusion if omitted), replacing NaN with null."""
    require_columns(panel, roles.identifiers)
    if factors is None:
        require_columns(panel, [roles.industry, roles.market_value, *roles.targets])
        factors = factor_names(panel, roles)
    require_numeric(panel, factors)
    return panel.select(
        *map(quote, roles.identifiers),
        *(nan_to_null(name).alias(name) for name in factors),
    )


def to_standard_names(
    panel: DataFrame,
    roles: PanelRoles = CHINESE_ROLES,
    factors: Sequence[str] = CHINESE_FACTORS,
) -> DataFrame:
    """Rename a panel's columns, by default from Chinese headers, to the standard names the jobs expect."""

    def get_names(panel_roles: PanelRoles, factor_columns: Sequence[str]) -> list[str]:
        return [
            *panel_roles.key,
            panel_roles.industry,
            *panel_roles.targets,
            *factor_columns,
        ]

    require_columns(panel, get_names(roles, factors))
    return panel.withColumnsRenamed(
        dict(
            zip(
                get_names(roles, factors),
                get_names(STANDARD_ROLES, FACTORS),
                strict=True,
            )
        )
    )


def get_latest_rows(
    panel: DataFrame, columns: Sequence[str], roles: PanelRoles = STANDARD_ROLES
) -> DataFrame:
    """Return the key and ``columns`` of the most recently exported row for each date and instrument."""
    if roles.row_id is None:
        raise ValueError("choosing the current row of a key needs a row id column")
    selected_df = panel.select(*map(quote, [*roles.identifiers, *columns]))
    return latest_per_key(selected_df, roles.key, [roles.row_id]).drop(roles.row_id)


def with_panel_columns(
    df: DataFrame,
    panel: DataFrame,
    columns: Sequence[str],
    roles: PanelRoles = STANDARD_ROLES,
) -> DataFrame:
    """Join ``columns`` from the latest panel row with the same key, without adding or dropping rows."""
    filtered_panel = panel.where(build_range_filter(df, roles.date))
    return large_lookup_join(
        df, get_latest_rows(filtered_panel, columns, roles), roles.key
    )


def audit_keys(panel: DataFrame, roles: PanelRoles = STANDARD_ROLES) -> DataFrame:
    """Report each instrument's date range and counts of duplicate keys, conflicting keys and missing months.

    Rows are compared by a 64-bit hash, so only a few numbers per key are shuffled.
    """
    require_columns(panel, roles.identifiers)
    row_hash = _row_hash(panel.drop(*roles.identifiers))
    key_stats = (
        panel.select(*roles.key, row_hash.alias("fingerprint"))
        .groupBy(*roles.key)
        .agg(
            F.count("*").alias("copies"),
            (F.min("fingerprint") != F.max("fingerprint")).alias("conflicting"),
        )
    )
    month = month_number(roles.date)
    months_spanned = F.max(month) - F.min(month) + 1
    return key_stats.groupBy(roles.instrument).agg(
        F.min(roles.date).alias("first_date"),
        F.max(roles.date).alias("last_date"),
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_dates"),
        F.count_if(F.col("copies") > 1).alias("n_repeated"),
        F.count_if("conflicting").alias("n_conflicting"),
        (months_spanned - F.size(F.collect_set(month)))
        .cast("bigint")
        .alias("n_gap_months"),
    )


def value_coverage(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count the total (``n_rows``), null, NaN, infinite and zero values per group and ``factor``."""
    require_numeric(df, columns)
    predicates = {
        "n_null": "isnull(value)",
        "n_nan": "isnan(value)",
        "n_infinite": "abs(value) = double('inf')",
        "n_zero": "value = 0",
    }
    counts = (
        F.expr(f"count_if({predicate}) AS {name}")
        for name, predicate in predicates.items()
    )
    return (
        unpivot_to_cells(df, by, columns)
        .groupBy(*by, "position")
        .agg(column_name_from_position(columns), F.count("*").alias("n_rows"), *counts)
        .withColumn(
            "finite_share", F.expr("1 - (n_null + n_nan + n_infinite) / n_rows")
        )
        .drop("position")
    )


def equal_width_period_index(df: DataFrame, date_column: str, n_periods: int) -> Column:
    """Split the date range into ``n_periods`` equal-width periods and return each row's zero-based index."""
    epoch_day = F.unix_date(date_column)
    date_range = collect_aggregates(
        df, first=F.min(epoch_day), n_days=F.max(epoch_day) - F.min(epoch_day) + 1
    )
    return F.floor(
        (epoch_day - (date_range["first"] or 0))
        * n_periods
        / (date_range["n_days"] or 1)
    )


def history_profiles(
    df: DataFrame,
    columns: Sequence[str],
    period: Column,
    n_periods: int,
    roles: PanelRoles = STANDARD_ROLES,
) -> DataFrame:
    """Return one row per instrument with ``n_dates`` and per-period column means named ``<column>_<period>``.

    Empty periods are imputed with the instrument's overall mean, or 0 if it has no values for that column.
    """
    means = (
        f"coalesce(avg(IF(_period = {index}, value, NULL)), avg(value), 0D)"
        for index in range(n_periods)
    )
    names = [f"{name}_{index}" for name in columns for index in range(n_periods)]
    return (
        unpivot_to_cells(
            df.withColumn("_period", period), [roles.instrument, "_period"], columns
        )
        .groupBy(roles.instrument, "position")
        .agg(F.count("*").alias("n_dates"), F.array(*map(F.expr, means)).alias("means"))
        .groupBy(roles.instrument, "n_dates")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(position, means))).means) AS course"
            )
        )
        .selectExpr(
            roles.instrument,
            "n_dates",
            *(f"course[{i}] AS {quote(name)}" for i, name in enumerate(names)),
        )
    )


def flatten_horizons(
    df: DataFrame, forecast_column: str, targets: Mapping[str, str]
) -> DataFrame:
    """Explode a forecast array into ``horizon``, ``y_true`` and ``y_pred``, matching targets by position.

    ``targets`` maps horizons to columns in array order. Each input row produces one row per horizon;
    NaN values and missing elements become null.
    """
    require_numeric(df, list(targets.values()))
    horizon_structs = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            nan_to_null(target).alias("y_true"),
            F.expr(
                f"nanvl(double(get({quote(forecast_column)}, {index})), NULL)"
            ).alias("y_pred"),
        )
        for index, (horizon, target) in enumerate(targets.items())
    ]
    return df.select("*", F.inline(F.array(*horizon_structs))).drop(
        forecast_column, *targets.values()
    )


def _row_hash(values: DataFrame) -> Column:
    """Hash all columns, treating null as NaN and -0 as 0. Encode nulls explicitly because xxhash64 skips them."""
    hash_inputs = []
    for field in values.schema:
        name = quote(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            hash_inputs.append(f"coalesce({name} + 0D, double('nan'))")
        else:
            hash_inputs.append(f"isnull({name}), {name}")
    return F.expr(f"xxhash64({', '.join(hash_inputs)})")
