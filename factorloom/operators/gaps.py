"""Impute missing factor values in a panel without look-ahead bias."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.calendar import month_number
from factorloom.functions.numbers import finite_columns
from factorloom.functions.sql import quote
from factorloom.operators.columnwise import rewrite_columns
from factorloom.operators.quantiles import exact_quantiles
from factorloom.roles import STANDARD_ROLES, PanelRoles
from factorloom.runtime import checkpoint


def impute_missing_values(
    panel: DataFrame,
    columns: Sequence[str],
    lookback_months: int,
    roles: PanelRoles = STANDARD_ROLES,
) -> DataFrame:
    """Impute missing and infinite values in a panel with unique keys.

    Forward-fill each instrument for up to ``lookback_months`` calendar months, then fall back to the date's industry
    median, then to its market median. Imputation uses only observed values. ``n_carried``, ``n_from_industry`` and
    ``n_from_market`` count the values imputed by each method per row.
    """
    observed_df = checkpoint(panel.withColumns(finite_columns(columns)))
    n_nulls = F.expr(" + ".join(f"int(isnull({quote(name)}))" for name in columns))
    imputed_df = observed_df.withColumn("_gaps", n_nulls).withColumns(
        {name: _forward_fill(name, lookback_months, roles) for name in columns}
    )
    imputed_df = imputed_df.withColumns(
        {"n_carried": F.col("_gaps") - n_nulls, "_gaps": n_nulls}
    )
    for count_col, by in (
        ("n_from_industry", [roles.date, roles.industry]),
        ("n_from_market", [roles.date]),
    ):
        medians = exact_quantiles(observed_df.dropna(subset=by), columns, [0.5], by)
        medians = medians.withColumn("median", F.col("quantiles")[0])
        imputed_df = rewrite_columns(
            imputed_df, medians, columns, "coalesce({x}, {median})", by
        )
        imputed_df = imputed_df.withColumns(
            {count_col: F.col("_gaps") - n_nulls, "_gaps": n_nulls}
        )
    return imputed_df.drop("_gaps")


def _forward_fill(col_name: str, lookback_months: int, roles: PanelRoles) -> Column:
    instrument_window = Window.partitionBy(roles.instrument).orderBy(roles.date)
    expanding_window = instrument_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    value = F.col(quote(col_name))
    month = month_number(roles.date)
    last_observed_month = F.max(F.when(value.isNotNull(), month)).over(expanding_window)
    return F.when(
        month - last_observed_month <= lookback_months,
        F.last(value, ignorenulls=True).over(expanding_window),
    )
