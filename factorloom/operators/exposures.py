"""Factor exposure stability and portfolio factor tilts.

Exposures come from ``rank_exposures``: non-null, zero-mean, and one row per date and instrument.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.calendar import month_number
from factorloom.functions.numbers import sample_stddev, varies
from factorloom.functions.sql import quote
from factorloom.operators.columnwise import column_name_from_position, unpivot_to_cells
from factorloom.operators.groups import large_lookup_join


def exposure_autocorrelations(
    exposures: DataFrame, factors: Sequence[str], date_col: str, instrument_col: str
) -> DataFrame:
    """Compute the one-month ``autocorrelation`` and mean absolute ``change`` per date and ``factor``.

    A stock is included only if its previous row is in the previous calendar month. The correlation is null if either
    side is constant. All factors share a single window per stock, which avoids a self-join of the panel.
    """
    instrument_window = Window.partitionBy(instrument_col).orderBy(date_col)
    is_consecutive_month = (
        month_number(date_col) - F.lag(month_number(date_col)).over(instrument_window)
        == 1
    )
    lagged_exposures = F.when(
        is_consecutive_month,
        F.lag(F.array(*map(quote, factors))).over(instrument_window),
    )
    cells = unpivot_to_cells(
        exposures.withColumn("_earlier", lagged_exposures),
        [date_col, "_earlier"],
        factors,
    )
    previous = F.col("_earlier")[F.col("position")]
    pairs = cells.select(
        date_col,
        "position",
        previous.alias("x"),
        F.when(previous.isNotNull(), F.col("value")).alias("y"),
    )
    correlation = F.expr(
        "try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))"
    )
    return (
        pairs.groupBy(date_col, "position")
        .agg(
            F.when(varies("x") & varies("y"), correlation).alias("autocorrelation"),
            F.expr("avg(abs(y - x))").alias("change"),
        )
        .select(
            date_col, column_name_from_position(factors), "autocorrelation", "change"
        )
    )


def portfolio_tilts(
    holdings: DataFrame,
    exposures: DataFrame,
    factors: Sequence[str],
    by: Sequence[str],
    date_col: str,
    instrument_col: str,
) -> DataFrame:
    """Compute the mean and standard deviation over dates of the holdings' mean exposure, per portfolio and ``factor``.

    ``n_unmatched`` counts holdings without exposures. ``n_dates`` excludes dates with no matched holdings.
    """
    exposure_lookup = exposures.select(
        date_col, instrument_col, *map(quote, factors), F.lit(True).alias("_known")
    )
    exposures_by_date = (
        large_lookup_join(
            holdings.select(*by, date_col, instrument_col),
            exposure_lookup,
            [date_col, instrument_col],
        )
        .groupBy(*by, date_col)
        .agg(
            F.count_if(F.isnull("_known")).alias("_unmatched"),
            *(F.avg(quote(x)).alias(x) for x in factors)
        )
    )
    return (
        unpivot_to_cells(exposures_by_date, [*by, "_unmatched"], factors)
        .groupBy(*by, column_name_from_position(factors))
        .agg(
            F.count("value").alias("n_dates"),
            F.sum("_unmatched").alias("n_unmatched"),
            F.avg("value").alias("mean_exposure"),
            sample_stddev("value").alias("std_exposure"),
        )
    )
