"""Credit-risk statistics over binned features: weight of evidence and population stability."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.numbers import all_finite
from factorloom.functions.sql import quote
from factorloom.operators.columnwise import column_name_from_position, unpivot_to_cells
from factorloom.operators.groups import with_group_aggregates
from factorloom.operators.quantiles import assign_bins, binned_cells, cut_points
from factorloom.operators.ranking import with_running_totals
from factorloom.runtime import checkpoint, collect_aggregates

MISSING_BIN = "missing"

# Additive smoothing applied to every count to avoid log(0) for empty bins.
_SMOOTHING = 0.5


def bin_features(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], bins: int
) -> DataFrame:
    """Replace features with bin labels: a 1-based quantile bin, ``=value`` for categories, or ``missing``."""
    binned = assign_bins(df, cut_points(df, numeric, bins), numeric, bins)
    label_exprs = {name: f"string({quote(name)})" for name in numeric}
    label_exprs |= {name: f"concat('=', {quote(name)})" for name in categorical}
    return binned.withColumns(
        {
            name: F.expr(f"coalesce({sql}, '{MISSING_BIN}')")
            for name, sql in label_exprs.items()
        }
    )


def outcome_counts(
    binned: DataFrame, features: Sequence[str], outcome: str
) -> tuple[DataFrame, int, int]:
    """Return ``n_good`` (outcome 0) and ``n_bad`` (outcome 1) per ``feature`` and ``bin``, plus both overall totals."""
    counts = checkpoint(
        unpivot_to_cells(binned, [outcome], features)
        .groupBy("position", F.col("value").alias("bin"))
        .agg(
            F.count_if(F.col(outcome) == 0).alias("n_good"),
            F.count_if(F.col(outcome) == 1).alias("n_bad"),
        )
        .select(
            column_name_from_position(features, "feature"), "bin", "n_good", "n_bad"
        )
    )
    sums = collect_aggregates(counts, good=F.sum("n_good"), bad=F.sum("n_bad"))
    return counts, *((sums[name] or 0) // len(features) for name in ("good", "bad"))


def weight_of_evidence(
    binned: DataFrame, features: Sequence[str], outcome: str
) -> DataFrame:
    """Compute good (0) and bad (1) outcome counts and ``woe`` per bin, and ``information_value`` per feature.

    A positive WoE indicates below-average risk. Both metrics are null unless both outcomes occur in the data.
    """
    counts, *totals = outcome_counts(binned, features, outcome)
    total_good, total_bad = map(F.lit, totals)
    n_good, n_bad = F.col("n_good"), F.col("n_bad")
    woe = F.log(
        F.try_divide(n_good + _SMOOTHING, total_good)
        / F.try_divide(n_bad + _SMOOTHING, total_bad)
    )
    information_value = F.sum(
        (F.try_divide(n_good, total_good) - F.try_divide(n_bad, total_bad))
        * F.col("woe")
    )
    return with_group_aggregates(
        counts.withColumn("woe", woe), ["feature"], information_value=information_value
    )


def gains_table(df: DataFrame, score: str, outcome: str, bands: int = 10) -> DataFrame:
    """Build a cumulative gains table of loans over equal-frequency bands in ascending score order.

    ``refused_share`` and ``captured_share`` are the cumulative fractions of loans and defaults up to and
    including each band, showing the effect of rejecting at that cutoff. Tied scores fall in the same band.
    """
    scored = df.where(all_finite(score)).select(
        outcome, F.col(quote(score)).alias("_score")
    )
    scored = scored.withColumn("band", F.col("_score"))
    counts = (
        assign_bins(scored, cut_points(scored, ["band"], bands), ["band"], bands)
        .groupBy("band")
        .agg(
            F.max("_score").alias("highest_score"),
            F.count("*").alias("n_loans"),
            F.sum(outcome).alias("n_defaults"),
        )
        .withColumn("score", F.lit(score))
    )
    count_columns = {"loans": F.col("n_loans"), "defaults": F.col("n_defaults")}
    return with_running_totals(counts, ["score"], ["band"], count_columns).selectExpr(
        "score",
        "band",
        "highest_score",
        "n_loans",
        "n_defaults",
        "n_defaults / n_loans AS default_rate",
        "loans / loans_total AS refused_share",
        "try_divide(defaults, defaults_total) AS captured_share",
    )


def population_stability(
    df: DataFrame, features: Sequence[str], is_base: Column, period: str, bins: int = 10
) -> DataFrame:
    """Compute the population stability index (``psi``) for each feature and non-baseline ``period``.

    Uses quantile bins fitted on the baseline, plus one bin for missing values. Features with no finite
    baseline values are omitted.
    """
    rows = df.select(
        is_base.alias("_base"),
        F.when(~is_base, F.col(period)).alias(period),
        *map(quote, features),
    )
    cells = binned_cells(
        rows,
        ["_base", period],
        cut_points(df.where(is_base), features, bins),
        features,
        bins,
    )
    counts_sql = ", ".join(
        f"sum(IF(bin = {bin_id}, count, 0))" for bin_id in range(bins + 1)
    )
    smoothed_share = f"n -> (n + {_SMOOTHING}D) / (n_rows + {_SMOOTHING * (bins + 1)}D)"
    baseline_shares = F.when(
        F.col("_base") & (F.col("counts")[0] < F.col("n_rows")), F.col("shares")
    )
    psi = "aggregate(zip_with(shares, expected, (a, e) -> (a - e) * ln(a / e)), 0D, (total, x) -> total + x)"
    return (
        cells.groupBy(
            "position", "_base", period, F.coalesce("bin", F.lit(0)).alias("bin")
        )
        .count()
        .groupBy(column_name_from_position(features, "feature"), "_base", period)
        .agg(
            F.sum("count").alias("n_rows"),
            F.expr(f"array({counts_sql})").alias("counts"),
        )
        .withColumn("shares", F.expr(f"transform(counts, {smoothed_share})"))
        .withColumn(
            "expected", F.max(baseline_shares).over(Window.partitionBy("feature"))
        )
        .where("NOT _base AND expected IS NOT NULL")
        .select("feature", period, "n_rows", F.expr(psi).alias("psi"))
    )
