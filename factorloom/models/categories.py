"""Weight of evidence (WoE) encoding for categorical features, including rare categories and high cardinality.

The weights are stored in a lookup table and joined to the rows, so driver memory does not grow with cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.sql import quote
from factorloom.models.preparation import Preparation
from factorloom.operators.credit import MISSING_BIN, outcome_counts
from factorloom.operators.groups import Lookup, lookup_join
from factorloom.validation import require_columns

# Pseudo-count of loans added to each bin at the overall bad rate, which shrinks the WoE of small bins towards zero.
_PRIOR_COUNT = 5


def category_bin(name: str) -> Column:
    """Return a categorical feature's bin, ignoring case and surrounding spaces. Blank values count as missing."""
    return F.expr(
        f"coalesce(concat('=', nullif(lower(trim({quote(name)})), '')), '{MISSING_BIN}')"
    )


def smoothed_woe(binned: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return ``n_good``, ``n_bad`` and ``woe`` per ``feature`` and ``bin``. WoE is null unless both classes occur."""
    counts, total_good, total_bad = outcome_counts(binned, features, label)
    prior = _PRIOR_COUNT / max(total_good + total_bad, 1)
    good_share = F.try_divide("n_good", F.lit(total_good))
    bad_share = F.try_divide("n_bad", F.lit(total_bad))
    return counts.withColumn("woe", F.log((good_share + prior) / (bad_share + prior)))


def fit_categories(train: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute ``smoothed_woe`` for every category in the training data."""
    require_columns(train, columns)
    return smoothed_woe(
        train.select(label, *(category_bin(x).alias(x) for x in columns)),
        columns,
        label,
    )


def with_categories(
    df: DataFrame, table: DataFrame, columns: Sequence[str], field: str = "woe"
) -> DataFrame:
    """Add the ``category_inputs`` columns by looking up each bin's ``field`` in ``table``. Unseen categories get 0."""
    bins = Lookup.of(table.selectExpr("feature", "bin AS _bin", field))
    for name, alias in category_inputs(columns).inputs.items():
        lookup = bins.where(F.col("feature") == name).select(
            "_bin", f"{field} AS {alias}"
        )
        df = (
            lookup_join(df.withColumn("_bin", category_bin(name)), lookup, ["_bin"])
            .drop("_bin")
            .fillna({alias: 0.0})
        )
    return df


def category_inputs(columns: Sequence[str]) -> Preparation:
    """Return the model inputs that ``with_categories`` adds."""
    return Preparation(
        {name: f"_category_{index}" for index, name in enumerate(columns)}
    )
