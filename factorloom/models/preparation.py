"""Feature preprocessing: convert raw columns to finite model inputs using parameters fitted on training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from factorloom.functions.sql import finite_sql, literal, quote
from factorloom.operators.columnwise import (
    cell_moments,
    cells_with_statistics,
    collect_statistics,
    column_moments,
    cell_expression,
    append_null_row,
)
from factorloom.operators.outliers import (
    BOUND_COLUMNS,
    CLIP_FINITE_TEMPLATE,
    OutlierRule,
)
from factorloom.operators.quantiles import exact_quantiles
from factorloom.validation import require_numeric

FEATURES = "features"

# Robust scaling clips at the outer two of these quantiles and centres on the median.
ROBUST_PROBABILITIES = (0.02, 0.5, 0.98)
_NORMAL_RANGE = -2 * NormalDist().inv_cdf(ROBUST_PROBABILITIES[0])


@dataclass(frozen=True)
class LinearForm:
    """An intercept plus one weight per model input."""

    intercept: float
    weights: Sequence[float]


@dataclass(frozen=True)
class Preparation:
    """Named model inputs, each a SQL expression over the raw columns with its fitted parameters inlined."""

    inputs: Mapping[str, str]

    def __add__(self, other: "Preparation") -> "Preparation":
        return Preparation({**self.inputs, **other.inputs})

    @property
    def columns(self) -> list[str]:
        """The names of the input columns added by ``apply`` and ``stages``, distinct from the raw columns."""
        return [f"_input_{index}" for index in range(len(self.inputs))]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the input ``columns``."""
        return df.selectExpr("*", *self._definitions())

    def stages(self) -> list[Transformer]:
        """Return MLlib stages that assemble the inputs into the ``features`` vector."""
        return [
            SQLTransformer(statement=self._statement()),
            VectorAssembler(inputCols=self.columns, outputCol=FEATURES),
        ]

    def terms(self, form: LinearForm) -> list[tuple[str, float]]:
        """Return the (input name, coefficient) pairs of ``form``, followed by the ``intercept``."""
        return [
            *zip(self.inputs, form.weights, strict=True),
            ("intercept", form.intercept),
        ]

    def linear_sql(self, form: LinearForm) -> str:
        """Build the SQL expression for a linear function of the input ``columns``."""
        products = (
            f"{literal(w)} * {name}"
            for w, name in zip(form.weights, self.columns, strict=True)
        )
        return " + ".join([literal(form.intercept), *products])

    def linear_model(self, outputs: Mapping[str, LinearForm | None]) -> PipelineModel:
        """Build a persistable model that adds one column per linear function. ``None`` produces a null column."""
        outputs_sql = ", ".join(
            f"{self.linear_sql(form) if form else literal(None)} AS {quote(name)}"
            for name, form in outputs.items()
        )
        statement = f"SELECT * EXCEPT ({', '.join(self.columns)}), {outputs_sql} FROM ({self._statement()})"
        return PipelineModel([SQLTransformer(statement=statement)])

    def _definitions(self) -> list[str]:
        return [
            f"{sql} AS {name}"
            for sql, name in zip(self.inputs.values(), self.columns, strict=True)
        ]

    def _statement(self) -> str:
        return f"SELECT *, {', '.join(self._definitions())} FROM __THIS__"


def fit_scaling(
    train: DataFrame, columns: Sequence[str], rule: OutlierRule | None = None
) -> Preparation:
    """Fit standard scaling (mean and sample standard deviation), first clipping finite values by ``rule`` if given.

    Missing and infinite values are imputed as 0, the scaled training mean. Constant columns also become 0.
    """
    require_numeric(train, columns)
    if rule:
        cells = cells_with_statistics(
            append_null_row(train), [], columns, rule.fit(train, columns), BOUND_COLUMNS
        )
        moments = cell_moments(
            cells.withColumn("value", cell_expression(CLIP_FINITE_TEMPLATE)),
            columns,
            BOUND_COLUMNS,
        )
        template, bounds = CLIP_FINITE_TEMPLATE, BOUND_COLUMNS
    else:
        moments, template, bounds = (
            column_moments(train, columns),
            finite_sql("{x}"),
            (),
        )
    inputs = dict.fromkeys(columns, "0D")
    for name, row in zip(
        columns,
        collect_statistics(moments, columns, ["centre", "sigma", *bounds]),
        strict=True,
    ):
        if row["sigma"]:
            value = template.format(
                x=quote(name), **{bound: literal(row[bound]) for bound in bounds}
            )
            inputs[name] = _scaled_sql(value, row["centre"], row["sigma"])
    return Preparation(inputs)


def fit_robust_scaling(train: DataFrame, columns: Sequence[str]) -> Preparation:
    """Fit robust scaling: winsorise finite values at 2% per tail, centre on the median and scale by the clipped range.

    A normally distributed feature gets a standard deviation near 1. Missing and infinite values are imputed as 0,
    the scaled median. Unlike ``fit_scaling``, this only requires quantiles.
    """
    stats = collect_statistics(
        exact_quantiles(train, columns, ROBUST_PROBABILITIES), columns, ["quantiles"]
    )
    return robust_scaling_from_quantiles(
        {name: row["quantiles"] for name, row in zip(columns, stats, strict=True)}
    )


def robust_scaling_from_quantiles(
    quantiles: Mapping[str, Sequence[float | None]],
) -> Preparation:
    """Build the same scaling as ``fit_robust_scaling`` from precomputed quantiles at ``ROBUST_PROBABILITIES``."""
    return Preparation(
        {
            name: robust_scaling_sql(quote(name), *map(literal, values))
            for name, values in quantiles.items()
        }
    )


def robust_scaling_sql(value: str, lower: str, median: str, upper: str) -> str:
    """Build the robust scaling SQL for ``value`` from SQL expressions for the three quantiles."""
    clipped = CLIP_FINITE_TEMPLATE.format(x=value, lower_bound=lower, upper_bound=upper)
    return f"coalesce(try_divide({clipped} - {median}, ({upper} - {lower}) / {literal(_NORMAL_RANGE)}), 0D)"


def constant_imputation(columns: Sequence[str], fill_value: float) -> Preparation:
    """Impute missing and infinite values with ``fill_value``, leaving other values unchanged."""
    return Preparation(
        {
            name: f"coalesce({finite_sql(quote(name))}, {literal(fill_value)})"
            for name in columns
        }
    )


def missing_indicators(columns: Sequence[str]) -> Preparation:
    """Build indicators that are 1 for missing or infinite values, for features with informative missingness."""
    return Preparation(
        {
            f"{name} missing": f"double(isnull({finite_sql(quote(name))}))"
            for name in columns
        }
    )


def _scaled_sql(value: str, centre: float, scale: float) -> str:
    return f"coalesce(({value} - {literal(centre)}) / {literal(scale)}, 0D)"
