"""Apply the same aggregation or transformation to many numeric columns.

Statistics for a wide table are stored in long format, with one row per group and ``factor`` (the column
name). Aggregations run on unpivoted cells, one per input row and column, so Spark generates their code
only once. Transformations with wide output use ``rewrite_columns``. Neither shuffles the input rows.
"""

from collections.abc import Mapping, Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numbers import (
    exact_mean,
    finite_or_null,
    finite_columns,
    sample_stddev,
)
from factorloom.functions.sql import literal, quote
from factorloom.operators.groups import Lookup, lookup_join
from factorloom.validation import require_numeric


def unpivot_to_cells(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into (``position``, ``value``) rows, retaining ``id_columns``.

    Positions are much cheaper grouping and join keys than names. ``column_name_from_position`` maps them back.
    """
    values = ", ".join(map(quote, columns))
    return df.selectExpr(
        *map(quote, id_columns), f"posexplode(array({values})) AS (position, value)"
    )


def unpivot_finite_cells(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns with ``unpivot_to_cells``, replacing NaN and infinite values with null."""
    require_numeric(df, columns)
    return unpivot_to_cells(df, id_columns, columns).withColumn(
        "value", finite_or_null("value")
    )


def column_name_from_position(columns: Sequence[str], alias: str = "factor") -> Column:
    """Return an expression that maps a cell's ``position`` to its column name."""
    return F.expr(f"{literal(columns)}[position] AS {alias}")


def append_null_row(df: DataFrame, **values: int) -> DataFrame:
    """Append a row that is null except for ``values``, so a summary of empty input still lists every column."""
    null_row = df.sparkSession.range(0, 1, 1, 1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )
    return df.unionByName(null_row, allowMissingColumns=True)


def column_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count (``n_values``), mean (``centre``) and sample standard deviation (``sigma``) of finite values.

    A constant column returns its exact value as the mean and a standard deviation of 0, with no rounding error.
    """
    return cell_moments(
        unpivot_finite_cells(df if by else append_null_row(df), by, columns),
        columns,
        by,
    )


def cell_moments(
    cells: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``column_moments`` from unpivoted cells. Values must be finite or null."""
    moments = {
        "n_values": F.count("value"),
        "centre": exact_mean("value"),
        "sigma": sample_stddev("value"),
    }
    agg_exprs = (expr.alias(name) for name, expr in moments.items())
    return (
        cells.groupBy(*by, "position")
        .agg(column_name_from_position(columns), *agg_exprs)
        .drop("position")
    )


def summarise_columns(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each column's finite values using SQL templates, with ``{x}`` as the column placeholder.

    Intended for list and sketch aggregates. Spark falls back to sort-based aggregation for these once a
    task exceeds 128 groups, so they perform better on wide rows than on unpivoted cells.
    """
    require_numeric(df, columns)
    structs = []
    for column in columns:
        fields = (
            f"{sql.format(x=quote(column))} AS {name}"
            for name, sql in aggregates.items()
        )
        structs.append(f"struct({literal(column)} AS factor, {', '.join(fields)})")
    summary = F.expr(f"array({', '.join(structs)})").alias("_summary")
    return (
        df.withColumns(finite_columns(columns))
        .groupBy(*by)
        .agg(summary)
        .select(*by, F.inline("_summary"))
    )


def cells_with_statistics(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    statistics: DataFrame,
    fields: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` and add the matching ``fields`` from ``statistics``. Unmatched groups get nulls."""
    require_numeric(df, columns)
    if by:
        joined = lookup_join(
            df, _statistics_by_group(statistics, columns, fields, by), by
        )
        cells = unpivot_to_cells(joined, [*id_columns, "_statistics"], columns)
        lookups = {name: f"_statistics[position].{name}" for name in fields}
    else:
        cells = unpivot_to_cells(df, id_columns, columns)
        rows = collect_statistics(statistics, columns, fields)
        lookups = {
            name: f"{literal([row[name] for row in rows])}[position]" for name in fields
        }
    return cells.withColumns({name: F.expr(sql) for name, sql in lookups.items()}).drop(
        "_statistics"
    )


def rewrite_columns(
    df: DataFrame,
    statistics: DataFrame,
    columns: Sequence[str],
    template: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Replace each of ``columns`` with the result of the SQL ``template``.

    ``{x}`` refers to the column, and any other placeholder refers to that column's field in
    ``statistics``. Ungrouped statistics are inlined as literals, producing a simple projection that also
    works on streaming DataFrames. Groups missing from ``statistics`` get null statistics.
    """
    require_numeric(df, columns)
    fields = _template_fields(template)
    if by:
        # Flatten the array: top-level columns need half as much generated code as array element lookups.
        entries = [
            {name: f"_{name}_{index}" for name in fields}
            for index in range(len(columns))
        ]
        flat_exprs = (
            f"_statistics[{i}].{name} AS {entry[name]}"
            for i, entry in enumerate(entries)
            for name in fields
        )
        lookup = _statistics_by_group(statistics, columns, fields, by)
        joined = lookup_join(df, lookup.select(*map(quote, by), *flat_exprs), by)
    else:
        joined = df
        rows = collect_statistics(statistics, columns, fields)
        entries = [
            {name: literal(value) for name, value in row.items()} for row in rows
        ]
    rewritten = {
        name: template.format(x=quote(name), **entry)
        for name, entry in zip(columns, entries, strict=True)
    }
    return joined.selectExpr(
        *(f"{rewritten.get(name, quote(name))} AS {quote(name)}" for name in df.columns)
    )


def cell_expression(template: str) -> Column:
    """Convert a ``rewrite_columns`` template to an expression over the output of ``cells_with_statistics``."""
    return F.expr(
        template.format(
            x="value", **{name: name for name in _template_fields(template)}
        )
    )


def collect_statistics(
    statistics: DataFrame, columns: Sequence[str], fields: Sequence[str]
) -> list[dict]:
    """Collect ungrouped statistics in ``columns`` order, validating that each column has exactly one row."""
    filtered_df = statistics.where(
        F.expr(f"array_contains({literal(columns)}, factor)")
    )
    rows = filtered_df.select("factor", *fields).take(len(columns) + 1)
    stats_by_factor = {
        factor: dict(zip(fields, values, strict=True)) for factor, *values in rows
    }
    if len(stats_by_factor) < len(rows):
        raise ValueError(
            "the statistics hold several rows for a factor; name their grouping columns"
        )
    missing_columns = [column for column in columns if column not in stats_by_factor]
    if missing_columns:
        raise ValueError(
            f"no {' or '.join(fields)} for factors: {', '.join(missing_columns)}"
        )
    return [stats_by_factor[column] for column in columns]


def _template_fields(template: str) -> list[str]:
    return sorted(
        {name for _, name, _, _ in Formatter().parse(template) if name and name != "x"}
    )


def _statistics_by_group(
    statistics: DataFrame,
    columns: Sequence[str],
    fields: Sequence[str],
    by: Sequence[str],
) -> Lookup:
    """Build a lookup with one row per group and a ``_statistics`` array in ``columns`` order."""
    stats_map = F.map_from_entries(
        F.collect_list(F.struct("factor", F.struct(*fields)))
    ).alias("_entries")
    stats_array = F.expr(
        f"array({', '.join(f'_entries[{literal(name)}]' for name in columns)}) AS _statistics"
    )
    return Lookup.of(statistics.groupBy(*by).agg(stats_map).select(*by, stats_array))
