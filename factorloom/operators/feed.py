"""Validate a vendor feed of individual factor values and merge it into a stored panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.numbers import nan_to_null
from factorloom.functions.parsing import parse_timestamp, parse_number
from factorloom.functions.sql import literal, quote
from factorloom.operators.latest import latest_per_key
from factorloom.operators.panel import get_latest_rows
from factorloom.roles import FACTORS, STANDARD_ROLES
from factorloom.runtime import checkpoint
from factorloom.sources.keyed_table import KeyedTable

STATUS_OK = "ok"

# Error status for each invalid field, in order of precedence.
_ERROR_STATUS_BY_FIELD = {
    "trade_date": "bad_date",
    "instrument": "bad_instrument",
    "factor": "bad_factor",
    "factor_value": "bad_value",
}
_KEY = STANDARD_ROLES.key


def parse_feed(feed: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Add typed ``trade_date``, ``instrument``, ``factor`` and ``factor_value`` columns and a validation ``status``.

    An invalid field becomes null without affecting the others. Raw fields are preserved with a ``_text`` suffix.
    """
    factor = F.lower(F.trim("factor_text"))
    parsed_fields = F.struct(
        parse_timestamp("date_text").cast("date").alias("trade_date"),
        F.nullif(F.trim("instrument_text"), F.lit("")).alias("instrument"),
        F.when(factor.isin(*factors), factor).alias("factor"),
        parse_number("value_text").alias("factor_value"),
    )
    raw_df = feed.withColumnsRenamed(
        {"instrument": "instrument_text", "factor": "factor_text"}
    )
    # The generator blocks predicate pushdown, so filtering on status does not parse the text again.
    parsed_df = raw_df.select("*", F.inline(F.array(parsed_fields)))
    error_statuses = (
        F.when(F.isnull(field), status)
        for field, status in _ERROR_STATUS_BY_FIELD.items()
    )
    return parsed_df.withColumn("status", F.coalesce(*error_statuses, F.lit(STATUS_OK)))


class StoredPanel:
    """A stored panel with one current row per date and instrument, updated by feed batches.

    Each row tracks the version of every restated value, so an older feed record never overwrites
    a newer one. Merges are therefore idempotent and order-independent.
    """

    def __init__(
        self, spark: SparkSession, path: str, factors: Sequence[str] = FACTORS
    ) -> None:
        factor_ddl = ", ".join(f"{quote(name)} double" for name in factors)
        restated_type = "map<string, struct<sent_at: timestamp_ntz, feed_id: bigint, factor_value: double>>"
        schema = f"trade_date date, instrument string, origin string, {factor_ddl}, restated {restated_type}"
        self._factors = factors
        self._table = KeyedTable(spark, path, schema, _KEY)

    def initialise(self, panel: DataFrame) -> None:
        """Load the initial panel if the table is empty."""
        if self._table.is_empty():
            cleaned_factors = {name: nan_to_null(name) for name in self._factors}
            initial_metadata = {"origin": F.lit("kept"), "restated": F.lit(None)}
            self._table.upsert(
                get_latest_rows(panel, self._factors).withColumns(
                    cleaned_factors | initial_metadata
                )
            )

    def merge(self, feed: DataFrame) -> None:
        """Upsert a batch of raw feed rows, writing only the affected panel rows."""
        updates_df = checkpoint(self._newest_cells(feed))
        existing_df = self._table.read_matching(updates_df.select(*_KEY))
        latest_sql = "coalesce(map_zip_with(restated, delivered, (_, old, new) -> greatest(old, new)), delivered)"
        origin = F.when(F.col("origin").isin("kept", "updated"), "updated").otherwise(
            "inserted"
        )
        updated_factors = {
            name: F.expr(
                f"coalesce(restated[{literal(name)}].factor_value, {quote(name)})"
            )
            for name in self._factors
        }
        merged_df = updates_df.join(existing_df, _KEY, "left").withColumns(
            {"restated": F.expr(latest_sql), "origin": origin}
        )
        self._table.upsert(merged_df.withColumns(updated_factors))

    def read(self) -> DataFrame:
        """Return the current rows, with ``origin`` set to ``inserted``, ``updated`` or ``kept`` (unchanged)."""
        return self._table.read().drop("restated")

    def _newest_cells(self, feed: DataFrame) -> DataFrame:
        update_cols = ["sent_at", "feed_id", "factor_value"]
        valid_df = (
            parse_feed(feed, self._factors)
            .where(F.col("status") == STATUS_OK)
            .select(*_KEY, "factor", *update_cols)
        )
        latest_df = latest_per_key(valid_df, [*_KEY, "factor"], ["sent_at", "feed_id"])
        updates_by_factor = F.map_from_entries(
            F.collect_list(F.struct("factor", F.struct(*update_cols)))
        )
        return latest_df.groupBy(*_KEY).agg(updates_by_factor.alias("delivered"))
