"""Jobs that ingest, validate and enrich the stock panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.calendar import (
    month_end,
    month_key,
    month_start,
    next_month,
    previous_month,
    stamp,
)
from factorloom.functions.parsing import (
    is_missing_timestamp,
    parse_timestamp,
    parse_month,
)
from factorloom.operators.feed import STATUS_OK, StoredPanel, parse_feed
from factorloom.operators.panel import audit_keys, select_factors, value_coverage
from factorloom.operators.prices import (
    HORIZON_MONTHS,
    month_end_prices,
    with_forward_returns,
)
from factorloom.roles import FACTORS
from factorloom.runtime import checkpoint, output_folder
from factorloom.sources import files
from factorloom.sources.deliveries import normalise_delivery
from factorloom.sources.keyed_table import KeyedTable
from factorloom.sources.storage import save_table
from factorloom.sources.tables import enforce_schema, read_table

_PANEL_FILE = "factor_panel.parquet"
_ACCEPTED_SCHEMA = (
    "feed_id bigint, sent_at timestamp_ntz, trade_date date, instrument string, factor string, "
    "factor_value double, status string"
)
_RAW_FIELDS = (
    "date_text",
    "month_text",
    "instrument_text",
    "factor_text",
    "value_text",
    "remark",
)
_QUARANTINE_SCHEMA = ", ".join(
    [_ACCEPTED_SCHEMA, *(f"{name} string" for name in _RAW_FIELDS)]
)


def import_panel(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Import a supplier panel that has Chinese headers and no row id.

    Here ``data_dir`` points to the delivery itself: a Parquet file or a directory of Parquet files. Writes
    ``factor_panel.parquet``, so the output directory can be used as ``data_dir`` for the other jobs.
    """
    panel = enforce_schema(
        normalise_delivery(spark.read.parquet(str(data_dir))), "factor_panel"
    )
    folder = output_folder(spark, output_dir)
    source, target = (
        f"{files.qualify_path(spark, str(x))}/"
        for x in (data_dir, files.join_child_path(folder, _PANEL_FILE))
    )
    if source.startswith(target):
        raise ValueError(
            "the imported panel would replace the delivery; choose another output folder"
        )
    return save_table(panel, folder, _PANEL_FILE)


def panel_feed_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate the supplier's factor feed, and quarantine invalid records.

    Valid records go to the keyed table ``accepted``. Invalid records go to ``quarantine`` with their raw text.
    Previously ingested records are skipped. Returns every stored record with its status.
    """
    # Only quarantined rows need the raw text, so null it out on valid rows before the shuffle.
    raw_if_invalid = {
        name: F.when(F.col("status") != STATUS_OK, F.col(name)) for name in _RAW_FIELDS
    }
    parsed_feed = checkpoint(
        parse_feed(read_table(spark, data_dir, "panel_feed"))
        .withColumns(raw_if_invalid)
        .distinct()
    )
    folder = output_folder(spark, output_dir)
    accepted = KeyedTable(
        spark, files.join_child_path(folder, "accepted"), _ACCEPTED_SCHEMA, ["feed_id"]
    )
    quarantine = KeyedTable(
        spark,
        files.join_child_path(folder, "quarantine"),
        _QUARANTINE_SCHEMA,
        ["feed_id"],
    )
    accepted.insert_new(parsed_feed.where(F.col("status") == STATUS_OK))
    quarantine.insert_new(parsed_feed.where(F.col("status") != STATUS_OK))
    columns = [
        "feed_id",
        "trade_date",
        "instrument",
        "factor",
        "factor_value",
        "status",
    ]
    return (
        accepted.read().select(columns).unionByName(quarantine.read().select(columns))
    )


def panel_restatement_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's restated and new factor values into a stored panel with one row per key.

    The first run in an output directory initialises ``panel``. Every run merges the available feed as
    one batch, keeping the latest record for each key and factor, and returns the stored rows.
    """
    panel = read_table(spark, data_dir, "factor_panel")
    feed = read_table(spark, data_dir, "panel_feed")
    stored_panel = StoredPanel(
        spark, files.join_child_path(output_folder(spark, output_dir), "panel")
    )
    stored_panel.initialise(panel)
    stored_panel.merge(feed)
    return stored_panel.read()


def select_factor_columns(
    spark: SparkSession, data_dir: str, *, factors: Sequence[str] | None = None
) -> DataFrame:
    """Select the panel's identifier and factor columns, excluding the industry and targets."""
    return select_factors(read_table(spark, data_dir, "factor_panel"), factors=factors)


def panel_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate dates, conflicting rows and missing months for each instrument."""
    return audit_keys(read_table(spark, data_dir, "factor_panel"))


def factor_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, infinite and zero values per factor and year, to show which years are usable for training."""
    panel = read_table(spark, data_dir, "factor_panel").withColumn(
        "trade_year", F.year("trade_date")
    )
    return value_coverage(panel, FACTORS, ["trade_year"])


def forward_return_targets(
    spark: SparkSession, data_dir: str, *, months: Sequence[int] = HORIZON_MONTHS
) -> DataFrame:
    """Compute month-end prices from raw quotes, with forward returns for each horizon in ``months``."""
    prices = month_end_prices(read_table(spark, data_dir, "price_quotes"))
    return with_forward_returns(
        prices.select("instrument", "month_end", "close_price"), months
    )


def coerce_feed_dates(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse each feed record's date string as a timestamp, with a status of ok, missing or bad.

    With ``strict``, a malformed date fails the job with an error that includes the value.
    """
    feed = (
        read_table(spark, data_dir, "panel_feed")
        .select("feed_id", "date_text")
        .distinct()
    )
    status = F.when(F.isnotnull("parsed_at"), STATUS_OK).when(
        is_missing_timestamp("date_text"), "missing"
    )
    return feed.withColumn(
        "parsed_at", parse_timestamp("date_text", strict=strict)
    ).select(
        "feed_id",
        status.otherwise("bad").alias("status"),
        "parsed_at",
        stamp(F.col("parsed_at")).alias("stamp"),
    )


def neighbour_month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last day of the months before and after each feed record's reporting month."""
    feed = read_table(spark, data_dir, "panel_feed")
    months = feed.select("feed_id", parse_month("month_text").alias("month")).distinct()
    return months.select(
        "feed_id",
        month_start("month", -1).alias("last_month_start"),
        month_end("month", -1).alias("last_month_end"),
        month_start("month", 1).alias("next_month_start"),
        month_end("month", 1).alias("next_month_end"),
    )


def month_keys_from_dates(
    spark: SparkSession, data_dir: str, *, steps: Sequence[int] = (1, 3)
) -> DataFrame:
    """Derive each news sentence's month key, the keys ``steps`` months before and after, and the month boundaries."""
    date_col = "published_at"
    offset_keys = []
    for offset in steps:
        suffix = "" if offset == 1 else f"_{offset}"
        offset_keys.append(
            previous_month(date_col, offset).alias(f"last_month{suffix}")
        )
        offset_keys.append(next_month(date_col, offset).alias(f"next_month{suffix}"))
    return read_table(spark, data_dir, "news_sentences").select(
        "sentence_id",
        month_key(date_col).alias("cur_month"),
        *offset_keys,
        month_start(date_col).alias("month_start"),
        month_end(date_col).alias("month_end"),
    )
