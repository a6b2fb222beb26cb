"""Tests for importing raw panels that have Chinese headers and no row ID."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from factorloom.plans.catalog import all_jobs
from factorloom.plans.panel.jobs import import_panel
from factorloom.roles import FACTOR_HEADERS, HORIZON_TARGETS
from tests.helpers import assert_same_table, load, to_pandas

HEADERS = {
    "trade_date": "datetime",
    "industry": "行业",
    **{x: name for name, x in HORIZON_TARGETS.items()},
}


@pytest.fixture
def panel(sample_dir):
    rows = load(sample_dir, "factor_panel").sort_values("row_id", ignore_index=True)
    return rows.assign(row_id=np.arange(len(rows)))


def deliver(panel, output_dir, n_files=3):
    """Write the panel as raw Parquet files, reversing the column order and writing the last file first."""
    raw_panel = (
        panel.drop(columns="row_id")
        .rename(columns=HEADERS | FACTOR_HEADERS)
        .iloc[:, ::-1]
    )
    output_dir.mkdir()
    for i, indices in reversed(
        list(enumerate(np.array_split(raw_panel.index, n_files)))
    ):
        raw_panel.loc[indices].to_parquet(
            output_dir / f"{i}.parquet",
            index=False,
            row_group_size=500,
            coerce_timestamps="us",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "dates",
    [
        lambda x: x.dt.date,
        lambda x: x + pd.Timedelta(hours=15),
        lambda x: x.astype(str),
    ],
)
def test_import_assigns_row_ids_by_file_and_position(
    spark, panel, tmp_path, either_plan, dates
):
    source_dir = deliver(
        panel.assign(trade_date=dates(panel.trade_date)), tmp_path / "in"
    )
    imported = to_pandas(import_panel(spark, source_dir)).sort_values(
        "row_id", ignore_index=True
    )
    pd.testing.assert_frame_equal(imported, panel)


def test_reimport_overwrites_output_but_never_source(spark, panel, tmp_path):
    import_panel(spark, deliver(panel, tmp_path / "first"), output_dir=tmp_path / "out")
    reimported_df = import_panel(
        spark,
        deliver(panel.head(5), tmp_path / "second", 1),
        output_dir=tmp_path / "out",
    )
    assert reimported_df.count() == 5 and reimported_df.where("isnan(roe)").isEmpty()
    with pytest.raises(ValueError, match="would replace the delivery"):
        import_panel(
            spark,
            deliver(panel, tmp_path / "factor_panel.parquet"),
            output_dir=tmp_path,
        )


@pytest.mark.parametrize(
    ("flaw", "message"),
    [
        (lambda rows: rows.drop(columns="roe"), "absent columns: 净资产收益率"),
        (lambda rows: rows.assign(volume="many"), "not numeric: 成交量"),
        (lambda rows: rows.assign(trade_date=1.5), "datetime is double"),
        (lambda rows: rows.assign(trade_date="2021-02-30"), "not a date: '2021-02-30'"),
    ],
)
def test_invalid_source_data_raises_descriptive_error(
    spark, panel, tmp_path, flaw, message
):
    with pytest.raises((ValueError, PySparkException), match=message):
        import_panel(spark, deliver(flaw(panel.head(9)), tmp_path / "in"))


@pytest.mark.parametrize(
    "name",
    ["select_factor_columns", "prepare_model_datasets", "signal_out_of_sample_score"],
)
def test_job_results_match_on_raw_and_imported_panels(spark, panel, tmp_path, name):
    source_dir = deliver(panel, tmp_path / "factor_panel.parquet")
    import_panel(spark, source_dir, output_dir=tmp_path / "imported")
    direct, imported = (
        all_jobs()[name](spark, str(data_dir)).toArrow()
        for data_dir in (tmp_path, tmp_path / "imported")
    )
    assert direct.num_rows > 0
    assert_same_table(direct, imported)
