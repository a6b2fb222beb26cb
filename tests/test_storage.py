"""Tests for table persistence and keyed table upserts."""

from pathlib import Path

import pytest

from factorloom.functions.sql import literal
from factorloom.sources.keyed_table import KeyedTable
from factorloom.sources.storage import load_table, save_table
from tests.helpers import INF, make_dataframe, collect_rows

SCHEMA = "k int, version int, x string"


def test_save_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "todo.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="todo.txt"):
        save_table(spark.range(1), tmp_path, "notes")
    assert (tmp_path / "notes" / "todo.txt").exists()


@pytest.mark.parametrize("name", ["", ".", "..", "a/../.."])
def test_save_rejects_path_traversal_in_table_name(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a plain name"):
        save_table(spark.range(1), tmp_path / "a" / "b", name)


def test_empty_table_round_trip_preserves_schema(spark, tmp_path):
    empty_df = make_dataframe(spark, [], SCHEMA)
    assert (
        save_table(empty_df, tmp_path, "split", partition_by=["k"]).dtypes
        == empty_df.dtypes
    )
    save_table(empty_df, tmp_path, "plain")
    assert load_table(spark, tmp_path, "plain").dtypes == empty_df.dtypes


@pytest.mark.parametrize(
    ("version", "winner"), [((), (0, 1, "change 5")), (["version"], (0, 6, "change 0"))]
)
def test_compaction_preserves_rows_and_skips_large_part(
    spark, tmp_path, version, winner
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], version, max_parts=3)
    table.upsert(
        spark.range(100, 50_100).selectExpr(
            "int(id) AS k", "0 AS version", "string(id) AS x"
        )
    )
    for batch_id in range(6):
        table.upsert(
            make_dataframe(
                spark,
                [(0, 6 - batch_id, f"change {batch_id}"), (batch_id + 1, 0, "new")],
                SCHEMA,
            )
        )
    reopened = KeyedTable.open(spark, tmp_path)
    assert reopened.read().count() == 50_007
    assert collect_rows(
        reopened.read_matching(make_dataframe(spark, [(0,), (2,), (2,)], "k int"))
    ) == [winner, (2, 0, "new")]
    unused_names = [Path(path).name for path in table.unused_paths()]
    assert unused_names
    assert not any(name.startswith("00000001-") for name in unused_names)


def test_upsert_rejects_mismatched_table_definition(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), SCHEMA, ["k"]).upsert(
        make_dataframe(spark, [], SCHEMA)
    )
    with pytest.raises(ValueError, match="another schema or key"):
        KeyedTable(spark, str(tmp_path), SCHEMA, ["x"]).upsert(
            make_dataframe(spark, [], SCHEMA)
        )


@pytest.mark.parametrize(
    "value",
    [
        0.1,
        -1e-300,
        -INF,
        None,
        "it's \\ ${spark.master} __THIS__",
        "装修\n",
        [1.5, None],
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value
