"""Tests that lookup joins broadcast only tables whose measured size is small, and salt skewed keys otherwise."""

from pyspark.sql import functions as F

from factorloom.models.training import repartition_for_training
from factorloom.operators.groups import Lookup, find_skewed_keys, lookup_join
from factorloom.operators.latest import latest_per_key
from factorloom.runtime import MAX_BROADCAST_BYTES
from tests.helpers import configured, make_dataframe, get_physical_plan, collect_rows


def test_lookup_join_is_null_safe_and_preserves_rows(spark, either_plan):
    df = make_dataframe(spark, [(1,)] * 20 + [(None,)] * 20 + [(2,), (3,)], "k int")
    lookup_df = make_dataframe(
        spark,
        [(1, "one"), (None, "none"), (2, "two"), (4, "four")],
        "k bigint, name string",
    )
    matched = [(None, "none")] * 20 + [(1, "one")] * 20 + [(2, "two")]
    assert collect_rows(lookup_join(df, lookup_df, ["k"])) == [*matched, (3, None)]
    assert collect_rows(lookup_join(df, lookup_df, ["k"], "inner")) == matched


def test_lookup_with_large_values_is_not_broadcast(spark):
    df = spark.range(10)
    with configured(spark, {MAX_BROADCAST_BYTES: "10000"}):
        for length, join_strategy in [
            (10, "BroadcastHashJoin"),
            (5000, "SortMergeJoin"),
        ]:
            lookup_df = spark.range(3).selectExpr(
                "id", f"map(1, array(struct(repeat('x', {length})))) AS nested"
            )
            assert join_strategy in get_physical_plan(
                lookup_join(df, lookup_df, ["id"])
            )


def test_duplicate_rows_of_skewed_key_are_spread_across_partitions(
    spark, large_table_plans
):
    duplicates_df = spark.range(0, 8000, 1, 8).select(F.lit(1).alias("k"))
    joined_df = lookup_join(
        Lookup.of(duplicates_df).table,
        make_dataframe(spark, [(1, "one")], "k int, name string"),
        ["k"],
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) <= 3000


def test_skewed_key_from_single_input_partition_is_spread_across_partitions(
    spark, large_table_plans
):
    df = Lookup.of(spark.range(0, 8000, 1, 1).withColumn("k", F.lit(1))).table
    joined_df = lookup_join(
        df, make_dataframe(spark, [(1, "one")], "k int, name string"), ["k"]
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 2500
    )


def test_skewed_keys_are_salted_in_proportion_to_row_count(spark, large_table_plans):
    # Key 0 has a third of the rows, 2,000 keys have 19 each, and 2,000 more have one.
    key = F.expr(
        "CASE WHEN id < 20000 THEN 0 WHEN id < 58000 THEN 1 + id % 2000 ELSE id END"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "750",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with configured(spark, shuffle_conf):
        salt_counts = dict(find_skewed_keys(spark.range(60_000), key).collect())
    assert salt_counts == {0: 2000} | dict.fromkeys(range(1, 2001), 2)


def test_keys_with_few_rows_relative_to_partition_size_are_not_salted(
    spark, large_table_plans
):
    assert find_skewed_keys(spark.range(60_000), F.col("id") % 1000) is None
    assert find_skewed_keys(spark.range(0), F.col("id")) is None


def test_salted_lookup_is_not_broadcast(spark, large_table_plans):
    df = spark.range(100).selectExpr("id % 2 AS k")
    lookup_df = spark.range(2).selectExpr("id AS k", "id AS v")
    assert "SortMergeJoin" in get_physical_plan(lookup_join(df, lookup_df, ["k"]))


def test_duplicate_training_rows_are_spread_across_partitions(spark, large_table_plans):
    duplicates_df = Lookup.of(
        spark.range(0, 6400, 1, 64).select(F.lit(1.0).alias("x"))
    ).table
    partition_sizes = (
        repartition_for_training(duplicates_df, 6400, rows_per_task=3200)
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert sum(partition_sizes) == 6400
    assert min(partition_sizes) >= 1600


def test_latest_per_key_keeps_latest_row_even_with_null_values(spark):
    df = make_dataframe(
        spark,
        [("a", 1, 5.0), ("a", 2, None), ("a", 2, None), ("b", 1, 7.0)],
        "k string, v int, x double",
    )
    assert collect_rows(latest_per_key(df, ["k"], ["v"])) == [
        ("a", 2, None),
        ("b", 1, 7.0),
    ]
