"""Tests that operators compose on a custom supplier-by-month panel outside the standard tables."""

import pytest
from pyspark.sql import functions as F

from factorloom.functions.calendar import month_end
from factorloom.operators.groups import with_group_aggregates
from factorloom.operators.metrics import evaluate
from factorloom.operators.outliers import OutlierRule, treat_outliers
from factorloom.operators.prices import with_forward_returns
from factorloom.operators.splits import YearSplit, with_split


def test_mean_reversion_of_supplier_prices(spark, tiny_dir):
    prices = (
        spark.read.parquet(f"{tiny_dir}/lineitem.parquet")
        .groupBy("l_suppkey", month_end("l_shipdate").alias("month"))
        .agg(F.avg("l_extendedprice").alias("price"))
    )
    panel = with_forward_returns(
        prices, [1], instrument="l_suppkey", date="month", price="price"
    )
    panel = with_group_aggregates(panel, ["month"], level=F.avg("price"))
    panel = with_split(
        panel.withColumn("signal", F.expr("level / price - 1")),
        "month",
        YearSplit(2000),
    )
    clipped, bounds = treat_outliers(
        panel, ["signal"], OutlierRule("MAD"), fit_on=panel.where("split = 'train'")
    )
    scores = evaluate(
        clipped,
        "fwd_1m",
        "signal",
        metric="all",
        date="month",
        by=["split"],
        missing="drop",
    )

    assert tuple(bounds.select("lower_bound", "upper_bound").first()) == pytest.approx(
        (-0.705839, 0.687020), abs=1e-6
    )
    assert {split: tuple(metrics) for split, *metrics in scores.collect()} == {
        "train": pytest.approx((360, 36, 0.070104, 0.513280, 1.199449), abs=1e-6),
        "valid": pytest.approx((238, 24, 0.051683, 0.381652, 0.971886), abs=1e-6),
        "test": pytest.approx((217, 22, 0.364342, 0.443601, 1.375835), abs=1e-6),
    }
