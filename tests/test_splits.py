"""Boundary tests for year-based train/validation/test splits."""

from collections import Counter
from datetime import datetime
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException

from factorloom.operators.splits import (
    SPLIT_NAMES,
    YearSplit,
    split_periods,
    with_split,
)
from tests.helpers import make_dataframe, collect_rows

TIMESTAMPS = [
    *(datetime(year, 1, 1) for year in range(1998, 2023)),
    datetime(2019, 12, 31, 23, 59, 59),
    None,
]


@pytest.mark.parametrize(
    ("train_years", "valid_years", "expected"),
    [
        (None, 2, [20, 3, 2, 2]),
        (0, 2, [20, 3, 2, 2]),
        (3, 2, [3, 3, 2, 19]),
        (30, 2, [16, 3, 2, 6]),
        (None, None, [23, 0, 2, 2]),
        (None, 0, [23, 0, 2, 2]),
        (None, -1, [23, 0, 2, 2]),
    ],
)
def test_split_sizes(spark, train_years, valid_years, expected):
    df = make_dataframe(
        spark, [(timestamp,) for timestamp in TIMESTAMPS], "at timestamp_ntz"
    )
    sizes = Counter(
        row.split
        for row in with_split(
            df, "at", YearSplit(2020, train_years, valid_years)
        ).collect()
    )
    assert [sizes[split] for split in (*SPLIT_NAMES, None)] == expected


def test_parses_date_strings_and_reports_invalid_values(spark):
    df = make_dataframe(spark, [("2017/12/31",), ("20180101",), ("NaT",)], "at string")
    assert collect_rows(with_split(df, "at", YearSplit(2020))) == [
        ("2017/12/31", "train"),
        ("20180101", "valid"),
        ("NaT", None),
    ]
    with pytest.raises(SparkRuntimeException, match="not a date: '2021-02-30'"):
        with_split(
            make_dataframe(spark, [("2021-02-30",)], "at string"), "at", YearSplit(2020)
        ).collect()


def test_split_periods_matches_year_split(spark):
    settings = list(
        product([2020], [None, -1, 0, 3, 30], [None, -1, 0, 2], [None, 0, 1])
    )
    schema = "test_start_year int, train_year_span int, valid_year_span int, test_year_span int"
    for *split_args, split, start_year, end_year in split_periods(
        make_dataframe(spark, settings, schema)
    ).collect():
        assert YearSplit(*split_args).years(split) == (start_year, end_year)
