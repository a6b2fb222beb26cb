"""Tests for month arithmetic and for parsing dates and months from strings."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from factorloom.functions.calendar import (
    month_end,
    month_key,
    month_start,
    next_month,
    previous_month,
    stamp,
)
from factorloom.functions.parsing import parse_timestamp, parse_month
from tests.helpers import configured


def values(spark, *columns):
    return [
        None if value is None else str(value)
        for value in spark.range(1).select(*columns).first()
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2021-4", ["2021-03-01", "2021-03-31", "2021-05-01", "2021-05-31"]),
        ("2021-04-15", ["2021-03-01", "2021-03-31", "2021-05-01", "2021-05-31"]),
        ("2021-01", ["2020-12-01", "2020-12-31", "2021-02-01", "2021-02-28"]),
        ("2021-12", ["2021-11-01", "2021-11-30", "2022-01-01", "2022-01-31"]),
        ("2020-03", ["2020-02-01", "2020-02-29", "2020-04-01", "2020-04-30"]),
        ("2100-01", ["2099-12-01", "2099-12-31", "2100-02-01", "2100-02-28"]),
        ("2021-13", [None] * 4),
        ("", [None] * 4),
    ],
)
def test_previous_and_next_month_boundaries(spark, text, expected):
    month = parse_month(F.lit(text))
    boundaries = (
        boundary_fn(month, offset)
        for offset in (-1, 1)
        for boundary_fn in (month_start, month_end)
    )
    assert values(spark, *boundaries) == expected


def test_month_functions_ignore_day_of_month(spark):
    day = F.lit(date(2021, 3, 31))
    actual = values(
        spark,
        month_key(day),
        previous_month(day),
        next_month(day),
        next_month(day, 10),
        month_end(day),
    )
    assert actual == ["2021-03", "2021-02", "2021-04", "2022-01", "2021-03-31"]


def test_defaults_to_current_date_only_when_date_is_omitted(spark):
    today, month, start, now, null_month = values(
        spark,
        F.current_date(),
        month_key(),
        month_start(),
        stamp(),
        month_key(F.lit(None).cast("date")),
    )
    assert (month, start, now[:10], len(now), null_month) == (
        today[:7],
        f"{today[:7]}-01",
        today,
        19,
        None,
    )


def test_timestamp_in_dst_gap_is_preserved(spark):
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert values(spark, stamp(parse_timestamp(F.lit("2021/3/14 02:30:00")))) == [
            "2021-03-14 02:30:00"
        ]
