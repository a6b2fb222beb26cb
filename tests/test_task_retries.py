"""Large-table plans return complete results when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from factorloom.operators.groups import lookup_join
from factorloom.operators.quantiles import exact_quantiles
from factorloom.operators.ranking import with_running_totals
from tests.helpers import configured, make_dataframe, collect_rows

N_ROWS = 1000


@pytest.fixture
def flaky_rows(spark, large_table_plans):
    """Yield one large group. On every scan, the first attempt at partition 0 fails after emitting some rows."""

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch in batches:
            yield batch
            if task_context.partitionId() == 0 and task_context.attemptNumber() == 0:
                raise ConnectionError("task lost")

    df = spark.range(0, N_ROWS, 1, 4).withColumn("g", F.lit(1))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        yield df.mapInArrow(fail_first_attempt, df.schema)


def test_salted_join(spark, flaky_rows):
    joined = lookup_join(
        flaky_rows, make_dataframe(spark, [(1, "one")], "g int, name string"), ["g"]
    )
    assert collect_rows(joined) == [(row_id, 1, "one") for row_id in range(N_ROWS)]


def test_running_totals_across_partitions(flaky_rows):
    totals = with_running_totals(flaky_rows, ["g"], ["id"], {"n": F.lit(1)}).select(
        "id", "n", "n_total"
    )
    assert collect_rows(totals) == [
        (row_id, row_id + 1, N_ROWS) for row_id in range(N_ROWS)
    ]


def test_quantiles_by_selection(flaky_rows):
    assert collect_rows(exact_quantiles(flaky_rows, ["id"], [0.5])) == [
        ("id", N_ROWS, [(N_ROWS - 1) / 2])
    ]
