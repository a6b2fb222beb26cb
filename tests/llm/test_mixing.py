import random
from collections import Counter

import numpy as np
import pytest

from factorloom.llm.jobs import curriculum_mix
from factorloom.llm.mixing import Curriculum, mix_sources, plan_mix
from tests.helpers import configured, make_dataframe, collect_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    read_sample_rows,
    with_conflicting_columns,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def corpus(spark, docs_per_source, n_words=10):
    sources = [
        source for source, count in docs_per_source.items() for _ in range(count)
    ]
    return make_dataframe(
        spark,
        [(doc_id, "word " * n_words, source) for doc_id, source in enumerate(sources)],
        SOURCE_DOCUMENTS_SCHEMA,
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, either_plan):
    # In code point order, the weights are B=1, a=2, é=3, null=1. Source "a" exceeds its cap only after receiving the excess from "é".
    docs = corpus(spark, {"a": 20, "B": 100, "é": 2, None: 78})
    plan = plan_mix(docs, Curriculum([(2, 0), (2, 2), (2, 4)]))
    per_source = plan.selectExpr(
        "source", "target", "size * size(positions) AS taken"
    ).groupBy("source", "target")
    expected = [(None, 670, 670), ("B", 670, 670), ("a", 600, 600), ("é", 60, 60)]
    assert collect_rows(per_source.sum("taken")) == expected
    assert plan.selectExpr("max(size(positions))").first()[0] == 3


def test_mix_follows_cumulative_schedules_at_every_position(spark):
    schedules = {"early": (4, 1, 0, 0), "steady": (1, 1, 1, 1), "late": (0, 0, 2, 5)}
    docs = corpus(spark, {"early": 300, "steady": 500, "late": 200, "unscheduled": 50})
    mix = mix_sources(docs, Curriculum(schedules)).collect()
    assert [row.position for row in mix] == sorted(row.position for row in mix)
    assert [row.position for row in mix] == pytest.approx(
        10 * np.arange(len(mix)) + 5, abs=15
    )

    time_grid = np.linspace(0, 3, 30_001)
    cumulative_weights = {
        name: np.interp(time_grid, range(4), weights).cumsum()
        for name, weights in schedules.items()
    }
    total = sum(cumulative_weights.values())
    for name in schedules:
        expected = np.interp(
            np.arange(1, len(mix) + 1),
            total * 1050 / total[-1],
            cumulative_weights[name] * 1050 / total[-1],
        )
        assert np.cumsum([row.source == name for row in mix]) == pytest.approx(
            expected, abs=2
        )
    epochs = [row.epoch for row in mix if row.source == "late"]
    assert epochs == sorted(epochs) and Counter(epochs)[0] == 200 and max(epochs) == 2


def test_mix_plan_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    docs = make_dataframe(
        spark,
        [(n, "w " * rng.randrange(30), rng.choice("aaab")) for n in range(300)],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    curriculum = Curriculum([(1, 3), (2, 2)])
    expected = collect_by_doc_id(plan_mix(docs, curriculum), "positions")
    with configured(spark, {"spark.sql.shuffle.partitions": "300"}):
        assert (
            collect_by_doc_id(plan_mix(docs.repartition(5), curriculum), "positions")
            == expected
        )


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "blank"),
        (3, "w " * 300_000, "a"),
        (4, "w", "a"),
        (4, "w", "a"),
        (None, "w", "a"),
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, rows, SOURCE_DOCUMENTS_SCHEMA)
    )
    expected = {1: (0, 300_001), 2: (0, 0), 3: (300_000, 300_001), 4: (1, 300_001)}
    assert (
        collect_by_doc_id(plan_mix(docs, Curriculum([(1, 1)])), "size", "target")
        == expected
    )
    mix = mix_sources(docs, Curriculum([(1, 1)]))
    assert (
        mix.columns == [*docs.columns, "epoch"]
        and dict(mix.dtypes)["position"] == "double"
    )
    assert collect_rows(mix.select("doc_id", "epoch", "size")) == [
        (3, 0, "mine"),
        (4, 0, "mine"),
    ]


def test_empty_table(spark):
    assert (
        mix_sources(
            make_dataframe(spark, [], SOURCE_DOCUMENTS_SCHEMA), Curriculum([(1, 1)])
        ).collect()
        == []
    )


@pytest.mark.parametrize("schedules", [[], [(1,)], [(1, 1), (1, 1, 1)], [(1, -1)]])
def test_rejects_invalid_schedules(schedules):
    with pytest.raises(ValueError):
        Curriculum(schedules)


def test_job_samples_each_source_to_within_half_a_document_of_target(spark, sample_dir):
    docs = read_sample_rows(sample_dir)
    actual = collect_by_doc_id(
        curriculum_mix(spark, sample_dir), "size", "source_size", "target", "taken"
    )
    sizes = {row["doc_id"]: len(row["text"].encode().split()) for row in docs}
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted({row["source"] for row in docs}))
    }
    for source, weight in weights.items():
        ids = [row["doc_id"] for row in docs if row["source"] == source]
        target = sum(sizes.values()) * weight / sum(weights.values())
        for doc_id in ids:
            assert actual[doc_id][:3] == pytest.approx(
                (sizes[doc_id], sum(map(sizes.get, ids)), target)
            )
        assert (
            abs(sum(actual[doc_id][3] for doc_id in ids) - target)
            <= max(map(sizes.get, ids)) / 2
        )
