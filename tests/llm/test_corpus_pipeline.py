import pytest

import corpus_pipeline
from tests.helpers import make_dataframe
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_prose,
    with_conflicting_columns,
)

QUESTION = make_prose(900, 24)


def write_data_dir(spark, folder, rows):
    with_conflicting_columns(
        make_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    ).write.parquet(str(folder / "documents.parquet"))
    make_dataframe(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {doc_id: make_prose(doc_id, 200) for doc_id in range(30)} | {
        30: make_prose(30, 30_000)
    }
    # The low-quality text and the password are synthetic test data.
    dirty_texts = {
        40: make_prose(40, 200).replace(" ", "### "),
        41: clean_texts[3],
        42: clean_texts[4] + " And one more.",
        43: f"{make_prose(43, 200)} {QUESTION}",
        44: f"{make_prose(44, 200)} password=correct-horse",
    }
    texts = [
        *(clean_texts | dirty_texts).items(),
        *enumerate(EDGE_CASE_TEXTS, 50),
        (5, clean_texts[5]),
        (None, make_prose(45, 200)),
    ]
    rows = [
        (doc_id, text, None, [None, "a"][(doc_id or 0) % 2], None)
        for doc_id, text in texts
    ]
    output_dir = tmp_path / "output"
    mix_rows = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, rows), output_dir=str(output_dir)
    ).collect()

    source_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    stage_dfs = [
        spark.read.parquet(str(output_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == source_df.dtypes for stage_df in stage_dfs)
    texts_by_stage = [
        {row.doc_id: row.text for row in stage_df.collect()} for stage_df in stage_dfs
    ]
    assert [set(texts) ^ set(clean_texts) for texts in texts_by_stage] == [
        {41, 42, 43, 44, None},
        {43, 44},
        {44},
        {44},
    ]
    assert texts_by_stage[-1] == clean_texts | {
        44: dirty_texts[44].replace("correct-horse", "[REDACTED]")
    }
    assert all(row.text == texts_by_stage[-1][row.doc_id] for row in mix_rows)
    assert sorted(row.epoch for row in mix_rows if row.doc_id == 1) == [0, 1, 2]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_returns_empty_mix_without_valid_documents(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, rows)).collect()
        == []
    )
