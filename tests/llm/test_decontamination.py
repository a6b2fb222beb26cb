import re

import pytest

from factorloom.llm.decontamination import decontaminate, find_contamination
from factorloom.llm.jobs import benchmark_overlap
from factorloom.llm.words import window_hashes
from factorloom.plans.catalog import sql_definition
from tests.helpers import (
    assert_same_table,
    make_dataframe,
    get_physical_plan,
    collect_rows,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    assign_doc_ids,
    run_corpus_sql,
    with_conflicting_columns,
    words,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"

LONG_ITEM = words(1, 30)
ITEMS = [
    (2, " ".join(LONG_ITEM)),
    (10, " ".join(LONG_ITEM[5:15])),
    (10, "Two-words"),
    (3, "ONE"),
    (3, "ONE"),
    (4, "again and " * 7),
    (5, None),
    (6, "?!"),
    (None, "中文"),
]
TEXTS = assign_doc_ids(
    [
        *EDGE_CASE_TEXTS,
        "start " + ",\n".join(LONG_ITEM).replace("ba", "BA") + " end",
        " ".join(LONG_ITEM[:9]),
        " ".join(LONG_ITEM[9:18]),
        " ".join([*LONG_ITEM[:10], "gap", *LONG_ITEM[20:]]),
        " ".join([*words(2, 200_000), *LONG_ITEM[3:16]]),
    ]
)


def brute_force_window_hits(text):
    def tokenise(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    doc_tokens = tokenise(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in ITEMS:
        item_tokens = tokenise(item_text)
        width = min(len(item_tokens), 10)
        ngrams = {
            tuple(item_tokens[start : start + width])
            for start in range(len(item_tokens) - width + 1)
        } - {()}
        for start in range(len(doc_tokens) - width + 1):
            if tuple(doc_tokens[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    return (
        len(doc_tokens),
        len(hit_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_find_contamination_matches_brute_force(spark, block_bytes):
    result_df = find_contamination(
        documents(spark, TEXTS),
        make_dataframe(spark, ITEMS, BENCHMARK_SCHEMA),
        block_bytes=block_bytes,
    )
    expected = {doc_id: brute_force_window_hits(text) for doc_id, text in TEXTS.items()}
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids") == expected


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        "factorloom.llm.decontamination.window_hashes",
        lambda *args: window_hashes(*args) % 3,
    )
    texts = {doc_id: text for doc_id, text in TEXTS.items() if len(text or "") < 1000}
    result_df = find_contamination(
        documents(spark, texts), make_dataframe(spark, ITEMS, BENCHMARK_SCHEMA)
    )
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids") == {
        doc_id: brute_force_window_hits(text) for doc_id, text in texts.items()
    }


def test_removing_documents_or_spans_preserves_other_columns(spark):
    rows = [
        (1, "é two, WORDS é one"),
        (2, None),
        (3, "clean"),
        (3, "clean"),
        (None, "one"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = make_dataframe(spark, ITEMS, BENCHMARK_SCHEMA)
    filtered_df = decontaminate(docs, benchmark)
    trimmed_df = decontaminate(docs, benchmark, remove="spans")
    assert filtered_df.dtypes == trimmed_df.dtypes == docs.dtypes
    assert collect_rows(filtered_df.select("doc_id", "spans")) == [
        (2, "mine"),
        (3, "mine"),
        (3, "mine"),
    ]
    expected = [
        (None, "", 0),
        (1, "é  é ", 5),
        (2, None, 0),
        (3, "clean", 5),
        (3, "clean", 5),
    ]
    assert collect_rows(trimmed_df.select("doc_id", "text", "n_chars")) == expected
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, {}), make_dataframe(spark, ITEMS, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, {1: "one"}), make_dataframe(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids") == {
        1: (1, 0, [])
    }


def test_job_matches_sql_definition(spark, tiny_dir):
    expected = run_corpus_sql(sql_definition(benchmark_overlap), tiny_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(benchmark_overlap(spark, tiny_dir).toArrow(), expected)
