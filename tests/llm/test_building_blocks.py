import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from factorloom.llm.arrays import rolling_min
from factorloom.llm.components import connected_components
from factorloom.llm.corpus import merge_spans, deduplicate_by_id
from factorloom.llm.expressions import find_all, replace_spans
from factorloom.llm.shared_keys import Entries, Shared, summarise_shared_keys
from factorloom.llm.vector_sums import BLOCK_SCHEMA, to_blocks, sum_blocks
from factorloom.llm.words import NON_SPACE, ROW_BITS, Words, chunk_batches
from tests.helpers import configured, make_dataframe, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    with_conflicting_columns,
    words,
)


@settings(max_examples=200)
@given(st.lists(st.none() | st.text("aB \n\x00é😀", max_size=40), max_size=6))
def test_words_are_tokenised_and_hashed_as_lowercase_bytes(texts):
    tokens = Words(pa.array(texts, pa.string()), NON_SPACE)
    expected = [
        (row, word)
        for row, text in enumerate(texts)
        for word in (text or "").encode().lower().split()
    ]
    token_bytes = tokens.spelled(np.arange(len(tokens))).to_pylist()
    assert list(zip(tokens.rows, token_bytes, strict=True)) == expected
    assert (
        len(set(zip(token_bytes, tokens.hashes(), strict=True)))
        == len(set(token_bytes))
        == len(set(tokens.hashes()))
    )


@settings(max_examples=100)
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_rolling_min_matches_brute_force(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert rolling_min(np.array(values, int), width).tolist() == expected


def test_chunk_batches_preserves_rows_and_respects_row_limit():
    texts = [None] * 10_000 + ["x" * 2_000_000, "y"]
    chunks = list(chunk_batches([pa.record_batch({"text": texts})]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(chunk.num_rows for chunk in chunks) <= 1 << ROW_BITS


@pytest.mark.parametrize("direct_addresses", [1, 1000])
def test_shared_keys_report_first_occurrence_with_direct_and_indirect_routing(
    spark, monkeypatch, direct_addresses
):
    monkeypatch.setattr("factorloom.llm.parcels.MAX_DIRECT_ADDRESSES", direct_addresses)
    texts = assign_doc_ids(
        [
            " ".join(["hot", *words(seed, 12, 400), "own" * seed, "own" * seed])
            for seed in range(1, 40)
        ]
    )

    def extract_word_entries(chunk):
        tokens = Words(chunk, NON_SPACE)
        return Entries(
            tokens.hashes(),
            tokens.rows,
            np.arange(len(tokens)) - tokens.bounds[tokens.rows],
        )

    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        for position, word in enumerate(text.split()):
            inverted_index[word].append((doc_id, position))
    expected = [
        (*posting, *min(postings))
        for postings in inverted_index.values()
        if len(dict(postings)) > 1
        for posting in postings
    ]
    schema = ", ".join(f"{name} bigint" for name in Shared._fields)
    result_df = summarise_shared_keys(
        documents(spark, texts),
        extract_word_entries,
        100,
        lambda shared: shared._asdict(),
        schema,
    )
    assert collect_rows(result_df) == sorted(expected)


def test_connected_components_of_chain_star_and_clique(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    pairs = [
        *zip(chain, chain[1:], strict=False),
        *((50, n) for n in range(20, 40)),
        (1, 2),
        (2, 3),
        (1, 3),
        (1, 3),
    ]
    edges_df = make_dataframe(
        spark,
        [(max(pair), min(pair)) for pair in pairs],
        "doc_id bigint, other_id bigint",
    )
    expected = [
        (2, 1),
        (3, 1),
        *((n, 20) for n in [*range(21, 40), 50]),
        *((n, 100) for n in range(101, 160)),
    ]
    assert collect_rows(connected_components(edges_df)) == expected


def test_sum_blocks_aggregates_in_two_stages_with_many_partitions(spark):
    def generate_vector_blocks(batches):
        for batch in batches:
            for row_id in batch["id"].to_pylist():
                yield to_blocks(
                    np.eye(1, 10_000, 1000 * row_id)[0] + np.eye(1, 10_000, 9999)[0]
                )

    with configured(spark, {"spark.sql.shuffle.partitions": "600"}):
        total = sum_blocks(
            spark.range(4, numPartitions=4).mapInArrow(
                generate_vector_blocks, BLOCK_SCHEMA
            ),
            10_000,
        )
    assert {i: total[i] for i in np.flatnonzero(total)} == {
        0: 1,
        1000: 1,
        2000: 1,
        3000: 1,
        9999: 4,
    }


def test_find_all_returns_code_point_offsets(spark):
    texts = [*(text or "" for text in EDGE_CASE_TEXTS), "😀a" * 500, "a😀aa"]
    result_df = make_dataframe(spark, [[text] for text in texts], "text string").select(
        "text", find_all(F.col("text"), "[ax]+")
    )
    for text, matches in result_df.collect():
        assert [tuple(match) for match in matches] == [
            (*x.span(), x[0]) for x in re.finditer("[ax]+", text)
        ]


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    spans = [(6, 8), (0, 1), (3, 7), (4, 5), (8, 9), (11, 12), (11, 12)]
    spans_df = make_dataframe(
        spark, [(1, *span) for span in spans], "doc_id bigint, start int, stop int"
    )
    assert collect_rows(merge_spans(spans_df)) == [(1, 0, 1), (1, 3, 9), (1, 11, 12)]
    span_array_df = spans_df.agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )
    assert (
        span_array_df.select(
            replace_spans(F.lit("aébcdefghijk"), F.col("spans"), "_")
        ).first()[0]
        == "_éb_ij_"
    )


def test_deduplicate_by_id_keeps_max_text(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
        )
    )
    deduplicated_df = deduplicate_by_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df.select("doc_id", "text", "row")) == [
        (1, "b", "mine"),
        (2, None, "mine"),
    ]
