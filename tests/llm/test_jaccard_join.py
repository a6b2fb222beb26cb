from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from factorloom.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
    signatures,
)
from factorloom.llm.jobs import near_duplicate_components
from factorloom.plans.catalog import sql_definition
from tests.helpers import assert_same_table, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    assign_doc_ids,
    run_corpus_sql,
    with_conflicting_columns,
    words,
)


def brute_force_components(texts, similarity):
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        width = similarity.shingle_words
        return {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(
            str(similarity.threshold)
        ) * len(shingles[a] | shingles[b]):
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id])) for doc_id in texts
    }


def make_near_duplicate_texts():
    """Build near-duplicates above and below the threshold, a transitive chain, exact duplicates and shared boilerplate."""
    texts = [
        apply_random_edits(words(size, size), seed, seed % 6)
        for size in (12, 30, 64, 130)
        for seed in range(14)
    ]
    texts += [words(7, 200)[start : start + 100] for start in range(0, 60, 4)]
    texts += [words(8, 40)] * 12
    texts += [words(9, 60) + words(100 + seed, seed) for seed in range(25)]
    return assign_doc_ids([*map(" ".join, texts), *EDGE_CASE_TEXTS])


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.9, 1.0])
def test_sets_at_the_threshold_always_share_a_signature(threshold):
    pairs = []
    for union_size in range(1, 150):
        max_diff = int(union_size * (1 - Fraction(str(threshold))))
        for seed, offset in enumerate(
            [0, 0, 0, max_diff // 3, max_diff // 2, max_diff // 2]
        ):
            elements = [f"{seed}-{union_size}-{i}" for i in range(union_size)]
            pairs += [
                " ".join(elements[offset:]),
                " ".join(elements[: union_size - max_diff + offset]),
            ]
    keys, rows, _ = signatures(SimilarityConfig(1, threshold), pa.array(pairs))
    for row in range(0, len(pairs), 2):
        assert set(keys[rows == row]) & set(keys[rows == row + 1])


def test_unrelated_texts_share_no_signature():
    keys, _, _ = signatures(
        SimilarityConfig(),
        pa.array([" ".join(words(seed, 200)) for seed in range(200)]),
    )
    assert len(set(keys)) == len(keys)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 0.9), SimilarityConfig(5, 0.8, block_load=1500)]
)
def test_components_match_brute_force(spark, similarity):
    texts = make_near_duplicate_texts()
    actual = jaccard_components(documents(spark, texts), similarity)
    assert collect_by_doc_id(
        actual, "n_shingles", "component_id"
    ) == brute_force_components(texts, similarity)


def test_components_match_brute_force_with_tiling_and_salted_joins(
    spark, large_table_plans
):
    texts = assign_doc_ids(
        [" ".join(words(seed, 9, vocabulary=12)) for seed in range(50)]
    )
    similarity = SimilarityConfig(1, 0.8, block_load=900)
    actual = jaccard_components(documents(spark, texts), similarity)
    assert collect_by_doc_id(
        actual, "n_shingles", "component_id"
    ) == brute_force_components(texts, similarity)


def test_links_include_all_similar_pairs_and_map_exact_duplicates_to_original(spark):
    token_sets = dict(
        enumerate(
            map(
                set,
                sorted(
                    {
                        tuple(sorted(set(words(seed, 9, vocabulary=10))))
                        for seed in range(40)
                    }
                ),
            )
        )
    )
    texts = {doc_id: " ".join(tokens) for doc_id, tokens in token_sets.items()}
    jaccard_scores = {
        (b, a): len(token_sets[a] & token_sets[b]) / len(token_sets[a] | token_sets[b])
        for a, b in combinations(token_sets, 2)
    }
    expected = sorted(
        (*pair, score) for pair, score in jaccard_scores.items() if score >= 0.75
    )
    docs = documents(spark, texts | {100: texts[3], 101: texts[3], 102: "", 103: ""})
    assert collect_rows(
        jaccard_links(docs, SimilarityConfig(1, 0.75, block_load=1500))
    ) == [*expected, (100, 3, 1), (101, 3, 1)]


def test_drop_near_duplicates_handles_long_texts_duplicate_rows_and_conflicting_columns(
    spark,
):
    long_doc_words = words(1, 150_000)
    shared_prefix_text = " ".join(long_doc_words[:100_000] + words(2, 50_000))
    rows = [
        (4, " ".join(long_doc_words)),
        (2, " ".join(apply_random_edits(long_doc_words, 1, 50))),
        (3, shared_prefix_text),
        (None, "a"),
        (7, None),
        (8, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, "a b"), (5, "a b"), (6, "A  b")])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_rows(deduplicated.select("doc_id", "other_id")) == [
        (doc_id, "mine") for doc_id in (2, 3, 5, 7, 8)
    ]


def test_empty_table(spark):
    assert jaccard_components(documents(spark, {})).collect() == []


def test_job_matches_sql_definition(spark, tiny_dir):
    expected = run_corpus_sql(sql_definition(near_duplicate_components), tiny_dir)
    assert_same_table(near_duplicate_components(spark, tiny_dir).toArrow(), expected)
