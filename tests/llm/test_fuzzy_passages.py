import random
import re
import time
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm import seed_contexts
from factorloom.llm.alignment import (
    Match,
    align_chain,
    find_collinear_chains,
    edit_distance,
    extend_exact_matches,
)
from factorloom.llm.fuzzy_passages import find_passages, remove_passages
from factorloom.llm.jobs import repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    read_sample_texts,
    with_conflicting_columns,
    words,
)

SHORT_SEQUENCES = st.lists(st.integers(0, 2), max_size=9)
MATCHES = st.lists(
    st.builds(Match, st.integers(0, 60), st.integers(0, 60), st.integers(1, 9)),
    min_size=1,
    max_size=12,
)


def reference_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def split(data):
    return re.findall(rb"[0-9a-z\x80-\xff]+", data.lower())


@settings(max_examples=500)
@given(SHORT_SEQUENCES, SHORT_SEQUENCES)
def test_edit_distance(a, b):
    assert edit_distance(a, b) == reference_edit_distance(a, b)


@settings(max_examples=300)
@given(MATCHES)
def test_first_chain_has_highest_score(matches):
    def gaps(a, b):
        return b.start - a.start - a.length, b.source_start - a.source_start - a.length

    @cache
    def best_score_ending_at(b):
        return b.length + max(
            [
                0,
                *(
                    best_score_ending_at(a) - sum(gaps(a, b)) / 4
                    for a in matches
                    if min(gaps(a, b)) >= 0
                ),
            ]
        )

    chains = find_collinear_chains(matches, gap_cost=0.25)
    assert sorted(index for chain in chains for index in chain) == list(
        range(len(matches))
    )
    best_chain = [matches[index] for index in chains[0]]
    gap_lengths = [
        gap
        for a, b in zip(best_chain, best_chain[1:], strict=False)
        for gap in gaps(a, b)
    ]
    assert min(gap_lengths, default=0) >= 0
    assert sum(match.length for match in best_chain) - sum(gap_lengths) / 4 == max(
        map(best_score_ending_at, matches)
    )


def test_resolved_batch_extensions_match_full_alignment():
    pairs = [
        (words(seed, 40, 30), apply_random_edits(words(seed, 40, 30), seed, seed % 30))
        for seed in range(200)
    ]
    sizes = np.array([list(map(len, pair)) for pair in pairs])
    hashes = np.unique(
        [word for pair in pairs for text in pair for word in text], return_inverse=True
    )[1]
    starts = np.cumsum(sizes).reshape(sizes.shape) - sizes
    lengths, is_resolved = extend_exact_matches(
        hashes.astype(np.uint64), *starts.T, sizes.min(axis=1)
    )
    assert 0 < is_resolved.sum() < len(pairs)
    for i in np.flatnonzero(is_resolved):
        assert align_chain(*pairs[i], [Match(0, 0, 0)])[-1] == (
            0,
            lengths[i],
            0,
            lengths[i],
            0,
        )


def test_finds_edited_passages_and_ignores_short_or_reordered_ones(spark, either_plan):
    first, second = words(1, 120), words(2, 70)
    reordered = [word for i in range(110, -1, -10) for word in first[i : i + 10]]
    positives = {
        seed: apply_random_edits(first, seed, seed - 10) for seed in range(10, 25)
    }
    positives |= {
        30: first[:50],
        31: second + words(3, 90) + first,
        32: second + words(4, 9) + second,
    }
    negatives = {
        40: first[:49],
        41: reordered,
        42: apply_random_edits(first, 42, 70),
        43: [],
    }
    texts = {0: " ".join(first + words(5, 90) + second)}
    for doc_id, body in (positives | negatives).items():
        texts[doc_id] = (
            " ".join(words(100 + doc_id, 40))
            + " | "
            + ",\n".join(body)
            + " | "
            + f"end{doc_id}"
        )

    passages = find_passages(documents(spark, texts)).collect()
    assert sorted(row.doc_id for row in passages if row.source_id == 0) == sorted(
        [*positives, 31, 32]
    )
    assert {row.doc_id for row in passages} == set(positives)
    for row in passages:
        passage_words = split(texts[row.doc_id].encode()[row.start : row.stop])
        source_words = split(
            texts[row.source_id].encode()[row.source_start : row.source_stop]
        )
        assert row.n_words == len(passage_words) >= 50 and row.identity >= 0.8
        assert row.n_edits == reference_edit_distance(passage_words, source_words)
        if row.doc_id < 30 and row.source_id == 0:
            assert row.n_words == pytest.approx(len(positives[row.doc_id]), abs=8)


def test_finds_passage_when_all_its_ngrams_occur_in_earlier_documents(spark):
    passage = words(1, 60)
    ngram_texts = {i: " ".join(passage[i : i + 9]) for i in range(len(passage) - 8)}
    passage_texts = {
        doc_id: " ".join(words(doc_id, 30) + passage + words(doc_id + 50, 30))
        for doc_id in (100, 101)
    }
    actual = find_passages(documents(spark, ngram_texts | passage_texts)).collect()
    assert [
        (row.doc_id, row.source_id, row.n_words, row.n_edits) for row in actual
    ] == [(101, 100, 60, 0)]


@pytest.mark.parametrize(("n_decoys", "block_rows"), [(1, 8192), (12, 30)])
def test_edited_passage_matches_source_regardless_of_decoy_count(
    spark, monkeypatch, n_decoys, block_rows
):
    monkeypatch.setattr(seed_contexts, "_BLOCK_ROWS", block_rows)
    passage = words(1, 60)
    edited = [f"new{i}" if i in (20, 40) else word for i, word in enumerate(passage)]
    bodies = dict(enumerate([passage[i : i + 9] for i in range(52)] * n_decoys)) | {
        1000: passage,
        1001: edited,
    }
    texts = {
        doc_id: " ".join([f"a{doc_id}"] * 30 + body + [f"z{doc_id}"] * 30)
        for doc_id, body in bodies.items()
    }
    assert collect_by_doc_id(
        find_passages(documents(spark, texts)), "source_id", "n_words", "n_edits"
    ) == {1001: (1000, 60, 2)}


def test_batched_context_comparison_finds_all_passages(spark, monkeypatch):
    texts = {
        doc_id: " ".join(words(doc_id, 50) + ["again"] * 30)
        for doc_id in range(200, 208)
    }
    for seed in range(6):
        edited = [
            f"new{i}" if i % 5 == 4 else word for i, word in enumerate(words(seed, 54))
        ]
        texts |= {seed: " ".join(words(seed, 54)), 100 + seed: " ".join(edited)}
    for name, value in {
        "_FEW_WORDS": 0,
        "_SMALLEST_INSTALMENT": 350,
        "_BLOCK_ROWS": 60,
    }.items():
        monkeypatch.setattr(seed_contexts, name, value)
    original_checkpoint = seed_contexts.checkpoint
    first_columns = []
    monkeypatch.setattr(
        seed_contexts,
        "checkpoint",
        lambda df: first_columns.append(df.columns[0]) or original_checkpoint(df),
    )
    actual = collect_by_doc_id(
        find_passages(documents(spark, texts)), "source_id", "n_words", "n_edits"
    )
    assert actual == {100 + seed: (seed, 54, 10) for seed in range(6)}
    assert first_columns.count("own_id") > 3


def collect_windows_and_context_count(spark, monkeypatch, texts):
    """Search tokenized texts with no known passages; return the similar windows and the shuffled context count."""
    original_tiled = seed_contexts._tiled
    tiled_dfs = []
    docs = documents(
        spark, {doc_id: " ".join(tokens) for doc_id, tokens in texts.items()}
    ).select("doc_id", "text")
    known_passages = spark.createDataFrame(
        [], "doc_id bigint, start bigint, stop bigint"
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            seed_contexts,
            "_tiled",
            lambda *args: tiled_dfs.append(original_tiled(*args)) or tiled_dfs[-1],
        )
        windows = seed_contexts.find_similar_windows(
            docs, 1, known_passages, seed_contexts.WindowConfig(50, 0.8, 4)
        )
    return sorted(windows.collect()), sum(df.count() for df in tiled_dfs)


def test_common_line_is_shuffled_as_one_context_and_isolated_phrase_is_skipped(
    spark, monkeypatch
):
    line, phrase = words(1000, 16), words(1001, 6)
    texts = {
        doc_id: words(doc_id, 70) + line + words(100 + doc_id, 70) + phrase
        for doc_id in range(40)
    }
    texts[40] = [
        f"new{i}" if i < 70 and i % 4 == 1 else word
        for i, word in enumerate(texts[7][:86])
    ]
    windows, n_contexts = collect_windows_and_context_count(spark, monkeypatch, texts)
    assert {(row.own_id, row.source_id) for row in windows} == {(40, 7)}
    assert n_contexts <= 2 * len(texts)


def test_non_query_contexts_are_shuffled_once_regardless_of_block_count(
    spark, monkeypatch
):
    monkeypatch.setattr(seed_contexts, "_BLOCK_ROWS", 50)
    repetitive_words = [
        word for i in range(100) for word in ["again"] * 13 + [f"verse{i}"]
    ]
    texts = {0: repetitive_words, 1: words(1, 40) + ["again"] * 13, 2: ["alone"] * 1003}
    windows, n_contexts = collect_windows_and_context_count(spark, monkeypatch, texts)
    assert (windows, n_contexts) == ([], 1000 + 10 * 21)


def test_prefilters_keep_all_windows_in_repetitive_or_edited_text(spark, monkeypatch):
    rng, texts = random.Random(0), {}
    for seed in range(40):
        texts[seed] = [
            word
            for word in words(seed, 5, 6)
            for _ in range(rng.choice([1, 2, 9, 28, 44, 48]))
        ]
        texts[100 + seed] = (
            words(100 + seed, 30)
            + apply_random_edits(words(1000 + seed % 2, 60), seed, seed % 16)
            + words(seed, 30)
        )
    filtered, _ = collect_windows_and_context_count(spark, monkeypatch, texts)
    monkeypatch.setattr(seed_contexts, "_FEW_HOLDERS", 1 << 20)
    monkeypatch.setattr(
        seed_contexts, "_among_enough_seeds", lambda _, rows, numbers: rows >= 0
    )
    monkeypatch.setattr(
        seed_contexts,
        "_with_enough_codes",
        lambda min_count, codes, candidates: candidates,
    )
    assert filtered == collect_windows_and_context_count(spark, monkeypatch, texts)[0]
    assert {row.own_id // 100 for row in filtered} == {0, 1}


def test_find_passages_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    passages = find_passages(
        documents(spark, dict.fromkeys([1, 2], " ".join(words(1, 60))))
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert collect_by_doc_id(passages, "source_id", "n_words") == {2: (1, 60)}


def test_passage_stops_at_document_boundary_with_many_duplicates(spark):
    text = " ".join(words(1, 60))
    actual = collect_by_doc_id(
        find_passages(documents(spark, dict.fromkeys(range(30), text))),
        "stop",
        "source_stop",
        "n_words",
    )
    assert actual == dict.fromkeys(
        range(1, 30), (len(text.encode()), len(text.encode()), 60)
    )


def test_shared_word_filter_counts_repeats_and_keeps_pairs_at_threshold():
    contexts = np.arange(10, 10 + 3 * 124, dtype=np.uint16).reshape(3, 124)
    contexts[0, :60], contexts[1, :40], contexts[2, :20] = 5, 5, 5
    candidates = [(np.array([0, 0]), np.array([1, 2]))]
    ((_, source_indices),) = seed_contexts._filter_by_shared_words(
        seed_contexts.WindowConfig(50, 0.8, 4), contexts, candidates
    )
    assert source_indices.tolist() == [1]


def test_finds_passages_with_evenly_spaced_edits_down_to_min_identity(spark):
    texts, expected = {}, {}
    for seed, (n_words, step) in enumerate([(59, 6), (54, 5), (59, 4)] * 10):
        passage = words(seed, n_words)
        edited = [
            f"new{i}" if i % step == step - 1 else word
            for i, word in enumerate(passage)
        ]
        texts |= {seed: " ".join(passage), 100 + seed: " ".join(edited)}
        expected |= {100 + seed: (seed, n_words, n_words // step)} if step > 4 else {}
    at_threshold = [
        f"new{i}" if i % 5 == 2 else word for i, word in enumerate(words(99, 50))
    ]
    texts |= {99: " ".join(words(99, 50)), 199: " ".join(at_threshold)}
    expected[199] = (99, 50, 10)
    assert (
        collect_by_doc_id(
            find_passages(documents(spark, texts)), "source_id", "n_words", "n_edits"
        )
        == expected
    )


def test_finds_duplicate_when_earlier_document_has_its_halves_swapped(spark):
    texts = {}
    for base in range(0, 100, 10):
        a, b = words(base, 35), words(base + 1, 35)
        texts |= {
            base: " ".join(a + words(base + 2, 200) + b),
            base + 1: " ".join(b + a),
            base + 2: " ".join(b + a),
        }
    actual = collect_by_doc_id(
        find_passages(documents(spark, texts)), "source_id", "n_words", "n_edits"
    )
    assert actual == {base + 2: (base + 1, 70, 0) for base in range(0, 100, 10)}


def test_remove_passages_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(
    spark,
):
    long_text = " ".join(words(1, 150_000))
    repetitive_text = " ".join(words(2, 7) * 30)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                f"é {long_text}!",
                repetitive_text,
                f"{repetitive_text}.",
            ]
        )
    )
    docs = with_conflicting_columns(
        documents(spark, [*texts.items(), (14, long_text), (None, long_text)])
    )
    expected = texts | {15: "é !", 17: "."}
    assert collect_by_doc_id(remove_passages(docs), "text") == expected


def test_empty_table(spark):
    assert remove_passages(documents(spark, {})).collect() == []


def test_job_flags_all_long_exact_repeats_and_only_documents_with_repeats(
    spark, sample_dir
):
    texts = read_sample_texts(sample_dir)

    def find_docs_with_repeats(width):
        seen, doc_ids = set(), set()
        for doc_id in sorted(texts):
            tokens = split(texts[doc_id].encode())
            windows = {
                hash(tuple(tokens[i : i + width]))
                for i in range(len(tokens) - width + 1)
            }
            doc_ids |= {doc_id} if windows & seen else set()
            seen |= windows
        return doc_ids

    flagged = {
        doc_id
        for doc_id, n in collect_by_doc_id(
            repeated_passages(spark, sample_dir), "n_removed"
        ).items()
        if n
    }
    assert set() < find_docs_with_repeats(50) <= flagged <= find_docs_with_repeats(9)
