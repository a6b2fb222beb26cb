import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm.jobs import repeated_bytes
from factorloom.llm.suffix_dedup import (
    common_prefix_lengths,
    remove_repeated_bytes,
    suffix_array,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    assign_doc_ids,
    read_sample_texts,
    with_conflicting_columns,
    words,
)

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=60
).map(bytes)


def reference_window_dedup(texts, window=50):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, removed = [
            data[i : i + window] for i in range(len(data) - window + 1)
        ], bytearray(len(data))
        for i, content in enumerate(windows):
            if content in seen:
                removed[i : i + window] = b"\1" * window
        seen.update(windows)
        kept = bytes(
            byte
            for byte, is_removed in zip(data, removed, strict=True)
            if not is_removed
        )
        result[doc_id] = (
            len(data),
            sum(removed),
            [match.span() for match in re.finditer(b"\1+", removed)],
            kept,
        )
    return result


def make_overlapping_texts():
    base = " ".join(words(1, 120)).replace("ü", "u")
    texts = [" ".join(apply_random_edits(words(2, 80), seed, 3)) for seed in range(20)]
    texts += [f"<{n}>{base[7 * n : 7 * n + 47 + n % 6]}<{n}>" for n in range(30)]
    texts += [
        base,
        base,
        base[:50] + base[200:250],
        "é" * 40,
        "è" + "é" * 30 + "ê",
        "short",
        "short",
    ]
    return assign_doc_ids([*texts, *EDGE_CASE_TEXTS])


@settings(max_examples=300)
@given(SMALL_ALPHABET_BYTES | st.binary(min_size=1, max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(data):
    values = np.frombuffer(data, np.uint8)
    expected = sorted(range(len(data)), key=lambda i: data[i:])
    suffixes = suffix_array(values, len(data))
    if not data.endswith(b"\0"):
        assert suffixes.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffixes, suffixes[1:], strict=False)
    ]
    assert common_prefix_lengths(values, suffixes, len(data)).tolist() == [
        0,
        *expected_lcp,
    ]


@settings(max_examples=300)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 5))
def test_depth_limited_suffix_array_sorts_prefixes(data, depth):
    suffixes = suffix_array(np.frombuffer(data, np.uint8), depth).tolist()
    prefixes = [data[i : i + depth].ljust(depth, b"\0") for i in suffixes]
    assert prefixes == sorted(prefixes) and sorted(suffixes) == list(range(len(data)))


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(50, 1 << 18), (50, 400), (8, 2000)]
)
def test_dedup_matches_sliding_window_reference(spark, window, shard_bytes):
    texts = make_overlapping_texts()
    deduped_df = remove_repeated_bytes(documents(spark, texts), window, shard_bytes)
    assert collect_by_doc_id(
        deduped_df, "n_bytes", "n_removed", "spans", "kept"
    ) == reference_window_dedup(texts, window)


def test_dedup_handles_long_texts_duplicate_rows_and_conflicting_columns(
    spark, large_table_plans
):
    tokens = words(3, 25_000)
    texts = {
        2: " ".join(tokens),
        1: " ".join(apply_random_edits(tokens, 1, 9)),
        3: "ab" * 50_000,
        4: "ba" * 60_000 + "!",
        5: None,
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*texts.items(), (1, texts[1]), (None, texts[3])])
    )
    actual = collect_by_doc_id(
        remove_repeated_bytes(docs_df), "n_bytes", "n_removed", "spans", "kept"
    )
    assert actual == reference_window_dedup(texts)


def test_empty_table(spark):
    assert remove_repeated_bytes(documents(spark, {})).collect() == []


def test_job_reports_counts_and_sha256_of_deduplicated_text(spark, sample_dir):
    expected = {
        doc_id: (n_bytes, n_removed, len(spans), hashlib.sha256(kept).hexdigest())
        for doc_id, (n_bytes, n_removed, spans, kept) in reference_window_dedup(
            read_sample_texts(sample_dir)
        ).items()
    }
    assert (
        collect_by_doc_id(
            repeated_bytes(spark, sample_dir),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
