import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from factorloom.llm.jobs import secret_spans
from factorloom.llm.secret_scan import find_secrets, peak_entropy, redact_secrets
from tests.helpers import make_dataframe, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_prose,
    read_sample_texts,
    with_conflicting_columns,
)

# All credentials in this file are fake test values.
RANDOM_KEY = "q7Zp2LxV9cKd4TgB8nWs1YhR"
SECRET_PATTERN_TEXTS = [
    '😀 PassWord" : "hunter2hunter2" and api_key=short',
    "token=secret: abcdefghij",
    "apikey=" + "0a" * 16 + " " + "f" * 31,
    "secret = 'AKIA" + "A" * 12 + "' AKIA" + "B" * 11 + " AKIAAKIA" + "C" * 9,
    "toKen=abcdefghij passwd\t=abcdefghij",
    "token=abcdefgh\n" * 400,
]


def reference_secret_spans(text, whole=False):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_pattern_spans_match_python_regex_reference(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *SECRET_PATTERN_TEXTS,
                make_prose(1, 100_000) + SECRET_PATTERN_TEXTS[0],
            ]
        )
    )
    actual = collect_by_doc_id(
        find_secrets(documents(spark, texts), classes=()), "secrets"
    )
    assert actual == {
        doc_id: reference_secret_spans(text) for doc_id, text in texts.items()
    }


def test_incremental_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(0)
    tokens = [
        "".join(
            rng.choices(string.hexdigits[: rng.randint(1, 22)], k=rng.randint(8, 60))
        )
        for _ in range(60)
    ]
    df = make_dataframe(spark, [[token] for token in tokens], "run string")
    for token, peak in df.select(
        "run", peak_entropy(F.col("run"), string.hexdigits, 8)
    ).collect():
        assert peak == pytest.approx(
            max(entropy(token[i : i + 8]) for i in range(len(token) - 7)), abs=1e-9
        )


def test_flags_high_entropy_tokens_unless_allow_listed(spark):
    secrets = [RANDOM_KEY, "z1" * 3000 + RANDOM_KEY + "z1" * 50, "9f3c1a7be04d62c58e1b"]
    non_secrets = ["z1" * 30, RANDOM_KEY[:19]]
    allow_listed = [
        "3f2b8c1e-9a47-4d05-b6e3-7c18f0a95d24",
        "quickBrownFoxJumpsOverLazyDog",
        "org/quick-brown/fox_jumps/v2/LAZY",
        RANDOM_KEY + "EXAMPLE",
    ]
    docs = documents(
        spark,
        {
            n: f"é {token}."
            for n, token in enumerate([*secrets, *non_secrets, *allow_listed])
        },
    )
    expected = [[("entropy", 2, 2 + len(token))] for token in secrets] + [[]] * 6
    assert collect_by_doc_id(find_secrets(docs), "secrets") == dict(enumerate(expected))
    without_allow_list = collect_by_doc_id(find_secrets(docs, allow_list=()), "secrets")
    assert [bool(without_allow_list[n]) for n in range(9)] == [True] * 3 + [
        False
    ] * 2 + [True] * 4


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_text(spark):
    rows = [
        (1, f"😀 token={'9f3c1a7be04d62c5' * 2} {RANDOM_KEY}"),
        (2, None),
        (3, ""),
        (None, "fine"),
        (None, "fine"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    redacted = redact_secrets(docs, "#")
    assert redacted.dtypes == docs.dtypes
    expected = [
        (None, "fine", 4),
        (None, "fine", 4),
        (1, "😀 token=# #", 11),
        (2, None, 0),
        (3, "", 0),
    ]
    assert collect_rows(redacted.select("doc_id", "text", "n_chars")) == expected


def test_empty_table(spark):
    assert (
        find_secrets(documents(spark, {})).collect()
        == redact_secrets(documents(spark, {})).collect()
        == []
    )


def test_job_hashes_known_pattern_spans_without_python_udf_or_shuffle(
    spark, sample_dir
):
    result = secret_spans(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    actual = collect_by_doc_id(
        result, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    for doc_id, text in read_sample_texts(sample_dir).items():
        expected_spans = [
            "{}:{}:{}".format(*span)
            for span in reference_secret_spans(text, whole=True)
        ]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert actual[doc_id][:4] == (
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert set(expected_spans) <= set(actual[doc_id][4].split(","))


def test_job_assignment_span_includes_key_and_min_length_applies_only_to_value(
    spark, tmp_path
):
    texts = {1: '😀 my_Token = "' + "0a" * 16 + '"', 2: "password = 1234567", 3: None}
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = {1: "assign:5:46,hex:14:46", 2: "", 3: ""}
    expected = {
        doc_id: (spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in expected_spans.items()
    }
    assert (
        collect_by_doc_id(secret_spans(spark, str(tmp_path)), "spans", "base_sha256")
        == expected
    )
