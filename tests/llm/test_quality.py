import random
import re
from collections import Counter

import pytest

from factorloom.llm.jobs import quality_verdicts
from factorloom.llm.quality import (
    AGAINST,
    FOR,
    RULES,
    Rule,
    filter_by_quality,
    fit_label_model,
    measure_texts,
    score_quality,
)
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_prose,
    read_sample_rows,
    read_sample_texts,
    with_conflicting_columns,
    words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text):
    text = text or ""
    tokens = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    windows = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        i + offset
        for i, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    phrase = words(1, 9)
    at_threshold = " ".join(phrase + words(2, 42) + phrase)
    boundary_texts = [
        "a " * 8,
        "a " * 9,
        "a\n\n \n \na\na\r\n#<b>\n#<b>",
        at_threshold,
        at_threshold.replace(" ", "", 1),
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *boundary_texts,
                make_prose(3, 19),
                make_prose(3, 20),
                make_prose(4, 60_000) + " b" * 12,
            ]
        )
    )
    actual = collect_by_doc_id(score_quality(documents(spark, texts)), *METRIC_COLUMNS)
    assert actual == {
        doc_id: reference_quality_metrics(text) for doc_id, text in texts.items()
    }


def test_rules_handle_non_latin_short_words_sentence_boundaries_and_words_with_digits(
    spark,
):
    # All four texts are synthetic; the last is deliberately corrupted.
    texts = {
        0: "Кот спит на окне и не видит нас.",
        1: "Γάτα και σκύλος με το παιδί.",
        2: "Version 3.14.1 lies on www.example.org today. Really?",
        3: "th3 qu1ck br0wn f0x jumps",
    }
    scores = score_quality(documents(spark, texts))
    counts = collect_by_doc_id(scores, "n_short_words", "n_sentences", "n_plain_words")
    assert counts == {0: (3, 1, 8), 1: (3, 1, 6), 2: (1, 2, 5), 3: (0, 0, 1)}
    votes = {
        doc_id: dict(zip(RULES, doc_votes, strict=True))
        for doc_id, doc_votes in collect_by_doc_id(scores, "votes").items()
    }
    assert (
        votes[0]["function_words"],
        votes[1]["function_words"],
        votes[3]["plain_words"],
    ) == (FOR, FOR, AGAINST)


def test_expectation_maximisation_recovers_true_accuracies():
    rng = random.Random(0)
    accuracy_on_good = [0.95, 0.9, 0.8, 0.7, 0.5]
    accuracy_on_bad = [0.9, 0.6, 0.85, 0.75, 0.5]

    def sample_votes(label):
        accuracies = accuracy_on_good if label == 1 else accuracy_on_bad
        return tuple(
            0 if rng.random() < 0.3 else label if rng.random() < accuracy else -label
            for accuracy in accuracies
        )

    model = fit_label_model(
        Counter(sample_votes(1 if rng.random() < 0.7 else -1) for _ in range(60_000)), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        accuracy_on_good + accuracy_on_bad, abs=0.02
    )


def test_documents_are_rejected_by_rule_consensus_not_by_one_noisy_rule(spark):
    good_texts = {seed: make_prose(seed, 150) for seed in range(80)}
    # Synthetic low-quality texts: all caps with exclamation marks, and pipe-delimited lists.
    bad_texts = {
        seed: make_prose(seed, 150).upper().replace(" ", "!! ")
        for seed in range(80, 90)
    }
    bad_texts |= {seed: " | ".join(words(seed, 90)) for seed in range(90, 100)}
    scores = score_quality(
        documents(spark, good_texts | bad_texts),
        {"coin": Rule("doc_id % 2", "= 0", "= 1"), **RULES},
    )
    assert scores.where(f"kept AND votes[0] = {AGAINST}").count() == 40
    assert collect_by_doc_id(scores, "kept") == dict.fromkeys(
        good_texts, True
    ) | dict.fromkeys(bad_texts, False)


def test_filter_evaluates_each_row_on_its_own_text(spark, either_plan):
    good_text = make_prose(1, 100)
    rows = [
        (1, good_text),
        (1, good_text),
        (1, "short"),
        (None, good_text),
        (None, None),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered = filter_by_quality(docs)
    assert filtered.dtypes == docs.dtypes
    assert collect_rows(filtered.select("doc_id", "text", "kept")) == [
        (doc_id, good_text, "mine") for doc_id in (None, 1, 1)
    ]


def test_empty_table(spark):
    assert (
        score_quality(documents(spark, {})).collect()
        == filter_by_quality(documents(spark, {})).collect()
        == []
    )


def test_measure_texts_uses_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        measure_texts(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_job_agrees_with_held_out_labels(spark, sample_dir):
    actual = collect_by_doc_id(
        quality_verdicts(spark, sample_dir), *METRIC_COLUMNS, "kept"
    )
    expected = {
        doc_id: reference_quality_metrics(text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == expected
    labels = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if not expected[row["doc_id"]][-1]
    ]
    confusion = Counter((row["quality"], actual[row["doc_id"]][-1]) for row in labels)
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )
