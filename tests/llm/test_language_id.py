import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from factorloom.llm.jobs import document_languages
from factorloom.llm.language_id import NGrams, fit_language_model, identify_languages
from tests.helpers import make_dataframe, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
TRAINING = [
    ("The cat sat on the mat, and then it left.", "en"),
    ("Where is the other one?", "en"),
    ("Die Katze saß auf der Matte und ging dann.", "de"),
    ("Le chat était là, et puis il est parti.", "fr"),
]


def ngrams(text):
    padded = [
        f" {word} " for word in re.findall(r"[a-z\x80-\U0010ffff]+", text.lower())
    ]
    grams = (
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return Counter(gram for gram in grams if gram != " ")


def predict_without_hashing(text):
    if not any(character.isalpha() for character in text or ""):
        return "und", 0.0
    languages = sorted({lang for _, lang in TRAINING})
    vocabulary = ngrams(" ".join(sample for sample, _ in TRAINING))
    scores = []
    for language in languages:
        samples = [sample for sample, lang in TRAINING if lang == language]
        counts = ngrams(" ".join(samples))
        likelihoods = {
            gram: (counts[gram] + 0.1) / (counts.total() + 0.1 * len(vocabulary))
            for gram in vocabulary
        }
        scores.append(
            np.log(len(samples))
            + sum(
                n * np.log(likelihoods.get(gram, 1)) for gram, n in ngrams(text).items()
            )
        )
    return languages[np.argmax(scores)], pytest.approx(
        1 / np.exp(np.array(scores) - max(scores)).sum(), rel=1e-4
    )


def test_predictions_match_naive_bayes_without_hashing(spark):
    training = make_dataframe(
        spark, [*TRAINING, (None, "xx"), ("unlabelled", None)], LABELLED_SCHEMA
    )
    model = fit_language_model(with_conflicting_columns(training), NGrams(bits=20))
    mostly_german = "the cat " * 2000 + "die Katze " * 100_000
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "a", "ÉTAIT", "12 der", "2024 €", mostly_german])
    )
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, texts)), model
    )
    assert collect_by_doc_id(predictions, "lang_pred", "score") == {
        doc_id: predict_without_hashing(text) for doc_id, text in texts.items()
    }


def test_breaks_ties_alphabetically_and_classifies_every_row(spark):
    model = fit_language_model(
        make_dataframe(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    )
    predictions = identify_languages(
        documents(spark, [(None, "same"), (1, "same"), (1, "same")]), model
    )
    assert collect_rows(predictions) == [(None, "a", 0.5), (1, "a", 0.5), (1, "a", 0.5)]


def test_empty_tables(spark):
    untrained_model = fit_language_model(make_dataframe(spark, [], LABELLED_SCHEMA))
    assert collect_rows(
        identify_languages(documents(spark, {1: "text"}), untrained_model)
    ) == [(1, "und", 0.0)]
    empty_vocab_model = fit_language_model(
        make_dataframe(spark, [("", "en")], LABELLED_SCHEMA)
    )
    assert collect_rows(
        identify_languages(documents(spark, {1: "text"}), empty_vocab_model)
    ) == [(1, "en", 1.0)]
    assert identify_languages(documents(spark, {}), empty_vocab_model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="fewer bits"):
        fit_language_model(
            make_dataframe(
                spark, [("text", str(n)) for n in range(17)], LABELLED_SCHEMA
            ),
            NGrams(bits=20),
        )


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_sample_rows(sample_dir)
    held_out = {
        row["doc_id"]: row["lang"]
        for row in docs
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    masked_docs = [
        row | {"lang": "leak"} if row["doc_id"] in held_out else row for row in docs
    ]
    pq.write_table(pa.Table.from_pylist(masked_docs), tmp_path / "documents.parquet")
    predictions = collect_by_doc_id(
        document_languages(spark, str(tmp_path)), "held_out", "lang_pred"
    )
    assert {
        doc_id for doc_id, (is_held_out, _) in predictions.items() if is_held_out
    } == set(held_out)
    assert "leak" not in {lang for _, lang in predictions.values()}
    assert (
        np.mean([predictions[doc_id][1] == lang for doc_id, lang in held_out.items()])
        > 0.97
    )
