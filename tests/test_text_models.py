"""Tests for sentiment classifiers, topic models and word vectors. The sentences in this file are synthetic."""

import random
from datetime import datetime

import numpy as np
import pytest

from factorloom.models import text_classifiers
from factorloom.models.text_classifiers import classify, fit_text_classifiers
from factorloom.models.topics import with_topic_distribution
from factorloom.models.training import MAX_ITERATIONS
from factorloom.models.word_vectors import fit_word_vectors, sentence_vectors
from factorloom.operators.run_logs import compare_runs, parse_score_lines
from factorloom.plans.news import jobs
from factorloom.sources.storage import load_model, load_table
from factorloom.sources.tables import read_table
from factorloom.sources.text_logs import read_log_lines
from tests.helpers import add_file, collect_column, make_dataframe, load, to_pandas

TOPICS = (
    ["bank", "loan", "deposit", "credit", "rate", "mortgage"],
    ["wheat", "harvest", "grain", "farm", "drought", "cattle"],
)
EDGE_CASE_SENTENCES = [None, "", "*** 12.5 ***"]


@pytest.fixture
def themed_dir(tmp_path_factory):
    """Return a directory of sentences whose topic is set by ID parity, followed by some with no words."""
    rng = random.Random(0)
    input_dir = tmp_path_factory.mktemp("themed")
    sentences = [
        " ".join(rng.choices(TOPICS[i % 2], k=12)) for i in range(300)
    ] + EDGE_CASE_SENTENCES
    add_file(
        input_dir,
        "news_sentences",
        [{"sentence_id": i, "sentence": text} for i, text in enumerate(sentences)],
    )
    return str(input_dir)


def test_model_comparison_scores_and_logs_every_model(spark, sample_dir, tmp_path):
    log_path = tmp_path / "model_comparison.log"
    log_path.write_text("an earlier line\n")
    report = to_pandas(
        jobs.sentiment_model_comparison(spark, sample_dir, output_dir=tmp_path)
    )
    news = load(sample_dir, "news_sentences").query(
        "label in (0, 1, 2) and published_at < '2022'"
    )
    labels = news.label.astype(int).groupby(
        np.where(news.published_at < "2020", "Training", "Test")
    )
    assert len(report) == 6
    for row in report.itertuples():
        confusion = row.confusion.reshape(3, 3)
        np.testing.assert_array_equal(
            confusion.sum(axis=1), np.bincount(labels.get_group(row.split))
        )
        assert row.acc == pytest.approx(confusion.trace() / row.n_rows)
        assert row.f1 == pytest.approx(
            (2 * confusion.diagonal() / (confusion.sum(0) + confusion.sum(1))).mean()
        )
    test_f1 = report.query("split == 'Test'").set_index("model_name").f1
    assert test_f1.min() >= 0.45
    assert test_f1.max() >= 0.65

    assert log_path.read_text().startswith("an earlier line\n[")
    logged_f1 = collect_column(
        compare_runs(parse_score_lines(read_log_lines(spark, log_path))),
        "test_f1",
        "run_no",
    )
    assert logged_f1 == pytest.approx(
        list(test_f1[["naive_bayes", "logistic", "linear_svm"]]), abs=1e-8
    )


@pytest.mark.parametrize("classes", [(0, 2), (2, 2)])
def test_classifiers_handle_missing_classes_and_edge_case_texts(spark, classes):
    train_df = make_dataframe(
        spark,
        [("sales fell", classes[0]), ("sales rose", classes[1])] * 6,
        "text string, label int",
    )
    texts = ["SALES FELL", "filler " * 5000 + "rose", *EDGE_CASE_SENTENCES]
    test_df = make_dataframe(spark, list(enumerate(texts)), "id int, text string")
    for model in fit_text_classifiers(train_df, "text", "label").values():
        predictions = collect_column(classify(model, test_df), "prediction", "id")
        assert tuple(predictions[:2]) == classes
        assert set(predictions) <= set(classes)


def test_naive_bayes_without_training_rows_predicts_null(spark, themed_dir):
    result = to_pandas(jobs.sentiment_naive_bayes(spark, themed_dir))
    assert len(result) == 303
    assert result[["prediction", "confidence"]].isna().all(axis=None)


def test_naive_bayes_breaks_ties_by_lowest_label(spark, tmp_path):
    train_rows = [
        {"sentence_id": n, "published_at": datetime(2015, 1, 1), "label": n}
        for n in (1, 2)
    ]
    add_file(
        tmp_path,
        "news_sentences",
        [*train_rows, {"sentence_id": 9, "sentence": "unseen"}],
    )
    assert [
        tuple(row) for row in jobs.sentiment_naive_bayes(spark, tmp_path).collect()
    ] == [(9, 1, 0.5)]


def test_topic_model_recovers_synthetic_topics(spark, themed_dir, tmp_path):
    distributions = jobs.news_topic_model(
        spark, themed_dir, output_dir=tmp_path, topics=2
    )
    result = to_pandas(distributions).sort_values("sentence_id")
    np.testing.assert_allclose(np.stack(result.topic_mix).sum(axis=1), 1)
    banking, farming = result.main_topic[:2]
    assert banking != farming
    np.testing.assert_array_equal(
        result.main_topic,
        [banking, farming] * 150 + [np.nan] * len(EDGE_CASE_SENTENCES),
    )
    top_words = to_pandas(load_table(spark, tmp_path, "topics")).query("word_rank <= 6")
    assert set(top_words[top_words.topic == banking].word) == set(TOPICS[0])


def test_sentence_vectors_average_word_vectors_and_separate_topics(
    spark, themed_dir, tmp_path
):
    result = to_pandas(
        jobs.news_word_vectors(spark, themed_dir, output_dir=tmp_path)
    ).sort_values("sentence_id")
    vectors = np.stack(result.sentence_vector)
    word_vectors = (
        to_pandas(load_table(spark, tmp_path, "word_vectors")).set_index("word").vector
    )
    sentences = load(themed_dir, "news_sentences").sentence[:300]
    np.testing.assert_allclose(
        vectors[:300],
        [np.stack(word_vectors[text.split()]).mean(0) for text in sentences],
        atol=1e-6,
    )
    assert not vectors[300:].any()
    centroids = np.array([vectors[0:300:2].mean(axis=0), vectors[1:300:2].mean(axis=0)])
    nearest = ((vectors[:300, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    np.testing.assert_array_equal(nearest, [0, 1] * 150)

    test_df = make_dataframe(spark, [(1, "BANK unseen")], "id int, text string")
    (row,) = sentence_vectors(
        test_df, "id", "text", load_table(spark, tmp_path, "word_vectors"), 32
    ).collect()
    np.testing.assert_allclose(row.sentence_vector, word_vectors["bank"])


def test_single_occurrence_word_is_embedded_near_its_topic(
    spark, themed_dir, either_plan
):
    add_file(
        themed_dir,
        "news_sentences",
        [{"sentence": "wheat farm silo grain harvest"}, {"sentence": "alone"}],
    )
    result = fit_word_vectors(
        read_table(spark, themed_dir, "news_sentences"), "sentence", dimensions=4
    )
    vectors = to_pandas(result).set_index("word").vector
    assert set(vectors.index) == {*TOPICS[0], *TOPICS[1], "silo", "alone"}
    np.testing.assert_allclose(np.linalg.norm(np.stack(vectors), axis=1), 1)
    banking_similarity, farming_similarity = (
        np.stack(vectors[words]) @ vectors["silo"] for words in TOPICS
    )
    assert farming_similarity.mean() > banking_similarity.mean() + 0.2


def test_single_occurrence_word_is_assigned_its_sentence_topic(
    spark, themed_dir, tmp_path
):
    add_file(
        themed_dir,
        "news_sentences",
        [{"sentence_id": 999, "sentence": "wheat farm silo grain harvest"}],
    )
    jobs.news_topic_model(spark, themed_dir, output_dir=tmp_path, topics=2)
    test_df = make_dataframe(
        spark, list(enumerate(["silo", "wheat", "bank"])), "id int, sentence string"
    )
    silo, wheat, bank = collect_column(
        with_topic_distribution(load_model(spark, tmp_path, "model"), test_df),
        "topic_mix",
        "id",
    )
    assert np.argmax(silo) == np.argmax(wheat) != np.argmax(bank) and max(silo) > 0.8
    assert "silo" in collect_column(
        load_table(spark, tmp_path, "topics"), "word", "word"
    )


def test_classifiers_learn_from_single_occurrence_words(spark):
    train_df = make_dataframe(
        spark, [(f"the word{i}", i % 3) for i in range(30)], "text string, label int"
    )
    for model in fit_text_classifiers(train_df, "text", "label").values():
        assert classify(model, train_df).where("prediction != label").isEmpty()


def test_logistic_and_svm_converge_before_max_iterations(spark, sample_dir):
    train_df = read_table(spark, sample_dir, "news_sentences").where(
        "label IN (0, 1, 2)"
    )
    models = fit_text_classifiers(
        train_df, "sentence", "label", ["logistic", "linear_svm"]
    )
    summaries = [
        models["logistic"].stages[-1].summary,
        *(svm.summary() for svm in models["linear_svm"].stages[2:]),
    ]
    assert len(summaries) == 4
    assert all(summary.totalIterations < MAX_ITERATIONS for summary in summaries)


def test_training_partition_count_is_capped_as_input_grows(spark, monkeypatch):
    original_checkpoint = text_classifiers.checkpoint
    checkpoints = []
    monkeypatch.setattr(text_classifiers, "_ROWS_PER_TASK", 1)
    monkeypatch.setattr(
        text_classifiers,
        "checkpoint",
        lambda df: checkpoints.append(original_checkpoint(df)) or checkpoints[-1],
    )
    for n_rows in (20, 200):
        train_df = make_dataframe(
            spark,
            [(f"word{i}", i % 2) for i in range(n_rows)],
            "text string, label int",
        )
        fit_text_classifiers(train_df, "text", "label", ["naive_bayes"])
    small_df, large_df = checkpoints
    assert large_df.rdd.getNumPartitions() == small_df.rdd.getNumPartitions() > 1
    assert (small_df.count(), large_df.count()) == (20, 200)
