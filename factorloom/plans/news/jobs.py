"""Jobs that analyse financial news sentences. Labels are 0 for negative, 1 for neutral and 2 for positive."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.models.naive_bayes import NaiveBayes
from factorloom.models.text_classifiers import (
    TERM_BUCKETS,
    TOLERANCE,
    classify_with_models,
    fit_text_classifiers,
)
from factorloom.models.topics import (
    WORD_BUCKETS,
    fit_topics,
    top_topic_words,
    with_topic_distribution,
)
from factorloom.models.word_vectors import fit_word_vectors, sentence_vectors
from factorloom.operators.classification import (
    classification_metrics,
    confusion_counts,
    flatten_confusion_matrix,
)
from factorloom.operators.events import event_study, weekly_returns, weekly_tones
from factorloom.operators.run_logs import TEST, TRAINING, format_score_line
from factorloom.operators.splits import YearSplit
from factorloom.operators.text import (
    SENTIMENTS,
    repartition_if_small,
    tfidf,
    with_news_tone,
)
from factorloom.plans.defaults import TEST_START_YEAR
from factorloom.runtime import checkpoint, output_folder, run_concurrently
from factorloom.sources import files
from factorloom.sources.storage import publish_model, save_model, save_table
from factorloom.sources.tables import read_table


def sentiment_model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_start_year: int = TEST_START_YEAR,
    buckets: int = TERM_BUCKETS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Train naive Bayes, logistic and linear SVM sentiment models, and score each in and out of sample.

    Saves the models under ``models`` and appends two score lines per model to ``model_comparison.log``,
    which ``run_log_ingest`` can read.
    """
    split = YearSplit(test_start_year, valid_years=None)
    is_training = split.contains("published_at", "train")
    labelled = (
        read_table(spark, data_dir, "news_sentences")
        .where(F.col("label").isin(*SENTIMENTS) & split.contains("published_at"))
        .withColumn("split", F.when(is_training, TRAINING).otherwise(TEST))
    )
    train = labelled.where(is_training)
    fitted_models = fit_text_classifiers(
        train, "sentence", "label", buckets=buckets, tolerance=tolerance
    )
    output_path = output_folder(spark, output_dir)

    def publish_classifier(name: str) -> tuple[str, PipelineModel]:
        return name, publish_model(
            spark,
            fitted_models[name],
            files.join_child_path(output_path, "models"),
            name,
        )

    models = dict(run_concurrently(spark, publish_classifier, fitted_models))
    classified = classify_with_models(
        models, repartition_if_small(labelled, labelled.count())
    )
    predictions = classified.unpivot(
        ["split", "label"], list(models), "model_name", "prediction"
    )
    group_keys = ["model_name", "split"]
    confusion = checkpoint(confusion_counts(predictions, group_keys))
    matrices = confusion.groupBy(*group_keys).agg(
        flatten_confusion_matrix(len(SENTIMENTS)).alias("confusion")
    )
    report = checkpoint(
        classification_metrics(confusion, group_keys)
        .join(matrices, group_keys)
        .selectExpr(
            *group_keys, "n_rows", "confusion", "accuracy AS acc", "macro_f1 AS f1"
        )
    )
    rows = sorted(
        report.collect(),
        key=lambda row: (list(models).index(row.model_name), row.split == TEST),
    )
    log_lines = (
        format_score_line(datetime.now(), row.split, row.acc, row.f1) for row in rows
    )
    files.append_text(
        spark,
        files.join_child_path(output_path, "model_comparison.log"),
        "".join(log_lines),
    )
    return report


def sentiment_naive_bayes(
    spark: SparkSession, data_dir: str, *, test_start_year: int = TEST_START_YEAR
) -> DataFrame:
    """Train the naive Bayes baseline on labelled historical news, and classify sentences outside the training set."""
    news = read_table(spark, data_dir, "news_sentences")
    in_train_period = YearSplit(test_start_year, valid_years=None).contains(
        "published_at", "train"
    )
    is_training = in_train_period & F.col("label").isin(*SENTIMENTS)
    model = NaiveBayes.fit(news.where(is_training), "sentence", "label", SENTIMENTS)
    return model.predict(
        news.where(~is_training.eqNullSafe(True)), "sentence_id", "sentence"
    )


def sentence_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights per sentence and term, without feature hashing or vocabulary pruning."""
    return tfidf(
        read_table(spark, data_dir, "news_sentences"), "sentence_id", "sentence"
    )


def news_sentiment_factor(
    spark: SparkSession, data_dir: str, *, months: int = 1
) -> DataFrame:
    """Compute sentiment for each panel row from the stock's recent labelled news, strictly before the trade date."""
    panel = read_table(spark, data_dir, "factor_panel").select(
        "row_id", "instrument", "trade_date"
    )
    panel_with_sentiment = with_news_tone(
        panel, "trade_date", read_table(spark, data_dir, "news_sentences"), months
    )
    return panel_with_sentiment.select("row_id", "n_sentences", "tone")


def news_event_study(
    spark: SparkSession, data_dir: str, *, weeks: int = 4
) -> DataFrame:
    """Measure market-adjusted stock returns in the weeks around positive, neutral and negative news."""
    events = weekly_tones(read_table(spark, data_dir, "news_sentences"))
    return event_study(
        events,
        weekly_returns(read_table(spark, data_dir, "price_quotes")),
        "tone",
        weeks,
    )


def news_topic_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topics: int = 8,
    passes: int = 10,
    buckets: int = WORD_BUCKETS,
) -> DataFrame:
    """Fit a topic model on the news and return each sentence's topic distribution.

    Saves the ``model`` and each topic's top words as ``topics``.
    """
    news = _read_sentences(spark, data_dir)
    n_sentences = news.count()
    model = fit_topics(news, "sentence", n_sentences, topics, passes, buckets)
    output_path = output_folder(spark, output_dir)
    save_model(spark, model, output_path, "model")
    save_table(top_topic_words(model, news), output_path, "topics")
    return with_topic_distribution(model, repartition_if_small(news, n_sentences)).drop(
        "sentence"
    )


def news_word_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    dimensions: int = 32,
    passes: int = 2,
) -> DataFrame:
    """Train word embeddings on the news and average them into one feature vector per sentence.

    Writes the ``word_vectors`` table, which covers the full vocabulary.
    """
    news = _read_sentences(spark, data_dir)
    news = repartition_if_small(news, news.count())
    vectors = fit_word_vectors(news, "sentence", dimensions, passes)
    saved_vectors = save_table(
        vectors, output_folder(spark, output_dir), "word_vectors"
    )
    return sentence_vectors(news, "sentence_id", "sentence", saved_vectors, dimensions)


def _read_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_sentences").select(
        "sentence_id", "sentence"
    )
