"""Term statistics for sentences, and news sentiment (tone) as a panel factor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.calendar import month_number
from factorloom.functions.text import terms
from factorloom.operators.groups import lookup_join

NEGATIVE, NEUTRAL, POSITIVE = 0, 1, 2
SENTIMENTS = (NEGATIVE, NEUTRAL, POSITIVE)

_MIN_TEXTS_PER_TASK = 2_500
_TEXTS_PER_ROW_GROUP = 500_000

_RUN_STARTS_SQL = "filter(transform(sorted, (t, i) -> IF(t <=> get(sorted, i - 1), -1, i)), i -> i >= 0)"
_RUN_LENGTHS_SQL = """
transform(starts, (start, k) -> struct(
    sorted[start] AS term,
    bigint(coalesce(get(starts, k + 1), size(sorted)) - start) AS term_count))
"""


def repartition_if_small(df: DataFrame, n_texts: int) -> DataFrame:
    """Repartition a small text table whose few row groups would leave cores idle. Large tables are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, n_texts // _MIN_TEXTS_PER_TASK)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and n_texts < n_cores * _TEXTS_PER_ROW_GROUP
        else df
    )


def term_counts(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Return one row per text and distinct ``term``, with its ``term_count``.

    Each row's sorted terms are run-length encoded, which avoids a shuffle.
    """
    return (
        df.select(key_col, F.sort_array(terms(text_col)).alias("sorted"))
        .withColumn("starts", F.expr(_RUN_STARTS_SQL))
        .select(key_col, F.inline(F.expr(_RUN_LENGTHS_SQL)))
    )


def tfidf(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Return ``term_counts`` with ``doc_count`` and ``tfidf`` = term_count * ln((N + 1) / (doc_count + 1))."""
    n_texts = df.count()
    df = repartition_if_small(df, n_texts)
    vocabulary = (
        df.select(F.explode(F.array_distinct(terms(text_col))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("doc_count"))
        .withColumn("idf", F.log((n_texts + 1) / (F.col("doc_count") + 1)))
    )
    return lookup_join(term_counts(df, key_col, text_col), vocabulary, ["term"]).select(
        key_col,
        "term",
        "term_count",
        "doc_count",
        (F.col("term_count") * F.col("idf")).alias("tfidf"),
    )


def with_news_tone(
    df: DataFrame, date_col: str, news: DataFrame, months: int = 1
) -> DataFrame:
    """Add ``n_sentences`` and ``tone``, the positive share minus the negative share of the ``instrument``'s news.

    The lookback runs from the start of the month ``months`` months earlier through the day before the row's date.
    News is pre-aggregated to daily counts and exploded to every month whose lookback can include it. This
    replaces the range join with an equi-join that fetches at most one entry per day.
    """
    is_valid = (
        F.col("label").isin(*SENTIMENTS)
        & F.isnotnull("instrument")
        & F.isnotnull("published_at")
    )
    net_sentiment = F.count_if(F.col("label") == POSITIVE) - F.count_if(
        F.col("label") == NEGATIVE
    )
    published_month = month_number("day")
    news_by_month = (
        news.where(is_valid)
        .groupBy("instrument", F.to_date("published_at").alias("day"))
        .agg(F.count("*").alias("n"), net_sentiment.alias("net"))
        .withColumn(
            "_month", F.explode(F.sequence(published_month, published_month + months))
        )
        .groupBy("instrument", "_month")
        .agg(F.collect_list(F.struct("day", "n", "net")).alias("_days"))
    )
    sum_template = "aggregate(_days.{}, 0L, (total, x) -> total + x)"
    return (
        lookup_join(
            df.withColumn("_month", month_number(date_col)),
            news_by_month,
            ["instrument", "_month"],
        )
        .withColumn(
            "_days", F.filter("_days", lambda entry: entry["day"] < F.to_date(date_col))
        )
        .withColumn(
            "n_sentences", F.coalesce(F.expr(sum_template.format("n")), F.lit(0))
        )
        .withColumn(
            "tone", F.try_divide(F.expr(sum_template.format("net")), "n_sentences")
        )
        .drop("_month", "_days")
    )
