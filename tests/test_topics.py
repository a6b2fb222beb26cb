"""Tests for topic model text preprocessing. The sentences in this file are synthetic."""

from pyspark.sql import functions as F

from factorloom.functions.text import words_sql
from factorloom.models.topics import fit_topics
from tests.helpers import make_dataframe


def test_words_sql_keeps_whole_tokens_containing_a_letter(spark):
    texts = make_dataframe(
        spark, [["Q3 2020 3rd 12.5bn ½ 7½x É-利润 𝟙𝟚 𝟙a"], [None]], "text string"
    )
    tokens = sorted(row[0] for row in texts.selectExpr(words_sql("text")).collect())
    assert tokens == [[], ["q3", "3rd", "5bn", "7½x", "é", "利润", "𝟙a"]]


def test_fit_topics_scans_large_table_once(spark, large_table_plans):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads = F.udf(lambda text: rows_read.add(1) or text).asNondeterministic()
    texts = make_dataframe(spark, [["rates rose"]] * 30, "text string").select(
        count_reads("text").alias("text")
    )
    fit_topics(texts, "text", n_texts=30, n_topics=2, passes=1, buckets=16)
    assert rows_read.value == 30
