"""Pipeline that turns raw documents into an ordered training mix.

Each stage processes the full output of the previous one. Its result is written to Parquet and read back, so losing
an executor recomputes at most part of one stage.

The first stage drops null, blank and very short texts. The second also drops rows with a null id and deduplicates
by id. Other columns pass through regardless of name or content, except that ``n_chars`` is updated for redacted
texts and the last stage sets ``epoch`` and ``position``. An empty table produces an empty mix.
"""

from pyspark.sql import DataFrame, SparkSession

from factorloom.llm.corpus import read_texts
from factorloom.llm.decontamination import decontaminate
from factorloom.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from factorloom.llm.jobs import TILTING_CURRICULUM
from factorloom.llm.mixing import mix_sources
from factorloom.llm.quality import filter_by_quality
from factorloom.llm.secret_scan import redact_secrets
from factorloom.runtime import output_folder
from factorloom.sources import files


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return filter_by_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item, or contain a shorter item in full."""
    return decontaminate(
        docs, read_texts(spark, sf_dir, "benchmark"), remove="documents"
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, preserving the surrounding text."""
    return redact_secrets(docs)


def order_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weight, returning one row per sampled copy, sorted by training position."""
    return mix_sources(docs, TILTING_CURRICULUM)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mixing", order_for_training),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each result is written under its stage's name, which must not already exist in ``output_dir``.
    """
    output_root = output_folder(spark, output_dir)
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = files.join_child_path(output_root, name)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
