"""Runnable corpus jobs. Each applies one operator to a full table in ``data_dir`` and returns per-document results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.corpus import read_texts
from factorloom.llm.decontamination import find_contamination
from factorloom.llm.fuzzy_passages import PassageSearchConfig, remove_passages
from factorloom.llm.jaccard_join import SimilarityConfig, jaccard_components
from factorloom.llm.language_id import fit_language_model, identify_languages
from factorloom.llm.mixing import Curriculum, plan_mix
from factorloom.llm.pseudo_likelihood import fit_window_model, score_documents
from factorloom.llm.quality import score_quality
from factorloom.llm.secret_scan import KNOWN_KINDS, find_secrets
from factorloom.llm.suffix_dedup import remove_repeated_bytes
from factorloom.llm.warc import read_warc, resolve_revisits, write_warc
from factorloom.runtime import output_folder
from factorloom.sources import files

# Source weights start uniform and shift steadily, giving an overall ratio of 1:2:3 across the training run.
TILTING_CURRICULUM = Curriculum([(2, 0), (2, 2), (2, 4)])


def near_duplicate_components(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 3,
    threshold: float = 0.9,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by the Jaccard similarity of their word shingles."""
    return jaccard_components(
        read_texts(spark, data_dir), SimilarityConfig(shingle_words, threshold)
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    min_revisit_bytes: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Write pages to WARC archives, using revisit records for duplicate payloads, and list the archived records."""
    archive_dir = files.join_child_path(output_folder(spark, output_dir), "archives")
    write_warc(read_texts(spark, data_dir, "pages"), archive_dir, min_revisit_bytes)
    page_id = F.col("headers")["warc-page-id"].cast("bigint")
    records = read_warc(spark, archive_dir).select(
        "record_type",
        "record_id",
        "refers_to",
        "payload_digest",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        page_id.alias("page_id"),
        page_id.alias("stored_with"),
    )
    resolved = resolve_revisits(
        records, ["payload_digest", "payload_bytes", "stored_with"]
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("stored_with")).alias(
        "refers_to"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and score each by pseudo-likelihood."""
    docs = read_texts(spark, data_dir)
    return score_documents(docs, fit_window_model(docs))


def benchmark_overlap(
    spark: SparkSession, data_dir: str, *, window: int = 10
) -> DataFrame:
    """Count the words in each document that overlap benchmark items, with a digest of the matching item ids."""
    contamination = find_contamination(
        read_texts(spark, data_dir), read_texts(spark, data_dir, "benchmark"), window
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of those in ``KNOWN_KINDS``.

    Spans of known kinds cover the full match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(secrets, lambda x: F.concat_ws(":", x.kind, x.start, x.stop)),
            ",",
        )

    return find_secrets(read_texts(spark, data_dir), whole_assignments=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KNOWN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*KNOWN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_bytes(
    spark: SparkSession, data_dir: str, *, window: int = 50
) -> DataFrame:
    """Remove byte sequences found in an earlier document, and report the bytes removed and a digest of the rest."""
    return remove_repeated_bytes(read_texts(spark, data_dir), window).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    *,
    min_words: int = 50,
    min_identity: float = 0.8,
) -> DataFrame:
    """Remove exact and near duplicates of passages in earlier documents, and report the source of each."""
    cleaned = remove_passages(
        read_texts(spark, data_dir), PassageSearchConfig(min_words, min_identity)
    )
    n_passages = F.size("passages").cast("bigint").alias("n_passages")
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", n_passages, "passages", "text"
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, *, min_probability: float = 0.5
) -> DataFrame:
    """Compute quality metrics for each document and decide whether to keep it by a weighted vote of the rules."""
    scores = score_quality(read_texts(spark, data_dir), min_probability=min_probability)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scores.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, ordered by its first position in the mix."""
    plan = plan_mix(read_texts(spark, data_dir), TILTING_CURRICULUM)
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    first_position = F.array_min("positions").alias("first_position")
    summary = plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, first_position
    )
    return summary.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents, flagged ``held_out``, are excluded from training."""
    docs = read_texts(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
