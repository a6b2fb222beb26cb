"""Language identification using multinomial naive Bayes over hashed character n-grams.

Text is lowercased, and ASCII digits and punctuation are treated as spaces. An n-gram spans at most one word and its
surrounding spaces. Training counts the n-grams of all labelled texts per partition. Prediction broadcasts the
log-probability matrix and multiplies each batch's sparse count matrix by it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.arrays import runs
from factorloom.llm.vector_sums import BLOCK_SCHEMA, to_blocks, sum_blocks
from factorloom.llm.words import ALPHABETIC, ROW_BITS, SPACE, chunk_batches
from factorloom.validation import require_columns

UNDETERMINED = "und"
# Limits memory use: every task holds one value per (language, bucket) pair.
MAX_MODEL_CELLS = 1 << 24

_TEXT_SEPARATOR = b"\n"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGrams:
    """N-grams of 1 to ``longest`` characters, hashed into ``2 ** bits`` buckets."""

    longest: int = 3
    bits: int = 17

    def __post_init__(self):
        if self.longest < 1 or not 0 < self.bits <= 32 - ROW_BITS:
            raise ValueError(
                f"expected n-grams of at least one character and 1 to {32 - ROW_BITS} bits"
            )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram counts for a chunk of texts as sparse COO arrays (rows, buckets, counts), sorted by row."""
        normalized = (
            (text or b"").translate(ALPHABETIC)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        joined = (
            _TEXT_SEPARATOR.join([b"", *normalized, b""])
            .decode(errors="replace")
            .lower()
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        lengths = np.diff(np.flatnonzero(code_points == ord(_TEXT_SEPARATOR)))
        row_prefixes = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << self.bits, lengths
        )
        code_points = np.maximum(code_points, SPACE)
        in_word = code_points != SPACE

        keys = []
        hashes = np.zeros(len(code_points), np.uint32)
        for length in range(1, min(self.longest, len(code_points)) + 1):
            n = len(code_points) - length + 1
            hashes = (
                hashes[:n] ^ hashes[:n] >> 15 ^ code_points[length - 1 :]
            ) * _HASH_MULTIPLIER
            interior = [in_word[offset : offset + n] for offset in range(1, length - 1)]
            starts = np.flatnonzero(
                np.logical_and.reduce(interior)
                if interior
                else in_word[:n] | in_word[-n:]
            )
            keys.append(row_prefixes[starts] | hashes[starts] >> (32 - self.bits))
        keys = np.sort(np.concatenate(keys))
        starts, counts = runs(keys)
        return *np.divmod(keys[starts].astype(np.intp), 1 << self.bits), counts


class LanguageModel(NamedTuple):
    """A fitted model with a log prior and a row of per-bucket log-probabilities for each language, sorted by name."""

    ngrams: NGrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, ngrams: NGrams = NGrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the full text of all rows with non-null ``text`` and ``lang``. Rows are not deduplicated."""
    require_columns(docs, ["text", "lang"])
    labelled = docs.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    ).dropna()
    n_buckets = 1 << ngrams.bits
    max_languages = MAX_MODEL_CELLS // n_buckets
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{ngrams.bits} bits allow {max_languages} languages; use fewer bits for more"
        )
    languages = list(doc_counts)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) * n_buckets)
        for chunk in chunk_batches(batches):
            rows, buckets, counts = ngrams.count(chunk["text"])
            labels = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
            np.add.at(totals, labels[rows] * n_buckets + buckets, counts.astype(float))
        yield to_blocks(totals)

    counts = sum_blocks(
        labelled.mapInArrow(count_ngrams, BLOCK_SCHEMA), len(languages) * n_buckets
    ).reshape(-1, n_buckets)
    # Ignore n-grams not seen in any language: smoothing them would favour the language with the least training text.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    n_texts = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        ngrams, languages, np.log(n_texts / n_texts.sum()), log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full text, returning ``lang_pred`` and its posterior probability ``score``.

    Returns ``und`` with a score of 0 if the text is null or has no letters, or if the model has no languages. Ties go
    to the first language by name. Every row is scored, including those with null or duplicate ids.
    """
    require_columns(docs, ["doc_id", "text"])
    doc_id = F.col("doc_id").cast("bigint")
    text = F.col("text").cast("string")
    if not model.languages:
        return docs.select(
            doc_id, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    ngrams = model.ngrams
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            rows, buckets, counts = ngrams.count(chunk["text"])
            log_likelihoods = [
                np.bincount(rows, counts * weights[buckets], chunk.num_rows)
                for weights in log_probs_bc.value
            ]
            scores = np.array(log_likelihoods) + log_priors[:, None]
            posteriors = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
            has_letter = chunk["text"].is_valid().to_numpy(zero_copy_only=False)
            predicted = pa.array(labels).take(
                np.where(has_letter, scores.argmax(axis=0), len(labels) - 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "lang_pred": predicted,
                    "score": posteriors * has_letter,
                }
            )

    texts = docs.select(doc_id, F.when(text.rlike(r"\p{L}"), text).alias("text"))
    return texts.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
