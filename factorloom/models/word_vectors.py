"""Word embeddings computed from co-occurrence counts using DataFrames.

Skip-gram training implicitly factorises a word-context association matrix (Levy and Goldberg, 2014). This module
stores that matrix as a DataFrame and approximates its leading components by power iteration on a seeded random
projection (Halko, Martinsson and Tropp, 2011). Each matrix multiplication is a join and an aggregation. Only a
Gram matrix of about ``dimensions`` squared entries is collected to the driver, so the vocabulary needs no size cap.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.sql import literal
from factorloom.functions.text import words_sql
from factorloom.models.training import SEED
from factorloom.operators.covariance import gram_matrices
from factorloom.operators.groups import Lookup, lookup_join
from factorloom.runtime import checkpoint

_EPSILON = 1e-12


def fit_word_vectors(
    df: DataFrame, text: str, dimensions: int = 32, passes: int = 2, window: int = 5
) -> DataFrame:
    """Fit an L2-normalised ``vector`` for each ``word``, using a context of ``window`` words on each side."""
    if min(dimensions, passes, window) < 1:
        raise ValueError("dimensions, passes and window must be at least 1")
    weights = checkpoint(_cooccurrence_weights(df, text, window))
    random_signs = (
        f"IF(xxhash64(context, {dim}, {SEED}) < 0, -1D, 1D)"
        for dim in range(dimensions)
    )
    terms = weights.withColumn("vector", F.array(*map(F.expr, random_signs)))
    for _ in range(passes - 1):
        basis = _whiten(_weighted_sums(terms, dimensions), power=1.0)
        terms = lookup_join(
            weights, basis.withColumnRenamed("word", "context"), ["context"], "inner"
        )
    vectors = _whiten(_weighted_sums(terms, dimensions), power=0.5)
    norms_df = vectors.selectExpr(
        "*",
        "explode(array(aggregate(vector, 0D, (total, x) -> hypot(total, x)))) AS length",
    )
    return norms_df.selectExpr(
        "word", "transform(vector, x -> coalesce(try_divide(x, length), 0D)) AS vector"
    )


def sentence_vectors(
    df: DataFrame, key: str, text: str, vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Return the word count ``n_words`` and mean word embedding ``sentence_vector`` for each ``key``.

    Out-of-vocabulary words are excluded from the mean. If no word has an embedding, the result is a zero vector.
    """
    words = df.select(key, F.explode_outer(F.expr(words_sql(text))).alias("word"))
    means = (F.expr(f"coalesce(avg(vector[{dim}]), 0D)") for dim in range(dimensions))
    agg_exprs = F.count("word").cast("int").alias("n_words"), F.array(*means).alias(
        "sentence_vector"
    )
    return lookup_join(words, vectors, ["word"]).groupBy(key).agg(*agg_exprs)


def _cooccurrence_weights(df: DataFrame, text: str, window: int) -> DataFrame:
    """Compute ``weight`` = ln(1 + observed / expected co-occurrences) for each ``word`` and ``context``.

    Each word is included in its own context window.
    """
    forward_pairs = (
        df.selectExpr(f"explode(array({words_sql(text)})) AS words")
        .selectExpr("words", "posexplode(words) AS (place, word)")
        .selectExpr(
            "word", f"explode(slice(words, place + 1, {window + 1})) AS context"
        )
    )
    symmetric_pairs = forward_pairs.selectExpr(
        "stack(2, word, context, context, word) AS (word, context)"
    )
    cooccurrences = checkpoint(symmetric_pairs.groupBy("word", "context").count())
    totals = Lookup.of(
        cooccurrences.groupBy("word").agg(F.sum("count").alias("of_word")),
        all=F.sum("of_word"),
    )
    joined = lookup_join(cooccurrences, totals, ["word"], "inner")
    joined = lookup_join(
        joined,
        totals.select("word AS context", "of_word AS of_context"),
        ["context"],
        "inner",
    )
    lift = (
        F.col("count")
        / F.col("of_word")
        / F.col("of_context")
        * (totals.measured["all"] or 0)
    )
    return joined.select("word", "context", F.log1p(lift).alias("weight"))


def _weighted_sums(terms: DataFrame, dimensions: int) -> DataFrame:
    sum_exprs = (
        F.expr(f"sum(weight * vector[{dim}]) AS axis_{dim}")
        for dim in range(dimensions)
    )
    return checkpoint(terms.groupBy("word").agg(*sum_exprs))


def _whiten(sums: DataFrame, power: float) -> DataFrame:
    """Divide each principal component by its singular value raised to ``power``, so the first does not dominate."""
    columns = sums.columns[1:]
    row = gram_matrices(sums, columns).first()
    gram_matrix = (
        np.reshape(row.products, (len(columns) + 1, -1))[1:, 1:]
        if row
        else np.eye(len(columns))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    nonzero = eigenvalues > _EPSILON * eigenvalues.max()
    whitening_matrix = (
        eigenvectors[:, nonzero] * eigenvalues[nonzero] ** (-power / 2)
    ) @ eigenvectors[:, nonzero].T
    dot_sql = " + ".join(
        f"weights[{position}] * {column}" for position, column in enumerate(columns)
    )
    return sums.selectExpr(
        "word",
        f"transform({literal(whitening_matrix.tolist())}, weights -> {dot_sql}) AS vector",
    )
