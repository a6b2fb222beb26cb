"""Multinomial naive Bayes over a vocabulary of any size.

The model is stored as a distributed term table, unlike MLlib's, which must fit in one machine's memory.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.text import terms
from factorloom.operators.groups import Lookup, lookup_join

_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NaiveBayes:
    """Term counts with Laplace smoothing, and the training document count for each observed class."""

    vocabulary: Lookup
    class_sizes: dict[int, int]

    @classmethod
    def fit(
        cls, train: DataFrame, text: str, label: str, classes: tuple[int, ...]
    ) -> "NaiveBayes":
        """Count terms in the rows whose label is one of ``classes``."""
        train = train.where(F.col(label).isin(*classes))
        occurrences = train.select(label, F.explode(terms(text)).alias("term"))
        counts = occurrences.groupBy("term").agg(
            *(F.count_if(F.col(label) == c).alias(f"n_{c}") for c in classes)
        )
        totals = {f"total_{c}": F.coalesce(F.sum(f"n_{c}"), F.lit(0)) for c in classes}
        smoothed = counts.withColumns({f"log_{c}": F.log1p(f"n_{c}") for c in classes})
        vocabulary = Lookup.of(smoothed, n_terms=F.count("*"), **totals)
        return cls(vocabulary, dict(sorted(train.groupBy(label).count().collect())))

    def predict(self, df: DataFrame, key: str, text: str) -> DataFrame:
        """Return the most probable class as ``prediction`` and its posterior as ``confidence`` per unique ``key``.

        Out-of-vocabulary terms are ignored and ties go to the lowest class label. An untrained model returns nulls.
        """
        if not self.class_sizes:
            return df.selectExpr(
                key, "int(NULL) AS prediction", "double(NULL) AS confidence"
            )
        occurrences = df.select(key, F.explode_outer(terms(text)).alias("term"))
        scored = (
            lookup_join(occurrences, self.vocabulary, ["term"])
            .groupBy(key)
            .agg(*(self._score(c).alias(f"score_{c}") for c in self.class_sizes))
        )
        scores = {c: F.col(f"score_{c}") for c in self.class_sizes}
        max_score = F.array_max(F.array(*scores.values()))
        best_class = F.coalesce(
            *(
                F.when(
                    score >= max_score - _TIE_TOLERANCE,
                    F.struct(F.lit(c).alias("label"), score.alias("score")),
                )
                for c, score in scores.items()
            )
        )
        # Subtract the top score before exponentiating to avoid underflow on long documents.
        evidence = sum(
            F.exp(score - F.col("winner.score")) for score in scores.values()
        )
        return scored.withColumn("winner", best_class).select(
            key,
            F.col("winner.label").alias("prediction"),
            (1 / evidence).alias("confidence"),
        )

    def _score(self, label: int) -> Column:
        vocab_stats = self.vocabulary.measured
        log_prior = math.log(self.class_sizes[label] / sum(self.class_sizes.values()))
        log_total = math.log(
            max(vocab_stats[f"total_{label}"] + vocab_stats["n_terms"], 1)
        )
        return (
            F.coalesce(F.sum(F.col(f"log_{label}") - log_total), F.lit(0.0)) + log_prior
        )
