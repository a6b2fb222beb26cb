"""Document quality scoring with weak supervision, using only native Spark expressions.

Each rule is a labeling function that votes for a document, votes against it or abstains. Expectation-maximisation
(EM) estimates each rule's accuracy on good and bad documents from the votes, without labels (Dawid and Skene, 1979).
Documents are filtered on their posterior probability of being good, so a single unreliable rule cannot reject one.
Only two hard filters override the posterior: a minimum word count and a maximum share of words in repeated n-grams.

Every row is scored and counted, regardless of its id. Null or blank text has no words, gets no votes and is rejected.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.corpus import pack_rows
from factorloom.llm.expressions import WORD_PATTERN, count_matches, let, text_or_empty
from factorloom.operators.groups import lookup_join
from factorloom.runtime import checkpoint
from factorloom.validation import require_columns

FOR, ABSTAIN, AGAINST = 1, 0, -1
# Fitting collects one count per distinct vote pattern, so at most 3 ** MAX_RULES rows reach the driver.
MAX_RULES = 12

_REPEAT_WORDS = 8
# Smoothing prior on each rule's accuracy, equivalent to 8 correct votes out of 10.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class Rule:
    """A labeling function. ``value`` is SQL over the ``measure_texts`` columns; each condition is appended to it."""

    value: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        """Return FOR or AGAINST, or ABSTAIN if neither condition holds or the value is null."""
        is_good, is_bad = (
            F.expr(f"({self.value}) {condition}")
            for condition in (self.good_if, self.bad_if)
        )
        return (
            F.when(is_bad, AGAINST)
            .when(is_good, FOR)
            .otherwise(ABSTAIN)
            .cast("tinyint")
        )


RULES = {
    "few_symbols": Rule("try_divide(n_symbols, n_words)", "<= 0.02", "> 0.1"),
    "mostly_letters": Rule("try_divide(n_letters, word_chars)", ">= 0.9", "< 0.8"),
    "few_capitals": Rule("try_divide(n_capitals, n_letters)", "<= 0.1", "> 0.3"),
    "plain_words": Rule("try_divide(n_plain_words, n_words)", ">= 0.8", "< 0.65"),
    "word_length": Rule(
        "try_divide(word_chars, n_words)", "BETWEEN 3.5 AND 7", "NOT BETWEEN 3 AND 10"
    ),
    "function_words": Rule("try_divide(n_short_words, n_words)", ">= 0.12", "< 0.05"),
    "sentence_length": Rule(
        "try_divide(n_sentences, n_words)",
        "BETWEEN 0.025 AND 0.25",
        "NOT BETWEEN 0.01 AND 0.4",
    ),
    "varied_words": Rule(
        "try_divide(ln(n_distinct_words), ln(n_words))", ">= 0.8", "< 0.7"
    ),
    "varied_lines": Rule("try_divide(n_dup_lines, n_lines)", "<= 0.1", "> 0.3"),
    "varied_passages": Rule("try_divide(n_repeat_words, n_words)", "<= 0.05", "> 0.2"),
}


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the prior for good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    @property
    def evidence(self) -> list[dict[int, float]]:
        """The log-likelihood ratio (good vs. bad) of each possible vote, per rule."""
        return [
            {
                AGAINST: math.log((1 - good_acc) / bad_acc),
                ABSTAIN: 0.0,
                FOR: math.log(good_acc / (1 - bad_acc)),
            }
            for good_acc, bad_acc in zip(
                self.accuracy_on_good, self.accuracy_on_bad, strict=True
            )
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(self.prior_log_odds)
        for rule_index, weights in enumerate(self.evidence):
            log_odds += F.lit([weights[AGAINST], weights[ABSTAIN], weights[FOR]])[
                votes[rule_index] - AGAINST
            ]
        return 1 / (1 + F.exp(-log_odds))


def score_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return each row's ``measure_texts`` metrics, rule ``votes``, posterior ``quality`` and ``kept`` flag.

    ``base_failed`` marks rows rejected by a hard filter. The ``min_probability`` threshold is inclusive.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"expected 1 to {MAX_RULES} rules")
    votes_df = checkpoint(measure_texts(docs)).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules.values()))
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    n_words = F.col("n_words")
    fails_hard_filter = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored_df = votes_df.withColumns(
        {"quality": model.posterior(F.col("votes")), "base_failed": fails_hard_filter}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )


def filter_by_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``score_quality`` with the given options."""
    rejected_df = (
        score_quality(docs, **options)
        .where("NOT kept")
        .select("doc_id", "text_hash", "kept")
        .distinct()
    )
    packed_df = pack_rows(
        docs, "doc_id", F.xxhash64(text_or_empty()).alias("text_hash")
    )
    return (
        lookup_join(packed_df, rejected_df, ["doc_id", "text_hash"])
        .where("kept IS NULL")
        .select("row.*")
    )


def measure_texts(docs: DataFrame) -> DataFrame:
    """Compute the per-row text metrics used by the rules. ``text_hash`` distinguishes rows that share an id.

    Words are whitespace-delimited, and blank lines are ignored. ``n_dup_lines`` counts duplicates of an earlier
    line, and ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once in the text.
    """
    require_columns(docs, ["doc_id", "text"])
    text, words, lines, remaining_chars = map(F.col, ("text", "words", "lines", "rest"))
    text_parts = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Stripping spaces and lowercase letters removes most of the text, so the other characters are cheap to count.
        F.regexp_replace(text, r"[a-z \p{Ll}]+", "").alias("rest"),
    )
    word_chars = F.length(F.concat_ws("", words))
    metrics = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": count_matches(remaining_chars, "[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_letters": word_chars - count_matches(remaining_chars, r"[^\p{L}\s\p{M}]"),
        "n_capitals": count_matches(remaining_chars, r"\p{Lu}"),
        "n_sentences": count_matches(text, r"[.!?](?!\S)"),
        "n_short_words": count_matches(text, r"\s\p{Ll}{1,3}+(?!\S)"),
        "n_plain_words": count_matches(
            text, r"""(?<!\S)["(]?+\p{L}[\p{L}\p{M}'’-]*+[")]?+[.,;:!?]?+[")]?+(?!\S)"""
        ),
    }
    tokenized_df = docs.select("doc_id", text_or_empty().alias("text")).select(
        "*", F.inline(F.array(text_parts))
    )
    metric_cols = (
        metric.cast("bigint").alias(name) for name, metric in metrics.items()
    )
    return tokenized_df.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), *metric_cols
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit the label model with EM on document counts per vote pattern, starting from a majority-vote model."""
    model = LabelModel(0.5, [_PRIOR_ACCURACY] * n_rules, [_PRIOR_ACCURACY] * n_rules)
    sorted_counts = sorted(pattern_counts.items())
    for _ in range(_MAX_ITERATIONS):
        prev_model, model = model, _em_step(model, sorted_counts)
        old_params, new_params = (
            [m.good_share, *m.accuracy_on_good, *m.accuracy_on_bad]
            for m in (prev_model, model)
        )
        if math.dist(old_params, new_params) < _TOLERANCE:
            break
    return model


def _em_step(
    model: LabelModel, pattern_counts: Sequence[tuple[tuple[int, ...], int]]
) -> LabelModel:
    """Run one EM iteration: compute expected good and bad counts per vote pattern, then re-estimate the model."""
    evidence = model.evidence
    prior = model.prior_log_odds
    good_counts, bad_counts = (
        [dict.fromkeys(weights, 0.0) for weights in evidence] for _ in range(2)
    )
    for votes, count in pattern_counts:
        log_odds = prior + sum(
            weights[vote] for weights, vote in zip(evidence, votes, strict=True)
        )
        expected_good = count / (1 + math.exp(-log_odds))
        for rule_index, vote in enumerate(votes):
            good_counts[rule_index][vote] += expected_good
            bad_counts[rule_index][vote] += count - expected_good

    def accuracy(counts: dict[int, float], label: int) -> float:
        return (counts[label] + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts[FOR] + counts[AGAINST] + _PRIOR_VOTES
        )

    n_good = sum(good_counts[0].values())
    n_bad = sum(bad_counts[0].values())
    good_share = (n_good + 1) / (n_good + n_bad + 2)
    return LabelModel(
        good_share,
        [accuracy(x, FOR) for x in good_counts],
        [accuracy(x, AGAINST) for x in bad_counts],
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. A hash pre-check skips the sort for most texts."""
    n_ngrams = F.size(words) - _REPEAT_WORDS + 1
    starts = F.sequence(F.lit(1), n_ngrams)
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for width in (1, 2, 4):
        hashes = let(hashes, partial(_double_window_hashes, width))

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, _REPEAT_WORDS)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.words == F.get(ordered, index - 1).words) | (
                ngram.words == F.get(ordered, index + 1).words
            )

        return F.sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered_words(offsets: Column) -> Column:
        increments = F.transform(
            offsets,
            lambda start, i: F.least(
                start - F.get(offsets, i - 1), F.lit(_REPEAT_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, n: acc + n)

    exact_count = let(
        let(F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(exact_count)
    )


def _double_window_hashes(width: int, hashes: Column) -> Column:
    """Combine the hashes of sliding windows of ``width`` words into hashes of windows twice as wide."""
    left_hashes, right_hashes = (
        F.slice(hashes, start, F.size(hashes) - width) for start in (1, width + 1)
    )
    return F.zip_with(
        left_hashes,
        right_hashes,
        lambda left, right: left.bitwiseXOR(F.shiftleft(right, width)),
    )
