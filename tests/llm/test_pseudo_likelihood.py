import random

import numpy as np
import pyarrow as pa
import pytest

from factorloom.llm import pseudo_likelihood
from factorloom.llm.jobs import pseudo_likelihood_scores
from factorloom.llm.pseudo_likelihood import (
    Architecture,
    fit_window_model,
    loss_gradient,
    score_documents,
    word_log_probabilities,
)
from factorloom.llm.vector_sums import squeezed, decompress_array
from factorloom.llm.words import NON_SPACE, Words
from tests.helpers import auc, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)

SMALL_ARCHITECTURE = Architecture(n_embeddings=128, n_buckets=1 << 14)


def make_word_pairs(seed, n_pairs, n_pair_types=12):
    """Generate word pairs where only the right neighbour predicts the first word and only the left predicts the second."""
    return " ".join(
        f"open{n} close{n}"
        for n in random.Random(seed).choices(range(n_pair_types), k=n_pairs)
    )


@pytest.fixture(scope="module")
def training_docs(spark):
    return documents(spark, {seed: make_word_pairs(seed, 500) for seed in range(200)})


@pytest.fixture(scope="module")
def model(training_docs):
    return fit_window_model(training_docs, SMALL_ARCHITECTURE, shard_bytes=250_000)


def test_predicts_held_out_words_from_left_and_right_context(model):
    scores = word_log_probabilities(
        model, Words(pa.array([make_word_pairs(999, 200)]), NON_SPACE)
    )
    unigram_baseline = -np.log(24)
    assert min(scores[::2].mean(), scores[1::2].mean()) > unigram_baseline / 10


def test_context_distinguishes_thousands_of_equally_frequent_words(spark):
    fitted_model = fit_window_model(
        documents(
            spark, {seed: make_word_pairs(seed, 1000, 3000) for seed in range(330)}
        )
    )

    def score_closing_words(shift):
        texts = [
            f"{make_word_pairs(n, 1, 3000)} open{n} close{(n + shift) % 3000} {make_word_pairs(n + 1, 1, 3000)}"
            for n in pair_ids
        ]
        return word_log_probabilities(fitted_model, Words(pa.array(texts), NON_SPACE))[
            3::6
        ]

    pair_ids = range(3000)
    matched_scores = score_closing_words(0)
    mismatched_scores = score_closing_words(1)
    frequency_band_baseline = -np.log(6000 / 16)
    assert (
        matched_scores.mean() > frequency_band_baseline + 1
        and (matched_scores > mismatched_scores).mean() > 0.95
    )
    assert (
        len(set(fitted_model.lexicon.embeddings))
        == len(fitted_model.lexicon.embeddings)
        > 5900
    )


def test_word_probabilities_sum_to_one_for_fixed_context(spark):
    fitted_model = fit_window_model(
        documents(spark, {0: make_word_pairs(0, 20_000, 100)}), phases=1
    )
    texts = [
        f"open1 {word} open2"
        for word in ["unseen", *set(make_word_pairs(0, 20_000, 100).split())]
    ]
    unseen_prob, *seen_probs = np.exp(
        word_log_probabilities(fitted_model, Words(pa.array(texts), NON_SPACE))[1::3]
    )
    assert sum(
        seen_probs
    ) + unseen_prob * fitted_model.lexicon.n_unseen == pytest.approx(1, abs=1e-4)


def test_scores_sum_over_full_text_and_ignore_adjacent_rows(spark, model):
    long_text = make_word_pairs(1, 100_000)
    texts = dict(enumerate([*EDGE_CASE_TEXTS, long_text, long_text + " close1 close2"]))
    actual = collect_by_doc_id(
        score_documents(documents(spark, texts), model),
        "n_words",
        "log_likelihood",
        "pseudo_perplexity",
    )
    for doc_id, text in texts.items():
        log_probs = word_log_probabilities(
            model, Words(pa.array([text], pa.string()), NON_SPACE)
        )
        perplexity = (
            pytest.approx(np.exp(-log_probs.mean()), rel=1e-4)
            if len(log_probs)
            else None
        )
        assert actual[doc_id] == (
            len((text or "").encode().split()),
            pytest.approx(log_probs.sum(), rel=1e-4),
            perplexity,
        )


def test_model_is_independent_of_partitioning(training_docs, model):
    refitted_model = fit_window_model(
        training_docs.repartition(7), SMALL_ARCHITECTURE, shard_bytes=250_000
    )
    np.testing.assert_allclose(refitted_model.weights, model.weights, atol=1e-5)


def test_traverses_trees_once_per_shard_regardless_of_batch_count(model, monkeypatch):
    original_turns = pseudo_likelihood._turns
    calls = []
    monkeypatch.setattr(
        pseudo_likelihood,
        "_turns",
        lambda *args: calls.append(args) or original_turns(*args),
    )
    accumulator = pseudo_likelihood._with_weight_views(
        model, np.zeros(pseudo_likelihood._n_weights(model), np.int32)
    )
    pseudo_likelihood._train_shard(
        model,
        Words(pa.array([make_word_pairs(0, 5000)]), NON_SPACE),
        0.02,
        7,
        accumulator,
        1,
        2**-8,
    )
    assert len(calls) == 1 and accumulator.weights.any()


def test_cached_tree_paths_match_direct_traversal():
    initial_model = pseudo_likelihood._init_model(
        SMALL_ARCHITECTURE,
        2000.0 // np.arange(1, SMALL_ARCHITECTURE.n_buckets + 1),
        seed=7,
    )
    used_ranks = np.arange(2000)
    ranks = np.random.default_rng(0).integers(0, 2000, 500)
    paths = pseudo_likelihood._TreePaths(initial_model, used_ranks)
    expected = pseudo_likelihood._turns(initial_model.lexicon, ranks)
    steps, levels = paths.to(ranks)
    expected = expected._replace(forks=paths.forks.slots[expected.forks])
    assert sorted(zip(*steps, strict=True)) == sorted(zip(*expected, strict=True))
    sums = pseudo_likelihood._sum_levels(
        steps.owners, levels, steps.forks[:, None].astype(float), len(ranks)
    )
    np.testing.assert_array_equal(
        sums[:, 0], np.bincount(expected.owners, expected.forks, len(ranks))
    )


def test_scoring_sums_over_tree_paths_without_materialising_them(monkeypatch):
    random_model = pseudo_likelihood._init_model(
        SMALL_ARCHITECTURE,
        20_000.0 // np.arange(1, SMALL_ARCHITECTURE.n_buckets + 1),
        seed=7,
    )
    rng = np.random.default_rng(0)
    random_model.forks[:] = rng.normal(0, 0.3, random_model.forks.shape)
    ranks = np.arange(0, 16_000, 20)
    projected = rng.normal(0, 1, (800, SMALL_ARCHITECTURE.embedding_width)).astype(
        np.float32
    )
    word_indices, nodes, signs, log_odds = pseudo_likelihood._turns(
        random_model.lexicon, ranks
    )
    margins = signs * (
        (projected[word_indices] * random_model.forks[nodes]).sum(axis=1) + log_odds
    )
    expected = np.bincount(word_indices, -np.logaddexp(0, -margins), len(ranks))

    monkeypatch.delattr(pseudo_likelihood, "_turns")
    tokens = Words(pa.array([make_word_pairs(0, 3000, 3000)]), NON_SPACE)
    unchunked_scores = word_log_probabilities(random_model, tokens)
    monkeypatch.setattr(
        pseudo_likelihood, "_SORTED_WORDS", pseudo_likelihood._BATCH_WORDS
    )
    np.testing.assert_array_equal(
        word_log_probabilities(random_model, tokens), unchunked_scores
    )
    np.testing.assert_allclose(
        pseudo_likelihood._within_class_log_probs(random_model, ranks, projected),
        expected,
        1e-5,
    )


@pytest.mark.parametrize(
    ("largest", "n_bytes"),
    [(0, 1), (127, 1), (128, 2), (1 << 15, 4), ((1 << 31) - 1, 4)],
)
def test_deltas_round_trip_through_narrowest_integer_type(largest, n_bytes):
    for deltas in np.int32([[0, largest], [-largest - 1, 0]]):
        assert squeezed(deltas)[0] == n_bytes
        np.testing.assert_array_equal(
            decompress_array(squeezed(deltas), np.int32), deltas, strict=True
        )


def test_broadcast_model_is_deserialised_once(spark, model):
    broadcast = pseudo_likelihood._broadcast_model(spark, model)
    assert pseudo_likelihood._load_broadcast_model(
        broadcast
    ) is pseudo_likelihood._load_broadcast_model(broadcast)


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, len(model.weights))
    contexts = rng.integers(0, 9, (20, 4))
    classes = rng.integers(0, SMALL_ARCHITECTURE.n_classes, 20)

    def loss(params):
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            SMALL_ARCHITECTURE.layers(params)
        )
        hidden = np.maximum(
            embeddings[contexts].reshape(20, -1) @ hidden_weights + hidden_bias, 0
        )
        exp_logits = np.exp(hidden @ output_weights.T + output_bias.T)
        return -np.log(
            exp_logits[np.arange(20), classes] / exp_logits.sum(axis=1)
        ).mean()

    gradient = loss_gradient(model._replace(weights=weights), contexts, classes)
    for step in rng.normal(0, 1e-7, (5, len(weights))):
        assert (loss(weights + step) - loss(weights - step)) / 2 == pytest.approx(
            gradient @ step, rel=1e-4
        )


def test_model_trained_on_no_words_is_uniform_and_scores_every_row(spark):
    empty_model = fit_window_model(
        with_conflicting_columns(documents(spark, [(1, None), (1, " "), (None, "a")])),
        SMALL_ARCHITECTURE,
    )
    scores = score_documents(
        with_conflicting_columns(documents(spark, [(None, "a b"), (1, "c"), (1, "c")])),
        empty_model,
    )
    uniform = pytest.approx(SMALL_ARCHITECTURE.n_buckets, rel=0.01)
    assert collect_rows(scores.select("doc_id", "pseudo_perplexity")) == [
        (None, uniform),
        (1, uniform),
        (1, uniform),
    ]


def test_empty_table(spark):
    docs = documents(spark, {})
    assert (
        score_documents(docs, fit_window_model(docs, SMALL_ARCHITECTURE)).collect()
        == []
    )


def test_job_scores_low_quality_documents_as_perplexity_outliers(spark, sample_dir):
    """Garbled text has much higher perplexity than prose, and repetitive text much lower."""
    perplexity = collect_by_doc_id(
        pseudo_likelihood_scores(spark, sample_dir), "pseudo_perplexity"
    )
    labels = read_sample_rows(sample_dir, "labels")
    assert len(perplexity) == len(read_sample_rows(sample_dir))
    log_perplexity = np.log([perplexity[row["doc_id"]] for row in labels])
    assert (
        auc(
            [1 - row["quality"] for row in labels],
            np.abs(log_perplexity - np.median(log_perplexity)),
        )
        > 0.85
    )
