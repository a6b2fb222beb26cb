"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020) using a small context-window network.

The network embeds the words on both sides of a masked word and predicts that word with a hierarchical softmax (Morin
and Bengio, 2005): first its class, then each branch decision on its path through that class's binary tree. Every word
in the corpus has its own embedding and leaf, so the model grows with the vocabulary. Words are identified by hash
bucket, and the number of buckets bounds the model size.

Training makes a single pass over the corpus, which is hash-partitioned into phases and each phase into shards. A task
trains a replica of the network on each shard, and the replicas are averaged after each phase (McDonald, Hall and
Mann, 2010). Sharding depends only on the documents, so the model is independent of the cluster and the file layout.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.arrays import counts_to_offsets, runs
from factorloom.llm.corpus import Corpus
from factorloom.llm.vector_sums import (
    BLOCK_SCHEMA,
    to_block_batches,
    to_blocks,
    squeezed,
    sum_blocks,
    decompress_array,
)
from factorloom.llm.words import NON_SPACE, Words, chunk_batches
from factorloom.validation import require_columns

_SMOOTHING = 0.01
_BATCH_WORDS = 2048
_LEVEL_BATCH_SIZE = 3
# Chunk sizes for scoring: words sorted by rank at a time, and consecutive sorted words per tree traversal.
_SORTED_WORDS = 64 * _BATCH_WORDS
_WALKING_WORDS = 4096
# Adam's first and second moment decay rates, beta1 and beta2 (Kingma and Ba, 2015).
_MOMENTUM, _ENERGY = 0.9, 0.99
# Learning rate multiplier for rarely updated word and node vectors, which use AdaGrad (Duchi, Hazan and Singer, 2011).
_SPARSE_RATE = 15
# Updates are summed as integer multiples of this step, so the result does not depend on summation order.
_QUANTIZATION_STEP = 2.0**-23
# The many word and node vectors use a coarser step, which keeps this many fractional bits of each shard's update.
_SPARSE_PLACES = 4


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. ``radius`` is the number of context words on each side.

    ``n_embeddings`` defaults to one embedding per word. ``n_classes`` is the size of the top level of the softmax.
    """

    radius: int = 2
    embedding_width: int = 12
    hidden_width: int = 32
    n_embeddings: int | None = None
    n_classes: int = 64
    n_buckets: int = 1 << 20

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """The shapes of the embeddings, and of the weights and biases of both layers."""
        n_inputs = 2 * self.radius * self.embedding_width
        hidden = [(n_inputs, self.hidden_width), (self.hidden_width,)]
        output = [(self.n_classes, self.hidden_width), (self.n_classes, 1)]
        return [(self.n_embeddings, self.embedding_width), *hidden, *output]

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat weight vector into views matching ``shapes``."""
        bounds = counts_to_offsets([math.prod(shape) for shape in self.shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(
                np.split(weights, bounds[1:-1]), self.shapes, strict=True
            )
        ]


class Vocabulary(NamedTuple):
    """Maps hash buckets to frequency ``ranks``, and each rank to an embedding index and a class.

    The ``n_unseen`` empty buckets share the last rank. ``roots`` holds the root node of each class's tree. Internal
    node ``r`` routes ranks ``>= r`` to its right child in ``branches``, and ``log_odds`` holds the count-based prior
    for going right. Node 0 denotes a leaf.
    """

    ranks: np.ndarray
    embeddings: np.ndarray
    classes: np.ndarray
    n_unseen: int
    roots: np.ndarray
    branches: np.ndarray
    log_odds: np.ndarray


class WindowModel(NamedTuple):
    """A fitted model, with the network weights stored in one flat vector.

    Branch decisions use the dot product of the node's vector in ``forks`` and the ``projection`` of the hidden layer.
    """

    architecture: Architecture
    lexicon: Vocabulary
    weights: np.ndarray
    projection: np.ndarray
    forks: np.ndarray


class _BranchDecisions(NamedTuple):
    """Decisions along words' tree paths, as parallel arrays: word index, node, direction (-1 or 1), prior log-odds."""

    owners: np.ndarray
    forks: np.ndarray
    sides: np.ndarray
    log_odds: np.ndarray


def fit_window_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    phases: int = 3,
    shard_bytes: int = 1 << 21,
    learning_rate: float = 0.02,
    seed: int = 7,
) -> WindowModel:
    """Build the vocabulary and train on all documents, after dropping null ids and deduplicating by id.

    If the input has no words, the model assigns the same probability to every word.
    """
    corpus = Corpus.of(docs)
    count_words = partial(_count_words, architecture.n_buckets)
    counts = sum_blocks(
        corpus.texts.mapInArrow(count_words, BLOCK_SCHEMA), architecture.n_buckets
    )
    model = _init_model(architecture, counts, seed)
    n_words = max(counts.sum(), 1)

    n_shards = phases * max(math.ceil(corpus.n_bytes / phases / shard_bytes), 1)
    sharded_texts = corpus.texts.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(n_shards))
    )
    unit = 2.0 ** -(_SPARSE_PLACES + n_shards.bit_length())
    for phase in range(phases):
        shards = sharded_texts.where(F.col("shard") % phases == phase).repartition(
            "shard"
        )
        model_bc = _broadcast_model(docs.sparkSession, model)
        train = partial(_train_partition, model_bc, n_words, unit, learning_rate, seed)
        _apply_updates(
            model,
            shards.sortWithinPartitions("shard", "doc_id").mapInArrow(
                train, BLOCK_SCHEMA
            ),
            unit,
        )
        model_bc.destroy()
    return model


def score_documents(docs: DataFrame, model: WindowModel) -> DataFrame:
    """Return each row's ``n_words``, summed conditional ``log_likelihood`` in nats, and ``pseudo_perplexity``.

    Text is split on whitespace, with A-Z lowercased. Null or blank text has a log-likelihood of 0 and a null
    perplexity. Every row is scored, including those with null or duplicate ids.
    """
    require_columns(docs, ["doc_id", "text"])
    model_bc = _broadcast_model(docs.sparkSession, model)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = _load_broadcast_model(model_bc)
        for chunk in chunk_batches(batches):
            words = Words(chunk["text"], NON_SPACE)
            sums = np.bincount(
                words.rows, word_log_probabilities(local_model, words), chunk.num_rows
            ).astype(float)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": words.counts,
                    "log_likelihood": sums,
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    scores = texts.mapInArrow(
        score_partition, "doc_id bigint, n_words bigint, log_likelihood double"
    )
    return scores.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_words"))
    )


def word_log_probabilities(model: WindowModel, words: Words) -> np.ndarray:
    """Return the log-probability of each word given its left and right context."""
    lexicon = model.lexicon
    layers = model.architecture.layers(model.weights)
    examples = _Examples(model, words)
    scores = np.where(
        examples.ranks == len(lexicon.classes) - 1, -math.log(lexicon.n_unseen), 0.0
    )
    for chunk_start in range(0, len(words), _SORTED_WORDS):
        chunk = slice(chunk_start, chunk_start + _SORTED_WORDS)
        projected = []
        for start in range(len(words))[chunk][::_BATCH_WORDS]:
            batch = slice(start, start + _BATCH_WORDS)
            contexts, ranks = examples[batch]
            _, hidden, logits = _forward(layers, contexts)
            target_logits = logits[lexicon.classes[ranks], np.arange(len(ranks))]
            scores[batch] += target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
            projected.append(hidden @ model.projection)
        ranks = examples.ranks[chunk].astype(np.int64)
        projected = np.concatenate(projected)
        sorted_keys = np.sort(ranks << 32 | np.arange(len(ranks)))
        for keys in np.split(
            sorted_keys, range(_WALKING_WORDS, len(ranks), _WALKING_WORDS)
        ):
            indices = keys & 0xFFFFFFFF
            scores[chunk_start + indices] += _within_class_log_probs(
                model, keys >> 32, projected.take(indices, axis=0)
            )
    return scores


def _within_class_log_probs(
    model: WindowModel, ranks: np.ndarray, projected: np.ndarray
) -> np.ndarray:
    """Sum branch log-probabilities level by level. Words with nearby ranks share most nodes and have similar depths."""
    lexicon = model.lexicon
    log_probs = np.zeros(len(ranks))
    nodes = lexicon.roots.take(lexicon.classes.take(ranks)).astype(np.intp)
    while (is_internal := nodes > 0).any():
        go_right = ranks >= nodes
        margins = np.einsum(
            "ij,ij->i", projected, model.forks.take(nodes, axis=0)
        ) + lexicon.log_odds.take(nodes)
        margins *= 2 * go_right.astype(np.float32) - 1
        log_probs += (
            np.minimum(margins, 0) - np.log1p(np.exp(-np.abs(margins)))
        ) * is_internal
        nodes = lexicon.branches.take(2 * nodes + go_right).astype(np.intp)
    return log_probs


def loss_gradient(
    model: WindowModel, contexts: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the gradient of the mean cross-entropy of ``classes``, given the embedding indices of their contexts."""
    dense_grads, input_grads, _ = _compute_gradients(
        model, contexts, classes, _turns(model.lexicon, classes[:0]), levels=[0, 0]
    )
    embedding_grads = _sum_rows(
        contexts.ravel(), input_grads, model.architecture.n_embeddings
    )
    return np.append(embedding_grads, dense_grads[: -model.projection.size]) / len(
        classes
    )


def _compute_gradients(
    model: WindowModel,
    contexts: np.ndarray,
    classes: np.ndarray,
    decisions: _BranchDecisions,
    levels: list[int],
) -> tuple[np.ndarray, ...]:
    """Return summed-loss gradients for the dense weights (layers and projection), context words and decisions."""
    layers = model.architecture.layers(model.weights)
    _, hidden_weights, _, output_weights, _ = layers
    inputs, hidden, logits = _forward(layers, contexts)
    logit_grads = np.exp(logits, out=logits)
    logit_grads /= logit_grads.sum(axis=0)
    logit_grads[classes, np.arange(len(classes))] -= 1
    projected_grads, node_grads = _branch_gradients(
        model.forks, hidden @ model.projection, decisions, levels
    )
    hidden_grads = logit_grads.T @ output_weights
    hidden_grads += projected_grads @ model.projection.T
    hidden_grads *= hidden > 0
    input_grads = (hidden_grads @ hidden_weights.T).reshape(contexts.size, -1)
    layer_grads = (
        inputs.T @ hidden_grads,
        np.einsum("ij->j", hidden_grads),
        logit_grads @ hidden,
        logit_grads.sum(axis=1),
    )
    dense_grads = np.concatenate(
        [grad.ravel() for grad in (*layer_grads, hidden.T @ projected_grads)]
    )
    return dense_grads, input_grads, node_grads


def _branch_gradients(
    table: np.ndarray,
    projected: np.ndarray,
    decisions: _BranchDecisions,
    levels: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return gradients per row of ``projected`` and per branch decision, batching tree levels to fit in CPU cache."""
    root_inputs = projected.take(decisions.owners[: levels[1]], axis=0)
    projected_grads, node_grads = np.empty((2, levels[-1], table.shape[1]), table.dtype)
    for first_level in range(0, len(levels) - 1, _LEVEL_BATCH_SIZE):
        bounds = levels[first_level : first_level + _LEVEL_BATCH_SIZE + 1]
        batch = slice(bounds[0], bounds[-1])
        inputs = np.concatenate(
            [root_inputs[: stop - start] for start, stop in pairwise(bounds)],
            out=node_grads[batch],
        )
        node_vectors = table.take(
            decisions.forks[batch], axis=0, out=projected_grads[batch], mode="clip"
        )
        signs = decisions.sides[batch]
        margins = signs * (
            np.einsum("ij,ij->i", inputs, node_vectors) + decisions.log_odds[batch]
        )
        logit_grads = (
            (signs * (np.tanh(margins / 2) - 1) / 2)
            .repeat(node_vectors.shape[1])
            .reshape(node_vectors.shape)
        )
        node_vectors *= logit_grads
        inputs *= logit_grads
    return (
        _sum_levels(decisions.owners, levels, projected_grads, len(projected)),
        node_grads,
    )


def _sum_levels(
    groups: np.ndarray, levels: list[int], rows: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum rows by group like ``_sum_rows``, assuming each level's groups are a prefix of the previous level's."""
    sums = np.zeros((levels[1], rows.shape[1]))
    group_sums = np.zeros((n_groups, rows.shape[1]), rows.dtype)
    for start, stop in pairwise(levels):
        sums[: stop - start] += rows[start:stop]
    _put_rows(group_sums, groups[: levels[1]], sums.astype(rows.dtype))
    return group_sums


def _sum_rows(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.array(
        [np.bincount(groups, column, n_groups) for column in rows.T], rows.dtype
    ).T


class _Examples:
    """The context and target rank of each word. Embedding 0 pads the context at both ends of a text."""

    def __init__(self, model: WindowModel, words: Words):
        radius = model.architecture.radius
        self.ranks = model.lexicon.ranks[
            _hash_to_buckets(words, model.architecture.n_buckets)
        ]
        self._places = np.arange(len(words)) + radius * (words.rows + 1)
        self._padded = np.zeros(len(words) + radius * (len(words.counts) + 1), np.int32)
        self._padded[self._places] = model.lexicon.embeddings[self.ranks]
        self._steps = np.r_[-radius:0, 1 : radius + 1]

    def __getitem__(self, index: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = self._places[index]
        return (
            np.column_stack(
                [self._padded.take(positions + offset) for offset in self._steps]
            ),
            self.ranks[index],
        )


class _ShardRows:
    """A local copy of the weight table rows used by a shard. ``slots`` maps table row indices to local indices."""

    def __init__(self, table: np.ndarray, used_rows: np.ndarray):
        self.slots = np.zeros(len(table), np.int32)
        self.slots[used_rows] = 1
        self._table, self._numbers = table, np.flatnonzero(self.slots)
        self.slots[self._numbers] = np.arange(len(self._numbers))
        self.values, self._energy = table.take(self._numbers, axis=0), np.full(
            len(self._numbers), 1e-3, np.float32
        )
        self._scratch = np.empty(len(self._numbers), np.int32)

    def descend(
        self, slots: np.ndarray, gradients: np.ndarray, learning_rate: float
    ) -> None:
        slots, groups = self._distinct(slots.astype(np.intp))
        gradients = _sum_rows(groups, gradients, len(slots))
        self._energy[slots] = sum_squares = self._energy.take(slots) + np.square(
            gradients
        ).mean(axis=1)
        gradients *= (learning_rate / np.sqrt(sum_squares))[:, None]
        values = self.values.take(slots, axis=0)
        values -= gradients
        _put_rows(self.values, slots, values)

    def add_changes(self, total: np.ndarray, shard_weight: float, unit: float) -> None:
        for start in range(0, len(self._numbers), _BATCH_WORDS):
            indices = self._numbers[start : start + _BATCH_WORDS]
            values = self.values[start : start + _BATCH_WORDS]
            updates = _quantize_updates(
                values - self._table.take(indices, axis=0), shard_weight, unit
            )
            _put_rows(total, indices, total.take(indices, axis=0) + updates)

    def _distinct(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique slots in arbitrary order and their inverse indices, without sorting."""
        indices = np.arange(len(slots), dtype=np.int32)
        self._scratch[slots] = indices
        representatives = self._scratch[slots]
        groups = np.empty(len(slots), np.intp)
        unique_indices = np.flatnonzero(representatives == indices)
        groups[unique_indices] = np.arange(len(unique_indices))
        return slots[unique_indices], groups.take(representatives)


class _TreePaths:
    """Precomputed tree paths for the words in a shard, with a local copy of their node vectors in ``forks``."""

    def __init__(self, model: WindowModel, used_ranks: np.ndarray):
        decisions = _turns(model.lexicon, used_ranks)
        self.forks = _ShardRows(model.forks, decisions.forks)
        self._depths = np.bincount(decisions.owners, minlength=len(used_ranks)).astype(
            np.int16
        )
        self._starts = counts_to_offsets(self._depths)
        order = np.argsort(decisions.owners, kind="stable")
        steps = np.empty(
            len(order), [("slot_and_side", np.int32), ("log_odds", np.float32)]
        )
        steps["slot_and_side"] = self.forks.slots.take(decisions.forks) << 1 | (
            decisions.sides > 0
        )
        steps["log_odds"] = decisions.log_odds
        self._steps = steps.take(order)

    def to(self, words: np.ndarray) -> tuple[_BranchDecisions, list[int]]:
        """Return the decisions for shard-local word indices by level, deepest word first, and the level offsets."""
        depths = self._depths.take(words)
        deepest_first = np.argsort(-depths, kind="stable")
        sizes = len(words) - np.cumsum(np.bincount(depths))
        starts = self._starts.take(words.take(deepest_first))
        steps = self._steps.take(
            np.concatenate([starts[:size] + level for level, size in enumerate(sizes)])
        )
        word_indices = np.concatenate([deepest_first[:size] for size in sizes])
        slots = steps["slot_and_side"] >> 1
        signs = 2 * (steps["slot_and_side"] & 1).astype(np.float32) - 1
        return (
            _BranchDecisions(word_indices, slots, signs, steps["log_odds"]),
            counts_to_offsets(sizes).tolist(),
        )


def _put_rows(table: np.ndarray, numbers: np.ndarray, rows: np.ndarray) -> None:
    """Assign ``table[numbers] = rows``, copying each row as one contiguous block."""
    row_dtype = f"V{table.shape[1] * table.itemsize}"
    table.view(row_dtype).put(numbers, rows.view(row_dtype))


def _turns(lexicon: Vocabulary, ranks: np.ndarray) -> _BranchDecisions:
    word_indices = np.arange(len(ranks))
    nodes = lexicon.roots[lexicon.classes[ranks]]
    levels = []
    while not levels or len(word_indices):
        if not nodes.all():
            (internal,) = (nodes > 0).nonzero()
            word_indices = word_indices.take(internal)
            nodes = nodes.take(internal)
            ranks = ranks.take(internal)
        go_right = ranks >= nodes
        levels.append((word_indices, nodes, go_right))
        nodes = lexicon.branches.take(2 * nodes + go_right)
    word_indices, nodes, go_right = map(np.concatenate, zip(*levels, strict=True))
    return _BranchDecisions(
        word_indices,
        nodes,
        2 * go_right.astype(np.float32) - 1,
        lexicon.log_odds.take(nodes),
    )


def _forward(
    layers: list[np.ndarray], contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return inputs and hidden activations (one row per example) and max-shifted logits (one column per example)."""
    embeddings, hidden_weights, hidden_bias, output_weights, output_bias = layers
    inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
    hidden = inputs @ hidden_weights
    hidden += hidden_bias
    np.maximum(hidden, np.zeros_like(hidden), out=hidden)
    logits = output_weights @ hidden.T
    logits += output_bias
    logits -= logits.max(axis=0)
    return inputs, hidden, logits


def _broadcast_model(spark: SparkSession, model: WindowModel) -> Broadcast:
    parts = [
        (squeezed(part), part.dtype, part.shape)
        for part in map(np.asarray, (*model.lexicon, *model[2:]))
    ]
    return spark.sparkContext.broadcast((model.architecture, parts))


def _load_broadcast_model(shared: Broadcast) -> WindowModel:
    """Return the model, decompressing it on first use in each worker and caching it on the broadcast variable."""
    if not hasattr(shared, "unpacked"):
        architecture, parts = shared.value
        *lexicon, weights, projection, node_vectors = (
            decompress_array(data, dtype).reshape(shape) for data, dtype, shape in parts
        )
        shared.unpacked = WindowModel(
            architecture, Vocabulary(*lexicon), weights, projection, node_vectors
        )
    return shared.unpacked


def _train_partition(
    shared: Broadcast,
    n_words: float,
    unit: float,
    learning_rate: float,
    seed: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on each shard and yield the summed updates, weighted by fraction of all words, then the total weight."""
    model = _load_broadcast_model(shared)
    total = np.zeros(_n_weights(model) + 1, np.int32)
    chunks = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*runs(batch["shard"].to_numpy()), strict=True)
    )
    for _, shard in groupby(chunks, lambda chunk: chunk["shard"][0].as_py()):
        words = Words(pa.chunked_array([chunk["text"] for chunk in shard]), NON_SPACE)
        _train_shard(
            model,
            words,
            learning_rate,
            seed,
            _with_weight_views(model, total),
            len(words) / n_words,
            unit,
        )
        total[-1] += _quantize_updates(1, len(words) / n_words)
    yield from to_block_batches(total)


def _train_shard(
    model: WindowModel,
    words: Words,
    learning_rate: float,
    seed: int,
    total: WindowModel,
    shard_weight: float,
    unit: float,
) -> None:
    """Train a model replica for one pass over the shuffled words and add its weighted updates to ``total``."""
    lexicon = model.lexicon
    table = model.architecture.layers(model.weights)[0]
    contexts, ranks = _Examples(model, words)[
        np.random.default_rng(seed).permutation(len(words))
    ]
    is_used = np.bincount(ranks) > 0
    used_ranks = np.flatnonzero(is_used)
    local_indices = np.cumsum(is_used, dtype=np.int32).take(ranks) - 1
    embeddings = _ShardRows(table, np.append(lexicon.embeddings[used_ranks], 0))
    paths = _TreePaths(model, used_ranks)
    contexts = embeddings.slots.take(contexts)
    classes = lexicon.classes.take(ranks)
    nodes = paths.forks
    initial_dense = np.append(model.weights[table.size :], model.projection)
    weights = np.append(embeddings.values, initial_dense)
    split = -model.projection.size
    architecture = replace(model.architecture, n_embeddings=len(embeddings.values))
    replica = WindowModel(
        architecture,
        lexicon,
        weights[:split],
        weights[split:].reshape(model.projection.shape),
        nodes.values,
    )
    embeddings.values = architecture.layers(replica.weights)[0]

    dense = weights[-len(initial_dense) :]
    moment1 = np.zeros_like(initial_dense)
    moment2 = np.zeros_like(initial_dense)
    for step, start in enumerate(range(0, len(words), _BATCH_WORDS), 1):
        batch = slice(start, start + _BATCH_WORDS)
        decisions, levels = paths.to(local_indices[batch])
        dense_grads, input_grads, node_grads = _compute_gradients(
            replica, contexts[batch], classes[batch], decisions, levels
        )
        lr = learning_rate * (1 - start / len(words))
        embeddings.descend(contexts[batch].ravel(), input_grads, _SPARSE_RATE * lr)
        nodes.descend(decisions.forks, node_grads, _SPARSE_RATE * lr)
        dense_grads /= len(classes[batch])
        moment1 += (1 - _MOMENTUM) * (dense_grads - moment1)
        moment2 += (1 - _ENERGY) * (dense_grads * dense_grads - moment2)
        dense -= (
            lr
            * math.sqrt(1 - _ENERGY**step)
            / (1 - _MOMENTUM**step)
            * moment1
            / (np.sqrt(moment2) + 1e-6)
        )

    embeddings.add_changes(
        total.architecture.layers(total.weights)[0], shard_weight, unit
    )
    nodes.add_changes(total.forks, shard_weight, unit)
    updates = _quantize_updates(dense - initial_dense, shard_weight)
    total.weights[table.size :] += updates[:split]
    total.projection[:] += updates[split:].reshape(model.projection.shape)


def _quantize_updates(
    updates: np.ndarray | int, shard_weight: float, unit: float = _QUANTIZATION_STEP
) -> np.ndarray:
    return np.rint(updates * float(shard_weight / unit)).astype(np.int32)


def _n_weights(model: WindowModel) -> int:
    return model.weights.size + model.projection.size + model.forks.size


def _with_weight_views(model: WindowModel, vector: np.ndarray) -> WindowModel:
    """Return a copy of the model whose weights are all views into a flat vector."""
    weights, projection, node_vectors, _ = np.split(
        vector, np.cumsum([part.size for part in model[2:]])
    )
    width = model.architecture.embedding_width
    return model._replace(
        weights=weights,
        projection=projection.reshape(-1, width),
        forks=node_vectors.reshape(-1, width),
    )


def _apply_updates(model: WindowModel, blocks: DataFrame, unit: float) -> None:
    """Apply the replicas' mean update in place. Word and node updates are quantized to ``unit`` to compress well."""
    total = sum_blocks(blocks, _n_weights(model) + 1, np.int32)
    if total[-1]:
        sums = _with_weight_views(model, total)
        n_sparse = math.prod(model.architecture.shapes[0])
        model.weights[n_sparse:] += sums.weights[n_sparse:] / total[-1]
        model.projection[:] += sums.projection / total[-1]
        for weights, updates in (model.weights[:n_sparse], sums.weights[:n_sparse]), (
            model.forks,
            sums.forks,
        ):
            steps = np.divide(updates, total[-1] * _QUANTIZATION_STEP, dtype=np.float32)
            weights += np.multiply(np.rint(steps, out=steps), unit, out=steps)


def _hash_to_buckets(words: Words, n_buckets: int) -> np.ndarray:
    return ((words.hashes() >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def _count_words(
    n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_buckets)
    for chunk in chunk_batches(batches):
        np.add.at(
            counts, _hash_to_buckets(Words(chunk["text"], NON_SPACE), n_buckets), 1.0
        )
    yield to_blocks(counts)


def _init_model(
    architecture: Architecture, bucket_counts: np.ndarray, seed: int
) -> WindowModel:
    """Initialize a model from word counts. 3/4 of the classes hold one top word each; the rest are frequency bins."""
    n_seen = np.count_nonzero(bucket_counts)
    order = np.argsort(-bucket_counts, kind="stable")[:n_seen]
    n_unseen = max(len(bucket_counts) - n_seen, 1)
    ranks = np.full(len(bucket_counts), n_seen, np.int32)
    ranks[order] = np.arange(n_seen)
    counts = np.append(bucket_counts[order] + _SMOOTHING, n_unseen * _SMOOTHING)
    indices = np.arange(n_seen + 1)

    architecture = replace(
        architecture, n_embeddings=architecture.n_embeddings or n_seen + 2
    )
    n_head = (architecture.n_embeddings - 1) * 3 // 4
    embeddings = 1 + np.where(
        indices < n_head,
        indices,
        n_head + (indices - n_head) % (architecture.n_embeddings - n_head - 1),
    )
    n_head = architecture.n_classes * 3 // 4
    tail = counts[n_head:]
    tail_bins = (
        (np.cumsum(tail) - tail) / tail.sum() * (architecture.n_classes - n_head)
    ).astype(int)
    classes = np.append(
        indices[:n_head], np.minimum(n_head + tail_bins, architecture.n_classes - 1)
    )
    trees = _build_trees(
        counts,
        counts_to_offsets(np.bincount(classes, minlength=architecture.n_classes)),
    )
    lexicon = Vocabulary(
        ranks, embeddings.astype(np.int32), classes.astype(np.int16), n_unseen, *trees
    )

    weights = _init_weights(
        architecture, np.bincount(classes, counts, architecture.n_classes), seed
    )
    shape = architecture.hidden_width, architecture.embedding_width
    projection = (
        np.random.default_rng(seed + 1)
        .normal(0, shape[0] ** -0.5, shape)
        .astype(np.float32)
    )
    return WindowModel(
        architecture,
        lexicon,
        weights,
        projection,
        np.zeros((len(counts), shape[1]), np.float32),
    )


def _build_trees(
    counts: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a count-balanced binary tree for each rank range in ``bounds``. Return the roots, branches and log-odds."""
    cum_counts = np.append(0, np.cumsum(counts))
    n_roots = len(bounds) - 1
    links = np.zeros(n_roots + 2 * len(counts), np.int32)
    log_odds = np.zeros(len(counts), np.float32)
    lows = bounds[:-1]
    highs = bounds[1:]
    slots = np.arange(n_roots)
    while (can_split := highs - lows > 1).any():
        lows, highs = lows[can_split], highs[can_split]
        nodes = np.clip(
            cum_counts.searchsorted((cum_counts[lows] + cum_counts[highs]) / 2),
            lows + 1,
            highs - 1,
        )
        links[slots[can_split]] = nodes
        log_odds[nodes] = np.log(
            (cum_counts[highs] - cum_counts[nodes])
            / (cum_counts[nodes] - cum_counts[lows])
        )
        lows = np.append(lows, nodes)
        highs = np.append(nodes, highs)
        slots = n_roots + np.append(2 * nodes, 2 * nodes + 1)
    return links[:n_roots], links[n_roots:].reshape(-1, 2), log_odds


def _init_weights(
    architecture: Architecture, class_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Return initial weights that make the network equivalent to the unigram model."""
    weights = np.zeros(sum(map(math.prod, architecture.shapes)), np.float32)
    embeddings, hidden_weights, _, _, output_bias = architecture.layers(weights)
    rng = np.random.default_rng(seed)
    embeddings[:] = rng.integers(-1, 2, embeddings.shape, np.int8) * np.float32(0.125)
    hidden_weights[:] = rng.normal(
        0, math.sqrt(2 / len(hidden_weights)), hidden_weights.shape
    )
    output_bias[:, 0] = np.log((class_counts + _SMOOTHING) / class_counts.sum())
    return weights
