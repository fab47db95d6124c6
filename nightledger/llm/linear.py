"""Logistic regression over hashed features, trained with follow-the-regularised-leader (FTRL).

Updates use FTRL-Proximal (McMahan et al., "Ad Click Prediction", 2013). Training runs on shards
in parallel, and their states are averaged after each epoch (McDonald, Hall and Mann,
"Distributed Training Strategies for the Structured Perceptron", 2010). Shard assignment and
example order are hash-based, so task retries are deterministic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from nightledger.llm.batches import (
    Batches,
    iter_sorted_groups,
    map_text_batches,
    offsets_to_parent_indices,
    find_run_starts,
    iter_text_slices,
)
from nightledger.llm.corpus import stored, valid_text

MAX_EXAMPLES = 50_000


class SparseRows(NamedTuple):
    """One CSR row per text: flat ``index`` and ``value`` arrays, with row offsets in ``bounds``."""

    index: np.ndarray
    value: np.ndarray
    bounds: np.ndarray

    @classmethod
    def counted(
        cls, row_ids: np.ndarray, feature_ids: np.ndarray, num_rows: int, bits: int
    ) -> SparseRows:
        """Count the occurrences of each feature in each row."""
        keys = np.sort(row_ids << bits | feature_ids)
        run_starts = find_run_starts(keys)
        counts = np.diff(run_starts, append=len(keys))
        keys = keys[run_starts]
        offsets = np.searchsorted(keys, np.arange(num_rows + 1) << bits)
        return cls(keys & ((1 << bits) - 1), counts, offsets)

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            offsets_to_parent_indices(self.bounds), values, len(self.bounds) - 1
        )

    def normalised(self, values: np.ndarray, damping: float = 0.0) -> SparseRows:
        """Return these rows with L2-normalised ``values``; ``damping`` shrinks norms below 1."""
        norms = np.sqrt(self.sums(values**2) + damping**2)
        return SparseRows(
            self.index,
            values / norms[offsets_to_parent_indices(self.bounds)],
            self.bounds,
        )


class Features(Protocol):
    """Converts texts to sparse feature vectors of dimension ``size``."""

    size: int

    def __call__(self, texts: pa.Array) -> SparseRows: ...


@dataclass(frozen=True, eq=False)
class LinearModel:
    """One weight per feature, followed by the bias. Model size is independent of the data."""

    features: Features
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text, using only the bias if null or empty."""
        featurizer = self.features
        broadcast_weights = SparkSession.active().sparkContext.broadcast(self.weights)

        def kernel(texts: pa.Array) -> pa.Array:
            vectors = featurizer(texts)
            dot_products = vectors.sums(
                broadcast_weights.value[vectors.index] * vectors.value
            )
            return pa.array(_logistic(dot_products + broadcast_weights.value[-1]))

        return map_text_batches(text, lambda: kernel, "double")


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal trainer; ``alpha`` and ``beta`` control the per-feature learning rate."""

    alpha: float
    beta: float
    l1: float
    l2: float = 0.0
    passes: int = 3
    examples_per_shard: int = 4_000

    def fit(self, examples: DataFrame, featurizer: Features) -> LinearModel:
        """Train on :func:`sample_labelled_examples` output. If empty, every text scores 0.5."""
        num_shards = math.ceil(examples.count() / self.examples_per_shard)
        state = np.zeros((2, featurizer.size + 1))
        for epoch in range(self.passes if num_shards else 0):
            deltas = self._pass(examples, featurizer, state, epoch, num_shards)
            state[:, deltas["index"].to_numpy()] += (
                np.array([deltas["z"], deltas["n"]]) / num_shards
            )
        return LinearModel(featurizer, self.weights(*state))

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return weights that minimise the cumulative regularised loss; ``l1`` induces sparsity."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, state: np.ndarray, vectors: SparseRows, labels: np.ndarray) -> None:
        """Update the ``z`` and ``n`` accumulators in place, one example at a time."""
        z, n = state
        for start, end, label in zip(vectors.bounds, vectors.bounds[1:], labels):
            indices = np.append(vectors.index[start:end], len(z) - 1)
            values = np.append(vectors.value[start:end], 1.0)
            n_old = n[indices]
            weights = self.weights(z[indices], n_old)
            gradient = (_logistic(np.sum(weights * values)) - label) * values
            n[indices] = n_new = n_old + gradient**2
            z[indices] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
            )

    def _pass(
        self,
        examples: DataFrame,
        featurizer: Features,
        state: np.ndarray,
        epoch: int,
        num_shards: int,
    ) -> pa.Table:
        """Run one epoch and return state deltas summed over shards, at most one row per feature."""
        broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

        def train_shards(batches: Batches) -> Batches:
            for _, shard in iter_sorted_groups(batches, "shard"):
                local_state = broadcast_state.value.copy()
                for batch in shard:
                    labels = batch["label"].to_numpy()
                    for row_slice in iter_text_slices(batch["text"]):
                        self.learn(
                            local_state,
                            featurizer(batch["text"][row_slice]),
                            labels[row_slice],
                        )
                z, n = local_state - broadcast_state.value
                indices = np.flatnonzero(z)
                yield pa.record_batch(
                    {"index": indices, "z": z[indices], "n": n[indices]}
                )

        shuffle_key = xxhash64("doc_id", lit(epoch))
        deltas = (
            examples.withColumns(
                {
                    "turn": shuffle_key,
                    "shard": pmod(shuffle_key, lit(num_shards)).cast("int"),
                }
            )
            .repartitionById(num_shards, "shard")
            .sortWithinPartitions("shard", "turn")
            .mapInArrow(train_shards, "index bigint, z double, n double")
            .groupBy("index")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
            .toArrow()
        )
        broadcast_state.destroy()
        return deltas


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the ``doc_id``, full ``text`` and ``label`` of at most ``max_examples`` documents.

    Documents are sampled by ID hash, and the limit makes the sample safe to broadcast.
    Rows with a null ID or a label other than 0 or 1 are ignored. If an ID has multiple labels or
    texts, the maximum of each is used.
    """
    sampled_labels = (
        labels.filter(col(label_col).isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", valid_text("text").alias("text"))
    examples = texts.join(broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    return stored(examples.agg(F.max("text").alias("text")), "examples")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC-32 of its ``doc_id`` as a string."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def predict_documents(
    docs: DataFrame, model: LinearModel, held_out: Column
) -> DataFrame:
    """Score each row and return ``doc_id``, ``held_out``, ``score`` and the ``predicted`` label."""
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _logistic(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
