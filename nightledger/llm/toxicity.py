"""Linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (2012). Character n-grams are robust
to inflection, and binarized counts keep toxic terms from being diluted in long documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from nightledger.llm.batches import (
    Batches,
    lengths_to_offsets,
    to_code_points,
    iter_sorted_groups,
    offsets_to_parent_indices,
    iter_text_slices,
)
from nightledger.llm.corpus import read_table
from nightledger.llm.hashing import ngram_hashes
from nightledger.llm.linear import (
    MAX_EXAMPLES,
    Ftrl,
    LinearModel,
    SparseRows,
    in_fold,
    sample_labelled_examples,
    predict_documents,
)

# G-test critical value for independence of a feature and the label, at p = 0.0001.
MIN_EVIDENCE = 15.14
LEARNER = Ftrl(alpha=2.0, beta=1.0, l1=0.1)

# Roughly the norm of one informative word's vector; texts with a weaker signal score near the bias.
_DAMPING = 10.0
# Counts are shuffled in blocks of this size, which is much cheaper than one row per count.
_BLOCK_CELLS = 2**16
_BLOCK_SCHEMA = "start bigint, counts binary"


@dataclass(frozen=True)
class CharNgramFeatures:
    """Hashed code point n-grams of lowercased text, with a single space around each word."""

    lengths: tuple[int, ...] = (4, 5, 6, 7)
    bits: int = 22

    def __call__(self, texts: pa.Array, wanted: np.ndarray | None = None) -> SparseRows:
        """Count the n-grams in each text, optionally filtered by the boolean mask ``wanted``."""
        normalised = [
            f" {' '.join(text.lower().split())} " for text in texts.to_pylist()
        ]
        code_points = to_code_points("".join(normalised))
        text_indices = offsets_to_parent_indices(
            lengths_to_offsets([len(text) for text in normalised])
        )
        row_indices, feature_indices = [], []
        for length in self.lengths:
            buckets = (ngram_hashes(code_points, length) >> (64 - self.bits)).view(
                np.int64
            )
            is_valid = text_indices[: len(buckets)] == text_indices[length - 1 :]
            if wanted is not None:
                is_valid &= wanted[buckets]
            positions = np.flatnonzero(is_valid)
            row_indices.append(text_indices[positions])
            feature_indices.append(buckets[positions])
        return SparseRows.counted(
            np.hstack(row_indices), np.hstack(feature_indices), len(texts), self.bits
        )


@dataclass(frozen=True, eq=False)
class LogCountRatioFeatures:
    """Binary n-gram features weighted by their log-count ratios.

    Only n-grams with a nonzero ratio are indexed, so the model stays small at any hash width.
    """

    grams: CharNgramFeatures
    tables: Broadcast
    size: int

    @classmethod
    def of(
        cls, spark: SparkSession, grams: CharNgramFeatures, ratios: np.ndarray
    ) -> LogCountRatioFeatures:
        selected_indices = np.flatnonzero(ratios)
        tables = spark.sparkContext.broadcast(
            (ratios != 0, selected_indices, ratios[selected_indices])
        )
        return cls(grams, tables, len(selected_indices))

    def __call__(self, texts: pa.Array) -> SparseRows:
        is_selected, selected_indices, ratios = self.tables.value
        ngram_counts = self.grams(texts, wanted=is_selected)
        reindexed = ngram_counts._replace(
            index=np.searchsorted(selected_indices, ngram_counts.index)
        )
        return reindexed.normalised(ratios[reindexed.index], _DAMPING)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    max_examples: int = MAX_EXAMPLES,
    grams: CharNgramFeatures = CharNgramFeatures(),
    min_evidence: float = MIN_EVIDENCE,
    learner: Ftrl = LEARNER,
) -> LinearModel:
    """Fit the classifier on at most ``max_examples`` labelled documents, without truncation.

    Null text is treated as empty, and null labels are ignored. Duplicate ids resolve to the maximum
    text and label. Other columns are ignored. With no training examples, all scores are 0.5.
    """
    examples = sample_labelled_examples(docs, labels, label, max_examples)
    ratios = log_count_ratios(
        compute_document_frequencies(examples, grams), min_evidence
    )
    return learner.fit(
        examples, LogCountRatioFeatures.of(docs.sparkSession, grams, ratios)
    )


def compute_document_frequencies(
    examples: DataFrame, grams: CharNgramFeatures
) -> np.ndarray:
    """Count the examples that contain each feature, separately for labels 0 and 1."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(2 << grams.bits, np.int32)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                features = grams(batch["text"][text_slice])
                labels = batch["label"][text_slice].to_numpy()[
                    offsets_to_parent_indices(features.bounds)
                ]
                np.add.at(totals, labels << grams.bits | features.index, np.int32(1))
        for start in range(0, len(totals), _BLOCK_CELLS):
            yield _serialize_counts(start, totals[start : start + _BLOCK_CELLS])

    def merge_counts(batches: Batches) -> Batches:
        for start, group in iter_sorted_groups(batches, "start"):
            yield _serialize_counts(
                start,
                sum(
                    _deserialize_counts(block)
                    for batch in group
                    for block in batch["counts"]
                ),
            )

    blocks = (
        examples.mapInArrow(count_partition, _BLOCK_SCHEMA)
        .repartition("start")
        .sortWithinPartitions("start")
    )
    merged_blocks = blocks.mapInArrow(merge_counts, _BLOCK_SCHEMA).toArrow()
    counts = np.zeros(2 << grams.bits, np.float32)
    for start, block in zip(
        merged_blocks["start"].to_pylist(), merged_blocks["counts"]
    ):
        counts[start : start + _BLOCK_CELLS] = _deserialize_counts(block)
    return counts.reshape(2, -1)


def _serialize_counts(start: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"start": [start], "counts": [counts.tobytes()]})


def _deserialize_counts(block: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(block.as_buffer(), np.int32)


def log_count_ratios(counts: np.ndarray, min_evidence: float) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency under label 1 versus label 0.

    Each feature is smoothed with one pseudocount split between the labels. Statistically
    insignificant ratios are zeroed, as thousands of them would outweigh the signal in a long text.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    label_shares = totals / totals.sum()
    expected = label_shares * counts.sum(axis=0)
    observed_to_expected = np.divide(
        counts, expected, out=np.ones_like(counts), where=counts > 0
    )
    g_statistic = 2 * (counts * np.log(observed_to_expected)).sum(axis=0)
    neg_freq, pos_freq = (counts + label_shares) / totals
    return np.where(g_statistic >= min_evidence, np.log(pos_freq / neg_freq), 0).astype(
        np.float32
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. One fifth of the labels is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return predict_documents(docs, model, held_out)
