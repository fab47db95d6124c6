"""Quality classifier: logistic regression over hashed word n-grams, trained with FTRL."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nightledger.llm.batches import offsets_to_parent_indices, flatten_utf8
from nightledger.llm.corpus import read_table
from nightledger.llm.hashing import build_byte_class_table, ngram_hashes, word_hashes
from nightledger.llm.linear import (
    MAX_EXAMPLES,
    Ftrl,
    LinearModel,
    SparseRows,
    in_fold,
    sample_labelled_examples,
    predict_documents,
)

LEARNER = Ftrl(alpha=4.0, beta=0.3, l1=0.01)

_BYTE_CLASSES = build_byte_class_table(marks=string.punctuation.encode())
_REPEATED_WORD_FEATURE = 0


@dataclass(frozen=True)
class WordNgramFeatures:
    """Hashed word n-gram features, weighted by the square root of their relative frequency.

    A run of punctuation counts as a separate word. Consecutive identical words also increment
    one shared feature, so repetition is detected even for words not seen in training.
    """

    lengths: tuple[int, ...] = (1, 2)
    bits: int = 18

    @property
    def size(self) -> int:
        return 2**self.bits

    def __call__(self, texts: pa.Array) -> SparseRows:
        hashes, offsets = word_hashes(*flatten_utf8(texts), _BYTE_CLASSES)
        row_ids = offsets_to_parent_indices(offsets)
        repeat_rows = row_ids[1:][
            (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
        ]
        rows = [repeat_rows]
        indices = [np.full_like(repeat_rows, _REPEATED_WORD_FEATURE)]
        for length in self.lengths:
            feature_ids = (ngram_hashes(hashes, length) >> (64 - self.bits)).view(
                np.int64
            )
            valid_starts = np.flatnonzero(
                row_ids[: len(feature_ids)] == row_ids[length - 1 :]
            )
            rows.append(row_ids[valid_starts])
            indices.append(feature_ids[valid_starts])
        counts = SparseRows.counted(
            np.hstack(rows), np.hstack(indices), len(texts), self.bits
        )
        return counts.normalised(np.sqrt(counts.value))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_examples: int = MAX_EXAMPLES,
    grams: WordNgramFeatures = WordNgramFeatures(),
    learner: Ftrl = LEARNER,
) -> LinearModel:
    """Fit the classifier on at most ``max_examples`` labelled documents, without truncating them.

    Null text is treated as empty, and null labels are ignored. If an id has several texts or
    labels, the maximum is used. Other columns are ignored. With no examples, all scores are 0.5.
    """
    return learner.fit(
        sample_labelled_examples(docs, labels, label, max_examples), grams
    )


def filter_high_quality(
    docs: DataFrame, model: LinearModel, min_score: float = 0.5
) -> DataFrame:
    """Return rows whose text scores at least ``min_score``, keeping all columns and duplicates."""
    return docs.filter(model.score("text") >= min_score)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. One third of the labels is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(1, 3)
    model = train_quality(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return predict_documents(docs, model, is_holdout)
