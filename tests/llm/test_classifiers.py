"""Tests for the toxicity and quality classifiers and their shared FTRL learner."""

import math
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nightledger.llm.linear import Ftrl, SparseRows, sample_labelled_examples
from nightledger.llm.quality_classifier import (
    LEARNER,
    WordNgramFeatures,
    filter_high_quality,
    quality_scores,
    train_quality,
)
from nightledger.llm.toxicity import (
    CharNgramFeatures,
    log_count_ratios,
    compute_document_frequencies,
    toxicity_scores,
    train_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_for_comparison,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# A nonsense word that stands in for an insult.
TOXIC_WORD = "zyxwuff"


def make_labels_df(spark, rows):
    label_rows = [(doc_id, label, label) for doc_id, label in rows]
    return spark.createDataFrame(label_rows, "doc_id bigint, quality int, toxic int")


def score_texts(spark, model, texts) -> list[float]:
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.mark.parametrize(
    "query, label, folds, fold, least_accuracy",
    [(toxicity_scores, "toxic", 5, 0, 0.95), (quality_scores, "quality", 3, 1, 0.97)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, folds, fold, least_accuracy
):
    predictions = {row.doc_id: row for row in query(spark, sample_dir).collect()}
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    assert sorted(predictions) == sorted(docs["doc_id"].to_pylist())
    for row in predictions.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    label_rows = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out = [row for row in label_rows if predictions[row["doc_id"]].held_out]
    is_correct = [
        predictions[row["doc_id"]].predicted == row[label] for row in held_out
    ]
    assert np.mean(is_correct) >= least_accuracy

    for row in held_out:
        row[label] = 1 - row[label]
    pq.write_table(pa.Table.from_pylist(label_rows), tmp_path / "labels.parquet")
    pq.write_table(docs, tmp_path / "documents.parquet")
    assert {
        row.doc_id: row for row in query(spark, str(tmp_path)).collect()
    } == predictions


def test_ftrl_step_matches_hand_computed_values():
    learner = Ftrl(alpha=2, beta=1, l1=0.1)
    state = np.zeros((2, 3))
    learner.learn(
        state, SparseRows(np.array([1]), np.array([3.0]), np.array([0, 1])), [1]
    )
    # The first prediction is 0.5, so the gradients are -1.5 for the feature and -0.5 for the bias.
    assert state == pytest.approx(np.array([[0, -1.5, -0.5], [0, 2.25, 0.25]]))
    assert learner.weights(*state) == pytest.approx([0, 1.4 / 1.25, 0.4 / 0.75])


def test_log_count_ratios_match_hand_computed_values():
    counts = np.array([[0.0, 30, 31, 38], [30, 0, 32, 37]])
    assert log_count_ratios(counts, 10) == pytest.approx(
        [math.log(61), -math.log(61), 0, 0]
    )
    assert log_count_ratios(counts, 0)[2] == pytest.approx(math.log(32.5 / 31.5))


@pytest.mark.parametrize("grams", [CharNgramFeatures(), CharNgramFeatures(bits=8)])
def test_document_frequencies_count_each_example_once_across_partitions(spark, grams):
    rows = [(generate_text(n // 2, 40), n % 3 % 2) for n in range(30)]
    expected = np.zeros((2, 2**grams.bits))
    for text, label in rows:
        expected[label, grams(pa.array([text])).index] += 1
    examples_df = spark.createDataFrame(rows, "text string, label int").repartition(3)
    assert np.array_equal(compute_document_frequencies(examples_df, grams), expected)


@pytest.mark.parametrize("features", [CharNgramFeatures(), WordNgramFeatures()])
def test_batched_features_match_single_text_features(features):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "same",
        "same",
        generate_text(1, 30),
    ]
    batched = features(pa.array(texts))
    for text, start, end in zip(texts, batched.bounds, batched.bounds[1:]):
        single = features(pa.array([text]))
        assert single.index.tolist() == batched.index[start:end].tolist()
        assert single.value == pytest.approx(batched.value[start:end])


def test_detects_toxic_word_when_inflected_or_at_end_of_long_text(spark):
    rows = [
        (n, generate_text(n, 60) + f" {TOXIC_WORD}" * (n % 5 == 0)) for n in range(300)
    ]
    labels_df = make_labels_df(spark, ((n, int(n % 5 == 0)) for n, _ in rows))
    model = train_toxicity(make_documents_df(spark, rows), labels_df)
    long_text = generate_text(999, 60_000)
    texts = [long_text, f"{long_text} {TOXIC_WORD}", f"{TOXIC_WORD}ing".upper()]
    clean, toxic, inflected = score_texts(spark, model, texts)
    assert clean < 0.2 and toxic > 0.8 and inflected > 0.8


def test_sharded_training_is_independent_of_input_partitioning(spark):
    # The low-quality texts are deliberately corrupted: each repeats a single word.
    rows = [
        (n, generate_text(n, 60) if n % 3 else f"{generate_text(n, 1, 4)} " * 60)
        for n in range(300)
    ]
    docs_df = make_documents_df(spark, rows)
    labels_df = make_labels_df(spark, ((n, int(n % 3 > 0)) for n, _ in rows))
    learner = replace(LEARNER, examples_per_shard=80)
    model, repartitioned_model = (
        train_quality(df, labels_df, learner=learner)
        for df in (docs_df, docs_df.repartition(7))
    )
    assert np.allclose(model.weights, repartitioned_model.weights)
    good_score, repetitive_score = score_texts(
        spark, model, [generate_text(999, 200), "unseen " * 200]
    )
    assert good_score > 0.7 and repetitive_score < 0.3


def test_examples_are_capped_and_deduplicated_by_doc_id(spark):
    docs_df = make_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = make_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (5, 1), (None, 1)]
    )
    examples_df = sample_labelled_examples(docs_df, labels_df, "toxic").select(
        "doc_id", "text", "label"
    )
    assert sorted(examples_df.collect()) == [(1, "b", 1), (2, "", 0)]
    assert (
        sample_labelled_examples(docs_df, labels_df, "toxic", max_examples=1).count()
        == 1
    )


@pytest.mark.parametrize("train", [train_toxicity, train_quality])
def test_handles_edge_case_rows_and_empty_input(spark, train):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    labels_df = with_conflicting_columns(
        make_labels_df(spark, [(0, 0), (1, 0), (100, 1), (101, 1), (102, None)])
    )
    model = train(docs_df, labels_df)
    scored = docs_df.select("doc_id", model.score("text")).collect()
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert dict(scored)[0] == dict(scored)[1]
    filtered_df = filter_high_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sort_for_comparison(
        filtered_df.select("doc_id").collect()
    ) == sort_for_comparison((n,) for n, score in scored if score >= 0.5)

    untrained_model = train(make_documents_df(spark, []), make_labels_df(spark, []))
    assert score_texts(spark, untrained_model, ["anything", None]) == [0.5, 0.5]
    assert score_texts(spark, untrained_model, []) == []
