"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last return rows of ``docs`` with the schema unchanged, including any
extra columns. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightledger.llm.corpus import read_table
from nightledger.llm.jaccard import JaccardJoin
from nightledger.llm.mixing import Mixture, cyclic_weights
from nightledger.llm.pieces import tokenize_documents
from nightledger.llm.quality_classifier import filter_high_quality, train_quality
from nightledger.llm.quality_rules import QualityRules
from nightledger.llm.vocabularies import SENTENCEPIECE_MODEL_FILE, Vocabulary
from nightledger.runtime import frees_scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or outliers for their language and source.

    A null language or source is treated as its own group. Duplicate rows get the same result.
    """
    return QualityRules().filter(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a quality score below 0.5, scoring null text as an empty string.

    The classifier is trained on the labelled documents in ``sf_dir``, since the quality rules
    leave few negative examples in ``docs``. If there are no labels, all rows are kept.
    Duplicate rows get the same result.
    """
    training_docs = read_table(spark, sf_dir, "documents")
    return filter_high_quality(
        docs, train_quality(training_docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ``doc_id``, per cluster of exact and near duplicates.

    Rows with no words or a null id are not clustered and are always kept.
    """
    return JaccardJoin().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target source weights, emitting each row zero to two times.

    A null source is treated as its own source. Texts with no words get only the copies that
    their source's rate guarantees. Duplicate rows share the same sampling decision.
    """
    return Mixture(cyclic_weights()).apply(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row, including duplicates, as SentencePiece ids (none for null or empty text)."""
    return tokenize_documents(docs, Vocabulary.read(spark, SENTENCEPIECE_MODEL_FILE))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = frees_scratch(stage)(spark, docs, sf_dir)
    return docs
