"""Fraud scoring model trained on labels from investigators.

Features are point-in-time correct: they use only the transaction itself and its card's history up
to the same timestamp, so no future data leaks into a score.
"""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hour,
    lag,
    lit,
    log1p,
)

from nightledger.defaults import FIRST_SCORED_DATE
from nightledger.filesystem import SharedPath
from nightledger.functions.payments import is_rejected
from nightledger.functions.times import SECOND, timestamp_literal, count_whole_units
from nightledger.operators.rows import union_all
from nightledger.operators.sequences import KeyedWindow, apply_keyed_window
from nightledger.rules.enrichment import TRANSACTION_ORDER, get_enriched_transactions
from nightledger.runtime import materialize, create_scratch_dir
from nightledger.sources.tables import Tables, open_tables

log = logging.getLogger(__name__)

# Sentinel for missing features. It is below all real values, so a tree split can isolate it.
_MISSING_VALUE = -1e6
_SIZE_UNITS = 100
_NUM_TREES = 40
_TREE_DEPTH = 6
_SEED = 7


@dataclass(frozen=True)
class ModelMetrics:
    """Label counts and ROC AUC. ``roc_area`` is None unless both classes are present."""

    verdicts: int
    frauds: int
    roc_area: float | None


def build_transaction_features(tables: Tables) -> DataFrame:
    """Return one row per transaction with its timestamp, label and ``features`` array."""
    transaction_columns = (
        "card_num",
        "terminal",
        "oper_type",
        "amnt",
        "oper_result",
        "is_fraud",
    )
    # Scale the log amount to an integer so that sums are exact in any order.
    log_amount = F.round(_SIZE_UNITS * log1p(F.abs("amnt"))).cast("bigint")
    enriched = get_enriched_transactions(
        tables, transaction_columns, ("city", "terminal_type")
    )
    transactions = materialize(
        enriched.withColumn("size", log_amount).drop("amnt", "terminal"), "located"
    )

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        return {
            "pause": count_whole_units(
                col("trans_date") - lag("trans_date").over(window), SECOND
            ),
            "after_reject": lag(is_rejected()).over(window),
            "moved": lag("city").over(window) != col("city"),
            "size_step": col("size") - lag("size").over(window),
        }

    def add_history_features(df: DataFrame, keyed_window: KeyedWindow) -> DataFrame:
        df = keyed_window.neighbours(df, build_lag_features, back=1).withColumns(
            {"uses": lit(1), "size_total": col("size"), "uses_here": lit(1)}
        )
        df = keyed_window.running(df, {"uses": F.sum, "size_total": F.sum})
        return keyed_window.running(df, {"uses_here": F.sum}, within=["city"])

    is_card_null = col("card_num").isNull()
    with_history = apply_keyed_window(
        transactions.filter(~is_card_null),
        "card_num",
        TRANSACTION_ORDER,
        add_history_features,
    )
    features = [
        hour("trans_date"),
        col("size"),
        is_rejected(),
        col("oper_type") == "CASH_OUT",
        col("oper_type").isin("CASH_IN", "REFUND"),
        col("terminal_type") == "ATM",
        *map(col, ("pause", "after_reject", "moved", "size_step", "uses")),
        col("size") - col("size_total") / col("uses"),
        col("uses_here") / col("uses"),
    ]
    imputed = (
        coalesce(feature.cast("double"), lit(_MISSING_VALUE)) for feature in features
    )
    return union_all([with_history, transactions.filter(is_card_null)]).select(
        "trans_id", "trans_date", "is_fraud", array(*imputed).alias("features")
    )


def train(labelled: DataFrame, model_path: str) -> None:
    """Fit a random forest on examples of both classes and save it to a new directory."""
    # Deterministic partitioning and ordering make the model independent of the storage layout.
    n_partitions = labelled.sparkSession.sparkContext.defaultParallelism
    ordered = labelled.repartition(n_partitions, "trans_id").sortWithinPartitions(
        "trans_id"
    )
    label = col("is_fraud").cast("double").alias("label")
    examples = ordered.select(array_to_vector("features").alias("features"), label)
    forest = RandomForestClassifier(
        numTrees=_NUM_TREES, maxDepth=_TREE_DEPTH, seed=_SEED
    )
    forest.fit(examples).save(model_path)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Add a ``fraud_score`` column between 0 and 1 using a saved model."""
    model = RandomForestClassificationModel.load(model_path)
    scored = model.transform(
        features.withColumn("features", array_to_vector("features"))
    )
    return scored.withColumn("fraud_score", vector_to_array("probability")[1])


def evaluate_scores(scored: DataFrame) -> ModelMetrics:
    """Evaluate the scores on the labelled rows."""
    labelled = scored.filter(col("is_fraud").isNotNull())
    label_count, fraud_count = _count_labels(labelled)
    if not 0 < fraud_count < label_count:
        return ModelMetrics(label_count, fraud_count, None)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_score")
    roc_auc = evaluator.evaluate(
        labelled.withColumn("label", col("is_fraud").cast("double"))
    )
    return ModelMetrics(label_count, fraud_count, roc_auc)


def _count_labels(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(count("is_fraud"), count_if("is_fraud")).first())


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = FIRST_SCORED_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on labelled rows before ``first_scored_day`` and score every transaction from then on.

    The model is saved to ``model_dir`` along with ``quality.json``, its metrics for the scoring
    period. If the training data lacks either class, every score is the observed fraud rate.
    """
    output_path = SharedPath(
        spark, model_dir or create_scratch_dir(spark, "fraud-model")
    )
    is_before_cutoff = col("trans_date") < timestamp_literal(first_scored_day)
    is_required = ~is_before_cutoff | col("is_fraud").isNotNull()
    features = build_transaction_features(open_tables(spark, data_dir))
    features = materialize(features.filter(is_required), "features")
    label_count, fraud_count = _count_labels(features.filter(is_before_cutoff))
    if 0 < fraud_count < label_count:
        train(features.filter(is_before_cutoff), str(output_path / "forest"))
        scored = score(features.filter(~is_before_cutoff), str(output_path / "forest"))
    else:
        base_rate = lit(fraud_count / max(label_count, 1))
        scored = features.filter(~is_before_cutoff).withColumn("fraud_score", base_rate)
    metrics = evaluate_scores(scored)
    (output_path / "quality.json").write_text(json.dumps(asdict(metrics)))
    log.info("fraud model in %s: %s", output_path, metrics)
    return scored.select("trans_id", "trans_date", "fraud_score")
