"""Test sketches against exact results and models against held-out labels."""

import json
import shutil
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from nightledger.analytics import sketches
from nightledger.models.scoring import fraud_score_model
from nightledger.models.segments import card_behaviour_segments
from nightledger.rules.sql import TRANSACTIONS_WITH_TERMINAL
from tests.support import make_transaction, collect_rows, run_sql, write_tables

FIRST_SCORED = datetime(2024, 2, 22)


@pytest.fixture(scope="module", params=["sample_dir", "tangled_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def exact(data_dir):
    """Return deduplicated transactions with city and day columns as a pandas DataFrame."""
    transactions = run_sql(TRANSACTIONS_WITH_TERMINAL, data_dir).to_pandas()
    return transactions.assign(day=transactions.trans_date.dt.date)


def test_active_card_estimates_are_within_five_percent(spark, data_dir, exact):
    daily_cards = (
        exact.dropna(subset=["card_num"])
        .groupby(["city", "day"])
        .card_num.agg(set)
        .to_dict()
    )
    actual = sketches.approx_active_cards(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(daily_cards)
    for city, day, daily_estimate, weekly_estimate in actual:
        weekly_cards = set().union(
            *(daily_cards.get((city, day - timedelta(n)), ()) for n in range(7))
        )
        assert daily_estimate == pytest.approx(
            len(daily_cards[city, day]), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_cards), rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir, exact):
    valid_pdf = exact.dropna(subset=["amnt"]).fillna(
        {"oper_type": "unknown", "oper_result": "unknown"}
    )
    amounts = valid_pdf.groupby(["oper_type", "oper_result"]).amnt.agg(sorted).to_dict()
    actual = sketches.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.transactions for row in actual} == {
        k: len(v) for k, v in amounts.items()
    }
    for row in actual:
        for name, quantile in sketches.QUANTILES.items():
            values = amounts[row[:2]]
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = 0.001 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir, exact
):
    valid_pdf = exact.dropna(subset=["card_num"])
    totals = Counter(valid_pdf.day)
    counts = Counter(zip(valid_pdf.day, valid_pdf.card_num))
    actual = {
        row[:2]: row for row in sketches.approx_heavy_cards(spark, data_dir).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= set(actual)
    for key, row in actual.items():
        assert row.day_transactions == totals[key[0]]
        assert counts[key] >= 0.005 * row.day_transactions
        assert abs(row.estimated_count - counts[key]) <= 0.005 * row.day_transactions


def test_segments_are_compact_clusters_of_exact_features(spark, data_dir, exact):
    valid_pdf = exact.dropna(subset=["card_num", "amnt"])
    by_card = valid_pdf.assign(
        mean_log_amount=np.log1p(valid_pdf.amnt.astype(float).abs()),
        reject_share=valid_pdf.oper_result == "REJECT",
        night_share=valid_pdf.trans_date.dt.hour < 6,
    ).groupby("card_num")
    feature_cols = ["mean_log_amount", "reject_share", "night_share"]
    result_pdf = (
        card_behaviour_segments(spark, data_dir)
        .toPandas()
        .set_index("card_num")
        .sort_index()
    )
    assert result_pdf.transactions.to_dict() == by_card.size().to_dict()
    np.testing.assert_allclose(result_pdf[feature_cols], by_card[feature_cols].mean())

    points = np.column_stack(
        [np.log(result_pdf.transactions), result_pdf[feature_cols]]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(result_pdf.segment) == set(range(5))
    centroids = np.array(
        [points[result_pdf.segment == n].mean(axis=0) for n in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == result_pdf.segment) >= 0.95
    assert ((points - centroids[result_pdf.segment]) ** 2).sum() <= 0.65 * (
        points**2
    ).sum()


@pytest.mark.parametrize("cards", [0, 1, 3])
def test_segmentation_handles_few_cards_with_identical_features(spark, tmp_path, cards):
    transactions = [
        make_transaction(str(n), "2024-02-01", card=str(n)) for n in range(cards)
    ]
    tables_dir = write_tables(tmp_path, card_transactions=transactions)
    assert (
        collect_rows(card_behaviour_segments(spark, tables_dir), "segment")
        == [(0,)] * cards
    )


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("model")


@pytest.fixture(scope="module")
def scores(spark, sample_dir, model_dir):
    scored_df = fraud_score_model(spark, sample_dir, model_dir=str(model_dir))
    return dict(collect_rows(scored_df, "trans_id", "fraud_score"))


def test_scores_meet_roc_auc_threshold_on_holdout(sample_dir, scores, model_dir):
    query = (
        f"SELECT DISTINCT * FROM card_transactions WHERE trans_date >= '{FIRST_SCORED}'"
    )
    holdout_rows = run_sql(query, sample_dir).to_pylist()
    assert set(scores) == {row["trans_id"] for row in holdout_rows}
    assert all(0 <= score <= 1 for score in scores.values())
    fraud_scores, non_fraud_scores = (
        np.array(
            [
                scores[row["trans_id"]]
                for row in holdout_rows
                if row["is_fraud"] is label
            ]
        )
        for label in (True, False)
    )
    roc_auc = (1 + np.sign(fraud_scores[:, None] - non_fraud_scores).mean()) / 2
    assert roc_auc >= 0.8
    metrics = json.loads((model_dir / "quality.json").read_text())
    assert metrics["roc_area"] == pytest.approx(roc_auc, abs=0.01)


def test_scores_do_not_leak_holdout_labels_or_future_transactions(
    spark, sample_dir, scores, tmp_path
):
    flipped_labels_query = f"""
        SELECT * REPLACE (is_fraud <> (trans_date >= '{FIRST_SCORED}') AS is_fraud)
        FROM card_transactions WHERE trans_date < '2024-02-24' ORDER BY amnt"""
    pq.write_table(
        run_sql(flipped_labels_query, sample_dir),
        tmp_path / "card_transactions.parquet",
    )
    shutil.copy(f"{sample_dir}/terminal_hist.parquet", tmp_path)
    new_scores = dict(
        collect_rows(fraud_score_model(spark, str(tmp_path)), "trans_id", "fraud_score")
    )
    assert new_scores and new_scores == pytest.approx(
        {trans_id: scores[trans_id] for trans_id in new_scores}
    )


def test_single_class_training_data_gives_constant_scores(spark, tmp_path):
    transactions = [
        make_transaction("known", "2024-02-01", is_fraud=False),
        make_transaction("plain", "2024-02-22"),
        make_transaction("bare", "2024-02-23", None, None, None, None),
    ]
    scored_df = fraud_score_model(
        spark, write_tables(tmp_path, card_transactions=transactions)
    )
    assert collect_rows(scored_df, "trans_id", "fraud_score") == [
        ("bare", 0.0),
        ("plain", 0.0),
    ]
