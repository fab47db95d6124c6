"""Test physical plan properties that determine how jobs scale on a large cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, udf

from nightledger.analytics.activity import card_velocity
from nightledger.analytics.routes import city_pair_counts
from nightledger.dimensions import CARDS
from nightledger.operators.sequences import apply_keyed_window
from nightledger.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    MAX_SALT_BUCKETS,
    HotKeys,
    RangeBuckets,
)
from nightledger.rules.cities import (
    rule_different_cities,
    rule_different_cities_lookback,
)
from nightledger.rules.documents import rule_expired_passport
from nightledger.rules.enrichment import enrich_transactions
from nightledger.rules.enumeration import rule_amount_enumeration
from nightledger.sources.feeds import CapturedFeeds
from nightledger.sources.tables import TableFolder
from nightledger.warehouse.store import Warehouse
from tests.support import make_transaction, collect_rows, make_small_bank, write_tables


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that mimics large-table plans: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    session.conf.set(HOT_KEY_ROWS_SETTING, 40)
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def corporate_dir(tmp_path_factory):
    """Write skewed transactions: a third share one card, and another third have a null card."""
    transactions = [
        make_transaction(
            str(n),
            f"2024-02-01 10:{n // 60:02d}:{n % 60:02d}",
            ["C1", None, str(n)][n % 3],
        )
        for n in range(3000)
    ]
    folder = tmp_path_factory.mktemp("corporate")
    return write_tables(folder, **make_small_bank(), card_transactions=transactions)


@pytest.mark.parametrize("query", [enrich_transactions, card_velocity])
def test_hot_key_is_split_across_partitions(cluster, corporate_dir, query):
    result_df = query(cluster, corporate_dir).withColumn("task", spark_partition_id())
    assert result_df.toPandas().task.value_counts().max() < 500


def test_large_daily_partition_is_written_by_multiple_tasks(
    spark, corporate_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    single_day_df = TableFolder(session, corporate_dir)[
        "card_transactions"
    ].repartition(8, "trans_id")
    written_df = (
        Warehouse(session, str(tmp_path))
        .begin()
        .append("card_transactions", single_day_df)
    )
    assert len(written_df.inputFiles()) > 4


def test_document_rule_pushes_down_filter_and_prunes_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(rule_expired_passport(spark, sample_dir))
    (scan,) = [line for line in plan.splitlines() if "card_transactions" in line]
    assert "EqualTo(oper_result,SUCCESS)" in scan
    scanned_columns = re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])
    assert scanned_columns == ["trans_id", "trans_date", "card_num", "oper_result"]


def test_city_rule_avoids_self_join_and_python_udfs(spark, sample_dir, plan_of):
    plan = plan_of(rule_different_cities_lookback(spark, sample_dir))
    assert plan.count("card_transactions") == 1
    assert plan.count("Exchange hashpartitioning") == 2
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_extraction_pushes_down_watermark_and_prunes_key_scan(
    spark, sample_dir, plan_of
):
    feeds = CapturedFeeds(TableFolder(spark, sample_dir))
    extract = feeds.extract(CARDS, date(2024, 2, 29), date(2024, 2, 28))
    assert "GreaterThan(update_dt" in plan_of(extract.changed_rows)
    assert "struct<extract_dt:date,card_num:string>" in plan_of(extract.keys)


def test_keyed_window_runs_with_max_bucket_count(cluster):
    input_df = cluster.range(10 * MAX_SALT_BUCKETS).withColumns(
        {"key": lit("hot"), "rank": lit(1)}
    )
    ranked_df = apply_keyed_window(
        input_df,
        "key",
        ["id"],
        lambda df, keyed_window: keyed_window.running(df, {"rank": F.sum}),
    )
    assert ranked_df.where("rank = id + 1").count() == 10 * MAX_SALT_BUCKETS


def test_more_than_a_thousand_hot_keys_are_all_salted(cluster):
    df = cluster.range(1200 * 40).withColumn("key", (col("id") % 1200).cast("string"))
    assert df.where(HotKeys.find(df, "key").salts("key") == 1).isEmpty()


@pytest.fixture
def passes(spark, monkeypatch):
    """Return an accumulator that counts fact table scans by tracking reads of the first transaction."""
    scan_count = spark.sparkContext.accumulator(0)
    original_getitem = TableFolder.__getitem__
    count_scan_udf = udf(
        lambda trans_id: scan_count.add(trans_id == "0") or True, "boolean"
    ).asNondeterministic()

    def getitem_spy(folder: TableFolder, table: str):
        df = original_getitem(folder, table)
        return (
            df.where(count_scan_udf("trans_id")) if table == "card_transactions" else df
        )

    monkeypatch.setattr(TableFolder, "__getitem__", getitem_spy)
    return scan_count


@pytest.mark.parametrize(
    "rule", [rule_expired_passport, rule_different_cities, rule_amount_enumeration]
)
def test_rule_scans_fact_table_at_most_twice_with_hot_keys(
    cluster, corporate_dir, passes, rule
):
    rule(cluster, corporate_dir).collect()
    assert 0 < passes.value <= 2


def test_city_pair_counts_splits_subsecond_burst_into_buckets(
    cluster, tmp_path, monkeypatch
):
    bucketed_key_cols = []
    original_draw = RangeBuckets.draw
    monkeypatch.setattr(
        RangeBuckets,
        "draw",
        lambda *args: bucketed_key_cols.append(args[1]) or original_draw(*args),
    )
    timestamps = (f"2021-03-01 10:00:00.{n:06d}" for n in range(200))
    transactions = [
        make_transaction(ts, ts, terminal=f"T{1 + n % 2}")
        for n, ts in enumerate(timestamps)
    ]
    tables_dir = write_tables(
        tmp_path, **make_small_bank(), card_transactions=transactions
    )
    result_df = city_pair_counts(cluster, tables_dir)
    assert collect_rows(result_df) == [
        ("North", "South", 5050, 1, 0),
        ("South", "North", 4950, 1, 0),
    ]
    assert "stay" in bucketed_key_cols
