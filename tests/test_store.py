"""Test warehouse commits and scratch directory cleanup."""

from datetime import date
from pathlib import Path

import pytest

from nightledger.filesystem import SharedPath
from nightledger.runtime import (
    materialize,
    create_scratch_dir,
    scratch_scope,
    run_concurrently,
)
from nightledger.sources.tables import open_tables
from nightledger.warehouse.store import ConcurrentLoadError
from tests.support import (
    make_df,
    collect_trans_ids,
    make_transaction,
    collect_rows,
    write_tables,
)

FACT_TABLE = "card_transactions"


def make_transactions_df(spark, *days):
    return make_df(
        spark,
        FACT_TABLE,
        [make_transaction(f"day {day}", f"2021-03-0{day} 10:00") for day in days],
    )


def test_load_is_visible_to_readers_only_after_commit(spark, warehouse):
    load = warehouse.begin()
    load.append(FACT_TABLE, make_transactions_df(spark, 1))
    load.advance(FACT_TABLE, date(2021, 3, 1))
    pre_commit_snapshot = warehouse.committed()
    load.commit()
    assert collect_trans_ids(pre_commit_snapshot[FACT_TABLE]) == []
    assert collect_trans_ids(open_tables(spark, str(warehouse.root))[FACT_TABLE]) == [
        "day 1"
    ]
    run_state_df = spark.read.json(f"{warehouse.root}/run_state")
    assert collect_rows(run_state_df, "table", "last_update") == [
        (FACT_TABLE, "2021-03-01")
    ]


def test_reads_and_overwrites_single_partition_with_snapshot_isolation(
    spark, warehouse
):
    load = warehouse.begin()
    load.append(FACT_TABLE, make_transactions_df(spark, 1, 2))
    first_snapshot = load.commit()
    assert len(first_snapshot.read(FACT_TABLE, [date(2021, 3, 2)]).inputFiles()) == 1
    load = warehouse.begin()
    load.replace(FACT_TABLE, make_transactions_df(spark), [date(2021, 3, 2)])
    assert collect_trans_ids(load.commit()[FACT_TABLE]) == ["day 1"]
    assert collect_trans_ids(first_snapshot[FACT_TABLE]) == ["day 1", "day 2"]


def test_second_concurrent_commit_fails(warehouse):
    first_load = warehouse.begin()
    second_load = warehouse.begin()
    first_load.advance(FACT_TABLE, date(2021, 3, 1))
    second_load.advance(FACT_TABLE, date(2021, 3, 2))
    first_load.commit()
    with pytest.raises(ConcurrentLoadError):
        second_load.commit()
    assert warehouse.committed().watermark(FACT_TABLE) == date(2021, 3, 1)


def test_unused_folders_excludes_retained_commits_and_running_loads(spark, warehouse):
    folders = []
    for should_commit in (True, False, True, True, False):
        load = warehouse.begin()
        load.replace(FACT_TABLE, make_transactions_df(spark, 1))
        folders.append(load[FACT_TABLE].inputFiles()[0].split("/")[-3])
        if should_commit:
            load.commit()
    unused = {path.split("/")[-1] for path in warehouse.unused_folders(commits_kept=2)}
    assert unused == set(folders[:2])


def test_external_table_source_file_is_not_modified(spark, warehouse, tmp_path):
    source_dir = write_tables(
        tmp_path / "old", card_transactions=[make_transaction("day 1", "2021-03-01")]
    )
    source_file = Path(source_dir, f"{FACT_TABLE}.parquet")
    original_bytes = source_file.read_bytes()
    load = warehouse.begin()
    load.adopt(FACT_TABLE, str(source_file))
    assert collect_trans_ids(
        load.append_unseen(FACT_TABLE, make_transactions_df(spark, 1, 2), ["trans_id"])
    ) == ["day 2"]
    load.replace(FACT_TABLE, load[FACT_TABLE])
    assert collect_trans_ids(load.commit()[FACT_TABLE]) == ["day 1", "day 2"]
    assert source_file.read_bytes() == original_bytes


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    unscoped_path = SharedPath(spark, create_scratch_dir(spark, "kept"))
    with scratch_scope(spark):
        materialized_df, _ = run_concurrently(
            spark, lambda: materialize(spark.range(3), "rows"), lambda: None
        )
        scoped_path = SharedPath(spark, materialized_df.inputFiles()[0])
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()


def test_unused_folders_excludes_data_needed_to_reload_last_day(spark, warehouse):
    table = "terminal_branches"

    def load_day(day: int) -> None:
        load = warehouse.begin()
        load.open_day(table, date(2024, 3, day))
        load.replace(
            table, spark.sql(f"SELECT 'T{day}' AS terminal_id, 'north' AS folder")
        )
        load.commit()

    load_day(1)
    load_day(2)
    assert warehouse.unused_folders(commits_kept=1) == []

    load_day(3)
    (unused,) = warehouse.unused_folders(commits_kept=1)
    assert spark.read.parquet(unused).first().terminal_id == "T1"
