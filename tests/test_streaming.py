"""Test streaming jobs with restarts, late-arriving rows and replayed micro-batches."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nightledger.rules.cities import rule_different_cities
from nightledger.rules.enumeration import rule_amount_enumeration
from nightledger.schemas import SCHEMAS
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.tables import TableFolder
from nightledger.streaming import alerts, loads
from nightledger.streaming.runner import StreamJob
from tests.support import (
    INEFFECTIVE_AGREEMENT,
    EXPIRED_PASSPORT,
    BLACKLISTED_CLIENT,
    make_bank_with_alerts,
    make_arrow_table,
    write_drop_files,
    collect_trans_ids,
    make_linked_clients,
    make_transaction,
    collect_rows,
    make_small_bank,
    make_transaction_file,
    write_tables,
)


@pytest.fixture
def bank(spark, tmp_path):
    return TableFolder(spark, write_tables(tmp_path / "bank", **make_small_bank()))


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Provide a helper that writes any transactions, runs a job until caught up and returns the latest snapshot."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_job(job: StreamJob, transactions: list[dict]):
        if transactions:
            path = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
            pq.write_table(make_arrow_table("card_transactions", transactions), path)
        stream_df = spark.readStream.schema(SCHEMAS["card_transactions"]).parquet(
            str(landing_dir)
        )
        job.start(stream_df, warehouse).awaitTermination()
        return warehouse.committed()

    return run_job


def test_late_attempts_add_and_retract_enumeration_alerts(bank, deliver):
    def make_chain(day: int) -> list[dict]:
        declines = [
            make_transaction(
                f"{day} {n}", f"2021-03-0{day} 23:{60 - n}", amount=n, result="REJECT"
            )
            for n in (9, 8, 7)
        ]
        return [
            *declines,
            make_transaction(f"{day} success", f"2021-03-0{day + 1} 00:02", amount=6),
        ]

    job = alerts.enumeration_alerts_job(bank)
    late_attempt, *on_time_attempts = make_chain(5)
    assert collect_trans_ids(
        deliver(job, make_chain(1) + on_time_attempts)["enumeration_alerts"]
    ) == ["1 success"]
    chain_breaking_attempt = make_transaction("intruder", "2021-03-01 23:58", amount=50)
    snapshot = deliver(job, [late_attempt, chain_breaking_attempt, on_time_attempts[0]])
    assert collect_trans_ids(snapshot["enumeration_alerts"]) == ["5 success"]


def test_enumeration_scans_only_attempts_near_declines(bank, deliver, monkeypatch):
    scanned_ids = []
    original_flag_enumeration = alerts.flag_enumeration

    def flag_enumeration_spy(attempts, **kwargs):
        scanned_ids.extend(collect_trans_ids(attempts))
        return original_flag_enumeration(attempts, **kwargs)

    monkeypatch.setattr(alerts, "flag_enumeration", flag_enumeration_spy)
    transactions = [
        make_transaction(f"lone {hour}", f"2021-03-01 {hour}:00")
        for hour in range(12, 20)
    ]
    transactions += [
        make_transaction(
            f"try {n}", f"2021-03-01 10:{18 + n}", amount=9 - n, result=result
        )
        for n, result in enumerate(["REJECT", "REJECT", "REJECT", "SUCCESS"])
    ]
    snapshot = deliver(alerts.enumeration_alerts_job(bank), transactions * 2)
    assert scanned_ids == [f"try {n}" for n in range(4)]
    assert collect_trans_ids(snapshot["enumeration_alerts"]) == ["try 3"]
    assert snapshot["client_attempts"].count() == len(transactions)


def test_city_alert_is_raised_when_either_transaction_arrives_late(bank, deliver):
    job = alerts.city_alerts_job(bank)
    earlier = [
        make_transaction(f"{card} earlier", "2021-03-01 23:50", card)
        for card in ("C1", "C2")
    ]
    later = [
        make_transaction(f"{card} later", "2021-03-02 00:20", card, "T2")
        for card in ("C1", "C2")
    ]
    assert collect_trans_ids(deliver(job, [earlier[0], later[1]])["city_alerts"]) == []
    assert collect_trans_ids(deliver(job, earlier + later)["city_alerts"]) == [
        "C1 earlier",
        "C2 earlier",
    ]


def test_batch_replay_is_idempotent(deliver):
    job = alerts.terminal_windows_job()

    def commit_then_fail(load, batch_df):
        job.absorb(load, batch_df)
        load.commit()
        raise ConnectionError

    declines = [
        make_transaction(str(n), f"2021-03-01 10:0{n}", result="REJECT")
        for n in range(3)
    ]
    with pytest.raises(StreamingQueryException):
        deliver(StreamJob(job.name, commit_then_fail), declines)
    windows_df = deliver(job, [])["terminal_windows"]
    assert collect_rows(windows_df) == [("T1", "2021-03-01 10:00:00", 3, 3, 300)]


def test_watch_drop_folder_loads_each_transaction_once(spark, warehouse, tmp_path):
    def ingest_files(files: dict[str, bytes]):
        drop_folder = DropFolder(spark, write_drop_files(tmp_path, files))
        loads.watch_drop_folder(drop_folder, warehouse).awaitTermination()
        return warehouse.committed()

    first_line, second_line = (
        f"{n};2021-03-01 10:00:00;1,00;C1;PURCHASE;SUCCESS;T1" for n in (1, 2)
    )
    ingest_files(
        {
            "pos/transactions_01032021.txt": make_transaction_file(
                first_line, "broken on purpose"
            )
        }
    )
    snapshot = ingest_files(
        {"transactions_02032021.txt": make_transaction_file(first_line, second_line)}
    )
    assert collect_rows(snapshot["card_transactions"], "trans_id", "file_dt") == [
        ("1", "2021-03-01"),
        ("2", "2021-03-02"),
    ]
    assert collect_rows(snapshot["quarantined_lines"], "folder", "line_no") == [
        ("pos", 3)
    ]
    assert ingest_files({}).number == snapshot.number


def test_daily_micro_batches_match_batch_rules_at_min_and_max_dates(spark, tmp_path):
    # Each attempt in a chain arrives in a separate file, starting with the successful one.
    transactions = [
        make_transaction(
            f"{day} {n}", f"{day} {hour}:5{n}", "C1", "T2" if n == 3 else "T1", 9 - n
        )
        | {
            "oper_result": "SUCCESS" if n == 3 else "REJECT",
            "file_dt": f"2021-03-0{4 - n}",
        }
        for day, hour in (("0001-01-01", "00"), ("9999-12-31", "23"))
        for n in range(4)
    ]
    max_validity = dict(effective_from="0001-01-01", effective_to="9999-12-31")
    bank = {
        table: [row | max_validity for row in rows]
        for table, rows in make_small_bank().items()
    }
    data_dir = write_tables(tmp_path, **bank, card_transactions=transactions)
    for stream_rule, batch_rule, flagged_indices in (
        (alerts.stream_different_cities, rule_different_cities, range(3)),
        (alerts.stream_amount_enumeration, rule_amount_enumeration, [3]),
    ):
        expected = [
            f"{day} {n}"
            for day in ("0001-01-01", "9999-12-31")
            for n in flagged_indices
        ]
        assert (
            collect_trans_ids(stream_rule(spark, data_dir, deliveries=None))
            == collect_trans_ids(batch_rule(spark, data_dir))
            == expected
        )
    assert collect_rows(
        alerts.stream_terminal_reject_bursts(spark, data_dir, deliveries=None)
    ) == [
        ("T1", "0001-01-01 00:40:00", 3, 3, 24),
        ("T1", "9999-12-31 23:40:00", 3, 3, 24),
    ]


def test_document_alerts_and_blacklist_screening_with_daily_micro_batches(
    spark, tmp_path
):
    bank_dir = write_tables(tmp_path / "bank", **make_bank_with_alerts())
    alerts_df = alerts.stream_document_alerts(spark, bank_dir, deliveries=None)
    expected = [
        ("a", EXPIRED_PASSPORT),
        ("c", EXPIRED_PASSPORT),
        ("d", BLACKLISTED_CLIENT),
        ("d", EXPIRED_PASSPORT),
        ("d", INEFFECTIVE_AGREEMENT),
    ]
    assert collect_rows(alerts_df, "trans_id", "event_type") == expected
    clients_dir = write_tables(tmp_path / "people", **make_linked_clients())
    screened_df = loads.stream_blacklist_screening(spark, clients_dir, deliveries=None)
    assert collect_rows(screened_df) == [
        ("P3", "2024-01-01", "2024-01-02", "2024-01-05")
    ]
