"""Test SCD Type 2 history maintenance on small inputs with hand-computed results."""

from datetime import date

from nightledger.dimensions import CARDS
from nightledger.plans.staging import stage_changes
from nightledger.sources.feeds import CapturedFeeds
from tests.support import make_df, collect_rows

LAST_RUN = date(2021, 3, 1)
VERSION_COLUMNS = ("effective_from", "effective_to", "deleted_flg")


def seed(warehouse, table, rows):
    load = warehouse.begin()
    load.append(table, make_df(warehouse.spark, table, rows))
    load.advance(table, LAST_RUN)
    load.commit()


def make_card_row(
    card_num, account, update_dt=None, create_dt="2020-01-01", night="2021-03-02"
):
    return dict(
        extract_dt=night,
        card_num=card_num,
        account=account,
        update_dt=update_dt,
        create_dt=create_dt,
    )


def test_staging_runs_full_load_then_incremental_loads(spark, warehouse):
    rows = [
        make_card_row(card_num, "a", update_dt, night=extract_dt)
        for extract_dt in ("2021-03-02", "2021-03-03")
        for card_num, update_dt in (("old", None), ("fresh", "2021-03-02 09:00"))
    ]
    feeds = CapturedFeeds({"card_extracts": make_df(spark, "card_extracts", rows)})
    staged_keys = []
    for day in (2, 3, 3):
        load = warehouse.begin()
        staged_keys.append(
            collect_rows(
                stage_changes(load, CARDS, feeds, date(2021, 3, day)), "entity_key"
            )
        )
        load.commit()
    assert staged_keys == [[("fresh",), ("old",)], [("fresh",)], []]
