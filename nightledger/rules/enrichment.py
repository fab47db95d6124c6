"""Point-in-time enrichment of transactions with card, account, client and terminal attributes."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lag, lit

from nightledger.functions.payments import deduplicate_transactions
from nightledger.functions.text import full_name
from nightledger.functions.times import ALL_TIME
from nightledger.functions.versions import deleted_since
from nightledger.operators.periods import PERIOD_START_COLUMN
from nightledger.operators.rows import bloom_semi_join
from nightledger.operators.sequences import WindowColumns
from nightledger.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    TableProfile,
    salt_with_window,
    salted_join,
    collapse_hot_key_duplicates,
)
from nightledger.operators.timeline import LookupChain, Timeline, combine_timelines
from nightledger.rules.screening import find_blacklisted_clients
from nightledger.runtime import materialize, run_concurrently
from nightledger.sources.tables import Tables, open_tables
from nightledger.warehouse.store import empty_table

# Columns that identify the suspect in an alert.
SUSPECT_COLUMNS = ("passport", "fio", "phone")
TRANSACTION_ORDER = ("trans_date", "trans_id")

_KEY_COLUMNS = ("trans_id", "card_num", "terminal")


def profile_transactions(transactions: DataFrame) -> TableProfile:
    """Compute the time range and hot keys of the transactions in a single pass."""
    return TableProfile.of(transactions, "trans_date", _KEY_COLUMNS)


@dataclass(frozen=True, eq=False)
class _DimensionJoin:
    """A join to a dimension history table: its join keys and the columns it provides."""

    table: str
    key: str
    reached_by: str
    supplies: dict[str, Column]


def _owner_joins() -> list[_DimensionJoin]:
    card_columns = {
        "_account": col("account_num"),
        "account_num": col("account_num"),
        "card_deleted_since": deleted_since(),
    }
    account_columns = {
        "_client": col("client"),
        "valid_to": col("valid_to"),
        "account_deleted_since": deleted_since(),
    }
    client_columns = {
        "client_id": col("client_id"),
        "passport": col("passport_num"),
        "passport_valid_to": col("passport_valid_to"),
        "fio": full_name(),
        "phone": col("phone"),
        "client_deleted_since": deleted_since(),
    }
    return [
        _DimensionJoin("card_hist", "card_num", "card_num", card_columns),
        _DimensionJoin("account_hist", "account_num", "_account", account_columns),
        _DimensionJoin("client_hist", "client_id", "_client", client_columns),
    ]


def _terminal_joins() -> list[_DimensionJoin]:
    terminal_columns = {
        "terminal_type": col("terminal_type"),
        "city": col("terminal_city"),
        "terminal_address": col("terminal_address"),
        "terminal_deleted_since": deleted_since(),
    }
    return [
        _DimensionJoin("terminal_hist", "terminal_id", "terminal", terminal_columns)
    ]


class Enrichment:
    """Dimension lookups built for a set of transactions and reusable on any subset of it.

    Reads only the history tables needed for the requested columns, and only the versions within
    the transactions' time range. Attaching any number of columns normally takes one join for
    the owner and one for the terminal, and never drops or duplicates rows.

    In addition to the dimension columns, ``listed_since`` gives the date from which the client
    is considered blacklisted.
    """

    def __init__(
        self,
        tables: Tables,
        columns: Collection[str],
        transactions: DataFrame | None = None,
        profile: TableProfile | None = None,
        of_interest: Column | None = None,
    ):
        """Build the lookups for the requested columns.

        ``of_interest`` is a predicate on the owner columns that the caller will filter by.
        Non-matching owners may be pruned, which makes the lookup much smaller.
        """
        self.transactions = (
            tables["card_transactions"] if transactions is None else transactions
        )
        profile = profile or profile_transactions(self.transactions)
        self.span, self.hot = profile.span, profile.hot
        self._tables = tables
        self._spark = self.transactions.sparkSession
        terminal_joins = _terminal_joins()
        terminal_columns = {
            name for name in columns if name in terminal_joins[0].supplies
        }
        owner_columns = set(columns) - terminal_columns
        builders = []
        if terminal_columns:
            builders.append(partial(self._chain, terminal_joins, terminal_columns))
        if owner_columns:
            builders.append(
                partial(self._chain, _owner_joins(), owner_columns, of_interest)
            )
        self._chains: list[LookupChain] = run_concurrently(self._spark, *builders)

    @classmethod
    def for_all_time(cls, tables: Tables, columns: Collection[str]) -> Enrichment:
        """Build lookups over the full history for future transactions; see :meth:`applied_to`."""
        empty_df = empty_table(tables["card_hist"].sparkSession, "card_transactions")
        return cls(
            tables,
            columns,
            empty_df,
            TableProfile(ALL_TIME, dict.fromkeys(_KEY_COLUMNS, NO_HOT_KEYS)),
        )

    def applied_to(self, transactions: DataFrame) -> Enrichment:
        """Reuse the lookups for other transactions in the time range without rereading history."""
        enrichment = copy(self)
        enrichment.transactions, enrichment.hot = (
            transactions,
            profile_transactions(transactions).hot,
        )
        enrichment._chains = [
            enrichment._lookups(chain.steps) for chain in self._chains
        ]
        return enrichment

    def attach(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add lookup columns to rows that have a transaction ID, timestamp and join key."""
        for chain in self._chains:
            if any(name in step.values for step in chain.steps for name in columns):
                df = chain.attach(df, columns)
        return df

    def attach_to_all(self, *columns: str) -> DataFrame:
        """Return all transactions with lookup columns. The result may contain duplicates.

        This saves a shuffle for callers that filter first or tolerate duplicates.
        """
        return self.attach(
            collapse_hot_key_duplicates(
                self.transactions, "trans_id", self.hot["trans_id"]
            ),
            *columns,
        )

    def attach_once(
        self,
        df: DataFrame,
        *columns: str,
        card_window_columns: WindowColumns = lambda window: {},
    ) -> DataFrame:
        """Deduplicate transactions and add lookup columns, which must include an owner column.

        A single shuffle by card removes duplicates, looks up the owner and adds
        ``card_window_columns``. Their window covers a card's rows in time order, including
        duplicates. Hot cards are salted, so the window then covers only a subset of the rows.
        """
        terminal_columns = [
            name for name in columns if name in _terminal_joins()[0].supplies
        ]
        df = collapse_hot_key_duplicates(df, "trans_id", self.hot["trans_id"]).drop(
            "copies"
        )
        df = self.attach(df, *terminal_columns)
        df, window = salt_with_window(
            df, "card_num", TRANSACTION_ORDER, self.hot["card_num"]
        )
        is_duplicate = coalesce(
            lag("trans_id").over(window) == col("trans_id"), lit(False)
        )
        deduplicated_df = df.withColumns(
            {"_copy": is_duplicate, **card_window_columns(window)}
        ).filter(~col("_copy"))
        return self.attach(
            deduplicated_df.drop("_copy"),
            *(name for name in columns if name not in terminal_columns),
        )

    def with_suspects(self, flagged_df: DataFrame) -> DataFrame:
        """Add passport, name and phone to flagged transactions that have a ``client_id``.

        These columns are wide, so they are looked up only for the flagged clients.
        """
        flagged_df = materialize(flagged_df, "flagged", compact=True)
        client_join = _owner_joins()[-1]
        history_df = bloom_semi_join(
            self._tables[client_join.table], flagged_df, client_join.key
        )
        values = {name: client_join.supplies[name] for name in SUSPECT_COLUMNS}
        timelines = combine_timelines(
            [Timeline.of(history_df, client_join.key, values, self.span)], []
        )
        return LookupChain(timelines, flagged_df, TRANSACTION_ORDER).attach(
            flagged_df, SUSPECT_COLUMNS
        )

    def _chain(
        self,
        joins: list[_DimensionJoin],
        requested_columns: set[str],
        of_interest: Column | None = None,
    ) -> LookupChain:
        needs_blacklist = "listed_since" in requested_columns
        required_columns = (
            requested_columns | {"client_id"}
            if needs_blacklist
            else set(requested_columns)
        )
        unknown_columns = required_columns.difference(
            {"listed_since"}, *(join.supplies for join in joins)
        )
        if unknown_columns:
            raise ValueError(f"no history supplies {sorted(unknown_columns)}")
        while not required_columns.intersection(joins[-1].supplies):
            joins = joins[:-1]
        required_columns.update(join.reached_by for join in joins[1:])
        results = run_concurrently(
            self._spark,
            *(partial(self._timeline, join, required_columns) for join in joins),
            *(partial(self._hot_references, *pair) for pair in pairwise(joins)),
        )
        return self._lookups(
            combine_timelines(results[: len(joins)], results[len(joins) :], of_interest)
        )

    def _lookups(self, timelines: Sequence[Timeline]) -> LookupChain:
        return LookupChain(
            timelines, self.transactions, TRANSACTION_ORDER, self.hot[timelines[0].key]
        )

    def _timeline(self, join: _DimensionJoin, required_columns: set[str]) -> Timeline:
        history_df = self._tables[join.table].withColumn(join.reached_by, col(join.key))
        values = {
            name: value
            for name, value in join.supplies.items()
            if name in required_columns
        }
        timeline = Timeline.of(history_df, join.reached_by, values, self.span)
        if join.table == "client_hist" and "listed_since" in required_columns:
            return self._screened(timeline)
        return timeline

    def _hot_references(
        self, join: _DimensionJoin, next_join: _DimensionJoin
    ) -> HotKeys:
        foreign_key = join.supplies[next_join.reached_by].alias(next_join.reached_by)
        return HotKeys.find(
            self._tables[join.table].select(foreign_key), next_join.reached_by
        )

    def _screened(self, client_timeline: Timeline) -> Timeline:
        blacklisted_df = find_blacklisted_clients(
            self._tables["client_hist"], self._tables["passport_blacklist"]
        )
        periods_df = salted_join(
            client_timeline.periods,
            blacklisted_df.withColumnRenamed("client_id", client_timeline.key),
            client_timeline.key,
            "left",
            spread_by=[PERIOD_START_COLUMN],
            where=col("client_id").isNotNull(),
            hot=None if client_timeline.crowded else NO_HOT_KEYS,
        )
        return replace(client_timeline, periods=periods_df)


def get_enriched_transactions(
    tables: Tables, fact_columns: Collection[str], lookup_columns: Collection[str]
) -> DataFrame:
    """Return deduplicated transactions with ID, timestamp and the given fact and lookup columns."""
    enrichment = Enrichment(tables, lookup_columns)
    return enrichment.attach(
        deduplicate_transactions(enrichment.transactions, "trans_date", *fact_columns),
        *lookup_columns,
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the card's account and holder as of the transaction time."""
    holder_columns = ("client_id", "passport", "passport_valid_to", "fio", "phone")
    lookup_columns = ("account_num", "valid_to", *holder_columns)
    enriched_df = get_enriched_transactions(
        open_tables(spark, data_dir), ["card_num"], lookup_columns
    )
    return enriched_df.select("trans_id", "trans_date", "card_num", *lookup_columns)


def locate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with terminal type, city and address as of the transaction time."""
    lookup_columns = ("terminal_type", "city", "terminal_address")
    enriched_df = get_enriched_transactions(
        open_tables(spark, data_dir), ["terminal"], lookup_columns
    )
    located_df = enriched_df.select(
        "trans_id", "trans_date", "terminal", *lookup_columns
    )
    return located_df.withColumnRenamed("city", "terminal_city")
