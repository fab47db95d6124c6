"""Definitions of the warehouse's four SCD Type 2 dimensions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Dimension:
    """An SCD Type 2 dimension and the source feed that updates it."""

    dataset: str
    history: str
    feed: str
    key: str
    attributes: tuple[str, ...]
    feed_date: str = "extract_dt"
    tombstone_flag: str = "Y"
    feed_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        """The key and tracked attribute column names in the history table."""
        return (self.key, *self.attributes)

    def feed_column(self, column: str) -> str:
        """Map a history table column to its name in the source feed."""
        return self.feed_names.get(column, column)


CLIENTS = Dimension(
    dataset="clients",
    history="client_hist",
    feed="client_extracts",
    key="client_id",
    attributes=(
        "last_name",
        "first_name",
        "patronymic",
        "date_of_birth",
        "passport_num",
        "passport_valid_to",
        "phone",
    ),
)
ACCOUNTS = Dimension(
    dataset="accounts",
    history="account_hist",
    feed="account_extracts",
    key="account_num",
    attributes=("valid_to", "client"),
    feed_names={"account_num": "account"},
)
CARDS = Dimension(
    dataset="cards",
    history="card_hist",
    feed="card_extracts",
    key="card_num",
    attributes=("account_num",),
    feed_names={"account_num": "account"},
)
TERMINALS = Dimension(
    dataset="terminals",
    history="terminal_hist",
    feed="terminal_sheets",
    key="terminal_id",
    attributes=("terminal_type", "terminal_city", "terminal_address"),
    feed_date="file_dt",
    tombstone_flag="T",
)

BANK_DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS)
DIMENSIONS = (*BANK_DIMENSIONS, TERMINALS)
