"""Generate small random tables with a high density of edge cases.

Keys are drawn from small sets and timestamps from a coarse grid around a few midnights, so ties,
overlaps, exact boundaries, nulls, duplicates and hot keys are common. All names, passports and
phone numbers are synthetic test data, and the malformed lines are intentional.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.support import OPEN_END_DATE, make_transaction, make_version

DAY = timedelta(days=1)
STORED_MIDNIGHTS = [datetime(2024, 2, 22), datetime(2024, 2, 28)]
NIGHTS = [date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 2)]
PENDING_MIDNIGHTS = [
    datetime(batch_date.year, batch_date.month, batch_date.day) for batch_date in NIGHTS
]

CARDS = [f"C{n}" for n in range(30)]
ACCOUNTS = [f"A{n}" for n in range(20)]
CLIENTS = [f"P{n}" for n in range(16)]
TERMINALS = [f"T{n}" for n in range(10)]
CITIES = ["North", "North", "north", "Юг", "unknown", None]
PASSPORTS = [f"00{n % 7}0 {n:03d}" for n in range(60)]
PASSPORTS += ["0000000", "00 10 001", "00𝒳0 001", " ", None]
DEADLINES = ["2024-02-21", "2024-02-22", "2024-02-29", "2024-03-30", "2024-03-31", None]
MALFORMED_LINES = [
    None,
    "  ",
    "id;time;amount;card;type;result;terminal",
    "X1;2024-02-29 10:00:00;1,00;C1;PURCHASE;SUCCESS",
    "X2;2024-02-29 10:00:00;1,00;C1;PURCHASE;SUCCESS;T1;",
    " ;2024-02-29 10:00:00;1,00;C1;PURCHASE;SUCCESS;T1",
    "X3;2024-02-30 10:00:00;1,00;C1;PURCHASE;SUCCESS;T1",
    "X4;2024-02-29 24:00:00;1,00;C1;PURCHASE;SUCCESS;T1",
    "X5;2024-02-29 10:00:00;1.00;C1;PURCHASE;SUCCESS;T1",
    "X6;2024-02-29 10:00:00;1,005;C1;PURCHASE;SUCCESS;T1",
]


class _EdgeCaseGenerator(random.Random):
    def key(self, keys: list[str]) -> str | None:
        """Sample a skewed key: the first about a third of the time, occasionally null or unknown."""
        orphan_key = f"lost{self.randrange(9)}"
        return self.choices(
            [keys[0], self.choice(keys), None, orphan_key], [33, 61, 3, 3]
        )[0]

    def moment(self, midnights: list[datetime]) -> datetime:
        aligned_timestamp = self.choice(midnights) + timedelta(
            minutes=5 * self.randint(-40, 40)
        )
        return aligned_timestamp + timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))

    def padded(self, value):
        if not isinstance(value, str) or value in DEADLINES:
            return value
        return self.choice([value, value, f" {value}  "])

    def client(self, key: str | None) -> dict:
        default_passport = PASSPORTS[CLIENTS.index(key)] if key in CLIENTS else None
        return {
            "client_id": key,
            "last_name": self.choice(["Roe", "Roe", "Я" * 51, None]),
            "first_name": self.choice(["Ann", "Ann", ""]),
            "passport_num": self.choice(
                [
                    default_passport,
                    default_passport,
                    default_passport,
                    self.choice(PASSPORTS),
                ]
            ),
            "passport_valid_to": self.choice(DEADLINES),
            "phone": self.choice(
                [f"+0 {key}"] * 8 + [f"+0{self.choice(CLIENTS)}", None]
            ),
        }

    def account(self, key: str | None) -> dict:
        return {
            "account_num": key,
            "valid_to": self.choice(DEADLINES),
            "client": self.key(CLIENTS),
        }

    def card(self, key: str | None) -> dict:
        return {"card_num": key, "account_num": self.key(ACCOUNTS)}

    def terminal(self, key: str | None) -> dict:
        terminal_type = self.choice(["ATM", "ATM", "KIOSK", None])
        city = self.choice(CITIES)
        return {
            "terminal_id": key,
            "terminal_type": terminal_type,
            "terminal_city": city,
        }

    def history(self, keys: list[str], make_entity) -> list[dict]:
        rows = [make_version(**make_entity(key)) for key in keys[:-2]]
        for _ in range(140):
            start = self.moment(STORED_MIDNIGHTS)
            short_interval_end = (
                start + timedelta(minutes=self.choice([0, 5, 60])) - DAY
            )
            end_candidates = [
                OPEN_END_DATE,
                short_interval_end,
                self.moment(STORED_MIDNIGHTS) - DAY,
                self.moment(STORED_MIDNIGHTS),
            ]
            end = self.choices([*end_candidates, None], [2, 8, 4, 1, 1])[0]
            rows.append(
                make_version(
                    start, end, self.choice("FFFFY"), **make_entity(self.key(keys))
                )
            )
        return self.with_repeats(rows)

    def feed(
        self, keys: list[str], make_entity, history_rows: list[dict]
    ) -> list[dict]:
        key_column = next(iter(make_entity(None)))
        rows = []
        current_by_key = {
            row[key_column]: row
            for row in history_rows
            if row["effective_to"] == OPEN_END_DATE
        }
        for batch_date in NIGHTS:
            for key in (
                self.sample(keys, len(keys) - 3)
                + [self.key(keys) for _ in range(8)]
                + [""]
            ):
                if key not in current_by_key or self.random() < 0.4:
                    current_by_key[key] = make_entity(key)
                row = {
                    name: self.padded(current_by_key[key][name])
                    for name in make_entity(None)
                }
                timestamps = [
                    None,
                    datetime(2020, 1, 1),
                    *[self.moment(PENDING_MIDNIGHTS)] * 4,
                ]
                row |= {
                    "create_dt": self.choice(timestamps),
                    "update_dt": self.choice(timestamps),
                }
                row |= {
                    "account": row.get("account_num"),
                    "extract_dt": batch_date,
                    "file_dt": batch_date,
                }
                rows.append(row)
        return self.with_repeats(rows)

    def payments(
        self, id_prefix: str, n_bursts: int, midnights: list[datetime]
    ) -> list[dict]:
        """Generate single payments and bursts of declines with decreasing amounts, most ending in a success."""
        rows = []
        for _ in range(n_bursts):
            card = self.key(CARDS)
            timestamp = self.moment(midnights)
            burst_size = self.choice([1, 1, 1, 4, 6])
            for remaining in reversed(range(burst_size)):
                default_result = "REJECT" if remaining else "SUCCESS"
                row = make_transaction(
                    f"{id_prefix}{self.randrange(10**9)}",
                    timestamp,
                    card,
                    self.key(TERMINALS),
                    self.choices(
                        [100 + 10 * remaining, -5, 99_999.99, None], [30, 1, 1, 1]
                    )[0],
                    self.choices([default_result, "success", None], [30, 1, 1])[0],
                    file_dt=timestamp.date()
                    + DAY * self.choices([0, 1, 3, -1], [12, 2, 1, 1])[0],
                    is_fraud=self.choice([None] * 20 + [False] * 4 + [True]),
                )
                rows.append(row)
                timestamp += timedelta(minutes=self.choice([0, 1, 1, 2, 2, 5, 10]))
        return self.with_repeats(rows)

    def lines(self, stored_transactions: list[dict]) -> list[dict]:
        dated_lines = [(self.choice(NIGHTS), text) for text in MALFORMED_LINES]
        for row in self.payments("N", 150, PENDING_MIDNIGHTS) + stored_transactions[:5]:
            amount = str(row["amnt"] or "").replace(".", ",")
            terminal = self.choice([row["terminal"]] * 9 + [None])
            fields = [row["trans_id"], f"{row['trans_date']:%Y-%m-%d %H:%M:%S}", amount]
            fields += [row["card_num"], row["oper_type"], row["oper_result"], terminal]
            batch_date = min(max(row["file_dt"], NIGHTS[0]), NIGHTS[-1])
            dated_lines.append(
                (batch_date, ";".join(self.padded(field or "") for field in fields))
            )
        lines_by_file = {("idle", "transactions_01032024.txt"): ["header"]}
        for batch_date, text in dated_lines:
            file_names = [
                f"transactions_{batch_date:%d%m%Y}.txt",
                "transactions_30022024.txt",
                "notes.txt",
            ]
            file_key = (
                self.choice(["east", "west"]),
                self.choices(file_names, [60, 1, 1])[0],
            )
            lines_by_file.setdefault(file_key, ["header"]).append(text)
        rows = [
            {
                "folder": folder,
                "file_name": file_name,
                "line_no": line_no,
                "line_text": text,
            }
            for (folder, file_name), file_lines in lines_by_file.items()
            for line_no, text in enumerate(file_lines, 1)
        ]
        return self.sample(rows, len(rows))

    def blacklist(self) -> list[dict]:
        file_dates = [
            date(2024, 1, 31),
            date(2024, 2, 20),
            date(2024, 2, 23),
            date(2024, 2, 28),
            *NIGHTS,
        ]
        blacklisted_passports = [
            PASSPORTS[0],
            PASSPORTS[3],
            "0010001",
            "0050 905",
            " ",
            None,
        ]
        return [
            dict(
                file_dt=file_date,
                entry_dt=self.choice(DEADLINES),
                passport_num=self.choice(blacklisted_passports),
            )
            for file_date in file_dates
            for _ in range(6)
        ]

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 20)
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    tables = {"card_transactions": generator.payments("S", 250, STORED_MIDNIGHTS)}
    for history_table, feed_table, keys, make_entity in (
        ("client_hist", "client_extracts", CLIENTS, generator.client),
        ("account_hist", "account_extracts", ACCOUNTS, generator.account),
        ("card_hist", "card_extracts", CARDS, generator.card),
        ("terminal_hist", "terminal_sheets", TERMINALS, generator.terminal),
    ):
        tables[history_table] = generator.history(keys, make_entity)
        tables[feed_table] = generator.feed(keys, make_entity, tables[history_table])
    tables["blacklist_sheets"] = generator.blacklist()
    tables["transaction_lines"] = generator.lines(tables["card_transactions"])
    return tables
