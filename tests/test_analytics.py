"""Tests for investigation reports on two small bank datasets with hand-computed expected results.

All people, passports and phone numbers are synthetic.
"""

import pytest

from nightledger.analytics import (
    activity,
    alerts,
    backtest,
    holders,
    lateness,
    networks,
    passports,
    routes,
)
from nightledger.migration.legacy import report_parity
from nightledger.quality import links
from tests.support import (
    DIFFERENT_CITIES,
    INEFFECTIVE_AGREEMENT,
    EXPIRED_PASSPORT,
    AMOUNT_ENUMERATION,
    BLACKLISTED_CLIENT,
    make_bank_with_alerts,
    make_linked_clients,
    collect_rows,
    write_tables,
)

FIRST = "2021-03-01"
SECOND = "2021-03-02"
THIRD = "2021-03-03"
WINDOWS = (5, 10, 20, 30, 60, 120)
NOON = "2024-02-15 12:00:00"

EXPECTED_ALERT_ANALYTICS = {
    alerts.alerts_daily_summary: [
        (FIRST, DIFFERENT_CITIES, 2, 1, 1, 100),
        (FIRST, EXPIRED_PASSPORT, 1, 1, 0, 100),
        (SECOND, EXPIRED_PASSPORT, 1, 1, 0, 0),
        *(
            (THIRD, event_type, 1, 1, 0, 7)
            for event_type in (
                BLACKLISTED_CLIENT,
                EXPIRED_PASSPORT,
                INEFFECTIVE_AGREEMENT,
            )
        ),
    ],
    alerts.top_suspects: [("P1", 1, 4, 6, f"{FIRST} 10:00:00", f"{THIRD} 10:00:01")],
    alerts.rule_overlap: [
        *(
            (AMOUNT_ENUMERATION, other_rule, 0, 0)
            for other_rule in (
                BLACKLISTED_CLIENT,
                DIFFERENT_CITIES,
                EXPIRED_PASSPORT,
                INEFFECTIVE_AGREEMENT,
            )
        ),
        (BLACKLISTED_CLIENT, DIFFERENT_CITIES, 0, 1),
        (BLACKLISTED_CLIENT, EXPIRED_PASSPORT, 1, 1),
        (BLACKLISTED_CLIENT, INEFFECTIVE_AGREEMENT, 1, 1),
        (DIFFERENT_CITIES, EXPIRED_PASSPORT, 1, 1),
        (DIFFERENT_CITIES, INEFFECTIVE_AGREEMENT, 0, 1),
        (EXPIRED_PASSPORT, INEFFECTIVE_AGREEMENT, 1, 1),
    ],
    alerts.terminal_alert_rates: [
        ("T1", 4, 3, 2, 0.75),
        ("T2", 2, 1, 1, 0.5),
        ("T9", 1, 0, 0, 0),
    ],
    # A gap of exactly 24 hours extends the current case; one second more starts a new case.
    alerts.alert_cases: [
        (
            "P1",
            f"{FIRST} 10:00:00",
            f"{SECOND} 10:00:00",
            3,
            2,
            f"{DIFFERENT_CITIES}|{EXPIRED_PASSPORT}",
        ),
        (
            "P1",
            f"{THIRD} 10:00:01",
            f"{THIRD} 10:00:01",
            3,
            1,
            f"{BLACKLISTED_CLIENT}|{EXPIRED_PASSPORT}|{INEFFECTIVE_AGREEMENT}",
        ),
    ],
    alerts.rule_review_precision: [
        (AMOUNT_ENUMERATION, 0, 0, 0, None, 0),
        (BLACKLISTED_CLIENT, 1, 0, 0, None, 0),
        (DIFFERENT_CITIES, 2, 1, 1, 1, 0.5),
        (EXPIRED_PASSPORT, 3, 2, 1, 0.5, 0.5),
        (INEFFECTIVE_AGREEMENT, 1, 0, 0, None, 0),
    ],
    lateness.late_alerts: [
        ("a", DIFFERENT_CITIES, FIRST, SECOND),
        ("d", BLACKLISTED_CLIENT, THIRD, "2021-03-05"),
    ],
    lateness.late_delivery_profile: [
        (FIRST, FIRST, 0, 4, 0.8),
        (FIRST, SECOND, 1, 1, 1),
        (SECOND, SECOND, 0, 1, 1),
        (THIRD, THIRD, 0, 1, 1),
    ],
    backtest.rule_window_backtest: [
        *((AMOUNT_ENUMERATION, minutes, 0, 0) for minutes in WINDOWS),
        *(
            (DIFFERENT_CITIES, minutes, n, n)
            for minutes, n in zip(WINDOWS, (0, 1, 1, 1, 2, 2))
        ),
    ],
    routes.city_pair_counts: [
        ("North", "South", 1, 1, 3600),
        ("South", "North", 1, 1, 600),
    ],
    activity.card_velocity: [
        ("a", "C1", 1, 1, 0, 100, None),
        ("b", "C1", 1, 2, 1, 100, 3600),
        ("c", "C2", 1, 1, 0, 0, None),
        ("d", "C2", 1, 1, 0, 7, 86401),
        ("e", "X", 1, 1, 1, 0, None),
        ("f", "X", 3, 3, 1, 6, 600),
        ("g", "X", 3, 3, 1, 6, 0),
    ],
    activity.daily_city_turnover: [
        (FIRST, "North", "ATM", 2, 0, 2, 105),
        (FIRST, "South", "POS", 2, 2, 2, 0),
        (FIRST, "unknown", "unknown", 1, 0, 1, 1),
        (SECOND, "North", "ATM", 1, 0, 1, 0),
        (THIRD, "North", "ATM", 1, 0, 1, 7),
    ],
    passports.blacklist_exposure: [("P1", THIRD, 2, 100, 1, 7)],
    links.orphan_references: [
        ("transaction_card", "X", 3, f"{FIRST} 12:00:00"),
        ("transaction_terminal", "T9", 1, f"{FIRST} 12:10:00"),
    ],
    report_parity: [
        ("a", DIFFERENT_CITIES, f"{FIRST} 10:00:00", "new"),
        ("a", EXPIRED_PASSPORT, f"{FIRST} 10:00:00", "both"),
        ("c", EXPIRED_PASSPORT, f"{SECOND} 10:00:00", "both"),
        ("d", BLACKLISTED_CLIENT, f"{THIRD} 10:00:01", "both"),
        ("d", EXPIRED_PASSPORT, f"{THIRD} 10:00:01", "both"),
        ("d", INEFFECTIVE_AGREEMENT, f"{THIRD} 10:00:01", "new"),
        ("e", DIFFERENT_CITIES, f"{FIRST} 12:00:00", "both"),
    ],
}

# With one card and one terminal, every two iterations scale the distance to the steady-state risk by 0.85**2.
CARD_AT_REST = 0.15 / (1 - 0.85**2)
LEFT_AFTER_TEN = 0.85**10

EXPECTED_CLIENT_ANALYTICS = {
    passports.shared_passports: [("0011", 2, 1, None)],
    passports.blacklist_near_matches: [
        ("P1", "0011", "0021", 3, "2024-01-03"),
        ("P2", "0011", "0021", 3, "2024-01-03"),
        ("P2", "0022", "0021", 4, "2024-01-03"),
    ],
    networks.client_identity_rings: [
        *((client_id, "P1", 3, 1) for client_id in ("P1", "P2", "P3")),
        ("P4", "P4", 1, 0),
    ],
    networks.blacklist_link_distance: [
        ("P1", 2, "P3"),
        ("P2", 1, "P3"),
        ("P3", 0, "P3"),
    ],
    networks.card_terminal_risk_spread: [
        (
            "card",
            "C1",
            pytest.approx(CARD_AT_REST + (1 - CARD_AT_REST) * LEFT_AFTER_TEN),
        ),
        ("terminal", "T1", pytest.approx(0.85 * CARD_AT_REST * (1 - LEFT_AFTER_TEN))),
    ],
    holders.card_holders_as_of: [
        ("C1", "A3", "2024-03-01", "P3", "0033", "22", True),
        ("C3", "none", None, None, None, None, False),
    ],
    holders.card_owner_timeline: [
        ("C1", "2020-01-01", NOON, "A1", "P1"),
        ("C1", NOON, "3000-01-01", "A3", "P3"),
        ("C2", "2019-06-01", "2020-01-01", "A1", None),
        ("C2", "2020-01-01", NOON, "A1", "P1"),
        ("C3", "2020-01-01", "3000-01-01", "none", None),
    ],
    holders.expiring_documents: [
        ("agreement", "A1", "2024-03-30", 30, "P1", "1"),
        ("agreement", "A3", "2024-03-01", 1, "P3", None),
        ("passport", "P1", "2024-02-29", 0, "P1", "1"),
    ],
    links.deleted_entity_transactions: [
        ("at noon", "clients", NOON, "P3", "2020-01-01")
    ],
}


@pytest.mark.parametrize(
    "query", EXPECTED_ALERT_ANALYTICS, ids=lambda query: query.__name__
)
def test_alert_and_activity_reports_match_expected_rows(spark, tmp_path, query):
    assert (
        collect_rows(query(spark, write_tables(tmp_path, **make_bank_with_alerts())))
        == EXPECTED_ALERT_ANALYTICS[query]
    )


@pytest.mark.parametrize(
    "query", EXPECTED_CLIENT_ANALYTICS, ids=lambda query: query.__name__
)
def test_client_reports_match_expected_rows(spark, tmp_path, query):
    assert (
        collect_rows(query(spark, write_tables(tmp_path, **make_linked_clients())))
        == EXPECTED_CLIENT_ANALYTICS[query]
    )
