"""DuckDB reference queries for the analytical reports, used in tests to verify the Spark jobs."""

from nightledger.rules.sql import (
    BLACKLIST_ROWS,
    BLACKLISTED_CLIENTS,
    CLIENT_BLACKLIST_MATCHES,
    DISTINCT_TRANSACTIONS,
    DECREASING_CHAINS,
    FRAUD_REPORT,
    TRANSACTIONS_WITH_OWNER,
    TRANSACTIONS_WITH_TERMINAL,
    CHAINS_WITHIN_WINDOW,
    city_pairs_sql,
    current_versions_sql,
    as_of_join_sql,
)
from nightledger.schemas import EVENT_TYPES

_ALERTS = f"""
SELECT t.*, r.event_type, r.report_dt FROM ({FRAUD_REPORT}) r
JOIN ({TRANSACTIONS_WITH_OWNER}) t USING (trans_id)
"""
_EVENT_TYPES = f"SELECT unnest({list(EVENT_TYPES)}) AS event_type"
_SUCCESS_AMOUNT = (
    "coalesce(sum(amnt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(25, 2)"
)

DAILY_ALERT_TOTALS = f"""
SELECT report_dt, event_type, count(*) AS alerts, count(DISTINCT client_id) AS suspects,
       count(*) - count(client_id) AS unidentified, {_SUCCESS_AMOUNT} AS success_amount
FROM ({_ALERTS}) GROUP BY ALL
"""

TOP_SUSPECTS = f"""
SELECT client_id,
       row_number() OVER (ORDER BY rules_hit DESC, alerts DESC, client_id)::INTEGER AS suspect_rank,
       * EXCLUDE (client_id)
FROM (
    SELECT client_id, count(DISTINCT event_type)::INTEGER AS rules_hit, count(*) AS alerts,
           min(trans_date) AS first_alert, max(trans_date) AS last_alert
    FROM ({_ALERTS}) WHERE client_id IS NOT NULL GROUP BY ALL
) QUALIFY suspect_rank <= 100
"""

RULE_OVERLAP = f"""
WITH alerts AS MATERIALIZED ({_ALERTS}), kinds AS ({_EVENT_TYPES})
SELECT a.event_type AS type_a, b.event_type AS type_b,
       (SELECT count(trans_id) FROM (
            SELECT trans_id FROM alerts WHERE event_type = a.event_type
            INTERSECT SELECT trans_id FROM alerts WHERE event_type = b.event_type
       )) AS shared_transactions,
       (SELECT count(client_id) FROM (
            SELECT client_id FROM alerts WHERE event_type = a.event_type
            INTERSECT SELECT client_id FROM alerts WHERE event_type = b.event_type
       )) AS shared_clients
FROM kinds a JOIN kinds b ON a.event_type < b.event_type
"""

TERMINAL_ALERT_RATES = f"""
SELECT terminal, count(*) AS transactions, count(r.trans_id) AS flagged,
       count(DISTINCT card_num) FILTER (r.trans_id IS NOT NULL) AS flagged_cards,
       count(r.trans_id) / count(*) AS flagged_share
FROM ({DISTINCT_TRANSACTIONS}) t
LEFT JOIN (SELECT DISTINCT trans_id FROM ({FRAUD_REPORT})) r ON r.trans_id = t.trans_id
WHERE terminal IS NOT NULL GROUP BY ALL
"""

ALERT_CASES = f"""
WITH marked AS (
    SELECT *, trans_date > lag(trans_date) OVER (PARTITION BY client_id ORDER BY trans_date)
                           + INTERVAL 24 HOUR AS after_pause
    FROM ({_ALERTS}) WHERE client_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY client_id ORDER BY trans_date) AS n
    FROM marked
)
SELECT client_id, min(trans_date) AS case_start, max(trans_date) AS case_end, count(*) AS alerts,
       count(DISTINCT trans_id) AS transactions,
       string_agg(DISTINCT event_type, '|' ORDER BY event_type) AS event_types
FROM numbered GROUP BY client_id, n
"""

RULE_PRECISION = f"""
SELECT event_type, count(trans_id) AS alerts, count(is_fraud) AS reviewed,
       count(*) FILTER (is_fraud) AS confirmed,
       count(*) FILTER (is_fraud) / nullif(count(is_fraud), 0) AS precision_rate,
       count(*) FILTER (is_fraud) / nullif(
           (SELECT count(DISTINCT trans_id) FROM card_transactions WHERE is_fraud), 0)
           AS recall_rate
FROM ({_EVENT_TYPES}) LEFT JOIN ({_ALERTS}) USING (event_type) GROUP BY event_type
"""

LATE_ALERTS = f"""
WITH evidence AS (
    SELECT trans_id, 'Black list client' AS event_type, min(l.file_dt) AS evidence_dt
    FROM ({TRANSACTIONS_WITH_OWNER}) t JOIN ({CLIENT_BLACKLIST_MATCHES}) l USING (client_id)
    WHERE l.entry_dt <= t.trans_date GROUP BY trans_id
    UNION ALL
    SELECT earlier.trans_id, 'Diff cities within 1 hour', min(later.file_dt)
    FROM ({city_pairs_sql()}) GROUP BY earlier.trans_id
    UNION ALL
    SELECT trans_id, 'Amount Enumeration', chain_file_dt FROM ({CHAINS_WITHIN_WINDOW})
)
SELECT trans_id, event_type, report_dt, greatest(file_dt, evidence_dt) AS known_dt
FROM ({_ALERTS}) LEFT JOIN evidence USING (trans_id, event_type) WHERE known_dt > report_dt
"""

DELIVERY_PROFILE = f"""
SELECT *, sum(transactions) OVER (PARTITION BY trans_day ORDER BY file_dt)
          / sum(transactions) OVER (PARTITION BY trans_day) AS delivered_share
FROM (
    SELECT trans_date::DATE AS trans_day, file_dt,
           (file_dt - trans_date::DATE)::INTEGER AS delay_days, count(*) AS transactions
    FROM ({DISTINCT_TRANSACTIONS}) GROUP BY ALL
)
"""

ALERTS_BY_WINDOW = f"""
WITH patterns AS (
    SELECT 'Diff cities within 1 hour' AS event_type, earlier.trans_id, earlier.card_num,
           later.trans_date - earlier.trans_date AS took
    FROM ({city_pairs_sql(120)})
    UNION ALL SELECT 'Amount Enumeration', trans_id, card_num, took FROM ({DECREASING_CHAINS})
), trials AS (
    SELECT event_type, unnest([5, 10, 20, 30, 60, 120]) AS window_minutes
    FROM (VALUES ('Diff cities within 1 hour'), ('Amount Enumeration')) v(event_type)
)
SELECT t.event_type, window_minutes, count(DISTINCT trans_id) AS alerts,
       count(DISTINCT card_num) AS cards
FROM trials t
LEFT JOIN patterns p ON p.event_type = t.event_type AND took <= to_minutes(window_minutes)
GROUP BY ALL
"""

CITY_ROUTES = f"""
SELECT earlier.city AS from_city, later.city AS to_city, count(*) AS pairs,
       count(DISTINCT earlier.card_num) AS cards,
       min(epoch_us(later.trans_date) - epoch_us(earlier.trans_date)) // 1000000 AS min_gap_seconds
FROM ({city_pairs_sql()}) GROUP BY ALL
"""

CARD_VELOCITY = f"""
SELECT trans_id, card_num, count(*) OVER m20 AS count_20m, count(*) OVER m60 AS count_60m,
       count(*) FILTER (oper_result = 'REJECT') OVER m20 AS rejects_20m,
       coalesce(sum(amnt) FILTER (oper_result = 'SUCCESS') OVER m60, 0)::DECIMAL(25, 2)
           AS amount_60m,
       (epoch_us(trans_date) - epoch_us(lag(trans_date) OVER in_order)) // 1000000
           AS seconds_since_previous
FROM ({DISTINCT_TRANSACTIONS}) WHERE card_num IS NOT NULL
WINDOW m20 AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 20 MINUTE PRECEDING),
       m60 AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 60 MINUTE PRECEDING),
       in_order AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
"""

CITY_TURNOVER = f"""
SELECT trans_date::DATE AS trans_day, coalesce(city, 'unknown') AS terminal_city,
       coalesce(terminal_type, 'unknown') AS terminal_type, count(*) AS transactions,
       count(*) FILTER (oper_result = 'REJECT') AS rejects, count(DISTINCT card_num) AS cards,
       {_SUCCESS_AMOUNT} AS success_amount
FROM ({TRANSACTIONS_WITH_TERMINAL}) GROUP BY ALL
"""

BLACKLIST_EXPOSURE = f"""
SELECT b.client_id, listed_since, count(*) FILTER (trans_date < listed_since) AS count_before,
       coalesce(sum(amnt) FILTER (trans_date < listed_since), 0)::DECIMAL(25, 2) AS amount_before,
       count(*) FILTER (trans_date >= listed_since) AS count_since,
       coalesce(sum(amnt) FILTER (trans_date >= listed_since), 0)::DECIMAL(25, 2) AS amount_since
FROM ({BLACKLISTED_CLIENTS}) b
LEFT JOIN ({TRANSACTIONS_WITH_OWNER}) t ON t.client_id = b.client_id AND oper_result = 'SUCCESS'
GROUP BY ALL
"""

_CLIENT_PASSPORTS = """
SELECT DISTINCT client_id, replace(passport_num, ' ', '') AS passport FROM client_hist
WHERE client_id IS NOT NULL AND replace(passport_num, ' ', '') <> ''
"""
_BLACKLISTED_PASSPORTS = f"""
SELECT passport, min(entry_dt) AS listed_since FROM ({BLACKLIST_ROWS}) GROUP BY ALL
"""
_ACTIVE_CLIENTS = (
    f"FROM ({current_versions_sql('client_hist', 'client_id')}) WHERE deleted_flg = 'F'"
)

SHARED_PASSPORTS = f"""
SELECT passport, count(*) AS holders,
       count(*) FILTER (replace(passport_num, ' ', '') = passport) AS current_holders, listed_since
FROM ({_CLIENT_PASSPORTS}) LEFT JOIN ({_ACTIVE_CLIENTS}) USING (client_id)
LEFT JOIN ({_BLACKLISTED_PASSPORTS}) USING (passport)
GROUP BY passport, listed_since HAVING count(*) > 1
"""

NEAR_MATCHES = f"""
SELECT client_id, passport, listed_passport, places[1]::INTEGER AS diff_position, listed_since
FROM (
    SELECT h.*, l.passport AS listed_passport, listed_since,
           [i FOR i IN range(1, length(h.passport) + 1) IF h.passport[i] <> l.passport[i]] AS places
    FROM ({_CLIENT_PASSPORTS}) h JOIN ({_BLACKLISTED_PASSPORTS}) l
      ON length(h.passport) = length(l.passport)
) WHERE len(places) = 1
"""


def _build_owners_as_of_sql(card_timestamps_sql: str) -> str:
    return f"""
    FROM ({card_timestamps_sql}) t
    {as_of_join_sql("card_hist", "c", "card_num", "t.card_num", "t.moment")}
    {as_of_join_sql("account_hist", "a", "account_num", "c.account_num", "t.moment")}
    {as_of_join_sql("client_hist", "p", "client_id", "a.client", "t.moment")}"""


_CARDS_AT_SNAPSHOT = """
SELECT DISTINCT card_num, TIMESTAMP '2024-02-15 12:00:00' AS moment FROM card_hist
"""

CARD_HOLDERS = f"""
SELECT c.card_num, c.account_num, a.valid_to, p.client_id, p.passport_num, p.phone,
       coalesce(c.deleted_flg <> 'F' OR a.deleted_flg <> 'F' OR p.deleted_flg <> 'F', false)
           AS any_deleted
{_build_owners_as_of_sql(_CARDS_AT_SNAPSHOT)}
WHERE c.card_num IS NOT NULL
"""

_CHANGE_TIMESTAMPS = """
SELECT DISTINCT * FROM (
    SELECT c.card_num, unnest([
        c.effective_from, c.effective_to + INTERVAL 1 DAY,
        a.effective_from, a.effective_to + INTERVAL 1 DAY,
        p.effective_from, p.effective_to + INTERVAL 1 DAY]) AS moment
    FROM card_hist c LEFT JOIN account_hist a USING (account_num)
    LEFT JOIN client_hist p ON p.client_id = a.client
) WHERE moment IS NOT NULL
"""

CARD_OWNER_PERIODS = f"""
WITH states AS (
    SELECT t.*, c.card_num IS NOT NULL AS in_force, c.account_num, p.client_id
    {_build_owners_as_of_sql(_CHANGE_TIMESTAMPS)}
), changes AS (
    FROM states QUALIFY (in_force, account_num, client_id) IS DISTINCT FROM
        lag((in_force, account_num, client_id)) OVER (PARTITION BY card_num ORDER BY moment)
)
SELECT card_num, moment AS period_start,
       lead(moment) OVER (PARTITION BY card_num ORDER BY moment) AS period_end,
       account_num, client_id
FROM changes QUALIFY in_force
"""

EXPIRING_DOCUMENTS = f"""
WITH clients AS ({_ACTIVE_CLIENTS}), documents AS (
    SELECT 'passport' AS document, client_id AS entity_key, passport_valid_to AS expires_on,
           client_id, phone
    FROM clients
    UNION ALL
    SELECT 'agreement', account_num, valid_to, client, phone
    FROM ({current_versions_sql("account_hist", "account_num")}) a
    LEFT JOIN clients ON client_id = client WHERE a.deleted_flg = 'F'
)
SELECT document, entity_key, expires_on, (expires_on - DATE '2024-02-29')::INTEGER AS days_left,
       client_id, phone
FROM documents WHERE days_left BETWEEN 0 AND 30
"""

_CLIENT_LINKS = """
WITH held AS (
    SELECT client_id, unnest(['passport ' || nullif(replace(passport_num, ' ', ''), ''),
                              'phone ' || nullif(replace(phone, ' ', ''), '')]) AS identifier
    FROM client_hist
)
SELECT DISTINCT a.client_id, b.client_id AS other FROM held a JOIN held b USING (identifier)
WHERE a.client_id <> b.client_id
"""

IDENTITY_RINGS = f"""
WITH RECURSIVE links AS MATERIALIZED ({_CLIENT_LINKS}), reach(client_id, origin) AS (
    SELECT client_id, client_id FROM client_hist WHERE client_id IS NOT NULL
    UNION SELECT other, origin FROM reach JOIN links USING (client_id)
)
SELECT client_id, ring_id, count(*) OVER ring AS ring_size,
       count(listed_since) OVER ring AS listed_members
FROM (SELECT client_id, min(origin) AS ring_id FROM reach GROUP BY ALL)
LEFT JOIN ({BLACKLISTED_CLIENTS}) USING (client_id)
WINDOW ring AS (PARTITION BY ring_id)
"""

DISTANCE_TO_LISTED = f"""
WITH RECURSIVE links AS MATERIALIZED ({_CLIENT_LINKS}), walks(client_id, hops, origin) AS (
    SELECT client_id, 0, client_id FROM ({BLACKLISTED_CLIENTS})
    UNION SELECT other, hops + 1, origin FROM walks JOIN links USING (client_id)
    WHERE hops < (SELECT count(DISTINCT client_id) FROM links)
)
SELECT client_id, hops, origin AS nearest_listed FROM walks
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY hops, origin) = 1
"""

SPREAD_RISK = """
WITH RECURSIVE pairs AS (
    SELECT DISTINCT card_num, terminal,
           coalesce(card_num IN (SELECT card_num FROM card_transactions WHERE is_fraud), false)
               ::DOUBLE AS base
    FROM card_transactions WHERE card_num IS NOT NULL AND terminal IS NOT NULL
), edges AS MATERIALIZED (
    SELECT 'card' AS node_type, card_num AS node_id, terminal AS other, base FROM pairs
    UNION ALL SELECT 'terminal', terminal, card_num, 0 FROM pairs
), risks(step, node_type, node_id, risk) AS (
    SELECT DISTINCT 0, node_type, node_id, base FROM edges
    UNION ALL
    SELECT step + 1, e.node_type, e.node_id, 0.15 * base + 0.85 * avg(risk)
    FROM edges e JOIN risks r ON r.node_id = e.other AND r.node_type <> e.node_type
    WHERE step < 10 GROUP BY step, e.node_type, e.node_id, base
)
SELECT node_type, node_id, risk FROM risks WHERE step = 10
"""
