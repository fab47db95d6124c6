"""Reference DuckDB SQL for the fraud rules. Tests compare the Spark jobs against these queries."""


def as_of_join_sql(
    history_table: str,
    alias: str,
    key: str,
    foreign_key: str,
    as_of: str = "t.trans_date",
) -> str:
    """Build a left join to the single version of a key that is effective at ``as_of``."""
    return f"""
    LEFT JOIN LATERAL (
        SELECT * FROM {history_table} v
        WHERE v.{key} = {foreign_key} AND v.effective_from <= {as_of}
          AND {as_of} < v.effective_to + INTERVAL 1 DAY
        ORDER BY v.effective_from DESC, v.row_id DESC LIMIT 1
    ) {alias} ON true"""


def current_versions_sql(history_table: str, key: str) -> str:
    """Build a query for the latest open version of each key."""
    return f"""
    SELECT * FROM {history_table} WHERE {key} IS NOT NULL AND effective_to = TIMESTAMP '2999-12-31'
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY effective_from DESC, row_id DESC) = 1"""


DISTINCT_TRANSACTIONS = "SELECT DISTINCT * FROM card_transactions"

TRANSACTIONS_WITH_OWNER = f"""
SELECT t.*, c.account_num, a.valid_to, p.client_id, p.passport_num AS passport,
       p.passport_valid_to, p.phone,
       nullif(concat_ws(' ', nullif(p.first_name, ''), nullif(p.patronymic, ''),
                        nullif(p.last_name, '')), '') AS fio
FROM ({DISTINCT_TRANSACTIONS}) t
{as_of_join_sql("card_hist", "c", "card_num", "t.card_num")}
{as_of_join_sql("account_hist", "a", "account_num", "c.account_num")}
{as_of_join_sql("client_hist", "p", "client_id", "a.client")}
"""

TRANSACTIONS_WITH_TERMINAL = f"""
SELECT t.*, m.terminal_type, m.terminal_city AS city, m.terminal_address
FROM ({DISTINCT_TRANSACTIONS}) t
{as_of_join_sql("terminal_hist", "m", "terminal_id", "t.terminal")}
"""

ENRICHED_TRANSACTIONS = f"""
SELECT trans_id, trans_date, card_num, account_num, valid_to, client_id, passport,
       passport_valid_to, fio, phone
FROM ({TRANSACTIONS_WITH_OWNER})
"""

LOCATED_TRANSACTIONS = f"""
SELECT trans_id, trans_date, terminal, terminal_type, city AS terminal_city, terminal_address
FROM ({TRANSACTIONS_WITH_TERMINAL})
"""

BLACKLIST_ROWS = """
SELECT file_dt, entry_dt, replace(passport_num, ' ', '') AS passport FROM blacklist_sheets
WHERE entry_dt IS NOT NULL AND replace(passport_num, ' ', '') <> ''
"""

CLIENT_BLACKLIST_MATCHES = f"""
SELECT DISTINCT h.client_id, b.* FROM client_hist h
JOIN ({BLACKLIST_ROWS}) b ON b.passport = replace(h.passport_num, ' ', '')
WHERE h.client_id IS NOT NULL
"""

BLACKLISTED_CLIENTS = f"""
SELECT client_id, min(entry_dt) AS listed_since, count(DISTINCT passport) AS listed_passports,
       coalesce(bool_or(deleted_flg = 'F' AND replace(passport_num, ' ', '') = passport), false)
           AS holds_listed
FROM ({CLIENT_BLACKLIST_MATCHES})
LEFT JOIN ({current_versions_sql("client_hist", "client_id")}) USING (client_id)
GROUP BY client_id
"""

_ALERT_COLUMNS = "trans_date AS event_dt, passport, fio, phone"

BLACKLIST_ALERTS = f"""
SELECT trans_id, 'Black list client' AS event_type, {_ALERT_COLUMNS}, listed_since
FROM ({TRANSACTIONS_WITH_OWNER}) JOIN ({BLACKLISTED_CLIENTS}) USING (client_id)
WHERE oper_result = 'SUCCESS' AND trans_date >= listed_since
"""

EXPIRED_PASSPORT_ALERTS = f"""
SELECT trans_id, 'Expired passports transactions' AS event_type, {_ALERT_COLUMNS},
       (trans_date::DATE - passport_valid_to)::INTEGER AS days_over
FROM ({TRANSACTIONS_WITH_OWNER}) WHERE oper_result = 'SUCCESS' AND trans_date > passport_valid_to
"""

INEFFECTIVE_AGREEMENT_ALERTS = f"""
SELECT trans_id, 'Ineffective agreement' AS event_type, {_ALERT_COLUMNS},
       (trans_date::DATE - valid_to)::INTEGER AS days_over
FROM ({TRANSACTIONS_WITH_OWNER}) WHERE trans_date::DATE > valid_to
"""


def city_pairs_sql(minutes: int = 60) -> str:
    """Build a query pairing a card's transactions in different cities within ``minutes``.

    Each pair is returned as the structs ``earlier`` and ``later``.
    """
    return f"""
    WITH uses AS ({TRANSACTIONS_WITH_TERMINAL})
    SELECT earlier, later FROM uses earlier JOIN uses later
      ON earlier.card_num = later.card_num AND earlier.city <> later.city
     AND later.trans_date BETWEEN earlier.trans_date
                              AND earlier.trans_date + INTERVAL {minutes} MINUTE"""


CITY_PAIR_EARLIER_TRANSACTIONS = f"""
SELECT DISTINCT earlier.trans_id, earlier.trans_date AS event_dt, earlier.card_num, earlier.city
FROM ({city_pairs_sql()})
"""

CITY_PAIR_LATER_TRANSACTIONS = f"""
SELECT DISTINCT later.trans_id, later.trans_date AS event_dt, later.card_num, later.city
FROM ({city_pairs_sql()})
"""

CITY_ALERTS = f"""
SELECT trans_id, 'Diff cities within 1 hour' AS event_type, {_ALERT_COLUMNS}, city
FROM ({CITY_PAIR_EARLIER_TRANSACTIONS}) JOIN ({TRANSACTIONS_WITH_OWNER}) USING (trans_id)
"""

_NUMBERED_ATTEMPTS = f"""
SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY trans_date, trans_id) AS n
FROM ({TRANSACTIONS_WITH_OWNER}) WHERE client_id IS NOT NULL
"""

DECREASING_CHAINS = f"""
WITH attempts AS ({_NUMBERED_ATTEMPTS})
SELECT d.*, a.trans_date AS chain_start, d.trans_date - a.trans_date AS took,
       greatest(a.file_dt, b.file_dt, c.file_dt, d.file_dt) AS chain_file_dt
FROM attempts a
JOIN attempts b ON b.client_id = a.client_id AND b.n = a.n + 1 AND b.amnt < a.amnt
JOIN attempts c ON c.client_id = a.client_id AND c.n = a.n + 2 AND c.amnt < b.amnt
JOIN attempts d ON d.client_id = a.client_id AND d.n = a.n + 3 AND d.amnt < c.amnt
WHERE a.oper_result = 'REJECT' AND b.oper_result = 'REJECT' AND c.oper_result = 'REJECT'
  AND d.oper_result = 'SUCCESS'
"""

CHAINS_WITHIN_WINDOW = (
    f"SELECT * FROM ({DECREASING_CHAINS}) WHERE took <= INTERVAL 20 MINUTE"
)

ENUMERATION_ALERTS = f"""
SELECT trans_id, 'Amount Enumeration' AS event_type, {_ALERT_COLUMNS}, chain_start FROM ({CHAINS_WITHIN_WINDOW})
"""

FULL_CHAINS = f"""
WITH attempts AS (
    SELECT *, lead(amnt) OVER (PARTITION BY client_id ORDER BY n) AS next_amnt
    FROM ({_NUMBERED_ATTEMPTS})
), members AS (
    SELECT s.trans_id, s.client_id, s.amnt AS final_amount, m
    FROM ({CHAINS_WITHIN_WINDOW}) s JOIN attempts m
      ON m.client_id = s.client_id AND m.n <= s.n
     AND m.trans_date >= s.trans_date - INTERVAL 20 MINUTE
    QUALIFY bool_and(m.n = s.n
                     OR coalesce(m.oper_result = 'REJECT' AND m.amnt > m.next_amnt, false))
        OVER (PARTITION BY s.trans_id ORDER BY m.n DESC)
)
SELECT trans_id, client_id, count(*) AS attempts, arg_min(m.trans_id, m.n) AS first_trans_id,
       arg_min(m.amnt, m.n) AS first_amount, final_amount, count(DISTINCT m.card_num) AS cards
FROM members GROUP BY ALL
"""

DOCUMENT_ALERTS = f"""
SELECT * EXCLUDE (listed_since) FROM ({BLACKLIST_ALERTS})
UNION ALL SELECT * EXCLUDE (days_over) FROM ({EXPIRED_PASSPORT_ALERTS})
UNION ALL SELECT * EXCLUDE (days_over) FROM ({INEFFECTIVE_AGREEMENT_ALERTS})
"""

FRAUD_REPORT = f"""
SELECT *, event_dt::DATE AS report_dt FROM (
    {DOCUMENT_ALERTS}
    UNION ALL SELECT * EXCLUDE (city) FROM ({CITY_ALERTS})
    UNION ALL SELECT * EXCLUDE (chain_start) FROM ({ENUMERATION_ALERTS})
)
"""
