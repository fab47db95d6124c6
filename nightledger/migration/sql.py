"""Reference DuckDB SQL for the legacy report, used in tests. Materializes every duplicate row."""

from nightledger.plans.sql import BLACKLIST_ENTRIES
from nightledger.rules.sql import FRAUD_REPORT


def _matches(alias: str) -> str:
    return f"{alias}.effective_from <= t.trans_date AND t.trans_date <= {alias}.effective_to"


_EXPANDED_ROWS = f"""
SELECT t.*, p.client_id, p.passport_valid_to FROM card_transactions t
LEFT JOIN card_hist c ON c.card_num = t.card_num AND {_matches("c")}
LEFT JOIN account_hist a ON a.account_num = c.account_num AND {_matches("a")}
LEFT JOIN client_hist p ON p.client_id = a.client AND {_matches("p")}
"""

LEGACY_PASSPORT_ALERTS = f"""
WITH successes AS (FROM ({_EXPANDED_ROWS}) WHERE oper_result = 'SUCCESS'), listings AS (
    SELECT client_id, entry_dt FROM client_hist h JOIN ({BLACKLIST_ENTRIES}) b
      ON b.passport_num = h.passport_num[:4] || regexp_replace(h.passport_num, '^[^ ]* ', '')
)
SELECT trans_id, 'Expired passports transactions' AS event_type, trans_date AS event_dt,
       count(*) AS copies
FROM successes WHERE trans_date > passport_valid_to GROUP BY ALL
UNION ALL
SELECT trans_id, 'Black list client', trans_date, count(*)
FROM successes JOIN listings USING (client_id) WHERE entry_dt <= trans_date GROUP BY ALL
"""

LEGACY_CITY_ALERTS = f"""
WITH placed AS (
    SELECT t.*, terminal_city AS city FROM card_transactions t
    JOIN terminal_hist m ON terminal_id = terminal AND {_matches("m")}
)
SELECT a.trans_id, a.trans_date AS event_dt, count(*) AS pairs
FROM placed a JOIN placed b ON a.card_num = b.card_num AND a.city <> b.city
 AND b.trans_date BETWEEN a.trans_date AND a.trans_date + INTERVAL 1 HOUR
WHERE greatest(a.file_dt, b.file_dt) <= a.trans_date::DATE GROUP BY ALL
"""

LEGACY_ENUMERATION_ALERTS = f"""
WITH last_five AS (
    SELECT trans_id, trans_date, list(oper_result) OVER w AS results, list(amnt) OVER w AS amounts,
           min(trans_date) OVER w AS since
    FROM ({_EXPANDED_ROWS})
    WINDOW w AS (PARTITION BY client_id ORDER BY trans_date, trans_id ROWS 4 PRECEDING)
)
SELECT DISTINCT trans_id, trans_date AS event_dt FROM last_five
WHERE results[2:] IS NOT DISTINCT FROM ['REJECT', 'REJECT', 'REJECT', 'SUCCESS']
  AND amounts[2] > amounts[3] AND amounts[3] > amounts[4] AND amounts[4] > amounts[5]
  AND trans_date <= since + INTERVAL 20 MINUTE
"""

REPORT_PARITY = f"""
WITH legacy AS (
    SELECT trans_id, event_type, event_dt FROM ({LEGACY_PASSPORT_ALERTS})
    UNION ALL SELECT trans_id, 'Diff cities within 1 hour', event_dt FROM ({LEGACY_CITY_ALERTS})
    UNION ALL SELECT trans_id, 'Amount Enumeration', event_dt FROM ({LEGACY_ENUMERATION_ALERTS})
)
SELECT trans_id, event_type, event_dt, CASE
           WHEN legacy.trans_id IS NULL THEN 'new'
           WHEN rebuilt.trans_id IS NULL THEN 'legacy'
           ELSE 'both'
       END AS found_by
FROM ({FRAUD_REPORT}) rebuilt FULL JOIN legacy USING (trans_id, event_type, event_dt)
"""
