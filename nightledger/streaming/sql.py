"""DuckDB reference queries that tests use to verify the final results of the streaming jobs.

Streaming jobs not covered here produce the same rows as a batch job and reuse its query.
"""

from nightledger.rules.sql import (
    CLIENT_BLACKLIST_MATCHES,
    DISTINCT_TRANSACTIONS,
    CHAINS_WITHIN_WINDOW,
)

STREAMED_BLACKLISTED_CLIENTS = f"""
SELECT client_id, min(entry_dt) AS listed_since, min(file_dt) AS first_file_dt,
       max(file_dt) AS last_file_dt
FROM ({CLIENT_BLACKLIST_MATCHES}) GROUP BY client_id
"""

CURRENT_ENUMERATION_ALERTS = f"""
SELECT trans_id, client_id, trans_date AS event_dt, chain_start FROM ({CHAINS_WITHIN_WINDOW})
"""

REJECT_BURSTS = f"""
SELECT terminal, time_bucket(INTERVAL 20 MINUTE, trans_date) AS window_start,
       count(*) AS transactions, count(*) FILTER (oper_result = 'REJECT') AS rejects,
       coalesce(sum(amnt) FILTER (oper_result = 'REJECT'), 0)::DECIMAL(25, 2) AS rejected_amount
FROM ({DISTINCT_TRANSACTIONS}) WHERE terminal IS NOT NULL GROUP BY ALL HAVING rejects >= 3
"""
