"""Reference DuckDB SQL for the data quality checks, used by tests to verify the Spark jobs."""

from nightledger.dimensions import (
    BANK_DIMENSIONS,
    CLIENTS,
    DIMENSIONS,
    TERMINALS,
    Dimension,
)
from nightledger.plans.sql import cleaned_feed_sql, loaded_history_sql, union_all_sql
from nightledger.quality.feeds import BYTE_LIMITS
from nightledger.rules.sql import (
    BLACKLIST_ROWS,
    DISTINCT_TRANSACTIONS,
    current_versions_sql,
    as_of_join_sql,
)

OVERSIZED_VALUES = union_all_sql(
    f"""
    SELECT '{table}' AS table_name, row_id, '{column}' AS column_name,
           strlen(trim({column}, ' '))::INTEGER AS byte_length, {limit} AS byte_limit
    FROM {table} WHERE byte_length > byte_limit"""
    for table, limits in BYTE_LIMITS.items()
    for column, limit in limits.items()
)

TERMINAL_LIST_CHANGES = f"""
WITH listed AS (
    FROM ({cleaned_feed_sql(TERMINALS)}) WHERE terminal_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY night, terminal_id)
), files AS (
    SELECT file_dt, lag(file_dt) OVER (ORDER BY file_dt) AS previous
    FROM (SELECT DISTINCT file_dt FROM terminal_sheets) QUALIFY previous IS NOT NULL
), candidates AS (
    SELECT DISTINCT files.*, terminal_id FROM files JOIN listed ON night IN (file_dt, previous)
)
SELECT file_dt, c.terminal_id, CASE
           WHEN o.terminal_id IS NULL THEN 'added'
           WHEN n.terminal_id IS NULL THEN 'removed'
           WHEN o.terminal_city IS DISTINCT FROM n.terminal_city THEN 'moved'
           WHEN o.terminal_type IS DISTINCT FROM n.terminal_type
             OR o.terminal_address IS DISTINCT FROM n.terminal_address THEN 'altered'
       END AS change_kind,
       o.terminal_city AS old_city, n.terminal_city AS new_city
FROM candidates c
LEFT JOIN listed o ON o.terminal_id = c.terminal_id AND o.night = previous
LEFT JOIN listed n ON n.terminal_id = c.terminal_id AND n.night = file_dt
WHERE change_kind IS NOT NULL
"""

BLACKLIST_CONTINUITY = f"""
WITH usable AS MATERIALIZED ({BLACKLIST_ROWS}), files AS (
    SELECT file_dt, count(*) AS all_rows,
           lag(file_dt) OVER (PARTITION BY date_trunc('month', file_dt) ORDER BY file_dt)
               AS previous
    FROM blacklist_sheets GROUP BY file_dt
)
SELECT file_dt,
       (SELECT count(DISTINCT (passport, entry_dt)) FROM usable WHERE file_dt = f.file_dt)
           AS entries,
       all_rows - (SELECT count(*) FROM usable WHERE file_dt = f.file_dt) AS unusable_rows,
       (SELECT count(*) FROM (
            SELECT passport, entry_dt FROM usable WHERE file_dt = f.file_dt
            EXCEPT SELECT passport, entry_dt FROM usable WHERE file_dt = f.previous)) AS added,
       (SELECT count(*) FROM (
            SELECT passport, entry_dt FROM usable WHERE file_dt = f.previous
            EXCEPT SELECT passport, entry_dt FROM usable WHERE file_dt = f.file_dt)) AS dropped,
       (SELECT count(*) FROM (
            SELECT passport, entry_dt FROM usable WHERE file_dt = f.file_dt AND entry_dt < file_dt
            EXCEPT SELECT passport, entry_dt FROM usable WHERE file_dt < f.file_dt)) AS back_dated
FROM files f
"""


def _latest_snapshot_sql(dimension: Dimension) -> str:
    return f"""
    FROM ({cleaned_feed_sql(dimension)})
    WHERE night = (SELECT max({dimension.feed_date}) FROM {dimension.feed})
      AND {dimension.key} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {dimension.key} ORDER BY change_dt DESC NULLS LAST, row_id DESC) = 1"""


def _differing_columns_sql(dimension: Dimension) -> str:
    case_exprs = (
        f"CASE WHEN s.{attr} IS DISTINCT FROM h.{attr} THEN '{attr}' END"
        for attr in dimension.attributes
    )
    return f"concat_ws(',', {', '.join(case_exprs)})"


CLIENT_CHANGES = f"""
SELECT client_id, CASE
           WHEN s.row_id IS NULL THEN 'gone'
           WHEN h.row_id IS NULL THEN 'new'
           WHEN deleted_flg <> 'F' THEN 'returned'
           WHEN {_differing_columns_sql(CLIENTS)} <> '' THEN 'changed'
           ELSE 'same'
       END AS status,
       CASE WHEN s.row_id IS NULL OR h.row_id IS NULL THEN ''
            ELSE {_differing_columns_sql(CLIENTS)} END AS changed_columns
FROM ({_latest_snapshot_sql(CLIENTS)}) s
FULL JOIN ({current_versions_sql("client_hist", "client_id")}) h USING (client_id)
WHERE s.row_id IS NOT NULL OR deleted_flg = 'F'
"""

DELETED_KEYS = union_all_sql(f"""
    SELECT '{d.dataset}' AS dataset, {d.key} AS entity_key,
           (SELECT max(night) FROM ({cleaned_feed_sql(d)}) f WHERE f.{d.key} = h.{d.key})
               AS last_seen_dt
    FROM ({current_versions_sql(d.history, d.key)}) h ANTI JOIN ({_latest_snapshot_sql(d)}) USING ({d.key})
    WHERE deleted_flg = 'F' AND EXISTS (FROM {d.feed})""" for d in DIMENSIONS)

MISSED_CHANGES = union_all_sql(f"""
    WITH loaded AS ({loaded_history_sql(d)})
    SELECT '{d.dataset}' AS dataset, {d.key} AS entity_key, CASE
               WHEN h.row_id IS NULL THEN 'missing'
               WHEN deleted_flg <> 'F' THEN 'still_deleted'
               WHEN {_differing_columns_sql(d)} <> '' THEN 'stale'
           END AS problem, change_dt
    FROM ({_latest_snapshot_sql(d)}) s LEFT JOIN ({current_versions_sql("loaded", d.key)}) h USING ({d.key})
    WHERE problem IS NOT NULL""" for d in BANK_DIMENSIONS)

HISTORY_PROBLEMS = union_all_sql(f"""
    WITH versions AS (
        SELECT *, effective_to + INTERVAL 1 DAY AS ends, lead(effective_from) OVER w AS next_start,
               ({", ".join(d.attributes)}, deleted_flg) IS NOT DISTINCT FROM
                   lag(({", ".join(d.attributes)}, deleted_flg)) OVER w AS repeats
        FROM {d.history} WINDOW w AS (PARTITION BY {d.key} ORDER BY effective_from, row_id)
    )
    FROM (
        SELECT '{d.dataset}' AS dataset, row_id,
               unnest(CASE WHEN {d.key} IS NULL THEN ['no_key'] ELSE [
                   CASE WHEN effective_to IS NULL THEN 'no_end' END,
                   CASE WHEN ends <= effective_from THEN 'empty_span' END,
                   CASE WHEN ends > next_start THEN 'overlap' END,
                   CASE WHEN ends < next_start THEN 'gap' END,
                   CASE WHEN next_start IS NULL AND effective_to <> '2999-12-31'
                        THEN 'not_open' END,
                   CASE WHEN repeats THEN 'no_change' END] END) AS problem,
               {d.key} AS entity_key
        FROM versions
    ) WHERE problem IS NOT NULL""" for d in DIMENSIONS)

INCLUSIVE_END_ERRORS = union_all_sql(
    f"""
    SELECT trans_date::DATE AS trans_day, '{dataset}' AS dataset, count(*) AS transactions,
           count(*) FILTER (wide = 0) AS unmatched,
           count(*) FILTER (wide > 0 AND narrow = 0) AS lost,
           count(*) FILTER (narrow > 1) AS doubled
    FROM (
        SELECT trans_id, trans_date,
               count(*) FILTER (trans_date < effective_to + INTERVAL 1 DAY) AS wide,
               count(*) FILTER (trans_date <= effective_to) AS narrow
        FROM ({DISTINCT_TRANSACTIONS}) t
        LEFT JOIN {history_table} h ON {join_condition} AND effective_from <= trans_date GROUP BY ALL
    ) GROUP BY ALL"""
    for dataset, history_table, join_condition in (
        ("cards", "card_hist", "h.card_num = t.card_num"),
        ("terminals", "terminal_hist", "h.terminal_id = t.terminal"),
    )
)

_DISTINCT_TRANSACTIONS_SUBQUERY = f"({DISTINCT_TRANSACTIONS})"

ORPHAN_KEYS = union_all_sql(
    f"""
    SELECT '{fk_name}' AS link, s.{column} AS missing_key, count(*) AS referrers,
           min(s.{time_col}) AS first_seen
    FROM {source} s ANTI JOIN {target}_hist h ON h.{key} = s.{column}
    WHERE s.{column} IS NOT NULL GROUP BY s.{column}"""
    for fk_name, source, column, time_col, target, key in (
        (
            "transaction_card",
            _DISTINCT_TRANSACTIONS_SUBQUERY,
            "card_num",
            "trans_date",
            "card",
            "card_num",
        ),
        (
            "transaction_terminal",
            _DISTINCT_TRANSACTIONS_SUBQUERY,
            "terminal",
            "trans_date",
            "terminal",
            "terminal_id",
        ),
        (
            "card_account",
            "card_hist",
            "account_num",
            "effective_from",
            "account",
            "account_num",
        ),
        (
            "account_client",
            "account_hist",
            "client",
            "effective_from",
            "client",
            "client_id",
        ),
    )
)

TRANSACTIONS_AFTER_DELETION = f"""
WITH found AS (
    SELECT t.trans_id, t.trans_date,
           unnest(['cards', 'accounts', 'clients', 'terminals']) AS dataset,
           unnest([c.card_num, a.account_num, p.client_id, m.terminal_id]) AS entity_key,
           unnest([c.effective_from, a.effective_from, p.effective_from, m.effective_from])
               AS since,
           unnest([c.deleted_flg, a.deleted_flg, p.deleted_flg, m.deleted_flg]) AS flag
    FROM {_DISTINCT_TRANSACTIONS_SUBQUERY} t
    {as_of_join_sql("card_hist", "c", "card_num", "t.card_num")}
    {as_of_join_sql("account_hist", "a", "account_num", "c.account_num")}
    {as_of_join_sql("client_hist", "p", "client_id", "a.client")}
    {as_of_join_sql("terminal_hist", "m", "terminal_id", "t.terminal")}
)
SELECT trans_id, dataset, trans_date, entity_key, since AS deleted_since
FROM found WHERE flag <> 'F'
"""

MISSED_DELIVERIES = r"""
WITH sent (dataset, sender, night) AS (
    SELECT dataset, folder, try_strptime(regexp_extract(
               file_name, '^' || dataset || '_([0-9]{8})\.' || extension || '$', 1), '%d%m%Y')::DATE
    FROM (SELECT 'transactions' AS dataset, 'txt' AS extension, folder, file_name
          FROM transaction_lines
          UNION SELECT unnest(['terminals', 'blacklist']), 'xlsx', folder, file_name
          FROM workbook_files)
    UNION SELECT 'clients', 'client_extracts', extract_dt FROM client_extracts
          GROUP BY ROLLUP (extract_dt)
    UNION SELECT 'accounts', 'account_extracts', extract_dt FROM account_extracts
          GROUP BY ROLLUP (extract_dt)
    UNION SELECT 'cards', 'card_extracts', extract_dt FROM card_extracts
          GROUP BY ROLLUP (extract_dt)
    UNION SELECT 'terminals', 'terminal_sheets', file_dt FROM terminal_sheets
          GROUP BY ROLLUP (file_dt)
    UNION SELECT 'blacklist', 'blacklist_sheets', file_dt FROM blacklist_sheets
          GROUP BY ROLLUP (file_dt)
), due AS (
    SELECT dataset, sender, list(night) AS delivered,
           unnest(generate_series(coalesce(min(night), DATE '2024-02-29'), DATE '2024-03-05',
                                  INTERVAL 1 DAY))::DATE AS night
    FROM sent GROUP BY dataset, sender
)
SELECT dataset, sender, night, list_max([d FOR d IN delivered IF d < night]) AS last_delivered,
       (night - coalesce(last_delivered, DATE '2024-02-28'))::INT AS nights_missed
FROM due WHERE NOT list_contains(delivered, night)
"""
