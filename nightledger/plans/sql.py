"""DuckDB reference queries that define the expected results of the load jobs in tests."""

from nightledger.dimensions import (
    ACCOUNTS,
    BANK_DIMENSIONS,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    TERMINALS,
    Dimension,
)
from nightledger.rules.sql import (
    BLACKLIST_ROWS,
    DISTINCT_TRANSACTIONS,
    FRAUD_REPORT,
    current_versions_sql,
)
from nightledger.schemas import column_types

_NIGHTS = ("2024-02-29", "2024-03-01", "2024-03-02")


def union_all_sql(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def cleaned_feed_sql(dimension: Dimension) -> str:
    """Build SQL for a trimmed feed with history column names, plus ``night`` and ``change_dt``."""
    types = column_types(dimension.history)
    select_list = ", ".join(
        (
            f"nullif(trim({dimension.feed_column(name)}, ' '), '') AS {name}"
            if types[name] == "string"
            else name
        )
        for name in dimension.columns
    )
    change_dt_expr = (
        "file_dt::TIMESTAMP"
        if dimension is TERMINALS
        else "coalesce(update_dt, create_dt)"
    )
    return f"""
    SELECT row_id, {dimension.feed_date} AS night, {select_list}, {change_dt_expr} AS change_dt
    FROM {dimension.feed}"""


def _pending_nights_sql(dimension: Dimension) -> str:
    return f"""
    SELECT night, lag(night, 1, DATE '2024-02-28') OVER (ORDER BY night) AS watermark
    FROM (SELECT DISTINCT {dimension.feed_date} AS night FROM {dimension.feed})
    WHERE night > DATE '2024-02-28'"""


def loaded_history_sql(dimension: Dimension) -> str:
    """Build SQL for a history table after all pending loads, from each key's state sequence."""
    key = dimension.key
    attributes = ", ".join(dimension.attributes)
    deleted_from = "night" if dimension is TERMINALS else "watermark + 1"
    return f"""
    WITH feed AS (SELECT * FROM ({cleaned_feed_sql(dimension)}) WHERE {key} IS NOT NULL),
    nights AS ({_pending_nights_sql(dimension)}),
    states AS (
        SELECT {key}, NULL::DATE AS night, deleted_flg = 'F' AS live,
               struct_pack({attributes}) AS state, effective_from
        FROM ({current_versions_sql(dimension.history, key)})
        UNION ALL (
            SELECT {key}, night, true, struct_pack({attributes}), change_dt
            FROM feed JOIN nights USING (night) WHERE change_dt > watermark
            QUALIFY row_number() OVER (
                PARTITION BY {key}, night ORDER BY change_dt DESC, row_id DESC) = 1
        )
        UNION ALL
        SELECT {key}, night, false, NULL, ({deleted_from})::TIMESTAMP
        FROM (SELECT {key} FROM feed UNION SELECT {key} FROM {dimension.history}) k
        JOIN nights n ON k.{key} IS NOT NULL
        WHERE NOT EXISTS (SELECT 1 FROM feed f WHERE f.{key} = k.{key} AND f.night = n.night)
    ),
    added AS (
        SELECT {key}, night, live, effective_from, last_value(state IGNORE NULLS) OVER w AS shown
        FROM states WINDOW w AS (PARTITION BY {key} ORDER BY night NULLS FIRST)
        QUALIFY night IS NOT NULL AND (
            live <> lag(live, 1, false) OVER w
            OR (live AND state IS DISTINCT FROM lag(state) OVER w))
    )
    SELECT h.* REPLACE (coalesce(f.successor - INTERVAL 1 DAY, h.effective_to) AS effective_to)
    FROM {dimension.history} h
    LEFT JOIN (SELECT {key}, arg_min(effective_from, night) AS successor
               FROM added GROUP BY {key}) f
      ON f.{key} = h.{key} AND h.effective_to = TIMESTAMP '2999-12-31'
    UNION ALL
    SELECT (SELECT coalesce(max(row_id), 0) FROM {dimension.history})
               + row_number() OVER (ORDER BY night),
           {key}, shown.*, effective_from,
           coalesce(lead(effective_from) OVER (PARTITION BY {key} ORDER BY night) - INTERVAL 1 DAY,
                    TIMESTAMP '2999-12-31'),
           CASE WHEN live THEN 'F' ELSE '{dimension.tombstone_flag}' END
    FROM added"""


LOADED_CLIENT_HISTORY = (
    f"SELECT * EXCLUDE (row_id) FROM ({loaded_history_sql(CLIENTS)})"
)
LOADED_ACCOUNT_HISTORY = (
    f"SELECT * EXCLUDE (row_id) FROM ({loaded_history_sql(ACCOUNTS)})"
)
LOADED_CARD_HISTORY = f"SELECT * EXCLUDE (row_id) FROM ({loaded_history_sql(CARDS)})"
LOADED_TERMINAL_HISTORY = (
    f"SELECT * EXCLUDE (row_id) FROM ({loaded_history_sql(TERMINALS)})"
)

FIRST_VERSIONS = union_all_sql(f"""
    SELECT '{d.dataset}' AS dataset, {d.key} AS entity_key, max(change_dt) AS effective_from,
           TIMESTAMP '2999-12-31' AS effective_to, 'F' AS deleted_flg
    FROM ({cleaned_feed_sql(d)})
    WHERE night = (SELECT min({d.feed_date}) FROM {d.feed})
      AND {d.key} IS NOT NULL AND change_dt > TIMESTAMP '1899-01-01'
    GROUP BY {d.key}""" for d in DIMENSIONS)

STAGED_ROWS = union_all_sql(f"""
    SELECT '{d.dataset}' AS dataset, row_id, night AS extract_dt, watermark AS watermark_dt,
           {d.key} AS entity_key, change_dt
    FROM ({cleaned_feed_sql(d)}) JOIN ({_pending_nights_sql(d)}) USING (night)
    WHERE change_dt > watermark""" for d in BANK_DIMENSIONS)

REBUILT_ACCOUNT_HISTORY = f"""
WITH states AS (
    SELECT * FROM ({cleaned_feed_sql(ACCOUNTS)}) WHERE account_num IS NOT NULL AND change_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_num, change_dt ORDER BY night DESC, row_id DESC) = 1
), changes AS (
    SELECT * FROM states QUALIFY (valid_to, client) IS DISTINCT FROM
        lag((valid_to, client)) OVER (PARTITION BY account_num ORDER BY change_dt)
)
SELECT account_num, change_dt AS effective_from,
       coalesce(lead(change_dt) OVER (PARTITION BY account_num ORDER BY change_dt) - INTERVAL 1 DAY,
                TIMESTAMP '2999-12-31') AS effective_to,
       valid_to, client
FROM changes
"""

_CLIENT_STATE = f"({', '.join(CLIENTS.attributes)}, deleted_flg)"

REPAIRED_CLIENT_HISTORY = f"""
WITH states AS (
    SELECT * FROM client_hist WHERE client_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY client_id, effective_from)
), changes AS (
    SELECT * FROM states QUALIFY {_CLIENT_STATE} IS DISTINCT FROM
        lag({_CLIENT_STATE}) OVER (PARTITION BY client_id ORDER BY effective_from)
)
SELECT * EXCLUDE (row_id) REPLACE (
    coalesce(lead(effective_from) OVER (PARTITION BY client_id ORDER BY effective_from)
             - INTERVAL 1 DAY, TIMESTAMP '2999-12-31') AS effective_to)
FROM changes
"""

BLACKLIST_ENTRIES = f"""
SELECT passport AS passport_num, entry_dt, min(file_dt) AS first_file_dt
FROM ({BLACKLIST_ROWS}) GROUP BY ALL
"""

_FILE_DATE = r"""
try_strptime(regexp_extract(file_name, '^transactions_([0-9]{8})\.txt$', 1), '%d%m%Y')::DATE"""

_PARSED_LINES = f"""
WITH fields AS (
    SELECT *, {_FILE_DATE} AS file_dt,
           [nullif(trim(part, ' '), '') FOR part IN string_split(line_text, ';')] AS f
    FROM transaction_lines WHERE {_FILE_DATE} IS NOT NULL
)
SELECT *, CASE
    WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'blank'
    WHEN len(f) <> 7 THEN 'field_count'
    WHEN f[1] IS NULL THEN 'no_id'
    WHEN NOT coalesce(strftime(try_cast(f[2] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[2]
                      AND length(f[2]) = 19 AND f[2] >= '0001', false) THEN 'bad_time'
    WHEN NOT regexp_full_match(f[3], '-?[0-9]{{1,13}}(,[0-9][0-9]?)?') THEN 'bad_amount'
    END AS reason
FROM fields
"""

REJECTED_LINES = f"""
SELECT row_id, folder, file_name, line_no, line_text, reason FROM ({_PARSED_LINES})
WHERE line_no <> 1 AND reason IS NOT NULL
"""


def loaded_lines_sql(order_by: str) -> str:
    """Build SQL for the first valid line, by ``order_by``, of each ID not yet in the fact table."""
    return f"""
    SELECT row_id, f[1] AS trans_id, try_cast(f[2] AS TIMESTAMP) AS trans_date,
           try_cast(replace(f[3], ',', '.') AS DECIMAL(15, 2)) AS amnt,
           f[4] AS card_num, f[5] AS oper_type, f[6] AS oper_result, f[7] AS terminal, file_dt
    FROM ({_PARSED_LINES})
    WHERE line_no <> 1 AND reason IS NULL AND f[1] NOT IN (SELECT trans_id FROM card_transactions)
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY {order_by}) = 1"""


_LOADED_LINES = loaded_lines_sql("file_dt, row_id")

APPENDED_TRANSACTIONS = f"SELECT * EXCLUDE (row_id) FROM ({_LOADED_LINES})"

FILE_TOTALS = f"""
SELECT p.folder, p.file_name, p.file_dt,
       count(*) FILTER (line_no <> 1) AS data_lines,
       count(*) FILTER (line_no <> 1 AND reason IS NOT NULL) AS invalid_lines,
       count(*) FILTER (line_no <> 1 AND reason IS NULL AND trans_id IS NULL) AS duplicate_lines,
       count(trans_id) AS loaded_lines,
       count(*) FILTER (trans_date::DATE < p.file_dt) AS late_lines,
       coalesce(sum(amnt), 0)::DECIMAL(25, 2) AS loaded_amount
FROM ({_PARSED_LINES}) p LEFT JOIN ({_LOADED_LINES}) USING (row_id) GROUP BY ALL
"""

COMPACTED_DAYS = """
SELECT trans_date::DATE AS trans_day, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       coalesce(sum(amnt), 0)::DECIMAL(25, 2) AS amount
FROM (SELECT *, count(*) AS copies FROM card_transactions GROUP BY ALL) GROUP BY ALL
"""


def _as_of_night_sql(night: str, query: str) -> str:
    """Wrap a query to run against the tables as loaded through ``night``, inclusive."""
    feed_ctes = [
        f"{d.feed} AS (FROM main.{d.feed} WHERE {d.feed_date} <= '{night}')"
        for d in DIMENSIONS
    ]
    return f"""
    WITH {", ".join(feed_ctes)},
    blacklist_sheets AS (FROM main.blacklist_sheets WHERE file_dt <= '{night}'),
    transaction_lines AS (
        FROM main.transaction_lines WHERE {_FILE_DATE} BETWEEN '{_NIGHTS[0]}' AND '{night}'),
    {", ".join(f"loaded_{d.dataset} AS MATERIALIZED ({loaded_history_sql(d)})" for d in DIMENSIONS)},
    loaded_transactions AS MATERIALIZED (
        FROM card_transactions UNION ALL BY NAME ({APPENDED_TRANSACTIONS}))
    FROM (
        WITH {", ".join(f"{d.history} AS (FROM loaded_{d.dataset})" for d in DIMENSIONS)},
        card_transactions AS (FROM loaded_transactions)
        FROM ({query})
    )"""


def night_report(night: str) -> str:
    """Build SQL for the report published by the given nightly run."""
    return _as_of_night_sql(night, f"FROM ({FRAUD_REPORT}) WHERE report_dt = '{night}'")


BACKFILLED_REPORT = union_all_sql(map(night_report, _NIGHTS))

REPORT_CHANGES = f"""
WITH published AS MATERIALIZED (
    (WITH blacklist_sheets AS (FROM main.blacklist_sheets WHERE file_dt < '{_NIGHTS[0]}')
     FROM ({FRAUD_REPORT}) WHERE report_dt < '{_NIGHTS[0]}')
    UNION ALL {BACKFILLED_REPORT}
), restated AS MATERIALIZED (
    {_as_of_night_sql(_NIGHTS[-1], f"FROM ({FRAUD_REPORT}) WHERE report_dt <= '{_NIGHTS[-1]}'")}
), changes AS (
    SELECT 'added' AS change_kind, * FROM restated ANTI JOIN published USING (trans_id, event_type)
    UNION ALL SELECT 'withdrawn', * FROM published ANTI JOIN restated USING (trans_id, event_type)
    UNION ALL SELECT 'corrected', * FROM (FROM restated EXCEPT FROM published)
              SEMI JOIN published USING (trans_id, event_type)
)
SELECT trans_id, event_type, change_kind, event_dt, passport, fio, phone, report_dt FROM changes
"""


def _dataset_summary_sql(dataset: str, query: str, feed: str, feed_date: str) -> str:
    return f"""
    SELECT '{dataset}' AS dataset, (SELECT count(*) FROM ({query})) AS row_count,
           greatest((SELECT max({feed_date}) FROM {feed}), DATE '2024-02-28') AS last_update"""


_LOADED_DATASETS = union_all_sql(
    [
        *(
            _dataset_summary_sql(d.dataset, f"FROM {d.history}", d.feed, d.feed_date)
            for d in DIMENSIONS
        ),
        _dataset_summary_sql(
            "blacklist", BLACKLIST_ENTRIES, "blacklist_sheets", "file_dt"
        ),
        _dataset_summary_sql(
            "transactions", DISTINCT_TRANSACTIONS, "transaction_lines", _FILE_DATE
        ),
    ]
)

DATASETS_AFTER_BACKFILL = union_all_sql(
    [
        _as_of_night_sql(_NIGHTS[-1], _LOADED_DATASETS),
        f"SELECT 'report', count(*), DATE '{_NIGHTS[-1]}' FROM ({BACKFILLED_REPORT})",
    ]
)
