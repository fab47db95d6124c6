"""DuckDB reference query for amount outliers, used in tests to validate the Spark job."""

AMOUNT_OUTLIERS = """
WITH payments AS (
    SELECT DISTINCT * FROM card_transactions WHERE card_num IS NOT NULL AND amnt > 0
), baselines AS (
    SELECT card_num, list(amnt ORDER BY amnt) AS amounts, (count(*) + 1) // 2 AS middle
    FROM payments WHERE trans_date < TIMESTAMP '2024-02-22' AND oper_result = 'SUCCESS'
    GROUP BY card_num HAVING count(*) >= 5
), usual AS (
    SELECT card_num, amounts[middle] AS usual_amount,
           list_sort([abs(a - amounts[middle]) FOR a IN amounts])[middle]::DECIMAL(15, 2)
               AS usual_spread
    FROM baselines
)
SELECT trans_id, card_num, amnt, usual_amount, usual_spread
FROM payments JOIN usual USING (card_num)
WHERE trans_date >= TIMESTAMP '2024-02-22' AND amnt > usual_amount + 10 * usual_spread
"""
