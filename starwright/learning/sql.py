"""DuckDB queries over the extracts that provide the ground truth for model evaluation."""

from starwright.wholesale.sql import VIEW_CTES

HELD_OUT_DEMAND_SQL = f"""{VIEW_CTES},
known AS (
    SELECT product_number,
           coalesce(sum(quantity) FILTER (order_day >= '2023-07-01'), 0) / 12 AS average
    FROM dated_lines WHERE order_day < '2024-07-01' AND product_number IS NOT NULL GROUP BY ALL),
sold AS (
    SELECT product_number, date_trunc('month', order_day)::DATE AS month_start, sum(quantity) AS n
    FROM dated_lines GROUP BY ALL)
SELECT product_number, month_start, coalesce(n, 0)::BIGINT AS demand, average
FROM (SELECT *, make_date(2024, unnest(range(7, 13)), 1) AS month_start FROM known)
LEFT JOIN sold USING (product_number, month_start)"""

HELD_OUT_RETURNS_SQL = f"""{VIEW_CTES}
SELECT order_detail_code,
       EXISTS (FROM valid_returns r WHERE r.order_detail_code = l.order_detail_code) AS was_returned
FROM dated_lines l WHERE order_day >= '2024-07-01'"""

RETAILER_RFM_SQL = f"""{VIEW_CTES}
SELECT retailer_code, count(DISTINCT order_number) AS order_count, sum(revenue) AS revenue,
       (max(max(order_day)) OVER () - max(order_day))::INTEGER AS recency_days
FROM dated_lines WHERE retailer_code IS NOT NULL GROUP BY retailer_code"""
