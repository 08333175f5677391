"""DuckDB SQL reference queries that define each report's expected output over the extracts."""

from starwright.wholesale.sql import VIEW_CTES

SALES_MART_SQL = f"""{VIEW_CTES}
SELECT order_detail_code, order_number, order_day, product_number, product_name,
       n.label AS product_line, sales_staff_code, s.retailer_code, s.country_code,
       quantity, revenue,
       (SELECT coalesce(sum(return_quantity), 0)::BIGINT FROM valid_returns r
        WHERE r.order_detail_code = l.order_detail_code) AS returned_quantity
FROM lines l LEFT JOIN current_orders USING (order_number)
LEFT JOIN sites s USING (retailer_site_code) LEFT JOIN current_products p USING (product_number)
LEFT JOIN code_list n ON n.source_table = 'product_line' AND n.code = p.product_line_code"""

ORDER_TOTALS_SQL = f"""{VIEW_CTES},
known AS (SELECT DISTINCT order_number FROM order_header),
sold AS (
    SELECT order_number, count(order_detail_code) AS line_count,
           count(DISTINCT product_number) AS product_count,
           coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(revenue), 0) AS revenue
    FROM known LEFT JOIN lines USING (order_number) GROUP BY order_number),
returned AS (
    SELECT order_number, count(return_code) AS return_count,
           coalesce(sum(return_quantity), 0)::BIGINT AS returned_quantity,
           coalesce(sum(return_quantity * price), 0) AS refund, max(return_day) AS last_return_day
    FROM known LEFT JOIN lines USING (order_number)
    LEFT JOIN valid_returns USING (order_detail_code) GROUP BY order_number)
FROM sold JOIN returned USING (order_number)"""

SALES_CUBE_SQL = f"""{VIEW_CTES}
SELECT ['both', 'territory', 'product_line', 'total']
           [grouping(TERRITORY_name, PRODUCT_LINE_name) + 1] AS grain,
       TERRITORY_name AS territory, PRODUCT_LINE_name AS product_line, count(*) AS line_count,
       coalesce(sum(QUANTITY_number * UNIT_SALE_PRICE_money), 0) AS revenue
FROM (SELECT DISTINCT ON (ORDER_DETAIL_id) * FROM stored_Order_Details)
LEFT JOIN (SELECT DISTINCT ON (ORDER_TABLE_id) * FROM stored_Orders
           ORDER BY ORDER_TABLE_id, SK_ORDER_TABLE_id DESC) USING (ORDER_TABLE_id)
LEFT JOIN stored_Sales_Staff USING (SK_SALES_STAFF_id)
LEFT JOIN stored_Product USING (SK_PRODUCT_id)
GROUP BY CUBE (TERRITORY_name, PRODUCT_LINE_name)"""

MONTHLY_PRODUCT_LINE_SALES_SQL = f"""{VIEW_CTES},
months AS (
    SELECT product_line_code, date_trunc('month', order_day)::DATE AS month_start,
           sum(revenue) AS revenue,
           coalesce(sum(quantity::INTEGER * (price - cost)), 0) AS gross_profit
    FROM dated_lines LEFT JOIN current_products USING (product_number) GROUP BY ALL)
SELECT m.*, sum(m.revenue) OVER (PARTITION BY m.product_line_code, year(m.month_start)
                                 ORDER BY m.month_start) AS revenue_ytd,
       b.revenue AS revenue_year_before
FROM months m LEFT JOIN months b ON b.product_line_code IS NOT DISTINCT FROM m.product_line_code
                                AND b.month_start + INTERVAL 1 YEAR = m.month_start"""

TOP_PRODUCTS_SQL = f"""{VIEW_CTES}
SELECT country_code, order_year,
       (row_number() OVER (PARTITION BY country_code, order_year
                           ORDER BY revenue DESC, product_number))::INTEGER AS place,
       product_number, revenue
FROM (SELECT country_code, year(order_day)::INTEGER AS order_year, product_number,
             sum(revenue) AS revenue
      FROM dated_lines WHERE country_code IS NOT NULL AND product_number IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10"""

TARGET_ATTAINMENT_SQL = f"""{VIEW_CTES},
sold AS (
    SELECT sales_staff_code, year(order_day)::INTEGER AS sales_year,
           month(order_day)::INTEGER AS sales_month, sum(revenue) AS amount
    FROM dated_lines WHERE sales_staff_code IS NOT NULL GROUP BY ALL),
planned AS (
    SELECT SALES_STAFF_id AS sales_staff_code, SALES_YEAR_number AS sales_year,
           SALES_PERIOD_number AS sales_month, sum(SALES_TARGET_number)::BIGINT AS target
    FROM stored_Sales_Target
    WHERE SALES_STAFF_id IS NOT NULL AND SALES_YEAR_number IS NOT NULL
      AND SALES_PERIOD_number BETWEEN 1 AND 12 AND SALES_TARGET_number IS NOT NULL GROUP BY ALL)
SELECT sales_staff_code, sales_year, sales_month, coalesce(amount, 0) AS revenue, target,
       if(target > 0, revenue::DOUBLE / target, NULL) AS attainment
FROM sold FULL JOIN planned USING (sales_staff_code, sales_year, sales_month)"""

ABC_CLASSES_SQL = f"""{VIEW_CTES}
SELECT *, row_number() OVER ranking AS place, sum(revenue) OVER ranking AS cumulative_revenue,
       CASE WHEN (cumulative_revenue - revenue) * 100 < 80 * sum(revenue) OVER () THEN 'A'
            WHEN (cumulative_revenue - revenue) * 100 < 95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT product_number, sum(revenue) AS revenue FROM lines GROUP BY ALL)
WHERE product_number IS NOT NULL AND revenue > 0
WINDOW ranking AS (ORDER BY revenue DESC, product_number)"""

PRODUCT_PAIRS_SQL = f"""{VIEW_CTES},
contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_number) AS uses
    FROM (SELECT DISTINCT order_number, product_number FROM lines
          WHERE order_number IS NOT NULL AND product_number IS NOT NULL))
SELECT a.product_number AS product_a, b.product_number AS product_b, count(*) AS orders_both,
       a.uses AS orders_a, b.uses AS orders_b,
       count(*) * (SELECT count(DISTINCT order_number) FROM contents) / (a.uses * b.uses) AS lift
FROM contents a JOIN contents b
  ON a.order_number = b.order_number AND a.product_number < b.product_number
GROUP BY product_a, product_b, a.uses, b.uses HAVING count(*) >= 3"""

RETURN_RATES_SQL = f"""{VIEW_CTES},
sold AS (
    SELECT order_detail_code, product_line_code,
           coalesce(sum(quantity) OVER (PARTITION BY product_line_code), 0)::BIGINT AS sold_quantity
    FROM lines LEFT JOIN current_products USING (product_number))
SELECT sold.product_line_code, return_reason_code, label AS reason, count(*) AS return_count,
       coalesce(sum(return_quantity), 0)::BIGINT AS returned_quantity, sold_quantity,
       if(sold_quantity > 0, returned_quantity / sold_quantity, NULL) AS return_rate
FROM valid_returns JOIN sold USING (order_detail_code)
LEFT JOIN code_list ON source_table = 'return_reason' AND code = return_reason_code
GROUP BY sold.product_line_code, return_reason_code, label, sold_quantity"""

SORTED_LINE_VALUES_SQL = f"""{VIEW_CTES}
SELECT product_line_code, list(revenue ORDER BY revenue) AS revenues
FROM lines LEFT JOIN current_products USING (product_number) GROUP BY product_line_code"""

_DEMAND = "(SELECT product_number, month_no, sum(quantity) AS sold FROM dated_lines GROUP BY ALL)"

FORECAST_ACCURACY_SQL = f"""{VIEW_CTES}
SELECT product AS product_number, count(*) AS month_count, sum(amount)::BIGINT AS forecast_total,
       coalesce(sum(sold), 0)::BIGINT AS actual_total,
       sum(abs(amount - coalesce(sold, 0)))::BIGINT AS absolute_error,
       if(actual_total > 0, absolute_error / actual_total, NULL) AS relative_error
FROM monthly_readings r
LEFT JOIN {_DEMAND} d ON d.product_number = r.product AND d.month_no = r.month_no
WHERE feed = 'sales_forecast' GROUP BY product"""

INVENTORY_COVER_SQL = f"""{VIEW_CTES}
SELECT product AS product_number, year AS inventory_year, month AS inventory_month,
       amount AS inventory_count, coalesce(sum(sold), 0)::BIGINT AS sold_3_months,
       if(sold_3_months > 0, 3 * amount::BIGINT / sold_3_months, NULL) AS months_of_cover
FROM monthly_readings r
LEFT JOIN {_DEMAND} d ON d.product_number = r.product AND r.month_no - d.month_no BETWEEN 0 AND 2
WHERE feed = 'inventory_level' GROUP BY product, year, month, amount"""

STOCKOUT_PERIODS_SQL = f"""{VIEW_CTES},
counts AS (
    SELECT *, coalesce(lead(month_no) OVER (PARTITION BY product ORDER BY month_no) = month_no + 1,
                       false) AS followed
    FROM monthly_readings WHERE feed = 'inventory_level')
SELECT product AS product_number, arg_min(year, month_no) AS start_year,
       arg_min(month, month_no) AS start_month, count(*)::INTEGER AS month_count,
       arg_max(followed, month_no) AS restocked
FROM (SELECT *, month_no - row_number() OVER (PARTITION BY product ORDER BY month_no) AS spell
      FROM counts WHERE amount <= 0)
GROUP BY product, spell"""

RETAILER_COHORTS_SQL = f"""{VIEW_CTES},
placed AS (
    SELECT retailer_code, date_trunc('month', order_day)::DATE AS month,
           min(month) OVER (PARTITION BY retailer_code) AS cohort_month
    FROM current_orders JOIN sites USING (retailer_site_code)
    WHERE order_day IS NOT NULL AND retailer_code IS NOT NULL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(DISTINCT retailer_code) AS active_retailers, count(*) AS order_count, cohort_size,
       active_retailers / cohort_size AS retention
FROM placed JOIN (SELECT cohort_month, count(DISTINCT retailer_code) AS cohort_size
                  FROM placed GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, month, cohort_size"""

EXACT_ACTIVE_BUYERS_SQL = f"""{VIEW_CTES},
placed AS (
    SELECT date_trunc('month', order_day)::DATE AS month, retailer_contact_code AS buyer
    FROM current_orders WHERE order_day IS NOT NULL)
SELECT month_start, count(*) FILTER (month = month_start) AS order_count,
       count(DISTINCT buyer) FILTER (month = month_start) AS buyers_month,
       count(DISTINCT buyer) AS buyers_12_months
FROM (SELECT DISTINCT month AS month_start FROM placed)
JOIN placed ON date_diff('month', month, month_start) BETWEEN 0 AND 11 GROUP BY month_start"""

_WITH_ANCESTOR_PATHS = f"""{VIEW_CTES},
chains (member, ancestor, path) AS (
    SELECT sales_staff_code, sales_staff_code, [sales_staff_code] FROM current_staff
    UNION ALL
    SELECT member, above.sales_staff_code, list_append(path, above.sales_staff_code)
    FROM chains JOIN current_staff here ON here.sales_staff_code = ancestor
    JOIN current_staff above ON above.sales_staff_code = here.manager_code
    WHERE NOT list_contains(path, above.sales_staff_code))"""

STAFF_BRIDGE_SQL = f"""{_WITH_ANCESTOR_PATHS}
SELECT member AS sales_staff_code, ancestor AS ancestor_code, len(path)::INTEGER - 1 AS distance
FROM chains"""

STAFF_HIERARCHY_SQL = f"""{_WITH_ANCESTOR_PATHS},
ends AS (
    SELECT c.*, manager_code,
           coalesce(manager_code != ancestor AND list_contains(path, manager_code), false) AS loops
    FROM (SELECT DISTINCT ON (member) * FROM chains ORDER BY member, len(path) DESC) c
    JOIN current_staff ON sales_staff_code = ancestor)
SELECT member AS sales_staff_code, if(loops, NULL, ancestor) AS root_code,
       if(loops, NULL, len(path)::INTEGER - 1) AS depth,
       CASE WHEN loops AND manager_code = member THEN 'in_cycle' WHEN loops THEN 'under_cycle'
            WHEN manager_code != ancestor THEN 'broken' ELSE 'rooted' END AS status
FROM ends"""

TEAM_SALES_SQL = f"""{_WITH_ANCESTOR_PATHS},
own AS (
    SELECT sales_staff_code AS member, sum(revenue) AS revenue
    FROM lines JOIN current_orders USING (order_number) GROUP BY ALL)
SELECT ancestor AS sales_staff_code,
       coalesce(sum(revenue) FILTER (member = ancestor), 0) AS own_revenue,
       count(*) AS team_size, coalesce(sum(revenue), 0) AS team_revenue
FROM chains LEFT JOIN own USING (member) GROUP BY ancestor"""

TRAINING_SATISFACTION_SQL = """
WITH answers AS (
    SELECT DISTINCT year, sales_staff_code, satisfaction_type_code FROM staff_record
    WHERE source_table = 'satisfaction' AND year IS NOT NULL AND sales_staff_code IS NOT NULL
      AND satisfaction_type_code IS NOT NULL)
SELECT year AS survey_year, courses_taken, satisfaction_type_code, count(*) AS answer_count,
       count(*) / sum(count(*)) OVER (PARTITION BY year, courses_taken) AS answer_share
FROM (SELECT *, (SELECT count(DISTINCT course_code)::INTEGER FROM staff_record t
                 WHERE t.source_table = 'training' AND t.year = a.year
                   AND t.sales_staff_code = a.sales_staff_code) AS courses_taken
      FROM answers a)
GROUP BY year, courses_taken, satisfaction_type_code"""
