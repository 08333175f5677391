"""DuckDB reference queries that compute each load job's expected output from the extracts."""

from starwright.wholesale.sql import (
    FIRST_LOAD,
    LOAD_TIME,
    VALID_RETURN_PREDICATE,
    VIEW_CTES,
    try_parse_date,
    union_all_sql,
    nan_to_null,
)

# Table name -> (surrogate key, number of data columns).
TABLES = {
    "Product": ("SK_PRODUCT_id", 10),
    "Sales_Staff": ("SK_SALES_STAFF_id", 24),
    "Retailer": ("SK_RETAILER_id", 22),
    "Retailer_Contact": ("SK_RETAILER_CONTACT_id", 24),
    "Course": ("SK_COURSE_id", 2),
    "Satisfaction_Type": ("SK_SATISFACTION_TYPE_id", 2),
    "Return_Reason": ("SK_RETURN_REASON_id", 2),
    "Orders": ("SK_ORDER_TABLE_id", 7),
    "Order_Details": ("SK_ORDER_DETAIL_id", 7),
    "Returns": ("SK_RETURNS_id", 5),
    "Sales_Target": ("SK_TARGET_id", 7),
    "Sales_Forecast": ("SK_Sales_Forecast", 4),
    "Inventory_Level": ("SK_Inventory_Level", 4),
    "Training": ("SK_Training", 3),
    "Satisfaction": ("SK_Satisfaction", 3),
}

# Foreign keys as (table, column, referenced table).
LINKS = [
    ("Sales_Staff", "MANAGER_id", "Sales_Staff"),
    ("Retailer_Contact", "RETAILER_id", "Retailer"),
    ("Orders", "SALES_STAFF_id", "Sales_Staff"),
    ("Orders", "RETAILER_CONTACT_id", "Retailer_Contact"),
    ("Order_Details", "PRODUCT_id", "Product"),
    ("Sales_Target", "SALES_STAFF_id", "Sales_Staff"),
    ("Sales_Target", "PRODUCT_id", "Product"),
    ("Sales_Forecast", "PRODUCT_id", "Product"),
]


def count_link_cells_sql(table: str, predicate: str) -> str:
    """Build a SQL expression that counts the table's foreign key values matching `predicate`."""
    counts = [
        f"count(*) FILTER (SK_{column} {predicate})"
        for link_table, column, _ in LINKS
        if link_table == table
    ]
    return " + ".join(["0::BIGINT", *counts])


PRODUCT_SQL = f"{VIEW_CTES} FROM stored_Product"
SALES_STAFF_SQL = f"{VIEW_CTES} FROM stored_Sales_Staff"
RETAILER_SQL = f"{VIEW_CTES} FROM stored_Retailer"
RETAILER_CONTACT_SQL = f"{VIEW_CTES} FROM stored_Retailer_Contact"
COURSE_SQL = f"{VIEW_CTES} FROM stored_Course"
SATISFACTION_TYPE_SQL = f"{VIEW_CTES} FROM stored_Satisfaction_Type"
RETURN_REASON_SQL = f"{VIEW_CTES} FROM stored_Return_Reason"
ORDERS_SQL = f"{VIEW_CTES} FROM stored_Orders"
ORDER_DETAILS_SQL = f"{VIEW_CTES} FROM stored_Order_Details"
RETURNS_SQL = f"{VIEW_CTES} FROM stored_Returns"
SALES_TARGET_SQL = f"{VIEW_CTES} FROM stored_Sales_Target"
SALES_FORECAST_SQL = f"{VIEW_CTES} FROM stored_Sales_Forecast"
INVENTORY_LEVEL_SQL = f"{VIEW_CTES} FROM stored_Inventory_Level"
TRAINING_SQL = f"{VIEW_CTES} FROM stored_Training"
SATISFACTION_SQL = f"{VIEW_CTES} FROM stored_Satisfaction"

CONFORMED_SITES_SQL = f"{VIEW_CTES} FROM sites"
CONFORMED_COUNTRIES_SQL = f"{VIEW_CTES} FROM countries"

STAR_SUMMARY_SQL = VIEW_CTES + union_all_sql(
    [
        f"""SELECT '{table}' AS table_name, {column_count} AS data_columns, count(*) AS stored_rows,
                   coalesce(max({key}), 0) AS max_key, {count_link_cells_sql(table, "> 0")} AS links_resolved,
                   {count_link_cells_sql(table, "= 0")} AS links_unresolved,
                   {count_link_cells_sql(table, "IS NULL")} AS links_null
            FROM stored_{table}"""
        for table, (key, column_count) in TABLES.items()
    ]
)

LINK_STATES_SQL = VIEW_CTES + union_all_sql(
    [
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{foreign_table}' AS foreign_table,
                   count(*) FILTER (SK_{column} IS NULL) AS links_null,
                   count(*) FILTER (SK_{column} > 0) AS links_resolved,
                   count(*) FILTER (SK_{column} = 0) AS links_unresolved,
                   count(DISTINCT nullif(SK_{column}, 0)) AS distinct_targets
            FROM stored_{table}"""
        for table, column, foreign_table in LINKS
    ]
)

INFERRED_PRODUCTS_SQL = f"""{VIEW_CTES},
uses AS (
    SELECT PRODUCT_id, count(*) FILTER (is_line) AS lines, count(*) FILTER (NOT is_line) AS targets
    FROM (SELECT PRODUCT_id, true AS is_line FROM stored_Order_Details
          UNION ALL SELECT PRODUCT_id, false FROM stored_Sales_Target)
    WHERE PRODUCT_id IS NOT NULL GROUP BY ALL),
members AS (
    SELECT SK_PRODUCT_id, PRODUCT_id, PRODUCT_name, false AS is_inferred FROM stored_Product
    UNION ALL
    SELECT (SELECT count(*) FROM stored_Product) + row_number() OVER (ORDER BY PRODUCT_id),
           PRODUCT_id, NULL, true
    FROM uses ANTI JOIN stored_Product USING (PRODUCT_id))
SELECT m.* EXCLUDE (is_newest), coalesce(lines, 0) AS detail_rows,
       coalesce(targets, 0) AS target_rows
FROM (SELECT *, SK_PRODUCT_id = max(SK_PRODUCT_id) OVER (PARTITION BY PRODUCT_id) AS is_newest
      FROM members) m
LEFT JOIN uses ON is_newest AND uses.PRODUCT_id = m.PRODUCT_id"""

APPENDED_DETAILS_SQL = f"""{VIEW_CTES}
SELECT row_number() OVER (ORDER BY arrival >= {FIRST_LOAD}, ORDER_DETAIL_id) AS SK_ORDER_DETAIL_id,
       if(arrival < {FIRST_LOAD}, {FIRST_LOAD}, {LOAD_TIME}) AS "Timestamp",
       * EXCLUDE (SK_ORDER_DETAIL_id, "Timestamp", arrival), PRODUCT_id * 0 AS SK_PRODUCT_id
FROM keyed_details"""

LATE_PRODUCT_LINKS_SQL = f"""{VIEW_CTES},
versions AS (
    SELECT PRODUCT_id, arrival < {FIRST_LOAD} AS early,
           row_number() OVER (ORDER BY arrival >= {FIRST_LOAD}, PRODUCT_id, arrival) AS key
    FROM keyed_product),
newest AS (
    SELECT PRODUCT_id, max(key) FILTER (early) AS after_first, max(key) AS after_second
    FROM versions GROUP BY ALL)
SELECT row_number() OVER (ORDER BY loaded_in, ORDER_DETAIL_id) AS SK_ORDER_DETAIL_id,
       ORDER_DETAIL_id, PRODUCT_id,
       coalesce(if(loaded_in = 1, after_first, NULL), after_second, PRODUCT_id * 0)
           AS SK_PRODUCT_id,
       loaded_in,
       CASE WHEN loaded_in = 1 AND after_first > 0 THEN 1 WHEN after_second > 0 THEN 2 END
           AS resolved_in
FROM (SELECT *, if(arrival < {FIRST_LOAD}, 1, 2) AS loaded_in FROM keyed_details)
LEFT JOIN newest USING (PRODUCT_id)"""

MANAGER_LINKS_SQL = f"""
WITH versions AS (
    SELECT *, extracted_at < {FIRST_LOAD} AS early,
           row_number() OVER (ORDER BY NOT early, sales_staff_code, extracted_at) AS key
    FROM sales_staff),
newest AS (
    SELECT sales_staff_code AS manager_code, max(key) FILTER (early) AS after_first,
           max(key) AS after_second
    FROM versions GROUP BY sales_staff_code)
SELECT key AS SK_SALES_STAFF_id, if(early, {FIRST_LOAD}, {LOAD_TIME}) AS "Timestamp",
       sales_staff_code AS SALES_STAFF_id, manager_code AS MANAGER_id,
       coalesce(if(early, after_first, NULL), after_second, manager_code * 0) AS SK_MANAGER_id
FROM versions LEFT JOIN newest USING (manager_code)"""

RETAILER_CHANGES_SQL = f"""
WITH candidates AS (
    SELECT DISTINCT ON (retailer_code, loaded) *, row(retailer_codemr, company_name,
           retailer_type_code) AS content
    FROM (SELECT *, if(extracted_at < {FIRST_LOAD}, {FIRST_LOAD}, {LOAD_TIME}) AS loaded
          FROM retailer WHERE coalesce(length(company_name), 0) <= 80)
    ORDER BY retailer_code, loaded, extracted_at DESC),
appended AS (
    FROM candidates
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY retailer_code ORDER BY loaded))
SELECT row_number() OVER (ORDER BY loaded, retailer_code) AS SK_RETAILER_id, loaded AS "Timestamp",
       retailer_code AS RETAILER_id, retailer_codemr AS RETAILER_MR_id,
       company_name AS COMPANY_name, retailer_type_code AS RETAILER_TYPE_id,
       loaded = max(loaded) OVER (PARTITION BY retailer_code) AS is_current
FROM appended"""

CURRENT_CONTACTS_SQL = f"""{VIEW_CTES}
FROM current_contacts
JOIN (SELECT retailer_contact_code, count(DISTINCT extracted_at) AS version_count
      FROM retailer_contact GROUP BY ALL) USING (retailer_contact_code)"""

STAFF_PERIODS_SQL = """
WITH openings AS (
    FROM (SELECT DISTINCT *, row(position_en, sales_branch_code, manager_code) AS state
          FROM sales_staff)
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY sales_staff_code ORDER BY extracted_at))
SELECT sales_staff_code, (row_number() OVER career)::INTEGER AS period_no,
       position_en, sales_branch_code, manager_code, extracted_at AS valid_from,
       lead(extracted_at) OVER career AS valid_to, valid_to IS NULL AS is_current
FROM openings WINDOW career AS (PARTITION BY sales_staff_code ORDER BY extracted_at)"""

_CONTACT_COLUMNS = (
    "retailer_site_code first_name last_name job_position_en extension fax e_mail gender"
).split()

CONTACT_CHANGES_SQL = f"""{VIEW_CTES},
earlier AS (
    SELECT DISTINCT ON (retailer_contact_code) * FROM retailer_contact
    WHERE extracted_at < {FIRST_LOAD} ORDER BY retailer_contact_code, extracted_at DESC)
""" + union_all_sql(
    [
        f"""SELECT retailer_contact_code, '{column}' AS column_name,
                   if(o.extracted_at IS NULL, 'inserted', 'updated') AS change_kind,
                   o.{column}::VARCHAR AS old_value, n.{column}::VARCHAR AS new_value
            FROM current_contacts n LEFT JOIN earlier o USING (retailer_contact_code)
            WHERE o.{column} IS DISTINCT FROM n.{column}"""
        for column in _CONTACT_COLUMNS
    ]
)

LINKS_AS_OF_ARRIVAL_SQL = f"""{VIEW_CTES},
chosen AS (
    SELECT order_detail_code, product_number,
           max(SK_PRODUCT_id) FILTER (arrival <= extracted_at) AS key, max(SK_PRODUCT_id) AS newest
    FROM lines LEFT JOIN keyed_product ON PRODUCT_id = product_number GROUP BY ALL)
SELECT order_detail_code, product_number, coalesce(key, product_number * 0) AS SK_PRODUCT_id,
       arrival AS version_extracted_at, PRODUCT_PRODUCTION_COST_money,
       coalesce(key < newest, false) AS is_superseded
FROM chosen LEFT JOIN keyed_product p ON p.SK_PRODUCT_id = key"""

CALENDAR_SQL = f"""{VIEW_CTES},
activity AS (
    SELECT calendar_day, count(*) FILTER (is_order) AS orders,
           count(*) FILTER (NOT is_order) AS returned
    FROM (SELECT order_day AS calendar_day, true AS is_order FROM current_orders
          UNION ALL SELECT {try_parse_date("return_date")}, false
          FROM (SELECT DISTINCT * FROM returned_item))
    GROUP BY ALL),
days AS (
    SELECT unnest(generate_series(min(calendar_day), max(calendar_day), INTERVAL 1 DAY))::DATE AS d
    FROM activity)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS calendar_day,
       year(d)::INTEGER AS calendar_year, quarter(d)::INTEGER AS calendar_quarter,
       month(d)::INTEGER AS calendar_month, week(d)::INTEGER AS iso_week,
       isodow(d)::INTEGER AS iso_weekday,
       coalesce(orders, 0) AS order_count, coalesce(returned, 0) AS return_count
FROM days LEFT JOIN activity ON activity.calendar_day = d"""

ORDER_RETAILERS_SQL = """
WITH dimension AS (
    SELECT row_number() OVER (ORDER BY c_custkey) AS key, c_custkey, c_name, n_name, r_name
    FROM customer JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
    WHERE coalesce(length(c_name), 0) <= 80)
SELECT row_number() OVER (ORDER BY o_orderkey) AS SK_ORDER_TABLE_id, o_orderkey AS ORDER_TABLE_id,
       o_custkey AS RETAILER_id, coalesce(key, o_custkey * 0) AS SK_RETAILER_id,
       c_name AS COMPANY_name, n_name AS COUNTRY_name, r_name AS TERRITORY_name
FROM orders LEFT JOIN dimension ON o_custkey = c_custkey"""

KEYED_LINE_ITEMS_SQL = f"""
SELECT row_number() OVER (
           ORDER BY l_orderkey, l_partkey NULLS FIRST, l_suppkey NULLS FIRST,
                    l_linenumber NULLS FIRST, l_quantity NULLS FIRST, l_extendedprice NULLS FIRST,
                    l_discount NULLS FIRST, l_tax NULLS FIRST, l_returnflag NULLS FIRST,
                    l_linestatus NULLS FIRST, l_shipdate NULLS FIRST) AS SK_Lineitem, *
FROM (SELECT * REPLACE ({nan_to_null("l_quantity")} AS l_quantity,
                        {nan_to_null("l_extendedprice")} AS l_extendedprice,
                        {nan_to_null("l_discount")} AS l_discount,
                        {nan_to_null("l_tax")} AS l_tax)
      FROM lineitem)"""

TARGETS_WITH_NORMALIZED_NULLS_SQL = f"""
SELECT t.* REPLACE (if(t.retailer_name IN ('', 'NA', 'N/A'), NULL, t.retailer_name)
                        AS retailer_name,
                    {nan_to_null("t.sales_target")} AS sales_target),
       if(t.retailer_name IN ('', 'NA', 'N/A'), 1, 0) + if(isnan(t.sales_target), 1, 0)
           AS cells_nulled
FROM sales_target_data t"""

ORDERS_WITH_SALES_STAFF_SQL = """
SELECT o.* RENAME (sales_branch_code AS sales_branch_code_x, extracted_at AS extracted_at_x),
       s.* EXCLUDE (sales_staff_code)
           RENAME (sales_branch_code AS sales_branch_code_y, extracted_at AS extracted_at_y)
FROM order_header o JOIN sales_staff s ON o.sales_staff_code = s.sales_staff_code"""

SITES_WITH_SOURCE_SQL = f"""{VIEW_CTES}
FROM sites JOIN (SELECT retailer_site_code, if(count(*) = 2, 'both', min(source_db)) AS found_in
                 FROM site_rows GROUP BY retailer_site_code) USING (retailer_site_code)"""

TARGETS_WITHOUT_RETAILER_NAME_SQL = (
    "SELECT * EXCLUDE (retailer_name) FROM sales_target_data"
)

TARGETS_WITH_RENAMED_KEY_SQL = (
    "SELECT * RENAME (id AS target_code) FROM sales_target_data"
)

ORDERS_WITHOUT_DERIVABLE_COLUMNS_SQL = """
SELECT * EXCLUDE (retailer_site_code, sales_branch_code) FROM order_header"""

FLATTENED_RETAILERS_SQL = f"""{VIEW_CTES}
SELECT r.* EXCLUDE (trial219), h.label AS retailer_name, h.address1, h.address2, h.city, h.region,
       h.postal_zone, h.country_code, h.phone, h.fax, h.segment_code, k.label AS retailer_type_en,
       s.language AS segment_language, c.country_en, c.language AS country_language,
       c.currency_name, c.flag_image, c.sales_territory_code, t.label AS territory_name_en
FROM retailer r
JOIN code_list h ON h.source_table = 'retailer_headquarters'
                AND h.code IS NOT DISTINCT FROM r.retailer_codemr
JOIN code_list k ON k.source_table = 'retailer_type'
                AND k.code IS NOT DISTINCT FROM r.retailer_type_code
JOIN code_list s ON s.source_table = 'retailer_segment'
                AND s.code IS NOT DISTINCT FROM h.segment_code
JOIN countries c ON c.country_code IS NOT DISTINCT FROM h.country_code
JOIN code_list t ON t.source_table = 'sales_territory'
                AND t.code IS NOT DISTINCT FROM c.sales_territory_code"""

CONTACTS_WITH_FULL_NAME_SQL = """
SELECT *, first_name || ' ' || last_name AS full_name FROM retailer_contact"""

RENAMED_STAFF_SQL = """
FROM sales_staff AS staff (
    SALES_STAFF_id, FIRST_NAME_name, LAST_NAME_name, POSITION_name, WORK_PHONE_phone,
    EXTENSION_number, FAX_phone, EMAIL_address, DATE_HIRED_date, SALES_BRANCH_id, MANAGER_id)"""

PRODUCTS_WITH_MAPPED_COLUMNS_SQL = """
SELECT product_number AS PRODUCT_id, introduction_date AS PRODUCT_INTRODUCTION_DATE_date,
       production_cost AS PRODUCT_PRODUCTION_COST_money, margin AS PRODUCT_MARGIN_percentage,
       product_image AS PRODUCT_image, language AS LANGUAGE_name, product_name AS PRODUCT_name,
       description AS PRODUCT_description
FROM product"""

CONFORMED_ORDERS_SQL = """
SELECT order_number AS ORDER_TABLE_id, retailer_name AS RETAILER_name,
       retailer_contact_code AS RETAILER_CONTACT_id, sales_staff_code AS SALES_STAFF_id,
       order_date AS ORDER_DATE_date, code AS ORDER_METHOD_id, label AS ORDER_METHOD_name,
       extracted_at
FROM order_header
JOIN code_list ON source_table = 'order_method' AND code IS NOT DISTINCT FROM order_method_code"""

ORDERS_WITH_UNRESOLVED_LINKS_SQL = f"""
SELECT *, SALES_STAFF_id * 0 AS SK_SALES_STAFF_id, RETAILER_CONTACT_id * 0 AS SK_RETAILER_CONTACT_id
FROM ({CONFORMED_ORDERS_SQL})"""

RETURNS_WITH_LOAD_TIME_SQL = f"""
SELECT {LOAD_TIME} AS "Timestamp", * REPLACE (return_quantity::INTEGER AS return_quantity)
FROM (FROM returned_item WHERE {VALID_RETURN_PREDICATE})"""

UNLINKED_TARGETS_SQL = f"""{VIEW_CTES}
SELECT * REPLACE (SALES_STAFF_id * 0 AS SK_SALES_STAFF_id, PRODUCT_id * 0 AS SK_PRODUCT_id)
FROM stored_Sales_Target"""
