"""DuckDB reference queries for the streaming jobs' expected output once all input is processed."""

from starwright.wholesale.sql import SITE_COLUMNS, VIEW_CTES, fits, typed

# Surrogate keys are excluded because they depend on arrival order.
LINKED_LINES_SQL = f"""{VIEW_CTES}
SELECT DISTINCT * EXCLUDE (SK_ORDER_DETAIL_id, "Timestamp") FROM stored_Order_Details"""

DAILY_SALES_SQL = f"""{VIEW_CTES}
SELECT order_day, order_method_code, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, sum(revenue) AS revenue
FROM lines LEFT JOIN current_orders USING (order_number) GROUP BY order_day, order_method_code"""

REFUNDS_SQL = f"""{VIEW_CTES}
SELECT return_code, r.order_detail_code, return_quantity, l.extracted_at IS NOT NULL AS matched,
       product_number, (return_quantity * price)::DECIMAL(38,4) AS refund
FROM valid_returns r LEFT JOIN lines l ON l.order_detail_code = r.order_detail_code
 AND r.extracted_at BETWEEN l.extracted_at - INTERVAL 60 DAY
                        AND l.extracted_at + INTERVAL 180 DAY"""

_PRODUCT_COLUMNS = [
    ("p.introduction_date", "PRODUCT_INTRODUCTION_DATE", "date"),
    ("p.production_cost", "PRODUCT_PRODUCTION_COST", "money"),
    ("p.margin", "PRODUCT_MARGIN", "percentage"),
    ("p.product_image", "PRODUCT", "image"),
    ("p.language", "LANGUAGE", "name"),
    ("p.product_name", "PRODUCT", "name"),
    ("p.description", "PRODUCT", "description"),
]

CURRENT_PRODUCTS_SQL = f"""
SELECT DISTINCT ON (product_number) product_number AS PRODUCT_id,
       {", ".join(f"{typed(c, suffix)} AS {name}_{suffix}" for c, name, suffix in _PRODUCT_COLUMNS)},
       product_type_code, extracted_at
FROM product p WHERE {" AND ".join(fits(c, suffix) for c, _, suffix in _PRODUCT_COLUMNS)}
ORDER BY product_number, extracted_at DESC"""

RECONCILED_SITES_SQL = f"""{VIEW_CTES}
SELECT retailer_site_code,
       {", ".join(f"if(min(r.{c}) = max(r.{c}), max(r.{c}), NULL) AS {c}" for c in SITE_COLUMNS)},
       {" + ".join(f"if(min(r.{c}) < max(r.{c}), 1, 0)" for c in SITE_COLUMNS)} AS conflict_count,
       CASE WHEN count(*) = 1 THEN min(source_db) || '_only'
            WHEN conflict_count > 0 THEN 'conflict' ELSE 'agreed' END AS status
FROM site_rows r GROUP BY retailer_site_code"""

LATEST_STOCK_SQL = f"""{VIEW_CTES}
SELECT DISTINCT ON (product) product AS product_number, year AS inventory_year,
       month AS inventory_month, amount AS inventory_count,
       count(*) OVER (PARTITION BY product) AS reading_count
FROM readings WHERE feed = 'inventory_level'
ORDER BY product, month_no DESC, file_name DESC, line_no DESC"""

BUYER_LINKS_SQL = f"""{VIEW_CTES}
SELECT order_number, retailer_contact_code, extracted_at AS order_extracted_at,
       contact_extracted_at,
       CASE WHEN retailer_contact_code IS NULL THEN 'none'
            WHEN contact_extracted_at IS NULL THEN 'unresolved'
            WHEN contact_extracted_at > extracted_at THEN 'late' ELSE 'resolved' END AS link_state,
       CASE link_state WHEN 'late' THEN contact_extracted_at::DATE - extracted_at::DATE
            WHEN 'resolved' THEN 0 END::INTEGER AS days_waited
FROM current_orders
LEFT JOIN (SELECT retailer_contact_code, min(extracted_at) AS contact_extracted_at
           FROM retailer_contact GROUP BY ALL) USING (retailer_contact_code)"""

MALFORMED_STOCK_LINES_SQL = f"""{VIEW_CTES}
SELECT file_name, line_no FROM csv_line ANTI JOIN feed_rows USING (file_name, line_no)
WHERE feed = 'inventory_level' AND line_text != '' AND line_text NOT LIKE 'INVENTORY_YEAR,%'"""
