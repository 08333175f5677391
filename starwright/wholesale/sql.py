"""DuckDB reference SQL for the wholesale views and star schema, independent of the Spark code.

Each package has a module like this one, and the tests compare its queries with the Spark jobs.
`VIEW_CTES` is the WITH clause for those queries; DuckDB evaluates only the CTEs that are used.
"""

_TEXT_LIMITS = dict(name=80, address=80, image=60, code=40, date=30, phone=30, char=1)
_NUMBER_TYPES = {
    "id": "BIGINT",
    "number": "INTEGER",
    "money": "DECIMAL(19,4)",
    "percentage": "DECIMAL(12,12)",
}

FIRST_LOAD = "TIMESTAMP '2024-01-01'"
LOAD_TIME = "TIMESTAMP '2025-07-01'"

NULL_TOKENS = """('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None',
    '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""

SITE_COLUMNS = (
    "retailer_code address1 address2 city region postal_zone country_code active_indicator"
).split()


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null in a double expression."""
    return f"if(isnan({expr}), NULL, {expr})"


def is_number(expr: str) -> str:
    """Return a predicate that checks for a numeric type or a numeric string."""
    matches_pattern = (
        f"regexp_full_match(({expr})::VARCHAR, ' *-?[0-9]+([.][0-9]+)? *')"
    )
    return f"(typeof({expr}) != 'VARCHAR' OR {matches_pattern})"


def typed(expr: str, suffix: str) -> str:
    """Return SQL that casts `expr` to the type for a column suffix, or to null if invalid."""
    text = f"({expr})::VARCHAR"
    if suffix == "bool":
        return f"({expr} != 0)"
    if suffix not in _NUMBER_TYPES:
        return f"if(length({text}) <= {_TEXT_LIMITS.get(suffix, 2**62)}, {text}, NULL)"
    is_valid = is_number(expr)
    if suffix in ("id", "number"):
        is_valid += f" AND NOT regexp_matches({text}, '[.][0-9]*[1-9]|e-')"
    return f"if({is_valid}, TRY_CAST(trim({text}) AS {_NUMBER_TYPES[suffix]}), NULL)"


def fits(expr: str, suffix: str) -> str:
    """Return a predicate that checks `expr` is null or castable to a column suffix's type."""
    return f"({expr} IS NULL OR {typed(expr, suffix)} IS NOT NULL)"


def try_parse_date(expr: str) -> str:
    """Return SQL that parses an ISO date string, yielding null if it is invalid."""
    is_iso = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} > '0001'"
    return f"if({is_iso}, TRY_CAST({expr} AS DATE), NULL)"


def union_all_sql(queries: list[str]) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def _select_latest(table: str, key: str) -> str:
    return (
        f"SELECT DISTINCT ON ({key}) * FROM {table} ORDER BY {key}, extracted_at DESC"
    )


def _join_code_list(name: str, join_key: str) -> str:
    subquery = f"(SELECT * FROM code_list WHERE source_table = '{name}')"
    return f"JOIN {subquery} {name} ON {join_key} IS NOT DISTINCT FROM {name}.code"


def _keyed(key: str, rows: str, order: str, **columns: str) -> str:
    """Return SQL that casts `columns`, drops invalid `rows` and adds surrogate keys by `order`."""
    suffixes = {name: name.rpartition("_")[2] for name in columns}
    casts = ", ".join(
        f"{typed(columns[name], suffixes[name])} AS {name}" for name in columns
    )
    is_valid = " AND ".join(fits(columns[name], suffixes[name]) for name in columns)
    return f"""
        SELECT row_number() OVER (ORDER BY {order}) AS {key}, {LOAD_TIME} AS "Timestamp", *
        FROM (SELECT {casts}, arrival FROM {rows} AND {is_valid})"""


def _link_expr(column: str, table: str, key: str | None = None) -> str:
    key = key or column
    latest_sk = f"(SELECT max(f.SK_{key}) FROM {table} f WHERE f.{key} = t.{column})"
    return f"if(t.{column} IS NULL, NULL, coalesce({latest_sk}, 0)) AS SK_{column}"


def _select_with_links(keyed_table: str, *link_exprs: str) -> str:
    return (
        f"SELECT {', '.join(['* EXCLUDE (arrival)', *link_exprs])} FROM {keyed_table} t"
    )


def _extract_subquery(table: str) -> str:
    return f"(SELECT *, extracted_at AS arrival FROM {table}) s"


def _address_columns(table: str) -> dict[str, str]:
    return {
        "ADDRESS1_address": f"{table}.address1",
        "ADDRESS2_address": f"{table}.address2",
        "CITY_name": f"{table}.city",
        "REGION_name": f"{table}.region",
        "POSTAL_ZONE_code": f"{table}.postal_zone",
        "COUNTRY_id": f"{table}.country_code",
    }


def _join_market(table: str) -> str:
    country_join = (
        f"JOIN countries c ON {table}.country_code IS NOT DISTINCT FROM c.country_code"
    )
    return (
        f"{country_join} {_join_code_list('sales_territory', 'c.sales_territory_code')}"
    )


_MARKET_COLUMNS = {
    "CURRENCY_name": "c.currency_name",
    "FLAG_image": "c.flag_image",
    "SALES_TERRITORY_id": "c.sales_territory_code",
    "TERRITORY_name": "sales_territory.label",
}

_PRODUCT_SQL = _keyed(
    "SK_PRODUCT_id",
    f"""{_extract_subquery("product")} {_join_code_list("product_type", "s.product_type_code")}
        {_join_code_list("product_line", "product_type.product_line_code")} WHERE true""",
    "PRODUCT_id, arrival",
    PRODUCT_id="s.product_number",
    PRODUCT_INTRODUCTION_DATE_date="s.introduction_date",
    PRODUCT_PRODUCTION_COST_money="s.production_cost",
    PRODUCT_MARGIN_percentage="s.margin",
    PRODUCT_image="s.product_image",
    LANGUAGE_name="s.language",
    PRODUCT_name="s.product_name",
    PRODUCT_description="s.description",
    PRODUCT_LINE_id="product_line.code",
    PRODUCT_LINE_name="product_line.label",
)

_STAFF_SQL = _keyed(
    "SK_SALES_STAFF_id",
    f"""{_extract_subquery("sales_staff")} {_join_code_list("sales_branch", "s.sales_branch_code")}
        {_join_market("sales_branch")} WHERE true""",
    "SALES_STAFF_id, arrival",
    SALES_STAFF_id="s.sales_staff_code",
    FIRST_NAME_name="s.first_name",
    LAST_NAME_name="s.last_name",
    POSITION_name="s.position_en",
    WORK_PHONE_phone="s.work_phone",
    EXTENSION_number="s.extension",
    FAX_phone="s.fax",
    EMAIL_address="s.email",
    DATE_HIRED_date="s.date_hired",
    SALES_BRANCH_id="s.sales_branch_code",
    MANAGER_id="s.manager_code",
    **_address_columns("sales_branch"),
    COUNTRY_name="c.country_en",
    LANGUAGE_name="c.language",
    **_MARKET_COLUMNS,
    FULL_NAME_name="(s.first_name || ' ' || s.last_name)",
)

_RETAILER_SQL = _keyed(
    "SK_RETAILER_id",
    f"""{_extract_subquery("retailer")} {_join_code_list("retailer_headquarters", "s.retailer_codemr")}
        {_join_code_list("retailer_type", "s.retailer_type_code")}
        {_join_code_list("retailer_segment", "retailer_headquarters.segment_code")}
        {_join_market("retailer_headquarters")} WHERE true""",
    "RETAILER_id, arrival",
    RETAILER_id="s.retailer_code",
    RETAILER_MR_id="s.retailer_codemr",
    COMPANY_name="s.company_name",
    RETAILER_TYPE_id="s.retailer_type_code",
    RETAILER_name="retailer_headquarters.label",
    **_address_columns("retailer_headquarters"),
    PHONE_phone="retailer_headquarters.phone",
    FAX_phone="retailer_headquarters.fax",
    SEGMENT_code="retailer_segment.code",
    RETAILER_TYPE_name="retailer_type.label",
    SEGMENT_LANGUAGE_code="retailer_segment.language",
    COUNTRY_name="c.country_en",
    COUNTRY_LANGUAGE_code="c.language",
    **_MARKET_COLUMNS,
)

_CONTACT_SQL = _keyed(
    "SK_RETAILER_CONTACT_id",
    f"""{_extract_subquery("retailer_contact")} JOIN sites USING (retailer_site_code)
        {_join_market("sites")} WHERE true""",
    "RETAILER_CONTACT_id, arrival",
    RETAILER_CONTACT_id="s.retailer_contact_code",
    RETAILER_SITE_id="s.retailer_site_code",
    FIRST_NAME_name="s.first_name",
    LAST_NAME_name="s.last_name",
    JOB_POSITION_name="s.job_position_en",
    EXTENSION_number="s.extension",
    FAX_phone="s.fax",
    EMAIL_address="s.e_mail",
    GENDER_char="s.gender",
    RETAILER_id="sites.retailer_code",
    **_address_columns("sites"),
    ACTIVE_INDICATOR_bool="sites.active_indicator",
    COUNTRY_name="c.country_en",
    LANGUAGE_name="c.language",
    **_MARKET_COLUMNS,
    FULL_NAME_name="(s.first_name || ' ' || s.last_name)",
)

_ORDERS_SQL = _keyed(
    "SK_ORDER_TABLE_id",
    f"{_extract_subquery('order_header')} {_join_code_list('order_method', 's.order_method_code')} WHERE true",
    "ORDER_TABLE_id, arrival",
    ORDER_TABLE_id="s.order_number",
    RETAILER_name="s.retailer_name",
    RETAILER_CONTACT_id="s.retailer_contact_code",
    SALES_STAFF_id="s.sales_staff_code",
    ORDER_DATE_date="s.order_date",
    ORDER_METHOD_id="s.order_method_code",
    ORDER_METHOD_name="order_method.label",
)

_ORDER_DETAILS_SQL = _keyed(
    "SK_ORDER_DETAIL_id",
    f"{_extract_subquery('order_details')} WHERE true",
    "ORDER_DETAIL_id",
    ORDER_DETAIL_id="s.order_detail_code",
    ORDER_TABLE_id="s.order_number",
    PRODUCT_id="s.product_number",
    QUANTITY_number="s.quantity",
    UNIT_COST_money=nan_to_null("s.unit_cost"),
    UNIT_PRICE_money=nan_to_null("s.unit_price"),
    UNIT_SALE_PRICE_money=nan_to_null("s.unit_sale_price"),
)

_RETURNS_SQL = _keyed(
    "SK_RETURNS_id",
    f"{_extract_subquery('returned_item')} WHERE return_code IS NOT NULL",
    """RETURNS_id, arrival, RETURN_DATE_date NULLS FIRST, ORDER_DETAIL_id NULLS FIRST,
       RETURN_REASON_id NULLS FIRST, RETURN_QUANTITY_number NULLS FIRST""",
    RETURNS_id="s.return_code",
    RETURN_DATE_date="s.return_date",
    ORDER_DETAIL_id="s.order_detail_code",
    RETURN_REASON_id="s.return_reason_code",
    RETURN_QUANTITY_number="s.return_quantity",
)

_TARGETS_SQL = _keyed(
    "SK_TARGET_id",
    "(SELECT *, 0 AS arrival FROM sales_target_data) s WHERE true",
    "TARGET_id",
    TARGET_id="s.id",
    SALES_STAFF_id="s.sales_staff_code",
    SALES_YEAR_number="s.sales_year",
    SALES_PERIOD_number="s.sales_period",
    PRODUCT_id="s.product_number",
    SALES_TARGET_number=nan_to_null("s.sales_target"),
    RETAILER_id="s.retailer_code",
)


def _build_feed_table_sql(
    key: str, feed: str, year: str, month: str, amount: str
) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY product, year, month, file_name, line_no) AS {key},
               {LOAD_TIME} AS "Timestamp", product AS PRODUCT_id,
               year AS {year}, month AS {month}, amount AS {amount}
        FROM feed_rows
        WHERE feed = '{feed}' AND product IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL"""


def _build_code_table_sql(name: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY code) AS SK_{name.upper()}_id,
               {LOAD_TIME} AS "Timestamp", code AS {name.upper()}_id,
               label AS {name.upper()}_description
        FROM code_list WHERE source_table = '{name}' AND code IS NOT NULL"""


def _build_staff_table_sql(name: str, code_prefix: str) -> str:
    order = f"year NULLS FIRST, sales_staff_code NULLS FIRST, {code_prefix}_code NULLS FIRST"
    return f"""
        SELECT row_number() OVER (ORDER BY {order}) AS SK_{name.title()},
               {LOAD_TIME} AS "Timestamp", year AS YEAR_number,
               sales_staff_code AS SALES_STAFF_id, {code_prefix}_code AS {code_prefix.upper()}_id
        FROM staff_record WHERE source_table = '{name}'"""


_FORECAST_SQL = _build_feed_table_sql(
    "SK_Sales_Forecast",
    "sales_forecast",
    "YEAR_number",
    "MONTH_number",
    "EXPECTED_VOLUME_number",
)
_INVENTORY_SQL = _build_feed_table_sql(
    "SK_Inventory_Level",
    "inventory_level",
    "INVENTORY_YEAR_number",
    "INVENTORY_MONTH_number",
    "INVENTORY_COUNT_number",
)
_PRODUCT_LINK_SQL = _link_expr("PRODUCT_id", "keyed_product")
_SALES_STAFF_LINK_SQL = _link_expr("SALES_STAFF_id", "keyed_staff")
_MANAGER_LINK_SQL = _link_expr("MANAGER_id", "keyed_staff", "SALES_STAFF_id")
_CONTACT_LINK_SQL = _link_expr("RETAILER_CONTACT_id", "keyed_contact")

VALID_RETURN_PREDICATE = f"""return_code IS NOT NULL
    AND {fits("return_date", "date")} AND {fits("return_quantity", "number")}"""

VIEW_CTES = f"""
WITH RECURSIVE
current_orders AS (
    SELECT *, {try_parse_date("order_date")} AS order_day
    FROM ({_select_latest("order_header", "order_number")})),
current_staff AS ({_select_latest("sales_staff", "sales_staff_code")}),
current_contacts AS ({_select_latest("retailer_contact", "retailer_contact_code")}),
current_products AS (
    SELECT p.product_number, p.product_name, t.product_line_code
    FROM ({_select_latest("product", "product_number")}) p
    LEFT JOIN code_list t ON t.source_table = 'product_type' AND t.code = p.product_type_code),
site_rows AS (SELECT DISTINCT * FROM retailer_site WHERE source_db IN ('sales', 'crm')),
sites AS (
    SELECT retailer_site_code, {", ".join(f"max(r.{c}) AS {c}" for c in SITE_COLUMNS)}
    FROM site_rows r GROUP BY retailer_site_code
    HAVING {" AND ".join(f"count(DISTINCT r.{c}) < 2" for c in SITE_COLUMNS)}),
countries AS (
    SELECT code AS country_code, max(label) AS country_en,
           max(language) FILTER (source_table = 'sales_country') AS language,
           max(currency_name) FILTER (source_table = 'sales_country') AS currency_name,
           max(flag_image) FILTER (source_table = 'crm_country') AS flag_image,
           max(sales_territory_code) FILTER (source_table = 'crm_country') AS sales_territory_code,
           max(trial222) FILTER (source_table = 'crm_country') AS trial222
    FROM code_list WHERE source_table IN ('sales_country', 'crm_country')
    GROUP BY code HAVING count(DISTINCT label) < 2),
feed_fields AS (
    SELECT feed, file_name, line_no,
           [if(f IN {NULL_TOKENS}, NULL, f)
            FOR f IN [regexp_replace(p, '(?s)^"(.*)"$', '\\1') FOR p IN parts]] AS fields
    FROM (SELECT *, string_split(line_text, ',') AS parts FROM csv_line)
    WHERE len(parts) = 4 OR (len(parts) = 5 AND parts[5] = '')),
feed_rows AS (
    SELECT feed, file_name, line_no, {typed("p", "id")} AS product, {typed("y", "number")} AS year,
           {typed("m", "number")} AS month, {typed("a", "number")} AS amount
    FROM (SELECT *, feed = 'sales_forecast' AS leads, fields[if(leads, 1, 3)] AS p,
                 fields[if(leads, 2, 1)] AS y, fields[if(leads, 3, 2)] AS m, fields[4] AS a
          FROM feed_fields)
    WHERE {fits("p", "id")} AND {" AND ".join(fits(field, "number") for field in "yma")}),
readings AS (
    SELECT *, year::BIGINT * 12 + month - 1 AS month_no FROM feed_rows
    WHERE product IS NOT NULL AND year IS NOT NULL AND amount IS NOT NULL
      AND month BETWEEN 1 AND 12),
monthly_readings AS (
    SELECT DISTINCT ON (feed, product, month_no) * FROM readings
    ORDER BY feed, product, month_no, file_name DESC, line_no DESC),
keyed_product AS ({_PRODUCT_SQL}),
keyed_staff AS ({_STAFF_SQL}),
keyed_retailer AS ({_RETAILER_SQL}),
keyed_contact AS ({_CONTACT_SQL}),
keyed_details AS ({_ORDER_DETAILS_SQL}),
keyed_orders AS ({_ORDERS_SQL}),
keyed_returns AS ({_RETURNS_SQL}),
stored_Product AS ({_select_with_links("keyed_product")}),
stored_Sales_Staff AS ({_select_with_links("keyed_staff", _MANAGER_LINK_SQL)}),
stored_Retailer AS ({_select_with_links("keyed_retailer")}),
stored_Retailer_Contact AS ({_select_with_links("keyed_contact", _link_expr("RETAILER_id", "keyed_retailer"))}),
stored_Course AS ({_build_code_table_sql("course")}),
stored_Satisfaction_Type AS ({_build_code_table_sql("satisfaction_type")}),
stored_Return_Reason AS ({_build_code_table_sql("return_reason")}),
stored_Orders AS ({_select_with_links("keyed_orders", _SALES_STAFF_LINK_SQL, _CONTACT_LINK_SQL)}),
stored_Order_Details AS ({_select_with_links("keyed_details", _PRODUCT_LINK_SQL)}),
stored_Returns AS ({_select_with_links("keyed_returns")}),
stored_Sales_Target AS ({_select_with_links(f"({_TARGETS_SQL})", _SALES_STAFF_LINK_SQL, _PRODUCT_LINK_SQL)}),
stored_Sales_Forecast AS (SELECT *, {_PRODUCT_LINK_SQL} FROM ({_FORECAST_SQL}) t),
stored_Inventory_Level AS ({_INVENTORY_SQL}),
stored_Training AS ({_build_staff_table_sql("training", "course")}),
stored_Satisfaction AS ({_build_staff_table_sql("satisfaction", "satisfaction_type")}),
lines AS (
    SELECT DISTINCT ORDER_DETAIL_id AS order_detail_code, ORDER_TABLE_id AS order_number,
           PRODUCT_id AS product_number, QUANTITY_number::BIGINT AS quantity,
           UNIT_COST_money AS cost, UNIT_SALE_PRICE_money AS price, arrival AS extracted_at,
           coalesce(QUANTITY_number * UNIT_SALE_PRICE_money, 0)::DECIMAL(38,4) AS revenue
    FROM keyed_details),
dated_lines AS (
    SELECT l.*, o.order_day, o.sales_staff_code, s.retailer_code, s.country_code,
           year(o.order_day) * 12 + month(o.order_day) - 1 AS month_no
    FROM lines l JOIN current_orders o USING (order_number)
    LEFT JOIN sites s USING (retailer_site_code)
    WHERE o.order_day IS NOT NULL),
valid_returns AS (
    SELECT DISTINCT *, {try_parse_date("return_date")} AS return_day FROM returned_item
    WHERE {VALID_RETURN_PREDICATE})
"""
