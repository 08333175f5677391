"""DuckDB SQL queries that compute the expected data quality audit results from the extracts."""

from starwright.loads.sql import LINKS
from starwright.wholesale.schemas import EXTRACTS
from starwright.wholesale.sql import (
    SITE_COLUMNS,
    VIEW_CTES,
    fits,
    is_number,
    typed,
    union_all_sql,
    nan_to_null,
)
from starwright.wholesale.vocabulary import WAREHOUSE_NAMES


def _warehouse_names(table: str) -> dict[str, str]:
    """Map each column of an extract to its warehouse name, or to an empty string if unmapped."""
    names = dict(WAREHOUSE_NAMES)
    if table == "sales_target_data":
        names |= {"id": "TARGET_id", "retailer_name": ""}
    columns = (declaration.split()[0] for declaration in EXTRACTS[table].split(","))
    return {column: names.get(column, "") for column in columns}


_UNKEYED_EXTRACTS = ("staff_record", "csv_line", "code_list")
_COLUMNS = {
    table: _warehouse_names(table)
    for table in EXTRACTS
    if table not in _UNKEYED_EXTRACTS
}
_KEYS = {table: next(iter(columns)) for table, columns in _COLUMNS.items()}
_FACTS = ("order_details", "order_header", "returned_item", "sales_target_data")
_DOUBLE_COLUMNS = ("unit_cost", "unit_price", "unit_sale_price", "sales_target")


def _value(column: str) -> str:
    return nan_to_null(column) if column in _DOUBLE_COLUMNS else column


def _violated_rule(table: str, column: str) -> str:
    value = _value(column)
    suffix = _COLUMNS[table][column].rpartition("_")[2]
    rule = "'too_long'"
    if suffix in ("id", "number", "money", "percentage"):
        in_range = (
            f"TRY_CAST({value} AS DECIMAL(38,20)) BETWEEN -2147483648 AND 2147483647"
        )
        rule = f"""CASE WHEN NOT {is_number(value)} THEN 'not_a_number'
                        WHEN {in_range if suffix == "number" else "false"} THEN 'not_whole'
                        ELSE 'out_of_range' END"""
    null_key = f"{column} IS NULL" if column == _KEYS[table] else "false"
    return f"CASE WHEN {null_key} THEN 'missing_key' WHEN NOT {fits(value, suffix)} THEN {rule} END"


def _failed_columns(table: str) -> str:
    mapped_columns = [column for column, name in _COLUMNS[table].items() if name]
    failures = (
        f"if({_violated_rule(table, c)} IS NULL, NULL, '{c}')" for c in mapped_columns
    )
    return f"concat_ws(',', {', '.join(failures)})"


COLUMN_CHECK_SQL = union_all_sql(
    [
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {ordinal} AS ordinal,
                   nullif('{name}', '') AS warehouse_name,
                   nullif('{name.rpartition("_")[2]}', '') AS suffix, '{name}' != '' AS kept,
                   count({_value(column)}) AS filled_cells
            FROM {table}"""
        for table, columns in _COLUMNS.items()
        for ordinal, (column, name) in enumerate(columns.items(), start=1)
    ]
)

VALUE_VIOLATIONS_SQL = union_all_sql(
    [
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, rule,
                   count(*) AS violations, min({_KEYS[table]}) AS first_key
            FROM (SELECT *, {_violated_rule(table, column)} AS rule FROM {table})
            WHERE rule IS NOT NULL GROUP BY rule"""
        for table, columns in _COLUMNS.items()
        for column, name in columns.items()
        if name
    ]
)

QUARANTINED_FACTS_SQL = union_all_sql(
    [f"""SELECT '{table}' AS table_name, {_KEYS[table]} AS natural_key, failed_columns,
                   len(string_split(failed_columns, ','))::INTEGER AS failed_count
            FROM (SELECT *, {_failed_columns(table)} AS failed_columns FROM {table})
            WHERE failed_columns != ''""" for table in _FACTS]
)

NUMBER_SPELLINGS_SQL = union_all_sql(
    [
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value,
                   count(*) AS occurrences, {fits(column, suffix)} AS fits,
                   if('{suffix}' = 'money', {typed(column, "money")}, NULL) AS as_money,
                   if('{suffix}' = 'percentage', {typed(column, "percentage")}, NULL)
                       AS as_percentage,
                   if('{suffix}' = 'number', {typed(column, "number")}, NULL) AS as_number
            FROM {table} GROUP BY {column}"""
        for table, column, suffix in [
            ("product", "production_cost", "money"),
            ("product", "margin", "percentage"),
            ("sales_staff", "extension", "number"),
            ("retailer_contact", "extension", "number"),
        ]
    ]
)

COLUMN_PROFILE_SQL = union_all_sql(
    [
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
                   coalesce(sum(n), 0)::BIGINT AS row_count,
                   coalesce(max(n) FILTER (v IS NULL), 0) AS missing_count,
                   count(v) AS distinct_count,
                   coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count,
                   min(size)::INTEGER AS min_length, max(size)::INTEGER AS max_length
            FROM (SELECT *, if(typeof(v) = 'VARCHAR', length(v::VARCHAR), NULL) AS size
                  FROM (SELECT {_value(column)} AS v, count(*) AS n FROM {table} GROUP BY v))"""
        for table, columns in _COLUMNS.items()
        for column in columns
    ]
)

EXACT_KEY_COUNTS_SQL = union_all_sql(
    [
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
                   count({column}) AS filled_rows, count(DISTINCT {column}) AS distinct_values
            FROM {table}"""
        for table in _FACTS
        for column, name in _COLUMNS[table].items()
        if name.endswith("_id")
    ]
)

FREQUENT_LINK_KEYS_SQL = union_all_sql(
    [
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS natural_key,
                   count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS filled_rows
            FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
            QUALIFY row_estimate * 100 >= filled_rows"""
        for table, column in [
            ("order_details", "product_number"),
            ("order_header", "sales_staff_code"),
            ("order_header", "retailer_contact_code"),
        ]
    ]
)

REPEATED_KEYS_SQL = union_all_sql(
    [
        f"""SELECT '{table}' AS table_name, {key} AS natural_key, count(*) AS row_count,
                   count(DISTINCT t) AS distinct_rows,
                   count(DISTINCT extracted_at) AS extract_count,
                   CASE WHEN distinct_rows = 1 THEN 'repeat'
                        WHEN distinct_rows > extract_count THEN 'clash' ELSE 'versions' END AS kind
            FROM {table} t WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
        for table, key in _KEYS.items()
        if "extracted_at" in _COLUMNS[table]
    ]
)


def _code_list_subquery(source_table: str) -> str:
    return f"(FROM code_list WHERE source_table = '{source_table}')"


REFERENCE_INTEGRITY_SQL = union_all_sql(
    [
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                   count(*) - count({column}) AS null_rows, count(orphan) AS orphan_rows,
                   count(DISTINCT orphan) AS orphan_keys
            FROM (SELECT {column}, if(EXISTS (FROM {parent} f WHERE f.{parent_key} = t.{column}),
                                      NULL, {column}) AS orphan FROM {table} t)"""
        for table, column, parent, parent_key in [
            ("order_details", "order_number", "order_header", "order_number"),
            (
                "returned_item",
                "order_detail_code",
                "order_details",
                "order_detail_code",
            ),
            (
                "returned_item",
                "return_reason_code",
                _code_list_subquery("return_reason"),
                "code",
            ),
            ("sales_target_data", "retailer_code", "retailer", "retailer_code"),
            ("staff_record", "sales_staff_code", "sales_staff", "sales_staff_code"),
            ("staff_record", "course_code", _code_list_subquery("course"), "code"),
            (
                "staff_record",
                "satisfaction_type_code",
                _code_list_subquery("satisfaction_type"),
                "code",
            ),
        ]
    ]
)

UNDERIVABLE_ORDER_COLUMNS_SQL = VIEW_CTES + union_all_sql(
    [
        f"""SELECT order_number, '{column}' AS column_name, o.{column} AS stated_code,
                   p.{column} AS derived_code,
                   if(p.{column} IS NULL, 'underivable', 'differs') AS finding
            FROM current_orders o LEFT JOIN {lookup_table} p USING ({join_key})
            WHERE o.{column} IS NOT NULL AND o.{column} IS DISTINCT FROM p.{column}"""
        for column, lookup_table, join_key in [
            ("retailer_site_code", "current_contacts", "retailer_contact_code"),
            ("sales_branch_code", "current_staff", "sales_staff_code"),
        ]
    ]
)

_SITES_FULL_JOIN = """(FROM site_rows WHERE source_db = 'sales') s
    FULL JOIN (FROM site_rows WHERE source_db = 'crm') c USING (retailer_site_code)"""

SITE_AGREEMENT_SQL = VIEW_CTES + union_all_sql(
    [
        f"""SELECT '{column}' AS column_name, count(*) FILTER (a = b) AS agreeing,
                   count(*) FILTER (a != b) AS conflicting,
                   count(a) FILTER (b IS NULL) AS sales_only,
                   count(b) FILTER (a IS NULL) AS crm_only,
                   count(*) FILTER (coalesce(a, b) IS NULL) AS neither, conflicting = 0 AS passed
            FROM (SELECT s.{column} AS a, c.{column} AS b FROM {_SITES_FULL_JOIN})"""
        for column in SITE_COLUMNS
    ]
)

CONFLICTING_CELLS_SQL = VIEW_CTES + union_all_sql(
    [
        f"""SELECT 'country' AS entity, s.code AS natural_key, 'label' AS column_name,
                   s.label AS sales_value, c.label AS crm_value
            FROM {_code_list_subquery("sales_country")} s JOIN {_code_list_subquery("crm_country")} c
              ON s.code IS NOT DISTINCT FROM c.code AND s.label != c.label""",
        *(
            f"""SELECT 'retailer_site', retailer_site_code, '{column}',
                       s.{column}::VARCHAR, c.{column}::VARCHAR
                FROM {_SITES_FULL_JOIN} WHERE s.{column} != c.{column}"""
            for column in SITE_COLUMNS
        ),
    ]
)

# DuckDB's levenshtein counts bytes, so each pair is first re-encoded with one byte per character.
SITE_MATCHES_SQL = f"""{VIEW_CTES},
lonely AS (
    SELECT *, translate(trim(address1, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                        'abcdefghijklmnopqrstuvwxyz') AS street
    FROM site_rows QUALIFY count(*) OVER (PARTITION BY retailer_site_code) = 1),
neighbours AS (
    SELECT s.retailer_site_code AS sales_site_code, c.retailer_site_code AS crm_site_code,
           s.street AS a, c.street AS b,
           array_to_string(list_distinct(string_split(a || b, '')), '') AS letters,
           array_to_string([chr(i::INTEGER) FOR i IN range(1, length(letters) + 1)], '') AS bytes
    FROM lonely s JOIN lonely c USING (country_code, postal_zone)
    WHERE s.source_db = 'sales' AND c.source_db = 'crm' AND s.street != '' AND c.street != '')
SELECT sales_site_code, crm_site_code,
       levenshtein(translate(a, letters, bytes), translate(b, letters, bytes))::INTEGER
           AS edit_distance
FROM neighbours WHERE edit_distance <= 2"""

CONTACT_GROUPS_SQL = f"""{VIEW_CTES},
people AS (
    SELECT retailer_contact_code AS code, nullif(fax, '') AS fax, nullif(last_name, '') AS surname,
           nullif(translate(trim(e_mail, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS mail
    FROM current_contacts),
tied AS (
    SELECT a.code, b.code AS other FROM people a JOIN people b USING (mail)
    UNION SELECT a.code, b.code FROM people a JOIN people b USING (fax, surname)),
reach (code, other) AS (
    SELECT code, code FROM people
    UNION SELECT reach.code, tied.other FROM reach JOIN tied ON tied.code = reach.other)
SELECT code AS retailer_contact_code, min(other) AS group_code, count(*) AS group_size
FROM reach GROUP BY code"""


def _join_losses(table: str, source: str, *steps: tuple[str, ...]) -> list[str]:
    """Build one query per join step that counts the rows dropped by that inner join.

    Each step is `(lookup name, join key[, relation])`. The relation defaults to the code list with
    that name.
    """
    queries, from_clause = [], f"{source} s"
    for step_no, (name, key, *override) in enumerate(steps, start=1):
        lookup = override[0] if override else _code_list_subquery(name)
        is_unmatched = (
            f"NOT EXISTS (FROM {lookup} f WHERE f.code IS NOT DISTINCT FROM {key})"
        )
        queries.append(
            f"""SELECT '{table}' AS table_name, {step_no} AS step_no, '{name}' AS lookup_name,
                       count(*) AS rows_in, count(*) FILTER (lost) AS rows_lost,
                       count(*) FILTER (lost AND key IS NULL) AS lost_null_key
                FROM (SELECT {key} AS key, {is_unmatched} AS lost FROM {from_clause})"""
        )
        from_clause += (
            f" JOIN {lookup} j{step_no} ON j{step_no}.code IS NOT DISTINCT FROM {key}"
        )
    return queries


_COUNTRIES = "(SELECT *, country_code AS code FROM countries)"
_SITES = "(SELECT *, retailer_site_code AS code FROM sites)"

_JOIN_LOSSES = union_all_sql(
    _join_losses(
        "Product",
        "product",
        ("product_type", "s.product_type_code"),
        ("product_line", "j1.product_line_code"),
    )
    + _join_losses(
        "Sales_Staff",
        "sales_staff",
        ("sales_branch", "s.sales_branch_code"),
        ("country", "j1.country_code", _COUNTRIES),
        ("sales_territory", "j2.sales_territory_code"),
    )
    + _join_losses(
        "Retailer_Contact",
        "retailer_contact",
        ("retailer_site", "s.retailer_site_code", _SITES),
        ("country", "j1.country_code", _COUNTRIES),
        ("sales_territory", "j2.sales_territory_code"),
    )
    + _join_losses(
        "Retailer",
        "retailer",
        ("retailer_headquarters", "s.retailer_codemr"),
        ("retailer_type", "s.retailer_type_code"),
        ("retailer_segment", "j1.segment_code"),
        ("country", "j1.country_code", _COUNTRIES),
        ("sales_territory", "j4.sales_territory_code"),
    )
    + _join_losses("Orders", "order_header", ("order_method", "s.order_method_code"))
)

JOIN_LOSSES_SQL = VIEW_CTES + _JOIN_LOSSES

UNRESOLVED_LINKS_SQL = VIEW_CTES + union_all_sql(
    [
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS natural_key,
                   count(*) AS waiting_rows,
                   if({column} IN (SELECT {_KEYS[parent.lower()]} FROM {parent.lower()}),
                      'dropped', 'absent') AS cause
            FROM stored_{table} WHERE SK_{column} = 0 GROUP BY {column}"""
        for table, column, parent in LINKS
    ]
)

CONTROL_TOTALS_SQL = f"""{VIEW_CTES},
kept AS (SELECT DISTINCT * EXCLUDE (SK_ORDER_DETAIL_id) FROM stored_Order_Details)
SELECT date_trunc('month', extracted_at)::DATE AS extract_month, count(*) AS source_rows,
       count(ORDER_DETAIL_id) AS stored_rows, source_rows - stored_rows AS rejected_rows,
       true AS balanced, coalesce(sum(QUANTITY_number), 0)::BIGINT AS total_quantity,
       coalesce(sum(QUANTITY_number * UNIT_SALE_PRICE_money), 0) AS revenue,
       coalesce(sum(QUANTITY_number * UNIT_SALE_PRICE_money)
                FILTER (coalesce(SK_PRODUCT_id, 0) = 0), 0) AS unlinked_revenue
FROM order_details LEFT JOIN kept ON ORDER_DETAIL_id = order_detail_code GROUP BY extract_month"""

RETURN_ANOMALIES_SQL = f"""{VIEW_CTES}
SELECT order_detail_code, quantity, count(*) AS return_count,
       coalesce(sum(return_quantity), 0)::BIGINT AS returned_quantity,
       coalesce(returned_quantity > quantity, false) AS over_returned,
       count(*) FILTER (return_day < order_day) AS early_returns
FROM valid_returns JOIN lines USING (order_detail_code)
LEFT JOIN current_orders USING (order_number)
GROUP BY order_detail_code, quantity HAVING over_returned OR early_returns > 0"""

_HEADERS = """('PRODUCT_NUMBER,YEAR,MONTH,EXPECTED_VOLUME', 'sales_forecast'),
    ('INVENTORY_YEAR,INVENTORY_MONTH,PRODUCT_NUMBER,INVENTORY_COUNT', 'inventory_level')"""
_IS_SKIPPED = f"(line_text = '' OR (line_text, feed) IN ({_HEADERS}))"

_TABLE_SOURCES = {
    "Product": "product",
    "Sales_Staff": "sales_staff",
    "Retailer": "retailer",
    "Retailer_Contact": "retailer_contact",
    "Course": _code_list_subquery("course"),
    "Satisfaction_Type": _code_list_subquery("satisfaction_type"),
    "Return_Reason": _code_list_subquery("return_reason"),
    "Orders": "order_header",
    "Order_Details": "order_details",
    "Returns": "returned_item",
    "Sales_Target": "sales_target_data",
    "Sales_Forecast": f"csv_line WHERE feed = 'sales_forecast' AND NOT {_IS_SKIPPED}",
    "Inventory_Level": f"csv_line WHERE feed = 'inventory_level' AND NOT {_IS_SKIPPED}",
    "Training": "staff_record WHERE source_table = 'training'",
    "Satisfaction": "staff_record WHERE source_table = 'satisfaction'",
}

ROW_BALANCE_SQL = f"{VIEW_CTES}, losses AS ({_JOIN_LOSSES})\n" + union_all_sql(
    [
        f"""SELECT '{table}' AS table_name, source_rows, lost_rows,
                   source_rows - lost_rows - stored_rows AS rejected_rows, stored_rows,
                   true AS balanced
            FROM (SELECT (SELECT count(*) FROM {source}) AS source_rows,
                         (SELECT count(*) FROM stored_{table}) AS stored_rows,
                         coalesce(sum(rows_lost), 0)::BIGINT AS lost_rows
                  FROM losses WHERE table_name = '{table}')"""
        for table, source in _TABLE_SOURCES.items()
    ]
)

FEED_FILES_SQL = f"""{VIEW_CTES}
SELECT feed, file_name, count(*) AS line_count, count(*) FILTER ({_IS_SKIPPED}) AS skipped,
       count(*) FILTER (NOT {_IS_SKIPPED} AND w.line_no IS NULL) AS malformed,
       count(w.line_no) FILTER (r.line_no IS NULL) AS unusable,
       count(r.line_no) FILTER (m.line_no IS NULL) AS corrected, count(m.line_no) AS in_force
FROM csv_line LEFT JOIN feed_rows w USING (feed, file_name, line_no)
LEFT JOIN readings r USING (feed, file_name, line_no)
LEFT JOIN monthly_readings m USING (feed, file_name, line_no) GROUP BY feed, file_name"""
