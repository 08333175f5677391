"""DuckDB reference queries over the extracts for the incremental load, repair and delivery jobs."""

from starwright.loads.sql import LINKS, TABLES, count_link_cells_sql
from starwright.wholesale.sql import (
    FIRST_LOAD,
    LOAD_TIME,
    VIEW_CTES,
    fits,
    typed,
    union_all_sql,
    nan_to_null,
)

# Each table's stored rows with their `arrival` time, or -infinity if they have no extract time.
ARRIVALS = {
    table: f"(SELECT *, TIMESTAMP '-infinity' AS arrival FROM stored_{table})"
    for table in TABLES
} | {
    "Product": "keyed_product",
    "Sales_Staff": "keyed_staff",
    "Retailer": "keyed_retailer",
    "Retailer_Contact": "keyed_contact",
    "Orders": "keyed_orders",
    "Order_Details": "keyed_details",
    "Returns": "keyed_returns",
}


def get_natural_key(table: str) -> str:
    """Return the natural key column of a table with a single-column key."""
    return TABLES[table][0].removeprefix("SK_")


def _incremental_rows_sql(table: str) -> str:
    """Build a subquery that adds each row's yearly `load_no` and its surrogate `key`."""
    return f"""(
        SELECT *, row_number() OVER (ORDER BY load_no, {TABLES[table][0]}) AS key
        FROM (SELECT *, 1 + (arrival >= TIMESTAMP '2023-01-01')::INT
                          + (arrival >= {FIRST_LOAD})::INT AS load_no FROM {ARRIVALS[table]}))"""


def _link_history_sql(table: str, column: str, foreign_table: str) -> str:
    """Build a query with one row per foreign key cell.

    Each row has the load that resolves the link, the surrogate key it resolves to (`target`) and
    the latest surrogate key of the referenced entity (`newest`).
    """
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, t.key, t.load_no,
               t.{column} AS reference, min(greatest(t.load_no, f.load_no)) FILTER (f.key > 0)
                   AS resolved_in,
               arg_max(f.key, (-greatest(t.load_no, f.load_no), f.key)) AS target,
               max(f.key) AS newest
        FROM {_incremental_rows_sql(table)} t
        LEFT JOIN {_incremental_rows_sql(foreign_table)} f ON f.{get_natural_key(foreign_table)} = t.{column}
        GROUP BY t.key, t.load_no, t.{column}"""


_WITH_INCREMENTAL_LOADS = f"""{VIEW_CTES},
grown AS ({union_all_sql([f"SELECT '{t}' AS table_name, load_no FROM {_incremental_rows_sql(t)}" for t in TABLES])}),
cells AS ({union_all_sql([_link_history_sql(*link) for link in LINKS])}),
steps AS (
    SELECT step::INT AS step, table_name
    FROM range(1, 5) s(step), unnest({list(TABLES)}) t(table_name)),
row_counts AS (
    SELECT step, table_name, count(*) FILTER (load_no = step) AS added,
           count(*) FILTER (load_no <= step) AS held
    FROM steps LEFT JOIN grown USING (table_name) GROUP BY step, table_name),
link_counts AS (
    SELECT step, table_name,
           count(reference) FILTER (load_no <= step) - count(*) FILTER (resolved_in <= step)
               AS links_unresolved,
           coalesce(sum(target) FILTER (resolved_in <= step), 0)::DECIMAL(38,0) AS link_sum,
           count(DISTINCT key) FILTER (load_no < step AND resolved_in = step) AS rows_relinked
    FROM steps LEFT JOIN cells USING (table_name) GROUP BY step, table_name)
"""

INCREMENTAL_STAR_SQL = f"""{_WITH_INCREMENTAL_LOADS}
SELECT step AS load_no, table_name, added AS rows_added, held AS max_key, links_unresolved, link_sum
FROM row_counts JOIN link_counts USING (step, table_name) WHERE step <= 3"""

DELIVERED_INCREMENTS_SQL = f"""{_WITH_INCREMENTAL_LOADS}
SELECT step AS delivery_no, table_name, step = 1 AS created, added AS rows_inserted, rows_relinked,
       held AS stored_rows, links_unresolved, link_sum
FROM row_counts JOIN link_counts USING (step, table_name)"""

STALE_LINKS_SQL = f"""{_WITH_INCREMENTAL_LOADS}
SELECT table_name, column_name, foreign_table, count(key) - count(reference) AS links_null,
       count(reference) - count(target) AS links_unresolved,
       count(*) FILTER (target = newest) AS links_current,
       count(*) FILTER (target < newest) AS links_stale,
       count(DISTINCT target) FILTER (target < newest) AS stale_versions
FROM (VALUES {", ".join(map(str, LINKS[2:]))}) l(table_name, column_name, foreign_table)
LEFT JOIN cells USING (table_name, column_name) GROUP BY table_name, column_name, foreign_table"""


def _sum_over_cells_sql(table: str, expr_template: str, sql_type: str) -> str:
    """Build a subquery summing `expr_template` over all cells, with `{}` as a cell placeholder."""
    column_sums_sql = (
        f"SELECT sum({expr_template.replace('{}', 'COLUMNS(*)')}) FROM stored_{table}"
    )
    return f"(SELECT coalesce(list_sum(list_value(*COLUMNS(*))), 0)::{sql_type} FROM ({column_sums_sql}))"


_CELL_CHECKSUMS = {
    "text_length": ("if(typeof({}) = 'VARCHAR', length({}::VARCHAR), 0)", "BIGINT"),
    "integer_sum": (
        "if(typeof({}) IN ('INTEGER', 'BIGINT'), TRY_CAST({}::VARCHAR AS BIGINT), 0)",
        "DECIMAL(38,0)",
    ),
    "money_sum": (
        "if(typeof({}) = 'DECIMAL(19,4)', TRY_CAST({}::VARCHAR AS DECIMAL(19,4)), 0)",
        "DECIMAL(38,4)",
    ),
}

DELIVERED_STAR_SQL = VIEW_CTES + union_all_sql(
    [f"""SELECT '{table}' AS table_name, count(*) AS stored_rows,
                   {_sum_over_cells_sql(table, "({} IS NULL)::INT", "BIGINT")} AS null_cells,
                   {count_link_cells_sql(table, "= 0")} AS links_unresolved,
                   {", ".join(f"{_sum_over_cells_sql(table, *v)} AS {k}" for k, v in _CELL_CHECKSUMS.items())},
                   max("Timestamp") AS loaded_at
            FROM stored_{table}""" for table in TABLES]
)


def _replay_outcome_sql(
    table: str, source: str, tiebreakers: str, link_columns: list[str], *fields: tuple
) -> str:
    """Build a query for the replay outcome of each rejected row.

    `fields` are (expression, type suffix) pairs, starting with the natural key.
    """
    typed_columns = ", ".join(
        f"{typed(*field)} AS c{i}" for i, field in enumerate(fields)
    )
    is_valid = " AND ".join(
        [f"{fields[0][0]} IS NOT NULL", *(fits(*field) for field in fields)]
    )
    null_check_columns = [f"c{i}" for i in range(len(fields))] + link_columns
    product_id = (
        "product_number" if "product_number" in link_columns else "NULL::BIGINT"
    )
    latest_product_key = f"(SELECT max(SK_PRODUCT_id) FROM keyed_product WHERE PRODUCT_id = {product_id})"
    return f"""
        SELECT '{table}' AS table_name, c0 AS natural_key,
               if(c0 IS NULL, 'held', 'loaded') AS outcome,
               c0 * 0 + (SELECT count(*) FROM stored_{table})
                      + row_number() OVER (ORDER BY c0 NULLS LAST{tiebreakers}) AS surrogate_key,
               if(c0 IS NULL, NULL, TIMESTAMP '2025-07-02') AS "Timestamp",
               c0 * 0 + coalesce({latest_product_key}, {product_id} * 0) AS SK_PRODUCT_id,
               (c0 * 0 + {" + ".join(f"({c} IS NULL)::INT" for c in null_check_columns)})::INT AS null_cells
        FROM (SELECT *, {typed_columns} FROM {source} WHERE NOT ({is_valid}))"""


REPLAYED_ROWS_SQL = VIEW_CTES + union_all_sql(
    [
        _replay_outcome_sql(
            "Order_Details",
            "order_details",
            "",
            ["product_number"],
            *(
                (name, "id")
                for name in ("order_detail_code", "order_number", "product_number")
            ),
            ("quantity", "number"),
            *(
                (nan_to_null(f"unit_{name}"), "money")
                for name in ("cost", "price", "sale_price")
            ),
        ),
        _replay_outcome_sql(
            "Returns",
            "returned_item",
            ", extracted_at, c1 NULLS FIRST, c2 NULLS FIRST, c3 NULLS FIRST, c4 NULLS FIRST",
            [],
            ("return_code", "id"),
            ("return_date", "date"),
            ("order_detail_code", "id"),
            ("return_reason_code", "id"),
            ("return_quantity", "number"),
        ),
        _replay_outcome_sql(
            "Sales_Target",
            "sales_target_data",
            "",
            ["sales_staff_code", "product_number"],
            *(
                (c, "id")
                for c in ("id", "sales_staff_code", "product_number", "retailer_code")
            ),
            *(
                (c, "number")
                for c in ("sales_year", "sales_period", nan_to_null("sales_target"))
            ),
        ),
    ]
)

COMPLETED_PRODUCTS_SQL = f"""{VIEW_CTES},
versions AS (
    SELECT *, if(arrival < {FIRST_LOAD}, 1, 2) AS load_no,
           SK_PRODUCT_id = min(SK_PRODUCT_id) OVER (PARTITION BY PRODUCT_id) AS is_first
    FROM keyed_product),
named AS (
    SELECT PRODUCT_id, if(arrival < {FIRST_LOAD}, 1, 2) AS load_no, count(*) AS line_count
    FROM keyed_details WHERE PRODUCT_id IS NOT NULL GROUP BY ALL),
placeholders AS (
    SELECT PRODUCT_id, min(load_no) AS load_no FROM named n
    WHERE NOT EXISTS (FROM versions v WHERE v.PRODUCT_id = n.PRODUCT_id AND v.load_no <= n.load_no)
    GROUP BY PRODUCT_id),
members AS (
    SELECT coalesce(p.PRODUCT_id, v.PRODUCT_id) AS product, coalesce(p.load_no, v.load_no) AS added,
           CASE WHEN p.load_no IS NULL THEN 'regular' WHEN v.load_no IS NULL THEN 'inferred'
                ELSE 'completed' END AS member_state,
           v.SK_PRODUCT_id AS version,
           row_number() OVER (ORDER BY added, p.load_no IS NOT NULL, product, version) AS key
    FROM versions v FULL JOIN placeholders p ON p.PRODUCT_id = if(is_first, v.PRODUCT_id, NULL)),
uses AS (
    SELECT (SELECT max(key) FROM members WHERE product = PRODUCT_id AND added <= load_no) AS key,
           line_count
    FROM named)
SELECT key AS SK_PRODUCT_id, if(added = 1, {FIRST_LOAD}, {LOAD_TIME}) AS "Timestamp",
       product AS PRODUCT_id, p.* EXCLUDE (SK_PRODUCT_id, "Timestamp", PRODUCT_id), member_state,
       (SELECT coalesce(sum(line_count), 0)::BIGINT FROM uses WHERE uses.key = m.key) AS detail_rows
FROM members m LEFT JOIN stored_Product p ON p.SK_PRODUCT_id = version"""
