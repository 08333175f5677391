"""Generate a copy of the extracts with injected dirty data that still meets their key constraints."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

# All values below are synthetic: each is an edge case for a parsing or type validation rule.
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "None",
        "NA",
        "n/a",
        "nan",
        " x ",
        "a\r\nb",
        '"',
        'a,"b"\\',
        "a\x00b",
        "İ",
    ),
    *(
        " 48 ",
        "48.0",
        "48.5",
        "-0",
        "0",
        "-0.5",
        "-0.00005",
        "1e3",
        "+5",
        ".5",
        "5.",
        "48\n",
    ),
    *(
        "0.99999999999949",
        "0.9999999999995",
        "999999999999999.99994",
        "999999999999999.99995",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648.0",
        "2147483647.5",
        "0" * 50 + "7",
        "1" + "0" * 45,
    ),
    *("\U0001f600", "\U0001f600" * 80, "\U0001f600" * 81, "é", "é", "４８"),
    *(
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "2024-1-01",
        "2024-01-01\n",
        "1999-12-31",
    ),
]
EDGE_CASE_INTS = [0, -1, 1, 2**31 - 1, -(2**31)]
EDGE_CASE_VALUES_BY_TYPE = {
    pa.string(): EDGE_CASE_STRINGS,
    pa.int32(): EDGE_CASE_INTS,
    pa.int64(): [*EDGE_CASE_INTS, 2**31, 2**53 + 1, 2**63 - 1, -(2**63)],
    pa.float64(): [
        *(
            0.0,
            -0.0,
            float("nan"),
            float("inf"),
            float("-inf"),
            1e300,
            1e15,
            999999999999999.9,
        ),
        *(
            1.00005,
            2.00015,
            -1.23455,
            1e-7,
            5e-5,
            48.0,
            48.5,
            2147483647.5,
            123456789012.3456,
        ),
    ],
}
EDGE_CASE_FEED_LINES = [
    *(
        '1001,2023,5,"7"',
        '"",2023,5,7',
        '1001,2023,5,"',
        '1001,2023,5,7,""',
        '1001,2023,5,""7""',
    ),
    *(
        "2023,12,1001,0",
        "2024,1,1001,0",
        "2024,2,1001,-3,",
        "-5,12,1001,0",
        "-4,1,1001,0",
    ),
    *("2147483647,12,1001,0", f"2023,5,{2**63 - 1},2147483647", f"2023,5,{2**63},1"),
    *(
        "",
        ",,,",
        ",,,,",
        "1001,2023,5,7,,",
        "1001,2023,5, NA",
        "2023;5;1001;4",
        "2023,5,1001,4\n",
    ),
    ' 2023 ,"5",1001.00,#N/A N/A',
]

# Key columns are never corrupted, because rows that share a key must remain exact duplicates.
KEY_COLUMNS_BY_TABLE = {
    "order_details": ["order_detail_code"],
    "order_header": ["order_number", "extracted_at"],
    "product": ["product_number", "extracted_at"],
    "sales_staff": ["sales_staff_code", "extracted_at"],
    "retailer": ["retailer_code", "extracted_at"],
    "retailer_contact": ["retailer_contact_code", "extracted_at"],
    "retailer_site": ["retailer_site_code", "source_db"],
    "returned_item": [],
    "staff_record": [],
    "lineitem": [],
    "sales_target_data": ["id"],
    "csv_line": ["file_name", "line_no"],
    "code_list": ["source_table", "code"],
    "orders": ["o_orderkey"],
    "customer": ["c_custkey"],
    "nation": ["n_nationkey", "n_name", "n_regionkey"],
    "region": ["r_regionkey", "r_name"],
}
NON_NULLABLE_COLUMNS = {"extracted_at", "source_table", "feed", "l_orderkey"}
TABLES_WITHOUT_DUPLICATES = {"sales_target_data", "csv_line", "code_list"}
TABLES_WITHOUT_DUPLICATES |= {"orders", "customer", "nation", "region"}
FILES_PER_TABLE = 3


def write_dirty_copy(source_dir, target_dir):
    """Write a dirty copy of each table as a directory of Parquet files with rows in random order."""
    rng = random.Random(7)
    for name, key_columns in KEY_COLUMNS_BY_TABLE.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if key_columns:
            rows = list(
                {
                    tuple(row[column] for column in key_columns): row for row in rows
                }.values()
            )
        if "extracted_at" in key_columns:
            rows += _generate_extra_versions(rows, key_columns[0], rng)
        for field in table.schema:
            if field.name not in NON_NULLABLE_COLUMNS.union(key_columns):
                _corrupt_column(rows, field, 0.01 if name == "code_list" else 0.05, rng)
        if name not in TABLES_WITHOUT_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[5]] * (len(rows) // 2)
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(FILES_PER_TABLE):
            part_table = pa.Table.from_pylist(rows[part::FILES_PER_TABLE], table.schema)
            pq.write_table(part_table, table_dir / f"part-{part}.parquet")


def _generate_extra_versions(rows, key, rng):
    start = datetime(2023, 12, 25, 1)
    step = timedelta(hours=7, microseconds=1)
    hot_key_rows = [
        rng.choice(rows[:6]) | {key: rows[3][key], "extracted_at": start + step * i}
        for i in range(1, 61)
    ]
    cutoff_row = rows[9] | {"extracted_at": datetime(2024, 1, 1)}
    dst_gap_row = rows[10] | {"extracted_at": datetime(2024, 3, 10, 2, 30)}
    boundary_key_rows = [
        rng.choice(rows) | {key: value} for value in (2**63 - 1, -(2**63), -1)
    ]
    return [*hot_key_rows, cutoff_row, dst_gap_row, *boundary_key_rows]


def _corrupt_column(rows, field, fraction, rng):
    edge_cases = (
        EDGE_CASE_FEED_LINES
        if field.name == "line_text"
        else EDGE_CASE_VALUES_BY_TYPE.get(field.type, [None])
    )
    missing_value = "" if field.name == "line_text" else None
    for row in rng.sample(rows, round(len(rows) * fraction)):
        sampled_value = rng.choice(rows)[field.name]
        row[field.name] = rng.choice(
            [missing_value, sampled_value, *rng.choices(edge_cases, k=4)]
        )
