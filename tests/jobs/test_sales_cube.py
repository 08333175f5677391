"""Test the sales cube's shuffle behaviour on a small synthetic star schema."""

from decimal import Decimal

import pytest

from starwright.reports.sales import sales_cube
from tests.support import assert_rows, get_executed_plan, frame

TABLES = {
    "Order_Details": (
        "SK_ORDER_DETAIL_id long, ORDER_DETAIL_id long, ORDER_TABLE_id long, SK_PRODUCT_id long, "
        "QUANTITY_number int, UNIT_SALE_PRICE_money decimal(19,4)",
        [
            (1, 10, 99, 1, 9, Decimal(9)),
            (2, 10, 50, 1, 2, Decimal("1.25")),
            (3, 11, 50, 2, None, Decimal(3)),
            (4, 12, 99, 0, 1, Decimal(4)),
        ],
    ),
    "Orders": (
        "SK_ORDER_TABLE_id long, ORDER_TABLE_id long, SK_SALES_STAFF_id long",
        [(1, 50, 0), (2, 50, 1)],
    ),
    "Sales_Staff": ("SK_SALES_STAFF_id long, TERRITORY_name string", [(1, "North")]),
    "Product": (
        "SK_PRODUCT_id long, PRODUCT_LINE_name string",
        [(1, "Pens"), (2, "Pens")],
    ),
}
EXPECTED_CUBE_ROWS = [
    ("both", "North", "Pens", 2, Decimal("2.5")),
    ("territory", "North", None, 2, Decimal("2.5")),
    ("product_line", None, "Pens", 2, Decimal("2.5")),
    *(
        (grain, None, None, 1, Decimal(4))
        for grain in ("both", "territory", "product_line")
    ),
    ("total", None, None, 3, Decimal("6.5")),
]


@pytest.fixture
def star(spark, warehouse):
    for name, (schema, rows) in TABLES.items():
        warehouse.store(name, frame(spark, schema, rows))
    return warehouse.snapshot()


def shuffles_product_aggregates(cube):
    exchanges = (
        line for line in get_executed_plan(cube).splitlines() if "Exchange hash" in line
    )
    return any("territory" in line and "SK_PRODUCT_id" in line for line in exchanges)


def test_skips_preaggregation_when_products_are_broadcast(star):
    cube = sales_cube(star)
    assert_rows(cube, EXPECTED_CUBE_ROWS)
    assert not shuffles_product_aggregates(cube)


def test_preaggregates_lines_before_joining_large_product_dimension(star, many_tasks):
    cube = sales_cube(star)
    assert_rows(cube, EXPECTED_CUBE_ROWS)
    assert shuffles_product_aggregates(cube)
