"""Schemas for the wholesale source data: Parquet extracts, databases and CSV feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql.types import StructField, StructType

_ADDRESS_DDL = (
    "address1 string, address2 string, city string, region string, postal_zone string"
)

# DDL schemas of the Parquet extracts. If a table has a natural key, it is the first column.
EXTRACTS = {
    "order_details": """
        order_detail_code bigint, order_number bigint, product_number bigint, quantity bigint,
        unit_cost double, unit_price double, unit_sale_price double, extracted_at timestamp_ntz""",
    "order_header": """
        order_number bigint, retailer_name string, retailer_site_code bigint,
        retailer_contact_code bigint, sales_staff_code bigint, sales_branch_code bigint,
        order_date string, order_method_code bigint, extracted_at timestamp_ntz""",
    "returned_item": """
        return_code bigint, return_date string, order_detail_code bigint,
        return_reason_code bigint, return_quantity bigint, extracted_at timestamp_ntz""",
    "sales_target_data": """
        id bigint, sales_staff_code bigint, sales_year int, sales_period int, retailer_name string,
        product_number bigint, sales_target double, retailer_code bigint""",
    "product": """
        product_number bigint, introduction_date string, product_type_code bigint,
        production_cost string, margin string, product_image string, language string,
        product_name string, description string, extracted_at timestamp_ntz""",
    "sales_staff": """
        sales_staff_code bigint, first_name string, last_name string, position_en string,
        work_phone string, extension string, fax string, email string, date_hired string,
        sales_branch_code bigint, manager_code bigint, extracted_at timestamp_ntz""",
    "retailer": """
        retailer_code bigint, retailer_codemr bigint, company_name string,
        retailer_type_code bigint, trial219 string, extracted_at timestamp_ntz""",
    "retailer_contact": """
        retailer_contact_code bigint, retailer_site_code bigint, first_name string,
        last_name string, job_position_en string, extension string, fax string, e_mail string,
        gender string, extracted_at timestamp_ntz""",
    "retailer_site": f"""
        retailer_site_code bigint, source_db string, retailer_code bigint, {_ADDRESS_DDL},
        country_code bigint, active_indicator int""",
    "staff_record": """
        source_table string, year int, sales_staff_code bigint, course_code bigint,
        satisfaction_type_code bigint""",
    "csv_line": "file_name string, line_no int, feed string, line_text string",
    "code_list": f"""
        source_table string, code bigint, label string, product_line_code bigint,
        country_code bigint, sales_territory_code bigint, segment_code bigint, language string,
        currency_name string, flag_image string, {_ADDRESS_DDL}, phone string, fax string,
        trial222 string""",
}

# Columns left behind by trial software in the source systems. They hold no useful data.
SCRATCH_COLUMNS = ("trial219", "trial222")

# Field names of each CSV feed, in file order.
FEEDS = {
    "sales_forecast": ("product_number", "year", "month", "expected_volume"),
    "inventory_level": (
        "inventory_year",
        "inventory_month",
        "product_number",
        "inventory_count",
    ),
}

# The (year, month, quantity) field names of each feed.
READING_FIELDS = {
    "sales_forecast": ("year", "month", "expected_volume"),
    "inventory_level": ("inventory_year", "inventory_month", "inventory_count"),
}


@cache
def extract_schema(name: str) -> StructType:
    """Return the declared schema of an extract."""
    return StructType.fromDDL(EXTRACTS[name])


@dataclass(frozen=True)
class DatabaseTable:
    """Maps an operational database table to the extract that stores it.

    If the extract holds several tables, `part` is the discriminator column and value for this one.
    `columns` maps source column names to extract column names, and is empty if they are the same.
    """

    extract: str
    part: tuple[str, str] | None = None
    columns: Mapping[str, str] = field(default_factory=dict)

    def extract_columns(self) -> dict[str, str]:
        """Return the mapping from source column names to extract column names."""
        names = extract_schema(self.extract).names
        discriminator = self.part and self.part[0]
        return dict(self.columns) or {
            name: name for name in names if name != discriminator
        }

    def schema(self) -> StructType:
        """Return the schema of the source table."""
        extract = extract_schema(self.extract)
        columns = self.extract_columns().items()
        return StructType(
            [StructField(name, extract[alias].dataType) for name, alias in columns]
        )


def _code_list_table(
    name: str, code: str, label: str | None, *extras: str
) -> DatabaseTable:
    columns = (
        {code: "code"} | ({label: "label"} if label else {}) | dict(zip(extras, extras))
    )
    return DatabaseTable("code_list", ("source_table", name), columns)


def _staff_record_table(name: str, code: str) -> DatabaseTable:
    columns = ("year", "sales_staff_code", code)
    return DatabaseTable(
        "staff_record", ("source_table", name), dict(zip(columns, columns))
    )


_ADDRESS_COLUMNS = (
    "address1",
    "address2",
    "city",
    "region",
    "postal_zone",
    "country_code",
)

# Tables of the sales, staff and CRM databases, keyed by `<database>.<table>`.
DATABASE_TABLES = {
    "sales.country": _code_list_table(
        "sales_country", "country_code", "country", "language", "currency_name"
    ),
    "sales.order_details": DatabaseTable("order_details"),
    "sales.order_header": DatabaseTable("order_header"),
    "sales.order_method": _code_list_table(
        "order_method", "order_method_code", "order_method_en"
    ),
    "sales.product": DatabaseTable("product"),
    "sales.product_line": _code_list_table(
        "product_line", "product_line_code", "product_line_en"
    ),
    "sales.product_type": _code_list_table(
        "product_type", "product_type_code", None, "product_line_code"
    ),
    "sales.retailer_site": DatabaseTable("retailer_site", ("source_db", "sales")),
    "sales.return_reason": _code_list_table(
        "return_reason", "return_reason_code", "return_description_en"
    ),
    "sales.returned_item": DatabaseTable("returned_item"),
    "sales.sales_target_data": DatabaseTable("sales_target_data"),
    "staff.course": _code_list_table("course", "course_code", "course_description"),
    "staff.sales_branch": _code_list_table(
        "sales_branch", "sales_branch_code", None, *_ADDRESS_COLUMNS
    ),
    "staff.sales_staff": DatabaseTable("sales_staff"),
    "staff.satisfaction": _staff_record_table("satisfaction", "satisfaction_type_code"),
    "staff.satisfaction_type": _code_list_table(
        "satisfaction_type", "satisfaction_type_code", "satisfaction_type_description"
    ),
    "staff.training": _staff_record_table("training", "course_code"),
    "crm.country": _code_list_table(
        "crm_country",
        "country_code",
        "country_en",
        "flag_image",
        "sales_territory_code",
        "trial222",
    ),
    "crm.retailer": DatabaseTable("retailer"),
    "crm.retailer_contact": DatabaseTable("retailer_contact"),
    "crm.retailer_headquarters": _code_list_table(
        "retailer_headquarters",
        "retailer_codemr",
        "retailer_name",
        *_ADDRESS_COLUMNS,
        "phone",
        "fax",
        "segment_code",
        "trial222",
    ),
    "crm.retailer_segment": _code_list_table(
        "retailer_segment", "segment_code", None, "language", "trial222"
    ),
    "crm.retailer_site": DatabaseTable("retailer_site", ("source_db", "crm")),
    "crm.retailer_type": _code_list_table(
        "retailer_type", "retailer_type_code", "retailer_type_en", "trial222"
    ),
    "crm.sales_territory": _code_list_table(
        "sales_territory", "sales_territory_code", "territory_name_en", "trial222"
    ),
}
