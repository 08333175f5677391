"""The wholesale star schema: seven dimensions, eight fact tables and their foreign keys."""

from pyspark.sql import DataFrame

from starwright.functions.text import full_name
from starwright.plans.model import (
    Input,
    Link,
    Lookup,
    ReconciledSource,
    StarModel,
    Table,
)
from starwright.wholesale.schemas import SCRATCH_COLUMNS
from starwright.wholesale.vocabulary import VOCABULARY

SITES = ReconciledSource(
    "retailer_site",
    key="retailer_site_code",
    sides={"sales": Input("sales.retailer_site"), "crm": Input("crm.retailer_site")},
)

COUNTRIES = ReconciledSource(
    "country",
    key="country_code",
    sides={
        "sales": Input("sales.country", rename={"country": "country_en"}),
        "crm": Input("crm.country"),
    },
)

_COUNTRY_LOOKUP = Lookup(COUNTRIES.name, on="country_code")
_TERRITORY_LOOKUP = Lookup("crm.sales_territory", on="sales_territory_code")

_ADDRESS_COLUMNS = (
    "ADDRESS1_address",
    "ADDRESS2_address",
    "CITY_name",
    "REGION_name",
    "POSTAL_ZONE_code",
)
_MARKET_COLUMNS = (
    "CURRENCY_name",
    "FLAG_image",
    "SALES_TERRITORY_id",
    "TERRITORY_name",
)
_EXTRACT_ORDER = ("extracted_at",)
_FILE_LINE_ORDER = ("file_name", "line_no")


def with_full_name(people: DataFrame) -> DataFrame:
    """Add a `full_name` column derived from `first_name` and `last_name`."""
    return people.withColumn("full_name", full_name("first_name", "last_name"))


PRODUCT = Table(
    "Product",
    source="sales.product",
    dimension=True,
    lookups=(
        Lookup("sales.product_type", on="product_type_code"),
        Lookup("sales.product_line", on="product_line_code"),
    ),
    natural_key=("PRODUCT_id",),
    order_by=_EXTRACT_ORDER,
    columns=(
        "PRODUCT_id",
        "PRODUCT_INTRODUCTION_DATE_date",
        "PRODUCT_PRODUCTION_COST_money",
        "PRODUCT_MARGIN_percentage",
        "PRODUCT_image",
        "LANGUAGE_name",
        "PRODUCT_name",
        "PRODUCT_description",
        "PRODUCT_LINE_id",
        "PRODUCT_LINE_name",
    ),
)

SALES_STAFF = Table(
    "Sales_Staff",
    source="staff.sales_staff",
    dimension=True,
    lookups=(
        Lookup("staff.sales_branch", on="sales_branch_code"),
        _COUNTRY_LOOKUP,
        _TERRITORY_LOOKUP,
    ),
    exclude=SCRATCH_COLUMNS,
    derive=with_full_name,
    natural_key=("SALES_STAFF_id",),
    order_by=_EXTRACT_ORDER,
    columns=(
        "SALES_STAFF_id",
        "FIRST_NAME_name",
        "LAST_NAME_name",
        "POSITION_name",
        "WORK_PHONE_phone",
        "EXTENSION_number",
        "FAX_phone",
        "EMAIL_address",
        "DATE_HIRED_date",
        "SALES_BRANCH_id",
        "MANAGER_id",
        *_ADDRESS_COLUMNS,
        "COUNTRY_id",
        "COUNTRY_name",
        "LANGUAGE_name",
        *_MARKET_COLUMNS,
        "FULL_NAME_name",
    ),
)

RETAILER = Table(
    "Retailer",
    source="crm.retailer",
    dimension=True,
    lookups=(
        Lookup("crm.retailer_headquarters", on="retailer_codemr"),
        Lookup("crm.retailer_type", on="retailer_type_code"),
        Lookup(
            "crm.retailer_segment",
            on="segment_code",
            rename={"language": "segment_language"},
        ),
        Lookup(
            COUNTRIES.name, on="country_code", rename={"language": "country_language"}
        ),
        _TERRITORY_LOOKUP,
    ),
    exclude=SCRATCH_COLUMNS,
    natural_key=("RETAILER_id",),
    order_by=_EXTRACT_ORDER,
    columns=(
        "RETAILER_id",
        "RETAILER_MR_id",
        "COMPANY_name",
        "RETAILER_TYPE_id",
        "RETAILER_name",
        *_ADDRESS_COLUMNS,
        "COUNTRY_id",
        "PHONE_phone",
        "FAX_phone",
        "SEGMENT_code",
        "RETAILER_TYPE_name",
        "SEGMENT_LANGUAGE_code",
        "COUNTRY_name",
        "COUNTRY_LANGUAGE_code",
        *_MARKET_COLUMNS,
    ),
)

RETAILER_CONTACT = Table(
    "Retailer_Contact",
    source="crm.retailer_contact",
    dimension=True,
    lookups=(
        Lookup(SITES.name, on="retailer_site_code"),
        _COUNTRY_LOOKUP,
        _TERRITORY_LOOKUP,
    ),
    exclude=SCRATCH_COLUMNS,
    derive=with_full_name,
    natural_key=("RETAILER_CONTACT_id",),
    order_by=_EXTRACT_ORDER,
    columns=(
        "RETAILER_CONTACT_id",
        "RETAILER_SITE_id",
        "FIRST_NAME_name",
        "LAST_NAME_name",
        "JOB_POSITION_name",
        "EXTENSION_number",
        "FAX_phone",
        "EMAIL_address",
        "GENDER_char",
        "RETAILER_id",
        *_ADDRESS_COLUMNS,
        "COUNTRY_id",
        "ACTIVE_INDICATOR_bool",
        "COUNTRY_name",
        "LANGUAGE_name",
        *_MARKET_COLUMNS,
        "FULL_NAME_name",
    ),
)

COURSE = Table(
    "Course",
    source="staff.course",
    comes_whole=True,
    dimension=True,
    natural_key=("COURSE_id",),
    columns=("COURSE_id", "COURSE_description"),
)

SATISFACTION_TYPE = Table(
    "Satisfaction_Type",
    source="staff.satisfaction_type",
    comes_whole=True,
    dimension=True,
    natural_key=("SATISFACTION_TYPE_id",),
    columns=("SATISFACTION_TYPE_id", "SATISFACTION_TYPE_description"),
)

RETURN_REASON = Table(
    "Return_Reason",
    source="sales.return_reason",
    comes_whole=True,
    dimension=True,
    natural_key=("RETURN_REASON_id",),
    columns=("RETURN_REASON_id", "RETURN_REASON_description"),
)

ORDERS = Table(
    "Orders",
    source="sales.order_header",
    lookups=(Lookup("sales.order_method", on="order_method_code"),),
    # Site and branch are available from the Retailer_Contact and Sales_Staff dimensions.
    exclude=("retailer_site_code", "sales_branch_code"),
    natural_key=("ORDER_TABLE_id",),
    order_by=_EXTRACT_ORDER,
    columns=(
        "ORDER_TABLE_id",
        "RETAILER_name",
        "RETAILER_CONTACT_id",
        "SALES_STAFF_id",
        "ORDER_DATE_date",
        "ORDER_METHOD_id",
        "ORDER_METHOD_name",
    ),
)

ORDER_DETAILS = Table(
    "Order_Details",
    source="sales.order_details",
    natural_key=("ORDER_DETAIL_id",),
    order_by=_EXTRACT_ORDER,
    columns=(
        "ORDER_DETAIL_id",
        "ORDER_TABLE_id",
        "PRODUCT_id",
        "QUANTITY_number",
        "UNIT_COST_money",
        "UNIT_PRICE_money",
        "UNIT_SALE_PRICE_money",
    ),
)

_RETURN_DETAIL_COLUMNS = (
    "RETURN_DATE_date",
    "ORDER_DETAIL_id",
    "RETURN_REASON_id",
    "RETURN_QUANTITY_number",
)

RETURNS = Table(
    "Returns",
    source="sales.returned_item",
    natural_key=("RETURNS_id",),
    # A return code can be duplicated within one extract, so the detail columns break ties.
    order_by=(*_EXTRACT_ORDER, *_RETURN_DETAIL_COLUMNS),
    columns=("RETURNS_id", *_RETURN_DETAIL_COLUMNS),
)

SALES_TARGET = Table(
    "Sales_Target",
    source="sales.sales_target_data",
    comes_whole=True,
    rename={"id": "target_code"},
    drop=("retailer_name",),
    natural_key=("TARGET_id",),
    columns=(
        "TARGET_id",
        "SALES_STAFF_id",
        "SALES_YEAR_number",
        "SALES_PERIOD_number",
        "PRODUCT_id",
        "SALES_TARGET_number",
        "RETAILER_id",
    ),
)

SALES_FORECAST = Table(
    "Sales_Forecast",
    source="sales_forecast",
    comes_whole=True,
    natural_key=("PRODUCT_id", "YEAR_number", "MONTH_number"),
    order_by=_FILE_LINE_ORDER,
    trace=("line_text",),
    columns=("PRODUCT_id", "YEAR_number", "MONTH_number", "EXPECTED_VOLUME_number"),
)

_INVENTORY_KEY = ("PRODUCT_id", "INVENTORY_YEAR_number", "INVENTORY_MONTH_number")

INVENTORY_LEVEL = Table(
    "Inventory_Level",
    source="inventory_level",
    comes_whole=True,
    natural_key=_INVENTORY_KEY,
    order_by=_FILE_LINE_ORDER,
    trace=("line_text",),
    columns=(*_INVENTORY_KEY, "INVENTORY_COUNT_number"),
)

_TRAINING_COLUMNS = ("YEAR_number", "SALES_STAFF_id", "COURSE_id")

TRAINING = Table(
    "Training",
    source="staff.training",
    comes_whole=True,
    order_by=_TRAINING_COLUMNS,
    columns=_TRAINING_COLUMNS,
)

_SATISFACTION_COLUMNS = ("YEAR_number", "SALES_STAFF_id", "SATISFACTION_TYPE_id")

SATISFACTION = Table(
    "Satisfaction",
    source="staff.satisfaction",
    comes_whole=True,
    order_by=_SATISFACTION_COLUMNS,
    columns=_SATISFACTION_COLUMNS,
)

MANAGER_LINK = Link("Sales_Staff", "MANAGER_id", foreign_column="SALES_STAFF_id")

WHOLESALE = StarModel(
    VOCABULARY,
    reconciled=(SITES, COUNTRIES),
    tables=(
        PRODUCT,
        SALES_STAFF,
        RETAILER,
        RETAILER_CONTACT,
        COURSE,
        SATISFACTION_TYPE,
        RETURN_REASON,
        ORDERS,
        ORDER_DETAILS,
        RETURNS,
        SALES_TARGET,
        SALES_FORECAST,
        INVENTORY_LEVEL,
        TRAINING,
        SATISFACTION,
    ),
    links=(
        MANAGER_LINK,
        Link("Retailer_Contact", "RETAILER_id", "Retailer"),
        Link("Orders", "SALES_STAFF_id", "Sales_Staff"),
        Link("Orders", "RETAILER_CONTACT_id", "Retailer_Contact"),
        Link("Order_Details", "PRODUCT_id", "Product"),
        Link("Sales_Target", "SALES_STAFF_id", "Sales_Staff"),
        Link("Sales_Target", "PRODUCT_id", "Product"),
        Link("Sales_Forecast", "PRODUCT_id", "Product"),
    ),
)
