"""Column name mapping for the wholesale warehouse."""

from starwright.operators.vocabulary import ColumnMapping

# Maps source column names to warehouse column names, in alphabetical order.
WAREHOUSE_NAMES = {
    "active_indicator": "ACTIVE_INDICATOR_bool",
    "address1": "ADDRESS1_address",
    "address2": "ADDRESS2_address",
    "city": "CITY_name",
    "company_name": "COMPANY_name",
    "country_code": "COUNTRY_id",
    "country_en": "COUNTRY_name",
    "country_language": "COUNTRY_LANGUAGE_code",
    "course_code": "COURSE_id",
    "course_description": "COURSE_description",
    "currency_name": "CURRENCY_name",
    "date_hired": "DATE_HIRED_date",
    "description": "PRODUCT_description",
    "e_mail": "EMAIL_address",
    "email": "EMAIL_address",
    "expected_volume": "EXPECTED_VOLUME_number",
    "extension": "EXTENSION_number",
    "fax": "FAX_phone",
    "first_name": "FIRST_NAME_name",
    "flag_image": "FLAG_image",
    "full_name": "FULL_NAME_name",
    "gender": "GENDER_char",
    "introduction_date": "PRODUCT_INTRODUCTION_DATE_date",
    "inventory_count": "INVENTORY_COUNT_number",
    "inventory_month": "INVENTORY_MONTH_number",
    "inventory_year": "INVENTORY_YEAR_number",
    "job_position_en": "JOB_POSITION_name",
    "language": "LANGUAGE_name",
    "last_name": "LAST_NAME_name",
    "manager_code": "MANAGER_id",
    "margin": "PRODUCT_MARGIN_percentage",
    "month": "MONTH_number",
    "order_date": "ORDER_DATE_date",
    "order_detail_code": "ORDER_DETAIL_id",
    "order_method_code": "ORDER_METHOD_id",
    "order_method_en": "ORDER_METHOD_name",
    "order_number": "ORDER_TABLE_id",
    "phone": "PHONE_phone",
    "position_en": "POSITION_name",
    "postal_zone": "POSTAL_ZONE_code",
    "product_image": "PRODUCT_image",
    "product_line_code": "PRODUCT_LINE_id",
    "product_line_en": "PRODUCT_LINE_name",
    "product_name": "PRODUCT_name",
    "product_number": "PRODUCT_id",
    "production_cost": "PRODUCT_PRODUCTION_COST_money",
    "quantity": "QUANTITY_number",
    "region": "REGION_name",
    "retailer_code": "RETAILER_id",
    "retailer_codemr": "RETAILER_MR_id",
    "retailer_contact_code": "RETAILER_CONTACT_id",
    "retailer_name": "RETAILER_name",
    "retailer_site_code": "RETAILER_SITE_id",
    "retailer_type_code": "RETAILER_TYPE_id",
    "retailer_type_en": "RETAILER_TYPE_name",
    "return_code": "RETURNS_id",
    "return_date": "RETURN_DATE_date",
    "return_description_en": "RETURN_REASON_description",
    "return_quantity": "RETURN_QUANTITY_number",
    "return_reason_code": "RETURN_REASON_id",
    "sales_branch_code": "SALES_BRANCH_id",
    "sales_period": "SALES_PERIOD_number",
    "sales_staff_code": "SALES_STAFF_id",
    "sales_target": "SALES_TARGET_number",
    "sales_territory_code": "SALES_TERRITORY_id",
    "sales_year": "SALES_YEAR_number",
    "satisfaction_type_code": "SATISFACTION_TYPE_id",
    "satisfaction_type_description": "SATISFACTION_TYPE_description",
    "segment_code": "SEGMENT_code",
    "segment_language": "SEGMENT_LANGUAGE_code",
    "target_code": "TARGET_id",
    "territory_name_en": "TERRITORY_name",
    "unit_cost": "UNIT_COST_money",
    "unit_price": "UNIT_PRICE_money",
    "unit_sale_price": "UNIT_SALE_PRICE_money",
    "work_phone": "WORK_PHONE_phone",
    "year": "YEAR_number",
}

VOCABULARY = ColumnMapping(WAREHOUSE_NAMES)
