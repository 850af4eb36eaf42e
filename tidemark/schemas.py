"""Declared schemas of the input tables and of the published outputs.

Inputs are read with these schemas instead of inferring them, so a drifting file fails loudly and the
Parquet reader prunes to exactly the declared columns. Schemas are DDL strings, which every Spark reader
accepts and which need no running session to define.
"""

from __future__ import annotations

# Marketing
CLICK_LOG = (
    "click_id string, created_datetime timestamp, advertiser_id string, affiliate_id bigint, offer_id bigint, "
    "country string, sub5 string, sub6 string, os string, os_version string, uniq string")
CONVERSION_LOG = (
    "conversion_id string, created_datetime timestamp, updated_datetime timestamp, advertiser_id string, "
    "affiliate_id bigint, offer_id bigint, country string, sub5 string, sub6 string, os string, os_version string, "
    "status string, earnings decimal(18,2), payouts decimal(18,2), income decimal(18,2)")
AFFILIATES = (
    "id bigint, login string, manager struct<first_name: string, last_name: string>")
ADVERTISERS = (
    "id string, title string, manager_obj struct<first_name: string, last_name: string>")
OFFER_PAGES = (
    "page_no bigint, fetched_at timestamp, body string")
COUNTRY_REGIONS = (
    "country string, region string")

# Warehouse
STORE_LANDING = (
    "file_name string, line_no int, date_id string, product_id string, store_id string, customer_id string, "
    "quantity_orderded string, order_amount string, discount_amount string, shipping_cost string, "
    "total_amount string")
STORES = (
    "store_id bigint, store_name string, store_type string, store_opening_date date, address string, city string, "
    "state string, country string, region string, manager_name string")
PRODUCTS = (
    "product_id bigint, product_name string, category string, brand string, unit_price decimal(10,2)")
SHOPPERS = (
    "customer_id bigint, first_name string, last_name string, gender string, date_of_birth date, email string, "
    "phone_number string, address string, city string, state string, postal_code string, country string, "
    "loyalty_program_id int")
LOYALTY_PROGRAMS = (
    "loyalty_program_id bigint, program_name string, program_tier string, points_accrued bigint")
STORE_FILES = (
    "delivery_id bigint, file_name string, delivered_at timestamp, content string")

# Sales mart
RAW_SALES = (
    "order_id bigint, customer_id bigint, product_id bigint, quantity bigint, order_date string")

# Broker records (the shape a Kafka source produces)
STREAM_MESSAGES = (
    "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")

TABLES: dict[str, str] = {
    "click_log": CLICK_LOG,
    "conversion_log": CONVERSION_LOG,
    "affiliates": AFFILIATES,
    "advertisers": ADVERTISERS,
    "offer_pages": OFFER_PAGES,
    "country_regions": COUNTRY_REGIONS,
    "store_landing": STORE_LANDING,
    "stores": STORES,
    "products": PRODUCTS,
    "shoppers": SHOPPERS,
    "loyalty_programs": LOYALTY_PROGRAMS,
    "store_files": STORE_FILES,
    "raw_sales": RAW_SALES,
    "stream_messages": STREAM_MESSAGES,
}

# Published warehouse fact and dimensions
FACT_ORDERS = (
    "order_id bigint, date_id int, customer_id bigint, product_id bigint, store_id bigint, quantity_ordered int, "
    "order_amount decimal(10,2), discount_amount decimal(10,2), shipping_cost decimal(10,2), "
    "total_amount decimal(10,2)")
DIM_STORE = (
    "store_id bigint, store_name string, store_type string, store_opening_date date, address string, city string, "
    "state string, zip_code string, country string, region string, manager_name string")
DIM_CUSTOMER = (
    "customer_id bigint, first_name string, last_name string, gender string, date_of_birth date, email string, "
    "address string, city string, state string, zip_code string, country string, loyalty_program_id int")

# Clickstream event fields, all text as the producer sends them
CLICK_EVENT_FIELDS = ["event_id", "user_id", "url", "action", "timestamp", "session_id", "device", "browser"]
LOG_EVENT_FIELDS = ["timestamp", "level", "message"]
