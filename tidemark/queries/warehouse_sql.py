"""Expected-result SQL (DuckDB dialect) for the warehouse queries, used to test them.

Each constant computes what the query of the same name in :mod:`tidemark.queries.warehouse` returns with
its default parameters, over the input tables registered as views under their own names.
"""

from __future__ import annotations

from tidemark.queries.warehouse import (AS_OF, CALENDAR_END, CALENDAR_START, SLICE_CATEGORIES, SLICE_FROM,
                                        SLICE_REGIONS, SLICE_TO, TOP_N, YEAR)

_WS = "E' \\t\\n\\r\\f\\v'"
_DEC = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _int(col: str, type_name: str = "BIGINT") -> str:
    t = f"trim({col}, {_WS})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {type_name}) END"


def _money(col: str) -> str:
    t = f"trim({col}, {_WS})"
    return f"CASE WHEN regexp_full_match({t}, {_DEC}) THEN TRY_CAST({t} AS DECIMAL(10,2)) END"


def _date(col: str) -> str:
    t = f"trim({col}, {_WS})"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END"


_FIELDS = ["date_id", "product_id", "store_id", "customer_id", "quantity_orderded", "order_amount",
           "discount_amount", "shipping_cost", "total_amount"]

LANDING_CTES = f"""
dedup AS (SELECT DISTINCT ON (file_name, line_no) * FROM store_landing),
parsed AS (
  SELECT *, {_date('date_id')} AS p_date, {_int('product_id')} AS p_product, {_int('store_id')} AS p_store,
         {_int('customer_id')} AS p_customer, {_int('quantity_orderded', 'INTEGER')} AS p_quantity,
         {_money('order_amount')} AS p_amount, {_money('discount_amount')} AS p_discount,
         {_money('shipping_cost')} AS p_shipping, {_money('total_amount')} AS p_total
  FROM dedup
),
validated AS (
  SELECT *, CASE WHEN p_date IS NULL THEN 'date_id' WHEN p_product IS NULL THEN 'product_id'
                 WHEN p_store IS NULL THEN 'store_id' WHEN p_customer IS NULL THEN 'customer_id'
                 WHEN p_quantity IS NULL THEN 'quantity_orderded' WHEN p_amount IS NULL THEN 'order_amount'
                 WHEN p_discount IS NULL THEN 'discount_amount' WHEN p_shipping IS NULL THEN 'shipping_cost'
                 WHEN p_total IS NULL THEN 'total_amount' END AS reason
  FROM parsed
),
fact AS (
  SELECT file_name, line_no, CAST(strftime(p_date, '%Y%m%d') AS INTEGER) AS date_id, p_product AS product_id,
         p_store AS store_id, p_customer AS customer_id, p_quantity AS quantity_ordered, p_amount AS order_amount,
         p_discount AS discount_amount, p_shipping AS shipping_cost, p_total AS total_amount, p_date AS order_date
  FROM validated WHERE reason IS NULL
)"""


def _with(select: str, extra: str = "") -> str:
    return f"WITH {LANDING_CTES}{extra}\n{select}"


_FACT_COLS = ("file_name, line_no, date_id, product_id, store_id, customer_id, quantity_ordered, order_amount, "
              "discount_amount, shipping_cost, total_amount")

LOAD_STORE_LANDING_SQL = _with(f"SELECT {_FACT_COLS} FROM fact")

LANDING_QUARANTINE_SQL = _with(
    f"SELECT file_name, line_no, reason, {', '.join(_FIELDS)} FROM validated WHERE reason IS NOT NULL")

ASSIGN_ORDER_KEYS_SQL = _with(
    "SELECT row_number() OVER (ORDER BY date_id, store_id, file_name, line_no) AS order_id, file_name, line_no "
    "FROM fact")

LANDING_AMOUNT_AUDIT_SQL = _with("""
SELECT * FROM (
  SELECT file_name, line_no, order_amount, discount_amount, shipping_cost, total_amount,
         CAST(total_amount - (order_amount - discount_amount - shipping_cost) AS DECIMAL(13,2)) AS difference
  FROM fact)
WHERE abs(difference) > 0.01""")

CORRECT_ORDER_DATES_SQL = _with("""
SELECT f.file_name, f.line_no, f.store_id, f.order_date AS original_date,
       CASE WHEN s.store_opening_date IS NOT NULL AND f.order_date < s.store_opening_date
            THEN s.store_opening_date ELSE f.order_date END AS order_date,
       CAST(strftime(CASE WHEN s.store_opening_date IS NOT NULL AND f.order_date < s.store_opening_date
            THEN s.store_opening_date ELSE f.order_date END, '%Y%m%d') AS INTEGER) AS date_id,
       coalesce(f.order_date < s.store_opening_date, FALSE) AS corrected
FROM fact f LEFT JOIN stores s ON f.store_id = s.store_id""")

_CLEAN = "translate(address, E',\\r\\n', '   ')"

CONFORM_STORE_DIMENSION_SQL = f"""
SELECT store_id, store_name, store_type, store_opening_date, {_CLEAN} AS address, city, state,
       CAST(NULL AS VARCHAR) AS zip_code, country, region, manager_name
FROM stores"""

CONFORM_SHOPPER_DIMENSION_SQL = f"""
SELECT customer_id, first_name, last_name, gender, date_of_birth, email, {_CLEAN} AS address, city, state,
       postal_code AS zip_code, country, loyalty_program_id
FROM shoppers"""

BURST_SALES_BY_STORE_DAY_SQL = _with("SELECT store_id, date_id, count(*) AS row_count FROM fact GROUP BY ALL")

FACT_ORPHAN_KEYS_SQL = _with(f"""
SELECT 'product' AS relation, product_id AS key_value, count(*) AS rows FROM fact
WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'store', store_id, count(*) FROM fact
WHERE store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'customer', customer_id, count(*) FROM fact
WHERE customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'date', date_id, count(*) FROM fact
WHERE order_date NOT BETWEEN DATE '{CALENDAR_START.isoformat()}' AND DATE '{CALENDAR_END.isoformat()}' GROUP BY 2""")

_LENGTHS = {"first_name": 50, "last_name": 50, "city": 50, "state": 50, "country": 50, "category": 50,
            "brand": 50, "store_type": 50, "gender": 10, "zip_code": 10, "email": 100, "store_name": 100,
            "product_name": 100, "manager_name": 100, "address": 255}


def _constraint_sql(table: str, source: str, columns: list[str], key: str | None, money: list[str]) -> str:
    parts = []
    if key:
        parts.append(f"SELECT '{table}' AS table_name, '{key}' AS column_name, 'null_key' AS \"check\", "
                     f"count(*) FILTER (WHERE {key} IS NULL) AS violations FROM {source}")
        parts.append(f"SELECT '{table}', '{key}', 'repeated_key', coalesce(sum(n), 0) FROM "
                     f"(SELECT count(*) AS n FROM {source} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)")
    for c in columns:
        if c in _LENGTHS:
            parts.append(f"SELECT '{table}', '{c}', 'too_long', count(*) FILTER (WHERE length({c}) > {_LENGTHS[c]}) "
                         f"FROM {source}")
    for m in money:
        parts.append(f"SELECT '{table}', '{m}', 'decimal_overflow', count(*) FILTER (WHERE abs({m}) > 99999999.99) "
                     f"FROM {source}")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _with(
    "SELECT table_name, column_name, \"check\", CAST(violations AS BIGINT) AS violations FROM (\n"
    + _constraint_sql("conform_store_dimension", "dim_store", ["store_name", "store_type", "address", "city", "state", "zip_code",
                                         "country", "manager_name"], "store_id", [])
    + "\nUNION ALL\n"
    + _constraint_sql("conform_shopper_dimension", "dim_customer", ["first_name", "last_name", "gender", "email", "address", "city",
                                               "state", "zip_code", "country"], "customer_id", [])
    + "\nUNION ALL\n"
    + _constraint_sql("products", "products", ["product_name", "category", "brand"], "product_id", ["unit_price"])
    + "\nUNION ALL\n"
    + _constraint_sql("load_store_landing", "fact", [], None, ["order_amount", "discount_amount", "shipping_cost", "total_amount"])
    + ") WHERE violations > 0",
    extra=",\n" + f"dim_store AS ({CONFORM_STORE_DIMENSION_SQL}),\ndim_customer AS ({CONFORM_SHOPPER_DIMENSION_SQL})")

STAR_CTE = """,
star AS (
  SELECT f.file_name, f.line_no, f.order_date, p.product_name, p.category, s.store_type, s.region,
         c.loyalty_program_id, f.quantity_ordered, f.order_amount, f.total_amount
  FROM fact f JOIN products p ON f.product_id = p.product_id JOIN stores s ON f.store_id = s.store_id
  JOIN shoppers c ON f.customer_id = c.customer_id
)"""

STAR_JOIN_ORDERS_SQL = _with("SELECT * FROM star", STAR_CTE)

SLICE_STORE_SALES_SQL = _with(
    f"SELECT * FROM star WHERE order_date BETWEEN DATE '{SLICE_FROM.isoformat()}' AND DATE '{SLICE_TO.isoformat()}' "
    f"AND category IN ({', '.join(repr(c) for c in SLICE_CATEGORIES)}) "
    f"AND region IN ({', '.join(repr(r) for r in SLICE_REGIONS)})", STAR_CTE)

_SPEND = """,
spend AS (
  SELECT f.customer_id, c.first_name, c.last_name, count(*) AS order_count,
         CAST(sum(f.order_amount) AS DECIMAL(20,2)) AS total_spent
  FROM fact f JOIN shoppers c ON f.customer_id = c.customer_id
  GROUP BY f.customer_id, c.first_name, c.last_name
)"""

CUSTOMER_SPEND_SQL = _with("SELECT * FROM spend", _SPEND)

TOP_CUSTOMERS_SQL = _with(
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank, "
    f"customer_id, first_name, last_name, order_count, total_spent FROM spend) WHERE rank <= {TOP_N}", _SPEND)

PRODUCT_PERFORMANCE_SQL = _with(f"""
SELECT p.product_name, p.category, CAST(sum(f.order_amount) AS DECIMAL(20,2)) AS sales_amount,
       count(*) AS order_count
FROM fact f JOIN products p ON f.product_id = p.product_id
WHERE year(f.order_date) = {YEAR}
GROUP BY p.product_name, p.category""")

ORDERS_OVERVIEW_SQL = _with("""
SELECT count(*) AS order_count, CAST(sum(order_amount) AS DECIMAL(20,2)) AS gross_revenue,
       CASE WHEN count(*) = 0 THEN NULL ELSE CAST(sum(order_amount) AS DOUBLE) / count(*) END AS avg_order_value,
       count(DISTINCT customer_id) AS distinct_customers,
       CAST(sum(discount_amount) AS DECIMAL(20,2)) AS total_discount,
       CAST(sum(shipping_cost) AS DECIMAL(20,2)) AS total_shipping,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS net_total
FROM fact""")

_STORE_FACT = """,
sf AS (SELECT f.*, s.store_type, s.region, s.country AS s_country, s.state AS s_state, s.city AS s_city
       FROM fact f JOIN stores s ON f.store_id = s.store_id)"""

SALES_BY_STORE_TYPE_SQL = _with("""
SELECT store_type, sales, orders, CAST(sales AS DOUBLE) * 100 / sum(CAST(sales AS DOUBLE)) OVER () AS share_pct
FROM (SELECT store_type, CAST(sum(total_amount) AS DECIMAL(20,2)) AS sales, count(*) AS orders FROM sf GROUP BY 1)""",
                                _STORE_FACT)

REGIONAL_SALES_TREND_SQL = _with("""
SELECT region, CAST(date_trunc('month', order_date) AS DATE) AS period_start,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS sales, count(*) AS orders
FROM sf GROUP BY 1, 2""", _STORE_FACT)

_YEARLY = """,
yearly AS (SELECT region, CAST(year(order_date) AS INTEGER) AS year,
                  CAST(sum(total_amount) AS DECIMAL(20,2)) AS sales FROM sf GROUP BY 1, 2)"""

REGIONAL_YEAR_OVER_YEAR_SQL = _with("""
SELECT y.region, y.year, y.sales, p.sales AS prior_sales,
       CASE WHEN p.sales = 0 THEN NULL
            ELSE CAST(y.sales - p.sales AS DOUBLE) / CAST(p.sales AS DOUBLE) * 100 END AS growth_pct
FROM yearly y LEFT JOIN yearly p ON y.region IS NOT DISTINCT FROM p.region AND p.year = y.year - 1""",
                                    _STORE_FACT + _YEARLY)

REVENUE_BY_REGION_SQL = _with(
    "SELECT region, CAST(sum(total_amount) AS DECIMAL(20,2)) AS sales, count(*) AS orders FROM sf GROUP BY 1",
    _STORE_FACT)

_CUSTOMER_FACT = """,
cf AS (SELECT f.*, c.loyalty_program_id, c.date_of_birth FROM fact f JOIN shoppers c ON f.customer_id = c.customer_id)"""

SALES_BY_LOYALTY_TIER_SQL = _with("""
SELECT loyalty_program_id, sales, customers,
       CAST(sales AS DOUBLE) * 100 / sum(CAST(sales AS DOUBLE)) OVER () AS share_pct
FROM (SELECT loyalty_program_id, CAST(sum(total_amount) AS DECIMAL(20,2)) AS sales,
             count(DISTINCT customer_id) AS customers FROM cf GROUP BY 1)""", _CUSTOMER_FACT)

_AGES = f""",
ages AS (
  SELECT customer_id, age, CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 18 THEN 'Minor'
                                WHEN age <= 24 THEN '18-24' WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44'
                                WHEN age <= 54 THEN '45-54' ELSE '55+' END AS age_group
  FROM (
    SELECT customer_id,
           CASE WHEN date_of_birth IS NULL OR date_of_birth > DATE '{AS_OF.isoformat()}' THEN NULL
                ELSE CAST({AS_OF.year} - year(date_of_birth)
                     - CASE WHEN {AS_OF.month} < month(date_of_birth)
                              OR ({AS_OF.month} = month(date_of_birth) AND {AS_OF.day} < day(date_of_birth))
                            THEN 1 ELSE 0 END AS INTEGER) END AS age
    FROM shoppers)
)"""

SHOPPER_AGE_GROUPS_SQL = _with("SELECT customer_id, age, age_group FROM ages", _AGES)

SALES_BY_AGE_GROUP_SQL = _with("""
SELECT a.age_group, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS sales, count(DISTINCT f.customer_id) AS customers
FROM fact f JOIN ages a ON f.customer_id = a.customer_id GROUP BY 1""", _AGES)

SALES_BY_CATEGORY_SQL = _with("""
SELECT p.category, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS sales, count(*) AS orders,
       CAST(sum(f.quantity_ordered) AS BIGINT) AS quantity
FROM fact f JOIN products p ON f.product_id = p.product_id GROUP BY 1""")

GEOGRAPHIC_DRILLDOWN_SQL = _with("""
SELECT 'city' AS level, region, s_country AS country, s_state AS state, s_city AS city,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS sales, count(*) AS orders FROM sf GROUP BY 2, 3, 4, 5
UNION ALL
SELECT 'state', region, s_country, s_state, NULL, CAST(sum(total_amount) AS DECIMAL(20,2)), count(*) FROM sf
GROUP BY 2, 3, 4
UNION ALL
SELECT 'country', region, s_country, NULL, NULL, CAST(sum(total_amount) AS DECIMAL(20,2)), count(*) FROM sf
GROUP BY 2, 3
UNION ALL
SELECT 'region', region, NULL, NULL, NULL, CAST(sum(total_amount) AS DECIMAL(20,2)), count(*) FROM sf GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, NULL, NULL, CAST(sum(total_amount) AS DECIMAL(20,2)), count(*) FROM sf""", _STORE_FACT)

BUILD_ORDER_WAREHOUSE_SQL = _with("""
SELECT row_number() OVER (ORDER BY f.date_id, f.store_id, f.file_name, f.line_no) AS order_id,
       CAST(strftime(CASE WHEN s.store_opening_date IS NOT NULL AND f.order_date < s.store_opening_date
            THEN s.store_opening_date ELSE f.order_date END, '%Y%m%d') AS INTEGER) AS date_id,
       f.customer_id, f.product_id, f.store_id, f.quantity_ordered, f.order_amount, f.discount_amount,
       f.shipping_cost, f.total_amount
FROM fact f LEFT JOIN stores s ON f.store_id = s.store_id""")

_FILE_AUDIT_CTES = """,
delivered AS (SELECT file_name, count(*) AS rows_delivered FROM store_landing GROUP BY file_name),
per_file AS (SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS lines_loaded,
                    count(*) FILTER (WHERE reason IS NOT NULL) AS lines_quarantined
             FROM validated GROUP BY file_name),
reasons AS (SELECT file_name, map_from_entries(list(struct_pack(k := reason, v := n))) AS quarantine_reasons
            FROM (SELECT file_name, reason, count(*) AS n FROM validated WHERE reason IS NOT NULL GROUP BY ALL)
            GROUP BY file_name)"""

LANDING_FILE_AUDIT_SQL = _with("""
SELECT d.file_name, d.rows_delivered, p.lines, d.rows_delivered - p.lines AS repeated_rows, p.lines_loaded,
       p.lines_quarantined, coalesce(r.quarantine_reasons, MAP {}) AS quarantine_reasons
FROM delivered d LEFT JOIN per_file p ON d.file_name = p.file_name LEFT JOIN reasons r ON d.file_name = r.file_name""",
                               _FILE_AUDIT_CTES)
