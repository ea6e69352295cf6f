"""DuckDB reference SQL for the purchase queries."""

from millrace.plans.sql import (
    parse_iso_date_sql,
    json_type_sql,
    json_number_sql,
    parse_documents_sql,
    ranked_totals_sql,
    invalid_values_sql,
)

_FIELDS = (
    "customerid name email region country productname productbrand category quantity "
    "priceperunit totalsales purchasemode modeofpayment purchasedate"
).split()


def _field_sql(name: str) -> str:
    text_expr = f"(element ->> '$.{name}')"
    if name in ("customerid", "quantity"):
        return (
            f"try_cast({json_number_sql('element', name, 'DECIMAL(38,0)')} AS BIGINT)"
        )
    if name in ("priceperunit", "totalsales"):
        return json_number_sql("element", name)
    return parse_iso_date_sql(text_expr) if name == "purchasedate" else text_expr


def _explode_elements_sql(table: str) -> str:
    return f"""
    SELECT doc_id, file_name, uploaded_at, unnest(doc -> '$[*]') AS element,
           unnest(range(json_array_length(doc)::BIGINT)) AS element_index
    FROM ({parse_documents_sql(table)}) WHERE json_type(doc) = 'ARRAY'"""


def purchases_sql(table: str) -> str:
    """Build SQL that flattens staged documents into typed purchases with lineage columns."""
    fields = ", ".join(f"{_field_sql(name)} AS {name}" for name in _FIELDS)
    return f"SELECT *, {fields} FROM ({_explode_elements_sql(table)})"


_ELEMENTS = _explode_elements_sql("purchase_docs")

_PURCHASES = purchases_sql("purchase_docs")

FLAT_PURCHASES = f"SELECT {', '.join(_FIELDS)} FROM ({_PURCHASES})"

SALES_BY_REGION = f"""
SELECT region, fsum(totalsales) AS region_total_sales FROM ({_PURCHASES}) GROUP BY ALL"""

TOP_REGION = f"""
SELECT region, region_total_sales AS highest_total_sales FROM ({SALES_BY_REGION})
QUALIFY round(region_total_sales, 2) = max(round(region_total_sales, 2)) OVER ()"""

QUANTITY_BY_BRAND = f"""
SELECT productbrand, sum(quantity)::BIGINT AS total_quantity FROM ({_PURCHASES}) GROUP BY ALL"""


def _least_sold_sql(keys: str) -> str:
    return f"""
    SELECT {keys}, sum(quantity)::BIGINT AS least_total_quantity FROM ({_PURCHASES})
    GROUP BY {keys} QUALIFY sum(quantity) = min(sum(quantity)) OVER ()"""


LEAST_SOLD_BRAND = _least_sold_sql("productbrand")

LEAST_SOLD_PRODUCTS = _least_sold_sql("productname, productbrand")

LARGEST_PURCHASE = f"""
SELECT customerid, name, productbrand, totalsales FROM ({_PURCHASES})
ORDER BY totalsales DESC NULLS LAST, customerid, name, productbrand LIMIT 1"""

LOWEST_UNIT_PRICE = f"""
SELECT productname, productbrand, priceperunit FROM ({_PURCHASES})
QUALIFY priceperunit = min(priceperunit) OVER ()"""

TOP_PRODUCTS = ranked_totals_sql(
    _PURCHASES, "productname, productbrand", "totalsales", "product_sale", "DESC", 5
)

BOTTOM_COUNTRIES = ranked_totals_sql(
    _PURCHASES, "country", "totalsales", "country_sale", "ASC", 5
)

TOP_PRODUCTS_PER_REGION = f"""
SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY product_sale DESC, productname, productbrand
       )::INTEGER AS sales_rank, productname, productbrand, product_sale
FROM (SELECT region, productname, productbrand, round(fsum(totalsales), 2) AS product_sale
      FROM ({_PURCHASES}) WHERE totalsales IS NOT NULL GROUP BY ALL)
QUALIFY sales_rank <= 5"""

AMOUNT_MISMATCHES = f"""
SELECT doc_id, element_index, quantity, priceperunit, totalsales FROM ({_PURCHASES})
WHERE abs(totalsales - quantity * priceperunit) > 0.005"""

_QUALITY_PER_FIELD = " UNION ALL ".join(
    f"""SELECT '{name}' AS field_name, count(*) FILTER (kind IS NULL) AS missing_count,
               count(*) FILTER (kind = 'NULL') AS null_count,
               count(*) FILTER (kind <> 'NULL' AND {name} IS NULL) AS unreadable_count,
               count({name}) AS readable_count
        FROM (SELECT {name}, json_type(element, '$.{name}') AS kind FROM purchases)"""
    for name in _FIELDS
)

FIELD_QUALITY = f"WITH purchases AS MATERIALIZED ({_PURCHASES}) {_QUALITY_PER_FIELD}"

INVALID_PURCHASE_VALUES = invalid_values_sql(
    _PURCHASES, dict.fromkeys(_FIELDS, "element")
)

SPELLING_VARIANTS = f"""
SELECT column_name, spelling,
       first_value(spelling) OVER (PARTITION BY column_name, lower(trim(spelling, ' '))
                                   ORDER BY count(*) DESC, spelling) AS usual,
       count(*) AS row_count
FROM (SELECT unnest(['region', 'country', 'productbrand']) AS column_name,
             unnest([region, country, productbrand]) AS spelling FROM ({_PURCHASES}))
GROUP BY column_name, spelling QUALIFY spelling <> usual"""

JSON_PATH_PROFILE = f"""
WITH RECURSIVE nodes AS (
    SELECT doc_id, '$' AS json_path, doc AS node
    FROM ({parse_documents_sql("purchase_docs")}) WHERE doc IS NOT NULL
    UNION ALL
    SELECT doc_id, json_path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key),
           coalesce(child.value, 'null'::JSON)
    FROM nodes, json_each(node) child WHERE json_type(node) IN ('ARRAY', 'OBJECT'))
SELECT json_path, {json_type_sql("json_type(node)")} AS json_type,
       count(*) AS value_count, count(DISTINCT doc_id) AS doc_count
FROM nodes GROUP BY ALL"""

TOP_CUSTOMERS = f"""
SELECT customerid, count(*) AS purchase_count, fsum(totalsales) AS total_spend
FROM ({_PURCHASES}) WHERE customerid IS NOT NULL GROUP BY ALL HAVING total_spend IS NOT NULL
ORDER BY round(total_spend, 2) DESC, customerid LIMIT 10"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT customerid, nullif(lower(trim(email, ' ')), '') AS email
    FROM ({_PURCHASES}) WHERE customerid IS NOT NULL),
links AS (SELECT a.customerid AS one, b.customerid AS other FROM uses a JOIN uses b USING (email)),
reach AS (
    SELECT customerid, customerid AS reached FROM uses
    UNION SELECT customerid, other FROM reach JOIN links ON one = reached)
SELECT customerid, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""

SPEND_BY_PERSON = f"""
SELECT group_id, group_size, count(*) AS purchase_count, fsum(totalsales) AS total_spend
FROM ({_PURCHASES}) JOIN ({IDENTITY_GROUPS}) USING (customerid) GROUP BY ALL"""

CUSTOMER_DIMENSION = f"""
SELECT customerid, name, email, region, country, purchasedate AS last_purchase_date
FROM ({_PURCHASES}) WHERE customerid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customerid ORDER BY purchasedate DESC NULLS LAST, doc_id DESC, element_index DESC
) = 1"""

DAILY_SALES = f"""
SELECT purchasedate, region, count(*) AS purchase_count, round(fsum(totalsales), 2) AS total_sales
FROM ({_PURCHASES}) GROUP BY ALL"""

MONTHLY_SALES = f"""
SELECT sales_month, region, count(*) AS purchase_count, round(fsum(totalsales), 2) AS total_sales,
       bool_or(bool_or(is_new)) OVER (PARTITION BY sales_month) AS refreshed
FROM (SELECT *, date_trunc('month', purchasedate)::DATE AS sales_month,
             uploaded_at::DATE = (SELECT max(uploaded_at)::DATE FROM purchase_docs) AS is_new
      FROM ({_PURCHASES}) WHERE purchasedate IS NOT NULL)
GROUP BY sales_month, region"""

SALES_FORECAST = f"""
WITH sales AS MATERIALIZED (
    SELECT region, year(purchasedate) * 12 + month(purchasedate) - 1 AS m, fsum(totalsales) AS sold
    FROM ({_PURCHASES}) WHERE region IS NOT NULL AND purchasedate IS NOT NULL
    GROUP BY ALL HAVING sold IS NOT NULL),
past AS (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM sales),
future AS (SELECT unnest(range(max(m) + 1, max(m) + 4)) AS m FROM sales),
lines AS (
    SELECT region, if(count(*) = 1, 0, regr_slope(coalesce(sold, 0), m)) AS slope,
           avg(coalesce(sold, 0)) AS mean, avg(m) AS middle
    FROM (FROM (SELECT DISTINCT region FROM sales), past) LEFT JOIN sales USING (region, m)
    GROUP BY region)
SELECT region, make_date(m // 12, m % 12 + 1, 1) AS forecast_month,
       mean + slope * (m - middle) AS forecast_sales
FROM lines, future"""
