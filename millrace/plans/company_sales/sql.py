"""DuckDB reference SQL for the company sales queries."""

from millrace.plans.sql import (
    json_number_sql,
    parse_documents_sql,
    ranked_totals_sql,
    invalid_values_sql,
)


def _unnest_members_sql(
    source_sql: str, parent: str, level: str, entry_alias: str
) -> str:
    return f"""
    SELECT *, unnest(json_keys({parent}, '$.{level}')) AS {level},
           unnest({parent} -> '$.{level}.*') AS {entry_alias}
    FROM ({source_sql}) WHERE json_type({parent}, '$.{level}') = 'OBJECT'"""


def _member_count_sql(parent: str, level: str) -> str:
    return f"coalesce(len(json_keys({parent}, '$.{level}')), 0)"


_DOCUMENTS = parse_documents_sql("company_docs")


def build_level_queries(table: str) -> tuple[str, str, str]:
    """Build queries that extract typed company, region and product entries from staged documents."""
    companies_sql = f"""
    SELECT * EXCLUDE (doc), company ->> '$.sales_period' AS sales_period,
           {json_number_sql("company", "total_revenue")} AS total_revenue,
           {json_number_sql("company", "total_units_sold")} AS total_units_sold
    FROM ({_unnest_members_sql(parse_documents_sql(table), "doc", "companies", "company")})"""
    regions_sql = f"""
    SELECT *, {json_number_sql("region", "total_sales")} AS total_sales
    FROM ({_unnest_members_sql(companies_sql, "company", "regions", "region")})"""
    products_sql = f"""
    SELECT *, {json_number_sql("product", "units_sold")} AS units_sold,
           {json_number_sql("product", "revenue")} AS revenue
    FROM ({_unnest_members_sql(regions_sql, "region", "products", "product")})"""
    return companies_sql, regions_sql, products_sql


_COMPANIES, _REGIONS, _PRODUCTS = build_level_queries("company_docs")

FLAT_COMPANY_SALES = f"""
SELECT companies, sales_period, total_revenue, total_units_sold, regions, total_sales,
       products, units_sold, revenue
FROM ({_PRODUCTS})"""

UNREADABLE_COMPANY_VALUES = invalid_values_sql(
    _PRODUCTS,
    {
        "total_revenue": "company",
        "total_units_sold": "company",
        "total_sales": "region",
        "units_sold": "product",
        "revenue": "product",
    },
)

RUNNING_REVENUE = f"""
SELECT companies, count(*) AS leaf_count, fsum(revenue) AS company_revenue
FROM ({_PRODUCTS}) GROUP BY ALL"""

REVENUE_BY_COMPANY = f"SELECT companies, company_revenue FROM ({RUNNING_REVENUE})"

TOP_COMPANIES = ranked_totals_sql(
    _PRODUCTS, "companies", "revenue", "highest_revenue", "DESC", 3
)

BOTTOM_REGIONS_BY_UNITS = ranked_totals_sql(
    _PRODUCTS, "regions", "units_sold", "regions_units_sold", "ASC", 2
)

TOP_PRODUCT_BY_REVENUE = ranked_totals_sql(
    _PRODUCTS, "products", "revenue", "product_revenue", "DESC", 1
)

BOTTOM_PRODUCT_BY_UNITS = ranked_totals_sql(
    _PRODUCTS, "products", "units_sold", "product_units_sold", "ASC", 1
)

_LAPTOP_SALES = f"FROM ({_PRODUCTS}) WHERE products = 'laptop'"
_SMARTPHONE_SALES = f"FROM ({_PRODUCTS}) WHERE products = 'smartphone'"

TOP_LAPTOP_REGION = ranked_totals_sql(
    _LAPTOP_SALES, "regions", "units_sold", "regions_units_sold", "DESC", 1
)

BOTTOM_SMARTPHONE_MARKETS = ranked_totals_sql(
    _SMARTPHONE_SALES,
    "companies, regions",
    "revenue",
    "companies_regions_revenue",
    "ASC",
    3,
)

COMPANY_HEADERS = f"""
SELECT doc_id, companies, sales_period, total_revenue, total_units_sold,
       {_member_count_sql("company", "regions")} AS region_count
FROM ({_COMPANIES})"""

FLATTEN_GAPS = f"""
SELECT doc_id, companies, regions, 'no_products' AS gap
FROM ({_REGIONS}) WHERE {_member_count_sql("region", "products")} = 0
UNION ALL
SELECT doc_id, companies, NULL, 'no_regions'
FROM ({_COMPANIES}) WHERE {_member_count_sql("company", "regions")} = 0
UNION ALL
SELECT doc_id, NULL, NULL, if(doc IS NULL, 'invalid', 'no_companies')
FROM ({_DOCUMENTS}) WHERE {_member_count_sql("doc", "companies")} = 0"""


def _reconciliation_sql(
    entries_sql: str, keys: str, region_expr: str, stated_col: str, measure_col: str
) -> str:
    return f"""
    SELECT doc_id, companies, {region_expr} AS regions, '{stated_col}' AS measure, entry.{stated_col} AS stated,
           coalesce(round(fsum({measure_col}), 2), 0) AS computed
    FROM ({entries_sql}) entry LEFT JOIN leaves USING ({keys}) GROUP BY {keys}, entry.{stated_col}"""


_REPORT_KEYS = "doc_id, companies"

TOTAL_MISMATCHES = f"""
WITH leaves AS MATERIALIZED ({_PRODUCTS})
FROM (
    {_reconciliation_sql(_REGIONS, f"{_REPORT_KEYS}, regions", "regions", "total_sales", "revenue")}
    UNION ALL {_reconciliation_sql(_COMPANIES, _REPORT_KEYS, "NULL", "total_revenue", "revenue")}
    UNION ALL {_reconciliation_sql(_COMPANIES, _REPORT_KEYS, "NULL", "total_units_sold", "units_sold")}
) WHERE abs(stated - computed) > 0.005"""

LATEST_REPORTS = f"""
WITH newest AS (
    SELECT companies, sales_period, doc_id,
           count(*) OVER (PARTITION BY companies, sales_period) AS report_count
    FROM ({_COMPANIES}) WHERE sales_period IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY companies, sales_period
                               ORDER BY uploaded_at DESC, doc_id DESC) = 1)
SELECT companies, newest.sales_period, doc_id, report_count,
       round(fsum(revenue), 2) AS revenue, round(fsum(units_sold), 2) AS units_sold
FROM newest LEFT JOIN ({_PRODUCTS}) USING (doc_id, companies) GROUP BY ALL"""

RESTATED_REVENUE = f"""
WITH reports AS (
    SELECT doc_id, companies,
           sales_period IS NOT NULL AND 1 < row_number() OVER (
               PARTITION BY companies, sales_period ORDER BY uploaded_at DESC, doc_id DESC
           ) AS superseded
    FROM ({_COMPANIES}))
SELECT companies, count(DISTINCT doc_id) FILTER (superseded) AS superseded_reports,
       fsum(revenue) AS all_revenue, fsum(revenue) FILTER (NOT superseded) AS latest_revenue
FROM reports LEFT JOIN ({_PRODUCTS}) USING (doc_id, companies) GROUP BY companies"""
