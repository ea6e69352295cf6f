"""DuckDB reference SQL for the queries that span jobs and stages."""

from millrace.plans.company_sales import sql as company_sales
from millrace.plans.products.sql import DIMENSION_FROM_STAGE, VALIDATED_PRODUCT_LINES
from millrace.plans.purchases import sql as purchases
from millrace.plans.recovery.sql import RECOVERED_EMPLOYEES
from millrace.plans.sql import json_type_sql, parse_documents_sql
from millrace.plans.workforce.sql import VALIDATED_EMPLOYEE_LINES, LOADED_EMPLOYEES

_TEXT_COLUMNS = {
    "employee_stage": "line_text",
    "product_stage": "line_text",
    "purchase_docs": "json_data",
    "company_docs": "json_data",
}

STAGE_INVENTORY = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, file_name, count(*) AS record_count,
               sum(strlen(concat({text_column}, chr(10))))::BIGINT AS size_bytes,
               max(uploaded_at) AS last_modified
        FROM {stage} GROUP BY file_name"""
    for stage, text_column in _TEXT_COLUMNS.items()
)

REJECTED_LINES = f"""
SELECT 'employee_stage' AS stage, file_name, line_no, reason, line_text
FROM ({VALIDATED_EMPLOYEE_LINES}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'product_stage', file_name, line_no, reason, line_text
FROM ({VALIDATED_PRODUCT_LINES}) WHERE reason IS NOT NULL"""

_TYPE_AND_SIZE = f"""
coalesce({json_type_sql("json_type(doc)")}, 'invalid') AS json_type,
CASE json_type(doc) WHEN 'ARRAY' THEN json_array_length(doc)::BIGINT
                    WHEN 'OBJECT' THEN len(json_keys(doc)) END AS child_count"""

DOCUMENT_TYPES = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, doc_id, {_TYPE_AND_SIZE} FROM ({parse_documents_sql(stage)})"
    for stage in ("purchase_docs", "company_docs")
)

JSON_FILE_REPORT = f"""
WITH files AS (
    SELECT file_name AS doc_id, file_name, max(uploaded_at) AS uploaded_at,
           string_agg(line_text, chr(10) ORDER BY line_no) AS json_data
    FROM json_stage GROUP BY file_name
), bought AS (
    SELECT file_name, count(*) AS found, round(fsum(totalsales), 2) AS total_sales
    FROM ({purchases.purchases_sql("files")}) GROUP BY ALL
), reported AS (
    SELECT file_name, count(*) AS found, round(fsum(revenue), 2) AS revenue
    FROM ({company_sales.build_level_queries("files")[-1]}) GROUP BY ALL
)
SELECT file_name, {_TYPE_AND_SIZE}, coalesce(bought.found, 0) AS purchase_count, total_sales,
       coalesce(reported.found, 0) AS leaf_count, revenue
FROM ({parse_documents_sql("files")})
LEFT JOIN bought USING (file_name) LEFT JOIN reported USING (file_name)"""

_MONITORED_VIEWS = {
    "sales_by_region": ("purchase_docs", purchases.SALES_BY_REGION),
    "top_region": ("purchase_docs", purchases.TOP_REGION),
    "quantity_by_brand": ("purchase_docs", purchases.QUANTITY_BY_BRAND),
    "least_sold_brand": ("purchase_docs", purchases.LEAST_SOLD_BRAND),
    "revenue_by_company": ("company_docs", company_sales.REVENUE_BY_COMPANY),
    "top_companies": ("company_docs", company_sales.TOP_COMPANIES),
}

VIEWS_AFTER_EACH_LOAD = " UNION ALL ".join(
    f"""SELECT {load_no} AS load_no, '{view_name}' AS view_name, group_name,
               round(amount::DOUBLE, 2) AS amount
        FROM (WITH loaded AS (FROM {stage} WHERE {upload_filter})
              FROM (WITH {stage} AS (FROM loaded) FROM ({view_sql}))) shown(group_name, amount)"""
    for load_no, upload_filter in ((1, "uploaded_at < '2024-01-01'"), (2, "true"))
    for view_name, (stage, view_sql) in _MONITORED_VIEWS.items()
)

INVALID_VALUES = f"""
SELECT 'purchase_docs' AS stage, * FROM ({purchases.INVALID_PURCHASE_VALUES})
UNION ALL SELECT 'company_docs', * FROM ({company_sales.UNREADABLE_COMPANY_VALUES})"""

DUPLICATE_DOCUMENTS = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id,
               count(*) AS times_sent
        FROM {stage} SEMI JOIN ({flatten_sql}) USING (doc_id) GROUP BY json_data HAVING count(*) > 1"""
    for stage, flatten_sql in (
        ("purchase_docs", purchases.purchases_sql("purchase_docs")),
        ("company_docs", company_sales.build_level_queries("company_docs")[-1]),
    )
)


def _valid_documents_sql(stage: str) -> str:
    return f"FROM ({parse_documents_sql(stage)}) WHERE doc IS NOT NULL"


_TABLE_QUERIES = {
    ("workforce", "employee_raw"): LOADED_EMPLOYEES,
    ("workforce", "employee_transformed"): LOADED_EMPLOYEES,
    ("purchases", "customer_raw"): _valid_documents_sql("purchase_docs"),
    ("purchases", "customer_flatten"): purchases.FLAT_PURCHASES,
    ("company_sales", "sales_raw"): _valid_documents_sql("company_docs"),
    ("company_sales", "sales_flatten"): company_sales.FLAT_COMPANY_SALES,
    ("recovery", "employee"): RECOVERED_EMPLOYEES,
    (
        "products",
        "product_src",
    ): f"FROM ({VALIDATED_PRODUCT_LINES}) WHERE reason IS NULL",
    ("products", "product_tgt"): DIMENSION_FROM_STAGE,
}

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{job}' AS job, '{table}' AS table_name, count(*) AS row_count FROM ({query})"
    for (job, table), query in _TABLE_QUERIES.items()
)

_VALID_LINES_IN_FILES = f"FROM ({VALIDATED_PRODUCT_LINES}) WHERE reason IS NULL AND split(file_name, '/')[-1] IN"
_STEP_QUERIES = {
    "list_stage": "SELECT DISTINCT file_name FROM product_stage",
    "load_full": f"{_VALID_LINES_IN_FILES} ('product_fulldata.csv')",
    "load_changes": f"{_VALID_LINES_IN_FILES} ('product_fulldata.csv', 'product_changedata.csv')",
    "fill": "FROM employee_raw",
    "delete": f"FROM ({RECOVERED_EMPLOYEES}) WHERE NOT restored",
    "read_before": "FROM employee_raw",
    "restore": RECOVERED_EMPLOYEES,
}

STEP_COUNTS = " UNION ALL ".join(
    f"SELECT {step_no} AS step_no, '{step_name}' AS step_name, count(*) AS row_count FROM ({query})"
    for step_no, (step_name, query) in enumerate(_STEP_QUERIES.items(), 1)
)
