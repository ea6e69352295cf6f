"""DuckDB reference SQL for the product queries. The struct `v` holds each row's attributes."""

from millrace.plans.purchases.sql import FLAT_PURCHASES, purchases_sql
from millrace.plans.sql import parse_number_sql, split_lines_sql

_ATTRIBUTES = [
    "productname",
    "category",
    "price",
    "stockquantity",
    "supplier",
    "rating",
]
_NUMERIC_FIELDS = ["price", "stockquantity", "rating"]
_FIELDS = ["productid", *_ATTRIBUTES]
_COLUMNS = ", ".join(_FIELDS)

_ATTRIBUTES_STRUCT = f"struct_pack({', '.join(_ATTRIBUTES)}) AS v"
_TARGET = f"(SELECT row_number() OVER () AS place, productid, {_ATTRIBUTES_STRUCT} FROM product_tgt)"
_SOURCE = f"(SELECT productid, {_ATTRIBUTES_STRUCT}, load_seq, row_id FROM product_src)"
_LATEST_SOURCE = f"""(
    FROM {_SOURCE} QUALIFY productid IS NULL
    OR row_number() OVER (PARTITION BY productid ORDER BY load_seq DESC, row_id DESC) = 1)"""

_EQUALITIES = ", ".join(f"old.v.{name} = new.v.{name}" for name in _ATTRIBUTES)
_NON_NULL_VALUE_DIFFERS = f"list_contains([{_EQUALITIES}], false)"

_TYPED_FIELDS = ", ".join(
    f"{parse_number_sql(f'{name}_text', 'DOUBLE') if name in _NUMERIC_FIELDS else f'{name}_text'} AS {name}"
    for name in _FIELDS
)
_INVALID_NUMBER_CASES = " ".join(
    f"WHEN {name} IS NULL AND {name}_text IS NOT NULL THEN '{name}'"
    for name in _NUMERIC_FIELDS
)

VALIDATED_PRODUCT_LINES = f"""
SELECT *, CASE WHEN field_count <> 7 THEN 'field_count' {_INVALID_NUMBER_CASES} END AS reason
FROM (SELECT *, {_TYPED_FIELDS} FROM ({split_lines_sql("product_stage", _FIELDS)}))"""

FULL_EXTRACT_ROWS = f"""
SELECT {_COLUMNS} FROM ({VALIDATED_PRODUCT_LINES})
WHERE reason IS NULL AND string_split(file_name, '/')[-1] = 'product_fulldata.csv'"""


def _merge_sql(update_condition: str) -> str:
    return f"""
    SELECT productid, v.*, merge_action FROM (
        SELECT productid,
               if(place IS NULL, 'inserted', if({update_condition}, 'updated', 'kept')) AS merge_action,
               if(merge_action = 'kept', old.v, new.v) AS v
        FROM {_TARGET} old FULL JOIN {_LATEST_SOURCE} new USING (productid))"""


MERGED_DIMENSION = _merge_sql(_NON_NULL_VALUE_DIFFERS)

MERGED_DIMENSION_NULL_SAFE = _merge_sql(
    "row_id IS NOT NULL AND old.v IS DISTINCT FROM new.v"
)

UPDATED_DIMENSION = f"FROM ({MERGED_DIMENSION}) WHERE merge_action <> 'inserted'"


def _sequential_merge_sql(target: str, source: str, dedup_order: str) -> str:
    """Build CTEs that merge one load per `step`; `states` holds a dimension snapshot after each."""
    return f"""
    WITH RECURSIVE sent AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY load_seq) AS step FROM {source}),
    counted AS MATERIALIZED (
        FROM sent QUALIFY productid IS NULL
        OR row_number() OVER (PARTITION BY productid, step ORDER BY {dedup_order}) = 1),
    states AS (
        SELECT 0::BIGINT AS step, productid, v, NULL::BIGINT AS last_load, 'kept' AS outcome
        FROM {target}
        UNION ALL
        SELECT step, productid, v, load_seq, 'inserted' FROM (
            FROM counted ANTI JOIN {target} USING (productid)
            QUALIFY productid IS NULL OR step = min(step) OVER (PARTITION BY productid))
        UNION ALL
        SELECT old.step + 1, old.productid, if({_NON_NULL_VALUE_DIFFERS}, new.v, old.v),
               if({_NON_NULL_VALUE_DIFFERS}, load_seq, last_load),
               if({_NON_NULL_VALUE_DIFFERS}, 'updated', if(load_seq IS NULL, 'kept', 'unchanged'))
        FROM states old
        LEFT JOIN counted new ON new.productid = old.productid AND new.step = old.step + 1
        WHERE old.step < (SELECT max(step) FROM sent)),
    final_state AS (FROM states WHERE step = (SELECT max(step) FROM states))"""


_EMPTY_TARGET = f"(FROM {_TARGET} WHERE false)"
_STAGED_SOURCE = f"""(
    SELECT productid, {_ATTRIBUTES_STRUCT}, load_seq, file_name, line_no
    FROM ({VALIDATED_PRODUCT_LINES}) WHERE reason IS NULL)"""

DIMENSION_FROM_STAGE = f"""
{_sequential_merge_sql(_EMPTY_TARGET, _STAGED_SOURCE, "file_name DESC, line_no DESC")}
SELECT productid, v.* FROM final_state"""

DIMENSION_MERGED_SEQUENTIALLY = f"""
{_sequential_merge_sql(_TARGET, _SOURCE, "row_id DESC")} SELECT productid, v.* FROM final_state"""

DIMENSION_WITH_LAST_LOAD = f"""
{_sequential_merge_sql(_EMPTY_TARGET, _SOURCE, "row_id DESC")} SELECT productid, v.*, last_load FROM final_state"""

MERGE_AUDIT = f"""
{_sequential_merge_sql(_TARGET, _SOURCE, "row_id DESC")}
SELECT load_seq, source_rows, count(*) FILTER (outcome = 'inserted') AS inserted_rows,
       count(*) FILTER (outcome = 'updated') AS updated_rows,
       count(*) FILTER (outcome = 'unchanged') AS unchanged_rows, count(*) AS dimension_rows
FROM (SELECT load_seq, step, count(*) AS source_rows FROM sent GROUP BY ALL)
JOIN states USING (step) GROUP BY ALL"""

UNMATCHED_SOURCE_ROWS = f"""
SELECT row_id, {_COLUMNS} FROM product_src ANTI JOIN product_tgt USING (productid)"""

MERGE_CONFLICTS = f"""
SELECT productid, count(*) AS target_rows, max(partners) AS source_rows,
       max(updates) AS competing_updates
FROM (SELECT productid, count(*) AS partners, count(*) FILTER ({_NON_NULL_VALUE_DIFFERS}) AS updates
      FROM {_TARGET} old JOIN {_SOURCE} new USING (productid) GROUP BY productid, place)
GROUP BY productid HAVING max(updates) >= 2"""

DIMENSION_MERGED_WHERE_UNAMBIGUOUS = f"""
WITH accepted AS (FROM {_SOURCE} ANTI JOIN ({MERGE_CONFLICTS}) USING (productid))
SELECT productid, v.*, merge_action FROM (
    SELECT old.productid, coalesce(new.v, old.v) AS v,
           if(row_id IS NULL, 'kept', 'updated') AS merge_action
    FROM {_TARGET} old
    LEFT JOIN accepted new ON old.productid = new.productid AND {_NON_NULL_VALUE_DIFFERS}
    UNION ALL
    SELECT productid, v, 'inserted' FROM accepted ANTI JOIN product_tgt USING (productid))"""


def _attribute_diff_sql(name: str) -> str:
    values = f"old.v.{name}, new.v.{name}"
    null_text = "NULL::VARCHAR, NULL::VARCHAR"
    projection = (
        f"{null_text}, {values}"
        if name in _NUMERIC_FIELDS
        else f"{values}, NULL::DOUBLE, NULL::DOUBLE"
    )
    return f"""
    SELECT productid, '{name}', {projection}, {_NON_NULL_VALUE_DIFFERS}
    FROM {_TARGET} old JOIN {_LATEST_SOURCE} new USING (productid)
    WHERE old.v.{name} IS DISTINCT FROM new.v.{name}"""


CHANGE_PREVIEW = f"""
FROM ({" UNION ALL ".join(map(_attribute_diff_sql, _ATTRIBUTES))})
     differences(productid, attribute, old_text, new_text, old_number, new_number, applied)"""

VERSION_HISTORY = f"""
SELECT productid, row_number() OVER in_order AS version_no, v.*, load_seq AS from_load,
       lead(load_seq) OVER in_order AS to_load
FROM (FROM {_SOURCE} WHERE productid IS NOT NULL
      QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY productid ORDER BY load_seq, row_id))
WINDOW in_order AS (PARTITION BY productid ORDER BY load_seq, row_id)"""

HOT_PRODUCTS = """
SELECT productid, count(*) AS change_estimate FROM product_src WHERE productid IS NOT NULL
GROUP BY productid HAVING count(*) * 100 >= (SELECT count(productid) FROM product_src)"""

STOCK_VALUE_BY_SUPPLIER = f"""
SELECT supplier, category, count(*) AS product_count,
       count(*) FILTER (stockquantity <= 0) AS out_of_stock,
       round(fsum(price * stockquantity), 2) AS stock_value
FROM ({MERGED_DIMENSION}) WHERE productid IS NOT NULL GROUP BY ALL"""

SALES_VS_STOCK = f"""
SELECT productname, units_sold, count(productid) AS dimension_rows, fsum(stockquantity) AS stock
FROM (SELECT productname, sum(quantity)::BIGINT AS units_sold FROM ({FLAT_PURCHASES})
      WHERE productname IS NOT NULL GROUP BY ALL)
LEFT JOIN (FROM ({MERGED_DIMENSION}) WHERE productid IS NOT NULL) USING (productname)
GROUP BY ALL"""

CHANGES_PER_LOAD = """
SELECT load_seq, count(*) AS change_count, count(*) AS distinct_changes,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM product_src GROUP BY ALL"""

LATEST_PRODUCTS = f"""
SELECT productid, v.*, load_seq, row_id FROM {_LATEST_SOURCE} WHERE productid IS NOT NULL"""

SALES_FACTS = f"""
SELECT doc_id, element_index, purchasedate, customerid, min(productid) AS productid,
       count(DISTINCT productid) AS match_count, quantity, totalsales
FROM ({purchases_sql("purchase_docs")}) bought LEFT JOIN ({MERGED_DIMENSION}) listed
  ON bought.productname = listed.productname AND coalesce(bought.category = listed.category, true)
GROUP BY ALL"""

STAGE_LOAD_HISTORY = f"""
WITH uploads AS (
    SELECT load_seq, file_name, regexp_replace(file_name, '^[^/]*/', '') AS stage_path,
           list(line_text ORDER BY line_no) AS lines
    FROM product_stage GROUP BY load_seq, file_name
    QUALIFY row_number() OVER (PARTITION BY load_seq, stage_path ORDER BY file_name DESC) = 1
), loaded AS (
    SELECT load_seq, file_name, stage_path,
           if(lag(lines) OVER earlier IS NULL, 'new', 'changed') AS status
    FROM uploads WINDOW earlier AS (PARTITION BY stage_path ORDER BY load_seq)
    QUALIFY lines IS DISTINCT FROM lag(lines) OVER earlier
), staged AS (
    SELECT DISTINCT run.load_seq, file.stage_path
    FROM uploads run JOIN uploads file ON file.load_seq <= run.load_seq
)
SELECT load_seq, stage_path, coalesce(status, 'skipped') AS status,
       count(line_no) - count(reason) AS rows_loaded, count(reason) AS rows_rejected
FROM staged LEFT JOIN loaded USING (load_seq, stage_path)
LEFT JOIN ({VALIDATED_PRODUCT_LINES}) USING (load_seq, file_name) GROUP BY 1, 2, 3"""
