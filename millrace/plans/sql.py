"""DuckDB SQL fragments shared by each package's `sql` module.

The reference SQL favors clarity over scalability. Tests use it to verify the Spark queries; it is
never run by a job.
"""

PLAIN_NUMBER_PATTERN = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def parse_number_sql(expr: str, sql_type: str) -> str:
    """Build SQL that parses `expr` as a plain, optionally signed decimal, or null if invalid."""
    return f"if(regexp_full_match({expr}, {PLAIN_NUMBER_PATTERN}), try_cast({expr} AS {sql_type}), NULL)"


def parse_iso_date_sql(expr: str) -> str:
    """Build SQL that parses `expr` as a yyyy-MM-dd date, or null if invalid."""
    well_formed = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"if({well_formed} AND {expr} >= '0001', try_cast({expr} AS DATE), NULL)"


def json_number_sql(parent: str, name: str, sql_type: str = "DOUBLE") -> str:
    """Build SQL that extracts JSON field `name` if it is a number or a plain numeric string."""
    text_expr = f"({parent} ->> '$.{name}')"
    is_number = f"json_type({parent}, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast({text_expr} AS {sql_type}), {parse_number_sql(text_expr, sql_type)})"


def json_type_sql(type_name: str) -> str:
    """Build SQL that maps the DuckDB `type_name` to its JSON type name."""
    return f"""CASE WHEN {type_name} = 'VARCHAR' THEN 'string'
        WHEN {type_name} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower({type_name}) END"""


def parse_documents_sql(table: str) -> str:
    """Build SQL that parses staged documents into `doc` (null for invalid JSON or duplicate keys).

    DuckDB's parser accepts trailing commas, NaN and Infinity, so those are checked separately.
    """
    return rf"""
    SELECT doc_id, file_name, uploaded_at,
           if(EXISTS (SELECT 1 FROM json_tree(standard) node WHERE node.type = 'OBJECT'
                      AND len(json_keys(node.value)) > list_unique(json_keys(node.value))),
              NULL, standard) AS doc
    FROM (SELECT *, if(json_valid(json_data) AND NOT regexp_matches(
                           regexp_replace(json_data, '"([^"\\]|\\.)*"', '0', 'g'),
                           '(?i),\s*[\]}}]|nan|inf'), json_data, NULL)::JSON AS standard
          FROM {table})"""


def invalid_values_sql(source_sql: str, parent_by_field: dict[str, str]) -> str:
    """Build SQL that counts non-null JSON values that failed to parse, per file and field."""
    invalid_field_exprs = ", ".join(
        f"if({name} IS NULL AND json_type({parent}, '$.{name}') <> 'NULL', '{name}', NULL)"
        for name, parent in parent_by_field.items()
    )
    return f"""
    SELECT *, count(*) AS row_count
    FROM (SELECT file_name, unnest([{invalid_field_exprs}]) AS field_name FROM ({source_sql}))
    WHERE field_name IS NOT NULL GROUP BY ALL"""


def split_lines_sql(table: str, field_names: list[str]) -> str:
    """Build SQL that splits non-header lines into `<name>_text` columns with a `field_count`."""
    fields = ", ".join(
        f"nullif(f[{n}], '') AS {name}_text" for n, name in enumerate(field_names, 1)
    )
    return f"""
    SELECT * EXCLUDE (f), len(f) AS field_count, {fields}
    FROM (SELECT *, string_split(line_text, ',') AS f FROM {table} WHERE line_no > 1)"""


def ranked_totals_sql(
    source_sql: str, keys: str, measure: str, alias: str, direction: str, limit: int
) -> str:
    """Build SQL for the first `limit` groups, ranked by total `measure` rounded to two decimals."""
    return f"""
    SELECT {keys}, fsum({measure}) AS {alias} FROM ({source_sql}) GROUP BY ALL
    ORDER BY round({alias}, 2) {direction} NULLS LAST, {keys} LIMIT {limit}"""
