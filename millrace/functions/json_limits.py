"""Distinguish malformed JSON from valid JSON that exceeds Spark's parser limits.

The parser fails the same way on syntax errors and at its limits: 128 MiB per variant, 1,000 nesting
levels, 20 million characters per string, 50,000 per key and 1,000 per number. These expressions are
intended for the few records that have already failed to parse.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smaller inputs cannot reach the variant size limit or the string length limit.
LARGE_JSON_BYTES = 16 * 2**20

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
# Skip further checks for short or truncated inputs, which account for most malformed records.
_LONG_JSON_PATTERN = r'(?s)^(?=.{1000})\s*+(?:\[.*\]|\{.*\}|".*"|[-0-9].*)\s*+$'
_ENTRIES_SCHEMA = "array<struct<key: string, value: variant>>"


def may_be_valid_json(col_name: str) -> Column:
    """Return whether the JSON in `col_name` hits a parser limit but otherwise appears valid."""
    open_count = "octet_length(replace(brackets, ']'))"
    nested_arrays = "replace(brackets, '][', '],[')"
    too_deep = _let_sql(
        "brackets",
        r"translate(regexp_replace(bare, r'[^\[\]{}]+', ''), '{}', '[]')",
        f"{open_count} >= 999 AND 2 * {open_count} = octet_length(brackets) "
        f"AND NOT {_is_well_formed_sql(nested_arrays)}",
    )
    long_key_pattern = rf'"(?:[^"\\]|\\.){{50000,}}+"\s*:|{_JSON_STRING_PATTERN}'
    too_long = (
        f"octet_length(`{col_name}`) >= {LARGE_JSON_BYTES} OR bare RLIKE '[0-9.]{{1000}}' "
        f"OR exists(regexp_extract_all(`{col_name}`, r'{long_key_pattern}', 0), token -> endswith(token, ':'))"
    )
    with_short_numbers = "regexp_replace(bare, '([0-9]{2})[0-9]+', '$1')"
    at_limit = _let_sql(
        "bare",
        f"regexp_replace(`{col_name}`, r'{_JSON_STRING_PATTERN}', '\"\"')",
        f"{too_deep} OR {_is_well_formed_sql(with_short_numbers)} AND ({too_long})",
    )
    return F.expr(f"if(`{col_name}` RLIKE r'{_LONG_JSON_PATTERN}', {at_limit}, false)")


def parse_array_elements(col_name: str) -> Column:
    """Parse a JSON array of any size into one variant per element."""
    return F.expr(_parse_json_sql(f"`{col_name}`", "array<variant>"))


def entries(col_name: str, member: str) -> Column:
    """Parse a JSON array, or the entries of an object's `member`, into `key`/`value` structs.

    Each value is a separate variant, so the input can be any size. Array elements have null keys.
    Returns null for any other input, for invalid or oversized values, and for duplicate keys.
    """
    source = f"`{col_name}`"
    array_entries = f"arrays_zip(CAST(array() AS array<string>), {_parse_json_sql(source, 'array<variant>')})"
    object_entries = _let_sql(
        "members",
        f"{_parse_json_sql(source, f'struct<`{member}`: map<string, variant>>')}.`{member}`",
        "if(array_distinct(map_keys(members)) = map_keys(members), map_entries(members), NULL)",
    )
    return F.expr(
        f"CASE WHEN NOT {_is_well_formed_sql(source)} THEN NULL "
        rf"WHEN {source} RLIKE r'^\s*\[' THEN CAST({array_entries} AS {_ENTRIES_SCHEMA}) ELSE {object_entries} END"
    )


def _parse_json_sql(json_expr: str, data_type: str) -> str:
    return f"from_json(concat('{{\"v\":', {json_expr}, '}}'), 'v {data_type}', {_STRICT_JSON_OPTIONS}).v"


def _is_well_formed_sql(json_expr: str) -> str:
    """Build a JSON syntax check: the parser must skip one complete, valid value to reach a checksum."""
    wrapped_json = """concat('{"skipped":', tested, ',"sum":', xxhash64(tested), '}')"""
    checksum = f"from_json({wrapped_json}, 'sum bigint', {_STRICT_JSON_OPTIONS}).sum"
    return _let_sql("tested", json_expr, f"{checksum} <=> xxhash64(tested)")


def _let_sql(name: str, value: str, body: str) -> str:
    """Bind `name` to `value`, evaluated once, in `body`. Skips codegen, but few rows need this."""
    return f"transform(array({value}), {name} -> {body})[0]"
