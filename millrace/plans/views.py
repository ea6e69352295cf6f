"""Spark SQL templates for the reporting views, using the same ranking rules as the reports."""

from millrace.functions.amounts import total_sql
from millrace.sources.warehouse import View


def totals(keys: str, measure: str, alias: str, where: str = "true") -> View:
    """Build a view that sums `measure`, grouped by the comma-separated `keys`."""
    sum_expr = f"{total_sql(measure)} AS {alias}"
    return View(
        f"SELECT {keys}, {sum_expr} FROM {{source}} WHERE {where} GROUP BY {keys}"
    )


def ranked_totals_view(
    keys: str, measure: str, alias: str, direction: str, limit: int, where: str = "true"
) -> View:
    """Build a view of the first `limit` rows of `totals`, ranked by the sum rounded to cents."""
    totals_query = totals(keys, measure, alias, where).query
    return View(
        f"SELECT * FROM ({totals_query}) {first(limit, f'round({alias}, 2) {direction}', keys)}"
    )


def first(limit: int, order_by: str, tiebreakers: str) -> str:
    """Build ORDER BY and LIMIT clauses that sort by `order_by`, then `tiebreakers`, nulls last."""
    sort_keys = ", ".join(
        f"{key} NULLS LAST" for key in (order_by, *tiebreakers.split(", "))
    )
    return f"ORDER BY {sort_keys} LIMIT {limit}"


def min_or_max_rows_view(
    columns: str, agg_func: str, measure: str, over: str | None = None
) -> View:
    """Build a view of `columns` where `measure` equals its global `agg_func` ('min' or 'max')."""
    subquery = f"SELECT {agg_func}({measure}) FROM {{source}}"
    return View(
        f"SELECT {columns} FROM {{source}} WHERE {measure} = ({subquery})", over
    )
