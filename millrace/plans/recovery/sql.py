"""DuckDB reference SQL for the history and recovery queries."""

_DETAIL_COLUMNS = "first_name, last_name, department, salary, hire_date"
_EMPLOYEE_COLUMNS = f"employee_id, {_DETAIL_COLUMNS}"
_LAST_DELETE = "(SELECT max(seq) FROM statement_log WHERE statement_type = 'DELETE')"
_INSERTS = "(FROM employee_changes WHERE change_type = 'INSERT')"
_DELETES = "(FROM employee_changes WHERE change_type = 'DELETE')"

RECOVERED_EMPLOYEES = """
WITH filled AS (SELECT * EXCLUDE (location) REPLACE (salary::DOUBLE AS salary) FROM employee_raw)
SELECT *, false AS restored FROM filled WHERE (employee_id IN ('E2', 'E7')) IS NOT TRUE
UNION ALL
SELECT *, true FROM filled WHERE (employee_id IN ('E2', 'E7')) IS NOT FALSE"""

EMPLOYEES_OF_OPEN_DEPARTMENTS = """
FROM employee_raw WHERE (department IN ('Field Operations', 'Print Shop')) IS NOT TRUE"""

CURRENT_ROWS = f"SELECT row_id, {_EMPLOYEE_COLUMNS} FROM {_INSERTS} ANTI JOIN {_DELETES} USING (row_id)"

ROWS_BEFORE_LAST_DELETE = f"""
SELECT row_id, {_EMPLOYEE_COLUMNS} FROM {_INSERTS}
WHERE seq < {_LAST_DELETE}
  AND row_id NOT IN (SELECT row_id FROM {_DELETES} WHERE seq < {_LAST_DELETE})"""

RESTORED_TABLE = f"""
SELECT row_id AS source_row_id, false AS restored, {_EMPLOYEE_COLUMNS} FROM ({CURRENT_ROWS})
UNION ALL
SELECT row_id, true, {_EMPLOYEE_COLUMNS}
FROM ({ROWS_BEFORE_LAST_DELETE}) ANTI JOIN ({CURRENT_ROWS}) USING (employee_id)"""

RESTORE_CONFLICTS = f"""
SELECT gone.row_id, employee_id, count(*) AS current_rows,
       bool_or(gone.details IS NOT DISTINCT FROM here.details) AS identical
FROM (SELECT *, ({_DETAIL_COLUMNS}) AS details FROM {_DELETES} WHERE seq = {_LAST_DELETE}) gone
JOIN (SELECT *, ({_DETAIL_COLUMNS}) AS details FROM ({CURRENT_ROWS})) here USING (employee_id)
GROUP BY ALL"""


def _deduplicate_by_id_sql(snapshot_sql: str) -> str:
    return f"""
    SELECT *, ({_DETAIL_COLUMNS}) AS details FROM ({snapshot_sql}) WHERE employee_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY employee_id)"""


SNAPSHOT_DIFF = f"""
SELECT employee_id,
       if(was.row_id IS NULL, 'added', if(now.row_id IS NULL, 'removed', 'changed')) AS diff_type,
       was.department AS old_department, now.department AS new_department,
       was.salary AS old_salary, now.salary AS new_salary
FROM ({_deduplicate_by_id_sql(ROWS_BEFORE_LAST_DELETE)}) was
FULL JOIN ({_deduplicate_by_id_sql(CURRENT_ROWS)}) now USING (employee_id)
WHERE was.details IS DISTINCT FROM now.details"""

CHANGES_SINCE_FIRST_DELETE = """
WITH since AS (
    FROM employee_changes
    WHERE seq > (SELECT min(seq) FROM statement_log WHERE statement_type = 'DELETE'))
FROM since one ANTI JOIN since other
ON one.row_id = other.row_id AND one.change_type <> other.change_type"""

STATEMENT_IMPACT = f"""
SELECT seq, statement_id, statement_type,
       (SELECT count(*) FROM {_INSERTS} c WHERE c.seq = s.seq) AS inserted_rows,
       (SELECT count(*) FROM {_DELETES} c WHERE c.seq = s.seq) AS deleted_rows,
       (SELECT count(*) FROM {_INSERTS} c WHERE c.seq <= s.seq)
       - (SELECT count(*) FROM {_DELETES} c WHERE c.seq <= s.seq) AS rows_after
FROM statement_log s"""

HEADCOUNT_BY_STATEMENT = f"""
SELECT s.seq, i.department, count(*) AS employee_count
FROM {_INSERTS} i LEFT JOIN {_DELETES} d USING (row_id)
JOIN statement_log s ON i.seq <= s.seq AND (d.seq IS NULL OR d.seq > s.seq)
GROUP BY ALL"""

ROW_HISTORY = f"""
SELECT row_id, {_EMPLOYEE_COLUMNS},
       (SELECT executed_at FROM statement_log s WHERE s.seq = i.seq) AS valid_from,
       (SELECT executed_at FROM {_DELETES} d JOIN statement_log USING (seq)
        WHERE d.row_id = i.row_id) AS valid_to
FROM {_INSERTS} i"""

UNEXPIRED_CHANGES = f"""
FROM employee_changes WHERE row_id NOT IN (
    SELECT row_id FROM {_DELETES} WHERE seq <= (
        SELECT max(seq) FROM statement_log
        WHERE executed_at <= (SELECT max(executed_at) - INTERVAL 7 DAY FROM statement_log)))"""
