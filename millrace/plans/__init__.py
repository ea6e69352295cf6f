"""The five jobs and their reports, one package per subject area.

In each package, `job` writes tables, `reports` and its sibling modules define DataFrame
transformations, `queries` runs both on a directory of input tables, and `sql` provides equivalent
DuckDB queries that the tests use as an independent reference.
"""
