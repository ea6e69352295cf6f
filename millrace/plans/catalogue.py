"""Registry of built-in queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.company_sales import queries as company_sales
from millrace.plans.products import queries as products
from millrace.plans.purchases import queries as purchases
from millrace.plans.recovery import queries as recovery
from millrace.plans.warehouse import queries as warehouse
from millrace.plans.workforce import queries as workforce


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each domain's `queries` module, keyed by name."""
    return {
        name: function
        for module in (
            workforce,
            purchases,
            company_sales,
            recovery,
            products,
            warehouse,
        )
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
