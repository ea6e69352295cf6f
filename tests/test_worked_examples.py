"""Test queries on small tables against hand-computed results. People and companies are fictional."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from millrace.plans.catalogue import get_builtin_queries
from millrace.plans.company_sales.job import COMPANY_SALES
from millrace.plans.inputs import read_documents, read_input
from millrace.plans.purchases.job import PURCHASES
from millrace.sources.logged_table import HistoryExpiredError, LoggedTable
from millrace.sources.table import Table
from tests.awkward import write_tables
from tests.compare import assert_rows_equal, collect_sorted_rows

QUERIES = get_builtin_queries()
TIMESTAMP_BY_DAY = {n: datetime(2024, 12, n) for n in range(1, 20)}


def employee(employee_id, hire_date, salary=100, department="Lab"):
    return (
        employee_id,
        "Ada",
        "Lind",
        department,
        Decimal(salary),
        date.fromisoformat(hire_date),
        "A-B",
    )


def make_staged_rows(*documents):
    texts = (doc if isinstance(doc, str) else json.dumps(doc) for doc in documents)
    return [
        (doc_id, f"{doc_id}.json", TIMESTAMP_BY_DAY[doc_id], text)
        for doc_id, text in enumerate(texts, 1)
    ]


def make_purchase_record(customer_id, email, region, product, quantity, price, total):
    field_names = (
        "customerid email region productname quantity priceperunit totalsales".split()
    )
    return dict(
        zip(field_names, (customer_id, email, region, product, quantity, price, total))
    )


def report(period, revenue, reported_total):
    region = {
        "total_sales": revenue,
        "products": {"pan": {"units_sold": 1, "revenue": revenue}},
    }
    return {
        "sales_period": period,
        "total_revenue": reported_total,
        "regions": {"north": region},
    }


def make_change_row(row_id, seq, change_type, employee_id, department):
    return row_id, seq, change_type, employee_id, None, None, department, None, None


def make_product_row(product_id, name="Pan", category="Home", price=2.0, stock=5.0):
    return product_id, name, category, price, stock, "Acme", None


OMITTED_PURCHASE_FIELDS = (
    "name country productbrand purchasemode modeofpayment purchasedate"
)
RESENT_PURCHASES = [make_purchase_record(3, "c@x.example", "South", "Pot", 1, 4, 4)]
INPUT_TABLES = {
    "employee_raw": [
        employee("E1", "2023-12-31", 300),
        employee("E2", "2024-01-01", 200, "Shop"),
        employee("E2", "2024-12-31", 100),
        employee(None, "2025-01-01", 50, None),
    ],
    "employee_stage": [
        ("a.csv", 1, TIMESTAMP_BY_DAY[1], "é"),
        ("a.csv", 2, TIMESTAMP_BY_DAY[1], ""),
    ],
    "purchase_docs": make_staged_rows(
        [
            make_purchase_record(1, "a@x.example", "North", "Pan", 2, 5, 10)
            | {"category": "Garden"},
            make_purchase_record(2, " A@x.example", "North", "Pan", 1, 5, 6),
            make_purchase_record(2, "b@x.example", "north ", "Mug", "many", None, 3),
        ],
        *(
            RESENT_PURCHASES,
            RESENT_PURCHASES,
            "[]",
            "[]",
            "export failed",
            "export failed",
        ),
    ),
    "company_docs": make_staged_rows(
        {"companies": {"A": report("Q1", 10, 10), "B": report(None, 7, 8)}},
        {"companies": {"A": report("Q1", 12, 12), "C": {"regions": {"west": {}}}}},
        {"companies": {"A": report(None, 1, 1), "B": report(None, 7, 7)}},
        {"companies": {}},
    ),
    "statement_log": [
        (1, "fill", "INSERT", TIMESTAMP_BY_DAY[1]),
        (2, "move", "UPDATE", TIMESTAMP_BY_DAY[3]),
        (3, "idle", "UPDATE", TIMESTAMP_BY_DAY[4]),
        (4, "oops", "DELETE", TIMESTAMP_BY_DAY[10]),
    ],
    "employee_changes": [
        make_change_row(1, 1, "INSERT", "E1", "Lab"),
        make_change_row(2, 1, "INSERT", "E2", "Lab"),
        make_change_row(1, 2, "DELETE", "E1", "Lab"),
        make_change_row(3, 2, "INSERT", "E1", "Shop"),
        make_change_row(2, 4, "DELETE", "E2", "Lab"),
    ],
    "product_tgt": [
        make_product_row("P1"),
        make_product_row("P2", category=None),
        make_product_row("P3", "Pot"),
    ],
    "product_src": [
        (1, 1, *make_product_row("P1", price=3.0)),
        (2, 2, *make_product_row("P1", price=4.0)),
        (3, 1, *make_product_row("P2")),
        (4, 1, *make_product_row("P3", "Pot", stock=1.0)),
    ],
}

# Maps each query name to the columns to compare and the expected rows.
EXPECTED_RESULTS = {
    "hired_within_12_months": ("employee_id", [("E2",), ("E2",)]),
    "employee_reload_join": (
        "employee_id tenure_days",
        [("E1", "366"), ("E2", "365"), ("E2", "0"), (None, "-1")],
    ),
    "top_products_per_region": (
        "region sales_rank productname product_sale",
        [
            ("North", 1, "Pan", 16.0),
            ("north ", 1, "Mug", 3.0),
            ("South", 1, "Pot", 8.0),
        ],
    ),
    "purchase_amount_mismatches": ("doc_id element_index", [(1, 1)]),
    "spend_by_person": (
        "group_id group_size purchase_count total_spend",
        [(1, 2, 3, 19.0), (3, 1, 2, 8.0)],
    ),
    "resent_documents": (
        "stage first_doc_id last_doc_id times_sent",
        [("purchase_docs", 2, 3, 2)],
    ),
    "company_totals_reconcile": (
        "doc_id companies measure stated computed",
        [(1, "B", "total_revenue", 8.0, 7.0)],
    ),
    "company_latest_reports": (
        "companies sales_period doc_id report_count revenue",
        [("A", "Q1", 2, 2, 12.0)],
    ),
    "company_restated_revenue": (
        "companies superseded_reports all_revenue latest_revenue",
        [("A", 1, 23.0, 13.0), ("B", 0, 14.0, 14.0), ("C", 0, None, None)],
    ),
    "duplicate_employee_ids": ("*", [("E2", 2, 2), (None, 1, 1)]),
    "salary_tenure_model": (
        "department expected_salary",
        [("Lab", 3600.0), ("Lab", 1200.0), ("Shop", 2400.0), (None, 600.0)],
    ),
    "stage_inventory": (
        "stage file_name record_count size_bytes last_modified",
        [("employee_stage", "a.csv", 2, 4, TIMESTAMP_BY_DAY[1])]
        + [
            (stage, file_name, 1, len(text) + 1, uploaded_at)
            for stage in ("purchase_docs", "company_docs")
            for _, file_name, uploaded_at, text in INPUT_TABLES[stage]
        ],
    ),
    "purchase_field_quality": (
        "*",
        [
            ("category", 4, 0, 0, 1),
            ("quantity", 0, 0, 1, 4),
            ("priceperunit", 0, 1, 0, 4),
        ]
        + [
            (name, 0, 0, 0, 5)
            for name in "customerid email region productname totalsales".split()
        ]
        + [(name, 5, 0, 0, 0) for name in OMITTED_PURCHASE_FIELDS.split()],
    ),
    "purchase_spelling_variants": ("*", [("region", "north ", "North", 1)]),
    "flatten_company_headers": (
        "doc_id companies total_revenue region_count",
        [(1, "A", 10.0, 1), (1, "B", 8.0, 1), (2, "A", 12.0, 1), (2, "C", None, 1)]
        + [(3, "A", 1.0, 1), (3, "B", 7.0, 1)],
    ),
    "company_flatten_gaps": (
        "*",
        [(2, "C", "west", "no_products"), (4, None, None, "no_companies")],
    ),
    "statement_impact": (
        "statement_id inserted_rows deleted_rows rows_after",
        [("fill", 2, 0, 2), ("move", 1, 1, 2), ("idle", 0, 0, 2), ("oops", 0, 1, 1)],
    ),
    "headcount_by_statement": (
        "*",
        [
            (1, "Lab", 2),
            (2, "Lab", 1),
            (3, "Lab", 1),
            *((seq, "Shop", 1) for seq in (2, 3, 4)),
        ],
    ),
    "employee_row_history": (
        "row_id valid_from valid_to",
        [
            (1, TIMESTAMP_BY_DAY[1], TIMESTAMP_BY_DAY[3]),
            (2, TIMESTAMP_BY_DAY[1], TIMESTAMP_BY_DAY[10]),
            (3, TIMESTAMP_BY_DAY[3], None),
        ],
    ),
    "merge_change_preview": (
        "productid attribute new_text old_number new_number applied",
        [
            ("P1", "price", None, 2.0, 4.0, True),
            ("P2", "category", "Home", None, None, False),
            ("P3", "stockquantity", None, 5.0, 1.0, True),
        ],
    ),
    "stock_value_by_supplier": (
        "*",
        [("Acme", "Home", 2, 0, 22.0), ("Acme", None, 1, 0, 10.0)],
    ),
    "sales_against_stock": (
        "*",
        [("Pan", 3, 2, 10.0), ("Pot", 2, 1, 1.0), ("Mug", None, 0, None)],
    ),
    "expire_change_history": ("row_id seq", [(2, 1), (3, 2), (2, 4)]),
    "scd1_merge_unambiguous": (
        "productid price stockquantity merge_action",
        [
            ("P1", 2.0, 5.0, "kept"),
            ("P2", 2.0, 5.0, "kept"),
            ("P3", 2.0, 1.0, "updated"),
        ],
    ),
    "sales_fact_load": (
        "doc_id element_index productid match_count",
        [
            (1, 0, "P2", 1),
            (1, 1, "P1", 2),
            (1, 2, None, 0),
            (2, 0, "P3", 1),
            (3, 0, "P3", 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, tables, name):
    columns, expected_rows = EXPECTED_RESULTS[name]
    assert_rows_equal(
        QUERIES[name](spark, tables).select(columns.split()), expected_rows
    )


def test_all_revenue_matches_revenue_by_company(spark, sample_tables):
    restated_df, by_company_df = (
        QUERIES[name](spark, sample_tables)
        for name in ("company_restated_revenue", "revenue_by_company")
    )
    assert_rows_equal(
        restated_df.select("companies", "all_revenue").dropna(),
        by_company_df.dropna().collect(),
    )


def test_expire_limits_time_travel_to_retention_window(spark, tables):
    log_dfs = (
        read_input(spark, tables, name)
        for name in ("employee_changes", "statement_log")
    )
    table = LoggedTable(*map(Table.scratch_copy, log_dfs))
    recent_snapshots = {
        name: collect_sorted_rows(table.read_before(name)) for name in ("idle", "oops")
    }
    table.expire(timedelta(days=7))
    version = table.changes.current_version()
    table.expire(timedelta(days=7))
    assert table.changes.current_version() == version and table.horizon() == 2
    assert {
        name: collect_sorted_rows(table.read_before(name)) for name in recent_snapshots
    } == recent_snapshots
    with pytest.raises(HistoryExpiredError):
        table.read_before("move")
    with pytest.raises(HistoryExpiredError):
        table.restore("fill", "employee_id", "undo")


@pytest.mark.parametrize(
    ("kind", "stage"), [(PURCHASES, "purchase_docs"), (COMPANY_SALES, "company_docs")]
)
def test_each_view_matches_query_with_same_name(
    spark, warehouse, awkward_tables, kind, stage
):
    flat_table = warehouse.table("flat", "rows", kind.flat_schema)
    warehouse.define_views(kind.job, kind.views, flat_table)
    flat_table.append(
        kind.flatten(read_documents(spark, awkward_tables, stage)).select(
            flat_table.columns
        )
    )
    for name in kind.views:
        view_df = spark.table(warehouse.view_name(kind.job, name))
        expected_df = QUERIES[name](spark, awkward_tables)
        assert view_df.dtypes == expected_df.dtypes
        assert_rows_equal(view_df, expected_df.collect(), name)
