"""Tests for running and rerunning jobs on typical staged files. All data is synthetic."""

import json
import os
import time
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.plans.company_sales.job import COMPANY_SALES
from millrace.plans.documents import DocumentJob
from millrace.plans.inputs import EMPLOYEE_RAW_SCHEMA
from millrace.plans.products.job import ProductJob
from millrace.plans.purchases.job import PURCHASES
from millrace.plans.purchases.trends import MONTHLY_SALES_SCHEMA, MonthlySales
from millrace.plans.workforce import queries as workforce
from millrace.plans.workforce.job import EMPLOYEE_CSV, WorkforceJob
from millrace.plans.workforce.refine import Thresholds, refine
from millrace.sources.table import Table, create_literal_df
from millrace.sources.warehouse import Warehouse
from millrace.streaming.replay import catch_up_and_fail
from tests.compare import assert_rows_equal

AS_OF = date(2024, 12, 31)
ADA_CSV_LINE = "E1,Ada,Lind,Lab,10000,2022-01-01,North-Upper-Norland"
BO_CSV_LINE = "E2,Bo,,Lab,9999999,2024-01-11,Norland"


def make_csv_text(*lines):
    return "".join(f"{line}\n" for line in ["header", *lines])


def make_product_csv_line(product_id, name, price=1):
    return f"{product_id},{name},Home,{price},5,Acme,4"


def test_workforce_job_loads_each_file_once(spark, warehouse, upload):
    stage = upload({"a.csv": make_csv_text(ADA_CSV_LINE, "too,short")})
    WorkforceJob(warehouse, AS_OF).run(stage)
    job = WorkforceJob(warehouse, AS_OF)
    job.run(upload({"b.csv": make_csv_text(BO_CSV_LINE)}))

    ada = (
        "E1",
        "Ada Lind",
        "Lab",
        Decimal(120000),
        date(2022, 1, 1),
        "Mid-level",
        "1095",
    )
    bo = ("E2", None, "Lab", None, date(2024, 1, 11), "New Hire", "355")
    expected = [
        (*ada, "North", "Norland", "YES", "YES"),
        (*bo, "Norland", "Norland", "YES", "NO"),
    ]
    assert_rows_equal(job.refined.read(), expected)
    assert_rows_equal(job.quarantine.read(), [("a.csv", 3, "field_count", "too,short")])
    assert_rows_equal(job.overflows.read().select("employee_id"), [("E2",)])
    for name, report_df in job.reports().items():
        assert_rows_equal(
            spark.table(f"{warehouse.prefix}workforce_reports.{name}"),
            report_df.collect(),
        )
    assert len(job.reports()) == 6


def test_ingest_recovers_from_failure_and_loads_files_with_old_timestamps(
    warehouse, upload, tmp_path
):
    job = WorkforceJob(warehouse, AS_OF)
    ingest = job.ingest(
        upload({"a.csv": make_csv_text(ADA_CSV_LINE, ADA_CSV_LINE, "")})
    )
    catch_up_and_fail(ingest)
    ingest.catch_up()
    upload({"old.csv": make_csv_text(ADA_CSV_LINE)})
    os.utime(tmp_path / "stage" / "old.csv", (10**8, 10**8))
    ingest.catch_up()
    assert_rows_equal(job.payroll.read(), [("Lab", "Mid-level", 3, Decimal(360000))])
    assert [
        table.read().count() for table in (job.raw, job.refined, job.quarantine)
    ] == [3, 3, 1]


def test_ingest_resumes_after_corrupt_file_is_removed(warehouse, upload, tmp_path):
    job = WorkforceJob(warehouse, AS_OF)
    ingest = job.ingest(
        upload({"a.csv": make_csv_text(ADA_CSV_LINE), "b.csv.gz": "no gzip"})
    )
    with pytest.raises(StreamingQueryException):
        ingest.catch_up()
    (tmp_path / "stage" / "b.csv.gz").unlink()
    ingest.catch_up()
    assert job.refined.read().count() == 1


@pytest.mark.parametrize("step", [WorkforceJob.load_new_only, WorkforceJob.upsert])
def test_load_and_quarantine_writes_are_idempotent(warehouse, upload, step):
    job = WorkforceJob(warehouse, AS_OF)
    lines = upload({"a.csv": make_csv_text(",,,,,,", "too,short")}).lines(EMPLOYEE_CSV)
    for _ in range(2):
        step(job, lines, "monday")
    assert job.raw.read().count() + job.refined.read().count() == 1
    assert job.quarantine.read().count() == 1


def test_refill_appends_rows_with_existing_ids_without_fan_out(spark, warehouse):
    job = WorkforceJob(warehouse, AS_OF)
    raw_df = create_literal_df(
        spark, [ADA_CSV_LINE.split(",")] * 2, EMPLOYEE_RAW_SCHEMA
    )
    job.refresh(raw_df)
    job.refill(raw_df)
    assert job.refined.read().count() == 4


def test_refine_defaults_to_current_date_and_accepts_custom_thresholds(spark):
    raw_df = create_literal_df(spark, [ADA_CSV_LINE.split(",")], EMPLOYEE_RAW_SCHEMA)
    recent_hire_df = raw_df.withColumn("hire_date", F.date_sub(F.current_date(), 30))
    thresholds = Thresholds(bonus_monthly_salary=10001, high_potential_days=30)
    refined_df = refine(recent_hire_df, thresholds=thresholds)
    flags_df = refined_df.select(
        "tenure_days", "bonus_eligibility", "high_potential_flag"
    )
    assert_rows_equal(flags_df, [("30", "NO", "YES")])


def test_sorted_reports_return_rows_in_order(spark, awkward_tables):
    countries = [
        row[0]
        for row in workforce.headcount_by_country(spark, awkward_tables).collect()
    ]
    assert countries == [*sorted(countries[:-1]), None]
    hire_dates = [
        row.hire_date for row in workforce.new_hires(spark, awkward_tables).collect()
    ]
    assert len(set(hire_dates)) > 1 and hire_dates == sorted(hire_dates)


def test_purchases_job_resumes_partially_failed_batch(
    spark, warehouse, upload, monkeypatch
):
    purchases = [
        {"region": "North", "totalsales": 5, "quantity": "two"},
        {"totalsales": "4.5"},
    ]
    stage = upload({"a.json": f"[\n{json.dumps(purchases)}\n"})
    failing_job = DocumentJob(warehouse, PURCHASES)
    monkeypatch.setattr(failing_job.flat, "adopt", None)
    with pytest.raises(TypeError, match="not callable"):
        failing_job.run(stage)

    job = DocumentJob(warehouse, PURCHASES)
    job.run(upload({"b.json": '[{"totalsales": 0.5}]'}))
    assert [job.raw.read().count(), job.flat.read().count()] == [2, 3]
    assert_rows_equal(job.quarantine.read(), [("a.json", 1, "invalid_json", "[")])
    assert_rows_equal(job.unreadable.read(), [("a.json", 2, "quantity", "two")])
    tied_regions_df = spark.table(f"{warehouse.prefix}purchases_top_region")
    assert_rows_equal(tied_regions_df, [("North", 5.0), (None, 5.0)])

    job.ingest(upload({"c.json": '[{"region": "North", "totalsales": 1}]'})).catch_up()
    assert_rows_equal(
        spark.table(f"{warehouse.prefix}purchases_top_region"), [("North", 6.0)]
    )


def test_company_sales_job_creates_views(warehouse, upload):
    products = {
        "laptop": {"units_sold": 3, "revenue": 30},
        "smartphone": {"revenue": "n/a"},
    }
    report = {"companies": {"Acme": {"regions": {"north": {"products": products}}}}}
    job = DocumentJob(warehouse, COMPANY_SALES)
    job.run(upload({"a.json": json.dumps(report)}))
    views = {
        name: warehouse.view_name(COMPANY_SALES.job, name)
        for name in COMPANY_SALES.views
    }
    assert {
        name: warehouse.spark.table(view).collect() for name, view in views.items()
    } == {
        "revenue_by_company": [("Acme", 30.0)],
        "top_companies": [("Acme", 30.0)],
        "bottom_regions_by_units": [("north", 3.0)],
        "top_product_by_revenue": [("laptop", 30.0)],
        "bottom_product_by_units": [("laptop", 3.0)],
        "top_laptop_region": [("north", 3.0)],
        "bottom_smartphone_markets": [("Acme", "north", None)],
    }
    assert_rows_equal(job.unreadable.read(), [("a.json", 1, "revenue", "n/a")])


def test_merges_full_extract_first_then_changes_in_numeric_order(warehouse, upload):
    files = {
        "product_fulldata.csv": make_csv_text(
            make_product_csv_line("P1", "full"), make_product_csv_line("P2", "full")
        ),
        "change_9 [draft.csv": make_csv_text(
            make_product_csv_line("P1", "nine"), make_product_csv_line("P2", "nine")
        ),
        "change_10/b.csv": make_csv_text(
            make_product_csv_line("P1", "early"), make_product_csv_line("P1", "last")
        ),
        "change_10/a.csv": make_csv_text(
            "bad line",
            make_product_csv_line("P3", "new"),
            make_product_csv_line("P1", "other file"),
        ),
    }
    job = ProductJob(warehouse, interval=None)
    job.run(upload(files))
    names_df = job.dimension.read().select("productid", "productname")
    assert_rows_equal(names_df, [("P1", "last"), ("P2", "nine"), ("P3", "new")])
    assert [job.source.read().count(), job.quarantine.read().count()] == [8, 1]


def test_merges_full_extract_in_subdirectory_first_and_applies_later_uploads(
    warehouse, upload
):
    job = ProductJob(warehouse, interval=None)
    uploads = [
        {"initial/product_fulldata.csv": 1, "changes/product_changedata.csv": 2},
        {"changes/product_changedata.csv": 3},
        {"initial/site_1/late.csv": 4},
    ]
    for files in uploads:
        job.run(
            upload(
                {
                    name: make_csv_text(make_product_csv_line("P1", "a", price))
                    for name, price in files.items()
                }
            )
        )
        assert_rows_equal(
            job.dimension.read().select("price"), [(float(max(files.values())),)]
        )
    assert job.source.read().count() == 4


def test_spark_job_count_is_nearly_constant_as_backlog_grows(spark, upload, count_jobs):
    job_counts = []
    for num_loads in (2, 200):
        job = ProductJob(Warehouse.scratch(spark), interval=None)
        stage = upload(
            {
                f"load_{n}.csv": make_csv_text(make_product_csv_line("P1", "a", n))
                for n in range(1, num_loads + 1)
            }
        )
        job_counts.append(count_jobs(partial(job.run, stage)))
        assert_rows_equal(job.dimension.read().select("price"), [(float(num_loads),)])
    assert job_counts[1] <= job_counts[0] + 3


def test_streaming_merge_triggers_on_interval_until_stopped(warehouse, upload):
    job = ProductJob(warehouse, interval="200 milliseconds")

    def wait_for_price(price):
        deadline = time.monotonic() + 120
        while job.dimension.read().select("price").collect() != [(price,)]:
            assert time.monotonic() < deadline and query.isActive
            time.sleep(0.2)

    query = job.run(
        upload({"1.csv": make_csv_text(make_product_csv_line("P1", "a", 1))})
    )
    try:
        wait_for_price(1)
        job.load_new(
            upload({"2.csv": make_csv_text(make_product_csv_line("P1", "a", 2))})
        )
        wait_for_price(2)
        query.processAllAvailable()
    finally:
        query.stop()

    stage = upload({"3.csv": make_csv_text(make_product_csv_line("P1", "a", 3))})
    job.load_new(stage)
    assert_rows_equal(job.dimension.read().select("price"), [(2.0,)])
    assert_rows_equal(job.pending().select("price"), [(3.0,)])
    ProductJob(warehouse, interval=None).run(stage)
    assert_rows_equal(job.dimension.read().select("price"), [(3.0,)])
    assert job.pending().isEmpty()


def test_monthly_refresh_writes_only_affected_partitions(spark, folder, tmp_path):
    def create_purchases_df(*rows):
        return create_literal_df(
            spark, rows, "purchasedate date, region string, totalsales double"
        )

    summary = MonthlySales(Table(folder, MONTHLY_SALES_SCHEMA))
    summary.refresh(
        create_purchases_df(("2024-01-05", "N", 1), ("2024-02-05", "N", 2.004)), "first"
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    late_df = create_purchases_df(
        ("2024-02-29", "N", 0.004), ("2024-02-01", None, None), (None, "N", 9)
    )
    for upload_id in ("late", "late", "first"):
        summary.refresh(late_df, upload_id)

    files_after = set(tmp_path.rglob("*.parquet"))
    assert files_before < files_after and {
        file.parent.name for file in files_after - files_before
    } == {"part=2024-02"}
    expected = [
        (date(2024, 1, 1), "N", 1, 1.0, "first"),
        (date(2024, 2, 1), "N", 2, 2.01, "late"),
        (date(2024, 2, 1), None, 1, None, "late"),
    ]
    assert_rows_equal(summary.read(), expected)
    assert Table(folder, MONTHLY_SALES_SCHEMA).read().count() == len(expected)
