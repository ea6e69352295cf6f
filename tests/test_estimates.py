"""Tests for approximate query error bounds and segmentation accuracy on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from millrace.plans.inputs import read_documents, read_input
from millrace.plans.purchases import queries as purchase_queries
from millrace.plans.purchases.customers import customers_by_country
from millrace.plans.purchases.flatten import flatten_purchases
from millrace.plans.purchases.segments import SegmentationModel, build_customer_profiles
from millrace.plans.workforce import queries as workforce_queries
from millrace.plans.workforce.pay import SALARY_PERCENTILES, estimate_salary_percentiles
from millrace.plans.workforce.refine import refine

PURCHASE_SCHEMA = "customerid long, purchasedate date, totalsales double"

parametrize_tables = pytest.mark.parametrize(
    "tables", ["sample_tables", "awkward_tables", "empty_tables"]
)


def assert_valid_salary_cutoffs(cutoffs_df, employees_df):
    salaries = defaultdict(list)
    for department, salary in employees_df.select(
        "department", "annual_salary"
    ).collect():
        if salary is not None:
            salaries[department].append(salary)
    rows = cutoffs_df.collect()
    assert Counter(row.department for row in rows) == Counter(salaries.keys())
    for row in rows:
        sorted_salaries = sorted(salaries[row.department])
        assert row.employee_count == len(sorted_salaries)
        for name, quantile in SALARY_PERCENTILES.items():
            assert row[name] in sorted_salaries
            assert bisect_left(sorted_salaries, row[name]) <= (quantile + 0.001) * len(
                sorted_salaries
            )
            assert bisect_right(sorted_salaries, row[name]) >= (quantile - 0.001) * len(
                sorted_salaries
            )


def assert_valid_purchase_estimates(estimates_df, purchases_df):
    exact_df = purchases_df.groupBy("country").agg(
        F.count("*"), F.count_distinct("customerid")
    )
    expected = {
        country: (
            purchase_count,
            pytest.approx(customer_count, rel=0.05, abs=2) if customer_count else 0,
        )
        for country, purchase_count, customer_count in exact_df.collect()
    }
    assert {
        country: tuple(metrics) for country, *metrics in estimates_df.collect()
    } == expected


@parametrize_tables
def test_salary_cutoffs_are_within_rank_error(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    employees_df = refine(read_input(spark, input_dir, "employee_raw"))
    assert_valid_salary_cutoffs(
        workforce_queries.approx_salary_cutoffs(spark, input_dir), employees_df
    )


def test_salary_cutoffs_are_within_rank_error_after_sketch_compression(spark):
    salary = (
        (F.pmod(F.xxhash64("id"), 10**9) / 100)
        .cast("decimal(10,2)")
        .alias("annual_salary")
    )
    employees_df = spark.range(200_000).select(F.lit("Lab").alias("department"), salary)
    assert_valid_salary_cutoffs(estimate_salary_percentiles(employees_df), employees_df)


@parametrize_tables
def test_customer_estimates_are_within_five_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    purchases_df = flatten_purchases(read_documents(spark, input_dir, "purchase_docs"))
    assert_valid_purchase_estimates(
        purchase_queries.approx_customers_by_country(spark, input_dir), purchases_df
    )


def test_customer_estimates_are_accurate_from_zero_to_high_cardinality(spark):
    purchases_df = spark.range(1, 2**20).select(
        F.floor(F.log2("id")).cast("string").alias("country"),
        F.when(F.col("id") > 1, F.col("id") - F.col("id") % 2).alias("customerid"),
    )
    assert_valid_purchase_estimates(customers_by_country(purchases_df), purchases_df)


def test_segmentation_generalizes_to_held_out_customers(spark):
    rng = Random(1)
    rfm_by_segment = {1: (3, 30, 400), 2: (40, 6, 60), 3: (500, 1, 8)}
    true_segments, rows = {}, []
    for customer_id in range(600):
        true_segments[customer_id] = rng.choice([1, 2, 2, 3, 3, 3])
        days, count, amount = (
            base * rng.uniform(1, 1.6)
            for base in rfm_by_segment[true_segments[customer_id]]
        )
        rows += [(customer_id, date(2024, 12, 31) - timedelta(days), amount)] * round(
            count
        )
    profiles_df = build_customer_profiles(spark.createDataFrame(rows, PURCHASE_SCHEMA))

    model = SegmentationModel.learn(profiles_df.filter("customerid < 400"), count=3)
    held_out = model.assign(profiles_df.filter("customerid >= 400")).collect()
    assert len(held_out) == 200
    assert sum(row.segment == true_segments[row.customerid] for row in held_out) >= 196


@pytest.mark.parametrize("customers", [1, 2, 9])
def test_customers_with_identical_profiles_share_a_segment(spark, customers):
    rows = [(customer_id, None, None) for customer_id in range(customers)]
    profiles_df = build_customer_profiles(spark.createDataFrame(rows, PURCHASE_SCHEMA))
    assignments = SegmentationModel.learn(profiles_df).assign(profiles_df).collect()
    assert [row.segment for row in assignments] == [1] * customers


@parametrize_tables
def test_every_customer_gets_one_segment(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    purchases_df = flatten_purchases(read_documents(spark, input_dir, "purchase_docs"))
    counts = dict(
        purchases_df.dropna(subset="customerid").groupBy("customerid").count().collect()
    )
    rows = purchase_queries.customer_segments(spark, input_dir).collect()
    assert sorted((row.customerid, row.purchase_count) for row in rows) == sorted(
        counts.items()
    )
    assert {row.segment for row in rows} == (set(range(1, 6)) if counts else set())
