"""Valid JSON beyond the parser's limits is loaded or refused, never dropped. It is all made up."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millrace.plans.company_sales.flatten import product_entries
from millrace.plans.documents import DocumentJob, describe_documents
from millrace.plans.inputs import parse_documents
from millrace.plans.purchases.flatten import flatten_purchases
from millrace.plans.purchases.job import PURCHASES
from millrace.sources.formats import JsonFormat
from tests.compare import assert_rows_equal

OVER_LIMIT_JSON_FACTORIES = {
    "depth": lambda: "[" * 1500 + "]" * 1500,
    "number": lambda: f"[{'1' * 1500}]",
    "key": lambda: f'{{"{"k" * 60_000}": 1}}',
    "string": lambda: f'["{"s" * 21_000_000}"]',
}


def test_loads_all_purchases_from_array_over_128_mib(warehouse, upload):
    purchases = [{"quantity": n, "note": "x" * 10_000} for n in range(14_000)]
    job = DocumentJob(warehouse, PURCHASES, JsonFormat(whole_file=True))
    job.run(upload({"export.json": json.dumps([*purchases, None, "text"], indent=1)}))
    assert_rows_equal(
        job.flat.read().agg(F.count("*"), F.count_distinct("quantity")),
        [(14_002, 14_000)],
    )
    summary_df = describe_documents(job.raw.read(), job.quarantine.read(), "file_name")
    assert_rows_equal(summary_df, [("export.json", "array", 14_002)])


def test_chunked_and_whole_documents_flatten_identically(spark):
    company = {
        "total_revenue": 0.1,
        "regions": {"n": {"products": {"laptop": {"revenue": "2"}}}},
    }
    documents = [
        [
            {"quantity": 2**60 + 1, "name": {"a": 1}},
            None,
            '{"quantity": 1}',
            [{"quantity": 1}],
        ],
        {"sender": 1, "companies": {"A": company, "B.": company, "C": None}},
    ]
    texts_df = spark.createDataFrame(
        [(json.dumps(document),) for document in documents], "json_data string"
    )
    large_text_df = texts_df.selectExpr(
        "CAST(NULL AS variant) AS json_data", "json_data AS large_text"
    )
    for flatten, columns in (
        (flatten_purchases, ["element_index", "quantity", "name"]),
        (product_entries, ["companies", "total_revenue", "regions", "revenue"]),
    ):
        expected = flatten(parse_documents(texts_df)).select(columns).collect()
        assert len(expected) > 1
        assert_rows_equal(
            flatten(JsonFormat().in_pieces(large_text_df)).select(columns), expected
        )


@pytest.mark.parametrize("limit", OVER_LIMIT_JSON_FACTORIES)
def test_over_limit_json_fails_load_if_valid_and_is_quarantined_if_malformed(
    warehouse, upload, limit
):
    job = DocumentJob(warehouse, PURCHASES)
    text = OVER_LIMIT_JSON_FACTORIES[limit]()
    with pytest.raises(PySparkException, match="beyond the parser's limits"):
        job.load_new(upload({"a.json": text}))
    assert job.raw.labels() == job.quarantine.labels() == []
    job.loader.load_new(upload({"a.json": text[:-1]}))
    assert_rows_equal(job.quarantine.read().select("reason"), [("invalid_json",)])
