"""Test that shards are balanced with contiguous slots and that mixing follows source weights."""

from collections import Counter
from itertools import accumulate
from math import exp, lgamma, log
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.llm.mixing import (
    poisson_quantile,
    compute_sampling_rates,
    replicate,
    with_shuffle_keys,
)
from millrace.llm.sharding import assign_shards, find_splitters, write_shards
from tests.compare import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_shards_are_balanced_with_skewed_text(spark):
    rng = Random(0)
    texts = [generate_text(rng, rng.randint(1, 40)) for _ in range(1600)]
    texts += ["the hot text " * 9] * 1000 + [f"pair {n // 2}" for n in range(400)]
    docs = create_documents_df(spark, enumerate(texts))
    sharded_df = assign_shards(docs, 7)
    assert get_physical_plan(sharded_df).count("Exchange") == 1

    assignments = sharded_df.withColumn("hash", F.xxhash64("text")).toPandas()
    assert sorted(assignments.doc_id) == list(range(3000))
    assert_contiguous_slots(assignments)
    by_key, by_position = (
        assignments.sort_values(cols)
        for cols in (["hash", "doc_id"], ["shard", "slot"])
    )
    assert list(by_key.doc_id) == list(by_position.doc_id)
    for shard, cumulative_size in enumerate(
        accumulate(assignments.groupby("shard")["size"].sum()), 1
    ):
        assert (
            abs(cumulative_size - assignments["size"].sum() * shard / 7)
            <= assignments["size"].max()
        )
    assert (assignments.groupby("text").shard.nunique() > 1).sum() == 1
    assert collect_sorted_rows(
        assign_shards(docs.repartition(5), 7)
    ) == collect_sorted_rows(sharded_df)


def test_hot_key_is_split_across_ranges(spark):
    group_expr = "if(id % 3 = 0, 0, id) AS group"
    keys = spark.range(30_000).selectExpr(group_expr, "id AS position", "1L AS size")
    ranges, split_indices = find_splitters(keys, 4, tolerance=0)
    assert max(key_range.rows for key_range in ranges) <= 1000
    assert [sum(key_range.rows for key_range in ranges[:i]) for i in split_indices] == [
        7_500,
        15_000,
        22_500,
    ]


def test_assigns_all_edge_case_rows_to_shards(spark):
    sharded_df = assign_shards(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows())), 16
    )
    sizes = [
        (doc_id, len((text or "").encode()) + 1)
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_rows_equal(sharded_df.select("doc_id", "size"), sizes)
    assert_conflicting_columns_preserved(sharded_df, replaced=["size"])
    assignments = sharded_df.select("shard", "slot").toPandas()
    assert assignments.shard.between(0, 15).all()
    assert_contiguous_slots(assignments)


def test_write_shards_preserves_all_rows_in_slot_order(spark, tmp_path):
    rng, output_dir = Random(1), tmp_path / "shards"
    rows = [
        (n, generate_text(rng, 300), "web") for n in range(400)
    ] + make_edge_case_rows()
    write_shards(assign_shards(create_documents_df(spark, rows), 3), str(output_dir))
    assert_rows_equal(
        spark.read.parquet(str(output_dir)).select("doc_id", "text", "source"), rows
    )
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in output_dir.glob("shard=*/*.parquet")
    ]
    assert len(slots_per_file) >= 3 and all(
        slots == sorted(slots) for slots in slots_per_file
    )


def test_poisson_quantile_inverts_cdf_across_rates(spark):
    cases = []
    for rate in (0.001, 0.7, 4.0, 120.0, 5000.0):
        pmf = (exp(k * log(rate) - rate - lgamma(k + 1)) for k in range(7000))
        cdf = list(accumulate(pmf))
        for probability in (1e-6, 0.3, 0.5, 0.9, 0.9999):
            cases.append(
                (probability, rate, sum(total <= probability for total in cdf))
            )
    df = spark.createDataFrame(cases, "share double, rate double, count int")
    assert_rows_equal(
        df.withColumn("count", poisson_quantile(F.col("share"), F.col("rate"))), cases
    )


def test_mixture_matches_source_weights_and_is_shuffled(spark):
    source_expr = (
        "if(id < 9000, 'web', if(id < 9500, 'spam', if(id < 9990, 'wiki', NULL)))"
    )
    docs = spark.range(10_000).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source_expr} AS source"
    )
    rates = compute_sampling_rates(
        docs, {"web": 5, "wiki": 3, None: 2, "absent": 7}, epochs=2
    )
    expected = [
        ("web", 0.5, 10 / 9),
        ("spam", 0, 0),
        ("wiki", 0.3, 600 / 49),
        (None, 0.2, 400.0),
    ]
    assert_rows_equal(rates.drop("size"), expected)

    mixed_df = replicate(docs, rates)
    sources = [row.source for row in mixed_df.collect()]
    assert Counter(sources) == pytest.approx(
        {"web": 10_000, "wiki": 6000, None: 4000}, rel=0.05
    )
    assert Counter(sources[:500]) == pytest.approx(
        {"web": 250, "wiki": 150, None: 100}, rel=0.3
    )
    assert collect_sorted_rows(
        replicate(docs.repartition(3), rates)
    ) == collect_sorted_rows(mixed_df)
    assert collect_sorted_rows(replicate(docs, rates, seed=1)) != collect_sorted_rows(
        mixed_df
    )
    assert collect_sorted_rows(
        with_shuffle_keys(mixed_df.select(docs.columns))
    ) == collect_sorted_rows(mixed_df)


def test_mixing_preserves_edge_case_rows(spark, settings):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = replicate(
            docs, compute_sampling_rates(docs, temperature=1, epochs=12)
        )
        assert_rows_equal(
            mixed_df.select("doc_id", "text", "source").distinct(),
            set(make_edge_case_rows()),
        )
        assert_conflicting_columns_preserved(mixed_df)
    with pytest.raises(ValueError, match="negative"):
        compute_sampling_rates(docs, {"web": -1})
