"""Test joins, ranking, connected components and versioning against plain Python results."""

from collections import Counter
from fractions import Fraction
from itertools import groupby
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from millrace import scratch
from millrace.operators.components import connected_components
from millrace.operators.frequent import find_frequent_keys
from millrace.operators.joins import Lookup, semi_join, anti_join
from millrace.operators.ranking import (
    filter_by_extreme,
    bottom,
    latest,
    top,
    top_fraction,
)
from millrace.operators.versions import build_version_history
from tests.compare import assert_rows_equal, get_physical_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_lookup_joins_do_not_drop_or_duplicate_rows(spark, settings, threshold):
    left_rows = [("a", 1), ("a", 1), ("b", 2), ("A", 3), (None, 4)]
    left_df = spark.createDataFrame(left_rows, "key string, n int")
    right_df = spark.createDataFrame(
        [("a", 7), ("a", 7), ("c", 8), (None, 9)], "key string, m int"
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        lookup = Lookup(right_df.distinct(), "key")
        matched = [("a", 1, 7), ("a", 1, 7)]
        assert_rows_equal(
            lookup.join(left_df), matched + [(*row, None) for row in left_rows[2:]]
        )
        assert_rows_equal(
            lookup.join(left_df, "inner", match_null=True), [*matched, (None, 4, 9)]
        )
        assert_rows_equal(semi_join(left_df, right_df, "key"), left_rows[:2])
        assert_rows_equal(anti_join(left_df, right_df, "key"), left_rows[2:])
        assert_rows_equal(anti_join(left_df.filter("n < 0"), right_df, "key"), [])


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_distributed_across_partitions(spark, settings, hot_key):
    key = F.when(F.col("id") < 8000, F.lit(hot_key)).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(16000).select("id", key)
    with settings(NO_BROADCAST_CONF | NO_COALESCE_CONF):
        joined_df = Lookup(
            spark.range(16000).selectExpr("id AS key", "-id AS m"), "key"
        ).join(skewed_df)
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id(), "m").collect()
        )
    assert partition_sizes.total() == 16000
    assert max(partition_sizes.values()) < 6000


def test_salting_supports_maps_and_variants_but_rejects_mismatched_key_types(
    spark, settings
):
    df = spark.range(3).selectExpr(
        "id", "map(1, 2) AS pairs", "parse_json('1') AS json"
    )
    with settings(NO_BROADCAST_CONF):
        assert_rows_equal(anti_join(df, spark.range(2), "id").select("id"), [(2,)])
    with pytest.raises(TypeError, match="bigint"):
        anti_join(df, spark.range(2).selectExpr("int(id) AS id"), "id")


def test_lookup_is_broadcast_only_within_threshold(spark, settings):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        for num_rows, is_broadcast in ((100, True), (100_000, False)):
            joined_df = Lookup(spark.range(num_rows), "id").join(spark.range(100_000))
            assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_ranking_orders_nulls_last_and_handles_ties(spark):
    rows = [("b", 2), ("a", 2), (None, 2), ("c", None), ("d", 1)]
    scores_df = spark.createDataFrame(rows, "name string, score int")
    score = F.col("score")
    assert top(scores_df, 2, score, ["name"]).collect() == [("a", 2), ("b", 2)]
    assert bottom(scores_df, 2, score, ["name"]).collect() == [("d", 1), ("a", 2)]
    assert_rows_equal(filter_by_extreme(scores_df, F.max, score), rows[:3])
    assert_rows_equal(
        filter_by_extreme(scores_df.filter(score.isNull()), F.min, score), []
    )


def test_latest_takes_all_columns_from_the_same_row(spark):
    rows = [
        ("a", None, 9, "undated"),
        ("a", 1, 1, "old"),
        ("a", 1, 2, None),
        ("b", None, 1, "x"),
    ]
    df = spark.createDataFrame(rows, "key string, day int, line int, text string")
    assert_rows_equal(latest(df, ["key"], ["day", "line"]), rows[2:])


@pytest.mark.parametrize(
    "share", [Fraction(1, 5000), Fraction(1, 10), Fraction(2, 3), Fraction(1)]
)
def test_top_fraction_is_exact_with_duplicates_at_cutoff(spark, settings, share):
    rng = Random(2)
    rows = [(rng.randrange(100), rng.choice("abc")) for _ in range(2001)] + [
        (95, "b")
    ] * 1000
    df = spark.createDataFrame(
        [*rows, (None, "a")], "pay int, name string"
    ).repartition(5)
    expected = sorted(rows, key=lambda row: (-row[0], row[1]))[
        : ceil(len(rows) * share)
    ]
    with settings(NO_COALESCE_CONF):
        assert_rows_equal(top_fraction(df, share, "pay", ["name"]), expected)


def test_top_fraction_rejects_zero_fraction(spark):
    with pytest.raises(ValueError, match="share"):
        top_fraction(spark.range(3), Fraction(0), "id", [])


def test_finds_frequent_keys_in_long_tail_distribution(spark):
    keys = (
        ["hot"] * 3000
        + ["edge"] * 100
        + ["below"] * 99
        + [f"k{n}" for n in range(6801)]
    )
    keys_df = spark.createDataFrame(
        [(key,) for key in keys + [None] * 5000], "key string"
    )
    for df in (keys_df, keys_df.repartition(13)):
        assert_rows_equal(
            find_frequent_keys(df, "key", 0.01), [("hot", 3000), ("edge", 100)]
        )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(900, 999)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges * 2, "a long, b long")),
        expected,
    )


@pytest.mark.parametrize("rows_per_slice", [3, 40, 10_000])
def test_version_history_is_independent_of_hot_key_slice_size(spark, rows_per_slice):
    rng = Random(4)
    positions = [*rng.sample(range(2000), 598), 2**62, 2**62 + 1]
    rows = [
        (rng.choice(["hot"] * 6 + list("abcdefgh")), rng.randrange(4), position)
        for position in positions
    ]
    rows = [(*row, rng.choice(["x"] * 12 + ["y", None])) for row in rows]
    rows += [
        ("steady", load, 3000 + 50 * load + n, None)
        for load in range(3)
        for n in range(50)
    ]

    expected = []
    for key, key_rows in groupby(sorted(rows), lambda row: row[0]):
        runs = [
            (value, next(run)[1])
            for value, run in groupby(key_rows, lambda row: row[3])
        ]
        end_loads = [load for _, load in runs[1:]] + [None]
        expected += [
            (key, n, *run, end) for n, (run, end) in enumerate(zip(runs, end_loads), 1)
        ]

    df = spark.createDataFrame(
        [*rows, (None, 0, -1, "x")], "k string, l long, p long, v string"
    )
    assert_rows_equal(
        build_version_history(df, "k", ["v"], "l", "p", rows_per_slice), expected
    )


def test_connected_components_cleans_up_intermediate_scratch_data(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: folder)
    components_df = connected_components(
        spark.range(20).selectExpr("id", "id + 1 AS next")
    )
    assert folder.match_count("millrace-*") == 1
    assert_rows_equal(components_df, [(node, 0) for node in range(1, 21)])
