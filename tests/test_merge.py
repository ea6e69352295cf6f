"""Tests for SCD Type 1 merges against a row-by-row Python reference implementation."""

from collections import Counter
from dataclasses import replace
from random import Random

import pytest

from millrace.operators.backlog import SequentialMerge
from millrace.operators.conflicts import conflicts
from millrace.operators.merge import MergeConflictError, merge
from millrace.operators.merge_rule import MergeRule
from millrace.sources.table import Table
from tests.compare import assert_rows_equal, collect_sorted_rows

DEFAULT_RULE = MergeRule("id", ("name", "price"))
NULL_SAFE_RULE = replace(DEFAULT_RULE, null_safe=True)
TARGET_SCHEMA = "id string, name string, price double"
SOURCE_SCHEMA = f"{TARGET_SCHEMA}, load long, line long"

parametrize_merge_rules = pytest.mark.parametrize(
    "rule", [DEFAULT_RULE, NULL_SAFE_RULE], ids=["plain", "null_safe"]
)


def overwrites(rule, old, new):
    pairs = list(zip(old[1:3], new[1:3]))
    return any(a != b and (rule.null_safe or None not in (a, b)) for a, b in pairs)


def generate_row(rng, ids):
    return (
        rng.choice(ids),
        rng.choice(["a", "a", "b", None]),
        rng.choice([1.0, 2.0, None]),
    )


def test_update_to_null_requires_another_change_unless_null_safe(spark):
    target_df = spark.createDataFrame(
        [(key, "a", 1.0) for key in ("p", "q", "r", None)], TARGET_SCHEMA
    )
    source_rows = [
        ("p", "a", None),
        ("q", "b", None),
        ("s", "c", 3.0),
        (None, "a", 1.0),
    ]
    source_df = spark.createDataFrame(
        [(*row, 1, 1) for row in source_rows], SOURCE_SCHEMA
    )
    common_rows = [
        ("q", "b", None, "updated"),
        ("r", "a", 1.0, "kept"),
        ("s", "c", 3.0, "inserted"),
        (None, "a", 1.0, "kept"),
        (None, "a", 1.0, "inserted"),
    ]
    assert_rows_equal(
        merge(target_df, source_df, DEFAULT_RULE, ["line"]),
        [("p", "a", 1.0, "kept"), *common_rows],
    )
    assert_rows_equal(
        merge(target_df, source_df, NULL_SAFE_RULE, ["line"]),
        [("p", "a", None, "updated"), *common_rows],
    )


@parametrize_merge_rules
def test_merge_is_idempotent_for_non_null_keys(spark, rule):
    rng = Random(1)
    target_df = spark.createDataFrame(
        [generate_row(rng, "abcd") for _ in range(8)], TARGET_SCHEMA
    )
    source_rows = [(*generate_row(rng, "cdef"), 1, line) for line in range(30)]
    source_df = spark.createDataFrame(source_rows, SOURCE_SCHEMA)
    merged_df = merge(target_df, source_df, rule, ["line"]).drop("merge_action")
    assert_rows_equal(
        merge(merged_df, source_df, rule, ["line"]),
        [(*row, "kept") for row in collect_sorted_rows(merged_df)],
    )


@parametrize_merge_rules
@pytest.mark.parametrize("loads_per_pass", [2, 64])
def test_sequential_merge_applies_loads_in_order(spark, rule, loads_per_pass):
    rng = Random(2)
    target_rows = [(*generate_row(rng, [None, *"abcdef"]), None) for _ in range(12)]
    ids = [None, *"cdefghijklmn"]
    source_rows = [
        (*generate_row(rng, ids), rng.choice([-5, 0, 3, 40, 41]), n) for n in range(70)
    ]

    expected, expected_audit = list(target_rows), []
    for load_id in sorted({row[3] for row in source_rows}):
        rows = [row[:4] for row in source_rows if row[3] == load_id]
        latest_by_key = {row[0]: row for row in rows if row[0] is not None}
        matched = [
            index for index, old in enumerate(expected) if old[0] in latest_by_key
        ]
        updated = [
            index
            for index in matched
            if overwrites(rule, expected[index], latest_by_key[expected[index][0]])
        ]
        for index in updated:
            expected[index] = latest_by_key[expected[index][0]]
        inserts = [
            latest_by_key[key]
            for key in latest_by_key.keys() - {old[0] for old in expected}
        ]
        inserts += [row for row in rows if row[0] is None]
        expected += inserts
        expected_audit.append(
            (
                load_id,
                len(rows),
                len(inserts),
                len(updated),
                len(matched) - len(updated),
                len(expected),
            )
        )

    target_df = spark.createDataFrame(target_rows, f"{TARGET_SCHEMA}, written_by long")
    source_df = spark.createDataFrame(source_rows, SOURCE_SCHEMA)
    sequential_merge = SequentialMerge(
        rule, "load", ["line"], "written_by", loads_per_pass
    )
    assert_rows_equal(sequential_merge.merge(target_df, source_df), expected)
    assert_rows_equal(sequential_merge.audit(target_df, source_df), expected_audit)


@parametrize_merge_rules
def test_conflicts_and_unordered_merge_match_brute_force_reference(spark, rule):
    rng = Random(3)
    ids = [None, *["hot"] * 20, *map(str, range(60))]
    target_rows = [generate_row(rng, ids) for _ in range(120)]
    source_rows = [generate_row(rng, ids) for _ in range(170)]

    def find_updates(old):
        return [
            new
            for new in source_rows
            if old[0] == new[0] is not None and overwrites(rule, old, new)
        ]

    max_updates = Counter()
    for old in target_rows:
        max_updates[old[0]] = max(max_updates[old[0]], len(find_updates(old)))
    key_counts = [
        Counter(row[0] for row in side) for side in (target_rows, source_rows)
    ]
    expected_conflicts = [
        (key, key_counts[0][key], key_counts[1][key], n)
        for key, n in max_updates.items()
        if n > 1
    ]
    target_df = spark.createDataFrame(target_rows, TARGET_SCHEMA)
    assert_rows_equal(
        conflicts(target_df, spark.createDataFrame(source_rows, TARGET_SCHEMA), rule),
        expected_conflicts,
    )

    source_rows = [row for row in source_rows if max_updates[row[0]] < 2]
    expected = [
        (*find_updates(old)[0], "updated") if find_updates(old) else (*old, "kept")
        for old in target_rows
    ]
    expected += [
        (*row, "inserted")
        for row in source_rows
        if row[0] is None or row[0] not in key_counts[0]
    ]
    assert {row[3] for row in expected} == {"updated", "kept", "inserted"}
    assert_rows_equal(
        merge(target_df, spark.createDataFrame(source_rows, TARGET_SCHEMA), rule),
        expected,
    )


def test_detects_conflict_on_target_row_that_is_neither_min_nor_max(spark):
    target_df = spark.createDataFrame(
        [("p", name, 1.0) for name in "abc"], TARGET_SCHEMA
    )
    assert_rows_equal(
        conflicts(target_df, target_df.filter("name <> 'b'"), DEFAULT_RULE),
        [("p", 3, 2, 2)],
    )


def test_merge_conflict_raises_and_leaves_dimension_unchanged(spark):
    dimension = Table.scratch_copy(
        spark.createDataFrame([("p", "a", 1.0)], TARGET_SCHEMA)
    )
    source_df = spark.createDataFrame(
        [("p", "b", 1.0), ("p", "b", 1.0), ("q", "c", 2.0)], TARGET_SCHEMA
    )
    with pytest.raises(MergeConflictError, match="2 source rows .* 'p'"):
        dimension.replace(
            merge(dimension.read(), source_df, DEFAULT_RULE).drop("merge_action")
        )
    assert_rows_equal(dimension.read(), [("p", "a", 1.0)])
