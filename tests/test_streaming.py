"""Test streaming consumers and sinks under restarts, failures and out-of-order batches."""

from itertools import permutations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.operators.backlog import SequentialMerge
from millrace.operators.merge_rule import MergeRule
from millrace.sources.table import Table
from millrace.streaming.consumer import Consumer, read_pending_changes
from millrace.streaming.replay import Replay, backfill, catch_up_and_fail, rehearse
from millrace.streaming.sinks import ChangeLogReplica, IncrementalAggregate, merge_into
from tests.compare import assert_rows_equal


def test_offset_advances_only_after_successful_run(spark):
    source = Table.scratch(spark, "id long")
    target = Table.scratch(spark, "id long")
    consumer = Consumer.of_table(source, "copy", target.append)
    source.append(spark.range(1), "first é/%")
    consumer.catch_up()
    source.append(spark.range(1, 3))
    catch_up_and_fail(consumer)
    assert target.read().count() == 3
    for _ in range(2):
        assert_rows_equal(read_pending_changes(source, "copy"), [(1,), (2,)])

    source.append(spark.range(3, 4))
    consumer.catch_up()
    assert_rows_equal(target.read(), [(n,) for n in range(4)])
    assert_rows_equal(read_pending_changes(source, "copy"), [])
    assert read_pending_changes(source, "another consumer").count() == 4


def test_pending_changes_are_correct_after_file_source_log_compaction(spark, settings):
    source = Table.scratch(spark, "id long")
    consumer = Consumer.of_table(source, "reader", lambda batch_df, label: None)
    with settings({"spark.sql.streaming.fileSource.log.compactInterval": "2"}):
        for n in range(4):
            source.append(spark.range(n, n + 1))
            (catch_up_and_fail if n == 3 else Consumer.catch_up)(consumer)
    assert_rows_equal(read_pending_changes(source, "reader"), [(3,)])


def test_failure_injection_propagates_real_errors(spark):
    source = Table.scratch_copy(spark.range(1))
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        catch_up_and_fail(
            Consumer.of_table(source, "broken", lambda batch_df, label: 1 / 0)
        )


def test_replay_delivers_loads_in_ascending_order(spark):
    replay = Replay(spark.range(8, 12), "id")
    replay.deliver_next()
    assert_rows_equal(replay.source.read(), [(8,)])
    replay.deliver_rest()
    assert_rows_equal(replay.source.read(), [(n,) for n in range(8, 12)])


def test_backfill_delivers_rows_exactly_once_in_size_limited_batches(spark, folder):
    spark.range(60, numPartitions=6).write.parquet((folder / "table").path)
    target = Table.scratch(spark, "id long")
    max_batch_bytes = int((folder / "table").size_bytes() * 0.4)
    backfill(
        folder / "table", "id long", target.append, folder / "progress", max_batch_bytes
    ).catch_up()
    assert len(target.labels()) == 3
    assert_rows_equal(target.read(), [(n,) for n in range(60)])


@pytest.mark.parametrize("files", [1, 6])
def test_simulated_stream_delivers_rows_exactly_once_in_multiple_batches(spark, files):
    target = Table.scratch(spark, "id long")
    rehearse(spark.range(60, numPartitions=files), target.append)
    assert len(target.labels()) >= 3
    assert_rows_equal(target.read(), [(n,) for n in range(60)])


def test_step_returns_on_empty_source_and_propagates_errors(spark):
    source = Table.scratch(spark, "id long")
    failing_consumer = Consumer.of_table(
        source, "broken", lambda batch_df, label: 1 / 0
    )
    failing_consumer.step()
    source.append(spark.range(1))
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        failing_consumer.step()


def test_retried_merge_and_empty_batch_leave_dimension_unchanged(spark):
    schema = "id string, name string, load long"
    source = Table.scratch_copy(
        spark.createDataFrame([("p", "a", 1), (None, "b", 1)], schema)
    )
    dimension = Table.scratch(spark, "id string, name string")
    handler = merge_into(
        dimension, SequentialMerge(MergeRule("id", ("name",)), "load", ["name"])
    )
    consumer = Consumer.of_table(source, "merge", handler)
    catch_up_and_fail(consumer)
    version = dimension.current_version()
    consumer.catch_up()
    source.append(spark.createDataFrame([], schema))
    consumer.catch_up()
    assert dimension.current_version() == version
    assert_rows_equal(dimension.read(), [("p", "a"), (None, "b")])


def test_merge_rewrites_only_changed_buckets(spark):
    def create_batch_df(num_rows, name_expr):
        return spark.range(num_rows).selectExpr(
            "id", f"{name_expr} AS name", "1 AS load"
        )

    dimension = Table.scratch_copy(create_batch_df(500, "'old'").drop("load"))
    merge_batch = merge_into(
        dimension, SequentialMerge(MergeRule("id", ("name",)), "load", ["name"])
    )
    merge_batch(create_batch_df(1, "'first'"), "first")
    parts_before = dimension.parts()
    version = dimension.current_version()
    assert len(parts_before) == 16

    merge_batch(create_batch_df(500, "if(id = 0, 'first', 'old')"), "no change")
    assert dimension.current_version() == version
    merge_batch(create_batch_df(500, "'old'"), "one change")
    assert (
        sum(dirs != parts_before[name] for name, dirs in dimension.parts().items()) == 1
    )
    assert_rows_equal(dimension.read(), [(n, "old") for n in range(500)])


@pytest.mark.parametrize(
    ("keep", "expected"),
    [
        (
            lambda table: IncrementalAggregate.of_totals(table, ["id"]),
            [(1, 3, 0.3), (2, 5, None)],
        ),
        (
            lambda table: IncrementalAggregate.of_latest(table, ["id"], ["n"]),
            [(1, 2, 0.2), (2, 5, None)],
        ),
    ],
    ids=["totals", "latest"],
)
def test_incremental_aggregate_is_order_independent_and_idempotent(
    spark, keep, expected
):
    schema = "id long, n long, amount double"
    for batches in permutations([[(1, 1, 0.1), (2, 5, None)], [(1, 2, 0.2)]]):
        aggregate = keep(Table.scratch(spark, schema))
        for batch_id, batch in enumerate(batches):
            for _ in range(2):
                aggregate.add(spark.createDataFrame(batch, schema), f"batch {batch_id}")
        assert_rows_equal(aggregate.table.read(), expected)


def test_replica_stores_only_live_rows_regardless_of_change_order(spark):
    for batches in permutations([[(1, "INSERT"), (2, "INSERT")], [(1, "DELETE")]]):
        replica = ChangeLogReplica(
            *(Table.scratch(spark, "row_id long") for _ in range(2))
        )
        for batch_id, batch in enumerate(batches):
            for _ in range(2):
                replica.add(
                    spark.createDataFrame(batch, ["row_id", "change_type"]),
                    str(batch_id),
                )
            if batch_id == 0:
                assert_rows_equal(
                    replica.table.read(),
                    [row[:1] for row in batch if row[1] == "INSERT"],
                )
        assert_rows_equal(replica.table.read(), [(2,)])
        assert_rows_equal(replica.early_deletes.read(), [])


def test_incremental_aggregate_stores_one_row_per_key_and_supports_rebucketing(spark):
    table = Table.scratch(spark, "id long, n long")
    rewrite_counts = []
    for batch_id, (num_rows, num_buckets) in enumerate(
        [(50_000, 8), (1, 8), (30_000, 8), (1, 4), (1, 4)]
    ):
        parts_before, aggregate = table.parts(), IncrementalAggregate.of_totals(
            table, ["id"], num_buckets
        )
        aggregate.add(spark.range(num_rows).withColumn("n", F.lit(1)), str(batch_id))
        rewrite_counts.append(
            sum(dirs != parts_before.get(name) for name, dirs in table.parts().items())
        )
    assert rewrite_counts == [8, 1, 8, 4, 1]
    assert_rows_equal(
        table.read().groupBy("n").count(), [(5, 1), (2, 29_999), (1, 20_000)]
    )
