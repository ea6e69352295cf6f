"""Test that every staged file is loaded once or recorded as not loaded. All data is synthetic."""

import os
import re
from dataclasses import replace

import pytest

from millrace.sources import stage_loader
from millrace.sources.formats import CsvFormat
from millrace.sources.loading import QUARANTINE_SCHEMA
from millrace.sources.stage import POSITION_SCHEMA
from millrace.sources.stage_loader import LOAD_HISTORY_SCHEMA, StageLoader
from millrace.sources.table import Table
from tests.compare import assert_rows_equal, get_physical_plan

RECORD_SCHEMA = "name string, n int"
LOAD_AUDIT_COLUMNS = ["run_no", "file_name", "status", "rows_loaded", "rows_rejected"]


@pytest.fixture
def loader(spark):
    schemas = (
        f"{RECORD_SCHEMA}, {POSITION_SCHEMA}",
        QUARANTINE_SCHEMA,
        LOAD_HISTORY_SCHEMA,
    )
    return StageLoader(
        CsvFormat(RECORD_SCHEMA), *(Table.scratch(spark, schema) for schema in schemas)
    )


def test_load_history_records_new_changed_resent_and_hidden_files(
    loader, upload, tmp_path
):
    long_name = "folder é+%20/" * 25 + "c.csv"
    files = {"a": "h\na,1\nb,2\nb,2\na,1\n", "b": "h\nc,3\nbad\n", long_name: "h\n"}
    loader.load_new(upload({**files, "x/_d.csv": "h\nd,4\n"}))
    stage = upload(
        {"a": "h\nb,2\na,1\na,1\nb,2\n", "b": files["b"].replace("\n", "\r\n")}
    )
    os.utime(tmp_path / "stage" / "a", (10**8, 10**8))
    for _ in range(2):
        loader.load_new(stage)

    first_run = [("a", "new", 4, 0), ("b", "new", 1, 1), (long_name, "new", 0, 0)]
    expected_history = [
        (1, *entry) for entry in [*first_run, ("x/_d.csv", "hidden", 0, 0)]
    ]
    expected_history += [(2, "a", "changed", 4, 0), (2, "b", "skipped", 0, 0)]
    assert_rows_equal(
        loader.history.read().select(LOAD_AUDIT_COLUMNS), expected_history
    )
    assert_rows_equal(
        loader.table.read().groupBy("name").count(), [("a", 4), ("b", 4), ("c", 1)]
    )
    assert_rows_equal(loader.quarantine.read(), [("b", 3, "field_count", "bad")])


def test_load_scans_stage_once_without_shuffle_and_preserves_line_numbers(
    loader, upload, settings, monkeypatch
):
    plans = []
    original_write = stage_loader.write_parquet

    def capture_plan_and_write(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        original_write(df, *args, **kwargs)

    monkeypatch.setattr(stage_loader, "write_parquet", capture_plan_and_write)
    text = "h\n" + "".join(f"x,{n if n % 7 else '?'}\n" for n in range(2, 400))
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings({"spark.sql.files.maxPartitionBytes": "500", **no_broadcast_conf}):
        loader.load_new(upload({"a": text, "b/c": text}))
    assert "".join(plans).count("FileScan text") == 1
    assert not re.search("(?<!Broadcast)Exchange ", "".join(plans))

    rejected_rows = [
        (name, n, "n", "x,?") for name in ("a", "b/c") for n in range(7, 400, 7)
    ]
    assert_rows_equal(loader.quarantine.read(), rejected_rows)
    numbered_df = loader.with_line_numbers(loader.table.read(), *loader.table.labels())
    sorted_df = numbered_df.filter("file_name = 'a'").orderBy("split", "read_order")
    assert sorted_df.select("line_no", "n").collect() == [
        (n, n) for n in range(2, 400) if n % 7
    ]

    loader.load_new(upload({"a": text}))
    assert_rows_equal(
        loader.history.read().filter("run_no = 2").select("status"), [("skipped",)]
    )


def test_header_lines_that_look_like_data_are_not_loaded(loader, upload):
    loader = replace(loader, file_format=CsvFormat(RECORD_SCHEMA, header_lines=2))
    loader.load_new(upload({"a": "title\nh,0\na,1\n\n", "b": "h,0\n"}))
    assert_rows_equal(loader.table.read().select("name"), [("a",)])
    expected_history = [(1, "a", "new", 1, 1), (1, "b", "new", 0, 0)]
    assert_rows_equal(
        loader.history.read().select(LOAD_AUDIT_COLUMNS), expected_history
    )


def test_resumes_interrupted_run_and_loads_backlog_in_batches(
    loader, upload, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(loader.history, "adopt", None)
        loader.load_new(upload({"a": "h\na,1\nbad\n"}))
    monkeypatch.setattr(stage_loader, "BYTES_PER_RUN", 1)
    loader.load_new(upload({"b": "h\nb,2\n", "c": "h\nc,3\n"}))
    assert_rows_equal(
        loader.table.read().select("n", "name"), [(1, "a"), (2, "b"), (3, "c")]
    )
    assert_rows_equal(
        loader.history.read().select(LOAD_AUDIT_COLUMNS[:2]),
        [(1, "a"), (2, "b"), (3, "c")],
    )
    assert loader.quarantine.read().count() == 1
