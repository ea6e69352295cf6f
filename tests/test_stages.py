"""Test reading, landing and loading staged files. All file contents are synthetic."""

import gzip
import json

import pytest
from pyspark.sql import functions as F

from millrace.sources.formats import CsvFormat, JsonFormat
from millrace.sources.landing import land_documents, land_lines
from millrace.sources.loading import (
    QUARANTINE_SCHEMA,
    StrictLoadError,
    load_all_or_fail,
    load_valid_files,
    load_valid_records,
)
from millrace.sources.stage import Stage
from millrace.sources.table import Table
from tests.awkward import FILE_NAMES
from tests.compare import assert_rows_equal

RECORD_SCHEMA = "name string, n int"
CSV_FORMAT = CsvFormat(RECORD_SCHEMA)
STAGED_LINE_SCHEMA = "file_name string, line_no long, line_text string"


def test_stage_lists_visible_and_hidden_files_separately(upload):
    assert_rows_equal(upload({}).files(), [])
    stage = upload({"a b+%.csv": "é\n", "deep/er/c.csv": "1\n22\n", "_hidden": "x"})
    files_df = stage.files().select("file_name", "size_bytes")
    assert_rows_equal(files_df, [("a b+%.csv", 3), ("deep/er/c.csv", 5)])
    assert stage.hidden() == ["_hidden"]


def test_lines_are_numbered_across_splits(upload, settings):
    files = {
        name: [f"{name}-{n}" * (n % 4) for n in range(400)] for name in ("a", "b/c")
    }
    stage = upload({name: "\n".join(lines) + "\n" for name, lines in files.items()})
    with settings({"spark.sql.files.maxPartitionBytes": "500"}):
        expected = [
            (name, *line) for name in files for line in enumerate(files[name], 1)
        ]
        assert_rows_equal(stage.lines(CSV_FORMAT), expected)


def test_line_numbers_are_stable_when_split_size_changes(upload, settings):
    lines_df = upload({"a": "line\n" * 400}).lines(CSV_FORMAT)
    with settings({"spark.sql.files.maxPartitionBytes": "500"}):
        assert_rows_equal(lines_df, [("a", n, "line") for n in range(1, 401)])


def test_reads_compressed_files_from_path_with_special_characters(spark, tmp_path):
    stage_dir = tmp_path / "in [box] é"
    stage_dir.mkdir()
    (stage_dir / "a.csv.gz").write_bytes(gzip.compress(b"h\nx,1"))
    lines_df = Stage.at(spark, str(stage_dir)).lines(CSV_FORMAT)
    assert_rows_equal(lines_df, [("a.csv.gz", 1, "h"), ("a.csv.gz", 2, "x,1")])


def test_file_name_filter_opens_only_matching_files(upload):
    stage = upload(
        {"f[1].csv": "a", "f1.csv": "b", "x/f[1].csv": "c", "y/broken.gz": "no gzip"}
    )
    assert_rows_equal(
        stage.named("f[1].csv").lines(CSV_FORMAT).select("line_text"), [("a",), ("c",)]
    )
    assert_rows_equal(stage.named("absent.csv").lines(CSV_FORMAT), [])


def test_landed_lines_round_trip(spark, folder):
    texts = ["h", "", " x ", '"a\\', "é😀", "\t", "\ufeffmarked", "", "\x00", ""]
    file_names = [
        *FILE_NAMES,
        "",
        " ",
        "__HIVE_DEFAULT_PARTITION__",
        "x._COPYING_",
        "long/" * 80,
    ]
    rows = [(name, n, text) for name in file_names for n, text in enumerate(texts, 1)]
    stage = land_lines(
        spark.createDataFrame(rows[::-1], STAGED_LINE_SCHEMA),
        folder / "s",
        lines_per_part=3,
    )
    assert_rows_equal(stage.lines(CSV_FORMAT), rows)
    assert_rows_equal(
        stage.named("c.csv").lines(CSV_FORMAT),
        [row for row in rows if row[0] == "../c.csv"],
    )
    assert_rows_equal(
        stage.files().select("file_name"), [(name,) for name in file_names]
    )
    assert folder.entries() == ["s"]


def test_land_documents_writes_one_line_per_document(spark, folder):
    rows = [("a", "[\n1]"), ("a", None), ("b", "\ufeff[]")]
    documents_df = spark.createDataFrame(rows, "file_name string, json_data string")
    stage = land_documents(documents_df, folder)
    expected = [("a", "[\t1]"), ("a", ""), ("b", " \ufeff[]")]
    assert_rows_equal(stage.lines(JsonFormat()).drop("line_no"), expected)


def test_csv_format_supports_custom_delimiters_and_header_lines(upload):
    pipe_format = CsvFormat(
        RECORD_SCHEMA, field_delimiter="|", record_delimiter="\r\n", header_lines=2
    )
    lines_df = upload({"a": 'title\r\nname|n\r\n"a,b|1\r\n|\r\n'}).lines(pipe_format)
    expected = [('"a,b', 1, None), (None, None, None)]
    assert_rows_equal(
        pipe_format.parse(lines_df).select("name", "n", "reason"), expected
    )


def test_crlf_is_stripped_from_last_field(upload):
    lines_df = upload({"a": "name,n\r\nx,1\r\ny,2\n"}).lines(CSV_FORMAT)
    assert_rows_equal(
        CSV_FORMAT.parse(lines_df).select("name", "n"), [("x", 1), ("y", 2)]
    )


def test_every_line_after_the_header_is_loaded_or_quarantined(spark, upload):
    lines_df = upload({"a": "x,1\nx,1\n\ny,two\nz,1,\nz,\n", "b": "\nb,2\n"}).lines(
        CSV_FORMAT
    )
    table = Table.scratch(spark, RECORD_SCHEMA)
    quarantine = Table.scratch(spark, QUARANTINE_SCHEMA)
    for _ in range(2):
        load_valid_records(lines_df, CSV_FORMAT, table, quarantine, "first load")
    assert_rows_equal(table.read(), [("x", 1), ("z", None), ("b", 2)])
    rejected_rows = [
        (3, "field_count", ""),
        (4, "n", "y,two"),
        (5, "field_count", "z,1,"),
    ]
    assert_rows_equal(quarantine.read(), [("a", *row) for row in rejected_rows])


def test_invalid_line_fails_its_file_or_entire_load(spark, upload):
    stage = upload({"bad": "h\na,1\nb,x\nc\n", "good": "h\nd,4\n", "header": "h\n"})
    table = Table.scratch(spark, RECORD_SCHEMA)
    with pytest.raises(StrictLoadError, match="bad, line 3: n"):
        load_all_or_fail(stage.lines(CSV_FORMAT), CSV_FORMAT, table)
    assert_rows_equal(table.read(), [])

    expected_report = [
        ("bad", "LOAD_FAILED", 3, 0, 2, 3),
        ("good", "LOADED", 1, 1, 0, None),
        ("header", "LOADED", 0, 0, 0, None),
    ]
    assert_rows_equal(
        load_valid_files(stage.lines(CSV_FORMAT), CSV_FORMAT, table), expected_report
    )
    load_all_or_fail(stage.named("good").lines(CSV_FORMAT), CSV_FORMAT, table)
    assert_rows_equal(table.read(), [("d", 4), ("d", 4)])


def test_whole_file_json_requires_single_document_per_file(spark, upload):
    stage = upload({"one": json.dumps([{"a": 1}, 2], indent=2), "two": "[1]\n[2]\n"})
    table = Table.scratch(spark, "json_data variant")
    quarantine = Table.scratch(spark, QUARANTINE_SCHEMA)
    whole_file_format = JsonFormat(whole_file=True)
    load_valid_records(
        stage.lines(whole_file_format), whole_file_format, table, quarantine
    )
    assert_rows_equal(table.read().select(F.to_json("json_data")), [('[{"a":1},2]',)])
    assert_rows_equal(
        table.read().select(F.variant_get("json_data", "$[0].a", "int")), [(1,)]
    )
    assert_rows_equal(quarantine.read(), [("two", 1, "invalid_json", "[1]\n[2]\n")])
