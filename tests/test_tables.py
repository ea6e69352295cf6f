"""Tests for table storage, catalog registration and scratch space."""

from datetime import date, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millrace.folder import Folder
from millrace.scratch import materialize, create_scratch_folder, scratch_scope
from millrace.session import run_concurrently
from millrace.sources.table import Table, create_literal_df
from millrace.sources.warehouse import View, Warehouse
from tests.compare import assert_rows_equal

PERSON_SCHEMA = "name string, pay double, hired date"


def test_new_table_is_empty_with_declared_schema(folder):
    df = Table(folder, PERSON_SCHEMA).read()
    assert df.dtypes == [("name", "string"), ("pay", "double"), ("hired", "date")]
    assert df.isEmpty()


def test_appends_by_name_by_position_and_from_literals(spark, folder):
    table = Table(folder, PERSON_SCHEMA)
    table.append(spark.sql("SELECT '2024-01-02' AS hired, 7 AS name"))
    table.append_by_position(spark.sql("SELECT 'b' AS hired, 2 AS name, NULL AS pay"))
    table.append(create_literal_df(spark, [("c", 3, "2024-03-04")], PERSON_SCHEMA))
    expected = [
        ("7", None, date(2024, 1, 2)),
        ("b", 2.0, None),
        ("c", 3.0, date(2024, 3, 4)),
    ]
    assert_rows_equal(Table(folder, PERSON_SCHEMA).read(), expected)


def test_append_rejects_unknown_column(spark, folder):
    with pytest.raises(ValueError, match="no column id"):
        Table(folder, PERSON_SCHEMA).append(spark.range(1))


def test_self_overwrite_preserves_reader_snapshot(spark, folder):
    table = Table(folder, "id long")
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((F.col("id") + 10).alias("id")))
    assert_rows_equal(table.read(), [(10,), (11,)])
    table.truncate()
    assert_rows_equal(table.read(), [])
    assert_rows_equal(snapshot_df, [(0,), (1,)])


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_no_partial_data(spark, folder, tmp_path, write):
    table = Table(folder, "id long")
    table.append(spark.range(1))
    fail_on_last_row = F.when(
        F.col("id") == 99, F.raise_error(F.lit("lost"))
    ).otherwise(F.col("id"))
    with pytest.raises(PySparkException, match="lost"):
        write(
            table,
            spark.range(100, numPartitions=1).select(fail_on_last_row.alias("id")),
            "second",
        )
    assert_rows_equal(table.read(), [(0,)])
    assert not table.holds("second")
    assert not any((tmp_path / "_pending").iterdir())


@pytest.mark.parametrize("label", ["plain", "../up", "_a=b%2F é*", ""])
def test_labelled_write_is_idempotent(spark, folder, label):
    table = Table(folder, "id long")
    table.append(spark.range(1), label)
    table.append(spark.range(5), label)
    table.replace(spark.range(5), label)
    assert table.labels() == [label]
    assert_rows_equal(table.read(), [(0,)])
    assert_rows_equal(table.read_writes(label), [(0,)])


def test_retention_deletes_expired_files_from_current_run_only(spark, folder, tmp_path):
    def list_versions_with_data():
        return sorted({file.parts[-3] for file in tmp_path.rglob("*.parquet")})

    Table(folder, "id long").replace(spark.range(1), "earlier")
    table = Table(folder, "id long")
    for _ in range(12):
        table.replace(spark.range(1))
    assert len(list_versions_with_data()) == 13 and table.expired() == []

    table.retention = timedelta(0)
    table.replace(spark.range(1))
    assert list_versions_with_data() == ["v000000002", "v000000015"]
    assert [expired.relative_to(folder) for expired in table.expired()] == [
        "v000000002/write-earlier"
    ]


def test_replace_parts_overwrites_only_selected_partitions(spark, warehouse):
    table = warehouse.table("raw", "numbers", "id long")
    partition_key = (F.col("id") % 3).cast("string")
    table.retention = timedelta(0)
    table.replace_parts({"0", "1", "2"}, spark.range(6), partition_key, "é, {all}")
    untouched_partition = table.parts()["0"]
    table.replace_parts({"1", "2"}, spark.range(9, 11), partition_key)
    table.replace_parts({"2"}, spark.range(20, 21), partition_key)
    assert table.parts()["0"] == untouched_partition and table.expired() == []
    for df in (
        table.read(),
        spark.table(table.name),
        Table(table.folder, "id long").read(),
    ):
        assert_rows_equal(df, [(0,), (3,), (10,), (20,)])


def test_separate_catalog_entry_returns_current_rows_or_raises(spark, warehouse):
    writer_table = warehouse.table("raw", "numbers", "id long")
    writer_table.retention = timedelta(0)
    writer_table.replace(spark.range(1))
    reader = Warehouse(warehouse.root, f"{warehouse.prefix}reader_")
    reader_table = reader.table("raw", "numbers", "id long")
    reader.define_views(
        "job", {"size": View("SELECT count(*) AS n FROM {source}")}, reader_table
    )
    view = reader.view_name("job", "size")

    writer_table.append(spark.range(2))
    assert_rows_equal(reader.sql(f"FROM {view}"), [(3,)])
    for row_count in range(15):
        writer_table.replace(spark.range(row_count))
    spark.catalog.refreshTable(reader_table.name)
    for name in (reader_table.name, view):
        with pytest.raises((PySparkException, Py4JJavaError), match="superseded"):
            spark.table(name).collect()
    assert_rows_equal(reader.sql(f"FROM {view}"), [(14,)])


def test_reopening_table_preserves_catalog_entry(spark, warehouse):
    name = warehouse.table("raw", "numbers", "id long").name
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES (steward = 'me')")
    warehouse.table("raw", "numbers", "id long")
    assert spark.sql(f"SHOW TBLPROPERTIES {name} (steward)").first().value == "me"


def test_catalog_reflects_writes_to_same_named_tables_across_namespaces(
    spark, tmp_path
):
    warehouse = Warehouse.at(spark, str(tmp_path / "it's here"), prefix="layers_")
    raw, refined = (
        warehouse.table(layer, "numbers", "id long") for layer in ("raw", "refined")
    )
    for expected in (2, 4):
        raw.append(spark.range(2))
        assert spark.table("layers_raw.numbers").count() == expected
    refined.replace(spark.range(7, 8))
    assert_rows_equal(spark.table("layers_refined.numbers"), [(7,)])
    refined.truncate()
    assert_rows_equal(spark.table("layers_refined.numbers"), [])


def test_reopening_preserves_rows_and_truncate_allows_new_schema(spark, warehouse):
    warehouse.table("raw", "numbers", "id long").append(spark.range(2))
    assert warehouse.table("raw", "numbers", "id long").read().count() == 2
    redefined_table = warehouse.table("raw", "numbers", PERSON_SCHEMA)
    redefined_table.truncate()
    assert spark.table(redefined_table.name).columns == ["name", "pay", "hired"]
    assert spark.table(redefined_table.name).isEmpty()


def test_rejects_glob_pattern_in_table_path(folder):
    with pytest.raises(ValueError, match="pattern"):
        Table(folder / "tables[1]", "id long")


def test_does_not_overwrite_existing_managed_table(spark, warehouse):
    name = warehouse.table("raw", "own", "id long").name.replace(".own", ".theirs")
    spark.range(2).write.saveAsTable(name)
    with pytest.raises(ValueError, match="managed table"):
        warehouse.table("raw", "theirs", "id long")
    assert spark.table(name).count() == 2


def test_rejects_path_as_table_name(warehouse):
    with pytest.raises(ValueError, match="must be a letter"):
        warehouse.table("raw", "../other", "id long")


def test_views_can_reference_other_views(spark, warehouse):
    views = {
        "even": View("SELECT * FROM {source} WHERE id % 2 = 0"),
        "total": View("SELECT sum(id) AS total FROM {source}", over="even"),
    }
    table = warehouse.table("raw", "numbers", "id long")
    warehouse.define_views("job", views, table)
    for write, total in ((table.append, 6), (table.append, 12), (table.replace, 6)):
        write(spark.range(5))
        assert_rows_equal(
            spark.sql(f"SELECT * FROM {warehouse.prefix}job_total"), [(total,)]
        )
    assert_rows_equal(
        warehouse.read_view("other", views, "total", spark.range(3)), [(2,)]
    )


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_folders = run_concurrently(
            spark, [lambda: create_scratch_folder(spark, "test")] * 2
        )
        assert all(folder.exists() for folder in scoped_folders)
    assert not any(folder.exists() for folder in scoped_folders)
    assert outer_df.count() == 3


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    scratch_folder = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_folder.path.startswith(Folder.at(spark, checkpoint_dir).path)
