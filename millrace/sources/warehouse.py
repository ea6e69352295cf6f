"""A warehouse of tables under one root folder, registered in Spark SQL by namespace and name."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.folder import Folder
from millrace.scratch import create_scratch_folder
from millrace.sources.table import Table

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


@dataclass(frozen=True)
class View:
    """A SQL view definition where `{source}` is a placeholder for a table or the view `over`.

    Spark resolves a SQL view on every query, whereas a DataFrame view would keep a stale file list.
    """

    query: str
    over: str | None = None


class CatalogTable(Table):
    """A table registered in the Spark catalog as an external table over its current folders.

    Each write updates the entry for all sessions that share the catalog. An entry in another catalog
    needs a `refresh`; queries on a stale entry fail rather than return outdated or empty results.
    """

    def __init__(self, folder: Folder, schema: StructType | str, name: str):
        super().__init__(folder, schema)
        self.name = name
        catalog = self.spark.catalog
        schema_string = self.schema.simpleString()
        if catalog.tableExists(name):
            metadata = catalog.getTable(name)
            if metadata.tableType != "EXTERNAL":
                raise ValueError(f"{name} is taken by a view or a managed table")
            if metadata.description == schema_string:
                self.refresh()
                return
            # Dropping an external table removes only the catalog entry, not the data files.
            self.spark.sql(f"DROP TABLE {name}")
        catalog.createTable(
            name,
            self._location(),
            "parquet",
            self.schema,
            schema_string,
            recursiveFileLookup="true",
        )

    def refresh(self) -> None:
        """Point the catalog entry at the current data and invalidate the session's file listing."""
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()[0][0]
        )
        location = self._location()
        if location not in (metadata["location"], unquote(metadata["location"])):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_string(location)}"
            )
        self.spark.catalog.refreshTable(self.name)

    def _changed(self) -> None:
        self.refresh()

    def _location(self) -> str:
        """Return the current version's path, or a glob that also matches carried-over folders."""
        paths = [folder.relative_to(self.folder) for folder in self.current_folders()]
        return (
            self.folder / (paths[0] if len(paths) == 1 else f"{{{','.join(paths)}}}")
        ).path


@dataclass(frozen=True)
class Warehouse:
    """Tables at `<root>/<namespace>/<table>`, queryable as `<prefix><namespace>.<table>`.

    The folders are the source of truth. Opening a table registers it in the catalog if necessary, so
    no metastore is needed. `prefix` prevents name collisions between warehouses sharing a catalog.
    """

    root: Folder
    prefix: str = ""
    opened: dict[str, CatalogTable] = field(
        default_factory=dict, init=False, compare=False
    )

    @classmethod
    def at(cls, spark: SparkSession, location: str, prefix: str = "") -> Warehouse:
        """Open the warehouse rooted at the given path or URI."""
        return cls(Folder.at(spark, location), prefix)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space with a unique prefix."""
        return cls(
            create_scratch_folder(spark, "warehouse"), f"scratch_{uuid4().hex[:12]}_"
        )

    @property
    def spark(self) -> SparkSession:
        """The session in whose catalog the tables are registered."""
        return self.root.spark

    def table(
        self, namespace: str, name: str, schema: StructType | str
    ) -> CatalogTable:
        """Open a table, creating it and its namespace if they are missing."""
        database = _validate_identifier(self.prefix + namespace)
        folder = self.root / namespace
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {database} LOCATION {_quote_sql_string(folder.path)}"
        )
        table = CatalogTable(
            folder / _validate_identifier(name), schema, f"{database}.{name}"
        )
        self.opened[table.name] = table
        return table

    def sql(self, query: str) -> DataFrame:
        """Refresh all opened tables to pick up changes from any writer, then run `query`."""
        for table in self.opened.values():
            table.refresh()
        return self.spark.sql(query)

    def view_name(self, job: str, name: str) -> str:
        """Return the catalog name of a job's view."""
        return _validate_identifier(f"{self.prefix}{job}_{name}")

    def define_views(
        self, job: str, views: Mapping[str, View], table: CatalogTable
    ) -> None:
        """Create `views` over `table` in the given order, skipping any that already exist."""
        for name, view in views.items():
            self._create("VIEW IF NOT EXISTS", job, name, view, table.name)

    def read_view(
        self, job: str, views: Mapping[str, View], name: str, df: DataFrame
    ) -> DataFrame:
        """Register a view and its dependencies as temporary views over `df`, then read it."""
        view = views[name]
        source = self.view_name(job, "rows")
        if view.over is None:
            df.createOrReplaceTempView(source)
        else:
            self.read_view(job, views, view.over, df)
        self._create("OR REPLACE TEMPORARY VIEW", job, name, view, source)
        return self.spark.table(self.view_name(job, name))

    def _create(
        self, view_clause: str, job: str, name: str, view: View, table_name: str
    ) -> None:
        source = table_name if view.over is None else self.view_name(job, view.over)
        query = view.query.format(source=source)
        self.spark.sql(f"CREATE {view_clause} {self.view_name(job, name)} AS {query}")


def _validate_identifier(identifier: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(identifier):
        raise ValueError(
            f"{identifier!r} must be a letter followed by letters, digits or '_'"
        )
    return identifier


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
