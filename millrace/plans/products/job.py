"""Product job: load CSVs into a source table and periodically merge its changes into the dimension."""

import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.backlog import SequentialMerge
from millrace.operators.merge_rule import MergeRule
from millrace.plans.inputs import PRODUCT_SCHEMA
from millrace.sources.buckets import DEFAULT_NUM_BUCKETS
from millrace.sources.formats import CsvFormat
from millrace.sources.loading import QUARANTINE_SCHEMA
from millrace.sources.stage import POSITION_SCHEMA, Stage
from millrace.sources.stage_loader import LOAD_HISTORY_SCHEMA, StageLoader
from millrace.sources.table import Table
from millrace.sources.warehouse import Warehouse
from millrace.streaming.consumer import EVERY_MINUTE, Consumer, read_pending_changes
from millrace.streaming.sinks import merge_into

PRODUCT_CSV = CsvFormat(PRODUCT_SCHEMA)
PRODUCT_MERGE_RULE = MergeRule(
    key="productid",
    attributes=(
        "productname",
        "category",
        "price",
        "stockquantity",
        "supplier",
        "rating",
    ),
)

# File name that identifies a full extract. All other files contain incremental changes.
FULL_EXTRACT_FILE = "product_fulldata.csv"

_SOURCE_SCHEMA = f"{PRODUCT_SCHEMA}, load_seq bigint, {POSITION_SCHEMA}"
_MERGE_CONSUMER = "dimension"


class ProductJob:
    """Loads the product source table and merges it into the product dimension.

    New and modified files are grouped into one load per top-level file or subfolder of the stage,
    so a late-arriving file becomes a separate load after those already ingested. The source retains
    every valid line. Within a load, only the last line per product is merged, ordered by file name
    and line number.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        interval: str | None = EVERY_MINUTE,
        buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        self.interval = interval
        self.buckets = buckets
        self.source = warehouse.table("products_source", "product_src", _SOURCE_SCHEMA)
        self.dimension = warehouse.table(
            "products_dimension", "product_tgt", PRODUCT_SCHEMA
        )
        self.quarantine = warehouse.table(
            "products_audit", "rejected_lines", QUARANTINE_SCHEMA
        )
        history_table = warehouse.table(
            "products_audit", "load_history", LOAD_HISTORY_SCHEMA
        )
        self.loader = StageLoader(
            PRODUCT_CSV,
            self.source,
            self.quarantine,
            history_table,
            _group_files_into_loads,
        )

    def main_tables(self) -> list[Table]:
        """Return the job's primary output tables."""
        return [self.source, self.dimension]

    def tables(self) -> list[Table]:
        """Return all tables that the job writes to."""
        return [*self.main_tables(), self.quarantine, self.loader.history]

    def run(self, stage: Stage) -> StreamingQuery | None:
        """Load new staged files, then merge every `interval`, or once if `interval` is None.

        Call `stop()` on the returned query to suspend the merge; the next run resumes where it left off.
        """
        self.load_new(stage)
        consumer = self.recurring_merge()
        return (
            consumer.catch_up()
            if self.interval is None
            else consumer.resume(self.interval)
        )

    def recurring_merge(self) -> Consumer:
        """Return a consumer that merges new source loads into the dimension in load order."""
        sequential_merge = SequentialMerge(
            PRODUCT_MERGE_RULE,
            "load_seq",
            order_by=["file_name", "split", "read_order"],
        )
        batch_handler = merge_into(self.dimension, sequential_merge, self.buckets)
        return Consumer.of_table(self.source, _MERGE_CONSUMER, batch_handler)

    def load_new(self, stage: Stage) -> None:
        """List the stage and append all new loads to the source table in a single scan."""
        self.loader.load_new(stage)

    def pending(self) -> DataFrame:
        """Return the source rows that the merge has not consumed yet."""
        return read_pending_changes(self.source, _MERGE_CONSUMER)


def _group_files_into_loads(file_names: list[str]) -> list[list[str]]:
    """Group files by top-level stage entry and return the groups in load order.

    Entries whose names differ only in numbers form a series in natural sort order: load_9 before
    load_10. A series containing a full extract, at any depth, sorts before those without one.
    """
    files_by_entry = defaultdict(list)
    for name in file_names:
        files_by_entry[name.partition("/")[0]].append(name)
    # Treat a hyphen as a minus sign only after '=', as in the directories of a write partitioned by load.
    tokens = {
        entry: re.split(r"((?:(?<==)-)?[0-9]+)", entry) for entry in files_by_entry
    }
    full_extracts = [
        name for name in file_names if name.rpartition("/")[2] == FULL_EXTRACT_FILE
    ]
    full_extract_series = {
        tuple(tokens[name.partition("/")[0]][::2]) for name in full_extracts
    }

    def sort_key(entry: str) -> tuple:
        natural_sort_key = [
            int(token) if i % 2 else token for i, token in enumerate(tokens[entry])
        ]
        return (
            tuple(tokens[entry][::2]) not in full_extract_series,
            natural_sort_key,
            entry,
        )

    return [files_by_entry[entry] for entry in sorted(files_by_entry, key=sort_key)]
