"""Incrementally load a stage in a single pass, tracking every file in a load history.

A file is read if its path is new or its size or modification time has changed since the last read.
Its lines are loaded unless they are identical to those last loaded from the same path.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from millrace.folder import Folder, OwnedFolder
from millrace.functions.literals import array_literal, create_local_df
from millrace.session import run_concurrently
from millrace.sources.formats import FileFormat
from millrace.sources.loading import build_routing_columns
from millrace.sources.stage import (
    LINE_OFFSET_SCHEMA,
    Stage,
    compute_line_offsets,
    with_line_numbers,
)
from millrace.sources.table import Table, write_parquet

LOAD_HISTORY_SCHEMA = (
    "run_no bigint, file_name string, status string, size_bytes bigint, rows_loaded bigint, "
    f"rows_rejected bigint, signature bigint, digest string, splits array<struct<{LINE_OFFSET_SCHEMA}>>"
)
NEW = "new"
CHANGED = "changed"
SKIPPED = "skipped"
HIDDEN = "hidden"

# A backlog is loaded in runs of roughly this size, which limits both the work lost on failure and
# the file and split lists collected to the driver.
BYTES_PER_RUN = 4 * 2**40
FILES_PER_RUN = 100_000

# A file's digest is a polynomial hash of its line hashes, so splits can be combined in any order.
_MODULUS, _BASE = 2**31 - 1, 48271
_MAX_ROWS_PER_TASK = 2**32

_log = logging.getLogger(__name__)


def file_by_file(names: list[str]) -> list[list[str]]:
    """Assign each file to its own load, sorted by file name."""
    return [[name] for name in sorted(names)]


@dataclass(frozen=True)
class StageLoader:
    """Appends valid records to `table`, rejects to `quarantine`, and a row per file to `history`.

    `table` selects its declared columns from the output of the format and of `Stage.records`.
    `arrange` groups file names into loads, whose order determines `load_seq`. Unchanged files that
    are skipped without being read are recorded in the history only if `record_all` is set.

    A run's three writes share one label. All are prepared before any is committed, and a run that
    is interrupted between commits is completed by the next run.
    """

    file_format: FileFormat
    table: Table
    quarantine: Table
    history: Table
    arrange: Callable[[list[str]], list[list[str]]] = file_by_file
    record_all: bool = False

    def load_new(self, stage: Stage) -> None:
        """List the stage and load its new and changed files in a single pass."""
        run_no = self.history.write_count() + 1
        if self._prepared(run_no).exists():
            self._publish(run_no)
            run_no += 1
        files_to_read, skipped_entries = self._compare(stage, is_first_run=run_no == 1)
        _log.info("%s holds %d files to read", stage.folder.path, len(files_to_read))
        for loads in self._runs(files_to_read):
            files = [
                {**file, "load_seq": run_no * FILES_PER_RUN + load_index}
                for load_index, load in enumerate(loads)
                for file in load
            ]
            if files or skipped_entries:
                self._run(stage, run_no, files, skipped_entries)
            run_no, skipped_entries = run_no + 1, []

    def with_line_numbers(self, records: DataFrame, label: str) -> DataFrame:
        """Add `line_no` to records from the run `label`, using their position columns."""
        splits_df = self.history.read_writes(label).select(F.inline("splits"))
        return with_line_numbers(records, dict(splits_df.collect()))

    def _compare(
        self, stage: Stage, is_first_run: bool
    ) -> tuple[dict[str, dict], list[dict]]:
        """Return the files to read, keyed by name, and history entries for the files to skip."""
        files_df = stage.files().withColumn("signature", F.xxhash64("parts"))
        hidden_names = set(stage.hidden())
        if not is_first_run:
            history_df = self.history.read()
            last_entry = F.max_by(F.struct("signature", "digest"), "run_no").alias(
                "last"
            )
            files_df = files_df.join(
                history_df.groupBy("file_name").agg(last_entry), "file_name", "left"
            )
            if not self.record_all:
                files_df = files_df.filter("signature IS DISTINCT FROM last.signature")
            if hidden_names:
                reported = (
                    history_df.filter(F.col("status") == HIDDEN)
                    .select("file_name")
                    .collect()
                )
                hidden_names -= {name for (name,) in reported}

        for name in sorted(hidden_names):
            _log.warning(
                "%s in %s has a hidden name and is not loaded", name, stage.folder.path
            )
        files_to_read = {}
        skipped_entries = [
            {"file_name": name, "status": HIDDEN} for name in hidden_names
        ]
        for file in (row.asDict() for row in files_df.collect()):
            if file.get("last") and file["last"].signature == file["signature"]:
                skipped_entries.append(_entry(file, file["last"].digest))
            else:
                files_to_read[file["file_name"]] = file
        return files_to_read, skipped_entries

    def _runs(self, files_to_read: dict[str, dict]) -> Iterator[list[list[dict]]]:
        loads, size, count = [], 0, 0
        for names in self.arrange(list(files_to_read)):
            if size >= BYTES_PER_RUN or count >= FILES_PER_RUN:
                yield loads
                loads, size, count = [], 0, 0
            loads.append([files_to_read[name] for name in names])
            size = size + sum(file["size_bytes"] for file in loads[-1])
            count = count + len(names)
        yield loads

    def _run(
        self, stage: Stage, run_no: int, files: list[dict], skipped_entries: list[dict]
    ) -> None:
        spark = self.table.spark
        with self.table.pending_folder() as pending_dir:
            good, bad = self._scan(stage.records(files, self.file_format), pending_dir)
            splits = _describe_splits(good, bad)
            offsets = compute_line_offsets(splits)
            entries = _entries(files, splits, offsets)

            header_lines = self.file_format.header_lines
            unchanged_files = [
                name for name, entry in entries.items() if entry["status"] == SKIPPED
            ]
            should_load = (F.col("line_no") > header_lines) & ~F.col("file_name").isin(
                unchanged_files
            )
            loaded_counts = _sum_by_file(splits, "good")
            # Headers almost always fail parsing, so the valid records rarely need to be rewritten.
            first_good_lines = (
                row.first_good + offsets[row.split] for row in splits if row.good
            )
            if unchanged_files or any(
                line_no <= header_lines for line_no in first_good_lines
            ):
                filtered_df = (
                    with_line_numbers(good, offsets)
                    .filter(should_load)
                    .select(good.columns)
                )
                loaded_counts = _rewrite_folder(
                    filtered_df,
                    OwnedFolder(
                        spark, _get_partition_folder(pending_dir, rejected=False).path
                    ),
                )
            for name, record_count in _sum_by_file(splits, "records").items():
                if entries[name]["status"] != SKIPPED:
                    rejected_count = (
                        max(record_count - header_lines, 0) - loaded_counts[name]
                    )
                    entries[name] |= {
                        "rows_loaded": loaded_counts[name],
                        "rows_rejected": rejected_count,
                    }

            defaults = {"run_no": run_no, "rows_loaded": 0, "rows_rejected": 0}
            history_rows = (
                defaults | entry for entry in [*entries.values(), *skipped_entries]
            )
            quarantine_df = with_line_numbers(bad, offsets).filter(should_load)
            writes = {
                "history": create_local_df(spark, history_rows, LOAD_HISTORY_SCHEMA),
                "quarantine": quarantine_df.select(self.quarantine.columns),
            }
            steps = [
                partial(write_parquet, df, pending_dir / name)
                for name, df in writes.items()
            ]
            run_concurrently(spark, steps)
            pending_dir.move_to(self._prepared(run_no))
        self._publish(run_no)
        OwnedFolder(spark, self._prepared(run_no).path).remove()

    def _scan(
        self, records: DataFrame, pending_dir: Folder
    ) -> tuple[DataFrame, DataFrame]:
        """Parse and write all records, including headers; read back the valid and rejected ones."""
        columns = build_routing_columns(
            self.table, self.quarantine, leave_out="line_no"
        )
        columns |= {name: F.col(name) for name in ("file_name", "split", "read_order")}
        parsed_df = self.file_format.parse_records(records).select(
            *(value.alias(name) for name, value in columns.items()),
            _polynomial_hash_term().alias("term"),
        )
        write_parquet(parsed_df, pending_dir, partition_by="rejected")
        reader = records.sparkSession.read.schema(parsed_df.drop("rejected").schema)
        good, bad = (
            reader.parquet(_get_partition_folder(pending_dir, rejected).create().path)
            for rejected in (False, True)
        )
        return good, bad

    def _prepared(self, run_no: int) -> Folder:
        return self.table.progress("prepared") / make_run_label(run_no)

    def _publish(self, run_no: int) -> None:
        prepared_dir = self._prepared(run_no)
        label = make_run_label(run_no)
        self.quarantine.adopt(prepared_dir / "quarantine", label)
        self.table.adopt(_get_partition_folder(prepared_dir, rejected=False), label)
        self.history.adopt(prepared_dir / "history", label)


def make_run_label(run_no: int) -> str:
    """Return the write label for a run, zero-padded so that labels sort in run order."""
    return f"run-{run_no:09d}"


def _get_partition_folder(folder: Folder, rejected: bool) -> Folder:
    return folder / f"rejected={str(rejected).lower()}"


def _polynomial_hash_term() -> Column:
    """Return `hash(line) * _BASE ** i % _MODULUS`, where `i` is the row's index within its task.

    The power is computed from lookup tables, one byte of the exponent at a time.
    """
    term = F.pmod(F.xxhash64("line_text"), _MODULUS)
    for shift in range(0, 32, 8):
        powers = array_literal(
            pow(_BASE, digit << shift, _MODULUS) for digit in range(256)
        )
        digit = F.expr(f"int(shiftright(read_order, {shift}) & 255)")
        term = term * powers[digit] % _MODULUS
    return term.cast("int")


def _describe_splits(good: DataFrame, bad: DataFrame) -> list[Row]:
    records = good.withColumn("good_read", F.col("read_order")).unionByName(bad, True)
    agg_exprs = [
        "count(*) AS records",
        "min(read_order) AS first_read",
        "count(good_read) AS good",
        "min(good_read) AS first_good",
        "sum(term) AS terms",
    ]
    return records.groupBy("file_name", "split").agg(*map(F.expr, agg_exprs)).collect()


def _entries(
    files: list[dict], splits: list[Row], offsets: dict[Row, int]
) -> dict[str, dict]:
    """Build load history entries for the files that were read. Row counts are added later."""
    hash_sums = Counter()
    record_counts = _sum_by_file(splits, "records")
    for row in splits:
        shift = (
            offsets[row.split] + row.first_read - row.first_read % _MAX_ROWS_PER_TASK
        )
        hash_sums[row.file_name] += row.terms * pow(_BASE, shift, _MODULUS)
    entries = {}
    for file in files:
        name = file["file_name"]
        entries[name] = _entry(
            file, f"{record_counts[name]}-{hash_sums[name] % _MODULUS:08x}"
        )
    for row in splits:
        offset = {"split": row.split.asDict(), "line_offset": offsets[row.split]}
        entries[row.file_name].setdefault("splits", []).append(offset)
    return entries


def _entry(file: dict, digest: str) -> dict:
    last_entry = file.get("last")
    status = (
        NEW
        if last_entry is None
        else SKIPPED if last_entry.digest == digest else CHANGED
    )
    file_metadata = {
        name: file[name] for name in ("file_name", "size_bytes", "signature")
    }
    return {**file_metadata, "status": status, "digest": digest}


def _sum_by_file(splits: list[Row], field: str) -> Counter:
    totals = Counter()
    for row in splits:
        totals[row.file_name] += row[field]
    return totals


def _rewrite_folder(df: DataFrame, folder: OwnedFolder) -> Counter:
    """Overwrite `folder` with `df`, which reads from it, and return row counts per `file_name`."""
    counts = Counter(dict(df.groupBy("file_name").count().collect()))
    temp_dir = Folder(folder.spark, f"{folder.path}-kept")
    write_parquet(df, temp_dir)
    folder.remove()
    temp_dir.move_to(folder)
    return counts
