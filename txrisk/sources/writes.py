"""Exactly-once writes to Parquet tables, even if the job fails mid-write.

Spark's native append duplicates rows when retried, and its overwrite loses a partition when interrupted. New files
are therefore written to a staging directory first. The planned moves are then recorded in a write-ahead log, and the
files are moved into their target tables. The next writer completes any moves that are still pending.

New files are added before replaced ones are removed, so no row is ever missing. Replaced files from earlier runs are
kept under the table's ``_replaced`` directory. Any number of jobs may append to a table while at most one rewrites it.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame

from txrisk.operators.skew import salted_join
from txrisk.sources.storage import Location, generate_unique_name
from txrisk.sources.tables import Table

Result = TypeVar("Result")

STAGING = "_writes/staging"
PENDING = "_writes/pending"
DONE = "_writes/done"
REPLACED = "_replaced"
MAX_CONCURRENT_MOVES = 16


@dataclass(frozen=True)
class TableChange:
    """Files to move from the ``staged`` directory to the ``table`` directory under new names, and those they replace."""

    table: str
    staged: str
    new_names: dict[str, str]
    replaced: list[str]
    in_order: bool = False


class StagedRows(NamedTuple):
    """Staged rows, readable as ``table`` until the write commits and as ``files`` of the target table afterwards."""

    table: Table
    files: list[str]


class Staging:
    """Collects the changes of a single write, which may span several tables."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.changes: list[TableChange] = []

    def add(
        self, table: Table, rows: DataFrame, replacing: Sequence[str] = ()
    ) -> StagedRows:
        """Stage ``rows`` for ``table``, superseding the files listed in ``replacing``."""
        staged_table = table.write_files(
            rows, self.folder / generate_unique_name("change")
        )
        now_ns = time.time_ns()
        new_names = {
            name: re.sub(
                r"[^/]+$",
                generate_unique_name(f"{now_ns}-{index:07d}", ".parquet"),
                name,
            )
            for index, name in enumerate(staged_table.files())
        }
        self.changes.append(
            TableChange(
                str(table.folder),
                str(staged_table.folder),
                new_names,
                list(replacing),
                table.is_ordered,
            )
        )
        return StagedRows(staged_table, list(new_names.values()))

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        keys: DataFrame,
        among: Sequence[str] | None = None,
    ) -> None:
        """Stage ``rows`` to replace all existing rows that match one of the distinct ``keys``.

        Only files containing matching rows are rewritten. If the candidate files are known, pass them as ``among``
        to avoid a full table scan.
        """
        affected_files = table.files_holding(keys, among)
        if affected_files:
            unmatched_df = salted_join(
                table.read(affected_files), keys, keys.columns, "left_anti"
            )
            rows = unmatched_df.unionByName(table.layout.conform(rows))
        self.add(table, rows, affected_files)


def write_once(
    journal: Table, stage: Callable[[Staging], Result], write_id: str | None = None
) -> Result | None:
    """Commit either all or none of the changes that ``stage`` prepares, and return its result.

    The write is logged in the ``journal`` table. It is skipped if ``write_id`` has already been committed.
    """
    write_id = write_id or uuid.uuid4().hex
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", write_id):
        raise ValueError(
            f"a write id may hold only letters, digits, dots, dashes and underscores: {write_id!r}"
        )
    recover_pending_writes(journal)
    if (journal.folder / f"{DONE}/{write_id}").exists():
        return None
    staging = Staging(journal.folder / f"{STAGING}/{generate_unique_name('write')}")
    try:
        result = stage(staging)
    except Exception:
        staging.folder.discard()
        raise
    (journal.folder / PENDING).add_text(
        write_id, json.dumps([asdict(change) for change in staging.changes])
    )
    _apply_changes(journal, write_id, staging.changes)
    staging.folder.discard()
    return result


def append(table: Table, rows: DataFrame, write_id: str | None = None) -> None:
    """Append rows to a table. Idempotent for a given ``write_id``."""
    write_once(table, lambda staging: staging.add(table, rows), write_id)


def replace(table: Table, rows: DataFrame, partitions: Iterable | None = None) -> None:
    """Overwrite the given partitions, or the whole table, with ``rows``."""
    write_once(
        table,
        lambda staging: staging.add(table, rows, replacing=table.files(partitions)),
    )


def recover_pending_writes(journal: Table) -> None:
    """Complete any interrupted writes logged in ``journal``."""
    for write_id in (journal.folder / PENDING).names():
        try:
            log_entry = (journal.folder / f"{PENDING}/{write_id}").read_text()
        except FileNotFoundError:
            # The original writer was still running and has since committed it.
            continue
        _apply_changes(
            journal,
            write_id,
            [
                _exclude_moved_files(journal, TableChange(**change))
                for change in json.loads(log_entry)
            ],
        )


def _exclude_moved_files(journal: Table, change: TableChange) -> TableChange:
    """Exclude files that were moved before the interruption, as another job may have replaced them since."""
    staging_dir = Location.of(journal.spark, change.staged)
    if not staging_dir.exists():
        return change
    pending_moves = {
        name: target
        for name, target in change.new_names.items()
        if (staging_dir / name).exists()
    }
    return TableChange(
        change.table, change.staged, pending_moves, change.replaced, change.in_order
    )


def _apply_changes(journal: Table, write_id: str, changes: list[TableChange]) -> None:
    """Move the files concurrently. Only moves into a feed preserve their order, since a stream may be reading it."""
    move_groups: dict[tuple[str, str], list[tuple[Location, Location]]] = defaultdict(
        list
    )
    removals: list[tuple[Location, Location]] = []
    for change in changes:
        table_dir, staging_dir = Location.of(journal.spark, change.table), Location.of(
            journal.spark, change.staged
        )
        for name, target in change.new_names.items():
            move_groups[change.table, "" if change.in_order else target].append(
                (staging_dir / name, table_dir / target)
            )
        removals += [
            (table_dir / name, table_dir / f"{REPLACED}/{write_id}/{name}")
            for name in change.replaced
        ]
    with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(_move_in_order, move_groups.values()))
        list(pool.map(_retire_replaced_file, removals))
    (journal.folder / f"{PENDING}/{write_id}").move_to(
        journal.folder / f"{DONE}/{write_id}"
    )


def _move_in_order(moves: list[tuple[Location, Location]]) -> None:
    for source, target in moves:
        source.move_to(target)


def _retire_replaced_file(move: tuple[Location, Location]) -> None:
    replaced_file, backup_path = move
    if replaced_file.made_by_this_run:
        replaced_file.discard()
    elif replaced_file.exists():
        replaced_file.move_to(backup_path)
