"""Incremental backup of a single table, stored as a ledger of row-level changes.

A backup starts as a full copy. Each sync appends only the changed rows with a signed count, so it
needs no primary key, rewrites no data, and keeps every earlier version of the backup readable.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from clickstrata.operators.days import day_of, filter_by_days
from clickstrata.operators.multiset import (
    COPIES,
    MultisetComparison,
    compute_checksum,
    observe_checksum,
    counted,
    explode_copies,
    signed_difference,
    consolidate_counts,
    compare_by_day,
    find_mismatched_days,
)
from clickstrata.sources.layout import NULL_PARTITION, Layout
from clickstrata.sources.tables import RESTORE, STATE_NOTE, Commit, Table
from clickstrata.streaming.deliveries import MicroBatch, process_micro_batches

# Commit metadata keys for the source's layout and metadata as of the backed-up version.
_SOURCE_LAYOUT_KEY = "source_layout"
_SOURCE_METADATA_KEY = "source_notes"


class BackupMismatch(RuntimeError):
    """Raised when a backup still differs from its source after a sync."""


@dataclass(frozen=True)
class Comparison:
    """Result of comparing a source version (left side) with a ledger version (right side)."""

    source: Commit
    ledger: Commit
    tally: MultisetComparison


def read_backup_rows(ledger: Table, version: int | None = None) -> DataFrame:
    """Reconstruct the source rows from a ledger, including duplicates. Only days with deletes are consolidated."""
    entries = ledger.read(version)
    if COPIES not in entries.columns:
        return entries
    time_column = _time_column(ledger.commit(version))
    day = coalesce(
        (day_of(entries, time_column) if time_column else lit(None)).cast("string"),
        lit(NULL_PARTITION),
    )
    delete_days = [
        value
        for (value,) in entries.filter(col(COPIES) < 0).select(day).distinct().collect()
    ]
    consolidated = consolidate_counts(
        counted(
            read_pruned_by_days(ledger, ledger.commit(version), delete_days).filter(
                day.isin(delete_days)
            )
        )
    )
    return explode_copies(
        counted(entries.filter(~day.isin(delete_days))).unionByName(consolidated)
    )


class Backup:
    """A backup of `source`, stored in `ledger` and partitioned by day. It shares no files with the source."""

    def __init__(self, source: Table, ledger: Table):
        self.source = source
        self.ledger = ledger

    def entries(self, version: int | None = None) -> DataFrame:
        """Return the ledger entries with their signed counts."""
        return counted(self.ledger.read(version))

    def rows(self, version: int | None = None) -> DataFrame:
        """Return the backed-up rows, including duplicates."""
        return read_backup_rows(self.ledger, version)

    def changes_since(self, version: int) -> DataFrame:
        """Return the changes from `version` to the current backup version, as rows with signed counts."""
        if self.ledger.only_appended_since(version):
            return counted(self.ledger.read_appended(version, self.ledger.version()))
        return consolidate_counts(
            signed_difference(self.entries(), self.entries(version))
        )

    def compare(self) -> Comparison | None:
        """Compare source and backup in a single scan. Return None if either is missing or the schemas are incompatible.

        The row count methods and `sync` accept the result as `comparison` and reuse it only while it is still valid.
        """
        if not self.source.exists() or self._needs_full_copy(
            source_commit := self.source.commit()
        ):
            return None
        return self._compare(source_commit)

    def row_count(self, comparison: Comparison | None = None) -> int:
        """Return the number of rows a restore would produce."""
        if comparison and comparison.ledger == self.ledger.commit():
            return comparison.tally.right_rows
        return self.entries().agg(zeroifnull(F.sum(COPIES))).first()[0]

    def source_row_count(self, comparison: Comparison | None = None) -> int:
        """Return the number of rows in the source."""
        if comparison and comparison.source == self.source.commit():
            return comparison.tally.left_rows
        return self.source.read().count()

    def has_source_columns(self) -> bool:
        """Return whether the backup and source have the same column names, without listing any data directories."""
        source_df, ledger_df = (
            table.read_folders(table.commit(), ())
            for table in (self.source, self.ledger)
        )
        return set(source_df.columns) == set(ledger_df.drop(COPIES).columns)

    def last_sync(self) -> str | None:
        """Return the timestamp of the latest backup commit, or None if there is no backup."""
        return self.ledger.commit().committed_at if self.ledger.exists() else None

    def synced_version(self) -> int | None:
        """Return the last synced source version, or None if it is unknown."""
        return self.ledger.note(self.source.commit().progress_note)

    def copy(
        self, version: int | None = None, observation: Observation | None = None
    ) -> Commit:
        """Overwrite the ledger with a full copy of the source. A source already partitioned by day is not shuffled.

        If given, `observation` collects the checksum of the rows read.
        """
        source_commit = self.source.commit(version)
        df = self.source.read(source_commit.version)
        is_partitioned = None not in source_commit.folders.values()
        df = observe_checksum(df, observation) if observation else df
        return self._writer(source_commit).replace(
            df,
            "CLONE",
            notes=self._describing(source_commit),
            distributed=is_partitioned,
        )

    def copy_and_compare(self, version: int | None = None) -> Comparison:
        """Make a full copy, then read it back and verify it against the source checksum observed during the write.

        The source is rescanned only on a checksum mismatch, to find the affected days.
        """
        source_commit = self.source.commit(version)
        observation = Observation()
        self.copy(source_commit.version, observation)
        ledger_commit = self.ledger.commit()
        backup_checksum = compute_checksum(self.entries(ledger_commit.version))
        # Spark may drop the observation from a plan that turns out to have no rows.
        if (row_count := backup_checksum[0]) and backup_checksum == observation.get[
            "checksum"
        ]:
            return Comparison(
                source_commit,
                ledger_commit,
                MultisetComparison(row_count, row_count, {}),
            )
        return self._compare(source_commit)

    def sync(self, comparison: Comparison | None = None) -> int:
        """Incrementally sync the backup with the source and return the backup's row count.

        If the source has only had appends since the last sync, those rows are copied. Daily checksums are then compared
        and only mismatched days are diffed row by row, so a source rewrite that changed no data writes no rows.
        Entries written after the comparison are read back and added to its checksums, which must then cancel out.
        """
        source_commit = self.source.commit()
        synced_version = self.synced_version()
        if self._needs_full_copy(source_commit):
            comparison = self.copy_and_compare(source_commit.version)
        elif (
            synced_version is not None
            and synced_version < source_commit.version
            and self.source.only_appended_since(synced_version)
        ):
            self._record(
                self.source.read_appended(synced_version, source_commit.version),
                source_commit,
            )
        if not (comparison and self._can_build_on(comparison, source_commit)):
            comparison = self._compare(source_commit)
        time_column = _time_column(source_commit)
        empty_df = self.source.read_folders(source_commit, ())

        def find_remaining_mismatches() -> tuple[list[str | None], int]:
            return find_mismatched_days(
                counted(empty_df),
                self.changes_since(comparison.ledger.version),
                time_column,
                comparison.tally,
            )

        def compute_diff(days: Collection[str | None]) -> DataFrame:
            sides = read_pruned_by_days(
                self.source, source_commit, days
            ), read_pruned_by_days(self.ledger, self.ledger.commit(), days)
            diff = signed_difference(*map(counted, sides))
            return filter_by_days(diff, time_column, days) if time_column else diff

        mismatched_days, row_count = find_remaining_mismatches()
        if mismatched_days:
            self._record(
                consolidate_counts(compute_diff(mismatched_days)), source_commit
            )
            if find_remaining_mismatches()[0]:
                raise BackupMismatch(self.ledger.path)
        elif self.synced_version() != source_commit.version:
            self._record(empty_df, source_commit)
        return row_count

    def stream(self, name: str) -> StreamingQuery:
        """Start a streaming query that backs up rows appended to the source after the last synced version."""

        def copy_appended(batch: MicroBatch, _: Table) -> None:
            self._record(batch.rows, self.source.commit(batch.number))

        return process_micro_batches(
            self.source, self.ledger, copy_appended, continuous=True, name=name
        )

    def restore(self) -> Commit:
        """Overwrite the source's rows and schema from the backup in a single commit. The backup is not modified.

        The source's progress metadata and state are restored too, even if the table was lost entirely, so the
        job that writes to it reprocesses everything after the backed-up version.
        """
        backup_commit = self.ledger.commit()
        layout = backup_commit.notes.get(_SOURCE_LAYOUT_KEY)
        metadata = backup_commit.notes.get(_SOURCE_METADATA_KEY)
        source = self.source.with_layout(Layout(**layout)) if layout else self.source
        if metadata is not None:
            metadata = {
                **metadata,
                STATE_NOTE: _copy_state(backup_commit, self.ledger, source),
            }
        metrics = {"backup_version": backup_commit.version}
        return source.replace(
            self.rows(backup_commit.version), RESTORE, notes=metadata, figures=metrics
        )

    def _compare(self, source: Commit) -> Comparison:
        ledger_commit = self.ledger.commit()
        source_df = counted(self.source.read(source.version))
        return Comparison(
            source,
            ledger_commit,
            compare_by_day(
                source_df, self.entries(ledger_commit.version), _time_column(source)
            ),
        )

    def _can_build_on(self, comparison: Comparison, source_commit: Commit) -> bool:
        """Return whether `comparison` is reusable: the source is unchanged and the ledger has only had appends."""
        return (
            comparison.source == source_commit
            and comparison.ledger.table_id == self.ledger.commit().table_id
            and self.ledger.only_appended_since(comparison.ledger.version)
        )

    def _needs_full_copy(self, source_commit: Commit) -> bool:
        """Return whether the backup is missing or a source column was dropped or changed."""
        if not self.ledger.exists():
            return True
        backup_dtypes = (
            self.ledger.read_folders(self.ledger.commit(), ()).drop(COPIES).dtypes
        )
        return (
            self.source.read_folders(source_commit, ()).dtypes[: len(backup_dtypes)]
            != backup_dtypes
        )

    def _writer(self, source: Commit) -> Table:
        return self.ledger.with_layout(Layout(day_of=_time_column(source)))

    def _record(self, entries: DataFrame, source_commit: Commit) -> None:
        self._writer(source_commit).append(
            entries, notes=self._describing(source_commit)
        )

    def _describing(self, source: Commit) -> dict[str, Any]:
        """Back up the state tables of a source version and return the ledger's commit metadata for that version."""
        metadata = {
            source.progress_note: source.version,
            _SOURCE_LAYOUT_KEY: source.layout,
            _SOURCE_METADATA_KEY: source.notes,
        }
        return {**metadata, STATE_NOTE: _copy_state(source, self.source, self.ledger)}


def _copy_state(commit: Commit, source: Table, target: Table) -> dict[str, int]:
    return {
        name: target.companion(name)
        .replace(source.companion(name).read(version))
        .version
        for name, version in commit.notes.get(STATE_NOTE, {}).items()
    }


def _time_column(commit: Commit) -> str | None:
    time_columns = (
        field["name"]
        for field in commit.schema["fields"]
        if field["type"] in ("date", "timestamp")
    )
    return commit.layout["day_of"] or next(time_columns, None)


def read_pruned_by_days(
    table: Table, commit: Commit, days: Collection[str | None]
) -> DataFrame:
    """Read a table version, pruning partitions known to contain none of the given days."""
    partitions = {None, *(day or NULL_PARTITION for day in days)}
    folders = [
        folder
        for folder, day in commit.folders.items()
        if day in partitions or not commit.layout["day_of"]
    ]
    return table.read_folders(commit, folders)
