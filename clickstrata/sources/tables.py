"""Versioned tables: immutable Parquet folders, listed in one small commit file per version.

    <table>/data/<id>/[_day=2025-01-31/]part-*.parquet
    <table>/commits/0000000007.json

Spark writes and reads all data. A write becomes visible when its commit file appears, so readers never see
partial writes, a table can be overwritten with rows read from itself, and earlier versions stay readable. A job
stores its progress in the same commit as its rows, which makes reruns idempotent. Files are never deleted. Each
table is meant to have one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import BooleanType, DateType, StructType

from clickstrata.functions.text import quoted
from clickstrata.operators.rules import Rule, RuleValidator
from clickstrata.sources import files
from clickstrata.sources.layout import PARTITION, Layout
from clickstrata.sources.literals import create_literal_df

# Intended retention periods for table versions and for files a table no longer references.
HISTORY_RETENTION_DAYS = 60
DELETED_FILE_RETENTION_DAYS = 14

APPEND = "APPEND"
RESTORE = "RESTORE"

# Metadata key for the version created by the table's most recent restore.
RESTORED_AT_NOTE = "restored_at_version"
# Metadata key for the companion table versions that match the table's rows, keyed by companion name.
STATE_NOTE = "state_versions"

_FOLDER_OF_FILE = r"/(data/[0-9a-f]{32}(?:/[^/]+)?)/[^/]+$"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Commit:
    """One version of a table.

    `folders` maps each data folder to its partition value, if any. `notes` holds metadata carried forward between
    commits, such as table properties and job progress. `figures` holds metrics and details for this commit only.
    """

    table_id: str
    version: int
    committed_at: str
    operation: str
    schema: dict
    layout: dict
    folders: dict[str, str | None]
    notes: dict[str, Any]
    figures: dict[str, Any]

    @property
    def progress_note(self) -> str:
        """Metadata key for the last version a downstream table processed. A recreated table gets a new key."""
        return f"version_of_{self.table_id}"

    def folders_of(self, days: Collection[str]) -> set[str]:
        """Return the data folders for the given day partitions."""
        if None in self.folders.values():
            raise ValueError("The table is not laid out by day.")
        requested_days = set(days)
        return {folder for folder, day in self.folders.items() if day in requested_days}

    def days_changed_since(self, earlier: Commit) -> list[str] | None:
        """Return the days whose files changed since `earlier`, or None unless both versions are partitioned."""
        if None in (*self.folders.values(), *earlier.folders.values()):
            return None
        return sorted(
            {day for _, day in self.folders.items() ^ earlier.folders.items()}
        )


class Table:
    """A versioned Parquet table. If `layout` is omitted, writes inherit the table's current layout.

    Write options include `rules` for row validation, `notes` and `figures` for commit metadata and metrics, and
    the options of `Layout.write`. For bucketed tables, bucket numbers are used wherever days are expected.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.commit_folder = f"{self.path}/commits"
        self._layout = layout
        self._last_seen = -1

    def companion(self, name: str, layout: Layout | None = None) -> Table:
        """Return a companion table, stored under this table's path, for its state or an index."""
        return Table(self.spark, f"{self.path}/{name}", layout)

    def with_layout(self, layout: Layout) -> Table:
        """Return a handle to the same table that writes with a different layout."""
        return Table(self.spark, self.path, layout)

    def version(self) -> int:
        """Return the latest version (0-based), or -1 if there is no table. Only the first call lists all commits."""
        latest_version = self._last_seen
        if latest_version < 0 or not files.exists(
            self.spark, self._commit_path(latest_version)
        ):
            latest_version = (
                files.count_matching(self.spark, f"{self.commit_folder}/*.json") - 1
            )
        while files.exists(self.spark, self._commit_path(latest_version + 1)):
            latest_version += 1
        self._last_seen = latest_version
        return latest_version

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() >= 0

    def commit(self, version: int | None = None) -> Commit:
        """Load the commit for `version`, defaulting to the latest."""
        latest_version = self.version()
        if latest_version < 0:
            raise LookupError(f"There is no table at {self.path}.")
        if version is not None and not 0 <= version <= latest_version:
            raise LookupError(
                f"{self.path} has versions 0 to {latest_version}, not {version}."
            )
        return self._load(latest_version if version is None else version)

    def commits(self, start_version: int = 0) -> list[Commit]:
        """Load the commits from `start_version` onward, oldest first."""
        return [
            self._load(version) for version in range(start_version, self.version() + 1)
        ]

    def version_at(self, as_of: datetime) -> int:
        """Return the table version as of a timestamp."""
        versions = range(self.version() + 1)
        index = bisect_right(
            versions,
            as_of,
            key=lambda v: datetime.fromisoformat(self._load(v).committed_at),
        )
        if index == 0:
            raise LookupError(f"{self.path} did not exist at {as_of.isoformat()}.")
        return index - 1

    def note(self, key: str, default: Any = None) -> Any:
        """Return the latest commit's metadata value for `key`, or `default` if it is not set."""
        latest_commit = self._newest()
        return latest_commit.notes.get(key, default) if latest_commit else default

    def days(self) -> list[str]:
        """Return the table's day partitions in ascending order."""
        latest_commit = self._newest()
        return (
            sorted({day for day in latest_commit.folders.values() if day})
            if latest_commit
            else []
        )

    def history(self) -> DataFrame:
        """Return the version, timestamp, operation and metrics of every commit."""
        records = [{**vars(commit), "folders": None} for commit in self.commits()]
        return create_literal_df(
            self.spark,
            records,
            "version bigint, committed_at timestamp, operation string, figures string",
        )

    def read(
        self, version: int | None = None, days: Collection[str] | None = None
    ) -> DataFrame:
        """Read the snapshot at `version` (default: latest), optionally limited to the partitions in `days`."""
        commit = self.commit(version)
        return self.read_folders(
            commit, commit.folders if days is None else commit.folders_of(days)
        )

    def read_appended(self, after_version: int, end_version: int) -> DataFrame:
        """Read the rows appended in `(after_version, end_version]` with the latest schema, ignoring rewrites."""
        commits = [
            self._load(version)
            for version in range(max(after_version, 0), end_version + 1)
        ]
        appended_folders, previous_folders = [], {}
        for commit in commits:
            if commit.version > after_version and (
                commit.operation == APPEND or commit.version == 0
            ):
                appended_folders += [
                    folder
                    for folder in commit.folders
                    if folder not in previous_folders
                ]
            previous_folders = commit.folders
        return self.read_folders(self.commit(), appended_folders)

    def read_marked(self, after_version: int, mark: str) -> DataFrame:
        """Read the current rows that an `update` after `after_version` wrote with the flag column `mark` set."""
        latest_commit = self.commit()
        schema = StructType.fromJson(latest_commit.schema).add(mark, BooleanType())
        new_folders = (
            latest_commit.folders.keys() - self.commit(after_version).folders.keys()
        )
        return (
            self.read_folders(
                replace(latest_commit, schema=schema.jsonValue()), new_folders
            )
            .filter(mark)
            .drop(mark)
        )

    def read_shared(self) -> dict[tuple[int, ...], DataFrame]:
        """Read every data folder in the table's history once, grouped by the versions that reference it."""
        commits = self.commits()
        versions_by_folder = defaultdict(list)
        folder_groups = defaultdict(list)
        for commit in commits:
            for folder in commit.folders:
                versions_by_folder[folder].append(commit.version)
        for folder, versions in versions_by_folder.items():
            folder_groups[tuple(versions)].append(folder)
        return {
            versions: self.read_folders(commits[versions[0]], folders)
            for versions, folders in folder_groups.items()
        }

    def only_appended_since(self, version: int) -> bool:
        """Return whether every commit after `version` is an append, so `read_appended` covers all changes."""
        return all(commit.operation == APPEND for commit in self.commits(version + 1))

    def read_folders(self, commit: Commit, folders: Collection[str]) -> DataFrame:
        """Read data folders with the schema of `commit`. Columns missing from a file are null.

        A date partition column is read from the folder names, so filters on it use partition pruning.
        Filters on a timestamp column skip other days' files using Parquet statistics.
        """
        schema = StructType.fromJson(commit.schema)
        day_col = commit.layout["day_of"]
        paths = [self.locate(folder) for folder in sorted(folders)]
        is_day_partitioned = (
            day_col
            and folders
            and all(f"/{PARTITION}=" in folder for folder in folders)
        )
        if not is_day_partitioned or schema[day_col].dataType != DateType():
            return self.spark.read.schema(schema).parquet(*paths)
        select_exprs = [
            f"{PARTITION if name == day_col else quoted(name)} AS {quoted(name)}"
            for name in schema.names
        ]
        reader = self.spark.read.options(
            basePath=f"{self.path}/data", ignoreInvalidPartitionPaths=True
        )
        return (
            reader.schema(schema.add(PARTITION, DateType()))
            .parquet(*paths)
            .selectExpr(*select_exprs)
        )

    def locate(self, folder: str) -> str:
        """Resolve a folder listed in a commit to its full path."""
        return f"{self.path}/{folder}" if folder.startswith("data/") else folder

    def adopt(self, path: str) -> Commit:
        """Create the table over existing Parquet data, which is never copied or modified."""
        schema = self.spark.read.parquet(path).schema.jsonValue()
        folders = {files.qualify_path(self.spark, path): None}
        return self._publish(None, "CREATE", schema, self._layout or Layout(), folders)

    def append(self, rows: DataFrame, **options: Any) -> Commit:
        """Append rows, creating the table if needed. New columns are added to the end of the schema."""
        return self._write(self._newest(), rows, (), APPEND, **options)

    def replace(
        self, rows: DataFrame, operation: str = "OVERWRITE", **options: Any
    ) -> Commit:
        """Overwrite the table's data and schema."""
        return self._write(self._newest(), rows, None, operation, **options)

    def replace_days(
        self,
        rows: DataFrame,
        days: Collection[str],
        operation: str = "MERGE",
        **options: Any,
    ) -> Commit:
        """Overwrite the partitions in `days` with `rows`, leaving the files of other partitions unchanged."""
        base = self._newest()
        return self._write(
            base, rows, base.folders_of(days) if base else (), operation, **options
        )

    def update(
        self,
        row_filter: Transform,
        transform: Transform,
        operation: str = "UPDATE",
        mark: str | None = None,
    ) -> DataFrame:
        """Rewrite folders containing a `row_filter` match using `transform`, and return their original rows.

        Other folders are unchanged, and nothing is committed if no row matches. `mark` names a boolean column added
        by `transform`. It is stored in the new files for `read_marked`, but excluded from the table schema.
        """
        base = self.commit()
        rows = self.read_folders(base, base.folders)
        matched_folders = self._folders_with(
            row_filter(rows.withColumn("_file", col("_metadata.file_path"))), base
        )
        original_df = self.read_folders(base, matched_folders)
        if matched_folders:
            self._write(
                base, transform(original_df), matched_folders, operation, mark=mark
            )
        return original_df

    def compact(self) -> list[str]:
        """Compact each day partition that spans several folders into one clustered folder, and return those days."""
        days = sorted(
            day
            for day, count in Counter(self.commit().folders.values()).items()
            if day and count > 1
        )
        if days:
            self.replace_days(self.read(days=days), days, "OPTIMIZE")
        return days

    def roll_back(
        self, version: int, figures: Mapping[str, Any] | None = None
    ) -> Commit:
        """Restore an earlier version as a new commit, without copying data.

        That version's metadata is restored too, so the job that writes the table reprocesses all later input.
        """
        target = self.commit(version)
        figures = {**(figures or {}), "restored_version": version}
        layout = Layout(**target.layout)
        return self._publish(
            self._newest(),
            RESTORE,
            target.schema,
            layout,
            target.folders,
            target.notes,
            figures,
        )

    def _folders_with(self, df: DataFrame, commit: Commit) -> set[str]:
        """Return the folders of `commit` that contain the files in the `_file` column of `df`."""
        if len(commit.folders) == 1:
            return set() if df.isEmpty() else set(commit.folders)
        folder_rows = (
            df.select(regexp_extract("_file", _FOLDER_OF_FILE, 1)).distinct().collect()
        )
        # Files outside the table's own folders are external data from `adopt`, which a commit lists first.
        return {
            folder if folder in commit.folders else next(iter(commit.folders))
            for (folder,) in folder_rows
        }

    def _newest(self) -> Commit | None:
        latest_version = self.version()
        return self._load(latest_version) if latest_version >= 0 else None

    def _commit_path(self, version: int) -> str:
        return f"{self.commit_folder}/{version:010d}.json"

    def _load(self, version: int) -> Commit:
        return Commit(
            **json.loads(files.read_text(self.spark, self._commit_path(version)))
        )

    def _write(
        self,
        base: Commit | None,
        rows: DataFrame,
        replaced_folders: Collection[str] | None,
        operation: str,
        *,
        rules: Sequence[Rule] = (),
        notes: Mapping[str, Any] | None = None,
        figures: Mapping[str, Any] | None = None,
        mark: str | None = None,
        **write_options: Any,
    ) -> Commit:
        """Write and commit the rows that pass `rules`, replacing `replaced_folders` (all folders if None)."""
        inherited_layout = Layout(**base.layout) if base else Layout()
        layout = self._layout or (
            inherited_layout if inherited_layout.fits(rows) else Layout()
        )
        schema, folders = rows.schema, {}
        if base and replaced_folders is not None:
            schema = _merge_schemas(
                StructType.fromJson(base.schema),
                rows.drop(mark).schema if mark else rows.schema,
            )
            folders = {
                folder: day
                for folder, day in base.folders.items()
                if folder not in replaced_folders
            }

        folder = f"data/{uuid4().hex}"
        validator = RuleValidator(rules)
        written_partitions = layout.write(
            rows, self.locate(folder), validator, **write_options
        )
        folders |= {folder + suffix: day for suffix, day in written_partitions.items()}
        figures = {
            **(figures or {}),
            **({"rules": validator.outcomes()} if rules else {}),
        }
        return self._publish(
            base, operation, schema.jsonValue(), layout, folders, notes, figures
        )

    def _publish(
        self,
        base: Commit | None,
        operation: str,
        schema: dict,
        layout: Layout,
        folders: dict[str, str | None],
        notes: Mapping[str, Any] | None = None,
        figures: Mapping[str, Any] | None = None,
    ) -> Commit:
        """Commit the version after `base`. Raises FileExistsError if a concurrent writer committed it first."""
        version = base.version + 1 if base else 0
        if operation == RESTORE and notes is not None:
            notes = {**notes, RESTORED_AT_NOTE: version}
        else:
            notes = {**(base.notes if base else {}), **(notes or {})}
        commit = Commit(
            table_id=base.table_id if base else uuid4().hex,
            version=version,
            committed_at=datetime.now(timezone.utc).isoformat(),
            operation=operation,
            schema=schema,
            layout=asdict(layout),
            folders=folders,
            notes=notes,
            figures=dict(figures or {}),
        )
        files.publish_text(
            self.spark, self._commit_path(commit.version), json.dumps(vars(commit))
        )
        return commit


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    types = {field.name: field.dataType.simpleString() for field in existing}
    for field in incoming:
        if types.get(field.name) not in (None, field.dataType.simpleString()):
            raise TypeError(
                f"{field.name} is stored as {types[field.name]}, not {field.dataType.simpleString()}."
            )
    return StructType(
        [*existing, *[field for field in incoming if field.name not in types]]
    )
