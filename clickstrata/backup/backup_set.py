"""Manage a warehouse's backups. Each operation runs across all tables and reports a result per table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickstrata.backup.ledger import Backup, Comparison
from clickstrata.gold.tables import GOLD_DEFINITIONS
from clickstrata.plans.parallel import run_concurrently
from clickstrata.silver.table import SILVER_TABLE
from clickstrata.sources.literals import create_literal_df
from clickstrata.sources.warehouse import Warehouse

Outcome = TypeVar("Outcome")

DEFAULT_TABLES = {
    "silver": (SILVER_TABLE,),
    "gold": tuple(definition.name for definition in GOLD_DEFINITIONS),
}
STREAM_PREFIX = "backup_stream_"
NO_SOURCE = "no_source"
NO_BACKUP = "no_backup"

# Verification status keyed by (row counts match, column names match).
_VERIFICATION_STATUSES = {
    (True, True): "ok",
    (True, False): "schema_differs",
    (False, True): "rows_differ",
    (False, False): "both_differ",
}


@dataclass(frozen=True)
class VerificationResult:
    """Result of checking a backup's row count and column names against its source."""

    result: str
    source_rows: int | None = None
    backup_rows: int | None = None


class BackupSet:
    """Backups of `tables`, grouped by layer. `schemas` overrides schema names, which default to the layer names."""

    def __init__(
        self,
        warehouse: Warehouse,
        tables: Mapping[str, Sequence[str]] = DEFAULT_TABLES,
        schemas: Mapping[str, str] | None = None,
    ):
        self.spark = warehouse.spark
        self.layers = {name: layer for layer, names in tables.items() for name in names}
        if len(self.layers) < sum(map(len, tables.values())):
            raise ValueError(
                "Backups share one schema, so the tables need different names."
            )
        layer_schemas = {
            layer: (schemas or {}).get(layer, layer) for layer in (*tables, "backup")
        }
        self.backups = {
            name: Backup(
                warehouse.table(layer_schemas[layer], name),
                warehouse.table(layer_schemas["backup"], name),
            )
            for name, layer in self.layers.items()
        }

    def create(
        self, comparisons: dict[Backup, Comparison | None] | None = None
    ) -> dict[str, str]:
        """Create missing backups and return 'created', 'skipped' or 'no_source' for each table.

        If `comparisons` is given, each new backup is also compared with its source and the result is added to it.
        """

        def create_backup(backup: Backup) -> str:
            if not backup.source.exists():
                return NO_SOURCE
            if backup.ledger.exists():
                return "skipped"
            if comparisons is None:
                backup.copy()
            else:
                comparisons[backup] = backup.copy_and_compare()
            return "created"

        return self._for_each(create_backup)

    def sync(self) -> dict[str, str]:
        """Sync each backup, creating it if needed, and return 'synced' or 'no_source' for each table."""

        def sync_backup(backup: Backup) -> str:
            if not backup.source.exists():
                return NO_SOURCE
            backup.sync()
            return "synced"

        return self._for_each(sync_backup)

    def verify(
        self, comparisons: Mapping[Backup, Comparison | None] | None = None
    ) -> dict[str, VerificationResult]:
        """Compare row counts and column names. Use `clickstrata.backup.jobs.compare_by_day` to compare content.

        Row counts available in `comparisons` are reused to avoid another scan.
        """

        def verify_backup(backup: Backup) -> VerificationResult:
            if not backup.source.exists() or not backup.ledger.exists():
                return VerificationResult(
                    NO_BACKUP if backup.source.exists() else NO_SOURCE
                )
            comparison = (comparisons or {}).get(backup)
            source_rows = backup.source_row_count(comparison)
            backup_rows = backup.row_count(comparison)
            columns_match = backup.has_source_columns()
            return VerificationResult(
                _VERIFICATION_STATUSES[source_rows == backup_rows, columns_match],
                source_rows,
                backup_rows,
            )

        return self._for_each(verify_backup)

    def restore(self, name: str | None = None) -> dict[str, str]:
        """Overwrite one or all tables from backup and return 'restored' or 'no_backup' (left unchanged) for each."""

        def restore_backup(backup: Backup) -> str:
            if not backup.ledger.exists():
                return NO_BACKUP
            backup.restore()
            return "restored"

        return (
            {name: restore_backup(self.backups[name])}
            if name
            else self._for_each(restore_backup)
        )

    def listing(self) -> DataFrame:
        """List each table with its layer and, if it has a backup, the backup's row count and last sync time."""

        def describe_backup(backup: Backup) -> dict:
            if not backup.ledger.exists():
                return {"has_backup": False}
            return {
                "has_backup": True,
                "backup_rows": backup.row_count(),
                "last_sync": backup.last_sync(),
            }

        return self._report(
            self._for_each(describe_backup),
            "has_backup boolean, backup_rows bigint, last_sync timestamp",
        )

    def run(self) -> DataFrame:
        """Run the recurring job: create, verify, list and sync. Verifying first shows how stale each backup was."""
        initial_comparisons: dict[Backup, Comparison | None] = {}
        create_actions = self.create(initial_comparisons)
        comparisons_by_table = self._for_each(
            lambda backup: initial_comparisons.get(backup) or backup.compare()
        )
        comparisons = {
            backup: comparisons_by_table[name] for name, backup in self.backups.items()
        }
        verifications = self.verify(comparisons)
        previous_sync = {
            name: backup.last_sync() for name, backup in self.backups.items()
        }

        def sync_and_count(backup: Backup) -> int | None:
            if backup.source.exists():
                return backup.sync(comparisons[backup])
            return backup.row_count() if backup.ledger.exists() else None

        rows_after_sync = self._for_each(sync_and_count)
        outcomes = {
            name: {
                "create_action": create_actions[name],
                "source_rows": verifications[name].source_rows,
                "rows_before_sync": verifications[name].backup_rows,
                "verify_result": verifications[name].result,
                "rows_after_sync": rows_after_sync[name],
                "previous_sync": previous_sync[name],
            }
            for name in self.backups
        }
        return self._report(
            outcomes,
            "create_action string, source_rows bigint, rows_before_sync bigint, verify_result string, "
            "rows_after_sync bigint, previous_sync timestamp",
        )

    def start_streams(self, layer: str = "silver") -> dict[str, str]:
        """Start append-only backup streams for a layer and return 'started', 'already_active' or 'no_source' per table.

        Each stream starts right after the last synced source version, so no rows are missed or duplicated.
        Updates and deletes are not captured, so the gold tables are not supported.
        """
        return {
            name: self._start_stream(name)
            for name in self.backups
            if self.layers[name] == layer
        }

    def streams(self) -> dict[str, StreamingQuery]:
        """Return the active backup streams, keyed by table name."""
        active = {query.name: query for query in self.spark.streams.active}
        return {
            name: active[STREAM_PREFIX + name]
            for name in self.backups
            if STREAM_PREFIX + name in active
        }

    def stream_status(self) -> dict[str, str]:
        """Return the status message of each active backup stream."""
        return {name: query.status["message"] for name, query in self.streams().items()}

    def stop_streams(self) -> list[str]:
        """Stop all backup streams and return their table names."""
        streams = self.streams()
        for query in streams.values():
            query.stop()
        return list(streams)

    def _start_stream(self, name: str) -> str:
        backup = self.backups[name]
        if not backup.source.exists():
            return NO_SOURCE
        if name in self.streams():
            return "already_active"
        if not backup.ledger.exists():
            backup.copy()
        elif backup.synced_version() is None or not backup.source.only_appended_since(
            backup.synced_version()
        ):
            backup.sync()
        backup.stream(STREAM_PREFIX + name)
        return "started"

    def _for_each(self, operation: Callable[[Backup], Outcome]) -> dict[str, Outcome]:
        return dict(
            zip(
                self.backups,
                run_concurrently(self.spark, operation, self.backups.values()),
            )
        )

    def _report(self, outcomes: Mapping[str, Mapping], schema: str) -> DataFrame:
        records = [
            {"table_name": name, "layer": self.layers[name], **outcome}
            for name, outcome in outcomes.items()
        ]
        return create_literal_df(
            self.spark, records, f"table_name string, layer string, {schema}"
        )
