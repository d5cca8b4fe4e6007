"""Recover silver and gold after data loss, and replay repaired rows from quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from clickstrata.backup.backup_set import BackupSet
from clickstrata.functions.events import event_date
from clickstrata.medallion.chain import Medallion
from clickstrata.silver.replay import replay_quarantine
from clickstrata.sources.tables import Table


def restore_and_catch_up(
    pipeline: Medallion, backups: BackupSet, users: DataFrame
) -> DataFrame:
    """Restore silver and gold, then reprocess exactly the bronze rows that arrived after the backup.

    Returns the daily user metrics with `restored_events` and `redone_events` counts. Neither bronze nor the backup
    is modified, so an interrupted recovery is safe to rerun.
    """
    backups.restore()
    join_keys = pipeline.user_days.definition.key
    restored_version = pipeline.silver.version()
    restored = pipeline.user_days.metrics().select(
        *join_keys, col("total_events").alias("restored_events")
    )
    pipeline.catch_up(users)
    appended = pipeline.silver.read_appended(
        restored_version, pipeline.silver.version()
    )
    reprocessed = appended.groupBy(event_date(), "user_id").agg(
        count("*").alias("redone_events")
    )
    joined = (
        pipeline.user_days.metrics()
        .join(restored, join_keys, "left")
        .join(reprocessed, join_keys, "left")
    )
    return joined.fillna(0, ["restored_events", "redone_events"])


def replay_quarantine_to_gold(
    pipeline: Medallion, quarantine: Table, users: DataFrame
) -> DataFrame:
    """Replay repairable quarantined rows into silver and both gold tables, and return all outcomes.

    The bronze backlog is processed first, so no duplicate of a replayed event is left pending in bronze.
    """
    pipeline.cleanse(users)
    outcomes = replay_quarantine(quarantine, pipeline.silver, users)
    pipeline.refresh_gold()
    return outcomes
