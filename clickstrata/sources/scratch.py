"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickstrata.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_steps_to_release: ContextVar[list[files.TempFolder]] = ContextVar("steps_to_release")


def _application_folder(spark: SparkSession) -> str:
    """Return this application's path on shared storage: the checkpoint directory if set, else the SQL warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    base_dir = (
        checkpoint_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"
    )
    return f"{base_dir.rstrip('/')}/clickstrata-{sc.applicationId}"


def create_temp_folder(spark: SparkSession) -> files.TempFolder:
    """Create a temporary folder in shared scratch storage that lasts until the application ends."""
    return files.TempFolder(spark, f"{_application_folder(spark)}/steps")


def _write_checkpoint(
    df: DataFrame, target_session: SparkSession
) -> tuple[DataFrame, files.TempFolder]:
    folder = create_temp_folder(df.sparkSession)
    _steps_to_release.get([]).append(folder)
    df.write.mode("append").parquet(folder.path)
    return target_session.read.schema(df.schema).parquet(folder.path), folder


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write `df` to temporary Parquet files that last until the application ends, and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer accurate size
    statistics for choosing broadcast joins. Pass `target_session` to read the result in another session.
    """
    return _write_checkpoint(df, target_session or df.sparkSession)[0]


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, keeping only the latest on disk."""

    def __init__(self) -> None:
        self._folder: files.TempFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint `df` and release the previous checkpoint, which can then no longer be read."""
        checkpointed_df, folder = _write_checkpoint(df, df.sparkSession)
        if self._folder:
            self._folder.release()
        self._folder = folder
        return checkpointed_df


@contextmanager
def releasing_steps() -> Iterator[None]:
    """On exit, release the data this thread materialized in the block, so long-running streams don't fill the disk."""
    folders: list[files.TempFolder] = []
    token = _steps_to_release.set(folders)
    try:
        yield
    finally:
        _steps_to_release.reset(token)
        for folder in folders:
            folder.release()
