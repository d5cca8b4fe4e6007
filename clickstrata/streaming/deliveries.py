"""Exactly-once micro-batch processing into versioned tables.

After a restart, Spark replays an unfinished micro-batch from its checkpoint with the same batch ID.
A job commits that ID together with its rows, and skips the tables that have already recorded it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickstrata.sources.scratch import releasing_steps
from clickstrata.sources.tables import RESTORED_AT_NOTE, Table, Transform
from clickstrata.sources.tombstones import read_undeleted_rows

# Metadata key for the ID of the last micro-batch committed to a table.
BATCH_NOTE = "last_batch"

# Approximate number of source table versions per micro-batch while a stream catches up.
VERSIONS_PER_DELIVERY = 24
# Flag in `Commit.figures` that keeps a commit in the same micro-batch as the previous one.
CONTINUES_PREVIOUS = "continues_previous"

# A streaming DataFrame, or a versioned table streamed as an initial snapshot followed by its appends.
Source = DataFrame | Table


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream. `number` is its monotonically increasing batch ID."""

    rows: DataFrame
    number: int
    note: str = BATCH_NOTE

    @property
    def receipt(self) -> dict[str, int]:
        """Progress metadata to commit with every write for this micro-batch."""
        return {self.note: self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this micro-batch has not yet been committed to `table`."""
        last_batch_id = table.note(self.note, -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.path} is ahead of its stream, whose checkpoint must have been lost."
            )
        return last_batch_id < self.number


def make_projection(*columns: str) -> Transform:
    """Return a `prepare` transform for `process_micro_batches` that selects `columns`."""
    return lambda df: df.select(*columns)


def process_micro_batches(
    source: Source,
    target: Table,
    batch_handler: Callable[[MicroBatch, Table], object],
    *,
    prepare: Transform = lambda df: df,
    continuous: bool = False,
    name: str | None = None,
) -> StreamingQuery | None:
    """Call `batch_handler` for each micro-batch not yet committed to `target`. The handler must write `target` last.

    `prepare` is a row-level transform applied inside the stream, so its filters and projections are pushed down
    to the file scan. By default, the query processes the available data and stops. If `continuous` is set, the
    active query is returned and runs until stopped.
    """

    def run_handler(batch: MicroBatch) -> None:
        with releasing_steps():
            batch_handler(batch, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (batch := MicroBatch(batch_df, batch_id)).is_new_to(target):
            run_handler(batch)
        else:
            # Spark's stateful operators only commit their state once the batch has been consumed.
            batch_df.write.format("noop").mode("append").save()

    if isinstance(source, DataFrame):
        return _run_query(
            prepare(source).writeStream.foreachBatch(process_batch),
            f"{target.path}/checkpoint",
            continuous,
            name,
        )

    latest_commit = source.commit()
    progress_key = latest_commit.progress_note
    last_processed_version = target.note(latest_commit.progress_note, -1)

    def process_commits(commits_df: DataFrame, _: int) -> None:
        after = target.note(progress_key, -1)
        through = max(version for (version,) in commits_df.collect())
        while after < through < source.version() and source.commit(
            through + 1
        ).figures.get(CONTINUES_PREVIOUS):
            through -= 1
        if after < through:
            run_handler(
                MicroBatch(
                    prepare(read_undeleted_rows(source, after, through)),
                    through,
                    progress_key,
                )
            )

    if last_processed_version == latest_commit.version and not continuous:
        return None
    # Stream the commit log: it never exposes partial writes, and reading it doesn't slow down as the data grows.
    reader = source.spark.readStream.schema("version bigint")
    if last_processed_version >= 0 or source.only_appended_since(0):
        reader = reader.option("maxFilesPerTrigger", VERSIONS_PER_DELIVERY)
    writer = reader.json(source.commit_folder).writeStream.foreachBatch(process_commits)
    # A restored target gets a new checkpoint location, so the source's commit log is replayed from the start.
    return _run_query(
        writer,
        f"{target.path}/{progress_key}/checkpoint_{target.note(RESTORED_AT_NOTE, 0)}",
        continuous,
        name,
    )


def _run_query(
    writer: DataStreamWriter, checkpoint: str, continuous: bool, name: str | None
) -> StreamingQuery | None:
    writer = writer.option("checkpointLocation", checkpoint)
    if continuous:
        return writer.trigger(processingTime="1 second").start(queryName=name)
    writer.trigger(availableNow=True).start(queryName=name).awaitTermination()
    return None
