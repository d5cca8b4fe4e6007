"""Ingest JSON lines from the landing zone into the append-only bronze table.

Bronze stores all records without validation. Every field becomes a string column, and the schema evolves
as new fields appear. Data that maps to no column is stored in _rescued_data: a field whose name differs from
a column name only in case, or an entire line that isn't a JSON object.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    expr,
    isnull,
    lit,
    map_keys,
    posexplode,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickstrata.bronze.schema import (
    BRONZE_TABLE,
    column_names,
    count_unknown_names,
    evolve_schema,
    inferred_fields_table,
)
from clickstrata.columns import INGESTED_AT, PAYLOAD_COLUMNS, RESCUED_DATA, SOURCE_FILE
from clickstrata.functions.json_fields import json_object, with_field_values, raw_fields
from clickstrata.functions.text import is_blank, quoted
from clickstrata.functions.times import epoch_micros, timestamp_from_micros
from clickstrata.sources import files
from clickstrata.sources.backfill import split_into_periods
from clickstrata.sources.datasets import read_table, stream_table
from clickstrata.sources.landing import stream_landing_folder
from clickstrata.sources.literals import create_literal_df, string_array_literal
from clickstrata.sources.tables import (
    DELETED_FILE_RETENTION_DAYS,
    HISTORY_RETENTION_DAYS,
    Commit,
    Table,
)
from clickstrata.sources.warehouse import Warehouse
from clickstrata.streaming.deliveries import (
    CONTINUES_PREVIOUS,
    MicroBatch,
    process_micro_batches,
)

FIELDS_KEY = "fields"
RUN_DATE_KEY = "run_date"
RUN_START_KEY = "run_start_micros"
LANDED_UNTIL_KEY = "landed_until_micros"
RETENTION = {
    "history_retention_days": HISTORY_RETENTION_DAYS,
    "deleted_file_retention_days": DELETED_FILE_RETENTION_DAYS,
}


def bronze_rows(
    lines: DataFrame, fields: Sequence[str], ingested_micros: int
) -> DataFrame:
    """Parse each non-blank line into a row with one column per field in `fields`, plus rescued data and lineage."""
    unmapped_fields_sql = f"map_filter({raw_fields('raw_line')}, (name, json) -> NOT array_contains(stored, name))"
    needs_rescue = size(array_except(map_keys("texts"), "stored")) > 0
    rescued = when(isnull("texts"), col("raw_line")).when(
        needs_rescue, expr(json_object(unmapped_fields_sql))
    )
    parsed = with_field_values(lines.filter(~is_blank("raw_line")), "raw_line")
    return parsed.withColumn("stored", string_array_literal(fields)).select(
        *[
            col("texts")[field].alias(column)
            for field, column in zip(fields, column_names(fields))
        ],
        rescued.alias(RESCUED_DATA),
        timestamp_from_micros(ingested_micros).alias(INGESTED_AT),
        col("source_file").alias(SOURCE_FILE),
    )


def append_lines(
    lines: DataFrame,
    bronze: Table,
    metadata: Mapping[str, Any],
    declared: Sequence[str] = PAYLOAD_COLUMNS,
    run_start: int | None = None,
) -> Commit:
    """Evolve the stored schema with any new fields and append the lines using that schema.

    A new table starts with the `declared` fields. Rows, schema and `metadata` are committed atomically. A new ingest
    run is started unless `run_start` identifies one to continue.
    """
    fields = bronze.note(FIELDS_KEY, declared)
    inferred_table = inferred_fields_table(bronze)
    if inferred_table.exists():
        fields = evolve_schema(fields, inferred_table.read())
    fields = evolve_schema(fields, count_unknown_names(lines, fields))
    ingested_micros = run_start or epoch_micros(datetime.now(timezone.utc))
    metadata = {
        **({} if bronze.exists() else RETENTION),
        **metadata,
        FIELDS_KEY: fields,
        RUN_START_KEY: ingested_micros,
    }
    return bronze.append(
        bronze_rows(lines, fields, ingested_micros),
        notes=metadata,
        figures={CONTINUES_PREVIOUS: bool(run_start)},
    )


def ensure_bronze(bronze: Table) -> None:
    """Create an empty bronze table with the declared fields if it doesn't exist."""
    if not bronze.exists():
        append_lines(
            create_literal_df(bronze.spark, [], "source_file string, raw_line string"),
            bronze,
            {},
        )


def _run_completion_marker_path(bronze: Table) -> str:
    return f"{bronze.path}/finished_runs/{bronze.note(RUN_START_KEY)}"


def _get_unfinished_run(bronze: Table) -> int | None:
    return (
        None
        if files.exists(bronze.spark, _run_completion_marker_path(bronze))
        else bronze.note(RUN_START_KEY)
    )


def _finish_run(bronze: Table) -> None:
    if _get_unfinished_run(bronze):
        files.publish_text(bronze.spark, _run_completion_marker_path(bronze), "")


def ingest_lines(
    lines: DataFrame, bronze: Table, continuous: bool = False
) -> StreamingQuery | None:
    """Incrementally ingest a stream of (source_file, raw_line) rows. Each file is processed exactly once.

    Each micro-batch is committed separately to limit the work lost in a crash. All rows of a run still share one
    _ingested_at, even after a restart, and reach silver as one batch. With `continuous`, each micro-batch is a run.
    """

    def append_batch(batch: MicroBatch, table: Table) -> None:
        append_lines(
            batch.rows, table, batch.receipt, run_start=_get_unfinished_run(table)
        )
        if continuous:
            _finish_run(table)

    query = process_micro_batches(
        lines.select("source_file", "raw_line"),
        bronze,
        append_batch,
        continuous=continuous,
    )
    if not continuous:
        ensure_bronze(bronze)
        _finish_run(bronze)
    return query


def ingest_landing_folder(
    landing_dir: str, bronze: Table, continuous: bool = False
) -> StreamingQuery | None:
    """Ingest new JSON Lines files from a landing directory and its subdirectories."""
    return ingest_lines(
        stream_landing_folder(bronze.spark, landing_dir), bronze, continuous
    )


def ingest_by_day(
    lines: DataFrame,
    bronze: Table,
    declared: Sequence[str] = PAYLOAD_COLUMNS,
    after_each: Callable[[], None] = lambda: None,
) -> None:
    """Backfill archived lines in one run per UTC day of landed_at, resuming after the last ingested line."""
    for day in split_into_periods(
        lines, "landed_at", "day", bronze.note(LANDED_UNTIL_KEY)
    ):
        append_lines(
            day.rows,
            bronze,
            {RUN_DATE_KEY: day.first_day, LANDED_UNTIL_KEY: day.last_micros},
            declared,
        )
        _finish_run(bronze)
        after_each()


def schema_evolution_by_day(bronze: Table) -> DataFrame:
    """Return the columns and their cumulative non-null counts after each run, for a table loaded by `ingest_by_day`."""
    fields = bronze.note(FIELDS_KEY, [])
    non_null_counts = array(
        *[count(quoted(name)) for name in column_names(fields)]
    ).cast("array<bigint>")
    run_schema = "run_date date, width_before int, width int, added_rows bigint, filled array<bigint>"
    run_stats = [create_literal_df(bronze.spark, [], run_schema)]
    column_count = 0
    for commit in bronze.commits():
        prev_column_count = column_count
        column_count = len(commit.notes[FIELDS_KEY])
        run_date = lit(commit.notes[RUN_DATE_KEY]).cast("date")
        appended = bronze.read_appended(commit.version - 1, commit.version)
        run_stats.append(
            appended.select(
                run_date,
                lit(prev_column_count),
                lit(column_count),
                count("*"),
                non_null_counts,
            )
        )

    cumulative_window = Window.partitionBy("index").orderBy("run_date")
    per_column = reduce(DataFrame.union, run_stats).select(
        "*", posexplode("filled").alias("index", "added_values")
    )
    schema_history = per_column.select(
        "run_date",
        string_array_literal(fields)[col("index")].alias("column_name"),
        (col("index") + 1).alias("column_position"),
        (col("index") >= col("width_before")).alias("is_new"),
        F.sum("added_rows").over(cumulative_window).alias("table_rows"),
        F.sum("added_values").over(cumulative_window).alias("filled_rows"),
        "width",
    )
    return schema_history.filter(col("column_position") <= col("width")).drop("width")


def bronze_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stream the landing data into bronze and return its fixed columns."""
    bronze = Warehouse(spark, warehouse).table("bronze", BRONZE_TABLE)
    ingest_lines(stream_table(spark, data_dir, "landing_lines"), bronze)
    return bronze.read().select(*PAYLOAD_COLUMNS, RESCUED_DATA, SOURCE_FILE)


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest one day at a time into a table with no declared fields and report how its schema evolves."""
    bronze = Warehouse(spark, warehouse).table("bronze", "evolving_events")
    ingest_by_day(read_table(spark, data_dir, "landing_lines"), bronze, declared=())
    return schema_evolution_by_day(bronze)
