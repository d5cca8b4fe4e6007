"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from clickstrata.columns import EVENT_COLUMNS, PAYLOAD_COLUMNS, USER_ATTRIBUTES
from clickstrata.functions.times import utc
from clickstrata.jobs import all_jobs
from clickstrata.operators.skew import HOT_ROWS_SETTING
from clickstrata.sources import files
from clickstrata.sources.tables import Table

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us", "UTC")
_USER = dict.fromkeys(["user_id", *USER_ATTRIBUTES], TEXT)
_SILVER = {
    **dict.fromkeys(EVENT_COLUMNS, TEXT),
    **{
        "quantity": pa.int32(),
        "unit_price": pa.float64(),
        "event_timestamp": TIME,
        "processing_timestamp": TIME,
    },
}
SCHEMAS = {
    "landing_lines": {
        "source_file": TEXT,
        "line_no": LONG,
        "landed_at": TIME,
        "raw_line": TEXT,
    },
    "bronze_events": {
        **dict.fromkeys(PAYLOAD_COLUMNS, TEXT),
        **{"_rescued_data": TEXT, "_ingested_at": TIME, "_source_file": TEXT},
    },
    "silver_events": _SILVER,
    "silver_backup": _SILVER,
    "dim_users": _USER,
    "users_reload": _USER,
    "user_changes": {
        **_USER,
        "_change_type": TEXT,
        "_commit_version": LONG,
        "_commit_timestamp": TIME,
    },
    "stored_tables": {
        "table_id": LONG,
        "catalog_name": TEXT,
        "schema_name": TEXT,
        "table_name": TEXT,
    },
    "table_history": {
        "table_id": LONG,
        "commit_version": LONG,
        "committed_at": TIME,
        "operation_name": TEXT,
    },
    "table_files": {
        "file_path": TEXT,
        **dict.fromkeys(
            ["table_id", "added_version", "removed_version", "size_bytes", "row_count"],
            LONG,
        ),
        **dict.fromkeys(["min_product_id", "max_product_id"], TEXT),
    },
}

START = utc(2025, 1, 1)


def time_at(**offset: float) -> datetime:
    """Return 2025-01-01 UTC plus an offset given as `timedelta` keyword arguments."""
    return START + timedelta(**offset)


def event(event_type: str | None = "view", time: datetime = START, **overrides) -> dict:
    """Build a valid silver event row."""
    ids = {"event_id": "e", "user_id": "u", "session_id": "s", "product_id": "p"}
    timestamps = {"event_timestamp": time, "processing_timestamp": time}
    return {
        **ids,
        "event_type": event_type,
        "quantity": 1,
        "unit_price": 10.0,
        **timestamps,
        **overrides,
    }


def make_bronze_event(
    event_id: str | None, minute: float | None, arrival_hour: int = 0, **overrides
) -> dict:
    """Build a valid bronze row with an event time `minute` minutes after the start of 2025."""
    timestamp = None if minute is None else time_at(minutes=minute).isoformat()
    defaults = {
        "user_id": "u",
        "product_id": "p",
        "event_type": "view",
        "quantity": "1",
        "unit_price": "10.0",
    }
    lineage = {
        "_ingested_at": time_at(days=1, hours=arrival_hour),
        "_source_file": f"file_{arrival_hour}",
    }
    return {
        **defaults,
        **lineage,
        "event_id": event_id,
        "event_timestamp": timestamp,
        **overrides,
    }


def make_event_line(event_id: str, minute: float = 0, **overrides) -> str:
    """Build a valid event as a JSON line for a landing file."""
    payload = {
        name: value
        for name, value in make_bronze_event(event_id, minute).items()
        if not name.startswith("_")
    }
    return json.dumps({**payload, **overrides})


def write_landing_file(path: Path, *lines: str) -> None:
    """Write lines to a file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def user(user_id: str = "u", **attributes) -> dict:
    """Build a user dimension row with synthetic PII."""
    synthetic_pii = ("Ann Lee", "ann@shop.example", "0000-0000-0000-1234", "10.1.2.3")
    return {
        "user_id": user_id,
        **dict(zip(USER_ATTRIBUTES, synthetic_pii)),
        **attributes,
    }


def change(change_type: str, version: int, user_id: str = "u", **attributes) -> dict:
    """Build a change data feed row for the user dimension."""
    commit = {
        "_change_type": change_type,
        "_commit_version": version,
        "_commit_timestamp": time_at(days=version),
    }
    return {**user(user_id, **attributes), **commit}


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns default to null."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def frame(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Return the result of `make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_data(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps in UTC."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    values = [
        tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))
    ]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def metered(spark: SparkSession) -> Iterator[Counter]:
    """Count Spark's input (`read`) and shuffle write (`shuffled`) records in a block. Counts are populated on exit."""
    context = spark.sparkContext
    tag = uuid4().hex
    metrics = Counter()
    context.addJobTag(tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage
        for job_id in job_ids
        for stage in context.statusTracker().getJobInfo(job_id).stageIds
    }:
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


def _to_comparable(value: object) -> object:
    if isinstance(value, float):
        return f"{value:.11e}"
    return tuple(value) if isinstance(value, list) else value


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (
            column.name,
            (
                pa.list_(column.type.value_type)
                if pa.types.is_list(column.type)
                else column.type
            ),
        )
        for column in table.schema
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, including duplicate counts but ignoring row order."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    assert _get_column_types(tables[0]) == _get_column_types(tables[1])
    actual_counts, expected_counts = (
        Counter(tuple(map(_to_comparable, row.values())) for row in table.to_pylist())
        for table in tables
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def assert_files_in_key_order(table: Table, *keys: str) -> None:
    """Assert that each data directory's rows are sorted by `keys` when its files are read in name order."""
    for folder in table.commit().folders:
        paths = sorted(Path(table.locate(folder)).glob("*.parquet"))
        values = [
            tuple(row.values())
            for path in paths
            for row in pq.ParquetFile(path).read(keys).to_pylist()
        ]
        assert values and values == sorted(values)


def run_selected_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[str, Future]:
    """Run the `job` of each selected test using the calling fixture and return Arrow table futures by job name.

    Jobs run concurrently because single-threaded query planning dominates their runtime on small data.
    """
    job_names = [
        test.callspec.params["job"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda job: job(spark, data_dir).toArrow(), all_jobs()[name]
            )
            for name in job_names
        }


@contextmanager
def _crash_at_commit(table: Table, commits: bool) -> Iterator[None]:
    original_publish = files.publish_text

    def publish_or_crash(spark: SparkSession, path: str, text: str) -> None:
        should_crash = path.startswith(table.commit_folder)
        if commits or not should_crash:
            original_publish(spark, path, text)
        if should_crash:
            raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(files, "publish_text", publish_or_crash)
        yield


def crash_before_commit(table: Table) -> AbstractContextManager:
    """Simulate a crash after all data is written but before `table` commits it."""
    return _crash_at_commit(table, commits=False)


def crash_after_commit(table: Table) -> AbstractContextManager:
    """Simulate a crash right after `table` commits, before the streaming checkpoint is updated."""
    return _crash_at_commit(table, commits=True)


@contextmanager
def large_data_routes(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths: no auto-broadcast joins or partition coalescing, and a 40-row hot-key threshold."""
    settings = {
        HOT_ROWS_SETTING: "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
