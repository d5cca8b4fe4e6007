"""Publish stored tables as `schema.name` views in the Spark catalog.

Each view reads the directories of one table version, so replacing it switches all readers to the next version at
once. With a metastore, the views persist across sessions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from clickstrata.functions.masks import masked_columns_sql
from clickstrata.functions.text import quoted
from clickstrata.sources import files
from clickstrata.sources.literals import create_literal_df
from clickstrata.sources.tables import Commit, Table
from clickstrata.sources.warehouse import Warehouse

CLUSTER_KEYS_PROPERTY = "cluster_keys"

# SQL queries on files infer the schema from the first file in path order. This directory sorts before the data
# directories and holds a zero-row file with the table's full schema.
_COLUMNS_FOLDER = "columns"


def is_data_file(path: str) -> bool:
    """Check whether a file backing a published view is a data file rather than a schema-only file."""
    return not re.search(rf"/{_COLUMNS_FOLDER}/[0-9a-f]{{64}}/[^/]+$", path)


def create_schema(warehouse: Warehouse, schema: str) -> None:
    """Create a warehouse schema in the catalog if it does not exist."""
    location = files.qualify_path(warehouse.spark, f"{warehouse.root}/{schema}")
    warehouse.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {_sql_string_literal(location)}"
    )


def publish_table(
    table: Table,
    schema: str,
    name: str,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    masked: bool = False,
) -> None:
    """Create or replace a view of the table's latest version, storing its clustering keys alongside `properties`.

    If `masked` is true, the view masks user attributes, including those in rescued data.
    """
    commit = table.commit()
    columns = [field["name"] for field in commit.schema["fields"]]
    cluster_properties = (
        {CLUSTER_KEYS_PROPERTY: ",".join(commit.layout["cluster_by"])}
        if commit.layout["cluster_by"]
        else {}
    )
    properties_sql = ", ".join(
        f"{_sql_string_literal(key)} = {_sql_string_literal(value)}"
        for key, value in {**(properties or {}), **cluster_properties}.items()
    )
    clauses = [
        f"COMMENT {_sql_string_literal(comment)}" if comment else "",
        f"TBLPROPERTIES ({properties_sql})" if properties_sql else "",
    ]
    projection = ", ".join(masked_columns_sql(columns)) if masked else "*"
    query = f"SELECT {projection} FROM ({_build_snapshot_sql(table, commit, columns)})"
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(schema)}.{quoted(name)} {' '.join(clauses)} AS {query}"
    )


def describe_tables(
    spark: SparkSession, table_names: Sequence[str], properties: Sequence[str]
) -> DataFrame:
    """Return the current row count, comment and requested properties for each `table_name` in the catalog."""
    records = [
        {
            **dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()),
            "table_name": name,
            "row_count": spark.table(name).count(),
            "table_comment": spark.catalog.getTable(name).description,
        }
        for name in table_names
    ]
    string_columns_ddl = ", ".join(
        f"{quoted(name)} string" for name in ("table_comment", *properties)
    )
    return create_literal_df(
        spark, records, f"table_name string, row_count bigint, {string_columns_ddl}"
    )


def _build_snapshot_sql(table: Table, commit: Commit, columns: Sequence[str]) -> str:
    def build_select(path: str, available_columns: Sequence[str]) -> str:
        projection = ", ".join(
            quoted(name) if name in available_columns else "NULL" for name in columns
        )
        return f"SELECT {projection} FROM parquet.{quoted(path)}"

    schema_folder = (
        f"{_COLUMNS_FOLDER}/{sha256(json.dumps(commit.schema).encode()).hexdigest()}"
    )
    if not files.count_matching(table.spark, f"{table.path}/{schema_folder}/*.parquet"):
        table.read_folders(commit, ()).write.mode("append").parquet(
            f"{table.path}/{schema_folder}"
        )
    external_folders = [
        folder for folder in commit.folders if table.locate(folder) == folder
    ]
    managed_folders = ",".join(
        [schema_folder, *sorted(commit.folders.keys() - external_folders)]
    )
    selects = [
        build_select(
            f"{files.qualify_path(table.spark, table.path)}/{{{managed_folders}}}",
            columns,
        )
    ]
    return " UNION ALL ".join(
        selects
        + [
            build_select(path, table.spark.read.parquet(path).columns)
            for path in external_folders
        ]
    )


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
