"""Metadata tables of a table store: tables, commit history and data files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, zeroifnull

from clickstrata.operators.multiset import COPIES, counted
from clickstrata.sources.datasets import read_table
from clickstrata.sources.files import count_matching
from clickstrata.sources.literals import create_literal_df
from clickstrata.sources.tables import Table
from clickstrata.sources.warehouse import Warehouse

_FILES_SCHEMA = (
    "file_path string, size_bytes bigint, row_count bigint, min_product_id string, max_product_id string, "
    "table_id bigint, added_version bigint, removed_version bigint"
)


@dataclass(frozen=True)
class CatalogRecords:
    """Catalog metadata, with one row per table, per commit and per data file (including removed files)."""

    tables: DataFrame
    history: DataFrame
    files: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> CatalogRecords:
        """Read exported metadata from `data_dir`, falling back to the warehouse at that path."""
        if not count_matching(spark, f"{data_dir}/stored_tables.parquet"):
            return cls.of(Warehouse(spark, data_dir))
        return cls(
            *(
                read_table(spark, data_dir, name)
                for name in ("stored_tables", "table_history", "table_files")
            )
        )

    @classmethod
    def of(cls, warehouse: Warehouse) -> CatalogRecords:
        """Build the metadata for a `Warehouse`, using its directory name as the catalog name."""
        spark = warehouse.spark
        catalog = warehouse.root.rpartition("/")[2]
        if not (table_names := warehouse.table_names()):
            raise LookupError(f"There are no tables under {warehouse.root}.")
        table_rows = []
        history_rows = []
        file_dfs = [create_literal_df(spark, [], _FILES_SCHEMA)]
        for table_id, (schema, name) in enumerate(table_names):
            table = warehouse.table(schema, name)
            table_rows.append(
                {
                    "table_id": table_id,
                    "catalog_name": catalog,
                    "schema_name": schema,
                    "table_name": name,
                }
            )
            history_rows += [
                {
                    "table_id": table_id,
                    "commit_version": commit.version,
                    "committed_at": commit.committed_at,
                    "operation_name": commit.operation,
                }
                for commit in table.commits()
            ]
            file_dfs += _file_records(table, table_id)
        return cls(
            create_literal_df(
                spark,
                table_rows,
                "table_id bigint, catalog_name string, schema_name string, table_name string",
            ),
            create_literal_df(
                spark,
                history_rows,
                "table_id bigint, commit_version bigint, committed_at timestamp, operation_name string",
            ),
            reduce(DataFrame.union, file_dfs),
        )

    def full_names(self) -> DataFrame:
        """Return each table_id with its full_table_name, in the form `catalog.schema.table`."""
        full_name = concat_ws(".", "catalog_name", "schema_name", "table_name")
        return self.tables.select("table_id", full_name.alias("full_table_name"))

    def files_in_use(self) -> DataFrame:
        """Return the live files, i.e. those that no commit has removed."""
        return self.files.filter(col("removed_version").isNull())

    def file_spans(self) -> DataFrame:
        """Aggregate file, row and byte counts by table, added version and removed version.

        One table may hold most of the files. Pre-aggregating reduces that skew in downstream joins and windows.
        """
        return self.files.groupBy("table_id", "added_version", "removed_version").agg(
            count("*").alias("files"),
            zeroifnull(F.sum("row_count")).alias("rows"),
            F.sum("size_bytes").alias("bytes"),
        )


def _file_records(table: Table, table_id: int) -> list[DataFrame]:
    """Build one row per file and contiguous version range. A file restored by a rollback can have several ranges.

    Backup entries are weighted by their signed multiplicity, so file row counts sum to the backup's logical row count.
    """
    file_dfs, latest_version = [], table.version()
    for versions, df in table.read_shared().items():
        product_id = (
            col("product_id")
            if "product_id" in df.columns
            else lit(None).cast("string")
        )
        by_file = counted(df).groupBy("_metadata.file_path", "_metadata.file_size")
        file_stats_df = by_file.agg(F.sum(COPIES), F.min(product_id), F.max(product_id))
        added_versions = sorted({*versions} - {version + 1 for version in versions})
        removed_versions = sorted({version + 1 for version in versions} - {*versions})
        for added, removed in zip(added_versions, removed_versions):
            span = (table_id, added, removed if removed <= latest_version else None)
            file_dfs.append(
                file_stats_df.select(
                    "*", *[lit(value).cast("bigint") for value in span]
                )
            )
    return file_dfs
