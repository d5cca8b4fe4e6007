"""A warehouse directory laid out as `<root>/<schema>/<table>`. Schemas and tables are created on first write."""

from __future__ import annotations

from pyspark.sql import SparkSession

from clickstrata.sources import files
from clickstrata.sources.layout import Layout
from clickstrata.sources.scratch import create_temp_folder
from clickstrata.sources.tables import Table


class Warehouse:
    """Catalog of the tables under `root`, which defaults to shared scratch storage kept until the application ends."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or create_temp_folder(spark).path).rstrip("/")

    def table(self, schema: str, name: str, layout: Layout | None = None) -> Table:
        """Return a handle to the table `schema.name`, which need not exist yet."""
        return Table(self.spark, f"{self.root}/{schema}/{name}", layout)

    def table_names(self) -> list[tuple[str, str]]:
        """List the `(schema, name)` of every existing table."""
        return [
            (schema, name)
            for schema in files.names_matching(self.spark, f"{self.root}/*")
            for name in files.names_matching(self.spark, f"{self.root}/{schema}/*")
            if self.table(schema, name).exists()
        ]

    def seeded(
        self, schema: str, name: str, data_dir: str, source: str | None = None
    ) -> Table:
        """Return the table `schema.name`, seeding it from the input table `source` (default: `name`) if missing."""
        table = self.table(schema, name)
        if not table.exists():
            table.adopt(f"{data_dir}/{source or name}.parquet")
        return table
