"""Readers for the landing zone, where clients upload JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickstrata.columns import EVENT_COLUMNS
from clickstrata.functions.convert import typed_events
from clickstrata.functions.json_fields import with_field_values
from clickstrata.sources.datasets import MAX_BYTES_PER_TRIGGER


def stream_landing_folder(
    spark: SparkSession, landing_dir: str, delivery_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream the lines of all files under `landing_dir`, including batch subdirectories, as source_file and raw_line.

    Lines are read as text, so malformed lines and new fields neither fail the stream nor get dropped.
    """
    lines = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=delivery_bytes
    ).text(landing_dir)
    return lines.select(
        col("_metadata.file_path").alias("source_file"), col("value").alias("raw_line")
    )


def with_typed_event(lines: DataFrame) -> DataFrame:
    """Parse each line into `texts` (null unless it is a JSON object) and add event columns cast to silver's types."""
    parsed = with_field_values(lines, "raw_line")
    return typed_events(
        parsed.withColumns({name: col("texts")[name] for name in EVENT_COLUMNS})
    )
