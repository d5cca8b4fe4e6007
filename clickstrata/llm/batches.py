"""Helpers for running Python functions on executors over Arrow batches of text, in size-bounded chunks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickstrata.plans.barriers import with_computed_once
from clickstrata.sources import files
from clickstrata.sources.scratch import create_temp_folder

# Target chunk size. Individual texts are never split, so a long text can make a chunk exceed it.
CHUNK_BYTES = 2 * 2**20

# One list or numpy array per column.
Columns = Sequence[Sequence]

_applications_with_package: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _applications_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{create_temp_folder(spark).path}/{package_dir.name}-{uuid4().hex}.zip"
    files.write_bytes_atomically(spark, zip_path, buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, zip_path))
    _applications_with_package.add(sc.applicationId)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(column).cast("string"), lit(""))


def utf8_or_empty(column: str = "text") -> Column:
    """Like `text_or_empty`, but cast to binary so Python receives UTF-8 bytes."""
    return text_or_empty(column).cast("binary")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def chunk_slices(sizes: Sequence[int], limit: int = CHUNK_BYTES) -> list[slice]:
    """Split items into contiguous slices whose total size, excluding each slice's last item, is below `limit`."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, end) for start, end in pairwise(boundaries) if end > start]


def _iter_chunks(columns: Sequence[pa.Array]) -> Iterator[Columns]:
    for chunk in chunk_slices(pc.binary_length(columns[0]).to_numpy()):
        yield [column[chunk].to_pylist() for column in columns]


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def with_computed_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF. Only `inputs` are sent to Python.

    For each chunk of rows, `func` receives one list per input and returns one value per row for each output column.
    The first input must be non-null text; its byte length determines the chunk boundaries.
    """
    ship_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    temp_col = unique_column_name(df, "_fields")
    arrow_schema = to_arrow_schema(output_schema)

    @arrow_udf(output_schema)
    def compute_columns(*columns: pa.Array) -> pa.Array:
        batches = [
            _to_batch(func(*chunk), arrow_schema) for chunk in _iter_chunks(columns)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    with_struct = with_computed_once(df, temp_col, compute_columns(*inputs))
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in output_schema.names}
    ).drop(temp_col)


def map_chunks(
    df: DataFrame, func: Callable[[Iterator[Columns]], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's chunk iterator. See `with_computed_columns` for the first column's role."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _iter_chunks(batch.columns)
        ):
            yield _to_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)
