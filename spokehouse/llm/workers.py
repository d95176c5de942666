"""Run Python functions on executors over size-limited Arrow batches."""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import spokehouse
from spokehouse.sources.files import TemporaryFolder
from spokehouse.sources.scratch import get_checkpoint_folder

SLICE_BYTES = 4 * 2**20


def apply_batch_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of about ``slice_bytes``, plus at most one large row."""
    ship_library(SparkSession.active())

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for start, stop in _slice_bounds(arrays, slice_bytes):
                yield func(*(array[start:stop] for array in arrays))

    return arrow_udf(run, return_type)(*columns)


def apply_row_udf(func: Callable, return_type: str, *columns: Column) -> Column:
    """Apply ``func`` as a row-at-a-time UDF. Data is still transferred in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return apply_batch_udf(map_rows, return_type, *columns)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each partition, emitting each output batch as soon as it is full."""
    ship_library(df.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        buffer, buffer_bytes = [], 0
        for row in func(input_rows):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row))
            if buffer_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))

    return df.mapInArrow(run, schema)


def to_int_list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    """Build an Arrow list array with one ``array<int>`` value per NumPy array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int32), *arrays], dtype=np.int32)
    )


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so they can import it without having it installed."""
    _ship_once(spark.sparkContext.applicationId)


@cache
def _ship_once(application_id: str) -> None:
    spark = SparkSession.active()
    package_dir = Path(spokehouse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    folder.remove_at_exit()
    name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.write_new(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")


def _slice_bounds(
    arrays: Sequence[pa.Array], slice_bytes: int
) -> Iterator[tuple[int, int]]:
    num_rows = len(arrays[0])
    sizes = np.zeros(num_rows, np.int64)
    for array in arrays:
        is_binary = pa.types.is_binary(array.type) or pa.types.is_large_binary(
            array.type
        )
        sizes += (
            pc.binary_length(array).fill_null(0).to_numpy()
            if is_binary
            else array.nbytes // max(num_rows, 1)
        )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    return pairwise([*starts.tolist(), num_rows])
