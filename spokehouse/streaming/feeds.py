"""Read Parquet file streams and replay stored tables through them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, rand
from pyspark.sql.streaming import StreamingQuery

from spokehouse.model.table import Table
from spokehouse.sources.scratch import new_scratch_path

SAMPLE_ROWS_PER_BOUNDARY = 50


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(table.schema).options(**options).parquet(folder)


def split_into_batches(
    df: DataFrame, arrival_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split rows into ``num_batches`` consecutive batches by arrival order. Each row is in exactly one batch.

    Boundaries are estimated from a small random sample, so the batches are roughly equal in size.
    """
    sample = sorted(
        value
        for (value,) in df.select(arrival_col)
        .orderBy(rand(0))
        .take(SAMPLE_ROWS_PER_BOUNDARY * num_batches)
    )
    if not sample:
        return [df] * num_batches
    boundary_filters = [
        lit(False),
        *(
            arrival_col < sample[len(sample) * i // num_batches]
            for i in range(1, num_batches)
        ),
        lit(True),
    ]
    return [
        df.where(below_upper & ~below_lower)
        for below_lower, below_upper in pairwise(boundary_filters)
    ]


def replay(
    batches_by_table: Mapping[Table, list[DataFrame]],
    start_job: Callable[..., StreamingQuery],
) -> None:
    """Replay historical data through a streaming job, to bootstrap or test it.

    Each round appends every table's next batch to its source folder. The job is then started with one stream per
    table, resumes from its checkpoint as on any restart, and runs until it has caught up.
    """
    spark = next(iter(batches_by_table.values()))[0].sparkSession
    source_folders = {
        table: new_scratch_path(spark, f"{table.name}-feed")
        for table in batches_by_table
    }
    for batches in zip(*batches_by_table.values(), strict=True):
        for folder, batch_df in zip(source_folders.values(), batches, strict=True):
            batch_df.write.mode("append").parquet(folder)
        start_job(
            *(
                read_parquet_stream(spark, folder, table)
                for table, folder in source_folders.items()
            )
        ).awaitTermination()
