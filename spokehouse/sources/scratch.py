"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are materialised there as Parquet. This truncates lineage, tolerates executor loss,
and gives the optimiser accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spokehouse.model.table import Table
from spokehouse.session import is_local, get_shuffle_partitions
from spokehouse.sources.files import TemporaryFolder

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

_application_folders: dict[str, str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


@dataclass(frozen=True)
class Batch:
    """A materialised batch of rows for a table, with its row count and the table partitions it affects.

    For an unpartitioned table, ``partitions`` is None, meaning the whole table.
    """

    rows: DataFrame
    count: int
    partitions: list[int] | None


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if (
        configured_folder := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return configured_folder
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokehouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the enclosing ``scratch_scope`` (if any) or the application exits."""
    return f"{_scoped_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_checkpoint_folder(spark)
    if parent not in _application_folders:
        folder = TemporaryFolder(spark, parent)
        folder.remove_at_exit()
        _application_folders[parent] = folder.path
    return _application_folders[parent]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that a long-running stream does not fill the disk."""
    folder = TemporaryFolder(spark, _get_application_folder(spark))
    token = _scoped_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def snapshot(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialise a DataFrame in scratch space and read it back, using its own session unless ``spark`` is given."""
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "snapshot")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def snapshot_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Snapshot the result of ``build_df``, then delete any intermediate scratch data it created."""
    path = new_scratch_path(spark, "snapshot")
    with scratch_scope(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucketed_snapshot(rows: DataFrame, join_key: str) -> DataFrame:
    """Create a snapshot bucketed by ``join_key``, so that joins on that key do not shuffle it.

    Each input task should contain only a few distinct keys. Spark reads bucketing metadata only from the catalog,
    so a table is registered and then dropped as soon as it has been resolved.
    """
    spark = rows.sparkSession
    table_name = f"spokehouse_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(
        min(get_shuffle_partitions(spark), MAX_BUCKETS), join_key
    )
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "buckets"))
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def snapshot_with_metric(
    rows: DataFrame, metric: Column | None = None, spark: SparkSession | None = None
) -> tuple[DataFrame, Any]:
    """Return a snapshot and an aggregate metric (row count by default), computed in the same pass."""
    observation = Observation()
    metric = F.count("*") if metric is None else metric
    snapshot_df = snapshot(rows.observe(observation, metric.alias("measure")), spark)
    return snapshot_df, observation.get["measure"]


def capture(
    rows: DataFrame,
    table: Table,
    spark: SparkSession | None = None,
    columns: Sequence[str] = ("*",),
) -> Batch:
    """Snapshot the selected columns, collecting the row count and affected table partitions in the same pass."""
    if not table.partition_by:
        return Batch(
            *snapshot_with_metric(rows.select(*columns), spark=spark), partitions=None
        )
    with_partition_df = rows.selectExpr(*columns, f"{table.partition_by} AS _partition")
    snapshot_df, (count, partitions) = snapshot_with_metric(
        with_partition_df, expr("struct(count(*), collect_set(_partition))"), spark
    )
    return Batch(snapshot_df.drop("_partition"), count, sorted(partitions))
