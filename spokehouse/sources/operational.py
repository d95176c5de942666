"""Readers and writers for tables outside the store: Parquet exports and JDBC databases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import localtimestamp

from spokehouse.model.table import BIGINT, Table
from spokehouse.sources.files import File, Folder, is_hidden

JDBC_BATCH_SIZE = 10_000


class Source(Protocol):
    """Interface for reading declared tables. ``Store`` also implements it."""

    def read(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetSource:
    """A folder with one ``<table>.parquet`` per table.

    Set ``immutable`` if files are only added, never modified or deleted, so that snapshots can skip copying them.
    """

    spark: SparkSession
    folder: str
    immutable: bool = False

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table, files: Sequence[File] = ()) -> DataFrame:
        """Read the table, optionally restricted to the given ``files``."""
        reader = self.spark.read.schema(table.schema)
        path = self.path(table)
        if not files or files[0].path == Folder(self.spark, path).path:
            return reader.parquet(path)
        return reader.option("basePath", path).parquet(*(file.path for file in files))

    def files(self, table: Table) -> list[File]:
        """List the data files that ``read`` scans."""
        export = Folder(self.spark, self.path(table))
        if not export.exists():
            raise FileNotFoundError(f"there is no export {export.path}")
        return [
            file
            for file in export.files()
            if not is_hidden(file.path.removeprefix(export.path))
        ]

    def write(self, table: Table, df: DataFrame) -> None:
        """Write a table export, failing if it already exists."""
        df.write.parquet(self.path(table))


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC source and sink. ``options`` holds credentials and any other JDBC options.

    ``names`` maps declared table and column names to their database names where they differ. Reads are partitioned
    into ``connections`` key ranges and run in parallel. If the source table has no ``recorded_at`` column,
    it defaults to the read time.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 32

    def read(self, table: Table) -> DataFrame:
        read_partitioned = (
            self._read_by_number
            if table[table.key].type == BIGINT
            else self._read_by_text
        )
        df = read_partitioned(self._name(table.name), self._name(table.key))
        if self._name("recorded_at").lower() not in map(str.lower, df.columns):
            df = df.withColumn("recorded_at", localtimestamp())
        return df.select(
            *(
                F.col(self._name(col.name)).cast(col.type).alias(col.name)
                for col in table.fields
            )
        )

    def write(self, table: Table, df: DataFrame) -> None:
        """Create and populate a table using at most ``connections`` connections, failing if it already exists."""
        target_options = {
            "url": self.url,
            "dbtable": self._name(table.name),
            "numPartitions": self.connections,
        }
        renamed_df = df.toDF(*map(self._name, df.columns))
        renamed_df.write.format("jdbc").options(
            **{"batchsize": JDBC_BATCH_SIZE, **self.options, **target_options}
        ).save()

    def _name(self, declared_name: str) -> str:
        return self.names.get(declared_name, declared_name)

    def _read_by_number(self, table_name: str, key: str) -> DataFrame:
        low, high = self._load(
            query=f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table_name}"
        ).first()
        partition_options = {
            "partitionColumn": key,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.connections,
        }
        return self._load(
            dbtable=table_name, **({} if low is None else partition_options)
        )

    def _read_by_text(self, table_name: str, key: str) -> DataFrame:
        """Read a table partitioned by a text key. The database computes the bounds, as they depend on its collation."""
        ntile_query = f"SELECT {key}, NTILE({self.connections}) OVER (ORDER BY {key}) AS part FROM {table_name}"
        lower_bounds = self._load(
            query=f"SELECT part, MIN({key}) AS cut FROM ({ntile_query}) parts GROUP BY part"
        ).collect()
        # Backslash escaping varies by SQL dialect. Skipping a bound that contains one just merges two adjacent ranges.
        bounds = [
            "'" + bound.replace("'", "''") + "'"
            for _, bound in sorted(lower_bounds)[1:]
            if bound and "\\" not in bound
        ]
        if not bounds:
            return self._load(dbtable=table_name)
        inner_predicates = (
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        )
        predicates = [
            f"{key} IS NULL OR {key} < {bounds[0]}",
            *inner_predicates,
            f"{key} >= {bounds[-1]}",
        ]
        return self.spark.read.jdbc(
            self.url, table_name, predicates=predicates, properties=self._read_options()
        )

    def _load(self, **options) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self._read_options() | {"url": self.url} | options)
            .load()
        )

    def _read_options(self) -> dict[str, str]:
        return {
            "fetchsize": str(JDBC_BATCH_SIZE),
            "preferTimestampNTZ": "true",
            **self.options,
        }
