"""Wide rows stored under numeric surrogate IDs, so a search can shuffle the IDs and fetch only the matching rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, shiftright

from spokehouse.operators.keys import ROW_POSITION_BITS
from spokehouse.session import default_settings
from spokehouse.sources.scratch import bucketed_snapshot, snapshot

CO_PARTITION_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class NumberedSnapshot:
    """A snapshot of ``rows`` with a unique ID added in ``id_column``.

    Each ID encodes the partition that generated it, and the snapshot is bucketed by that partition. Lookups are
    shuffled to the matching bucket, so the stored rows are never shuffled again.
    """

    def __init__(self, rows: DataFrame, id_column: str):
        self._column = id_column
        numbered_df = rows.withColumn(id_column, monotonically_increasing_id())
        self.rows = bucketed_snapshot(self._with_writer(numbered_df), "writer")

    def fetch(self, ids_df: DataFrame, **derived_columns: Column) -> DataFrame:
        """Join ``ids_df`` to the stored rows by ID, add ``derived_columns`` and snapshot the result."""
        joined_df = self.joined(snapshot(ids_df))
        with default_settings(ids_df.sparkSession, CO_PARTITION_SETTINGS):
            return snapshot(joined_df.withColumns(derived_columns))

    def joined(
        self, ids_df: DataFrame, how: str = "inner", method: str = "shuffle_hash"
    ) -> DataFrame:
        """Join the stored rows to ``ids_df`` by ID. With ``CO_PARTITION_SETTINGS``, only ``ids_df`` is shuffled."""
        return self.rows.join(
            self._with_writer(ids_df).hint(method), ["writer", self._column], how
        )

    def _with_writer(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("writer", shiftright(self._column, ROW_POSITION_BITS))
