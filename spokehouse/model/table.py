"""Types and helpers for defining table schemas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

# One block of rentals is about 30 GB, so even billions of new ids in a day touch only a few partitions.
IDS_PER_BLOCK = 2**30
ID_PARTITIONS = 256


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    A field with a ``parent`` is a foreign key to that table and has the same name as its primary key.
    Deleting a parent row cascades to the rows that reference it.
    """

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    between: tuple[int, int] | None = None
    unique: bool = False
    parent: Table | None = None


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a stored table. The first field is the primary key.

    ``natural_key`` lists the columns that identify a row when the table has a surrogate key (``generated_key``).
    ``partition_by`` is an integer SQL expression; a load can overwrite individual partitions.
    ``upload_columns`` is the column order in the table's CSV files, if it differs from the schema.
    """

    name: str
    fields: tuple[Field, ...]
    generated_key: bool = False
    natural_key: tuple[str, ...] = ()
    partition_by: str | None = None
    upload_columns: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def parents(self) -> list[Table]:
        return [field.parent for field in self.foreign_keys]

    @property
    def unique_columns(self) -> list[str]:
        """Columns, other than the primary key, whose non-null values must be unique."""
        return [field.name for field in self.fields if field.unique]

    @property
    def is_partitioned_by_key(self) -> bool:
        """Whether the primary key alone determines a row's partition."""
        return self.partition_by == id_block_partition_expr(self.key)

    @property
    def upload_fields(self) -> list[Field]:
        return [self[name] for name in self.upload_columns or self.columns]

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    def __repr__(self) -> str:
        return f"Table({self.name})"

    def pointer(self, required: bool = True) -> Field:
        """Return a foreign key field that references this table."""
        return replace(self.fields[0], required=required, parent=self)


def id_block_partition_expr(column: str) -> str:
    """Return a SQL expression that assigns blocks of consecutive ids round-robin to a fixed number of partitions.

    Changes cluster on recent ids, so a merge rewrites a few partitions instead of the whole table.
    """
    return f"pmod({column} div {IDS_PER_BLOCK}, {ID_PARTITIONS})"


def sort_topologically(tables: Iterable[Table]) -> list[Table]:
    """Sort tables in foreign key dependency order, parents before children."""

    def depth(table: Table) -> int:
        return 1 + max(map(depth, table.parents), default=0)

    return sorted(tables, key=depth)


def group_independent_tables(tables: Iterable[Table]) -> list[list[Table]]:
    """Split tables into consecutive groups that can be processed concurrently.

    No table has a foreign key to an earlier table in its group.
    """
    groups: list[list[Table]] = []
    for table in tables:
        if groups and not set(table.parents) & set(groups[-1]):
            groups[-1].append(table)
        else:
            groups.append([table])
    return groups
