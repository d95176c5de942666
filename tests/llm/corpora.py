"""Small synthetic corpora and brute-force reference implementations shared across tests."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from spokehouse.sources.frames import create_small_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()
# Names that collide with the operators' intermediate columns, plus some that require escaping.
CONFLICTING_COLUMN_NAMES = "row id node key tile line lines first kept blank point tie arc rank place text_hash digest _salt a.b c`d".split()
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
        ).capitalize()
        + "."
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "Two  words",
    "two\vwords",
    "Ünïcödé ẞ İ ΣΑΣ 日本語のテキスト 🚲🚲 e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}x \0 ▁ <s> <|endoftext|>",
    "same line of text\n" * 500,
    "x" * 20_000,
    "\n".join(prose(seed, 60) for seed in range(700)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("settings"))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    row = df.first()
    assert all(
        row[name] == f"my {name}" for name in CONFLICTING_COLUMN_NAMES
    ) and row.settings == {1: 2}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def connected_components(num_nodes: int, edges: Iterable[Sequence[int]]) -> list[int]:
    """Return the smallest node ID in the connected component of each node in ``range(num_nodes)``."""
    component_ids = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(component_ids[node] for node in edge)
        if low != high:
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(
                min(previous_row[j] + (a != b), previous_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]
