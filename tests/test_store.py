import shutil
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from spokehouse.errors import ConcurrentWrite, LoadRefused
from spokehouse.model.operational import USERS
from spokehouse.model.table import BIGINT, INT, MONEY, TEXT, Field, Table
from spokehouse.operators.keys import fill_missing_keys
from spokehouse.operators.merge import stage_insert, stage_upsert
from spokehouse.plans.dimensions import stage_users
from spokehouse.session import concurrently
from spokehouse.sources.files import Folder
from spokehouse.sources.frames import create_small_df
from spokehouse.sources.scratch import (
    capture,
    get_checkpoint_folder,
    scratch_scope,
    snapshot,
)
from spokehouse.sources.store import Store
from tests.building import make_df, collect_sorted, user, write_tables
from tests.watching import watched

NOTES = Table(
    "notes",
    (Field("year", INT), Field("note", TEXT, max_length=3)),
    partition_by="year",
)
SCORES = Table(
    "scores",
    (Field("score", INT, between=(1, 5)), Field("prize", MONEY, required=False)),
)


@pytest.fixture
def store(store):
    store.create(NOTES, SCORES)
    return store


def reopen_store(store):
    return Store(store.spark, store.location)


def test_create_preserves_existing_rows(spark, store):
    assert store.read(NOTES).schema == NOTES.schema and store.read(NOTES).isEmpty()
    store.append(NOTES, make_df(spark, NOTES, (2024, "a")))
    assert reopen_store(store).create(NOTES) == []
    assert collect_sorted(reopen_store(store).read(NOTES)) == [(2024, "a")]


def test_append_matches_columns_by_name_and_casts_like_sql_insert(spark, store):
    input_df = create_small_df(
        spark,
        [("x", Decimal("-1.005"), 2.5)],
        "extra string, prize decimal(9,3), score double",
    )
    store.append(SCORES, input_df)
    store.append(NOTES, make_df(spark, NOTES, (2024, "ab    ")))
    assert collect_sorted(store.read(SCORES)) == [(3, Decimal("-1.01"))]
    assert collect_sorted(store.read(NOTES)) == [(2024, "ab ")]


@pytest.mark.parametrize(
    ("table", "row", "schema", "message"),
    [
        (NOTES, (None, "a"), "year int, note string", "year: missing"),
        (NOTES, (2024,), "year int", "note: missing"),
        (NOTES, (2024, "four"), "year int, note string", "note: too_long"),
        (NOTES, (2**31, "a"), "year bigint, note string", "year: out_of_range"),
        (
            SCORES,
            (1, Decimal("99999999.995")),
            "score int, prize decimal(12,3)",
            "prize: out_of_range",
        ),
        (SCORES, (6,), "score int", "score: not_allowed"),
    ],
)
def test_append_rejects_constraint_violations(
    spark, store, table, row, schema, message
):
    with pytest.raises(LoadRefused, match=message):
        store.append(table, create_small_df(spark, [row], schema))
    assert reopen_store(store).read(table).isEmpty()


def test_staged_loads_and_marks_are_published_atomically(spark, store):
    loads = store.stage(NOTES, make_df(spark, NOTES, (2024, "a"))), store.stage(
        SCORES, make_df(spark, SCORES, (1, None))
    )
    store_before = reopen_store(store)
    store.publish(*loads, marks={"job": 1})
    versions = store_before, reopen_store(store)
    actual = [
        (version.read(NOTES).count(), version.read(SCORES).count(), version.mark("job"))
        for version in versions
    ]
    assert actual == [(0, 0, None), (1, 1, 1)]


def test_partition_overwrite_preserves_other_partitions(spark, store):
    store.append(NOTES, make_df(spark, NOTES, (-1, "old"), (2024, "old")))
    unchanged_folders = store.folders(NOTES, [-1])
    replaced_folders = store.folders(NOTES, [2024])
    store.publish(
        store.stage(NOTES, make_df(spark, NOTES, (2024, "new")), replaced_folders)
    )
    assert collect_sorted(store.read(NOTES)) == [(-1, "old"), (2024, "new")]
    assert store.folders(NOTES, [-1]) == unchanged_folders
    assert store.retired_folders(NOTES) == list(replaced_folders)


def test_concurrent_writer_is_rejected(spark, store):
    stale_store = reopen_store(store)
    store.append(NOTES, make_df(spark, NOTES, (2024, "a")))
    with pytest.raises(ConcurrentWrite):
        stale_store.append(NOTES, make_df(spark, NOTES, (2024, "b")))
    assert collect_sorted(reopen_store(store).read(NOTES)) == [(2024, "a")]


def test_publish_rejects_conflicting_rewrite(spark, store):
    store.append(NOTES, make_df(spark, NOTES, (2024, "a")))
    stale_load = store.stage(NOTES, store.read(NOTES), store.folders(NOTES))
    store.compact(NOTES)
    with pytest.raises(ConcurrentWrite):
        store.publish(stale_load)


def test_publish_rejects_overlapping_surrogate_keys(spark, store):
    first_load, second_load = (
        stage_users(store, make_df(spark, USERS, user(phone))) for phone in "12"
    )
    store.publish(first_load)
    with pytest.raises(ConcurrentWrite, match="same keys"):
        store.publish(second_load)


@pytest.mark.parametrize("small_up_to", ["-1", "10m"])
def test_task_retries_do_not_duplicate_rows_or_keys(
    spark, store, configure, small_up_to
):
    configure({"spark.sql.autoBroadcastJoinThreshold": small_up_to})

    def fail_on_first_attempt(number):
        if number % 5000 == 4999 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stopped by the test")
        return number

    table = Table(
        "numbers", (Field("key", BIGINT), Field("number", BIGINT)), generated_key=True
    )
    numbers = spark.range(0, 20_000, 1, 4).select(
        udf(fail_on_first_attempt, BIGINT)("id").alias("number")
    )
    store.create(table)
    assert store.append(table, fill_missing_keys(numbers, "key", after=0)) == 20_000
    keys, stored_numbers = zip(*collect_sorted(store.read(table)), strict=True)
    assert sorted(stored_numbers) == list(range(20_000))
    assert len(set(keys)) == store.highest_key(table) == max(keys) == 20_000


def test_insert_assigns_contiguous_keys_across_tasks(spark, store, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = Table(
        "numbers", (Field("key", BIGINT), Field("id", BIGINT)), generated_key=True
    )
    store.create(table)
    with watched(spark) as metrics:
        for _ in range(2):
            store.publish(
                stage_insert(
                    store, table, spark.range(0, 1000, 1, 200).where("id % 100 >= 13")
                )
            )
    assert (
        collect_sorted(store.read(table), "key") == list(zip(range(1, 1741)))
        and store.highest_key(table) == 1740
    )
    assert not metrics.operators("Window") and metrics.shuffled_rows <= 2 * 200


def test_store_opens_at_latest_version(store):
    for step in range(18):
        store.publish(marks={"step": step})
        assert reopen_store(store).mark("step") == step


def test_copied_store_reads_from_new_location(spark, store, tmp_path):
    store.append(NOTES, make_df(spark, NOTES, (2024, "a")))
    copied_store = Store(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "restored"))
    )
    assert collect_sorted(copied_store.read(NOTES)) == [(2024, "a")]
    assert all(
        path.startswith(copied_store.location) for path in copied_store.folders(NOTES)
    )


def test_read_rejects_mismatched_partitioning(store):
    with pytest.raises(ValueError, match="partitions of year"):
        store.read(replace(NOTES, partition_by="year div 10"), [202])


def test_load_writes_one_file_per_partition(spark, store):
    input_df = spark.range(0, 1000, 1, 8).selectExpr("id % 20 AS year", "'a' AS note")
    load = store.stage(NOTES, input_df, partitions=range(20))
    assert load.rows == 1000 and len(store.staged_rows(load).inputFiles()) == 20


def test_compaction_merges_small_folders_and_skips_large_folder(
    spark, store, monkeypatch
):
    monkeypatch.setattr("spokehouse.sources.store.MAX_FOLDERS_PER_PARTITION", 3)
    store.append(SCORES, spark.range(20_000).selectExpr("1 AS score", "id AS prize"))
    [large_folder] = store.folders(SCORES)
    for score, expected_folder_count in ((2, 2), (3, 3), (4, 2)):
        store.append(SCORES, make_df(spark, SCORES, (score, None)))
        store.merge_small_folders(SCORES)
        assert len(
            store.folders(SCORES)
        ) == expected_folder_count and large_folder in store.folders(SCORES)
    assert collect_sorted(store.read(SCORES).groupBy("score").count()) == [
        (1, 20_000),
        (2, 1),
        (3, 1),
        (4, 1),
    ]


def test_external_files_are_read_in_place_and_not_modified_by_rewrite(
    spark, store, tmp_path
):
    path = Path(
        write_tables(tmp_path / "given files", {NOTES: [(2023, "a"), (2024, "b")]}),
        "notes.parquet",
    )
    original_bytes = path.read_bytes()
    store.adopt({NOTES: str(path)})
    updates_df = make_df(spark, NOTES, (2024, "b"), (2024, "c"))
    store.publish(
        stage_upsert(store, NOTES, capture(updates_df, NOTES), updates_df, ["note"])
    )
    assert collect_sorted(store.read(NOTES, [2023])) == [(2023, "a")]
    store.compact(NOTES)
    assert collect_sorted(store.read(NOTES, [2024])) == [(2024, "b"), (2024, "c")]
    assert len(store.read(NOTES).inputFiles()) == 2
    assert path.read_bytes() == original_bytes


def test_upsert_retires_only_rewritten_file(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a b%20é"))
    store.create(NOTES)
    store.append(
        NOTES,
        spark.range(0, 40, 1, 40).selectExpr("2024 AS year", "string(id) AS note"),
    )
    files_before = set(store.read(NOTES).inputFiles())
    updates_df = make_df(spark, NOTES, (2024, "7"))
    store.publish(
        stage_upsert(store, NOTES, capture(updates_df, NOTES), updates_df, ["note"])
    )
    store.merge_small_folders(NOTES)
    assert (
        len(files_before - set(reopen_store(store).read(NOTES).inputFiles())) == 1
        and store.read(NOTES, [2024]).count() == 40
    )
    assert collect_sorted(store.read_files(NOTES, store.retired_folders(NOTES))) == [
        (2024, "7")
    ]


def test_scratch_scope_deletes_only_its_own_snapshots(spark):
    outer_df = snapshot(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = concurrently(spark, [lambda: snapshot(spark.range(3))] * 2)
    assert not any(Folder(spark, df.inputFiles()[0]).exists() for df in scoped_dfs)
    assert outer_df.count() == 3
    assert Folder(spark, outer_df.inputFiles()[0]).path.startswith(
        Folder(spark, get_checkpoint_folder(spark)).path
    )
