"""Tests for idempotent writes to Parquet tables and recovery from interrupted writes."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, nullif, raise_error, trim, when

from kerbside.schema import INT, STRING, layout
from kerbside.session import run_concurrently, session_settings
from kerbside.sources import storage
from kerbside.sources.tables import Table, TableError
from tests.support import assert_rows, get_input_files, make_df, stopping_after

TABLE_SCHEMA = layout(id=STRING, note=STRING, day=INT)


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, TABLE_SCHEMA, records)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), TABLE_SCHEMA, key=("id",))


@pytest.fixture
def by_day(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "by_day"),
        TABLE_SCHEMA,
        key=("id",),
        partition_by=("day",),
    )


def test_append_new_is_idempotent_with_null_keys(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), TABLE_SCHEMA, key=("id", "note"))
    keys = [(None, None), (None, ""), ("", None), ("a", "b"), ("b", "a")]
    table.append_new(rows(*((*key, 1) for key in keys[:2])))
    for batch_id in (2, 3):
        table.append_new(rows(*((*key, batch_id) for key in keys)))
    assert_rows(table.read(), [(*key, 1 if key in keys[:2] else 2) for key in keys])


def test_missing_or_empty_directory_is_treated_as_first_run(table):
    assert table.stored() is None
    assert table.read(missing_ok=True).collect() == []
    Path(table.path, "_temporary").mkdir(parents=True)
    assert table.stored() is None


@pytest.mark.parametrize("name", ["a-first.parquet", "z-last.parquet"])
def test_append_new_fails_without_writing_on_corrupt_file(table, rows, name):
    table.append(rows(("a", "stored", 1)))
    # Simulate a corrupt file with arbitrary bytes.
    Path(table.path, name).write_bytes(b"this is not a Parquet file")
    files_before = get_input_files(table)
    with pytest.raises(Exception, match=name):
        table.append_new(rows(("b", "new", 1)))
    assert get_input_files(table) == files_before


def test_append_new_rejects_schema_mismatch(spark, table, rows):
    spark.range(1).toDF("other").write.parquet(table.path)
    with pytest.raises(TableError, match="lacks the columns id, note, day"):
        table.append_new(rows(("a", "new", 1)))


@pytest.mark.parametrize(
    ("stored_by", "loaded_by"),
    [((), ("day",)), (("day",), ()), (("note", "day"), ("day",))],
)
def test_append_new_rejects_partition_column_mismatch(
    spark, tmp_path, rows, stored_by, loaded_by
):
    Table(spark, str(tmp_path), TABLE_SCHEMA, ("id",), stored_by).append(
        rows(("a", "x", 1))
    )
    with pytest.raises(TableError, match="is partitioned by"):
        Table(spark, str(tmp_path), TABLE_SCHEMA, ("id",), loaded_by).append_new(
            rows(("b", "x", 1))
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_finds_new_rows_regardless_of_broadcast_threshold(table, rows, broadcast_bytes):
    table.append(rows(("a", "stored", 1), (None, "stored", 1)))
    batch_df = rows(("a", "again", 2), (None, "again", 2), ("", "new", 2))
    assert_rows(table.unseen_in_batch(batch_df, broadcast_bytes), [("", "new", 2)])


@pytest.mark.parametrize(
    ("file_times", "kept"),
    [((1, 2, 3), [2, 3]), ((3, 2, 1), [1, 2, 3]), ((2, 2, 2), [1, 2, 3])],
    ids=["in order", "clock set back", "all at once"],
)
def test_skips_only_files_older_than_all_new_keys(
    table, by_day, rows, file_times, kept
):
    by_day.append(
        rows(
            (" a", "x", 1), (None, "x", 1), ("b", "x", 2), ("a", "x", 3), ("b ", "x", 3)
        )
    )
    for day, hour in enumerate(file_times, start=1):
        for file in Path(by_day.path, f"day={day}").iterdir():
            os.utime(file, (3600 * hour, 3600 * hour))

    def get_remaining_days():
        return sorted(
            {
                row.day
                for row in table.skip_loaded_files(by_day.read(), trim("id")).collect()
            }
        )

    assert get_remaining_days() == [1, 2, 3]
    table.append(rows(("a", "loaded", 1)))
    assert get_remaining_days() == kept
    table.append(rows(("b", "loaded", 2)))
    assert get_remaining_days() == []


def test_empty_append_creates_table_but_adds_no_files_once_it_exists(table, rows):
    table.append_if_any(rows())
    files = get_input_files(table)
    table.append_if_any(rows())
    assert table.stored().count() == 0 and get_input_files(table) == files


def test_read_since_flags_newly_appended_rows(by_day, rows):
    by_day.append(rows(("a", "x", 1), ("b", "x", None)))
    files_before = by_day.files()
    by_day.append(rows(("a", "x", 1)))
    assert_rows(
        by_day.read_since(files_before),
        [("a", "x", 1, False), ("b", "x", None, False), ("a", "x", 1, True)],
    )


def test_replace_can_read_from_target_and_retains_old_files(spark, table, rows):
    table.append(rows(("a", "x", 1), ("a", "x", 1)))
    table.replace(table.read().distinct())
    assert_rows(table.read(), [("a", "x", 1)])
    assert spark.read.parquet(f"{table.path}.retired/*").count() == 2


def test_replace_leaves_table_unchanged_on_write_failure(table, rows):
    table.append(rows(("a", "old", 1)))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("note", raise_error("disk full").cast("string"))
        )
    assert_rows(table.stored(), [("a", "old", 1)])
    table.replace(rows(("a", "new", 1)))
    assert_rows(table.read(), [("a", "new", 1)])


@pytest.mark.parametrize("then_append", [False, True])
@pytest.mark.parametrize(("moves_done", "note"), [(0, "old"), (1, "new")])
def test_replace_interrupted_during_swap_loses_no_rows(
    table, rows, moves_done, note, then_append
):
    table.append(rows(("a", "old", 1)))
    with stopping_after(moves_done):
        table.replace(rows(("a", "new", 1)))
    if then_append:
        table.append(rows(("b", "later", 2)))
    assert_rows(table.stored(), [("a", note, 1)] + [("b", "later", 2)] * then_append)


@pytest.mark.parametrize("kind", ["table", "by_day"])
def test_merge_upserts_and_deletes(request, rows, kind):
    table = request.getfixturevalue(kind)
    keep = col("note") != "gone"
    table.merge(
        rows(
            ("a", "old", 1),
            ("b", "old", 1),
            ("c", "old", 2),
            (None, "old", 3),
            ("x", "gone", 3),
        ),
        keep,
    )
    for _ in range(2):
        table.merge(
            rows(
                ("a", "new", 1),
                ("c", "gone", 2),
                (None, "new", 3),
                ("d", "new", 4),
                ("e", None, 5),
            ),
            keep,
        )
        assert_rows(
            table.read(),
            [("a", "new", 1), ("b", "old", 1), (None, "new", 3), ("d", "new", 4)],
        )


def test_merge_removes_moved_rows_from_their_old_partitions(by_day, rows):
    by_day.append(
        rows(
            ("alone", "x", None),
            ("moves", "x", 1),
            ("stays", "x", 1),
            ("apart", "x", 9),
        )
    )
    unaffected_files = set(Path(by_day.path, "day=9").iterdir())
    by_day.merge(rows(("alone", "x", 2), ("moves", "x", 2)))
    assert_rows(
        by_day.read(),
        [("alone", "x", 2), ("moves", "x", 2), ("stays", "x", 1), ("apart", "x", 9)],
    )
    assert set(Path(by_day.path, "day=9").iterdir()) == unaffected_files


@pytest.mark.parametrize("moves_done", range(7))
def test_merge_interrupted_during_swap_is_atomic(spark, by_day, rows, moves_done):
    old_rows = [("moves", "old", None), ("stays", "old", 1)]
    new_rows = [("moves", "new", 2), ("stays", "new", 1)]
    by_day.append(rows(*old_rows))
    with stopping_after(moves_done):
        by_day.merge(rows(*new_rows))
    if moves_done:
        with pytest.raises(TableError, match="middle of a swap"):
            by_day.read()
    assert_rows(by_day.stored(), new_rows if moves_done else old_rows)
    if moves_done:
        retired_df = spark.read.parquet(
            f"{by_day.path}.retired", recursiveFileLookup=True
        )
        assert_rows(retired_df, [row[:2] for row in old_rows])


def test_merge_can_empty_and_repopulate_table(by_day, rows):
    by_day.append(rows(("a", "x", 1)))
    by_day.merge(rows(("a", "x", 1)), keep=lit(False))
    assert by_day.read().count() == 0
    by_day.merge(rows(("a", "y", 1)))
    assert_rows(by_day.read(), [("a", "y", 1)])


@pytest.mark.parametrize(
    ("kind", "scattered", "files_after"), [("table", 1, 1), ("by_day", 2, 3)]
)
def test_pack_compacts_small_files_and_preserves_rows(
    request, rows, kind, scattered, files_after
):
    table = request.getfixturevalue(kind)
    assert table.pack() == 0
    batches = [
        [("a", "x", 1), (None, None, None), ("apart", "x", 9)],
        [("a", "x", 1), ("b", "x", None)],
    ]
    for batch in batches:
        table.append(rows(*batch))
    unaffected_files = set(Path(table.path).glob("day=9/*"))
    assert [table.pack(small_file_bytes=1), table.pack(), table.pack()] == [
        0,
        scattered,
        0,
    ]
    assert_rows(table.read(), batches[0] + batches[1])
    assert len(table.read().inputFiles()) == files_after
    assert set(Path(table.path).glob("day=9/*")) == unaffected_files


def without_secrets(stored):
    return stored.withColumn("note", nullif("note", lit("secret")))


def test_redact_stops_scanning_unpartitioned_table_at_first_match(spark, table, rows):
    # Spark reads the larger file first.
    table.append(rows(*((str(i), "secret", 1) for i in range(800))).coalesce(1))
    table.append(rows(("last", "secret", 1)))
    is_secret = when(col("id") == "last", raise_error("searched too far")).otherwise(
        col("note") == "secret"
    )
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        table.redact(lambda stored: stored.filter(is_secret), without_secrets)
    assert_rows(
        table.read(), [(str(row_id), None, 1) for row_id in (*range(800), "last")]
    )


@pytest.mark.parametrize("kind", ["table", "by_day"])
def test_redact_finds_single_match_among_nulls_and_duplicates_and_is_idempotent(
    request, rows, kind
):
    table = request.getfixturevalue(kind)

    def redact():
        table.redact(lambda stored: stored.filter("note = 'secret'"), without_secrets)

    redact()
    assert table.stored() is None
    unaffected_rows = [
        (None, None, None),
        ("", "", 1),
        ("a", "a longer note", 1),
        ("a", "a longer note", 1),
    ]
    table.append(rows(*unaffected_rows))
    table.append(rows((None, "secret", None)))
    redact()
    files = get_input_files(table)
    redact()
    assert_rows(table.read(), [*unaffected_rows, (None, None, None)])
    assert get_input_files(table) == files


def test_materialize_writes_to_shared_directory(spark, rows):
    staged_df = storage.materialize(rows(("a", None, 1)))
    assert_rows(staged_df, [("a", None, 1)])
    assert all(
        storage.get_shared_dir(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )


def test_temporary_scratch_removes_only_directories_created_in_its_scope(spark):
    existing_dir = storage.create_scratch_dir(spark, "before")
    with storage.temporary_scratch():
        scoped_dirs = run_concurrently(
            spark, lambda: storage.create_scratch_dir(spark, "thread")
        )
        scoped_dirs.append(storage.create_scratch_dir(spark, "block"))
        assert all(storage.exists(spark, path) for path in scoped_dirs)
    assert [storage.exists(spark, path) for path in (existing_dir, *scoped_dirs)] == [
        True,
        False,
        False,
    ]


def test_shared_directory_must_be_configured_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(cluster)
    cluster.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert storage.get_shared_dir(cluster) == "hdfs:///shared"
