"""Test atomic publishing, upserts and idempotent writes for stored tables."""

from unittest import mock

import pytest
from pyspark.errors import PySparkException

from pannier.runtime.scratch import measure
from pannier.sources.filesystem import SharedPath
from pannier.sources.stored import DELETED_COL, KeyedTable, StoredTable
from pannier.sources.versions import DELTA, FULL, ROLLUP, VersionedFolder
from tests.support import get_physical_plan


@pytest.fixture
def rows(spark):
    def create_batch_df(**counts):
        values = ", ".join(
            f"('{key}', {count}L, {count < 0})" for key, count in counts.items()
        )
        return spark.sql(f"SELECT * FROM VALUES {values} AS t(key, n, {DELETED_COL})")

    return create_batch_df


def test_read_before_first_write_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_replace_supersedes_rows_without_deleting_files(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("stays")
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    table.append(spark.range(3, 5))
    assert table.read().count() == 5
    files_before = set(tmp_path.rglob("*"))
    table.replace(spark.range(9, 10), notes={"why": "rerun"})
    assert (table.read().collect(), table.notes()) == ([(9,)], {"why": "rerun"})
    assert files_before < set(tmp_path.rglob("*"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(50).selectExpr("if(id < 49, id, raise_error('lost')) AS id")
        )
    assert table.read().count() == 3


def test_partitions_are_pruned_across_versions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by=["part"])
    for size in (0, 4, 6):
        table.append(spark.range(size).selectExpr("id % 2 AS part", "id"))
    odd_ids_df = table.read().filter("part = 1")
    assert sorted(row["id"] for row in odd_ids_df.collect()) == [1, 1, 3, 3, 5]
    assert all(
        "part=1" in row[0]
        for row in odd_ids_df.selectExpr("input_file_name()").collect()
    )


@pytest.mark.parametrize(
    ("max_deltas", "rewrite_share", "kinds"),
    [
        (16, 0.25, [FULL, DELTA, DELTA, DELTA]),
        (1, 100.0, [FULL, ROLLUP]),
        (2, 0.25, [FULL]),
    ],
)
def test_upserts_insert_update_and_delete(
    spark, tmp_path, rows, max_deltas, rewrite_share, kinds
):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_deltas, rewrite_share)
    for batch_df in (
        rows(a=1, b=2, c=3),
        rows(a=-1, b=20),
        rows(b=21, d=4),
        rows(a=5, c=-1, z=-1),
    ):
        table.upsert(batch_df)
    assert dict(table.read().collect()) == {"a": 5, "b": 21, "d": 4}
    assert dict(table.read(before=2).collect()) == {"b": 20, "c": 3}
    assert [version.kind for version in table.folder.current()] == kinds


def test_add_is_idempotent_per_version(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for version, batch_df in (
        (1, rows(a=1, b=2)),
        (2, rows(b=5, c=1)),
        (2, rows(b=5, c=1)),
    ):
        table.add(batch_df.drop(DELETED_COL), version)
    assert dict(table.read().collect()) == {"a": 1, "b": 7, "c": 1}


def test_metadata_reads_do_not_scan_full_version_history(spark, tmp_path):
    writer = VersionedFolder(spark, str(tmp_path))
    for version_number in range(0, 600, 2):
        writer.publish(lambda path: None, number=version_number)

    def count_file_accesses(folder, before, expected_versions):
        with mock.patch(
            "pannier.sources.versions.SharedPath", wraps=SharedPath
        ) as path_spy:
            assert [
                version.number for version in folder.current(before)
            ] == expected_versions
        return path_spy.call_count

    assert count_file_accesses(writer, None, [598]) == 2
    assert count_file_accesses(writer, 101, [100]) <= 12
    assert count_file_accesses(VersionedFolder(spark, str(tmp_path)), None, [598]) <= 20


def test_appends_are_compacted_into_fewer_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pannier.sources.stored.MERGE_FAN_IN", 3)
    table = StoredTable(spark, str(tmp_path), partition_by=["part"])
    folder_counts = []
    for version in [*range(9), 8, 9]:
        table.append(
            spark.range(version, version + 1).selectExpr("id % 2 AS part", "id"),
            version,
        )
        folder_counts.append(len(table.folder.current()))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 1, 2]
    assert sorted(row["id"] for row in table.read().collect()) == list(range(10))


def test_lookup_pushes_down_key_range_filter(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(1_000))
    result_df = table.look_up(measure(spark.range(40, 43, 2)))
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,42)" in get_physical_plan(
        result_df
    )
    assert sorted(result_df.collect()) == [(40,), (42,)]
