"""Tests for batch job outputs, recovery after interruption, and idempotent reruns."""

from datetime import datetime

import pytest

from pannier import ItemDictionary, Threshold, decode_baskets
from pannier.jobs.basket_store import BasketStore
from pannier.jobs.exports import export_encoded, export_shards
from pannier.jobs.pattern_store import PatternStore
from pannier.jobs.restartable import RestartableMining
from pannier.jobs.text_files import load_id_lines, mine_per_file
from pannier.jobs.till_scans import mine_scans
from pannier.sources.filesystem import SharedPath
from pannier.sources.stored import StoredTable
from pannier.sources.versions import DELTA, FULL
from tests.support import (
    TEXTBOOK_BASKETS,
    create_baskets_df,
    brute_force_supports,
    collect_by_itemset,
    collect_ordered_column,
    generate_random_baskets,
)

LINES_SCHEMA = "line_id long, file_name string, line string"
CHANGES_SCHEMA = "change_id long, basket_id long, kind string, changed_at timestamp_ntz, items array<long>"
EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 1, 2)
MIN_COUNT_TWO = Threshold(0.0, at_least=2)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: StoredTable(spark, str(tmp_path / name)).read()


def test_lines_are_loaded_or_quarantined(spark, tmp_path, stored):
    lines_df = spark.createDataFrame(
        [(1, "f", "07 7"), (2, "f", " "), (3, "g", " 1  x ")], LINES_SCHEMA
    )
    load_id_lines(lines_df, " ", str(tmp_path))
    assert sorted(stored("baskets").collect()) == [(1, [7, 7]), (2, [])]
    assert stored("quarantine").collect() == [(3, "g", " 1  x ", "x")]


def test_mine_per_file_writes_partitioned_patterns_and_report(spark, tmp_path, stored):
    rows = [(1, "a", "1 2"), (2, "a", "2 1"), (3, "b", "1 2"), (4, "b", "1 2 x")]
    mine_per_file(
        spark.createDataFrame(rows, LINES_SCHEMA), MIN_COUNT_TWO, " ", str(tmp_path)
    )
    files = {
        path.parent.name: path.read_text()
        for path in tmp_path.glob("patterns/*/*/part-*")
    }
    assert files == {"file_name=a": "(1 2,2)\n"}
    assert sorted(stored("report").collect()) == [("a", 2, 2, 1), ("b", 2, 2, 0)]


def test_mine_scans_rerun_overwrites_all_outputs(spark, tmp_path, stored):
    schema = "scan_id long, receipt_id long, product_id long"
    previous_scans = [(8, 8, None), (9, 9, 5), (10, 9, 6)]
    mine_scans(
        spark.createDataFrame(previous_scans, schema), Threshold(0.0), str(tmp_path)
    )
    scans = [(1, 1, 7), (2, 1, 8), (2, 1, 8), (3, 2, None), (3, 2, None)]
    mine_scans(spark.createDataFrame(scans, schema), Threshold(0.0), str(tmp_path))
    assert stored("quarantine").collect() == [(3, 2, None)]
    assert {row[0]: set(row[1]) for row in stored("baskets").collect()} == {
        1: {7, 8},
        2: set(),
    }
    assert stored("patterns").collect() == [([7, 8], 1, 0.5)]


def test_encoded_export_round_trips(spark, tmp_path, stored):
    baskets_df = create_baskets_df(spark, TEXTBOOK_BASKETS)
    export_encoded(
        baskets_df, ItemDictionary.from_baskets(baskets_df, 1), str(tmp_path)
    )
    decoded_df = decode_baskets(
        stored("baskets"), ItemDictionary.from_ranks(stored("dictionary"))
    )
    assert list(map(sorted, collect_ordered_column(decoded_df))) == list(
        map(sorted, TEXTBOOK_BASKETS)
    )


def test_exported_shard_can_be_read_independently(spark, tmp_path):
    baskets_df = create_baskets_df(spark, TEXTBOOK_BASKETS)
    export_shards(
        baskets_df, ItemDictionary.from_baskets(baskets_df, 3), 3, str(tmp_path)
    )
    (last_shard,) = tmp_path.glob("*/group_id=2")
    assert collect_ordered_column(spark.read.parquet(str(last_shard)), "basket_id") == [
        0,
        1,
        3,
        4,
    ]


@pytest.mark.parametrize("n_done", [1, 3])
def test_mining_resumes_after_last_completed_step(spark, tmp_path, n_done):
    baskets = generate_random_baskets(12)
    steps = ["dictionary", "encoded", "part-0", "part-1"]
    initial_job = RestartableMining(
        create_baskets_df(spark, baskets, "long"),
        MIN_COUNT_TWO,
        str(tmp_path),
        n_parts=2,
    )
    assert initial_job.run(max_steps=n_done) == steps[:n_done]
    assert not initial_job.patterns.exists()

    reordered_df = create_baskets_df(spark, baskets[::-1], "long")
    resumed_job = RestartableMining(
        reordered_df, MIN_COUNT_TWO, str(tmp_path), n_parts=2
    )
    assert resumed_job.run() == steps[n_done:]
    assert collect_by_itemset(resumed_job.patterns.read()) == brute_force_supports(
        baskets, 2
    )
    assert resumed_job.run() == []
    assert len(resumed_job.patterns.folder.versions()) == 1


def test_partially_written_step_is_rerun(spark, tmp_path, monkeypatch):
    job = RestartableMining(
        create_baskets_df(spark, TEXTBOOK_BASKETS),
        MIN_COUNT_TWO,
        str(tmp_path),
        n_parts=1,
    )
    job.run(max_steps=2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SharedPath, "create_text", lambda *_: 1 / 0)
        job.run()
    assert list(tmp_path.glob("work/*/part-0/*/part-*"))
    assert job.run() == ["part-0"]
    assert collect_by_itemset(job.patterns.read()) == brute_force_supports(
        TEXTBOOK_BASKETS, 2
    )


def test_checkpoints_are_not_reused_when_input_or_threshold_changes(spark, tmp_path):
    runs = [
        (TEXTBOOK_BASKETS, MIN_COUNT_TWO),
        (TEXTBOOK_BASKETS, Threshold(0.6)),
        ([*TEXTBOOK_BASKETS[1:], ["z"]], MIN_COUNT_TWO),
    ]
    for baskets, threshold in runs:
        job = RestartableMining(
            create_baskets_df(spark, baskets), threshold, str(tmp_path)
        )
        assert job.run(max_steps=1) == ["dictionary"]


def test_apply_is_idempotent_and_ignores_stale_changes(spark, tmp_path):
    store = BasketStore(spark, str(tmp_path))
    store.load(create_baskets_df(spark, [[1], [2], [3, 3, None], [4]], "long"))
    changes = [
        (10, 0, "put", LATE, [5]),
        (11, 0, "put", LATE, [7, 6]),
        (12, 1, "delete", LATE, None),
        (13, 3, "PUT", LATE, [9]),
        (13, 3, "PUT", LATE, [9]),
        (14, 9, "put", LATE, None),
        (15, 3, None, LATE, None),
    ]
    stale_changes = [(20, 0, "delete", EARLY, None), (21, 1, "put", EARLY, [8])]
    for version, (rows, n_applied) in enumerate(
        [(changes, 3), (stale_changes, 0), (changes, 0)]
    ):
        store.apply(spark.createDataFrame(rows, CHANGES_SCHEMA))
        assert store.changed_since(version).count() == n_applied
    assert sorted(store.read().drop("changed_at", "version").collect()) == [
        (0, [6, 7], 11),
        (2, [3], None),
        (3, [4], None),
        (9, [], 14),
    ]
    assert sorted(row["change_id"] for row in store.quarantine.read().collect()) == [
        13,
        15,
    ]


def test_refresh_matches_full_recompute_and_is_idempotent(spark, tmp_path):
    old_baskets = generate_random_baskets(13, 40)
    new_baskets = generate_random_baskets(13, 40)[10:] + generate_random_baskets(14, 10)
    basket_store = BasketStore(spark, str(tmp_path))
    pattern_store = PatternStore(basket_store, str(tmp_path), MIN_COUNT_TWO)
    basket_store.load(create_baskets_df(spark, old_baskets, "long"))
    assert set(collect_by_itemset(pattern_store.refresh(), "change_kind").values()) == {
        "insert"
    }
    basket_store.load(create_baskets_df(spark, new_baskets, "long"))
    change_kinds = collect_by_itemset(pattern_store.refresh(), "change_kind")
    assert set(change_kinds.values()) == {"insert", "update", "delete", "same"}
    assert collect_by_itemset(pattern_store.table.read()) == brute_force_supports(
        new_baskets, 2
    )
    versions = pattern_store.table.folder.versions()
    pattern_store.refresh()
    assert pattern_store.table.folder.versions() == versions


def test_refresh_is_incremental_until_support_margin_is_exhausted(spark, tmp_path):
    baskets_by_id = dict(enumerate(generate_random_baskets(16, 600)))
    basket_store = BasketStore(spark, str(tmp_path))
    basket_store.load(create_baskets_df(spark, baskets_by_id.values(), "long"))
    pattern_store = PatternStore(basket_store, str(tmp_path), Threshold(0.1))
    pattern_store.refresh()

    routine_changes = dict(
        enumerate(generate_random_baskets(17, 20), start=590)
    ) | dict.fromkeys(range(9))
    new_item_changes = dict.fromkeys(range(700, 780), [50, 51])
    for changes in (routine_changes, new_item_changes):
        rows = [
            (key, key, "delete" if items is None else "put", LATE, items)
            for key, items in changes.items()
        ]
        basket_store.apply(spark.createDataFrame(rows[:5], CHANGES_SCHEMA))
        basket_store.apply(spark.createDataFrame(rows[5:], CHANGES_SCHEMA))
        pattern_store.refresh()
        baskets_by_id = {
            key: items
            for key, items in (baskets_by_id | changes).items()
            if changes.get(key, []) is not None
        }
        assert collect_by_itemset(pattern_store.table.read()) == brute_force_supports(
            baskets_by_id.values(), len(baskets_by_id) // 10
        )
    assert [v.kind for v in pattern_store.supports.table.folder.versions()] == [
        FULL,
        DELTA,
        FULL,
    ]

    PatternStore(basket_store, str(tmp_path), Threshold(0.0, 20)).refresh()
    assert collect_by_itemset(pattern_store.table.read()) == brute_force_supports(
        baskets_by_id.values(), 20
    )
