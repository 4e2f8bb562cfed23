"""Test the streaming jobs with late, duplicate and out-of-order input, restarts and crashes."""

import random
from datetime import date, datetime, timedelta
from fractions import Fraction
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from pannier import Threshold, split_items
from pannier.operators.matching import ItemsetIndex
from pannier.runtime.frames import create_small_dataframe
from pannier.sources.streams import stream_lines, stream_table
from pannier.sources.tables import SCHEMAS
from pannier.sources.versions import DELTA, FULL, VersionedFolder
from pannier.streaming.changed_pairs import ChangedPairStream
from pannier.streaming.heavy_pairs import HeavyPairStream
from pannier.streaming.item_counts import ItemCountStream
from pannier.streaming.receipts import ReceiptStream
from pannier.streaming.rule_monitor import RuleMonitorStream
from pannier.streaming.watched import WatchedSupportStream
from pannier.streaming.windows import WindowItemsetStream
from tests.support import create_baskets_df, brute_force_supports, collect_by_itemset

MONDAY = datetime(2024, 1, 1)
WEEK = timedelta(weeks=1)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, inbox):
    """Return a helper that appends rows to the input directory and runs a job from its checkpoint."""

    def append_and_process(job, table, rows):
        columns = StructType.fromDDL(SCHEMAS[table]).names
        if rows:
            df = create_small_dataframe(
                spark, [tuple(map(row.get, columns)) for row in rows], SCHEMAS[table]
            )
            df.write.mode("append").parquet(str(inbox))
        job.catch_up(
            stream_table(spark, str(inbox), table).withColumnRenamed(
                "product_ids", "items"
            )
        )

    return append_and_process


@pytest.fixture
def crash_once(monkeypatch):
    """Return a helper that makes a job fail once, right after it publishes to the named table."""

    def inject_failure(table):
        original_publish = VersionedFolder.publish

        def publish_and_fail(self, *args):
            path = original_publish(self, *args)
            if self.root.endswith(table):
                monkeypatch.undo()
                raise OSError("lost the machine")
            return path

        monkeypatch.setattr(VersionedFolder, "publish", publish_and_fail)

    return inject_failure


def make_purchase(bought_at, *items, delay=timedelta(0)):
    return {
        "bought_at": bought_at,
        "arrived_at": (bought_at or MONDAY) + delay,
        "product_ids": items,
    }


@pytest.mark.parametrize("table", ["quarantine", "counts"])
def test_item_counts_recover_from_mid_batch_crash(
    spark, folder, inbox, crash_once, table
):
    job = ItemCountStream(spark, folder, " ", Threshold(0.5))
    (inbox / "a.txt").write_text("7 007\n\n8 x\n")
    job.catch_up(stream_lines(spark, str(inbox)))
    (inbox / "b.txt").write_text("7 8\n8\nn/a\n")
    crash_once(table)
    with pytest.raises(StreamingQueryException):
        job.catch_up(stream_lines(spark, str(inbox)))

    resumed_job = ItemCountStream(spark, folder, " ", Threshold(0.5))
    resumed_job.catch_up(stream_lines(spark, str(inbox)))
    assert sorted(resumed_job.result().collect()) == [(7, 3, True), (8, 2, False)]
    assert sorted(resumed_job.quarantine.read().collect()) == [
        ("8 x", "x"),
        ("n/a", "n/a"),
    ]


def test_running_job_processes_new_files(spark, folder, inbox, tmp_path):
    job = ItemCountStream(spark, folder, " ", Threshold(0.5))
    query = job.start(stream_lines(spark, str(inbox)), every="100 milliseconds")
    try:
        for n_files in (1, 2):
            staging_file = tmp_path / "draft.txt"
            staging_file.write_text("7\n")
            staging_file.rename(inbox / f"{n_files}.txt")
            query.processAllAvailable()
            assert job.result().collect() == [(7, n_files, True)]
    finally:
        query.stop()


def test_receipts_merge_late_scans_and_ignore_duplicates(
    spark, folder, deliver, crash_once
):
    def make_scans(*rows):
        return [
            dict(zip(["scan_id", "receipt_id", "product_id", "scanned_at"], r))
            for r in rows
        ]

    job = ReceiptStream(spark, folder)
    deliver(
        job,
        "till_scans",
        make_scans((1, 1, 9, MONDAY), (1, 1, 9, MONDAY), (2, 2, None, None)),
    )
    crash_once("baskets")
    with pytest.raises(StreamingQueryException):
        deliver(
            job, "till_scans", make_scans((3, 1, 4, MONDAY - WEEK), (4, 1, 9, None))
        )
    deliver(job, "till_scans", make_scans((1, 1, 9, MONDAY), (2, 2, None, None)))
    assert sorted(job.result().collect()) == [
        (1, [4, 9], 3, MONDAY - WEEK),
        (2, [], 1, None),
    ]


def test_late_baskets_can_make_pattern_infrequent_in_window(spark, folder, deliver):
    job = WindowItemsetStream(spark, folder, Threshold(0.5, 2), n_weeks=2)
    deliver(
        job,
        "baskets",
        [
            make_purchase(MONDAY, 1, 2),
            make_purchase(MONDAY, 2, 1),
            make_purchase(None, 1, 2),
        ],
    )
    earlier_window = (date(2023, 12, 25), [1, 2], 2, 2)
    later_window = (MONDAY.date(), [1, 2], 2, 2)
    assert sorted(job.result().collect()) == [earlier_window, later_window]
    deliver(job, "baskets", [make_purchase(MONDAY + WEEK)] * 4)
    assert job.result().collect() == [earlier_window]


def test_window_is_remined_only_when_new_pattern_may_be_frequent(
    spark, folder, deliver, crash_once
):
    def collect_supports():
        return {(tuple(row["items"]), *row[2:]) for row in job.result().collect()}

    job = WindowItemsetStream(spark, folder, Threshold(0.0, 20), n_weeks=4)
    deliver(
        job,
        "baskets",
        [make_purchase(MONDAY, 1, 2)] * 19 + [make_purchase(MONDAY, 3, 4)] * 12,
    )
    with mock.patch.object(
        job.baskets, "read", side_effect=AssertionError("mined again")
    ):
        crash_once("supports")
        with pytest.raises(StreamingQueryException, match="lost the machine"):
            deliver(job, "baskets", [make_purchase(MONDAY, 2, 1)])
        deliver(job, "baskets", [])
        assert collect_supports() == {((1, 2), 20, 32)}
        deliver(job, "baskets", [make_purchase(MONDAY, 1, 2)] * 10)
        assert collect_supports() == {((1, 2), 30, 42)}
    deliver(job, "baskets", [make_purchase(MONDAY, 3, 4)] * 8)
    assert collect_supports() == {((1, 2), 30, 50), ((3, 4), 20, 50)}
    assert job.result().count() == 8


def test_baskets_exceeding_max_delay_go_to_side_table(spark, folder, deliver):
    watched_df = create_baskets_df(spark, [[1, 2, 2], [], [1, 5]], "long").toDF(
        "set_id", "items"
    )
    max_delay = timedelta(hours=48)
    job = WatchedSupportStream(spark, folder, watched_df, max_delay)
    deliver(
        job,
        "baskets",
        [
            make_purchase(MONDAY + WEEK),
            make_purchase(MONDAY, 1, 2),
            make_purchase(None, 1, 2),
        ],
    )
    late_purchase = make_purchase(
        MONDAY, 1, 2, delay=max_delay + timedelta(microseconds=1)
    )
    deliver(job, "baskets", [make_purchase(MONDAY, 1, delay=max_delay), late_purchase])
    assert job.result().collect() == [(0, MONDAY.date(), 1, 0.5)]
    assert job.refused.read().count() == 2


def test_rule_is_flagged_when_weekly_confidence_is_below_threshold(
    spark, folder, deliver
):
    job = RuleMonitorStream(spark, folder, Fraction(1, 2))
    job.learn(
        create_baskets_df(spark, [[1, 2]] * 2 + [[2]] * 3, "long"), Threshold(0.0, 2)
    )
    job.learn(create_baskets_df(spark, [[8, 9]] * 2, "long"), Threshold(0.0, 2))
    deliver(
        job,
        "baskets",
        [
            make_purchase(MONDAY, 1),
            make_purchase(MONDAY + WEEK, 1, None),
            make_purchase(None, 1),
        ],
    )
    deliver(job, "baskets", [make_purchase(MONDAY, 1, 1, 2), make_purchase(MONDAY, 8)])
    assert sorted(job.result().collect()) == [
        ([1], 2, MONDAY.date(), 2, 1, False),
        ([1], 2, (MONDAY + WEEK).date(), 1, 0, True),
    ]


def test_shared_antecedent_is_indexed_once_per_batch(
    spark, folder, deliver, monkeypatch
):
    indexed_itemsets = []
    original_init = ItemsetIndex.__init__

    def spy_init(index, itemsets):
        indexed_itemsets.append([row["items"] for row in itemsets.collect()])
        original_init(index, itemsets)

    monkeypatch.setattr(ItemsetIndex, "__init__", spy_init)
    job = RuleMonitorStream(spark, folder, Fraction(1, 2))
    history = [[1, 2], [1, 3]] * 2 + [[2], [3]] * 3
    job.learn(create_baskets_df(spark, history, "long"), Threshold(0.0, 2))
    null_items_purchase = make_purchase(MONDAY) | {"product_ids": None}
    deliver(
        job,
        "baskets",
        [make_purchase(MONDAY, 1, 1, 2, None)] * 2
        + [make_purchase(MONDAY), null_items_purchase],
    )
    deliver(
        job,
        "baskets",
        [
            make_purchase(MONDAY + WEEK, 1),
            make_purchase(MONDAY, 3, 1),
            make_purchase(None, 1),
        ],
    )
    assert sorted(job.result().collect()) == [
        ([1], 2, MONDAY.date(), 3, 2, False),
        ([1], 2, (MONDAY + WEEK).date(), 1, 0, True),
        ([1], 3, MONDAY.date(), 3, 1, True),
        ([1], 3, (MONDAY + WEEK).date(), 1, 0, True),
    ]
    assert indexed_itemsets == [[[1]], [[1]]]


def test_rule_monitor_result_is_empty_when_no_rules_are_learned(spark, folder, deliver):
    job = RuleMonitorStream(spark, folder, Fraction(1, 2))
    job.learn(create_baskets_df(spark, [[1], [], None], "long"), Threshold(0.0, 2))
    deliver(job, "baskets", [make_purchase(MONDAY, 1, 2)])
    assert job.result().isEmpty()


def test_pair_supports_handle_out_of_order_changes(spark, folder, deliver, crash_once):
    def make_change(basket_id, day, items):
        kind = "delete" if items is None else "put"
        metadata = {
            "change_id": 1_000 * day + basket_id,
            "changed_at": MONDAY + timedelta(day),
        }
        return {"basket_id": basket_id, "kind": kind, "product_ids": items, **metadata}

    job = ChangedPairStream(spark, folder, Threshold(0.0, 10))
    job.load(
        create_baskets_df(spark, [[1, 2]] * 12 + [[3, 4]] * 9 + [[5, 6]] * 2, "long")
    )
    crash_once("baskets")
    with pytest.raises(StreamingQueryException):
        deliver(
            job,
            "basket_changes",
            [make_change(0, 5, None), make_change(1, 5, [3, 4, 4])],
        )
    deliver(
        job, "basket_changes", [make_change(0, 1, [1, 2]), make_change(1, 5, [3, 4, 4])]
    )
    assert collect_by_itemset(job.result()) == {(1, 2): 10, (3, 4): 10}
    deliver(
        job,
        "basket_changes",
        [make_change(n, 7, [5, 6]) for n in [2, *range(100, 107)]],
    )
    assert collect_by_itemset(job.result()) == {(3, 4): 10, (5, 6): 10}
    assert [version.kind for version in job.pairs.table.folder.versions()] == [
        FULL,
        DELTA,
        FULL,
    ]


def test_heavy_pair_estimates_meet_error_bound_with_small_summary(spark, folder, inbox):
    rng, item_lists = random.Random(50), []
    for batch_id, size in enumerate([30, 1_500, 1, 600]):
        batch = [
            [f"t{int(rng.paretovariate(0.4))}" for _ in range(4)] for _ in range(size)
        ]
        batch += [[f"burst{batch_id}", "t1"]] * (size // 10)
        (inbox / f"{batch_id}.txt").write_text("\n".join(map(",".join, batch)))
        item_lists += batch
    job = HeavyPairStream(spark, folder, share=Fraction(3, 100), error=Fraction(1, 100))
    job.catch_up(split_items(stream_lines(spark, str(inbox), files_per_batch=1), ","))

    exact_supports = brute_force_supports(item_lists, 1, max_size=2)
    n = len(item_lists)
    estimates = collect_by_itemset(job.result(), "est_support")
    assert estimates.keys() >= {
        pair for pair, support in exact_supports.items() if support >= 0.03 * n
    }
    assert all(
        exact_supports[pair] >= 0.02 * n
        and 0 <= exact_supports[pair] - estimates[pair] <= 0.01 * n
        for pair in estimates
    )
    assert len(job.summary.folder.versions()) == 4
    assert job.summary.read().count() < len(exact_supports) / 10
