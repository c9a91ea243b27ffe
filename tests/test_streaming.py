"""Test streaming job recovery from failures after a batch is processed but before it commits."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import GROUP, Item, collection, day, populate_store, collect_items
from vecferry.queries.rehearsal import reopen_store
from vecferry.runtime.frames import create_local_dataframe
from vecferry.streaming import changes, copy, lag
from vecferry.streaming.batches import run_batches, read_parquet_stream

SCHEMA = (
    f"{GROUP.schema}, change_id bigint, change_kind string, logged_at timestamp_ntz"
)


class StreamHarness:
    def __init__(self, spark, folder, monkeypatch):
        self.spark, self.monkeypatch = spark, monkeypatch
        self.inbox = str(folder / "inbox")
        self.state_dir = str(folder / "state")

    def deliver(self, *records):
        create_local_dataframe(self.spark, records, SCHEMA).coalesce(1).write.parquet(
            self.inbox, "append"
        )

    def run(self, start_query):
        start_query(
            read_parquet_stream(self.spark, self.inbox, SCHEMA)
        ).awaitTermination()

    def run_and_crash(self, module, start_query):
        def start_failing_query(stream_df, process_batch, *args, **options):
            def process_batch_then_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                raise InterruptedError

            return run_batches(stream_df, process_batch_then_fail, *args, **options)

        with self.monkeypatch.context() as patcher:
            patcher.setattr(module, "run_batches", start_failing_query)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                self.run(start_query)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    return StreamHarness(spark, tmp_path, monkeypatch)


def change(change_id, change_kind, item, delay=timedelta()):
    metadata = {
        "change_id": change_id,
        "change_kind": change_kind,
        "logged_at": item.at + delay,
    }
    return item._asdict() | metadata


def test_rows_are_copied_exactly_once(feed, target):
    group = populate_store(
        target, [collection("a.x"), collection("a.y", auto_id=True)], []
    )
    rows = [
        Item(1, collection_name=name)._asdict() for name in ("x", "y", "y", "unknown")
    ]

    def start_query(stream_df):
        return copy.start_copy(stream_df, reopen_store(target), group, feed.state_dir)

    feed.deliver(*rows)
    feed.run_and_crash(copy, start_query)
    feed.deliver(*rows)
    feed.run(start_query)
    stored = collect_items(reopen_store(target).read(group))
    assert [item.id for item in stored if item.collection_name == "x"] == [1, 1]
    assert (
        len(stored) == 6
        and len({i.id for i in stored if i.collection_name == "y"}) == 4
    )


def test_late_changes_do_not_revert_upserts_or_deletes(spark, feed, target):
    group = populate_store(
        target, [collection()], [Item(1), Item(2), Item(2), Item(3), Item(3)]
    )
    latest = Item(1, "new", at=day(5))

    def start_query(stream_df):
        return changes.start_cdc_stream(
            stream_df, reopen_store(target), "id", "at", feed.state_dir
        )

    feed.deliver(change(7, "upsert", latest), change(8, "delete", Item(2, at=day(5))))
    feed.run_and_crash(changes, start_query)
    feed.deliver(
        change(7, "upsert", latest),
        change(6, "upsert", Item(1, "tied", at=day(5))),
        change(9, "insert", Item(2, "late", at=day(4))),
        change(10, "insert", Item(4)),
    )
    feed.run(start_query)
    assert sorted(collect_items(reopen_store(target).read(group))) == [
        latest,
        Item(3),
        Item(3),
        Item(4),
    ]
    applied_changes_df = changes.read_applied_changes(spark, feed.state_dir)
    assert dict(applied_changes_df.select("id", "change_id").collect()) == {
        1: 7,
        2: 8,
        4: 10,
    }


def test_failure_before_state_commit_loses_no_data(feed, target, monkeypatch):
    group = populate_store(target, [collection()], [Item(1)])
    original_apply = changes.apply_last_changes

    def apply_then_fail(*args):
        original_apply(*args)
        raise InterruptedError

    def start_query(stream_df):
        return changes.start_cdc_stream(
            stream_df, reopen_store(target), "id", "at", feed.state_dir
        )

    feed.deliver(change(1, "upsert", Item(1, "new")))
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(changes, "apply_last_changes", apply_then_fail)
        feed.run(start_query)
    feed.run(start_query)
    assert collect_items(reopen_store(target).read(group)) == [Item(1, "new")]


def test_lag_counts_each_change_once_in_any_time_zone(spark, feed, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    dst_gap_start = datetime(2025, 3, 30, 2)
    gap_end_item = Item(1, at=dst_gap_start + timedelta(hours=1, microseconds=-1))
    on_time = change(1, "delete", Item(1, at=dst_gap_start), timedelta(seconds=60))

    def start_query(stream_df):
        return lag.start_lag_monitor(stream_df, "at", feed.state_dir)

    assert lag.read_lag(spark, feed.state_dir).isEmpty()
    feed.deliver(
        on_time, change(2, "insert", Item(1, at=day(300)), timedelta(seconds=-1))
    )
    feed.run_and_crash(lag, start_query)
    feed.deliver(
        on_time,
        change(3, "Delete", gap_end_item, timedelta(seconds=60, microseconds=1)),
    )
    feed.run(start_query)
    assert sorted(row[2:] for row in lag.read_lag(spark, feed.state_dir).collect()) == [
        (dst_gap_start, 2, 1, 1, 60_000_001),
        (day(300), 1, 0, 0, -1_000_000),
    ]


def test_lag_monitor_sets_partition_count_without_changing_session_config(
    spark, feed, configure
):
    configure({"spark.sql.shuffle.partitions": "50"})
    feed.deliver(change(1, "insert", Item(1)))
    feed.run(lambda df: lag.start_lag_monitor(df, "at", feed.state_dir, n_partitions=3))
    assert len(list(Path(feed.state_dir).glob("checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "50"


@pytest.mark.parametrize("job", ["changes", "lag"])
def test_changelog_and_commit_sizes_stay_bounded_across_batches(feed, target, job):
    populate_store(target, [collection()], [Item(9)])
    for change_id in range(6):
        feed.deliver(change(change_id, "insert", Item(change_id)))
    stream_df = read_parquet_stream(feed.spark, feed.inbox, SCHEMA, bytes_per_batch=1)
    if job == "changes":
        query = changes.start_cdc_stream(
            stream_df, target, "id", "at", feed.state_dir, n_partitions=1
        )
    else:
        query = lag.start_lag_monitor(stream_df, "at", feed.state_dir, n_partitions=1)
    query.awaitTermination()

    assert "RocksDB" in Path(feed.state_dir, "checkpoint/offsets/5").read_text()
    changelogs = sorted(
        Path(feed.state_dir).glob("checkpoint/state/0/0/[1-6].changelog")
    )
    assert (
        len(changelogs) == 6
        and changelogs[-1].stat().st_size < 1.5 * changelogs[0].stat().st_size
    )
    commits = sorted(Path(target.uri.removeprefix("file:")).glob("catalog/*/*.json"))[
        3:
    ]
    assert len({file.stat().st_size for file in commits}) == (job == "changes")
