"""Concurrent writes to the same store neither lose nor duplicate rows."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event

import pytest
from pyspark.sql import functions as F

from ledgerlake.jobs import check, loads, scrape
from ledgerlake.plans import scraping, trial
from ledgerlake.runtime import alongside
from ledgerlake.schemas import LONG, STATE_COLUMNS, STRING, TRADE_FIELDS, schema
from ledgerlake.sources.store import Store
from ledgerlake.sources.table import Table
from tests.brute_force.collector import Collector
from tests.support import (
    assert_same_rows,
    timestamp_at,
    read_sorted_rows,
    make_input_df,
    collect_rows,
    run_sql,
    snapshot,
    make_stored_trade,
    make_text_df,
    make_trade_page,
    write_input_folder,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), schema(id=LONG, text=STRING), ["id"])


@pytest.fixture
def overtake(monkeypatch):
    """Run a callback in another thread after a table's next write is staged, before it commits."""
    original_stage = Table._stage

    def register(table, concurrent_action):
        def delayed_stage(self, *args):
            staged = original_stage(self, *args)
            if self == table:
                monkeypatch.setattr(Table, "_stage", original_stage)
                with ThreadPoolExecutor(1) as executor:
                    executor.submit(concurrent_action).result()
            return staged

        monkeypatch.setattr(Table, "_stage", delayed_stage)

    return register


@pytest.fixture
def staged(monkeypatch):
    """Return an event that is set once any write has staged its files."""
    original_stage, event = Table._stage, Event()

    def stage_and_notify(self, *args):
        result = original_stage(self, *args)
        event.set()
        return result

    monkeypatch.setattr(Table, "_stage", stage_and_notify)
    return event


def test_write_stages_concurrently_but_commits_after_dependency(spark, table, staged):
    def upstream_task():
        return staged.wait(60), collect_rows(table.read())

    with alongside(spark, upstream_task) as future:
        table.after(future).append(spark.range(3))
    assert future.result() == (True, [])
    assert table.read().count() == 3


def test_write_is_rolled_back_when_dependency_fails(spark, table, staged):
    def failing_task():
        staged.wait(60)
        raise OSError("The cluster went away.")

    with pytest.raises(OSError, match="went away"), alongside(
        spark, failing_task
    ) as future:
        table.after(future).append(spark.range(3))
    assert not table.exists() and not list(Path(table.path).rglob("*.parquet"))


def test_background_task_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("test.owner", "caller")
    with alongside(spark, lambda: sc.getLocalProperty("test.owner")) as future:
        sc.setLocalProperty("test.owner", None)
    assert future.result() == "caller"


@pytest.mark.parametrize("failing", ["rejects", "ledger"])
def test_scrape_commits_nothing_after_failed_write(
    spark, awkward_folder, monkeypatch, failing
):
    store = trial.trial_store(spark)
    original_stage = Table._stage

    def failing_stage(self, *args):
        if self == getattr(store, failing):
            raise OSError("The cluster went away.")
        return original_stage(self, *args)

    monkeypatch.setattr(Table, "_stage", failing_stage)
    with pytest.raises(OSError, match="went away"):
        scrape.run_scrape(spark, awkward_folder, store.root, timestamp_at())
    assert store.ledger.read().isEmpty() and store.state.read().isEmpty()


def test_concurrent_appends_and_patches_apply_in_commit_order(spark, table, overtake):
    overtake(table, lambda: table.append(make_text_df(spark, "'quick'", 1, 3)))
    table.append(make_text_df(spark, "'slow'", 1))
    overtake(
        table,
        lambda: [table.patch(make_text_df(spark, f"'{n}'", 1, 3)) for n in range(2)],
    )
    table.patch(make_text_df(spark, "'last'", 2, 3))
    assert read_sorted_rows(table) == [(0, "slow"), (1, "1"), (2, "last")]


def test_compaction_and_writes_do_not_block_each_other(spark, table, overtake):
    def patch_and_delete():
        table.patch(make_text_df(spark, "'during'", 1))
        table.delete(spark.range(1, 2))
        assert table.superseded() == []

    table.append(make_text_df(spark, "'old'", 3))
    overtake(table, patch_and_delete)
    table.compact()
    assert (
        read_sorted_rows(table) == [(0, "during"), (2, "old")]
        and len(table.superseded()) == 1
    )
    overtake(table, table.compact)
    table.pinned().patch(make_text_df(spark, "'after'", 1))
    assert read_sorted_rows(table) == [(0, "after"), (2, "old")]


def test_insert_and_upsert_retry_on_write_conflict(spark, tmp_path, overtake):
    def make_trades_df(*trade_ids, **overrides):
        rows = [
            make_stored_trade(n, update_id=n, issued_at=timestamp_at(), **overrides)
            for n in trade_ids
        ]
        return make_input_df(spark, "trade_updates", rows)

    def insert(*trade_ids):
        return store.add_trades(
            make_trades_df(*trade_ids), ["update_id"], F.lit(timestamp_at())
        )

    store = Store.open(spark, str(tmp_path))
    overtake(store.ledger, lambda: insert(2, 3))
    assert [row["hash_id"] for row in collect_rows(insert(1, 2))] == ["hash-1"]
    overtake(store.ledger, lambda: insert(4))
    loads.upsert_trades(store, make_trades_df(4, 5, title="CEO"), timestamp_at())
    ledger = store.ledger.read().select("id", "hash_id", "title").collect()
    assert sorted(map(tuple, ledger)) == [
        (1, "hash-2", None),
        (2, "hash-3", None),
        (3, "hash-1", None),
        (4, "hash-4", "CEO"),
        (5, "hash-5", "CEO"),
    ]


def test_check_preserves_state_from_concurrent_scrape(spark, tmp_path, overtake):
    folder = write_input_folder(
        tmp_path / "input",
        source_registry=[dict(source_name="feed", url_path="/x")],
        page_snapshots=[snapshot(1, make_trade_page(1))],
    )
    store = Store.open(spark, str(tmp_path / "store"))
    overtake(
        store.state,
        lambda: scrape.run_scrape(spark, folder, store.root, timestamp_at(days=1)),
    )
    check.run_check(spark, folder, store.root, timestamp_at(days=2))
    (state,) = collect_rows(store.state.read())
    assert state["last_successful_scrape_at"] == timestamp_at(days=1)
    assert state["last_checked_at"] == timestamp_at(days=2)


def test_concurrent_scrape_and_load(spark, folder, monkeypatch, caplog):
    store = trial.trial_store(spark, folder)
    monkeypatch.setattr(scraping, "trial_store", lambda *_: store)
    added = collect_rows(scraping.concurrent_store_writes(spark, folder))
    assert store.ledger.path in caplog.text and "worked out again" in caplog.text

    collector = Collector(folder)
    collector.scrape(collector.active, trial.RUN_TIME)
    rows_by_job = {
        "scrape": collector.additions(),
        "batch": run_sql(folder, "store_trade_batch"),
    }
    candidates = {
        job: {row["hash_id"]: row for row in rows} for job, rows in rows_by_job.items()
    }
    assert sorted(row["hash_id"] for row in added) == sorted(
        candidates["scrape"] | candidates["batch"]
    )
    for row in added:
        jobs = [job for job in candidates if row["hash_id"] in candidates[job]]
        assert row["offered_by"] == ("both" if len(jobs) > 1 else jobs[0])
        expected = candidates[row["stored_by"]][row["hash_id"]]
        assert [row[name] for name in TRADE_FIELDS] == [
            expected[name] for name in TRADE_FIELDS
        ]
    assert len({row["stored_by"] for row in added if row["offered_by"] == "both"}) <= 1

    first_id = max(row["id"] for row in collector.stored) + 1
    assert sorted(row["id"] for row in added) == list(
        range(first_id, first_id + len(added))
    )
    assert_same_rows(
        collect_rows(store.state.read().select(*STATE_COLUMNS)),
        collector.state.values(),
    )
    rejects = store.rejects.read().select(*store.rejects.key).collect()
    assert len(set(rejects)) == len(rejects)
    assert {row["origin"] for row in rejects} == {"page_snapshots", "raw_trade_rows"}


def test_failed_job_does_not_block_concurrent_job(spark):
    def fail(store):
        raise OSError("The input went away.")

    def insert(store):
        store.add_trades(
            make_input_df(spark, "insider_trades", [make_stored_trade(1)]),
            ["id"],
            F.lit(timestamp_at()),
        )

    store = trial.trial_store(spark)
    with pytest.raises(OSError, match="went away"):
        trial.run_concurrent_writes(store, {"fails": fail, "inserts": insert})
    assert store.ledger.read().count() == 1
