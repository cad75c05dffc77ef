"""Tests for atomic table writes and the invariants of the jobs that load a store."""

import json
from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ledgerlake.jobs import check, loads, scrape
from ledgerlake.jobs.compaction import run_compaction
from ledgerlake.plans import upkeep
from ledgerlake.reports.health import check_store_health
from ledgerlake.schemas import LEDGER_COLUMNS, LONG, STATE_COLUMNS, STRING, schema
from ledgerlake.sources import dumps, html_files
from ledgerlake.sources.inputs import read_raw_rows, read_table
from ledgerlake.sources.store import Store
from ledgerlake.sources.table import Table
from tests.brute_force.collector import Collector
from tests.support import (
    assert_same_rows,
    timestamp_at,
    read_sorted_rows,
    make_input_df,
    read_rows,
    collect_rows,
    snapshot,
    make_stored_trade,
    make_text_df,
    make_trade_page,
    write_input_folder,
)

NOW = timestamp_at(days=30)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), schema(id=LONG, text=STRING), ["id"])


@pytest.fixture
def store(spark, awkward_folder, tmp_path):
    return Store.open(spark, str(tmp_path / "store"), awkward_folder)


def test_appends_and_patches_are_applied_in_order(spark, table):
    assert not table.exists() and read_sorted_rows(table) == []
    table.append(make_text_df(spark, "'a'", 3))
    table.patch(make_text_df(spark, "'b'", 1, 4))
    table.append(spark.range(4, 5))
    table.patch(make_text_df(spark, "'c'", 2, 3))
    expected = [(0, "a"), (1, "b"), (2, "c"), (3, "b"), (4, None)]
    assert read_sorted_rows(table) == expected and table.superseded() == []
    table.compact()
    assert read_sorted_rows(table) == expected and len(table.superseded()) == 4


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(make_text_df(spark, "'old'", 1))
    old_df = table.read()
    table.replace(make_text_df(spark, "'new'", 1))
    assert (old_df.first()["text"], read_sorted_rows(table)) == ("old", [(0, "new")])


def test_labelled_write_is_idempotent(spark, table):
    table.append(make_text_df(spark, "'first'", 1), label="batch-1")
    assert (
        table.append(make_text_df(spark, "'again'", 1), label="batch-1").first()["text"]
        == "first"
    )
    assert read_sorted_rows(table) == [(0, "first")]


def test_rejects_are_not_duplicated_after_compaction(spark, awkward_folder, store):
    updates_df = read_table(spark, awkward_folder, "trade_updates")
    loads.validate_and_quarantine_updates(store, updates_df)
    rejects = collect_rows(store.rejects.read())
    run_compaction(spark, store.root)
    loads.validate_and_quarantine_updates(store, updates_df)
    assert rejects
    assert_same_rows(collect_rows(store.rejects.read()), rejects)


def test_open_raises_when_seed_folder_has_no_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.open(spark, str(tmp_path / "store"), seed_folder=str(tmp_path))


def test_scrape_recovers_from_failure_between_writes(
    spark, awkward_folder, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(scrape.ScrapeJob, "write_state", Mock(side_effect=OSError))
        scrape.run_scrape(spark, awkward_folder, store.root, NOW)
    rejects = collect_rows(store.rejects.read())
    assert scrape.run_scrape(spark, awkward_folder, store.root, NOW).n_added == 0

    collector = Collector(awkward_folder)
    collector.scrape(collector.active, NOW)
    assert sorted(
        row["hash_id"] for row in collect_rows(store.ledger.read())
    ) == sorted(collector.known)
    assert_same_rows(
        collect_rows(store.state.read().select(*STATE_COLUMNS)),
        collector.state.values(),
    )
    assert_same_rows(collect_rows(store.rejects.read()), rejects)


def test_backfill_records_state_for_each_current_page(spark, awkward_folder, tmp_path):
    scrape.run_backfill(spark, awkward_folder, str(tmp_path))
    collector = Collector(awkward_folder, seeded=False)
    for page in collector.current.values():
        collector.scrape_page(page, page["fetched_at"])
    state_df = Store(spark, str(tmp_path)).state.read().select(*STATE_COLUMNS)
    assert_same_rows(collect_rows(state_df), collector.state.values())


def test_forced_rescrape_updates_state_without_adding_duplicates(spark, tmp_path):
    registry = [
        dict(source_name=name, url_path="/x", enabled=True)
        for name in ("feed", "other")
    ]
    html_with_bad_row = make_trade_page(3, 1, 3).replace(
        "</tbody>", "<tr><td>ad</td></tr></tbody>"
    )
    folder = write_input_folder(
        tmp_path / "input",
        source_registry=registry,
        page_snapshots=[
            snapshot(1, html_with_bad_row),
            snapshot(2, make_trade_page(1, 2), "other"),
        ],
        insider_trades=[make_stored_trade(41)],
    )
    store = Store.open(spark, str(tmp_path / "store"), folder)

    first_run = scrape.run_scrape(spark, folder, store.root, NOW)
    added = sorted(
        map(tuple, first_run.added.select("id", "quantity", "source").collect())
    )
    assert (first_run.n_added, added) == (
        3,
        [(42, 3, "feed"), (43, 1, "feed"), (44, 2, "other")],
    )

    rerun_time = timestamp_at(days=31)
    forced_run = scrape.run_scrape(
        spark, folder, store.root, rerun_time, ["feed", "typo"], force=True
    )
    outcomes = {
        row["source_name"]: row["outcome"] for row in collect_rows(forced_run.sources)
    }
    assert (forced_run.n_added, outcomes) == (0, {"feed": "scraped", "typo": "unknown"})
    scrape_times = {
        row["source_name"]: row["last_successful_scrape_at"]
        for row in collect_rows(store.state.read())
    }
    assert scrape_times == {"feed": rerun_time, "other": NOW}
    assert [
        (row["reason"], row["payload"]) for row in collect_rows(store.rejects.read())
    ] == [("width", "<td>ad</td>")]

    report = check.run_check(spark, folder, store.root, rerun_time, ["other"])
    assert (
        report.n_updated,
        [row["result"] for row in collect_rows(report.sources)],
    ) == (0, ["unchanged"])


def test_store_raw_rows_is_idempotent(spark, awkward_folder, store):
    raw_df = read_raw_rows(spark, awkward_folder)
    assert not loads.store_raw_rows(store, raw_df, NOW).isEmpty()
    rejects = collect_rows(store.rejects.read())
    assert loads.store_raw_rows(store, raw_df, NOW).isEmpty()
    assert_same_rows(collect_rows(store.rejects.read()), rejects)

    raw_rows_by_id = {
        row["record_id"]: row for row in read_rows(awkward_folder, "raw_trade_rows")
    }
    assert rejects
    assert all(
        json.loads(row["payload"]).items() <= raw_rows_by_id[row["origin_id"]].items()
        for row in rejects
    )


def test_upsert_is_idempotent(spark, awkward_folder, store):
    updates_df = read_table(spark, awkward_folder, "trade_updates")
    loads.upsert_trades(store, updates_df, NOW)
    merged_rows = collect_rows(store.ledger.read())
    loads.upsert_trades(store, updates_df, NOW)
    assert (
        loads.insert_missing(store, updates_df, NOW)
        .filter("outcome = 'inserted'")
        .isEmpty()
    )
    assert_same_rows(collect_rows(store.ledger.read()), merged_rows)


def test_insert_missing_supports_custom_conflict_key(spark, store):
    existing_hash = store.ledger.read().first()["hash_id"]
    candidates = [
        ("ABC", "a"),
        ("NEW", "b"),
        ("NEW", "c"),
        (None, "d"),
        ("FREE", existing_hash),
    ]
    rows = [
        make_stored_trade(i, update_id=i, issued_at=NOW, ticker=ticker, hash_id=hash_id)
        for i, (ticker, hash_id) in enumerate(candidates)
    ]
    updates_df = make_input_df(spark, "trade_updates", rows)
    outcomes_df = loads.insert_missing(store, updates_df, NOW, key=["ticker"]).orderBy(
        "update_id"
    )
    expected = ["already_stored", "inserted", "repeat", "rejected", "already_stored"]
    assert [row["outcome"] for row in collect_rows(outcomes_df)] == expected
    with pytest.raises(ValueError, match="title"):
        loads.insert_missing(store, updates_df, NOW, key=["title"])


def test_purge_returns_deleted_row_count(spark, awkward_folder, store):
    registry_df = read_table(spark, awkward_folder, "source_registry")
    assert [loads.purge_retired(store, registry_df) for _ in range(2)] == [2, 0]


def test_export_overwrites_previous_export(spark, awkward_folder, tmp_path):
    previous_df = make_input_df(
        spark, "insider_trades", [make_stored_trade(1, filing_date=date(1999, 1, 1))]
    )
    dumps.export_by_month(previous_df, str(tmp_path))
    dumps.export_by_month(
        read_table(spark, awkward_folder, "insider_trades"), str(tmp_path)
    )
    expected = read_rows(awkward_folder, "insider_trades")
    for exported_df in (
        dumps.read_export(spark, str(tmp_path)),
        spark.read.parquet(str(tmp_path)),
    ):
        assert_same_rows(collect_rows(exported_df.select(*LEDGER_COLUMNS)), expected)
    assert pq.read_table(tmp_path).num_rows == len(expected)


def test_import_quarantines_malformed_records(spark, tmp_path, like_a_cluster):
    date_strings = dict(
        filing_date="May 6, 2024",
        trade_date="2024-05-02",
        scraped_at="2024-05-14 00:00:00",
    )
    valid_row = make_stored_trade(
        1, **date_strings, updated_at="2024-05-14T02:00:00+02:00"
    )
    # The last three lines are deliberately malformed.
    lines = [
        json.dumps(valid_row),
        json.dumps(valid_row | {"trade_date": "soon"}),
        '{"id": 3, "ha',
        "[1]",
    ]
    (tmp_path / "dump.json").write_text("\n".join(lines))
    store = Store.open(spark, str(tmp_path / "store"))
    loads.import_dump(store, str(tmp_path / "dump.json"))

    assert_same_rows(
        collect_rows(store.ledger.read().select(*valid_row)), [make_stored_trade(1)]
    )
    reasons = sorted(row["reason"] for row in collect_rows(store.rejects.read()))
    assert reasons == ["missing_trade_date", "unreadable", "unreadable"]
    with pytest.raises(ValueError, match="not empty"):
        loads.import_dump(store, str(tmp_path / "dump.json"))


def test_save_pages_does_not_overwrite_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        html_files.save_pages(
            make_input_df(spark, "page_snapshots", [snapshot(1, "x")]), str(tmp_path)
        )


def test_health_check_counts_violations_and_handles_unreadable_tables(spark, tmp_path):
    invalid_trades = [
        make_stored_trade(1),
        make_stored_trade(1),
        make_stored_trade(2, hash_id=None),
        make_stored_trade(3, ticker=None),
    ]
    folder = write_input_folder(tmp_path, insider_trades=invalid_trades)

    def run_health_check():
        return sorted(map(tuple, upkeep.store_health_check(spark, folder).collect()))

    assert run_health_check() == [
        ("insider_trades", True, 4, 1, 1, 2, False),
        ("source_metadata", True, 0, 0, 0, 0, True),
    ]
    (tmp_path / "insider_trades.parquet").unlink()
    (tmp_path / "source_metadata.parquet").write_text("made up, and not Parquet")
    assert [row[1:] for row in run_health_check()] == [(False, 0, 0, 0, 0, False)] * 2


def test_health_check_propagates_executor_failures(spark, awkward_folder):
    def failing_read(name):
        return read_table(spark, awkward_folder, name).filter(
            "raise_error('executor lost') is null"
        )

    with pytest.raises((PySparkException, Py4JJavaError), match="executor lost"):
        check_store_health(spark, failing_read)
