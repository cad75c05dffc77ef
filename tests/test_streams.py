"""Tests that streaming results are the same regardless of batching, restarts and replays."""

from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerlake import files
from ledgerlake.defaults import SiteConfig
from ledgerlake.operators import merge, trade_pages
from ledgerlake.plans import streams
from ledgerlake.runtime import repartition_evenly, materialize
from ledgerlake.schemas import STATE_COLUMNS, TRADE_FIELDS
from ledgerlake.sources import table as table_module
from ledgerlake.sources.inputs import read_table, stream_table
from ledgerlake.sources.store import Store
from ledgerlake.sources.table import Table
from ledgerlake.streaming import alerts, control, ledger_feeds, monitor
from tests.brute_force import extraction, pages
from tests.brute_force.collector import Collector
from tests.support import (
    assert_same_rows,
    timestamp_at,
    attempt,
    make_input_df,
    append_file,
    make_raw_row,
    read_rows,
    collect_rows,
    run_sql,
    snapshot,
    make_stored_trade,
    make_trade_page,
)


@pytest.fixture
def store(spark, awkward_folder, tmp_path):
    return Store.open(spark, str(tmp_path / "store"), awkward_folder)


@pytest.fixture
def registry(spark, awkward_folder):
    return read_table(spark, awkward_folder, "source_registry")


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Stream rows in three batches, failing the second one once on a write to `table`."""

    def run(start_query, input_name, rows, table, after_writing):
        original_write = Table._write

        def failing_write(self, *args):
            if self == table and not after_writing:
                raise OSError("The cluster went away.")
            result = original_write(self, *args)
            if self == table:
                raise OSError("The cluster went away.")
            return result

        def process_available():
            start_query(
                stream_table(spark, str(tmp_path), input_name)
            ).awaitTermination()

        batch_size = len(rows) // 3
        append_file(tmp_path, input_name, rows[:batch_size])
        process_available()
        append_file(tmp_path, input_name, rows[batch_size : 2 * batch_size])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="went away"
        ):
            patch.setattr(Table, "_write", failing_write)
            process_available()
        append_file(tmp_path, input_name, rows[2 * batch_size :])
        process_available()

    return run


def test_monitor_across_multiple_batches(spark, folder):
    assert_same_rows(
        collect_rows(streams.continuous_monitor(spark, folder)),
        Collector(folder).monitor(),
    )


def test_monitor_resumes_after_restart(spark, sample_folder, monkeypatch):
    original_stop = control.stop_cleanly
    last_batch_ids = []

    def spy_stop(query):
        original_stop(query)
        last_batch_ids.append(query.lastProgress["batchId"])

    monkeypatch.setattr(control, "stop_cleanly", spy_stop)
    collector = Collector(sample_folder)
    collector.monitor()
    n_trades = collector.n_stored() + collector.n_added()
    expected = [
        state | {"n_trades": n_trades[name]} for name, state in collector.state.items()
    ]
    assert_same_rows(
        collect_rows(streams.monitor_restart(spark, sample_folder)), expected
    )
    assert last_batch_ids in ([0], [1])


def test_backlog_is_committed_in_slices(
    spark, awkward_folder, store, registry, monkeypatch
):
    collector = Collector(awkward_folder)
    monkeypatch.setattr(monitor, "PAGES_PER_SLICE", len(collector.usable) // 2 + 1)
    backlog_df = make_input_df(spark, "page_snapshots", collector.usable[::-1])
    for _ in range(2):
        monitor.monitor_batch(store, registry, 14_400, backlog_df, "monitor-0")
    assert len(monitor.get_cycle_log_table(store).live_folders()) == 2
    assert_same_rows(
        collect_rows(monitor.get_cycle_log_table(store).read()), collector.monitor()
    )


def test_skewed_batch_is_parsed_on_all_cores(spark, store, registry, monkeypatch):
    cut_tables = trade_pages.cut_tables
    partition_sizes = []
    n_cores = spark.sparkContext.defaultParallelism

    def spy_cut_tables(pages_df, site):
        counts_df = pages_df.groupBy(F.spark_partition_id()).count()
        partition_sizes.extend(row["count"] for row in counts_df.collect())
        return cut_tables(pages_df, site)

    monkeypatch.setattr(trade_pages, "cut_tables", spy_cut_tables)
    snapshots = [
        snapshot(n, make_trade_page(n), "quiet") for n in range(1, 25 * n_cores + 1)
    ]
    single_partition_df = make_input_df(spark, "page_snapshots", snapshots).coalesce(1)
    empty_df = spark.createDataFrame(
        spark.sparkContext.parallelize([], n_cores), single_partition_df.schema
    )
    monitor.monitor_batch(
        store, registry, 14_400, single_partition_df.union(empty_df), "monitor-0"
    )
    assert (
        len(partition_sizes) == n_cores
        and sum(partition_sizes) == len(snapshots)
        and max(partition_sizes) <= 50
    )
    assert monitor.get_cycle_log_table(store).read().where("parsed").count() == len(
        snapshots
    )


@pytest.mark.parametrize(
    ("n_per_core", "n_waves"), [(0, 1), (100, 1), (101, 2), (1_000, 10)]
)
def test_partition_count_scales_in_multiples_of_core_count(spark, n_per_core, n_waves):
    n_cores = spark.sparkContext.defaultParallelism
    n_rows = n_per_core * n_cores
    repartitioned_df = repartition_evenly(
        spark.range(max(n_rows, 1), numPartitions=1), "id", n_rows, per_task=100
    )
    assert repartitioned_df.rdd.getNumPartitions() == n_waves * n_cores


def test_time_ordered_archive_is_replayed_in_evenly_sized_files(
    spark, tmp_path, monkeypatch
):
    n_files = 3 * spark.sparkContext.defaultParallelism
    landing_dir = str(tmp_path / "landing")
    for first_id in range(1000, 1000 + 10 * n_files, 10):
        snapshots = [snapshot(n, "<p>") for n in range(first_id, first_id + 10)]
        append_file(tmp_path, "page_snapshots", snapshots)
    monkeypatch.setattr(streams, "work_folder", lambda *_: landing_dir)
    streams._replay_archive_stream(spark, str(tmp_path), n_batches=3)
    landed_df = read_table(spark, landing_dir, "page_snapshots")
    rows_per_file = [
        row["count"]
        for row in landed_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == 10 * n_files and max(rows_per_file) <= 20


def test_late_page_inserts_trades_without_reverting_state(spark, store, registry):
    def process_batch(batch_id, page):
        batch_df = make_input_df(spark, "page_snapshots", [page])
        monitor.monitor_batch(store, registry, 14_400, batch_df, f"monitor-{batch_id}")
        return collect_rows(store.state.read().where("source_name = 'quiet'"))

    state = process_batch(0, snapshot(600, make_trade_page(2), "quiet"))
    assert process_batch(1, snapshot(10, make_trade_page(1), "quiet")) == state
    process_batch(2, snapshot(610, make_trade_page(2), "quiet"))
    log_df = monitor.get_cycle_log_table(store).read().drop("source_name")
    assert sorted(map(tuple, log_df.collect())) == [
        (10, "check", True, 1),
        (600, "full", True, 1),
        (610, "check", False, 0),
    ]


@pytest.mark.parametrize(("head_rows", "n_adverts"), [(2, 2), (20, 19), (20, 20)])
def test_check_parses_full_table_only_when_first_trade_may_be_in_later_rows(
    spark, monkeypatch, head_rows, n_adverts
):
    rows_of_tables = trade_pages.rows_of_tables
    fully_parsed_ids = []

    def spy_rows_of_tables(tables_df, max_rows=None, site=SiteConfig()):
        if max_rows is None:
            fully_parsed_ids.extend(
                row["snapshot_id"] for row in collect_rows(tables_df)
            )
        return rows_of_tables(tables_df, max_rows, site)

    monkeypatch.setattr(trade_pages, "rows_of_tables", spy_rows_of_tables)
    base_html = make_trade_page(*range(1, 30))
    html_with_ads = base_html.replace(
        "<tbody>", "<tbody>" + "<tr><td>ad</td></tr>" * n_adverts
    )
    html_pages = [
        base_html,
        html_with_ads,
        make_trade_page(),
        base_html.replace("Ticker", "Symbol"),
    ]
    snapshots_df = make_input_df(
        spark, "page_snapshots", [snapshot(*args) for args in enumerate(html_pages)]
    )
    extracted_df = materialize(trade_pages.cut_tables(snapshots_df))
    hashes_df = trade_pages.get_top_trade_hashes(
        extracted_df, site=SiteConfig(head_rows=head_rows)
    )
    top_hash = pages.read(base_html).newest_hash
    head_hash = top_hash if n_adverts < head_rows else None
    actual = (
        hashes_df.orderBy("snapshot_id").select("head_hash", "newest_hash").collect()
    )
    assert list(map(tuple, actual)) == [
        (top_hash, top_hash),
        (head_hash, top_hash),
        (None, None),
        (None, None),
    ]
    assert fully_parsed_ids == [1]


def test_backlog_slice_reads_only_its_time_range(spark, plan_of, monkeypatch):
    monkeypatch.setattr(monitor, "PAGES_PER_SLICE", 2)
    backlog_df = make_input_df(
        spark,
        "page_snapshots",
        [snapshot(n, make_trade_page(n)) for n in (5, 3, 1, 4, 2)],
    )
    with monitor.backlog_slices(
        backlog_df, backlog_df.drop("html"), range(1, 3)
    ) as slice_iter:
        slices = list(slice_iter)
        for slice_dfs, expected in zip(slices, ([3, 4], [5]), strict=True):
            for df in slice_dfs:
                assert (
                    sorted(row["snapshot_id"] for row in collect_rows(df)) == expected
                )
        assert "GreaterThanOrEqual(fetch_micros" in plan_of(slices[0][0], "formatted")
    assert not any(files.exists(spark, path) for path in slices[0][0].inputFiles())


def test_monitor_batch_runs_nine_writes_and_no_other_actions(
    spark, store, registry, monkeypatch
):
    def track_calls(action):
        def wrapper(*args, **kwargs):
            actions.append(action)
            return action(*args, **kwargs)

        return wrapper

    html = make_trade_page(*range(600)).replace(
        "</tbody>", "<tr><td>ad</td></tr></tbody>"
    )
    batch_df = make_input_df(spark, "page_snapshots", [snapshot(1, html, "quiet")])
    actions = []
    with monkeypatch.context() as patch:
        for name in (
            "collect",
            "count",
            "isEmpty",
            "toArrow",
            "toPandas",
            "toLocalIterator",
        ):
            patch.setattr(type(batch_df), name, Mock(side_effect=AssertionError(name)))
        patch.setattr(
            type(batch_df), "checkpoint", track_calls(type(batch_df).checkpoint)
        )
        for name in ("parquet", "save", "saveAsTable"):
            patch.setattr(
                DataFrameWriter, name, track_calls(getattr(DataFrameWriter, name))
            )
        monitor.monitor_batch(store, registry, 14_400, batch_df, "monitor-0")
    assert (
        len(actions) == 9
        and monitor.get_cycle_log_table(store).read().first()["n_inserted"] == 600
    )


def test_monitor_recovers_from_failure_before_state_write(
    awkward_folder, store, registry, run_with_a_crash
):
    collector = Collector(awkward_folder)
    expected_log = collector.monitor()
    start_query = partial(
        monitor.start_monitor, store, registry=registry, check_interval=None
    )
    run_with_a_crash(
        start_query,
        "page_snapshots",
        collector.usable,
        store.state,
        after_writing=False,
    )

    assert_same_rows(
        collect_rows(monitor.get_cycle_log_table(store).read()), expected_log
    )
    assert_same_rows(
        collect_rows(store.state.read().select(*STATE_COLUMNS)),
        collector.state.values(),
    )
    assert sorted(
        row["hash_id"] for row in collect_rows(store.ledger.read())
    ) == sorted(collector.known)
    parsed_ids = {row["snapshot_id"] for row in expected_log if row["parsed"]}
    scraped_pages = [
        page for page in collector.usable if page["snapshot_id"] in parsed_ids
    ]
    assert store.rejects.read().count() == sum(
        len(list(extraction.rejected_rows(page))) for page in scraped_pages
    )


def test_monitor_logs_cycles_for_unchanged_page(spark, store, registry):
    def process_batch(*snapshots):
        batch_df = make_input_df(spark, "page_snapshots", snapshots)
        label = f"{snapshots[0]['snapshot_id']}"
        monitor.monitor_batch(store, registry, 14_400, batch_df, label)

    process_batch(snapshot(1, make_trade_page(1), "quiet"))
    process_batch(
        snapshot(2, make_trade_page(1), "quiet"),
        snapshot(500, make_trade_page(1), "quiet"),
    )
    log_df = (
        monitor.get_cycle_log_table(store)
        .read()
        .orderBy("snapshot_id")
        .select("cycle", "parsed")
    )
    assert list(map(tuple, log_df.collect())) == [
        ("full", True),
        ("check", False),
        ("full", False),
    ]
    (state,) = collect_rows(store.state.read().where("source_name = 'quiet'"))
    assert state["last_successful_scrape_at"] == timestamp_at(minutes=1)
    assert state["last_checked_at"] == timestamp_at(minutes=500)


def test_monitor_finishes_current_batch_on_graceful_stop(
    spark, tmp_path, store, registry
):
    append_file(
        tmp_path, "page_snapshots", [snapshot(1, make_trade_page(1, 2), "quiet")]
    )
    query = monitor.start_monitor(
        store, stream_table(spark, str(tmp_path), "page_snapshots"), registry
    )
    while not query.status["isDataAvailable"]:
        assert not query.awaitTermination(0.05)
    control.stop_cleanly(query)
    assert not query.isActive and query.exception() is None
    assert monitor.get_cycle_log_table(store).read().first()["n_inserted"] == 2


def test_page_ingest_in_one_batch(spark, sample_folder):
    collector = Collector(sample_folder)
    for page in (
        row for row in collector.usable if row["source_name"] in collector.active
    ):
        collector.store(page, page["fetched_at"])
    result_df = streams.ingest_pages_stream(spark, sample_folder)
    assert_same_rows(collect_rows(result_df), collector.additions("snapshot_id"))


def test_page_ingest_with_late_pages(awkward_folder, store, registry, run_with_a_crash):
    collector = Collector(awkward_folder)
    newest_first = collector.usable[::-1]
    start_query = partial(ledger_feeds.start_page_ingest, store, registry=registry)
    run_with_a_crash(
        start_query, "page_snapshots", newest_first, store.ledger, after_writing=True
    )

    active_pages = [
        page for page in newest_first if page["source_name"] in collector.active
    ]
    parsed_hashes = {
        trade["hash_id"] for page in active_pages for trade in pages.of(page).valid
    }
    ledger = collect_rows(store.ledger.read())
    assert sorted(row["hash_id"] for row in ledger) == sorted(
        collector.known | parsed_hashes
    )
    assert len({row["id"] for row in ledger}) == len(ledger)


def test_stream_stores_new_trades_after_checkpoint_loss(
    spark, tmp_path, store, registry
):
    n_before = store.ledger.read().count()
    for n in (1, 2):
        append_file(
            tmp_path, "page_snapshots", [snapshot(n, make_trade_page(n), "quiet")]
        )
        stream_df = stream_table(spark, str(tmp_path), "page_snapshots")
        ledger_feeds.start_page_ingest(store, stream_df, registry).awaitTermination()
        Path(store.root, "_progress").rename(tmp_path / f"progress-{n}")
    assert store.ledger.read().count() == n_before + 2


def test_late_corrections_do_not_overwrite_newer_updates(
    awkward_folder, store, run_with_a_crash
):
    original_df = store.ledger.read()
    updates = read_rows(awkward_folder, "trade_updates")
    start_query = partial(ledger_feeds.start_corrections, store)
    run_with_a_crash(
        start_query, "trade_updates", updates, store.ledger, after_writing=True
    )

    ledger_df = store.ledger.read()
    upserted_df = ledger_df.where("update_id is not null")
    select_exprs = [
        "hash_id",
        *TRADE_FIELDS,
        "scraped_at",
        "updated_at",
        "not added_by_update as was_stored",
    ]
    assert_same_rows(
        collect_rows(upserted_df.selectExpr(*select_exprs)),
        run_sql(awkward_folder, "upsert_trades_stream"),
    )
    unchanged_df = original_df.join(upserted_df, "hash_id", "left_anti")
    assert_same_rows(
        collect_rows(ledger_df.where("update_id is null")), collect_rows(unchanged_df)
    )
    assert ledger_df.select("id").distinct().count() == ledger_df.count()


@pytest.mark.parametrize("after_writing", [False, True])
def test_attempts_are_counted_exactly_once(
    awkward_folder, store, run_with_a_crash, after_writing
):
    fetch_log = read_rows(awkward_folder, "fetch_log")
    health_table = alerts.fetch_health(store)
    run_with_a_crash(
        partial(alerts.start_fetch_health, store),
        "fetch_log",
        fetch_log,
        health_table,
        after_writing,
    )
    assert_same_rows(
        collect_rows(health_table.read()),
        run_sql(awkward_folder, "fetch_health_stream"),
    )


def test_cluster_alerts_are_raised_exactly_once(
    awkward_folder, store, run_with_a_crash
):
    rows = read_rows(awkward_folder, "raw_trade_rows")
    alerts_table = alerts.cluster_alerts(store)
    start_query = partial(alerts.start_cluster_alerts, store)
    run_with_a_crash(
        start_query, "raw_trade_rows", rows, alerts_table, after_writing=False
    )
    assert_same_rows(
        collect_rows(alerts_table.read()),
        run_sql(awkward_folder, "cluster_buy_alerts_stream"),
    )


def test_attempt_batch_scans_only_its_day_partitions(
    spark, store, plan_of, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_LIVE_WRITES", 2)
    batches = [
        make_input_df(
            spark,
            "fetch_log",
            [attempt(day, started_at=timestamp_at(days=day)) for day in (n, n + 1)],
        )
        for n in range(4)
    ]
    for batch_id in (0, 1, 2, 2, 3):
        alerts.count_attempts(store, batches[batch_id], f"health-{batch_id}")
    assert all(len(table.live_folders()) <= 2 for table in alerts.tables(store))
    assert [
        row["n_attempts"] for row in collect_rows(alerts.fetch_health(store).read())
    ] == [1] * 5
    assert "PartitionFilters: [day" in plan_of(
        alerts.filter_uncounted_attempts(store, batches[0])
    )


@pytest.mark.parametrize("max_broadcast_keys", [0, merge.MAX_BROADCAST_KEYS])
def test_cluster_alerts_recompute_only_weeks_in_batch(
    spark, tmp_path, monkeypatch, max_broadcast_keys
):
    def process_batch(batch_id, *rows):
        alerts.alert_on_purchases(
            store, make_input_df(spark, "raw_trade_rows", rows), f"buys-{batch_id}"
        )

    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    store = Store.open(spark, str(tmp_path))
    process_batch(0, make_raw_row(1))
    store.ledger.append(
        make_input_df(
            spark, "insider_trades", [make_stored_trade(1, insider_name="Roe Al")]
        )
    )
    process_batch(
        1,
        *[
            make_raw_row(n, insider_name=f"Buyer {n}", trade_date="2024-05-09")
            for n in (2, 3)
        ],
    )
    alert_rows = alerts.cluster_alerts(store).read().collect()
    assert list(map(tuple, alert_rows)) == [("ABC", date(2024, 5, 6), 0, 2, 2)]


def test_archive_replay_uses_all_cores(spark, tmp_path, monkeypatch):
    # The pages are synthetic test data.
    n_cores = spark.sparkContext.defaultParallelism
    landing_dir = tmp_path / "landing"
    archive_df = make_input_df(
        spark, "page_snapshots", [snapshot(n, "page") for n in range(90 * n_cores)]
    )
    repartitioned_df = archive_df.repartition(n_cores, "snapshot_id")
    repartitioned_df.write.parquet(str(tmp_path / "page_snapshots.parquet"))
    monkeypatch.setattr(streams, "work_folder", lambda *_: str(landing_dir))
    streams._replay_archive_stream(spark, str(tmp_path), n_batches=3)
    landed_df = read_table(spark, str(landing_dir), "page_snapshots")
    assert landed_df.select("_metadata.file_path").distinct().count() == 3 * n_cores
    assert sorted(landed_df.collect()) == sorted(archive_df.collect())
