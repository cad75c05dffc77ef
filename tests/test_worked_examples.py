"""Edge-case tests for each query, using small input tables and hand-computed expected results."""

import json
from datetime import date, timedelta
from hashlib import sha256
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerlake import plans, runtime
from ledgerlake.plans.trial import RUN_TIME
from tests.support import (
    timestamp_at,
    attempt,
    make_raw_row,
    collect_rows,
    snapshot,
    make_stored_trade,
    make_trade_page,
    write_input_folder,
)

STORED_AT = timestamp_at(days=-20)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run a query on the given rows and return the selected columns as sorted tuples."""
    runtime.shared_folder(spark)
    monkeypatch.setattr(runtime, "shared_folder", lambda _: f"{tmp_path}/work")

    def run_query(name, columns="*", **tables):
        result_df = plans.catalog()[name](
            spark, write_input_folder(tmp_path / "input", **tables)
        )
        selected_df = result_df.select(*columns.split())
        return [
            tuple(row.values())
            for row in collect_rows(selected_df.orderBy(*selected_df.columns))
        ]

    return run_query


def written(tmp_path, pattern, columns):
    """Read a query's Parquet output from the working directory as sorted tuples."""
    paths = Path(tmp_path, "work").glob(f"{pattern}/**/*.parquet")
    tables = (
        pq.ParquetFile(path).read(columns.split()).select(columns.split())
        for path in paths
    )
    return sorted(tuple(row.values()) for table in tables for row in table.to_pylist())


def digest(text):
    return sha256(text.encode()).hexdigest()


def identity(quantity=100, price="2.5", value="250.0"):
    return digest(f"2024-05-06|doe jo|{price}|{quantity}|abc|none|2024-05-02|p|{value}")


def update(update_id, trade_id, minute, **overrides):
    return make_stored_trade(
        trade_id,
        update_id=update_id,
        issued_at=timestamp_at(minutes=minute),
        **overrides,
    )


def source(name, url_path="/x", enabled=True):
    return dict(source_name=name, url_path=url_path, enabled=enabled)


def make_request(run_id, name, command="full"):
    return dict(
        run_id=run_id, source_name=name, command=command, requested_at=timestamp_at()
    )


def date_in_may(day):
    return date(2024, 5, day)


UPDATES = [
    update(1, 1, 5, title="lost the tie"),
    update(2, 1, 5, price=None),
    update(2, 1, 5, price=None),
    update(3, 1, 4, title="issued earlier"),
    update(4, 1, 9, ticker=None),
    update(5, 50, 7, title="new"),
    update(6, 50, 6),
    update(7, 60, 1, hash_id=""),
]
LEDGER = [
    make_stored_trade(1, title="CEO"),
    make_stored_trade(2),
    make_stored_trade(
        9, hash_id="hash-1", title="a later copy", scraped_at=timestamp_at(days=-30)
    ),
]


def test_batch_stores_first_valid_record_per_new_trade(run):
    raw_rows = [
        make_raw_row(1),
        make_raw_row(2, quantity="7", company_name=" "),
        make_raw_row(4, quantity="7", source="later"),
        *[make_raw_row(3, quantity="7", source="first", owned="1,000")] * 2,
    ]
    stored_trades = [make_stored_trade(1, hash_id=identity())]
    columns = "hash_id source owned scraped_at updated_at"
    assert run(
        "store_trade_batch",
        columns,
        raw_trade_rows=raw_rows,
        insider_trades=stored_trades,
    ) == [(identity(7, value="17.5"), "first", 1000, RUN_TIME, RUN_TIME)]


def test_upsert_applies_latest_valid_update_to_first_stored_row(run, tmp_path):
    columns = "id hash_id title price scraped_at updated_at action"
    assert run(
        "upsert_trades", columns, trade_updates=UPDATES, insider_trades=LEDGER
    ) == [
        (1, "hash-1", None, None, STORED_AT, RUN_TIME, "updated"),
        (2, "hash-2", None, 2.5, STORED_AT, STORED_AT, "kept"),
        (10, "hash-50", "new", 2.5, RUN_TIME, RUN_TIME, "inserted"),
    ]
    assert written(tmp_path, "*/insider_trades", "id") == [(1,), (10,)]
    assert written(tmp_path, "*/rejects", "origin_id reason") == [
        (4, "missing_ticker"),
        (7, "missing_hash_id"),
    ]


def test_streaming_upsert_uses_event_timestamps(run):
    columns = "hash_id title price scraped_at updated_at was_stored"
    assert run(
        "upsert_trades_stream", columns, trade_updates=UPDATES, insider_trades=LEDGER
    ) == [
        ("hash-1", None, None, STORED_AT, timestamp_at(minutes=5), True),
        (
            "hash-50",
            "new",
            2.5,
            timestamp_at(minutes=6),
            timestamp_at(minutes=7),
            False,
        ),
    ]


def test_source_state_upsert_keeps_last_delivered_update_even_if_older_or_null(run):
    updates = [
        dict(
            update_id=1,
            source_name="a",
            last_content_hash="newer",
            last_checked_at=timestamp_at(days=9),
        ),
        dict(update_id=2, source_name="a", last_checked_at=timestamp_at(days=1)),
        dict(update_id=3, source_name="A", last_content_hash="other"),
        dict(update_id=4, source_name=None),
    ]
    state = [dict(source_name=name, last_content_hash="stored") for name in "ab"]
    columns = "source_name last_content_hash last_checked_at action"
    tables = dict(source_metadata=state, source_metadata_updates=updates)
    assert run("upsert_source_state", columns, **tables) == [
        ("A", "other", None, "inserted"),
        ("a", None, timestamp_at(days=1), "updated"),
        ("b", "stored", None, "kept"),
    ]


def test_validation_lists_missing_fields_and_writes_valid_and_rejected_rows(
    run, tmp_path
):
    raw_rows = [
        make_raw_row(
            1, trade_type_raw="M - OptEx", price="-1", trade_date="2030-01-01"
        ),
        *[make_raw_row(2, filing_date="soon", ticker="BRK-B", source=None)] * 2,
    ]
    assert run("validate_trades", raw_trade_rows=raw_rows) == [
        (1, True, None),
        (2, False, "filing_date,ticker,source"),
    ]
    assert written(
        tmp_path, "*/valid_trades", "record_id trade_type price trade_date"
    ) == [(1, "UNK", -1.0, date(2030, 1, 1))]
    ((payload,),) = written(tmp_path, "*/rejects", "payload")
    assert json.loads(payload)["filing_date"] == "soon"


def test_deduplication_ignores_formatting_differences(run):
    raw_rows = [
        make_raw_row(5, source="b", insider_name=" DOE  JO", filing_date="May 6, 2024"),
        *[make_raw_row(3, source="c")] * 2,
        make_raw_row(4, source="c"),
        make_raw_row(1, source=None),
    ]
    assert run("dedupe_first_wins", raw_trade_rows=raw_rows) == [
        (identity(), 3, "c", 3, 2)
    ]


def test_latest_trade_is_selected_by_filing_date_then_id(run):
    ledger = [
        make_stored_trade(1, filing_date=date_in_may(7)),
        make_stored_trade(2, filing_date=date_in_may(7), trade_date=date_in_may(1)),
        make_stored_trade(3, scraped_at=timestamp_at()),
        make_stored_trade(4, source="Feed"),
    ]
    assert run("latest_trade_per_source", insider_trades=ledger) == [
        ("Feed", "hash-4", 4, date_in_may(6)),
        ("feed", "hash-2", 2, date_in_may(7)),
    ]


def test_source_counts_report_updated_rows_and_registry_status(run):
    ledger = [
        make_stored_trade(1, updated_at=STORED_AT + timedelta(microseconds=1)),
        make_stored_trade(2, scraped_at=timestamp_at()),
        make_stored_trade(3, source="feed "),
        make_stored_trade(4, source="off"),
    ]
    registry = [
        source("feed", enabled=None),
        source("off", enabled=False),
        source("idle"),
    ]
    assert run(
        "ledger_source_counts", insider_trades=ledger, source_registry=registry
    ) == [
        ("feed", 2, 1, STORED_AT, timestamp_at(), "enabled"),
        ("feed ", 1, 0, STORED_AT, STORED_AT, "unregistered"),
        ("off", 1, 0, STORED_AT, STORED_AT, "disabled"),
    ]


def test_hash_audit_formats_special_floats_and_detects_collisions(run):
    ledger = [
        make_stored_trade(1, hash_id=identity(), insider_name=" DOE JO\xa0"),
        make_stored_trade(2, updated_at=timestamp_at()),
        make_stored_trade(3, price=nan, value=-0.0),
        make_stored_trade(4, price=-inf, value=None),
    ]
    assert run("ledger_hash_audit", insider_trades=ledger) == [
        (2, "hash-2", identity(), True, True),
        (3, "hash-3", identity(price="nan", value="-0.0"), False, False),
        (4, "hash-4", identity(price="-inf", value="none"), False, False),
    ]


def test_change_log_compares_nulls_nans_and_signed_zeros(run):
    updates = [
        update(3, 1, 1, price=nan, value=-0.0),
        update(1, 1, 2, price=None, value=0.0, ticker="abc"),
        update(2, 1, 2, source=None),
        update(4, 2, 1),
    ]
    stored_trades = [make_stored_trade(1, price=nan, value=0.0)]
    assert run(
        "trade_change_log", trade_updates=updates, insider_trades=stored_trades
    ) == [
        (1, "hash-1", 2, "change", "ticker,price"),
        (3, "hash-1", 1, "touch", None),
        (4, "hash-2", 1, "insert", None),
    ]


def test_company_name_is_not_filled_from_later_filing(run):
    ledger = [
        make_stored_trade(1, company_name="Lost The Tie"),
        make_stored_trade(2, company_name="Right  Name"),
        make_stored_trade(3, company_name=None),
        make_stored_trade(4, company_name="Later Name", filing_date=date_in_may(7)),
    ]
    raw_rows = [
        make_raw_row(1, company_name=None),
        make_raw_row(2, company_name=None, filing_date="2024-05-05"),
        make_raw_row(3, company_name=None, insider_name=None),
        make_raw_row(4),
    ]
    assert run(
        "fill_company_names", raw_trade_rows=raw_rows, insider_trades=ledger
    ) == [
        (1, "ABC", date_in_may(6), "Right  Name", 2),
        (2, "ABC", date_in_may(5), None, None),
    ]


def test_parse_quality_counts_blank_unparseable_and_parsed_cells(run):
    prices = ["\xa0", "New", " ($1) ", "$1", "$1"]
    raw_rows = [
        make_raw_row(record_id, price=price) for record_id, price in enumerate(prices)
    ] * 2
    raw_rows.append(
        make_raw_row(
            9, scraped_at=timestamp_at(microseconds=-1), trade_type_raw="F - Tax"
        )
    )
    rows = run("field_parse_quality", raw_trade_rows=raw_rows)
    assert len(rows) == 18
    assert [row for row in rows if row[2] or row[3]] == [
        (date(2024, 6, 2), "delta_own", 1, 0, 0, None),
        (date(2024, 6, 2), "owned", 1, 0, 0, None),
        (date(2024, 6, 2), "trade_type_raw", 0, 1, 0, "F - Tax"),
        (date(2024, 6, 2), "value", 1, 0, 0, None),
        (date(2024, 6, 3), "delta_own", 5, 0, 0, None),
        (date(2024, 6, 3), "owned", 5, 0, 0, None),
        (date(2024, 6, 3), "price", 1, 2, 2, "($1)"),
        (date(2024, 6, 3), "value", 5, 0, 0, None),
    ]


def test_fetch_plan_builds_urls_and_counts_sources_per_url(run):
    registry = [
        source("a", "\xa0/p "),
        source("b", "/p", enabled=None),
        source("c", "Q?s=1"),
        source("d", "/p", enabled=False),
        source("e", ""),
    ]
    assert run("fetch_plan", source_registry=registry) == [
        ("a", "http://screener.example/p?maxrows=100", 2),
        ("b", "http://screener.example/p?maxrows=100", 2),
        ("c", "http://screener.exampleQ?s=1&maxrows=100", 1),
    ]


def test_source_with_null_enabled_flag_can_be_checked_but_not_scraped_by_name(run):
    registry = [
        source("unset", enabled=None),
        source("off", None, False),
        source("lost", ""),
    ]
    names = ["unset", "unset", "off", "lost", "Unset"]
    requests = [make_request(1, name) for name in names] + [
        make_request(2, "unset", "check")
    ]
    assert run(
        "source_request_report", run_requests=requests, source_registry=registry
    ) == [
        (1, "full", "Unset", "unknown"),
        (1, "full", "lost", "no_path"),
        (1, "full", "off", "disabled"),
        (1, "full", "unset", "disabled"),
        (2, "check", "unset", "selected"),
    ]


def test_source_state_lookup_matches_row_with_null_fields(run):
    requests = [
        make_request(1, "a"),
        make_request(1, "a", "check"),
        make_request(2, "a"),
        make_request(2, "a "),
    ]
    tables = dict(run_requests=requests, source_metadata=[dict(source_name="a")])
    assert run("source_state_lookup", "source_name n_runs found", **tables) == [
        ("a", 2, True),
        ("a ", 1, False),
    ]


def test_sources_due_thresholds_use_microsecond_precision(run):
    ages = {"a": (14_400, 0), "b": (14_399.999999, 600), "c": (-0.5, 599.999999)}
    state = [
        dict(
            source_name=name,
            last_successful_scrape_at=timestamp_at(seconds=-scrape_age),
            last_checked_at=timestamp_at(seconds=-check_age),
        )
        for name, (scrape_age, check_age) in ages.items()
    ]
    assert run(
        "sources_due", source_registry=map(source, "abcd"), source_metadata=state
    ) == [
        ("a", 14_400, 0, "full"),
        ("b", 14_399, 600, "check"),
        ("c", -1, 599, "none"),
        ("d", None, None, "full"),
    ]


def test_fetch_attempts_are_grouped_by_status_class(run):
    statuses = [None, 399, 400, 501, 429, 500, 504]
    fetch_log = [
        attempt(i, status, request_id=1, elapsed_ms=status and 10)
        for i, status in enumerate(statuses)
    ]
    columns = "status_class n_attempts n_requests total_ms"
    assert run("fetch_status_classes", columns, fetch_log=fetch_log * 2) == [
        ("fatal", 2, 1, 20),
        ("network_error", 1, 1, 0),
        ("ok", 1, 1, 10),
        ("rate_limited", 1, 1, 10),
        ("retryable", 2, 1, 20),
    ]


def test_request_outcome_uses_highest_attempt_number(run):
    fetch_log = [
        attempt(2, 429, request_id=1),
        attempt(1, 200, request_id=1, attempt_no=2),
        attempt(3, 200, attempt_no=3),
        attempt(4, 200),
        attempt(5, None, request_id=4),
        *[attempt(6, 304)] * 2,
    ]
    assert run("request_retry_outcomes", fetch_log=fetch_log) == [
        (1, "feed", timestamp_at(minutes=1), 2, 1, 200, "recovered"),
        (3, "feed", timestamp_at(minutes=3), 1, 0, 200, "recovered"),
        (4, "feed", timestamp_at(minutes=4), 2, 0, None, "failed"),
        (6, "feed", timestamp_at(minutes=6), 1, 0, 304, "first_try"),
    ]


def test_outage_requires_three_consecutive_failures(run):
    statuses = [500, 500, 200, 404, None, 500, 200, 500, 500, 500, 500]
    fetch_log = [*map(attempt, range(11), statuses)]
    fetch_log.append(
        attempt(99, source_name="other", started_at=timestamp_at(minutes=4))
    )
    assert run("source_outages", fetch_log=fetch_log[::-1]) == [
        (
            "feed",
            3,
            timestamp_at(minutes=3),
            timestamp_at(minutes=5),
            3,
            timestamp_at(minutes=6),
        ),
        ("feed", 7, timestamp_at(minutes=7), timestamp_at(minutes=10), 4, None),
    ]


def test_request_pacing_allows_interval_of_exactly_one_second(run):
    start_offsets = [-0.5, 0.499999, 1.499999, 1.499999, 9]
    fetch_log = [
        attempt(i, started_at=timestamp_at(seconds=offset))
        for i, offset in enumerate(start_offsets)
    ]
    assert run("request_pacing", fetch_log=fetch_log) == [
        (date(2024, 6, 2), 1, 0),
        (date(2024, 6, 3), 4, 2),
    ]


def test_snapshot_is_fresh_for_exactly_3600_seconds(run):
    snapshots = [
        snapshot(1, "a", fetched_at=timestamp_at()),
        snapshot(2, None, fetched_at=timestamp_at()),
        snapshot(3, "c", status=304),
        snapshot(4, "d", url="http://screener.example/feed?x"),
    ]
    start_offsets = [-0.000001, 0, 3599.999999, 3600, 3600.000001]
    fetch_log = [
        attempt(i, started_at=timestamp_at(seconds=offset))
        for i, offset in enumerate(start_offsets)
    ]
    assert run(
        "fresh_snapshot_lookup", fetch_log=fetch_log, page_snapshots=snapshots
    ) == [(0, None, None), (1, 2, 0), (2, 2, 3599), (3, 2, 3600), (4, None, None)]


def test_hourly_alert_requires_three_failures_and_failure_rate_above_half(run):
    statuses_by_hour = [
        [500, 429, None, 200, 200],
        [500, 500, 500, 200, 200, 200],
        [500, 500],
    ]
    fetch_log = [
        attempt(60 * hour + minute, status, elapsed_ms=None if hour else minute)
        for hour, statuses in enumerate(statuses_by_hour)
        for minute, status in enumerate(statuses)
    ]
    assert run("fetch_health_stream", fetch_log=fetch_log * 2) == [
        (timestamp_at(), 5, 3, 1, 4, True),
        (timestamp_at(hours=1), 6, 3, 0, None, False),
        (timestamp_at(hours=2), 2, 2, 0, None, False),
    ]


def test_detects_any_byte_change_in_latest_valid_snapshot(run):
    snapshots = [
        snapshot(1, "old", "same", fetched_at=timestamp_at(minutes=2)),
        snapshot(2, "é", "same"),
        snapshot(3, "", "same"),
        snapshot(4, "error", "same", status=400),
        snapshot(5, "é ", "spaced"),
        snapshot(6, "é", "blank"),
        snapshot(7, "é", "unseen"),
    ]
    state = [
        dict(source_name=name, last_content_hash=digest("é"))
        for name in ("same", "spaced")
    ]
    state.append(dict(source_name="blank"))
    assert run("changed_pages", page_snapshots=snapshots, source_metadata=state) == [
        ("blank", 6, digest("é"), "changed"),
        ("same", 2, digest("é"), "unchanged"),
        ("spaced", 5, digest("é "), "changed"),
        ("unseen", 7, digest("é"), "new"),
    ]


def test_reverted_content_creates_new_page_version(run, tmp_path):
    snapshots = map(snapshot, range(5), ["a", None, "a", "b", "a"])
    assert run("page_versions", page_snapshots=snapshots) == [
        ("feed", 1, 0, digest("a"), timestamp_at(), timestamp_at(minutes=3), 2),
        (
            "feed",
            2,
            3,
            digest("b"),
            timestamp_at(minutes=3),
            timestamp_at(minutes=4),
            1,
        ),
        ("feed", 3, 4, digest("a"), timestamp_at(minutes=4), None, 1),
    ]
    assert written(tmp_path, "page-versions-*", "version html") == [
        (1, "a"),
        (2, "b"),
        (3, "a"),
    ]


def test_html_ingestion_writes_trades_with_source_file_name(run, tmp_path):
    snapshots = [
        snapshot(1, make_trade_page(5, 6)),
        snapshot(2, make_trade_page(7), "other"),
    ]
    assert run("ingest_html_folder", "n_trades", page_snapshots=snapshots) == [
        (1,),
        (2,),
    ]
    assert written(tmp_path, "*/trades", "file_name quantity") == [
        ("1.html", 5),
        ("1.html", 6),
        ("2.html", 7),
    ]


def test_cluster_buy_window_spans_seven_calendar_days(run):
    ledger = [
        make_stored_trade(1, trade_date=date_in_may(1), quantity=-5, value=-10.0),
        make_stored_trade(
            2, trade_date=date_in_may(2), insider_name="Seller", trade_type="S"
        ),
        make_stored_trade(
            3,
            trade_date=date_in_may(7),
            insider_name="Roe Al",
            quantity=None,
            value=inf,
        ),
        make_stored_trade(4, trade_date=date_in_may(8), insider_name="ROE AL"),
    ]
    assert run("cluster_buys", insider_trades=ledger) == [
        ("ABC", date_in_may(7), date_in_may(1), 2, 2, 5, 10.0)
    ]


def test_cluster_buy_alert_requires_new_trade_and_two_buyers(run):
    raw_rows = [
        make_raw_row(1),
        make_raw_row(2, insider_name="Roe Al", trade_date="2024-05-05"),
        make_raw_row(3, insider_name="Roe Al", trade_date="2024-05-05", source="other"),
        make_raw_row(4, insider_name="DOE JO", quantity="1"),
        make_raw_row(5, insider_name="Alone", trade_date="2024-05-06"),
        make_raw_row(6, insider_name="Seller", trade_type_raw="S - Sale"),
    ]
    tables = dict(
        raw_trade_rows=raw_rows,
        insider_trades=[make_stored_trade(1, hash_id=identity())],
    )
    assert run("cluster_buy_alerts_stream", **tables) == [
        ("ABC", date(2024, 4, 29), 1, 2, 2)
    ]


def test_ranks_top_ten_officer_trades_per_week_and_side(run):
    ledger = [make_stored_trade(trade_id, title="Pres,ceo") for trade_id in range(11)]
    ledger += [
        make_stored_trade(11, title="VP ServiceOps", value=9e9),
        make_stored_trade(12, title="CFO", value=nan),
        make_stored_trade(
            13, title="Chief Financial Officer", trade_type="S+", value=-9.0
        ),
        make_stored_trade(
            14, title="CFO", trade_type="S", value=8.0, filing_date=date_in_may(12)
        ),
        make_stored_trade(15, title="CFO", trade_type="G"),
    ]
    assert run("top_officer_trades", "week side place id", insider_trades=ledger) == [
        *[(date_in_may(6), "buy", trade_id + 1, trade_id) for trade_id in range(10)],
        (date_in_may(6), "sell", 1, 13),
        (date_in_may(6), "sell", 2, 14),
    ]


def test_monthly_flows_sum_absolute_amounts(run):
    ledger = [
        make_stored_trade(1, trade_date=date(2024, 3, 31), quantity=-100, value=-250.0),
        make_stored_trade(2, trade_type="S", quantity=-30, value=nan),
        make_stored_trade(3, trade_type="S+", quantity=None, insider_name="DOE JO"),
        make_stored_trade(4, trade_type="G", trade_date=date(2024, 4, 1)),
    ]
    assert run("ticker_monthly_flow", insider_trades=ledger) == [
        ("ABC", date(2024, 3, 1), 1, 0, 1, 250.0, 0.0, 100, 100),
        ("ABC", date_in_may(1), 0, 2, 1, 0.0, 250.0, -30, 70),
    ]


def test_holdings_are_reconciled_against_previous_row(run):
    holdings = [100, 200, None, 400, 501, None]
    ledger = [
        make_stored_trade(
            i,
            owned=owned,
            trade_date=date_in_may(i + 1),
            title="CEO" if i == 1 else None,
        )
        for i, owned in enumerate(holdings)
    ]
    assert run("insider_positions", insider_trades=ledger) == [
        ("ABC", "doe jo", 6, 501, date_in_may(5), "CEO", 2, 1)
    ]


def test_latest_filing_supersedes_earlier_filings_of_same_trade(run):
    ledger = [
        make_stored_trade(1, price=nan, filing_date=date_in_may(9)),
        make_stored_trade(
            2, price=nan, filing_date=date_in_may(9), insider_name="DOE JO"
        ),
        make_stored_trade(3, price=None),
        *[make_stored_trade(trade_id, quantity=None) for trade_id in (4, 5)],
    ]
    assert run("amended_filings", insider_trades=ledger) == [
        (1, 2, 0, False),
        (3, 2, 3, True),
    ]


def test_median_filing_delay_excludes_negative_delays(run):
    ledger = [make_stored_trade(day, trade_date=date_in_may(day)) for day in (3, 6, 7)]
    ledger.append(
        make_stored_trade(
            1,
            trade_date=date_in_may(9),
            trade_type="S",
            scraped_at=timestamp_at(days=-28.5),
        )
    )
    assert run("filing_delays", insider_trades=ledger) == [
        (date_in_may(1), "P", 3, 1, 1.5, 3, 8.0),
        (date_in_may(1), "S", 1, 1, None, None, -1.0),
    ]


def test_price_outlier_requires_five_prices_and_over_5x_deviation_from_median(run):
    prices = [1.0, 2.0, 9.0, 11.0, 50.0, 60.0, 0.0, nan, inf]
    ledger = [
        make_stored_trade(trade_id, price=price)
        for trade_id, price in enumerate(prices)
    ]
    ledger += [
        make_stored_trade(20 + i, ticker="FEW", price=100.0**i) for i in range(4)
    ]
    assert run("price_outliers", insider_trades=ledger) == [
        (0, "ABC", 1.0, 10.0, 0.1),
        (5, "ABC", 60.0, 10.0, 6.0),
    ]
