"""Tests that scrape runs match a reference collector that processes pages sequentially."""

from ledgerlake.plans import scraping
from ledgerlake.plans.trial import RUN_TIME
from tests.brute_force import pages
from tests.brute_force.collector import Collector
from tests.support import assert_same_rows, read_rows, collect_rows


def read_scrape_requests(folder):
    return [
        row for row in read_rows(folder, "run_requests") if row["command"] == "full"
    ]


def test_full_scrape(spark, folder):
    collector = Collector(folder)
    collector.scrape(collector.active, RUN_TIME)
    expected = collector.additions("scraped_at", "updated_at")
    assert expected
    assert_same_rows(collect_rows(scraping.full_scrape(spark, folder)), expected)


def test_source_state_after_scrape(spark, folder):
    collector = Collector(folder)
    collector.scrape(collector.active, RUN_TIME)
    state = collect_rows(scraping.source_state_after_scrape(spark, folder))
    assert_same_rows(state, collector.state.values())


def test_scrape_by_source_name(spark, folder):
    collector = Collector(folder)
    names = {row["source_name"] for row in read_scrape_requests(folder)}
    parsed_sources = collector.scrape(
        [name for name in names if not collector.refusal(name)], RUN_TIME
    )

    def build_expected_row(name):
        page = (
            pages.of(collector.current[name])
            if name in parsed_sources
            else pages.read(None)
        )
        skip_reason = "unchanged" if name in collector.current else "no_page"
        return dict(
            source_name=name,
            outcome=collector.refusal(name)
            or ("scraped" if name in parsed_sources else skip_reason),
            n_parsed=len(page.trades),
            n_valid=len(page.valid),
            n_inserted=collector.n_added()[name],
        )

    assert_same_rows(
        collect_rows(scraping.targeted_scrape(spark, folder)),
        map(build_expected_row, names),
    )


def test_forced_refresh(spark, folder):
    collector = Collector(folder)
    names = {
        row["source_name"]
        for row in read_scrape_requests(folder)
        if row["force_refresh"]
    }
    collector.state.clear()
    collector.scrape([name for name in names if not collector.refusal(name)], RUN_TIME)
    assert collector.added
    assert_same_rows(
        collect_rows(scraping.forced_refresh(spark, folder)), collector.additions()
    )


def test_update_check(spark, folder):
    collector = Collector(folder)

    def build_expected_row(name):
        result, head_hash = collector.check(name, RUN_TIME)
        return dict(
            source_name=name,
            result=result,
            has_update=result in ("first_seen", "changed"),
            head_hash=head_hash,
            last_checked_at=collector.remembered(name, "last_checked_at"),
        )

    assert_same_rows(
        collect_rows(scraping.update_check(spark, folder)),
        map(build_expected_row, collector.active),
    )


def test_check_by_source_name(spark, awkward_folder):
    collector = Collector(awkward_folder)
    requests = read_rows(awkward_folder, "run_requests")

    def build_expected_row(name):
        skip_reason = collector.refusal(name, unset_counts=True)
        result, head_hash = (
            (skip_reason, None) if skip_reason else collector.check(name, RUN_TIME)
        )
        has_update = result in ("first_seen", "changed")
        return dict(
            source_name=name, result=result, has_update=has_update, head_hash=head_hash
        )

    names = {row["source_name"] for row in requests if row["command"] == "check"}
    assert_same_rows(
        collect_rows(scraping.requested_check(spark, awkward_folder)),
        map(build_expected_row, names),
    )


def test_single_monitor_cycle(spark, folder):
    collector = Collector(folder)
    results = {name: collector.check(name, RUN_TIME)[0] for name in collector.active}
    updated_sources = [
        name for name, result in results.items() if result in ("first_seen", "changed")
    ]
    parsed_sources = collector.scrape(
        [name for name in updated_sources if not collector.refusal(name)], RUN_TIME
    )
    expected = [
        dict(
            source_name=name,
            result=result,
            parsed=name in parsed_sources,
            n_inserted=collector.n_added()[name],
            newest_trade_hash=collector.remembered(
                name, "last_scraped_newest_trade_hash"
            ),
        )
        for name, result in results.items()
    ]
    assert_same_rows(collect_rows(scraping.monitor_cycle(spark, folder)), expected)


def test_resumed_scrape_matches_uninterrupted_run(spark, awkward_folder):
    collector = Collector(awkward_folder)
    collector.scrape(collector.active, RUN_TIME)
    n_before = collector.n_stored()
    n_added = collector.n_added()
    expected = [
        dict(
            source=name,
            n_before=n_before[name],
            n_added=n_added[name],
            n_after=total,
            n_hashes=total,
        )
        for name, total in (n_before + n_added).items()
    ]
    assert_same_rows(
        collect_rows(scraping.scrape_resume(spark, awkward_folder)), expected
    )


def test_backfill_assigns_ids_in_first_seen_order(spark, folder):
    collector = Collector(folder, seeded=False)
    for snapshot in collector.usable:
        collector.store(snapshot, snapshot["fetched_at"])
    trades = collector.additions("scraped_at", "updated_at")
    expected = [
        trade | {"id": trade_id} for trade_id, trade in enumerate(trades, start=1)
    ]
    assert_same_rows(collect_rows(scraping.archive_backfill(spark, folder)), expected)
