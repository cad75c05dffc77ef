"""Tests for quarantine replay, form URL backfill, compaction and live store lookups."""

from collections import Counter

from ledgerlake.jobs import repairs
from ledgerlake.operators import trade_pages
from ledgerlake.plans import scraping, upkeep
from ledgerlake.plans.trial import RUN_TIME
from ledgerlake.schemas import LEDGER_COLUMNS
from ledgerlake.sources.inputs import read_table
from ledgerlake.sources.store import Store
from tests.brute_force import extraction, pages
from tests.brute_force.collector import Collector
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_raw_row,
    read_rows,
    collect_rows,
    snapshot,
    make_stored_trade,
    make_trade_page,
    write_input_folder,
)


def trade_hash_for_quantity(quantity):
    return pages.read(make_trade_page(quantity)).newest_hash


def test_replay_reparses_rejects_with_extra_header_mappings(
    spark, sample_folder, monkeypatch
):
    snapshots = sorted(read_rows(sample_folder, "page_snapshots"), key=pages.order)
    quarantined = [
        (
            page,
            [
                row["row_idx"]
                for row in extraction.rejected_rows(page)
                if "miss" in row["reason"]
            ],
        )
        for page in snapshots
    ]
    extra_headers = {
        header.lower(): field for header, field in upkeep.REDESIGNED_SITE.extra_headers
    }
    monkeypatch.setattr(pages, "DICTIONARY", pages.DICTIONARY | extra_headers)
    monkeypatch.setattr(pages, "read", pages.Page)

    outcome_by_hash = {
        row["hash_id"]: "already_stored"
        for row in read_rows(sample_folder, "insider_trades")
    }
    expected = []
    for page, row_indices in (entry for entry in quarantined if entry[1]):
        reasons = {
            row["row_idx"]: row["reason"] for row in extraction.rejected_rows(page)
        }
        hashes = {trade["row_idx"]: trade["hash_id"] for trade in pages.of(page).valid}
        for row_idx in row_indices:
            outcome = (
                "rejected"
                if row_idx in reasons
                else outcome_by_hash.get(hashes[row_idx], "inserted")
            )
            outcome_by_hash.setdefault(hashes.get(row_idx), "repeat")
            result = dict(
                outcome=outcome,
                reason=reasons.get(row_idx),
                hash_id=hashes.get(row_idx),
            )
            expected.append(
                dict(snapshot_id=page["snapshot_id"], row_idx=row_idx, **result)
            )
    assert {"rejected", "already_stored"} <= {row["outcome"] for row in expected}
    assert_same_rows(
        collect_rows(upkeep.replay_rejected_rows(spark, sample_folder)), expected
    )


def test_replay_removes_recovered_rows_from_quarantine_and_is_idempotent(
    spark, tmp_path, like_a_cluster
):
    renamed_header_html = make_trade_page(1, 2, 2, 3).replace("Insider Name", "Filer")
    folder = write_input_folder(
        tmp_path / "input",
        page_snapshots=[
            snapshot(1, "no symbol".join(renamed_header_html.rsplit("ABC", 1))),
            snapshot(2, None),
        ],
        insider_trades=[make_stored_trade(7, hash_id=trade_hash_for_quantity(1))],
    )
    store = Store.open(spark, str(tmp_path / "store"), folder)
    archive_df = read_table(spark, folder, "page_snapshots")
    store.quarantine(trade_pages.rejects(trade_pages.page_rows(archive_df)))

    for outcomes in (
        ["already_stored", "inserted", "repeat", "rejected"],
        ["rejected"],
    ):
        report = repairs.replay_rejects(
            store, archive_df, upkeep.REDESIGNED_SITE, RUN_TIME
        )
        assert [
            row["outcome"] for row in collect_rows(report.rows.orderBy("row_idx"))
        ] == outcomes
        assert report.n_added == outcomes.count("inserted")
        assert {
            row["id"]: row["quantity"] for row in collect_rows(store.ledger.read())
        } == {7: 100, 8: 2}
        reasons = sorted(row["reason"] for row in collect_rows(store.rejects.read()))
        assert reasons == ["missing_ticker", "no_content"]


def test_backfill_fills_only_null_form_urls(spark, tmp_path, like_a_cluster):
    def make_linked_page(url):
        return make_trade_page(1, 2, 3).replace(
            "ABC", f'<a href="/form?form4url={url}">ABC</a>'
        )

    ledger = [
        make_stored_trade(1, hash_id=trade_hash_for_quantity(1)),
        make_stored_trade(2, hash_id=trade_hash_for_quantity(1), form_url=""),
        make_stored_trade(
            3, hash_id=trade_hash_for_quantity(2), form_url="http://kept.example"
        ),
        make_stored_trade(4),
    ]
    archive = [
        snapshot(1, make_linked_page("http://later.example")),
        snapshot(
            2, make_linked_page("http://first.example"), fetched_at=timestamp_at()
        ),
        snapshot(
            3, make_linked_page("ftp://no.example"), fetched_at=timestamp_at(days=-1)
        ),
    ]
    folder = write_input_folder(
        tmp_path / "input", page_snapshots=archive, insider_trades=ledger
    )
    expected_update = dict(form_url="http://first.example", updated_at=RUN_TIME)
    assert collect_rows(upkeep.backfill_form_links(spark, folder)) == [
        dict(id=1, hash_id=trade_hash_for_quantity(1), snapshot_id=2, **expected_update)
    ]

    store = Store.open(spark, str(tmp_path / "store"), folder)
    for run_time, n_filled in ((RUN_TIME, 1), (timestamp_at(days=99), 0)):
        snapshots_df = read_table(spark, folder, "page_snapshots")
        report = repairs.fill_form_links(
            store, snapshots_df, upkeep.ANY_FORM_LINK, run_time
        )
        assert report.n_filled == n_filled
        actual = collect_rows(store.ledger.read().select(*LEDGER_COLUMNS))
        first_row, *unchanged_rows = read_rows(folder, "insider_trades")
        assert_same_rows(actual, [first_row | expected_update, *unchanged_rows])


def test_compaction_reduces_file_count_and_preserves_rows(spark, tmp_path):
    raw_rows = [
        make_raw_row(n, quantity=str(n % 5), ticker=None if n % 4 == 3 else "ABC")
        for n in range(12)
    ]
    folder = write_input_folder(
        tmp_path, raw_trade_rows=raw_rows * 2, insider_trades=[make_stored_trade(1)]
    )
    table_stats = collect_rows(upkeep.compact_store(spark, folder))
    n_files = Counter()
    for row in table_stats:
        assert (
            row["n_rows"]
            == row["n_keys"]
            == {"ledger": 6, "rejects": 3}[row["table_name"]]
        )
        n_files[row["stage"]] += row["n_files"]
    assert len(table_stats) == 6 and n_files["compacted"] < n_files["loaded"]


def test_live_store_lookup_includes_newly_scraped_rows(spark, folder):
    collector = Collector(folder)
    collector.scrape(collector.active, RUN_TIME)
    ledger = sorted(collector.stored, key=lambda row: row["id"]) + collector.added

    def build_expected_row(name):
        source_trades = [row for row in ledger if row["source"] == name]
        latest = max(
            reversed(source_trades), key=lambda row: row["filing_date"], default={}
        )
        state_columns = ("last_scraped_newest_trade_hash", "last_checked_at")
        return dict(
            source_name=name,
            n_trades=len(source_trades),
            n_fresh=sum(row["scraped_at"] == RUN_TIME for row in source_trades),
            latest_filing_date=latest.get("filing_date"),
            latest_hash=latest.get("hash_id"),
            **{column: collector.remembered(name, column) for column in state_columns},
        )

    names = {row["source"] for row in ledger} | collector.state.keys()
    assert_same_rows(
        collect_rows(scraping.live_store_lookup(spark, folder)),
        map(build_expected_row, names),
    )
