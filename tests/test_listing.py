"""Incremental runs read HTML only from new files and from the pages they need."""

import os
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from ledgerlake.defaults import SiteConfig
from ledgerlake.jobs.check import run_check
from ledgerlake.jobs.scrape import run_scrape
from ledgerlake.operators import pages, trade_pages
from ledgerlake.sources.inputs import read_table
from ledgerlake.sources.listing import get_current_listing
from ledgerlake.sources.store import Store
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    append_file,
    collect_rows,
    snapshot,
    make_trade_page,
)


@pytest.fixture
def inputs(tmp_path):
    folder = tmp_path / "landed pages"
    sources = [dict(source_name=name, url_path="/", enabled=True) for name in "ab"]
    append_file(folder, "source_registry", sources)
    append_file(
        folder,
        "page_snapshots",
        [snapshot(1, make_trade_page(1), "a"), snapshot(2, "none", "b")],
    )
    append_file(
        folder,
        "page_snapshots",
        [snapshot(3, make_trade_page(3), "b"), snapshot(4, "", "a")],
    )
    return folder


@pytest.fixture
def store(spark, tmp_path):
    return Store.open(spark, str(tmp_path / "store"))


def page_file(inputs, file_idx):
    return inputs / "page_snapshots.parquet" / f"{file_idx:04d}.parquet"


def corrupt_file(path):
    """Zero out a file, preserving its size and mtime so that only reading it reveals the change."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def get_current_snapshot_ids(store, inputs):
    return dict(
        get_current_listing(store, str(inputs))
        .select("source_name", "snapshot_id")
        .collect()
    )


def test_incremental_scrape_reads_only_new_files_and_selected_pages(
    spark, inputs, store
):
    def scrape(**options):
        report = run_scrape(
            spark, str(inputs), store.root, timestamp_at(days=1), **options
        )
        outcomes = dict(report.sources.select("source_name", "outcome").collect())
        return sorted(row["quantity"] for row in collect_rows(report.added)), outcomes

    assert scrape() == ([1, 3], {"a": "scraped", "b": "scraped"})
    corrupt_file(page_file(inputs, 0))
    late_snapshot = snapshot(6, make_trade_page(6), "b", fetched_at=timestamp_at())
    append_file(
        inputs,
        "page_snapshots",
        [snapshot(5, make_trade_page(5, 1), "a"), late_snapshot],
    )
    assert scrape(sources=["b"], force=True) == ([], {"b": "scraped"})
    corrupt_file(page_file(inputs, 1))
    assert scrape() == ([5], {"a": "scraped", "b": "unchanged"})
    corrupt_file(page_file(inputs, 2))
    assert scrape() == ([], {"a": "unchanged", "b": "unchanged"})


def test_listing_reflects_deleted_and_overwritten_files(inputs, store):
    assert get_current_snapshot_ids(store, inputs) == {"a": 1, "b": 3}
    page_file(inputs, 1).unlink()
    assert get_current_snapshot_ids(store, inputs) == {"a": 1, "b": 2}
    pq.write_table(
        make_arrow_table("page_snapshots", [snapshot(0, "x", "b")]),
        page_file(inputs, 0),
    )
    assert get_current_snapshot_ids(store, inputs) == {"b": 0}


def test_incremental_check_skips_parsing_unchanged_pages(
    spark, inputs, store, monkeypatch
):
    def check(site=SiteConfig()):
        parser_spy.reset_mock()
        results = collect_rows(
            run_check(
                spark, str(inputs), store.root, timestamp_at(days=1), site=site
            ).sources
        )
        parsed_pages = [
            row
            for call in parser_spy.call_args_list
            for row in collect_rows(call.args[0])
        ]
        return results, sorted(row["snapshot_id"] for row in parsed_pages)

    run_scrape(spark, str(inputs), store.root, timestamp_at())
    parser_spy = Mock(wraps=trade_pages.page_rows)
    monkeypatch.setattr(trade_pages, "page_rows", parser_spy)
    first, parsed_ids = check()
    assert parsed_ids == [1, 3] and all(row["head_hash"] for row in first)

    append_file(inputs, "page_snapshots", [snapshot(5, make_trade_page(1), "a")])
    second, parsed_ids = check()
    assert parsed_ids == []
    assert_same_rows(second, first)

    html_with_ad_row = make_trade_page(7).replace(
        "<tbody>", "<tbody><tr><td>ad</td></tr>"
    )
    append_file(inputs, "page_snapshots", [snapshot(6, html_with_ad_row, "b")])
    third, parsed_ids = check()
    assert (
        parsed_ids == [6]
        and len({row["head_hash"] for row in first + third} - {None}) == 3
    )
    fourth, parsed_ids = check(SiteConfig(head_rows=1))
    assert parsed_ids == [5, 6] and sorted(row["result"] for row in fourth) == [
        "no_rows",
        "unchanged",
    ]


def test_without_store_reads_older_html_only_if_latest_page_is_empty(
    spark, inputs, monkeypatch
):
    mostly_empty = [snapshot(n, "old" if n < 12 else "", "c") for n in range(10, 40)]
    append_file(inputs, "page_snapshots", mostly_empty)
    hash_spy = Mock(wraps=pages.with_content_hash)
    monkeypatch.setattr(pages, "with_content_hash", hash_spy)
    latest_df = pages.get_latest_page_metadata(
        read_table(spark, str(inputs), "page_snapshots")
    )
    assert dict(latest_df.select("source_name", "snapshot_id").collect()) == {
        "a": 1,
        "b": 3,
        "c": 11,
    }
    ids_per_call = [
        {row["snapshot_id"] for row in collect_rows(call.args[0])}
        for call in hash_spy.call_args_list
    ]
    assert ids_per_call[0] == {3, 4, 39} and not any(2 in ids for ids in ids_per_call)
