"""HTML table extraction matches the DOM-based reference implementation."""

import pytest

from ledgerlake.operators.pages import usable
from ledgerlake.operators.trade_pages import page_rows, summarize_pages
from ledgerlake.plans import cleaning, extraction
from ledgerlake.sources.inputs import read_snapshots, read_table
from tests.awkward_tables import random_pages
from tests.brute_force import cells, pages
from tests.brute_force import extraction as by_hand
from tests.brute_force.collector import Collector
from tests.brute_force.dom import Document
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    snapshot,
    make_trade_page,
    write_input_folder,
)

STEPS = [
    "locate_trade_table",
    "locate_generic_table",
    "table_headers",
    "header_fields",
    "table_rows",
    "table_cells",
    "generic_table_records",
    "parse_trade_pages",
    "cluster_page_records",
    "rejected_rows",
    "repair_irregular_tables",
]


def assert_step_matches_reference(spark, folder, step):
    expected = [
        {"snapshot_id": page["snapshot_id"], **row}
        for page in read_rows(folder, "page_snapshots")
        for row in getattr(by_hand, step)(page)
    ]
    assert expected
    assert_same_rows(
        collect_rows(getattr(extraction, step)(spark, folder).drop("payload")), expected
    )


@pytest.mark.parametrize("step", STEPS)
def test_step_matches_dom_reference(spark, folder, step):
    assert_step_matches_reference(spark, folder, step)


def test_parses_random_pages_and_unmatched_end_tags(spark, tmp_path):
    malformed_pages = [
        make_trade_page(1, 2).replace("Jo", f"</{name}>Jo")
        for name in ("thead", "th", "b")
    ]
    snapshots = [
        snapshot(*args)
        for args in enumerate([*random_pages(1_500, seed=11), *malformed_pages])
    ]
    assert_step_matches_reference(
        spark,
        write_input_folder(tmp_path, page_snapshots=snapshots),
        "parse_trade_pages",
    )


def test_hashes_match_those_stored_by_previous_runs(spark, sample_folder):
    rows_df = page_rows(usable(read_snapshots(spark, sample_folder)))
    summaries_df = summarize_pages(rows_df, "source_name", "content_hash")
    with_state_df = summaries_df.join(
        read_table(spark, sample_folder, "source_metadata"), "source_name"
    )
    unchanged_df = with_state_df.filter("content_hash = last_content_hash")
    all_match_df = unchanged_df.selectExpr(
        "bool_and(newest_hash = last_scraped_newest_trade_hash)"
    )
    assert all_match_df.first()[0] is True


def test_cap_keeps_first_rows_of_latest_page_per_source(spark, folder):
    expected = [
        dict(source_name=name, place=position, snapshot_id=page["snapshot_id"])
        | by_hand.pick(trade, "row_idx", "hash_id")
        for name, page in Collector(folder).current.items()
        for position, trade in enumerate(pages.of(page).trades[:3], start=1)
    ]
    assert_same_rows(
        collect_rows(extraction.cap_source_rows(spark, folder, cap=3)), expected
    )


def test_saved_files_are_read_back_unchanged(spark, folder):
    expected = [
        dict(
            snapshot_id=page["snapshot_id"],
            n_bytes=len(page["html"].encode()),
            content_hash=cells.sha256(page["html"]),
            n_trades=len(pages.of(page).trades),
            newest_trade_hash=pages.of(page).newest_hash,
        )
        for page in Collector(folder).current.values()
    ]
    assert_same_rows(
        collect_rows(extraction.ingest_html_folder(spark, folder)), expected
    )


def test_form_links(spark, folder):
    records = {row["record_id"]: row for row in read_rows(folder, "raw_trade_rows")}
    expected = [
        dict(
            record_id=record_id,
            ticker_form_url=cells.form_url(row["ticker_href"]),
            link_url=cells.to_absolute_url(
                pages.extract_cell(Document(row["link_html"]).root)["href"]
            ),
        )
        for record_id, row in records.items()
    ]
    assert_same_rows(collect_rows(cleaning.resolve_form_links(spark, folder)), expected)
