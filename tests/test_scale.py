"""Tests for query plan and expression properties that only matter or fail at scale."""

import re
import time

import pytest
from pyspark.sql import functions as F

from ledgerlake import files, runtime
from ledgerlake.jobs.selection import select
from ledgerlake.operators import merge, salvage, tables, trade_pages
from ledgerlake.operators.pages import Choice
from ledgerlake.plans import extraction, trading
from ledgerlake.sources.inputs import read_table
from ledgerlake.sources.store import Store
from tests.support import make_input_df, snapshot, make_trade_page, write_input_folder


def test_parsing_uses_no_shuffle_or_python_udf(spark, sample_folder, plan_of):
    plan = plan_of(
        trade_pages.parse_trades(read_table(spark, sample_folder, "page_snapshots"))
    )
    assert not re.search("Exchange|EvalPython|MapIn(Arrow|Pandas)", plan)


def test_filters_on_parsed_columns_do_not_reparse(spark, sample_folder, plan_of):
    pages_df = read_table(spark, sample_folder, "page_snapshots")
    for parsed_df, condition in (
        (tables.extract_trade_tables(pages_df), "array_contains(fields, 'ticker')"),
        (trade_pages.page_rows(pages_df), "ticker = 'ABC' and rule = 'id'"),
    ):
        assert plan_of(parsed_df.where(condition)).count("regexp") == plan_of(
            parsed_df
        ).count("regexp")


def test_current_page_selection_does_not_read_html(
    spark, sample_folder, tmp_path, plan_of
):
    names = ["latest_filings", "latest_sales"]
    current_df = select(
        Store.open(spark, str(tmp_path)), sample_folder, names, True
    ).current
    assert (
        sorted(name for (name,) in current_df.select("source_name").collect()) == names
    )
    assert "html" not in plan_of(current_df, "formatted")


def test_unselected_pages_are_filtered_before_shuffle(
    spark, sample_folder, tmp_path, plan_of
):
    selection = select(
        Store.open(spark, str(tmp_path)), sample_folder, None, unset_counts=False
    )
    fetched_df = Choice.of(selection.current).fetch(selection.snapshots)
    above_join, below_join = plan_of(fetched_df).split("BroadcastHashJoin", 1)
    assert (
        "Exchange" in above_join
        and "Exchange" not in below_join.partition("FileScan")[0]
    )
    assert (
        "In(snapshot_id"
        in re.search("PushedFilters: (.*)", plan_of(fetched_df, "formatted"))[1]
    )


def test_release_materialized_deletes_only_its_own_files(spark, sample_folder):
    source_df = read_table(spark, sample_folder, "source_registry")
    materialized_df = runtime.materialize_sized(source_df)
    (file,) = materialized_df.inputFiles()
    runtime.release_materialized(source_df, materialized_df.select("*"))
    assert materialized_df.count() == source_df.count()
    runtime.release_materialized(materialized_df)
    assert not files.exists(spark, file)


@pytest.mark.parametrize("max_broadcast_keys", [0, merge.MAX_BROADCAST_KEYS])
def test_archive_parsing_does_not_rehash_or_sort_html(
    spark, sample_folder, plan_of, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    with runtime.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        parsed_df = trade_pages.parse_archive_rows(
            read_table(spark, sample_folder, "page_snapshots")
        )
        plan = plan_of(parsed_df.select("snapshot_id", "content_hash", "ticker"))
    assert "Sort" not in plan and "sha2" not in plan and plan.count("FileScan") == 1


def test_small_key_filter_is_pushed_down_to_scan(spark, sample_folder, plan_of):
    keys_df = spark.range(3).selectExpr("string(id) as hash_id")
    ledger_df = read_table(spark, sample_folder, "insider_trades")
    plan = plan_of(
        merge.prefilter_by_keys(ledger_df, keys_df, ["hash_id"]), "formatted"
    )
    assert "In(hash_id, [0,1,2])" in re.search("PushedFilters: (.*)", plan)[1]


def test_salvage_scales_linearly_with_nested_tables(spark):
    def time_salvage(n_tables):
        html = "<table><tr><td>a" * n_tables + "</table>" * n_tables
        cells_df = salvage.salvage_cells(
            make_input_df(spark, "page_snapshots", [snapshot(1, html)])
        )
        start_time = time.perf_counter()
        assert cells_df.select("table_idx").distinct().count() == n_tables
        return time.perf_counter() - start_time

    time_salvage(4_000)
    assert time_salvage(32_000) < 16 * time_salvage(4_000)


def test_ledger_screen_pushes_down_filters_and_prunes_columns(
    spark, sample_folder, plan_of
):
    plan = plan_of(trading.ledger_screen(spark, sample_folder), "formatted")
    pushed_filters = re.search("PushedFilters: (.*)", plan)[1]
    assert all(
        fragment in pushed_filters
        for fragment in ("trade_type,P", "2024-01-01", "price,5.0", "value,25000")
    )
    assert "title" not in re.search("ReadSchema: (.*)", plan)[1]
    assert "TakeOrderedAndProject" in plan


def test_weekly_top_trades_are_limited_before_shuffle(spark, sample_folder, plan_of):
    plan = plan_of(trading.top_officer_trades(spark, sample_folder))
    assert re.search("Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_skew_safe_join_splits_skewed_partition(spark, plan_of):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, -1, id) as key"
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with runtime.settings(spark, skew_conf):
        joined_df = merge.skew_safe_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in plan_of(joined_df)


def test_large_and_adversarial_pages_are_fully_parsed(spark, tmp_path):
    large_html = make_trade_page(*range(3_000))
    nested_html = large_html.replace(
        "Doe Jo", "<table><tr><td>Doe Jo</td></tr></table>"
    )
    # Synthetic fillers designed to trigger deep recursion or catastrophic backtracking in a regex.
    fillers = [
        "&",
        "<",
        " ",
        "<b>",
        "<br>",
        "</table>",
        "<i a='>'>",
        "&amp;",
        "<!---->",
    ]
    adversarial_pages = [
        make_trade_page(1).replace("Doe", f"{filler * 20_000}Doe")
        for filler in fillers
        if "table" not in filler
    ]
    adversarial_pages += [
        filler * 20_000 + " " + make_trade_page(1) for filler in fillers
    ]
    snapshots = [
        snapshot(*args)
        for args in enumerate([large_html, nested_html, *adversarial_pages])
    ]
    trades_df = extraction.parse_trade_pages(
        spark, write_input_folder(tmp_path, page_snapshots=snapshots)
    )
    counts = sorted(trades_df.groupBy("snapshot_id").count().collect())
    assert [count for _, count in counts] == [3_000] * 2 + [1] * len(adversarial_pages)


def test_handles_many_headers_when_layout_table_is_misdetected(spark):
    rows_html = "".join(f"<tr><td>{i}<td>same" for i in range(15_000))
    page_df = make_input_df(
        spark,
        "page_snapshots",
        [snapshot(1, f"<table class=tinytable><tr><td><table>{rows_html}")],
    )
    fields = (
        tables.extract_trade_tables(page_df).select(F.slice("fields", 2, 3)).first()[0]
    )
    assert fields == ["column_1_0", "column_30000_same", "column_3_1"]


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(spark)
