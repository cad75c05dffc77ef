"""End-to-end CLI tests covering the store lifecycle."""

import pytest

from ledgerlake.cli import main
from ledgerlake.sources import dumps
from ledgerlake.sources.store import Store
from tests.support import (
    timestamp_at,
    snapshot,
    make_stored_trade,
    make_trade_page,
    write_input_folder,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@` to `tmp_path` and returns the exit code and stdout."""
    write_input_folder(
        tmp_path / "in",
        source_registry=[dict(source_name="feed", url_path="/feed", enabled=True)],
        page_snapshots=[
            snapshot(1, make_trade_page(1)),
            snapshot(2, make_trade_page(3, 2)),
        ],
        insider_trades=[make_stored_trade(1)],
        trade_updates=[
            make_stored_trade(1, update_id=1, issued_at=timestamp_at(), title="CEO")
        ],
    )

    def run_command(command_line):
        exit_code = main(
            [arg.replace("@", f"{tmp_path}/") for arg in command_line.split()], spark
        )
        return exit_code, capsys.readouterr().out.strip()

    return run_command


def test_store_lifecycle_from_init_to_monitor(spark, tmp_path, run):
    assert run("health --store @store")[0] == 1
    assert not (tmp_path / "store").exists()
    run("init --store @store --seed @in")
    assert run("check --input @in --store @store") == (
        0,
        "first_seen: 1\n1 sources with updates",
    )
    assert run("full --input @in --store @store --sources feed fead") == (
        0,
        "fead: unknown\nfeed: scraped\n2 new trades",
    )
    assert "2024-06-03" in run("query latest_trade_per_source --store @store")[1]
    assert "2024-06-03" not in run("query latest_trade_per_source --input @in")[1]
    run("query ledger_source_counts --store @store --input @in --output @counts")
    assert spark.read.parquet(f"{tmp_path}/counts").first()["n_trades"] == 3
    run("monitor --input @in --store @store --catch-up")
    assert Store(spark, f"{tmp_path}/store").ledger.read().count() == 4
    assert run("health --store @store")[0] == 0


def test_corrections_persist_through_compaction_export_and_import(spark, tmp_path, run):
    run("init --store @store --seed @in")
    run("correct --input @in --store @store --run-time 2024-07-01")
    ledger = Store(spark, f"{tmp_path}/store").ledger
    dirs_to_compact = ledger.live_folders()
    assert len(dirs_to_compact) == 2 and {*dirs_to_compact} <= {
        *run("compact --store @store")[1].split()
    }
    run("export --store @store --json @dump")
    run("import --store @moved @dump")
    run("export --store @moved @published")
    assert [
        row["title"]
        for row in dumps.read_export(spark, f"{tmp_path}/published").collect()
    ] == ["CEO"]


def test_runs_query_by_name(run):
    assert "http://screener" in run("query fetch_plan --input @in")[1]
    assert (
        "http://copy"
        in run("query fetch_plan --input @in --base-url http://copy.example")[1]
    )
    with pytest.raises(SystemExit, match="no site settings"):
        run("query sources_due --input @in --base-url http://copy.example")


def test_jobs_apply_site_settings(spark, tmp_path, run):
    ticker_link = '<a href="/secform4?form4url=http://forms.example/1">ABC</a>'
    page_with_ad = make_trade_page(1).replace("<tbody>", "<tbody><tr><td>ad</td></tr>")
    write_input_folder(
        tmp_path / "new",
        source_registry=[dict(source_name="feed", url_path="/feed", enabled=True)],
        page_snapshots=[
            snapshot(
                1, page_with_ad.replace("Ticker", "Symbol").replace("ABC", ticker_link)
            )
        ],
    )
    job_args = "--input @new --store @store"
    header_arg = "--header Symbol=ticker"
    assert run(f"check {job_args} {header_arg} --head-rows 1")[1].startswith(
        "no_rows: 1"
    )
    assert run(f"check {job_args} {header_arg}")[1].startswith("changed: 1")
    assert run(f"full {job_args}")[1].endswith("0 new trades")
    assert run(f"replay {job_args} {header_arg}")[1] == "1 new trades"
    assert run(f"fill-links {job_args} {header_arg}")[1] == "0 addresses filled"
    assert (
        run(f"fill-links {job_args} {header_arg} --link-marker form4url=")[1]
        == "1 addresses filled"
    )
    stored_trade = Store(spark, f"{tmp_path}/store").ledger.read().first()
    assert stored_trade["form_url"] == "http://forms.example/1"
