"""Command-line interface. Run with `python -m ledgerlake COMMAND` or through `spark-submit`."""

import argparse
import dataclasses
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import defaults, plans
from ledgerlake.jobs import check, loads, repairs, scrape
from ledgerlake.jobs.compaction import run_compaction
from ledgerlake.reports.health import check_store_health
from ledgerlake.runtime import build_session
from ledgerlake.sources import dumps
from ledgerlake.sources.inputs import read_raw_rows, read_table, stream_table
from ledgerlake.sources.store import Store
from ledgerlake.streaming import control, monitor

_Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerlake").setLevel(logging.INFO)
    return options.run(spark or build_session(), options) or 0


def _cmd_init(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create a store, optionally seeded from an existing ledger and state."""
    Store.open(spark, options.store, options.seed)
    if options.seed and not options.in_place:
        run_compaction(spark, options.store)


def _cmd_full(spark: SparkSession, options: argparse.Namespace) -> None:
    """Scrape all active sources, or the named ones."""
    paths = options.input, options.store
    report = scrape.run_scrape(
        spark,
        *paths,
        options.run_time,
        options.sources,
        options.force,
        _build_site_config(options),
    )
    _print_sources(report.sources, "outcome", options)
    print(f"{report.n_added} new trades")


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check all active sources, or the named ones, for new trades without storing any."""
    report = check.run_check(
        spark,
        options.input,
        options.store,
        options.run_time,
        options.sources,
        _build_site_config(options),
    )
    _print_sources(report.sources, "result", options)
    print(f"{report.n_updated} sources with updates")


def _cmd_monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    """Monitor incoming page snapshots until interrupted, then stop after the current batch."""
    query = monitor.start_monitor(
        Store.open(spark, options.store),
        stream_table(spark, options.input, "page_snapshots", max_files_per_batch=None),
        read_table(spark, options.input, "source_registry"),
        None if options.catch_up else options.interval,
        options.full_refresh_interval,
        _build_site_config(options),
    )
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(timeout=1):
            if stop_requested.is_set():
                control.stop_cleanly(query)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _cmd_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill trades from the entire page archive."""
    added_df = scrape.run_backfill(
        spark, options.input, options.store, _build_site_config(options)
    )
    print(f"{added_df.count()} new trades")


def _cmd_replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reprocess quarantined rows with extra header mappings and store those that become valid."""
    store = Store.open(spark, options.store)
    pages_df = _read_page_snapshots(spark, options)
    report = repairs.replay_rejects(
        store, pages_df, _build_site_config(options), options.run_time
    )
    print(f"{report.n_added} new trades")


def _cmd_fill_links(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the ledger's missing form URLs from the page archive."""
    store = Store.open(spark, options.store)
    pages_df = _read_page_snapshots(spark, options)
    report = repairs.fill_form_links(
        store, pages_df, _build_site_config(options), options.run_time
    )
    print(f"{report.n_filled} addresses filled")


def _cmd_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new, valid trades from the raw trade rows."""
    store = Store.open(spark, options.store)
    raw_df = read_raw_rows(spark, options.input)
    added_df = loads.store_raw_rows(
        store, raw_df, options.run_time, _build_site_config(options)
    )
    print(f"{added_df.count()} new trades")


def _cmd_correct(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert trade updates into the ledger."""
    updates_df = read_table(spark, options.input, "trade_updates")
    loads.upsert_trades(Store.open(spark, options.store), updates_df, options.run_time)


def _cmd_health(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check the store's core tables and exit with code 1 if any is missing or unhealthy."""
    health_df = check_store_health(spark, Store(spark, options.store).read_core_table)
    health_df.show()
    return 0 if health_df.filter("not healthy").isEmpty() else 1


def _cmd_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact each table and list the directories that can then be expired."""
    for directory in run_compaction(spark, options.store):
        print(directory)


def _cmd_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the ledger as Parquet partitioned by filing month, or as JSON Lines."""
    write = dumps.write_dump if options.json else dumps.export_by_month
    write(Store(spark, options.store).read_core_table("insider_trades"), options.folder)


def _cmd_import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import a JSON Lines dump into an empty store's ledger."""
    loads.import_dump(Store.open(spark, options.store), options.folder)


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on an input directory, a store or both, and show or write the result."""
    query = plans.catalog()[options.name]
    tables = options.input
    query_kwargs = {}
    if options.store:
        tables = Store(spark, options.store).as_input(options.input)
    if site_param := inspect.signature(query).parameters.get("site"):
        query_kwargs["site"] = _build_site_config(options, site_param.default)
    elif _build_site_config(options) != defaults.DEFAULT_SITE_CONFIG:
        raise SystemExit(f"The query {options.name} takes no site settings.")
    result_df = query(spark, tables, **query_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _read_page_snapshots(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_table(spark, options.input, "page_snapshots")


def _print_sources(
    sources_df: DataFrame, outcome_col: str, options: argparse.Namespace
) -> None:
    """Print each source's outcome if `--sources` is set, otherwise the count per outcome."""
    if options.output:
        sources_df.write.parquet(options.output)
    outcomes_df = sources_df.select("source_name", outcome_col)
    counts_df = sources_df.groupBy(outcome_col).count()
    for label, value in sorted(
        (outcomes_df if options.sources else counts_df).collect()
    ):
        print(f"{label}: {value}")


def _build_site_config(
    options: argparse.Namespace,
    base_config: defaults.SiteConfig = defaults.DEFAULT_SITE_CONFIG,
) -> defaults.SiteConfig:
    overrides = {
        name: getattr(options, name, None) for name in dataclasses.asdict(base_config)
    }
    overrides["extra_headers"] = base_config.extra_headers + tuple(
        overrides["extra_headers"] or ()
    )
    return dataclasses.replace(
        base_config,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _parse_header_mapping(text: str) -> tuple[str, str]:
    header, field = text.rsplit("=", 1)
    return header, field


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "--input": dict(required=True, help="folder of the input tables"),
        "--store": dict(required=True, help="folder of the store"),
        "--run-time": dict(
            type=_parse_timestamp,
            default=datetime.now(UTC),
            help="ISO time; default now",
        ),
        "--sources": dict(
            nargs="+", metavar="NAME", help="default: all active sources"
        ),
        "--force": dict(action="store_true", help="drop the sources' state first"),
        "--seed": dict(
            metavar="FOLDER", help="input folder whose ledger and state to start from"
        ),
        "--in-place": dict(
            action="store_true", help="read the seed where it lies, for now"
        ),
        "--head-rows": dict(
            type=int, help=f"rows a check reads; default {defaults.HEAD_ROWS}"
        ),
        "--base-url": dict(metavar="URL", help="address of the site"),
        "--link-marker": dict(
            dest="form_link_marker", help="what links to a form contain"
        ),
        "--header": dict(
            dest="extra_headers",
            action="append",
            type=_parse_header_mapping,
            metavar="HEADER=FIELD",
        ),
        "--interval": dict(
            type=int, default=defaults.CHECK_INTERVAL_SECONDS, metavar="SECONDS"
        ),
        "--full-refresh-interval": dict(
            type=int, default=defaults.FULL_REFRESH_INTERVAL_SECONDS, metavar="SECONDS"
        ),
        "--catch-up": dict(
            action="store_true", help="handle the pages that have landed, then end"
        ),
        "--json": dict(action="store_true", help="write JSON lines instead of Parquet"),
        "--output": dict(metavar="FOLDER", help="new folder for the result"),
        "folder": dict(help="folder of the export or dump"),
        "name": dict(
            choices=sorted(plans.catalog()), metavar="NAME", help="a query listed below"
        ),
    }
    parsing_flags = "--header --link-marker"
    commands: dict[str, tuple[_Command, str]] = {
        "init": (_cmd_init, "--store --seed --in-place"),
        "full": (
            _cmd_full,
            f"--input --store --run-time --sources --force --output {parsing_flags}",
        ),
        "check": (
            _check,
            "--input --store --run-time --sources --output --head-rows --header",
        ),
        "monitor": (
            _cmd_monitor,
            f"--input --store --interval --full-refresh-interval --catch-up --head-rows {parsing_flags}",
        ),
        "backfill": (_cmd_backfill, f"--input --store {parsing_flags}"),
        "replay": (_cmd_replay, f"--input --store --run-time {parsing_flags}"),
        "fill-links": (_cmd_fill_links, f"--input --store --run-time {parsing_flags}"),
        "load": (_cmd_load, "--input --store --run-time --link-marker"),
        "correct": (_cmd_correct, "--input --store --run-time"),
        "health": (_cmd_health, "--store"),
        "compact": (_cmd_compact, "--store"),
        "export": (_cmd_export, "--store --json folder"),
        "import": (_cmd_import, "--store folder"),
        "query": (
            _cmd_query,
            f"[--input] [--store] --output --base-url {parsing_flags} name",
        ),
    }
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arg_spec) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in arg_spec.split():
            flag = option.strip("[]")
            overrides = {"required": False} if "[" in option else {}
            subparser.add_argument(flag, **options[flag] | overrides)
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}"
        for name, query in plans.catalog().items()
    )
    return parser
