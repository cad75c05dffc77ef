"""Page archive reports match pure-Python reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations
from operator import itemgetter

from ledgerlake.plans import history
from ledgerlake.reports import coverage
from tests.brute_force import cells, pages
from tests.brute_force.archive import (
    group_by,
    neighbours,
    get_trade_occurrences,
    trades_by_source,
)
from tests.brute_force.collector import Collector
from tests.brute_force.extraction import pick, rejected_rows
from tests.support import assert_same_rows, collect_rows


def test_trade_diffs(spark, folder):
    def diff(previous, current):
        old = pages.of(previous).hashes
        new = pages.of(current).hashes
        return pick(current, "snapshot_id", "source_name") | dict(
            previous_id=previous["snapshot_id"],
            n_added=len(new - old),
            n_dropped=len(old - new),
            n_shared=len(old & new),
            possible_gap=bool(old and new and not old & new),
        )

    expected = [diff(*pair) for pair in neighbours(folder)]
    assert_same_rows(
        collect_rows(history.snapshot_trade_diffs(spark, folder)), expected
    )


def test_detector_accuracy(spark, folder):
    def evaluate_pair(previous, current):
        old, new = pages.of(previous), pages.of(current)
        has_new = bool(new.hashes - old.hashes)
        head_changed = new.head_hash not in (None, old.head_hash)
        html_changed = previous["html"] != current["html"]
        return (
            True,
            has_new,
            has_new and not head_changed,
            head_changed and not has_new,
            html_changed and not has_new,
        )

    metrics = (
        "n_pairs",
        "n_news",
        "n_check_missed",
        "n_check_false",
        "n_content_false",
    )
    expected = [
        dict(
            zip(metrics, map(sum, zip(*[evaluate_pair(*pair) for pair in pairs]))),
            source_name=name,
        )
        for name, pairs in group_by(
            neighbours(folder), lambda pair: pair[0]["source_name"]
        ).items()
    ]
    assert_same_rows(
        collect_rows(history.change_detector_accuracy(spark, folder)), expected
    )


def test_layout_drift(spark, folder):
    def describe_layout(snapshot, prefix):
        page = pages.of(snapshot)
        layout = dict(
            rule=page.rule, fields="|".join(page.table.fields), trades=len(page.trades)
        )
        return {f"{prefix}_{name}": value for name, value in layout.items()}

    pairs = [
        pick(current, "snapshot_id", "source_name")
        | describe_layout(previous, "old")
        | describe_layout(current, "new")
        for previous, current in neighbours(folder)
    ]
    expected = [
        pair
        for pair in pairs
        if (pair["old_rule"], pair["old_fields"])
        != (pair["new_rule"], pair["new_fields"])
    ]
    assert_same_rows(collect_rows(history.layout_drift(spark, folder)), expected)


def test_reports_headers_without_exact_match(spark, folder):
    columns = [
        snapshot
        | dict(
            header=cells.clean(header.lower()),
            field=field if match_type == "partial" else None,
        )
        for snapshot in Collector(folder).usable
        for header, (field, match_type) in zip(
            pages.of(snapshot).table.headers, pages.of(snapshot).table.matches
        )
        if match_type != "exact"
    ]
    expected = [
        pick(occurrences[0], "header", "field")
        | dict(
            n_columns=len(occurrences),
            n_snapshots=len({row["snapshot_id"] for row in occurrences}),
            n_sources=len({row["source_name"] for row in occurrences}),
            first_seen_at=occurrences[0]["fetched_at"],
        )
        for occurrences in group_by(columns, lambda column: column["header"]).values()
    ]
    assert_same_rows(collect_rows(history.doubtful_headers(spark, folder)), expected)


def test_reject_rates(spark, awkward_folder):
    snapshots = Collector(awkward_folder).usable
    n_rows = Counter(
        page["source_name"] for page in snapshots for _ in pages.of(page).table.rows
    )
    rejects = [
        page | row
        for page in snapshots
        for row in rejected_rows(page)
        if row["row_idx"] >= 0
    ]
    expected = [
        dict(
            source_name=name,
            reason=reason,
            n_rows=len(rows),
            last_seen_at=rows[-1]["fetched_at"],
            share=len(rows) / n_rows[name],
        )
        for (name, reason), rows in group_by(
            rejects, itemgetter("source_name", "reason")
        ).items()
    ]
    assert_same_rows(
        collect_rows(history.reject_rates(spark, awkward_folder)), expected
    )


def test_summarizes_trade_occurrences(spark, folder):
    def summarize(occurrences):
        def count_distinct(name):
            return len({row[name] for row in occurrences} - {None})

        conflicts = [
            name
            for name in ("company_name", "owned", "delta_own", "form_url")
            if count_distinct(name) > 1
        ]
        return dict(
            hash_id=occurrences[0]["hash_id"],
            first_seen_at=occurrences[0]["fetched_at"],
            last_seen_at=occurrences[-1]["fetched_at"],
            first_source=occurrences[0]["source_name"],
            n_snapshots=count_distinct("snapshot_id"),
            n_sources=count_distinct("source_name"),
            conflicts=",".join(conflicts) or None,
        )

    expected = map(
        summarize,
        group_by(get_trade_occurrences(folder), lambda row: row["hash_id"]).values(),
    )
    assert_same_rows(collect_rows(history.trade_sightings(spark, folder)), expected)


def test_source_overlap_is_complete_across_tiles(spark, folder, monkeypatch):
    monkeypatch.setattr(coverage, "SOURCES_PER_TILE", 2)
    expected = [
        dict(
            source_a=a,
            source_b=b,
            n_a=len(trades_a),
            n_b=len(trades_b),
            n_shared=len(trades_a & trades_b),
        )
        | dict(jaccard=len(trades_a & trades_b) / len(trades_a | trades_b))
        for (a, trades_a), (b, trades_b) in combinations(
            sorted(trades_by_source(folder).items()), 2
        )
        if trades_a & trades_b
    ]
    assert_same_rows(collect_rows(history.source_overlap(spark, folder)), expected)


def test_selected_sources_form_minimal_set_cover(spark, folder):
    trades = trades_by_source(folder)
    result = collect_rows(history.covering_sources(spark, folder))

    def get_covered_trades(names):
        return set().union(*[trades[name] for name in names])

    selected = {row["source"] for row in result if row.pop("keep")}
    assert get_covered_trades(selected) == get_covered_trades(trades)
    assert all(
        trades[name] - get_covered_trades(selected - {name}) for name in selected
    )
    expected = [
        dict(
            source=name,
            n_trades=len(hashes),
            n_exclusive=len(hashes - get_covered_trades(trades.keys() - {name})),
        )
        for name, hashes in trades.items()
    ]
    assert_same_rows(result, expected)


def test_lost_trades(spark, folder):
    collector = Collector(folder)
    lost_trades = {
        (row["source_name"], row["hash_id"]): row
        for row in sorted(
            get_trade_occurrences(folder), key=lambda row: -row["snapshot_id"]
        )
        if row["hash_id"] not in collector.known
        and cells.sha256(row["html"])
        == collector.remembered(row["source_name"], "last_content_hash")
    }
    columns = (
        "source_name",
        "hash_id",
        "filing_date",
        "ticker",
        "trade_type",
        "snapshot_id",
    )
    expected = [pick(row, *columns) for row in lost_trades.values()]
    assert expected
    assert_same_rows(collect_rows(history.lost_trade_audit(spark, folder)), expected)


def test_approx_source_yield_is_within_tolerance(spark, folder):
    hashes = defaultdict(list)
    for snapshot in Collector(folder).usable:
        hashes[snapshot["source_name"]] += [
            trade["hash_id"] for trade in pages.of(snapshot).trades
        ]
    result = collect_rows(history.approx_source_yield(spark, folder))
    assert {row["source"]: row["n_rows"] for row in result} == {
        k: len(v) for k, v in hashes.items() if v
    }
    for row in result:
        exact_count = len(set(hashes[row["source"]]))
        assert abs(row["distinct_trades"] - exact_count) <= max(2, 0.05 * exact_count)
        assert 1 <= row["distinct_trades"] <= row["n_rows"]
