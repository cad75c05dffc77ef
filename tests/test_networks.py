"""Graph jobs match references based on pairwise comparison, graph traversal and power iteration."""

import random
from collections import Counter, defaultdict

import pytest

from ledgerlake.operators import graphs
from ledgerlake.plans import trading
from ledgerlake.reports import networks
from tests.brute_force import cells
from tests.support import (
    assert_same_rows,
    make_input_df,
    read_rows,
    collect_rows,
    make_stored_trade,
)


def find_reachable(start, nodes, are_linked):
    visited, stack = {start}, [start]
    while stack:
        node = stack.pop()
        discovered = {
            other for other in nodes if other not in visited and are_linked(node, other)
        }
        visited |= discovered
        stack += discovered
    return visited


def are_one_spelling(one, other):
    a, b = (
        cells.clean(name.lower().replace(".", "").replace(",", "")) or ""
        for name in (one, other)
    )
    if a == b or min(len(a), len(b)) < 8:
        return a == b
    diff_idx = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return (
        a[diff_idx + 1 :] in (b[diff_idx:], b[diff_idx + 1 :])
        or a[diff_idx:] == b[diff_idx + 1 :]
    )


def reference_name_groups(ledger):
    counts_by_ticker = defaultdict(Counter)
    for trade in ledger:
        counts_by_ticker[trade["ticker"]][trade["insider_name"]] += 1
    for ticker, name_counts in counts_by_ticker.items():
        for name in name_counts:
            group = find_reachable(name, name_counts, are_one_spelling)
            yield dict(
                ticker=ticker,
                insider_name=name,
                canonical_name=max(sorted(group), key=name_counts.get),
                n_spellings=len(group),
                n_trades=sum(map(name_counts.get, group)),
            )


def test_name_groups(spark, folder):
    expected = reference_name_groups(read_rows(folder, "insider_trades"))
    assert_same_rows(collect_rows(trading.insider_name_groups(spark, folder)), expected)


def test_name_groups_match_typos_transitively(spark):
    rng = random.Random(3)
    names = [
        "name" + "".join(rng.choices("ab😀", k=rng.randrange(2, 7))) for _ in range(120)
    ]
    ledger = [
        make_stored_trade(n, insider_name=name, ticker=rng.choice("AB"))
        for n, name in enumerate(names)
    ]
    result_df = networks.group_name_variants(
        make_input_df(spark, "insider_trades", ledger)
    )
    assert_same_rows(collect_rows(result_df), reference_name_groups(ledger))


def test_company_groups(spark, folder):
    insiders = defaultdict(set)
    for trade in read_rows(folder, "insider_trades"):
        insiders[trade["ticker"]].add(trade["insider_name"].lower())

    def build_expected_row(ticker):
        group = find_reachable(
            ticker, insiders, lambda one, other: insiders[one] & insiders[other]
        )
        group_insiders = set().union(*map(insiders.get, group))
        return dict(
            ticker=ticker,
            group_ticker=min(group),
            n_tickers=len(group),
            n_insiders=len(group_insiders),
        )

    assert_same_rows(
        collect_rows(trading.linked_company_groups(spark, folder)),
        map(build_expected_row, insiders),
    )


def test_connected_components_span_long_chains(spark):
    chain_df = spark.range(2_000).selectExpr(
        "id as link", "explode(array(id, id + 1)) as node"
    )
    components = collect_rows(graphs.connected_groups(chain_df.filter("link != 1500")))
    assert sorted(Counter(row["group"] for row in components).values()) == [500, 1501]


@pytest.mark.parametrize("edges_per_shard", [graphs.EDGES_PER_SHARD, 5])
def test_page_rank(spark, sample_folder, monkeypatch, edges_per_shard):
    monkeypatch.setattr(graphs, "EDGES_PER_SHARD", edges_per_shard)
    adjacency = defaultdict(set)
    for trade in read_rows(sample_folder, "insider_trades"):
        insider_node = ("insider", trade["insider_name"].lower())
        ticker_node = ("ticker", trade["ticker"])
        adjacency[insider_node].add(ticker_node)
        adjacency[ticker_node].add(insider_node)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }
    expected = [
        dict(kind=n[0], name=n[1], degree=len(adjacency[n]), score=scores[n])
        for n in adjacency
    ]
    result_df = trading.insider_network_rank(spark, sample_folder)
    assert_same_rows(collect_rows(result_df), expected, tolerance=1e-10)


def test_set_cover_is_minimal_for_cyclic_overlaps(spark):
    size = 60
    ring_df = spark.range(size).selectExpr(
        "id as holder",
        "3 as size",
        f"explode(transform(sequence(0, 2), n -> (id + n) % {size})) as item",
    )
    selected = [
        row["holder"] for row in collect_rows(graphs.minimal_set_cover(ring_df))
    ]
    cover_counts = Counter(
        (set_id + offset) % size for set_id in selected for offset in range(3)
    )
    assert len(cover_counts) == size
    assert all(
        any(cover_counts[(set_id + offset) % size] == 1 for offset in range(3))
        for set_id in selected
    )
