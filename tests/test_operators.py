"""Tests for the generic operators: ordered scans, lookups, filters, table extraction and HTML recovery."""

import random
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import markup
from ledgerlake.operators import merge, salvage, tables
from ledgerlake.operators.ordered import Ordered, exact_medians
from ledgerlake.plans import extraction
from ledgerlake.reports.ledger import screen_table
from tests.brute_force import pages
from tests.support import (
    make_input_df,
    read_rows,
    collect_rows,
    snapshot,
    make_stored_trade,
)


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(4)
    keys = rng.choices(["hot", "a", "m", "z", "lonely"], [60, 15, 15, 15, 1], k=400)
    return [
        (key, time, rng.choice([None] * 20 + [1, 5])) for time, key in enumerate(keys)
    ]


def test_scans_carry_values_across_partitions(spark, like_a_cluster, skewed_rows):
    df = spark.createDataFrame(skewed_rows[::-1], "key string, time int, value int")
    ordered = Ordered.of(df, ["key"], ["time"])
    assert not ordered.is_one_slice and ordered.sliced.rdd.getNumPartitions() == 8
    scanned = ordered.with_previous(previous=F.col("value")).with_total_before(
        total=F.col("value")
    )

    expected, last_values, totals = [], {}, Counter()
    for key, time, value in skewed_rows:
        expected.append((key, time, value, last_values.get(key), totals[key]))
        last_values[key], totals[key] = value or last_values.get(key), totals[key] + (
            value or 0
        )
    assert (
        list(
            map(
                tuple,
                scanned.rows.select("key", "time", "value", "previous", "total")
                .orderBy("time")
                .collect(),
            )
        )
        == expected
    )


def test_exact_medians(spark, like_a_cluster, skewed_rows):
    values_by_key = defaultdict(list)
    for key, time, _ in skewed_rows:
        values_by_key[key].append(time % 37 / 4)
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    medians_df = exact_medians(
        spark.createDataFrame(rows, "key string, value double"), ["key"], "value"
    )
    assert set(map(tuple, medians_df.collect())) == {
        (key, len(values), median(values)) for key, values in values_by_key.items()
    }


def test_prefilter_is_skipped_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 3)
    at_limit_df = spark.range(0, 9, 4)
    over_limit_df = spark.range(0, 9, 2)
    assert [
        merge.prefilter_by_keys(spark.range(9), df, ["id"]).count()
        for df in (at_limit_df, over_limit_df)
    ] == [3, 9]
    assert [
        merge.matching(spark.range(9), df, ["id"]).count()
        for df in (at_limit_df, over_limit_df)
    ] == [3, 5]


@pytest.mark.parametrize(
    "conditions, ids",
    [
        ({}, [4, 3, 2]),
        ({"price": 2.5, "ticker": "ABC"}, [1]),
        ({"price": (">", 2.5)}, [4]),
        ({"price": ("IS", None)}, [2]),
        ({"title": ("like", "%ceo%")}, [4]),
    ],
)
def test_screen_table_applies_filters(spark, conditions, ids):
    prices = {2: None, 3: float("nan")}
    rows = [
        make_stored_trade(trade_id, price=price) for trade_id, price in prices.items()
    ]
    rows += [make_stored_trade(1), make_stored_trade(4, price=9.0, title="Pres, CEO")]
    result_df = screen_table(
        make_input_df(spark, "insider_trades", rows),
        ["id"],
        conditions,
        [F.desc("id")],
        3,
    )
    assert collect_rows(result_df) == [{"id": trade_id} for trade_id in ids]


def test_screen_table_rejects_unknown_operators(spark):
    with pytest.raises(ValueError, match="Unknown comparison"):
        screen_table(spark.range(1), conditions={"id": ("~", 1)})


def test_extracts_table_records_with_custom_rules(spark):
    html = (
        "<table><tr><th>Other<tr><td>no</table>"
        "<table data-kind=fruit><tr><th>Fruit name<th>Price"
        "<tr><td><a href=/fig>Fig</a><td>3<tr><td>Nut<td>4</table>"
    )
    page_df = make_input_df(spark, "page_snapshots", [snapshot(1, html)])

    def extract_records(**options):
        records_df = tables.extract_table_records(
            page_df, {"data-kind": "fruit"}, {"NAME": "fruit"}, **options
        )
        return [row["record"] for row in records_df.select("record").collect()]

    def get_first_href(_, cells):
        return markup.link_target(markup.first_link(cells[0]))

    assert extract_records() == [
        {"fruit": "Fig", "column_1_price": "3"},
        {"fruit": "Nut", "column_1_price": "4"},
    ]
    assert extract_records(to_record=get_first_href) == ["/fig"]


def test_extracts_table_records_with_custom_tags(spark):
    html = "<Grid id=g><line><label>Qty</label></line><line><cell>3<cellar>0</cell></line></Grid>"
    tags = {"grid": "table", "line": "tr", "label": "th", "cell": "td"}
    page_df = make_input_df(spark, "page_snapshots", [snapshot(1, html)])
    assert tables.extract_table_records(
        page_df, {"id": "g"}, tags=tags
    ).first().record == {"quantity": "3 0"}


def test_recovers_cells_from_nearly_all_malformed_pages(spark, sample_folder):
    broken_pages = read_rows(sample_folder, "broken_pages")
    ids_with_cells = {
        page["page_id"] for page in broken_pages if "</td>" in (page["html"] or "")
    }
    cells_df = extraction.salvage_broken_pages(spark, sample_folder)
    recovered_ids = {
        row["page_id"] for row in collect_rows(cells_df.select("page_id").distinct())
    }
    assert len(recovered_ids & ids_with_cells) >= 0.99 * len(ids_with_cells) > 0


def test_recovers_tables_from_malformed_html(spark):
    # Deliberately malformed HTML, mapped to the tables a human reader would see in it.
    cases = {
        "<table><tr><td><b>a<i>b</b></td></i><td>c</span></th></td></tr></table>": [
            [["a b", "c"]]
        ],
        "<table><tr><td class=x<td>b</td<td>c</td></tr></table>": [[[None, "b", "c"]]],
        '<table><tr><td><a href="/x>a</a></td><td title="t">b</td></tr></table>': [
            [["a", "b"]]
        ],
        "<table><tr><td>a<!-- never closed </td><td>b</td></tr></table>": [
            [["a", "b"]]
        ],
        "<table><td>a</td></tr><td>b<form><tr><td>c</form></table>": [
            [["a"], ["b"], ["c"]]
        ],
        "<td>a</table><tr><td>b<table><tr><td>c</table>d": [
            [["a"]],
            [["b d"]],
            [["c"]],
        ],
        "<table><tr><td>R&amp D &#8364 5 &nbs; &#x<td>cut <a hre": [
            [["R& D € 5 &nbs; &#x", "cut"]]
        ],
    }
    cells_df = salvage.salvage_cells(
        make_input_df(
            spark, "page_snapshots", [snapshot(*args) for args in enumerate(cases)]
        )
    )
    expected = {
        (snapshot_id, table_idx, row_idx, col_idx, text)
        for snapshot_id, expected_tables in enumerate(cases.values())
        for table_idx, table in enumerate(expected_tables)
        for row_idx, row in enumerate(table)
        for col_idx, text in enumerate(row)
    }
    assert (
        set(
            map(
                tuple,
                cells_df.select(
                    "snapshot_id", "table_idx", "row_idx", "col_idx", "text"
                ).collect(),
            )
        )
        == expected
    )


def test_recovery_preserves_all_cells_of_regular_pages(spark, sample_folder):
    cells = [
        (page["snapshot_id"], cell)
        for page in read_rows(sample_folder, "page_snapshots")
        for cell in pages.read(page["html"]).document.root.all("td", "th")
    ]
    leaf_cell_counts = Counter(
        (
            snapshot_id,
            cell.name == "th",
            pages.extract_cell(cell)["text"],
            pages.extract_cell(cell)["href"],
        )
        for snapshot_id, cell in cells
        if not cell.first("table")
    )
    result = collect_rows(extraction.recover_tag_soup(spark, sample_folder))
    assert len(result) == len(cells)
    assert leaf_cell_counts <= Counter(
        (row["snapshot_id"], row["is_header"], row["text"], row["href"])
        for row in result
    )
