"""The models outperform simple baselines on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.models import anomalies, page_changes, segments
from ledgerlake.plans import learning
from ledgerlake.runtime import materialize_with_metrics
from tests.brute_force import pages
from tests.brute_force.archive import neighbours
from tests.brute_force.collector import Collector
from tests.support import (
    timestamp_at,
    make_input_df,
    read_rows,
    collect_rows,
    snapshot,
    make_stored_trade,
)

SHARE_TRADE_TYPES = {
    "buy_share": "P",
    "sell_share": "S",
    "exercise_share": "S+",
    "award_share": "A",
}


def test_trade_type_model_beats_quantity_sign_baseline(spark, sample_folder):
    ledger = {
        trade["id"]: trade for trade in read_rows(sample_folder, "insider_trades")
    }
    counts_by_sign = defaultdict(Counter)
    held_out_ids = set()
    for trade in ledger.values():
        if (
            trade["filing_date"] < learning.FILING_CUT_OFF
            and trade["trade_type"] != "UNK"
        ):
            counts_by_sign[np.sign(trade["quantity"] or 0)][trade["trade_type"]] += 1
        else:
            held_out_ids.add(trade["id"])

    def predict_baseline(row):
        return counts_by_sign[np.sign(ledger[row["id"]]["quantity"] or 0)].most_common(
            1
        )[0][0]

    result = collect_rows(learning.predict_trade_types(spark, sample_folder))
    assert sorted(row["id"] for row in result) == sorted(held_out_ids)
    assert {row["predicted_type"] for row in result} <= set(
        sum(counts_by_sign.values(), Counter())
    )
    labeled = [row for row in result if row["trade_type"] != "UNK"]
    accuracy = mean(row["predicted_type"] == row["trade_type"] for row in labeled)
    assert (
        accuracy
        >= mean(predict_baseline(row) == row["trade_type"] for row in labeled) + 0.05
    )


def test_edge_case_trades_get_predictions_unless_training_set_is_empty(
    spark, awkward_folder
):
    assert (
        learning.predict_trade_types(spark, awkward_folder)
        .filter("predicted_type is null")
        .isEmpty()
    )
    untrained = collect_rows(
        learning.predict_trade_types(spark, awkward_folder, date(2000, 1, 1))
    )
    assert {row["predicted_type"] for row in untrained} == {None}


def test_infers_column_fields_from_cell_values(spark, sample_folder):
    expected = {
        (page["snapshot_id"], col_idx): field if match_type == "exact" else None
        for page in Collector(sample_folder).usable
        if page["fetched_at"] >= learning.FETCH_CUT_OFF
        for col_idx, (field, match_type) in enumerate(pages.of(page).table.matches)
        if any(
            pages.extract_cell(row[col_idx])["text"]
            for row in pages.of(page).table.kept.values()
        )
    }
    result = collect_rows(learning.infer_column_fields(spark, sample_folder))
    assert {
        (row["snapshot_id"], row["col_idx"]): row["known_field"] for row in result
    } == expected
    assert (
        mean(
            row["predicted_field"] == row["known_field"]
            for row in result
            if row["known_field"]
        )
        > 0.95
    )


def test_change_forecasts_beat_base_rate(spark, sample_folder):
    changes = {
        current["snapshot_id"]: previous["html"] != current["html"]
        for previous, current in neighbours(sample_folder)
    }
    result = collect_rows(learning.forecast_page_changes(spark, sample_folder))
    assert all(changes.pop(row["snapshot_id"]) == row["changed"] for row in result)
    base_rate = mean(changes.values())
    brier_score = mean((row["probability"] - row["changed"]) ** 2 for row in result)
    assert brier_score <= 0.85 * mean(
        (base_rate - row["changed"]) ** 2 for row in result
    )


def test_forecasts_in_session_with_observed_metrics(spark):
    df = spark.range(40).selectExpr(
        "id >= 20 as changed", "array(double(id), 1d) as features"
    )
    examples_df, _ = materialize_with_metrics(df)
    forecasts = collect_rows(page_changes.forecast_changes(examples_df, examples_df))
    assert len(forecasts) == 40 and all(0 < row["probability"] < 1 for row in forecasts)
    assert all((row["probability"] > 0.5) == row["changed"] for row in forecasts)


def test_change_features_do_not_leak_current_or_future_pages(spark):
    def get_third_snapshot_features(*htmls):
        snapshots_df = make_input_df(
            spark, "page_snapshots", [snapshot(n, html) for n, html in enumerate(htmls)]
        )
        return (
            page_changes.build_change_examples(snapshots_df)
            .filter("snapshot_id = 2")
            .first()["features"]
        )

    assert get_third_snapshot_features("a", "b", "b") == get_third_snapshot_features(
        "a", "b", "much longer 10:30", "c"
    )


@pytest.mark.parametrize("htmls, probability", [("aaaa", 0.0), ("abcd", 1.0)])
def test_forecasts_with_single_class_training_data(spark, htmls, probability):
    snapshots_df = make_input_df(
        spark, "page_snapshots", [snapshot(*args) for args in enumerate(htmls)]
    )
    examples_df = page_changes.build_change_examples(snapshots_df)
    forecasts = collect_rows(page_changes.forecast_changes(examples_df, examples_df))
    assert {row["probability"] for row in forecasts} == {probability}


def test_forecasts_later_fetches_from_earlier_ones(spark, tmp_path):
    # Synthetic pages: one source changes on every fetch and the other never changes.
    rows = [
        snapshot(2 * day + is_changing, f"page {day * is_changing}")
        | dict(source_name=f"source{is_changing}", fetched_at=timestamp_at(days=day))
        for day in range(12)
        for is_changing in (0, 1)
    ]
    make_input_df(spark, "page_snapshots", rows).write.parquet(
        str(tmp_path / "page_snapshots.parquet")
    )
    forecasts = collect_rows(
        learning.forecast_page_changes(spark, str(tmp_path), timestamp_at(days=10))
    )
    actual = {
        row["snapshot_id"]: (row["changed"], row["probability"] > 0.5)
        for row in forecasts
    }
    assert actual == {
        20: (False, False),
        21: (True, True),
        22: (False, False),
        23: (True, True),
    }


def test_page_models_without_training_data(spark, awkward_folder):
    forecasts = collect_rows(
        learning.forecast_page_changes(spark, awkward_folder, timestamp_at(days=-9))
    )
    assert {row["probability"] for row in forecasts} == {0.5}
    columns = collect_rows(
        learning.infer_column_fields(spark, awkward_folder, timestamp_at(days=-9))
    )
    assert {row["predicted_field"] for row in columns} == {None}


def test_segments_have_low_within_cluster_variance(spark, sample_folder):
    types_by_insider = defaultdict(list)
    for trade in read_rows(sample_folder, "insider_trades"):
        types_by_insider[trade["insider_name"].lower()].append(trade["trade_type"])
    type_shares = {
        name: [
            trade_types.count(code) / len(trade_types)
            for code in SHARE_TRADE_TYPES.values()
        ]
        for name, trade_types in types_by_insider.items()
        if len(trade_types) >= 5
    }
    result = collect_rows(learning.insider_segments(spark, sample_folder))
    assert {
        row["insider"]: [row[share] for share in SHARE_TRADE_TYPES] for row in result
    } == type_shares

    points = np.array([type_shares[row["insider"]] for row in result])
    labels = np.array([row["segment"] for row in result])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_insiders_with_identical_trade_type_shares_get_same_segment(spark):
    ledger_df = make_input_df(
        spark,
        "insider_trades",
        [make_stored_trade(n, insider_name=f"n{n % 2}") for n in range(10)],
    )
    segmented_df = segments.segment_insiders(
        segments.compute_trade_type_shares(ledger_df)
    )
    assert [row["segment"] for row in collect_rows(segmented_df)] == [0, 0]


def test_injected_anomalies_get_highest_scores(spark):
    normal_trades = [
        make_stored_trade(n, value=250.0 + n, insider_name=f"n{n % 4}")
        for n in range(10, 90)
    ]
    routine_large_trades = [
        make_stored_trade(n, value=9e6 + n, insider_name="fund")
        for n in range(100, 120)
    ]
    outliers = {
        "size_score": make_stored_trade(1, insider_name="n1", value=9e6),
        "timing_score": make_stored_trade(
            2, insider_name="n2", trade_date=date(2023, 5, 2)
        ),
        "direction_score": make_stored_trade(3, insider_name="n3", quantity=-100),
    }
    ledger_df = make_input_df(
        spark,
        "insider_trades",
        [*normal_trades, *routine_large_trades, *outliers.values()],
    )
    scores = collect_rows(anomalies.score_trades(ledger_df).orderBy(F.desc("score")))
    assert {row["id"] for row in scores[:3]} == {1, 2, 3}
    for score_col, trade in outliers.items():
        assert max(scores, key=lambda row: row[score_col])["id"] == trade["id"]


def test_every_trade_gets_a_finite_score(spark, folder):
    scores = collect_rows(learning.unusual_trade_scores(spark, folder))
    assert sorted(row["id"] for row in scores) == sorted(
        trade["id"] for trade in read_rows(folder, "insider_trades")
    )
    assert all(math.isfinite(row["score"]) for row in scores)
