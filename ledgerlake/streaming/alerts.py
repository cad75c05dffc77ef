"""Streams that keep alert tables up to date. Late data is never dropped.

Deduplication state is kept in the store's tables rather than in streaming state, which
would grow unbounded in executor memory without a watermark.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.fetches import has_failed, is_rate_limited
from ledgerlake.functions.times import (
    SECONDS_PER_HOUR,
    period_start,
    utc_date,
    week_start,
)
from ledgerlake.functions.trades import PURCHASE, insider_key
from ledgerlake.operators import records
from ledgerlake.operators.merge import matching, prefilter_by_keys
from ledgerlake.runtime import materialize_with_metrics, repartition_if_small
from ledgerlake.schemas import BOOLEAN, DATE, INT, LONG, STRING, TIMESTAMP, schema
from ledgerlake.sources.store import Store
from ledgerlake.sources.table import Table
from ledgerlake.streaming import control

MIN_FAILURES_FOR_ALERT = 3
MIN_INSIDERS_FOR_ALERT = 2

_ATTEMPTS_SCHEMA = schema(
    attempt_id=LONG, started_at=TIMESTAMP, status=INT, elapsed_ms=INT, day=DATE
)
_FETCH_HEALTH_SCHEMA = schema(
    hour_start=TIMESTAMP,
    n_attempts=LONG,
    n_failed=LONG,
    n_rate_limited=LONG,
    max_elapsed_ms=INT,
    alert=BOOLEAN,
)
_CLUSTER_KEY = ("ticker", "week")
_PURCHASES_SCHEMA = schema(hash_id=STRING, ticker=STRING, week=DATE, insider=STRING)
_CLUSTER_ALERTS_SCHEMA = schema(
    ticker=STRING,
    week=DATE,
    insiders_before=LONG,
    insiders_after=LONG,
    n_new_trades=LONG,
)


def tables(store: Store) -> list[Table]:
    """Return all tables that the alert streams maintain in a store."""
    return [
        fetch_health(store),
        _get_counted_attempts_table(store),
        cluster_alerts(store),
        _get_seen_purchases_table(store),
    ]


def fetch_health(store: Store) -> Table:
    """Return the table of fetch metrics per UTC hour, with an `alert` where most attempts failed."""
    return store.table("fetch_health", _FETCH_HEALTH_SCHEMA, ["hour_start"])


def start_fetch_health(
    store: Store, log: DataFrame, interval_seconds: int | None = None
) -> StreamingQuery:
    """Keep the `fetch_health` table up to date from a stream of the fetch log."""
    attempts = log.select("attempt_id", "started_at", "status", "elapsed_ms")
    handler = partial(count_attempts, store)
    return control.start(store, "health", attempts, handler, interval_seconds)


def filter_uncounted_attempts(store: Store, attempts: DataFrame) -> DataFrame:
    """Return uncounted attempts. Duplicates are identical, so only their day partitions are read."""
    attempts_with_day = attempts.withColumn("day", utc_date("started_at"))
    days = [day for (day,) in attempts_with_day.select("day").distinct().collect()]
    return _filter_new_rows(
        attempts_with_day,
        _get_counted_attempts_table(store).read().filter(F.col("day").isin(days)),
        "attempt_id",
    )


def count_attempts(store: Store, attempts: DataFrame, label: str) -> None:
    """Add a batch's uncounted attempts to the hourly aggregates."""
    new_attempts = _get_counted_attempts_table(store).append(
        filter_uncounted_attempts(store, attempts), label
    )
    increments = new_attempts.select(
        period_start("started_at", SECONDS_PER_HOUR).alias("hour_start"),
        F.lit(1).alias("n_attempts"),
        has_failed("status").cast("int").alias("n_failed"),
        is_rate_limited("status").cast("int").alias("n_rate_limited"),
        F.col("elapsed_ms").alias("max_elapsed_ms"),
    )
    table = fetch_health(store)
    sums = [
        F.sum(name).alias(name) for name in ("n_attempts", "n_failed", "n_rate_limited")
    ]
    hourly_metrics = (
        increments.unionByName(table.read().drop("alert"))
        .groupBy("hour_start")
        .agg(*sums, F.max("max_elapsed_ms").alias("max_elapsed_ms"))
    )
    n_failed = F.col("n_failed")
    should_alert = (n_failed >= MIN_FAILURES_FOR_ALERT) & (
        n_failed * 2 > F.col("n_attempts")
    )
    table.replace(hourly_metrics.withColumn("alert", should_alert), label)


def cluster_alerts(store: Store) -> Table:
    """Return the table of tickers and weeks where new purchases formed or grew an insider cluster."""
    return store.table("cluster_alerts", _CLUSTER_ALERTS_SCHEMA, _CLUSTER_KEY)


def start_cluster_alerts(
    store: Store, raw_rows: DataFrame, interval_seconds: int | None = None
) -> StreamingQuery:
    """Keep the `cluster_alerts` table up to date from a stream of raw trade rows."""
    handler = partial(alert_on_purchases, store)
    return control.start(store, "clusters", raw_rows, handler, interval_seconds)


def alert_on_purchases(store: Store, raw_rows: DataFrame, label: str) -> None:
    """Recompute alerts for each ticker and week where the batch has purchases not in the ledger."""
    trades = records.valid(records.prepare_raw_trades(repartition_if_small(raw_rows)))
    purchases, metrics = materialize_with_metrics(
        _select_purchases(trades).dropDuplicates(["hash_id"]),
        first_day=F.unix_date(F.min("week")),
        last_day=F.unix_date(F.max("week")) + 6,
    )
    ledger = store.ledger.pinned()
    seen_table = _get_seen_purchases_table(store)
    existing_ids = [
        table.matching(purchases, metrics.n_rows).select("hash_id")
        for table in (ledger, seen_table)
    ]
    inserted = seen_table.append(
        purchases.join(existing_ids[0].union(existing_ids[1]), "hash_id", "left_anti"),
        label,
    )
    date_range = [
        F.date_from_unix_date(F.lit(day))
        for day in (metrics.first_day, metrics.last_day)
    ]
    trades_in_range = ledger.read().filter(F.col("trade_date").between(*date_range))

    # A purchase first seen by this stream counts as new even after another job adds it to the ledger.
    new_purchases = matching(seen_table.read(), inserted, _CLUSTER_KEY)
    prior_purchases = matching(
        _select_purchases(trades_in_range), inserted, _CLUSTER_KEY
    ).join(new_purchases, ["hash_id", *_CLUSTER_KEY], "anti")
    all_purchases = new_purchases.withColumn("is_new", F.lit(True)).unionByName(
        prior_purchases.withColumn("is_new", F.lit(False))
    )
    insiders = all_purchases.groupBy(*_CLUSTER_KEY, "insider").agg(
        F.bool_and("is_new").alias("is_newcomer"), F.count_if("is_new").alias("n_new")
    )
    clusters = insiders.groupBy(*_CLUSTER_KEY).agg(
        F.count_if(~F.col("is_newcomer")).alias("insiders_before"),
        F.count("*").alias("insiders_after"),
        F.sum("n_new").alias("n_new_trades"),
    )
    cluster_size = F.col("insiders_after")
    alerts = clusters.filter(
        (cluster_size >= MIN_INSIDERS_FOR_ALERT)
        & (cluster_size > F.col("insiders_before"))
    )
    cluster_alerts(store).patch(alerts, label)


def _select_purchases(trades: DataFrame) -> DataFrame:
    purchases = trades.filter(F.col("trade_type") == PURCHASE)
    return purchases.select(
        "hash_id", "ticker", week_start("trade_date").alias("week"), insider_key()
    )


def _filter_new_rows(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    return df.dropDuplicates([key]).join(
        prefilter_by_keys(existing_df, df, [key]), key, "left_anti"
    )


def _get_counted_attempts_table(store: Store) -> Table:
    key = ["attempt_id"]
    return store.table(
        "counted_attempts", _ATTEMPTS_SCHEMA, key, sort_by=key, partition_by=["day"]
    )


def _get_seen_purchases_table(store: Store) -> Table:
    layout = dict(bucket_by="hash_id", sort_by=["week", "ticker"])
    return store.table("noticed_purchases", _PURCHASES_SCHEMA, ["hash_id"], **layout)
