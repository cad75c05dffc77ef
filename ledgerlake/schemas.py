"""Schemas for the collector's tables, and column groups shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TRADE_TYPES = dict(
    filing_date=DATE,
    trade_date=DATE,
    ticker=STRING,
    company_name=STRING,
    insider_name=STRING,
    title=STRING,
    trade_type=STRING,
    price=DOUBLE,
    quantity=LONG,
    owned=LONG,
    delta_own=DOUBLE,
    value=DOUBLE,
    form_url=STRING,
    source=STRING,
)
_LEDGER_TYPES = dict(
    id=LONG, hash_id=STRING, **_TRADE_TYPES, scraped_at=TIMESTAMP, updated_at=TIMESTAMP
)
_SOURCE_STATE_TYPES = dict(
    source_name=STRING,
    last_content_hash=STRING,
    last_scraped_newest_trade_hash=STRING,
    last_successful_scrape_at=TIMESTAMP,
    last_checked_at=TIMESTAMP,
)

TRADE_FIELDS = tuple(_TRADE_TYPES)
"""Business columns of a parsed trade, excluding key and audit columns."""

RAW_CELLS = (
    "filing_date",
    "trade_date",
    "ticker",
    "company_name",
    "insider_name",
    "title",
    "trade_type_raw",
    "price",
    "quantity",
    "owned",
    "delta_own",
    "value",
    "ticker_href",
)
"""Raw cell text columns from which a trade is parsed."""

LEDGER_COLUMNS = tuple(_LEDGER_TYPES)
STATE_COLUMNS = tuple(_SOURCE_STATE_TYPES)

PAGE_ORDER = ("fetched_at", "snapshot_id")
"""Pages are ordered by fetch time, not arrival time."""

ROW_ORDER = (*PAGE_ORDER, "row_idx")
UPDATE_ORDER = ("issued_at", "update_id")

INPUT_SCHEMAS = {
    "source_registry": schema(source_name=STRING, url_path=STRING, enabled=BOOLEAN),
    "run_requests": schema(
        run_id=LONG,
        command=STRING,
        source_name=STRING,
        force_refresh=BOOLEAN,
        requested_at=TIMESTAMP,
    ),
    "page_snapshots": schema(
        snapshot_id=LONG,
        source_name=STRING,
        url=STRING,
        fetched_at=TIMESTAMP,
        status=INT,
        html=STRING,
    ),
    "fetch_log": schema(
        attempt_id=LONG,
        request_id=LONG,
        attempt_no=INT,
        source_name=STRING,
        url=STRING,
        started_at=TIMESTAMP,
        elapsed_ms=INT,
        status=INT,
        error_kind=STRING,
        snapshot_id=LONG,
    ),
    "raw_trade_rows": schema(
        record_id=LONG,
        source=STRING,
        scraped_at=TIMESTAMP,
        **dict.fromkeys(RAW_CELLS, STRING),
        link_html=STRING,
    ),
    "insider_trades": schema(**_LEDGER_TYPES),
    "trade_updates": schema(
        update_id=LONG, hash_id=STRING, **_TRADE_TYPES, issued_at=TIMESTAMP
    ),
    "source_metadata": schema(**_SOURCE_STATE_TYPES),
    "source_metadata_updates": schema(update_id=LONG, **_SOURCE_STATE_TYPES),
    "free_form_dates": schema(
        record_id=LONG, source=STRING, scraped_at=TIMESTAMP, date_text=STRING
    ),
    "broken_pages": schema(
        page_id=LONG, source_name=STRING, fetched_at=TIMESTAMP, html=STRING
    ),
}
"""Input table schemas, keyed by table name."""

STORED_LEDGER_SCHEMA = schema(
    **_LEDGER_TYPES,
    snapshot_id=LONG,
    update_id=LONG,
    issued_at=TIMESTAMP,
    added_by_update=BOOLEAN,
)
"""Ledger schema plus provenance: each trade's source page and the last update applied to it."""

STORED_STATE_SCHEMA = schema(
    **_SOURCE_STATE_TYPES,
    last_full_refresh_at=TIMESTAMP,
    last_monitored=schema(fetched_at=TIMESTAMP, snapshot_id=LONG),
)
"""Source state schema plus the monitor's last full refresh and the latest page it processed."""

REJECTS_SCHEMA = schema(
    origin=STRING,
    origin_id=LONG,
    row_idx=INT,
    stage=STRING,
    reason=STRING,
    payload=STRING,
)
"""Quarantine schema: rejected records with their input (`origin`), row (`origin_id`) and reason."""
