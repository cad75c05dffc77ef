"""Helpers for building small test tables and comparing results."""

import math
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.plans import sql
from ledgerlake.schemas import INPUT_SCHEMAS

START = datetime(2024, 6, 3, tzinfo=UTC)
HEADERS = [
    "Filing Date",
    "Trade Date",
    "Ticker",
    "Company Name",
    "Insider Name",
    "Trade Type",
    "Price",
    "Qty",
]


def timestamp_at(**offset):
    """Return `START` plus an offset given as `timedelta` keyword arguments."""
    return START + timedelta(**offset)


def make_trade_page(*quantities, footer=""):
    """Build a well-formed HTML page with one purchase row per quantity, in order."""
    cells = [
        "2024-06-03",
        "2024-06-01",
        "ABC",
        "Abc Inc",
        "Doe Jo",
        "P - Purchase",
        "$2.50",
    ]
    header_html = "".join(f"<th>{header}</th>" for header in HEADERS)
    body_html = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in [*cells, quantity]) + "</tr>"
        for quantity in quantities
    )
    table_html = f"<thead><tr>{header_html}</tr></thead><tbody>{body_html}</tbody>"
    return f'<table id="insidertrades" class="tinytable">{table_html}</table>{footer}'


def snapshot(snapshot_id, html, source_name="feed", **others):
    """Build a `page_snapshots` row; `fetched_at` defaults to `snapshot_id` minutes after `START`."""
    defaults = dict(
        url="http://screener.example/feed",
        fetched_at=timestamp_at(minutes=snapshot_id),
        status=200,
    )
    return dict(
        snapshot_id=snapshot_id, source_name=source_name, html=html, **defaults | others
    )


def make_stored_trade(trade_id, **others):
    """Build an `insider_trades` row."""
    defaults = dict(
        id=trade_id,
        hash_id=f"hash-{trade_id}",
        filing_date=date(2024, 5, 6),
        trade_date=date(2024, 5, 2),
        ticker="ABC",
        company_name="Abc Inc",
        insider_name="Doe Jo",
        trade_type="P",
        price=2.5,
        quantity=100,
        value=250.0,
        source="feed",
        scraped_at=timestamp_at(days=-20),
        updated_at=timestamp_at(days=-20),
    )
    return defaults | others


def make_raw_row(record_id, **others):
    """Build a `raw_trade_rows` row that parses to the trade from `make_stored_trade`."""
    defaults = dict(
        source="feed",
        scraped_at=timestamp_at(),
        filing_date="2024-05-06",
        trade_date="2024-05-02",
        ticker="ABC",
        company_name="Abc Inc",
        insider_name="Doe Jo",
        trade_type_raw="P - Purchase",
        price="$2.50",
        quantity="100",
    )
    return dict(record_id=record_id, **defaults | others)


def attempt(attempt_id, status=200, **others):
    """Build a `fetch_log` row, by default a new request started `attempt_id` minutes after `START`."""
    defaults = dict(
        request_id=attempt_id, attempt_no=1, started_at=timestamp_at(minutes=attempt_id)
    )
    defaults |= dict(source_name="feed", url="http://screener.example/feed")
    return dict(attempt_id=attempt_id, status=status, **defaults | others)


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from dict rows using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_input_folder(path, **tables):
    """Write every input table to `path` as Parquet; unspecified tables are empty."""
    Path(path).mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            f"{path}/{table_name}.parquet",
        )
    return str(path)


def append_file(path, table_name, rows):
    """Append a Parquet part file to a table directory."""
    table_dir = Path(path) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def read_rows(input_dir, table_name):
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def make_text_df(spark, text_expr, *range_args):
    return spark.range(*range_args).selectExpr("id", f"{text_expr} as text")


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def run_sql(input_dir, query_name):
    """Run the named query's SQL in DuckDB over the tables in `input_dir` and return dict rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.read_parquet(f"{input_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(sql.get_sql_statement(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def evaluate(spark, column_fn, values, data_type=pa.string()):
    """Apply a column function to `values` and return the results as a list."""
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), data_type)}))
    return (
        df.select(column_fn(F.col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def assert_same_rows(actual, expected, tolerance=0.0):
    """Assert that dict rows match, ignoring order. Without a tolerance, 0.0 and -0.0 differ."""
    actual, expected = list(actual), list(expected)

    def exact_match_key(row):
        approx_columns = {
            name
            for name, value in row.items()
            if tolerance and isinstance(value, float)
        }
        return str(
            [
                (name, _to_comparable(row[name]))
                for name in sorted(row.keys() - approx_columns)
            ]
        )

    actual_counts = Counter(map(exact_match_key, actual))
    expected_counts = Counter(map(exact_match_key, expected))
    unexpected = sorted(actual_counts - expected_counts)[:3]
    missing = sorted(expected_counts - actual_counts)[:3]
    assert not unexpected and not missing, f"surplus {unexpected}\nlacking {missing}"
    if tolerance:
        for actual_row, expected_row in zip(
            sorted(actual, key=exact_match_key), sorted(expected, key=exact_match_key)
        ):
            for name in (
                name for name, value in actual_row.items() if isinstance(value, float)
            ):
                assert math.isclose(
                    actual_row[name], expected_row[name], rel_tol=tolerance
                ), (actual_row, expected_row)


def _to_comparable(value):
    return value.astimezone(UTC).isoformat() if isinstance(value, datetime) else value
