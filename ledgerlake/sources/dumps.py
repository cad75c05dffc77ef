"""Ledger import and export: JSON Lines dumps, and Parquet exports partitioned by month."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import files
from ledgerlake.functions.dates import parse_date
from ledgerlake.functions.times import month_start
from ledgerlake.runtime import with_expensive_columns
from ledgerlake.schemas import DATE, INPUT_SCHEMAS, LEDGER_COLUMNS, STRING, schema

EXPORT_SUBFOLDER = "by_month"

_LEDGER_TYPES = {
    field.name: field.dataType for field in INPUT_SCHEMAS["insider_trades"]
}
_TEXT_DATES = {"filing_date": STRING, "trade_date": STRING}
_DUMP_SCHEMA = schema(**_LEDGER_TYPES | _TEXT_DATES, damaged=STRING)
_EXPORT_SCHEMA = schema(**_LEDGER_TYPES, filing_month=DATE)


def write_dump(ledger: DataFrame, folder: str) -> None:
    """Write one JSON object per trade to a new directory, with ISO 8601 dates and timestamps."""
    writer = ledger.select(*LEDGER_COLUMNS).write.option("timeZone", "UTC")
    writer.json(
        folder,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        ignoreNullFields=False,
    )


def read_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dump into the ledger columns, plus the raw `line` and an `is_readable` flag.

    Dates may use any of the site's formats. Timestamps without a time zone are treated as UTC.
    """
    lines = spark.read.text(folder).toDF("line").filter(F.trim("line") != "")
    options = {"timeZone": "UTC", "columnNameOfCorruptRecord": "damaged"}
    records = with_expensive_columns(
        lines, {"record": F.from_json("line", _DUMP_SCHEMA, options)}
    )
    date_columns = {name: parse_date(name) for name in _TEXT_DATES}
    parsed = records.select("line", "record.*").withColumns(date_columns)
    return parsed.select(
        *LEDGER_COLUMNS, "line", F.isnull("damaged").alias("is_readable")
    )


def export_by_month(ledger: DataFrame, folder: str) -> None:
    """Export the ledger to `EXPORT_SUBFOLDER` as plain Parquet, partitioned by filing month.

    Output goes to a hidden staging directory and replaces the previous export only when complete.
    The previous export is kept as `_replaced-...`, which Parquet readers skip, for a retention
    policy to expire. Rebalancing writes one file per small month and splits large ones across tasks.
    """
    spark = ledger.sparkSession
    run_id = uuid.uuid4().hex
    staging_path = f"{folder}/_unfinished-{run_id}"
    export_path = f"{folder}/{EXPORT_SUBFOLDER}"
    with_month = ledger.select(
        *LEDGER_COLUMNS, month_start("filing_date").alias("filing_month")
    )
    rebalanced = with_month.hint("rebalance", "filing_month")
    writer = rebalanced.sortWithinPartitions("filing_month", "filing_date").write
    writer.partitionBy("filing_month").parquet(staging_path)
    if files.exists(spark, export_path):
        files.rename(spark, export_path, f"{folder}/_replaced-{run_id}")
    files.rename(spark, staging_path, export_path)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Parquet export in `folder`. Filtering on `filing_month` prunes partitions."""
    return spark.read.schema(_EXPORT_SCHEMA).parquet(f"{folder}/{EXPORT_SUBFOLDER}")
