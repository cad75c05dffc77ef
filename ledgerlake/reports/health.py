"""Read-only health check for a store's core tables."""

import logging
import re
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.runtime import materialize
from ledgerlake.sources.store import LEDGER, STATE

log = logging.getLogger(__name__)

# Non-nullable columns per table, with the primary key first.
_REQUIRED_COLUMNS = {
    LEDGER: (
        "hash_id",
        "id",
        "filing_date",
        "trade_date",
        "ticker",
        "insider_name",
        "trade_type",
        "source",
        "scraped_at",
        "updated_at",
    ),
    STATE: ("source_name",),
}
_VIOLATION_COLUMNS = ("n_null_keys", "n_repeated_keys", "n_incomplete")
# Spark error conditions for missing or corrupt files.
_READ_ERROR_PATTERN = re.compile(
    "PATH_NOT_FOUND|FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER"
)


def check_store_health(
    spark: SparkSession, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Report whether the ledger and state are `present` and `healthy`, with violation counts.

    `read_table` loads a table by name. A table with missing or corrupt files is reported as not
    present. Other failures, such as a lost executor, don't reflect table health and are re-raised.
    """
    ledger_health, state_health = (
        _check_table_health(spark, read_table, name) for name in (LEDGER, STATE)
    )
    has_no_violations = sum(F.col(name) for name in _VIOLATION_COLUMNS) == 0
    return ledger_health.union(state_health).withColumn(
        "healthy", F.col("present") & has_no_violations
    )


def _check_table_health(
    spark: SparkSession, read_table: Callable[[str], DataFrame], name: str
) -> DataFrame:
    try:
        counts, present = (
            materialize(_count_violations(read_table(name), _REQUIRED_COLUMNS[name])),
            True,
        )
    except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
        if not isinstance(error, FileNotFoundError) and not _READ_ERROR_PATTERN.search(
            str(error)
        ):
            raise
        log.warning("Table %s can't be read: %s", name, error)
        zeros = [
            F.lit(0).cast("bigint").alias(metric)
            for metric in ("n_rows", *_VIOLATION_COLUMNS)
        ]
        counts, present = spark.range(1).select(*zeros), False
    return counts.select(
        F.lit(name).alias("table_name"), F.lit(present).alias("present"), "*"
    )


def _count_violations(df: DataFrame, required_columns: tuple[str, ...]) -> DataFrame:
    is_incomplete = F.array_contains(
        F.array(*[F.isnull(name) for name in required_columns]), True
    )
    key_counts = df.groupBy(F.col(required_columns[0]).alias("key")).agg(
        F.count("*").alias("n"), F.count_if(is_incomplete).alias("n_incomplete")
    )
    return key_counts.agg(
        F.zeroifnull(F.sum("n")).alias("n_rows"),
        F.zeroifnull(F.sum(F.when(F.isnull("key"), F.col("n")))).alias("n_null_keys"),
        F.count_if(F.isnotnull("key") & (F.col("n") > 1)).alias("n_repeated_keys"),
        F.zeroifnull(F.sum("n_incomplete")).alias("n_incomplete"),
    )
