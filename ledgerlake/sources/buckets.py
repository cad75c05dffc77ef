"""Read and write bucketed Parquet, so joins on the bucket column avoid shuffling the table.

Spark only tracks bucketing in its catalog, so the files are registered as an external table just
long enough to write them or plan a scan. Dropping an external table does not delete its files.
"""

import math
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MIN_BUCKETS = 4
BUCKET_BYTES = 64 << 20
"""Target bucket size. A join reads each bucket in one task; twice this still fits one file split."""

ROWS_PER_GROUP = 200_000
"""Rows per Parquet row group, the unit of data skipping for statistics and bloom filters."""

_MAX_BUCKETS = 1 << 16
# Each filter is probed with a whole batch of keys, so the per-key false positive rate must be tiny.
_BLOOM_FILTER_FPP = 1e-6


def get_bucket_count(n_bytes: int) -> int:
    """Return the bucket count for a table of this size. It changes only when the size doubles."""
    n_buckets = 1 << max(math.ceil(n_bytes / BUCKET_BYTES) - 1, 0).bit_length()
    return min(max(n_buckets, MIN_BUCKETS), _MAX_BUCKETS)


def needs_more_buckets(n_buckets: int, n_bytes: int) -> bool:
    """Return whether buckets exceed twice the target size.

    The margin is needed because a rewrite alone can push them slightly over the target.
    """
    return get_bucket_count(n_bytes // 2) > n_buckets


def rebalance_table_by_bucket(
    df: DataFrame, bucket_column: str, n_buckets: int
) -> DataFrame:
    """Rebalance a full table, splitting large buckets by actual size and never mixing buckets."""
    return df.hint("rebalance", n_buckets, bucket_column)


def rebalance_by_bucket(df: DataFrame, bucket_column: str, n_buckets: int) -> DataFrame:
    """Rebalance data of unknown size by bucket, coalescing small buckets and splitting large ones."""
    with_bucket_id = df.withColumn(
        "_bucket", F.pmod(F.hash(bucket_column), F.lit(n_buckets))
    )
    return with_bucket_id.hint("rebalance", "_bucket").drop("_bucket")


def write(
    spark: SparkSession,
    writer: DataFrameWriter,
    folder: str,
    bucket_column: str,
    n_buckets: int,
    sort_by: Sequence[str],
) -> None:
    """Write sorted, bucketed files to a new directory, with a bloom filter on the bucket column."""
    options = {
        "path": folder,
        "parquet.block.row.count.limit": ROWS_PER_GROUP,
        f"parquet.bloom.filter.enabled#{bucket_column}": True,
        f"parquet.bloom.filter.fpp#{bucket_column}": _BLOOM_FILTER_FPP,
        # Size each bloom filter to its row group, which keeps small writes small.
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.candidates.number#{bucket_column}": 9,
    }
    bucketed_writer = (
        writer.options(**options)
        .bucketBy(n_buckets, bucket_column)
        .sortBy(*sort_by or [bucket_column])
    )
    with _temp_table_name(spark) as table_name:
        bucketed_writer.saveAsTable(table_name, format="parquet")


def read(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    schema: StructType,
    bucket_column: str,
    n_buckets: int,
) -> DataFrame:
    """Read `folders` under `root` as one bucketed scan. All must match the given bucket spec."""
    path_glob = re.sub(r"(['\\])", r"\\\1", f"{root}/{{{','.join(folders)}}}")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"create table {table_name} ({schema.toDDL()}) using parquet"
            f" clustered by ({bucket_column}) into {n_buckets} buckets location '{path_glob}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"ledgerlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")
