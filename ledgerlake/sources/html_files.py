"""Read and write pages as a directory of `.html` files named by snapshot ID."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import files
from ledgerlake.functions.fetches import HTTP_OK
from ledgerlake.functions.hashing import content_hash


def save_pages(pages: DataFrame, folder: str) -> int:
    """Write each page byte for byte to a directory that must not exist yet; return the file count.

    Spark's writers cannot set file names or omit the trailing newline, so tasks write through
    Arrow. Each page is written to a temp file and then renamed, which makes task retries idempotent.
    """
    spark = pages.sparkSession
    if files.glob(spark, folder):
        raise FileExistsError(folder)
    uri = files.create_folder(spark, folder).replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        for batch in batches:
            for page in batch.to_pylist():
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(page["content"])
                fs.move(temp_path, f"{path}/{page['snapshot_id']}.html")
            yield pa.record_batch({"n_files": [batch.num_rows]})

    contents = pages.select(
        "snapshot_id", F.col("html").cast("binary").alias("content")
    )
    return (
        contents.mapInArrow(write_partition, "n_files bigint")
        .agg(F.sum("n_files"))
        .first()[0]
        or 0
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `.html` file into one row, treated as a successfully fetched page.

    Rows include `html`, `status`, `file_name`, `n_bytes` and `content_hash`. The file name without
    its extension is used as `source_name`, and also as `snapshot_id` if it is numeric.
    """
    html_files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.html").load(folder)
    )
    # Spark packs only a few dozen small files per partition, and puts the largest in the same one.
    n_partitions = max(
        spark.sparkContext.defaultParallelism, html_files.rdd.getNumPartitions() // 32
    )
    file_name = F.substring_index("path", "/", -1)
    stem = F.regexp_replace(file_name, r"\.html\z", "")
    return html_files.repartition(n_partitions).select(
        file_name.alias("file_name"),
        stem.try_cast("bigint").alias("snapshot_id"),
        stem.alias("source_name"),
        F.lit(HTTP_OK).alias("status"),
        F.col("content").cast("string").alias("html"),
        F.col("length").alias("n_bytes"),
        content_hash("content").alias("content_hash"),
    )
