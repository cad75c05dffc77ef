"""File system helpers built on the cluster's Hadoop FileSystem API."""

from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve_fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def find_last_matching_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path matching a glob pattern without fetching the others from the JVM."""
    fs, path = _resolve_fs_and_path(spark, pattern)
    statuses = fs.globStatus(path)
    return statuses[-1].getPath().toString() if statuses else None


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, path = _resolve_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or directory exists."""
    fs, path = _resolve_fs_and_path(spark, location)
    return fs.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    fs, path = _resolve_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_folder(spark: SparkSession, location: str) -> str:
    """Create a directory and any missing parents, and return its fully qualified URI."""
    fs, path = _resolve_fs_and_path(spark, location)
    fs.mkdirs(path)
    return fs.makeQualified(path).toUri().toString()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it exists."""
    fs, path = _resolve_fs_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, src: str, dst: str) -> bool:
    """Move `src` to `dst`, creating parent directories, and return whether it succeeded.

    Follows the rename semantics of the underlying file system.
    """
    fs, src_path = _resolve_fs_and_path(spark, src)
    dst_path = _resolve_fs_and_path(spark, dst)[1]
    fs.mkdirs(dst_path.getParent())
    return fs.rename(src_path, dst_path)


def rename(spark: SparkSession, src: str, dst: str) -> str:
    """Rename `src` and return `dst`. Raise `OSError` if `dst` exists or the move fails."""
    if exists(spark, dst) or not move(spark, src, dst):
        raise OSError(f"{src} can't be renamed to {dst}.")
    return dst


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a directory. Use only on randomly named ones created by this run."""
    fs, path = _resolve_fs_and_path(spark, location)
    fs.delete(path, True)


def remove_at_exit(spark: SparkSession, location: str) -> None:
    """Mark a directory created by this application for deletion on JVM exit."""
    fs, path = _resolve_fs_and_path(spark, location)
    fs.deleteOnExit(path)


def _resolve_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    path = path_class(location)
    return path.getFileSystem(hadoop_conf), path


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
