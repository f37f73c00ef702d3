"""File utilities for any Hadoop-compatible file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would read, including the scheme and authority."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if ``path`` is not on the local file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def iter_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the names that match a glob pattern in descending order, fetching each lazily from the JVM."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or ()
    return (
        matches[index].getPath().getName() for index in reversed(range(len(matches)))
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getFileCount()


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``, including empty files.

    The listing is parallelized within the JVM, so the paths are neither copied to Python nor embedded in the plan.
    """
    spark = df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_rdd = spark._jsc.parallelize(
        spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(input_files)
    ).rdd()
    paths_dataset = spark._jsparkSession.createDataset(
        paths_rdd, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("path")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a new file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Like ``create``, but write to a temporary path and rename it so that readers never see a partial file."""
    temp_path = make_temp_path(path)
    create(spark, temp_path, content)
    commit_path(spark, temp_path, path)


def make_temp_path(path: str) -> str:
    """Return a unique hidden path next to ``path`` to write to before committing."""
    return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"


def commit_path(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a fully written file or folder to its final path, which must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not rename {temp_path} to {path}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it on exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def read_or_create(
    spark: SparkSession, path: str, compute: Callable[[], bytes]
) -> bytes:
    """Return the content of a small file, computing and saving it first if the file does not exist."""
    if exists(spark, path):
        return read_bytes(spark, path)
    content = compute()
    create_atomically(spark, path, content)
    return content
