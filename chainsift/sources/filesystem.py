"""Path utilities for any Hadoop-compatible file system: HDFS, object stores or local disk."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_complete_tables(spark: SparkSession, path: str) -> list[str]:
    """List the names of immediate subdirectories that have a ``_SUCCESS`` marker."""
    fs, pattern = resolve_hadoop_path(spark, f"{path}/*/_SUCCESS")
    markers = fs.globStatus(pattern) or []
    return [marker.getPath().getParent().getName() for marker in markers]


def list_data_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """List the path, size and modification time of non-hidden files at ``path`` (non-recursive)."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return [
        (status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in fs.listStatus(hadoop_path)
        if status.isFile() and not status.getPath().getName().startswith(("_", "."))
    ]


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` listing any paths that do not exist."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing input: {', '.join(missing)}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, which must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
