"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark supports."""

import hashlib
import re

from pyspark.sql import SparkSession

# Characters that Spark percent-encodes in partition folder names.
_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_exists(spark: SparkSession, path: str) -> str:
    """Return `path`, raising if it is missing so that a typo is not mistaken for empty input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no such file or folder: {path}")
    return path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder, failing if the target already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if exists(spark, target) or not fs.rename(
        hadoop_path, get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"cannot move {path} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 text file, or return None if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def signature(spark: SparkSession, folder: str) -> str:
    """Hash the names, sizes and modification times of a folder's files without opening them."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    listing = (
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in fs.listStatus(hadoop_path)
    )
    return hashlib.sha256(repr(sorted(listing)).encode()).hexdigest()


def count_row_groups(spark: SparkSession, path: str) -> int | None:
    """Return a Parquet file's row group count (its max read parallelism), or None for a folder."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.getFileStatus(hadoop_path).isFile():
        return None
    reader_cls = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    reader = reader_cls.open(fs.getConf(), hadoop_path)
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()


def partition_folder(column: str, value: object) -> str:
    """Return the Hive-style folder name that Spark uses for a partition value."""
    escaped = _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
    return f"{column}={escaped or EMPTY_PARTITION}"
