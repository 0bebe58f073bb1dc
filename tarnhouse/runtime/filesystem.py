"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def unique_name() -> str:
    """Generate a directory name that is unique across writers and sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding hidden ones Spark skips, or ``[]`` if it is missing."""
    return sorted(_iter_visible_names(spark, folder))


def find_first_data_file(spark: SparkSession, folder: str) -> str | None:
    """Search recursively and return the relative path of the first non-hidden file found, or ``None``."""
    for name in _iter_visible_names(spark, folder):
        path = posixpath.join(folder, name)
        if is_file(spark, path):
            return name
        if nested_path := find_first_data_file(spark, path):
            return posixpath.join(name, nested_path)
    return None


def has_data_files(spark: SparkSession, folder: str) -> bool:
    return find_first_data_file(spark, folder) is not None


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory without overwriting an existing target."""
    fs, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(target)


class TemporaryFolder:
    """A new, empty directory under ``parent``, deleted on application exit unless :meth:`keep_as` is called.

    These are the only directories that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.path = posixpath.join(parent, f"{label}-{unique_name()}")
        fs, hadoop_path = _resolve_hadoop_path(spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def keep_as(self, target: str) -> None:
        """Rename the directory to ``target`` and cancel its deletion on exit."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        move(self._spark, self.path, target)
        fs.cancelDeleteOnExit(hadoop_path)
        self.path = target

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def drafting(spark: SparkSession, target: str) -> Iterator[TemporaryFolder]:
    """Yield a hidden staging directory that is renamed to ``target`` on success and deleted on failure."""
    staging_dir = TemporaryFolder(spark, posixpath.dirname(target), "_draft")
    try:
        yield staging_dir
        staging_dir.keep_as(target)
    except BaseException:
        staging_dir.remove()
        raise


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically, without overwriting an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, staging_path = _resolve_hadoop_path(
        spark, posixpath.join(posixpath.dirname(path), f"_{unique_name()}")
    )
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _iter_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return (name for name in names if not name.startswith(("_", ".")))
