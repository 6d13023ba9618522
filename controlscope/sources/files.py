"""Helpers for small files and folders on any Hadoop-compatible file system.

This is the only module that deletes anything, and it deletes only what this process created.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_created: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(
    spark: SparkSession, folder: str, folders_only: bool = False
) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    return sorted(
        e.getPath().getName() for e in entries if not folders_only or e.isDirectory()
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether the two paths are the same location or one contains the other."""
    shorter, longer = sorted(
        (f"{qualify_path(spark, path)}/" for path in (first, second)), key=len
    )
    return longer.startswith(shorter)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _created.add(path)


def create_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by renaming a temporary file. Fail if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = allocate_path(posixpath.dirname(path), ".pending")
    try:
        write_text(spark, temp_path, text)
        _, temp_hadoop_path = _get_fs_and_path(spark, temp_path)
        if fs.exists(hadoop_path) or not fs.rename(temp_hadoop_path, hadoop_path):
            raise FileExistsError(f"{path} was written by another process")
        _created.add(path)
    finally:
        delete_if_owned(spark, temp_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file or folder to ``destination``, which must not exist."""
    fs, source_path = _get_fs_and_path(spark, path)
    _, target_path = _get_fs_and_path(spark, destination)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {path} to {destination}")


def unique_name(prefix: str) -> str:
    """Generate a unique file name with the given prefix."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def allocate_path(parent: str, prefix: str) -> str:
    """Return a unique path in ``parent``, registered as owned so this process can delete it."""
    path = posixpath.join(parent, unique_name(prefix))
    _created.add(path)
    return path


@contextmanager
def temporary_path(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a path from ``allocate_path`` and delete it on exit."""
    path = allocate_path(parent, prefix)
    try:
        yield path
    finally:
        delete_if_owned(spark, path)


def delete_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` and return ``True`` only if this process created it or its parent folder."""
    parent, name = posixpath.split(path)
    if path not in _created and (parent not in _created or name == ".."):
        return False
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
    _created.difference_update(
        [p for p in tuple(_created) if f"{p}/".startswith(f"{path}/")]
    )
    return True
