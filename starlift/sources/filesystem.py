"""File listing and small control file I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

# Spark treats files with these prefixes as hidden and won't read them.
HIDDEN_PREFIXES = ("_", ".")

_WRITER_MARKER = re.compile(r"_SUCCESS|_temporary|\..*\.crc")

_rename_lock = threading.Lock()


class FileEntry(NamedTuple):
    name: str
    path: str
    is_folder: bool
    size: int
    modified: int


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent``. It is deleted on application exit."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Like ``create_temp_folder``, but delete the folder when the context exits."""
    folder = create_temp_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def get_entry(spark: SparkSession, path: str) -> FileEntry:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return _status_to_entry(fs.getFileStatus(hadoop_path))


def list_folder(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a folder's non-hidden entries, sorted by name. A missing folder gives an empty list."""
    entries = list_input(spark, path)
    return [entry for entry in entries if not entry.name.startswith(HIDDEN_PREFIXES)]


def list_input(spark: SparkSession, path: str) -> list[FileEntry]:
    """Like ``list_folder``, but exclude only writer markers such as ``_SUCCESS``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        _entries_without_markers(fs.listStatus(hadoop_path))
        if fs.isDirectory(hadoop_path)
        else []
    )


def list_hidden(spark: SparkSession, path: str) -> list[FileEntry]:
    """List hidden entries, excluding writer markers, without fetching the visible ones."""
    fs, glob_path = _resolve_hadoop_path(
        spark, f"{escape_glob(path)}/[{''.join(HIDDEN_PREFIXES)}]*"
    )
    return _entries_without_markers(fs.globStatus(glob_path) or ())


def _entries_without_markers(statuses: Iterable[Any]) -> list[FileEntry]:
    entries = map(_status_to_entry, statuses)
    return sorted(
        entry for entry in entries if not _WRITER_MARKER.fullmatch(entry.name)
    )


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths that match the glob ``pattern``, relative to ``folder``."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(glob_path) or ())
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file to ``new_path``. Succeeds even if a concurrent run has already moved it."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    if not fs.rename(source, target) and not fs.exists(target):
        raise OSError(f"could not move {path} to {new_path}")


def find_last_entry(spark: SparkSession, folder: str, pattern: str) -> FileEntry | None:
    """Return the last entry by name that matches ``pattern``, without fetching the others."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = fs.globStatus(glob_path)
    return _status_to_entry(statuses[len(statuses) - 1]) if statuses else None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark interprets paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _status_to_entry(status: Any) -> FileEntry:
    path = status.getPath().toString()
    name = path.rsplit("/", 1)[-1]
    return FileEntry(
        name, path, status.isDirectory(), status.getLen(), status.getModificationTime()
    )


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode("utf-8-sig")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"there is no file {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file using ``create_bytes``."""
    create_bytes(spark, path, text.encode("utf-8"))


def create_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically, or raise ``FileExistsError`` if it already exists.

    Across applications, this relies on a rename that fails if the target exists, as on HDFS.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    with _rename_lock:
        committed = not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)
    if not committed:
        fs.delete(temp_path, False)
        raise FileExistsError(path)
