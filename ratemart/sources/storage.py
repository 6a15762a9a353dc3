"""Executor-side file access for formats and file names that Spark's built-in readers don't support."""

from __future__ import annotations

import io
import os
import re
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from datetime import datetime
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import SparkSession

from ratemart.session import scratch_path, scratch_root, separate_scratch

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]+):(//(?P<authority>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3"}
_PACKAGE = __name__.partition(".")[0]
_REQUEST_BYTES = 2**20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI, so that tasks and Spark resolve it to the same location."""
    if _URI.fullmatch(path):
        return path.rstrip("/")
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return f"file://{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"{path!r} must be an absolute path or a URI")
    return default_fs.rstrip("/") + path.rstrip("/")


def arrow_uri(uri: str) -> str:
    """Convert a fully qualified URI for Arrow by mapping the scheme and percent-encoding the path."""
    parts = _URI.fullmatch(uri)
    scheme = _ARROW_SCHEMES.get(parts["scheme"], parts["scheme"])
    return f"{scheme}://{parts['authority'] or ''}{quote(parts['path'] or '/')}"


class StorageError(Exception):
    """Raised when a read from storage fails. Does not imply that the file is corrupt."""


class _StoredFile(io.RawIOBase):
    """File wrapper that raises `StorageError` on read failures, since parsers also use `OSError` for corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        if self._file.tell() >= self._file.size():
            return 0
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        super().close()
        self._file.close()


class FileEntry(NamedTuple):
    """An entry in a folder listing. `arrived_at` is the file's modification time."""

    file_path: str
    is_folder: bool
    size_bytes: int | None = None
    arrived_at: datetime | None = None


class Folder:
    """A folder on any file system that Arrow supports. File names are relative to the folder."""

    def __init__(self, uri: str):
        self.filesystem, root = fs.FileSystem.from_uri(arrow_uri(uri))
        self.root = root.rstrip("/")

    @property
    def is_mounted(self) -> bool:
        return isinstance(self.filesystem, fs.LocalFileSystem)

    def make(self) -> None:
        self.filesystem.create_dir(self.root)

    def is_file(self) -> bool:
        """Return whether the URI points to a file rather than a folder."""
        return self.filesystem.get_file_info(self.root).is_file

    def size(self, name: str) -> int | None:
        """Return the file size in bytes, or None if the file doesn't exist."""
        return self.filesystem.get_file_info(self._path(name)).size

    def is_empty(self) -> bool:
        return not self.filesystem.get_file_info(fs.FileSelector(self.root))

    def entries(self, subfolder: str = "") -> Iterator[FileEntry]:
        """List this folder or `subfolder` (which must end in a slash) non-recursively, including hidden entries.

        Mounted folders are listed lazily and without file metadata; use `describe` to fetch it. Non-UTF-8 names are
        returned as quoted literals, so they appear in reports but don't match any format's file extension.
        """
        if self.is_mounted:
            with os.scandir(self._path(subfolder).encode()) as listing:
                yield from (
                    _entry_from_name(subfolder, entry.name, entry.is_dir())
                    for entry in listing
                )
        else:
            listing = self.filesystem.get_file_info(
                fs.FileSelector(self._path(subfolder).rstrip("/"))
            )
            yield from (
                _entry_from_info(subfolder + info.base_name, info) for info in listing
            )

    def describe(self, name: str) -> FileEntry:
        return _entry_from_info(name, self.filesystem.get_file_info(self._path(name)))

    def open(self, name: str) -> BinaryIO:
        """Open a file for reading. Small files are fetched in a single request."""
        file = self.filesystem.open_input_file(self._path(name))
        if file.size() > _REQUEST_BYTES:
            return io.BufferedReader(_StoredFile(file), _REQUEST_BYTES)
        with file:
            return io.BytesIO(file.read())

    @contextmanager
    def drafts(self) -> Iterator[str]:
        """Create a hidden temp directory for a job and delete it on exit, including files left by failed tasks."""
        temp_dir = f".drafts-{uuid.uuid4().hex}"
        self.filesystem.create_dir(self._path(temp_dir))
        try:
            yield temp_dir
        finally:
            self.filesystem.delete_dir(self._path(temp_dir))

    def write(self, name: str) -> pa.NativeFile:
        return self.filesystem.open_output_stream(self._path(name), compression=None)

    @contextmanager
    def write_at(self, name: str, offset: int) -> Iterator[BinaryIO]:
        """Open an existing file in a mounted folder for writing at `offset`, without truncating it."""
        with open(self._path(name).encode(), "r+b") as stream:
            stream.seek(offset)
            yield stream

    @contextmanager
    def create(self, name: str, temp_dir: str) -> Iterator[pa.NativeFile]:
        """Open a file in `temp_dir` for writing, and rename it to `name` on success."""
        temp_path = f"{temp_dir}/{uuid.uuid4().hex}"
        with self.write(temp_path) as stream:
            yield stream
        self.rename(temp_path, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file unless the target already exists, so that task retries are idempotent."""
        if self.size(new_name) is None:
            self.filesystem.move(self._path(name), self._path(new_name))

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"


class Destination(NamedTuple):
    """Output location, format and encoding for files written by tasks. `drafts` is the job's temp directory."""

    folder: str
    drafts: str
    file_format: str
    encoding: str

    def create(self, name: str) -> AbstractContextManager[pa.NativeFile]:
        return open_folder(self.folder).create(name, self.drafts)


@cache
def open_folder(uri: str) -> Folder:
    """Return the `Folder` for a fully qualified URI, cached so that each process connects only once."""
    return Folder(uri)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's tasks, whether or not it is installed on the executors."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    location = qualify_path(spark, scratch_path(spark, "code"))
    name = f"{_PACKAGE}-{uuid.uuid4().hex}.zip"
    folder = Folder(location)
    with folder.drafts() as temp_dir, folder.create(
        name, temp_dir
    ) as stream, zipfile.ZipFile(stream, "w") as archive:
        for path, source in _source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(path, source)
    context.addPyFile(f"{location}/{name}")
    _shipped_contexts.add(context)


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this run's files from the shared scratch folder. Call only once they are no longer being read."""
    scratch = Folder(qualify_path(spark, scratch_root(spark)))
    with suppress(FileNotFoundError):
        scratch.filesystem.delete_dir(scratch.root)


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit, so that they don't accumulate in long-running streams."""
    ship_package(spark)
    with separate_scratch():
        try:
            yield
        finally:
            cleanup_scratch(spark)


def _entry_from_info(name: str, info: fs.FileInfo) -> FileEntry:
    return FileEntry(name, info.type == fs.FileType.Directory, info.size, info.mtime)


def _entry_from_name(subfolder: str, name: bytes, is_folder: bool) -> FileEntry:
    try:
        return FileEntry(subfolder + name.decode(), is_folder)
    except UnicodeDecodeError:
        return FileEntry(subfolder + repr(name), is_folder=False, size_bytes=0)


def _source_files(package: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
