"""Lightweight file operations on any Hadoop-compatible file system (HDFS, object store, local)."""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Schema of Spark's `binaryFile` source, which reads a file only if `content` is selected.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class StorageUsage(NamedTuple):
    num_files: int
    num_bytes: int


class FileSystem:
    """Hadoop file system client using the session's credentials. Intended for metadata only."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._client = self._path(root).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._client.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._client.isDirectory(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the names of a folder's entries, or an empty list if it does not exist."""
        entries = (
            self._client.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return [entry.getPath().getName() for entry in entries]

    def files_under(self, folder: str) -> Iterator[str]:
        """Yield file paths recursively, skipping the hidden entries that Spark's readers ignore."""
        for entry in (
            self._client.listStatus(self._path(folder)) if self.exists(folder) else []
        ):
            path = entry.getPath().toString()
            if not path.rpartition("/")[2].startswith(("_", ".")):
                yield from self.files_under(path) if entry.isDirectory() else [path]

    def usage(self, *folders: str) -> StorageUsage:
        """Return the total file count and size of the folders, including subfolders."""
        summaries = [
            self._client.getContentSummary(self._path(folder)) for folder in folders
        ]
        num_files = sum(summary.getFileCount() for summary in summaries)
        return StorageUsage(
            num_files, sum(summary.getLength() for summary in summaries)
        )

    def size(self, path: str) -> int:
        return self._client.getFileStatus(self._path(path)).getLen()

    def is_compressed(self, path: str) -> bool:
        """Return whether the file extension matches a compression codec."""
        return self._codecs.getCodec(self._path(path)) is not None

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, with scheme and host, for use by other clients."""
        return self._client.makeQualified(self._path(path)).toUri().toASCIIString()

    def make_folder(self, folder: str) -> None:
        self._client.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._client.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def read_start(self, path: str, num_bytes: int) -> bytes:
        """Read the first `num_bytes`, decompressing if the file extension matches a codec."""
        stream = self._client.open(self._path(path))
        try:
            if codec := self._codecs.getCodec(self._path(path)):
                stream = codec.createInputStream(stream)
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._client.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish_text(self, path: str, text: str, draft: str) -> None:
        """Write to the temporary path `draft`, then rename, so readers never see a partial file."""
        self.write_text(draft, text)
        self.make_folder(path.rpartition("/")[0])
        self.rename(draft, path)

    def delete(self, folder: str) -> None:
        """Delete recursively. Call only from `own_folders`, which tracks what is safe to delete."""
        if not self._client.delete(self._path(folder), True) and self.exists(folder):
            raise OSError(f"could not delete {folder}")

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if `target` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._client.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    @cached_property
    def _codecs(self) -> JavaObject:
        return self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._settings
        )
