"""File operations missing from Spark's readers and writers, for any Hadoop-compatible file system."""

from collections.abc import Sequence
from contextlib import closing
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileStore:
    """Wrapper around the Hadoop file system for a path, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(path).getFileSystem(self._settings)

    def names_in(self, directory: str) -> list[str]:
        """List the names in a directory, non-recursively. Return an empty list for a missing path or a file."""
        if not self._files.isDirectory(self._path(directory)):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        ]

    def delete(self, path: str) -> None:
        self._files.delete(self._path(path), True)

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def bytes_in(self, path: str) -> int:
        return self._files.getContentSummary(self._path(path)).getLength()

    def full_name(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def head(self, path: str, n_bytes: int) -> bytes:
        """Read the first ``n_bytes`` of a file, decompressing it if its extension matches a codec."""
        hadoop_path = self._path(path)
        codec = self._codecs.getCodec(hadoop_path)
        with closing(self._files.open(hadoop_path)) as raw, closing(
            codec.createInputStream(raw) if codec else raw
        ) as stream:
            return bytes(stream.readNBytes(n_bytes))

    @cached_property
    def _codecs(self) -> JavaObject:
        return self._apache.hadoop.io.compress.CompressionCodecFactory(self._settings)

    def concatenate(
        self,
        source_store: "FileStore",
        part_paths: Sequence[str],
        target: str,
        n_bytes: int,
    ) -> None:
        """Concatenate part files into a new file, up to ``n_bytes`` in total. They may be on another file system."""
        with closing(self._files.create(self._path(target), False)) as output:
            for part_path in part_paths:
                bytes_to_copy = min(n_bytes, source_store.bytes_in(part_path))
                with closing(source_store._files.open(self._path(part_path))) as stream:
                    self._apache.commons.io.IOUtils.copyLarge(
                        stream, output, 0, bytes_to_copy
                    )
                n_bytes -= bytes_to_copy

    def create_empty(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path(path), False).close()

    def move(self, source: str, target: str) -> None:
        """Rename a file unless the target already exists, so that retries are idempotent."""
        source_path = self._path(source)
        target_path = self._path(target)
        if not self._files.exists(target_path):
            self._files.mkdirs(target_path.getParent())
            if not self._files.rename(
                source_path, target_path
            ) and not self._files.exists(target_path):
                raise OSError(f"{source} could not be moved to {target}")
