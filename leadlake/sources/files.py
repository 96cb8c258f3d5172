"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can write to.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system resolved from the ``anchor`` path."""

    def __init__(self, spark: SparkSession, anchor: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(anchor).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the path with its scheme and authority, as the catalog reports it."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted non-hidden entry names, or an empty list if it is missing."""
        return sorted(self._entries(folder))

    def read_note(self, path: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self.exists(path):
            return None
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, path: str, text: str) -> None:
        with closing(self._system.create(self._path(path), True)) as stream:
            stream.write(bytearray(text.encode()))

    def make_folder(self, folder: str) -> None:
        if not self.exists(folder):
            self._system.mkdirs(self._path(folder))

    def rename(self, src: str, dst: str) -> None:
        if not self._system.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def merge_folder(self, src_folder: str, dst_folder: str) -> None:
        """Recursively move files into an existing directory, one rename per new subdirectory."""
        for name, status in self._entries(src_folder).items():
            src = f"{src_folder}/{name}"
            dst = f"{dst_folder}/{name}"
            if status.isDirectory() and self.exists(dst):
                self.merge_folder(src, dst)
            else:
                self.rename(src, dst)

    def remove_own(self, folder: str) -> None:
        """Recursively delete a temporary directory. Use only on one the caller has just created."""
        self._system.delete(self._path(folder), True)

    def _entries(self, folder: str) -> dict:
        statuses = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        entries = ((status.getPath().getName(), status) for status in statuses)
        return {
            name: status for name, status in entries if not name.startswith(("_", "."))
        }
