"""Hadoop file system helpers for directories and small control files, such as progress markers."""

from __future__ import annotations

from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `Folder.absolute` URI to a PyArrow file system and path for use on executors."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_type(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, excluding hidden ones."""
        if not self._fs.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has_file(self, name: str) -> bool:
        """Return whether `name` exists and is a file."""
        return self._fs.isFile(self._child(name))

    def modified(self, name: str) -> int | None:
        """Return the modification time of a file or directory, or None if it does not exist."""
        if not self._fs.exists(self._child(name)):
            return None
        return self._fs.getFileStatus(self._child(name)).getModificationTime()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The target must not exist, but its parent must."""
        target = self._child(new_name)
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(f"{target.toString()} was written by another job")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._root, True)

    def read(self, name: str) -> str | None:
        """Read the file `name` as UTF-8 text, or return None if it does not exist."""
        if not self.has_file(name):
            return None
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes = "") -> None:
        """Atomically create the file `name` with `content`. The file must not already exist."""
        temp_name = f".{name}.{uuid4().hex}"
        stream = self._fs.create(self._child(temp_name))
        try:
            stream.write(
                content.encode("utf-8") if isinstance(content, str) else content
            )
        finally:
            stream.close()
        self.move(temp_name, name)

    def _child(self, name: str):
        return self._path_type(self._root, name)
