"""Folder operations that use the session's Hadoop configuration to support any path Spark can read."""

import posixpath
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder path on any file system accessible to the session. The folder need not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._system.makeQualified(self._to_path(path))

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this folder."""
        return self._system.exists(self._to_path(self._path, relative_path))

    def write_note(self, relative_path: str, text: str) -> None:
        """Write a small text file at ``relative_path`` under this folder."""
        with closing(
            self._system.create(self._to_path(self._path, relative_path))
        ) as file:
            file.write(text.encode())

    def read_notes(self, pattern: str) -> Iterator[str]:
        """Yield the contents of each small text file whose relative path matches a glob pattern."""
        for status in self._system.globStatus(self._to_path(self._path, pattern)) or []:
            with closing(self._system.open(status.getPath())) as file:
                yield file.readAllBytes().decode()

    def rename(self, destination: "Folder") -> None:
        """Move the folder to ``destination``, which must not exist."""
        if destination.exists():
            raise FileExistsError(destination.uri)
        if not self._system.rename(self._path, destination._path):
            raise OSError(f"could not move {self.uri} to {destination.uri}")

    def create(self, may_exist: bool = False) -> None:
        """Create the folder. Raise `FileExistsError` if it already exists, unless ``may_exist`` is set."""
        if not may_exist and self.exists():
            raise FileExistsError(self.uri)
        self._system.mkdirs(self._path)


class TemporaryFolder(Folder):
    """A uniquely named temporary folder, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = posixpath.join(parent, f"{prefix}-{uuid4().hex}")
        super().__init__(spark, self.path)
        self.create()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


@contextmanager
def publishing(spark: SparkSession, destination: str) -> Iterator[str]:
    """Yield the path of a staging folder that is renamed to ``destination`` if the block succeeds.

    It is created in a temporary sibling of the destination. Raise `FileExistsError` if the destination exists.
    """
    destination_folder = Folder(spark, destination)
    if destination_folder.exists():
        raise FileExistsError(destination)
    staging_root = TemporaryFolder(
        spark, posixpath.dirname(destination.rstrip("/")), "_staging"
    )
    try:
        staging_path = f"{staging_root.path}/draft"
        Folder(spark, staging_path).create()
        yield staging_path
        Folder(spark, staging_path).rename(destination_folder)
    finally:
        staging_root.remove()
