"""Utilities for small files and directories on any Spark-supported file system: HDFS, object storage or local disk."""

import posixpath
import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# On a local file system the existence check and the rename are not atomic, so serialize renames across threads.
_RENAME_LOCK = threading.Lock()


def unique_name() -> str:
    """Generate a name that is unique across runs and threads."""
    return uuid.uuid4().hex


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._configuration = spark._jsc.hadoopConfiguration()
        root = self._new_path(str(path))
        self._fs = root.getFileSystem(self._configuration)
        self.path = self._fs.makeQualified(root).toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Check whether the named file or subdirectory exists. If no name is given, check the directory itself."""
        return self._fs.exists(self._child(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the files and directories that match a glob pattern."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of all files under a directory."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a UTF-8 text file with the same semantics as ``create``."""
        return self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> bool:
        """Create a file atomically. If it already exists, leave it unchanged and return False."""
        temp_path = self._child(
            posixpath.join(posixpath.dirname(name), f".{unique_name()}.draft")
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        file_context = self._hadoop.FileContext.getFileContext(
            temp_path.toUri(), self._configuration
        )
        no_overwrite = self._gateway.new_array(self._hadoop.Options.Rename, 0)
        try:
            with _RENAME_LOCK:
                file_context.rename(temp_path, self._child(name), no_overwrite)
        except Py4JJavaError:
            self._fs.delete(temp_path, False)
            if self.exists(name):
                return False
            raise
        return True

    def deliver(self, source_uri: str, name: str, modified_ms: int) -> None:
        """Move the file at ``source_uri`` into this directory and set its modification time."""
        self._fs.mkdirs(self._child(""))
        if not self._fs.rename(
            self._new_path(self._gateway.jvm.java.net.URI(source_uri)),
            self._child(name),
        ):
            raise OSError(f"cannot move {source_uri} to {self.path}")
        self._fs.setTimes(self._child(name), modified_ms, -1)


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent``. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/starwake-{unique_name()}")
        self._fs.mkdirs(self._child(""))

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._child(""), True)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the Spark application exits."""
        self._fs.deleteOnExit(self._child(""))
