"""Hadoop file system operations that the DataFrame API does not provide."""

import hmac
import re
import secrets

from pyspark.sql import SparkSession

# HMAC key for signing generated names, so this process can identify its own files without tracking them.
_RUN_KEY = secrets.token_bytes(32)
_NAME_HALF = 16


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root.rstrip("/")
        self._java = spark._jvm
        self._path = getattr(self._java, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, so that other libraries resolve the path as Spark does."""
        return self._system.makeQualified(self._path(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted matches of a single glob call. The pattern and results are relative to the root."""
        statuses = self._system.globStatus(self._path(f"{self._root}/{pattern}"))
        if not statuses:
            return []
        # Concatenate the paths in the JVM to avoid one Py4J round trip per path.
        jvm_paths = getattr(self._java, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        paths = (
            getattr(self._java, "scala.Predef")
            .genericWrapArray(jvm_paths)
            .mkString("\0")
            .split("\0")
        )
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths
        )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/draft.{self.new_name()}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        try:
            self.move(temp_path, path)
        except FileExistsError:
            self.remove_if_own(temp_path)
            return False
        return True

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            error_cls = FileExistsError if self.exists(target) else OSError
            raise error_cls(f"could not move {source} to {target}")

    def new_name(self) -> str:
        """Generate a unique signed name. This process may later delete paths with that name under the root."""
        return self._signed(secrets.token_hex(_NAME_HALF // 2))

    def is_own(self, path: str) -> bool:
        """Check that a path is under the root and ends in a ``new_name`` generated by this process.

        The name must be the whole last path component, or follow a ``.`` or ``=``.
        """
        name = re.split("[/.=]", path)[-1]
        is_under_root = path.startswith(
            f"{self._root}/"
        ) and ".." not in path.removeprefix(self._root).split("/")
        return is_under_root and name == self._signed(name[:_NAME_HALF])

    def remove_if_own(self, path: str) -> bool:
        """Delete a path only if this process created it.

        This is the library's only delete call, so an incorrect argument, setting or index name
        cannot destroy data that was not written by the current run.
        """
        return self.is_own(path) and self._system.delete(self._path(path), True)

    def _signed(self, stem: str) -> str:
        return (
            stem
            + hmac.digest(_RUN_KEY, f"{self._root}/{stem}".encode(), "sha256").hex()[
                :_NAME_HALF
            ]
        )
