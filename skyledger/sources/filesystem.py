"""Basic file operations on any storage that Spark is configured to access."""

import os
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(path).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def resolved(self, path: str) -> str:
        """Resolve an existing path to a fully qualified URI as Spark does, following mounts."""
        return self._hadoop.resolvePath(self._path(path)).toUri().toASCIIString()

    def names(self, folder: str, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries in ``folder`` that start with ``prefix``."""
        return [
            status.getPath().getName() for status in self._glob(f"{folder}/{prefix}*")
        ]

    def sizes(self, folder: str, prefix: str = "") -> list[int]:
        """Return the size in bytes of each file in ``folder`` that starts with ``prefix``."""
        return [status.getLen() for status in self._glob(f"{folder}/{prefix}*")]

    def last_file(self, folder: str, suffix: str) -> str | None:
        """Return the lexicographically last path in ``folder`` ending with ``suffix``, or None."""
        statuses = self._glob(f"{folder}/*{suffix}")
        return f"{folder}/{statuses[-1].getPath().getName()}" if statuses else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._hadoop.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file. Not atomic: readers may see a partial write."""
        stream = self._hadoop.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file, or raise ``FileExistsError`` if it exists.

        On HDFS and on local or mounted file systems, exactly one concurrent writer succeeds.
        Object stores do not guarantee this.
        """
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_path, text)
        if self._hadoop.getUri().getScheme() != "file":
            return self.move(temp_path, path)
        # A local rename would overwrite a concurrent writer's file; a hard link fails instead.
        try:
            os.link(
                *(
                    self._hadoop.pathToFile(self._path(p)).getPath()
                    for p in (temp_path, path)
                )
            )
        finally:
            self._hadoop.delete(self._path(temp_path), False)

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._hadoop.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. ``target`` must not exist."""
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            error_type = FileExistsError if self.exists(target) else OSError
            raise error_type(f"Could not move {source} to {target}")

    def _glob(self, pattern: str):
        return self._hadoop.globStatus(self._path(pattern)) or []
