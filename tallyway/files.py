"""File operations missing from the DataFrame API, implemented with the Hadoop FileSystem for each path."""

import uuid

from pyspark.sql import SparkSession


class File:
    """A file or directory on local or shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, overwriting any existing content."""
        self._write(self._path, text)

    def publish_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. The destination must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        self._write(temp_path, text)
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)

    def _write(self, path, text: str) -> None:
        stream = self._system.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
