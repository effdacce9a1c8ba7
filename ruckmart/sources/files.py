"""Access folders and small text files on any Spark-supported file system through the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


def unique_path(parent: str) -> str:
    """Return a unique path under `parent`."""
    return f"{parent}/work-{uuid.uuid4().hex}"


class Folder:
    """A folder on a local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in any process."""
        return self._system.makeQualified(self._path).toString()

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in a subfolder, excluding hidden entries."""
        path = self._new_path(self._path, subfolder)
        if not self._system.exists(path):
            return []
        names = (status.getPath().getName() for status in self._system.listStatus(path))
        return sorted(name for name in names if not name.startswith("."))

    def exists(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def size(self, subfolder: str) -> int:
        """Return the total size of a subfolder in bytes."""
        return self._system.getContentSummary(
            self._new_path(self._path, subfolder)
        ).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._new_path(self._path, name)
        temp_path = self._new_path(target_path.getParent(), f".{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer has created {target_path}")


class ManagedFolder(Folder):
    """A uniquely named folder that contains only its owner's output and is therefore safe to delete."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, unique_path(parent))

    def remove(self) -> None:
        self._system.delete(self._path, True)
