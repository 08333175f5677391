"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A Hadoop path with file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, which is the same on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._file_system.isDirectory(self._hadoop_path)

    def names(self) -> list[str]:
        """List the directory's entry names, sorted, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> StoragePath:
        """Atomically create a small file in this directory."""
        temp_path = self / f"_{uuid4().hex}"
        stream = self._file_system.create(temp_path._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.rename_to(self / name)
        return self / name

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file in this directory; see `create_file`."""
        self.create_file(name, text.encode())

    def rename_to(self, target: StoragePath) -> None:
        """Rename a file or directory. An existing target is never overwritten."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"cannot rename {self.path} to {target.path}")


class ManagedFolder(StoragePath):
    """A directory with a unique generated name. Only this path type supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        self.name = prefix + uuid4().hex
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the Spark application exits."""
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)
