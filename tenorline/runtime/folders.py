"""Path operations on any Hadoop-compatible file system: HDFS, cloud object storage or local disk."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path wrapper over the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._location).isFile()

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``, with the prefix removed."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``. Raises OSError rather than overwriting an existing target."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small file at this path as text."""
        with closing(self._files.open(self._location)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file at this path."""
        temp_file = Folder(self.spark, f"{self.path}.writing-{uuid4().hex}")
        with closing(self._files.create(temp_file._location, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def new_temporary(self, prefix: str) -> "Folder":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        if not self._files.mkdirs(temp_dir._location):
            raise OSError(f"Could not create {temp_dir.path}")
        self._files.deleteOnExit(temp_dir._location)
        return temp_dir

    @contextmanager
    def temporary(self, prefix: str) -> Iterator["Folder"]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self.new_temporary(prefix)
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._location, True)
            self._files.cancelDeleteOnExit(temp_dir._location)
