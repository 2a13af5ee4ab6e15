"""Directory and small-file operations on any file system that Spark is configured for."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._text}/{name}")

    def hidden_child(self) -> "Location":
        """Return a unique staging path under this directory that Spark's readers ignore."""
        return self / f"_pending/{uuid.uuid4().hex}"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of this directory's children that start with `prefix`."""
        if not self.exists():
            return []
        child_names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in child_names if name.startswith(prefix))

    def numbers(self, prefix: str) -> list[int]:
        """Return the sorted numeric suffixes of the children named `<prefix><number>`."""
        return sorted(int(name.removeprefix(prefix)) for name in self.names(prefix))

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Atomically rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create this file with `text`. An existing file is never overwritten."""
        staging_file = Location(
            self._spark, self._text.rpartition("/")[0]
        ).hidden_child()
        stream = self._files.create(staging_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.move_to(self)

    def remember(self, default_factory: Callable[[], str]) -> str:
        """Return this file's text, first creating it from `default_factory()` if it is missing."""
        if not self.exists():
            self.publish_text(default_factory())
        return self.read_text()
