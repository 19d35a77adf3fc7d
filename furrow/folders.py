"""Directory operations on any file system available through the session's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession

from furrow.session import get_jvm_class


class Folder:
    """A Hadoop path with the operations that jobs need beyond Spark's readers and writers. Never deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = get_jvm_class(spark, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_local(self) -> bool:
        """Return whether the path is on the local file system, including mounted volumes."""
        return self._files.getScheme() == "file"

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def create(self) -> "Folder":
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        statuses = self._files.listStatus(self._location) if self.exists() else []
        if len(statuses) == 0:
            return []
        # One Py4J call per path is slow for a long log, so fetch all paths as a single string: {parent/a,parent/b}
        paths = get_jvm_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = get_jvm_class(
            self.spark, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(
            entry[:-1] for entry in listing.split(f"{paths[0].getParent()}/")[1:]
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._location).getLength()

    def staging(self) -> "Folder":
        """Return a unique staging path under this directory that Spark's readers ignore."""
        return self / f"_staging/{uuid.uuid4().hex}"

    def publish_as(self, target: "Folder") -> None:
        """Publish staged content atomically by renaming it to `target`, which must not exist yet."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(
                f"could not publish {self} as {target}; is a second copy of the job running?"
            )

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        staged_file = self / f"_{name}.{uuid.uuid4().hex}"
        stream = self._files.create(staged_file._location, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        staged_file.publish_as(self / name)

    def read_text(self, name: str) -> str:
        """Read a small text file from this directory."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
