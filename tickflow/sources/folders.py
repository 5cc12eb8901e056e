"""File system operations used by tables, for any storage that Spark can access."""

from datetime import UTC, datetime, timedelta
from hashlib import sha256
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession

# How long superseded directories are retained for readers.
RETENTION = timedelta(hours=168)
# Object stores without atomic directory rename: they copy files one by one.
_OBJECT_STORE_SCHEMES = {
    "s3",
    "s3a",
    "s3n",
    "gs",
    "wasb",
    "wasbs",
    "oss",
    "cosn",
    "swift",
}
# Private to this process, so no other run can produce the same ownership markers.
_RUN_SECRET = uuid4().hex


class Folder:
    """A Hadoop file system path, accessed with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._store = self._entry().getFileSystem(hadoop_conf)

    def _entry(self, name: str = ""):
        return self._to_path(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, for comparing locations."""
        return self._store.makeQualified(self._entry()).toString().rstrip("/")

    def exists(self) -> bool:
        return self._store.exists(self._entry())

    def is_file(self) -> bool:
        return self._store.isFile(self._entry())

    def is_folder(self) -> bool:
        return self._store.isDirectory(self._entry())

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of entries matching a glob pattern relative to this directory."""
        statuses = self._store.globStatus(self._entry(pattern))
        if not statuses:
            return []
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths on the JVM to avoid one Py4J call per entry.
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return [path.rsplit("/", 1)[1] for path in listing.split("\0")]

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of an entry, or of the whole directory by default."""
        return self._store.getContentSummary(self._entry(name)).getLength()

    def modified_at(self, name: str) -> datetime:
        millis = self._store.getFileStatus(self._entry(name)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def mark(self, name: str) -> None:
        """Create an empty marker file, which appears atomically on any file system."""
        self._store.createNewFile(self._entry(name))

    def stamp(self, name: str, modified_at: datetime) -> None:
        """Create the directory `name` if it is missing and set its modification time."""
        self._store.mkdirs(self._entry(name))
        self._store.setTimes(
            self._entry(name), round(modified_at.timestamp() * 1000), -1
        )

    def require_atomic_rename(self) -> None:
        if (scheme := self.qualified().partition(":")[0]) in _OBJECT_STORE_SCHEMES:
            raise OSError(f"{self.path}: {scheme} cannot rename a folder in one step")


class StagingFolder(Folder):
    """A randomly named directory owned by this process. Only these directories can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._parent = parent.rstrip("/")
        super().__init__(spark, f"{self._parent}/{prefix}-{uuid4().hex}")

    @classmethod
    def signed(cls, spark: SparkSession, parent: str, name: str) -> Self | None:
        """Return directory `name` if this process created and signed it in `parent`, else None."""
        folder = cls(spark, parent, "")
        folder.path = f"{folder._parent}/{name}"
        return (
            folder
            if folder._store.exists(folder._entry(folder._signature(name)))
            else None
        )

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def _signature(self, name: str) -> str:
        uri = self._store.makeQualified(
            self._to_path(f"{self._parent}/{name}")
        ).toString()
        return f"_made-{sha256(f'{_RUN_SECRET} {uri}'.encode()).hexdigest()[:32]}"

    def sign(self, name: str | None = None) -> None:
        """Mark the directory as owned by this process, under its current name or final `name`."""
        self._store.mkdirs(self._entry(self._signature(name or self.name)))

    def part(self, name: str) -> Self:
        """Return a subdirectory that `rename` turns into a sibling of this directory."""
        child = type(self)(self.spark, self._parent, "")
        child.path = f"{self.path}/{name}"
        return child

    def rename(self, name: str) -> None:
        """Atomically rename the directory to its final name, failing if the target exists."""
        target = f"{self._parent}/{name}"
        if self._store.exists(self._to_path(target)):
            raise FileExistsError(f"{target} was written by another job")
        if not self._store.rename(self._entry(), self._to_path(target)):
            raise OSError(f"could not rename {self.path} to {target}")
        self.path = target

    def remove(self) -> None:
        self._store.delete(self._entry(), True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._store.mkdirs(self._entry())
        self._store.deleteOnExit(self._entry())
