"""Path utilities for any file system Spark is configured for: HDFS, an object store or local disk."""

from contextlib import closing
from copy import copy

from pyspark.sql import DataFrame, SparkSession

# By default, a file stream skips late-arriving files that are over a week older than the newest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
_PATHS_PER_TASK = 5_000


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``url`` of each input file of ``df``. The file list is parallelized without leaving the JVM."""
    spark = df.sparkSession
    urls = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    urls_rdd = spark._jsparkSession.sparkContext().parallelize(
        urls, 1 + urls.length() // _PATHS_PER_TASK, encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(urls_rdd, encoder).toDF(), spark
    ).toDF("url")


class StoragePath:
    """A Hadoop path wrapper for file system operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self.location = location.rstrip("/")
        self._path = self._new_path(self.location)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, location: str) -> "StoragePath":
        clone = copy(self)
        clone.location, clone._path = location, self._new_path(location)
        return clone

    def __truediv__(self, name: str) -> "StoragePath":
        return self._at(f"{self.location}/{name}")

    def qualified(self) -> "StoragePath":
        """Return the fully qualified path, as required by the catalog."""
        return self._at(self._files.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of the directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths under the directory that match a glob pattern."""
        matches = self._files.globStatus((self / pattern)._path) or []
        return sorted(entry.getPath().toString() for entry in matches)

    def holds(self, pattern: str) -> bool:
        """Check whether any path under the directory matches a glob pattern."""
        return bool(self._files.globStatus((self / pattern)._path))

    def mark(self) -> None:
        """Create an empty marker file."""
        self._files.create(self._path, True).close()

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small text file. The write is not atomic, so callers must signal completion separately."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def move_to(self, target: "StoragePath") -> None:
        """Rename the path. Use only to publish output written by the current process."""
        self._files.rename(self._path, target._path)

    def remove(self) -> None:
        """Delete the path recursively. Use only for scratch files created by the current process."""
        self._files.delete(self._path, True)
