"""A keyed merge-on-read table where each batch appends only its own rows."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from viewmill.sources.files import StoragePath

# A generation is committed by a marker file named "<directory>+<initial size in bytes>.ready".
_READY_MARKER = ".ready"
_FIRST_SEQUENCE_ID = f"{0:09}"


class DeltaTable:
    """An append-only table of row versions, which ``resolve`` merges into the current rows on read.

    ``resolve`` must be idempotent and tolerate duplicate versions. Once the appended data outgrows
    the base data, the table is compacted into a new generation. This limits read amplification to about
    2x and keeps compaction about as costly as the appends. Old generations are never read again,
    and their cleanup is left to the storage system. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame],
        slack_bytes: int = 2**20,
    ):
        self._spark = spark
        self._root = StoragePath(spark, root)
        self._schema = schema
        self._resolve = resolve
        self._slack_bytes = slack_bytes

    def _generation(self) -> tuple[int, StoragePath, int]:
        """Return the current generation's number, path and initial size in bytes."""
        markers = [
            name.removesuffix(_READY_MARKER)
            for name in self._root.names()
            if name.endswith(_READY_MARKER)
        ]
        dir_name, _, initial_bytes = max(
            markers, default=f"{_FIRST_SEQUENCE_ID}+0"
        ).rpartition("+")
        return len(markers), self._root / dir_name, int(initial_bytes)

    def _open(self, dir_name: str) -> None:
        (
            self._root / f"{dir_name}+{(self._root / dir_name).size()}{_READY_MARKER}"
        ).mark()

    def append(self, df: DataFrame) -> None:
        """Append row versions and compact if needed. Appending the same rows twice is safe."""
        generation, path, initial_bytes = self._generation()
        df.write.mode("append").parquet(path.location)
        if not generation:
            self._open(_FIRST_SEQUENCE_ID)
        elif path.size() > 2 * initial_bytes + self._slack_bytes:
            dir_name = f"{generation:09}-{uuid4().hex}"
            self.read().write.parquet((self._root / dir_name).location)
            self._open(dir_name)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by ``predicate``.

        The filter runs before the merge, so once a row matches, all its later versions must match too.
        """
        _, path, _ = self._generation()
        if not path.exists():
            return self._spark.createDataFrame([], self._schema)
        versions_df = self._spark.read.schema(self._schema).parquet(path.location)
        return self._resolve(
            versions_df if predicate is None else versions_df.filter(predicate)
        )
