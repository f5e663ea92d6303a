"""Warehouse version log. Each version lists the directories that make up both tables' date partitions."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from viewmill.schemas import CURATED_SCHEMAS, DATE_COLUMN
from viewmill.sources.added_columns import AddedColumn
from viewmill.sources.files import StoragePath
from viewmill.sources.partitioned import partition_folder

LOAD_COLUMN = "load"
# Load ID for date partitions stored directly under the table root, as in warehouses that predate the version log.
UNVERSIONED_LOAD = "0"


def new_load_id(version: int, num_buckets: int) -> str:
    """Generate a unique ID for a table write. IDs sort in version order."""
    return f"{version:09}-{uuid4().hex}-{num_buckets}"


def get_load_bucket_count(load_id: str) -> int:
    """Return the number of ``media_id`` buckets per date partition in a load, or 0 if it is not bucketed."""
    return int(load_id.rpartition("-")[2])


def load_folder(table: str, load_id: str) -> str:
    return table if load_id == UNVERSIONED_LOAD else f"{table}/{LOAD_COLUMN}={load_id}"


def date_folder(table: str, load_id: str, date: str) -> str:
    return f"{load_folder(table, load_id)}/{partition_folder(DATE_COLUMN, date)}"


@dataclass(frozen=True)
class Layer:
    """One load's output for one date, with its row count. If ``ordered``, each row has its envelope's write time."""

    load: str
    rows: int = 0
    ordered: bool = False


# Layers keyed by table and date, oldest first. A date has a single layer unless it was patched.
Layers = Mapping[str, Mapping[str, tuple[Layer, ...]]]


@dataclass(frozen=True)
class Version:
    """The manifest of both tables at one version. ``changed`` lists the dates modified since the previous version.

    ``emptied`` lists the directories left with no rows by an erasure. ``held`` maps each date that this
    version's load wrote but did not publish to the reason it was withheld.
    """

    number: int = 0
    label: str = ""
    committed_at: str = ""
    changed: tuple[str, ...] = ()
    layers: Layers = field(
        default_factory=lambda: {table: {} for table in CURATED_SCHEMAS}
    )
    added_columns: tuple[AddedColumn, ...] = ()
    emptied: tuple[str, ...] = ()
    held: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "Version":
        fields = json.loads(text)
        layers = {
            table: {
                date: tuple(Layer(**layer) for layer in date_layers)
                for date, date_layers in partitions.items()
            }
            for table, partitions in fields["layers"].items()
        }
        added_columns = tuple(
            AddedColumn(*column) for column in fields["added_columns"]
        )
        tuple_fields = {name: tuple(fields[name]) for name in ("changed", "emptied")}
        return cls(
            **fields | tuple_fields | {"layers": layers, "added_columns": added_columns}
        )

    @property
    def latest_date(self) -> str | None:
        """The latest date common to both tables."""
        return max(set.intersection(*map(set, self.layers.values())), default=None)

    def of_date(self, date: str) -> dict[str, tuple[Layer, ...]]:
        """Return each table's layers for a date, with an empty tuple for tables that lack that partition."""
        return {
            table: partitions.get(date, ()) for table, partitions in self.layers.items()
        }

    def rows(self, table: str, date: str) -> int:
        """Return the row count recorded at write time for a date. It may include rows superseded by patches."""
        return sum(layer.rows for layer in self.of_date(date)[table])

    def is_ordered(self, date: str) -> bool:
        """Return whether both tables contain the date and track the source write of every row in it."""
        return all(
            layers and all(layer.ordered for layer in layers)
            for layers in self.of_date(date).values()
        )

    def with_dates(
        self, updates: Mapping[str, Mapping[str, tuple[Layer, ...]]]
    ) -> "Version":
        """Return a copy with layers replaced by ``updates``, which maps dates to layers in ``of_date`` format."""
        layers = {}
        for table, existing in self.layers.items():
            merged = {
                **existing,
                **{
                    date: layers_by_table[table]
                    for date, layers_by_table in updates.items()
                },
            }
            layers[table] = {
                date: merged[date] for date in sorted(merged) if merged[date]
            }
        return replace(self, layers=layers)

    def without(self, partition_dirs: tuple[str, ...]) -> "Version":
        """Return a copy without the layers stored in the given directories."""
        dates = {
            unquote(partition_dir.rpartition("=")[2])
            for partition_dir in partition_dirs
        }

        def filter_layers(table: str, date: str) -> tuple[Layer, ...]:
            layers = self.of_date(date)[table]
            return tuple(
                layer
                for layer in layers
                if date_folder(table, layer.load, date) not in partition_dirs
            )

        return self.with_dates(
            {
                date: {table: filter_layers(table, date) for table in CURATED_SCHEMAS}
                for date in dates
            }
        )


class VersionLog:
    """A log of versions numbered consecutively from 1, each stored in its own directory."""

    _FILE = "version.json"

    def __init__(self, log_dir: StoragePath):
        self._folder = log_dir

    def _entry(self, number: int) -> StoragePath:
        return self._folder / f"{number:09}"

    def _has(self, number: int) -> bool:
        return (self._entry(number) / self._FILE).exists()

    def newest(self) -> int:
        """Return the latest version number, or 0. Uses exponential search because streaming produces long logs."""
        number, step = 0, 1
        while self._has(number + step):
            number, step = number + step, 2 * step
        while step := step // 2:
            number += step * self._has(number + step)
        return number

    def read(self, number: int) -> Version:
        if not self._has(number):
            raise LookupError(
                f"there is no version {number} in {self._folder.location}"
            )
        return Version.from_json((self._entry(number) / self._FILE).read_text())

    def add(self, version: Version) -> bool:
        """Commit a version atomically. Return False if another writer has already committed that number.

        Moving a directory onto an existing one nests it inside, so the first writer's file is preserved.
        """
        version_json = json.dumps(asdict(version))
        staging_dir = self._folder / f"_{uuid4().hex}"
        (staging_dir / self._FILE).write_text(version_json)
        staging_dir.move_to(self._entry(version.number))
        return (self._entry(version.number) / self._FILE).read_text() == version_json

    @property
    def files(self) -> str:
        """A glob pattern matching all version files."""
        return f"{self._folder.location}/[0-9]*/{self._FILE}"
