"""Folders of Parquet files that change together, all or nothing.

Parquet folders have no transactions, so no file is ever changed. New rows go to new
folders, and a *version*, one small file, names all folders that make up the tables.
Readers follow the latest version: they see a change as a whole once that file exists,
and nothing of one that broke off before.

One writer at a time is assumed. Folders that a newer version no longer names are
removed by the object that made them. After a session died, what it left unfinished
stays until the owner of the folder deletes it; :meth:`VersionedTables.unused` lists it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxroll.sources.folders import OwnFolder
from boxroll.sources.tables import read_if_written

_VERSION = "number bigint, batch bigint, tables map<string,array<string>>"


@dataclass(frozen=True)
class Version:
    """The folders of each table at one time, and the last stream batch they include."""

    number: int = 0
    batch: int = -1
    tables: dict[str, list[str]] = field(default_factory=dict)

    def folders(self) -> set[str]:
        return {f for folders in self.tables.values() for f in folders}


def _write(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


class Change:
    """The next version while it is being written. ``before`` is the one it follows."""

    def __init__(self, tables: VersionedTables, before: Version) -> None:
        self._owner, self.before = tables, before
        self.batch, self.tables = before.batch, dict(before.tables)

    def put(self, table: str, rows: DataFrame, add: bool = False, write: Callable[[DataFrame, str], None] = _write) -> None:
        """``rows`` replace those of ``table``, or are added to them."""
        folder = self._owner.new_folder(f"part={table}")
        write(rows, folder.path)
        self.tables[table] = [*(self.tables.get(table, []) if add else []), folder.name]


class VersionedTables:
    """Tables in the folder ``root``, which may be new.

    ``keep`` earlier versions stay readable after a change, for readers that began before it.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 0) -> None:
        self.spark, self.root, self._keep = spark, root.rstrip("/"), keep
        self._made: dict[str, OwnFolder] = {}
        self._outdated: list[list[str]] = []
        self._marker: OwnFolder | None = None

    def version(self) -> Version | None:
        """The latest complete version, or None if there is none yet."""
        rows = read_if_written(self.spark, f"{self.root}/version-*", _VERSION)
        last = None if rows is None else rows.orderBy(F.desc("number")).first()
        return last and Version(**last.asDict())

    def new_folder(self, label: str) -> OwnFolder:
        folder = OwnFolder(self.spark, label, self.root)
        self._made[folder.name] = folder
        return folder

    @contextmanager
    def changing(self) -> Iterator[Change]:
        """Writes the next version at the end of the ``with`` block. If that breaks off, what it wrote is removed."""
        known = set(self._made)
        change = Change(self, self.version() or Version())
        try:
            yield change
            after = Version(change.before.number + 1, change.batch, change.tables)
            marker = self.new_folder("version")
            self.spark.createDataFrame([asdict(after)], _VERSION).coalesce(1).write.parquet(marker.path)
        except BaseException:
            self._remove(set(self._made) - known)
            raise
        self._outdated.append([*(change.before.folders() - after.folders()), *([self._marker.name] if self._marker else [])])
        self._marker = marker
        while len(self._outdated) > self._keep:
            self._remove(self._outdated.pop(0))

    def _remove(self, names: set[str] | list[str]) -> None:
        for name in names:
            if name in self._made:
                self._made.pop(name).remove()

    def unused(self) -> list[str]:
        """Folders under ``root`` with table data that the latest version doesn't name."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/part=*")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        names = {f.getPath().getName() for f in found or []}
        return sorted(f"{self.root}/{n}" for n in names - (self.version() or Version()).folders())

    def read(self, tables: str | list[str], schema: str | StructType, version: Version | None = None) -> DataFrame:
        """The rows of one or several ``tables`` with the same columns, by default of the latest version."""
        version = version or self.version() or Version()
        folders = [f for t in ([tables] if isinstance(tables, str) else tables) for f in version.tables.get(t, [])]
        if not folders:
            # With this filter the optimiser knows that there are no rows, and plans no shuffle for a join with them.
            return self.spark.createDataFrame([], schema).where(F.lit(False))
        # All folders are partitions of one table, so that several read as one.
        found = self.spark.read.schema(schema).option("basePath", self.root).parquet(*[f"{self.root}/{f}" for f in folders])
        return found.drop("part")
