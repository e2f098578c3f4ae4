"""A keyed Parquet table that supports upserts and stays readable if a load is interrupted."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shoplens.execution import create_local_df
from shoplens.sources import files
from shoplens.sources.outputs import OutputFolder

SNAPSHOT = "snapshot"
CHANGES = "changes"
MAX_PENDING_LOADS = 32


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: the latest complete snapshot plus later incremental loads. Single writer only.

    `merge` reduces rows to one per key. It must be insensitive to input order and duplicates,
    which makes loads idempotent. Every write goes to a new numbered folder, so files in use by
    readers are never modified.

    The last two snapshots and their loads are retained. Older folders are deleted only if this instance wrote them;
    those from earlier runs are listed by `expired_parts` for their owner to delete.
    """

    folder: OutputFolder
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    written: set[str] = field(default_factory=set, init=False, compare=False)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        parts = self._current_parts()
        return self.merge(self._read(parts)) if len(parts) > 1 else self._read(parts)

    def upsert(self, rows: DataFrame) -> None:
        """Insert new keys and update existing ones.

        The table is compacted only when pending loads reach `MAX_PENDING_LOADS` or total the snapshot's size, so the
        amortised cost of a load scales with its own size rather than the table's.
        """
        rows = rows.selectExpr(*self.schema.names)
        parts = self._current_parts()
        part_sizes = [
            files.size_in_bytes(self.folder.spark, self.folder.path(part))
            for part in parts
        ]
        if 0 < len(parts) <= MAX_PENDING_LOADS and sum(part_sizes[1:]) < part_sizes[0]:
            self._add(CHANGES, self.merge(rows))
        else:
            self._add(SNAPSHOT, self.merge(rows.union(self._read(parts))))

    def expired_parts(self) -> list[str]:
        """Return the folders older than the last two complete snapshots, which no current reader needs."""
        parts = self._all_parts()
        snapshots = [
            name
            for name in parts
            if name.endswith(SNAPSHOT) and self.folder.is_complete(name)
        ]
        return parts[: parts.index(snapshots[-2])] if len(snapshots) > 1 else []

    def _add(self, kind: str, rows: DataFrame) -> None:
        next_version = (
            max((int(name.partition("-")[0]) for name in self._all_parts()), default=0)
            + 1
        )
        self.folder.write(name := f"{next_version:010d}-{kind}", rows)
        self.written.add(name)
        for expired_part in self.written.intersection(
            self.expired_parts() if kind == SNAPSHOT else ()
        ):
            files.remove_folder(self.folder.spark, self.folder.path(expired_part))

    def _all_parts(self) -> list[str]:
        names = files.list_names(self.folder.spark, self.folder.root)
        return [name for name in names if name.endswith((SNAPSHOT, CHANGES))]

    def _current_parts(self) -> list[str]:
        parts = []
        for name in filter(self.folder.is_complete, reversed(self._all_parts())):
            parts.insert(0, name)
            if name.endswith(SNAPSHOT):
                break
        return parts

    def _read(self, parts: list[str]) -> DataFrame:
        if not parts:
            return create_local_df(self.folder.spark, [], self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(
            *map(self.folder.path, parts)
        )
