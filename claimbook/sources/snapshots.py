"""SCD Type 2 history for tables delivered as full snapshots, such as the provider roster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimbook.operators.changes import require_unique_keys
from claimbook.operators.history import history_changes, build_history, snapshot_at
from claimbook.sources.tables import CommitMarkers, Table, VersionNotFoundError

_LAST_SNAPSHOT_MARKER = "last_snapshot"


class SnapshotHistory:
    """Keeps every snapshot readable while storing a row only when it changes."""

    def __init__(self, table: Table, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)

    @property
    def last_version(self) -> int:
        """The latest snapshot version, or -1 if the history has no snapshots yet."""
        return self.table.version().marks[_LAST_SNAPSHOT_MARKER]

    def start(
        self,
        snapshots: DataFrame,
        last_version: int,
        marks: CommitMarkers | None = None,
    ) -> None:
        """Initialize the history from snapshots whose `version` column runs from 0 to `last_version`."""
        history = build_history(snapshots, self.keys, last_version)
        self.table.replace(
            history,
            [*self.keys, "valid_from"],
            marks={**(marks or {}), _LAST_SNAPSHOT_MARKER: last_version},
        )

    def record(
        self,
        snapshot: DataFrame,
        operation: str = "snapshot",
        marks: CommitMarkers | None = None,
    ) -> int:
        """Merge the history rows that `snapshot` expires or inserts, and return its version number."""
        require_unique_keys(snapshot, self.keys)
        version = self.last_version + 1
        changes = history_changes(self.table.read(), snapshot, self.keys, version)
        self.table.merge(
            changes,
            marks={**(marks or {}), _LAST_SNAPSHOT_MARKER: version},
            operation=operation,
        )
        return version

    def as_of(self, version: int) -> DataFrame:
        """Return the snapshot at the given version."""
        if not 0 <= version <= self.last_version:
            raise VersionNotFoundError(
                f"{self.table.location} has snapshots 0 to {self.last_version}, not {version}"
            )
        return snapshot_at(self.table.read(), version)

    def restore(self, version: int) -> int:
        """Restore an earlier snapshot as the latest one and return its new version number."""
        return self.record(self.as_of(version), operation="restore")
