"""Versioned Parquet tables with overwrite, append, merge, update and time travel.

Plain Parquet has no MERGE or UPDATE, and Spark will not overwrite a table that it is reading. Changes are therefore
written to new folders, and each version lists the folders that make up the table. Merges and updates are
copy-on-write: they rewrite the folders containing changed rows, so reading any version is a single Parquet scan.
"""

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from claimbook.concurrency import run_concurrently
from claimbook.operators.changes import (
    UPDATED,
    merge_outcomes,
    require_unique_keys,
    update_changes,
    update_where,
)
from claimbook.operators.key_filter import without_keys
from claimbook.operators.stacking import union_all
from claimbook.scratch import stage_as_parquet
from claimbook.session import SharedSettings
from claimbook.sources.files import Folder
from claimbook.sources.publishing import Publication

# Extracts the write's output folder, plus any `column=value` partition folders, from a data file path.
_DATA_FOLDER_PATTERN = r"/([^/=]+(?:/[^/=]+=[^/]*)*)/[^/]+$"

# Keeping one writer open per partition avoids a sort and spill. Above this limit, a task sorts its remaining rows.
# A write planned with this setting fails if another thread resets it before the write starts.
_UNSORTED_WRITE = SharedSettings({"spark.sql.maxConcurrentOutputFileWriters": "64"})

# Merges copy whole partitions and all versions are retained, so favor high compression unless the session sets a codec.
_PARTITION_CODEC = "zstd"

CommitMarkers = Mapping[str, int]


class TableNotFoundError(LookupError):
    """The table has never been written."""


class VersionNotFoundError(LookupError):
    """The requested table version does not exist."""


@dataclass(frozen=True)
class Version:
    """Metadata for one table version. `marks` holds job progress markers, committed atomically with the data."""

    number: int
    operation: str
    columns: dict
    keys: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The table schema at this version."""
        return StructType.fromJson(self.columns)

    def followed_by(
        self, operation: str, marks: CommitMarkers | None = None, **overrides
    ) -> "Version":
        """Build the next version from this one, applying `overrides` and any new commit markers."""
        marks = {**self.marks, **(marks or {})}
        return dataclasses.replace(
            self, number=self.number + 1, operation=operation, marks=marks, **overrides
        )

    def folders_beyond(self, other: "Version") -> list[str]:
        """Return the folders in this version that are not in `other`."""
        return sorted({*self.folders} - {*other.folders})


class Table:
    """A versioned table in a folder. Each change atomically commits a new version or leaves the table unchanged."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._publication = Publication(spark, location)

    def version_count(self) -> int:
        """Return the number of versions. Version numbers start at 0."""
        return self._publication.count()

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self.version_count() > 0

    def version(self, version_number: int | None = None) -> Version:
        """Return the metadata for a version, defaulting to the current one."""
        count = self.version_count()
        if count == 0:
            raise TableNotFoundError(f"There is no table at {self.location}")
        if version_number is not None and not 0 <= version_number < count:
            raise VersionNotFoundError(
                f"{self.location} has versions 0 to {count - 1}, not {version_number}"
            )
        return self._load(count - 1 if version_number is None else version_number)

    def mark(self, name: str) -> int | None:
        """Return the current value of a commit marker, or None if it is not set."""
        return self.version().marks.get(name) if self.exists() else None

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read a version, defaulting to the current one. Later writes do not affect the result."""
        version = self.version(version_number)
        return self.read_folders(version, version.folders)

    def read_folders(
        self, version: Version, folders: Sequence[str], *extra_columns: Column
    ) -> DataFrame:
        """Read the given data folders using the schema of `version`, adding any `extra_columns`."""
        reader = self.spark.read.schema(version.schema)
        if version.partition_by and folders:
            # Partition directories are spread across the output folders of different writes.
            reader = reader.options(
                basePath=self.location, ignoreInvalidPartitionPaths=True
            )
        paths = [f"{self.location}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(*version.schema.names, *extra_columns)

    def read_unshared(
        self, version_number: int, other_version_number: int
    ) -> DataFrame:
        """Read the data folders that are in the first version but not in the second."""
        version = self.version(version_number)
        return self.read_folders(
            version, version.folders_beyond(self.version(other_version_number))
        )

    def replace(
        self,
        rows: DataFrame,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        marks: CommitMarkers | None = None,
        operation: str = "write",
        split_condition: Column | None = None,
        gather: bool = True,
    ) -> None:
        """Create the table or overwrite its data, schema and commit markers. `keys` must be unique and non-null.

        Rows matching `split_condition` go in separate folders, so updating them later does not rewrite other rows.
        If `gather` is False, the rebalance shuffle is skipped: each task writes a file per partition it has rows for.
        """
        version_number, folders = self.version_count(), []

        def write_split(df: DataFrame) -> None:
            folders.extend(
                self._write(
                    _rebalance_by_partition(df, partition_by) if gather else df,
                    version_number,
                    partition_by,
                )
            )

        if split_condition is None:
            write_split(rows)
        else:
            splits = (
                rows.where(split_condition),
                rows.where(~split_condition.eqNullSafe(True)),
            )
            run_concurrently(self.spark, [partial(write_split, df) for df in splits])
        schema_json = rows.schema.toNullable().jsonValue()
        self._commit(
            Version(
                version_number,
                operation,
                schema_json,
                [*keys],
                [*partition_by],
                folders,
                dict(marks or {}),
            )
        )

    def append(self, rows: DataFrame, marks: CommitMarkers | None = None) -> None:
        """Append rows without rewriting existing data, creating the table if needed.

        Columns are matched by name, and those missing from `rows` are null.
        An empty append to an existing table commits no version unless it sets commit markers.
        """
        if not self.exists():
            self.replace(rows, marks=marks)
            return
        current = self.version()
        if current.keys:
            raise ValueError(
                f"{self.location} has keys, which an append could repeat; merge instead"
            )
        if unknown_columns := set(rows.columns) - set(current.schema.names):
            raise ValueError(
                f"{self.location} has no columns {', '.join(sorted(unknown_columns))}; add them first"
            )
        rows = _rebalance_by_partition(rows.to(current.schema), current.partition_by)
        new_folders = self._write(rows, current.number + 1, current.partition_by)
        if not self.read_folders(current, new_folders).isEmpty():
            self._commit(
                current.followed_by(
                    "append", marks, folders=[*current.folders, *new_folders]
                )
            )
        elif marks:
            self._commit(current.followed_by("append", marks))

    def merge(
        self,
        source: DataFrame,
        sequence: str | None = None,
        marks: CommitMarkers | None = None,
        operation: str = "merge",
    ) -> DataFrame:
        """Upsert `source` by key. If `sequence` is given, existing rows are replaced only by newer ones.

        Returns the changed keys with a `row_change` column. A source with duplicate keys is rejected.
        Unchanged rows in a rewritten folder are copied without rebalancing, as they are already partitioned.
        """
        current = self.version()
        if not current.keys:
            raise ValueError(f"{self.location} has no keys to match rows on")
        keys = current.keys
        source = stage_as_parquet(
            source.select(current.schema.names).to(current.schema)
        )
        require_unique_keys(source, keys)
        comparison_df = (
            source.select(*dict.fromkeys([*keys, sequence])) if sequence else source
        )
        outcomes = merge_outcomes(
            self._located(current), comparison_df, keys, sequence, carried=["_file"]
        )
        outcomes = stage_as_parquet(outcomes.select(*keys, "row_change", "_file"))

        updates = outcomes.where(F.col("row_change") == UPDATED)
        affected_folders = _collect_data_folders(updates)
        anti_joined_df, passthrough_df = without_keys(
            self.read_folders(current, affected_folders), updates, keys
        )
        upsert_dfs = without_keys(source, outcomes.where(F.isnull("row_change")), keys)
        merged_df = passthrough_df.union(
            _rebalance_by_partition(
                union_all([anti_joined_df, *upsert_dfs]), current.partition_by
            )
        )
        folders = self._rewritten(current, affected_folders, merged_df)
        self._commit(current.followed_by(operation, marks, folders=folders))
        return outcomes.where(F.isnotnull("row_change")).select(*keys, "row_change")

    def update(
        self,
        condition: Column,
        assignments: Mapping[str, Column],
        operation: str = "update",
    ) -> None:
        """Apply `assignments` to rows matching `condition`. Only folders containing changed rows are rewritten."""
        current = self.version()
        if assigned_keys := assignments.keys() & set(current.keys):
            raise ValueError(
                f"Cannot update key columns: {', '.join(sorted(assigned_keys))}"
            )
        folders = current.folders
        if affected_folders := _collect_data_folders(
            update_changes(self._located(current), condition, assignments)
        ):
            updated_df = update_where(
                self.read_folders(current, affected_folders), condition, assignments
            )
            folders = self._rewritten(current, affected_folders, updated_df)
        self._commit(current.followed_by(operation, folders=folders))

    def add_column(
        self, name: str, data_type: DataType, position: int | None = None
    ) -> None:
        """Add a column at `position` (last by default) that is null for existing rows. No data is rewritten."""
        current = self.version()
        if name.lower() in map(str.lower, current.schema.names):
            raise ValueError(f"{self.location} already has a column {name}")
        fields = current.schema.fields
        fields.insert(
            len(fields) if position is None else position, StructField(name, data_type)
        )
        self._commit(
            current.followed_by("add_column", columns=StructType(fields).jsonValue())
        )

    def restore(self, version_number: int) -> None:
        """Restore an earlier version by committing it as a new one. No data is rewritten."""
        self._commit(
            dataclasses.replace(
                self.version(version_number),
                number=self.version_count(),
                operation="restore",
            )
        )

    def compact(self) -> None:
        """Rewrite the table to compact the small files left by appends and merges."""
        current = self.version()
        rows = _rebalance_by_partition(self.read(current.number), current.partition_by)
        self._commit(
            current.followed_by(
                "compact", folders=self._rewritten(current, current.folders, rows)
            )
        )

    def _load(self, version_number: int) -> Version:
        return Version(**self._publication.receipt(version_number))

    def _commit(self, version: Version) -> None:
        self._publication.add_receipt(version.number, dataclasses.asdict(version))

    def _located(self, version: Version) -> DataFrame:
        return self.read_folders(
            version, version.folders, F.col("_metadata.file_path").alias("_file")
        )

    def _rewritten(
        self, current: Version, replaced_folders: Sequence[str], rows: DataFrame
    ) -> list[str]:
        """Write `rows` and return the table's folder list with the new folders in place of `replaced_folders`."""
        new_folders = self._write(rows, current.number + 1, current.partition_by)
        return sorted({*current.folders, *new_folders} - {*replaced_folders})

    def _write(
        self, rows: DataFrame, version_number: int, partition_by: Sequence[str]
    ) -> list[str]:
        """Write `rows` to a new output folder and return the leaf folders containing the data files."""
        folders = [Publication.folder_name(version_number)]
        path = f"{self.location}/{folders[0]}"
        if partition_by:
            codec = self.spark.conf.get(
                "spark.sql.parquet.compression.codec", _PARTITION_CODEC
            )
            with _UNSORTED_WRITE.held(rows.sparkSession):
                rows.write.partitionBy(*partition_by).parquet(path, compression=codec)
        else:
            rows.write.parquet(path)
        for _ in partition_by:
            listings = {
                folder: Folder(self.spark, f"{self.location}/{folder}").names()
                for folder in folders
            }
            folders = [
                f"{folder}/{name}"
                for folder, names in listings.items()
                for name in names
                if "=" in name
            ]
        return folders


class DraftTable(Table):
    """A table for write-audit-publish: changes are visible only to this instance until `publish` is called."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._published = super().version_count()
        self._pending: list[Version] = []

    def version_count(self) -> int:
        """Return the number of versions published before the draft was created, plus those it has added."""
        return self._published + len(self._pending)

    def publish(self) -> None:
        """Commit the pending versions. Raise `FileExistsError` if a concurrent writer changed the table."""
        while self._pending:
            super()._commit(self._pending[0])
            self._pending.pop(0)
            self._published += 1

    def _load(self, version_number: int) -> Version:
        return (
            super()._load(version_number)
            if version_number < self._published
            else self._pending[version_number - self._published]
        )

    def _commit(self, version: Version) -> None:
        self._pending.append(version)


def _rebalance_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    # Unlike repartitioning, rebalancing both coalesces small partitions and splits skewed ones.
    return rows.hint("rebalance", *map(F.col, partition_by)) if partition_by else rows


def _collect_data_folders(df: DataFrame) -> list[str]:
    folders = df.select(F.regexp_extract("_file", _DATA_FOLDER_PATTERN, 1)).distinct()
    return [unquote(folder) for (folder,) in folders.collect()]
