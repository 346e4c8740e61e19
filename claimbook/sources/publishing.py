"""Atomic publishing of tables, exports and models, so that readers never see a partial write.

Spark writes to a new folder. Once the write succeeds, it is committed by adding a receipt: a small numbered
manifest that points to the folder. Readers use the latest receipt. A job that fails or loses its cluster leaves
at most an orphaned folder, and published data is never overwritten or deleted.
"""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from claimbook.sources.files import Folder


class Publication:
    """A storage location with versioned data folders and their receipts. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._receipts = Folder(spark, f"{location}/receipts")
        self._seen: dict[int, dict] = {}

    def count(self) -> int:
        """Count the receipts using exponential search, which relies on consecutive numbering from 0."""
        low = max(self._seen, default=-1)
        high = low + 1
        while self._has(high):
            low, high = high, 2 * high + 1
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has(mid) else (low, mid)
        return high

    def receipt(self, version: int) -> dict:
        """Return the contents of a receipt. Receipts are immutable, so the result is cached."""
        if version not in self._seen:
            self._seen[version] = json.loads(
                self._receipts.read_text(f"{version}.json")
            )
        return self._seen[version]

    def add_receipt(self, version: int, receipt: dict) -> None:
        """Commit a version by writing its receipt; raise `FileExistsError` if another writer committed it first."""
        self._receipts.write_new_text(f"{version}.json", json.dumps(receipt))

    @staticmethod
    def folder_name(version: int) -> str:
        """Generate a unique data folder name that sorts by version."""
        return f"{version:09d}-{uuid.uuid4().hex[:12]}"

    def replace(self, write_fn: Callable[[str], None]) -> str:
        """Write a new folder with `write_fn`, publish it as the current version, and return its path."""
        version = self.count()
        folder = self.folder_name(version)
        write_fn(f"{self.location}/{folder}")
        self.add_receipt(version, {"folder": folder})
        return f"{self.location}/{folder}"

    def current_folder(self) -> str:
        """Return the path of the folder most recently published by `replace`."""
        if not self._has(0):
            raise FileNotFoundError(f"Nothing is published at {self.location}")
        return f"{self.location}/{self.receipt(self.count() - 1)['folder']}"

    def _has(self, version: int) -> bool:
        return self._receipts.has(f"{version}.json")
