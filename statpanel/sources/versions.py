"""Atomic updates to Parquet tables using a commit log.

Data files are written to a new directory under ``data/`` and published by creating a small numbered file under
``commits/``. A job that fails before committing leaves the previous version readable and is safe to rerun.
Files are never deleted, so concurrent readers are safe; old data directories are left to the storage retention
policy, which must exclude ``commits/``. A single writer is assumed, and a concurrent writer fails on commit.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from statpanel.sources import files
from statpanel.sources.parquet import read_parquet, write_parquet

# Compaction ratio: each layer has more than this many times the rows of the next newer layer.
_LAYER_GROWTH = 8


@dataclass(frozen=True)
class Version:
    """A committed version: its 1-based number and the commit metadata that locates its files."""

    number: int
    notes: dict[str, Any]


@dataclass(frozen=True)
class VersionedFolder:
    """A directory versioned by a commit log."""

    spark: SparkSession
    root: str

    def latest(self) -> Version | None:
        """Return the latest version, or ``None`` if there are no commits.

        Commit numbers are contiguous, so an exponential search followed by a binary search avoids listing them all.
        """
        low, high = 0, 1
        while files.exists(self.spark, self._commit_path(high)):
            low, high = high, 2 * high
        while (mid := (low + high) // 2) > low:
            if files.exists(self.spark, self._commit_path(mid)):
                low = mid
            else:
                high = mid
        if not low:
            return None
        return Version(
            low, json.loads(files.read_text(self.spark, self._commit_path(low)))
        )

    def current(self) -> Version:
        """Return the latest version, or raise ``FileNotFoundError`` if there are no commits."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.root}")
        return version

    def new_folder(self) -> str:
        """Generate a unique data directory name."""
        return uuid.uuid4().hex

    def path(self, folder: str) -> str:
        """Return the full path of a data directory."""
        return f"{self.root}/data/{folder}"

    def commit(self, after: Version | None, **metadata: Any) -> Version:
        """Commit a new version. Raise ``FileExistsError`` if ``after`` already has a successor."""
        version_number = after.number + 1 if after else 1
        files.create_text_atomically(
            self.spark, self._commit_path(version_number), json.dumps(metadata)
        )
        return Version(version_number, metadata)

    def notes(self, schema: str) -> DataFrame:
        """Read the metadata of all commits into a DataFrame."""
        return files.read_json_lines(self.spark, f"{self.root}/commits", schema)

    def _commit_path(self, version_number: int) -> str:
        return f"{self.root}/commits/{version_number:010}.json"


@dataclass(frozen=True)
class _Layer:
    folder: str
    rows: int


class LayeredTable:
    """A versioned merge-on-read table with one row per key that applies small changes without a full rewrite.

    Each change is committed as a new layer, and reads merge the layers with ``combine(older, newer)``. A layer is
    compacted into the previous one once it reaches a set fraction of that layer's size. This keeps the layer count
    low, and the amortised cost of a merge scales with the size of the changes rather than the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        self._versions = VersionedFolder(spark, root)
        self._combine = combine

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.latest() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._combined(self._layers(self._versions.current()))

    def merge(self, changes_df: DataFrame) -> None:
        """Commit a new version that includes ``changes_df``, which must have one row per key."""
        version = self._versions.latest()
        layers = [*(self._layers(version) if version else []), self._write(changes_df)]
        while len(layers) > 1 and layers[-2].rows <= _LAYER_GROWTH * layers[-1].rows:
            layers[-2:] = [self._write(self._combined(layers[-2:]))]
        self._versions.commit(version, layers=[asdict(layer) for layer in layers])

    def _write(self, df: DataFrame) -> _Layer:
        folder = self._versions.new_folder()
        return _Layer(folder, write_parquet(df, self._versions.path(folder)).count())

    def _combined(self, layers: Sequence[_Layer]) -> DataFrame:
        newest_first = (
            read_parquet(self._versions.spark, self._versions.path(layer.folder))
            for layer in layers[::-1]
        )
        return reduce(
            lambda newer_df, older_df: self._combine(older_df, newer_df), newest_first
        )

    @staticmethod
    def _layers(version: Version) -> list[_Layer]:
        return [_Layer(**layer) for layer in version.notes["layers"]]
