"""The control table, which persists the high watermark between loads."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from starlift.session import create_local_df
from starlift.sources.snapshots import Snapshot, SnapshotTable


class WatermarkStore(Protocol):
    """Storage for the watermark. Loads only advance it; rolling back a delivery resets it."""

    def read(self) -> str | None: ...

    def advance(self, watermark: str | None) -> None: ...

    def reset(self, watermark: str | None) -> None: ...


def should_advance_watermark(candidate: str | None, current: str | None) -> bool:
    """Return whether ``candidate`` should replace ``current``.

    Python's string ordering matches Spark's bytewise ordering.
    """
    return candidate is not None and (current is None or candidate > current)


@dataclass(frozen=True)
class ControlTable:
    """A watermark store backed by a single-row Parquet table with a ``last_load`` column."""

    table: SnapshotTable

    def create(self) -> None:
        """Create the table with a null watermark if it does not exist."""
        if self.table.current() is None:
            self._store(None, None)

    def read(self) -> str | None:
        return _get_snapshot_watermark(self.table.current())

    def advance(self, watermark: str | None) -> None:
        """Store ``watermark``, unless it is null or does not exceed the current value."""
        base_snapshot = self.table.current()
        if should_advance_watermark(watermark, _get_snapshot_watermark(base_snapshot)):
            self._store(watermark, base_snapshot)

    def reset(self, watermark: str | None) -> None:
        self._store(watermark, self.table.current())

    def _store(self, watermark: str | None, base_snapshot: Snapshot | None) -> None:
        watermark_df = create_local_df(
            self.table.spark, [(watermark,)], "last_load string"
        )
        self.table.publish(watermark_df, base_snapshot, last_load=watermark)


def _get_snapshot_watermark(snapshot: Snapshot | None) -> str | None:
    """Read the copy of the watermark in the snapshot metadata, which avoids a Spark job."""
    return snapshot.notes["last_load"] if snapshot else None
