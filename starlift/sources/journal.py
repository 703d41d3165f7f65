"""An append-only log of numbered JSON files in which jobs record completed work."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from starlift.sources import filesystem


class ConcurrentUpdateError(RuntimeError):
    """Another run committed a conflicting update first. No part of the failed update is visible."""


@dataclass(frozen=True)
class Journal:
    """A log of immutable entries numbered from 1. Only one writer can commit each number."""

    spark: SparkSession
    folder: str

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if the journal is empty."""
        latest_file = filesystem.find_last_entry(self.spark, self.folder, "*.json")
        return int(latest_file.name.removesuffix(".json")) if latest_file else 0

    def last(self) -> Any:
        """Return the latest entry, or None if the journal is empty."""
        entry_number = self.last_number()
        return self.read(entry_number) if entry_number else None

    def entries(self) -> Iterator[Any]:
        return map(self.read, range(1, self.last_number() + 1))

    def append(self, entry: Any) -> None:
        self.write(self.last_number() + 1, entry)

    def read(self, entry_number: int) -> Any:
        return json.loads(filesystem.read_text(self.spark, self._path(entry_number)))

    def write(self, entry_number: int, entry: Any) -> None:
        try:
            filesystem.create_text(
                self.spark, self._path(entry_number), json.dumps(entry)
            )
        except FileExistsError as exc:
            raise ConcurrentUpdateError(f"another run has written {exc}") from None

    def _path(self, entry_number: int) -> str:
        return f"{self.folder}/{entry_number:012d}.json"
