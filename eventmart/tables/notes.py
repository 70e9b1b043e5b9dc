"""Metadata stored alongside a table so that jobs can restart without external state."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from eventmart.tables import files


@dataclass(frozen=True)
class TableMetadata:
    """JSON metadata in a table's directory, such as its schema, watermark or pending operation.

    Updates alternate between two files, so an interrupted write leaves the previous version
    readable, even on object stores without atomic renames.
    """

    spark: SparkSession
    folder: str

    def get(self, key: str, default: Any = None) -> Any:
        return self._current().get(key, default)

    def update(self, **changes: Any) -> None:
        """Set multiple values atomically. A value of ``None`` removes the key."""
        current = self._current()
        version = current["version"] + 1
        merged = current | changes | {"version": version}
        new_state = {key: value for key, value in merged.items() if value is not None}
        files.write_text(self.spark, self._path(version % 2), json.dumps(new_state))

    def _path(self, slot: int) -> str:
        return f"{self.folder}/_notes.{slot}.json"

    def _current(self) -> dict[str, Any]:
        states = [{"version": 0}]
        for slot in (0, 1):
            try:
                states.append(
                    json.loads(files.read_text(self.spark, self._path(slot)) or "")
                )
            except json.JSONDecodeError:
                continue
        return max(states, key=lambda state: state["version"])
