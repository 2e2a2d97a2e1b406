"""An append-only log of job progress, used to resume after an interruption."""

from __future__ import annotations

import json
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from weektwo.sources.folders import Folder

Entry = dict[str, Any]


class RunLog:
    """A log of numbered JSON Lines files, meant for a few entries per install date, not per player.

    The directory can be queried with `spark.read.json`. Dates are stored as ISO 8601 strings.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    def record(self, *entries: Entry) -> None:
        """Append the entries atomically: either all are written or none are."""
        lines = [json.dumps(entry, default=date.isoformat) + "\n" for entry in entries]
        files = self._files()
        sequence_number = int(files[-1].removesuffix(".json")) + 1 if files else 0
        self.folder.write_text(f"{sequence_number:010d}.json", "".join(lines))

    def entries(self, skip: int = 0, **filters: Any) -> list[Entry]:
        """Return entries matching `filters`, oldest first, ignoring the first `skip` log files."""
        entries = (entry for name in self._files()[skip:] for entry in self._read(name))
        return [entry for entry in entries if filters.items() <= entry.items()]

    def last(self) -> Entry | None:
        files = self._files()
        return self._read(files[-1])[-1] if files else None

    def _files(self) -> list[str]:
        return [name for name in self.folder.names() if name.endswith(".json")]

    def _read(self, name: str) -> list[Entry]:
        return [json.loads(line) for line in self.folder.read_text(name).splitlines()]
