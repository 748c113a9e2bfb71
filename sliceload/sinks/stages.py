"""A table's sibling staging directory and the journal of replaced partition locations."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from sliceload.storage import HadoopFileSystem

_JOURNAL_DIR = "_replaced"
_ABANDONED = "_ABANDONED"


@dataclass(frozen=True)
class StageFolders:
    files: HadoopFileSystem
    folder: str

    def new(self) -> str:
        return self.files.new_name(self.folder)

    def all(self) -> list[str]:
        return [self.folder + name for name in self.files.names(self.folder)]

    def abandon(self, stage_root: str) -> None:
        """Mark a stage as abandoned, meaning no more of its partitions will be swapped in."""
        if not self.files.exists(f"{stage_root}/{_ABANDONED}"):
            self.files.write_text(f"{stage_root}/{_ABANDONED}", "")

    def is_abandoned(self, stage_root: str, max_age: timedelta) -> bool:
        """Return whether the stage is marked abandoned or completed more than ``max_age`` ago."""
        if self.files.exists(f"{stage_root}/{_ABANDONED}"):
            return True
        success_marker = f"{stage_root}/_SUCCESS"
        return (
            self.files.exists(success_marker)
            and self.files.modified_at(success_marker) < datetime.now(UTC) - max_age
        )

    def record_replaced(self, locations: Mapping[int | None, str]) -> None:
        """Append the partition locations that are about to be replaced to the journal."""
        if locations:
            entry_path = f"{self.folder}{_JOURNAL_DIR}/{time.time_ns():020d}.json"
            self.files.write_text(entry_path, json.dumps(list(locations.items())))

    def replaced(self) -> Iterator[tuple[int | None, str]]:
        """Yield every (partition, location) pair in the journal, oldest first."""
        for name in self.files.names(journal_dir := self.folder + _JOURNAL_DIR):
            yield from json.loads(self.files.read_text(f"{journal_dir}/{name}"))
