"""Job progress, stored as small checkpoint files that survive restarts and can be read by other jobs."""

from __future__ import annotations

import json
import re

from scanlane.sources.folders import Folder

_RETAINED_CHECKPOINTS = 2


def validate_name(name: str) -> str:
    """Validate and return a worker or subscription name, which is also used in folder names."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"{name!r} must be a letter or digit, followed by those, dots, dashes or underscores"
        )
    return name


def worker_folder_name(base_name: str, worker: str | None) -> str:
    """Return the name of a per-worker folder, or `base_name` for an unnamed worker."""
    return f"{base_name}-{validate_name(worker)}" if worker else base_name


class ProgressCheckpoint:
    """A single-writer JSON value. Each update is a new numbered file, so a crash leaves the old or the new value."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def read(self, before: int | None = None) -> dict | None:
        """Return the latest value, optionally limited to versions below `before`, or None if there is none."""
        while versions := [
            version for version in self._numbers() if before is None or version < before
        ]:
            # The writer may have written newer checkpoints and deleted this one since the listing.
            if (text := self.folder.read_note(str(versions[-1]))) is not None:
                return json.loads(text)
        return None

    def write(self, value: dict | None, version: int | None = None) -> None:
        """Write a value, by default as the next version. An existing version is not overwritten."""
        versions = self._numbers()
        version = max(versions, default=-1) + 1 if version is None else version
        self.folder.write_note(str(version), json.dumps(value))
        for old_version in sorted({*versions, version})[:-_RETAINED_CHECKPOINTS]:
            (self.folder / str(old_version)).discard()

    def superseded(self) -> list[Folder]:
        """Return the checkpoint files from earlier runs that are no longer read."""
        return [
            self.folder / str(version)
            for version in self._numbers()[:-_RETAINED_CHECKPOINTS]
        ]

    def _numbers(self) -> list[int]:
        return sorted(map(int, self.folder.children()))


class ConsumerRegistry:
    """The named jobs that share a ledger or topic. Each writes only its own checkpoint, so no locking is needed."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def __getitem__(self, name: str) -> ProgressCheckpoint:
        return ProgressCheckpoint(self.folder / validate_name(name))

    def members(self) -> dict[str, dict]:
        """Return the progress of every consumer that has not deregistered."""
        return {
            name: value
            for name in self.folder.children()
            if (value := self[name].read())
        }

    def sign_off(self, name: str) -> None:
        if name not in self.folder.children():
            raise ValueError(f"{name!r} is not one of {self.folder.children()}")
        self[name].write(None)

    def superseded(self) -> list[Folder]:
        return [
            checkpoint
            for name in self.folder.children()
            for checkpoint in self[name].superseded()
        ]
