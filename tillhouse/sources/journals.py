"""The warehouse commit log: small JSON files that commit releases and record which directories are current.

Releases that write the same tables and marks (that is, runs of the same job) share a *journal*: a
directory of sequentially numbered entries, of which only the latest is read. Different jobs never
write to the same directory, so they cannot overwrite each other's releases on any storage system.
If two jobs publish the same table, the release with the higher version wins.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from dataclasses import asdict, dataclass, field
from hashlib import sha256
from operator import itemgetter
from typing import Any

from tillhouse.sources.storage import Location


@dataclass
class JournalState:
    """A snapshot of table metadata and mark values as of release ``version``."""

    version: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)


def read_state(journals_dir: Location) -> JournalState:
    latest_entries = [
        (journals_dir / name, _length(journals_dir / name))
        for name in journals_dir.names()
    ]
    releases = [
        json.loads(_journal_entry_path(journal, entry_number).read_text())
        for journal, entry_number in latest_entries
        if entry_number
    ]
    state = JournalState()
    for release in sorted(releases, key=itemgetter("version")):
        state = JournalState(
            release["version"],
            state.tables | release["tables"],
            state.marks | release["marks"],
        )
    return state


def commit_release(journals_dir: Location, release: JournalState) -> None:
    """Atomically commit the release's tables and marks."""
    journal_key = json.dumps([sorted(release.tables), sorted(release.marks)])
    journal = journals_dir / sha256(journal_key.encode()).hexdigest()[:16]
    temp_path = journal / f"{uuid.uuid4().hex}.draft"
    entry_path = _journal_entry_path(journal, _length(journal) + 1)
    temp_path.write_text(json.dumps(asdict(release)))
    if not temp_path.rename(entry_path):
        raise OSError(
            f"could not create {entry_path.url}; is the same job running twice?"
        )


def _journal_entry_path(journal: Location, entry_number: int) -> Location:
    return journal / f"{entry_number:012d}.json"


def _length(journal: Location) -> int:
    """Find the latest entry number by exponential search. Streaming jobs add too many files to list each time."""

    def is_missing(entry_number: int) -> bool:
        return not _journal_entry_path(journal, entry_number).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
