"""Read micro-batch metadata from a stream's checkpoint.

Spark logs a batch's timestamp and source offsets before running it, so they are identical across
retries and survive crashes.
"""

import json
from dataclasses import dataclass
from typing import NamedTuple

from tapewire.folders import Folder

# Spark local property that exposes a batch's ``caught_up_ms`` to its tasks.
CAUGHT_UP_PROPERTY = "tapewire.caughtUpMs"

_NO_OFFSET = "-"


class PlannedBatch(NamedTuple):
    """A batch's timestamp and the start and end offsets of each source.

    If the batch has no new data, everything that arrived by ``caught_up_ms`` has been read.
    Otherwise a backlog may remain, and ``caught_up_ms`` is 0.
    """

    number: int
    at_ms: int
    offsets: list[tuple[str | None, str | None]]
    caught_up_ms: int


@dataclass(frozen=True)
class Checkpoint:
    folder: Folder

    def unfinished(self) -> set[int]:
        """Return the IDs of started but uncommitted batches, which are rerun on restart."""
        started, committed = (
            (self.folder / log).matching("[0-9]*") for log in ("offsets", "commits")
        )
        return {int(name) for name in set(started) - set(committed) if name.isdigit()}

    def planned(self, batch_id: int) -> PlannedBatch:
        """Return the running batch's metadata.

        Spark purges old offset log entries but always retains the previous batch's.
        """
        timestamp_ms, end_offsets = self._entry(batch_id)
        previous_ms, start_offsets = (
            self._entry(batch_id - 1) if batch_id else (0, [None] * len(end_offsets))
        )
        # Sources are polled before a batch is timestamped, so only the previous timestamp is safe.
        return PlannedBatch(
            batch_id,
            timestamp_ms,
            list(zip(start_offsets, end_offsets)),
            previous_ms * (start_offsets == end_offsets),
        )

    def _entry(self, batch_id: int) -> tuple[int, list[str | None]]:
        _, metadata, *offsets = (
            (self.folder / "offsets").read_file(str(batch_id)).decode().splitlines()
        )
        parsed_offsets = [
            None if offset == _NO_OFFSET else offset for offset in offsets
        ]
        return json.loads(metadata)["batchTimestampMs"], parsed_offsets
