"""A task-local priority queue that keeps a bounded number of items in memory and spills the rest to sorted files.

Items are rows of a structured NumPy array with a ``key`` field, and are pushed and popped in batches.
"""

import uuid
from collections.abc import Iterable, Iterator

import numpy as np

from semblance.sources.files import Folder

# Merge the spill files once there are this many. Each is read in chunks of 1 / _MAX_SPILL_FILES of the memory budget.
_MAX_SPILL_FILES = 16


class SpillingQueue:
    """Holds about ``memory_items`` items in memory, plus as many in read buffers. Does not clean up ``spill_dir``."""

    def __init__(self, dtype: np.dtype, memory_items: int, spill_dir: str):
        self._type = dtype
        self._memory_items = memory_items
        self._location = spill_dir
        self._held: list[_Run] = []
        self._spilled: list[_Run] = []

    def push(self, items: np.ndarray) -> None:
        self._held.append(_Run([_sort_by_key(items)]))
        if sum(len(run.head) for run in self._held) > self._memory_items:
            self._held, self._spilled = [], [*self._spilled, self._written(self._held)]
        if len(self._spilled) >= _MAX_SPILL_FILES:
            self._spilled = [self._written(self._spilled)]

    def pop_through(self, max_key: np.generic) -> np.ndarray:
        """Remove and return all items with a key up to and including ``max_key``, in no particular order."""
        popped = [
            chunk
            for run in self._held + self._spilled
            for chunk in run.take_through(max_key)
        ]
        self._held, self._spilled = (
            [run for run in runs if len(run.head)]
            for runs in (self._held, self._spilled)
        )
        return np.concatenate([np.empty(0, self._type), *popped])

    def _written(self, runs: list["_Run"]) -> "_Run":
        """Merge sorted runs into one spill file and return a run that reads from it."""
        folder = Folder(self._location)
        filename = uuid.uuid4().hex
        with folder.create(filename) as file:
            while runs := [run for run in runs if len(run.head)]:
                max_key = min(run.head["key"][-1] for run in runs)
                chunks = [chunk for run in runs for chunk in run.take_through(max_key)]
                file.write(_sort_by_key(np.concatenate(chunks)).tobytes())
        return _Run(self._chunks(folder, filename))

    def _chunks(self, folder: Folder, filename: str) -> Iterator[np.ndarray]:
        with folder.open(filename) as file:
            while chunk := file.read(
                max(1, self._memory_items // _MAX_SPILL_FILES) * self._type.itemsize
            ):
                yield np.frombuffer(chunk, self._type)


class _Run:
    """A sorted run read in chunks. ``head`` is the rest of the current chunk, and is empty only once the run is exhausted."""

    def __init__(self, chunks: Iterable[np.ndarray]):
        self._chunks = iter(chunks)
        self.head = next(self._chunks)

    def take_through(self, max_key: np.generic) -> Iterator[np.ndarray]:
        while len(self.head) and self.head["key"][0] <= max_key:
            count = np.searchsorted(self.head["key"], max_key, "right")
            taken = self.head[:count]
            remaining = self.head[count:]
            self.head = remaining if len(remaining) else next(self._chunks, remaining)
            yield taken


def _sort_by_key(items: np.ndarray) -> np.ndarray:
    return items[np.argsort(items["key"], kind="stable")]
