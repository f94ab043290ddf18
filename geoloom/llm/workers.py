"""Memory of Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def give_back_memory() -> None:
    """Return freed memory to the system.

    Workers stay alive for later tasks, and the allocators below numpy and Arrow would
    otherwise keep as much as the largest block of texts ever took, in every worker.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def frugal(work: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``work``, which gives back memory when it ends."""
    def run(batches: Batches) -> Batches:
        yield from work(batches)
        give_back_memory()
    return run
