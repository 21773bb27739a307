"""Memory of Python workers, which Spark keeps for the tasks of later stages."""

from __future__ import annotations

import ctypes
import functools
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa

from tillroll.llm import hashing, tokens

Batches = Iterator[pa.RecordBatch]


def release_memory() -> None:
    """Drop what this package has cached and hand free memory back to the machine."""
    tokens.encoder.cache_clear()
    hashing.forget_powers()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def releasing(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """A function for `mapInArrow` that releases its worker's memory when a task ends."""
    @functools.wraps(run)
    def task(batches: Batches) -> Batches:
        try:
            yield from run(batches)
        finally:
            release_memory()

    return task
