"""Limit Python worker memory usage between the stages of a job.

Spark reuses Python workers, and an executor has more workers than cores. Without explicit cleanup,
each worker retains its peak memory and the caches from every stage it has run.
"""

import ctypes
import sys
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext

_Value = TypeVar("_Value")

# NumPy and the tokenizers allocate through libc. malloc_trim is only available in glibc.
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


@dataclass
class _CacheEntry:
    arguments: tuple[Hashable, ...]
    value: object
    stage: int | None = None


_stage_cache: dict[Callable, _CacheEntry] = {}


def cached_for_stage(factory: Callable[..., _Value]) -> Callable[..., _Value]:
    """Cache the latest result of ``factory`` for reuse by tasks in the same stage."""

    def wrapper(*args: Hashable) -> _Value:
        if factory not in _stage_cache or _stage_cache[factory].arguments != args:
            _stage_cache.pop(factory, None)
            _stage_cache[factory] = _CacheEntry(args, factory(*args))
        _stage_cache[factory].stage = _stage()
        return _stage_cache[factory].value

    return wrapper


def release_memory() -> None:
    """Evict cache entries not used by the current stage and return freed memory to the OS."""
    for factory in [
        factory for factory, entry in _stage_cache.items() if entry.stage != _stage()
    ]:
        del _stage_cache[factory]
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(0)


def _stage() -> int | None:
    context = TaskContext.get()
    return context.stageId() if context else None
