"""Release unused Python worker memory between tasks.

Once a task chains two Python operators, an executor has more workers than cores and reuses them round-robin. Their
allocators retain freed memory, so every idle worker would eventually hold the peak memory of the largest task.
"""

import ctypes
import inspect
import sys
from collections.abc import Callable
from functools import wraps

import pyarrow as pa


def frees_memory[**P, T](work: Callable[P, T]) -> Callable[P, T]:
    """Decorate a task function or generator to release unused memory to the OS when it returns or is exhausted."""

    def function_wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        try:
            return work(*args, **kwargs)
        finally:
            _release_unused_memory()

    def generator_wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        try:
            yield from work(*args, **kwargs)
        finally:
            _release_unused_memory()

    wrapper = wraps(work)(
        generator_wrapper if inspect.isgeneratorfunction(work) else function_wrapper
    )
    # Spark inspects the parameter count to decide whether to pass the grouping key.
    wrapper.__signature__ = inspect.signature(work)
    return wrapper


def _release_unused_memory() -> None:
    """Release unused memory from Arrow's pool and from the C heap used by NumPy. Only glibc supports heap trimming."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
