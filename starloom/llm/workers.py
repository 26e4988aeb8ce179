"""Memory of Python workers, which live on from job to job."""

from __future__ import annotations

import ctypes
import ctypes.util
import gc

import pyarrow as pa

from starloom.llm.tokens import segment_encoder


def give_back() -> None:
    """Return memory that nothing uses any more to the system; called where a task ends."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(ctypes.util.find_library("c")), "malloc_trim", None)
    if trim:
        trim(0)


def forget_encoders() -> None:
    """Give back what tokenizing has kept in this worker for its next task.

    Called where other work begins.  An encoder with its words takes some hundred
    megabytes, next to which that work might not fit.
    """
    if segment_encoder.cache_info().currsize:
        segment_encoder.cache_clear()
        gc.collect()
        give_back()
