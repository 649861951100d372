"""What a Python worker keeps in memory from task to task.

Spark gives a worker tasks of many operators, one after the other. Tokenizers and
word caches take hundreds of megabytes, so a worker keeps only the one it used last.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import TypeVar

Kept = TypeVar("Kept")


@lru_cache(maxsize=1)
def kept(make: Callable[..., Kept], *args: str) -> Kept:
    """``make(*args)``, kept until the worker needs another object or :func:`let_go` is called."""
    return make(*args)


def let_go() -> None:
    """Free what other operators left; for tasks that need much memory and keep nothing themselves."""
    kept.cache_clear()
