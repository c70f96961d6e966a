"""What a Python worker remembers between the tasks of one job.

Spark reuses its Python workers, so what one task has learnt can serve the
next.  A worker holds one such object; tasks of other jobs release it first.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_held: dict[Hashable, Any] = {}


def remembered(key: Hashable, make: Callable[[], Any]) -> Any:
    """The worker's object for ``key``, made anew unless it is the one held now."""
    if key not in _held:
        release()
        _held[key] = make()
    return _held[key]


def release() -> None:
    """Forget what an earlier job left behind."""
    _held.clear()
