"""Tables that a Python worker keeps from task to task, one operator's at a time."""

from __future__ import annotations

from collections.abc import Callable

_held: dict[str, Callable[[], None]] = {}


def keep_only(name: str, release: Callable[[], None]) -> None:
    """Says that this worker now uses the table ``name``, and releases those of other operators."""
    for other in [n for n in _held if n != name]:
        _held.pop(other)()
    _held[name] = release
