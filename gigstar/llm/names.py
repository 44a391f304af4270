"""Names for helper columns."""

from __future__ import annotations

from collections.abc import Sequence


def free_names(taken: Sequence[str], *wanted: str) -> list[str]:
    """The wanted column names, each lengthened until it differs from all taken ones, whatever the case."""
    held = {name.lower() for name in taken}
    return [next(n for n in (name + "_" * k for k in range(len(held) + 1)) if n.lower() not in held) for name in wanted]
