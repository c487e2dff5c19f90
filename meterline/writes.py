"""Names of the folders in which a stored table keeps its writes.

A stream writes ``write=<batch>.<revision>`` with revision 0, so a retried
batch replaces its own folder. A later revision is a complete state, written
by a correction or a merge: it stands for every write before it.
"""

from __future__ import annotations


def write_name(batch: int, revision: int = 0) -> str:
    """The value of ``write``; values sort in the order of the writes."""
    return f"{batch:012d}.{revision:06d}"


def _is_state(name: str) -> bool:
    return int(name.split(".")[1]) > 0


def live_writes(names: list[str]) -> list[str]:
    """The writes that a reader needs: the newest complete state and all after it."""
    names = sorted(names)
    states = [k for k, name in enumerate(names) if _is_state(name)]
    return names[states[-1] :] if states else names


def next_state(names: list[str]) -> str:
    """The name of a complete state that follows every write so far."""
    batch, revision = map(int, max(names, default=write_name(0)).split("."))
    return write_name(batch, revision + 1)
