"""Fault injection for interrupting a job while it updates an output folder."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from rollbook.sinks.folders import OutputFolder

_moves_until_failure: dict[str, int] = {}


class Stopped(Exception):
    """Raised to simulate a process crash."""


def inject_failure_after(n_moves: int, folder: Path) -> None:
    """Fail once after `n_moves` moves in the folder. An update's first move is its commit point."""
    _moves_until_failure[str(folder)] = n_moves


@contextmanager
def stoppable_folders() -> Iterator[None]:
    original_move = OutputFolder._move

    def move_or_fail(folder, source, target):
        remaining_moves = _moves_until_failure.pop(folder.path, None)
        if remaining_moves == 0:
            raise Stopped
        if remaining_moves:
            _moves_until_failure[folder.path] = remaining_moves - 1
        original_move(folder, source, target)

    with patch.object(OutputFolder, "_move", move_or_fail):
        yield
