"""Work per word that is done once per distinct word.

A text's words repeat, so values that depend on one word alone (a hash, token
ids, a score) are kept in a dictionary that fills itself. The dictionary is
emptied between batches once it is large, so a task's memory stays bounded
however many distinct words it meets.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any


class PerWord(dict):
    """``cache[word]`` is ``compute(word)``, computed at the first request."""

    def __init__(self, compute: Callable[[Any], Any], most: int = 500_000) -> None:
        super().__init__()
        self._compute, self._most = compute, most

    def __missing__(self, word: Hashable) -> Any:
        value = self[word] = self._compute(word)
        return value

    def trim(self) -> None:
        """Forget everything if more than ``most`` words are held; call it between texts."""
        if len(self) > self._most:
            self.clear()
