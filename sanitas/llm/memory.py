"""What a task remembers of the words it has met."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

# About what a dictionary takes for an entry.
_ENTRY_BYTES = 100


class WordMemory:
    """Results for words, all forgotten when they take more than ``most_bytes``.

    Room is made between texts, never while one is worked on, so the words of
    one text or batch may run over.
    """

    def __init__(self, most_bytes: int):
        self.most_bytes = most_bytes
        self.found: dict = {}
        self.held_bytes = 0

    def unknown(self, words: Iterable[str]) -> set[str]:
        return set(words).difference(self.found)

    def learn(self, word: str, result) -> None:
        self.found[word] = result
        self.held_bytes += sys.getsizeof(word) + sys.getsizeof(result) + _ENTRY_BYTES

    def make_room(self) -> bool:
        """Forget everything if the memory is used up; tells whether that happened."""
        full = self.held_bytes > self.most_bytes
        if full:
            self.forget()
        return full

    def forget(self) -> None:
        self.found, self.held_bytes = {}, 0


class LearningMemory(WordMemory):
    """Works a result out with ``work_out`` when ``found`` is asked for it the first time."""

    def __init__(self, most_bytes: int, work_out: Callable[[str], object]):
        super().__init__(most_bytes)
        self.work_out = work_out
        self.forget()

    def forget(self) -> None:
        self.found, self.held_bytes = _Results(self), 0

    def unknown(self, words: Iterable[str]) -> set[str]:
        # A set's difference would walk through all results, as they are no plain dictionary.
        return {word for word in words if word not in self.found}


class _Results(dict):
    def __init__(self, memory: LearningMemory):
        self.memory = memory

    def __missing__(self, word: str):
        self.memory.learn(word, self.memory.work_out(word))
        return self[word]
