"""Hashes of the words of many texts at once."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterable, Iterator

import numpy as np

from shelfwise.udfs import ship_by_value

ship_by_value(__name__)

#: Texts are hashed in groups of about so many bytes; a longer text is a group of its own.
GROUP_BYTES = 1 << 20
_random = np.random.default_rng(20240607)
#: A random number for each byte, the same for A-Z and a-z; 0 marks white space.
_BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_BYTES[[9, 10, 11, 12, 13, 32]] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def remembered(name: str, make: Callable[[], object]) -> object:
    """An object that a worker process keeps from one task to the next.

    Task code is unpickled anew for each task, and its globals with it, so the
    object lies in a module of its own. Each name should hold a bounded object.
    """
    memory = vars(sys.modules.setdefault("_shelfwise_memory", types.ModuleType("_shelfwise_memory")))
    if name not in memory:
        memory[name] = make()
    return memory[name]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_group(texts: list[bytes]) -> list[np.ndarray]:
    data = np.frombuffer(b" ".join(texts), np.uint8)
    values = _BYTES[data]
    letters = np.flatnonzero(values)
    ends = np.cumsum([len(t) + 1 for t in texts])
    if not len(letters):
        return [np.empty(0, np.uint64)] * len(texts)
    starts = np.flatnonzero(np.diff(letters, prepend=-2) > 1)
    lengths = np.diff(starts, append=len(letters))
    power = np.multiply.accumulate(np.full(int(lengths.max()), _BASE))
    within = np.arange(len(letters)) - np.repeat(starts, lengths)
    hashes = mix(np.add.reduceat(values[letters] * power[within], starts))
    return np.split(hashes, np.searchsorted(letters[starts], ends[:-1]))


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """A 64-bit hash for each word of each text, with A-Z lower-cased.

    Words are the runs of bytes other than blanks, tabs and line breaks
    (0x20 and 0x09 to 0x0D).
    """
    group, size = [], 0
    for text in texts:
        group.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(group[-1])
        if size >= GROUP_BYTES:
            yield from _hash_group(group)
            group, size = [], 0
    if group:
        yield from _hash_group(group)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct hashes of ``width`` words in a row; of all words if there are fewer; none without words."""
    if not len(words):
        return words
    short = len(words) < width
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, np.uint64(width if short else 0))
    for i in range(width):
        total = total * _BASE + words[i : len(words) - width + 1 + i]
    return np.unique(mix(total))
