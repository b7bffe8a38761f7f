"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of ASCII letters and digits and of any non-ASCII characters. Texts are
packed into chunks of about ``CHUNK_BYTES`` so that numpy's fixed costs are shared by short
texts while memory stays bounded; a longer text forms a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import xxhash

CHUNK_BYTES = 1 << 20
# Longer words are hashed one by one.
LONG_WORD = 64

_OFFSET = np.uint64(0xCBF29CE484222325)
_PRIME = np.uint64(0x100000001B3)

_IN_WORD = np.zeros(256, dtype=np.uint8)
for _low, _high in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _IN_WORD[_low:_high + 1] = 1


@dataclass
class Chunk:
    """Words of consecutive texts: ``first`` is the number of the first text, ``doc`` counts from it."""

    first: int
    count: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    text_starts: np.ndarray

    def text(self, start: int, end: int) -> str:
        return self.data[start:end].tobytes().decode(errors="replace")


def _lower(data: np.ndarray, accents: bool) -> np.ndarray:
    capital = (data >= 65) & (data <= 90)
    if accents:
        # The accented Latin-1 capitals are 0xC3 followed by 0x80-0x9E, but for the times sign 0x97.
        second = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
        capital[1:] |= second
    return data + (capital.astype(np.uint8) << 5)


def _chunk(first: int, texts: list[bytes], accents: bool) -> Chunk:
    data = _lower(np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8), accents)
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=np.uint8(0)))
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Chunk(first, len(texts), data, starts, ends, np.searchsorted(text_starts, starts, side="right") - 1, text_starts)


def chunks(texts: Iterable[str | bytes | None], accents: bool = True) -> Iterator[Chunk]:
    """Chunks covering every text in order; null texts have no words.

    A-Z are lower-cased, with ``accents`` also the accented capitals of Western languages;
    both keep every byte position.
    """
    held: list[bytes] = []
    first = size = 0
    for text in texts:
        data = text.encode() if isinstance(text, str) else text or b""
        if held and size + len(data) > CHUNK_BYTES:
            yield _chunk(first, held, accents)
            first, held, size = first + len(held), [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield _chunk(first, held, accents)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(chunk: Chunk, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
    """64-bit hashes of the words, then for each of ``prefixes`` those of the words' first bytes.

    A word shorter than a prefix has 0 there.
    """
    lengths = chunk.ends - chunk.starts
    state = np.full(len(lengths), _OFFSET)
    heads = []
    live = np.arange(len(lengths))
    for j in range(LONG_WORD):
        live = live[lengths[live] > j]
        if not len(live):
            break
        state[live] = (state[live] ^ chunk.data[chunk.starts[live] + j]) * _PRIME
        if j + 1 in prefixes:
            head = np.zeros(len(lengths), dtype=np.uint64)
            head[live] = mix(state[live] + np.uint64(j + 1))
            heads.append(head)
    for i in np.flatnonzero(lengths > LONG_WORD):
        state[i] = xxhash.xxh64_intdigest(chunk.data[chunk.starts[i]:chunk.ends[i]].tobytes())
    heads += [np.zeros(len(lengths), dtype=np.uint64)] * (len(prefixes) - len(heads))
    return [mix(state), *heads]


def word_hash(word: str) -> int:
    """The hash ``word_hashes`` gives a single word."""
    return int(word_hashes(next(chunks([word])))[0][0])


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive hashes of every ``size`` consecutive word hashes."""
    total = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for k in range(size):
        total = total * _PRIME + hashes[k:k + len(total)]
    return mix(total)


class HashSet:
    """Membership and position of 64-bit hashes in a small fixed set."""

    def __init__(self, values: np.ndarray):
        self.values = np.sort(np.asarray(values, dtype=np.uint64))
        self.seen = np.zeros(1 << 16, dtype=bool)
        self.seen[self.values & np.uint64(0xFFFF)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that are members, and which members they are."""
        at = np.flatnonzero(self.seen[hashes & np.uint64(0xFFFF)])
        if not len(at) or not len(self.values):
            return at[:0], at[:0]
        member = np.minimum(np.searchsorted(self.values, hashes[at]), len(self.values) - 1)
        hit = self.values[member] == hashes[at]
        return at[hit], member[hit]
