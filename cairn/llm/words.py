"""Words of many texts as 64-bit hashes in NumPy arrays, for operators that compare word sequences."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

#: Odd multiplier that combines the hashes of consecutive words.
STEP = np.uint64(0x9E3779B97F4A7C15)

#: Odd multiplier that spreads the bits of a hash.
MIX = np.uint64(0xD6E8FEB86659FD93)

#: A 64-bit value for each byte.
BYTES = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)

#: Words whose hashes one task remembers; the memory is emptied when full.
REMEMBERED = 500_000

#: Words hashed at a time, unless one text alone is longer; keeps the arrays inside the processor's cache.
BLOCK = 60_000


class WordHashes(dict):
    """The hash of each word, computed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of a string column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def plain_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def word_blocks(texts: list[bytes | None], split: Callable[[bytes], list[bytes]],
                known: WordHashes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts in blocks: the number of the first text, words per text, and all word hashes.

    A missing text has no words. Every text is whole and lies in one block.
    """
    first, counts, parts, size = 0, [], [], 0
    for i, text in enumerate(texts):
        words = split(text) if text else []
        counts.append(len(words))
        parts.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
        size += len(words)
        if size >= BLOCK or i == len(texts) - 1:
            yield first, np.array(counts), np.concatenate(parts)
            first, counts, parts, size = i + 1, [], [], 0


def words_left(counts: np.ndarray) -> np.ndarray:
    """For each word of a block, how many words its text still has, itself included."""
    return np.repeat(np.cumsum(counts), counts) - np.arange(counts.sum())


@lru_cache(1)
def step_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of STEP and of its inverse."""
    powers, inverse = np.full((2, length), [[STEP], [pow(int(STEP), -1, 1 << 64)]], np.uint64)
    return np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


def split_hashes(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of every word in texts that stand one after the other.

    ``text`` holds their bytes, with a space for all that parts words; ``starts`` lists where texts begin.
    A word's hash is a polynomial of its bytes, taken as a difference of running sums.
    """
    inside = text != 32
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    inner = starts[(starts > 0) & (starts < len(text))]
    first[inner] |= inside[inner]
    last[inner - 1] |= inside[inner - 1]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers, inverse = step_powers(1 << max(len(text) - 1, 1).bit_length())
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(BYTES[text] * powers[:len(text)], out=sums[1:])
    hashes = (sums[ends] - sums[begins]) * inverse[begins]
    for shift in (32, 29):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * MIX
    return begins, hashes ^ (hashes >> np.uint64(32))


def sequence_hashes(hashes: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position on; words after the end of a text count as none."""
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    total = hashes.copy()
    for j in range(1, length):
        total = total * STEP + np.where(left > j, padded[j:j + len(hashes)], np.uint64(0))
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def shingle_hashes(hashes: np.ndarray, counts: np.ndarray, length: int) -> list[np.ndarray]:
    """The distinct shingles of each text of a block, sorted; a text with fewer words is one shingle."""
    left = words_left(counts)
    every = sequence_hashes(hashes, left, length)
    ends = np.cumsum(counts)
    return [np.unique(every[end - n:end - min(n, length) + 1]) if n else every[:0]
            for end, n in zip(ends.tolist(), counts.tolist())]
