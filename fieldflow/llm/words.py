"""Words of whole texts as 64-bit hashes, computed on Arrow string buffers.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. Texts stay in their UTF-8 buffers: word
edges and word hashes come from a handful of numpy passes over the bytes, so
no Python string is made per word. Memory is bounded by ``CHUNK_BYTES`` or
by one text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = " \t\n\x0b\f\r"
CHUNK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C17)  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers for a seed."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed * 0xD1B54A32D192ED03 % (1 << 64)))


_BYTE = random_words(256, 1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[ord(c) for c in WHITE_SPACE]] = True
_IS_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            for name, base in (("up", _BASE), ("down", inverse)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


def _spans(word: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true bytes; texts begin and end at ``edges``."""
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = edges[(edges > 0) & (edges < len(word))]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


class _Hasher:
    """Hashes of any byte ranges of a buffer, from one running sum."""

    def __init__(self, data: np.ndarray, lower: bool) -> None:
        up, self.down = _Powers.upto(len(data) + 1)
        self.total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * up[:-1], out=self.total[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``size`` bytes.

    Yields (first row, end row, bytes, edges), where text ``i`` of the run is
    ``bytes[edges[i]:edges[i + 1]]``. Nulls are empty texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    body = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(edges, edges[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, body[edges[row]:edges[end]], edges[row:end + 1] - edges[row]
        row = end


def hashed_texts(column: pa.Array | pa.ChunkedArray, lower: bool = False
                 ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of every text of a column, in runs of rows.

    Yields (first row, word hashes of the run, bounds), where text ``i`` of
    the run has the words ``hashes[bounds[i]:bounds[i + 1]]``. ``lower``
    treats A-Z as a-z.
    """
    for row, _, data, edges in chunks(column):
        starts, ends = _spans(~_IS_SPACE[data], edges)
        yield row, _Hasher(data, lower).of(starts, ends), np.searchsorted(starts, edges)


def stems(data: np.ndarray, edges: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Start of each run of letters (and any bytes beyond ASCII), and a column
    of hashes for the whole run and for its first ``lengths`` bytes, A-Z as a-z."""
    starts, ends = _spans(_IS_LETTER[data], edges)
    hasher = _Hasher(data, lower=True)
    columns = [hasher.of(starts, ends)] + [hasher.of(starts, np.minimum(starts + n, ends)) for n in lengths]
    return starts, np.stack(columns, axis=1)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each place; the last places, where fewer follow, have none."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = _Powers.upto(len(words))
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up, out=total[1:])
    return mix((total[length:] - total[:count]) * down[:count] + np.uint64(length))


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; of the whole sequence if shorter; none without words."""
    return runs(words, min(length, len(words))) if len(words) else words
