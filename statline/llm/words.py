"""Words, hashes and n-grams of Arrow text columns, computed with numpy over whole batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
# Text bytes handled at once; one longer text is handled alone.
SLICE_BYTES = 1 << 19

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
SAME = _BYTES.astype(np.uint8)
# Words between white space, and words of ASCII letters, digits and all non-ASCII characters.
SPACED = ~np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_CODES = np.random.default_rng(20240611).integers(1, 1 << 63, 256, dtype=np.uint64) | U64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def slices(batches, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text at most, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


class Words:
    """The words of a text column: byte spans, 64-bit hashes and the range of each row.

    ``first[i]:first[i + 1]`` are the words of row i; a NULL or empty text has none.
    """

    def __init__(self, texts: pa.Array, letters: np.ndarray, case: np.ndarray = SAME):
        texts = pa.array([], pa.large_string()) if not len(texts) else pc.fill_null(texts, "").cast(pa.large_string())
        texts = pa.concat_arrays([texts])  # offsets from zero
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
        raw = texts.buffers()[2] if len(texts) else None
        data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self.data = case[data]
        inside = letters[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], inside))[:-1] if len(data) else inside
        self.start = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.concatenate((inside[1:], [False])) if len(data) else inside
        self.end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.start)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, most: int | None = None) -> np.ndarray:
        """One hash per word, or of its first ``most`` bytes."""
        up, down = _power(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.concatenate((np.zeros(1, U64), np.cumsum(_CODES[self.data] * up[: len(self.data)])))
        end = self.end if most is None else np.minimum(self.end, self.start + most)
        return mix((self._sums[end] - self._sums[self.start]) * down[self.start])


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` consecutive values, one for each start (rows are not looked at)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    total = np.zeros(n, U64)
    for i in range(size):
        total += hashes[i : i + n] * U64(pow(0xD6E8FEB86659FD93, i + 1, 1 << 64))
    return mix(total)


def ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size``-word n-grams of every row, and each row's range in them.

    A row of fewer words, but not none, has one n-gram: all of its words.
    """
    h, first = words.hashes(), words.first
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ranges = np.concatenate(([0], np.cumsum(n)))
    starts = np.arange(ranges[-1]) + np.repeat(first[:-1] - ranges[:-1], n)
    padded = np.concatenate((h, np.zeros(size, U64)))
    out = runs(padded, size)[starts]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = h[first[i] : first[i + 1]]
        out[ranges[i]] = runs(own, len(own))[0] ^ U64(len(own))
    return out, ranges


def distinct(values: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row's values and keep one of each."""
    values = values.copy()
    for a, b in zip(ranges[:-1], ranges[1:]):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[ranges[:-1][ranges[:-1] < len(values)]] = True
    kept = np.concatenate(([0], np.cumsum(fresh)))
    return values[fresh], kept[ranges]
