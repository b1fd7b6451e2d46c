"""Whole Arrow columns of text as numpy arrays of words, lines and their hashes.

Python tasks that look at every word of a corpus work on the UTF-8 bytes of a
batch at once: word bounds come from a byte mask, and the hash of any span from
differences of one running polynomial sum, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step works on; a longer single text is one step.
STEP_BYTES = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_VALUES = np.random.default_rng(20090101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _grow_powers(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        for name, base in (("_powers", _BASE), ("_inverse_powers", _BASE_INVERSE)):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            globals()[name] = np.multiply.accumulate(factors)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def steps(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches again, cut so that each holds about ``size`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


#: Space and the five control characters U+0009 to U+000D end a word.
ASCII_BREAKS = np.zeros(256, bool)
ASCII_BREAKS[[32, 9, 10, 11, 12, 13]] = True
#: Everything in ASCII but letters and digits ends a word.
PUNCTUATION_BREAKS = np.zeros(256, bool)
PUNCTUATION_BREAKS[:128] = [not chr(c).isalnum() for c in range(128)]
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """The words of a batch of texts.

    ``doc`` is each word's text (position in the batch), ``start`` and ``end``
    its byte bounds in ``data``, ``first`` the number of words before each text
    and ``bounds`` the byte bounds of the texts.
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; of the words by default."""
        if start is None:
            start, end = self.start, self.end
        if not len(start):
            return np.zeros(0, np.uint64)
        _grow_powers(len(self.data) + 1)
        if not hasattr(self, "_sums"):
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * _powers[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * _inverse_powers[start] + (end - start).astype(np.uint64))


def words(texts: pa.Array, breaks: np.ndarray = ASCII_BREAKS, fold: bool = False) -> Words:
    """The words of each text: runs of bytes that ``breaks`` does not mark.

    Null texts have no words.  ``fold`` lower-cases A to Z.
    """
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    filled = pa.concat_arrays([filled])
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8)
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if fold:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~breaks[data]
    # A text's end also ends its last word, even where the next text follows at once.
    change = np.diff(inside)
    start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    seams = bounds[1:-1]
    seams = np.unique(seams[(seams > 0) & (seams < len(data))])
    seams = seams[(inside[seams] == 1) & (inside[seams + 1] == 1)]
    if len(seams):
        start, end = np.sort(np.concatenate([start, seams])), np.sort(np.concatenate([end, seams]))
    doc = np.searchsorted(bounds, start, "right") - 1
    first = np.searchsorted(start, bounds, "left")
    return Words(data, bounds, start, end, doc, first)


def shingles(w: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``size`` words, or of all words of a text with fewer."""
    counts = np.diff(w.first)
    n = len(hashes)
    parts_doc, parts_hash = [], []
    if n >= size:
        rolled = hashes[: n - size + 1].copy()
        for k in range(1, size):
            rolled = mix(rolled * _BASE + hashes[k : n - size + 1 + k])
        whole = w.doc[: n - size + 1] == w.doc[size - 1 :]
        parts_doc.append(w.doc[: n - size + 1][whole])
        parts_hash.append(rolled[whole])
    for d in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.uint64(counts[d]) + np.zeros(1, np.uint64)
        for h in hashes[w.first[d] : w.first[d + 1]]:
            value = mix(value * _BASE + h)
        parts_doc.append(np.array([d]))
        parts_hash.append(value)
    if not parts_doc:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(parts_doc), np.concatenate(parts_hash)
