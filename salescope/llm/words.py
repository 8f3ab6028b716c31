"""Words of whole texts as 64-bit hashes, computed in numpy over Arrow's own text buffers.

No Python string is made per word: word borders come from a lookup table over bytes, and the
hash of a word is a difference of prefix sums of a polynomial over its bytes. A batch is worked
through in slices of bounded size, cut between words, so long texts need no more memory than
their own words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_WRAP = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordRule:
    """Which bytes belong to words, and whether A-Z count as a-z. Bytes of 128 and more always belong."""

    def __init__(self, separators: bytes, lower: bool):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        folded = np.arange(256, dtype=np.uint64)
        if lower:
            folded[65:91] += np.uint64(32)
        self.values = mix(folded + np.uint64(1))


#: Words between ASCII white space, as they stand.
SPACED = WordRule(b"\t\n\v\f\r ", lower=False)
#: Words between ASCII white space, A-Z lower-cased.
SPACED_LOWER = WordRule(b"\t\n\v\f\r ", lower=True)
#: Runs of letters and digits (and everything outside ASCII), A-Z lower-cased.
ALPHANUMERIC_LOWER = WordRule(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


class _Powers:
    """Powers of the polynomial's base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up, self.down = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_BASE, size, _WRAP + 1))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(_BASE, -size, _WRAP + 1))])
        return self.up[:n], self.down[:n]


_powers = _Powers()


def _slice_words(data: np.ndarray, breaks: np.ndarray, rule: WordRule) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words in ``data``; a word also ends at each position of ``breaks``."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = rule.inside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[breaks] |= inside[breaks]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    ends[breaks[breaks > 0]] |= inside[breaks[breaks > 0] - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(rule.values[data] * up[:-1], out=sums[1:])
    return starts, mix((sums[stops] - sums[starts]) * down[starts])


def hashed_words(texts: pa.Array, rule: WordRule) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and each text's borders in them (one more than texts).

    A null text has no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        to = min(at + _SLICE_BYTES, end)
        while to < end:  # cut between words, or between texts
            found = np.flatnonzero(~rule.inside[data[at:to]])
            border = offsets[np.searchsorted(offsets, to, "right") - 1]
            if len(found) or border > at:
                to = max(at + int(found[-1]) + 1 if len(found) else 0, int(border))
                break
            to = min(to + (to - at), end)
        breaks = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to, "right")] - at
        first, own = _slice_words(data[at:to], np.unique(breaks), rule)
        starts.append(first + at)
        hashes.append(own)
        at = to
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two that depends on their order."""
    return mix(a * np.uint64(0xD6E8FEB86659FD93) + (b ^ (b >> np.uint64(32))))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` consecutive words, by start. Windows over a text's border are the caller's to skip."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    width, windows = 1, words
    while width < size:
        step = min(width, size - width)
        windows = join_hashes(windows[: len(windows) - step], windows[step:])
        width += step
    return windows


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """True for each word at which a whole window of its own text starts."""
    inside = np.zeros(int(bounds[-1]) + 1, np.int64)
    lengths = np.diff(bounds)
    long = lengths >= size
    np.add.at(inside, bounds[:-1][long], 1)
    np.add.at(inside, bounds[1:][long] - size + 1, -1)
    return np.cumsum(inside[:-1]) > 0


def text_batches(batches: Iterator[pa.RecordBatch], max_bytes: int = 1 << 25) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` column takes about ``max_bytes`` at most (one text may exceed it)."""
    for batch in batches:
        at = 0
        sizes = np.asarray(pc.binary_length(batch["text"]).fill_null(0), np.int64)
        while at < batch.num_rows:
            n = max(1, int(np.searchsorted(np.cumsum(sizes[at:]), max_bytes, "right")))
            yield batch.slice(at, n)
            at += n
