"""An adaptive range coder for token ids below 2**16, over many independent blocks at once.

Every block starts from the same state, so any block can be read alone. The next id is predicted
from the two ids before it (order 2), from the one before it (order 1), and from how often ids of
its class, half an octave wide, have come so far (order 0). The three are mixed: each gets a part of the range in
proportion to how often it was right in this block. numpy works on all blocks step by step, one id of each.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 2048
_CONTEXTS = 1024
_SLOTS = 32
_LOW = np.uint64(1 << 32)
#: First ids of the classes: 0, 256, then two a power of two. Early ids are the frequent ones.
_FIRST = np.array([0, 256, 512, 1024, 1536, 2048, 3072, 4096, 6144, 8192, 12288, 16384, 24576, 32768, 49152], np.uint32)
_CLASSES = len(_FIRST)
_CLASS = np.repeat(np.arange(_CLASSES), np.diff([*_FIRST.tolist(), 65536]))
#: An id's part of its class, as the power of two of that part in 2**14.
_SHIFT = (14 - np.log2(np.diff([*_FIRST.tolist(), 65536]))).astype(np.uint32)
_BORDERS = np.arange(_CLASSES + 1)[:, None]
#: Blocks worked on at once: their contexts stay in a processor's cache.
_TOGETHER = 2048


class _Mixture:
    """The predictions of all blocks; coder and decoder bring it up to date in the same way.

    Numbers inside the range are below 2**31, so 32 bits hold them; only the range itself has 64.
    """

    def __init__(self, blocks: int):
        self.each = np.arange(blocks)
        self.memory = np.zeros((2, blocks * _CONTEXTS), np.uint16)  # the id last seen after a context, by order
        self.right = np.ones((2, blocks), np.uint32)
        self.below = np.repeat(_BORDERS.astype(np.uint16), blocks, 1)  # ids seen in lower classes, each class counted once more
        self.before, self.last = np.zeros(blocks, np.uint32), np.zeros(blocks, np.uint32)
        self.seen = 0

    def guess(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.uint32]:
        """The order-2 and order-1 guesses, their parts of ``_SLOTS``, and the size of a slot, the same in all blocks."""
        base, own = self.each * _CONTEXTS, self.last * np.uint32(40503)
        self.at = (base + ((self.before * np.uint32(40503) + self.last * np.uint32(30011)) >> 4 & _CONTEXTS - 1), base + (own >> 4 & _CONTEXTS - 1))
        parts = 1 + self.right * np.uint32(_SLOTS // 2 - 2) // np.uint32(self.seen + 2)
        return self.memory[0].take(self.at[0]), self.memory[1].take(self.at[1]), parts[0], parts[1], np.uint32((self.seen + _CLASSES) << 14)

    def share(self, by: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the classes ``by`` start in a slot, and the width of one of their ids."""
        at = by * len(self.each) + self.each
        start = self.below.take(at).astype(np.uint32)
        return start << 14, (self.below.take(at + len(self.each)) - start) << _SHIFT.take(by)

    def learn(self, ids: np.ndarray, by: np.ndarray, is_two: np.ndarray, is_one: np.ndarray) -> None:
        self.right[0] += is_two
        self.right[1] += is_one
        self.seen += 1
        self.memory[0][self.at[0]] = ids
        self.memory[1][self.at[1]] = ids
        self.below += _BORDERS.astype(np.uint8) > by.astype(np.uint8)
        self.before, self.last = self.last, ids.astype(np.uint32)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Each row of ``ids`` (blocks by ids) as the bytes of one block."""
    return [code for at in range(0, len(ids), _TOGETHER) for code in _encode(np.ascontiguousarray(ids[at : at + _TOGETHER].T, np.uint16))]


def _encode(steps: np.ndarray) -> list[bytes]:
    length, blocks = steps.shape
    model, each = _Mixture(blocks), np.arange(blocks)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    words, at = np.zeros((length + 3, blocks), np.uint64), np.zeros(blocks, np.int64)
    for own in steps:
        two, one, part_two, part_one, slot = model.guess()
        by = _CLASS.take(own)
        start, width = model.share(by)
        guessed = part_two + part_one
        rest = _SLOTS - guessed
        is_one, is_two = one == own, two == own
        begin = guessed * slot + rest * (start + width * (own - _FIRST.take(by)))
        begin = np.where(is_two, 0, np.where(is_one, part_two * slot, begin))
        width = np.where(is_two, part_two * slot, np.where(is_one, part_one * slot, width * rest))
        unit = span // np.uint64(slot * np.uint32(_SLOTS))
        moved = low + unit * begin
        carried = np.flatnonzero(moved < low)
        words[at[carried] - 1, carried] += np.uint64(1)
        low, span = moved, unit * width
        full = np.flatnonzero(span < _LOW)
        words[at[full], full] = low[full] >> np.uint64(32)
        at[full] += 1
        low[full] <<= np.uint64(32)
        span[full] <<= np.uint64(32)
        model.learn(own, by, is_two, is_one)
    words[at, each], words[at + 1, each] = low >> np.uint64(32), low & np.uint64(2**32 - 1)
    for row in range(int(at.max()) + 1, 0, -1):  # carries move towards the first word
        words[row - 1] += words[row] >> np.uint64(32)
    codes = words[: int(at.max()) + 2].T.astype(">u4")
    return [code[: n + 2].tobytes() for code, n in zip(codes, at)]


def decode_blocks(codes: list[bytes], length: int) -> np.ndarray:
    """The ids of blocks that each hold ``length`` ids, one row a block."""
    return np.concatenate([_decode(codes[at : at + _TOGETHER], length).T for at in range(0, len(codes), _TOGETHER)])


def _decode(codes: list[bytes], length: int) -> np.ndarray:
    blocks = len(codes)
    words = np.zeros((blocks, max(map(len, codes)) // 4 + 2), np.uint64)
    for row, code in zip(words, codes):
        row[: len(code) // 4] = np.frombuffer(code, ">u4")
    words = np.ascontiguousarray(words.T)
    model, at = _Mixture(blocks), np.full(blocks, 2)
    code, span = (words[0] << np.uint64(32)) | words[1], np.full(blocks, 2**64 - 1, np.uint64)
    steps = np.zeros((length, blocks), np.uint16)
    for own in steps:
        two, one, part_two, part_one, slot = model.guess()
        guessed = part_two + part_one
        rest, total = _SLOTS - guessed, slot * np.uint32(_SLOTS)
        unit = span // np.uint64(total)
        place = np.minimum(code // unit, np.uint64(total) - np.uint64(1)).astype(np.uint32)
        two_ends, one_ends = part_two * slot, guessed * slot
        is_two = place < two_ends
        known = place < one_ends
        within = np.where(known, 0, place - one_ends) // rest
        by = np.add.reduce(model.below[1:] <= (within >> 14).astype(np.uint16), 0, np.uint8).astype(np.int64)
        start, width = model.share(by)
        tail = (within - start) // width
        own[:] = np.where(is_two, two, np.where(known, one, _FIRST.take(by) + tail))
        begin = np.where(is_two, 0, np.where(known, two_ends, one_ends + rest * (start + width * tail)))
        width = np.where(is_two, two_ends, np.where(known, part_one * slot, width * rest))
        code, span = code - unit * begin, unit * width
        full = np.flatnonzero(span < _LOW)
        code[full] = (code[full] << np.uint64(32)) | words[at[full], full]
        at[full] += 1
        span[full] <<= np.uint64(32)
        model.learn(own, _CLASS.take(own), two == own, one == own)
    return steps
