"""Token ids of whole texts, found once for each distinct word.

A word is cut off before every blank that follows anything but white space. Neither kind of tokenizer read here
lets a token reach over such a place, so the ids of a text are those of its words in a row. Texts
repeat their words, and the tokenizers' libraries are slow: they see each distinct word of a batch once.
"""

from __future__ import annotations

import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: White space beyond ASCII, as the UTF-8 bytes of each sign.
_WIDE_SPACES = np.unique([int.from_bytes(chr(c).encode(), "big") for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])
_ASCII_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Distinct words are put together to texts of about this many characters.
_TOGETHER = 1 << 14


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names; it has to lie there on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Words(NamedTuple):
    """The distinct words of some texts, the word at each place, and each text's borders in these places."""

    distinct: list[str]
    places: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Words of ``texts`` in order; a null text has none. Put together again they give back each text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    first, end = int(offsets[0]), int(offsets[-1])
    if end == first:
        return Words([], np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(buffer, np.uint8)[first:end]
    blanks = np.flatnonzero(data[1:] == 32) + 1
    before = data[blanks - 1]
    after_space = _ASCII_SPACES[before]
    wide = np.flatnonzero(before >= 128)
    if len(wide):
        at = blanks[wide]
        two = data[np.maximum(at - 2, 0)].astype(np.int64) << 8 | before[wide]
        after_space[wide] = np.isin(two, _WIDE_SPACES) | np.isin(data[np.maximum(at - 3, 0)].astype(np.int64) << 16 | two, _WIDE_SPACES)
    begins = np.zeros(end - first + 1, bool)
    begins[blanks[~after_space]] = True
    begins[offsets - first] = True
    starts = np.flatnonzero(begins) + first
    words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), buffer]).dictionary_encode()
    return Words(words.dictionary.to_pylist(), words.indices.to_numpy(), np.searchsorted(starts, offsets))


class WordIds(NamedTuple):
    """Ids of words in a row, how many each word has, and whether their bytes are those of the word."""

    ids: np.ndarray
    counts: np.ndarray
    exact: np.ndarray


class Vocabulary:
    """A tokenizer: ``encode`` gives the ids of a text that follows other text, ``pieces`` the bytes of each id."""

    def __init__(self, encode, pieces: list[bytes]):
        self.encode, self.pieces = encode, pieces
        self.widths = np.array([len(piece) for piece in pieces])

    def ids_of(self, words: list[str]) -> WordIds:
        """Ids of each word. Words from a blank to a visible sign are encoded many at a time: the widths of their ids tell where each ends."""
        plain = np.array([word[0] == " " and not word[-1].isspace() for word in words], bool)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        n_plain, parts, counts, exact = int(plain.sum()), [], np.zeros(len(words), np.int64), np.ones(len(words), bool)
        borders = np.cumsum([0, *(len(words[i]) for i in order[:n_plain])])
        at = 0
        while at < len(order):
            to = max(at + 1, int(np.searchsorted(borders, borders[at] + _TOGETHER))) if at < n_plain else at + 1
            to = min(to, n_plain) if at < n_plain else to
            own = order[at:to]
            ids, text = self._encode([words[i] for i in own])
            if ids is None:  # some bytes aren't the text's: find out whose
                for i in own:
                    ids, _ = self._encode([words[i]])
                    exact[i] = ids is not None
                    ids = np.array(self.encode(words[i]), np.int64) if ids is None else ids
                    parts.append(ids)
                    counts[i] = len(ids)
            else:
                ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum([len(word) for word in text])) + 1
                counts[own] = np.diff(ends, prepend=0)
                parts.append(ids)
            at = to
        ids, placed = np.concatenate([np.zeros(0, np.int64), *parts]), np.zeros(len(words) + 1, np.int64)
        placed[1:] = np.cumsum(counts[order])
        starts = np.zeros(len(words), np.int64)
        starts[order] = placed[:-1]
        return WordIds(ids[ranges(starts, counts)], counts, exact)

    def _encode(self, words: list[str]) -> tuple[np.ndarray | None, list[bytes]]:
        """Ids of words in a row, None if their bytes differ from the words', and the words' bytes."""
        text = [word.encode() for word in words]
        ids = self.encode("".join(words))
        same = b"".join(map(self.pieces.__getitem__, ids)) == b"".join(text)
        return (np.array(ids, np.int64) if same else None), text


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says, in a row."""
    ends = np.cumsum(counts)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


@lru_cache(maxsize=2)
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary of the tokenizers library; special tokens in a text count as plain text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Byte-level vocabularies write each byte as a visible character: those without one as characters from 256 on.
    hidden = [*range(33), *range(127, 161), 173]
    byte_of = {chr(b): b for b in range(256) if b not in hidden} | {chr(256 + place): b for place, b in enumerate(hidden)}
    special = tokenizer.get_added_tokens_decoder()
    written = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    pieces = [token.encode() if i in special else bytes(map(byte_of.__getitem__, token)) for i, token in enumerate(written)]
    return Vocabulary(lambda text: tokenizer.encode(text, add_special_tokens=False).ids, pieces)


@lru_cache(maxsize=2)
def piece_level(path: str) -> Vocabulary:
    """A sentencepiece vocabulary whose pieces hold blanks at their start alone."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    written = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any("▁" in piece.lstrip("▁") for piece in written):
        raise ValueError(f"pieces of {path} reach over word borders")
    # Each text gets a blank put before it, so it is encoded after one letter, whose ids are dropped.
    skip = len(model.encode("a"))
    pieces = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(written)]
    return Vocabulary(lambda text: model.encode("a" + text, num_threads=1)[skip:], pieces)
