"""Token ids by distinct words against the tokenizers' own libraries, on signs and white space of every kind."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salescope.llm.wordids import byte_level, piece_level, ranges, split_words, tokenizer_file

SIGNS = ["a", "b", "Zu", "é", "à", "ß", "山", "🙂", "1", "23", ".", "!", "'s", "’", "、", "-", "<s>", "<|endoftext|>", "\x00", "\x1c", "́", "0x41", " ", " ", " ", "  ", "\n", "\t", "\r", "\u0085", " ", " ", "　"]


def ids_by_words(vocabulary, texts):
    words = split_words(pa.array(texts))
    found = vocabulary.ids_of(words.distinct)
    starts = np.cumsum(found.counts) - found.counts
    assert found.exact.all()
    for start, end in zip(words.bounds, words.bounds[1:]):
        places = words.places[start:end]
        yield found.ids[ranges(starts[places], found.counts[places])].tolist()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    return ["".join(draw.choice(SIGNS) for _ in range(draw.randint(0, 14))) for _ in range(20_000)]


def test_byte_level_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for text, ids in zip(texts, ids_by_words(byte_level(tokenizer_file("byte_bpe_50k.json")), texts)):
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_piece_level_ids(texts):
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    filled = [text for text in texts if text]
    for text, ids in zip(filled, ids_by_words(piece_level(tokenizer_file("piece_bpe_32k.model")), [f" {text}" for text in filled])):
        assert ids == model.encode(text), repr(text)


def test_words_of_null_and_empty_texts():
    words = split_words(pa.array([None, "", "a b", "", "a b "]))
    assert np.diff(words.bounds).tolist() == [0, 0, 2, 0, 3]
    assert split_words(pa.array([None, ""], pa.string())).bounds.tolist() == [0, 0, 0]
