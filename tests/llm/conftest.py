"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, component string, slice int"


def prose(seed: int, words: int) -> str:
    """Made-up text of short words, different for each seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 5))) for _ in range(words))


def table(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    ids = range(1, len(texts) + 1) if ids is None else ids
    return spark.createDataFrame([(i, t, None if i is not None and i % 3 == 0 else "en", f"s{n % 4}", None, "x", "y", 1) for n, (i, t) in enumerate(zip(ids, texts))], SCHEMA)


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, repeated rows, ties, special signs and a very long text."""
    long = prose(1, 60_000)
    return [None, "", " \n\t", "word", "word", "Žofie 山田 said hi \x1c there", prose(2, 80), prose(2, 80), long, "x" * 40_000, "The cat and the dog. " * 30, prose(3, 40)]
